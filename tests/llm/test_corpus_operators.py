"""Corpus operators against brute force on small made-up texts, odd rows included."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sensorlake.llm import (
    decontamination,
    importance,
    jaccard_join,
    language_model,
    line_dedup,
    packing,
    page_text,
    pseudonyms,
    shared_tokens,
    toxicity,
    vector_search,
)
from sensorlake.llm.components import components
from sensorlake.llm.tokens import PieceTokenizer

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeiorstnlé", k=rng.randint(2, 8))) for _ in range(words))


def _texts() -> list[str | None]:
    """Copies, near copies, repeated lines, and empty, null, short and long texts."""
    base = _prose(1, 120)
    near = base.split()
    near[60] = "changed"
    line = _prose(2, 30)
    texts = [base, base.upper(), " ".join(near), None, "", " \n ", "one", "ONE", "one two three", _prose(3, 5000)]
    return texts + [f"{_prose(i, 40)}\n{line}\nshort line\n{_prose(i + 50, 30)}" for i in range(10, 20)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(list(enumerate(_texts())), "doc_id long, text string").repartition(3).cache()


def _shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _similar(a: set, b: set) -> bool:
    return bool(a and b) and 100 * len(a & b) >= 80 * len(a | b)


@pytest.fixture(params=["broadcast", "shuffle"])
def join_side(request, monkeypatch):
    """Both ways in which small and large tables are joined to texts."""
    monkeypatch.setattr(shared_tokens, "BROADCAST_BYTES", 1 << 30 if request.param == "broadcast" else -1)


def test_near_duplicates(documents, join_side):
    sets = [_shingles(t) for t in _texts()]
    group = list(range(len(sets)))
    for _ in sets:
        group = [min([group[i], *(group[j] for j in range(len(sets)) if _similar(sets[i], sets[j]))]) for i in range(len(sets))]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(documents).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in range(len(sets))}


def test_repeated_lines(documents, join_side):
    earlier, kept = [], {}
    for i, text in enumerate(_texts()):
        lines = []
        for line in (text or "").split("\n"):
            own = _shingles(line)
            if not any(_similar(own, e) for e in earlier):
                lines.append(line)
            earlier.append(own)
        kept[i] = "\n".join(lines) if text is not None else None
    assert {r.doc_id: r.text for r in line_dedup.without_repeated_lines(documents).collect()} == kept


def test_benchmark_passages(spark, documents):
    texts = _texts()
    items = [("a", " ".join(texts[0].split()[20:40])), ("b", "One, two."), ("c", None), (None, texts[10][:300]), ("a", "--")]
    found = decontamination.find_passages(documents, spark.createDataFrame(items, "item_id string, text string"))
    rows = {r.doc_id: r for r in found.collect()}
    assert [(s.first, s.end) for s in rows[0].spans] == [(20, 40)] and list(rows[0]["items"]) == ["a"]
    assert [(s.first, s.end) for s in rows[8].spans] == [(0, 2)] and list(rows[8]["items"]) == ["b"]
    assert rows[10].spans and not rows[10]["items"]
    assert not rows[3].spans and not rows[4].spans and not rows[9].spans


def test_token_ids_equal_those_of_the_tokenizer():
    texts = [*_texts(), "don't we'll 's\n\nfoo  bar\n 'll\t'd  ", "a<|endoftext|>b  ", "x 　y é'S 中文 2³", "'", "\r\n b ~'t"]
    ids, count = PieceTokenizer(VOCABULARY).encode(pa.array(texts))
    plain = Tokenizer.from_file(VOCABULARY)
    expected = [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert ids.tolist() == [i for e in expected for i in e] and count.tolist() == [len(e) for e in expected]


def test_packing_is_gapless_and_complete(documents):
    rows = packing.pack_documents(documents, VOCABULARY).orderBy("sequence_id", "offset").collect()
    filled = Counter()
    for r in rows:
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 1024 and {r.doc_id for r in rows} == set(range(len(_texts())))
    assert len(filled) <= sum(filled.values()) / 1024 + 2


def test_best_two_fit_replaces_the_smallest():
    # Greedy filling gives 6 + 3; exchanging the 3 for 2 + 2 fills the sequence.
    assert sorted(packing.best_two_fit({6: 1, 3: 1, 2: 2}, 10)[0][0]) == [2, 2, 6]


def _model(texts: list[list], word: object, history: tuple) -> float:
    """Probability of a word after a history, counted anew in the training texts."""
    count = [Counter(tuple(t[i : i + n]) for t in texts for i in range(len(t) - n + 1)) for n in (1, 2, 3)]
    ones = [sum(v == 1 for v in c.values()) for c in count]
    twice = sum(v == 2 for v in count[0].values())
    taken = ones[0] / (ones[0] + 2 * twice) if ones[0] and twice else 0.5
    seen = count[0][(word,)]
    chance = (seen - taken if seen else taken * len(count[0])) / count[0].total()
    for n in range(1, len(history) + 1):
        own = history[-n:]
        backoff = (1 + count[n - 1][own]) ** (ones[n] / len(count[n]) - 1)
        chance = (1 - backoff) * count[n][*own, word] / max(count[n - 1][own], 1) + backoff * chance
    return chance


def test_language_model_sums_to_one(spark):
    train = ["a b a b c", "a b c a", "c b a a b", "d e"]
    tokens = [[*t.split(), None] for t in train]
    for history in [(), ("a",), ("a", "b"), ("b", "a"), ("e", "a"), ("e", "e"), ("x", "b")]:
        assert sum(_model(tokens, w, history) for w in ("a", "b", "c", "d", "e", None, "unseen")) == pytest.approx(1)
    texts = [*train, "a b c", "b x a b d", ""]
    rows = spark.createDataFrame([(i, t, i > 3) for i, t in enumerate(texts)], "doc_id long, text string, held boolean")
    for r in language_model.score_texts(rows.repartition(3)).collect():
        own = [*texts[r.doc_id].split(), None]
        expected = sum(np.log10(_model(tokens, w, tuple(own[max(0, i - 2) : i]))) for i, w in enumerate(own))
        assert r.score == pytest.approx(expected)


def test_language_model_knows_rare_ngrams_of_a_long_corpus(spark):
    texts = [_prose(1, 50_000), "green zebra", "green zebra", "zebra green", "green zebra"]
    rows = spark.createDataFrame([(i, t, i > 2) for i, t in enumerate(texts)], "doc_id long, text string, held boolean")
    score = {r.doc_id: r.score for r in language_model.score_texts(rows).collect()}
    assert score[4] > score[3] + 2


def test_language_model_counts(documents):
    rows = {r.doc_id: r for r in language_model.score_texts(documents.withColumn("held", F.col("doc_id") == 2)).collect()}
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t in enumerate(_texts())}
    count = Counter(w for i, t in tokens.items() if i != 2 for w in t)
    size, distinct = sum(count.values()), len(count)
    for i, t in tokens.items():
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(t), sum(w in count for w in t), size)
        assert rows[i].base_score == pytest.approx(sum(np.log10((count[w] + 1) / (size + distinct + 1)) for w in t))


def test_pseudonyms_keep_format_and_links(spark):
    """All personal values are made up for the test."""
    text = "jo.7@mail.example.com +1 (974) 555-3436 4111111111111111 103.6.105.89 1980-02-29"
    rows = spark.createDataFrame([(0, text), (1, f"again {text}!"), (2, None), (3, "v 2.0")], "doc_id long, text string")
    found = [r.text for r in pseudonyms.with_pseudonyms(rows, "key").orderBy("doc_id").collect()]
    assert found[1] == f"again {found[0]}!" and found[2:] == [None, "v 2.0"]
    assert not set(text.split()) & set(found[0].split()) - {"+1"}
    card = [int(c) for c in found[0].split()[4]]
    assert sum(card[1::2]) + sum(sum(divmod(2 * d, 10)) for d in card[::2]) == 10 * round(sum(card[1::2]) / 10 + sum(sum(divmod(2 * d, 10)) for d in card[::2]) / 10)
    every = spark.range(1000).select(pseudonyms.permuted_text(F.format_string("%03d", "id"), F.lit("key")).alias("v"))
    assert every.distinct().count() == 1000


def test_pseudonyms_of_grouped_numbers(spark):
    """All personal values are made up for the test."""
    values = ["+44 20 7946 0958", "+442079460958", "+49 30 1234567", "555-123-4567", "+1 555 123 4567", "4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111111"]
    texts = [f"call {v} now" for v in values] + ["in 2019 2020 2021 2022 we"]
    rows = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = [r.text for r in pseudonyms.with_pseudonyms(rows, "key").orderBy("doc_id").collect()]
    shape = [["0" if c.isdigit() else c for c in t] for t in texts]
    assert [["0" if c.isdigit() else c for c in t] for t in found] == shape and found[-1] == texts[-1]
    assert all(a != b for a, b in zip(found[:-1], texts, strict=False))
    digits = ["".join(c for c in t if c.isdigit()) for t in found]
    assert digits[0] == digits[1] and digits[0][:2] == "44" and digits[2][:2] == "49" and digits[4] == "1" + digits[3]
    assert digits[5] == digits[6] == digits[7]


def _iban_rest(account: str) -> int:
    plain = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97


def test_pseudonyms_of_accounts_dates_and_national_numbers(spark):
    """All personal values are made up for the test or are published examples."""
    values = ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "GB29 NWBK 6016 1331 9268 19", "12/31/1999", "020 7946 0958", "+44 20 7946 0958", "(030) 1234567"]
    kept = ["DE88370400440532013000", "13/32/1999", "12/31/1899", "PAGE12 OF 2000"]
    rows = spark.createDataFrame([(i, f"see {v} now") for i, v in enumerate(values + kept)], "doc_id long, text string")
    found = [r for r in pseudonyms.with_pseudonyms(rows, "key").orderBy("doc_id").collect()]
    fresh = [r.text[4:-4] for r in found]
    assert [r.n_pseudonyms for r in found] == [1] * len(values) + [0] * len(kept) and fresh[len(values) :] == kept
    assert all(a != b and len(a) == len(b) for a, b in zip(fresh, values, strict=False))
    assert fresh[0] == fresh[1].replace(" ", "") and fresh[0][:2] == "DE" and [_iban_rest(a) for a in fresh[:3]] == [1, 1, 1]
    assert "".join(fresh[4].split())[1:] == "".join(fresh[5].split())[3:]


def test_pseudonyms_of_month_first_dates_are_a_permutation(spark):
    days = spark.range(0, 73_000).select(F.date_format(F.date_add(F.lit("1900-01-01").cast("date"), F.col("id").cast("int")), "MM/dd/yyyy").alias("text"))
    days = days.where("substring(text, 4, 2) > '12'").sample(0.2, 1)
    found = pseudonyms.with_pseudonyms(days, "key").agg(
        F.count("*"), F.countDistinct("text"), F.count(F.when(F.substring("text", 4, 2) > "12", F.try_to_timestamp("text", F.lit("MM/dd/yyyy"))))
    )
    rows, distinct, valid = found.first()
    assert rows == distinct == valid


def test_vector_search(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=6)]) for i in range(60)] + [(60, None), (61, [1.0, None]), (62, [float("nan")])]
    rows += [(i, rows[1][1]) for i in range(70, 80)]
    vectors = vector_search.whole_numbers(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    whole = {i: np.floor(np.array(v) * 256).astype(int) for i, v in rows if v and not any(x is None or x != x for x in v)}
    expected = set()
    for q in (0, 10):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in vector_search.search(vectors.where("vec_id in (0, 10)"), vectors).collect()} == expected


def test_vector_search_leaves_hopeless_vectors_out():
    """A few long vectors win any search, so bounds from a few entries of each list exclude nearly all others."""
    rng = np.random.default_rng(4)
    vectors = rng.integers(0, 50, (4000, 8)).astype(float)
    vectors[:10] += 10_000
    completed = []

    class Counted(np.ndarray):
        def __matmul__(self, other):
            completed.append(len(self))
            return np.asarray(self) @ other

    lists = vector_search.SortedLists(np.arange(4000), vectors)
    lists.vectors = vectors.view(Counted)
    monotone = np.arange(1, 9.0)
    ids, scores = lists.search(-1, monotone, 5)
    assert ids.tolist() == np.lexsort((np.arange(4000), -(vectors @ monotone)))[:5].tolist() and completed == [5]


@pytest.mark.parametrize("kind", [float, np.int64])
def test_vector_search_reads_lists_until_the_best_are_decided(kind):
    """Evenly spread vectors keep many candidates for long; still only the best are looked up at the end."""
    rng = np.random.default_rng(5)
    vectors, ids = rng.integers(-500, 500, (1000, 16)).astype(kind), np.arange(1000)
    looked_up = []

    class Counted(np.ndarray):
        def __matmul__(self, other):
            looked_up.append(len(self))
            return np.asarray(self) @ other

    lists = vector_search.SortedLists(ids, vectors)
    lists.vectors = vectors.view(Counted)
    for query in range(20):
        scores = vectors @ vectors[query]
        expected = [i for i in np.lexsort((ids, -scores)) if i != query][:5]
        found, found_scores = lists.search(query, vectors[query], 5)
        assert found.tolist() == expected and found_scores.tolist() == scores[expected].tolist()
    assert looked_up == [5] * 20


def test_page_text(spark):
    page = "<html><body><nav><a>Menu</a></nav><article><h1>A &amp; b</h1><p>One <b>two</b><p>three {}</article><div class='comments'>No</div></body></html>"
    rows = [(i, "https://a.example/x", page.format(i)) for i in range(3)] + [(3, None, None), (4, "https://b.example", "<p>alone<script>x")]
    found = {r.page_id: r.text for r in page_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {0: "A & b\nOne two\nthree 0", 1: "A & b\nOne two\nthree 1", 2: "A & b\nOne two\nthree 2", 3: "", 4: "alone"}


def test_page_text_of_mixed_layouts(spark):
    layouts = ["<body class='no-sidebar'><article id='share-prices'><p>story {}</article>"] * 3 + ["<body class='no-sidebar'><div><p>story {}</div>"] * 2
    rows = [(i, "https://a.example/x", page.format(i)) for i, page in enumerate(layouts)]
    found = {r.page_id: r.text for r in page_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"story {i}" for i in range(5)}


def _extracted(spark, pages: list[str], host: str = "a.example") -> list[str]:
    rows = [(i, f"https://{host}/{i}", page) for i, page in enumerate(pages)]
    found = page_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)).collect()
    assert all(r.n_chars == len(r.text) for r in found)
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_page_text_finds_a_template_without_telling_names(spark):
    """A host's menu and legal line are plain elements; more pages than one part of a host holds."""
    stories = [[_prose(3 * i + k, 12 + i % 9) for k in range(1 + i % 3)] for i in range(500)]
    pages = [
        "<body><div class='top-links'><a href='/'>Home</a> <a href='/n'>News today</a></div><div><h2>{}</h2>{}</div><div>All rights reserved {}</div>".format(
            f"Story {i}", "".join(f"<p>{p}" for p in story), "by Example Ltd"
        )
        for i, story in enumerate(stories)
    ]
    assert _extracted(spark, pages) == ["\n".join([f"Story {i}", *story]) for i, story in enumerate(stories)]


def test_page_text_leaves_out_menus_that_differ(spark):
    pages = [f"<div class='top'><a>{_prose(i, 2)}</a><a>{_prose(i + 50, 2)}</a></div><div><p>{_prose(i + 100, 30)}</p></div>" for i in range(6)]
    assert _extracted(spark, pages) == [_prose(i + 100, 30) for i in range(6)]


def test_page_text_keeps_all_of_an_article(spark):
    page = (
        "<header>Site</header><article><header class='post-header'><h1>Headline</h1></header><p title=\"a>b\">Body</p><p class='notice'>Accept</p>"
        "<section class='related work'><p>Earlier studies</section><div class='related'><a>More stories</a></div><div class='comments'>First!</div></article>"
    )
    assert _extracted(spark, [page]) == ["Headline\nBody\nEarlier studies"]
    assert _extracted(spark, [page] * 5) == ["Headline\nBody\nEarlier studies"] * 5


def test_template_classes_keep_order_and_nest():
    """Tokens that swap places between pages aren't the template's, nor are single ones."""
    pages = [page_text.read_page(f"<div>top {w}<ul>{'<li>item one' * n}</ul> end</div>") for n, w in enumerate(["x left right", "y right left", "z left right"], 1)]
    template = page_text.deduce_template(pages)
    assert {"div|top", "div|end", "ul|item", "ul|one", ">div"} <= template
    assert len({"div|left", "div|right"} & template) < 2 and not {"div|x", "div|y"} & template
    assert page_text.deduce_template(pages[:2]) == set()


def test_toxicity_tolerates_inserted_characters():
    """The insults are the made-up words of the labelled texts."""
    texts = [f"{_prose(i, 40)} grobnik {_prose(i + 500, 20)}." for i in range(40)] + [f"{_prose(i, 60)}." for i in range(100, 180)]
    machine = toxicity.train(texts, np.arange(120) < 40)
    words = [b"grobnik", b"g.r.o.b.n.i.k", b"grobnnik", b"river"]
    scores = toxicity.word_scores(machine.weight, *toxicity._laid_out(words))
    assert min(scores[:3]) > machine.middle > scores[3]
    assert toxicity.train(["a b"], np.array([0])) is None


def test_toxicity_finds_an_insult_however_it_is_gapped(spark):
    """The insults are made-up words, of which the labelled texts hold one each."""
    insults = ["grobnik", "vaxtub", "pimzuck"]
    texts = [f"{_prose(i, 40)} {insults[i % 3]} {_prose(i + 500, 20)}." for i in range(90)] + [f"{_prose(i, 60)}." for i in range(1000, 1200)]
    machine = toxicity.train(texts, np.arange(290) < 90)
    spelled = [s for w in insults for s in (w, w.upper(), ".".join(w), " ".join(w), f"{w[:3]} {w[3:]}")]
    rows = [(i, f"{_prose(i + 2000, 30)} {s} {_prose(i + 3000, 30)}") for i, s in enumerate(spelled)]
    rows += [(i, _prose(i + 4000, 60)) for i in range(100, 200)] + [(300, None), (301, "")]
    scores = {r.doc_id: r.score for r in toxicity.toxicity(spark.createDataFrame(rows, "doc_id long, text string"), machine).collect()}
    assert all(scores[i] >= toxicity.TOXIC_FROM for i in range(len(spelled)))
    assert sum(scores[i] >= toxicity.TOXIC_FROM for i in range(100, 200)) <= 2 and max(scores[300], scores[301]) < 0.1


def test_importance_resampling_separates(spark):
    good, junk = [_prose(i % 7, 50) for i in range(60)], [f"win$$$ {i % 5} cash%%%" * 9 for i in range(20)]
    rows = spark.createDataFrame([*enumerate(good + junk), (99, None)], "doc_id long, text string")
    weights = importance.learn(rows, good[:30] + junk[:10], np.arange(40) < 30)
    drawn = {r.doc_id for r in importance.resample(rows, weights).where("drawn").collect()}
    assert set(range(60)) <= drawn and not drawn & set(range(60, 80))


def test_components(spark):
    edges = spark.createDataFrame([(5, 4), (4, 3), (3, 2), (9, 8), (7, 7), (2, 5)], "a long, b long")
    assert {tuple(r) for r in components(edges).collect()} == {(5, 2), (4, 2), (3, 2), (2, 2), (9, 8), (8, 8)}


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    assert jaccard_join.near_duplicates(none).count() == line_dedup.without_repeated_lines(none).count() == 0
    assert language_model.score_texts(none.withColumn("held", F.lit(False))).count() == packing.pack_documents(none, VOCABULARY).count() == 0


def test_language_model_carries_its_state_over_long_texts(spark, monkeypatch):
    """Stretches of any length give the score of one unbroken walk."""
    texts = [_prose(1, 3000), _prose(2, 20), f"{_prose(1, 3000)} {_prose(2, 20)}", "", None]
    rows = spark.createDataFrame([(i, t, i > 1) for i, t in enumerate(texts)], "doc_id long, text string, held boolean")
    cut = {r.doc_id: r.score for r in language_model.score_texts(rows).collect()}
    monkeypatch.setattr(language_model, "STRETCH", 1 << 20)
    monkeypatch.setattr(language_model, "HELD_TOKENS", 100)
    whole = {r.doc_id: r.score for r in language_model.score_texts(rows).collect()}
    assert cut == pytest.approx(whole)
