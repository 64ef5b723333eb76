"""Toxicity scores from a support vector machine on a subsequence string kernel.

Two words are alike if they share many letter triples in the same order, also with other
characters in between; wider triples count less.  An insult with gaps or inserted characters
so stays close to the plain one.  White space may be such a gap: runs of single letters, and
pairs of short neighbours that are no ordinary words, are also taken as one word each.  The machine is trained on words of labelled sentences,
each sentence standing by its worst word, and uses the Nyström method: a word is described
by its likeness to landmark words.  Because likeness is an inner product over triples, the
trained machine folds into one weight for each triple, and scoring a text needs no landmarks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.words import NOT_SPACE, Words, in_slices, mix, split_texts, split_words, text_bytes
from sensorlake.session import table_path

#: Documents of each label that the machine learns from at most.
SAMPLE = 2000
#: Characters that a triple may span, and what each further one leaves of its weight.
SPAN, DECAY = 6, 0.6
GAPS = list(combinations(range(1, SPAN), 2))
LANDMARKS = 256
TOXIC_FROM = 0.7

#: Letters a-z as 1 to 26 in either case, bytes that tell other letters apart as 27 to 63, all else as 0.
LETTERS = np.zeros(256, np.int64)
LETTERS[97:123] = LETTERS[65:91] = range(1, 27)
LETTERS[128:192] = 27 + np.arange(64) % 37
TRIPLES = 64**3


#: Most bytes of each of two neighbouring words that may be one word torn in two.
TORN = 6


class Machine(NamedTuple):
    """Weight of each triple, codes of ordinary words, and the logistic curve that turns a text's worst word into a score."""

    weight: np.ndarray
    ordinary: np.ndarray
    slope: float
    middle: float


def with_joined(words: Words, ordinary: np.ndarray) -> Words:
    """The words, and behind them every run of single letters and pair of short neighbours as a word of its own.

    ``ordinary`` holds the codes of words that stand for themselves and are not paired.

    A joined word reaches from the begin of its first to the end of its last word; the white
    space in between is no letter and so is skipped like any other gap.
    """
    code, row, begin, end, per_row = words
    size = end - begin
    near = row[1:] == row[:-1]
    piece = (size <= TORN) & ~np.isin(code, ordinary)
    pairs = np.flatnonzero(near & piece[1:] & piece[:-1])
    single = size == 1
    follows = np.r_[False, single[1:] & single[:-1] & near] if len(code) else single
    first = np.flatnonzero(single & ~follows)
    last = np.flatnonzero(single & ~np.r_[follows[1:], False]) if len(code) else first
    long = last - first >= 2
    first, last = first[long], last[long]
    spelled = np.zeros(len(code) + 1, np.uint64)
    np.cumsum(mix(code + np.arange(len(code), dtype=np.uint64)), out=spelled[1:])
    codes = [code, mix(code[pairs] * np.uint64(3) + code[pairs + 1]), mix(spelled[last + 1] - spelled[first])]
    start, stop = np.r_[pairs, first], np.r_[pairs + 1, last]
    return Words(np.concatenate(codes), np.r_[row, row[start]], np.r_[begin, begin[start]], np.r_[end, end[stop]], per_row)


def _ordinary_words(words: Words, clean: np.ndarray) -> np.ndarray:
    """Codes of the words that one in 200 clean texts holds."""
    held = np.unique(np.stack([words.code, words.row.astype(np.uint64)], axis=1)[clean[words.row]], axis=0)[:, 0]
    code, texts = np.unique(held, return_counts=True)
    return code[200 * texts >= clean.sum()]


def _triples(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each way to leave gaps: word and code of every triple of letters, and the triples' weight."""
    size = end - begin
    word = np.repeat(np.arange(len(begin)), size)
    letters = LETTERS[data[np.arange(size.sum()) + np.repeat(begin - (np.cumsum(size) - size), size)]]
    word, letters = word[letters > 0], letters[letters > 0]
    for second, third in GAPS:
        own = word[: max(len(word) - third, 0)]
        whole = own == word[third:]
        code = (letters[: len(own)] * 64 + letters[second : second + len(own)]) * 64 + letters[third:]
        yield own[whole], code[whole], DECAY ** (third - 2)


def word_scores(weight: np.ndarray, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Sum of triple weights for each word, over the length of its description."""
    total, square = np.zeros(len(begin)), np.zeros(len(begin))
    for word, code, share in _triples(data, begin, end):
        total += share * np.bincount(word, weight[code], len(begin))
        square += share**2 * np.bincount(word, minlength=len(begin))
    return total / np.sqrt(np.maximum(square, 1))


def _described(words: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each word as a vector over triples: the codes of its own, and their weights."""
    word, code, share = _all_triples(words)
    size = np.sqrt(np.maximum(np.bincount(word, share**2, len(words)), 1))
    return [(code[word == i], share[word == i] / size[i]) for i in range(len(words))]


def _all_triples(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    found = [(word, code, np.full(len(word), share)) for word, code, share in _triples(*_laid_out(words))]
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _folded(landmarks: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray) -> np.ndarray:
    """One weight for each triple from a weight for each landmark."""
    folded = np.zeros(TRIPLES)
    for (code, share), weight in zip(landmarks, weights, strict=True):
        np.add.at(folded, code, share * weight)
    return folded


def _kernel(words: list[bytes], landmarks: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Likeness of every word to every landmark."""
    word, code, share = _all_triples(words)
    size = np.sqrt(np.maximum(np.bincount(word, share**2, len(words)), 1))
    columns = (_folded([landmark], np.ones(1))[code] for landmark in landmarks)
    return np.stack([np.bincount(word, share * column, len(words)) / size for column in columns], axis=1)


def _laid_out(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    size = np.array([len(w) for w in words], np.int64)
    end = np.cumsum(size)
    return np.frombuffer(b"".join(words), np.uint8), end - size, end


def _separate(features: np.ndarray, sign: np.ndarray, texts: np.ndarray, cost: float = 30.0) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, by Newton steps.

    An example counts as often as there are ``texts`` that it marks, and both signs count alike.
    """
    weights = np.zeros(features.shape[1])
    share = texts / np.where(sign > 0, texts[sign > 0].sum(), texts[sign < 0].sum()) * cost * len(sign) / 2
    for _ in range(30):
        wrong = sign * (features @ weights) < 1
        inside, scale = features[wrong], share[wrong]
        new = np.linalg.solve(np.eye(len(weights)) + inside.T @ (inside * scale[:, None]), inside.T @ (scale * sign[wrong]))
        if np.allclose(new, weights, atol=1e-6):
            break
        weights = new
    return weights


def _worst(score: np.ndarray, unit: np.ndarray, count: int) -> np.ndarray:
    """Index of the highest score in each unit that has any."""
    order = np.lexsort((-score, unit))
    first = np.searchsorted(unit[order], np.arange(count))
    held = np.flatnonzero(np.bincount(unit, minlength=count))
    return order[first[held]]


def train(texts: list[str], toxic: np.ndarray) -> Machine | None:
    """A machine from labelled texts.

    None unless both labels occur and some word is found in several toxic texts, but hardly
    in clean ones.
    """
    # Copies of a text would make all of its words look typical of its label.
    labelled = dict(zip(texts, toxic.astype(bool), strict=True))
    texts, toxic = list(labelled), np.array(list(labelled.values()), bool)
    plain = split_texts(texts, NOT_SPACE)
    ordinary = _ordinary_words(plain, ~toxic)
    words = with_joined(plain, ordinary)
    if toxic.all() or not toxic.any() or not len(words.code):
        return None
    data, _ = text_bytes(pa.array(texts, pa.string()))
    codes, first, which = np.unique(words.code, return_index=True, return_inverse=True)
    begin, end = words.begin[first], words.end[first]

    def spelled(chosen: np.ndarray) -> list[bytes]:
        return [data[begin[i] : end[i]].tobytes() for i in chosen]

    # A sentence ends with the word that carries its mark; it has the label of its text.
    closing = np.isin(data[plain.end - 1], np.frombuffer(b".!?", np.uint8)) | (np.diff(plain.row, append=-1) != 0)
    sentence = (np.cumsum(closing) - closing)[np.searchsorted(plain.begin, words.begin)]
    pairs = np.unique(np.stack([which, words.row], axis=1), axis=0)
    in_toxic = np.bincount(pairs[toxic[pairs[:, 1]], 0], minlength=len(codes))
    in_clean = np.bincount(pairs[:, 0], minlength=len(codes)) - in_toxic
    score = np.log((in_toxic + 0.1) / toxic.sum()) - np.log((in_clean + 1) / (~toxic).sum()) - 2 * (in_toxic < 2)
    suspects = np.argsort(-score, kind="stable")[: LANDMARKS // 2]
    common = np.argsort(-in_clean, kind="stable")[: 8 * LANDMARKS]
    chosen_landmarks = spelled(np.unique(np.r_[suspects, common[::16]]))
    landmarks = _described(chosen_landmarks)
    value, vector = np.linalg.eigh(_kernel(chosen_landmarks, landmarks))
    kept = value > 1e-3
    whiten = vector[:, kept] / np.sqrt(value[kept])
    examples: dict[int, int] = {}
    for _ in range(10):
        worst = _worst(score[which], sentence, int(sentence.max()) + 1)
        row = words.row[worst]
        ranked = worst[np.lexsort((-score[which[worst]], row))]
        place = np.arange(len(ranked)) - np.searchsorted(words.row[ranked], words.row[ranked])
        # A toxic text need not be toxic throughout; the worst clean sentences are the hard cases.
        for i in ranked[(place < 8) & ~toxic[words.row[ranked]]]:
            examples[int(which[i])] = -1
        toxic_words = which[ranked[(place < 4) & toxic[words.row[ranked]]]]
        chosen = {int(w): 1 for w in toxic_words if in_toxic[w] > 1 and in_clean[w] <= in_toxic[w] / 10} | {w: s for w, s in examples.items() if s < 0}
        if 1 not in chosen.values():
            return None
        index = np.fromiter(chosen, np.int64)
        sign = np.array([chosen[i] for i in index])
        weights = _separate(_kernel(spelled(index), landmarks) @ whiten, sign, np.where(sign > 0, in_toxic[index], 1))
        weight = _folded(landmarks, whiten @ weights)
        score = word_scores(weight, data, begin, end)
    top = np.full(len(texts), -1.0)
    np.maximum.at(top, words.row, score[which])
    return _calibrated(weight, ordinary, top, toxic)


def _calibrated(weight: np.ndarray, ordinary: np.ndarray, top: np.ndarray, toxic: np.ndarray) -> Machine:
    """The logistic curve whose middle parts the labelled texts with few errors, in the widest gap between their scores.

    Up to one error in 200 texts more than the fewest is accepted for a wider gap.
    """
    order = np.argsort(top)
    errors = np.cumsum(toxic[order])[:-1] + np.cumsum(~toxic[order][::-1])[::-1][1:]
    few = errors <= errors.min() + len(top) / 200
    lower = top[order][:-1]
    widest = np.argmax(np.where(few, np.diff(top[order]), -1))
    middle = float(lower[widest] + top[order[widest + 1]]) / 2
    return Machine(weight.astype(np.float64), ordinary, 12.0, middle - np.log(TOXIC_FROM / (1 - TOXIC_FROM)) / 12.0)


def toxicity(documents: DataFrame, machine: Machine | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row of ``documents`` (``doc_id, text``).

    A text scores as its worst word.  Null and empty texts score as the mildest word; without
    a machine every score is 0.  Rows are scored one by one, repeated ones alike.
    """
    sent = documents.sparkSession.sparkContext.broadcast(machine)
    key = documents.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = sent.value
        for batch in batches:
            for part in in_slices(batch, "text"):
                scores = np.zeros(part.num_rows)
                if machine:
                    words = with_joined(split_words(part.column("text"), NOT_SPACE), machine.ordinary)
                    data, _ = text_bytes(part.column("text"))
                    _, first, which = np.unique(words.code, return_index=True, return_inverse=True)
                    top = np.full(part.num_rows, -1.0)
                    np.maximum.at(top, words.row, word_scores(machine.weight, data, words.begin[first], words.end[first])[which])
                    scores = 1 / (1 + np.exp(-machine.slope * (top - machine.middle)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(score, f"doc_id {key}, score double")


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, size: int) -> tuple[list[str], np.ndarray]:
    """Texts of up to ``size`` documents with each value of ``label``, chosen by a hash of ``doc_id``."""
    labels = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    chosen = [labels.where(F.col("label") == v).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size) for v in (0, 1)]
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("text", "label").collect()
    return [r[0] for r in rows], np.array([r[1] for r in rows], np.int64)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document of the corpus; a third of the labels is held out."""
    documents, labels = (spark.read.parquet(table_path(tables_dir, t)) for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    machine = train(*labelled_sample(documents, labels.where(~held), "toxic", SAMPLE))
    scored = toxicity(documents, machine)
    return scored.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
