"""Fill-in-the-middle texts: exact round trip and cuts counted anew, odd texts included."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from sensorlake.llm.fill_middle import restored_text, with_middle_last

#: Made up for the test: no line end at the end, empty lines, other line separators, markers, long texts.
TEXTS = ["a\nb\nc", "a\n\n\nb\n", "\n", "one line", "", None, "x\r\ny z\n\x0b\n𝒳 é\nend", "holds <S> itself\nb", "<", "<\n<P\nS>\n<M", "é\n" * 5000, "w " * 300_000]


def _lines(text: str) -> list[str]:
    parts = text.split("\n")
    return [p + "\n" for p in parts[:-1]] + ([parts[-1]] if parts[-1] else [])


def _expected(doc_id: int | None, text: str) -> tuple:
    lines = _lines(text)
    digest = sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cuts_and_round_trip(spark):
    rows = [(i, text) for i, text in enumerate(TEXTS * 6)] + [(0, "a repeated id\nb"), (None, "no id\nb\nc"), (0, TEXTS[0])]
    # A column that has the name of one of the results is left out.
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, form string").repartition(3)
    found = with_middle_last(documents).withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    key = repr
    assert sorted((tuple(r) for r in found), key=key) == sorted(((i, *_expected(i, t or ""), t or "") for i, t in rows), key=key)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_share_of_cut_documents(spark):
    documents = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("a\nb\nc").alias("text"))
    forms = {r[0]: r[1] for r in with_middle_last(documents, rate=80, suffix_first=25).groupBy("form").count().collect()}
    assert abs(forms["plain"] - 400) < 80 and abs(forms["spm"] - 400) < 80
    assert with_middle_last(documents.limit(0)).count() == 0
