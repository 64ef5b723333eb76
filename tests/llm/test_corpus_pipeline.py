"""The whole corpus pipeline on a small made-up corpus of which it is known what survives."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline


def _prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeiorstnlé", k=rng.randint(2, 8))) for _ in range(words))


def test_known_documents_survive(spark, tmp_path):
    boilerplate, passage = _prose(900, 20), _prose(901, 30)
    texts = {i: f"{_prose(i, 60)}\n{boilerplate}\n{_prose(i + 100, 60)}" for i in range(60)}
    texts |= {i: f"win$$$ {i} cash%%% now!!! " * 12 for i in range(60, 90)}  # junk
    texts |= {i: texts[i - 90].replace("\n", " ") for i in range(90, 95)}  # copies with other line breaks
    texts |= {i: f"{_prose(i, 40)}\n{passage}\n{_prose(i + 100, 40)}" for i in (95,)}  # benchmark text
    texts |= {96: None, 97: ""}
    rows = [(i, text, "en", f"site-{i % 3}", len(text or "")) for i, text in texts.items()]
    tables = {
        "documents": spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": spark.createDataFrame([(i, int(i < 60), 0) for i in range(0, 90, 2)], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([("item", passage)], "item_id string, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    kept = {r[0] for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()}
    assert kept - {96, 97} == set(range(60))

    docs = tables["documents"]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).persist()
        assert docs.columns == tables["documents"].columns, name
    held = docs.where(F.contains("text", F.lit(boilerplate))).count()
    assert held == 1
