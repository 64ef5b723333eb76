"""Word codes: equal for equal words wherever they stand, with little memory for long texts."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from sensorlake.llm import words
from sensorlake.llm.words import ALPHANUMERIC, NOT_SPACE, map_texts, split_words

TEXTS = ["one  two\tOne", None, "", " ", "x" * 50, "x" * 49 + " x", "é-é two", "two"]


@pytest.mark.parametrize("slice_bytes", [1, 2, 7, 16, 1 << 20])
def test_codes_do_not_depend_on_slices(monkeypatch, slice_bytes):
    whole = split_words(pa.array(TEXTS), NOT_SPACE)
    monkeypatch.setattr(words, "SLICE_BYTES", slice_bytes)
    sliced = split_words(pa.array(TEXTS), NOT_SPACE)
    assert all(np.array_equal(a, b) for a, b in zip(whole, sliced, strict=True))


@pytest.mark.parametrize(("inside", "pattern"), [(NOT_SPACE, r"[^\x20\x09-\x0D]+"), (ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")])
def test_codes_tell_words_apart(monkeypatch, inside, pattern):
    monkeypatch.setattr(words, "SLICE_BYTES", 5)
    rng = random.Random(3)
    texts = ["".join(rng.choices("abB é-1\n", k=rng.randint(0, 40))) for _ in range(300)]
    found = split_words(pa.array(texts), inside)
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in texts]
    wanted = [(row, word) for row, text in enumerate(lower) for word in re.findall(pattern, text)]
    assert found.row.tolist() == [row for row, _ in wanted]
    pairs = set(zip((word for _, word in wanted), found.code.tolist(), strict=True))
    assert len(pairs) == len({word for word, _ in pairs}) == len({code for _, code in pairs})


@pytest.mark.parametrize("text", ["lengthy text " * 600_000, "x" * 8_000_000])
def test_long_text_needs_bounded_memory(text):
    column = pa.array([text])
    split_words(pa.array(["a"]), NOT_SPACE)
    tracemalloc.start()
    try:
        split_words(column, NOT_SPACE)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 16 * len(text) + 40 * words.SLICE_BYTES


def test_texts_reach_python_a_few_megabytes_at_a_time(spark):
    def held(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "bytes": [batch.nbytes]})

    texts = spark.range(0, 4000, 1, 1).selectExpr("repeat('word ', 1000) AS text")
    sizes = map_texts(texts, held, "rows long, bytes long").collect()
    assert sum(r.rows for r in sizes) == 4000
    assert max(r.bytes for r in sizes) < 5_000_000


def test_text_batches_fit_in_one_slice(spark):
    def slices(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"slices": [len(list(words.in_slices(batch, "text")))]})

    texts = spark.range(0, 4000, 1, 1).selectExpr("repeat('word ', 1000) AS text")
    assert {r.slices for r in map_texts(texts, slices, "slices long").collect()} == {1}
