"""Turn documents into fill-in-the-middle training texts.

A document is cut at two line ends into prefix, middle and suffix, and the parts are put in
an order in which the middle comes last, so that a model trained from left to right learns to
fill gaps.  One match of a repeated group over the whole text keeps every repetition; the
ends of its captures are the line ends, so they give both the number of lines and the cuts.

Where a document is cut, and in which order its parts go, depends only on its id and a seed,
so a rerun gives the same texts wherever its tasks run.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.words import in_slices
from sensorlake.session import table_path

#: A text as repetitions of one line; the last one may have no line end.
LINES = regex.compile(r"([^\n]*\n|[^\n]+)*")
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class Filled(NamedTuple):
    """A training text, how it is laid out, the lines of its document, and the parts' lengths."""

    n: int
    form: str
    prefix_chars: int | None
    middle_chars: int | None
    output: str


def fill_in_middle(doc_id: int | None, text: str, seed: int = 7, rate: int = 100, suffix_first: int = 50) -> Filled:
    """The training text of one document.

    Of 100 documents ``rate`` are cut, and of 100 of these ``suffix_first`` start with the
    suffix (``spm``), the others with the prefix (``psm``).  An empty text, and one that
    holds a marker already, stays as it is (``plain``).
    """
    ends = LINES.fullmatch(text).ends(1)
    first, second, drawn, order = struct.unpack(">4I", sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()[:16])
    if not text or drawn % 100 >= rate or any(marker in text for marker in (PREFIX, SUFFIX, MIDDLE)):
        return Filled(len(ends), "plain", None, None, text)
    start, stop = (ends[lines - 1] if lines else 0 for lines in sorted((first % (len(ends) + 1), second % (len(ends) + 1))))
    prefix, middle, suffix = text[:start], text[start:stop], text[stop:]
    if order % 100 < suffix_first:
        return Filled(len(ends), "spm", start, stop - start, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}")
    return Filled(len(ends), "psm", start, stop - start, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}")


def with_middle_last(documents: DataFrame, seed: int = 7, rate: int = 100, suffix_first: int = 50) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``documents``.

    ``documents`` has a whole-number ``doc_id`` and ``text``; other columns are left out.  A null text is
    empty.  Rows that repeat a ``doc_id`` are cut by the same draw, each in its own lines; a
    null ``doc_id`` is drawn for like any other value.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_slices(batch, "text"):
                ids, texts = part.column("doc_id").to_pylist(), part.column("text").to_pylist()
                filled = [fill_in_middle(i, text or "", seed, rate, suffix_first) for i, text in zip(ids, texts, strict=True)]
                columns = [pa.array(c, t) for c, t in zip(zip(*filled, strict=True), (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()), strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", *Filled._fields])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(fill, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored_text(output: Column, form: Column) -> Column:
    """The document that a training text was made from."""

    def between(start: str, end: str) -> Column:
        return F.substring_index(F.substring_index(output, end, 1), start, -1)

    middle = F.substring_index(output, MIDDLE, -1)
    return (
        F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
        .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
        .otherwise(output)
    )


def filled_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training texts of every document of the corpus as checksums, beside those of the documents restored from them."""
    filled = with_middle_last(spark.read.parquet(table_path(tables_dir, "documents")))
    digests = F.sha2("output", 256).alias("output_sha256"), F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256")
    return filled.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
