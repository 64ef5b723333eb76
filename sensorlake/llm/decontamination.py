"""Find and remove benchmark passages in a corpus with a Wu-Manber multi-pattern search.

Every benchmark item is cut into windows of ten consecutive words.  All windows of
one length are searched for at once: a shift table, keyed by a block of two words,
tells how far the search may jump, so most positions are never looked at; where the
shift is zero, the block's bucket names the windows that end with it, and a word by
word comparison decides.  Texts are cut into overlapping stretches that advance side
by side, which makes every step of the search an array operation.

The windows are sent to the executors in blocks of bounded size; each block makes one
pass over the documents and adds to what earlier blocks found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.llm.words import ALPHANUMERIC, as_list, in_slices, map_texts, mix, split_words
from sensorlake.session import table_path

WINDOW = 10
#: Bytes of item texts whose windows are held in memory at a time.
BLOCK_BYTES = 16 << 20
#: Windows that a stretch of text may begin; stretches are searched side by side.
STRETCH = 128

FOUND = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("spans", T.ArrayType(T.StructType([T.StructField("first", T.LongType()), T.StructField("end", T.LongType())]))),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)


class WordWindows:
    """Windows of one length, ready to be searched for in sequences of word codes."""

    def __init__(self, windows: np.ndarray, owners: np.ndarray):
        self.length = windows.shape[1]
        self.block = min(2, self.length)
        self.windows, which = np.unique(windows, axis=0, return_inverse=True)
        pairs = np.unique(np.stack([which.ravel(), owners], axis=1), axis=0)
        self.owners = pairs[:, 1]
        self.first_owner = np.searchsorted(pairs[:, 0], np.arange(len(self.windows) + 1))
        bits = max(12, int(len(self.windows) * self.length * 8).bit_length())
        self.drop = np.uint64(64 - bits)
        self.shift = np.full(1 << bits, self.length - self.block + 1, np.int64)
        for end in range(self.block - 1, self.length):
            np.minimum.at(self.shift, self._keys(self.windows[:, end - self.block + 1 : end + 1]), self.length - 1 - end)
        suffix = self._keys(self.windows[:, self.length - self.block :])
        self.in_bucket = np.argsort(suffix, kind="stable")
        self.bucket = np.searchsorted(suffix[self.in_bucket], np.arange((1 << bits) + 1))

    def _keys(self, blocks: np.ndarray) -> np.ndarray:
        key = blocks[:, 0]
        for i in range(1, self.block):
            key = key * np.uint64(3) + blocks[:, i]
        return (mix(key) >> self.drop).astype(np.int64)

    def search(self, code: np.ndarray, per_row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first word of every occurrence, and its window."""
        starts = np.cumsum(per_row) - per_row
        begins = np.maximum(per_row - self.length + 1, 0)
        pieces = -(-begins // STRETCH)
        row = np.repeat(np.arange(len(per_row)), pieces)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        at = starts[row] + nth * STRETCH + self.length - 1
        stop = np.minimum(at + STRETCH, starts[row] + per_row[row])
        found, which = [], []
        while len(at):
            key = self._keys(np.stack([code[at - i] for i in range(self.block - 1, -1, -1)], axis=1))
            jump = self.shift[key]
            here = jump == 0
            if here.any():
                ends, low, high = at[here], self.bucket[key[here]], self.bucket[key[here] + 1]
                while len(ends):
                    window = self.in_bucket[low]
                    same = np.ones(len(ends), bool)
                    for i in range(self.length):
                        same &= code[ends - self.length + 1 + i] == self.windows[window, i]
                    found.append(ends[same] - self.length + 1)
                    which.append(window[same])
                    low = low + 1
                    more = low < high
                    ends, low, high = ends[more], low[more], high[more]
            at = at + np.maximum(jump, 1)
            more = at < stop
            at, stop = at[more], stop[more]
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate(found), np.concatenate(which)


def item_windows(texts: list[str | None], length: int) -> list[WordWindows]:
    """The windows of all items, one search for each window length that occurs."""
    words = split_words(pa.array(texts, pa.string()), ALPHANUMERIC)
    starts = np.cumsum(words.per_row) - words.per_row
    size = np.minimum(words.per_row, length)
    searches = []
    for n in np.unique(size[size > 0]):
        own = np.flatnonzero(size == n)
        count = words.per_row[own] - n + 1
        owner = np.repeat(own, count)
        first = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + starts[owner]
        searches.append(WordWindows(words.code[first[:, None] + np.arange(n)], owner))
    return searches


def _mark(part: pa.RecordBatch, text: str, searches: list[WordWindows], ids: list[str | None], earlier: bool) -> list[pa.Array]:
    words = split_words(part.column(text), ALPHANUMERIC)
    starts = np.cumsum(words.per_row) - words.per_row
    change = np.zeros(len(words.code) + 1, np.int64)
    named: list[set[str]] = [set() for _ in range(part.num_rows)]
    if earlier:
        for row, (spans, items) in enumerate(zip(part.column("spans").to_pylist(), part.column("items").to_pylist(), strict=True)):
            named[row].update(items)
            for span in spans:
                change[starts[row] + span["first"]] += 1
                change[starts[row] + span["end"]] -= 1
    for search in searches:
        first, window = search.search(words.code, words.per_row)
        np.add.at(change, first, 1)
        np.add.at(change, first + search.length, -1)
        for row, one in np.unique(np.stack([words.row[first], window], axis=1), axis=0) if len(first) else ():
            owners = search.owners[search.first_owner[one] : search.first_owner[one + 1]]
            named[row].update(ids[i] for i in owners if ids[i] is not None)
    hit = np.cumsum(change)[:-1] > 0
    edge = np.r_[True, words.row[1:] != words.row[:-1]] if len(hit) else hit
    begin = np.flatnonzero(hit & (edge | ~np.r_[False, hit[:-1]])) if len(hit) else np.zeros(0, np.int64)
    end = np.flatnonzero(hit & (np.r_[edge[1:], True] | ~np.r_[hit[1:], False])) + 1 if len(hit) else begin
    row = words.row[begin]
    spans = pa.StructArray.from_arrays([pa.array(begin - starts[row], pa.int64()), pa.array(end - starts[row], pa.int64())], ["first", "end"])
    return [
        pa.array(words.per_row, pa.int64()),
        as_list(spans, np.bincount(row, minlength=part.num_rows)),
        pa.array([sorted(x) for x in named], pa.list_(pa.string())),
    ]


def find_passages(documents: DataFrame, items: DataFrame, length: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """All rows of ``documents`` with the benchmark passages that their ``text`` holds.

    Adds ``n_words``, ``spans`` (stretches of words covered by windows, counted from 0)
    and ``items`` (sorted ids of the items that own them); columns of these names are
    replaced.  ``items`` has ``item_id`` and ``text``.  An item of fewer than ``length``
    words is one window.  Texts that are null or hold no word match nothing, as do such
    items; an item whose id is null is searched for but not named; repeated items and
    rows are allowed.
    """
    spark = documents.sparkSession
    items = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    columns = [c for c in documents.columns if c.lower() not in FOUND.fieldNames()]
    found = documents.select(*columns)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        sent = spark.sparkContext.broadcast((item_windows([r.text for r in rows], length), [r.item_id for r in rows]))

        def mark(batches: Iterator[pa.RecordBatch], sent=sent, earlier=block > 0) -> Iterator[pa.RecordBatch]:
            searches, ids = sent.value
            for batch in batches:
                for part in in_slices(batch, "text"):
                    kept = [part.column(c) for c in columns]
                    yield pa.RecordBatch.from_arrays([*kept, *_mark(part, "text", searches, ids, earlier)], [*columns, *FOUND.names])

        found = map_texts(found, mark, T.StructType([*documents.select(*columns).schema, *FOUND]))
    return found


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words lie in benchmark passages and which items own them."""
    found = find_passages(
        spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text"),
        spark.read.parquet(table_path(tables_dir, "benchmark")),
    )
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["first"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def drop_contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with their columns as they were."""
    aside = documents.toDF(*(c if c == "text" else f"carried_{i}" for i, c in enumerate(documents.columns)))
    return find_passages(aside, items).where(F.size("spans") == 0).drop(*FOUND.names).toDF(*documents.columns)
