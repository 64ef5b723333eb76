"""Pack tokenized documents into training sequences with the best-two-fit rule.

A sequence is first filled greedily, always with the longest document that still
fits.  Then its smallest document is exchanged for two unpacked ones if these fill
the room better.  Only lengths matter for that, and there are no more lengths than a
sequence has tokens, so the rule runs on the count of documents of each length and
yields a short list of patterns, each used for many sequences at once.  The documents
are then numbered within their length and take the places that the patterns hold for
that length; no step looks at one document at a time or gathers a length in one task.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.tokens import piece_tokenizer
from sensorlake.llm.words import in_slices, map_texts
from sensorlake.session import table_path, work_path

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
#: Documents that are numbered together, on average.
GROUP_ROWS = 20_000

PIECES = "piece int, start long, length long, ids_crc32 long"


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end: int = END_OF_DOCUMENT) -> DataFrame:
    """Every document as pieces of at most ``capacity`` tokens, the end token included.

    Returns ``doc_id, piece, start, length, ids_crc32``.  Only documents of more tokens
    are cut; their first piece takes the remainder.  A null or empty text is its end
    token alone.  ``tokenizer`` is a vocabulary file that all executors can read.
    """
    key = documents.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_tokenizer(tokenizer)
        for batch in batches:
            for part in in_slices(batch, "text"):
                ids, count = pieces.encode(part.column("text"))
                begin = np.cumsum(count) - count
                ids = np.insert(ids, begin + count, end).astype("<u4")
                count = count + 1
                begin = np.cumsum(count) - count
                cuts = -(-count // capacity)
                row = np.repeat(np.arange(len(count)), cuts)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(cuts) - cuts, cuts)
                first = count[row] - (cuts[row] - 1) * capacity
                start = np.where(piece == 0, 0, first + (piece - 1) * capacity)
                length = np.where(piece == 0, first, capacity)
                at = begin[row] + start
                held = memoryview(ids)
                sums = [zlib.crc32(held[a : a + n]) for a, n in zip(at.tolist(), length.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row)), *(pa.array(x, t) for x, t in ((piece, pa.int32()), (start, pa.int64()), (length, pa.int64()), (sums, pa.int64())))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return map_texts(documents.select("doc_id", F.col("text").cast("string").alias("text")), encode, f"doc_id {key}, {PIECES}")


def best_two_fit(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Patterns of lengths for one sequence each, and how many sequences use them.

    ``counts`` tells how many documents have each length; the patterns use up all.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    sizes = np.arange(capacity + 1)
    patterns = []
    while left.any():
        free, room, taken = left.copy(), capacity, []
        while room and (fits := np.flatnonzero(free[: room + 1])).size:
            taken.append(int(fits[-1]))
            free[fits[-1]] -= 1
            room -= taken[-1]
        if room and len(taken) > 1:
            gap = room + taken[-1]
            one = np.flatnonzero(free[: gap // 2 + 1])
            largest = np.maximum.accumulate(np.where(free > 0, sizes, 0))
            other = largest[gap - one]
            pair = (other > one) | (other == one) & (free[one] > 1)
            total = np.where(pair, one + other, 0)
            if total.size and total.max() > taken[-1]:
                free[taken.pop()] += 1
                best = int(total.argmax())
                taken += [int(other[best]), int(one[best])]
        used = np.bincount(taken, minlength=capacity + 1)
        times = int((left[used > 0] // used[used > 0]).min())
        left -= used * times
        patterns.append((taken, times))
    return patterns


def _places(patterns: list[tuple[list[int], int]]) -> list[tuple[int, int, int, int, int, int]]:
    """For each length and pattern: the range of document numbers it takes, their number in a
    sequence, the first sequence and the offset there."""
    places, sequence, next_number = [], 0, {}
    for lengths, times in patterns:
        offset = 0
        for length in sorted(set(lengths), reverse=True):
            same = lengths.count(length)
            begin = next_number.get(length, 0)
            next_number[length] = begin + same * times
            places.append((length, begin, begin + same * times, same, sequence, offset))
            offset += same * length
        sequence += times
    return places


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` in it; other columns stay.

    ``pieces`` is a written table with ``doc_id``, ``piece`` and ``length`` (1 to
    ``capacity``).  Sequences are gapless from offset 0.  No pieces give no rows.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = spark.createDataFrame(
        _places(best_two_fit(counts, capacity)),
        "place_length long, first_number long, end_number long, in_sequence long, first_sequence long, first_offset long",
    )
    groups = max(64, sum(counts.values()) // GROUP_ROWS)
    pieces = pieces.withColumn("number_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("number_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = pieces.groupBy("length", "number_group").count()
    sizes = sizes.select("length", "number_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("length", "number_group").orderBy("doc_id", "piece", "ids_crc32")
    numbered = pieces.withColumn("number", F.row_number().over(within) - 1).join(sizes, ["length", "number_group"])
    number = F.col("number") + F.col("earlier")
    nth = number - F.col("first_number")
    # One row for each pattern and length: at most a few thousand, whatever the corpus.
    return numbered.join(
        F.broadcast(places), (F.col("length") == F.col("place_length")) & (number >= F.col("first_number")) & (number < F.col("end_number"))
    ).select(
        *(c for c in pieces.columns if c != "number_group"),
        (F.col("first_sequence") + F.floor(nth / F.col("in_sequence"))).cast("long").alias("sequence_id"),
        (F.col("first_offset") + nth % F.col("in_sequence") * F.col("length")).cast("long").alias("offset"),
    )


def pack_documents(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """All documents as packed pieces: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    The tokenized pieces, a few numbers for each document, are kept in the shared folder.
    ``tokenizer`` defaults to the byte-level vocabulary in the folder TOKENIZER_DIR names.
    """
    spark = documents.sparkSession
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = work_path(spark, "token-pieces")
    token_pieces(documents, tokenizer).write.parquet(path)
    return pack(spark.read.parquet(path))


def packed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole corpus packed into sequences of 1024 tokens."""
    return pack_documents(spark.read.parquet(table_path(tables_dir, "documents")))
