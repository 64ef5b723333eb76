"""Near-duplicate documents by SimHash fingerprints, found with Golay codes.

A document's fingerprint is the majority vote of the hashes of its 3-word shingles; documents
link when their 64-bit fingerprints differ in three bits or fewer.

Fingerprints are cut into four segments.  Three errors leave one segment clean, and of any two
others at least one has a single error at most.  So two linked fingerprints agree exactly in
one segment and nearly in another.  "Nearly" becomes an equality through the perfect
[23,12,7] Golay code: every segment is decoded to the codewords that it, or a segment one bit
away, lies nearest to.  These are six at most, and segments one bit apart have one in common.
Each fingerprint is filed under its clean segments and codewords, and only fingerprints filed
together are compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sensorlake.llm.components import components
from sensorlake.llm.hot_keys import join_counted
from sensorlake.llm.words import in_slices, mix, text_bytes
from sensorlake.session import table_path, work_path

SHINGLE_WORDS, SEED = 3, 42
MOST_ERRORS = 3
#: Bytes of one text that are split into words at a time.
BLOCK_BYTES = 1 << 20
SPACE = re.compile(rb"[\x20\x09-\x0D]")

#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, which generates the Golay code.
GENERATOR = 0b101011100011
SEGMENT_BITS = 16
#: Number of the clean segment and of the one that may have an error.
FILED = [(clean, (clean + step) % 4) for clean in range(4) for step in (1, 2)]
#: Fingerprints filed together up to which all pairs are compared.
FEW = 8
#: Filed fingerprints that one task compares.
TASK_ROWS = 2_000_000


def _blocks(data: bytes) -> Iterator[list[bytes]]:
    """The words of a text, a bounded number of bytes at a time (but whole words)."""
    start = 0
    while start < len(data):
        space = SPACE.search(data, start + BLOCK_BYTES)
        end = space.start() if space else len(data)
        yield data[start:end].split()
        start = end


def fingerprint(text: bytes) -> int:
    """The SimHash of a text; 0 without words."""
    ones, total, words = np.zeros(64, np.int64), 0, []

    def vote(joined: bytes, starts: np.ndarray, ends: np.ndarray) -> None:
        nonlocal ones, total
        codes = [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        bits = np.unpackbits(np.array(codes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones, total = ones + bits.sum(axis=0, dtype=np.int64), total + len(codes)

    for block in _blocks(text.lower()):
        words += block
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        if len(words) >= SHINGLE_WORDS:
            starts = np.r_[0, ends[:-1] + 1][: len(words) - SHINGLE_WORDS + 1]
            vote(b" ".join(words), starts, ends[SHINGLE_WORDS - 1 :])
            words = words[1 - SHINGLE_WORDS :]
    if words and not total:
        vote(b" ".join(words), np.zeros(1, np.int64), ends[-1:])
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(documents: DataFrame) -> DataFrame:
    """``doc_id, fingerprint`` (as a signed number) for every row of ``documents`` (``doc_id, text``)."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_slices(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                found = [fingerprint(data[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "fingerprint"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(vote, "doc_id long, fingerprint long")


def _remainder(words: np.ndarray) -> np.ndarray:
    """What is left of 23-bit words after division by the generator: 0 for codewords."""
    for bit in range(22, 10, -1):
        words = words ^ np.where(words >> bit & 1, GENERATOR << bit - 11, 0)
    return words


@cache
def nearby_codewords() -> np.ndarray:
    """For every segment the numbers of up to six codewords near it; -1 fills the rest.

    Segments that differ in one bit have a codeword in common.
    """
    errors = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    of_remainder = np.zeros(1 << 11, np.int64)
    of_remainder[_remainder(errors)] = errors
    segment = np.arange(1 << SEGMENT_BITS)
    near = np.stack([segment, *(segment ^ 1 << b for b in range(SEGMENT_BITS))], axis=1)
    codes = np.sort((near ^ of_remainder[_remainder(near)]) >> 11, axis=1)
    codes[:, 1:][codes[:, 1:] == codes[:, :-1]] = -1
    return -np.sort(-codes, axis=1)[:, :6]


def filing_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which fingerprints are filed, and the index of each key's fingerprint."""
    segments = [(prints >> np.uint64(SEGMENT_BITS * i) & np.uint64(0xFFFF)).astype(np.int64) for i in range(4)]
    keys, owners = [], []
    for number, (clean, other) in enumerate(FILED):
        code = nearby_codewords()[segments[other]]
        key = (number << SEGMENT_BITS | segments[clean])[:, None] << 12 | code
        held = code >= 0
        keys.append(key[held])
        owners.append(np.nonzero(held)[0])
    return mix(np.concatenate(keys).astype(np.uint64)), np.concatenate(owners)


def _spanning(prints: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what all links among these fingerprints connect, one less than members at most."""
    found, unseen = [], np.arange(len(prints))
    while len(unseen):
        reached, unseen = [unseen[:1]], unseen[1:]
        while reached and len(unseen):
            for i in reached.pop():
                near = np.bitwise_count(prints[unseen] ^ prints[i]) <= MOST_ERRORS
                if near.any():
                    found.append((np.full(near.sum(), i), unseen[near]))
                    reached.append(unseen[near])
                    unseen = unseen[~near]
    return found


def links(key: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of linked fingerprints among those with equal keys; enough of them to connect each group."""
    order = np.argsort(key, kind="stable")
    key = key[order]
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    size = np.diff(np.append(first, len(key)))
    few = np.repeat(size <= FEW, size)
    found = []
    for step in range(1, FEW):
        a, b = order[:-step], order[step:]
        near = (key[step:] == key[:-step]) & few[step:] & (np.bitwise_count(prints[a] ^ prints[b]) <= MOST_ERRORS)
        found.append((a[near], b[near]))
    for start, count in zip(first[size > FEW], size[size > FEW], strict=True):
        own = order[start : start + count]
        found += [(own[a], own[b]) for a, b in _spanning(prints[own])]
    return tuple(np.concatenate(side) for side in zip(*found, strict=True))


def _linked(prints: DataFrame, count: int) -> DataFrame:
    """Links ``a, b`` between the documents of ``count`` different fingerprints (``document, fingerprint``)."""
    tasks = max(1, 6 * len(FILED) * count // TASK_ROWS, int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, owner = filing_keys(batch.column("fingerprint").to_numpy().view(np.uint64))
            columns = [pa.array((key % np.uint64(tasks)).astype(np.int64)), pa.array(key.view(np.int64)), *batch.select(["document", "fingerprint"]).take(pa.array(owner)).columns]
            yield pa.RecordBatch.from_arrays(columns, ["task", "key", "document", "fingerprint"])

    def compare(part: pa.Table) -> pa.Table:
        key, document, found = (part.column(c).to_numpy() for c in ("key", "document", "fingerprint"))
        a, b = links(key, found.view(np.uint64))
        pairs = np.unique(np.stack([document[a], document[b]], axis=1), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    filed = prints.select("document", "fingerprint").mapInArrow(file, "task long, key long, document long, fingerprint long")
    return filed.groupBy("task").applyInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``documents`` (``doc_id, text``).

    ``fingerprint`` has 16 hexadecimal digits.  ``component_id`` is the smallest ``doc_id``
    that links lead to, the document's own included.  Texts without words, or null, have the
    fingerprint zero and link like any other.  Rows that repeat a ``doc_id`` are returned as
    often; a null ``doc_id`` is returned with a null component and links nothing.
    """
    spark = documents.sparkSession
    path = work_path(spark, "fingerprints")
    fingerprints(documents).write.parquet(path)
    rows = spark.read.parquet(path)
    path = work_path(spark, "distinct-fingerprints")
    rows.groupBy("fingerprint").agg(F.min("doc_id").alias("document"), F.count("*").alias("copies")).write.parquet(path)
    prints = spark.read.parquet(path)
    count, total = prints.agg(F.count("*"), F.coalesce(F.sum("copies"), F.lit(0))).first()

    groups = components(_linked(prints.where("document is not null"), count))
    path = work_path(spark, "fingerprint-groups")
    grouped = prints.join(groups, F.col("document") == F.col("node"), "left")
    grouped.select("fingerprint", "copies", F.coalesce("component", "document").alias("group")).write.parquet(path)
    found = join_counted(rows, spark.read.parquet(path), "fingerprint", "copies", total)
    own = F.when(F.col("doc_id").isNotNull(), F.col("group"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), own.alias("component_id"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of the corpus."""
    return near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")))
