"""Choose the documents that read like a target text, by importance resampling.

Words and word pairs are hashed into a fixed number of bins.  Two generative models, one of
the target text and one of the whole raw corpus, give each bin a probability; a document's
importance is the mean log ratio of the two over its words and pairs.  Documents are then
drawn without replacement in proportion to their importance: each gets its log weight plus
a Gumbel random number, and the highest sums are taken.

The target is the text of documents labelled as good.  As many documents are drawn as lie
above the importance that best parts good from bad labels, where losing a good one counts more.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.llm.shared_tokens import if_small
from sensorlake.llm.toxicity import labelled_sample
from sensorlake.llm.words import NOT_SPACE, _BASE, in_slices, map_texts, mix, split_words
from sensorlake.session import table_path, work_path

BINS = 1 << 16
#: Documents of each label that the target model and the cut are learned from at most.
SAMPLE = 2000
#: Added to a bin's count in the target and to the count that the raw text lets expect.
SMOOTHING = 8.0
#: Bad documents drawn that weigh as much as one good document lost.
LOSS = 4
#: Log weight of a document for each unit of mean log ratio; high values draw few surprises.
SHARPNESS = 200.0
SEED = 11


class Weights(NamedTuple):
    """Log ratio of target to raw probability for each bin, and the importance to draw from."""

    ratio: np.ndarray
    cut: float


def _bins(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bin and text of every word and every pair of neighbouring words."""
    words = split_words(texts, NOT_SPACE)
    pair = words.row[1:] == words.row[:-1]
    pairs = mix(words.code[:-1] * np.uint64(_BASE) + words.code[1:])[pair]
    bins = np.append(words.code, pairs) % np.uint64(BINS)
    return bins.astype(np.int64), np.append(words.row, words.row[1:][pair])


def _importance(ratio: np.ndarray, texts: pa.Array) -> np.ndarray:
    bins, row = _bins(texts)
    count = np.bincount(row, minlength=len(texts))
    return np.bincount(row, ratio[bins], len(texts)) / np.maximum(count, 1)


def _parts(texts: list[str]) -> Iterator[pa.Array]:
    for part in in_slices(pa.record_batch([pa.array(texts, pa.string())], ["text"]), "text"):
        yield part.column("text")


def raw_counts(documents: DataFrame) -> np.ndarray:
    """How often each bin occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BINS, np.int64)
        for batch in batches:
            for part in in_slices(batch, "text"):
                total += np.bincount(_bins(part.column("text"))[0], minlength=BINS)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["bin", "times"])

    counted = map_texts(documents.select(F.col("text").cast("string").alias("text")), count, "bin long, times long")
    total = np.zeros(BINS)
    for bin_, times in counted.groupBy("bin").agg(F.sum("times")).collect():
        total[bin_] = times
    return total


def learn(documents: DataFrame, texts: list[str], good: np.ndarray) -> Weights:
    """Weights from all ``documents`` (``text``) and some labelled texts.

    Without good texts every document has the same importance; without bad ones all are drawn.
    """
    raw = raw_counts(documents)
    good = np.asarray(good, bool)
    # One half of the good texts makes the target model, the other shows how it rates unseen ones.
    model = np.flatnonzero(good)[::2]
    if not len(model) or not raw.any():
        return Weights(np.zeros(BINS), 0.0)
    target = sum(np.bincount(_bins(part)[0], minlength=BINS) for part in _parts([texts[i] for i in model]))
    expected = target.sum() * raw / raw.sum()
    ratio = np.log((target + SMOOTHING) / (expected + SMOOTHING))
    judged = np.delete(np.arange(len(texts)), model)
    good = good[judged]
    if good.all():  # also if none is left to judge by
        return Weights(ratio, -np.inf)
    score = np.concatenate([_importance(ratio, part) for part in _parts([texts[i] for i in judged])])
    order = np.argsort(score)
    lost = np.r_[0, np.cumsum(good[order])]
    taken = np.r_[np.cumsum(~good[order][::-1])[::-1], 0]
    edges = np.r_[-np.inf, (score[order[1:]] + score[order[:-1]]) / 2, np.inf]
    return Weights(ratio, float(edges[np.argmin(LOSS * lost + taken)]))


def _with_importance(documents: DataFrame, weights: Weights) -> DataFrame:
    """``documents`` with ``importance``; a text without words, or null, has importance 0."""
    sent = documents.sparkSession.sparkContext.broadcast(weights.ratio)
    columns = documents.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_slices(batch, "text"):
                found = pa.array(_importance(sent.value, part.column("text")))
                yield pa.RecordBatch.from_arrays([*part.columns, found], [*columns, "importance"])

    return map_texts(documents, score, T.StructType([*documents.schema, T.StructField("importance", T.DoubleType())]))


def draw_key(importance: str = "importance") -> F.Column:
    """Log weight plus a Gumbel number that depends on ``doc_id`` alone."""
    even = (F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return SHARPNESS * F.col(importance) - F.log(-F.log(even))


def kth_highest(keys: DataFrame, k: int) -> float:
    """The ``k``-th highest ``key`` of a written table, found by narrowing its range."""
    low, high, above = *keys.agg(F.min("key"), F.max("key")).first(), 0
    while True:
        inside = keys.where(F.col("key").between(low, high))
        if low == high:
            return high
        step = (high - low) / 4096
        slot = F.least(F.floor((F.col("key") - low) / step), F.lit(4095))
        bins = inside.groupBy(slot.alias("slot")).agg(F.count("*"), F.min("key"), F.max("key")).orderBy(F.desc("slot")).collect()
        for _, count, low, high in bins:  # noqa: B007
            if above + count >= k:
                break
            above += count


def resample(documents: DataFrame, weights: Weights) -> DataFrame:
    """``doc_id, importance, key, drawn`` for every row of ``documents`` (``doc_id, text``).

    Rows with equal keys, which only repeated rows have, are drawn or left together.
    """
    spark = documents.sparkSession
    path = work_path(spark, "draw-keys")
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    _with_importance(texts, weights).select("doc_id", "importance", draw_key().alias("key")).write.parquet(path)
    keys = spark.read.parquet(path)
    wanted = keys.where(F.col("importance") >= weights.cut).count()
    drawn = F.col("key") >= kth_highest(keys, wanted) if wanted else F.lit(False)
    return keys.withColumn("drawn", drawn)


def _learned(documents: DataFrame, labels: DataFrame) -> Weights:
    return learn(documents, *labelled_sample(documents, labels, "quality", SAMPLE))


def resampled_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of every document of the corpus and whether it is drawn."""
    documents, labels = (spark.read.parquet(table_path(tables_dir, t)) for t in ("documents", "labels"))
    return resample(documents, _learned(documents, labels))


def keep_drawn(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that importance resampling draws, with their columns as they were."""
    path = work_path(documents.sparkSession, "rejected")
    resample(documents, _learned(documents, labels)).where(~F.col("drawn")).select("doc_id").distinct().write.parquet(path)
    rejected = if_small(documents.sparkSession.read.parquet(path))
    return documents.join(rejected, "doc_id", "left_anti").select(*documents.columns)
