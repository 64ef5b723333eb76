"""Groups of near-duplicate documents: an exact similarity join on 5-word shingles.

Two documents are linked when their sets of shingles have a Jaccard similarity of 0.8 or
more.  Candidates come from token-combination prefixes: a set's tokens are ordered from
rare to frequent, and its prefix is taken so long that any similar set shares in it either
one rare token or two frequent ones.  Rare tokens are indexed singly, frequent ones in
pairs, which keeps boilerplate from making candidates.  Sets that share an index entry are
gathered around the entry's first set, and whole sets are compared inside these clusters,
in blocks.  Documents with equal sets are one set throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.components import components
from sensorlake.llm.shared_tokens import SHINGLE_WORDS, TokenSets, if_small, least_common, name_and_pack, short_name, token_sets
from sensorlake.llm.words import NOT_SPACE, as_list, in_slices, map_texts, mix, runs, split_words
from sensorlake.session import table_path, work_path

#: Sets that hold a token before it counts as frequent.
FREQUENT = 32
#: Sizes of sets that index frequent tokens in pairs, and beyond which they index them singly.
#: The ranges overlap by more than the 0.8 by which sizes of similar sets can differ.
PAIRED, SINGLE_BELOW, SINGLE_ABOVE = (16, 125), 20, 100
#: Sets compared with each other at a time.
BLOCK_SETS = 512


def shingle_sets(part: pa.RecordBatch) -> TokenSets:
    """The set of shingles of every text; one of fewer words is a single shingle."""
    shingles, row = runs(split_words(part.column("text"), NOT_SPACE), SHINGLE_WORDS)
    return token_sets(shingles, row, part.num_rows)


def _named(part: pa.RecordBatch) -> tuple[TokenSets, pa.RecordBatch]:
    """The set of each text, and its document, size and name."""
    sets = shingle_sets(part)
    rows = pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sets.size, pa.int64()), pa.array(sets.name)], ["doc_id", "n_shingles", "name"])
    return sets, rows


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in in_slices(batch, "text"):
            sets = shingle_sets(part)
            tokens = as_list(pa.array(sets.token.view(np.int64)), sets.size)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), tokens], ["document", "tokens"])


def index_keys(size: int, tokens: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Keys under which a set is indexed.

    ``tokens`` are those that other sets have too, ordered from rare to frequent.
    """
    needed = int(least_common(np.int64(size)))
    if len(tokens) < needed:
        return np.zeros(0, np.uint64)
    keys = []
    if size < SINGLE_BELOW or size > SINGLE_ABOVE:
        keys.append(mix(tokens[: len(tokens) - needed + 1]))
    if PAIRED[0] <= size <= PAIRED[1]:
        rare = int(len(tokens) - frequent.sum())
        prefix = len(tokens) - needed + 1
        prefix += prefix > rare  # the first frequent token makes no pair yet
        keys.append(mix(tokens[: min(rare, prefix)]))
        a, b = np.triu_indices(max(0, prefix - rare), 1)
        keys.append(mix(tokens[rare + a] * np.uint64(3) + tokens[rare + b]))
    return np.unique(np.concatenate(keys))


def _index(sets: DataFrame) -> DataFrame:
    """``key, document`` for every set; ``sets`` has ``document, tokens``."""
    single = sets.select("document", F.size("tokens").alias("size"), F.explode("tokens").alias("token"))
    ranked = single.join(single.groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1"), "token")
    ranked = ranked.groupBy("document", "size").agg(F.sort_array(F.collect_list(F.struct("sets", "token"))).alias("ranked"))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for size, tokens, sets in zip(*(batch.column(c).to_pylist() for c in ("size", "tokens", "sets")), strict=True):
                found.append(index_keys(size, np.array(tokens, np.int64).view(np.uint64), np.array(sets) > FREQUENT))
            count = np.array([len(f) for f in found], np.int64)
            document = batch.column("document").take(pa.array(np.repeat(np.arange(len(found)), count)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)) if found else pa.array([], pa.int64()), document], ["key", "document"])

    ranked = ranked.select("document", "size", F.col("ranked.token").alias("tokens"), F.col("ranked.sets").alias("sets"))
    return ranked.mapInArrow(keys, "key long, document long")


def _linked(document: np.ndarray, size: np.ndarray, token: np.ndarray) -> np.ndarray:
    """For each set the smallest document that links within these sets lead to."""
    order = np.argsort(document, kind="stable")
    start = np.cumsum(size) - size
    _, token = np.unique(token, return_inverse=True)
    label = document.copy()
    marked = np.zeros(token.max() + 1, np.int64)
    for i in order:
        own = token[start[i] : start[i] + size[i]]
        marked[own] = 1
        common = np.add.reduceat(marked[token], start)
        marked[own] = 0
        linked = 100 * common >= 80 * (size + size[i] - common)
        if linked.sum() > 1:
            joined = np.unique(label[linked])
            label[np.isin(label, joined)] = joined[0]
    return label


def _compare(sets: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all similar sets; ``sets`` has ``cluster, document, tokens``."""
    spark = sets.sparkSession
    tasks = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = sets.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    sets = sets.join(blocks, "cluster").withColumn("block", F.pmod(F.xxhash64("document"), F.col("blocks")).cast("int"))
    sets = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cell = F.xxhash64("cluster", F.least("block", "other"), F.greatest("block", "other"))
    sets = sets.select(cell.alias("cell"), F.pmod(cell, F.lit(tasks)).alias("task"), "document", "tokens")

    def compare(part: pa.Table) -> pa.Table:
        part = part.sort_by("cell").combine_chunks()
        cells, document = part.column("cell").to_numpy(), part.column("document").to_numpy()
        lists = part.column("tokens").combine_chunks()
        token, size = lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)
        first = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
        end = np.cumsum(size)
        label = np.concatenate(
            [_linked(document[a:b], size[a:b], token[end[a] - size[a] : end[b - 1]]) for a, b in zip(first, np.append(first[1:], len(cells)), strict=True)]
        )
        return pa.table({"a": document, "b": label}).filter(pa.array(document != label))

    return sets.groupBy("task").applyInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents`` (``doc_id, text``).

    ``component_id`` is the smallest ``doc_id`` that links lead to, the document's own
    included.  A text without words, or null, has no shingles and no links.  Rows that
    repeat a ``doc_id`` are returned as often; a null ``doc_id`` is returned with a null
    component and links nothing.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    named, possible = name_and_pack(documents, _named, ["doc_id", "n_shingles", "name"])
    first = named.where("n_shingles > 0 and doc_id is not null").groupBy("name", "n_shingles").agg(F.min("doc_id").alias("document"))

    path = work_path(spark, "possible-sets")
    first.join(possible, short_name(F.col("name"), F.col("n_shingles")) == F.col("short")).select("document").write.parquet(path)
    possible = if_small(spark.read.parquet(path))
    path = work_path(spark, "whole-sets")
    held = documents.join(possible, F.col("doc_id") == F.col("document"))
    map_texts(held, _whole_sets, "document long, tokens array<long>").write.parquet(path)
    sets = spark.read.parquet(path)

    path = work_path(spark, "candidate-index")
    _index(sets).write.parquet(path)
    index = spark.read.parquet(path)
    hubs = index.groupBy("key").agg(F.min("document").alias("hub"), F.count("*").alias("sets")).where("sets > 1")
    clusters = components(index.join(hubs, "key").select(F.col("document").alias("a"), F.col("hub").alias("b")))
    sets = sets.join(clusters.select(F.col("node").alias("document"), F.col("component").alias("cluster")), "document")
    groups = components(_compare(sets))

    groups = first.join(groups, F.col("document") == F.col("node"), "left")
    groups = groups.select("name", "n_shingles", F.coalesce("component", "document").alias("group"))
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("group", "doc_id"))
    return named.join(groups, ["name", "n_shingles"], "left").select("doc_id", "n_shingles", own.alias("component_id"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document of the corpus."""
    return near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """One document, the one with the smallest ``doc_id``, of each near-duplicate group.

    Rows with a null ``doc_id`` stay.
    """
    path = work_path(documents.sparkSession, "copies")
    near_duplicates(documents).where("doc_id <> component_id").select("doc_id").distinct().write.parquet(path)
    copies = if_small(documents.sparkSession.read.parquet(path))
    return documents.join(copies, "doc_id", "left_anti").select(*documents.columns)
