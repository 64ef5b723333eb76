"""The prefix trie of a conversation corpus: which openings conversations share, and what sharing them saves.

A node is a distinct sequence of first turns; all conversations that start with it are its
members.  The trie is never walked.  Identical conversations collapse into one sequence with a
weight and the list of conversations that end there.  Sequences that are a proper prefix of
another are dropped by an anti-join, which leaves the leaves.  Every sequence then gives its
weight to each of its prefixes, and sums over equal prefixes are the nodes.

A prefix is known by two 64-bit hashes, each the exclusive or of the hashes of its turns with
their places, so running totals over a conversation name all of its prefixes, and texts are
not carried along.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.hot_keys import join_counted
from sensorlake.session import table_path, work_path

WORD = r"[^\x20\x09-\x0D]+"
#: Conversations of one family may share the first turns of its first member, up to this many.
FAMILY, MOST_SHARED = 20, 3


def _written(frame: DataFrame, name: str) -> DataFrame:
    path = work_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, place, content, words``: the turns of each conversation from place 1, without their texts.

    Turns are ordered by ``turn`` (null first), then by role and text.  A null role or text is
    empty.  Rows without a ``conv_id`` are left out; repeated rows are turns of their own.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), text.alias("text"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text"))
    content = F.struct(F.xxhash64("role", "text").alias("a"), F.xxhash64("text", "role", F.lit(1)).alias("b"))
    return turns.select("conv_id", place.alias("place"), content.alias("content"), F.regexp_count("text", F.lit(WORD)).alias("words"))


def with_shared_openings(turns: DataFrame) -> DataFrame:
    """Replace the first turns of each conversation by those of the first of its family.

    ``turns`` is a written table as ``numbered_turns`` makes it.  Conversation c belongs to the family of
    c - c % 20 and takes over h turns of it, h = crc32(c) % 4 (all if it has fewer); of its
    own turns it loses as many as h.
    """
    first = F.col("conv_id") - F.col("conv_id") % FAMILY
    openings = turns.where((F.col("place") <= MOST_SHARED) & (F.col("conv_id") == first)).groupBy("conv_id")
    openings = openings.agg(F.sort_array(F.collect_list(F.struct("place", "content", "words"))).alias("opening")).withColumnRenamed("conv_id", "first")
    taken = (F.crc32(F.col("conv_id").cast("string")) % (MOST_SHARED + 1)).cast("int")
    conversations = turns.select("conv_id").distinct().select("conv_id", first.alias("first"), taken.alias("taken")).join(openings, "first", "left")
    shared = F.slice(F.coalesce("opening", F.array()), F.lit(1), F.col("taken"))
    conversations = conversations.select("conv_id", "taken", shared.alias("shared"))
    own = turns.join(conversations.select("conv_id", "taken", F.size("shared").alias("gained")), "conv_id").where("place > taken")
    own = own.select("conv_id", (F.col("place") - F.col("taken") + F.col("gained")).alias("place"), "content", "words")
    # Place 0 stands for the start, which conversations without turns have too.
    start = F.struct(F.lit(0).alias("place"), F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")).alias("content"), F.lit(0).alias("words"))
    return conversations.select("conv_id", F.inline(F.concat(F.array(start), "shared"))).unionByName(own)


def _prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, node, parent, words`` for each place of each conversation; the start has no parent."""
    along = Window.partitionBy("conv_id").orderBy("place")
    turn = [F.when(F.col("place") > 0, F.xxhash64("place", "content", F.lit(i))).otherwise(F.lit(0)) for i in (0, 1)]
    node = F.struct(*(F.bit_xor(t).over(along).alias(n) for t, n in zip(turn, ("a", "b"), strict=True)))
    named = turns.select("conv_id", F.col("place").alias("depth"), node.alias("node"), "words")
    return named.withColumn("parent", F.lag("node").over(Window.partitionBy("conv_id").orderBy("depth")))


def prefix_trie(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the conversations that end at each.

    ``turns`` has ``conv_id, place, content, words``, with a place 0 for each start.  Nodes have
    ``node``; ``conv_id``, the smallest member; ``depth``; ``parent_conv_id``, that of the parent; ``n_convs``,
    members; ``n_children``; ``n_leaves``, childless nodes in the subtree; and ``saved_tokens``, the
    words that need not be read again in the subtree if members share their openings.  A
    subtree includes its top.  The second table has ``node, conv_id``.  Without conversations there are no nodes.
    """
    prefixes = _written(_prefixes(turns), "prefixes")
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("last"))
    ends = _written(last.select("conv_id", "last.node", "last.depth"), "conversation-ends")
    sequences = ends.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"), F.first("depth").alias("length"))

    # One conversation stands for all that are identical to it.
    single = _written(prefixes.join(sequences.drop("node"), "conv_id"), "sequences")
    proper = single.where(F.col("depth") < F.col("length")).select("node").distinct()
    leaves = single.where(F.col("depth") == F.col("length")).join(proper, "node", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    single = single.join(leaves, "conv_id", "left")
    nodes = single.groupBy("node").agg(
        F.min("conv_id").alias("top"), F.sum("weight").alias("n_convs"), F.count("*").alias("sequences"), F.count("leaf").alias("n_leaves"), F.first("depth").alias("depth"), F.first("parent").alias("parent")
    )
    nodes = _written(nodes, "trie-nodes")

    # What a node saves counts once, in the sequence of its smallest member, for all its prefixes there.
    total = nodes.agg(F.coalesce(F.sum("sequences"), F.lit(0))).first()[0]
    rows = prefixes.join(sequences.select("conv_id"), "conv_id", "left_semi").select("conv_id", "node", F.col("depth").alias("place"), "words")
    known = join_counted(_written(rows, "sequence-turns"), nodes.select("node", "top", "n_convs", "sequences"), "node", "sequences", total)
    saved = F.when(F.col("conv_id") == F.col("top"), (F.col("n_convs") - 1) * F.col("words")).otherwise(0)
    along = Window.partitionBy("conv_id").orderBy(F.desc("place"))
    known = known.select("node", F.lead("top").over(along).alias("parent_conv_id"), F.sum(saved).over(along).alias("saved"))
    sums = known.groupBy("node").agg(F.first("parent_conv_id").alias("parent_conv_id"), F.sum("saved").alias("saved_tokens"))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    found = nodes.join(sums, "node").join(children, "node", "left").select(
        "node", F.col("top").alias("conv_id"), F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens"
    )
    return found, ends.select("node", "conv_id")


def listed_ids(ends: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``, the SHA-256 of its ascending ``conv_id`` values joined by commas.

    A list is read as sorted rows and never held whole, so it may be of any length.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, hashed = None, sha256()
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b, ids = (batch.column(c).to_numpy() for c in ("a", "b", "conv_id"))
            first = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
            done = []
            for start, stop in zip(first.tolist(), [*first[1:].tolist(), len(ids)], strict=True):
                node, text = (int(a[start]), int(b[start])), ",".join(map(str, ids[start:stop].tolist())).encode()
                if node == current:
                    hashed.update(b"," + text)
                    continue
                if current:
                    done.append((*current, hashed.hexdigest()))
                current, hashed = node, sha256(text)
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip(("a", "b", "ends_sha256"), row, strict=True)) for row in done])
        if current:
            yield pa.RecordBatch.from_pylist([{"a": current[0], "b": current[1], "ends_sha256": hashed.hexdigest()}])

    rows = ends.select("node.a", "node.b", "conv_id").repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
    return rows.mapInArrow(digest, "a long, b long, ends_sha256 string").select(F.struct("a", "b").alias("node"), "ends_sha256")


def shared_openings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every node of the trie of the corpus' conversations, whose families share their openings."""
    turns = _written(numbered_turns(spark.read.parquet(table_path(tables_dir, "conversations"))), "turns")
    nodes, ends = prefix_trie(with_shared_openings(turns))
    none = F.lit(sha256(b"").hexdigest())
    return nodes.join(listed_ids(ends), "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", none)).drop("node")
