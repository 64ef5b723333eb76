"""Remove lines that repeat, exactly or nearly, an earlier line of the corpus.

Lines are compared as sets of 5-word shingles; a line of fewer words is one shingle, so it
goes only if an earlier line has the same words.
Of lines with equal sets only the first stays.  The rest is an exact set-similarity join:
the tokens of a line are ordered by rarity, and two lines are candidates if they share a
token in the short prefixes that similar lines must share, if their lengths allow a
Jaccard similarity of 0.8, and if the tokens left after the shared one still suffice for
it.  Candidates are then compared whole.  Lines are first compared with the earliest
candidate only; this settles nearly every line of a large group of copies without pairing
its members with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.shared_tokens import SHINGLE_WORDS, TokenSets, if_small, name_and_pack, short_name, token_sets
from sensorlake.llm.words import NOT_SPACE, Words, as_list, in_slices, map_texts, runs, split_words, text_bytes
from sensorlake.session import table_path, work_path


def _lines(part: pa.RecordBatch, wanted: pa.Array | None = None) -> tuple[TokenSets, np.ndarray, np.ndarray]:
    """Shingle sets of all lines that have words, with the row and number of each line.

    ``wanted`` may hold the numbers of the lines to take from each row.
    """
    words = split_words(part.column("text"), NOT_SPACE)
    data, offsets = text_bytes(part.column("text"))
    breaks = np.flatnonzero(data == 10)
    place = np.searchsorted(breaks, words.begin)
    new = np.ones(len(place), bool)
    new[1:] = (place[1:] != place[:-1]) | (words.row[1:] != words.row[:-1])
    size = np.diff(np.append(np.flatnonzero(new), len(place)))
    row = words.row[new]
    number = place[new] - np.searchsorted(breaks, offsets)[row]
    enough = np.ones(len(size), bool)
    if wanted is not None:
        asked = [set(x) for x in wanted.to_pylist()]
        enough = np.array([n in asked[r] for r, n in zip(row.tolist(), number.tolist(), strict=True)], bool)
    kept = np.repeat(enough, size)
    line = np.repeat(np.arange(enough.sum()), size[enough])
    row, number = row[enough], number[enough]
    code = words.code[kept]
    shingles, owner = runs(Words(code, line, code, code, size[enough]), SHINGLE_WORDS)
    return token_sets(shingles, owner, len(row)), row, number


def _named(part: pa.RecordBatch) -> tuple[TokenSets, pa.RecordBatch]:
    """The sets of all lines, and the document, number, size and name of each."""
    sets, row, number = _lines(part)
    columns = [part.column("doc_id").take(pa.array(row)), pa.array(number, pa.int64()), pa.array(sets.size, pa.int64()), pa.array(sets.name)]
    return sets, pa.RecordBatch.from_arrays(columns, ["doc_id", "line", "size", "name"])


def _whole_sets(documents: DataFrame, lines: DataFrame) -> DataFrame:
    """``at, size, tokens`` for the given lines (``doc_id, line``), read from their texts again."""
    spark = documents.sparkSession
    path = work_path(spark, "wanted-lines")
    lines.groupBy("doc_id").agg(F.collect_set("line").alias("wanted")).write.parquet(path)
    wanted = if_small(spark.read.parquet(path))

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_slices(batch, "text"):
                sets, row, number = _lines(part, part.column("wanted"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row)), pa.array(number, pa.int64()), as_list(pa.array(sets.token.view(np.int64)), sets.size)],
                    ["doc_id", "line", "tokens"],
                )

    read = map_texts(documents.join(wanted, "doc_id"), tokens, "doc_id long, line long, tokens array<long>")
    return read.dropDuplicates(["doc_id", "line"]).select(F.struct("doc_id", "line").alias("at"), F.size("tokens").alias("size"), "tokens")


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The later lines ``at`` of the pairs ``at, earlier`` whose whole sets are similar."""
    own = sets.select("at", F.col("tokens").alias("own"))
    other = sets.select(F.col("at").alias("earlier"), F.col("tokens").alias("other"))
    common = F.size(F.array_intersect("own", "other"))
    similar = 100 * common >= 80 * (F.size("own") + F.size("other") - common)
    return pairs.join(own, "at").join(other, "earlier").where(similar).select("at").distinct()


def _later_matches(sets: DataFrame) -> DataFrame:
    """Lines ``at`` that are similar to an earlier one, among written ``sets`` (``at, size, tokens``)."""
    spark = sets.sparkSession
    single = sets.select("at", "size", F.explode("tokens").alias("token"))
    holders = single.groupBy("token").agg(F.count("*").alias("holders")).where("holders > 1")
    # Tokens that one line has alone come first in its order, but match nothing.
    ranked = single.join(holders, "token").groupBy("at", "size").agg(F.sort_array(F.collect_list(F.struct("holders", "token"))).alias("ranked"))
    alone = F.col("size") - F.size("ranked")
    prefix = F.col("size") - F.floor((4 * F.col("size") + 4) / 5) + 1 - alone
    path = work_path(spark, "line-prefixes")
    ranked.where(prefix > 0).select(
        "at", "size", alone.alias("alone"), F.posexplode(F.slice("ranked", F.lit(1), prefix.cast("int"))).alias("place", "held")
    ).select("at", "size", (F.col("alone") + F.col("place")).alias("place"), "held.token").write.parquet(path)
    prefixes = spark.read.parquet(path)

    earliest = prefixes.groupBy("token").agg(F.min("at").alias("earlier"))
    first = _verified(prefixes.join(earliest, "token").where("at > earlier").select("at", "earlier").distinct(), sets)
    path = work_path(spark, "line-matches")
    first.write.parquet(path)
    first = spark.read.parquet(path)

    later = prefixes.join(first, "at", "left_anti")
    earlier = prefixes.select("token", *(F.col(c).alias(f"earlier_{c}") for c in ("at", "size", "place")))
    both = F.col("size") + F.col("earlier_size")
    left = F.least(F.col("size") - F.col("place"), F.col("earlier_size") - F.col("earlier_place"))
    pairs = later.join(earlier, "token").where(
        (F.col("at") > F.col("earlier_at"))
        & (5 * F.least("size", "earlier_size") >= 4 * F.greatest("size", "earlier_size"))
        & (9 * left >= 4 * both)
    )
    return first.union(_verified(pairs.select("at", F.col("earlier_at").alias("earlier")).distinct(), sets))


def repeated_lines(documents: DataFrame) -> DataFrame:
    """``doc_id, line`` (from 0) of every line that is similar to an earlier one.

    Lines are ordered by ``doc_id`` and their number in the text.  Rows with a null
    ``doc_id`` take no part; rows that repeat a ``doc_id`` count as one document.
    """
    spark = documents.sparkSession
    documents = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    lines, possible = name_and_pack(documents, _named, ["doc_id", "line", "size", "name"])
    path = work_path(spark, "first-lines")
    lines.groupBy("name", "size").agg(F.min(F.struct("doc_id", "line")).alias("first")).write.parquet(path)
    first = spark.read.parquet(path)

    possible = first.join(possible, short_name(F.col("name"), F.col("size")) == F.col("short"))
    path = work_path(spark, "line-sets")
    _whole_sets(documents, possible.select("first.doc_id", "first.line")).write.parquet(path)
    matches = _later_matches(spark.read.parquet(path)).select(F.col("at").alias("first"), F.lit(True).alias("matched"))

    known = first.join(matches, "first", "left")
    repeats = lines.join(known, ["name", "size"]).where(F.col("matched") | (F.struct("doc_id", "line") != F.col("first")))
    return repeats.select("doc_id", "line").distinct()


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """All rows of ``documents`` with repeated lines cut from ``text``, and ``n_removed``.

    Other columns stay as they are (one named ``n_removed`` is replaced).  A text from
    which nothing is cut is returned unchanged, null included.
    """
    spark = documents.sparkSession
    path = work_path(spark, "repeated-lines")
    removed = repeated_lines(documents).groupBy("doc_id").agg(F.collect_set(F.col("line").cast("int")).alias("_removed"))
    removed.withColumnRenamed("doc_id", "_cut").write.parquet(path)
    rows = documents.drop("n_removed").join(if_small(spark.read.parquet(path)), F.col("doc_id") == F.col("_cut"), "left")

    def without_removed(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_removed"))
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    # The list of one list gives the split text a name, so that it is split once.
    cut = F.transform(F.array(F.split(F.col("text").cast("string"), "\n")), without_removed)[0]
    rows = rows.withColumn("text", F.when(F.col("_removed").isNull(), F.col("text").cast("string")).otherwise(cut))
    return rows.withColumn("n_removed", F.coalesce(F.array_size("_removed"), F.lit(0)).cast("long")).drop("_cut", "_removed")


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the corpus without the lines that an earlier line repeats."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    return without_repeated_lines(documents.select("doc_id", "text"))


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents without repeated lines; one of which no word is left goes."""
    aside = documents.toDF(*(c if c in ("doc_id", "text") else f"carried_{i}" for i, c in enumerate(documents.columns)))
    kept = without_repeated_lines(aside).where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return kept.drop("n_removed").toDF(*documents.columns)
