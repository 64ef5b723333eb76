"""Which sets of tokens may be similar: an exact first filter for similarity joins.

Two sets whose Jaccard similarity is 0.8 or more have many tokens in common, also among
the first tokens of each in any fixed order.  So every set is reduced to the first three
tenths of its tokens (by code), and the tokens that no other set has there are dropped.
Sets left with too few tokens have no partner; in most corpora that is nearly all.

Before anything is shuffled, each task compares its own sets: a token that two of them
hold is sent on once, however many sets hold it, so a passage found in a third of all
texts costs one entry for each task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.words import in_slices, map_texts, mix
from sensorlake.session import work_path

SHINGLE_WORDS = 5
#: The low bits of a set's short name hold its size, so far as they can.
SIZE_BITS = 20
#: Stored size of a table that is broadcast instead of shuffling whole texts; larger ones are joined by shuffle.
BROADCAST_BYTES = 16 << 20
#: Bytes of packed tokens that one task is meant to compare.
PART_BYTES = 64 << 20
#: Sizes from here on mean that the planner doesn't know the size of a table.
UNKNOWN_BYTES = 1 << 60
#: A set of fewer tokens is similar to none but equal ones.
LEAST_SIZE = 4
#: Tokens that a task compares at a time.
TASK_TOKENS = 1_000_000


class TokenSets(NamedTuple):
    """Distinct tokens of several sets, ordered by set and token; size and 64-bit name of each set."""

    token: np.ndarray
    owner: np.ndarray
    size: np.ndarray
    name: np.ndarray


def _by_owner(tokens: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    """The order of ``tokens`` by owner and then by token.

    One sort of keys that hold the owner and the high bits of the token is much faster than
    sorting by two columns, which is needed only if different tokens have equal keys.
    """
    bits = np.uint64(max(1, count.bit_length()))
    key = owner.astype(np.uint64) << np.uint64(64) - bits | tokens >> bits
    order = np.argsort(key)
    key, token = key[order], tokens[order]
    if ((key[1:] == key[:-1]) & (token[1:] != token[:-1])).any():
        return np.lexsort((tokens, owner))
    return order


def token_sets(tokens: np.ndarray, owner: np.ndarray, count: int) -> TokenSets:
    """Sets 0 to ``count`` - 1 from their tokens, of which any may repeat; ``owner`` rises."""
    order = _by_owner(tokens, owner, count)
    tokens, owner = tokens[order], owner[order]
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (owner[1:] != owner[:-1])
    tokens, owner = tokens[new], owner[new]
    size = np.bincount(owner, minlength=count)
    total = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(mix(tokens), out=total[1:])
    end = np.cumsum(size)
    name = mix(total[end] - total[end - size] + size.astype(np.uint64))
    return TokenSets(tokens, owner, size, name.view(np.int64))


def least_common(size: np.ndarray) -> np.ndarray:
    """Fewest tokens that a set of this size shares with any similar set: 0.8 of it, rounded up."""
    return (4 * size + 4) // 5


def _beyond(size: np.ndarray) -> np.ndarray:
    return (least_common(size) + 7) // 8


def kept_tokens(size: np.ndarray) -> np.ndarray:
    """How many first tokens of a set are looked at."""
    return size - least_common(size) + _beyond(size)


def short_name(name: Column, size: Column) -> Column:
    """What ``shared_tokens`` calls a set: the high bits of its name, and its size."""
    return F.shiftleft(F.shiftright(name, SIZE_BITS), SIZE_BITS).bitwiseOR(F.least(size, F.lit((1 << SIZE_BITS) - 1)))


def if_small(table: DataFrame) -> DataFrame:
    """A written table, marked to be broadcast if its files are small."""
    return F.broadcast(table) if stored_bytes(table) <= BROADCAST_BYTES else table.hint("shuffle_merge")


def stored_bytes(table: DataFrame) -> int:
    """Size of the files that a table is read from, as Spark's planner sees it; very large if it can't tell."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _packed(group: np.ndarray, columns: list[np.ndarray]) -> pa.RecordBatch:
    order = np.argsort(group, kind="stable")
    names, first = np.unique(group[order], return_index=True)
    ends = np.append(first[1:], len(group))
    data = [[c[a:b].tobytes() for a, b in zip(first, ends, strict=True)] for c in (c[order] for c in columns)]
    return pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), *(pa.array(d, pa.binary()) for d in data)], ["part", "tokens", "names"])


class FirstTokens:
    """Packs the first tokens of a task's sets, a bounded number at a time.

    Packed rows have a ``part``, ``tokens`` and ``names``.  What only one of the sets compared
    holds, and one entry for what several hold, goes to its part to be compared with other
    tasks' tokens.  The sets that share a token here are known already; their tokens come as
    rows without a part.
    """

    def __init__(self, parts: int):
        self.parts = parts
        self.held: list[tuple[np.ndarray, np.ndarray]] = []
        self.count = 0

    def add(self, sets: TokenSets) -> Iterator[pa.RecordBatch]:
        """Take more sets; gives packed rows whenever enough have come together."""
        rank = np.arange(len(sets.token)) - np.repeat(np.cumsum(sets.size) - sets.size, sets.size)
        first = (rank < kept_tokens(sets.size)[sets.owner]) & (sets.size >= LEAST_SIZE)[sets.owner]
        if first.any():
            short = sets.name >> SIZE_BITS << SIZE_BITS | np.minimum(sets.size, (1 << SIZE_BITS) - 1)
            self.held.append((sets.token[first], short[sets.owner[first]]))
            self.count += first.sum()
        if self.count > TASK_TOKENS:
            yield from self.rest()

    def rest(self) -> Iterator[pa.RecordBatch]:
        """Packed rows of the sets taken since the last ones."""
        if not self.held:
            return
        token, short = (np.concatenate(x) for x in zip(*self.held, strict=True))
        self.held, self.count = [], 0
        order = np.lexsort((short, token))
        token, short = token[order], short[order]
        new = np.r_[True, (token[1:] != token[:-1]) | (short[1:] != short[:-1])]
        token, short = token[new], short[new]
        leads = np.r_[True, token[1:] != token[:-1]]
        count = np.diff(np.append(np.flatnonzero(leads), len(token)))
        several = np.repeat(count > 1, count)
        sent = ~several | leads
        # Within a part, 32 bits tell tokens apart well enough.
        part, packed = (token % np.uint64(self.parts)).astype(np.int64), (token // np.uint64(self.parts)).astype(np.uint32)
        # The name 0 stands for "several sets of this task".
        yield _packed(part[sent], [packed[sent], np.where(several, 0, short)[sent]])
        if several.any():
            whole = packed[several].astype(np.int64) * self.parts + part[several]
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(1, pa.int64()), pa.array([whole.tobytes()], pa.binary()), pa.array([short[several].tobytes()], pa.binary())], ["part", "tokens", "names"]
            )


def token_parts(texts: DataFrame) -> int:
    """Into how many parts to deal tokens of a table of texts, so that a part stays small however many texts there are."""
    size, least = stored_bytes(texts), 4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, size // PART_BYTES) if size < UNKNOWN_BYTES else least


def shared_tokens(packed: DataFrame, parts: int) -> DataFrame:
    """Short names (``short``) of the sets that may have a similar one, from the rows of all ``FirstTokens``.

    Equal sets count as one.
    """

    def keep_shared(part: pa.Table) -> pa.Table:
        number = part.column("part")[0].as_py()
        token, short = (np.frombuffer(b"".join(part.column(c).to_pylist()), t) for c, t in (("tokens", np.uint32), ("names", np.int64)))
        order = np.lexsort((short, token))
        token, short = token[order], short[order]
        # Copies of a set in several tasks have sent the same entries.
        new = np.r_[True, (token[1:] != token[:-1]) | (short[1:] != short[:-1])]
        token, short = token[new], short[new]
        first = np.flatnonzero(np.r_[True, token[1:] != token[:-1]])
        shared = (np.minimum.reduceat(short, first) != np.maximum.reduceat(short, first)) | np.logical_or.reduceat(short == 0, first)
        kept = np.repeat(shared, np.diff(np.append(first, len(token)))) & (short != 0)
        return pa.table({"short": short[kept], "token": token[kept].astype(np.int64) * parts + number})

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokens, names in zip(batch.column("tokens"), batch.column("names"), strict=True):
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(x.as_buffer(), np.int64)) for x in (names, tokens)], ["short", "token"])

    schema = "short long, token long"
    across = packed.where("part IS NOT NULL").groupBy("part").applyInArrow(keep_shared, schema)
    shared = across.union(packed.where("part IS NULL").select("tokens", "names").mapInArrow(unpack, schema)).distinct()
    possible = shared.groupBy("short").agg(F.collect_list("token").alias("tokens")).where(F.size("tokens") >= _enough())
    # Their tokens may have been shared with sets that are gone by now.
    tokens = possible.select("short", F.explode("tokens").alias("token"))
    again = tokens.groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1")
    return tokens.join(again, "token").groupBy("short").agg(F.count("*").alias("tokens")).where(F.col("tokens") >= _enough()).select("short")


def name_and_pack(texts: DataFrame, named: Callable[[pa.RecordBatch], tuple[TokenSets, pa.RecordBatch]], columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Read ``texts`` once: a written table of what ``named`` tells of each set, and the sets' ``shared_tokens``.

    ``named`` makes the sets of some rows, and a row about each set with whole numbers in ``columns``.
    """
    parts = token_parts(texts)
    kinds = {**dict.fromkeys(columns, pa.int64()), "part": pa.int64(), "tokens": pa.binary(), "names": pa.binary()}

    def filled(rows: pa.RecordBatch) -> pa.RecordBatch:
        held = rows.schema.names
        return pa.RecordBatch.from_arrays([rows.column(n) if n in held else pa.nulls(rows.num_rows, kind) for n, kind in kinds.items()], list(kinds))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = FirstTokens(parts)
        for batch in batches:
            for part in in_slices(batch, "text"):
                sets, rows = named(part)
                yield filled(rows)
                yield from map(filled, first.add(sets))
        yield from map(filled, first.rest())

    path = work_path(texts.sparkSession, "token-sets")
    schema = ", ".join(f"{n} {'binary' if kind == pa.binary() else 'long'}" for n, kind in kinds.items())
    map_texts(texts, read, schema).write.parquet(path)
    written = texts.sparkSession.read.parquet(path)
    return written.where("tokens IS NULL").select(*columns), shared_tokens(written.where("tokens IS NOT NULL").select("part", "tokens", "names"), parts)


def _enough() -> Column:
    """How many of the tokens looked at a set ``short`` shares with a similar set, at least."""
    size = F.col("short").bitwiseAND((1 << SIZE_BITS) - 1)
    return F.floor((F.floor((4 * F.floor((4 * size + 4) / 5) + 4) / 5) + 7) / 8)
