"""Score texts with an n-gram language model held as a weighted backoff automaton.

States of the automaton are the histories found in the training text; an arc for a word
carries its probability and leads to the next history.  Where a history has no arc for a
word, its failure arc multiplies by a backoff weight and leads to the history without its
first word, down to the empty one, which knows every word.

Every n-gram of the training text has its arc, however rare it is, so the automaton grows
with the corpus and has no single place.  Texts are therefore kept in blocks; n-grams are
dealt by a hash of all their words, which spreads those of a common history too, counted in
many parts, and every block is told the counts of its own n-grams only.  These suffice for
the arcs that its texts take: the backoff weight of a history depends on how often it was
seen, and on how fast new n-grams of that length turn up in the whole training text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.words import NOT_SPACE, in_slices, mix, split_words
from sensorlake.session import table_path, work_path

#: Words of the longest n-grams.
ORDER = 3
#: Share of a word's count that is left to unseen words where no word was seen once, or none twice.
DISCOUNT = 0.5
BLOCK_TOKENS = 2_000_000
#: Tokens of a text that are walked one after the other; the stretches of all texts are walked side by side.
STRETCH = 512
#: Texts of a block whose automaton is held at a time begin within so many tokens.
HELD_TOKENS = 500_000
#: The code that stands for the end of a text.
END = np.uint64(1)

BLOCKS = "block long, doc_ids array<long>, held array<boolean>, lengths binary, tokens binary, words binary, n_train long"


def _pack(values: np.ndarray, kind: type) -> bytes:
    """Numbers with all their first bytes together, then all second ones, which compresses well."""
    planes = values.astype(kind).view(np.uint8).reshape(-1, np.dtype(kind).itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _pack_rising(codes: np.ndarray) -> bytes:
    return _pack(np.diff(codes, prepend=np.uint64(0)), np.uint64)


def _unpack_rising(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data, np.uint64), dtype=np.uint64)


def ngrams(words: np.ndarray, lengths: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Last token and code of every n-gram of ``length`` words within texts laid end to end.

    Codes have 56 random bits; among three billion n-grams, about one in 20 million shares its code.
    """
    place = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    last = np.flatnonzero(place >= length - 1)
    code = np.zeros(len(last), np.uint64)
    for back in range(length - 1, -1, -1):
        code = mix(code * np.uint64(0x9E3779B97F4A7C15) + words[last - back])
    return last, code & ~np.uint64(255)


def token_blocks(documents: DataFrame) -> DataFrame:
    """Texts (``doc_id, text, held``) as blocks of word numbers; ``held`` ones aren't learned from.

    ``words`` are a block's distinct words in rising order of their codes.
    """

    def block(held: list[tuple]) -> pa.RecordBatch:
        codes, lengths = np.concatenate([h[2] for h in held]), np.concatenate([h[3] for h in held])
        aside = pa.chunked_array([h[1] for h in held]).combine_chunks()
        words, tokens = np.unique(codes, return_inverse=True)
        learned = ~aside.to_numpy(zero_copy_only=False).astype(bool)
        row = {
            "block": int.from_bytes(os.urandom(7), "little"),
            "doc_ids": pa.chunked_array([h[0] for h in held]).to_pylist(),
            "held": aside.to_pylist(),
            "lengths": _pack(lengths, np.int64),
            "tokens": _pack(tokens, np.int32),
            "words": _pack_rising(words),
            "n_train": int(lengths[learned].sum()),
        }
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.binary(), pa.binary(), pa.binary(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds, strict=True)], list(row))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            for part in in_slices(batch, "text"):
                words = split_words(part.column("text"), NOT_SPACE)
                codes = np.insert(words.code, np.cumsum(words.per_row), END)
                held.append((part.column("doc_id"), part.column("held"), codes, words.per_row + 1))
                count += len(codes)
                if count > BLOCK_TOKENS:
                    yield block(held)
                    held, count = [], 0
        if held:
            yield block(held)

    return documents.mapInArrow(encode, BLOCKS)


def ngram_counts(blocks: DataFrame, parts: int) -> DataFrame:
    """For every block, ``length`` and part, the ``counts`` of its n-grams in all training texts, in order.

    One row of each length and part also has its number of n-grams (``distinct``), and of
    those seen once and twice.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths, words = _unpack(row["lengths"], np.int64), _unpack_rising(row["words"])[_unpack(row["tokens"], np.int32)]
                learned = np.repeat(~np.array(row["held"], bool), lengths)
                for length in range(1, ORDER + 1):
                    last, code = ngrams(words, lengths, length)
                    code, which = np.unique(code, return_inverse=True)
                    seen = np.bincount(which[learned[last]], minlength=len(code))
                    part = ((code >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
                    cut = np.flatnonzero(np.diff(part, prepend=-1))
                    ends = np.append(cut[1:], len(part))
                    pieces = [(_pack_rising(code[a:b]), _pack(seen[a:b], np.int64)) for a, b in zip(cut, ends, strict=False)]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([length] * len(cut), pa.int64()),
                            pa.array(part[cut]),
                            pa.array([row["block"]] * len(cut), pa.int64()),
                            pa.array([p[0] for p in pieces], pa.binary()),
                            pa.array([p[1] for p in pieces], pa.binary()),
                        ],
                        ["length", "part", "block", "codes", "seen"],
                    )

    def add(asked: pa.Table) -> pa.Table:
        codes = [_unpack_rising(c) for c in asked.column("codes").to_pylist()]
        seen = np.concatenate([_unpack(s, np.int64) for s in asked.column("seen").to_pylist()])
        code, which = np.unique(np.concatenate(codes), return_inverse=True)
        total = np.zeros(len(code), np.int64)
        np.add.at(total, which, seen)
        counts = np.split(total[which], np.cumsum([len(c) for c in codes])[:-1])
        rest = [0] * (len(codes) - 1)
        return pa.table(
            {
                "length": asked.column("length"),
                "part": asked.column("part"),
                "block": asked.column("block"),
                "counts": pa.array([_pack(c, np.int64) for c in counts], pa.binary()),
                "distinct": pa.array([int((total > 0).sum()), *rest], pa.int64()),
                "once": pa.array([int((total == 1).sum()), *rest], pa.int64()),
                "twice": pa.array([int((total == 2).sum()), *rest], pa.int64()),
            }
        )

    asked = blocks.select("block", "held", "lengths", "tokens", "words").mapInArrow(ask, "length long, part long, block long, codes binary, seen binary")
    return asked.groupBy("length", "part").applyInArrow(
        add, "length long, part long, block long, counts binary, distinct long, once long, twice long"
    )


def after_history(shorter: np.ndarray, times: np.ndarray, seen: np.ndarray, fresh: float) -> np.ndarray:
    """Probability of a word after a history seen ``seen`` times, ``times`` of them before this word.

    ``shorter`` is its probability after the history without its first word.  The backoff
    weight is the chance that something new follows; it falls with a power of ``seen`` set by
    ``fresh``, the share of n-grams seen only once, as numbers of different words do in text.
    """
    backoff = (1.0 + seen) ** (fresh - 1)
    return (1 - backoff) * times / np.maximum(seen, 1) + backoff * shorter


class Automaton(NamedTuple):
    """States are histories, 0 the empty one; each arc belongs to a state and a word.

    ``arcs`` are the numbers ``state * n_words + word`` in rising order, with the log10
    ``chance`` of the word and the state to which the arc ``leads``.  Every other word takes
    the failure arc of a state to the shorter history ``fails``, at the log10 ``weight``.
    """

    n_words: int
    arcs: np.ndarray
    chance: np.ndarray
    leads: np.ndarray
    fails: np.ndarray
    weight: np.ndarray

    def step(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log10 probability of each word in its state, and the states that follow."""
        gained, arc = np.zeros(len(state)), np.empty(len(state), np.int64)
        left = np.arange(len(state))
        while len(left):
            wanted = state * self.n_words + word[left]
            found = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            missed = self.arcs[found] != wanted
            arc[left[~missed]] = found[~missed]
            left, state = left[missed], state[missed]
            gained[left] += self.weight[state]
            state = self.fails[state]
        return gained + self.chance[arc], self.leads[arc]

    def walk(self, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log10 probability of every text, from one pass from left to right that carries the state.

        A state depends on the last words only, so each stretch of a long text starts these few words earlier.
        """
        pieces = -(-lengths // STRETCH)
        text = np.repeat(np.arange(len(lengths)), pieces)
        begin = (np.cumsum(lengths) - lengths)[text]
        first = begin + STRETCH * (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        stop = np.minimum(first + STRETCH, begin + lengths[text])
        at = np.maximum(first - ORDER + 1, begin)
        longest = np.argsort(at - stop, kind="stable")
        text, first, at, steps = text[longest], first[longest], at[longest], (stop - at)[longest]
        state, total = np.zeros(len(text), np.int64), np.zeros(len(text))
        for step in range(steps[0] if len(steps) else 0):
            walking = np.searchsorted(-steps, -step)
            place = at[:walking] + step
            gained, state = self.step(state[:walking], tokens[place])
            total[:walking] += np.where(place >= first[:walking], gained, 0)
        return np.bincount(text, total, len(lengths))


class Learned(NamedTuple):
    """What all blocks share: tokens and distinct words learned from, the count given to unseen words, and ``fresh`` by length."""

    n_train: int
    distinct: int
    taken: float
    fresh: dict[int, float]


def build_automaton(words: np.ndarray, tokens: np.ndarray, lengths: np.ndarray, counts: list[np.ndarray], learned: Learned) -> Automaton:
    """The part of the automaton that the given texts can reach.

    ``counts`` tells for each length, from one, how often the n-gram that ends at each token was seen.
    """
    n_words = int(tokens.max()) + 1
    arcs, chances, leads, fails, weights = [], [], [], [np.zeros(1, np.int64)], [np.zeros(1)]
    n_states = 1
    for length in range(1, ORDER + 1):
        last, code = ngrams(words, lengths, length)
        if not len(last):
            break
        _, shown, which = np.unique(code, return_index=True, return_inverse=True)
        place = last[shown]
        times = counts[length - 1][place]
        if length == 1:
            source = shorter = np.zeros(len(times), np.int64)
            kept = np.ones(len(times), bool)
            chance = np.where(times > 0, times - learned.taken, learned.taken * learned.distinct) / learned.n_train if learned.n_train else kept.astype(float)
        else:
            history, suffix = number[place - 1], number[place]
            source, shorter, kept = state[history], state[suffix], times > 0
            chance = after_history(chance[suffix], times, seen[history], learned.fresh[length])
        state, seen = shorter, times
        if length < ORDER:
            state = np.where(times > 0, n_states + np.arange(len(times)), shorter)
            fails.append(shorter)
            weights.append((learned.fresh.get(length + 1, 1.0) - 1) * np.log10(1.0 + times))
            n_states += len(times)
            number = np.zeros(len(words), np.int32)
            number[last] = which
        arcs.append(source[kept] * n_words + tokens[place[kept]])
        chances.append(np.log10(chance[kept] + 1e-300))
        leads.append(state[kept])
    joined = np.concatenate(arcs)
    order = np.argsort(joined)
    return Automaton(n_words, joined[order], np.concatenate(chances)[order], np.concatenate(leads)[order], np.concatenate(fails), np.concatenate(weights))


def score_texts(documents: DataFrame) -> DataFrame:
    """Log10 probability of every text; ``documents`` has ``doc_id, text, held``.

    The model learns from all texts that aren't ``held`` (null counts as held).  Returns
    ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``; tokens are the
    words of a text and its end, known ones occur in the training text, and ``base_score``
    is that of single words with one added to each count.  All unseen words count as one
    word.  A null or empty text is its end alone; repeated rows are scored and learned from
    as often as they occur.
    """
    spark = documents.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    documents = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.coalesce("held", F.lit(True)).alias("held")
    )
    path = work_path(spark, "token-blocks")
    token_blocks(documents).write.parquet(path)
    blocks = spark.read.parquet(path)
    n_train = blocks.agg(F.sum("n_train")).first()[0] or 0
    path = work_path(spark, "ngram-counts")
    ngram_counts(blocks, parts).write.parquet(path)
    counts = spark.read.parquet(path)
    found = {r[0]: r[1:] for r in counts.groupBy("length").agg(F.sum("distinct"), F.sum("once"), F.sum("twice")).collect()}
    distinct, once, twice = found.get(1, (0, 0, 0))
    taken = once / (once + 2 * twice) if once and twice else DISCOUNT
    fresh = {length: ones / max(kinds, 1) for length, (kinds, ones, _) in found.items()}
    learned = Learned(n_train, distinct, taken, fresh)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths, tokens = _unpack(row["lengths"], np.int64), _unpack(row["tokens"], np.int32)
                words = _unpack_rising(row["words"])[tokens]
                counts = []
                for length in range(1, ORDER + 1):
                    last, code = ngrams(words, lengths, length)
                    counts.append(np.zeros(len(words), np.int64))
                    if len(last):
                        known = np.concatenate([_unpack(c["counts"], np.int64) for c in row["known"] if c["length"] == length])
                        counts[-1][last] = known[np.unique(code, return_inverse=True)[1]]
                        del known
                    del last, code
                count, total = counts[0], []
                ends = np.cumsum(lengths)
                cuts = np.flatnonzero(np.diff((ends - lengths) // HELD_TOKENS, prepend=-1))
                for first, stop in zip(cuts, [*cuts[1:], len(lengths)], strict=True):
                    texts, held = slice(first, stop), slice(ends[first] - lengths[first], ends[stop - 1])
                    machine = build_automaton(words[held], tokens[held], lengths[texts], [c[held] for c in counts], learned)
                    total.append(machine.walk(tokens[held], lengths[texts]))
                    del machine
                start = np.cumsum(lengths) - lengths
                base = np.log10((count + 1) / (n_train + distinct + 1))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["held"], pa.bool_()),
                        pa.array(lengths),
                        pa.array(np.add.reduceat((count > 0).astype(np.int64), start)),
                        pa.array(np.full(len(lengths), n_train, np.int64)),
                        pa.array(np.add.reduceat(base, start)),
                        pa.array(np.concatenate(total)),
                    ],
                    ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    known = counts.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("length", "part", "counts"))).alias("known"))
    told = blocks.select("block", "doc_ids", "held", "lengths", "tokens", "words").join(known, "block")
    return told.mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def scored_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document of the corpus, learning from six in seven of them."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    return score_texts(documents.select("doc_id", "text", (F.crc32(F.col("doc_id").cast("string")) % 7 == 2).alias("held")))
