"""Words of whole text columns as 64-bit codes, found with array operations.

The operators of this package read texts as UTF-8 bytes from Arrow columns.  A
word is a longest run of bytes of a given set; bytes A-Z count as a-z, and every
byte of a non-ASCII character belongs to words.  Each word becomes one 64-bit
code, so comparing, counting and joining words never builds Python strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Bytes of words that white space ends: all but space and the controls 9 to 13.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False

#: Bytes of words that any other ASCII character ends: digits, letters and non-ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[np.r_[48:58, 65:91, 97:123, 128:256]] = True

#: Bytes of text taken at a time; a longer text is one slice of its own.
SLICE_BYTES = 1 << 20

#: The setting that limits what a task sends to Python at a time, and the limit unless a session sets its own: less than a slice.
BATCH_BYTES, BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch", "512k"

_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_CODES[65:91] = _CODES[97:123]


class Words(NamedTuple):
    """Words in text order: code, row of its text, and first and end byte in the slice."""

    code: np.ndarray
    row: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    per_row: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = (np.full(size, base, np.uint64) for base in (_BASE, _UNBASE))
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def span_codes(symbols: np.ndarray, codes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One code for each span of ``symbols``, made from their entries in ``codes`` and their order.

    Spans rise and don't overlap.  Symbols are taken a slice at a time, so that a very long
    text needs little more memory than its spans do; a span may reach over any number of slices.
    """
    up, down = _powers(SLICE_BYTES)
    found = np.zeros(len(begin), np.uint64)
    for start in range(0, len(symbols), SLICE_BYTES):
        part = codes[symbols[start : start + SLICE_BYTES]]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * up[: len(part)], out=total[1:])
        here = slice(np.searchsorted(end, start, side="right"), np.searchsorted(begin, start + len(part)))
        first, stop = np.maximum(begin[here] - start, 0), np.minimum(end[here] - start, len(part))
        piece = (total[stop] - total[first]) * down[first]
        if len(piece) and begin[here][0] < start:
            piece[:1] *= np.uint64(pow(_BASE, int(start - begin[here][0]), 1 << 64))
        found[here] += piece
    return found


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and where each begins (one more: the end); null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return held[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, inside: np.ndarray) -> Words:
    """The words of every text; ``inside`` tells for each byte whether it belongs to words."""
    data, offsets = text_bytes(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, none, np.zeros(len(texts), np.int64))
    within = inside[data]
    filled = offsets[:-1][np.diff(offsets) > 0]
    first, last = within.copy(), within.copy()
    first[1:] &= ~within[:-1]
    last[:-1] &= ~within[1:]
    first[filled] = within[filled]
    ends = np.append(filled[1:], len(data)) - 1
    last[ends] = within[ends]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    code = mix(span_codes(data, _CODES, begin, end))
    row = np.searchsorted(offsets, begin, side="right") - 1
    return Words(code, row, begin, end, np.bincount(row, minlength=len(texts)))


def runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes and rows of every run of ``length`` words; a shorter text is one run of all its words."""
    code, row = words.code, words.row
    joined, rows = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if len(code) >= length:
        whole = row[: len(row) - length + 1] == row[length - 1 :]
        joined = np.zeros(len(whole), np.uint64)
        for i in range(length):
            joined = joined * np.uint64(_BASE) + code[i : i + len(whole)]
        joined, rows = joined[whole], row[: len(whole)][whole]
    short = np.flatnonzero((words.per_row > 0) & (words.per_row < length))
    if len(short):
        start = np.cumsum(words.per_row) - words.per_row
        tail = np.zeros(len(short), np.uint64)
        for i in range(length - 1):
            more = words.per_row[short] > i
            at = np.minimum(start[short] + i, len(code) - 1)
            tail = np.where(more, tail * np.uint64(_BASE) + code[at], tail)
        tail = tail + words.per_row[short].astype(np.uint64)
        joined, rows = np.append(joined, tail), np.append(rows, short)
        order = np.argsort(rows, kind="stable")
        joined, rows = joined[order], rows[order]
    return mix(joined), rows


def in_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch holding at most ``limit`` bytes of text, or one row."""
    if not batch.num_rows:
        return
    _, offsets = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def map_texts(
    rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | T.StructType
) -> DataFrame:
    """``rows.mapInArrow`` for rows that hold texts, sent to Python half a megabyte at a time.

    By count alone, ten thousand long texts would be held at once, in the executor and in its worker.
    A worker outlives its task, so it gives back the memory that the texts took.
    """
    conf = rows.sparkSession.conf
    conf.set(BATCH_BYTES, conf.get(BATCH_BYTES, BATCH_LIMIT))

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(mapped, schema)


def as_list(values: pa.Array, per_row: np.ndarray) -> pa.Array:
    """A list column of which row i holds the next ``per_row[i]`` values."""
    offsets = np.zeros(len(per_row) + 1, np.int32)
    np.cumsum(per_row, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), values)


def split_texts(texts: list[str], inside: np.ndarray) -> Words:
    """As ``split_words`` for any number of texts, with the memory of one slice at a time."""
    found, row, byte = [], 0, 0
    for part in in_slices(pa.record_batch([pa.array(texts, pa.string())], ["text"]), "text"):
        words = split_words(part.column("text"), inside)
        found.append(words._replace(row=words.row + row, begin=words.begin + byte, end=words.end + byte))
        row += part.num_rows
        byte += len(text_bytes(part.column("text"))[0])
    return Words(*(np.concatenate(x) for x in zip(*found, strict=True))) if found else split_words(pa.array([], pa.string()), inside)
