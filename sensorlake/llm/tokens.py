"""Token ids of whole text columns by a byte-level BPE vocabulary.

A byte-level vocabulary first splits a text into pieces (words with a leading
space, numbers, punctuation, white space) and then encodes each piece by itself.
The split is done here for a whole column with array operations, and each distinct
piece is encoded once by a worker, so common words cost a table lookup.  The ids are
those that ``Tokenizer.encode(text, add_special_tokens=False)`` gives.
"""

from __future__ import annotations

import re
import unicodedata
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from sensorlake.llm.words import mix, span_codes

OTHER, LETTER, NUMBER, SPACE = range(4)
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: English endings that are pieces of their own after an apostrophe.
ENDINGS = ["s", "t", "re", "ve", "m", "ll", "d"]
#: Distinct pieces that a worker remembers before it starts afresh.
REMEMBERED = 1_000_000
#: Pieces encoded at a time; an encoded piece takes a hundred times its own size until its ids are read.
ENCODED_TOGETHER = 1_000


@cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """Kind and 64-bit code of every Unicode character."""
    first = {"L": LETTER, "N": NUMBER}
    kinds = np.fromiter((first.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    kinds[WHITE_SPACE] = SPACE
    return kinds, mix(np.arange(1, 0x110001, dtype=np.uint64))


def piece_starts(chars: np.ndarray, begins: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Where pieces start in texts laid end to end.

    ``begins`` holds the first character of every text that isn't empty, ``whole`` marks
    texts that are one piece.
    """
    kinds, _ = _characters()
    kind = kinds[chars]
    start = np.r_[True, kind[1:] != kind[:-1]]
    start[begins] = True
    text_start = np.zeros(len(chars) + 3, bool)
    text_start[begins] = text_start[len(chars) :] = True
    # The last white space before other text leaves its run; a plain space joins what follows.
    after = np.flatnonzero(start & (kind != SPACE) & ~text_start[: len(chars)])
    after = after[kind[after - 1] == SPACE]
    start[after - 1] = True
    start[after[chars[after - 1] == 32]] = False
    apostrophe = np.flatnonzero(start & (chars == 39))
    padded = np.append(chars, [0, 0, 0])
    for ending in ENDINGS:
        same = ~text_start[apostrophe + 1]
        for i, letter in enumerate(ending, 1):
            same &= padded[apostrophe + i] == ord(letter)
            if i > 1:
                same &= ~text_start[apostrophe + i]
        at = apostrophe[same]
        start[at + 1] = False
        rest = at + 1 + len(ending)
        start[rest[rest < len(chars)]] = True
        apostrophe = apostrophe[~same]
    if whole.any():
        ends = np.append(begins[1:], len(chars))
        for begin, end in zip(begins[whole], ends[whole], strict=True):
            start[begin + 1 : end] = False
    return np.flatnonzero(start)


class PieceTokenizer:
    """Encodes columns of text and remembers the ids of every piece it has met."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(f"({'|'.join(special)})") if special else None
        self._forget()

    def _forget(self) -> None:
        """Pieces met so far: their codes, rising, and where the ids of each begin and end."""
        self.codes = np.zeros(0, np.uint64)
        self.begin = self.end = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, codes: np.ndarray, pieces: list[str]) -> None:
        found = []
        for start in range(0, len(pieces), ENCODED_TOGETHER):
            found += [e.ids for e in self.tokenizer.encode_batch_fast(pieces[start : start + ENCODED_TOGETHER], add_special_tokens=False)]
        end = np.cumsum(np.fromiter(map(len, found), np.int64, len(found))) + len(self.ids)
        begin = np.append(len(self.ids), end[:-1])
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), np.uint32, end[-1] - begin[0]))
        place = np.searchsorted(self.codes, codes)
        self.codes, self.begin, self.end = (
            np.insert(old, place, new) for old, new in ((self.codes, codes), (self.begin, begin), (self.end, end))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has; null is empty."""
        rows, parts, whole = [], [], []
        for row, text in enumerate(texts.to_pylist()):
            if not text:
                continue
            cut = self.special.split(text) if self.special and self.special.search(text) else [text]
            for i, part in enumerate(cut):
                if part:
                    rows.append(row)
                    parts.append(part)
                    whole.append(i % 2 == 1)
        if not parts:
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        joined = "".join(parts)
        chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        begins = np.r_[0, np.cumsum([len(p) for p in parts])[:-1]]
        start = piece_starts(chars, begins, np.array(whole))
        end = np.append(start[1:], len(chars))
        codes, first, piece = np.unique(span_codes(chars, _characters()[1], start, end), return_index=True, return_inverse=True)
        if len(self.codes) > REMEMBERED:
            self._forget()
        new = np.ones(len(codes), bool)
        if len(self.codes):
            new = self.codes[np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)] != codes
        if new.any():
            spans = zip(start[first[new]].tolist(), end[first[new]].tolist(), strict=True)
            self._learn(codes[new], [joined[a:b] for a, b in spans])
        known = np.searchsorted(self.codes, codes)[piece]
        count = self.end[known] - self.begin[known]
        at = np.repeat(self.begin[known] - (np.cumsum(count) - count), count) + np.arange(count.sum())
        row = np.array(rows)[np.searchsorted(begins, start, side="right") - 1]
        return self.ids[at], np.bincount(row, count, len(texts)).astype(np.int64)


@cache
def piece_tokenizer(path: str) -> PieceTokenizer:
    """The tokenizer of a vocabulary file, which keeps what it has met for later tasks."""
    return PieceTokenizer(path)
