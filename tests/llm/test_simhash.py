"""SimHash groups against all pairs of fingerprints counted anew."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sensorlake.llm import simhash


def _fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    codes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(c >> b & 1 for c in codes) > len(codes))


def _smallest_reachable(ids: list[int], prints: list[int]) -> dict[int, int]:
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for i, a in zip(ids, prints, strict=True):
            low = min(group[j] for j, b in zip(ids, prints, strict=True) if (a ^ b).bit_count() <= 3)
            changed |= low < group[i]
            group[i] = min(group[i], low)
    return group


def _texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["".join(rng.choices("aeiorstnlé", k=rng.randint(2, 8))) for _ in range(400)]
    texts = [None, "", " \t\n", "One", "one ", "one two", "ONE  two", "one two three", "one two four"]
    for _ in range(12):
        base = rng.choices(words, k=250)
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    return texts


def test_groups_equal_those_of_all_pairs(spark):
    texts = _texts()
    prints = [_fingerprint(t) for t in texts]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, texts[-1], "x"), (3, "One", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(4)
    found = simhash.near_duplicates(documents).collect()
    group = _smallest_reachable(list(range(len(texts))), prints)
    assert len(set(group.values())) > 10 and len(set(prints)) > len(set(group.values())) + 20
    expected = [(i, f"{prints[i]:016x}", group[i]) for i in [*range(len(texts)), 3]] + [(None, f"{prints[-1]:016x}", None)]
    assert sorted((tuple(r) for r in found), key=repr) == sorted(expected, key=repr)


def test_close_fingerprints_are_filed_together():
    rng = np.random.default_rng(1)
    one = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    flips = [rng.permutation(64)[:3].astype(np.uint64) for _ in one]
    other = one ^ np.array([np.bitwise_or.reduce(np.uint64(1) << f) for f in flips])
    keys, owners = simhash.filing_keys(np.r_[one, other])
    held = [set() for _ in range(6000)]
    for key, owner in zip(keys.tolist(), owners.tolist(), strict=True):
        held[owner].add(key)
    assert all(held[i] & held[i + 3000] for i in range(3000))
    assert max(map(len, held)) <= 48


def test_large_group_is_connected_by_few_links():
    rng = np.random.default_rng(2)
    chain = np.bitwise_xor.accumulate(np.uint64(1) << np.arange(60, dtype=np.uint64))
    prints = np.r_[chain, rng.integers(0, 1 << 63, 40, dtype=np.uint64)]
    a, b = simhash.links(np.zeros(100, np.uint64), prints)
    assert len(a) == 59 and set(a) | set(b) == set(range(60))


def test_long_texts_are_read_in_blocks(monkeypatch):
    text = " ".join(t or "" for t in _texts())[:20_000]
    monkeypatch.setattr(simhash, "BLOCK_BYTES", 50)
    assert simhash.fingerprint(text.encode()) == _fingerprint(text)
    assert simhash.fingerprint(b"a" + b" " * 200 + b"b") == _fingerprint("a b")


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(none).count() == 0
    assert simhash.near_duplicates(none.union(spark.range(1).select("id", F.lit(None)))).first().component_id == 0
