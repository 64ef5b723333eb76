"""The prefix trie against one built turn by turn, on made-up conversations with odd rows."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

from sensorlake.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def _conversations() -> list[tuple]:
    """Turns of a few families: many equal openings, ties, repeated rows, nulls, and one long conversation."""
    rng = random.Random(4)
    rows = []
    for conv in [*range(70), 95, 96, 121]:
        for turn in range(rng.randint(1, 5)):
            rows.append((conv, turn, rng.choice(["user", "user", None]), rng.choice(["a b", "a  b c", "", None, "é\x0bx"]), "x"))
    rows += [(40, None, "system", "first", "x"), (41, 2, "user", "tie", "x"), (41, 2, "assistant", "tie", "x"), rows[3], rows[3], (None, 0, "user", "lost", "x")]
    return rows + [(130, turn, "user", f"turn {turn % 7}", "x") for turn in range(300)]


def _rebuilt(rows: list[tuple]) -> dict[int, list[tuple]]:
    own = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, (role or "").encode(), (text or "").encode()))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    taken = {c: crc32(str(c).encode()) % 4 for c in own}
    return {c: own.get(c - c % 20, [])[: taken[c]] + own[c][taken[c] :] for c in own}


def _expected(rows: list[tuple]) -> list[tuple]:
    rebuilt = _rebuilt(rows)
    members = defaultdict(list)
    for conv, turns in sorted(rebuilt.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children, leaves, saved = (defaultdict(int) for _ in range(3))
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1].split()) if node else 0
    found = []
    for node, own in members.items():
        ends = ",".join(str(c) for c in own if len(rebuilt[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        found.append((own[0], len(node), parent, len(own), children[node], leaves[node], saved[node], sha256(ends.encode()).hexdigest()))
    return found


def _found(spark, rows: list[tuple], folder) -> list[tuple]:
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{folder}/{len(rows)}/conversations.parquet")
    return [tuple(r) for r in trie.shared_openings(spark, f"{folder}/{len(rows)}").collect()]


def test_nodes_equal_those_of_a_plain_trie(spark, tmp_path):
    rows = _conversations()
    expected = _expected(rows)
    assert any(depth == 0 and ends != sha256(b"").hexdigest() for _, depth, *_, ends in expected)
    assert sorted(_found(spark, rows, tmp_path), key=repr) == sorted(expected, key=repr)


def test_no_conversations(spark, tmp_path):
    assert _found(spark, [], tmp_path) == []
    assert _found(spark, [(1, 0, "user", "a", "x")], tmp_path)


def test_long_lists_of_ids_are_hashed_in_parts(spark):
    ends = spark.range(30_000).selectExpr("named_struct('a', id % 3 - 1, 'b', 0L) AS node", "id AS conv_id").repartition(5)
    found = {r.node.a: r.ends_sha256 for r in trie.listed_ids(ends).collect()}
    assert found == {i: sha256(",".join(str(c) for c in range(30_000) if c % 3 - 1 == i).encode()).hexdigest() for i in (-1, 0, 1)}
