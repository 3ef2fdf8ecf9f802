"""The prefix tree of conversations against a plain one built from made-up chats."""

from __future__ import annotations

import hashlib
import random

import pytest

from spendlens.llm import conversation_trie
from spendlens.llm.conversation_trie import prefix_trie, turn_sequences

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def expected(chats: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for i, turns in chats.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(i)
    children = {node: 0 for node in members}
    leaves, saved = dict(children), dict(children)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(ids) - 1) * len(node[-1][1]) if node else 0
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return {
        (min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children[node], leaves[node], saved[node], digest(i for i in ids if len(chats[i]) == len(node)))
        for node, ids in members.items()
    }


@pytest.fixture(scope="module")
def chats():
    """Made-up chats: many share their first turns, some are equal, one is long."""
    chance = random.Random(8)
    turn = lambda n: (chance.choice(["user", "assistant", ""]), f"é{chance.randrange(n)}" * chance.randint(0, 2))
    common = [turn(3) for _ in range(20)]
    out = {}
    for i in range(400):
        kind = chance.random()
        if kind < 0.35:
            out[i * 7] = common[: chance.randint(1, 20)] + [turn(3) for _ in range(chance.randint(0, 3))]
        elif kind < 0.65:
            out[i * 7] = common[:5]
        else:
            out[i * 7] = [turn(2) for _ in range(chance.randint(1, 6))]
    out[5] = [turn(4) for _ in range(150)]
    out[6] = out[5][:130] + [("user", "x" * 100_000)]
    return out


@pytest.mark.parametrize("shard_turns", [100, 900, 10**6])
def test_trie_equals_plain_one(spark, chats, shard_turns, monkeypatch):
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", shard_turns)
    rows = [(i, turn, role or None, text or None, 1) for i, turns in chats.items() for turn, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    found = list(map(tuple, prefix_trie(turn_sequences(spark.createDataFrame(rows, SCHEMA))).collect()))
    assert len(found) == len(set(found))
    assert set(found) == expected(chats)


def test_odd_turns(spark):
    rows = [(1, 2, "user", "b", 0), (1, None, "user", "a", 0), (None, 1, "user", "lost", 0), (2, 1, None, "a", 0), (2, 1, "user", "a", 0), (2, 1, "user", "a", 0)]
    chats = {1: [("user", "a"), ("user", "b")], 2: [("", "a"), ("user", "a"), ("user", "a")]}
    assert set(map(tuple, prefix_trie(turn_sequences(spark.createDataFrame(rows, SCHEMA))).collect())) == expected(chats)


def test_conversations_without_turns(spark):
    sequences = turn_sequences(spark.createDataFrame([(3, 1, "user", "a", 0), (4, 1, "user", "b", 0)], SCHEMA))
    empty = sequences.selectExpr("conv_id", "slice(turns, 1, 0) AS turns")
    assert set(map(tuple, prefix_trie(empty).collect())) == expected({3: [], 4: []})
    assert prefix_trie(sequences.limit(0)).count() == 0
