"""The prefix trie against a dictionary of prefixes, on chat turns made up for the tests."""
from __future__ import annotations

import random
from hashlib import md5, sha256

import numpy as np
import pytest

from wxcast.llm.conversation_trie import find_close, prefix_nodes, turn_lists

TURNS = "conv_id long, turn long, role string, text string, depth int, turns string"


def expected(rows):
    talks = {}
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            role, text = role or "", text or ""
            order = (turn is not None, turn or 0, md5(f"{len(role)}:{role}{text}".encode()).digest())
            talks.setdefault(conv_id, []).append((order, (role, text)))
    members, ends = {}, {}
    for conv_id, turns in talks.items():
        path = tuple(t for _, t in sorted(turns))
        ends.setdefault(path, []).append(conv_id)
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv_id)
    children, leaves, saved = ({p: 0 for p in members} for _ in range(3))
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, inside in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(inside) - 1) * len(path[-1][1]) if path else 0
    return sorted(
        [
            (
                min(inside),
                len(path),
                min(members[path[:-1]]) if path else None,
                len(inside),
                children[path],
                leaves[path],
                saved[path],
                sha256(",".join(map(str, sorted(ends.get(path, [])))).encode()).hexdigest(),
            )
            for path, inside in members.items()
        ],
        key=str,
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    rows = []
    for conv_id in range(400):
        for turn in range(rng.choice([1, 1, 2, 5, 9])):
            rows.append((conv_id, turn, rng.choice(["user", "bot"]), "é" * rng.randrange(3)))
    rows += [(5000 + i, t, "user", "hello") for i in range(300) for t in range(3)]  # one common conversation
    rows += [(9000, t, "user", "more") for t in range(700)]  # a very long one
    rows += [(9001, None, None, None), (9001, 1, "a", None), (9001, 1, "b", "x"), (9001, 1, "b", "x"), (None, 1, "a", "b")]
    rows += [(-3, 0, "user", "12:x"), (-4, 0, "user1", "2:x")]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("shard_turns", [1, 40, 500_000])
def test_nodes_equal_dictionary_of_prefixes(spark, rows, shard_turns):
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        turns = spark.createDataFrame([(*r, 1, "x") for r in rows], TURNS)
        found = prefix_nodes(turn_lists(turns), shard_turns).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert sorted(map(tuple, found), key=str) == expected(rows)


def test_conversation_without_turns_ends_at_the_root(spark):
    lists = turn_lists(spark.createDataFrame([(2, 0, "user", "abc", 1, "x")], TURNS))
    lists = lists.union(lists.selectExpr("1L", "slice(turns, 1, 0)"))
    root, node = sorted(map(tuple, prefix_nodes(lists).collect()), key=lambda r: r[1])
    assert root[:7] == (1, 0, None, 2, 1, 1, 0) and root[7] == sha256(b"1").hexdigest()
    assert node[:7] == (2, 1, 1, 1, 0, 1, 0)


def test_no_conversations(spark):
    assert prefix_nodes(turn_lists(spark.createDataFrame([], TURNS))).collect() == []


def test_matching_parentheses():
    rng = random.Random(6)
    text = "("
    while text.count("(") < 3000 or text.count("(") > text.count(")"):
        opened = text.count("(") - text.count(")")
        text += "(" if text.count("(") < 3000 and (opened < 2 or rng.random() < 0.52) else ")"
    stack, closes = [], {}
    for i, letter in enumerate(text):
        if letter == "(":
            stack.append(i)
        else:
            closes[stack.pop()] = i
    opens = np.array(sorted(closes))
    excess = np.cumsum([1 if letter == "(" else -1 for letter in text])
    assert find_close(excess, opens).tolist() == [closes[i] for i in opens]
