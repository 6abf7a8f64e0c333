"""The prefix trie against one made from all prefixes at once, on made-up turns."""

from __future__ import annotations

import hashlib
import random

import pytest

from epipanel.llm.conversation_trie import RadixTree, conversation_trie


def all_nodes(conversations):
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = set()
    for prefix, convs in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        parents = {p[:-1] for p in below if p != prefix}
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(prefix))
        rows.add((
            min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs),
            sum(p[:-1] == prefix for p in below if p), sum(p not in parents for p in below), saved,
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


@pytest.mark.parametrize("piece_rows", [1, 7, 50_000])
def test_nodes_equal_those_of_all_prefixes(spark, piece_rows):
    draw = random.Random(piece_rows)
    texts = ["hi", "yo", "été", None]
    conversations = {
        # A third of the conversations are the same; others have up to 40 turns, or none.
        conv: [(draw.choice("ua"), draw.choice(texts)) for _ in range(draw.choice([0, 1, 2, 3, 40]))] if conv % 3 else [("u", "hi")] * 2
        for conv in range(90)
    }
    turns = [(conv, at or None, role, text, 0) for conv, rows in conversations.items() for at, (role, text) in enumerate(rows)]
    draw.shuffle(turns)
    turns = spark.createDataFrame([*turns, (None, 1, "u", "no id", 0)], "conv_id int, turn int, role string, text string, n_convs int")
    ids = spark.createDataFrame([(conv,) for conv in conversations], "conv_id int")
    found = conversation_trie(turns, ids, piece_rows).collect()
    want = all_nodes({conv: [(role, text or "") for role, text in rows] for conv, rows in conversations.items()})
    assert len(found) == len(want) and set(map(tuple, found)) == want
    assert conversation_trie(turns.limit(0)).count() == 0


def test_radix_nodes_grow_and_split():
    tree = RadixTree()
    keys = [bytes([a, b]) * 3 for a in range(0, 256, 5) for b in range(0, 256, 3)] + [b"", b"\0", b"\0\0\0"]
    for key in keys + keys[:9]:
        tree.insert(key, key)
    found, todo = [], [(tree.root, b"")]
    while todo:
        node, path = todo.pop()
        path += node.edge
        assert node.value in (None, path)
        found += [path] if node.value is not None else []
        todo += [(child, path) for child in node.children()]
    assert sorted(found) == sorted(keys)
