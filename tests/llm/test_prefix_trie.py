"""The trie of conversations against one built turn by turn, on chat turns made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from logalerts.llm import prefix_trie


def _plain(conversations: dict[int, tuple]) -> dict:
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    children, below, nodes = defaultdict(list), {}, {}
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    for prefix in sorted(members, key=len, reverse=True):
        inner = [below[c] for c in children[prefix]]
        saved = (len(members[prefix]) - 1) * len(prefix[-1][1]) if prefix else 0
        below[prefix] = (sum(i[0] for i in inner) or 1, saved + sum(i[1] for i in inner))
        ends = ",".join(str(c) for c in sorted(members[prefix]) if conversations[c] == prefix)
        nodes[min(members[prefix]), len(prefix)] = (
            min(members[prefix[:-1]]) if prefix else None, len(members[prefix]), len(children[prefix]),
            *below[prefix], hashlib.sha256(ends.encode()).hexdigest())
    return nodes


@pytest.mark.parametrize("most_turns", [100_000, 60, 1])
def test_nodes_equal_those_of_a_plain_trie(spark, most_turns):
    pick = random.Random(4)
    texts = ["", "a", "b|", "é" * 3, "long " * 9]
    made = {c: tuple((pick.choice(["user", ""]), pick.choice(texts)) for _ in range(pick.randrange(5))) for c in range(-5, 150)}
    made |= {c: made[7] + (("user", "same"),) * 6 for c in range(200, 240)}
    rows = [(c, n or None, role or None, text or None, 0) for c, turns in made.items() for n, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "x", 0)], "conv_id long, turn int, role string, text string, path int")
    ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
    got = prefix_trie.trie_report(turns, ids, most_turns).collect()
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in got} == _plain(made) and len(got) == len(_plain(made))


def test_a_table_without_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie.trie_report(none).collect() == []
