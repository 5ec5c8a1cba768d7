"""The trie of conversation prefixes against one built from plain lists."""

import hashlib
import random
from collections import defaultdict

import pytest

from deskpulse.llm.prefix_trie import TernaryTree, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def expected(conversations):
    """Nodes from ``{id: ((role, text), ...)}``."""
    members, children = defaultdict(list), defaultdict(list)
    for number, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(number)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        inside = members[node]
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(inside) - 1) * (len(node[-1][1]) if node else 0) + sum(saved[c] for c in children[node])
        ends = ",".join(str(i) for i in sorted(inside) if len(conversations[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.add((min(inside), len(node), parent, len(inside), len(children[node]), leaves[node], saved[node], digest))
    return rows


# Few different turns, so that beginnings are shared; one-row batches put a border between any two sequences.
@pytest.mark.parametrize("batch", [1, 3, 10_000])
def test_equals_a_trie_of_lists(spark, frame, batch):
    rng = random.Random(batch)
    turns = [("user", "a"), ("user", "bcd"), ("assistant", "a"), ("", ""), ("user", "é🙂")]
    made = {i * 5000: tuple(rng.choices(turns, [9, 3, 1, 1, 1], k=rng.randrange(6))) for i in range(150)}
    rows = [(i, t, role or None, text or None, "x") for i, c in made.items() for t, (role, text) in enumerate(c)]
    rng.shuffle(rows)
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(name, batch)
    try:
        got = prefix_trie(frame(rows, SCHEMA), frame([(i,) for i in made], "conv_id long")).collect()
    finally:
        spark.conf.unset(name)
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == expected(made)


def test_odd_rows(frame):
    rows = [(1, None, "user", "first", ""), (1, 0, "user", "second", ""), (1, 0, "user", "second", ""), (None, 0, "user", "lost", "")]
    got = prefix_trie(frame(rows, SCHEMA)).collect()
    assert set(map(tuple, got)) == expected({1: (("user", "first"), ("user", "second"), ("user", "second"))})
    assert prefix_trie(frame([], SCHEMA)).collect() == []


def test_role_and_text_do_not_run_together(frame):
    rows = [(1, 0, "a", ":b", ""), (2, 0, "a:", "b", "")]
    assert max(row.n_children for row in prefix_trie(frame(rows, SCHEMA)).collect()) == 2


def test_long_sequences_and_many_siblings():
    tree = TernaryTree()
    ends = [tree.insert([i] * 50) for i in (2, 1, 3, 0, 4)]
    assert [tree.depth[e] for e in ends] == [50] * 5
    assert len(tree.turn) == 251 and tree.insert([3] * 50) == ends[2]
