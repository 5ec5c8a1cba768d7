"""The trie of conversation prefixes: how many conversations share each beginning.

Training on conversations one by one repeats the tokens of every beginning
that several of them share.  The trie has a node for each distinct beginning
and tells what sharing it would save.

Distinct conversations are sorted by their turns and dealt out in ranges.  A
worker takes its range in runs of bounded length.  Turns become small numbers,
and each run becomes a ternary search tree: its sequences are inserted from
the middle outwards, which keeps the search among siblings balanced, and one
pass from the last node to the first adds up what lies below each node.  Only
beginnings that reach across the border of two runs occur in both.  They are
counted so that their parts add up, and are merged at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.operators.reuse import materialize

# Ids that are written into one piece of text at a time.
CHUNK = 4096

NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, node string, parent string"
)


class TernaryTree:
    """A ternary search tree over sequences of numbers.

    Node 0 is the root, the empty sequence.  ``lower`` and ``higher`` lead to
    siblings, ``first`` to the first child inserted, ``up`` to the parent,
    which always has a smaller number; 0 stands for none.
    """

    def __init__(self):
        self.turn, self.depth = [-1], [0]
        self.lower, self.higher, self.first, self.up = [0], [0], [0], [0]

    def insert(self, sequence: list[int]) -> int:
        """Adds ``sequence`` and returns the node at which it ends."""
        node = 0
        for turn in sequence:
            at, links, owner = self.first[node], self.first, node
            while at and self.turn[at] != turn:
                links, owner = (self.lower if turn < self.turn[at] else self.higher), at
                at = links[at]
            if not at:
                at = links[owner] = len(self.turn)
                self.turn.append(turn)
                self.depth.append(self.depth[node] + 1)
                self.up.append(node)
                for new in self.lower, self.higher, self.first:
                    new.append(0)
            node = at
        return node


def _middles(n: int) -> Iterator[int]:
    """``0..n-1``, each middle before the halves on both sides of it."""
    ranges = [(0, n)]
    while ranges:
        low, high = ranges.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(middle + 1, high), (low, middle)]


def _shared(a: list[str] | None, b: list[str] | None) -> int:
    """How many turns two sequences have in common at their start; -1 if one is missing."""
    if a is None or b is None:
        return -1
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _prefix_names(sequence: list[str], most: int) -> list[str]:
    """A name for each beginning of ``sequence`` of up to ``most`` turns."""
    running = hashlib.sha256()
    names = [running.hexdigest()]
    for turn in sequence[:most]:
        running.update(turn.encode())
        names.append(running.hexdigest())
    return names


def trie_nodes(run: list[dict], before: list[str] | None, after: list[str] | None) -> list[tuple]:
    """The nodes of a sorted run of distinct sequences, between the sequences ``before`` and ``after`` it.

    A node that a neighbouring run has too gets a name, and only its first run
    counts its text, and the node as a child.
    """
    keys = [row["keys"] for row in run]
    numbers = {key: i for i, key in enumerate(sorted(set(chain.from_iterable(keys))))}
    tree, ends = TernaryTree(), [0] * len(run)
    for i in _middles(len(run)):
        ends[i] = tree.insert([numbers[key] for key in keys[i]])

    size = len(tree.turn)
    chars, least, members, digests = [0] * size, [None] * size, [0] * size, [None] * size
    for end, row in zip(ends, run):
        members[end], least[end], digests[end] = row["n"], row["conv_id"], row["ends_sha256"]
        for length in reversed(row["chars"]):
            chars[end] = length
            end = tree.up[end]
    names, old = [None] * size, [False] * size
    for end, sequence, other in ((ends[0], keys[0], before), (ends[-1], keys[-1], after)):
        common = _shared(sequence, other)
        path = _prefix_names(sequence, max(common, 0))
        while True:
            if tree.depth[end] <= common:
                names[end] = path[tree.depth[end]]
                old[end] |= other is before
            if not end:
                break
            end = tree.up[end]

    children, leaves, saved = [0] * size, [0] * size, [0] * size
    goes_on = ends[-1] if after is not None and _shared(keys[-1], after) == len(keys[-1]) else -1
    for node in range(size - 1, -1, -1):
        if not tree.first[node] and node != goes_on:
            leaves[node] = 1
        saved[node] += (members[node] - (not old[node])) * chars[node]
        if node:
            up = tree.up[node]
            members[up] += members[node]
            leaves[up] += leaves[node]
            saved[up] += saved[node]
            children[up] += not old[node]
            least[up] = least[node] if least[up] is None else min(least[up], least[node])
    up = tree.up
    parent = [least[up[i]] if i and not names[up[i]] else None for i in range(size)]
    above = [names[up[i]] if i else None for i in range(size)]
    return list(zip(least, tree.depth, parent, members, children, leaves, saved, digests, names, above))


def _build(edges: dict[int, tuple]):
    """Turns sorted partitions into trie nodes; ``edges`` has the sequences next to each."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in NODES.split(", ")]
        nodes = lambda *run: pa.RecordBatch.from_arrays(
            [pa.array(c, pa.string() if i > 6 else pa.int64()) for i, c in enumerate(zip(*trie_nodes(*run)))], names
        )
        waiting, before = None, None
        for batch in batches:
            rows = batch.to_pylist()
            if not rows:
                continue
            if waiting is None:
                before = edges[rows[0]["range"]][0]
            else:
                yield nodes(waiting, before, rows[0]["keys"])
                before = waiting[-1]["keys"]
            waiting = rows
        if waiting:
            yield nodes(waiting, before, edges[waiting[0]["range"]][1])

    return build


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each sequence's ids, whose pieces of text follow one another."""
    current, running = None, None
    emit = lambda: pa.RecordBatch.from_pydict({"sequence": [current], "ends_sha256": [running.hexdigest()]})
    for batch in batches:
        for sequence, ids in zip(batch.column("sequence").to_pylist(), batch.column("ids").to_pylist()):
            if sequence == current:
                running.update(b",")
            else:
                if running:
                    yield emit()
                current, running = sequence, hashlib.sha256()
            running.update(ids.encode())
    if running:
        yield emit()


def _distinct_sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """A row per distinct sequence of turns: its keys and lengths, members and the hash of their ids."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    key = F.sha2(F.concat_ws(":", F.length(role), role, text), 256)
    # 128 bits in 22 characters.
    key = F.substring(F.base64(F.unhex(F.substring(key, 1, 32))), 1, 22)
    turn = F.struct("turn", key.alias("key"), F.length(text).cast("long").alias("chars"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"))
        rows = rows.unionByName(ids, allowMissingColumns=True)
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    whole = whole.select("conv_id", F.col("turns.key").alias("keys"), F.col("turns.chars").alias("chars"))
    whole = materialize(whole.withColumn("sequence", F.sha2(F.array_join("keys", ""), 256)))

    sequences = whole.groupBy("sequence").agg(
        F.min_by(F.struct("keys", "chars"), "conv_id").alias("one"), F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n")
    )
    # Many conversations can be equal: their ids are joined in pieces first, then only hashed in order.
    chunk = F.floor(F.col("conv_id") / CHUNK)
    pieces = whole.groupBy("sequence", chunk.alias("chunk")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    pieces = pieces.select("sequence", "chunk", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
    pieces = pieces.repartition("sequence").sortWithinPartitions("sequence", "chunk").select("sequence", "ids")
    hashes = pieces.mapInArrow(_hash_lists, "sequence string, ends_sha256 string")
    return sequences.join(hashes, "sequence").select("one.keys", "one.chars", "conv_id", "n", "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each distinct beginning of the conversations in ``turns``, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a conversation
    is its rows in the order of ``turn``, null first, and equal turns in an
    order that reruns repeat.  Null roles and texts count as empty, repeated
    rows as repeated turns, and rows without ``conv_id`` belong to none.
    ``conversations`` may list more ids, of conversations without turns.
    Without any conversation there is no node.  A conversation's turns, at
    some 40 bytes each, must fit a worker; the number of equal or similar
    conversations is not bounded.

    Members of a node are the conversations that begin with it.  Returns
    ``conv_id`` (the least member), ``depth`` (turns), ``parent_conv_id``,
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes without
    children from here down), ``saved_tokens`` (characters saved from here
    down if members shared each text) and ``ends_sha256`` (hash of the ids of
    members that end here, in order, joined by commas).
    """
    sequences = _distinct_sequences(turns, conversations)
    ordered = sequences.repartitionByRange("keys").sortWithinPartitions("keys")
    ordered = materialize(ordered.withColumn("range", F.spark_partition_id()))
    # Two sequences for each partition.
    edges = ordered.groupBy("range").agg(F.min("keys").alias("low"), F.max("keys").alias("high")).orderBy("range").collect()
    neighbours = {
        row.range: (edges[i - 1].high if i else None, edges[i + 1].low if i + 1 < len(edges) else None)
        for i, row in enumerate(edges)
    }
    nodes = materialize(ordered.mapInArrow(_build(neighbours), NODES))

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = nodes.where("node is not null").groupBy("node", "depth", "parent").agg(
        F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256")
    )
    merged = materialize(merged)
    every = nodes.where("node is null").unionByName(merged, allowMissingColumns=True)
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("merged_parent"))
    return every.join(parents, "parent", "left").select(
        "conv_id",
        "depth",
        F.coalesce("parent_conv_id", "merged_parent").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
