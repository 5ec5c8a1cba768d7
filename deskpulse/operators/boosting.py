"""Gradient-boosted trees for wide, mostly empty feature vectors.

MLlib's own fit goes through every feature of every row at each level of a
tree.  Text features are nearly all zero, so this one keeps and adds up only the
entries that are not.  Each level is one Spark job: tasks sum weights and
residuals per feature interval over their rows, and the driver, which gets one
such table per task, picks the splits.  The trees follow MLlib's rules
(variance gain, logistic loss, the first tree fitted to the labels) and end in
an ordinary ``GBTClassificationModel``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.operators.reuse import materialize

# Rows of a block: their places in it fit into 16 bits.
BLOCK_ROWS = 1 << 16
# Feature values are told apart in steps of this size when split points are chosen.
STEPS = 256
# Every task sends its sums to the driver, so their number is bounded.
MOST_TASKS = 200


@dataclass
class Block:
    """Rows of the fit, their non-zero entries ordered by cell: the feature and the interval that the value lies in."""

    row: np.ndarray  # row of each entry
    ends: np.ndarray  # where the entries of each cell start; the last value is their number
    label: np.ndarray  # -1 or 1
    weight: np.ndarray
    held_out: np.ndarray
    margin: np.ndarray  # prediction of the trees so far


@dataclass
class Tree:
    """Nodes are numbered from 1, the children of ``i`` being ``2 * i`` and ``2 * i + 1``; rows of a leaf go on to the left."""

    splits: dict[int, tuple[int, int]]  # cells whose rows go to the right, end exclusive
    values: np.ndarray  # by node
    weights: np.ndarray  # of the rows in each node
    gains: np.ndarray


def split_points(rows: DataFrame, bins: int) -> np.ndarray:
    """Values at which features are split, as ``feature << 32 | step``, in order.

    Zero is one for each feature.  Others part its non-zero values into equally
    frequent intervals.  All rows are counted.
    """
    entries = rows.select(F.explode(F.arrays_zip("place", "step")).alias("e")).select("e.*").where("step > 0")
    counts = entries.groupBy("place", "step").count().orderBy("place", "step").toArrow()
    place, step, count = (c.to_numpy() for c in counts.columns)
    found = []
    for first, last in zip(*(np.searchsorted(place, np.unique(place), side) for side in ("left", "right"))):
        inner = step[first : last - 1]
        if len(inner) > bins - 2:
            upto = np.cumsum(count[first:last])
            inner = inner[np.unique(np.searchsorted(upto[:-2], upto[-1] * np.arange(1, bins - 1) / (bins - 1)))]
        found.append((np.int64(place[first]) << 32) + np.append(0, inner))
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    waiting, n = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(start, BLOCK_ROWS)
            if n + part.num_rows > BLOCK_ROWS:
                yield pa.Table.from_batches(waiting).combine_chunks()
                waiting, n = [], 0
            waiting.append(part)
            n += part.num_rows
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks()


def _blocks(cuts: np.ndarray):
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _grouped(batches):
            place, step = (pc.list_flatten(table[c]).to_numpy().astype(np.int64) for c in ("place", "step"))
            row = np.repeat(np.arange(table.num_rows), pc.list_value_length(table["place"]).to_numpy())
            filled = step > 0
            cell = np.searchsorted(cuts, (place[filled] << 32) + step[filled]) - 1
            ends = np.append(0, np.cumsum(np.bincount(cell, minlength=len(cuts))))
            parts = [row[filled][np.argsort(cell, kind="stable")].astype(np.uint16), ends.astype(np.int32)]
            parts += [table[c].to_numpy().astype(np.float64) for c in ("label", "weight", "held_out")]
            yield pa.RecordBatch.from_arrays([pa.array([p.tobytes()], pa.binary()) for p in parts],
                                             names=["row", "ends", "label", "weight", "held_out"])

    return make


def _block(stored) -> Block:
    row, ends = np.frombuffer(stored["row"], np.uint16), np.frombuffer(stored["ends"], np.int32)
    label, weight, held_out = (np.frombuffer(stored[c], np.float64) for c in ("label", "weight", "held_out"))
    return Block(row, ends, 2 * label - 1, weight, held_out > 0, np.zeros(len(label)))


def _nodes(block: Block, splits: dict[int, tuple[int, int]], depth: int) -> np.ndarray:
    """Node of each row at ``depth``."""
    node = np.ones(len(block.label), np.int16)
    for level in range(depth):
        node *= 2
        step = np.zeros(len(node), bool)
        for parent in range(1 << level, 2 << level):
            if parent in splits:
                low, high = splits[parent]
                right = np.zeros(len(node), bool)
                right[block.row[block.ends[low] : block.ends[high]]] = True
                step |= right & (node == 2 * parent)
        node += step
    return node


def _advance(block: Block, trees: list[Tree], shares: list[float], depth: int) -> Block:
    """``block`` with the predictions of further trees added."""
    margin = block.margin.copy()
    for tree, share in zip(trees, shares):
        margin += share * tree.values[_nodes(block, tree.splits, depth)]
    return replace(block, margin=margin)


def _sums(block: Block, first: bool, splits: dict[int, tuple[int, int]], level: int, wanted: list[int]) -> np.ndarray:
    """Weights and weighted residuals of the nodes ``wanted``: per cell, then in all."""
    residual = block.label if first else 4 * block.label / (1 + np.exp(2 * block.label * block.margin))
    # A complex number holds both figures of a row, so that its entries fetch them at once.
    figures = np.where(block.held_out, 0, block.weight * (1 + 1j * residual))
    node, row = _nodes(block, splits, level), block.row.astype(np.intp)
    sums = np.zeros((len(wanted), len(block.ends)), complex)
    for total, own in zip(sums, wanted):
        rows, ends = row, block.ends
        if level:
            used = np.flatnonzero((node == own)[row])
            rows, ends = row[used], np.searchsorted(used, ends)
        total[-1] = figures[node == own].sum()
        filled = np.flatnonzero(np.diff(ends))
        if len(filled):
            total[filled] = np.add.reduceat(figures[rows], ends[filled])
    return np.array([sums.real, sums.imag])


def _held_out_loss(block: Block) -> np.ndarray:
    """Weighted logistic loss of the held-out rows, and their weight."""
    out = block.held_out
    loss = 2 * np.logaddexp(0, -2 * block.label[out] * block.margin[out])
    return np.array([(block.weight[out] * loss).sum(), block.weight[out].sum()])


def _best_split(sums: np.ndarray, ends: np.ndarray, least: float) -> tuple[float, int]:
    """Gain and first cell to the right of the best split of a node; ``ends`` tells where each cell's feature ends."""
    upto = np.append(np.zeros((2, 1)), np.cumsum(sums[:, :-1], axis=1), axis=1)
    (weight, total), (right_weight, right) = sums[:, -1], upto[:, ends] - upto[:, :-1]
    left_weight, left = weight - right_weight, total - right
    allowed = (right_weight > least) & (left_weight > least)
    if not allowed.any():
        return 0.0, 0
    gain = np.full(len(ends), -np.inf)
    gain[allowed] = (right[allowed] ** 2 / right_weight[allowed] + left[allowed] ** 2 / left_weight[allowed]) - total**2 / weight
    best = int(gain.argmax())
    return float(gain[best] / weight), best


class SparseGBTClassifier(GBTClassifier):
    """``GBTClassifier`` for features that are never negative and mostly zero.

    Rows that the validation column marks are kept out of the trees.  Boosting
    ends once ``patience`` rounds in a row did not lower their loss; the loss
    after each round is then in ``validation_loss``.  The model holds all rounds
    fitted.
    """

    def __init__(self, patience: int, **params):
        super().__init__(**params)
        self.patience = patience
        self.validation_loss: list[float] = []

    def _fit(self, dataset: DataFrame) -> GBTClassificationModel:
        vector = F.unwrap_udt(self.getFeaturesCol())
        place = F.coalesce(vector["indices"], F.sequence(F.lit(0), F.size(vector["values"]) - 1))
        rows = dataset.select(
            place.alias("place"), F.transform(vector["values"], lambda v: F.ceil(v * STEPS)).alias("step"),
            F.col(self.getLabelCol()).alias("label"), F.col(self.getWeightCol()).alias("weight"),
            F.col(self.getValidationIndicatorCol()).cast("double").alias("held_out"),
        )
        cuts = split_points(rows, self.getMaxBins())
        # Hundreds of jobs follow: none should carry the plan that made the features.
        stored = materialize(rows.mapInArrow(_blocks(cuts), "row binary, ends binary, label binary, weight binary, held_out binary"))
        tasks = min(dataset.sparkSession.sparkContext.defaultParallelism, MOST_TASKS)
        blocks = stored.rdd.coalesce(tasks).map(_block).persist(StorageLevel.MEMORY_AND_DISK)
        trees = self._boost(blocks, cuts)
        blocks.unpersist()
        width = dataset.select(F.coalesce(vector["size"], F.size(vector["values"]))).first()[0]
        return self._copyValues(self._model(dataset, trees, cuts, width))

    def _share(self, i: int) -> float:
        return self.getStepSize() if i else 1.0

    def _boost(self, blocks: RDD, cuts: np.ndarray) -> list[Tree]:
        depth, every = self.getMaxDepth(), self.getCheckpointInterval()
        ends = np.searchsorted(cuts >> 32, cuts >> 32, side="right")
        least = blocks.map(lambda b: b.weight.min()).min() / 2
        trees: list[Tree] = []
        losses: list[float] = []
        state, known = blocks, 0

        def total(make, with_loss: bool = False):
            """Sum of ``make`` over all blocks as the trees so far leave them, in the order of the tasks."""
            new, shares = trees[known:], [self._share(i) for i in range(known, len(trees))]

            def run(part):
                sums, loss = 0, np.zeros(2)
                for block in part:
                    block = _advance(block, new, shares, depth)
                    sums = sums + make(block)
                    loss = loss + (_held_out_loss(block) if with_loss else 0)
                yield sums, loss

            found = state.mapPartitions(run).collect()
            return sum(s for s, _ in found), sum(l for _, l in found)

        while True:
            if len(trees) - known >= every:
                # Predictions are stored anew from the rows themselves, so the lineage stays short.
                done, shares, before = list(trees), [self._share(i) for i in range(len(trees))], state
                state = blocks.map(lambda b: _advance(b, done, shares, depth)).persist(StorageLevel.MEMORY_AND_DISK)
                known = len(trees)
                if before is not blocks:
                    before.unpersist()
            first, tree = not trees, Tree({}, *np.zeros((3, 2 << depth)))
            sums, loss = total(lambda b: _sums(b, first, {}, 0, [1]), with_loss=True)
            if trees and loss[1] > 0:
                losses.append(float(loss[0] / loss[1]))
            if len(trees) == self.getMaxIter() or len(losses) - 1 - int(np.argmin(losses or [0])) >= self.patience:
                break
            nodes = {1: sums[:, 0]}
            for level in range(depth + 1):
                for i, s in nodes.items():
                    tree.weights[i], tree.values[i] = s[0, -1], s[1, -1] / s[0, -1]
                if level == depth:
                    break
                for i, s in nodes.items():
                    gain, cell = _best_split(s, ends, least)
                    if gain > 1e-12:
                        tree.gains[i], tree.splits[i] = gain, (cell, int(ends[cell]))
                parents = [i for i in nodes if i in tree.splits]
                for i in nodes.keys() - set(parents):
                    for below in range(1, depth - level + 1):
                        tree.values[i << below] = tree.values[i]
                if not parents:
                    break
                children = {}
                right = {i: nodes[i][:, slice(*tree.splits[i])].sum(axis=1, keepdims=True) for i in parents}
                if level == depth - 1:
                    # The sums of the last nodes follow from the splits.
                    for i in parents:
                        children[2 * i], children[2 * i + 1] = nodes[i][:, -1:] - right[i], right[i]
                else:
                    # Only the lighter child is summed; the rest of its parent is the other one.
                    lighter = [2 * i + int(2 * right[i][0, 0] < nodes[i][0, -1]) for i in parents]
                    splits = dict(tree.splits)
                    sums, _ = total(lambda b: _sums(b, first, splits, level + 1, lighter))
                    for k, i in enumerate(lighter):
                        children[i], children[i ^ 1] = sums[:, k], nodes[i // 2] - sums[:, k]
                nodes = children
            trees.append(tree)
        if state is not blocks:
            state.unpersist()
        self.validation_loss = losses
        return trees

    def _model(self, dataset: DataFrame, trees: list[Tree], cuts: np.ndarray, width: int) -> GBTClassificationModel:
        """The trees as MLlib's model, which saves, loads and scores without Python."""
        sc = dataset.sparkSession.sparkContext
        ml, new_array = sc._jvm.org.apache.spark.ml, sc._gateway.new_array
        spread = sc._jvm.org.apache.spark.mllib.tree.impurity.VarianceCalculator

        def node(tree: Tree, i: int):
            weight, value = float(tree.weights[i]), float(tree.values[i])
            stats = new_array(sc._jvm.double, 3)
            stats[0], stats[1], stats[2] = weight, weight * value, weight * value**2
            stats = spread(stats, round(weight))
            if i not in tree.splits:
                return ml.tree.LeafNode(value, 0.0, stats)
            cut = int(cuts[tree.splits[i][0]])
            split = ml.tree.ContinuousSplit(cut >> 32, (cut & 0xFFFFFFFF) / STEPS)
            return ml.tree.InternalNode(value, 0.0, float(tree.gains[i]), node(tree, 2 * i), node(tree, 2 * i + 1), split, stats)

        made = new_array(ml.regression.DecisionTreeRegressionModel, len(trees))
        shares = new_array(sc._jvm.double, len(trees))
        for i, tree in enumerate(trees):
            made[i], shares[i] = ml.regression.DecisionTreeRegressionModel(f"{self.uid}_{i}", node(tree, 1), width), self._share(i)
        return GBTClassificationModel(ml.classification.GBTClassificationModel(self.uid, made, shares, width, 2))
