"""Boosted regression trees for several targets of one table.

``GBTRegressor`` takes two stages for each level of each tree of each model, which is most of
the time of a fit. Here all trees of a target grow in one task if the table is small. A
larger one takes a job for each level: every block of rows adds up its residuals by node, feature
and bin, and the sums decide the splits. The models of all targets are fitted side by side.
Settings and results are those of Spark ML: a ``GBTRegressor`` goes in, and a
``GBTRegressionModel`` comes out for each target.
"""

from __future__ import annotations

import json
import math
import pickle
import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxiflow.session import drop_folder, new_output_dir, shared_dir

# Trees after which the residuals are written to the shared folder, so that a lost executor repeats no more than these.
CHECKPOINT_TREES = 25
# Sums of more blocks than this are added up on the executors first.
MOST_DIRECT_BLOCKS = 64
# Features are counted together as long as their bins have no more combinations than this.
MOST_COMBINATIONS = 1024
# Rows handled at a time, which bounds the memory for intermediate results.
ROWS_AT_A_TIME = 1 << 17


class Tree(NamedTuple):
    """Nodes are numbered by level, the children of i being 2i + 1 and 2i + 2.

    A node without a split sends all rows to its left child, which stands for it on the next level."""

    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    count: np.ndarray
    total: np.ndarray

    def values(self) -> np.ndarray:
        return self.total / np.maximum(self.count, 1)

    def smaller(self, level: int) -> np.ndarray:
        """Which nodes of ``level`` have fewer rows than their sibling; at the top, the only one."""
        if level == 0:
            return np.ones(1, bool)
        left, right = self.count[2 ** level - 1:2 ** (level + 1) - 1].reshape(-1, 2).T
        return np.stack([left < right, left >= right], axis=-1).ravel()


class Settings(NamedTuple):
    """What the tasks of a fit need to know."""

    bins: int
    depth: int
    rate: float
    trees: int
    share: float
    features_used: int
    least_rows: int
    patience: int
    seed: list[int]


def patience_stop(losses: list[float], patience: int) -> int:
    """1-based iteration kept by round-based early stopping: scanning the
    validation losses in order, the best so far once ``patience`` rounds have
    passed without a strictly lower loss (or the best of all rounds)."""
    best_i = 0
    for i in range(1, len(losses)):
        if losses[i] < losses[best_i]:
            best_i = i
        elif i - best_i >= patience:
            break
    return best_i + 1


def find_cuts(rows: DataFrame, features: list[str], bins: int) -> list[np.ndarray]:
    """Values that may split each feature: all of them where they are few, else evenly spaced quantiles."""
    steps = 32 * bins
    found = rows.approxQuantile(features, [i / steps for i in range(steps + 1)], 0.25 / steps)
    cuts = []
    for values in found:
        distinct = np.unique(values)
        cuts.append(distinct[:-1] if len(distinct) <= bins else np.unique(values[32:-1:32]))
    return cuts


class Block:
    """Rows of one partition: their bins, what is left of the target, and their places in the current tree.

    Counting costs by the row, so that features with few bins are counted together if there are rows enough:
    ``codes`` has the combination of their bins for each of the ``groups``."""

    def __init__(self, batches: Iterator[pa.RecordBatch], cuts: list[np.ndarray], how: Settings, number: int = 0):
        self.sizes, self.how, self.number, bins, targets, apart = [len(cut) + 1 for cut in cuts], how, number, [], [], []
        for batch in batches:
            *columns, target, held_out = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            bins.append(np.array([np.searchsorted(cut, c) for cut, c in zip(cuts, columns)], "uint8"))
            targets.append(target)
            apart.append(held_out.astype(bool))
        bins = np.concatenate([np.empty((len(cuts), 0), "uint8"), *bins], axis=1)
        self.residuals, self.held_out = np.concatenate([np.empty(0), *targets]), np.concatenate([np.empty(0, bool), *apart])
        most, self.groups = min(MOST_COMBINATIONS, bins.shape[1] >> how.depth), []
        for j, size in enumerate(self.sizes):
            group = next((g for g in self.groups if math.prod(self.sizes[k] for k in g) * size <= most), None)
            if group is None:
                self.groups.append(group := [])
            group.append(j)
        self.codes = np.zeros((len(self.groups), bins.shape[1]), "uint16")
        for code, group in zip(self.codes, self.groups):
            for j in group:
                code *= np.uint16(self.sizes[j])
                code += bins[j]
        self.start_tree(0)

    def start_tree(self, tree: int) -> None:
        self.tree, self.level, self.at, self.picked = tree, 0, None, None

    def parts(self) -> Iterator[slice]:
        rows = self.residuals.size
        return (slice(first, min(first + ROWS_AT_A_TIME, rows)) for first in range(0, rows, ROWS_AT_A_TIME))

    def descend(self, tree: Tree, level: int) -> None:
        """Move the rows down to their nodes on ``level``; at the top, pick those that the tree is grown on."""
        if self.at is None:
            self.at, self.picked = np.zeros(self.residuals.size, "int64"), ~self.held_out
            if self.how.share < 1:
                draw = np.random.default_rng([*self.how.seed, self.tree, self.number + 1])
                self.picked &= draw.random(self.residuals.size, "float32") < self.how.share
        for above in range(self.level, level):
            nodes, width = 2 ** above, max(math.prod(self.sizes[j] for j in group) for group in self.groups)
            right, first = np.zeros((nodes, width), "int64"), np.zeros(nodes, "int64")
            for i in range(nodes):
                feature, cut = tree.feature[nodes - 1 + i], tree.cut[nodes - 1 + i]
                k = next(k for k, group in enumerate(self.groups) if feature in group)
                sizes = [self.sizes[j] for j in self.groups[k]]
                own = np.unravel_index(np.arange(math.prod(sizes)), sizes)[self.groups[k].index(feature)]
                right[i, :own.size], first[i] = own > cut, k * self.residuals.size
            for part in self.parts():
                at = self.at[part]
                code = self.codes.ravel().take(first.take(at) + np.arange(part.start, part.stop))
                self.at[part] = 2 * at + right.ravel().take(at * width + code)
        self.level = level

    def sums(self, tree: Tree, level: int) -> np.ndarray:
        """Number and residuals of the rows in use by feature and bin: of all at the top, else of the smaller child of each node above."""
        self.descend(tree, level)
        nodes, smaller = max(2 ** level // 2, 1), tree.smaller(level)
        sizes = [math.prod(self.sizes[j] for j in group) for group in self.groups]
        sums = [np.zeros((2, nodes * size)) for size in sizes]
        for part in self.parts():
            used = np.flatnonzero(self.picked[part] & smaller.take(self.at[part]))
            node, residuals = self.at[part].take(used) >> 1, self.residuals[part].take(used)
            for both, size, codes in zip(sums, sizes, self.codes):
                slot = node * size
                slot += codes[part].take(used)
                both[0] += np.bincount(slot, minlength=nodes * size)
                both[1] += np.bincount(slot, residuals, nodes * size)
        found = np.zeros((2, nodes, len(self.sizes), self.how.bins))
        for both, group in zip(sums, self.groups):
            both = both.reshape(2, nodes, *(self.sizes[j] for j in group))
            for i, j in enumerate(group):
                found[:, :, j, :self.sizes[j]] = both.sum(axis=tuple(k + 2 for k in range(len(group)) if k != i))
        return found

    def take_off(self, tree: Tree, grown: int, step: float) -> np.ndarray:
        """Take the values of the last of ``grown`` trees off the residuals; returns the number and squared errors of the rows held out."""
        self.descend(tree, self.how.depth)
        self.residuals = self.residuals - (step * tree.values()[2 ** self.how.depth - 1:]).take(self.at)
        self.start_tree(grown)
        return self.errors()

    def errors(self) -> np.ndarray:
        apart = self.residuals[self.held_out]
        return np.array([apart.size, apart @ apart])


class Blocks:
    """A table of several blocks, with the methods of one that ``boost`` needs."""

    def __init__(self, spark: SparkSession, blocks: RDD):
        self.spark, self.state, self.stored = spark, blocks.persist(StorageLevel.MEMORY_AND_DISK), None

    def add_up(self, find) -> np.ndarray:
        return self.state.map(find).treeReduce(np.add, 1 if self.state.getNumPartitions() <= MOST_DIRECT_BLOCKS else 2)

    def sums(self, tree: Tree, level: int) -> np.ndarray:
        return self.add_up(lambda block: block.sums(tree, level))

    def take_off(self, tree: Tree, grown: int, step: float) -> np.ndarray:
        def after(block: Block) -> Block:
            block.take_off(tree, grown, step)
            return block

        before, self.state = self.state, self.state.map(after).persist(StorageLevel.MEMORY_AND_DISK)
        if grown % CHECKPOINT_TREES == 0:
            self.state.checkpoint()
        errors = self.add_up(Block.errors)
        before.unpersist()
        if grown % CHECKPOINT_TREES == 0:
            self.drop_stored()
            self.stored = self.state.getCheckpointFile()
        return errors

    def drop_stored(self) -> None:
        if self.stored:
            drop_folder(self.spark, self.stored)

    def close(self) -> None:
        self.state.unpersist()
        self.drop_stored()


def split_level(tree: Tree, level: int, sums: np.ndarray, allowed: np.ndarray, least_rows: int) -> None:
    """Give each node of ``level`` the split that lowers the squared error most, and fill in its children."""
    nodes, (count, total) = 2 ** level, sums
    if level == 0:
        tree.count[0], tree.total[0] = count[0, 0].sum(), total[0, 0].sum()
    left, left_total = count.cumsum(-1), total.cumsum(-1)
    right, right_total = left[..., -1:] - left, left_total[..., -1:] - left_total
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left_total ** 2 / left + right_total ** 2 / right - left_total[..., -1:] ** 2 / left[..., -1:]
    gain = np.where((left >= least_rows) & (right >= least_rows) & allowed[..., None], gain, 0)
    best = gain.reshape(nodes, -1).argmax(-1)
    take = lambda values: values.reshape(nodes, -1)[range(nodes), best]
    at = slice(nodes - 1, 2 * nodes - 1)
    split = take(gain) > 1e-12
    tree.gain[at] = np.where(split, take(gain), 0)
    tree.feature[at] = np.where(split, best // count.shape[-1], 0)
    tree.cut[at] = np.where(split, best % count.shape[-1], count.shape[-1])
    for values, lower in ((tree.count, take(left)), (tree.total, take(left_total))):
        lower = np.where(split, lower, values[at])
        values[2 * nodes - 1:4 * nodes - 1] = np.stack([lower, values[at] - lower], axis=-1).ravel()


def boost(rows: Block | Blocks, features: int, how: Settings) -> tuple[list[Tree], list[float]]:
    """Grow the trees of one target, and find the loss on the rows held out after each."""
    trees, losses = [], []
    while len(trees) < how.trees and not (how.patience and losses and patience_stop(losses, how.patience) + how.patience <= len(losses)):
        draw, size = np.random.default_rng([*how.seed, len(trees)]), 2 ** (how.depth + 1) - 1
        tree = Tree(np.zeros(size, "int64"), np.full(size, how.bins), *(np.zeros(size) for _ in range(3)))
        for level in range(how.depth):
            order = draw.random((2 ** level, features)).argsort(axis=1).argsort(axis=1)
            found, smaller = rows.sums(tree, level), tree.smaller(level)
            if level:
                # The larger child has what the smaller one leaves of their parent.
                both = np.empty((2, 2 ** level, *found.shape[2:]))
                both[:, smaller], both[:, ~smaller] = found, sums - found
                found = both
            sums = found
            split_level(tree, level, sums, order < how.features_used, how.least_rows)
        trees.append(tree)
        # As in Spark ML, the first tree counts in full, and the others fit twice the residuals, the slope of the squared error.
        apart, errors = rows.take_off(tree, len(trees), 2 * how.rate if len(trees) > 1 else 1.0)
        losses.append(float(errors / apart) if apart else math.nan)
    return trees, losses


def fit_boosted(rows: DataFrame, features: list[str], targets: list[str], settings: GBTRegressor,
                held_out: str | None = None, patience: int = 0, together: int = 0) -> list[tuple[GBTRegressionModel, list[float]]]:
    """Fit one model for each of ``targets``, and return it with its loss on the rows held out after each tree.

    ``held_out`` names a flag of rows that do not train. With ``patience``, a target gets no more trees once so many
    have not lowered its loss. Each partition of ``rows`` is held in memory as one block, at about 60 bytes a row;
    a table of up to ``together`` rows is a single one."""
    spark = rows.sparkSession
    shared_dir(spark)
    bins, strategy = min(settings.getMaxBins(), 255), settings.getFeatureSubsetStrategy()
    cuts = find_cuts(rows.where(~F.col(held_out)) if held_out else rows, features, bins)
    several = rows.rdd.getNumPartitions() > 1 and rows.count() > together
    rows = rows if several else rows.coalesce(1)
    used = len(features) if strategy in ("auto", "all") else math.ceil(float(strategy) * len(features))

    def fit(number: int) -> tuple[GBTRegressionModel, list[float]]:
        how = Settings(bins, settings.getMaxDepth(), settings.getStepSize(), settings.getMaxIter(), settings.getSubsamplingRate(), used,
                       max(settings.getMinInstancesPerNode(), 1), patience if held_out else 0, [settings.getSeed() % 2 ** 32, number])

        def in_one_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trees, losses = boost(Block(batches, cuts, how), len(cuts), how)
            yield pa.RecordBatch.from_arrays([pa.array([np.array(trees, "float64").tobytes()], pa.binary()), pa.array([losses])], ["trees", "losses"])

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(Block(batches, cuts, how, TaskContext.get().partitionId()))], pa.binary())], ["block"])

        numbers = [F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate([*features, targets[number]])]
        table = rows.select(*numbers, (F.col(held_out) if held_out else F.lit(False)).alias("held_out"))
        if several:
            blocks = Blocks(spark, table.mapInArrow(pack, "block binary").rdd.map(lambda row: pickle.loads(row.block)))
            trees, losses = boost(blocks, len(cuts), how)
            blocks.close()
        else:
            [found] = table.mapInArrow(in_one_task, "trees binary, losses array<double>").collect()
            losses = found.losses
            trees = [Tree(*tree[:2].astype("int64"), *tree[2:]) for tree in np.frombuffer(found.trees).reshape(len(losses), len(Tree._fields), -1)]
        return to_model(spark, trees, cuts, settings.copy({settings.labelCol: targets[number]})), losses if held_out else []

    with ThreadPoolExecutor(max_workers=len(targets)) as pool:
        return list(pool.map(fit, range(len(targets))))


def node_table(number: int, tree: Tree, cuts: list[np.ndarray], scale: float) -> pa.Table:
    """Nodes of one tree as Spark ML stores them."""
    there = np.zeros(len(tree.gain), bool)
    there[0] = True
    for i in np.flatnonzero(tree.gain > 0):
        there[[2 * i + 1, 2 * i + 2]] = there[i]
    node, ids = np.flatnonzero(there), there.cumsum() - 1
    split, n = tree.gain[node] > 0, np.maximum(tree.count[node], 1)
    child = lambda side: pa.array(np.where(split, ids[np.minimum(2 * node + side, len(ids) - 1)], -1), pa.int32())
    value, total = scale * tree.values()[node], scale * tree.total[node]
    thresholds = [[float(cuts[f][c])] if s else [] for f, c, s in zip(tree.feature[node], tree.cut[node], split)]
    how = pa.StructArray.from_arrays([pa.array(np.where(split, tree.feature[node], -1), pa.int32()), pa.array(thresholds, pa.list_(pa.float64())),
                                      pa.array(np.full(len(node), -1), pa.int32())],
                                     ["featureIndex", "leftCategoriesOrThreshold", "numCategories"])
    # Predictions and importances need no impurity, so each node is stored as if its rows were equal.
    stats = pa.array(np.stack([tree.count[node], total, total * value], axis=1).tolist(), pa.list_(pa.float64()))
    data = pa.StructArray.from_arrays(
        [pa.array(ids[node], pa.int32()), pa.array(value), pa.array(np.zeros(len(node))), stats, pa.array(tree.count[node].astype("int64")),
         pa.array(np.where(split, scale ** 2 * tree.gain[node] / n, -1.0)), child(1), child(2), how],
        ["id", "prediction", "impurity", "impurityStats", "rawCount", "gain", "leftChild", "rightChild", "split"])
    return pa.table({"treeID": pa.array(np.full(len(node), number), pa.int32()), "nodeData": data})


def to_model(spark: SparkSession, trees: list[Tree], cuts: list[np.ndarray], settings: GBTRegressor) -> GBTRegressionModel:
    """The trees as a Spark ML model, by way of its file format.

    As in Spark ML, the first tree counts in full, and the others fit twice the residuals, the slope of the squared error."""
    path = new_output_dir(spark, "boosted_trees")
    given = {p.name: settings.getOrDefault(p) for p in settings.params if settings.isSet(p)}

    def about(kind: str, uid: str, **more) -> str:
        return json.dumps({"class": f"org.apache.spark.ml.regression.{kind}", "timestamp": int(time.time() * 1000), "sparkVersion": spark.version,
                           "uid": uid, "defaultParamMap": {"impurity": "variance"}, **more})

    columns = {name: given[name] for name in ("featuresCol", "maxDepth") if name in given}
    head = about("GBTRegressionModel", settings.uid, paramMap=given, numFeatures=len(cuts), numTrees=len(trees))
    each = [(i, about("DecisionTreeRegressionModel", f"{settings.uid}_{i}", paramMap=columns), settings.getStepSize() if i else 1.0)
            for i in range(len(trees))]
    nodes = pa.concat_tables([node_table(i, tree, cuts, 2.0 if i else 1.0) for i, tree in enumerate(trees)])
    spark.createDataFrame([(head,)], "value string").coalesce(1).write.text(f"{path}/metadata")
    spark.createDataFrame(each, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{path}/treesMetadata")
    spark.createDataFrame(nodes).coalesce(1).write.parquet(f"{path}/data")
    model = GBTRegressionModel.load(path)
    drop_folder(spark, path)
    return model
