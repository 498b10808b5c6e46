"""Gradient-boosted trees that stop when watched rows no longer gain.

Spark's own boosting stops on a loss. Here each round fits one regression tree to
what the trees before it missed, and how well rows set aside are ranked (ROC AUC)
decides when to stop and how many trees to keep.

A leaf holds the Newton step, the sum of y - p over the sum of p (1 - p), which
lowers the log loss of its rows most. Every feature is cut into a few bins once
and the binned rows, a byte for each feature, stay in memory. Each level of a tree is then one
pass in which tasks sum their rows by node, feature and bin; only those sums,
whose size does not depend on the rows, reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ledgerfold.functions.hashing import seeded_uniform

#: Probabilities beyond this margin are next to 0 or 1, where a Newton step would be huge.
MOST_MARGIN = 5.0
#: Bins of a feature, and rows from which their borders are taken.
BINS, BORDER_ROWS = 32, 10_000
#: Fewest rows on each side of a split.
LEAST_ROWS = 10
#: A pass over binned rows is so short that more tasks than cores pay off only beyond this number.
ROWS_PER_TASK = 200_000
#: Watched rows are ranked by margins rounded to 20 / 2^16.
RANKS, RANKED_MARGIN = 1 << 16, 10.0


@dataclass
class Tree:
    """A full binary tree by levels. Rows whose bin is above ``bin``, or whose value is above ``border``, go right."""

    feature: np.ndarray
    bin: np.ndarray
    border: np.ndarray
    leaf: np.ndarray

    def place(self, values: np.ndarray, limits: np.ndarray, levels: int) -> np.ndarray:
        """Each row's node of a level. ``values`` has a line for each feature."""
        node, rows = np.zeros(values.shape[1], dtype=np.int64), np.arange(values.shape[1])
        for level in range(levels):
            at = node + (1 << level) - 1
            node = 2 * node + ~(values[self.feature[at], rows] <= limits[at])
        return node


@dataclass
class BoostedModel:
    """The trees up to the best round, and the watched rows' AUC after every round that was tried."""

    start: float
    trees: list[Tree]
    rate: float
    watched_auc: list[float]
    depth: int = 3
    features: str = "features"

    def margin(self, values: np.ndarray, binned: bool = False) -> np.ndarray:
        """The log-odds that the trees give together."""
        total = np.full(values.shape[1], self.start)
        for tree in self.trees:
            total += self.rate * tree.leaf[tree.place(values, tree.bin if binned else tree.border, self.depth)]
        return total

    def score(self, rows: DataFrame, out: str = "score") -> DataFrame:
        @F.arrow_udf("double")
        def probability(vectors: pa.Array) -> pa.Array:
            return pa.array(1 / (1 + np.exp(-self.margin(by_feature(vectors)))))

        return rows.withColumn(out, probability(vector_to_array(self.features)))


def by_feature(vectors: pa.Array) -> np.ndarray:
    """A line for each feature, a column for each vector."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).T


def bin_borders(values: np.ndarray) -> list[np.ndarray]:
    """For each feature the upper borders of all bins but the last."""
    found = []
    for line in values:
        line = np.sort(line[~np.isnan(line)])
        distinct = np.unique(line)
        if len(distinct) > BINS:
            distinct = np.unique(line[np.arange(1, BINS + 1) * len(line) // BINS - 1])
        found.append((distinct[:-1] + distinct[1:]) / 2)
    return found


def binned_rows(rows: DataFrame, borders: list[np.ndarray]) -> DataFrame:
    """``rows`` (vector, label, watched, draw) in blocks: one row for each Arrow batch."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                bins = np.stack([np.searchsorted(b, line).astype(np.uint8) for b, line in zip(borders, by_feature(batch.column(0)))])
                others = [c.to_numpy(zero_copy_only=False) for c in batch.columns[1:]]
                yield pa.RecordBatch.from_pylist([{"bins": bins.tobytes()} | {n: c.tobytes() for n, c in zip(("label", "watched", "draw"), others)}])

    return rows.mapInArrow(blocks, "bins binary, label binary, watched binary, draw binary")


def drawn(draw: np.ndarray, number: int, share: float) -> np.ndarray:
    """About this share of the rows, others for each number."""
    return draw * (1_000_003 + 7919 * number) % 1 < share


def level_sums(
    blocks: RDD[Row], model: BoostedModel, tree: Tree, level: int, used: np.ndarray, sample: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Sums of y - p, p (1 - p) and 1 by node, used feature and bin; at the first level also the watched rows of each label by rank."""
    nodes, number = 1 << level, len(model.trees)

    def sums(part: Iterable[Row]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        total, ranks = np.zeros((3, len(used), nodes * BINS)), np.zeros(0 if level else 2 * RANKS)
        for block in part:
            label, watched, draw = np.frombuffer(block.label), np.frombuffer(block.watched, dtype=bool), np.frombuffer(block.draw)
            bins = np.frombuffer(block.bins, dtype=np.uint8).reshape(-1, len(label))
            if not level:
                rank = (model.margin(bins[:, watched], binned=True) + RANKED_MARGIN) * (RANKS / (2 * RANKED_MARGIN))
                ranks += np.bincount(np.clip(rank, 0, RANKS - 1).astype(np.int64) + RANKS * (label[watched] > 0), minlength=2 * RANKS)
            chosen = ~watched & drawn(draw, number, sample)
            bins, label = bins[:, chosen], label[chosen]
            p = 1 / (1 + np.exp(-np.clip(model.margin(bins, binned=True), -MOST_MARGIN, MOST_MARGIN)))
            first = BINS * tree.place(bins, tree.bin, level)
            for i, feature in enumerate(used):
                at = first + bins[feature]
                for sum_of, weights in zip(total, (label - p, p * (1 - p), None)):
                    sum_of[i] += np.bincount(at, weights, minlength=nodes * BINS)
        yield total, ranks

    total, ranks = blocks.mapPartitions(sums).treeReduce(lambda a, b: (a[0] + b[0], a[1] + b[1]))
    return total.reshape(3, len(used), nodes, BINS), ranks


def ranked_auc(ranks: np.ndarray) -> float:
    negative, positive = ranks.reshape(2, RANKS)
    return float(positive @ (np.cumsum(negative) - negative / 2) / (negative.sum() * positive.sum()))


def split_level(tree: Tree, level: int, sums: np.ndarray, used: np.ndarray, allowed: np.ndarray, borders: list[np.ndarray]) -> None:
    """Give each node of the level its best split. Where none gains, all rows go left."""
    for node in range(1 << level):
        left = np.cumsum(sums[:, :, node], axis=2)
        whole = left[:, :1, -1:]
        right = whole - left
        enough = (left[2] >= LEAST_ROWS) & (right[2] >= LEAST_ROWS) & allowed[node][:, None]
        gain = np.where(enough, sum(g * g / np.maximum(h, 1e-12) for g, h, _ in (left, right)), -np.inf)
        i, b = np.unravel_index(np.argmax(gain), gain.shape)
        at, (g, h, _) = (1 << level) - 1 + node, whole[:, 0, 0]
        ends = [whole[:, 0, 0], np.zeros(3)]
        if gain[i, b] > g * g / max(h, 1e-12) + 1e-9:
            tree.feature[at], tree.bin[at], tree.border[at] = used[i], b, borders[used[i]][b]
            ends = [left[:, i, b], right[:, i, b]]
        if 2 << level == len(tree.leaf):
            tree.leaf[2 * node : 2 * node + 2] = [g / h if n else 0.0 for g, h, n in ends]


def fit_boosted(
    rows: DataFrame, key: str, label: str, features: str = "features", *, most_rounds: int = 60, patience: int = 8,
    rate: float = 0.15, depth: int = 3, watch: float = 0.25, sample: float = 0.8, seed: int = 0,
) -> BoostedModel:
    """Boost until the AUC of the watched rows has not risen for ``patience`` rounds.

    ``watch`` is the share of rows set aside for watching, drawn by a hash of ``key``. Each tree
    sees the share ``sample`` of the others and picks every split from a third of the features, which keeps
    trees from repeating each other's chance finds. Of equally good rounds the first counts. Without rows every score is one half, and rows of one label all get about its share.
    """
    watched = seeded_uniform(seed, key) < watch
    counts = {(r.watched, r.positive): r["count"] for r in rows.groupBy(watched.alias("watched"), (F.col(label) > 0).alias("positive")).count().collect()}
    positive, negative = counts.get((False, True), 0), counts.get((False, False), 0)
    model = BoostedModel(log((positive + 0.5) / (negative + 0.5)), [], rate, [], depth, features)
    if len(counts) < 4:
        return model
    vectors = rows.select(
        vector_to_array(features).alias("vector"), F.col(label).cast("double").alias("label"), watched.alias("watched"), seeded_uniform(seed + 1, key).alias("draw"))
    some = vectors.select("vector", "draw").orderBy("draw").limit(BORDER_ROWS).toArrow()
    borders = bin_borders(by_feature(some["vector"].combine_chunks()))
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, sum(counts.values()) // ROWS_PER_TASK)
    blocks = binned_rows(vectors, borders).rdd.coalesce(tasks).persist(StorageLevel.MEMORY_AND_DISK)
    random, auc = np.random.default_rng(seed), model.watched_auc
    while True:
        inner = (1 << depth) - 1
        tree = Tree(np.zeros(inner, np.int64), np.full(inner, BINS), np.full(inner, np.inf), np.zeros(inner + 1))
        for level in range(depth):
            picked = [random.permutation(len(borders))[: ceil(len(borders) / 3)] for _ in range(1 << level)]
            used = np.unique(np.concatenate(picked))
            sums, ranks = level_sums(blocks, model, tree, level, used, sample)
            if not level and model.trees:
                auc.append(ranked_auc(ranks))
                if len(auc) == most_rounds or len(auc) - (auc.index(max(auc)) + 1) >= patience:
                    blocks.unpersist()
                    model.trees = model.trees[: auc.index(max(auc)) + 1]
                    return model
            split_level(tree, level, sums, used, np.array([np.isin(used, p) for p in picked]), borders)
        model.trees.append(tree)


def fit_folds(k: int, fit: Callable[[int], BoostedModel]) -> list[BoostedModel]:
    """One model for each fold. The rounds of a model follow each other, so the folds are fitted side by side."""
    with ThreadPoolExecutor(k) as pool:
        return list(pool.map(fit, range(k)))
