"""A scalable random forest, trained level by level from histograms aggregated in Spark.

The model matches MLlib's: each tree uses a Poisson bootstrap sample of all organisations, and each
node picks the best Gini split over 32 bins of sqrt(n_features) candidate features. MLlib stores a
sample weight and node ID for every organisation and tree, and scans all of them at each level.
Here, organisations with the same bins and label are deduplicated into one row (a pattern), sample
weights are regenerated from their seeds, and each level only aggregates rows in splittable nodes.

Node IDs start at 1, and the children of node ``n`` are ``2n`` and ``2n + 1``.
"""

import math
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from trialmetry.sources.folders import checkpoint_to_shared_folder

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINS = 32
# Each task holds one block of about BLOCK_ROWS rows, or fewer if their bins exceed BLOCK_BYTES.
BLOCK_ROWS = 200_000
BLOCK_BYTES = 16 * 2**20

_OUTCOMES = ["others", "converters"]
_SIDES = [f"{side}_{outcome}" for side in ("left", "right") for outcome in _OUTCOMES]
_SPLITS = "tree long, node long, feature long, bin long, gain double, " + ", ".join(
    f"{name} long" for name in _SIDES
)
# Poisson(1) lookup table indexed by 16 random bits; several times faster than NumPy's sampler.
_POISSON = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)


def _compute_bin_edges(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the midpoints of sorted values, or approximate weighted quantiles if too many."""
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= BINS:
        return midpoints
    cum_weights = np.cumsum(weights) * BINS / weights.sum()
    edges = []
    for midpoint, lower, upper in zip(midpoints, cum_weights, cum_weights[1:]):
        if (lower + upper) / 2 > len(edges) + 1:
            edges.append(midpoint)
    return np.array(edges)


def _compute_feature_thresholds(
    rows: DataFrame, n_features: int, class_counts: np.ndarray
) -> list[np.ndarray]:
    """Compute the bin thresholds for each feature.

    The collect is small: an activity with ``n`` events has fewer than ``sqrt(2n)`` distinct counts.
    """
    converted = col("converted")
    value_counts = (
        rows.select(converted, inline("cells"))
        .groupBy("position", "value")
        .agg(
            count_if(~converted).alias("others"),
            count_if(converted).alias("converters"),
        )
    )
    thresholds = [np.empty(0)] * n_features
    for position, group in (
        value_counts.toArrow().to_pandas().sort_values("value").groupby("position")
    ):
        values = group["value"].to_numpy()
        counts = group[_OUTCOMES].to_numpy()
        if (zero_counts := class_counts - counts.sum(axis=0)).any():
            values = np.append(0, values)
            counts = np.vstack([zero_counts, counts])
        thresholds[position] = _compute_bin_edges(
            values, (counts / class_counts).sum(axis=1)
        )
    return thresholds


def _rows_per_block(n_features: int) -> int:
    return max(1, min(BLOCK_ROWS, BLOCK_BYTES // n_features))


def _bin_features(cells: pa.ListArray, thresholds: list[np.ndarray]) -> np.ndarray:
    """Return bin indices by feature and row. Missing entries are zero counts and map to bin 0."""
    entries = cells.flatten()
    positions, values = (
        entries.field(name).to_numpy() for name in ("position", "value")
    )
    row_indices = np.repeat(np.arange(len(cells)), cells.value_lengths().to_numpy())
    bins = np.zeros((len(thresholds), len(cells)), np.uint8)
    for position, indices in pd.Series(values).groupby(positions).indices.items():
        bins[position, row_indices[indices]] = np.searchsorted(
            thresholds[position], values[indices]
        )
    return bins


def _encode_rows(
    thresholds: list, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each row as one byte per feature: ``2 * bin + converted``."""
    chunk_size = _rows_per_block(len(thresholds))
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            converted = chunk["converted"].to_numpy(zero_copy_only=False)
            codes = 2 * _bin_features(chunk["cells"], thresholds) + converted
            yield pa.record_batch({"codes": [row.tobytes() for row in codes.T]})


def _pack_block(patterns: pa.Table) -> pa.Table:
    """Pack a block into one row, sorted so that seeded sampling is reproducible on any cluster."""
    patterns = patterns.sort_by([("copies", "ascending"), ("codes", "ascending")])
    codes = np.frombuffer(b"".join(patterns["codes"].to_pylist()), np.uint8)
    return pa.table(
        {
            "block": patterns["block"][:1],
            "codes": [codes.reshape(len(patterns), -1).T.tobytes()],
            "copies": [patterns["copies"].to_numpy().tobytes()],
        }
    )


def _build_blocks(
    rows: DataFrame, thresholds: list[np.ndarray], cores: int
) -> DataFrame:
    """Deduplicate the encoded rows and hash-partition them into blocks.

    With more cores than blocks, blocks are replicated and each replica handles a subset of trees.
    """
    encoded = rows.select("converted", "cells").mapInArrow(
        partial(_encode_rows, thresholds), "codes binary"
    )
    patterns = checkpoint_to_shared_folder(
        encoded.groupBy("codes").agg(count("*").alias("copies"))
    )
    n_blocks = math.ceil(patterns.count() / _rows_per_block(len(thresholds)))
    n_replicas = math.ceil(cores / n_blocks)
    blocks = (
        patterns.withColumn("block", pmod(xxhash64("codes"), n_blocks))
        .groupBy("block")
        .applyInArrow(_pack_block, "block long, codes binary, copies binary")
        .withColumn("share", explode(sequence(lit(0), lit(n_replicas - 1))))
        .withColumn("shares", lit(n_replicas))
    )
    partition_id = (col("block") * n_replicas + col("share")).cast("int")
    return checkpoint_to_shared_folder(
        blocks.repartitionById(n_blocks * n_replicas, partition_id)
    )


class _NodeRowIndex:
    """Bitmap index that finds a node's rows in a block by intersecting bitmaps along its path."""

    def __init__(self, codes: np.ndarray):
        self._codes, self._left = codes, {}

    def of(
        self, nodes: np.ndarray, splits: np.ndarray, row_mask: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the indices of the rows that reach each node, filtered by ``row_mask``."""
        conditions = {
            node: (feature, split_bin) for node, feature, split_bin in splits.tolist()
        }
        cache = {1: np.packbits(row_mask)}
        for node in nodes.tolist():
            bitmap = self._bits(node, conditions, cache)
            (byte_indices,) = (bitmap != 0).nonzero()
            (bit_indices,) = (
                np.unpackbits(bitmap.take(byte_indices)).view(bool).nonzero()
            )
            yield (byte_indices << 3).take(bit_indices >> 3) | (bit_indices & 7)

    def _bits(self, node: int, conditions: dict, cache: dict) -> np.ndarray:
        if node not in cache:
            feature, split_bin = condition = conditions[node // 2]
            if condition not in self._left:
                self._left[condition] = np.packbits(
                    self._codes[feature] <= 2 * split_bin + 1
                )
            branch_mask = ~self._left[condition] if node % 2 else self._left[condition]
            bitmap = self._bits(node // 2, conditions, cache) & branch_mask
            if len(cache) * bitmap.nbytes > BLOCK_BYTES:
                return bitmap
            cache[node] = bitmap
        return cache[node]


def _sample_bootstrap_weights(copies: np.ndarray, seed: list[int]) -> np.ndarray:
    """Sample each pattern's weight as one Poisson(1) draw per copy. ``copies`` must be sorted."""
    rng = np.random.default_rng(seed)
    n_singletons = np.searchsorted(copies, 2)
    singleton_weights = _POISSON.take(
        rng.integers(2**16, size=n_singletons, dtype=np.uint16)
    )
    return np.concatenate(
        [singleton_weights, rng.poisson(copies[n_singletons:]).astype(np.uint32)]
    )


def _build_histograms(
    level: Broadcast, seed: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum bootstrap weights by active node, candidate feature, bin and label per block and tree."""
    for block in (row for batch in batches for row in batch.to_pylist()):
        copies = np.frombuffer(block["copies"], np.int64)
        codes = np.frombuffer(block["codes"], np.uint8).reshape(-1, len(copies))
        row_index = _NodeRowIndex(codes)
        for tree_id, (splits, nodes, candidates) in level.value.items():
            if tree_id % block["shares"] != block["share"]:
                continue
            weights = _sample_bootstrap_weights(
                copies, [seed, 0, tree_id, block["block"]]
            )
            counts = np.empty((*candidates.shape, 2 * BINS), np.int64)
            rows_by_node = row_index.of(nodes, splits, weights > 0)
            for node_counts, rows, features in zip(counts, rows_by_node, candidates):
                row_weights = weights.take(rows).astype(float)
                for i, feature in enumerate(features.tolist()):
                    node_counts[i] = np.bincount(
                        codes[feature].take(rows), row_weights, 2 * BINS
                    )
            yield pa.record_batch({"tree": [tree_id], "counts": [counts.tobytes()]})


def _find_best_splits(
    level: Broadcast, class_counts: np.ndarray, min_leaf: int, histograms: pa.Table
) -> pa.Table:
    """Return the best split, if any, of each active node in a tree, with child class counts."""
    tree_id = histograms["tree"][0].as_py()
    _, nodes, candidates = level.value[tree_id]
    counts = sum(
        np.frombuffer(hist.as_buffer(), np.int64) for hist in histograms["counts"]
    )
    by_bin = np.moveaxis(counts.reshape(*candidates.shape, BINS, 2), -1, 0)
    left = np.ascontiguousarray(by_bin).cumsum(axis=-1).reshape(2, len(nodes), -1)
    right = left[:, :, -1:] - left
    (a, b), (c, d) = (
        side * class_counts[::-1, None, None].astype(float) for side in (left, right)
    )
    # Weighted Gini impurity decrease, in a form that is exactly 0 for equal class proportions.
    contrast = (left[0] * right[1] - left[1] * right[0]) * class_counts.prod(
        dtype=float
    )
    meets_min_leaf = np.minimum(left.sum(axis=0), right.sum(axis=0)) >= min_leaf
    scale = (a + b) * (c + d) * (a + b + c + d)
    gains = np.divide(
        2 * contrast**2, scale, out=np.zeros(scale.shape), where=meets_min_leaf
    )
    (node_indices,) = gains.any(axis=1).nonzero()
    best = gains.argmax(axis=1)[node_indices]
    return pa.table(
        {
            "tree": np.full(len(node_indices), tree_id),
            "node": nodes[node_indices],
            "feature": candidates[node_indices, best // BINS],
            "bin": best % BINS,
            "gain": gains[node_indices, best],
            **{
                name: totals[node_indices, best]
                for name, totals in zip(_SIDES, (*left, *right))
            },
        }
    )


def _split_level(
    blocks: DataFrame,
    active_trees: dict,
    class_counts: np.ndarray,
    min_leaf: int,
    seed: int,
) -> pd.DataFrame:
    level = blocks.sparkSession.sparkContext.broadcast(active_trees)
    histograms = blocks.mapInArrow(
        partial(_build_histograms, level, seed), "tree long, counts binary"
    )
    by_tree = histograms.repartition(blocks.rdd.getNumPartitions(), "tree").groupBy(
        "tree"
    )
    best_splits = by_tree.applyInArrow(
        lambda group: _find_best_splits(level, class_counts, min_leaf, group), _SPLITS
    )
    splits_pdf = best_splits.toArrow().to_pandas().sort_values(["tree", "node"])
    level.unpersist()
    return splits_pdf


def _sample_candidate_features(
    n_nodes: int, n_features: int, seed: list[int]
) -> np.ndarray:
    """Sample the subset of features that each node may split on."""
    permutations = (
        np.random.default_rng(seed).random((n_nodes, n_features)).argsort(axis=1)
    )
    return permutations[:, : math.ceil(math.sqrt(n_features))].copy()


def _score_batches(
    model: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    thresholds, trees = model.value
    batches = list(batches)
    for batch in (
        pa.Table.from_batches(batches).combine_chunks().to_batches() if batches else ()
    ):
        row_index = _NodeRowIndex(2 * _bin_features(batch["cells"], thresholds))
        total = np.zeros(len(batch))
        for splits, leaves, votes in trees:
            for rows, vote in zip(
                row_index.of(leaves, splits, np.ones(len(batch), bool)), votes
            ):
                total[rows] += vote
        yield batch.drop_columns("cells").append_column(
            "score", pa.array(total / len(trees))
        )


@dataclass
class _Tree:
    """A decision tree: (node, feature, last left bin) splits, their gains, and node predictions."""

    splits: np.ndarray
    gains: np.ndarray
    votes: dict[int, float]

    def leaves(self) -> tuple[np.ndarray, np.ndarray]:
        nodes = np.setdiff1d(list(self.votes), self.splits[:, 0])
        return nodes, np.array([self.votes[node] for node in nodes.tolist()])


@dataclass(frozen=True)
class HistogramForest:
    """A fitted forest. Its size depends on tree count and minimum leaf fraction, not row count."""

    thresholds: list[np.ndarray]
    trees: list[_Tree]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        n_features: int,
        class_counts: tuple[int, int],
        *,
        n_trees: int,
        max_depth: int,
        min_leaf: int,
        seed: int,
        cores: int,
    ) -> "HistogramForest":
        """Fit a forest on the ``converted`` label and the positive sparse features in ``cells``.

        ``class_counts`` holds the number of non-converted and converted rows, in that order.
        Each level runs in at least ``cores`` tasks. The result does not depend on the task count.
        """
        class_counts, seed = np.array(class_counts), seed % 2**64
        thresholds = _compute_feature_thresholds(rows, n_features, class_counts)
        blocks = _build_blocks(rows, thresholds, cores)
        trees = [
            _Tree(np.empty((0, 3), np.int64), np.empty(0), {1: 0.5})
            for _ in range(n_trees)
        ]
        active_nodes = {tree_id: np.array([1]) for tree_id in range(n_trees)}
        for depth in range(max_depth):
            level = {
                tree_id: (
                    trees[tree_id].splits,
                    nodes,
                    _sample_candidate_features(
                        len(nodes), n_features, [seed, 1, tree_id, depth]
                    ),
                )
                for tree_id, nodes in active_nodes.items()
                if len(nodes)
            }
            if not level:
                break
            active_nodes = {}
            splits_pdf = _split_level(blocks, level, class_counts, min_leaf, seed)
            splits = splits_pdf[["node", "feature", "bin"]].to_numpy()
            gains = splits_pdf["gain"].to_numpy()
            children = 2 * splits[:, :1] + [0, 1]
            counts = splits_pdf[_SIDES].to_numpy().reshape(-1, 2, 2)
            votes = (counts / class_counts)[..., 1] / (counts / class_counts).sum(
                axis=-1
            )
            splittable = counts.all(axis=-1) & (counts.sum(axis=-1) >= 2 * min_leaf)
            for tree_id, idx in splits_pdf.groupby("tree").indices.items():
                tree = trees[tree_id]
                tree.splits = np.vstack([tree.splits, splits[idx]])
                tree.gains = np.append(tree.gains, gains[idx])
                tree.votes.update(
                    zip(children[idx].ravel().tolist(), votes[idx].ravel().tolist())
                )
                active_nodes[int(tree_id)] = children[idx][splittable[idx]]
        return cls(thresholds, trees)

    def importances(self) -> np.ndarray:
        """Return each feature's normalised impurity decrease, averaged over trees with a split."""
        total = np.zeros(len(self.thresholds))
        for tree in self.trees:
            np.add.at(total, tree.splits[:, 1], tree.gains / tree.gains.sum())
        return total / (total.sum() or 1)

    def scored(self, rows: DataFrame) -> DataFrame:
        """Replace ``cells`` with ``score``, the mean leaf prediction across all trees."""
        sc = rows.sparkSession.sparkContext
        trees = [(tree.splits, *tree.leaves()) for tree in self.trees]
        model = sc.broadcast((self.thresholds, trees))
        n_blocks = max(
            1, math.ceil(rows.count() / _rows_per_block(len(self.thresholds)))
        )
        schema = rows.drop("cells").withColumn("score", lit(None).cast("double")).schema
        return rows.repartition(n_blocks).mapInArrow(
            partial(_score_batches, model), schema
        )
