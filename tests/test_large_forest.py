"""Test the large-scale random forest against a brute-force reference and synthetic signals."""

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, expr, lit, sequence

from tests.samples import START
from trialmetry.jobs.conversion_report import cross_validate, publish_conversion_report
from trialmetry.ml import forest, histogram_forest
from trialmetry.ml.examples import Examples
from trialmetry.ml.histogram_forest import HistogramForest
from trialmetry.operators.feature_matrix import build_count_maps
from trialmetry.session import temporary_settings
from trialmetry.sources.local import create_local_dataframe

N_ORGS = 21_000
SMALL_FOREST_SETTINGS = forest.ForestSettings(trees=12, max_depth=4, folds=2)


@pytest.fixture
def events(spark, monkeypatch):
    """Build an event log too large for MLlib's per-row state; orgs with 3+ "c" events convert."""
    monkeypatch.setattr(forest, "RandomForestClassifier", None)
    counts_expr = "map('a', id % 3, 'b', id % 4, 'c', id % 5, 'constant', 1)"
    counts_df = spark.range(N_ORGS).selectExpr(
        "id", f"explode({counts_expr}) AS (activity_name, n)"
    )
    timestamp_cols = ("event_ts", "converted_at", "trial_start", "trial_end")
    return counts_df.filter("n > 0").select(
        col("id").cast("string").alias("organization_id"),
        "activity_name",
        explode(sequence(lit(1), "n")),
        (col("id") % 5 >= 3).alias("converted"),
        *(lit(START).cast("timestamp_ntz").alias(name) for name in timestamp_cols),
    )


def test_splits_importances_and_scores_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(histogram_forest, "BLOCK_ROWS", 150)
    rng = np.random.default_rng(3)
    counts = rng.integers([3, 90, 2, 1, 4], size=(600, 5))
    labels = rng.random(600) < 0.1 + counts[:, 1] / 300 + counts[:, 0] / 10
    cells = [
        [{"position": p, "value": n} for p, n in enumerate(row) if n] for row in counts
    ]
    schema = (
        "id long, converted boolean, cells array<struct<position int, value double>>"
    )
    train_df = create_local_dataframe(
        spark, zip(range(600), labels.tolist(), cells), schema
    )
    class_counts = np.bincount(labels)
    model = HistogramForest.fit(
        train_df,
        5,
        tuple(class_counts),
        n_trees=3,
        max_depth=4,
        min_leaf=20,
        seed=7,
        cores=5,
    )
    blocks = histogram_forest._build_blocks(train_df, model.thresholds, 1).collect()
    codes = np.hstack(
        [np.frombuffer(block.codes, np.uint8).reshape(5, -1) for block in blocks]
    )
    row_counts = {
        block.block: np.frombuffer(block.copies, np.int64) for block in blocks
    }
    assert len(blocks) > 1 and codes.shape[1] < 600
    assert list(
        np.bincount(codes[0] % 2, np.hstack(list(row_counts.values())))
    ) == list(class_counts)

    def weighted_class_counts(weights):
        return np.bincount(codes[0] % 2, weights) * class_counts[::-1]

    def gini_impurity(weights):
        return (
            2
            * weighted_class_counts(weights).prod()
            / weighted_class_counts(weights).sum()
        )

    def split_gain(weights, feature, last_bin):
        left = weights * (codes[feature] // 2 <= last_bin)
        if min(left.sum(), (weights - left).sum()) < 20:
            return 0
        return (
            gini_impurity(weights) - gini_impurity(left) - gini_impurity(weights - left)
        )

    scores = np.zeros(600)
    importances = np.zeros((3, 5))
    for tree_idx, tree in enumerate(model.trees):
        block_weights = [
            histogram_forest._sample_bootstrap_weights(n, [7, 0, tree_idx, block])
            for block, n in row_counts.items()
        ]
        splits = {node: split for node, *split in tree.splits.tolist()}
        level = {1: (np.hstack(block_weights), np.ones(600, bool))}
        for depth in range(5):
            splittable = [
                n
                for n, (w, _) in level.items()
                if depth < 4 and w.sum() > 39 and gini_impurity(w)
            ]
            candidates = histogram_forest._sample_candidate_features(
                len(splittable), 5, [7, 1, tree_idx, depth]
            )
            for node, features in zip(splittable, candidates):
                weights = level[node][0]
                best_gain = max(
                    split_gain(weights, feature, bin_idx)
                    for feature in features
                    for bin_idx in range(32)
                )
                assert (
                    split_gain(weights, *splits[node]) if node in splits else 0
                ) == pytest.approx(best_gain)
            parents, level = level, {}
            for node, (weights, node_mask) in parents.items():
                if node not in splits:
                    scores[node_mask] += (
                        weighted_class_counts(weights)[1]
                        / weighted_class_counts(weights).sum()
                        / 3
                    )
                    continue
                feature, last_bin = splits[node]
                importances[tree_idx, feature] += split_gain(weights, feature, last_bin)
                left_bin_mask = codes[feature] // 2 <= last_bin
                left_row_mask = (
                    counts[:, feature] <= model.thresholds[feature][last_bin]
                )
                level[2 * node] = weights * left_bin_mask, node_mask & left_row_mask
                level[2 * node + 1] = (
                    weights * ~left_bin_mask,
                    node_mask & ~left_row_mask,
                )
        assert not level
    normalised_importances = importances / importances.sum(axis=1, keepdims=True)
    assert model.importances() == pytest.approx(normalised_importances.mean(axis=0))
    assert [
        row.score for row in sorted(model.scored(train_df).collect())
    ] == pytest.approx(scores)


def test_bootstrap_samples_duplicate_rows_independently():
    weights = histogram_forest._sample_bootstrap_weights(
        np.repeat([1, 6], 200_000), [1]
    ).reshape(2, -1)
    assert weights.mean(axis=1) == pytest.approx([1, 6], rel=0.02)
    assert weights.var(axis=1) == pytest.approx([1, 6], rel=0.02)


def test_conversion_report_finds_predictive_feature_at_scale(events, target):
    (summary,) = publish_conversion_report(
        events, target, SMALL_FOREST_SETTINGS
    ).collect()
    assert (summary.n_orgs, summary.top_forest_activity) == (N_ORGS, "c")
    assert summary.mean_auc == 1


@pytest.mark.parametrize("activity, auc", [("activity_name", 1), ("string(NULL)", 0.5)])
def test_cross_validation_scores_every_org_at_scale(events, target, activity, auc):
    events = events.withColumn("activity_name", expr(activity))
    scores = cross_validate(events, target, SMALL_FOREST_SETTINGS).collect()
    assert sorted(int(row.organization_id) for row in scores) == list(range(N_ORGS))
    assert {(row.fold, row.fold_auc) for row in scores} == {(1, auc), (2, auc)}
    assert all(0 <= row.score <= 1 for row in scores)


def test_feature_importance_is_independent_of_partition_count(spark, events):
    def compute_ranking():
        return forest.compute_feature_importance(
            Examples.of(build_count_maps(events)), SMALL_FOREST_SETTINGS
        ).collect()

    baseline = compute_ranking()
    assert baseline[0].activity_name == "c" and baseline[-1] == (
        "constant",
        N_ORGS,
        0.0,
        4,
    )
    assert sum(row.importance for row in baseline) == pytest.approx(1)
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert compute_ranking() == baseline
