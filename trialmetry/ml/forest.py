"""A random forest that predicts conversion from activity counts: importances and held-out AUC."""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    lit,
    shiftright,
    try_divide,
    when,
    xxhash64,
)

from trialmetry.functions.reports import report_rank
from trialmetry.ml.examples import Examples
from trialmetry.ml.histogram_forest import HistogramForest
from trialmetry.operators.ordered import with_running_aggregates
from trialmetry.schemas import ACTIVITY_COL, ORG_ID_COL
from trialmetry.sources.folders import checkpoint_to_shared_folder
from trialmetry.sources.local import create_local_dataframe
from trialmetry.threads import run_in_parallel

# MLlib rescans a few kilobytes per organisation at every tree level, too costly for larger inputs.
MAX_MLLIB_ORGS = 20_000


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters and cross-validation settings.

    ``max_depth`` defaults to MLlib's limit. ``min_leaf_share`` is the minimum fraction of
    organisations per leaf, rounded down but at least one. It bounds the model for any input size:
    by default a tree has under 1,000 leaves. With 0, trees grow until their leaves are pure.
    """

    trees: int = 300
    max_depth: int = 30
    seed: int = 42
    folds: int = 5
    min_leaf_share: float = 0.002


@dataclass(frozen=True)
class _MllibForest:
    model: RandomForestClassificationModel

    def importances(self) -> np.ndarray:
        return self.model.featureImportances.toArray()

    def scored(self, rows: DataFrame) -> DataFrame:
        return self.model.transform(rows).withColumn(
            "score", vector_to_array("probability")[1]
        )


def _build_count_features(examples: Examples) -> DataFrame:
    features_col = "cells" if examples.n_orgs > MAX_MLLIB_ORGS else "features"
    return examples.featured(value=lambda count: count).select(
        ORG_ID_COL, "converted", features_col
    )


def _fit_forest(
    examples: Examples,
    rows: DataFrame,
    settings: ForestSettings,
    n_concurrent_fits: int = 1,
) -> HistogramForest | _MllibForest | None:
    """Fit a forest with balanced class weights, or return ``None`` if either class is missing.

    Each row is weighted by the row count of the opposite class. Integer weights sum exactly in any
    order, so the fit does not depend on task completion order.
    """
    converted = col("converted")
    n_converted, n_unconverted = rows.agg(
        count_if(converted), count_if(~converted)
    ).first()
    if not (n_converted and n_unconverted):
        return None
    min_leaf_size = max(1, int(settings.min_leaf_share * (n_converted + n_unconverted)))
    if examples.n_orgs > MAX_MLLIB_ORGS:
        return HistogramForest.fit(
            rows,
            max(len(examples.users), 1),
            (n_unconverted, n_converted),
            n_trees=settings.trees,
            max_depth=settings.max_depth,
            min_leaf=min_leaf_size,
            seed=settings.seed,
            cores=math.ceil(
                rows.sparkSession.sparkContext.defaultParallelism / n_concurrent_fits
            ),
        )
    classifier = RandomForestClassifier(
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        minInstancesPerNode=min_leaf_size,
        seed=settings.seed,
        featureSubsetStrategy="sqrt",
        weightCol="weight",
        # Avoid sending all partially built trees to the executors at every level.
        cacheNodeIds=True,
    )
    class_weight = when(converted, n_unconverted).otherwise(n_converted)
    training_rows = rows.withColumns(
        {"label": converted.cast("double"), "weight": class_weight}
    )
    return _MllibForest(classifier.fit(training_rows))


def compute_feature_importance(
    examples: Examples, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Rank activities by impurity-based importance in a forest fitted on all organisations."""
    importances = [0.0] * len(examples.users)
    if examples.learnable:
        rows = examples.in_fixed_order(_build_count_features(examples), min_rows=1_000)
        importances = _fit_forest(examples, rows, settings).importances()
    importance_table = create_local_dataframe(
        examples.rows.sparkSession,
        zip(examples.users, examples.users.values(), importances),
        "activity_name string, n_orgs_using bigint, importance double",
    )
    return importance_table.withColumn(
        "importance_rank", report_rank("importance", ACTIVITY_COL)
    )


def with_stratified_folds(orgs: DataFrame, folds: int, seed: int) -> DataFrame:
    """Add a 1-based ``fold``, assigned round-robin within each class in a seeded random order."""
    hashed_orgs = orgs.withColumns(
        {"draw": xxhash64(ORG_ID_COL, lit(seed)), "dealt": lit(1)}
    )
    bucket = shiftright("draw", 52)
    ranked_orgs = with_running_aggregates(
        hashed_orgs, ["converted"], bucket, ["draw", ORG_ID_COL], {"dealt": F.sum}
    )
    fold = (col("running_dealt") - 1) % folds + 1
    return ranked_orgs.select(*orgs.columns, fold.cast("int").alias("fold"))


def score_out_of_fold(
    examples: Examples, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Return each organisation's ``fold`` and its ``score`` from a forest fitted on the other folds."""
    labels = examples.rows.select(ORG_ID_COL, "converted")
    fold_assignments = with_stratified_folds(
        labels, settings.folds, settings.seed
    ).select(ORG_ID_COL, "fold")
    rows = examples.in_fixed_order(
        _build_count_features(examples).join(fold_assignments, ORG_ID_COL),
        min_rows=4_000,
    )

    def score_fold(fold: int) -> DataFrame:
        held_out = rows.filter(col("fold") == fold)
        model = _fit_forest(
            examples, rows.filter(col("fold") != fold), settings, settings.folds
        )
        if model is None:
            return held_out.withColumn("score", lit(None).cast("double"))
        return model.scored(held_out)

    fold_ids = range(1, settings.folds + 1)
    scored_folds = run_in_parallel(
        rows.sparkSession, *(partial(score_fold, fold_id) for fold_id in fold_ids)
    )
    columns = (ORG_ID_COL, "converted", "fold", "score")
    return checkpoint_to_shared_folder(
        reduce(DataFrame.union, (df.select(*columns) for df in scored_folds))
    )


def compute_fold_aucs(scores: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC per fold from scores in [0, 1], counting tied pairs as 0.5."""
    converted = col("converted")
    counts_by_score = (
        scores.dropna(subset="score")
        .groupBy("fold", "score")
        .agg(
            count_if(converted).alias("positives"),
            count_if(~converted).alias("negatives"),
        )
    )
    bucket = floor(col("score") * 10_000)
    cumulative_counts = with_running_aggregates(
        counts_by_score, ["fold"], bucket, ["score"], {"negatives": F.sum}
    )
    concordant_pairs = col("positives") * (
        col("running_negatives") - col("negatives") / 2
    )
    n_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return cumulative_counts.groupBy("fold").agg(
        try_divide(F.sum(concordant_pairs), n_pairs).alias("fold_auc")
    )
