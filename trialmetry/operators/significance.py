"""Significance tests for the association of activity usage and goals with conversion.

All activities are tested in one pass over the sparse usage rows: organisations that never used an
activity add nothing to its sums and are counted only in the population totals.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    cume_dist,
    desc_nulls_last,
    min_by,
    struct,
    when,
)

from trialmetry.config import GOALS, Goal, Goals
from trialmetry.functions import stats
from trialmetry.functions.reports import explode_rows, report_rank
from trialmetry.operators.conversion import conversion_table_by_flag
from trialmetry.operators.organisations import (
    aggregate_audiences,
    audience_conversion_table,
)
from trialmetry.schemas import ACTIVITY_COL
from trialmetry.sources.local import collect_bounded, create_local_dataframe


def _with_significance_flag(results: DataFrame) -> DataFrame:
    return results.withColumn("significant", stats.is_significant(col("p_value")))


def activity_correlation(usage: DataFrame) -> DataFrame:
    """Compute each activity count's point-biserial correlation with conversion, and its p-value."""
    event_count = col("event_count")
    sums = aggregate_audiences(
        usage,
        ACTIVITY_COL,
        F.sum(event_count).alias("total"),
        F.sum(when(col("converted"), event_count).otherwise(0)).alias(
            "total_converted"
        ),
        F.sum(stats.to_decimal(event_count) * event_count).alias("total_of_squares"),
    )
    input_cols = (
        "n_all",
        "n_all_converted",
        "total",
        "total_converted",
        "total_of_squares",
    )
    r = stats.point_biserial(*map(col, input_cols))
    p_value = stats.correlation_p_value(col("correlation"), col("n_all"))
    ranked = sums.withColumn("correlation", r).orderBy(
        desc_nulls_last("correlation"), ACTIVITY_COL
    )
    return _with_significance_flag(
        ranked.select(ACTIVITY_COL, "correlation", p_value.alias("p_value"))
    )


def activity_chi_squared(usage: DataFrame) -> DataFrame:
    """Run Yates' chi-squared test of adoption against conversion for each testable activity."""
    table = audience_conversion_table()
    return _with_significance_flag(
        aggregate_audiences(usage)
        .filter(table.testable)
        .select(
            ACTIVITY_COL,
            table.successes.alias("used_converted"),
            table.failures.alias("used_not_converted"),
            table.other_successes.alias("unused_converted"),
            table.other_failures.alias("unused_not_converted"),
            table.chi_squared.alias("chi2"),
            table.p_value.alias("p_value"),
        )
    )


def activity_lift(usage: DataFrame) -> DataFrame:
    """Rank testable activities by the conversion lift of users over non-users."""
    table = audience_conversion_table()
    return (
        aggregate_audiences(usage)
        .filter(table.testable)
        .withColumn("lift", stats.lift(table.rate, table.other_rate))
        .select(
            ACTIVITY_COL,
            report_rank("lift", ACTIVITY_COL).alias("lift_rank"),
            table.size.alias("n_orgs_using"),
            table.rate.alias("conv_rate_used"),
            table.other_rate.alias("conv_rate_not_used"),
            "lift",
        )
    )


def top_activities(report: DataFrame, metric: str, k: int) -> DataFrame:
    """Return the top ``k`` rows of a per-activity report by ``metric``, breaking ties by name."""
    return report.orderBy(desc_nulls_last(metric), ACTIVITY_COL).limit(k)


def best_activity(metric: str) -> Column:
    """Aggregate to the activity with the highest non-null ``metric``, breaking ties by name."""
    sort_key = when(col(metric).isNotNull(), struct(-col(metric), ACTIVITY_COL))
    return min_by(ACTIVITY_COL, sort_key)


def summarize_significance(results: DataFrame) -> DataFrame:
    """Return one row of significant and total test counts, without multiple-testing correction."""
    return results.agg(
        count_if("significant").alias("n_significant"), count("*").alias("n_tested")
    )


def compute_q_values(results: DataFrame) -> DataFrame:
    """Compute each tested activity's Benjamini-Hochberg ``q_value`` and adjusted significance.

    With a few dozen activities, uncorrected tests yield one or two false positives by chance.
    """
    p_value = col("p_value")
    q_value = F.min("scaled").over(Window.orderBy(p_value.desc()))
    return (
        results.dropna(subset="p_value")
        .withColumn("scaled", p_value / cume_dist().over(Window.orderBy(p_value)))
        .select(ACTIVITY_COL, p_value, q_value.alias("q_value"))
        .withColumn("significant", stats.is_significant(col("q_value")))
        .orderBy(p_value, ACTIVITY_COL)
    )


def evaluate_goals(profiles: DataFrame, goals: Goals = GOALS) -> DataFrame:
    """Compute each goal's completion rate, conversion with and without it, and Yates' p-value."""

    def build_goal_metrics(goal: Goal) -> dict[str, object]:
        table = conversion_table_by_flag(col(goal.flag))
        return {
            "goal_no": goal.number,
            "n_achieved": table.size,
            "completion_rate": table.share,
            "conv_achieved": table.rate,
            "conv_not": table.other_rate,
            "p_value": table.p_value,
        }

    return _with_significance_flag(
        profiles.agg(explode_rows(map(build_goal_metrics, goals)))
    )


def _compute_rate_differences(tables: np.ndarray) -> np.ndarray:
    """Return the conversion rate difference per 2x2 goal-by-outcome table with no empty group."""
    tables = tables[(tables.sum(axis=2) > 0).all(axis=1)]
    rates = tables[:, :, 0] / tables.sum(axis=2)
    return rates[:, 0] - rates[:, 1]


def bootstrap_goal_intervals(
    profiles: DataFrame, goals: Goals = GOALS, n_resamples: int = 10_000, seed: int = 42
) -> DataFrame:
    """Compute each goal's conversion rate difference with a 95% bootstrap confidence interval.

    The difference between achievers and non-achievers depends only on the goal-by-outcome
    contingency table. Resampling organisations with replacement is therefore equivalent to a
    multinomial draw over its four cells, so any number of resamples needs one pass over the log.
    """

    def build_cell_counts(goal: Goal) -> dict[str, object]:
        table = conversion_table_by_flag(col(goal.flag))
        counts = (
            table.successes,
            table.failures,
            table.other_successes,
            table.other_failures,
        )
        return {"goal_no": goal.number, "cells": array(*counts)}

    intervals = []
    tables = collect_bounded(
        profiles.agg(explode_rows(map(build_cell_counts, goals))), len(goals), "goals"
    )
    for goal_no, counts in tables:
        observed = _compute_rate_differences(np.reshape(counts, (1, 2, 2)))
        if observed.size == 0:
            intervals.append((goal_no, None, None, None))
            continue
        rng = np.random.default_rng([seed, goal_no])
        draws = rng.multinomial(
            sum(counts), np.divide(counts, sum(counts)), size=n_resamples
        )
        low, high = np.percentile(
            _compute_rate_differences(draws.reshape(-1, 2, 2)), [2.5, 97.5]
        )
        intervals.append((goal_no, observed[0], low, high))
    schema = "goal_no int, rate_diff double, ci_low double, ci_high double"
    return create_local_dataframe(profiles.sparkSession, intervals, schema)
