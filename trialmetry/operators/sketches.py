"""Approximate metrics from mergeable sketches, whose size does not grow with the event log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from trialmetry.config import ModuleRules
from trialmetry.functions.modules import first_module
from trialmetry.functions.reports import explode_rows
from trialmetry.functions.times import month_label, month_start, week_start
from trialmetry.schemas import ACTIVITY_COL, ORG_ID_COL
from trialmetry.sources.folders import checkpoint_to_shared_folder

# 2**14 slots give distinct counts a standard error of about 0.8%.
LOG2_SKETCH_SLOTS = 14
SKETCHES_PER_BLOCK = 16


def build_daily_audience_sketches(raw: DataFrame, rules: ModuleRules) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of active organisations per module and calendar day."""
    return (
        raw.dropna(subset=[ORG_ID_COL, "event_ts"])
        .select(
            first_module(rules).alias("module_name"),
            col("event_ts").cast("date").alias("day"),
            # Hash the ID because the sketch ignores empty strings.
            xxhash64(ORG_ID_COL).alias("org_hash"),
        )
        .groupBy("module_name", "day")
        .agg(hll_sketch_agg("org_hash", LOG2_SKETCH_SLOTS).alias("sketch"))
    )


def active_orgs_by_period(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate active organisations per module by day, week and month."""
    starts = {"day": col("day"), "week": week_start("day"), "month": month_start("day")}
    periods = explode_rows(
        {"grain": grain, "period_start": start} for grain, start in starts.items()
    )
    return (
        sketches.select("module_name", periods, "sketch")
        .groupBy("module_name", "grain", "period_start")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_orgs"))
    )


def estimate_activity_overlap(raw: DataFrame) -> DataFrame:
    """Estimate how many organisations used either or both activities, for each activity pair.

    The self-join runs on per-activity theta sketches, not organisations or events. Sketches are
    grouped into blocks that are joined pairwise, so each is replicated per block, not per pair.
    """
    sketches = checkpoint_to_shared_folder(
        raw.dropna(subset=[ORG_ID_COL, ACTIVITY_COL])
        .groupBy(col(ACTIVITY_COL).alias("name"))
        .agg(theta_sketch_agg(xxhash64(ORG_ID_COL), LOG2_SKETCH_SLOTS).alias("sketch"))
    )
    last_block = max(sketches.count() - 1, 0) // SKETCHES_PER_BLOCK
    block = col("block")
    blocks = sketches.groupBy(
        pmod(xxhash64("name"), lit(last_block + 1)).alias("block")
    ).agg(collect_list(struct("name", "sketch")).alias("members"))
    left_blocks = blocks.select(
        block, explode(sequence(block, lit(last_block))), "members"
    )
    right_blocks = blocks.select(explode(sequence(lit(0), block)), block, "members")
    pairs = (
        left_blocks.toDF("low", "high", "these")
        .join(right_blocks.toDF("low", "high", "those"), ["low", "high"])
        .withColumn("a", explode("these"))
        .withColumn("b", explode("those"))
        .filter((col("low") < col("high")) | (col("a.name") < col("b.name")))
    )
    union_size = theta_sketch_estimate(
        theta_union("a.sketch", "b.sketch", LOG2_SKETCH_SLOTS)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("a.sketch", "b.sketch")
    )
    return pairs.select(
        least("a.name", "b.name").alias("activity_a"),
        greatest("a.name", "b.name").alias("activity_b"),
        union_size.alias("approx_either"),
        least(intersection_size, union_size).alias("approx_both"),
    )


def event_timing_quantiles(
    events: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90),
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate ``days_into_trial`` quantiles per activity, with rank error up to 1/``accuracy``."""
    quantiles = percentile_approx(
        "days_into_trial", [p / 100 for p in percentiles], accuracy
    )
    return (
        events.dropna(subset=[ACTIVITY_COL, "event_ts", "trial_start"])
        .groupBy(ACTIVITY_COL)
        .agg(
            count("*").alias("n_events"),
            *(
                quantiles[index].alias(f"p{p}_days")
                for index, p in enumerate(percentiles)
            ),
        )
    )


def find_heavy_hitter_orgs(raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find organisations that account for at least ``min_share`` of a month's raw rows.

    Uses a frequent-items sketch whose error is below 10% of ``min_share``. Filtering at 75% of
    ``min_share`` thus returns every organisation that reaches it and none below half of it.
    """
    candidates = expr(
        f"approx_top_k({ORG_ID_COL}, {round(2 / min_share)}, {round(40 / min_share)})"
    )
    return (
        raw.dropna(subset=[ORG_ID_COL, "event_ts"])
        .groupBy(month_start("event_ts").alias("month"))
        .agg(candidates.alias("candidates"), count("*").alias("month_rows"))
        .select(
            month_label("month").alias("event_month"),
            inline("candidates").alias(ORG_ID_COL, "approx_rows"),
            "month_rows",
        )
        .filter(col("approx_rows") >= 0.75 * min_share * col("month_rows"))
    )
