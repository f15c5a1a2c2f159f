"""Data quality checks for the event log. They report issues but never remove rows."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from trialmetry.functions.parsing import parse_as
from trialmetry.functions.reports import explode_rows
from trialmetry.functions.stats import percent
from trialmetry.functions.times import (
    interval_literal,
    to_micros,
    micros_between,
    time_bucket,
)
from trialmetry.operators.ordered import choose_time_bucket_width
from trialmetry.schemas import (
    ACTIVITY_COL,
    ATTRIBUTE_COLUMNS,
    EVENT_COLUMNS,
    EVENT_TYPES,
    ORG_ID_COL,
)


class KeyViolation(ValueError):
    """Raised when a key column contains null or duplicate values."""


def find_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return the null or duplicate values of ``key`` with their ``count``."""
    return df.groupBy(key).count().filter(col(key).isNull() | (col("count") > 1))


def validate_primary_key(df: DataFrame, key: str) -> None:
    """Raise ``KeyViolation`` with sample values unless ``key`` is unique and non-null."""
    examples = find_key_violations(df, key).take(5)
    if examples:
        raise KeyViolation(
            f"{key} is null or repeated; rows per value: {dict(examples)}"
        )


def profile_table(df: DataFrame) -> DataFrame:
    """Return a one-row summary of a table's row, column, organisation and activity counts."""
    org_activity_counts = df.groupBy(ORG_ID_COL, ACTIVITY_COL).count()
    return org_activity_counts.agg(
        zeroifnull(F.sum("count")).alias("n_rows"),
        lit(len(df.columns)).alias("n_columns"),
        count_distinct(ORG_ID_COL).alias("n_orgs"),
        count_distinct(ACTIVITY_COL).alias("n_activities"),
    )


def profile_nulls(unparsed_events: DataFrame) -> DataFrame:
    """Count missing and unparseable values per event column. Expects string columns."""
    counts = unparsed_events.agg(
        count("*").alias("n_lines"),
        *(count(name).alias(f"filled_{name}") for name in EVENT_COLUMNS),
        *(
            count(parse_as(col(name), data_type)).alias(f"parsed_{name}")
            for name, data_type in EVENT_TYPES.items()
        ),
    )
    n_lines = col("n_lines")
    return counts.select(
        explode_rows(
            {
                "column_name": name,
                "n_missing": n_lines - col(f"filled_{name}"),
                "n_unreadable": col(f"filled_{name}") - col(f"parsed_{name}"),
                "n_null": n_lines - col(f"parsed_{name}"),
                "pct_null": percent(n_lines - col(f"parsed_{name}"), n_lines),
            }
            for name in EVENT_COLUMNS
        )
    )


def with_duplicate_counts(raw: DataFrame) -> DataFrame:
    """Return each distinct event with its occurrence count in ``copies``."""
    return raw.groupBy(*EVENT_COLUMNS).agg(count("*").alias("copies"))


def duplicate_report(raw: DataFrame) -> DataFrame:
    """Return a one-row summary of exact duplicates and key duplicates.

    Key duplicates are distinct rows with the same organisation, activity and timestamp.
    """
    key_counts = (
        with_duplicate_counts(raw)
        .groupBy(ORG_ID_COL, ACTIVITY_COL, "event_ts")
        .agg(
            F.sum("copies").alias("n_rows"),
            count("*").alias("n_clean"),
            F.max("copies").alias("max_copies"),
        )
    )
    n_rows = zeroifnull(F.sum("n_rows"))
    n_clean = zeroifnull(F.sum("n_clean"))
    return key_counts.agg(
        n_rows.alias("n_rows"),
        n_clean.alias("n_clean"),
        (n_rows - n_clean).alias("n_duplicates"),
        percent(n_rows - n_clean, n_rows).alias("pct_duplicates"),
        zeroifnull(F.max("max_copies")).alias("max_copies"),
        (n_clean - count("*")).alias("n_key_duplicates"),
    )


def count_near_duplicates(
    raw: DataFrame, max_gap: timedelta = timedelta(seconds=1)
) -> DataFrame:
    """Count exact duplicates and near duplicates (at most ``max_gap`` apart) per activity.

    Each organisation's events are partitioned into time buckets. Events near the end of a bucket
    are replicated into the next, so every bucket can be processed independently.
    """
    width = max(choose_time_bucket_width(raw), 10 * max_gap)
    current_bucket = time_bucket("event_ts", width)
    next_bucket = time_bucket(col("event_ts") + interval_literal(max_gap), width)
    buckets = array_distinct(array(current_bucket, next_bucket))
    bucket_window = Window.partitionBy(ORG_ID_COL, ACTIVITY_COL, "block").orderBy(
        "event_ts"
    )
    gaps = (
        with_duplicate_counts(raw.dropna(subset=[ORG_ID_COL, ACTIVITY_COL, "event_ts"]))
        .select("*", posexplode(buckets).alias("blocks_ahead", "block"))
        .withColumn(
            "gap", micros_between(lag("event_ts").over(bucket_window), "event_ts")
        )
        .filter(col("blocks_ahead") == 0)
    )
    gap = col("gap")
    return (
        gaps.groupBy(ACTIVITY_COL)
        .agg(
            F.sum("copies").alias("n_rows"),
            F.sum(col("copies") - 1).alias("n_exact_copies"),
            count_if(gap.isNull() | (gap > 0)).alias("n_moments"),
            count_if(gap.between(1, to_micros(max_gap))).alias("n_near_copies"),
        )
        .withColumn("near_share", col("n_near_copies") / col("n_moments"))
    )


def consistency_metrics() -> list[Column]:
    """Return aggregates for events whose ``converted`` is null or contradicts ``converted_at``."""
    converted = col("converted")
    is_inconsistent = converted == col("converted_at").isNull()
    return [
        count_if(is_inconsistent & converted).alias("converted_no_ts"),
        count_if(is_inconsistent & ~converted).alias("not_converted_with_ts"),
        count_if(converted.isNull()).alias("unknown_flag"),
        count_distinct(when(is_inconsistent, col(ORG_ID_COL))).alias("n_orgs_affected"),
    ]


def conversion_consistency(clean_events: DataFrame) -> DataFrame:
    """Return ``consistency_metrics`` as a single row."""
    return clean_events.agg(*consistency_metrics())


def trial_window_metrics() -> list[Column]:
    """Return aggregates counting events before the trial, after it, or with unknown timing."""
    day = col("days_into_trial")
    trial_length = col("trial_length_days")
    n_outside = count_if(~col("event_within_trial"))
    return [
        count("*").alias("n_events"),
        count_if((day < 0) & trial_length.isNotNull()).alias("n_before"),
        count_if((day >= 0) & (day > trial_length)).alias("n_after"),
        count_if(day.isNull() | trial_length.isNull()).alias("n_unknown"),
        n_outside.alias("n_outside"),
        percent(n_outside, count("*")).alias("pct_outside"),
    ]


def out_of_window_report(clean_events: DataFrame) -> DataFrame:
    """Return ``trial_window_metrics`` as a single row."""
    return clean_events.agg(*trial_window_metrics())


def raw_quality_metrics() -> list[Column]:
    """Return aggregates over ``with_duplicate_counts`` for raw row, duplicate and null counts."""

    def count_raw_rows(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("copies"))))

    return [
        count_raw_rows(lit(True)).alias("n_rows"),
        (count_raw_rows(lit(True)) - count("*")).alias("n_duplicates_removed"),
        *(
            count_raw_rows(col(name).isNull()).alias(f"n_null_{name}")
            for name in EVENT_COLUMNS
        ),
    ]


def _has_conflicting_values(col_name: str) -> Column:
    partly_null = count(col_name).between(1, count("*") - 1)
    return partly_null | (F.min(col_name) != F.max(col_name))


def find_org_key_violations(raw: DataFrame) -> DataFrame:
    """Return organisation IDs that are null or have conflicting trial attributes."""
    versions = raw.groupBy(ORG_ID_COL, *ATTRIBUTE_COLUMNS).count()
    conflicts = concat_ws(
        ",", *(when(_has_conflicting_values(name), name) for name in ATTRIBUTE_COLUMNS)
    )
    null_key = col(ORG_ID_COL).isNull()
    return (
        versions.groupBy(ORG_ID_COL)
        .agg(
            when(null_key, "null_key").otherwise("repeated_key").alias("violation"),
            count("*").alias("n_versions"),
            F.sum("count").alias("n_rows"),
            conflicts.alias("conflicting_columns"),
        )
        .filter(null_key | (col("n_versions") > 1))
    )
