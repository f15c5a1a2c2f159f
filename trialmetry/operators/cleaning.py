"""Cleaning and deduplication of raw events.

Two rows are duplicates if all seven columns match under null-safe equality. Duplicates are removed
map-side before the shuffle, and the shuffle is keyed on the whole row, so neither heavy duplication
nor one very large organisation causes skew.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when, xxhash64

from trialmetry.functions.times import (
    DAY,
    days_between,
    interval_literal,
    whole_days_between,
)
from trialmetry.operators.joins import skew_join
from trialmetry.schemas import ACTIVITY_COL, EVENT_COLUMNS, ORG_ID_COL
from trialmetry.sources.folders import checkpoint_to_shared_folder

# Maximum rows per organisation, including duplicates, to co-locate in a single partition.
MAX_ORG_ROWS = 20_000
# Size tasks by row count: clustered rows compress so well that sizing by shuffle bytes would spill.
ROWS_PER_TASK = 500_000


def deduplicate_events(raw: DataFrame) -> DataFrame:
    """Return one row per distinct event."""
    return raw.select(*EVENT_COLUMNS).distinct()


def to_event_structs(raw: DataFrame) -> DataFrame:
    """Pack each distinct event into an ``event`` struct for use as a null-safe join key."""
    return raw.select(struct(*EVENT_COLUMNS).alias("event")).distinct()


def with_trial_context(df: DataFrame) -> DataFrame:
    """Add event timing relative to each row's trial dates. Events outside the trial are kept."""
    is_within_trial = col("days_into_trial").between(0, col("trial_length_days"))
    return df.withColumns(
        {
            "days_into_trial": days_between("trial_start", "event_ts"),
            "trial_length_days": whole_days_between("trial_start", "trial_end"),
        }
    ).withColumn("event_within_trial", coalesce(is_within_trial, lit(False)))


def clean_events(raw: DataFrame) -> DataFrame:
    """Deduplicate events and add trial context, keeping rows with a null organisation ID."""
    return with_trial_context(deduplicate_events(raw))


def cluster_events_by_org(
    raw: DataFrame, max_org_rows: int = MAX_ORG_ROWS
) -> DataFrame:
    """Return the same rows as ``clean_events``, clustered by organisation.

    Clustering improves shuffle and file compression of the repeated ID and attributes, and lets
    per-organisation counts aggregate map-side. A first pass finds skewed organisations with more
    than ``max_org_rows`` rows, which are deduplicated with a full-row shuffle key instead of in a
    single task.
    """
    keyed = raw.select(*EVENT_COLUMNS, xxhash64(ORG_ID_COL).alias("_org"))
    skewed_orgs = checkpoint_to_shared_folder(
        keyed.groupBy("_org").count().filter(col("count") > max_org_rows)
    )
    joined = skew_join(keyed, skewed_orgs, "_org", "left")
    is_skewed = col("count").isNotNull()
    parallelism = raw.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, math.ceil(raw.count() / ROWS_PER_TASK))
    colocated = (
        joined.filter(~is_skewed)
        .select(*EVENT_COLUMNS)
        .repartition(n_partitions, ORG_ID_COL)
    )
    events = deduplicate_events(joined.filter(is_skewed)).union(
        deduplicate_events(colocated)
    )
    return with_trial_context(events.sortWithinPartitions(ORG_ID_COL))


def drop_null_orgs(df: DataFrame) -> DataFrame:
    """Drop rows with a null organisation ID."""
    return df.filter(col(ORG_ID_COL).isNotNull())


def clean_org_events(raw: DataFrame) -> DataFrame:
    """Return cleaned events with a non-null organisation ID, the base input for the analyses.

    When a result is unaffected by duplicates, Catalyst drops the deduplication and its shuffle.
    """
    return clean_events(drop_null_orgs(raw))


def clean_early_events(raw: DataFrame, days: float) -> DataFrame:
    """Apply ``clean_org_events`` for analyses that ignore events after a trial's first ``days``.

    Later rows keep only their organisation's attributes, so they deduplicate before the shuffle.
    """
    is_after_cutoff = col("event_ts") > col("trial_start") + interval_literal(
        days * DAY
    )
    masked_cols = {
        name: when(is_after_cutoff, None).otherwise(col(name))
        for name in (ACTIVITY_COL, "event_ts")
    }
    return clean_org_events(raw.withColumns(masked_cols))
