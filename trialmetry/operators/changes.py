"""Change detection for incremental feeds: new events and organisation updates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    max_by,
    row_number,
    struct,
    when,
    xxhash64,
)

from trialmetry.config import Goals
from trialmetry.functions.reports import explode_rows
from trialmetry.functions.times import time_bucket
from trialmetry.operators.cleaning import to_event_structs
from trialmetry.operators.ordered import (
    choose_time_bucket_width,
    with_lag,
    with_running_aggregates,
)
from trialmetry.schemas import (
    ACTIVITY_COL,
    ATTRIBUTE_COLUMNS,
    EVENT_COLUMNS,
    ORG_ID_COL,
)

# At 8 bytes per hash, this caps the broadcast keys at 32 MB.
MAX_BROADCAST_HASHES = 4_000_000


def prefilter_by_keys(
    history: DataFrame, feed: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the ``history`` rows that match ``feed`` on ``keys``.

    If the feed has at most ``MAX_BROADCAST_HASHES`` distinct keys, their hashes are broadcast to
    filter ``history`` without shuffling it. Otherwise all of ``history`` is returned, so callers
    must still join on the exact keys.
    """
    key_hash = xxhash64(*keys)
    feed_hashes = feed.select(key_hash.alias("_digest")).distinct()
    if feed_hashes.count() > MAX_BROADCAST_HASHES:
        return history
    return history.join(broadcast(feed_hashes), key_hash == col("_digest"), "left_semi")


def select_goal_deciding_events(
    events: DataFrame, goals: Goals, *order_cols: str
) -> DataFrame:
    """Keep only as many distinct events per organisation and activity as the goals require.

    Combined with any later events, these yield the same goal flags as the full history. Duplicates
    keep the minimum of each of ``order_cols``, and the first events in that order are selected.
    """
    thresholds = {
        goal.activity: goal.min_events
        for goal in sorted(goals, key=lambda g: g.min_events)
    }
    limit = coalesce(
        *(when(col(ACTIVITY_COL) == name, k) for name, k in thresholds.items())
    )
    window = Window.partitionBy(ORG_ID_COL, ACTIVITY_COL).orderBy(
        *order_cols, *EVENT_COLUMNS[2:]
    )
    return (
        events.filter(col(ACTIVITY_COL).isin(list(thresholds)))
        .groupBy(*EVENT_COLUMNS)
        .agg(count("*"), *(F.min(name).alias(name) for name in order_cols))
        .withColumn("rank", row_number().over(window))
        .filter((col("rank") <= max(thresholds.values())) & (col("rank") <= limit))
        .select(*EVENT_COLUMNS, *order_cols)
    )


def find_new_events(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Return the distinct ``feed`` events not in ``history``. Both may contain duplicates."""
    existing_events = to_event_structs(prefilter_by_keys(history, feed, EVENT_COLUMNS))
    return (
        to_event_structs(feed)
        .join(existing_events, "event", "left_anti")
        .select("event.*")
    )


def _drop_invalid_updates(updates: DataFrame) -> DataFrame:
    return updates.dropna(subset=[ORG_ID_COL, "updated_at"])


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per organisation, breaking ties by the highest ``update_id``."""
    latest = F.max(struct("updated_at", "update_id", *ATTRIBUTE_COLUMNS)).alias(
        "newest"
    )
    return (
        _drop_invalid_updates(updates)
        .groupBy(ORG_ID_COL)
        .agg(latest)
        .select(ORG_ID_COL, "newest.*")
    )


def status_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per organisation, each version valid until the next change."""
    states = (
        _drop_invalid_updates(updates)
        .groupBy(ORG_ID_COL, col("updated_at").alias("valid_from"))
        .agg(max_by(struct(*ATTRIBUTE_COLUMNS), "update_id").alias("state"))
    )
    changes = (
        with_lag(states, [ORG_ID_COL], "valid_from", carry=["state"])
        .filter(~col("state").eqNullSafe(col("previous.state")))
        .select(ORG_ID_COL, "valid_from", "state", lit(1).alias("versions"))
    )
    bucket = time_bucket("valid_from", choose_time_bucket_width(updates))
    version = col("running_versions")
    changed_at = col("valid_from")
    # Each change emits one row that opens a version and one that closes the previous version.
    # The aggregation below merges each version's opening and closing rows.
    boundary_rows = explode_rows(
        [
            {
                "version_no": version,
                "state": col("state"),
                "valid_from": changed_at,
                "valid_to": None,
            },
            {
                "version_no": version - 1,
                "state": None,
                "valid_from": None,
                "valid_to": changed_at,
            },
        ]
    )
    return (
        with_running_aggregates(
            changes, [ORG_ID_COL], bucket, ["valid_from"], {"versions": F.sum}
        )
        .select(ORG_ID_COL, boundary_rows)
        .select("*", "state.*")
        .groupBy(ORG_ID_COL, "version_no")
        .agg(
            *(
                F.max(name).alias(name)
                for name in (*ATTRIBUTE_COLUMNS, "valid_from", "valid_to")
            )
        )
        .filter(col("version_no") > 0)
    )
