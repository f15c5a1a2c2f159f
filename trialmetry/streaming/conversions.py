"""Streaming jobs for pre-conversion usage and conversion propensity scores.

Both may need past events at any later time, so streaming state would grow without bound. Events are
stored in tables partitioned by week instead, and each batch reads only the partitions it needs.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    map_from_entries,
    sequence,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from trialmetry.functions.times import interval_literal, timestamp_literal, week_start
from trialmetry.ml.logistic import FirstWeekModel, in_first_week
from trialmetry.operators.changes import prefilter_by_keys, find_new_events
from trialmetry.operators.cleaning import drop_null_orgs, with_trial_context
from trialmetry.operators.lookback import usage_before_conversion
from trialmetry.schemas import ACTIVITY_COL, EVENT_COLUMNS, EVENTS_SCHEMA, ORG_ID_COL
from trialmetry.session import cached
from trialmetry.sources.batch_tables import (
    PART,
    PartitionedTable,
    UpsertTable,
    hash_partition,
)
from trialmetry.sources.outputs import get_current_version_path
from trialmetry.streaming import feeds
from trialmetry.streaming.feeds import AVAILABLE_NOW, Trigger


def _arrivals_table(spark: SparkSession, target: str) -> PartitionedTable:
    """Return the table of deduplicated events and conversions.

    Conversion rows have ``converted_at`` set and null event fields.
    """
    schema = (
        "organization_id string, activity_name string, event_ts timestamp_ntz, "
        "converted_at timestamp_ntz"
    )
    week = week_start(coalesce("event_ts", "converted_at"))
    return PartitionedTable(spark, f"{target}/arrivals", schema, week)


def _context_table(spark: SparkSession, target: str) -> UpsertTable:
    schema = (
        "organization_id string, converted_at timestamp_ntz, n_events bigint, "
        "n_activities bigint, last_event_ts timestamp_ntz"
    )
    return UpsertTable(
        spark, f"{target}/conversion_context", schema, key=[ORG_ID_COL, "converted_at"]
    )


def _explode_weeks(start: Column, end: Column) -> Column:
    return explode(
        sequence(week_start(start), week_start(end), expr("INTERVAL 7 DAYS"))
    )


def _select_conversions(arrivals: DataFrame) -> DataFrame:
    return arrivals.dropna(subset="converted_at").select(ORG_ID_COL, "converted_at")


def _get_new_arrivals(
    arrivals_table: PartitionedTable, batch_df: DataFrame, batch_id: int
) -> DataFrame:
    """Return the batch's events (deduplicated upstream) and any conversions not yet stored."""
    incoming = _select_conversions(batch_df).distinct()
    existing = arrivals_table.read(
        batch_id - 1, incoming.select(week_start("converted_at"))
    )
    new_conversions = incoming.join(
        _select_conversions(existing), incoming.columns, "anti"
    )
    return batch_df.dropna(subset="event_ts").unionByName(
        new_conversions, allowMissingColumns=True
    )


def _get_affected_conversions(
    arrivals_table: PartitionedTable, batch_id: int, span: timedelta
) -> DataFrame:
    """Return conversions that are new in this batch or whose lookback may include its events."""
    new_arrivals = arrivals_table.added_in(batch_id)
    converted_at = col("converted_at")
    affected_ranges = (
        new_arrivals.dropna(subset="event_ts")
        .groupBy(ORG_ID_COL, PART)
        .agg(
            F.min("event_ts").alias("after"),
            (F.max("event_ts") + interval_literal(span)).alias("until"),
        )
    )
    candidates = arrivals_table.read(
        batch_id, affected_ranges.select(_explode_weeks(col("after"), col("until")))
    )
    in_range = (col("after") < converted_at) & (converted_at <= col("until"))
    affected = (
        _select_conversions(candidates)
        .join(affected_ranges, ORG_ID_COL)
        .filter(in_range)
    )
    return (
        _select_conversions(affected)
        .union(_select_conversions(new_arrivals))
        .distinct()
    )


def start_conversion_context(
    updates: DataFrame,
    deliveries: DataFrame,
    target: str,
    trigger: Trigger = AVAILABLE_NOW,
    span: timedelta = timedelta(days=7),
) -> list[StreamingQuery]:
    """Upsert each conversion with a summary of its on-time events in the preceding ``span``.

    Conversions may be reported arbitrarily late, and either stream may run ahead of the other.
    """
    conversions = (
        updates.filter("converted").select(ORG_ID_COL, "converted_at").dropna()
    )
    deliveries = drop_null_orgs(deliveries)
    events = feeds.deduplicate_with_watermark(
        feeds.select_on_time_events(deliveries), "event_ts"
    )
    events = events.select(ORG_ID_COL, ACTIVITY_COL, "event_ts")
    arrivals_table = _arrivals_table(updates.sparkSession, target)
    context_table = _context_table(updates.sparkSession, target)
    converted_at = col("converted_at")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        arrivals_table.commit(
            _get_new_arrivals(arrivals_table, batch_df, batch_id), batch_id
        )
        with cached(
            _get_affected_conversions(arrivals_table, batch_id, span)
        ) as affected:
            stored = arrivals_table.read(
                batch_id,
                affected.select(
                    _explode_weeks(converted_at - interval_literal(span), converted_at)
                ),
            )
            recent_events = prefilter_by_keys(
                stored.dropna(subset="event_ts"), affected, [ORG_ID_COL]
            )
            context_table.commit(
                usage_before_conversion(affected, recent_events, span), batch_id
            )

    combined = events.unionByName(conversions, allowMissingColumns=True)
    query = feeds.start_watermarked_stream(
        combined, deliveries, target, "conversion_context", trigger, process_batch
    )
    return [query]


def read_conversion_context(spark: SparkSession, target: str) -> DataFrame:
    """Read pre-conversion usage, one row per conversion reported so far."""
    return _context_table(spark, target).read()


def _first_week_events_table(spark: SparkSession, target: str) -> PartitionedTable:
    return PartitionedTable(
        spark, f"{target}/first_week_events", EVENTS_SCHEMA, week_start("event_ts")
    )


def _scores_table(spark: SparkSession, target: str) -> PartitionedTable:
    schema = "organization_id string, total_events bigint, counts map<string, bigint>, score double"
    return PartitionedTable(
        spark,
        f"{target}/conversion_scores",
        schema,
        hash_partition(ORG_ID_COL),
        key=[ORG_ID_COL],
    )


def _update_event_counts(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Return updated ``counts`` and ``total_events`` for the organisations in ``events``."""
    previous_counts = stored.join(
        events.select(ORG_ID_COL).distinct(), ORG_ID_COL, "semi"
    )
    return (
        previous_counts.select(ORG_ID_COL, explode("counts").alias(ACTIVITY_COL, "n"))
        .union(events.select(ORG_ID_COL, ACTIVITY_COL, lit(1)))
        .groupBy(ORG_ID_COL, ACTIVITY_COL)
        .agg(F.sum("n").alias("n"))
        .groupBy(ORG_ID_COL)
        .agg(
            F.sum("n").alias("total_events"),
            map_from_entries(collect_list(struct(ACTIVITY_COL, "n"))).alias("counts"),
        )
    )


def start_conversion_scores(
    deliveries: DataFrame,
    model_dir: str,
    trials_from: datetime,
    target: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Upsert the stored model's score for new trials as their first-week events arrive.

    Late events are never dropped. The model is pinned on a target's first run, so identical counts
    always produce identical scores.
    """
    spark = deliveries.sparkSession
    pinned_model_dir = f"{target}/model_in_use"
    if get_current_version_path(spark, pinned_model_dir) is None:
        FirstWeekModel.load(spark, model_dir).save(spark, pinned_model_dir)
    model = FirstWeekModel.load(spark, pinned_model_dir)
    events_table = _first_week_events_table(spark, target)
    scores_table = _scores_table(spark, target)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        events_table.commit(
            find_new_events(batch_df, events_table.read_for(batch_df, batch_id - 1)),
            batch_id,
        )
        new_events = events_table.added_in(batch_id)
        with cached(
            _update_event_counts(
                scores_table.read_for(new_events, batch_id - 1), new_events
            )
        ) as counts:
            scores_table.commit(model.with_score(counts), batch_id)

    is_eligible = in_first_week() & (
        col("trial_start") >= timestamp_literal(trials_from)
    )
    events = (
        with_trial_context(drop_null_orgs(deliveries))
        .filter(is_eligible)
        .select(*EVENT_COLUMNS)
    )
    return [
        feeds.start_stream(events, target, "conversion_scores", trigger, process_batch)
    ]


def read_conversion_scores(spark: SparkSession, target: str) -> DataFrame:
    """Read the current score of every new trial with a first-week event."""
    event_count = col("total_events").alias("first_week_events")
    return _scores_table(spark, target).read().select(ORG_ID_COL, event_count, "score")
