"""Streaming jobs backfilled from the recorded feeds. Each returns its final table.

Rerunning a backfill with the same ``target`` resumes from where it stopped.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trialmetry.ml.logistic import FIRST_WEEK_DAYS, FirstWeekModel, in_first_week
from trialmetry.operators.feature_matrix import build_count_maps
from trialmetry.plans import sql_parts as sql
from trialmetry.plans.inputs import (
    EXPORTED_AT,
    TRAINING_SPLIT,
    load_early_events,
    resolve_output_folder,
)
from trialmetry.sources.outputs import get_current_version_path, write_once
from trialmetry.sources.raw_csv import restore_exports
from trialmetry.sources.tables import Tables
from trialmetry.streaming import conversions, dormancy, goals, ingest, usage
from trialmetry.streaming.feeds import await_queries
from trialmetry.streaming.replay import RecordedFeed, replay


def _create_delivery_feed(
    spark: SparkSession, data_dir: str, target: str
) -> RecordedFeed:
    deliveries = Tables(spark, data_dir).event_deliveries()
    return RecordedFeed(
        deliveries, "received_at", f"{target}/replayed/event_deliveries"
    )


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest CSV exports as they arrive and return the per-file manifest."""
    target = resolve_output_folder(spark, target)
    restore = partial(restore_exports, Tables(spark, data_dir).export_lines())
    csv_dir = write_once(spark, f"{target}/replayed/exports", restore)
    await_queries(ingest.start_csv_ingest(spark, csv_dir, target))
    return ingest.read_manifest(spark, target)


STREAM_CSV_INGEST_SQL = f"""
WITH {sql.CSV_LINES_CTES}
SELECT file_name, count(*) FILTER (accepted) AS n_accepted,
       count(*) FILTER (NOT accepted) AS n_rejected,
       count(*) FILTER (accepted AND event_ts IS NULL) AS n_null_event_ts,
       min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM csv_lines GROUP BY file_name"""


def stream_clean_events(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate the stream, add trial context and quarantine deliveries that are not on time."""
    target = resolve_output_folder(spark, target)
    start_stream = partial(ingest.start_cleaning, target=target)
    replay([_create_delivery_feed(spark, data_dir, target)], start_stream)
    return ingest.read_clean_events(spark, target)


STREAM_CLEAN_EVENTS_SQL = f"WITH {sql.ON_TIME_CTE} {sql.clean_events_sql('on_time')}"


def stream_goal_progress(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Track each organisation's goal progress from the stream and report when it activates."""
    target = resolve_output_folder(spark, target)
    start_stream = partial(goals.start_goal_progress, target=target)
    replay([_create_delivery_feed(spark, data_dir, target)], start_stream)
    return goals.read_goal_progress(spark, target)


STREAM_GOAL_PROGRESS_SQL = f"""
WITH {sql.GOALS_CTE},
arrivals AS (
    SELECT {sql.EVENT_COLUMNS}, min(received_at) AS arrived_at, max(received_at) AS repeated_at
    FROM event_deliveries GROUP BY ALL),
orgs AS ({sql.org_profiles_sql("arrivals")}),
reached AS (
    SELECT organization_id, list(arrived_at ORDER BY arrived_at)[k] AS reached_at
    FROM arrivals JOIN goals USING (activity_name) GROUP BY organization_id, goal_no, k)
SELECT organization_id, n_goals AS goals_completed, stage AS funnel_stage,
       (SELECT max(reached_at) FROM reached r
        WHERE r.organization_id = orgs.organization_id AND activated) AS activated_at,
       (SELECT max(repeated_at) FROM arrivals a
        WHERE a.organization_id = orgs.organization_id) AS last_received_at
FROM orgs"""


def stream_hourly_module_usage(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Aggregate the deduplicated event stream into hourly usage per product module."""
    target = resolve_output_folder(spark, target)
    rules = Tables(spark, data_dir).module_maps()["staging"]
    start_stream = partial(usage.start_hourly_usage, rules=rules, target=target)
    replay([_create_delivery_feed(spark, data_dir, target)], start_stream)
    return usage.read_hourly_usage(spark, target)


STREAM_HOURLY_MODULE_USAGE_SQL = f"""
WITH {sql.ON_TIME_CTE},
classified AS (
    SELECT DISTINCT {sql.EVENT_COLUMNS},
           coalesce({sql.first_matching_module_sql("staging", "activity_name")}, 'Other') AS module_name
    FROM on_time WHERE organization_id IS NOT NULL)
SELECT date_trunc('hour', event_ts) AS hour_start, module_name, count(*) AS n_events,
       count(DISTINCT organization_id) AS n_orgs
FROM classified GROUP BY ALL"""


def stream_dormancy_alerts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Emit an alert when an organisation has been inactive for a week."""
    target = resolve_output_folder(spark, target)
    start_stream = partial(dormancy.start_dormancy_alerts, target=target)
    replay([_create_delivery_feed(spark, data_dir, target)], start_stream)
    return dormancy.read_dormancy_alerts(spark, target)


STREAM_DORMANCY_ALERTS_SQL = f"""
WITH {sql.ON_TIME_CTE},
moments AS (
    SELECT organization_id, event_ts, event_ts > lag(event_ts) OVER w + INTERVAL 7 DAY AS returns
    FROM on_time WHERE organization_id IS NOT NULL GROUP BY organization_id, event_ts
    WINDOW w AS (PARTITION BY organization_id ORDER BY event_ts)),
spells AS (
    SELECT *,
           count(*) FILTER (returns) OVER (PARTITION BY organization_id ORDER BY event_ts) AS spell
    FROM moments)
SELECT organization_id, max(event_ts) AS quiet_since, min(event_ts) AS spell_start,
       count(*) AS n_moments
FROM spells GROUP BY organization_id, spell
HAVING (SELECT max(event_ts) FROM moments) > quiet_since + INTERVAL 10 DAY"""


def stream_conversion_context(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Join the conversion and event streams to summarise activity in the week before conversion."""
    target = resolve_output_folder(spark, target)
    trial_updates = Tables(spark, data_dir).trial_updates()
    update_feed = RecordedFeed(
        trial_updates, "updated_at", f"{target}/replayed/trial_updates"
    )
    start_stream = partial(conversions.start_conversion_context, target=target)
    replay([update_feed, _create_delivery_feed(spark, data_dir, target)], start_stream)
    return conversions.read_conversion_context(spark, target)


STREAM_CONVERSION_CONTEXT_SQL = f"""
WITH {sql.ON_TIME_CTE},
conversions AS (
    SELECT DISTINCT organization_id, converted_at FROM trial_updates
    WHERE converted AND organization_id IS NOT NULL AND converted_at IS NOT NULL)
SELECT c.organization_id, c.converted_at, count(event_ts) AS n_events,
       count(DISTINCT activity_name) AS n_activities, max(event_ts) AS last_event_ts
FROM conversions c LEFT JOIN (SELECT DISTINCT {sql.EVENT_COLUMNS} FROM on_time) e
  ON e.organization_id = c.organization_id
 AND event_ts >= c.converted_at - INTERVAL 7 DAY AND event_ts < c.converted_at
GROUP BY ALL"""


def stream_conversion_scores(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train and save a first-week model if none exists, then score new trials as events arrive."""
    target = resolve_output_folder(spark, target)
    model_dir = f"{target}/model"
    if get_current_version_path(spark, model_dir) is None:
        count_maps = build_count_maps(
            load_early_events(spark, data_dir, FIRST_WEEK_DAYS), in_first_week()
        )
        FirstWeekModel.train(count_maps, before=TRAINING_SPLIT).save(spark, model_dir)
    replay(
        [_create_delivery_feed(spark, data_dir, target)],
        lambda feed: conversions.start_conversion_scores(
            feed, model_dir, EXPORTED_AT, target
        ),
    )
    return conversions.read_conversion_scores(spark, target)
