"""Engagement and retention queries."""

from pyspark.sql import DataFrame, SparkSession

from trialmetry.operators import engagement, retention
from trialmetry.operators.organisations import aggregate_daily_usage
from trialmetry.plans import sql_parts as sql
from trialmetry.plans.inputs import (
    load_events,
    load_profiles,
    load_events_with_duplicates,
    load_usage,
)


def daily_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean events per organisation by trial day and conversion status."""
    return engagement.compute_daily_engagement(
        aggregate_daily_usage(load_events(spark, data_dir))
    )


DAILY_ENGAGEMENT_SQL = f"""
WITH {sql.EVENT_LOG_CTES}
SELECT o.converted, trial_day, count(*) AS event_count,
       count(*) / (SELECT count(*) FROM orgs WHERE orgs.converted = o.converted) AS events_per_org
FROM log JOIN orgs o USING (organization_id) WHERE trial_day <= 30
GROUP BY o.converted, trial_day"""


def daily_engagement_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare converter and non-converter engagement on eight key trial days."""
    return engagement.compute_engagement_snapshot(daily_engagement(spark, data_dir))


DAILY_ENGAGEMENT_SNAPSHOT_SQL = f"""
SELECT trial_day,
       coalesce(sum(events_per_org) FILTER (converted), 0) AS converted_events_per_org,
       coalesce(sum(events_per_org) FILTER (NOT converted), 0) AS not_converted_events_per_org
FROM unnest([0, 1, 3, 7, 14, 21, 28, 30]) AS key_days(trial_day)
LEFT JOIN ({DAILY_ENGAGEMENT_SQL}) USING (trial_day) GROUP BY trial_day"""


def engagement_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each activity's event counts across the organisations that use it."""
    return engagement.engagement_depth(load_usage(spark, data_dir))


ENGAGEMENT_DEPTH_SQL = f"""
WITH {sql.EVENT_LOG_CTES}
SELECT activity_name, count(*) AS n_orgs_using, median(n::DOUBLE) AS median_events,
       avg(n) AS mean_events, quantile_cont(n::DOUBLE, 0.9) AS p90_events,
       row_number() OVER (ORDER BY median(n::DOUBLE) DESC, activity_name)::INT AS depth_rank
FROM usage GROUP BY activity_name HAVING count(*) >= 5"""


def event_volume_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, maximum and median event count per organisation."""
    return engagement.summarize_event_volume(load_profiles(spark, data_dir))


EVENT_VOLUME_SUMMARY_SQL = f"""
WITH {sql.EVENT_LOG_CTES}
SELECT count(*) AS n_orgs, min(volume) AS min_events, max(volume) AS max_events,
       median(volume::DOUBLE) AS median_events
FROM orgs"""


def event_volume_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 40-bin density histogram of log-transformed event volume by conversion status."""
    return engagement.event_volume_histogram(load_profiles(spark, data_dir))


EVENT_VOLUME_HISTOGRAM_SQL = f"""
WITH {sql.EVENT_LOG_CTES},
points AS (SELECT converted, ln(1 + volume) AS x FROM orgs),
bins AS (
    SELECT converted, min(x) - if(min(x) = max(x), 0.5, 0) AS low,
           if(min(x) = max(x), 1, max(x) - min(x)) / 40 AS width, unnest(range(40))::INT AS bin
    FROM points GROUP BY converted)
SELECT converted, bin, low + bin * width AS lo, low + (bin + 1) * width AS hi,
       count(*) FILTER (least(floor(round((x - low) / width, 9)), 39) = bin) AS n_orgs,
       n_orgs / (count(*) * width) AS density
FROM bins JOIN points USING (converted) GROUP BY converted, bin, low, width"""


def activity_breadth_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of distinct activities per organisation by conversion status."""
    return engagement.activity_breadth_histogram(load_profiles(spark, data_dir))


ACTIVITY_BREADTH_HISTOGRAM_SQL = f"""
WITH {sql.EVENT_LOG_CTES},
grid AS (
    SELECT converted, least(breadth, 20) AS own_bin, unnest(range(1, 21))::INT AS bin
    FROM orgs WHERE breadth BETWEEN 1 AND 21)
SELECT converted, bin, count(*) FILTER (own_bin = bin) AS n_orgs, n_orgs / count(*) AS density
FROM grid GROUP BY converted, bin"""


_ORG_WEEKS = """org_weeks AS (
    SELECT organization_id, converted, trial_start, trial_week, seen IS NOT NULL AS active
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS trial_week FROM orgs)
    LEFT JOIN (SELECT DISTINCT organization_id, trial_week, true AS seen FROM log)
        USING (organization_id, trial_week))"""


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of active organisations by trial week and conversion status."""
    return retention.weekly_retention(
        aggregate_daily_usage(load_events_with_duplicates(spark, data_dir))
    )


WEEKLY_RETENTION_SQL = f"""
WITH {sql.EVENT_LOG_CTES}, {_ORG_WEEKS}
SELECT converted, trial_week, count(*) FILTER (active) AS n_active, count(*) AS n_orgs,
       avg(active::INT) AS retention_rate
FROM org_weeks GROUP BY ALL"""


def cohort_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention by sign-up week and trial week, with lapsed and returning counts."""
    return retention.cohort_retention_matrix(
        load_events_with_duplicates(spark, data_dir)
    )


COHORT_RETENTION_MATRIX_SQL = f"""
WITH {sql.EVENT_LOG_CTES}, {_ORG_WEEKS},
weeks AS (
    SELECT *, lag(active) OVER w AS just_before,
           bool_or(active) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ever_before
    FROM org_weeks WINDOW w AS (PARTITION BY organization_id ORDER BY trial_week))
SELECT date_trunc('week', trial_start)::DATE AS cohort_week, trial_week, count(*) AS n_orgs,
       count(*) FILTER (active) AS n_active, avg(active::INT) AS retention_rate,
       count(*) FILTER (just_before AND NOT active) AS n_lapsed,
       count(*) FILTER (active AND ever_before AND NOT just_before) AS n_returned
FROM weeks WHERE trial_start IS NOT NULL GROUP BY ALL"""


def rolling_active_orgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 1-, 7- and 28-day active organisation counts and stickiness by date."""
    return retention.rolling_active_orgs(load_events_with_duplicates(spark, data_dir))


ROLLING_ACTIVE_ORGS_SQL = """
WITH visits AS (
    SELECT DISTINCT organization_id, event_ts::DATE AS day FROM trial_events
    WHERE organization_id IS NOT NULL AND event_ts IS NOT NULL)
SELECT event_date, count(DISTINCT organization_id) FILTER (day = event_date) AS active_1d,
       count(DISTINCT organization_id) FILTER (day > event_date - 7) AS active_7d,
       count(DISTINCT organization_id) AS active_28d, active_1d / active_28d AS stickiness
FROM (SELECT DISTINCT day AS event_date FROM visits)
JOIN visits ON day BETWEEN event_date - 27 AND event_date GROUP BY event_date"""
