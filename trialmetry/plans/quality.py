"""Data quality checks for the event log and the live feed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from trialmetry.operators import feed_quality, quality
from trialmetry.operators.cleaning import clean_events, clean_org_events
from trialmetry.operators.tracking import detect_tracking_anomalies
from trialmetry.plans import sql_parts as sql
from trialmetry.plans.inputs import EXPORTED_AT
from trialmetry.sources import raw_csv
from trialmetry.sources.tables import Tables


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and unparseable values in each column of the CSV exports."""
    return quality.profile_nulls(
        raw_csv.parse_archived_lines(Tables(spark, data_dir).export_lines())
    )


NULL_PROFILE_SQL = f"""
WITH {sql.CSV_LINES_CTES},
cells AS (
    SELECT unnest(range(1, 8)) AS field_no, unnest(fields) AS text,
           unnest([organization_id IS NULL, activity_name IS NULL, event_ts IS NULL,
                   converted IS NULL, converted_at IS NULL, trial_start IS NULL,
                   trial_end IS NULL]) AS lost
    FROM csv_rows)
SELECT string_split('{sql.EVENT_COLUMNS}', ', ')[field_no] AS column_name,
       count(*) FILTER (lost AND text IS NULL) AS n_missing,
       count(*) FILTER (lost AND text IS NOT NULL) AS n_unreadable,
       count(*) FILTER (lost) AS n_null, 100 * avg(lost::INT) AS pct_null
FROM range(1, 8) AS positions(field_no) LEFT JOIN cells USING (field_no) GROUP BY field_no"""


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicates and remaining duplicate (organisation, activity, timestamp) keys."""
    return quality.duplicate_report(Tables(spark, data_dir).trial_events())


DUPLICATE_REPORT_SQL = """
WITH copies AS (SELECT *, count(*) AS n FROM trial_events GROUP BY ALL)
SELECT coalesce(sum(n), 0)::BIGINT AS n_rows, count(*) AS n_clean,
       n_rows - n_clean AS n_duplicates, 100 * n_duplicates / nullif(n_rows, 0) AS pct_duplicates,
       coalesce(max(n), 0) AS max_copies,
       n_clean - count(DISTINCT row(organization_id, activity_name, event_ts)) AS n_key_duplicates
FROM copies"""


def near_duplicates_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicates and near duplicates (within one second) per activity."""
    return quality.count_near_duplicates(Tables(spark, data_dir).trial_events())


NEAR_DUPLICATES_BY_ACTIVITY_SQL = """
WITH copies AS (
    SELECT *, count(*) AS n FROM trial_events
    WHERE organization_id IS NOT NULL AND activity_name IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY ALL),
moments AS (
    SELECT activity_name, sum(n) AS n, sum(n - 1) AS extra,
           event_ts <= lag(event_ts) OVER w + INTERVAL 1 SECOND AS near
    FROM copies GROUP BY organization_id, activity_name, event_ts
    WINDOW w AS (PARTITION BY organization_id, activity_name ORDER BY event_ts))
SELECT activity_name, sum(n)::BIGINT AS n_rows, sum(extra)::BIGINT AS n_exact_copies,
       count(*) AS n_moments, count(*) FILTER (near) AS n_near_copies,
       n_near_copies / n_moments AS near_share
FROM moments GROUP BY activity_name"""


def conversion_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean events and organisations whose conversion flag and timestamp are inconsistent."""
    return quality.conversion_consistency(
        clean_events(Tables(spark, data_dir).trial_events())
    )


CONVERSION_CONSISTENCY_SQL = """
WITH flagged AS (
    SELECT DISTINCT *, converted AND converted_at IS NULL AS no_ts,
           NOT converted AND converted_at IS NOT NULL AS stray_ts
    FROM trial_events)
SELECT count(*) FILTER (no_ts) AS converted_no_ts,
       count(*) FILTER (stray_ts) AS not_converted_with_ts,
       count(*) FILTER (converted IS NULL) AS unknown_flag,
       count(DISTINCT organization_id) FILTER (no_ts OR stray_ts) AS n_orgs_affected
FROM flagged"""


def out_of_window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean events before or after their trial window, or with missing timestamps."""
    return quality.out_of_window_report(
        clean_events(Tables(spark, data_dir).trial_events())
    )


OUT_OF_WINDOW_REPORT_SQL = f"""
WITH {sql.EVENT_LOG_CTES},
placed AS (
    SELECT CASE WHEN event_ts IS NULL OR trial_start IS NULL OR trial_end IS NULL THEN 'unknown'
                WHEN event_ts < trial_start THEN 'before'
                WHEN event_ts > trial_start + to_days(trial_length_days) THEN 'after' END AS place
    FROM clean)
SELECT count(*) AS n_events, count(*) FILTER (place = 'before') AS n_before,
       count(*) FILTER (place = 'after') AS n_after,
       count(*) FILTER (place = 'unknown') AS n_unknown,
       count(place) AS n_outside, 100 * n_outside / nullif(n_events, 0) AS pct_outside
FROM placed"""


def org_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find organisation IDs that are null or have conflicting trial attributes."""
    return quality.find_org_key_violations(Tables(spark, data_dir).trial_events())


ORG_KEY_VIOLATIONS_SQL = """
SELECT organization_id, if(organization_id IS NULL, 'null_key', 'repeated_key') AS violation,
       count(DISTINCT row(converted, converted_at, trial_start, trial_end)) AS n_versions,
       count(*) AS n_rows,
       concat_ws(',', if(count(DISTINCT row(converted)) > 1, 'converted', NULL),
                      if(count(DISTINCT row(converted_at)) > 1, 'converted_at', NULL),
                      if(count(DISTINCT row(trial_start)) > 1, 'trial_start', NULL),
                      if(count(DISTINCT row(trial_end)) > 1, 'trial_end', NULL))
           AS conflicting_columns
FROM trial_events GROUP BY organization_id HAVING organization_id IS NULL OR n_versions > 1"""


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, columns, organisations and activities in the clean event log."""
    return quality.profile_table(clean_events(Tables(spark, data_dir).trial_events()))


TABLE_PROFILE_SQL = f"""
WITH {sql.EVENT_LOG_CTES}
SELECT count(*) AS n_rows, 10 AS n_columns, count(DISTINCT organization_id) AS n_orgs,
       count(DISTINCT activity_name) AS n_activities
FROM clean"""


def feed_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily deliveries by arrival delay, showing how many the streaming jobs exclude."""
    return feed_quality.lateness_report(Tables(spark, data_dir).event_deliveries())


FEED_LATENESS_REPORT_SQL = """
SELECT received_at::DATE AS received_on, count(*) AS n_deliveries,
       count(*) FILTER (received_at BETWEEN event_ts AND event_ts + INTERVAL 1 HOUR)
           AS n_within_hour,
       count(*) FILTER (received_at BETWEEN event_ts AND event_ts + INTERVAL 72 HOUR) AS n_on_time,
       count(*) FILTER (received_at > event_ts + INTERVAL 72 HOUR) AS n_late,
       count(*) FILTER (received_at < event_ts) AS n_early,
       count(*) FILTER (event_ts IS NULL) AS n_untimed, n_on_time / n_deliveries AS on_time_share
FROM event_deliveries GROUP BY received_on"""


def attribute_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live events whose trial attributes differ from the account record at event time."""
    tables = Tables(spark, data_dir)
    events = clean_org_events(tables.event_deliveries())
    return feed_quality.compute_attribute_drift(events, tables.trial_updates())


ATTRIBUTE_DRIFT_REPORT_SQL = f"""
WITH live AS (
    SELECT DISTINCT {sql.EVENT_COLUMNS} FROM event_deliveries
    WHERE organization_id IS NOT NULL AND event_ts IS NOT NULL),
paired AS (
    SELECT *, (SELECT u FROM trial_updates u
               WHERE u.organization_id = live.organization_id AND updated_at <= event_ts
               ORDER BY updated_at DESC, update_id DESC LIMIT 1) AS account
    FROM live)
SELECT event_ts::DATE AS event_date, count(*) AS n_events, count(account) AS n_compared,
       count(account) FILTER (converted IS DISTINCT FROM account.converted) AS n_other_converted,
       count(account) FILTER (converted_at IS DISTINCT FROM account.converted_at)
           AS n_other_converted_at,
       count(account) FILTER (trial_start IS DISTINCT FROM account.trial_start)
           AS n_other_trial_start,
       count(account) FILTER (trial_end IS DISTINCT FROM account.trial_end) AS n_other_trial_end
FROM paired GROUP BY event_date"""


def tracking_anomaly_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Compare each activity's daily organisation count with its baseline; flag drops and spikes."""
    return detect_tracking_anomalies(
        Tables(spark, data_dir).trial_events(), as_of.date()
    )


TRACKING_ANOMALY_ALERTS_SQL = f"""
WITH reaches AS (
    SELECT activity_name, event_ts::DATE AS day, count(DISTINCT organization_id) AS reach
    FROM trial_events WHERE activity_name IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL),
dates AS (
    SELECT DISTINCT activity_name, day + unnest([0, 7, 14, 21, 28]) AS calendar_date FROM reaches),
looks AS (SELECT *, calendar_date - unnest([0, 7, 14, 21, 28]) AS day FROM dates),
figures AS (
    SELECT activity_name, calendar_date,
           max(coalesce(reach, 0)) FILTER (day = calendar_date) AS n_orgs,
           median(coalesce(reach, 0)) FILTER (day < calendar_date) AS expected_orgs
    FROM looks LEFT JOIN reaches USING (activity_name, day) GROUP BY ALL)
SELECT *, (n_orgs - expected_orgs) / greatest(sqrt(expected_orgs), 1) AS deviation,
       CASE WHEN deviation < -4 THEN 'drop' WHEN deviation > 4 THEN 'spike' END AS alert
FROM figures WHERE calendar_date < DATE '{EXPORTED_AT.date()}' AND n_orgs + expected_orgs > 0"""
