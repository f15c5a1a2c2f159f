"""Conversion rates and time to convert."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from trialmetry.operators import conversion
from trialmetry.plans import sql_parts as sql
from trialmetry.plans.inputs import EXPORTED_AT, load_goal_profiles, load_profiles


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute activation, conversion overall and by activation, and median days to convert."""
    return conversion.headline_kpis(load_goal_profiles(spark, data_dir))


HEADLINE_KPIS_SQL = f"""
WITH {sql.EVENT_LOG_CTES}
SELECT count(*) AS n_total, count(*) FILTER (converted) AS n_converted,
       count(*) FILTER (NOT converted) AS n_not_converted, avg(converted::INT) AS conv_rate,
       count(*) FILTER (activated) AS n_activated, avg(activated::INT) AS activation_rate,
       avg(converted::INT) FILTER (activated) AS conv_if_activated,
       avg(converted::INT) FILTER (NOT activated) AS conv_if_not_activated,
       median(days::DOUBLE) FILTER (converted) AS median_days_to_convert
FROM orgs"""


def cohort_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion rate by trial start month."""
    return conversion.cohort_conversion(load_profiles(spark, data_dir))


COHORT_CONVERSION_SQL = f"""
WITH {sql.EVENT_LOG_CTES}
SELECT strftime(trial_start, '%Y-%m') AS trial_start_month, count(*) AS n_orgs,
       count(*) FILTER (converted) AS n_conv, avg(converted::INT) AS conv_rate
FROM orgs WHERE trial_start IS NOT NULL GROUP BY ALL"""


def tier_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion by engagement tier to show whether it correlates with broader usage."""
    return conversion.tier_conversion(load_profiles(spark, data_dir))


TIER_CONVERSION_SQL = f"""
WITH {sql.EVENT_LOG_CTES}
SELECT tier AS engagement_tier, count(*) AS n_orgs, count(*) FILTER (converted) AS n_converted,
       avg(converted::INT) AS conv_rate
FROM orgs WHERE tier IS NOT NULL GROUP BY ALL"""


def time_to_convert_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the whole days from trial start to conversion."""
    return conversion.time_to_convert_stats(load_profiles(spark, data_dir))


TIME_TO_CONVERT_STATS_SQL = f"""
WITH {sql.EVENT_LOG_CTES}
SELECT count(days) AS n_converters, avg(days) AS mean_days, median(days::DOUBLE) AS median_days,
       stddev_samp(days) AS std_days, min(days) AS min_days, max(days) AS max_days,
       quantile_cont(days::DOUBLE, 0.25) AS p25_days, quantile_cont(days::DOUBLE, 0.75) AS p75_days
FROM orgs WHERE converted"""


def conversion_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of converters who had converted by days 1, 3, 7, 14, 21 and 30."""
    return conversion.conversion_milestones(load_profiles(spark, data_dir))


CONVERSION_MILESTONES_SQL = f"""
WITH {sql.EVENT_LOG_CTES}
SELECT within_days,
       (SELECT count(*) FROM orgs WHERE converted AND days <= within_days) AS n_converted,
       (SELECT avg((days <= within_days)::INT) FROM orgs WHERE converted) AS share_of_converters
FROM unnest([1, 3, 7, 14, 21, 30]) AS milestones(within_days)"""


def time_to_convert_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count converters in 30 equal-width bins of days to convert."""
    return conversion.time_to_convert_histogram(load_profiles(spark, data_dir))


TIME_TO_CONVERT_HISTOGRAM_SQL = f"""
WITH {sql.EVENT_LOG_CTES},
bins AS (
    SELECT min(days) - if(min(days) = max(days), 0.5, 0) AS low,
           greatest(max(days) - min(days), 1) AS span, unnest(range(30))::INT AS bin
    FROM orgs WHERE converted HAVING count(days) > 0)
SELECT bin, low + bin * span / 30 AS lo, low + (bin + 1) * span / 30 AS hi,
       (SELECT count(*) FROM orgs
        WHERE converted AND (days - low) * 30 >= bin * span
          AND ((days - low) * 30 < (bin + 1) * span OR bin = 29)) AS n_converters
FROM bins"""


def conversion_survival_curve(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Estimate cumulative conversion by trial day, accounting for right-censored trials."""
    return conversion.estimate_survival_curve(load_profiles(spark, data_dir), as_of)


CONVERSION_SURVIVAL_CURVE_SQL = f"""
WITH {sql.EVENT_LOG_CTES},
trials AS (
    SELECT converted AND converted_at < TIMESTAMP '2024-05-01' AS seen,
           if(seen, converted_at, TIMESTAMP '2024-05-01') AS ended,
           greatest(floor({sql.days("trial_start", "ended")}), 0)::INT AS duration
    FROM orgs
    WHERE trial_start < TIMESTAMP '2024-05-01' AND NOT (converted AND converted_at IS NULL)),
exits AS (
    SELECT duration AS trial_day, count(*) FILTER (seen) AS n_converted,
           count(*) FILTER (NOT seen) AS n_censored
    FROM trials GROUP BY ALL),
steps AS (
    SELECT trial_day, (SELECT count(*) FROM trials WHERE duration >= trial_day) AS n_at_risk,
           n_converted, n_censored
    FROM exits)
SELECT *,
       1 - product(1 - n_converted / n_at_risk) OVER (ORDER BY trial_day) AS cumulative_conversion
FROM steps"""


def conversion_deadline_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conversions by trial length and days from trial end to show any deadline effect."""
    return conversion.conversions_by_deadline_offset(load_profiles(spark, data_dir))


CONVERSION_DEADLINE_PROFILE_SQL = f"""
WITH {sql.EVENT_LOG_CTES},
buyers AS (
    SELECT round({sql.days("trial_start", "trial_end")})::INT AS trial_days,
           floor({sql.days("trial_end", "converted_at")})::INT AS days_past_end
    FROM orgs WHERE converted AND trial_days IS NOT NULL AND days_past_end IS NOT NULL)
SELECT DISTINCT *, count(*) OVER (PARTITION BY trial_days, days_past_end) AS n_converters,
       n_converters / count(*) OVER (PARTITION BY trial_days) AS share,
       cume_dist() OVER (PARTITION BY trial_days ORDER BY days_past_end) AS cumulative_share
FROM buyers"""
