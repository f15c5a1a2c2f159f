"""Adoption of activities and product modules."""

from pyspark.sql import DataFrame, SparkSession

from trialmetry.operators import adoption
from trialmetry.plans import sql_parts as sql
from trialmetry.plans.inputs import load_usage
from trialmetry.sources.tables import Tables


def activity_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank activities by the share of organisations that used them at least once."""
    return adoption.activity_adoption(load_usage(spark, data_dir))


ACTIVITY_ADOPTION_SQL = f"""
WITH {sql.EVENT_LOG_CTES}
SELECT activity_name, left(string_split(activity_name, '.')[-1], 28) AS short_label,
       count(*) AS n_orgs, count(*) / (SELECT count(*) FROM orgs) AS adoption,
       row_number() OVER (ORDER BY count(*) DESC, activity_name)::INT AS adoption_rank
FROM usage GROUP BY activity_name"""


def conversion_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the conversion rate of each activity's users with the baseline."""
    return adoption.conversion_by_activity(load_usage(spark, data_dir))


CONVERSION_BY_ACTIVITY_SQL = f"""
WITH {sql.EVENT_LOG_CTES},
rates AS (
    SELECT activity_name, count(*) AS n_orgs_using,
           count(*) FILTER (converted) / count(*) AS conv_rate,
           (SELECT count(*) FILTER (converted) / count(*) FROM orgs) AS baseline_rate
    FROM usage GROUP BY activity_name HAVING count(*) >= 10)
SELECT *, conv_rate > baseline_rate AS above_baseline FROM rates"""


def module_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each module's adoption, user and non-user conversion rates, and lift."""
    rules = Tables(spark, data_dir).module_maps()["metrics"]
    return adoption.module_adoption(load_usage(spark, data_dir), rules)


MODULE_ADOPTION_SQL = f"""
WITH {sql.EVENT_LOG_CTES},
users AS (
    SELECT DISTINCT organization_id, module_name, true AS used
    FROM usage JOIN module_rules ON rule_set = 'metrics' AND {sql.module_rule_match_sql("activity_name")}),
grid AS (
    SELECT organization_id, converted,
           unnest((SELECT list(DISTINCT module_name) FROM users)) AS module_name
    FROM orgs)
SELECT module_name, count(used) AS n_orgs_using, count(used) / count(*) AS adoption,
       avg(converted::INT) FILTER (used) AS conv_used,
       coalesce(avg(converted::INT) FILTER (used IS NULL), 0) AS conv_not_used,
       conv_used / greatest(conv_not_used, 0.001) AS lift
FROM grid LEFT JOIN users USING (organization_id, module_name) GROUP BY module_name"""


def module_map_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each activity's module across the three mappings to show gaps and overlaps."""
    maps = Tables(spark, data_dir).module_maps()
    usage = load_usage(spark, data_dir)
    return adoption.compare_module_maps(
        usage, maps["staging"], maps["listed"], maps["metrics"]
    )


MODULE_MAP_COMPARISON_SQL = f"""
WITH {sql.EVENT_LOG_CTES},
activities AS (
    SELECT activity_name, sum(n)::BIGINT AS n_events, count(*) AS n_orgs FROM usage GROUP BY ALL)
SELECT *,
       coalesce({sql.first_matching_module_sql("staging", "activity_name")}, 'Other') AS staging_module,
       {sql.first_matching_module_sql("listed", "activity_name")} AS listed_module,
       (SELECT string_agg(DISTINCT module_name, '|' ORDER BY module_name) FROM module_rules
        WHERE rule_set = 'metrics' AND {sql.module_rule_match_sql("activity_name")}) AS metrics_modules
FROM activities"""
