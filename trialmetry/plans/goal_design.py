"""Queries that evaluate alternative activation definitions."""

from pyspark.sql import DataFrame, SparkSession

from trialmetry.operators import goal_design
from trialmetry.operators.feature_matrix import build_count_maps
from trialmetry.plans import sql_parts as sql
from trialmetry.plans.inputs import load_events, load_usage
from trialmetry.sources.tables import Tables


def goal_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completion and conversion rates for each candidate activity and threshold."""
    return goal_design.sweep_thresholds(load_usage(spark, data_dir))


GOAL_THRESHOLD_SWEEP_SQL = f"""
WITH {sql.EVENT_LOG_CTES},
levels AS (
    SELECT activity_name, min_events, count(*) FILTER (n >= min_events) AS n_achieved,
           count(*) FILTER (n >= min_events AND converted) AS n_converted,
           (SELECT count(*) FROM orgs) AS n_all,
           (SELECT count(*) FROM orgs WHERE converted) AS n_all_converted
    FROM (SELECT *, unnest([1, 2, 3, 5, 10, 20]) AS min_events FROM usage)
    GROUP BY activity_name, min_events)
SELECT activity_name, min_events, n_achieved, n_achieved / n_all AS completion_rate,
       n_converted / nullif(n_achieved, 0) AS conv_achieved,
       (n_all_converted - n_converted) / nullif(n_all - n_achieved, 0) AS conv_not,
       100 * n_achieved BETWEEN 5 * n_all AND 60 * n_all AS realistic
FROM levels"""


def _load_goal_set_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    goal_sets = Tables(spark, data_dir).goal_sets()
    return goal_design.compute_goal_set_progress(
        load_events(spark, data_dir), goal_sets
    )


def configured_goal_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each organisation's progress under each configured activation definition."""
    return _load_goal_set_progress(spark, data_dir).drop("converted")


CONFIGURED_GOAL_PROGRESS_SQL = f"""
WITH {sql.EVENT_LOG_CTES},
grid AS (
    SELECT organization_id, unnest((SELECT list(goal_rules) FROM goal_rules), recursive := true)
    FROM orgs),
scored AS (
    SELECT *, min_events <= (
        SELECT count(*) FROM log
        WHERE log.organization_id = grid.organization_id AND log.activity_name = grid.activity_name
          AND (within_days IS NULL OR days_into_trial BETWEEN 0 AND within_days)) AS met
    FROM grid)
SELECT goal_set, organization_id, count(*)::INT AS n_goals,
       count(*) FILTER (met)::INT AS goals_completed,
       coalesce(list_position(list(met ORDER BY goal_id), false) - 1, n_goals) AS funnel_stage,
       arg_min(activity_name, goal_id) FILTER (NOT met) AS blocking_activity,
       bool_and(met) AS activated
FROM scored GROUP BY goal_set, organization_id"""


def goal_definition_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the configured activation definitions by their association with conversion."""
    return goal_design.compare_definitions(_load_goal_set_progress(spark, data_dir))


GOAL_DEFINITION_COMPARISON_SQL = f"""
WITH buyers AS (SELECT DISTINCT organization_id, converted FROM trial_events WHERE converted),
cells AS (
    SELECT goal_set, n_goals,
           count(converted) FILTER (activated) AS a, count(*) FILTER (activated) - a AS b,
           count(converted) - a AS c, count(*) - a - b - c AS d
    FROM ({CONFIGURED_GOAL_PROGRESS_SQL}) LEFT JOIN buyers USING (organization_id)
    GROUP BY goal_set, n_goals)
SELECT goal_set, n_goals, a + b AS n_activated, (a + b) / (a + b + c + d) AS activation_rate,
       a / nullif(a + b, 0) AS conv_if_activated, c / nullif(c + d, 0) AS conv_if_not_activated,
       a / nullif(a + c, 0) AS share_of_converters, {sql.chi2_tail_sql()} AS p_value
FROM (SELECT *, {sql.YATES_CHI2_SQL} AS chi2 FROM cells)"""


def greedy_goal_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive an activation definition by greedy forward selection of realistic goals."""
    return goal_design.select_goals_greedily(
        build_count_maps(load_events(spark, data_dir))
    )
