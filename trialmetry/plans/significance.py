"""Statistical tests of activities, goals and experiments against conversion."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from trialmetry.operators import experiments, significance
from trialmetry.plans import sql_parts as sql
from trialmetry.plans.inputs import EXPORTED_AT, load_goal_profiles, load_usage
from trialmetry.sources.tables import Tables

# Event counts for every (organisation, activity) pair, including zeros.
_DENSE = """dense AS (
    SELECT activity_name, grid.converted, coalesce(n, 0) AS n
    FROM (SELECT *, unnest((SELECT list(DISTINCT activity_name) FROM usage)) AS activity_name
          FROM orgs) AS grid
    LEFT JOIN usage USING (organization_id, activity_name))"""

# Organisations exposed to exactly one arm, per experiment.
_MEMBERS = """members AS (
    SELECT organization_id, experiment, any_value(arm) AS arm FROM experiment_assignments
    WHERE organization_id IS NOT NULL AND experiment IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT experiment_assignments.arm) = 1)"""


def activity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each activity's event count with conversion and test for significance."""
    return significance.activity_correlation(load_usage(spark, data_dir))


ACTIVITY_CORRELATION_SQL = f"""
WITH {sql.EVENT_LOG_CTES}, {_DENSE},
correlations AS (
    SELECT activity_name, (count(*) - 2) / 2 AS m,
           CASE WHEN min(n) < max(n) AND min(converted) < max(converted)
                THEN corr(n, converted::INT) END AS r
    FROM dense GROUP BY ALL)
SELECT activity_name, r AS correlation,
       CASE WHEN m <= 0 OR r IS NULL THEN NULL WHEN r = 0 THEN 1 WHEN abs(r) > 1 - 1e-12 THEN 0
            ELSE greatest(0, 1 - list_sum(
                [exp(lgamma(m + k + 0.5) - lgamma(k + 1.5) - lgamma(m)
                     + (k + 0.5) * ln(r * r) + m * ln(1 - r * r)) FOR k IN range(20000)]))
       END AS p_value,
       coalesce(p_value < 0.05, false) AS significant
FROM correlations"""


def significance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the activities that correlate significantly with conversion."""
    return significance.summarize_significance(activity_correlation(spark, data_dir))


SIGNIFICANCE_SUMMARY_SQL = f"""
SELECT count(*) FILTER (significant) AS n_significant, count(*) AS n_tested
FROM ({ACTIVITY_CORRELATION_SQL})"""


def activity_chi_squared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-squared test of independence between each activity's adoption and conversion."""
    return significance.activity_chi_squared(load_usage(spark, data_dir))


ACTIVITY_CHI_SQUARED_SQL = f"""
WITH {sql.EVENT_LOG_CTES}, {_DENSE},
cells AS (
    SELECT activity_name,
           count(*) FILTER (n > 0 AND converted) AS a,
           count(*) FILTER (n > 0 AND NOT converted) AS b,
           count(*) FILTER (n = 0 AND converted) AS c,
           count(*) FILTER (n = 0 AND NOT converted) AS d
    FROM dense GROUP BY ALL)
SELECT activity_name, a AS used_converted, b AS used_not_converted, c AS unused_converted,
       d AS unused_not_converted, chi2, {sql.chi2_tail_sql()} AS p_value, p_value < 0.05 AS significant
FROM (SELECT *, {sql.YATES_CHI2_SQL} AS chi2 FROM cells) WHERE chi2 IS NOT NULL"""


def activity_false_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the Benjamini-Hochberg correction to the per-activity chi-squared p-values."""
    return significance.compute_q_values(activity_chi_squared(spark, data_dir))


ACTIVITY_FALSE_DISCOVERY_SQL = f"""
WITH ranked AS (
    SELECT activity_name, p_value, row_number() OVER (ORDER BY p_value) AS i, count(*) OVER () AS m
    FROM ({ACTIVITY_CHI_SQUARED_SQL}))
SELECT activity_name, p_value,
       (SELECT min(later.p_value * m / later.i) FROM ranked later WHERE later.i >= own.i)
           AS q_value,
       (SELECT bool_or(later.p_value < 0.05 * later.i / m) FROM ranked later WHERE later.i >= own.i)
           AS significant
FROM ranked own"""


def activity_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank testable activities by the conversion lift of users over non-users."""
    return significance.activity_lift(load_usage(spark, data_dir))


ACTIVITY_LIFT_SQL = f"""
WITH {sql.EVENT_LOG_CTES}, {_DENSE},
rates AS (
    SELECT activity_name, count(*) FILTER (n > 0) AS n_orgs_using,
           count(*) FILTER (n > 0 AND converted) / n_orgs_using AS conv_rate_used,
           count(*) FILTER (n = 0 AND converted) / count(*) FILTER (n = 0) AS conv_rate_not_used,
           conv_rate_used / greatest(conv_rate_not_used, 0.001) AS lift
    FROM dense GROUP BY activity_name HAVING min(n) = 0 AND min(converted) < max(converted))
SELECT activity_name, row_number() OVER (ORDER BY lift DESC, activity_name)::INT AS lift_rank,
       * EXCLUDE (activity_name)
FROM rates"""


def top_activity_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 12 activities by conversion lift."""
    return significance.top_activities(activity_lift(spark, data_dir), "lift", 12)


TOP_ACTIVITY_LIFT_SQL = f"FROM ({ACTIVITY_LIFT_SQL}) WHERE lift_rank <= 12"


def goal_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each goal's completion rate, conversion rates with and without it, and p-value."""
    return significance.evaluate_goals(load_goal_profiles(spark, data_dir))


GOAL_EVALUATION_SQL = f"""
WITH {sql.EVENT_LOG_CTES},
flags AS (
    SELECT converted, unnest(range(1, 6)) AS goal_no, unnest([g1, g2, g3, g4, g5]) AS met
    FROM orgs),
cells AS (
    SELECT goals.goal_no,
           count(*) FILTER (met AND converted) AS a, count(*) FILTER (met AND NOT converted) AS b,
           count(*) FILTER (NOT met AND converted) AS c,
           count(*) FILTER (NOT met AND NOT converted) AS d
    FROM goals LEFT JOIN flags USING (goal_no) GROUP BY ALL)
SELECT goal_no, a + b AS n_achieved, (a + b) / nullif(a + b + c + d, 0) AS completion_rate,
       a / nullif(a + b, 0) AS conv_achieved, c / nullif(c + d, 0) AS conv_not,
       {sql.chi2_tail_sql()} AS p_value, p_value < 0.05 AS significant
FROM (SELECT *, {sql.YATES_CHI2_SQL} AS chi2 FROM cells)"""


def bootstrap_goal_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap confidence intervals for the conversion difference with and without each goal."""
    return significance.bootstrap_goal_intervals(load_goal_profiles(spark, data_dir))


def experiment_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each A/B test arm's goal, activation and conversion rates against control."""
    assignments = Tables(spark, data_dir).experiment_assignments()
    return experiments.build_experiment_readout(
        assignments, load_goal_profiles(spark, data_dir)
    )


EXPERIMENT_READOUT_SQL = f"""
WITH {sql.EVENT_LOG_CTES}, {_MEMBERS},
results AS (
    SELECT experiment, arm, unnest([g1, g2, g3, g4, g5, activated, converted]) AS success,
           unnest(['goal_1', 'goal_2', 'goal_3', 'goal_4', 'goal_5', 'activated', 'converted'])
               AS outcome
    FROM members LEFT JOIN orgs USING (organization_id)),
arms AS (
    SELECT experiment, arm, outcome, count(*) FILTER (success) AS a,
           count(*) FILTER (success IS NOT TRUE) AS b
    FROM results GROUP BY ALL),
cells AS (
    SELECT arms.*, control.a AS c, control.b AS d
    FROM arms LEFT JOIN arms control
      ON control.experiment = arms.experiment AND control.outcome = arms.outcome
     AND control.arm = 'control' AND arms.arm <> 'control')
SELECT experiment, arm, outcome, a + b AS n_orgs, a AS n_success, a / (a + b) AS success_rate,
       success_rate - c / (c + d) AS rate_diff, if(c IS NULL, NULL, {sql.chi2_tail_sql()}) AS p_value
FROM (SELECT *, {sql.YATES_CHI2_SQL} AS chi2 FROM cells)"""


def experiment_assignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each A/B test for exposure to multiple arms and sample ratio mismatch."""
    tables = Tables(spark, data_dir)
    return experiments.audit_assignments(
        tables.experiment_assignments(), tables.experiment_arms()
    )


EXPERIMENT_ASSIGNMENT_AUDIT_SQL = f"""
WITH shown AS (
    SELECT organization_id, experiment, list(DISTINCT arm) AS arms FROM experiment_assignments
    WHERE organization_id IS NOT NULL AND experiment IS NOT NULL AND arm IS NOT NULL GROUP BY ALL),
splits AS (
    SELECT experiment, count(*) FILTER (len(arms) = 1) AS n_members,
           count(*) FILTER (len(arms) > 1) AS n_in_several_arms
    FROM shown GROUP BY experiment),
filled AS (
    SELECT experiment, arms[1] AS arm, count(*) AS n FROM shown WHERE len(arms) = 1 GROUP BY ALL),
planned AS (
    SELECT experiment, arm, sum(planned_weight) AS weight FROM experiment_arms
    GROUP BY ALL HAVING weight > 0),
weights AS (
    FROM planned
    UNION ALL SELECT experiment, arm, 1 FROM filled ANTI JOIN planned USING (experiment)),
shares AS (SELECT *, weight / sum(weight) OVER (PARTITION BY experiment) AS share FROM weights),
tested AS (
    SELECT experiment, n_members, n_in_several_arms, count(n) AS n_arms, min(n) AS smallest_arm,
           max(n) AS largest_arm, count(share) - 1 AS degrees,
           bool_or(n > 0 AND share IS NULL) AS strays,
           sum(pow(coalesce(n, 0) - share * n_members, 2) / nullif(share * n_members, 0)) AS chi2
    FROM splits LEFT JOIN (FROM filled FULL JOIN shares USING (experiment, arm)) USING (experiment)
    GROUP BY ALL)
SELECT experiment, n_arms, n_members, n_in_several_arms, smallest_arm, largest_arm,
       CASE WHEN strays THEN 0 WHEN degrees > 0 AND n_members > 0 THEN {sql.chi2_tail_sql("degrees")}
       END AS p_value,
       coalesce(p_value < 0.001, false) AS ratio_mismatch
FROM tested"""


def experiment_goal_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate whether goal completions induced by an A/B test also increased conversion."""
    assignments = Tables(spark, data_dir).experiment_assignments()
    return experiments.validate_goals(assignments, load_goal_profiles(spark, data_dir))


EXPERIMENT_GOAL_VALIDATION_SQL = f"""
WITH {sql.EVENT_LOG_CTES}, {_MEMBERS},
results AS (
    SELECT experiment, arm AS side, unnest(range(1, 6))::INT AS goal_no,
           unnest([(g IS TRUE)::INT FOR g IN [g1, g2, g3, g4, g5]]) AS met,
           (converted IS TRUE)::INT AS paid
    FROM members LEFT JOIN orgs USING (organization_id)),
rates AS (
    SELECT experiment, side, goal_no, avg(met) AS met, avg(paid) AS paid FROM results GROUP BY ALL),
gaps AS (
    SELECT experiment, own.side AS arm, goal_no, own.met - control.met AS goal_diff,
           own.paid - control.paid AS conv_diff, conv_diff / nullif(goal_diff, 0) AS effect
    FROM rates own JOIN rates control USING (experiment, goal_no)
    WHERE control.side = 'control' AND own.side <> 'control'),
noise AS (
    SELECT gaps.*, side, var_pop(paid - effect * met) / count(*) AS of_effect,
           var_pop(met) / count(*) AS of_goal
    FROM gaps JOIN results USING (experiment, goal_no)
    WHERE side IN (arm, 'control') GROUP BY ALL)
SELECT experiment, arm, goal_no, goal_diff, conv_diff, effect,
       sqrt(sum(of_effect)) / abs(goal_diff) AS std_error,
       pow(goal_diff, 2) > 10 * sum(of_goal) AS moves_goal
FROM noise GROUP BY experiment, arm, goal_no, goal_diff, conv_diff, effect"""


def experiment_power_plan(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Estimate the sample size and weeks the next A/B test needs to detect a given lift."""
    return experiments.run_power_analysis(load_goal_profiles(spark, data_dir), as_of)


# The constant is the sum of the standard normal quantiles at 0.975 and 0.8.
EXPERIMENT_POWER_PLAN_SQL = f"""
WITH {sql.EVENT_LOG_CTES},
finished AS (
    SELECT * REPLACE (
        converted AND (converted_at > trial_start + INTERVAL 60 DAY) IS NOT TRUE AS converted)
    FROM orgs WHERE trial_start + INTERVAL 60 DAY <= TIMESTAMP '{EXPORTED_AT}'),
weeks AS (SELECT date_trunc('week', trial_start), count(*) AS n FROM finished GROUP BY ALL),
baselines AS (
    SELECT unnest(['goal_1', 'goal_2', 'goal_3', 'goal_4', 'goal_5', 'activated', 'converted'])
               AS outcome,
           unnest([avg(g1::INT), avg(g2::INT), avg(g3::INT), avg(g4::INT), avg(g5::INT),
                   avg(activated::INT), avg(converted::INT)]) AS p
    FROM finished),
scenarios AS (SELECT *, unnest([0.1, 0.25, 0.5])::DOUBLE AS relative_lift FROM baselines)
SELECT outcome, relative_lift, p AS baseline_rate, weekly_sign_ups,
       CASE WHEN p > 0 AND q <= 1 THEN
           ceil(pow(2.8015852181129683 / (q - p), 2) * (p * (1 - p) + q * (1 - q)))::BIGINT
       END AS orgs_per_arm,
       ceil(2 * orgs_per_arm / weekly_sign_ups)::BIGINT AS weeks_needed
FROM (SELECT *, p * (1 + relative_lift) AS q, (SELECT median(n) FROM weeks) AS weekly_sign_ups
      FROM scenarios)"""
