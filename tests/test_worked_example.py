"""Tests against hand-calculated results, to catch bugs shared by a query and its reference SQL."""

from dataclasses import replace
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.compare import assert_rows_equal
from tests.samples import (
    G1,
    G2,
    G3,
    START,
    after,
    make_events_df,
    module_rules,
    make_sample_trials,
    make_trial_events,
    write_tables,
)
from trialmetry.config import GOALS
from trialmetry.functions import stats
from trialmetry.operators import funnel, marts, significance, timing
from trialmetry.operators.cleaning import (
    clean_events,
    clean_early_events,
    clean_org_events,
)
from trialmetry.operators.histograms import equal_width_histogram, unit_histogram
from trialmetry.operators.organisations import build_goal_profiles, build_org_profiles
from trialmetry.plans.catalogue import QUERIES
from trialmetry.sources.local import create_local_dataframe


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    converted_by_day = [(0, False), (1, False), (2, True), (3, False)]
    updates = [
        (day, "a", after(START, day), converted, None, START, None)
        for day, converted in converted_by_day
    ]
    event_times = (after(START, day) for day in (-0.5, 1.5, 2, 2.5))
    deliveries = [
        (n, START, "a", G1, time, False, None, START, None)
        for n, time in enumerate(event_times)
    ]
    tables_dir = write_tables(
        tmp_path_factory.mktemp("seven"),
        trial_events=make_sample_trials(),
        module_rules=module_rules(),
        trial_updates=updates,
        event_deliveries=deliveries,
    )
    return lambda query_name: QUERIES[query_name](spark, tables_dir)


def values(df, column, order_by):
    return [row[column] for row in df.orderBy(order_by).collect()]


def test_activation_mart(run):
    metric_cols = ("total_events", "goals_completed_count", "sequential_funnel_stage")
    label_cols = ("engagement_tier", "activation_conversion_segment")
    expected = [
        ("a", 9, 5, 5, "Medium", "Activated & Converted", 30.5),
        ("b", 9, 5, 5, "Medium", "Activated, Not Converted", None),
        ("c", 2, 0, 0, "Minimal", "Converted without Activation", 14.75),
        ("d", 4, 2, 1, "Low", "Not Activated, Not Converted", None),
        ("e", 7, 2, 2, "Low", "Not Activated, Not Converted", None),
        ("f", 8, 4, 3, "Medium", "Converted without Activation", 1.0),
        ("g", 11, 4, 4, "High", "Not Activated, Not Converted", None),
    ]
    mart = run("activation_mart").select(
        "organization_id", *metric_cols, *label_cols, "days_to_convert"
    )
    assert_rows_equal(mart, expected)


def test_early_count_window_bounds_are_inclusive(run):
    counts = {
        tuple(row[:2]): (row[3], *row[6:9])
        for row in run("org_activity_counts").collect()
    }
    assert counts["a", G2] == (3, 1, 3, 3)
    assert counts["b", G1] == (3, 1, 1, 1)
    assert counts["d", G1] == (3, 2, 2, 2)


def test_duplicate_and_out_of_window_reports(run):
    assert_rows_equal(run("duplicate_report"), [(53, 50, 3, 300 / 53, 3, 0)])
    assert_rows_equal(run("out_of_window_report"), [(50, 1, 2, 0, 3, 6.0)])


def test_funnels(run):
    assert values(run("sequential_funnel"), "n_orgs", "stage") == [7, 6, 5, 4, 3, 2]
    expected = [
        (0, 7, None),
        (1, 6, None),
        (2, 1, 288),
        (3, 1, 12),
        (4, 1, 156),
        (5, 1, 216),
    ]
    assert_rows_equal(run("time_ordered_funnel"), expected)


def test_time_to_convert_counts_whole_days(run):
    assert_rows_equal(
        run("time_to_convert_stats"), [(3, 15, 14, 211**0.5, 1, 30, 7.5, 22)]
    )
    assert values(run("conversion_milestones"), "n_converted", "within_days") == [
        1,
        1,
        1,
        2,
        2,
        3,
    ]


def test_engagement_denominator_includes_all_orgs_per_outcome(run):
    first_and_last_day = run("daily_engagement_snapshot").filter("trial_day IN (0, 30)")
    assert_rows_equal(first_and_last_day, [(0, 4 / 3, 7 / 4), (30, 1 / 3, 1 / 4)])
    weekly_active = values(
        run("weekly_retention"), "n_active", ["converted", "trial_week"]
    )
    assert weekly_active == [4, 1, 0, 1, 3, 1, 1, 1]


def test_module_adoption_and_depth(run):
    expected_adoption = [
        ("Scheduling", 7, 1.0, 3 / 7, 0.0, 3_000 / 7),
        ("Time&Attendance", 5, 5 / 7, 0.4, 0.5, 0.8),
        ("Communication", 3, 3 / 7, 2 / 3, 0.25, 8 / 3),
        ("Absence Mgmt", 1, 1 / 7, 0.0, 0.5, 0.0),
        ("Payroll&Finance", 1, 1 / 7, 0.0, 0.5, 0.0),
    ]
    assert_rows_equal(run("module_adoption"), expected_adoption)
    expected_depth = [
        (G2, 5, 3.0, 3.0, 3.0, 1),
        (G1, 7, 3.0, 20 / 7, 3.0, 2),
        (G3, 5, 1.0, 1.0, 1.0, 3),
    ]
    assert_rows_equal(run("engagement_depth"), expected_depth)


def test_survival_curve(run):
    conversions = [(1, 7, 1, 0, 1 / 7), (14, 6, 1, 0, 2 / 7), (30, 5, 1, 0, 3 / 7)]
    censored = [
        (day, at_risk, 0, 1, 3 / 7)
        for day, at_risk in ((47, 4), (61, 3), (62, 2), (90, 1))
    ]
    assert_rows_equal(run("conversion_survival_curve"), conversions + censored)


def test_retention_by_cohort_and_by_date(run):
    cohort = run("cohort_retention_matrix").filter("cohort_week = DATE '2024-02-26'")
    expected = [
        (1, 3, 3, 1, 0, 0),
        (2, 3, 1, 1 / 3, 2, 0),
        (3, 3, 0, 0, 1, 0),
        (4, 3, 0, 0, 0, 0),
    ]
    assert_rows_equal(cohort.drop("cohort_week"), expected)
    reactivations = run("cohort_retention_matrix").filter("n_returned > 0")
    assert_rows_equal(reactivations, [(date(2024, 3, 11), 4, 1, 1, 1.0, 0, 1)])
    active_by_date = {row[0]: row[1:] for row in run("rolling_active_orgs").collect()}
    assert active_by_date[date(2024, 2, 1)] == (2, 3, 3, 2 / 3)
    assert active_by_date[date(2024, 3, 1)] == (3, 3, 4, 3 / 4)


def test_nudges_count_only_events_strictly_before_due_time(run):
    prompts = run("onboarding_nudges").filter("nudge = 'time_tracking_prompt'")
    expected = [("a", 3, 1), ("c", 2, 0), ("d", 3, 1), ("e", 6, 2), ("g", 6, 2)]
    assert_rows_equal(prompts.drop("nudge", "due_at"), expected)
    emails = run("onboarding_nudges").filter("nudge = 'trial_ending_email'")
    assert values(emails, "organization_id", "due_at") == ["a", "b", "d", "e", "g"]


def test_status_history_and_attribute_drift(run):
    day_2, day_3 = after(START, 2), after(START, 3)
    expected_versions = [
        (1, False, START, day_2),
        (2, True, day_2, day_3),
        (3, False, day_3, None),
    ]
    history = run("trial_status_history")
    assert_rows_equal(
        history.select("version_no", "converted", "valid_from", "valid_to"),
        expected_versions,
    )
    expected_drift = [
        (date(2023, 12, 31), 1, 0, 0),
        (date(2024, 1, 2), 1, 1, 0),
        (date(2024, 1, 3), 2, 2, 2),
    ]
    assert_rows_equal(
        run("attribute_drift_report"), [(*row, 0, 0, 0) for row in expected_drift]
    )


def test_renamed_activity_triggers_drop_and_spike_alerts(spark, tmp_path):
    rows = [
        r
        for n in range(25)
        for r in make_trial_events(f"o{n}", {"old": [0, 0, 7, 14, 21], "new": [28]})
    ]
    tables_dir = write_tables(tmp_path, trial_events=rows)
    alerts = QUERIES["tracking_anomaly_alerts"](
        spark, tables_dir, datetime(2024, 1, 30)
    )
    expected = [
        ("old", date(2024, 1, 1), 25, 0.0, 25.0, "spike"),
        ("old", date(2024, 1, 8), 25, 0.0, 25.0, "spike"),
        ("old", date(2024, 1, 15), 25, 12.5, 12.5**0.5, None),
        ("old", date(2024, 1, 22), 25, 25.0, 0.0, None),
        ("old", date(2024, 1, 29), 0, 25.0, -5.0, "drop"),
        ("new", date(2024, 1, 29), 25, 0.0, 25.0, "spike"),
    ]
    assert_rows_equal(alerts, expected)


def test_correlation(run):
    row = run("activity_correlation").filter(col("activity_name") == G2).first()
    assert (row.correlation, row.p_value) == pytest.approx(
        (-0.091287, 0.845671), abs=1e-6
    )


def test_statistics_match_reference_values(spark):
    table = stats.TwoByTwo(*map(lit, (65, 11, 901, 195)))
    result = spark.range(1).select(
        table.chi_squared,
        table.p_value,
        stats.correlation_p_value(lit(0.5), lit(10)),
        stats.correlation_p_value(lit(-1.0), lit(3)),
        stats.correlation_p_value(lit(1.0), lit(2)),
    )
    assert list(result.first()) == pytest.approx(
        [0.548162, 0.459070, 0.141113, 0, None], abs=1e-6
    )


def test_statistics_are_accurate_for_billions_of_orgs(spark):
    n, excess = 5 * 10**9, 100_000
    table = stats.TwoByTwo(*map(lit, (n, n // 2 + excess, n, n // 2)))
    sums = (2 * n, n + excess, 1_000 * n, 1_000 * (n // 2 + excess), 1_000_000 * n)
    r = stats.point_biserial(*map(lit, sums))
    result = spark.range(1).select(
        table.p_value, stats.correlation_p_value(r, lit(2 * n))
    )
    assert list(result.first()) == pytest.approx([0.0455, 0.0455], abs=1e-4)


@pytest.mark.parametrize("data", [[3, 3], [0, 1, 2, 3, 7, 10, 30], [-7, 2, 2, 83]])
def test_equal_width_histogram_matches_numpy(spark, data):
    df = create_local_dataframe(spark, zip(data), "x int")
    counts, edges = np.histogram(data, bins=30)
    densities, _ = np.histogram(data, bins=30, density=True)
    expected = zip(
        range(30), edges.tolist(), edges[1:].tolist(), counts, densities.tolist()
    )
    assert_rows_equal(equal_width_histogram(df, col("x"), 30), expected)


def test_unit_histogram_includes_last_edge_and_excludes_out_of_range_values(spark):
    df = create_local_dataframe(
        spark, [("g", x) for x in (0, 1, 3, 4, 5)], "g string, x int"
    )
    expected = [("g", 1, 1, 1 / 3), ("g", 2, 0, 0), ("g", 3, 2, 2 / 3)]
    assert_rows_equal(unit_histogram(df, col("x"), 1, 4, ["g"]), expected)


def test_analysis_and_mart_tiers_differ_above_100_activities(spark):
    rows = [(f"o{n}", f"a{i}", *[None] * 5) for n in (100, 101) for i in range(n)]
    events = clean_org_events(make_events_df(spark, rows))
    mart = marts.activation_mart(
        marts.goals_mart(marts.org_activity_counts(marts.staging_events(events, [])))
    )
    assert values(build_org_profiles(events), "engagement_tier", "organization_id") == [
        "High (7+)",
        None,
    ]
    assert values(mart, "engagement_tier", "organization_id") == ["High", "High"]


def test_goals_can_be_limited_to_trial_window(spark):
    staging_df = marts.staging_events(
        clean_events(make_events_df(spark, make_sample_trials())), []
    )
    goals_df = marts.goals_mart(
        marts.org_activity_counts(staging_df), counted="events_within_trial"
    )
    assert values(goals_df, "goals_completed_count", "organization_id") == [
        5,
        4,
        0,
        1,
        2,
        4,
        4,
    ]


def test_marts_and_funnels_support_custom_goals(spark):
    goals = [
        replace(GOALS[0], min_events=1),
        replace(GOALS[0], number=2, min_events=2, flag="again", title="Again"),
    ]
    raw_df = make_events_df(spark, make_sample_trials())
    counts = marts.org_activity_counts(marts.staging_events(clean_events(raw_df), []))
    mart = marts.activation_mart(marts.goals_mart(counts, goals), goals)
    assert mart.filter("trial_activated").count() == 7
    completion = funnel.compute_goal_completion(
        build_goal_profiles(raw_df, goals), goals
    )
    assert values(completion, "goal", "goal") == [
        "All 2",
        "G1 Core Scheduling",
        "G2 Again",
    ]
    ordered_funnel = timing.time_ordered_funnel(clean_org_events(raw_df), goals)
    assert values(ordered_funnel, "n_orgs", "stage") == [7, 7, 6]


def test_funnel_history_tracks_stage_until_trial_end(run):
    january = run("daily_funnel_history").filter("snapshot_date < DATE '2024-02-01'")
    expected_stages = [0] * 2 + [1] * 12 + [3] * 7 + [4] * 9 + [0]
    assert values(january, "funnel_stage", "snapshot_date") == expected_stages


def test_deadline_profile_counts_days_relative_to_trial_end(run):
    expected = [
        (30, -29, 1, 1 / 3, 1 / 3),
        (30, -16, 1, 1 / 3, 2 / 3),
        (30, 0, 1, 1 / 3, 1.0),
    ]
    assert_rows_equal(run("conversion_deadline_profile"), expected)


def test_q_values_handle_tied_and_null_p_values(spark):
    p_values = zip("abcdef", [0.001, 0.02, 0.02, 0.045, 0.9, None])
    q_values = significance.compute_q_values(
        create_local_dataframe(spark, p_values, "activity_name string, p_value double")
    )
    expected = [
        (0.005, True),
        (0.1 / 3, True),
        (0.1 / 3, True),
        (0.05625, False),
        (0.9, False),
    ]
    assert_rows_equal(q_values.select("q_value", "significant"), expected)


def test_events_after_cutoff_collapse_but_preserve_conversion_outcome(spark):
    rows = make_trial_events(
        "a", {G1: [-1, 7, 7, 7.5, 9], G2: [None, 8]}
    ) + make_trial_events("a", {G2: [20]}, converts=15)
    events = clean_early_events(make_events_df(spark, rows), days=7)
    early_rows = [(G1, -1.0, False), (G1, 7.0, False), (G2, None, False)]
    collapsed_rows = [(None, None, False), (None, None, True)]
    assert_rows_equal(
        events.select("activity_name", "days_into_trial", "converted"),
        early_rows + collapsed_rows,
    )
