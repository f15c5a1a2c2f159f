"""Tests for A/B experiment planning and validation, using textbook values and a simulated effect."""

import random
from math import erfc

import pytest

from tests.compare import assert_rows_equal
from tests.samples import (
    G3,
    G5,
    START,
    after,
    make_sample_trials,
    make_trial_events,
    write_tables,
)
from trialmetry.plans.significance import (
    experiment_assignment_audit,
    experiment_goal_validation,
    experiment_power_plan,
    experiment_readout,
)


def test_sample_sizes_match_textbook_values(spark, tmp_path):
    trials = (
        make_trial_events(
            f"o{n}",
            {G3: [0]},
            after(START, 7 * (n % 2)),
            converts=None if n % 5 else 30,
        )
        for n in range(100)
    )
    input_dir = write_tables(
        tmp_path, trial_events=[row for rows in trials for row in rows]
    )
    power_plan = {
        row[:2]: row[2:] for row in experiment_power_plan(spark, input_dir).collect()
    }
    # Detecting a lift from 20% to 25% requires 1,091 samples per arm at 5% significance and 80% power.
    assert power_plan["converted", 0.25] == (0.2, 50, 1_091, 44)
    assert power_plan["goal_1", 0.25] == (0.0, 50, None, None)
    assert power_plan["goal_3", 0.25] == (1.0, 50, None, None)


def test_goal_validation_recovers_effect_despite_unobserved_confounder(spark, tmp_path):
    rng = random.Random(3)
    events = []
    assignments = []
    for n in range(20_000):
        high_intent = rng.random() < 0.3
        arm = rng.choice(["control", "prompt"])
        completed_goal = high_intent or arm == "prompt"
        converts = rng.random() < 0.1 + 0.5 * high_intent + 0.1 * completed_goal
        activity_days = {G5: [0], G3: range(completed_goal)}
        events += make_trial_events(
            f"o{n}", activity_days, converts=30 if converts else None
        )
        assignments.append((f"o{n}", "test", arm, START))
    input_dir = write_tables(
        tmp_path, trial_events=events, experiment_assignments=assignments
    )
    results_by_goal = {
        row.goal_no: row
        for row in experiment_goal_validation(spark, input_dir).collect()
    }
    assert [goal_no for goal_no, row in results_by_goal.items() if row.moves_goal] == [
        3
    ]
    assert results_by_goal[3].std_error < 0.01
    assert results_by_goal[3].effect == pytest.approx(
        0.1, abs=3 * results_by_goal[3].std_error
    )
    assert results_by_goal[5].effect is None


def test_readout_and_assignment_audit_for_small_experiment(spark, tmp_path):
    orgs_by_arm = {"control": "cde", "nudge": ["a", "b", "f", "no events", "e"]}
    assignments = [
        (org_id, "test", arm, START)
        for arm, org_ids in orgs_by_arm.items()
        for org_id in org_ids
    ]
    arms = [(1, "test", "control", 2, None), (2, "test", "nudge", 1, 0)]
    tables = {"experiment_assignments": assignments, "experiment_arms": arms}
    input_dir = write_tables(tmp_path, trial_events=make_sample_trials(), **tables)
    activated_df = experiment_readout(spark, input_dir).filter("outcome = 'activated'")
    expected_readout = [
        ("control", 2, 0, 0.0, None, None),
        ("nudge", 4, 2, 0.5, 0.5, erfc(0.046875**0.5)),
    ]
    assert_rows_equal(activated_df.drop("experiment", "outcome"), expected_readout)
    # Observed arm sizes (2, 4) against expected sizes (4, 2) give a chi-squared statistic of 3.
    expected_audit = [("test", 2, 6, 1, 2, 4, erfc(1.5**0.5), False)]
    assert_rows_equal(experiment_assignment_audit(spark, input_dir), expected_audit)
