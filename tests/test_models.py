"""Test models and search algorithms against small brute-force references and held-out labels."""

import json
import math
import random
from collections import Counter, defaultdict
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest

from tests.compare import assert_matches_sql, assert_rows_equal, fetch_rows
from tests.samples import (
    ALL_GOALS,
    G1,
    G2,
    G3,
    G5,
    START,
    after,
    make_events_df,
    make_trial_events,
    write_tables,
)
from trialmetry.jobs.conversion_report import cross_validate
from trialmetry.ml import forest, logistic, segments
from trialmetry.ml.examples import Examples
from trialmetry.operators.cleaning import clean_org_events
from trialmetry.operators.feature_matrix import build_count_maps
from trialmetry.plans import sql_parts as sql
from trialmetry.plans.catalogue import QUERIES, get_reference_sql
from trialmetry.plans.inputs import EXPORTED_AT, TRAINING_SPLIT
from trialmetry.sources.outputs import read_table


def query_event_log(folder: str, statement: str) -> list[tuple]:
    return fetch_rows(folder, f"WITH {sql.EVENT_LOG_CTES} {statement}")


@dataclass
class Matrix:
    """Dense organisation-by-activity count matrix for a dataset, computed without Spark."""

    orgs: list[str]
    names: list[str]
    counts: np.ndarray
    converted: np.ndarray

    @classmethod
    def of(cls, folder: str) -> "Matrix":
        labels = dict(
            query_event_log(folder, "SELECT organization_id, converted FROM orgs")
        )
        cells = {
            (org, name): n for org, name, _, n in query_event_log(folder, "FROM usage")
        }
        orgs = sorted(labels)
        names = sorted({name for _, name in cells})
        counts = [[cells.get((org, name), 0) for name in names] for org in orgs]
        return cls(
            orgs, names, np.array(counts), np.array([labels[org] for org in orgs])
        )


@pytest.fixture(params=["sample", "messy"])
def folder(request, messy_dir):
    if request.param == "messy":
        return messy_dir
    return f"{request.getfixturevalue('data_root')}/sf0.01"


@pytest.fixture
def run(spark):
    return lambda name, *args: QUERIES[name](spark, *args).collect()


def make_examples(spark, rows) -> Examples:
    return Examples.of(build_count_maps(clean_org_events(make_events_df(spark, rows))))


def compute_reference_auc(scores, labels) -> float:
    scores = np.array(scores, float)
    labels = np.array(labels, bool)
    return float((np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2)


def test_odds_ratios_match_newton_solver(run, folder):
    matrix = Matrix.of(folder)
    x = np.column_stack([np.ones(len(matrix.orgs)), np.log1p(matrix.counts)])
    penalty = np.diag([0] + [0.01] * len(matrix.names))
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - matrix.converted) / len(x) + penalty @ weights
        weights -= np.linalg.solve(x.T * (p * (1 - p)) @ x / len(x) + penalty, gradient)
    names, org_counts, odds_ratios = zip(
        *sorted(run("logistic_conversion_drivers", folder))
    )
    assert list(names) == matrix.names and list(org_counts) == list(
        (matrix.counts > 0).sum(axis=0)
    )
    assert odds_ratios == pytest.approx(np.exp(weights[1:]), rel=1e-6)


def test_greedy_goal_selection_matches_brute_force(run, folder):
    matrix = Matrix.of(folder)
    n, y = len(matrix.orgs), matrix.converted
    columns = dict(zip(matrix.names, matrix.counts.T))
    active, expected = np.ones(n, bool), []
    for goal_no in range(1, 6):
        candidates = [
            (remaining.sum() * y.sum() - (remaining & y).sum() * n, name, k)
            for name, counts in columns.items()
            for k in (1, 2, 3, 5, 10)
            if 10 * (counts >= k).sum() <= 6 * n
            if 20 * (remaining := active & (counts >= k)).sum() >= n
        ]
        if not candidates:
            break
        _, name, k = min(candidates)
        active &= columns.pop(name) >= k
        expected.append((goal_no, name, k, active.sum(), float(y[active].mean())))
    assert_rows_equal(run("greedy_goal_selection", folder), expected)


def test_markov_removal_effects_match_iterative_solution(run, folder):
    paths_sql = f"""WITH {sql.EVENT_LOG_CTES}
        SELECT list(activity_name ORDER BY first_use, activity_name), converted
        FROM (SELECT organization_id, activity_name, min(event_ts) AS first_use FROM log
              WHERE activity_name IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL)
        JOIN orgs USING (organization_id) GROUP BY organization_id, converted"""
    transitions = defaultdict(Counter)
    for path, converted in fetch_rows(folder, paths_sql):
        for state, next_state in pairwise([None, *path, converted]):
            transitions[state][next_state] += 1

    def compute_conversion_prob(removed_states) -> float:
        probs = Counter({True: 1.0})
        for _ in range(300):
            for state in transitions.keys() - removed_states:
                total = sum(
                    n * probs[next_state]
                    for next_state, n in transitions[state].items()
                )
                probs[state] = total / transitions[state].total()
        return probs[None]

    baseline = compute_conversion_prob(set())
    removal_probs = {
        name: compute_conversion_prob({name}) for name in transitions.keys() - {None}
    }
    expected = [
        (name, baseline, prob, 1 - prob / baseline)
        for name, prob in removal_probs.items()
    ]
    assert_rows_equal(run("markov_attribution", folder), expected)


def test_bootstrap_intervals_match_org_level_resampling(run, messy_dir):
    orgs = np.array(
        sorted(
            query_event_log(messy_dir, "SELECT converted, g1, g2, g3, g4, g5 FROM orgs")
        )
    )
    samples = orgs[
        np.random.default_rng(0).integers(len(orgs), size=(20_000, len(orgs)))
    ]
    rows = run("bootstrap_goal_intervals", messy_dir)
    assert rows == run("bootstrap_goal_intervals", messy_dir) and len(rows) == 5
    for goal_no, rate_diff, *ci_bounds in rows:
        y, met = orgs[:, 0], orgs[:, goal_no]
        assert rate_diff == pytest.approx(y[met].mean() - y[~met].mean())
        y, met = samples[:, :, 0], samples[:, :, goal_no]
        sample_diffs = (y & met).sum(1) / met.sum(1) - (y & ~met).sum(1) / (~met).sum(1)
        assert ci_bounds == pytest.approx(
            np.percentile(sample_diffs, [2.5, 97.5]), abs=0.02
        )


def test_forest_finds_predictive_feature_deterministically(spark):
    rng, rows = random.Random(1), []
    for org in range(300):
        counts = {name: rng.randrange(8) for name in "abcdefg"} | {"constant": 1}
        activity_days = {name: range(count) for name, count in counts.items()}
        rows += make_trial_events(
            f"o{org}", activity_days, converts=9 if counts["e"] >= 6 else None
        )
    ranking = forest.compute_feature_importance(make_examples(spark, rows)).collect()
    assert ranking[0].activity_name == "e"
    assert ranking[-1] == ("constant", 300, 0.0, 8)
    assert sum(row.importance for row in ranking) == pytest.approx(1)
    assert (
        ranking
        == forest.compute_feature_importance(
            make_examples(spark, rows[::-1] * 2)
        ).collect()
    )


def test_forest_learns_rule_deeper_than_five_levels(spark):
    rng, rows = random.Random(5), []
    for org in range(400):
        missing_step = None if org % 2 else rng.randrange(12)
        activity_days = {f"step {n}": [0] for n in range(12) if n != missing_step}
        rows += make_trial_events(
            f"o{org}", activity_days, converts=9 if missing_step is None else None
        )
    scores_df = forest.score_out_of_fold(
        make_examples(spark, rows), forest.ForestSettings(40, folds=2)
    )
    assert all((row.score > 0.5) == row.converted for row in scores_df.collect())


def test_min_leaf_share_preserves_top_features_of_unpruned_forest(run, data_root):
    unpruned_settings = forest.ForestSettings(trees=30, max_depth=30, min_leaf_share=0)
    rankings = [
        run("forest_feature_importance", f"{data_root}/sf0.01", settings)[:5]
        for settings in (forest.ForestSettings(trees=30), unpruned_settings)
    ]
    assert rankings[0] == rankings[1]


def test_mean_auc_is_null_when_any_fold_auc_is_undefined(spark, target):
    trials = (
        make_trial_events(f"o{n}", {G1: range(n + 1)}, converts=None if n > 2 else 1)
        for n in range(9)
    )
    events_df = clean_org_events(
        make_events_df(spark, [row for rows in trials for row in rows])
    )
    assert (
        not cross_validate(events_df, target, forest.ForestSettings(trees=3))
        .dropna()
        .isEmpty()
    )
    report = json.loads(Path(target, "reports/cross_validation.json").read_text())
    assert report == {"mean_auc": None, "std_auc": None}


def test_cross_validation_stratifies_folds_and_reports_correct_auc(
    run, data_root, target
):
    folder = f"{data_root}/sf0.01"
    matrix = Matrix.of(folder)
    rows = sorted(run("forest_cross_validated_auc", folder, target))
    assert [row[:2] for row in rows] == list(zip(matrix.orgs, matrix.converted))
    for label in (True, False):
        sizes = Counter(row.fold for row in rows if row.converted == label)
        assert (
            sorted(sizes) == [1, 2, 3, 4, 5]
            and max(sizes.values()) - min(sizes.values()) <= 1
        )
    aucs = dict({(row.fold, row.fold_auc) for row in rows})
    for fold, reported_auc in aucs.items():
        held_out = [(row.score, row.converted) for row in rows if row.fold == fold]
        assert reported_auc == pytest.approx(compute_reference_auc(*zip(*held_out)))
    auc_stats = {
        "mean_auc": np.mean([*aucs.values()]),
        "std_auc": np.std([*aucs.values()]),
    }
    report = json.loads(Path(target, "reports/cross_validation.json").read_text())
    assert report == pytest.approx(auc_stats)
    assert (
        auc_stats["mean_auc"]
        >= compute_reference_auc(matrix.counts.sum(axis=1), matrix.converted) - 0.08
    )


def test_out_of_fold_auc_is_near_chance_for_random_labels(spark):
    rng, rows = random.Random(2), []
    for org in range(400):
        activity_days = {name: range(rng.randrange(1, 9)) for name in "abcdef"}
        rows += make_trial_events(
            f"o{org}", activity_days, converts=rng.choice([9, None])
        )
    scores_df = forest.score_out_of_fold(
        make_examples(spark, rows), forest.ForestSettings(30, 10)
    )
    assert (
        0.4
        < np.mean(
            [row.fold_auc for row in forest.compute_fold_aucs(scores_df).collect()]
        )
        < 0.6
    )


def test_fold_scores_are_null_when_training_data_has_one_class(spark):
    rows = [
        row
        for n in range(8)
        for row in make_trial_events(f"o{n}", {G1: [0]}, converts=None if n else 1)
    ]
    scores_df = forest.score_out_of_fold(
        make_examples(spark, rows), forest.ForestSettings(trees=3)
    )
    assert {row.fold for row in scores_df.collect() if row.score is None} == {1}
    assert forest.compute_fold_aucs(scores_df).dropna().isEmpty()


def test_conversion_report_summary_matches_output_tables(spark, run, messy_dir, target):
    (summary,) = run("conversion_driver_report", messy_dir, target)
    tables = {
        path.name: read_table(spark, str(path)) for path in Path(target).iterdir()
    }
    assert_matches_sql(
        tables["correlation"], messy_dir, get_reference_sql("activity_correlation")
    )
    assert_matches_sql(tables["tiers"], messy_dir, get_reference_sql("tier_conversion"))
    ranking = run("forest_feature_importance", messy_dir)
    assert_rows_equal(tables["importance"], ranking)

    metric_queries = (
        ("headline_kpis", "max(n_total)"),
        ("activity_correlation", "count(*), count(*) FILTER (significant)"),
        (
            "activity_correlation",
            "first(activity_name ORDER BY correlation DESC, activity_name)",
        ),
        ("activity_chi_squared", "count(*), count(*) FILTER (significant)"),
        ("activity_lift", "arg_min(activity_name, lift_rank)"),
        ("tier_conversion", "min(conv_rate), max(conv_rate)"),
    )
    sql_metrics = [
        fetch_rows(messy_dir, f"SELECT {exprs} FROM ({get_reference_sql(name)})")
        for name, exprs in metric_queries
    ]
    aucs = {
        row.fold: row.fold_auc for row in run("forest_cross_validated_auc", messy_dir)
    }
    model_metrics = (
        ranking[0].activity_name,
        np.mean([*aucs.values()]),
        np.std([*aucs.values()]),
    )
    assert_rows_equal(
        [summary],
        [(*(value for (row,) in sql_metrics for value in row), *model_metrics)],
    )


def test_clusters_converge_with_inertia_no_worse_than_tiers(run, folder):
    matrix = Matrix.of(folder)
    points = np.log1p(matrix.counts)
    n_activities = (matrix.counts > 0).sum(axis=1)
    orgs, actual_n_activities, cluster_ids, distances = map(
        np.array, zip(*sorted(run("org_usage_clusters", folder)))
    )
    assert list(orgs) == matrix.orgs and list(actual_n_activities) == list(n_activities)
    sizes = [int((cluster_ids == k).sum()) for k in (1, 2, 3, 4)]
    assert (
        sizes == sorted(sizes, reverse=True)
        and sizes[-1] > 0
        and sum(sizes) == len(orgs)
    )
    centroids = np.array([points[cluster_ids == k].mean(axis=0) for k in (1, 2, 3, 4)])
    distance_matrix = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        distance_matrix[range(len(orgs)), cluster_ids - 1], abs=1e-9
    )
    assert (distances <= distance_matrix.min(axis=1) + 1e-9).mean() >= 0.98
    tiers = np.digitize(n_activities, [2, 4, 7])
    tier_inertia = sum(
        points[tiers == t].var(axis=0).sum() * (tiers == t).sum() for t in set(tiers)
    )
    assert (distances**2).sum() <= tier_inertia


@pytest.mark.parametrize(
    "volumes, sizes", [([1, 1, 4], [2, 1]), ([1, 3, 9, 10, 400], [2, 1, 1, 1])]
)
def test_clustering_handles_few_distinct_vectors(spark, volumes, sizes):
    rows = [
        row
        for org, n in enumerate(volumes)
        for row in make_trial_events(f"o{org}", {G1: range(n)})
    ]
    clusters_df = segments.cluster_by_usage(make_examples(spark, rows))
    assert_rows_equal(clusters_df.groupBy("cluster_no").count(), enumerate(sizes, 1))


FIRST_WEEK_SQL = f"""WITH {sql.EVENT_LOG_CTES}
    SELECT organization_id, orgs.trial_start, orgs.converted,
           count(activity_name) FILTER (days_into_trial BETWEEN 0 AND 7),
           list_distinct(list(if(days_into_trial BETWEEN 0 AND 7, activity_name, NULL))),
           list_distinct(list(activity_name))
    FROM log JOIN orgs USING (organization_id) WHERE orgs.trial_start IS NOT NULL
    GROUP BY organization_id, orgs.trial_start, orgs.converted"""


def test_early_scores_rank_held_out_trials_and_are_calibrated(run, data_root):
    folder = f"{data_root}/sf0.1"
    orgs = fetch_rows(folder, FIRST_WEEK_SQL)
    rows = run("early_conversion_scores", folder)
    assert_rows_equal(
        [row[:2] for row in rows],
        [(o[0], o[3]) for o in orgs if o[1] >= TRAINING_SPLIT],
    )
    score_by_org = {row.organization_id: row.score for row in rows}
    march_cohort = [
        (score_by_org[o[0]], o[2], o[3])
        for o in orgs
        if o[1].strftime("%Y-%m") == "2024-03"
    ]
    scores, labels, volumes = zip(*march_cohort)
    assert (
        compute_reference_auc(scores, labels)
        >= compute_reference_auc(volumes, labels) - 0.02
    )
    training_rate = np.mean([o[2] for o in orgs if o[1] < TRAINING_SPLIT])
    assert np.mean(scores) == pytest.approx(training_rate, abs=0.05)


def test_calibration_counts_completed_trials_by_score_band(run, messy_dir):
    completed_sql = "SELECT organization_id, converted FROM orgs WHERE trial_end <= TIMESTAMP '2024-05-01'"
    labels = dict(query_event_log(messy_dir, completed_sql))
    bands = defaultdict(list)
    for org, _, score in run("early_conversion_scores", messy_dir):
        if org in labels:
            bands[int(score * 10) / 10].append((score, labels[org]))
    expected = [
        (band, len(trials), sum(y for _, y in trials), *np.mean(trials, axis=0))
        for band, trials in bands.items()
    ]
    assert len(expected) > 1
    assert_rows_equal(run("early_score_calibration", messy_dir), expected)


def test_early_scores_have_no_label_or_future_event_leakage(spark):
    history = [
        r
        for n in range(1, 9)
        for r in make_trial_events(f"o{n}", {G1: range(n)}, converts=n // 5 or None)
    ]
    baseline_rows = make_trial_events("plain", {G1: [0, 7]}, TRAINING_SPLIT)
    leakage_rows = make_trial_events(
        "telling", {G1: [-1, 0, 7, 7.5], G2: [9]}, TRAINING_SPLIT, converts=5
    )

    def compute_scores(train_rows):
        events_df = clean_org_events(
            make_events_df(spark, train_rows + baseline_rows + leakage_rows)
        )
        return {
            row[1:]
            for row in logistic.score_early_trials(events_df, TRAINING_SPLIT).collect()
        }

    ((volume, score),) = compute_scores(history)
    assert volume == 2 and 0 < score < 0.5
    assert compute_scores([]) == {(2, None)}
    assert compute_scores(history[:1]) == {(2, 0.0)}
    assert compute_scores(history[-1:]) == {(2, 1.0)}


def test_recommendations_are_eligible_and_meet_hit_rate_threshold(run, folder):
    orgs = fetch_rows(folder, FIRST_WEEK_SQL)
    popularity = Counter(name for o in orgs if o[1] < TRAINING_SPLIT for name in o[5])
    targets = {
        o[0]: (set(o[4]), set(o[5])) for o in orgs if o[1] >= TRAINING_SPLIT and o[3]
    }
    recommendations = defaultdict(list)
    for org, *recommendation in sorted(run("next_activity_recommendations", folder)):
        recommendations[org].append(recommendation)
    assert recommendations.keys() == targets.keys()

    hits = baseline_hits = 0
    for org, (first_week_activities, all_activities) in targets.items():
        eligible = [
            name
            for name, _ in popularity.most_common()
            if name not in first_week_activities
        ]
        ranks, names, scores = map(list, zip(*recommendations[org]))
        assert ranks == [1, 2, 3] and scores == sorted(scores, reverse=True)
        assert len(set(names) & set(eligible)) == 3
        hits += not all_activities.isdisjoint(names)
        baseline_hits += not all_activities.isdisjoint(eligible[:3])
    assert hits >= 0.8 * baseline_hits


def test_causal_effect_adjusts_for_engagement_confounding(run, tmp_path):
    rng, rows = random.Random(4), []
    for org in range(4_000):
        engaged = rng.random() < 0.5
        met_g3, met_g5 = (rng.random() < (0.8 if engaged else 0.2) for _ in range(2))
        converts = rng.random() < 0.1 + 0.4 * engaged + 0.2 * met_g5
        activity_days = {
            "browse": range(12 if engaged else 1),
            G3: range(met_g3),
            G5: range(met_g5),
        }
        rows += make_trial_events(
            f"o{org}",
            activity_days,
            datetime(2024, 1, 1 + org % 28),
            30 if converts else None,
        )
    folder = write_tables(tmp_path, trial_events=rows)
    effects = {row.goal_no: row for row in run("activation_causal_effect", folder)}
    assert effects[3].raw_diff > 0.2 and effects[3].ci_low < 0 < effects[3].ci_high
    assert (
        effects[5].raw_diff > 0.4 and 0.1 < effects[5].ci_low < 0.2 < effects[5].ci_high
    )
    assert abs(effects[3].usage_gap_after) < 0.02 * effects[3].usage_gap_before
    assert effects[1].n_achievers == 0 and effects[1].effect is None


def test_censored_trials_do_not_bias_estimates(run, tmp_path):
    rows = []
    for n in range(1_600):
        start = after(EXPORTED_AT, -1 - n // 16)
        met_g3 = n % 2
        converts = n // 2 % 4 == 0
        conversion_observed = converts and after(start, 30) < EXPORTED_AT
        rows += make_trial_events(
            f"o{n}",
            {G1: [0], G3: [12] * met_g3},
            start,
            30 if conversion_observed else None,
        )
    folder = write_tables(
        tmp_path, trial_events=[row for row in rows if row[2] < EXPORTED_AT]
    )
    (g3_result,) = [
        row for row in run("activation_causal_effect", folder) if row.goal_no == 3
    ]
    assert (
        g3_result.effect == pytest.approx(0, abs=1e-3)
        and g3_result.n_unobserved == 59 * 16
    )
    plan = run("experiment_power_plan", folder)
    assert {row.baseline_rate for row in plan if row.outcome == "converted"} == {0.25}


def test_uplift_features_exclude_post_treatment_usage(spark, run, tmp_path, target):
    rng = random.Random(7)
    events = []
    assignments = []
    signups = []
    for n in range(4_000):
        org, arm = f"{('tiny', 'huge')[n % 2]}-{n}", rng.choice(["control", "nudge"])
        converts = rng.random() < 0.2 + 0.4 * (n % 2 and arm == "nudge")
        day_offsets = [hour / 24 for hour in range(6 if arm == "nudge" else 1)]
        events += make_trial_events(
            org, {G1: day_offsets}, converts=30 if converts else None
        )
        assignments.append((org, "test", arm, START))
        signups.append((n, org, START, org[:4], None, None, None))
    tables = dict(
        trial_events=events, experiment_assignments=assignments, signup_traits=signups
    )

    def fit(nudge_day: int) -> tuple[list, set[str]]:
        arms = [(1, "test", "control", 1, None), (2, "test", "nudge", 1, nudge_day)]
        folder = write_tables(tmp_path / str(nudge_day), experiment_arms=arms, **tables)
        scores = run("nudge_uplift_scores", folder, target)
        imbalanced_rows = (
            read_table(spark, f"{target}/feature_balance")
            .filter("abs(z) > 4")
            .collect()
        )
        return scores, {row.feature for row in imbalanced_rows}

    scores, imbalanced_features = fit(nudge_day=0)
    assert not imbalanced_features
    for band, expected in (("tiny", 0), ("huge", 0.4)):
        uplifts = [
            r.uplift
            for r in scores
            if r.outcome == "converted" and band in r.organization_id
        ]
        assert np.mean(uplifts) == pytest.approx(expected, abs=0.06)
    events += make_trial_events("tiny-0", {G1: [0.5]})
    assert fit(nudge_day=1)[1] == {"volume"}


def test_uplift_recovers_heterogeneous_treatment_effects(run, tmp_path):
    rng = random.Random(6)
    events = []
    assignments = [("nobody", "no control", "nudge", START)]
    for n in range(4_000):
        high_usage, arm = n % 2, rng.choice(["control", "nudge"])
        org = f"{'busy' if high_usage else 'idle'}-{n}"
        converts = rng.random() < 0.2 + 0.4 * (high_usage and arm == "nudge")
        day_offsets = [hour / 24 for hour in range(12 if high_usage else 1)]
        events += make_trial_events(
            org, {rng.choice(ALL_GOALS): day_offsets}, converts=30 if converts else None
        )
        assignments.append((org, "test", arm, START))
    arms = [(1, "test", "control", 1, None), (2, "test", "nudge", 1, 3)]
    folder = write_tables(
        tmp_path,
        trial_events=events,
        experiment_assignments=assignments,
        experiment_arms=arms,
    )
    uplifts = defaultdict(list)
    for row in run("nudge_uplift_scores", folder):
        uplifts[row.outcome, row.organization_id[:4]].append(row.uplift)
    expected = dict.fromkeys(uplifts, 0.0) | {("converted", "busy"): 0.4}
    assert [len(scores) for scores in uplifts.values()] == [2_000] * 4
    means = {group: math.fsum(scores) / 2_000 for group, scores in uplifts.items()}
    assert means == pytest.approx(expected, abs=0.06)
