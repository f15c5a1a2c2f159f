"""Test that models run and drop no activity when one org sends thousands of distinct names."""

import pytest

from tests.compare import assert_rows_equal
from tests.samples import G1, G2, G3, START, make_trial_events, write_tables
from trialmetry.ml.forest import ForestSettings
from trialmetry.plans.catalogue import QUERIES
from trialmetry.plans.inputs import EXPORTED_AT, TRAINING_SPLIT

RARE_ACTIVITIES = {f"Stray.{n}": [n / 10_000] for n in range(12_000)}
N_ACTIVITIES = len(RARE_ACTIVITIES) + 3


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    rows = make_trial_events("noisy", RARE_ACTIVITIES) + make_trial_events(
        "keen", {G1: [0], G2: [0], G3: [0]}, TRAINING_SPLIT
    )
    for n in range(40):
        activity_days = {G1: range(1 + n % 5), G2: [9] * (n % 2), G3: range(n % 3)}
        rows += make_trial_events(
            f"o{n}",
            activity_days,
            (START, TRAINING_SPLIT)[n // 30],
            30 if n % 5 > 2 else None,
        )
    deliveries = [
        (n, EXPORTED_AT, *event)
        for n, event in enumerate(
            make_trial_events("new", RARE_ACTIVITIES, EXPORTED_AT)
        )
    ]
    folder = write_tables(
        tmp_path_factory.mktemp("many"), trial_events=rows, event_deliveries=deliveries
    )
    return lambda name, **options: QUERIES[name](spark, folder, **options)


@pytest.mark.parametrize(
    "name, n_rows",
    [
        ("logistic_conversion_drivers", N_ACTIVITIES),
        ("markov_attribution", N_ACTIVITIES),
        ("org_usage_clusters", 42),
        ("early_conversion_scores", 11),
        ("next_activity_recommendations", 33),
        ("stream_conversion_scores", 1),
    ],
)
def test_models_return_complete_results(run, name, n_rows):
    assert run(name).dropna().count() == n_rows


def test_forest_ranks_every_activity(run):
    ranking_df = run("forest_feature_importance", settings=ForestSettings(trees=5))
    assert ranking_df.count() == N_ACTIVITIES


def test_feature_matrix_export_enforces_max_width(spark, tmp_path):
    folder = write_tables(
        tmp_path, trial_events=make_trial_events("noisy", RARE_ACTIVITIES)[:1_200]
    )
    with pytest.raises(ValueError, match="max_width"):
        QUERIES["feature_matrix_reload"](spark, folder, max_width=1_000)
    reloaded_df = QUERIES["feature_matrix_reload"](spark, folder, max_width=1_200)
    assert_rows_equal(
        reloaded_df, [("noisy", name, 1) for name in list(RARE_ACTIVITIES)[:1_200]]
    )
