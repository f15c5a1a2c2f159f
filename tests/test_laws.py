"""Property-based tests for invariants that hold for any event log."""

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal
from tests.samples import ALL_GOALS, START, after, make_events_df
from trialmetry.config import GOALS
from trialmetry.operators import funnel, journeys, marts
from trialmetry.operators.cleaning import clean_events, clean_org_events
from trialmetry.operators.feature_matrix import build_count_maps, build_feature_matrix
from trialmetry.operators.organisations import build_goal_profiles, build_org_profiles

times = st.sampled_from(
    [START, after(START, 0.01), after(START, 7), after(START, -1), None]
)
event_strategy = st.tuples(
    st.sampled_from(["a", "a", "b", "A", None]),
    st.sampled_from([*ALL_GOALS, "other", None]),
    times,
    st.sampled_from([False, True, None]),
    times,
    times,
    times,
)
given_event_log = given(rows=st.lists(event_strategy, min_size=20, max_size=80))
fast_settings = settings(
    max_examples=4, deadline=None, derandomize=True, phases=[Phase.generate]
)


def activation_mart(raw_df):
    counts_df = marts.org_activity_counts(
        marts.staging_events(clean_events(raw_df), [])
    )
    return marts.activation_mart(marts.goals_mart(counts_df))


@fast_settings
@given_event_log
def test_activation_mart_ignores_duplicates_and_row_order(spark, rows):
    reordered_df = make_events_df(spark, rows[::-1] + rows[::3])
    assert_rows_equal(
        activation_mart(reordered_df), activation_mart(make_events_df(spark, rows))
    )


@fast_settings
@given_event_log
def test_goal_flags_are_consistent_across_operators(spark, rows):
    raw_df = make_events_df(spark, rows)
    profiles_df = build_org_profiles(clean_org_events(raw_df)).checkpoint()
    assert_rows_equal(
        build_feature_matrix(build_count_maps(clean_org_events(raw_df)), activities=[]),
        profiles_df,
    )
    columns = ["organization_id", *(goal.flag for goal in GOALS), "trial_activated"]
    for other_df in (build_goal_profiles(raw_df), activation_mart(raw_df)):
        assert_rows_equal(other_df.select(columns), profiles_df.select(columns))
    stage_counts = [
        row.n_orgs for row in funnel.sequential_funnel(profiles_df).collect()
    ]
    assert stage_counts == sorted(stage_counts, reverse=True)


@fast_settings
@given_event_log
def test_sessions_and_transitions_account_for_every_event(spark, rows):
    valid_rows = {row for row in rows if row[0] is not None and row[2] is not None}
    activity_org_ids = [row[0] for row in valid_rows if row[1] is not None]
    events_df = clean_org_events(make_events_df(spark, rows))
    assert sum(row.n_events for row in journeys.sessionize(events_df).collect()) == len(
        valid_rows
    )
    n_transitions = sum(
        row.n_transitions for row in journeys.compute_transitions(events_df).collect()
    )
    assert n_transitions == len(activity_org_ids) - len(set(activity_org_ids))
