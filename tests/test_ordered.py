"""Test that bucketed operators match a sequential reference regardless of bucket boundaries."""

import random
import statistics
from collections import Counter
from datetime import timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from tests.compare import assert_rows_equal
from tests.samples import ALL_GOALS, START
from trialmetry.config import GOALS
from trialmetry.operators.lookback import usage_before_conversion
from trialmetry.operators.ordered import exact_median, with_lag, with_running_aggregates
from trialmetry.operators.timing import compute_stage_completion_times
from trialmetry.sources.local import create_local_dataframe

BUCKET_WIDTHS = [timedelta(seconds=1), timedelta(minutes=7), timedelta(days=30)]
STEPS_SCHEMA = "organization_id string, event_ts timestamp_ntz, activity_name string"


def generate_random_steps(
    n_orgs: int, per_org_limit: int, names=ALL_GOALS
) -> list[tuple]:
    """Generate random events in a narrow time range so that many timestamps tie."""
    rng = random.Random(7)
    return [
        (f"o{org}", START + timedelta(minutes=rng.randrange(40)), rng.choice(names))
        for org in range(n_orgs)
        for _ in range(rng.randrange(per_org_limit))
    ]


@pytest.mark.parametrize("width", BUCKET_WIDTHS)
def test_with_lag_returns_previous_row(spark, width):
    rows = sorted(generate_random_steps(10, 40))
    expected = [
        (*row, *(prev_row[1:] if prev_row[0] == row[0] else (None, None)))
        for prev_row, row in zip([(None,), *rows], rows)
    ]
    df = create_local_dataframe(spark, rows, STEPS_SCHEMA)
    result_df = with_lag(df, ["organization_id"], "event_ts", ["activity_name"], width)
    assert_rows_equal(result_df.select(*df.columns, "previous.*"), expected)


@pytest.mark.parametrize("width", [1, 7, 1_000])
def test_running_aggregates(spark, width):
    values = random.Random(3).choices(range(-9, 10), k=50)
    rows = [(key, n, v, v) for key in ("k", None) for n, v in enumerate(values)]
    sums = list(accumulate(values))
    maxima = list(accumulate(values, max))
    result_df = with_running_aggregates(
        create_local_dataframe(spark, rows, "key string, n int, a int, b int"),
        ["key"],
        floor(col("n") / width),
        ["n"],
        {"a": F.sum, "b": F.max},
    )
    assert_rows_equal(
        result_df,
        [(*row, sums[row[1]], sums[-1], maxima[row[1]], maxima[-1]) for row in rows],
    )


def test_exact_median(spark):
    rng = random.Random(5)
    values = [0, 1, 2, 10**9, 10**9 + 1, 10**15]
    groups = {key: rng.choices(values, k=1 + key % 9) for key in range(60)}
    rows = [
        (key, *entry) for key, data in groups.items() for entry in Counter(data).items()
    ]
    df = create_local_dataframe(spark, rows, "key int, value bigint, n bigint")
    expected = [(key, float(statistics.median(data))) for key, data in groups.items()]
    assert (
        sorted(map(tuple, exact_median(df, "key", "value", "n").collect())) == expected
    )


@pytest.mark.parametrize("width", BUCKET_WIDTHS)
def test_strict_funnel_completion_times(spark, width):
    rows = generate_random_steps(150, 90)
    expected = []
    for org in {row[0] for row in rows}:
        completed_at = START - timedelta(days=1)
        for goal in GOALS:
            times = sorted(
                t
                for o, t, a in rows
                if (o, a) == (org, goal.activity) and t > completed_at
            )
            if len(times) < goal.min_events:
                break
            completed_at = times[goal.min_events - 1]
            expected.append((org, goal.number, completed_at))
    assert {stage for _, stage, _ in expected} == {1, 2, 3, 4, 5}
    result_df = compute_stage_completion_times(
        create_local_dataframe(spark, rows, STEPS_SCHEMA), width=width
    )
    assert_rows_equal(result_df.drop("micros_taken"), expected)


def test_lookback_usage_handles_multiple_conversions_per_org(spark):
    lookback = timedelta(minutes=6)
    rows = generate_random_steps(8, 60, names=["a", "b", "c", None])
    conversions = [
        (f"o{n}", START + timedelta(minutes=m)) for n in range(9) for m in range(-1, 48)
    ]
    expected = []
    for org, end in conversions:
        in_window = [
            (t, a) for o, t, a in rows if o == org and end - lookback <= t < end
        ]
        last_ts = max((t for t, _ in in_window), default=None)
        expected.append(
            (org, end, len(in_window), len({a for _, a in in_window} - {None}), last_ts)
        )
    result_df = usage_before_conversion(
        create_local_dataframe(
            spark, conversions, "organization_id string, converted_at timestamp_ntz"
        ),
        create_local_dataframe(spark, rows, STEPS_SCHEMA),
        lookback,
    )
    assert_rows_equal(result_df, expected)
