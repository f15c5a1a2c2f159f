"""Test that approximate queries match exact results within their documented error bounds."""

import math
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit

from tests.compare import fetch_rows
from tests.samples import START
from trialmetry.functions.times import timestamp_literal
from trialmetry.operators import sketches as operators
from trialmetry.plans import sketches
from trialmetry.plans import sql_parts as sql


@pytest.fixture(params=["sample", "messy"])
def folder(request, data_root, messy_dir):
    return messy_dir if request.param == "messy" else f"{data_root}/sf0.1"


def test_approx_active_orgs_within_error_bounds(spark, folder):
    exact = fetch_rows(
        folder,
        f"""WITH visits AS (
                SELECT DISTINCT organization_id, activity_name, event_ts::DATE AS day
                FROM trial_events WHERE organization_id IS NOT NULL AND event_ts IS NOT NULL)
            SELECT module, grain, date_trunc(grain, day)::DATE, count(DISTINCT organization_id)
            FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain,
                         coalesce({sql.first_matching_module_sql("staging", "activity_name")}, 'Other') AS module
                  FROM visits)
            GROUP BY ALL""",
    )
    estimates = {
        row[:3]: row[3] for row in sketches.approx_active_orgs(spark, folder).collect()
    }
    assert estimates == pytest.approx(
        {row[:3]: row[3] for row in exact}, rel=0.05, abs=2
    )


def test_approx_overlap_within_error_bounds(spark, folder):
    query = f"WITH {sql.EVENT_LOG_CTES} SELECT activity_name, list(organization_id) FROM usage GROUP BY ALL"
    audiences = {name: set(orgs) for name, orgs in fetch_rows(folder, query)}
    rows = sketches.approx_activity_overlap(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == list(combinations(sorted(audiences), 2))
    for a, b, n_union, n_intersection in rows:
        exact = len(audiences[a] | audiences[b]), len(audiences[a] & audiences[b])
        assert (n_union, n_intersection) == pytest.approx(
            exact, abs=max(2, 0.05 * exact[0])
        )
        assert 0 <= n_intersection <= n_union


def test_approx_quantiles_within_error_bounds(spark, folder):
    query = f"""WITH {sql.EVENT_LOG_CTES}
        SELECT activity_name, list(days_into_trial ORDER BY days_into_trial) FROM log
        WHERE activity_name IS NOT NULL AND days_into_trial IS NOT NULL GROUP BY ALL"""
    activity_days = dict(fetch_rows(folder, query))
    rows = sketches.approx_event_timing_quantiles(spark, folder).collect()
    assert {row[0]: row[1] for row in rows} == {
        name: len(data) for name, data in activity_days.items()
    }
    for name, n, *quantiles in rows:
        assert quantiles == sorted(quantiles)
        for q, estimate in zip((0.25, 0.5, 0.75, 0.9), quantiles):
            low = max(math.floor((q - 0.005) * n), 1)
            high = min(math.ceil((q + 0.005) * n) + 1, n)
            assert (
                activity_days[name][low - 1]
                <= estimate
                <= activity_days[name][high - 1]
            )


def test_approx_heavy_hitters_within_error_bounds(spark, folder):
    exact = fetch_rows(
        folder,
        """SELECT strftime(event_ts, '%Y-%m') AS month, organization_id, count(*),
                  sum(count(*)) OVER (PARTITION BY month)
           FROM trial_events WHERE organization_id IS NOT NULL AND event_ts IS NOT NULL
           GROUP BY month, organization_id""",
    )
    estimates = {
        row[:2]: row[2:] for row in sketches.approx_heavy_orgs(spark, folder).collect()
    }
    for month, org, n, total in exact:
        if (month, org) in estimates:
            estimate, month_rows = estimates.pop((month, org))
            assert month_rows == total and abs(estimate - n) <= 0.005 * total <= n
        else:
            assert n < 0.01 * total
    assert not estimates


def test_sketches_stay_accurate_at_high_cardinality(spark):
    def make_activity_df(name, start, end, org_col=col("id").cast("string")):
        return spark.range(start, end).select(
            org_col.alias("organization_id"),
            lit(name).alias("activity_name"),
            timestamp_literal(START).alias("event_ts"),
        )

    raw_df = make_activity_df("a", 0, 300_000).union(
        make_activity_df("b", 200_000, 400_000)
    )
    overlap = operators.estimate_activity_overlap(raw_df).first()
    assert overlap[2:] == pytest.approx((400_000, 100_000), abs=20_000)
    periods_df = operators.active_orgs_by_period(
        operators.build_daily_audience_sketches(raw_df, [])
    )
    assert [row.approx_orgs for row in periods_df.collect()] == pytest.approx(
        [400_000] * 3, rel=0.05
    )

    heavy_df = make_activity_df("a", 0, 5_100, lit("heavy"))
    light_df = make_activity_df("a", 0, 2_400, lit("light"))
    (row,) = operators.find_heavy_hitter_orgs(
        raw_df.union(heavy_df).union(light_df).repartition(8)
    ).collect()
    assert row.organization_id == "heavy" and row.approx_rows == pytest.approx(
        5_100, abs=2_500
    )
