"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import os
import time
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import col, when

from tests.compare import assert_matches_sql, assert_rows_equal, fetch_rows
from tests.failures import stop_at_commit
from tests.samples import G1, G2, START, TICK, after
from trialmetry import schemas
from trialmetry.functions.times import timestamp_literal
from trialmetry.ml.logistic import FirstWeekModel, in_first_week
from trialmetry.operators.cleaning import clean_org_events
from trialmetry.operators.feature_matrix import build_count_maps
from trialmetry.plans import live
from trialmetry.plans.ingest import INGEST_EVENT_CSV_SQL
from trialmetry.plans.inputs import EXPORTED_AT
from trialmetry.plans.sql_parts import (
    CSV_LINES_CTES,
    EVENT_LOG_CTES,
    ON_TIME_CTE,
    clean_events_sql,
)
from trialmetry.sources.local import create_local_dataframe
from trialmetry.sources.raw_csv import HEADER, restore_exports
from trialmetry.sources.tables import Tables
from trialmetry.streaming import conversions, dormancy, goals, ingest, usage
from trialmetry.streaming.feeds import (
    out_of_order_table,
    await_queries,
    deduplicate_arrow_batches,
)
from trialmetry.streaming.inbox import run_live_job
from trialmetry.streaming.replay import RecordedFeed, replay


@pytest.fixture
def feed(spark, messy_dir, tmp_path):
    deliveries = Tables(spark, messy_dir).event_deliveries()
    return RecordedFeed(deliveries, "received_at", str(tmp_path / "deliveries"))


def replay_with_failures(feed: RecordedFeed, start_queries, table: str) -> None:
    """Replay the feed in three slices, failing once before and once after a commit to ``table``."""
    first, second, third = feed.slices(3)
    feed.deliver(first)
    with stop_at_commit(f"{table}/batch=0"):
        await_queries(start_queries(feed.stream()))
    feed.deliver(second)
    with stop_at_commit(f"{table}/batch=1", committed=True):
        await_queries(start_queries(feed.stream()))
    feed.deliver(third)
    await_queries(start_queries(feed.stream()))


def test_csv_ingest_recovers_from_failure_and_reads_new_files(
    spark, messy_dir, tmp_path, target
):
    lines = Tables(spark, messy_dir).export_lines()
    input_dir = str(tmp_path / "in")
    restore_exports(lines.filter("file_name = 'plain.csv'"), input_dir)
    with stop_at_commit("manifest/batch=0"):
        await_queries(ingest.start_csv_ingest(spark, input_dir, target))
    restore_exports(lines.filter("file_name <> 'plain.csv'"), input_dir)
    await_queries(ingest.start_csv_ingest(spark, input_dir, target, files_per_batch=2))

    assert_matches_sql(
        ingest.read_manifest(spark, target), messy_dir, live.STREAM_CSV_INGEST_SQL
    )
    assert_matches_sql(
        ingest.landed_events_table(spark, target).read(),
        messy_dir,
        INGEST_EVENT_CSV_SQL,
    )
    rejected_sql = (
        f"WITH {CSV_LINES_CTES} SELECT file_name FROM csv_lines WHERE NOT accepted"
    )
    quarantined = ingest.quarantine_table(spark, target).read().select("file_name")
    assert_rows_equal(quarantined, fetch_rows(messy_dir, rejected_sql))


def test_cleaning_routes_deliveries_to_clean_or_mistimed_table(
    spark, messy_dir, feed, target
):
    replay([feed], partial(ingest.start_cleaning, target=target), slices=5)
    clean_df = ingest.read_clean_events(spark, target)
    assert_matches_sql(clean_df, messy_dir, live.STREAM_CLEAN_EVENTS_SQL)
    mistimed_sql = f"WITH {ON_TIME_CTE} FROM event_deliveries EXCEPT FROM on_time"
    assert_matches_sql(
        ingest.read_mistimed_deliveries(spark, target), messy_dir, mistimed_sql
    )


def backdate_files(files) -> None:
    month_ago = time.time() - timedelta(days=30).total_seconds()
    for file in files:
        os.utime(file, (month_ago, month_ago))


def test_backdated_csv_file_is_ingested_exactly_once(spark, tmp_path, target):
    (tmp_path / "in").mkdir()
    for name in ("fresh", "old", "later"):
        (tmp_path / "in" / name).write_text(f"{HEADER}\n{name},,,,,,")
        backdate_files(tmp_path.glob("in/old"))
        await_queries(ingest.start_csv_ingest(spark, str(tmp_path / "in"), target))
    landed = ingest.landed_events_table(spark, target).read().select("organization_id")
    assert_rows_equal(landed, [("fresh",), ("old",), ("later",)])


@pytest.mark.parametrize(
    "job", ["clean_events", "hourly_usage", "dormancy_alerts", "conversion_context"]
)
def test_late_rows_in_backdated_file_go_to_out_of_order_table(
    spark, tmp_path, target, job
):
    input_dir = tmp_path / "inbox" / "event_deliveries"
    deliveries = [
        (n, after(START, n), "o", G1, after(START, n), *[None] * 4)
        for n in (9, 10, 7, 5)
    ]
    for rows in (deliveries[:1], deliveries[1:2], deliveries[2:]):
        existing_files = set(input_dir.glob("*.parquet"))
        create_local_dataframe(spark, rows, schemas.DELIVERIES_SCHEMA).write.parquet(
            str(input_dir), mode="append"
        )
        if existing_files:
            backdate_files(set(input_dir.glob("*.parquet")) - existing_files)
        result = run_live_job(spark, job, str(input_dir.parent), target)
    assert_rows_equal(out_of_order_table(spark, target, job).read(), deliveries[3:])
    if job in ("clean_events", "hourly_usage"):
        assert result.count() >= 3


def test_backfill_resumes_and_is_idempotent(spark, messy_dir, target):
    with stop_at_commit("target/clean_events/batch=1"):
        live.stream_clean_events(spark, messy_dir, target)
    mistimed_sql = f"WITH {ON_TIME_CTE} FROM event_deliveries EXCEPT FROM on_time"
    for _ in range(2):
        clean_df = live.stream_clean_events(spark, messy_dir, target)
        assert_matches_sql(clean_df, messy_dir, live.STREAM_CLEAN_EVENTS_SQL)
        assert_matches_sql(
            ingest.read_mistimed_deliveries(spark, target), messy_dir, mistimed_sql
        )
    assert "RocksDB" in Path(target, "checkpoints/clean_events/offsets/0").read_text()


def test_arrow_batches_are_deduplicated_before_shuffle(spark):
    duplicates_df = spark.range(100_000, numPartitions=2).select(
        when(col("id") > 0, "same").alias("x")
    )
    deduplicated = [row.x for row in deduplicate_arrow_batches(duplicates_df).collect()]
    assert set(deduplicated) == {None, "same"} and len(deduplicated) < 20


def test_hourly_usage_recovers_from_failures(spark, messy_dir, feed, target):
    rules = Tables(spark, messy_dir).module_maps()["staging"]
    start_queries = partial(usage.start_hourly_usage, rules=rules, target=target)
    replay_with_failures(feed, start_queries, "hourly_usage")
    hourly_usage = usage.read_hourly_usage(spark, target)
    assert_matches_sql(hourly_usage, messy_dir, live.STREAM_HOURLY_MODULE_USAGE_SQL)


def test_activation_notices_are_emitted_exactly_once(spark, messy_dir, feed, target):
    start_queries = partial(goals.start_goal_progress, target=target)
    replay_with_failures(feed, start_queries, "activation_notices")
    progress = goals.read_goal_progress(spark, target)
    assert_matches_sql(progress, messy_dir, live.STREAM_GOAL_PROGRESS_SQL)
    activated = progress.select("organization_id", "activated_at").dropna()
    assert activated.count() > 5
    assert_rows_equal(goals.read_activation_notices(spark, target), activated)


def test_dormancy_boundaries_have_microsecond_precision(spark, feed, target):
    def deliver_and_read_alerts(*events):
        rows = [
            (0, event_time + delay, org, None, event_time, *[None] * 4)
            for org, event_time, delay in events
        ]
        feed.deliver(create_local_dataframe(spark, rows, schemas.DELIVERIES_SCHEMA))
        await_queries(dormancy.start_dormancy_alerts(feed.stream(), target))
        return dormancy.read_dormancy_alerts(spark, target)

    t0 = START + 123 * TICK
    no_delay = timedelta(0)
    max_delay = timedelta(hours=72)
    initial_events = [(org, t0, no_delay) for org in ("gone", "gone", "back")]
    assert_rows_equal(
        deliver_and_read_alerts(*initial_events, ("busy", after(t0, 10), no_delay)), []
    )
    assert_rows_equal(deliver_and_read_alerts(("back", after(t0, 7), max_delay)), [])
    first_alert = ("gone", t0, t0, 1)
    assert_rows_equal(
        deliver_and_read_alerts(("busy", after(t0, 10) + TICK, no_delay)), [first_alert]
    )
    second_alert = ("back", after(t0, 7), t0, 2)
    assert_rows_equal(
        deliver_and_read_alerts(("busy", after(t0, 17) + TICK, no_delay)),
        [first_alert, second_alert],
    )


@pytest.mark.parametrize("updates_first", [True, False])
def test_conversion_context_is_independent_of_stream_order(
    spark, messy_dir, feed, tmp_path, target, updates_first
):
    updates_df = Tables(spark, messy_dir).trial_updates()
    updates_feed = RecordedFeed(updates_df, "updated_at", str(tmp_path / "updates"))

    def start_queries(deliveries):
        return conversions.start_conversion_context(
            updates_feed.stream(), deliveries, target
        )

    if updates_first:
        updates_feed.deliver(updates_df)
        replay_with_failures(feed, start_queries, "conversion_context")
    else:
        replay([feed], start_queries)
        updates_feed.deliver(updates_df)
        await_queries(start_queries(feed.stream()))
    context = conversions.read_conversion_context(spark, target)
    assert_matches_sql(context, messy_dir, live.STREAM_CONVERSION_CONTEXT_SQL)


def test_streaming_scores_match_batch_scores(spark, feed, tmp_path, target):
    model = FirstWeekModel([G1, G2], [0.3, -0.2, 0.5], -1.0)
    model_dir = str(tmp_path / "model")
    model.save(spark, model_dir)

    def start_queries(deliveries):
        queries = conversions.start_conversion_scores(
            deliveries, model_dir, EXPORTED_AT, target
        )
        FirstWeekModel([G2], [9.0, 9.0], 9.0).save(spark, model_dir)
        return queries

    replay_with_failures(feed, start_queries, "conversion_scores")
    events = clean_org_events(
        feed.rows.filter(col("trial_start") >= timestamp_literal(EXPORTED_AT))
    )
    scored = model.with_score(build_count_maps(events.filter(in_first_week())))
    expected = scored.select("organization_id", "total_events", "score")
    assert expected.count() > 30
    assert_rows_equal(conversions.read_conversion_scores(spark, target), expected)


def test_mean_score_of_new_trials_is_near_training_conversion_rate(spark, data_root):
    input_dir = f"{data_root}/sf0.1"
    training_rate_sql = "SELECT avg(converted::INT) FROM orgs WHERE trial_start < TIMESTAMP '2024-03-01'"
    ((training_rate,),) = fetch_rows(
        input_dir, f"WITH {EVENT_LOG_CTES} {training_rate_sql}"
    )
    first_week_sql = f"""SELECT organization_id, count(*) FROM ({clean_events_sql("event_deliveries")})
        WHERE organization_id IS NOT NULL AND activity_name IS NOT NULL
          AND days_into_trial BETWEEN 0 AND 7 AND trial_start >= TIMESTAMP '2024-05-01'
        GROUP BY ALL"""
    rows = live.stream_conversion_scores(spark, input_dir).collect()
    assert_rows_equal([row[:2] for row in rows], fetch_rows(input_dir, first_week_sql))
    assert sum(row.score for row in rows) / len(rows) == pytest.approx(
        training_rate, abs=0.1
    )
