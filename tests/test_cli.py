"""End-to-end CLI tests, from raw CSV files to published metrics and streaming tables."""

import shutil
from pathlib import Path

import pytest

from tests.compare import assert_matches_sql, assert_rows_equal
from tests.samples import (
    G1,
    G3,
    csv_line,
    module_rules,
    make_sample_trials,
    write_tables,
)
from trialmetry.cli import main
from trialmetry.config import read_goals
from trialmetry.plans.catalogue import QUERIES, get_reference_sql
from trialmetry.sources.outputs import read_table
from trialmetry.sources.raw_csv import HEADER


@pytest.fixture
def tables(tmp_path):
    tables_dir = tmp_path / "tables"
    return write_tables(
        tables_dir, trial_events=make_sample_trials(), module_rules=module_rules()
    )


@pytest.fixture
def csv_dir(tmp_path):
    exports_dir = tmp_path / "inbox" / "exports"
    exports_dir.mkdir(parents=True)
    (exports_dir / "log.csv").write_text(
        "\n".join([HEADER, *map(csv_line, make_sample_trials())])
    )
    return str(exports_dir)


@pytest.fixture
def live(spark, messy_dir, tmp_path, target):
    """Return a function that runs a streaming job on the dirty feeds and reads its output."""
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "saved")
    for feed in ("event_deliveries", "trial_updates"):
        (input_dir / feed).mkdir(parents=True)
        shutil.copy(f"{messy_dir}/{feed}.parquet", input_dir / feed)

    def run_job(*args):
        main(
            [
                "live",
                *args,
                "--input",
                str(input_dir),
                "--target",
                target,
                "--save",
                output_dir,
            ]
        )
        return spark.read.parquet(output_dir)

    return run_job


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_run_passes_options_and_saves_result(spark, tables, target):
    options = ["--input", tables, "--as-of", "2024-01-09", "--save", target]
    main(["run", "running_trial_health", *options])
    saved_df = spark.read.parquet(target).select(
        "organization_id", "days_left", "events_missing"
    )
    assert_rows_equal(saved_df, [("a", 22, 1)])


def test_run_rejects_unsupported_query_option(tables, capsys):
    with pytest.raises(SystemExit):
        main(["run", "headline_kpis", "--input", tables, "--as-of", "2024-01-09"])
    assert "headline_kpis takes no --as-of" in capsys.readouterr().err


def test_clean_then_metrics(spark, tables, csv_dir, target):
    main(["clean", "--input", csv_dir, "--target", target])
    main(["metrics", "--input", target, "--target", target])
    metrics_df = read_table(spark, f"{target}/product_metrics")
    assert_matches_sql(metrics_df, tables, get_reference_sql("product_metrics_report"))


def test_clean_then_analyse_with_few_deep_trees(spark, csv_dir, target):
    main(["clean", "--input", csv_dir, "--target", target])
    main(
        [
            "analyse",
            "--input",
            target,
            "--target",
            target,
            "--trees",
            "5",
            "--max-depth",
            "30",
        ]
    )
    assert read_table(spark, f"{target}/summary").first()[:2] == (7, 9)


def test_metrics_uses_goals_from_file(spark, csv_dir, tmp_path, target):
    goals_path = tmp_path / "goals.toml"
    goals_path.write_text(
        f'[[goal]]\ntitle = "Plan a week"\nactivity = "{G1}"\nmin_events = 3\n'
        f'[[goal]]\ntitle = "Clock in!"\nactivity = "{G3}"\n'
    )
    for command, input_dir in (("clean", csv_dir), ("metrics", target)):
        main(
            [
                command,
                "--input",
                input_dir,
                "--target",
                target,
                "--goals",
                str(goals_path),
            ]
        )
    rates_df = read_table(spark, f"{target}/product_metrics").filter(
        "metric = 'goal_completion'"
    )
    expected = [("G1 Plan a week", 6 / 7), ("G2 Clock in!", 5 / 7), ("All 2", 5 / 7)]
    assert_rows_equal(rates_df.drop("metric"), expected)


@pytest.mark.parametrize(
    "text", ["", '[[goal]]\ntitle = "a"\nactivity = "b"\nmin_events = 0']
)
def test_read_goals_rejects_file_without_valid_goals(tmp_path, text):
    (tmp_path / "goals.toml").write_text(text)
    with pytest.raises(ValueError):
        read_goals(str(tmp_path / "goals.toml"))


@pytest.mark.parametrize(
    "job, query",
    [
        ("clean_events", "stream_clean_events"),
        ("goal_progress", "stream_goal_progress"),
        ("hourly_usage", "stream_hourly_module_usage"),
        ("dormancy_alerts", "stream_dormancy_alerts"),
        ("conversion_context", "stream_conversion_context"),
    ],
)
def test_live_job_processes_all_available_input(live, messy_dir, target, job, query):
    assert_matches_sql(
        live(job, "--rules", messy_dir), messy_dir, get_reference_sql(query)
    )
    assert "RocksDB" in Path(target, "checkpoints", job, "offsets", "0").read_text()


def test_live_job_ingests_csv_exports(live, csv_dir):
    assert_rows_equal(
        live("csv_ingest").select("file_name", "n_accepted"), [("log.csv", 53)]
    )


def test_clean_then_train_then_score_live(live, csv_dir, target):
    main(["clean", "--input", csv_dir, "--target", target])
    main(["train", "--input", target, "--target", target, "--before", "2024-04-01"])
    scores = [row.score for row in live("conversion_scores").collect()]
    assert len(set(scores)) > 10 and all(0 < score < 1 for score in scores)
