"""Tests for raw CSV ingestion and export round trips."""

import gzip
import itertools
import json
from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import Phase, example, given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal, fetch_rows
from tests.samples import (
    G1,
    EDGE_CASE_NAMES,
    csv_line,
    make_events_df,
    make_sample_trials,
    write_tables,
)
from trialmetry.jobs import ingest
from trialmetry.operators.cleaning import clean_events, clean_org_events
from trialmetry.operators.feature_matrix import unpivot_matrix
from trialmetry.plans.ingest import ingest_csv_by_header, ingest_event_csv
from trialmetry.schemas import EXPORT_LINES_SCHEMA
from trialmetry.session import temporary_settings
from trialmetry.sources import exports, raw_csv
from trialmetry.sources.local import create_local_dataframe
from trialmetry.sources.outputs import read_table


def split_strictly(line: str) -> list[str | None] | None:
    """Parse a line into RFC 4180 fields, character by character. Return ``None`` if malformed."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted" and char == '"':
            state = "closed"
        elif state == "quoted":
            fields[-1] += char
        elif char == ",":
            fields.append("")
            state = "start"
        elif char == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            state, fields[-1] = "plain", fields[-1] + char
    return None if state == "quoted" else [field or None for field in fields]


def test_parser_matches_reference_on_short_quote_and_comma_combinations(spark):
    prefixes = (
        "".join(chars)
        for n in range(8)
        for chars in itertools.product('", \\', repeat=n)
    )
    lines = [prefix + ",,,,," for prefix in prefixes]
    archive_df = create_local_dataframe(
        spark, [("f", n, line) for n, line in enumerate(lines, 2)], EXPORT_LINES_SCHEMA
    )
    expected = [
        fields for fields in map(split_strictly, lines) if fields and len(fields) == 7
    ]
    assert_rows_equal(raw_csv.parse_archived_lines(archive_df), expected)


def test_ingests_files_with_headers_and_quarantines_malformed_lines(
    spark, tmp_path, target
):
    lines = [csv_line(event) for event in make_sample_trials()]
    input_dir = tmp_path / "in"
    (input_dir / "older").mkdir(parents=True)
    # One line is deliberately malformed; its unclosed quote must not consume the next line.
    windows_text = "\r\n".join([raw_csv.HEADER, 'x,"open', *lines[:20], ""])
    (input_dir / "a b+c%.csv").write_bytes(windows_text.encode("utf-8-sig"))
    gzip_bytes = gzip.compress(
        "\n".join([raw_csv.HEADER.lower(), "", *lines[20:]]).encode()
    )
    (input_dir / "older" / "z.csv.gz").write_bytes(gzip_bytes)

    for _ in range(2):
        assert_rows_equal(
            ingest.ingest_csv(spark, str(input_dir), target), make_sample_trials()
        )
        assert_rows_equal(
            read_table(spark, f"{target}/quarantine"), [("a b+c%.csv", 'x,"open')]
        )


def test_only_first_line_is_header_when_file_spans_partitions(spark, tmp_path, target):
    (tmp_path / "in").mkdir()
    lines = [
        "organization_id,activity_name,event_ts",
        *[raw_csv.HEADER] * 50,
        "a\rb,,,,,,",
    ]
    (tmp_path / "in" / "large.csv").write_bytes("\n".join(lines).encode())
    (tmp_path / "in" / "small.csv").write_text(
        "o,a,2024-01-01 00:00:00,,,,\nkept,,,,,,"
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        ingested_df = ingest.ingest_csv(spark, str(tmp_path / "in"), target)
    expected = [("ORGANIZATION_ID", 50), ("a\rb", 1), ("kept", 1)]
    assert_rows_equal(ingested_df.groupBy("organization_id").count(), expected)


def test_rejects_reordered_columns_unless_read_by_header(spark, tmp_path, target):
    (tmp_path / "in").mkdir()
    rows = [raw_csv.HEADER.split(","), *make_sample_trials()]
    (tmp_path / "in" / "back.csv").write_text(
        "\n".join(csv_line(row[::-1]) for row in rows)
    )
    with pytest.raises(raw_csv.ReorderedHeader, match="back.csv"):
        ingest.ingest_csv(spark, str(tmp_path / "in"), target)
    ingested_df = ingest.ingest_csv(spark, str(tmp_path / "in"), target, by_header=True)
    assert_rows_equal(
        ingested_df, [("back.csv", *event) for event in make_sample_trials()]
    )


def test_each_archived_file_is_read_by_its_own_header(
    spark, tmp_path, target, monkeypatch
):
    monkeypatch.setattr(raw_csv, "LINES_PER_PART", 2)
    reordered_header = '\ufeffTrial_End,"x,y",event_ts,trial_start,converted_at,converted,"ACTIVITY_NAME"'
    files = {
        "other.csv": [
            f"{reordered_header},organization_id",
            "2024-02-01,,2024-01-01T01:02:03.5,2024-01-01T01:02,2024-02-30,TRUE,a,o",
            "",
            "one,field,too,few,,,",
            ',,,,,,"",p',
        ],
        "lacking.csv": [raw_csv.HEADER.replace("CONVERTED,", "PAID,"), "o,,,,,,"],
        "repeating.csv": [f"{raw_csv.HEADER},event_ts", "o,,,,,,,"],
        "malformed.csv": [f'{raw_csv.HEADER},"open', "o,,,,,,,"],
    }
    lines = [
        (name, n, line)
        for name, file_lines in files.items()
        for n, line in enumerate(file_lines, 1)
    ]
    input_dir = write_tables(
        tmp_path / "tables", export_lines=[*lines, ("bare.csv", 2, "o,,,,,,")]
    )
    parsed_values = (
        datetime(2024, 1, 1, 1, 2, 3, 500_000),
        True,
        None,
        None,
        datetime(2024, 2, 1),
    )
    expected = [
        ("other.csv", "o", "a", *parsed_values),
        ("other.csv", "p", *[None] * 6),
    ]
    assert_rows_equal(ingest_csv_by_header(spark, input_dir, target), expected)
    assert_rows_equal(
        read_table(spark, f"{target}/quarantine"),
        [("other.csv", "one,field,too,few,,,")],
    )
    assert_rows_equal(
        read_table(spark, f"{target}/refused_files"), zip([*files, "bare.csv"][1:])
    )


def test_every_line_is_skipped_quarantined_or_ingested(spark, messy_dir, target):
    n_ingested = ingest_event_csv(spark, messy_dir, target).count()
    n_quarantined = read_table(spark, f"{target}/quarantine").count()
    sql = "SELECT count(*) FROM export_lines WHERE line_no <> 1 AND line_text <> ''"
    assert n_quarantined > 0
    assert [(n_ingested + n_quarantined,)] == fetch_rows(messy_dir, sql)


def test_cleaning_job_writes_data_quality_reports(spark, tmp_path, target):
    (tmp_path / "in").mkdir()
    lines = [raw_csv.HEADER, *map(csv_line, make_sample_trials()), "h,a,never,True,,,"]
    (tmp_path / "in" / "log.csv").write_text("\n".join(lines))
    assert ingest.clean_csv(spark, str(tmp_path / "in"), target).count() == 51

    reports = {
        p.stem: json.loads(p.read_text())
        for p in Path(target, "reports").glob("*.json")
    }
    assert reports["nulls_and_duplicates"]["n_duplicates_removed"] == 3
    assert reports["nulls_and_duplicates"]["n_null_event_ts"] == 1
    assert reports["conversion_consistency"]["converted_no_ts"] == 1
    assert reports["out_of_window"]["n_outside"] == 4


# Synthetic values that conflict with CSV syntax.
CSV_EDGE_CASES = [
    *EDGE_CASE_NAMES,
    "\r",
    "a\r\nb",
    "\ufeffa",
    "\0",
    '"\0',
    '""',
    "\\",
    '\\"',
    "\t",
    "a\n",
    "\n",
]
csv_field_strategy = (
    st.none() | st.text('",\\\n\r #a\0', max_size=5) | st.text(max_size=5)
)
times = st.none() | st.datetimes()
events = st.tuples(
    csv_field_strategy,
    csv_field_strategy,
    times,
    st.none() | st.booleans(),
    times,
    times,
    times,
)


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
)
@given(rows=st.lists(events, min_size=30, max_size=60))
@example(
    rows=[(text, text, datetime(1582, 10, 10), *[None] * 4) for text in CSV_EDGE_CASES]
)
def test_clean_events_export_preserves_values(spark, tmp_path_factory, rows):
    clean_df = clean_events(make_events_df(spark, rows))
    assert_rows_equal(
        ingest.export_clean_events(clean_df, str(tmp_path_factory.mktemp("export"))),
        clean_df,
    )


def test_feature_matrix_header_preserves_edge_case_activity_names(spark, target):
    rows = [("org", name, *[None] * 5) for name in CSV_EDGE_CASES]
    ingest.export_feature_matrix(
        clean_org_events(make_events_df(spark, make_sample_trials())), target
    )
    matrix_df = ingest.export_feature_matrix(
        clean_org_events(make_events_df(spark, rows)), target
    )
    assert_rows_equal(
        unpivot_matrix(matrix_df), [("org", name, 1) for name in CSV_EDGE_CASES]
    )


def test_reads_exports_written_by_pandas(spark, tmp_path, target):
    events_df = clean_org_events(make_events_df(spark, make_sample_trials()))
    matrix_df = ingest.export_feature_matrix(events_df, target)
    assert G1 in matrix_df.columns
    for df, reader in (
        (events_df, exports.read_clean_events),
        (matrix_df, exports.read_feature_matrix),
    ):
        pandas_df = (
            df.toArrow()
            .to_pandas()
            .rename(columns={"organization_id": "ORGANIZATION_ID"})
        )
        csv_path = str(tmp_path / f"{reader.__name__}.csv")
        pandas_df.to_csv(csv_path, index=False)
        assert reader(spark, csv_path).dtypes == df.dtypes
        assert_rows_equal(reader(spark, csv_path), df)
