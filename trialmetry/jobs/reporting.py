"""Helpers for logging job run metrics and writing them as JSON reports."""

import json
import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from trialmetry.sources.folders import write_text
from trialmetry.sources.local import collect_bounded

log = logging.getLogger("trialmetry")


def write_reports(reports: DataFrame, target: str) -> None:
    """Log each struct column of a single row and write it to ``target/reports/COLUMN.json``."""
    (row,) = collect_bounded(reports, 1, "row of reports")
    for name, metrics in row.asDict(recursive=True).items():
        metrics_json = json.dumps(metrics)
        log.info("%s: %s", name, metrics_json)
        write_text(
            reports.sparkSession, f"{target}/reports/{name}.json", metrics_json + "\n"
        )


def write_report(metrics: DataFrame, target: str, name: str) -> None:
    """Log a single row of metrics and write it to ``target/reports/name.json``."""
    write_reports(metrics.select(struct("*").alias(name)), target)
