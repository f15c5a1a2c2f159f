"""Versioned outputs that are replaced atomically on each run.

Each run writes a new version inside the output folder, and readers use the latest complete one.
A single marker file commits the version, so a failed run leaves the previous one current. Old
versions are never deleted, which lets in-flight reads finish.
"""

import logging
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trialmetry.sources.folders import (
    list_completed_subfolders,
    literal_path,
    mark_complete,
)

log = logging.getLogger("trialmetry")

_VERSION_PATTERN = re.compile(r"v([0-9]+)-[0-9a-f]{8}")


def _find_latest_version(spark: SparkSession, folder: str) -> tuple[int, str | None]:
    matches = filter(
        None, map(_VERSION_PATTERN.fullmatch, list_completed_subfolders(spark, folder))
    )
    return max(
        ((int(match[1]), f"{folder}/{match[0]}") for match in matches),
        default=(0, None),
    )


def get_current_version_path(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest committed version, or ``None`` if there is none."""
    return _find_latest_version(spark, folder)[1]


def replace_output(
    spark: SparkSession, folder: str, write_fn: Callable[[str], None]
) -> str:
    """Write a new version with ``write_fn``, commit it as current, and return its path."""
    latest_version, _ = _find_latest_version(spark, folder)
    version_path = f"{folder}/v{latest_version + 1:04d}-{uuid.uuid4().hex[:8]}"
    write_fn(version_path)
    mark_complete(spark, version_path)
    log.info("wrote %s", version_path)
    return version_path


def write_once(
    spark: SparkSession, folder: str, write_fn: Callable[[str], None]
) -> str:
    """Return the current version's path, writing one with ``write_fn`` if none is committed."""
    return get_current_version_path(spark, folder) or replace_output(
        spark, folder, write_fn
    )


def write_table(rows: DataFrame, folder: str) -> DataFrame:
    """Replace the Parquet table in ``folder`` with ``rows`` and read the new version back."""
    version_path = replace_output(rows.sparkSession, folder, rows.write.parquet)
    return rows.sparkSession.read.schema(rows.schema).parquet(
        literal_path(version_path)
    )


def read_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest version that ``write_table`` committed to ``folder``."""
    version_path = get_current_version_path(spark, folder)
    if version_path is None:
        raise FileNotFoundError(f"There is no finished table in {folder}.")
    return spark.read.parquet(literal_path(version_path))
