"""Read and write CSV exports of clean events and the feature matrix.

Both round-trip losslessly, preserving whitespace, quotes, line breaks, microsecond precision and
the distinction between empty strings and nulls.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import TimestampNTZType

from trialmetry import schemas
from trialmetry.functions.parsing import CSV_QUOTE_OPTIONS
from trialmetry.functions.quoting import quote_identifier
from trialmetry.operators.feature_matrix import get_count_columns
from trialmetry.sources.folders import literal_path
from trialmetry.sources.outputs import get_current_version_path, replace_output

_CSV_OPTIONS = {
    **CSV_QUOTE_OPTIONS,
    "header": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Nulls are written as empty fields and empty strings as "". The reader distinguishes them only if
# nullValue is non-empty, so use two Unicode noncharacters as a sentinel.
_CSV_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": True,
    "mode": "FAILFAST",
    "nullValue": "\ufdd0\ufdd1",
}
# Files are not splittable in multiLine mode anyway, so gzip does not reduce read parallelism.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
# The parser preallocates a slot per column, and its default limit is too low for a very wide matrix.
_MAX_COLUMNS = 250_000

# Types of the feature matrix columns other than activity counts, durations and flags.
_PROFILE_TYPES = {
    "organization_id": "string",
    "trial_start": "timestamp_ntz",
    "trial_end": "timestamp_ntz",
    "converted_at": "timestamp_ntz",
    "total_events": "bigint",
    "unique_acts": "bigint",
    "first_event_ts": "timestamp_ntz",
    "last_event_ts": "timestamp_ntz",
    "engagement_tier": "string",
}
# Nullable integer columns, which other tools often write as floats (e.g. 30.0).
_DURATION_COLUMNS = ("days_to_convert", "trial_active_days")


def write_export(rows: DataFrame, folder: str, gzip: bool = False) -> None:
    """Replace the export in ``folder``. Each task writes a separate file with a header."""
    timestamp_casts = {
        field.name: col(quote_identifier(field.name)).cast("string")
        for field in rows.schema
        if isinstance(field.dataType, TimestampNTZType)
    }
    writer = rows.withColumns(timestamp_casts).write.options(
        **_CSV_OPTIONS, **(_GZIP_OPTIONS if gzip else {})
    )
    replace_output(rows.sparkSession, folder, writer.csv)


def _files(spark: SparkSession, folder: str) -> str:
    """Return the current version's path, or ``folder`` itself if another tool wrote the export."""
    return literal_path(get_current_version_path(spark, folder) or folder)


def read_clean_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read the exported clean events with an explicit schema."""
    return (
        spark.read.schema(schemas.CLEAN_EVENTS_SCHEMA)
        .options(**_CSV_READ_OPTIONS)
        .csv(_files(spark, folder))
    )


def read_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Read the typed feature matrix, deriving its activity and goal columns from the CSV header."""
    path = _files(spark, folder)
    options = {**_CSV_READ_OPTIONS, "maxColumns": _MAX_COLUMNS}
    header = [schemas.ORG_ID_COL, *spark.read.options(**options).csv(path).columns[1:]]
    column_types = _PROFILE_TYPES | dict.fromkeys(_DURATION_COLUMNS, "double")
    column_types |= dict.fromkeys(get_count_columns(header), "bigint")
    schema = ", ".join(
        f"{quote_identifier(column)} {column_types.get(column, 'boolean')}"
        for column in header
    )
    matrix_df = spark.read.schema(schema).options(**options).csv(path)
    return matrix_df.withColumns(
        {name: col(name).cast("int") for name in _DURATION_COLUMNS}
    )
