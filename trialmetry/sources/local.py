"""All conversions between DataFrames and driver-side values, with a row limit on collection."""

import json
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import from_json, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Exceeding this many weeks or months indicates invalid timestamps.
MAX_PERIODS = 10_000


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a configuration table or summary, raising instead of truncating past ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(
            f"Expected at most {max_rows:,} {description}, but there are more."
        )
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collection_literal(value: object, data_type: str) -> Column:
    """Encode a list or dict as a single literal; ``lit`` would create an expression per element."""
    return from_json(lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})
