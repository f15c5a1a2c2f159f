"""DataFrame utilities for the corpus operators: checkpointing, keys and skew-safe joins."""

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    sequence,
    struct,
    translate,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from trialmetry.session import temporary_settings
from trialmetry.sources.folders import new_scratch_path, literal_path

MAX_BROADCAST_BYTES = 8 * 2**20
# A key with fewer rows than this is never worth salting.
MIN_SLICE_ROWS = 64
BLANKS = " \t\n\x0b\x0c\r"

_RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def checkpoint_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet directory and read them back to truncate their lineage.

    Upstream shuffle files are not needed after the write, so Spark cleans them up immediately.
    """
    spark = rows.sparkSession
    with temporary_settings(spark, _RELEASE_SHUFFLES):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(literal_path(path))


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Checkpoint ``rows`` to shared storage so they are computed once and survive executor loss."""
    return checkpoint_to_parquet(rows, new_scratch_path(rows.sparkSession, label))


def text_or_empty(name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(name), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def document_key() -> Column:
    """Return a composite document key that tolerates null or duplicate ids. Null ids sort first."""
    return struct(col("doc_id"), F.hash(text_or_empty()).alias("variant"))


def unique_column_name(prefix: str) -> str:
    """Generate a column name that will not collide with the caller's columns."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            lit(8),
        )
    if isinstance(data_type, ArrayType):
        return 16 + 8 * zeroifnull(array_size(value)).cast("long")
    if isinstance(data_type, StringType | BinaryType):
        return 8 + zeroifnull(octet_length(value)).cast("long")
    return lit(8)


def _fits_broadcast(table: DataFrame) -> bool:
    (size_bytes,) = table.agg(
        zeroifnull(F.sum(_estimate_bytes(struct("*"), table.schema)))
    ).first()
    return size_bytes <= MAX_BROADCAST_BYTES


def skew_safe_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    key_counts: DataFrame | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Run an inner or left join on ``key`` without sending all ``rows`` of a hot key to one task.

    ``table`` is broadcast if its estimated size is at most ``MAX_BROADCAST_BYTES``. Otherwise, keys
    with more than half an average partition's rows are salted by ``spread_by``, and their ``table``
    rows are replicated for each salt value. There are at most two hot keys per shuffle partition,
    which bounds the size of the hot key broadcast.

    Both sides are scanned more than once, so they should be checkpointed or cheap to recompute.
    Pass a precomputed ``count`` of rows per key as ``key_counts`` to save a shuffle. Set ``hashed``
    to use a shuffle hash join instead of a sort-merge join when ``table`` has narrow rows.
    """
    if _fits_broadcast(table):
        return rows.join(broadcast(table), key, how)

    if key_counts is None:
        key_counts = rows.groupBy(key).count()
    skew_threshold = max(
        rows.count() / (2 * get_shuffle_partitions(rows.sparkSession)), MIN_SLICE_ROWS
    )
    hot_keys = key_counts.filter(col("count") > skew_threshold)
    hot_keys = stored(
        hot_keys.select(key, ceil(col("count") / skew_threshold).alias("_slices")),
        "hot-keys",
    )
    n_salts = coalesce("_slices", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(broadcast(hot_keys), key, "left")
            .withColumn("_salt", salt)
            .drop("_slices")
        )

    salted_df = add_salt(rows, pmod(xxhash64(spread_by), n_salts))
    replicated_df = add_salt(table, explode(sequence(lit(0), n_salts - 1)))
    replicated_df = replicated_df.hint("shuffle_hash") if hashed else replicated_df
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")
