"""Read and parse the raw CSV exports of the event log.

Files are read line by line, so they are splittable and an unclosed quote cannot corrupt subsequent
lines. Lines end with LF or CRLF, and the first line of every file is its header. An export is
either a single file or an ``export=NAME.parts`` folder of part files, as written by
``restore_exports``.
"""

import string
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_remove,
    array_size,
    asc_nulls_first,
    bit_xor,
    broadcast,
    coalesce,
    col,
    concat,
    floor,
    forall,
    get,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    replace,
    substring_index,
    transform,
    translate,
    url_decode,
    url_encode,
    when,
    xxhash64,
)

from trialmetry.functions.parsing import parse_csv_fields, parse_as
from trialmetry.schemas import EVENT_COLUMNS, EVENT_TYPES
from trialmetry.sources.folders import UNLIMITED_FILE_AGE_OPTIONS

HEADER = "ORGANIZATION_ID,ACTIVITY_NAME,TIMESTAMP,CONVERTED,CONVERTED_AT,TRIAL_START,TRIAL_END"
LINES_PER_PART = 1_000_000

_PART_PATTERN = r"/export=([^/]*)\.parts/part=[^/]*/[^/]*\z"
_IN_ORDER = list(range(len(EVENT_COLUMNS)))


class ReorderedHeader(ValueError):
    """Raised when a file parsed by position has its columns in an unexpected order."""


def _encode_folder_name(file_name: Column) -> Column:
    """URL-encode a name, replacing ``%`` with ``~`` so file systems and URIs don't re-escape it."""
    encoded = replace(url_encode(file_name), lit("*"), lit("%2A"))
    return concat(translate(encoded, "%", "~"), lit(".parts"))


def extract_export_name(path: Column) -> Column:
    """Extract the export name from the ``path`` of a single-file export or a part file."""
    folder_name = translate(regexp_extract(path, _PART_PATTERN, 1), "~", "%")
    file_name = replace(substring_index(path, "/", -1), lit("+"), lit("%2B"))
    return url_decode(when(path.rlike(_PART_PATTERN), folder_name).otherwise(file_name))


def restore_exports(
    export_lines: DataFrame, folder: str, own_headers: bool = False
) -> None:
    """Append archived exports to ``folder`` as CSV part files, each with a header.

    The standard header is used by default. With ``own_headers``, the export's line 1 is used
    instead, or an empty line if it is missing.
    """
    is_header = col("line_no") == 1
    lines = export_lines.select(
        _encode_folder_name(col("file_name")).alias("export"),
        floor(col("line_no") / LINES_PER_PART).alias("part"),
        "line_no",
        "line_text",
    )
    headers = lines.select("export", "part").distinct()
    if own_headers:
        first_lines = lines.filter(is_header).select("export", "line_text")
        headers = headers.join(first_lines, "export", "left").fillna({"line_text": ""})
    else:
        headers = headers.withColumn("line_text", lit(HEADER))
    (
        lines.filter(~is_header)
        .unionByName(headers, allowMissingColumns=True)
        .repartition("export", "part")
        .sortWithinPartitions("export", "part", asc_nulls_first("line_no"))
        .drop("line_no")
        .write.mode("append")
        .partitionBy("export", "part")
        .text(folder, lineSep="\r\n")
    )


def _read_file_lines(reader, folder: str) -> DataFrame:
    reader = reader.schema("line_text string").options(
        recursiveFileLookup=True, lineSep="\n"
    )
    line = col("line_text")
    stripped = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    return reader.text(folder).select(
        col("_metadata.file_path").alias("path"),
        (col("_metadata.file_block_start") == 0).alias("in_first_split"),
        stripped.alias("line_text"),
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every line of the files in ``folder``, as input for ``parsed``."""
    return _read_file_lines(spark.read, folder)


def stream_lines(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream lines like ``read_lines``, picking up new files regardless of their age."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, **UNLIMITED_FILE_AGE_OPTIONS
    )
    return _read_file_lines(reader, folder)


def _add_line_order(lines: DataFrame) -> DataFrame:
    """Add a ``place`` column. Splits are read in order, so a file's header has its lowest value."""
    line_order = when(col("in_first_split"), monotonically_increasing_id())
    return lines.withColumn("place", line_order).drop("in_first_split")


def _parse_header_layouts(ordered_lines: DataFrame) -> DataFrame:
    """Return each file's header ``place`` and ``width``, and the ``positions`` of the seven fields.

    A field's position is null if it is missing from the header or duplicated in it.
    """
    headers = ordered_lines.dropna(subset="place").groupBy("path")
    headers = headers.agg(
        F.min("place").alias("place"), min_by("line_text", "place").alias("line")
    )
    upper = translate("line", string.ascii_lowercase, string.ascii_uppercase)
    names = transform(
        parse_csv_fields(upper),
        lambda name: when(name == "EVENT_TS", "TIMESTAMP").otherwise(name),
    )

    def find_position(name: str) -> Column:
        occurs_once = array_size(array_remove("names", name)) == array_size("names") - 1
        return when(occurs_once, array_position("names", name) - 1).cast("int")

    positions = array(*map(find_position, HEADER.split(","))).alias("positions")
    parsed_headers = headers.withColumn("names", names)
    return parsed_headers.select(
        "path", "place", array_size("names").alias("width"), positions
    )


def get_header_layouts(lines: DataFrame) -> DataFrame:
    """Return each file's header layout, flagged ``usable`` if every field appears exactly once."""
    is_usable = forall("positions", lambda position: position.isNotNull())
    return (
        _parse_header_layouts(_add_line_order(lines))
        .drop("place")
        .withColumn("usable", is_usable)
    )


def _parse_fields(
    lines: DataFrame, width: Column | int, positions: Column | list
) -> DataFrame:
    """Add an ``accepted`` flag and the seven fields as strings. Empty fields become null."""
    fields = {
        name: when(col("accepted"), nullif(get("pieces", positions[i]), lit("")))
        for i, name in enumerate(EVENT_COLUMNS)
    }
    return (
        lines.withColumn("pieces", parse_csv_fields(col("line_text")))
        .withColumn("accepted", array_size("pieces").eqNullSafe(width))
        .withColumns(fields)
        .drop("pieces")
    )


def parse_archived_lines(export_lines: DataFrame) -> DataFrame:
    """Parse each well-formed data line of the archive into seven string fields."""
    lines = _parse_fields(
        export_lines.filter(col("line_no") != 1), len(_IN_ORDER), _IN_ORDER
    )
    return accepted_events(lines)


def _validate_column_order(layouts: DataFrame) -> None:
    mismatches = transform("positions", lambda position, expected: position != expected)
    reordered = layouts.filter(array_contains(mismatches, True))
    if examples := reordered.select(extract_export_name(col("path"))).take(5):
        names = ", ".join(name for (name,) in examples)
        raise ReorderedHeader(
            f"The columns of {names} are in another order; read them by header."
        )


@contextmanager
def parsed(lines: DataFrame, layouts: DataFrame | None = None) -> Iterator[DataFrame]:
    """Yield the parsed data lines, cached until the context exits. Skip headers and empty lines.

    Each row has a ``path``, an ``accepted`` flag, and either the typed fields or the raw
    ``line_text``. Unparseable values become null. By default, fields are mapped by position, and a
    reordered header raises ``ReorderedHeader``. With ``layouts`` from ``get_header_layouts``,
    fields are mapped by name, ISO timestamps are also accepted, and files without a usable header
    are skipped.
    """
    df = _add_line_order(lines)
    by_header = layouts is not None
    if by_header:
        # Layouts and headers are safe to broadcast: one small row per file, like Spark's file list.
        df = df.join(broadcast(layouts.filter("usable")), "path")
        df = _parse_fields(df, col("width"), col("positions"))
    else:
        df = _parse_fields(df, len(_IN_ORDER), _IN_ORDER)
    typed_cols = {
        name: parse_as(col(name), dtype, by_header)
        for name, dtype in EVENT_TYPES.items()
    }
    # A line with an event time is neither rejected nor a header, so its raw text can be dropped.
    raw_text = when(col("event_ts").isNull(), col("line_text")).alias("line_text")
    df = df.withColumns(typed_cols).select(
        "path", "place", "accepted", raw_text, *EVENT_COLUMNS
    )
    headers = _parse_header_layouts(df.persist()).persist()
    try:
        if not by_header:
            _validate_column_order(headers)
        data_lines = df.join(broadcast(headers.select("place")), "place", "anti")
        yield data_lines.filter(~col("line_text").eqNullSafe("")).drop("place")
    finally:
        headers.unpersist()
        df.unpersist()


def accepted_events(lines: DataFrame) -> DataFrame:
    """Return the event columns of each well-formed line."""
    return lines.filter("accepted").select(*EVENT_COLUMNS)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed lines with their export name."""
    export_name = extract_export_name(col("path")).alias("file_name")
    return lines.filter(~col("accepted")).select(export_name, "line_text")


def compute_folder_fingerprint(spark: SparkSession, folder: str) -> str:
    """Hash file metadata to detect added, removed or modified files without reading them."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files.agg(F.hex(coalesce(digest, lit(0)))).first()[0]
