"""The wide feature matrix: each organisation's profile, with one count column per activity.

The count columns are placed between ``trial_active_days`` and ``engagement_tier`` and are named
after their activities. A name that could be ambiguous in Spark, such as one that differs from
another column only by case, is written as ``POSITION:NAME`` instead.
"""

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    map_zip_with,
    octet_length,
    posexplode_outer,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from trialmetry.config import GOALS, Goals
from trialmetry.operators.organisations import (
    has_converted,
    profile_columns,
    resolve_attributes,
)
from trialmetry.schemas import ACTIVITY_COL, ORG_ID_COL
from trialmetry.sources.local import collection_literal

# Default maximum number of count columns in an export. Matches Spark's pivot limit.
MAX_WIDTH = 10_000
# Driver memory budget for the activity names, assuming 100 bytes of overhead per name.
MAX_CATALOGUE_BYTES = 256 * 2**20

_BEFORE_COUNTS = "trial_active_days"
_AFTER_COUNTS = "engagement_tier"
_POSITION_PREFIX_PATTERN = re.compile(r"\A[0-9]+:")


def build_count_maps(
    events: DataFrame, event_filter: Column | None = None
) -> DataFrame:
    """Build the sparse matrix: a ``counts`` map of activity to event count per organisation.

    Only events matching ``event_filter`` contribute to the map and ``total_events``. Attributes
    are resolved from all events.
    """
    if event_filter is not None:
        events = events.withColumn(ACTIVITY_COL, when(event_filter, col(ACTIVITY_COL)))
    activity_counts = events.groupBy(ORG_ID_COL, ACTIVITY_COL).agg(
        *resolve_attributes(),
        F.count(ACTIVITY_COL).alias("n_events"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
    )
    entry = when(col(ACTIVITY_COL).isNotNull(), struct(ACTIVITY_COL, "n_events"))
    return activity_counts.groupBy(ORG_ID_COL).agg(
        *resolve_attributes(),
        F.sum("n_events").alias("total_events"),
        F.count(ACTIVITY_COL).alias("unique_acts"),
        F.min("first_event_ts").alias("first_event_ts"),
        F.max("last_event_ts").alias("last_event_ts"),
        map_from_entries(collect_list(entry)).alias("counts"),
    )


def get_activity_count(activity: Column | str) -> Column:
    """Look up an activity's event count in the ``counts`` map, defaulting to 0."""
    return coalesce(try_element_at("counts", lit(activity)), lit(0))


def collect_activity_catalogue(count_maps: DataFrame) -> dict[str, int]:
    """Collect the number of organisations per observed activity, sorted by activity name."""
    org_counts = count_maps.select(explode(map_keys("counts"))).groupBy("col").count()
    (size_bytes,) = org_counts.agg(zeroifnull(F.sum(octet_length("col") + 100))).first()
    if size_bytes > MAX_CATALOGUE_BYTES:
        raise ValueError(
            f"The activity names take {size_bytes:,} bytes, too many to use as features."
        )
    return dict(sorted(org_counts.collect()))


def count_maps_to_usage(count_maps: DataFrame) -> DataFrame:
    """Explode ``build_count_maps`` output into ``usage`` rows; an empty map yields one null row."""
    entries = posexplode_outer("counts").alias("position", ACTIVITY_COL, "event_count")
    return (
        count_maps.select(ORG_ID_COL, has_converted().alias("converted"), entries)
        .withColumn("counts_org", zeroifnull("position") == 0)
        .drop("position")
    )


def _generate_column_names(
    activities: Sequence[str], reserved_names: Sequence[str]
) -> Iterator[str]:
    used_names = {"", *(name.lower() for name in reserved_names)}
    for position, activity in enumerate(activities, 1):
        is_safe = activity.isascii() and not _POSITION_PREFIX_PATTERN.match(activity)
        yield (
            activity
            if is_safe and activity.lower() not in used_names
            else f"{position}:{activity}"
        )
        used_names.add(activity.lower())


def build_feature_matrix(
    count_maps: DataFrame, activities: Sequence[str], goals: Goals = GOALS
) -> DataFrame:
    """Build each organisation's profile with a zero-filled count column per activity."""
    flags = {
        goal.flag: get_activity_count(goal.activity) >= goal.min_events
        for goal in goals
    }
    zeros = collection_literal(dict.fromkeys(activities, 0), "map<string, bigint>")
    dense_counts = map_zip_with(
        zeros, "counts", lambda _, zero, count: coalesce(count, zero)
    )
    count_array = map_values(dense_counts).alias("row")
    profiles = count_maps.withColumns(flags).select(
        *profile_columns(goals), count_array
    )
    columns = profiles.columns[:-1]
    count_exprs = (
        f"row[{position}] AS cell_{position}" for position in range(len(activities))
    )
    leading_cols = columns[: columns.index(_AFTER_COUNTS)]
    trailing_cols = columns[columns.index(_AFTER_COUNTS) :]
    matrix = profiles.selectExpr(*leading_cols, *count_exprs, *trailing_cols)
    return matrix.toDF(
        *leading_cols, *_generate_column_names(activities, columns), *trailing_cols
    )


def get_count_columns(columns: Sequence[str]) -> dict[str, str]:
    """Map each count column in a matrix's ``columns`` to its activity name."""
    count_cols = columns[
        columns.index(_BEFORE_COUNTS) + 1 : columns.index(_AFTER_COUNTS)
    ]
    return {column: _POSITION_PREFIX_PATTERN.sub("", column) for column in count_cols}


def drop_count_columns(matrix: DataFrame) -> DataFrame:
    """Return the matrix without its count columns."""
    count_cols = get_count_columns(matrix.columns)
    return matrix.select(*(name for name in matrix.columns if name not in count_cols))


def _pack_count_columns(matrix: DataFrame) -> DataFrame:
    """Return each organisation's outcome and a ``cells`` array of (activity, count) structs."""
    count_cols = get_count_columns(matrix.columns)
    aliases = {column: f"cell_{position}" for position, column in enumerate(count_cols)}
    activities = collection_literal(list(count_cols.values()), "array<string>").alias(
        ACTIVITY_COL
    )
    counts = expr(f"array({', '.join(aliases.values())})").cast("array<bigint>")
    cells = arrays_zip(activities, counts).cast(
        f"array<struct<{ACTIVITY_COL} string, event_count long>>"
    )
    renamed = matrix.toDF(*(aliases.get(column, column) for column in matrix.columns))
    return renamed.select(ORG_ID_COL, "converted", cells.alias("cells"))


def unpivot_matrix(matrix: DataFrame) -> DataFrame:
    """Unpivot the count columns to one row per organisation and activity, including zeros."""
    return _pack_count_columns(matrix).select(ORG_ID_COL, inline("cells"))


def matrix_to_usage(matrix: DataFrame) -> DataFrame:
    """Convert the non-zero cells of the matrix to a ``usage`` DataFrame."""
    nonzero_cells = F.filter("cells", lambda cell: cell.event_count > 0)
    return count_maps_to_usage(
        _pack_count_columns(matrix).withColumn(
            "counts", map_from_entries(nonzero_cells)
        )
    )
