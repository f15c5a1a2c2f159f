"""Training examples: one row per organisation, with its activity counts as sparse features."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    from_json,
    lit,
    log1p,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from trialmetry.operators.feature_matrix import collect_activity_catalogue
from trialmetry.operators.joins import skew_join
from trialmetry.operators.organisations import has_converted
from trialmetry.schemas import ACTIVITY_COL, ORG_ID_COL
from trialmetry.sources.folders import checkpoint_to_shared_folder
from trialmetry.sources.local import create_local_dataframe

# A forest stores a bootstrap count per tree for each row, so partitions are sized in rows, not bytes.
MAX_ROWS_PER_PARTITION = 100_000
# Smaller inputs are still split into up to this many partitions.
SPREAD = 8


def choose_num_partitions(n_rows: int, min_rows: int) -> int:
    """Choose the number of training partitions, aiming for at least ``min_rows`` rows per task.

    Every training iteration is a Spark job, so the overhead of extra partitions adds up.
    The result depends only on row counts, so seeded fits are reproducible on any cluster.
    """
    return max(
        1, min(SPREAD, n_rows // min_rows), math.ceil(n_rows / MAX_ROWS_PER_PARTITION)
    )


def with_sparse_entries(
    count_maps: DataFrame, lookup: DataFrame, entry_expr: Column
) -> DataFrame:
    """Add ``cells``, a sorted array of ``entry_expr`` for each ``counts`` entry found in ``lookup``.

    ``entry_expr`` may reference the lookup's columns and the entry's count ``n``. The cost scales
    with the entries per organisation, not with the total number of activities.
    """
    activity_counts = count_maps.select(
        ORG_ID_COL, explode("counts").alias(ACTIVITY_COL, "n")
    )
    by_org = skew_join(activity_counts, lookup, ACTIVITY_COL).groupBy(ORG_ID_COL)
    sparse_entries = by_org.agg(sort_array(collect_list(entry_expr)).alias("cells"))
    return count_maps.join(sparse_entries, ORG_ID_COL, "left").withColumn(
        "cells", coalesce("cells", array())
    )


def to_sparse_vector(size: int, entries: Column) -> Column:
    """Build a sparse MLlib vector from sorted structs of ``position`` and ``value``.

    Spark has no built-in function for this, but can deserialise a vector from JSON in the JVM.
    """
    fields = {
        "type": 0,
        "size": size,
        "indices": entries.position,
        "values": entries.value,
    }
    vector_struct = struct(*(lit(value).alias(name) for name, value in fields.items()))
    vector_json = to_json(struct(vector_struct.alias("vector")))
    return from_json(vector_json, StructType().add("vector", VectorUDT())).vector


@dataclass(frozen=True)
class Examples:
    """Checkpointed labels and counts from ``build_count_maps``, with summary statistics."""

    rows: DataFrame
    users: dict[str, int]
    n_orgs: int
    n_converted: int

    @classmethod
    def of(cls, count_maps: DataFrame) -> "Examples":
        label = has_converted().alias("converted")
        rows = checkpoint_to_shared_folder(
            count_maps.select(
                ORG_ID_COL, label, "counts", "total_events", "unique_acts"
            )
        )
        n_orgs, n_converted = rows.agg(count("*"), count_if("converted")).first()
        return cls(rows, collect_activity_catalogue(rows), n_orgs, n_converted)

    @property
    def activities(self) -> list[str]:
        """The observed activities in name order, which is also the order of the features."""
        return list(self.users)

    @property
    def learnable(self) -> bool:
        """Whether there is at least one feature and both classes are present."""
        return bool(self.users) and 0 < self.n_converted < self.n_orgs

    def featured(self, value: Callable[[Column], Column] = log1p) -> DataFrame:
        """Return the rows with ``value`` applied to each count, as ``cells`` and a ``features`` vector.

        The default, ``ln(1 + count)``, limits the influence of very large organisations.
        """
        feature_index = create_local_dataframe(
            self.rows.sparkSession,
            enumerate(self.users),
            f"position int, {ACTIVITY_COL} string",
        )
        entry_expr = struct("position", value(col("n")).cast("double").alias("value"))
        # MLlib requires at least one feature, so use a constant one if there are no activities.
        features = to_sparse_vector(max(len(self.users), 1), col("cells"))
        rows = with_sparse_entries(self.rows, feature_index, entry_expr).drop("counts")
        return rows.withColumn("features", features)

    def in_fixed_order(self, rows: DataFrame, min_rows: int) -> DataFrame:
        """Repartition and sort ``rows`` by organisation so that seeded sampling is reproducible."""
        n_partitions = choose_num_partitions(self.n_orgs, min_rows)
        return checkpoint_to_shared_folder(
            rows.repartition(n_partitions, ORG_ID_COL).sortWithinPartitions(ORG_ID_COL)
        )
