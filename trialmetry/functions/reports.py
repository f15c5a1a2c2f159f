"""Column expressions for building reports from aggregated rows.

Unpartitioned windows move the whole report into a single partition. Use them only after aggregating
to a grain that does not grow with the event log, such as goals, activities or calendar days.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    desc_nulls_last,
    inline,
    lit,
    row_number,
    struct,
)


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into the given rows, whose values are columns or literals.

    Reports use this to include every goal, stage or week, even those no organisation reached.
    """
    structs = (
        struct(*(lit(value).alias(name) for name, value in row.items())) for row in rows
    )
    return inline(array(*structs))


def report_total(value: Column | str, *partition_cols: str) -> Column:
    """Sum ``value`` over the whole report, or within ``partition_cols`` if given."""
    return F.sum(value).over(Window.partitionBy(*partition_cols))


def report_rank(metric_col: str, tiebreak_col: str) -> Column:
    """Return the 1-based row number, ordered by ``metric_col`` descending, then ``tiebreak_col``."""
    return row_number().over(Window.orderBy(desc_nulls_last(metric_col), tiebreak_col))
