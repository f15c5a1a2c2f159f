"""Backfills a streaming job by replaying a recorded feed into its source directory."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, least, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from trialmetry.functions.times import epoch_micros
from trialmetry.sources.folders import literal_path, make_folder
from trialmetry.streaming.feeds import await_queries, read_parquet_stream

ROWS_PER_SLICE = 100_000_000


@dataclass(frozen=True)
class RecordedFeed:
    """A feed's historical rows, arrival timestamp column and streaming source directory."""

    rows: DataFrame
    arrival: str
    folder: str

    def stream(self) -> DataFrame:
        """Read the source directory as a Parquet stream."""
        return read_parquet_stream(
            self.rows.sparkSession, self.folder, self.rows.schema
        )

    def slices(self, num_slices: int) -> list[DataFrame]:
        """Split the feed into ``num_slices`` equal arrival-time intervals.

        Rows with a null arrival time go in the first slice. Rows already in the source directory
        are excluded, so a partially written slice contains only its remaining rows.
        """
        arrival_us = epoch_micros(self.arrival)
        min_us, max_us = self.rows.agg(F.min(arrival_us), F.max(arrival_us)).first()
        slice_index = zeroifnull(
            floor((arrival_us - min_us) / (lit(max_us) - min_us + 1) * num_slices)
        )
        predicates = [
            least(slice_index, lit(num_slices - 1)) == i for i in range(num_slices)
        ]
        spark = self.rows.sparkSession
        make_folder(spark, self.folder)
        existing_df = spark.read.schema(self.rows.schema).parquet(
            literal_path(self.folder)
        )
        if not existing_df.inputFiles():
            return [self.rows.filter(pred) for pred in predicates]
        return [
            self.rows.filter(pred).exceptAll(existing_df.filter(pred))
            for pred in predicates
        ]

    def deliver(self, df: DataFrame) -> None:
        """Append rows to the source directory as Parquet."""
        df.write.mode("append").parquet(self.folder)


def replay(
    feeds: Sequence[RecordedFeed],
    start_queries: Callable[..., Sequence[StreamingQuery]],
    slices: int | None = None,
) -> None:
    """Backfill a streaming job from recorded feeds, oldest slice first. Rerun to resume.

    ``start_queries`` receives one stream per feed. The job processes all available data and stops
    after each slice, so a micro-batch never reads a partial slice and the watermark cannot advance
    past rows yet to be replayed. ``slices`` defaults to the number needed for roughly
    ``ROWS_PER_SLICE`` rows per slice, with a minimum of two.
    """
    slices = slices or max(
        2, *(math.ceil(feed.rows.count() / ROWS_PER_SLICE) for feed in feeds)
    )
    for slice_dfs in zip(*(feed.slices(slices) for feed in feeds)):
        for feed, slice_df in zip(feeds, slice_dfs):
            feed.deliver(slice_df)
        await_queries(start_queries(*(feed.stream() for feed in feeds)))
