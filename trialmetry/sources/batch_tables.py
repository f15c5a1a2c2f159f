"""Parquet tables written in numbered batches, for incremental jobs and ``foreachBatch`` sinks.

Commits are atomic and idempotent: a batch is visible only once fully written, and recommitting a
batch ID is a no-op, so an interrupted job can safely retry its last step. Each write attempt uses
a separate folder, so files from failed attempts are never read.
"""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64

from trialmetry.sources.folders import (
    children,
    list_completed_subfolders,
    literal_path,
    mark_complete,
    read_text,
    write_text,
)
from trialmetry.sources.local import (
    MAX_PERIODS,
    collect_bounded,
    create_local_dataframe,
)

BATCH, PART = "batch", "part"


def _get_latest_records(
    versions: DataFrame, key: Sequence[str], order_col: str = BATCH
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(desc(order_col)))
    return (
        versions.withColumn("_age", row_number)
        .filter(col("_age") == 1)
        .drop("_age", BATCH)
    )


@dataclass(frozen=True)
class AppendTable:
    """An append-only table written in batches."""

    spark: SparkSession
    folder: str
    schema: str
    partition_by: Sequence[str] = ()

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        attempts = list_completed_subfolders(self.spark, self.folder, depth=2)
        return sorted(
            {int(path.split("/")[0].removeprefix(f"{BATCH}=")) for path in attempts}
        )

    def next_batch(self) -> int:
        """Return the ID following the last committed batch, or 0 if there is none."""
        return max(self.batches(), default=-1) + 1

    def holds(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return self._committed_folder(batch_id) is not None

    def commit(
        self,
        rows: DataFrame,
        batch_id: int,
        metadata: Mapping | Callable[[str], Mapping] | None = None,
    ) -> None:
        """Write ``rows`` as the given batch, unless it is already committed.

        Optional ``metadata`` is stored with the batch. It is either a small mapping or a callable
        that builds one from the path of the written folder.
        """
        if not self.holds(batch_id):
            folder = f"{self.folder}/{BATCH}={batch_id}/attempt={uuid.uuid4()}"
            rows.write.partitionBy(*self.partition_by).parquet(folder)
            if metadata is not None:
                metadata_json = json.dumps(
                    metadata(folder) if callable(metadata) else metadata
                )
                write_text(self.spark, f"{folder}/_note.json", metadata_json)
            mark_complete(self.spark, folder)

    def note(self, batch_id: int) -> dict:
        """Return the batch's metadata, or an empty dict if the batch is not committed."""
        folder = self._committed_folder(batch_id)
        return (
            json.loads(read_text(self.spark, f"{folder}/_note.json")) if folder else {}
        )

    def scan(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, with each row's batch ID in the ``batch`` column."""
        return self.scan_folders(
            [self._committed_folder(batch_id) for batch_id in batch_ids]
        )

    def scan_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read committed batch folders or their partitions, including the ``batch`` column."""
        empty_df = create_local_dataframe(
            self.spark, [], f"{self.schema}, {BATCH} bigint"
        )
        if not folders:
            return empty_df
        reader = self.spark.read.schema(empty_df.schema).option("basePath", self.folder)
        return reader.parquet(*map(literal_path, folders)).select(*empty_df.columns)

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self.scan(self.batches()).drop(BATCH)

    def _committed_folder(self, batch_id: int) -> str | None:
        folder = f"{self.folder}/{BATCH}={batch_id}"
        attempts = list_completed_subfolders(self.spark, folder)
        return f"{folder}/{min(attempts)}" if attempts else None


@dataclass(frozen=True, kw_only=True)
class UpsertTable(AppendTable):
    """A merge-on-read table in which each batch upserts rows by ``key``.

    A batch writes only changed rows. A full snapshot is written instead every ``snapshot_every``
    batches, so a reader never merges more than that many versions of a key.
    """

    key: Sequence[str]
    snapshot_every: int = 50

    def commit(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert ``rows``, which must be unique by key, unless the batch is already committed."""
        if batch_id > 0 and batch_id % self.snapshot_every == 0:
            changes_df = rows.withColumn(BATCH, lit(batch_id))
            rows = _get_latest_records(
                changes_df.unionByName(self.scan(self._needed(batch_id - 1))), self.key
            )
        super().commit(rows, batch_id)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the current table state, or its state after batch ``as_of``."""
        batch_ids = self._needed(as_of)
        df = self.scan(batch_ids)
        return (
            _get_latest_records(df, self.key) if len(batch_ids) > 1 else df.drop(BATCH)
        )

    def _needed(self, as_of: int | None) -> list[int]:
        last_batch_id = self.next_batch() - 1 if as_of is None else as_of
        batch_ids = []
        for batch_id in filter(self.holds, range(last_batch_id, -1, -1)):
            batch_ids.append(batch_id)
            if batch_id % self.snapshot_every == 0:
                break
        return batch_ids


def hash_partition(key: str, num_partitions: int = 16) -> Column:
    """Return an expression that hash-partitions a ``PartitionedTable`` evenly by ``key``."""
    return pmod(xxhash64(key), lit(num_partitions))


class PartitionedTable:
    """A table with partition pruning, whose read overhead does not grow with the batch count.

    ``part`` is a numeric or date partition expression. Batches append rows, or upsert them if
    ``key`` is set, and their IDs must be consecutive from 0. Each batch stores a manifest of every
    partition's current folders, which avoids listing them on read. Once a partition has
    ``max_pieces`` folders, the next batch compacts them into one.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        part: Column,
        key: Sequence[str] = (),
        max_pieces: int = 9,
    ):
        self._files = AppendTable(
            spark, folder, f"{schema}, added_in long, {PART} string", [PART]
        )
        self._part = part.cast("string")
        self._key = key
        self._max_pieces = max_pieces

    def commit(self, rows: DataFrame, batch_id: int) -> None:
        """Write ``rows`` as the given batch, unless it is already committed."""
        manifest = self._files.note(batch_id - 1)
        to_compact = [
            partition
            for partition, folders in manifest.items()
            if len(folders) >= self._max_pieces
        ]
        rows = rows.withColumns(
            {"added_in": lit(batch_id).cast("long"), PART: self._part}
        )
        if to_compact:
            rows = self._merged(
                rows.unionByName(
                    self._scan([manifest.pop(partition) for partition in to_compact])
                )
            )

        def update_manifest(folder: str) -> dict[str, list[str]]:
            relative_path = folder.removeprefix(f"{self._files.folder}/")
            for name in children(self._files.spark, folder):
                if name.startswith(f"{PART}="):
                    manifest.setdefault(name.removeprefix(f"{PART}="), []).append(
                        f"{relative_path}/{name}"
                    )
            return manifest

        self._files.commit(rows.hint("rebalance", PART), batch_id, update_manifest)

    def read(
        self, as_of: int | None = None, partitions_df: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table state, or its state after batch ``as_of``.

        If ``partitions_df`` is given, read only the partitions listed in its single column.
        """
        manifest = self._files.note(
            self._files.next_batch() - 1 if as_of is None else as_of
        )
        if partitions_df is not None and manifest:
            partition_values_df = (
                partitions_df.toDF(PART).select(col(PART).cast("string")).distinct()
            )
            partition_rows = collect_bounded(partition_values_df, MAX_PERIODS, "parts")
            manifest = {
                partition: manifest[partition]
                for (partition,) in partition_rows
                if partition in manifest
            }
        return self._merged(self._scan(manifest.values())).drop("added_in", PART)

    def read_for(self, rows: DataFrame, as_of: int) -> DataFrame:
        """Read the partitions that ``rows`` map to, as they were after batch ``as_of``."""
        return self.read(as_of, rows.select(self._part))

    def added_in(self, batch_id: int) -> DataFrame:
        """Return the batch's input rows with their ``part`` column."""
        return (
            self._files.scan([batch_id])
            .filter(col("added_in") == batch_id)
            .drop("added_in", BATCH)
        )

    def _scan(self, partition_paths) -> DataFrame:
        folders = [
            f"{self._files.folder}/{path}"
            for paths in partition_paths
            for path in paths
        ]
        return self._files.scan_folders(folders).drop(BATCH)

    def _merged(self, rows: DataFrame) -> DataFrame:
        return _get_latest_records(rows, self._key, "added_in") if self._key else rows
