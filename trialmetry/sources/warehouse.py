"""Publish tables using the write-audit-publish pattern."""

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from trialmetry.functions.quoting import quote_literal
from trialmetry.operators.quality import validate_primary_key
from trialmetry.sources.folders import (
    resolve_absolute_path,
    literal_path,
    read_text,
    write_text,
)
from trialmetry.sources.outputs import (
    get_current_version_path,
    replace_output,
    write_once,
)


def _read_manifest(spark: SparkSession, root: str) -> dict[str, str]:
    """Return each published table's folder, relative to ``root``."""
    version_path = get_current_version_path(spark, f"{root}/published")
    return (
        json.loads(read_text(spark, f"{version_path}/tables.json"))
        if version_path
        else {}
    )


def read_published(spark: SparkSession, root: str, *tables: str) -> list[DataFrame]:
    """Read the current builds of the given ``schema.table`` names without using a catalog.

    The manifest is read once, so tables that were published together come from the same build.
    """
    folders = _read_manifest(spark, root)
    if missing := [table for table in tables if table not in folders]:
        raise FileNotFoundError(f"{root} has no published {', '.join(missing)}.")
    return [
        spark.read.parquet(literal_path(f"{root}/{folders[table]}")) for table in tables
    ]


@dataclass(frozen=True)
class StagedBuild:
    """A table that is written and audited, but not yet published."""

    folder: str
    rows: DataFrame


@dataclass(frozen=True)
class Warehouse:
    """Tables stored under ``root`` and registered in both its manifest and the catalog.

    Each table build gets its own folder, and the manifest is updated atomically, so readers never
    see a partial build. Rerunning with the same ``build_id`` reuses completed tables. Earlier
    builds stay on disk for rollback. ``schema_prefix`` isolates the schemas of different
    environments. Concurrent writers to the same root are not supported.
    """

    spark: SparkSession
    root: str
    schema_prefix: str = ""
    build_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    def catalog_name(self, table: str) -> str:
        """Return the prefixed name used to query ``schema.table``."""
        return self.schema_prefix + table

    def folder(self, table: str) -> str:
        """Return the absolute path of ``schema.table`` for this build."""
        return resolve_absolute_path(
            self.spark, "/".join([self.root, *table.split("."), self.build_id])
        )

    def finished(self, table: str) -> DataFrame | None:
        """Read ``schema.table`` if this build has already written it, otherwise return None."""
        version_path = get_current_version_path(self.spark, self.folder(table))
        return (
            self.spark.read.parquet(literal_path(version_path))
            if version_path
            else None
        )

    def build(self, table: str, df: DataFrame, key: str | None = None) -> StagedBuild:
        """Stage ``df`` as ``schema.table``. Fail if ``key`` has null or duplicate values."""

        def read_version(version_path: str) -> DataFrame:
            return self.spark.read.schema(df.schema).parquet(literal_path(version_path))

        def write_and_audit(version_path: str) -> None:
            (df.sortWithinPartitions(key) if key else df).write.parquet(version_path)
            if key:
                validate_primary_key(read_version(version_path), key)

        version_path = write_once(self.spark, self.folder(table), write_and_audit)
        return StagedBuild(version_path, read_version(version_path))

    def release(self, builds: Mapping[str, StagedBuild]) -> None:
        """Publish the builds to the manifest atomically, then update each catalog entry."""
        for table in builds:
            self._require_ours(table)
        root = resolve_absolute_path(self.spark, self.root)
        folders = {
            table: build.folder.removeprefix(f"{root}/")
            for table, build in builds.items()
        }
        manifest = json.dumps(_read_manifest(self.spark, root) | folders, indent=2)
        replace_output(
            self.spark,
            f"{root}/published",
            lambda version_path: write_text(
                self.spark, f"{version_path}/tables.json", manifest
            ),
        )
        for table, build in builds.items():
            self._switch(table, build)

    def publish(self, table: str, df: DataFrame, key: str | None = None) -> DataFrame:
        """Replace ``schema.table`` with ``df``. Fail if ``key`` has null or duplicate values."""
        self.release({table: self.build(table, df, key)})
        return self.spark.table(self.catalog_name(table))

    def publish_view(self, view: str, query: str) -> DataFrame:
        """Create or replace ``schema.view`` from a SQL query."""
        self._create_schema(view)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.catalog_name(view)} AS {query}")
        return self.spark.table(self.catalog_name(view))

    def _create_schema(self, table: str) -> None:
        schema = table.split(".")[0]
        location = quote_literal(
            resolve_absolute_path(self.spark, f"{self.root}/{schema}")
        )
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.catalog_name(schema)} LOCATION {location}"
        )

    def _require_ours(self, table: str) -> None:
        name = self.catalog_name(table)
        catalog = self.spark.catalog
        if catalog.tableExists(name) and catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not a table of this warehouse.")

    def _switch(self, table: str, build: StagedBuild) -> None:
        self._create_schema(table)
        name = self.catalog_name(table)
        catalog = self.spark.catalog
        if catalog.tableExists(name):
            if self.spark.table(name).dtypes == build.rows.dtypes:
                self.spark.sql(
                    f"ALTER TABLE {name} SET LOCATION {quote_literal(build.folder)}"
                )
                return
            # Dropping an external table removes only its catalog entry, not its data files.
            self.spark.sql(f"DROP TABLE {name}")
        catalog.createTable(
            name, path=build.folder, source="parquet", schema=build.rows.schema
        )
