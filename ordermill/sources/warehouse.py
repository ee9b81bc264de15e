"""A warehouse of Parquet tables under a single root directory."""

import re
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import cached_property, reduce
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.ids import prepend_key_hash
from ordermill.operators.dedup import first_per_key
from ordermill.session import cached, scratch_folder, unless_configured
from ordermill.sources import folders
from ordermill.sources.tables import empty_dataframe


@dataclass(frozen=True)
class Table:
    """An output table definition: name, DDL schema, optional primary key and storage layout.

    A table is either overwritten or ``versioned``, and may be partitioned by a ``date_column``.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    date_column: str | None = None
    versioned: bool = False

    @cached_property
    def columns(self) -> dict[str, str]:
        """Map column names to SQL types, in schema order. Nested fields are recognized by a colon after the name."""
        return dict(
            column.split(" ", 1) for column in re.split(r", (?=\w+ )", self.schema)
        )

    def conform(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Select and cast the columns of ``df`` to match the table schema, then append ``extra_exprs``."""
        return df.selectExpr(
            *(
                f"CAST({name} AS {sql_type}) AS {name}"
                for name, sql_type in self.columns.items()
            ),
            *extra_exprs,
        )


@dataclass(frozen=True)
class Warehouse:
    """Table storage with full and per-date overwrites; see ``versioned`` for appends and upserts."""

    spark: SparkSession
    root: str

    def path(self, table: Table) -> str:
        """Return the table's current data path. For unversioned tables, this is the latest committed generation."""
        table_dir = self._folder(table)
        if table.versioned:
            return table_dir
        generation_paths = (
            f"{table_dir}/generation-{number}"
            for number in reversed(self._generations(table))
        )
        return next(
            (
                path
                for path in generation_paths
                if folders.is_complete(self.spark, path)
            ),
            f"{table_dir}/generation-0",
        )

    def read(self, table: Table) -> DataFrame:
        """Read the table's current contents."""
        if table.versioned:
            return self.versioned(table).read()
        return (
            self.spark.read.schema(table.schema)
            .parquet(self.path(table))
            .selectExpr(*table.columns)
        )

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored result.

        Data is written to a new generation, so readers see the last committed one until the write succeeds.
        """
        generation = max(self._generations(table), default=0) + 1
        _write(
            table.conform(df),
            f"{self._folder(table)}/generation-{generation}",
            table.date_column,
        )
        return self.read(table)

    def replace_dates(
        self, table: Table, df: DataFrame, dates: Collection[date]
    ) -> None:
        """Overwrite the partitions for ``dates`` with the matching rows of ``df``, leaving the others untouched."""
        with cached(
            table.conform(df).filter(F.col(table.date_column).isin(list(dates)))
        ) as filtered_df:
            _write(
                filtered_df, self.path(table), table.date_column, overwrite="dynamic"
            )
            written_dates = {
                day
                for (day,) in filtered_df.select(table.date_column).distinct().collect()
            }
        # Dynamic partition overwrite skips dates with no rows, so clear their stale data explicitly.
        for day in set(dates) - written_dates:
            partition_path = f"{self.path(table)}/{table.date_column}={day}"
            if folders.exists(self.spark, partition_path):
                empty_dataframe(self.spark, table.schema).drop(
                    table.date_column
                ).write.parquet(partition_path, mode="overwrite")

    def versioned(self, table: Table) -> "VersionedTable":
        """Return a table handle that supports appends or upserts."""
        return VersionedTable(self.spark, self.path(table), table)

    def _folder(self, table: Table) -> str:
        return f"{self.root.rstrip('/')}/{table.name}"

    def _generations(self, table: Table) -> list[int]:
        return [
            number
            for (number,) in _parse_folder_numbers(
                folders.entries(self.spark, self._folder(table)), "generation"
            )
        ]


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table stored as numbered changesets. Concurrent writers are not supported.

    Each version stores only its changes, becomes visible once fully written, and is overwritten
    if written again. This makes loads atomic and micro-batches idempotent.
    Tables with a key keep the latest change per key; tables without one are the union of all versions.
    """

    spark: SparkSession
    path: str
    table: Table

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        return self._complete_versions(folders.entries(self.spark, self.path))

    def next_version(self) -> int:
        """Return the number following the latest committed version."""
        return max(self.versions(), default=0) + 1

    def write(
        self, df: DataFrame, version: int | None = None, deleted: Column | None = None
    ) -> None:
        """Write ``df`` as one version, by default the next. Rows matching ``deleted`` are tombstones for their key."""
        version = self.next_version() if version is None else version
        changes_df = df.withColumn(
            "deleted", F.lit(False) if deleted is None else deleted
        )
        self._store(
            self.table.conform(changes_df, "deleted", f"{version}L AS changed_in"),
            f"version-{version}",
        )

    def swap(self, deletes_df: DataFrame, upserts_df: DataFrame, version: int) -> None:
        """Apply deletes and upserts in one version. The upsert takes precedence if a key appears in both."""
        changes_df = self.table.conform(upserts_df, "false AS is_old").union(
            self.table.conform(deletes_df, "true")
        )
        self.write(changes_df, version, deleted=F.col("is_old"))

    def add_missing(self, df: DataFrame) -> None:
        """Insert the rows of ``df`` whose key is not already in the table."""
        self.write(df.join(self.read(), list(self.table.key), "left_anti"))

    def changes(self, version: int) -> DataFrame:
        """Read the rows written in one version, including their ``deleted`` flag."""
        return self._load([f"version-{version}"]).drop("changed_in")

    def read(
        self,
        before: int | None = None,
        where: Column | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read the table's current state, or its state prior to version ``before``.

        The ``where`` filter and the semi-join with ``matching`` are applied before changes are merged,
        so each must give the same result for a row and for the update or tombstone that supersedes it.
        """
        merged_df = self._merge(
            self._cover(0, None if before is None else before - 1), where, matching
        )
        return merged_df.filter("NOT deleted").selectExpr(*self.table.columns)

    def compact(self) -> None:
        """Compact all versions except the latest, which a rerun of an interrupted job may still overwrite."""
        if finalized_versions := self.versions()[:-1]:
            self.merge_versions(0, finalized_versions[-1])

    def merge_versions(self, first_version: int, last_version: int) -> None:
        """Compact an inclusive range of versions, which must be final, into a snapshot that readers use instead.

        Rows stay sorted by the version of their last change, so filters on recent rows can still skip files.
        """
        dir_names = self._cover(first_version, last_version)
        if dir_names and dir_names != [f"snapshot-{first_version}-{last_version}"]:
            snapshot_df = self._merge(dir_names).filter(
                "true" if first_version else "NOT deleted"
            )
            if self.table.date_column is None:
                snapshot_df = snapshot_df.repartitionByRange(
                    "changed_in", F.hash(*self.table.columns)
                )
                snapshot_df = snapshot_df.sortWithinPartitions("changed_in")
            self._store(snapshot_df, f"snapshot-{first_version}-{last_version}")

    def unmerged_versions(self) -> list[int]:
        """Return the versions newer than the latest snapshot, in ascending order."""
        unmerged_dirs = takewhile(
            lambda name: name.startswith("version"), self._cover(0, None)
        )
        return [
            number
            for (number,) in _parse_folder_numbers(list(unmerged_dirs), "version")
        ]

    def _merge(
        self,
        dir_names: list[str],
        where: Column | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        df = self._load(dir_names)
        if where is not None:
            df = df.filter(where)
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi")
        if self.table.key and len(dir_names) > 1:
            df = first_per_key(
                df, prepend_key_hash(*self.table.key), [F.desc("changed_in"), "deleted"]
            )
        return df

    def _cover(self, first_version: int, last_version: int | None) -> list[str]:
        """List committed directories covering the version range without overlap, latest first, preferring snapshots."""
        entries = folders.entries(self.spark, self.path)
        dir_names = []
        covered_from = None
        snapshot_ranges = _parse_folder_numbers(entries, "snapshot")
        for version in reversed(self._complete_versions(entries, last_version)):
            if version >= first_version and (
                covered_from is None or version < covered_from
            ):
                starts = (
                    start
                    for start, end in snapshot_ranges
                    if start >= first_version and end == version
                )
                start = next(
                    (
                        start
                        for start in starts
                        if self._is_complete(f"snapshot-{start}-{version}")
                    ),
                    None,
                )
                dir_names.append(
                    f"version-{version}"
                    if start is None
                    else f"snapshot-{start}-{version}"
                )
                covered_from = start
        return dir_names

    def _complete_versions(
        self, entries: list[str], last_version: int | None = None
    ) -> list[int]:
        versions = [
            number
            for (number,) in _parse_folder_numbers(entries, "version")
            if last_version is None or number <= last_version
        ]
        while versions and not self._is_complete(f"version-{versions[-1]}"):
            versions.pop()
        return versions

    def _is_complete(self, dir_name: str) -> bool:
        return folders.is_complete(self.spark, f"{self.path}/{dir_name}")

    def _store(self, df: DataFrame, dir_name: str) -> None:
        _write(
            df, f"{self.path}/{dir_name}", self.table.date_column, overwrite="static"
        )

    def _load(self, dir_names: list[str]) -> DataFrame:
        schema = f"{self.table.schema}, deleted boolean, changed_in bigint"
        reader = self.spark.read.schema(schema)
        paths = [f"{self.path}/{name}" for name in dir_names]
        if paths and self.table.date_column is None:
            return reader.parquet(*paths)
        # Spark can read only one partitioned root directory at a time.
        return reduce(
            DataFrame.unionByName,
            map(reader.parquet, paths),
            empty_dataframe(self.spark, schema),
        )


def _parse_folder_numbers(
    dir_names: list[str], expected_prefix: str
) -> list[tuple[int, ...]]:
    """Parse the numbers from directory names with the given prefix and return them in ascending order."""
    name_parts = (name.split("-") for name in dir_names)
    return sorted(
        tuple(map(int, numbers))
        for prefix, *numbers in name_parts
        if prefix == expected_prefix
    )


def _write(
    df: DataFrame, path: str, date_column: str | None, overwrite: str | None = None
) -> None:
    # Rebalancing keeps the file count per date low while splitting skewed dates across many tasks. Small
    # partitions are spread across tasks too, since creating a file has a fixed overhead regardless of size.
    writer = (
        df.hint("rebalance", date_column).write.partitionBy(date_column)
        if date_column
        else df.write
    )
    aqe_conf = (
        {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1kb"}
        if date_column
        else {}
    )
    if overwrite:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", overwrite)
    with unless_configured(df.sparkSession, aqe_conf):
        # Some clusters disable the _SUCCESS marker, which readers rely on to detect completed writes.
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            path
        )


def scratch_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    """Create an empty warehouse in the shared scratch directory."""
    return Warehouse(spark, scratch_folder(spark, purpose))
