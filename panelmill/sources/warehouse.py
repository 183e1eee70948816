"""Month-partitioned Parquet tables with atomic commits.

Overwriting Parquet in place exposes partial partitions to readers, and loses data if the job fails midway. Instead,
each write goes to a new folder and is then published as a release: a small manifest that lists each table's folders,
or the individual files still in use from them::

    <root>/<table>/write=<release>-<id>/month=2024-02-01/part-*.parquet
    <root>/releases/00000007.json

Files are never modified or deleted, so readers need no locks and a failed job leaves the tables unchanged.
This is the only module that depends on the storage layout.
"""

import copy
import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmill.errors import PublishConflictError
from panelmill.execution import materialize
from panelmill.functions.dates import month_of, month_start, months_of
from panelmill.operators.selection import filter_dates, list_months
from panelmill.operators.versions import upsert_rows, anti_join_keys
from panelmill.schema import Table, to_ddl
from panelmill.session import (
    AGGREGATE_PUSHDOWN_SETTINGS,
    SMALL_FILE_SETTINGS,
    WRITER_SETTINGS,
    session_defaults,
    clone_session,
    apply_missing_settings,
)
from panelmill.sources import files

# Appended folders are compacted once a table has more than this many. No row is compacted twice.
MAX_APPENDED_FOLDERS = 32
_APPENDED_SUFFIX = "-appended"
# Changing a row rewrites its file, so this bounds the cost of one correction.
ROWS_PER_FILE = 2_000_000
# A row group is read by one task, so a month in a few large files needs several groups in each to keep all cores busy.
ROWS_PER_GROUP = 250_000
# A task with more months than concurrent writers sorts its rows, which then take about 30 times their Parquet size.
_SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}


def _parse_partition_month(folder: str) -> date | None:
    _, _, month = folder.partition("/month=")
    return date.fromisoformat(month[:10]) if month else None


def _parse_write_version(folder: str) -> int:
    return int(folder.removeprefix("write=").partition("-")[0])


class Warehouse:
    """A snapshot of the tables under ``root`` at one release (the latest by default), plus this instance's writes.

    Readers get snapshot isolation. Only one job can write at a time: a concurrent writer fails with
    :class:`PublishConflictError` and changes nothing. A table that was never written reads as empty.
    """

    def __init__(self, spark: SparkSession, root: str, release: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        if release is None:
            latest_manifest_name = files.find_last_file_name(
                spark, f"{self.root}/releases/*.json"
            )
            release = (
                int(latest_manifest_name.removesuffix(".json"))
                if latest_manifest_name
                else 0
            )
        self.release = release
        manifest = (
            json.loads(
                files.read_text(spark, f"{self.root}/releases/{release:08}.json")
            )
            if release
            else {}
        )
        self._folders: dict[str, list[str]] = manifest.get("folders", {})
        self._batches: dict[str, int] = manifest.get("batches", {})
        self._in_release = False

    def latest(self) -> "Warehouse":
        """Open a new snapshot of this warehouse at the latest release."""
        return Warehouse(self.spark, self.root)

    def months(self, table: Table) -> list[date]:
        """Return the sorted months in which a partitioned table has rows."""
        return sorted(self._last_written([table]))

    def months_of_days(self, table: Table, first: date, last: date) -> list[date]:
        """Return the table's months that overlap the date range from ``first`` through ``last``."""
        return [
            month for month in self.months(table) if month_start(first) <= month <= last
        ]

    def outdated_months(
        self, source: Table, derived: Iterable[Table]
    ) -> dict[date, int]:
        """Return the months written or emptied in ``source`` since they were last written to any ``derived`` table.

        Each month maps to the release that last wrote it to a derived table, or 0. A source that was never written to
        this warehouse is treated as external, so none of its months are reported as outdated.
        """
        if source.name not in self._folders:
            return {}
        source_releases = self._last_written([source])
        derived_releases = self._last_written(derived)
        changed = {
            month
            for month, release in source_releases.items()
            if release > derived_releases.get(month, 0)
        }
        return {
            month: derived_releases.get(month, 0)
            for month in sorted(
                changed | (derived_releases.keys() - source_releases.keys())
            )
        }

    def read(self, table: Table, months: Iterable[date] | None = None) -> DataFrame:
        """Read the whole table or only the given ``months``, without listing other partitions."""
        return self.read_partitioned(table, months).drop("month")

    def read_days(self, table: Table, first: date, last: date) -> DataFrame:
        """Read the rows dated ``first`` through ``last``, scanning only the overlapping partitions."""
        return filter_dates(
            self.read(table, self.months_of_days(table, first, last)),
            table.date_column,
            first,
            last,
        )

    def read_partitioned(
        self, table: Table, months: Iterable[date] | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but keep the ``month`` column so that downstream filters can prune partitions."""
        return self._read(table, self._folders_of(table, months))

    def read_located(
        self, table: Table, months: Iterable[date] | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but add each row's source file as ``data_file``, for use with :meth:`exchange`."""
        return self._read(table, self._folders_of(table, months), located=True).drop(
            "month"
        )

    def read_for_audit(self, table: Table) -> DataFrame:
        """Like :meth:`read`, but with aggregate pushdown, so the row count and date range come from Parquet footers."""
        audit_warehouse = copy.copy(self)
        audit_warehouse.spark = clone_session(self.spark, AGGREGATE_PUSHDOWN_SETTINGS)
        return audit_warehouse.read(table)

    def replace(
        self,
        table: Table,
        df: DataFrame,
        months: Iterable[date] | None = None,
        gather: bool = True,
    ) -> None:
        """Overwrite the given ``months``, or the whole table, with ``df``. A month with no new rows is emptied.

        ``gather`` rebalances the rows by date into a few evenly sized files. Disable it if the partitions of ``df``
        are already well sized and each span only a few months.
        """
        target_months = None if months is None else set(months_of(months))
        if target_months == set():
            return
        new_folders = self._write(table, df, gather)
        retained = []
        if target_months is not None:
            if (
                unexpected_months := {
                    _parse_partition_month(folder) for folder in new_folders
                }
                - target_months
            ):
                raise ValueError(
                    f"rows for {table.name} lie outside the months to replace: {sorted(unexpected_months)}"
                )
            retained = [
                folder
                for folder in self._folders.get(table.name, [])
                if _parse_partition_month(folder) not in target_months
            ]
        with self.one_release():
            self._folders[table.name] = retained + new_folders

    def append(self, table: Table, df: DataFrame, gather: bool = True) -> None:
        """Append rows without rewriting their monthly partitions."""
        folders = self._folders.get(table.name, []) + self._write(
            table, df, gather, _APPENDED_SUFFIX
        )
        appended_folders = [folder for folder in folders if _APPENDED_SUFFIX in folder]
        if (
            len({path.partition("/part-")[0] for path in appended_folders})
            > MAX_APPENDED_FOLDERS
        ):
            compacted_folders = self._write(
                table, self._read(table, appended_folders), gather=True
            )
            folders = [
                folder for folder in folders if _APPENDED_SUFFIX not in folder
            ] + compacted_folders
        with self.one_release():
            self._folders[table.name] = folders

    def insert_new(self, table: Table, df: DataFrame) -> None:
        """Append the rows of ``df`` whose key is not already in the table. If there are none, nothing is written."""
        months = (
            list_months(df, table.date_column)
            if table.date_column and self.months(table)
            else None
        )
        new_df = materialize(
            df.join(self.read(table, months), list(table.key), "left_anti")
        )
        if not new_df.isEmpty():
            self.append(table, new_df)

    def exchange(self, table: Table, old_df: DataFrame, new_df: DataFrame) -> None:
        """Delete ``old_df`` and insert ``new_df``, rewriting only the affected files (copy-on-write).

        ``old_df`` must come from :meth:`read_located`. The other rows in those files are copied without a shuffle.
        """
        rows_per_file = dict(old_df.groupBy("data_file").count().collect())
        affected_files_df = self._read(table, list(rows_per_file)).drop("month")
        unchanged_df = anti_join_keys(
            affected_files_df, old_df, table.key, sum(rows_per_file.values())
        )
        inserts_df = new_df.select(*table.columns)
        if table.date_column:
            inserts_df = inserts_df.hint(
                "rebalance", table.date_column
            ).sortWithinPartitions(table.date_column)
        affected_folders = {file.rpartition("/")[0] for file in rows_per_file} & set(
            self._folders_of(table)
        )
        listings = (
            files.list_names(self.spark, f"{self.root}/{table.name}/{folder}")
            for folder in affected_folders
        )
        file_paths = [
            f"{folder}/{name}"
            for folder, names in zip(affected_folders, listings)
            for name in names
        ]
        with self.one_release():
            removed = affected_folders | rows_per_file.keys()
            self._folders[table.name] = [
                path
                for path in self._folders_of(table) + file_paths
                if path not in removed
            ]
            self.append(table, unchanged_df.unionByName(inserts_df), gather=False)

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Insert or replace whole rows by the table's key. Only the months present in ``df`` are rewritten."""
        months = (
            list_months(df, table.date_column)
            if table.date_column and self.months(table)
            else None
        )
        self.replace(
            table, upsert_rows(self.read(table, months), df, table.key), months
        )

    def last_batch(self, stream_name: str) -> int:
        """Return the id of the stream's last published micro-batch, or -1 if there is none."""
        return self._batches.get(stream_name, -1)

    def record_batch(self, stream_name: str, batch_id: int) -> None:
        with self.one_release():
            self._batches[stream_name] = batch_id

    @contextmanager
    def one_release(self) -> Iterator[None]:
        """Publish the block's writes atomically on exit, or roll back on error. Nested blocks join the outer one."""
        if self._in_release:
            yield
            return
        previous_state = dict(self._folders), dict(self._batches)
        self._in_release = True
        try:
            yield
            if (self._folders, self._batches) != previous_state:
                self._publish()
        except BaseException:
            self._folders, self._batches = previous_state
            raise
        finally:
            self._in_release = False

    def superseded_folders(self, keep_releases: int) -> list[str]:
        """Return folders referenced only by releases older than the last ``keep_releases``, for retention cleanup."""

        def get_paths(releases: range) -> set[str]:
            manifests = (
                Warehouse(self.spark, self.root, release)._folders
                for release in releases
            )
            return {
                f"{self.root}/{name}/{folder}"
                for tables in manifests
                for name in tables
                for folder in tables[name]
            }

        oldest_retained = max(self.release - max(keep_releases, 1) + 1, 1)
        in_use = get_paths(range(oldest_retained, self.release + 1))
        return sorted(
            get_paths(range(1, oldest_retained))
            - in_use
            - {path.rpartition("/")[0] for path in in_use}
        )

    def _folders_of(
        self, table: Table, months: Iterable[date] | None = None
    ) -> list[str]:
        target_months = None if months is None else set(months_of(months))
        return [
            folder
            for folder in self._folders.get(table.name, [])
            if target_months is None or _parse_partition_month(folder) in target_months
        ]

    def _last_written(self, tables: Iterable[Table]) -> dict[date, int]:
        """Map each month in any of the tables to the release that last wrote to it."""
        folders = (
            folder for table in tables for folder in self._folders.get(table.name, [])
        )
        return {
            _parse_partition_month(folder): _parse_write_version(folder)
            for folder in sorted(folders, key=_parse_write_version)
        }

    def _read(
        self, table: Table, folders: list[str], located: bool = False
    ) -> DataFrame:
        columns = table.columns | ({"month": "date"} if table.date_column else {})
        if not folders:
            null_exprs = (
                f"CAST(NULL AS {data_type}) AS {name}"
                for name, data_type in columns.items()
            )
            return (
                self.spark.range(0)
                .filter(F.lit(False))
                .selectExpr(*null_exprs, *["'' AS data_file"] * located)
            )
        base_path = f"{self.root}/{table.name}"
        reader = self.spark.read.schema(to_ddl(columns)).option("basePath", base_path)
        data_file = "'write=' || substring_index(_metadata.file_path, '/write=', -1) AS data_file"
        return reader.parquet(
            *(f"{base_path}/{folder}" for folder in folders)
        ).selectExpr(*columns, *[data_file] * located)

    def _write(
        self, table: Table, df: DataFrame, gather: bool, suffix: str = ""
    ) -> list[str]:
        """Write ``df`` without publishing it and return the new folders."""
        write_folder = f"write={self.release + 1}-{uuid.uuid4().hex}{suffix}"
        path = f"{self.root}/{table.name}/{write_folder}"
        df = df.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in table.columns.items()
            )
        )
        write_options = {
            "maxRecordsPerFile": ROWS_PER_FILE,
            "parquet.block.row.count.limit": ROWS_PER_GROUP,
        }
        if table.date_column is None:
            (df.hint("rebalance") if gather else df).write.options(
                **write_options
            ).parquet(path)
            return [write_folder]
        df = df.withColumn("month", month_of(table.date_column))
        if gather:
            df = df.hint("rebalance", table.date_column).sortWithinPartitions(
                "month", table.date_column
            )
        # Leave this set for the session: unsetting it would break a write that another thread planned without a sort.
        apply_missing_settings(df.sparkSession, WRITER_SETTINGS)
        # By default a stream's small files count as 4 MiB each, so a month's large files are read by too few tasks.
        with session_defaults(
            df.sparkSession, SMALL_FILE_SETTINGS | _SMALL_SPLIT_SETTINGS
        ):
            df.write.options(**write_options).partitionBy("month").parquet(path)
        partitions = files.list_names(self.spark, path)
        if "month=__HIVE_DEFAULT_PARTITION__" in partitions:
            raise ValueError(f"rows for {table.name} have a null {table.date_column}")
        return [f"{write_folder}/{partition}" for partition in partitions]

    def _publish(self) -> None:
        manifest = json.dumps(
            {"folders": self._folders, "batches": self._batches}, indent=1
        )
        if not files.create_text_atomically(
            self.spark, f"{self.root}/releases", f"{self.release + 1:08}.json", manifest
        ):
            raise PublishConflictError(
                f"{self.root} has moved on from release {self.release}; open it again and rerun"
            )
        self.release += 1
