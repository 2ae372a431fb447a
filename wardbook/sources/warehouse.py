"""A versioned output directory of Parquet tables with atomic multi-table commits.

    <root>/<table>/<write id>/part-*.parquet    immutable data files
    <root>/_commits/<version>.json              manifest of each table's data directories

A job writes new data directories first, then publishes them with one small commit file. Readers
see the previous snapshot until that file exists, and a job that fails partway leaves only
unreferenced directories. Nothing is ever deleted. Concurrent writers are not supported.
"""

import json
import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, max_by, struct
from pyspark.sql.types import StructType

from wardbook.sources.files import COMPRESSION, StoragePath
from wardbook.sources.scratch import new_scratch_path

# Small writes are compacted when a table would otherwise exceed this many data directories.
MAX_FOLDERS = 32

_log = logging.getLogger(__name__)

_DELETED_COLUMN = "_deleted"
_VERSION_COLUMN = "_version"


@dataclass
class StoredTable:
    """A table's storage metadata. Rows in `updates` supersede base rows with the same `keys`."""

    schema: dict[str, Any]
    folders: list[str]
    keys: list[str] = field(default_factory=list)
    updates: list[str] = field(default_factory=list)


@dataclass
class Snapshot:
    """The tables of an output directory at one version, with job metadata in `notes`."""

    spark: SparkSession
    root: str
    version: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def read(self, name: str) -> DataFrame:
        """Read a table, applying the latest upsert or delete for each key (merge-on-read)."""
        table = self.tables[name]
        base_df = self._scan(table, table.folders)
        if not table.updates:
            return base_df
        # Keep the keys outside the struct so that filters on them are pushed down to the scan.
        values = struct(
            *(column for column in base_df.columns if column not in table.keys),
            _DELETED_COLUMN,
        )
        latest_df = (
            self._scan(table, table.updates, versioned=True)
            .groupBy(table.keys)
            .agg(max_by(values, _VERSION_COLUMN).alias("row"))
        )
        upserted_df = latest_df.select(*table.keys, "row.*").where(
            ~col(_DELETED_COLUMN)
        )
        return upserted_df.select(*base_df.columns).unionByName(
            base_df.join(latest_df, table.keys, "anti")
        )

    def _scan(
        self, table: StoredTable, folders: list[str], versioned: bool = False
    ) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        if versioned:
            schema = schema.add(_DELETED_COLUMN, "boolean").add(_VERSION_COLUMN, "long")
        return self.spark.read.schema(schema).parquet(
            *[f"{self.root}/{f}" for f in folders]
        )


class Transaction(Snapshot):
    """The next version of an output directory. Its writes are visible only to it until commit."""

    def replace(
        self, name: str, rows: DataFrame, shown: Sequence[str] = ("*",)
    ) -> DataFrame:
        """Overwrite a table with `rows` and return the written data.

        Columns not listed in `shown` are written and returned, but excluded from the table schema.
        """
        folders = [self._write(name, rows)]
        self.tables[name] = StoredTable(rows.select(*shown).schema.jsonValue(), folders)
        return self._scan(StoredTable(rows.schema.jsonValue(), folders), folders)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table, creating it if needed, and return the newly written rows."""
        table = self.tables.setdefault(name, StoredTable(rows.schema.jsonValue(), []))
        folder = self._write(name, rows)
        table.folders = [*self._merge_small_folders(name, table.folders), folder]
        return self._scan(table, [folder])

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        deleted: str | None = None,
    ) -> None:
        """Insert or update one row per non-null key, without rewriting the rest of the table.

        Rows where the boolean column named by `deleted` is true are tombstones that delete their
        key. A transaction may upsert into each table at most once.
        """
        if deleted:
            changes_df = rows.withColumnRenamed(deleted, _DELETED_COLUMN)
        else:
            changes_df = rows.withColumn(_DELETED_COLUMN, lit(False))
        if name not in self.tables:
            self.replace(
                name, changes_df.where(~col(_DELETED_COLUMN)).drop(_DELETED_COLUMN)
            )
            return
        if self._updates_outweigh_rows(self.tables[name]):
            self.replace(name, self.read(name).orderBy(*keys))
        table = self.tables[name]
        folder = self._write(
            name, changes_df.withColumn(_VERSION_COLUMN, lit(self.version).cast("long"))
        )
        table.keys = list(keys)
        table.updates = [
            *self._merge_small_folders(name, table.updates, versioned=True),
            folder,
        ]

    def split(
        self, name: str, quarantine_name: str, rows: DataFrame, reason_col: str
    ) -> None:
        """Overwrite a table and its quarantine table in a single pass over `rows`.

        Rows with a null `reason_col` go to `name`, minus that column. Others go to `quarantine_name`.
        """
        folder = self._new_folder(name)
        flagged_df = rows.withColumn("set_aside", isnotnull(reason_col))
        writer = flagged_df.write.partitionBy("set_aside")
        writer.parquet(f"{self.root}/{folder}", compression=COMPRESSION)
        for table_name, schema_df, flag in (
            (name, rows.drop(reason_col), "false"),
            (quarantine_name, rows, "true"),
        ):
            partition_dir = f"{folder}/set_aside={flag}"
            folders = (
                [partition_dir]
                if StoragePath(self.spark, f"{self.root}/{partition_dir}").exists()
                else []
            )
            self.tables[table_name] = StoredTable(schema_df.schema.jsonValue(), folders)

    def copy(self, name: str, source: Snapshot, source_name: str) -> None:
        """Shallow-clone `source_name` from a snapshot of this warehouse, or drop `name` if absent."""
        if source_name in source.tables:
            self.tables[name] = deepcopy(source.tables[source_name])
        else:
            self.tables.pop(name, None)

    def _new_folder(self, name: str) -> str:
        return f"{name}/v{self.version}-{uuid4().hex[:12]}"

    def _write(self, name: str, rows: DataFrame) -> str:
        folder = self._new_folder(name)
        rows.write.parquet(f"{self.root}/{folder}", compression=COMPRESSION)
        return folder

    def _size(self, *folders: str) -> int:
        return sum(
            StoragePath(self.spark, f"{self.root}/{folder}").size()
            for folder in folders
        )

    def _updates_outweigh_rows(self, table: StoredTable) -> bool:
        at_folder_limit = len(table.updates) >= MAX_FOLDERS
        return at_folder_limit and self._size(*table.updates) > self._size(
            *table.folders
        )

    def _merge_small_folders(
        self, name: str, folders: list[str], versioned: bool = False
    ) -> list[str]:
        if len(folders) < MAX_FOLDERS:
            return folders
        by_size = sorted(folders, key=self._size, reverse=True)
        large_folders = by_size[: MAX_FOLDERS // 2]
        small_folders = by_size[MAX_FOLDERS // 2 :]
        return [
            *large_folders,
            self._write(name, self._scan(self.tables[name], small_folders, versioned)),
        ]


class Warehouse(Snapshot):
    """An output directory at its latest committed version."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, str(root).rstrip("/"))
        self.version = self._latest_version()
        if self.version:
            commit = json.loads(self._commit_file(self.version).read_text())
            self.tables = {
                name: StoredTable(**table) for name, table in commit["tables"].items()
            }
            self.notes = commit["notes"]

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction and commit its writes atomically on exit, unless the block raises."""
        txn = Transaction(
            self.spark,
            self.root,
            self.version + 1,
            deepcopy(self.tables),
            deepcopy(self.notes),
        )
        yield txn
        tables = {name: asdict(table) for name, table in txn.tables.items()}
        commit = json.dumps({"tables": tables, "notes": txn.notes})
        self._commit_file(txn.version).create_text(commit)
        changed_tables = [
            name for name, table in txn.tables.items() if table != self.tables.get(name)
        ]
        _log.info(
            "Committed version %d of %s: %s",
            txn.version,
            self.root,
            ", ".join(changed_tables),
        )
        self.version, self.tables, self.notes = txn.version, txn.tables, txn.notes

    def _commit_file(self, version: int) -> StoragePath:
        return StoragePath(self.spark, f"{self.root}/_commits/{version:010d}.json")

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        version, stride = 0, 1
        while stride:
            if self._commit_file(version + stride).exists():
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return version


def open_output_warehouse(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> Warehouse:
    """Open a job's output warehouse at `output_dir`, or at a new scratch path if none is given."""
    return Warehouse(spark, output_dir or new_scratch_path(spark, job_name))
