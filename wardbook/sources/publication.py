"""Publish tables at fixed paths for readers that do not use the warehouse commit log.

    <root>/<table>/                         the current version, as plain Parquet
    <root>/_staged/<run>/<table>/           a version that is being written
    <root>/_superseded/<run>/<table>/       the version that this run replaced

Tables are staged in a transaction, and `release` moves them into place after the commit. A run that
fails before then leaves the current versions unchanged. If it fails between moves, call `release`
again to finish. Moves are atomic on a file system but not on an object store.
"""

from collections.abc import Mapping
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame

from wardbook.concurrency import run_concurrently
from wardbook.sources.files import COMPRESSION, StoragePath
from wardbook.sources.warehouse import StoredTable, Transaction, Warehouse


def stage(txn: Transaction, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Write the tables concurrently to the staging directory and return the written data."""
    run_id = txn.notes["staged"] = f"v{txn.version}-{uuid4().hex[:12]}"

    def write_staged_table(name: str, df: DataFrame) -> DataFrame:
        staging_dir = f"{txn.root}/_staged/{run_id}/{name}"
        df.write.parquet(staging_dir, compression=COMPRESSION)
        txn.tables[name] = StoredTable(df.schema.jsonValue(), [name])
        return txn.spark.read.schema(df.schema).parquet(staging_dir)

    staged_dfs = run_concurrently(
        txn.spark, [partial(write_staged_table, *item) for item in tables.items()]
    )
    return dict(zip(tables, staged_dfs))


def release(warehouse: Warehouse) -> None:
    """Move the tables from the last committed `stage` call to their published paths. Idempotent."""
    run_id = warehouse.notes["staged"]
    for name in warehouse.tables:
        staged_path = StoragePath(
            warehouse.spark, f"{warehouse.root}/_staged/{run_id}/{name}"
        )
        published_path = StoragePath(warehouse.spark, f"{warehouse.root}/{name}")
        if staged_path.exists():
            if published_path.exists():
                published_path.move_to(f"{warehouse.root}/_superseded/{run_id}/{name}")
            staged_path.move_to(published_path.location)
