"""Aggregate count tables maintained incrementally from the change feed."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, zeroifnull

from wardbook.functions.logic import any_of
from wardbook.operators import changes
from wardbook.operators.id_ranges import cluster_by_id, build_id_range_filter
from wardbook.sources.schema import APPOINTMENT_CHANGES
from wardbook.sources.scratch import materialize
from wardbook.sources.tables import (
    ClinicTables,
    DataDir,
    fingerprint_inputs,
    empty_table,
    open_tables,
)
from wardbook.sources.warehouse import Snapshot, Transaction, Warehouse

# State table holding the latest applied change for each changed booking.
APPLIED_CHANGES_TABLE = "applied_changes"

_SOURCE_TABLES = ("appointments", "statuses", "staff", "clinics")


@dataclass(frozen=True)
class RunningCounts:
    """An incrementally updated table `name`, with one row per `keys` group that has bookings.

    `count` takes bookings with a `weight` column plus the other tables, and sums the weights by
    key. Applying a change adds the booking's new version and subtracts its old version.
    """

    name: str
    keys: Sequence[str]
    count: Callable[[DataFrame, ClinicTables], DataFrame]

    @property
    def baseline(self) -> str:
        """Name of the table holding the source booking counts before any changes are applied."""
        return f"{self.name}_before_changes"

    def start(
        self, warehouse: Warehouse, data_dir: DataDir, **parameters: object
    ) -> ClinicTables:
        """Run a full refresh if the counts are missing or stale, and return the source tables.

        Counts become stale when the source bookings, a doctor's clinic or `parameters` change.
        They are then fully recomputed, including all changes applied so far.
        """
        tables = open_tables(warehouse.spark, data_dir)
        fingerprint = fingerprint_inputs(
            warehouse.spark, data_dir, _SOURCE_TABLES, **parameters
        )
        if warehouse.notes.get("counted_from") == fingerprint:
            return tables
        with warehouse.transaction() as txn:
            txn.replace(self.name, self._count_all(tables.appointments, tables))
            txn.copy(self.baseline, txn, self.name)
            if APPLIED_CHANGES_TABLE in txn.tables:
                current_df = changes.apply_latest_changes(
                    tables.appointments, txn.read(APPLIED_CHANGES_TABLE)
                )
                txn.replace(self.name, self._count_all(current_df, tables))
            txn.notes["counted_from"] = fingerprint
        return tables

    def apply(
        self, tables: ClinicTables, change_feed: DataFrame, txn: Transaction
    ) -> None:
        """Upsert the counts affected by the change feed, skipping changes already applied."""
        key = "appointment_id"
        latest_df = materialize(changes.latest_changes(change_feed), txn.spark)
        range_filter = build_id_range_filter(latest_df, key)
        applied_df = materialize(
            _read_applied_changes(txn).where(range_filter).join(latest_df, key, "semi")
        )
        pending_df = materialize(
            cluster_by_id(changes.unapplied_changes(latest_df, applied_df), key)
        )
        source_df = tables.appointments.where(range_filter).join(
            pending_df, key, "semi"
        )
        previous_df = changes.apply_latest_changes(source_df, applied_df)
        count_deltas = self.count(
            changes.weighted_difference(previous_df, pending_df), tables
        )
        increment_counts(txn, self.name, count_deltas, self.keys)
        txn.upsert(APPLIED_CHANGES_TABLE, pending_df, [key])

    def _count_all(self, bookings: DataFrame, tables: ClinicTables) -> DataFrame:
        return self.count(bookings.withColumn("weight", lit(1)), tables)


def increment_counts(
    txn: Transaction, table_name: str, increments: DataFrame, keys: Sequence[str]
) -> None:
    """Add `increments` to a stored count table, upserting only the rows that change.

    `increments` must have one row per key. Rows whose counts all reach zero are deleted.
    """
    count_cols = [column for column in increments.columns if column not in keys]
    has_nonzero_count = any_of(col(column) != 0 for column in count_cols)
    totals_df = increments.where(has_nonzero_count)
    if table_name in txn.tables:
        existing_df = txn.read(table_name).select(
            *keys, struct(*count_cols).alias("stored")
        )
        sum_exprs = [(col(c) + zeroifnull(f"stored.{c}")).alias(c) for c in count_cols]
        totals_df = totals_df.join(existing_df, list(keys), "left").select(
            *keys, *sum_exprs
        )
    txn.upsert(
        table_name,
        totals_df.withColumn("emptied", ~has_nonzero_count),
        keys,
        deleted="emptied",
    )


def _read_applied_changes(snapshot: Snapshot) -> DataFrame:
    if APPLIED_CHANGES_TABLE in snapshot.tables:
        return snapshot.read(APPLIED_CHANGES_TABLE)
    return changes.latest_changes(
        empty_table(snapshot.spark, APPOINTMENT_CHANGES.schema)
    )
