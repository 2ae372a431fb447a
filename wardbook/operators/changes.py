"""Apply a change data capture (CDC) feed of booking inserts, updates and deletes.

Each change holds the booking's full after-image. Changes are ordered by `changed_at`, then by
`change_id`, so out-of-order and duplicate deliveries do not affect the result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from wardbook.functions.measures import percentage
from wardbook.operators.bookings import with_status_name
from wardbook.operators.numbering import number_rows
from wardbook.sources.schema import APPOINTMENTS
from wardbook.sources.tables import ClinicTables

BOOKING_COLUMNS = list(APPOINTMENTS.columns)
CHANGE_ORDER = ["changed_at", "change_id"]


def is_deletion() -> Column:
    """Return whether a change is a delete. Every other change type is an upsert."""
    return col("change_type") == "delete"


def latest_changes(changes_df: DataFrame) -> DataFrame:
    """Return the latest change for each booking. Supports streaming DataFrames."""
    change = struct(*CHANGE_ORDER, "change_type", *BOOKING_COLUMNS[1:])
    return (
        changes_df.groupBy("appointment_id")
        .agg(F.max(change).alias("latest"))
        .select("appointment_id", "latest.*")
    )


def apply_latest_changes(appointments_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Apply the upserts and deletes in `latest_df`, which holds at most one change per booking."""
    unchanged_df = appointments_df.join(latest_df, "appointment_id", "anti")
    return unchanged_df.select(*BOOKING_COLUMNS).unionByName(
        latest_df.where(~is_deletion()).select(*BOOKING_COLUMNS)
    )


def merge_changes(appointments_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Merge all changes into the bookings snapshot, including those for bookings not yet in it."""
    return apply_latest_changes(appointments_df, latest_changes(changes_df))


def unapplied_changes(latest_df: DataFrame, applied_df: DataFrame) -> DataFrame:
    """Return changes newer than those already applied. Both inputs come from `latest_changes`."""
    position = struct(*CHANGE_ORDER)
    applied_positions_df = applied_df.select(
        "appointment_id", position.alias("reached")
    )
    return (
        latest_df.join(applied_positions_df, "appointment_id", "left")
        .where(isnull("reached") | (position > col("reached")))
        .drop("reached")
    )


def weighted_difference(appointments_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Return the delta for `latest_df`: upserted rows with `weight` 1 and retracted rows with -1.

    Add the weighted counts of these rows to existing booking counts to update them incrementally.
    """
    retracted_df = appointments_df.join(latest_df, "appointment_id", "semi")
    upserts_df = latest_df.where(~is_deletion())
    return retracted_df.select(*BOOKING_COLUMNS, lit(-1).alias("weight")).unionByName(
        upserts_df.select(*BOOKING_COLUMNS, lit(1).alias("weight"))
    )


def appointment_history(appointments_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 booking history, with each version valid from its change to the next.

    The snapshot row is version 0. A delete consumes a version number and closes the previous
    version, but produces no row.
    """
    versioned_df = _number_changes(changes_df, "changed_at")
    first_changes_df = versioned_df.where(col("version_no") == 1).select(
        "appointment_id", col("changed_at").alias("next_changed_at")
    )
    snapshot_df = appointments_df.join(first_changes_df, "appointment_id", "left")
    return snapshot_df.unionByName(
        versioned_df.where(~is_deletion()), allowMissingColumns=True
    ).select(
        "appointment_id",
        zeroifnull("version_no").cast("int").alias("version_no"),
        *BOOKING_COLUMNS[1:],
        col("changed_at").alias("valid_from"),
        col("next_changed_at").alias("valid_to"),
    )


def status_transitions(tables: ClinicTables) -> DataFrame:
    """Count each status transition and its percentage of all transitions from the same status.

    `(new)`, `(deleted)` and `(unknown)` denote a booking that does not exist yet, was deleted, or
    has no known status. Changes that leave the status label unchanged are excluded.
    """
    state_columns = ["change_type", "status_id"]
    versioned_df = _number_changes(tables.appointment_changes, *state_columns)
    snapshot_state = struct(lit("stored").alias("change_type"), "status_id")
    snapshot_df = tables.appointments.select(
        "appointment_id", snapshot_state.alias("stored")
    )
    state = struct(*state_columns)
    next_state = struct(*(col(f"next_{c}").alias(c) for c in state_columns))
    # Each change yields a transition to the next one. The first also yields one from the snapshot.
    transitions = array(
        when(
            col("version_no") == 1,
            struct(col("stored").alias("from"), state.alias("to")),
        ),
        when(
            isnotnull("next_change_type"),
            struct(state.alias("from"), next_state.alias("to")),
        ),
    )
    counts_df = (
        versioned_df.join(snapshot_df, "appointment_id", "left")
        .select(inline(array_compact(transitions)))
        .groupBy("from", "to")
        .count()
    )
    for side in ("from", "to"):
        label = when(isnull(side), "(new)").when(is_deletion(), "(deleted)")
        counts_df = (
            with_status_name(
                counts_df.select("*", f"{side}.*"), tables.statuses, "left"
            )
            .withColumn(
                f"{side}_status", coalesce(label, "status_name", lit("(unknown)"))
            )
            .drop(*state_columns, "status_name")
        )
    change_count = col("change_count")
    pct_of_from_status = percentage(
        change_count, F.sum(change_count).over(Window.partitionBy("from_status"))
    )
    return (
        counts_df.where(col("from_status") != col("to_status"))
        .groupBy("from_status", "to_status")
        .agg(F.sum("count").alias("change_count"))
        .withColumn("pct_of_from_status", pct_of_from_status)
    )


def _number_changes(changes_df: DataFrame, *lead_columns: str) -> DataFrame:
    """Deduplicate changes, then add a 1-based `version_no` and `next_*` lead columns per booking."""
    deduplicated_df = changes_df.select(
        *BOOKING_COLUMNS, "change_type", *CHANGE_ORDER
    ).distinct()
    return number_rows(
        deduplicated_df, "version_no", CHANGE_ORDER, ["appointment_id"], lead_columns
    )
