"""Streaming jobs for booking change events, which can be late, duplicated or out of order.

Each job returns its output table. When restarted with the same `output_dir`, it resumes from its
checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hour,
    lit,
    make_dt_interval,
    to_date,
)

from wardbook.operators.bookings import is_in_date_range
from wardbook.operators.changes import BOOKING_COLUMNS, is_deletion, latest_changes
from wardbook.operators.volume import count_outcomes
from wardbook.period import DEFAULT_PERIOD, ReportingPeriod
from wardbook.plans.running_counts import RunningCounts, increment_counts
from wardbook.sources.scratch import scratch_scope
from wardbook.sources.tables import ClinicTables, DataDir, read_table, stream_table
from wardbook.sources.warehouse import Transaction, open_output_warehouse
from wardbook.streaming.deduplication import deduplicate_stream
from wardbook.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream


@scratch_scope()
def stream_current_appointments(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Apply the change feed to an output `appointments` table, tracking each `last_change_id`.

    The table is initialized from a snapshot of the source bookings. The streaming state holds the
    latest change for each changed booking, including deletions, so an older change that arrives
    late neither overwrites a newer one nor restores a deleted booking.
    """

    def upsert_changes(latest_df: DataFrame, txn: Transaction) -> None:
        last_change_id = col("change_id").alias("last_change_id")
        updates_df = latest_df.select(
            *BOOKING_COLUMNS, last_change_id, is_deletion().alias("gone")
        )
        txn.upsert("appointments", updates_df, ["appointment_id"], deleted="gone")

    warehouse = open_output_warehouse(spark, output_dir, "stream_current_appointments")
    if "appointments" not in warehouse.tables:
        snapshot_df = read_table(spark, data_dir, "appointments")
        null_change_id = lit(None).cast("long")
        with warehouse.transaction() as txn:
            txn.replace(
                "appointments", snapshot_df.withColumn("last_change_id", null_change_id)
            )
    changes_stream = stream_table(
        spark, data_dir, "appointment_changes", pace.files_per_batch
    )
    run_stream(latest_changes(changes_stream), warehouse, upsert_changes, pace)
    return warehouse.read("appointments")


@scratch_scope()
def stream_outcomes_by_clinic(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    period: ReportingPeriod = DEFAULT_PERIOD,
) -> DataFrame:
    """Incrementally update `outcomes`, the booking counts by clinic and outcome through period end.

    A booking that changes status, is moved or is deleted is subtracted from its previous count.
    """

    def aggregate_outcomes(bookings_df: DataFrame, tables: ClinicTables) -> DataFrame:
        return count_outcomes(
            bookings_df.where(is_in_date_range(end=period.end)), tables, col("weight")
        )

    warehouse = open_output_warehouse(spark, output_dir, "stream_outcomes_by_clinic")
    outcome_counts = RunningCounts("outcomes", ["clinic_name"], aggregate_outcomes)
    tables = outcome_counts.start(warehouse, data_dir, through=period.end)
    changes_stream = stream_table(
        spark, data_dir, "appointment_changes", pace.files_per_batch
    )
    run_stream(
        changes_stream,
        warehouse,
        lambda batch_df, txn: outcome_counts.apply(tables, batch_df, txn),
        pace,
    )
    return warehouse.read(outcome_counts.name)


@scratch_scope()
def stream_hourly_changes(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    late_after_seconds: int = 3600,
) -> DataFrame:
    """Incrementally update `hourly_changes`, the total and late change counts per hour and type.

    Each change is counted once, by event time, even if it arrives late or more than once.
    """
    group_keys = ["hour_start", "change_type"]
    event_time = col("changed_at")
    # Avoid date_trunc: it uses the session time zone, which skips an hour when DST starts.
    midnight = to_date(event_time).cast("timestamp_ntz")
    hour_start = midnight + make_dt_interval(hours=hour(event_time))
    is_late = col("received_at") > event_time + make_dt_interval(
        secs=lit(late_after_seconds)
    )

    def update_counts(batch_df: DataFrame, txn: Transaction) -> None:
        counts_df = batch_df.groupBy(*group_keys).agg(
            count("*").alias("change_count"), count_if("is_late").alias("late_count")
        )
        increment_counts(txn, "hourly_changes", counts_df, group_keys)

    warehouse = open_output_warehouse(spark, output_dir, "stream_hourly_changes")
    changes_stream = stream_table(
        spark, data_dir, "appointment_changes", pace.files_per_batch
    ).select(
        "change_id",
        hour_start.alias("hour_start"),
        "change_type",
        is_late.alias("is_late"),
    )
    run_stream(
        deduplicate_stream(changes_stream),
        warehouse,
        update_counts,
        pace,
        late_after=late_after_seconds,
    )
    return warehouse.read("hourly_changes")
