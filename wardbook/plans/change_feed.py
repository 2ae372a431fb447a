"""Jobs that update stored tables from the bookings change data capture (CDC) feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.operators import changes
from wardbook.operators.bookings import (
    active,
    is_in_date_range,
    with_clinic,
    with_month_start,
)
from wardbook.plans.running_counts import RunningCounts
from wardbook.plans.steps import write_table
from wardbook.sources.scratch import scratch_scope
from wardbook.sources.tables import ClinicTables, DataDir, open_tables
from wardbook.sources.warehouse import open_output_warehouse

_CLINIC_MONTH_KEY = ["clinic_name", "month_start"]


@scratch_scope()
def merge_appointment_changes(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Merge all inserts, updates and deletes into the bookings and write with `month_start`."""
    tables = open_tables(spark, data_dir)
    merged = changes.merge_changes(tables.appointments, tables.appointment_changes)
    return write_table(with_month_start(merged), "appointments", output_dir)


@scratch_scope()
def appointment_history(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each booking with its validity interval (SCD Type 2)."""
    tables = open_tables(spark, data_dir)
    history = changes.appointment_history(
        tables.appointments, tables.appointment_changes
    )
    return write_table(history, "appointment_history", output_dir)


def status_transitions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count status transitions to show the stage at which bookings drop off."""
    return changes.status_transitions(open_tables(spark, data_dir))


@scratch_scope()
def refresh_monthly_volume(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update monthly active booking counts, rewriting only what changed.

    The first run initializes `monthly_volume` from the stored bookings. Every run then applies the
    changes not yet applied to `output_dir` and deletes groups whose count drops to zero. Returns
    the baseline count (before any changes) and the current count for each clinic and month.
    """
    warehouse = open_output_warehouse(spark, output_dir, "refresh_monthly_volume")
    monthly_volume = RunningCounts("monthly_volume", _CLINIC_MONTH_KEY, _monthly_counts)
    tables = monthly_volume.start(warehouse, data_dir)
    with warehouse.transaction() as txn:
        monthly_volume.apply(tables, tables.appointment_changes, txn)
    baseline_counts = warehouse.read(monthly_volume.baseline).withColumnRenamed(
        "appointments_count", "count_before"
    )
    current_counts = warehouse.read(monthly_volume.name).withColumnRenamed(
        "appointments_count", "count_after"
    )
    return baseline_counts.join(current_counts, _CLINIC_MONTH_KEY, "full").fillna(0)


def _monthly_counts(bookings: DataFrame, tables: ClinicTables) -> DataFrame:
    per_doctor = (
        with_month_start(active(bookings.where(is_in_date_range()), tables.statuses))
        .groupBy("doctor_id", "month_start")
        .agg(F.sum("weight").alias("weight"))
    )
    per_clinic = with_clinic(per_doctor, tables).groupBy(*_CLINIC_MONTH_KEY)
    return per_clinic.agg(F.sum("weight").alias("appointments_count"))
