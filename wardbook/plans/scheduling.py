"""Jobs that support manual conflict resolution or reschedule appointments into free slots."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardbook.operators import checks, scheduling
from wardbook.operators.rebuilding import summarize_schedule_changes, rebuild_schedule
from wardbook.operators.relational import count_rows
from wardbook.operators.slots import (
    PERSON_SLOT_KEY,
    PERSON_ID_COLUMNS,
    explode_person_slots,
    find_slot_conflicts,
)
from wardbook.operators.task_sizes import small_tasks
from wardbook.sources.schema import APPOINTMENTS
from wardbook.sources.scratch import scratch_scope
from wardbook.sources.tables import DataDir, open_tables, read_table
from wardbook.sources.warehouse import open_output_warehouse


def doctor_day_schedule(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    doctor_id: int | None = None,
    day: date | None = None,
) -> DataFrame:
    """Return the full-day schedule of each double-booked doctor, for manual rescheduling.

    If `doctor_id` and `day` are given, return only that schedule, double-booked or not.
    """
    if (doctor_id is None) != (day is None):
        raise ValueError("Name both a doctor and a day, or neither")
    appointments = read_table(spark, data_dir, "appointments")
    if day is None:
        return scheduling.double_booked_day_schedules(appointments)
    return scheduling.doctor_day_schedule(appointments, doctor_id, day)


def doctor_free_slots(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the free 15-minute slots for each day on which a doctor is double-booked."""
    return scheduling.double_booked_day_free_slots(
        read_table(spark, data_dir, "appointments")
    )


@scratch_scope()
def resolve_double_bookings(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Move all but the first appointment in each doctor conflict to a nearby free slot that day."""
    plan_fn = scheduling.plan_double_booking_moves
    check_fn = checks.doctor_double_bookings
    return _commit_moves(
        read_table(spark, data_dir, "appointments"), plan_fn, check_fn, output_dir
    )


@scratch_scope()
def move_after_hours_appointments(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Move after-hours appointments to their doctor's nearest free slots on the same day."""
    plan_fn = scheduling.plan_after_hours_moves
    check_fn = checks.after_hours_appointments
    return _commit_moves(
        read_table(spark, data_dir, "appointments"), plan_fn, check_fn, output_dir
    )


@scratch_scope()
def place_weekend_appointments(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Move weekend appointments to the first conflict-free day of ten candidate business days."""
    plan_fn = scheduling.plan_weekend_moves
    check_fn = checks.weekend_appointments
    return _commit_moves(
        read_table(spark, data_dir, "appointments"), plan_fn, check_fn, output_dir
    )


@scratch_scope()
def rebuild_conflict_free_schedule(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    output_dir: str | None = None,
    allow_other_doctor: bool = True,
) -> DataFrame:
    """Move appointments until none is on a weekend, after hours, before birth or double-booked.

    Writes the updated `appointments`, `remaining_findings` (recomputed check counts), `disturbance`
    (a summary of changes by remedy and status) and `schedule`. Returns `schedule`, which lists
    every appointment with its original doctor, date and time and the remedy applied.
    """
    tables = open_tables(spark, data_dir)
    with (
        small_tasks(spark, len(PERSON_ID_COLUMNS) * tables.appointments.count()),
        open_output_warehouse(
            spark, output_dir, "rebuilt_schedule"
        ).transaction() as txn,
    ):
        schedule = txn.replace("schedule", rebuild_schedule(tables, allow_other_doctor))
        rebuilt_df = txn.replace("appointments", schedule.select(*APPOINTMENTS.columns))
        txn.replace(
            "disturbance", summarize_schedule_changes(schedule, tables.statuses)
        )
        remaining_findings = {
            "weekend_appointments": checks.weekend_appointments(rebuilt_df),
            "after_hours_appointments": checks.after_hours_appointments(rebuilt_df),
            "appointments_before_birth": checks.appointments_before_birth(
                rebuilt_df, tables.patients
            ),
            "double_booked_slots": find_slot_conflicts(
                explode_person_slots(rebuilt_df, "appointment_id"), PERSON_SLOT_KEY
            ),
        }
        txn.replace(
            "remaining_findings",
            count_rows(remaining_findings, "check_name", "finding_count"),
        )
    return schedule


def _commit_moves(
    appointments: DataFrame,
    plan_fn: Callable[[DataFrame], DataFrame],
    check_fn: Callable[[DataFrame], DataFrame],
    output_dir: str | None,
) -> DataFrame:
    """Commit the planned `moves`, updated `appointments` and remaining `check_fn` finding count.

    Returns the moves. An appointment with no available slot has no new value and is left unchanged.
    """
    with open_output_warehouse(
        appointments.sparkSession, output_dir, "moves"
    ).transaction() as txn:
        moves = txn.replace("moves", plan_fn(appointments))
        updated_df = txn.replace(
            "appointments", scheduling.apply_moves(appointments, moves)
        )
        finding_counts = count_rows(
            {check_fn.__name__: check_fn(updated_df)}, "check_name", "finding_count"
        )
        txn.replace("remaining_findings", finding_counts)
    return moves
