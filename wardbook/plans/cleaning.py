"""Jobs that apply the four standard data repairs or preview their effects.

Each repair job validates its output table before committing it, and records the affected row
count and the before/after violation counts in `repair_audit`.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from wardbook.operators import repair_effects, repairs
from wardbook.period import DEFAULT_PERIOD, ReportingPeriod
from wardbook.plans import auditing
from wardbook.plans.auditing import STANDARD_REPAIRS, Repair, apply_repairs
from wardbook.plans.steps import Run, write_table
from wardbook.sources.schema import TABLE_SPECS
from wardbook.sources.scratch import materialize, scratch_scope
from wardbook.sources.tables import DataDir, open_tables, read_table
from wardbook.sources.warehouse import Transaction


@scratch_scope()
def clean_clinic_data(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Apply all four repairs in order and write the cleaned `appointments` and `cases`.

    Returns each cleaned booking with its `month_start` and remaining `case_count`. Rerunning
    with the same `output_dir` resumes after the last completed repair.
    """
    warehouse = _run_repair_job(
        spark, "clean_clinic_data", data_dir, output_dir, STANDARD_REPAIRS
    ).warehouse
    case_counts = (
        warehouse.read("cases")
        .groupBy("appointment_id")
        .agg(count("*").alias("case_count"))
    )
    joined_df = warehouse.read("appointments").join(
        case_counts, "appointment_id", "left"
    )
    return joined_df.fillna(0, "case_count")


@scratch_scope()
def audited_repair(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Apply the standard repairs that pass their safety checks and return the audit trail.

    Rescheduling is rejected if it adds double bookings, and the weekend shift is rejected if any
    target slot is occupied. A rejected step leaves the data unchanged; later steps still run.
    """
    run = _run_repair_job(
        spark, "audited_repair", data_dir, output_dir, STANDARD_REPAIRS, cautious=True
    )
    return run.warehouse.read("repair_audit")


@scratch_scope()
def delete_inactive_diagnoses(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Write the cases table, excluding cases recorded on canceled or no-show bookings."""
    return _run_single_repair(
        spark, data_dir, output_dir, auditing.DELETE_INACTIVE_DIAGNOSES
    )


@scratch_scope()
def reschedule_time(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Write the bookings with the latest requested time for each doctor and patient applied."""
    return _run_single_repair(spark, data_dir, output_dir, auditing.RESCHEDULE_TIME)


@scratch_scope()
def fix_prebirth_dates(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    output_dir: str | None = None,
    patient_id: int | None = None,
) -> DataFrame:
    """Write the bookings with pre-birth dates moved to two-week intervals after the birth date.

    If `patient_id` is set, only that patient's bookings are updated.
    """
    repair = auditing.build_prebirth_repair(
        partial(repairs.chosen_bookings, patient_id=patient_id)
    )
    return _run_single_repair(
        spark, data_dir, output_dir, repair, patient_id=patient_id
    )


def repair_signed_off_bookings(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    output_dir: str | None = None,
    ids: Sequence[int] | None = None,
    sign_off_list: str | None = None,
    patient_id: int | None = None,
    first_after_days: int = repairs.FIRST_VISIT_AFTER_DAYS,
    spacing_days: int = repairs.VISIT_SPACING_DAYS,
    preview: bool = False,
    period: ReportingPeriod = DEFAULT_PERIOD,
) -> DataFrame:
    """Repair only the approved pre-birth bookings and return a reconciliation report.

    Bookings are selected by `ids`, a Parquet `sign_off_list` with an `appointment_id` column, or
    `patient_id`; a booking must match every filter provided. With no filters, the job selects the
    completed visits of each affected patient born on or before today. It validates the output to
    confirm that no selected booking predates birth, and logs the update count in `repair_audit`.

    Returns the approved bookings with their old and new dates, along with those still pending.
    With `preview`, the job is a dry run that returns the same result without writing.
    """
    tables = open_tables(spark, data_dir)
    approved_ids = None
    if sign_off_list:
        approved_ids = spark.read.parquet(sign_off_list)
    elif ids is None and patient_id is None:
        approved_ids = repairs.select_routine_repair_ids(tables, period.today)
    selected_df = repairs.chosen_bookings(tables.appointments, patient_id, ids)
    selected_df = repairs.chosen_bookings(selected_df, ids=approved_ids)
    if preview:
        plan = repairs.plan_prebirth_dates(
            selected_df, tables.patients, first_after_days, spacing_days
        )
        repaired_df = repairs.fix_prebirth_dates(selected_df, tables.patients, plan)
        return repairs.reconcile_repair_selection(
            tables.appointments, repaired_df, tables.patients
        )
    return _repair_selected_bookings(
        spark, data_dir, output_dir, selected_df, first_after_days, spacing_days
    )


@scratch_scope()
def shift_weekend_appointments(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Write the bookings with Saturdays moved to Monday and Sundays to Tuesday."""
    return _run_single_repair(
        spark, data_dir, output_dir, auditing.SHIFT_WEEKEND_APPOINTMENTS
    )


def plan_prebirth_dates(
    spark: SparkSession, data_dir: DataDir, *, patient_id: int | None = None
) -> DataFrame:
    """Propose a new date for each pre-birth booking, optionally filtered to one patient."""
    return (
        _build_prebirth_plan(spark, data_dir, patient_id)
        .select("appointment_id", "date_of_birth", "rn", "new_appointment_date")
        .orderBy("rn", "appointment_id")
    )


def review_appointments(
    spark: SparkSession, data_dir: DataDir, *, patient_id: int | None = None
) -> DataFrame:
    """Return the current and proposed values of each pre-birth booking for approval."""
    return repairs.build_plan_review(_build_prebirth_plan(spark, data_dir, patient_id))


def weekend_shift_conflicts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List weekend bookings that would conflict with a weekday booking if shifted by two days."""
    return repairs.weekend_shift_conflicts(read_table(spark, data_dir, "appointments"))


@scratch_scope()
def repair_changelog(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Write a changelog of deleted cases and moved bookings, with old/new values and reasons."""
    changelog_df = repair_effects.build_changelog(open_tables(spark, data_dir))
    return write_table(changelog_df, "repair_changelog", output_dir)


def repair_induced_clashes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the double bookings of doctors and patients that cleaning creates or makes worse."""
    return repair_effects.find_induced_conflicts(open_tables(spark, data_dir))


def cleaning_impact_by_month(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report how the two date repairs change each clinic's monthly active booking count."""
    return repair_effects.impact_by_month(open_tables(spark, data_dir))


def _run_repair_job(
    spark: SparkSession,
    job: str,
    data_dir: DataDir,
    output_dir: str | None,
    steps: Sequence[Repair],
    cautious: bool = False,
    **parameters: object,
) -> Run:
    input_tables = {name for step in steps for name in step.reads}
    run = Run.start(spark, job, data_dir, input_tables, output_dir, **parameters)
    apply_repairs(open_tables(spark, data_dir), run, steps, cautious)
    return run


def _run_single_repair(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None,
    repair: Repair,
    **scope: object,
) -> DataFrame:
    warehouse = _run_repair_job(
        spark, repair.name, data_dir, output_dir, [repair], **scope
    ).warehouse
    return warehouse.read(repair.table).select(*TABLE_SPECS[repair.table].columns)


@scratch_scope()
def _repair_selected_bookings(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None,
    chosen: DataFrame,
    *days: int,
) -> DataFrame:
    tables = open_tables(spark, data_dir)
    ids = materialize(chosen.select("appointment_id"))
    select_bookings = partial(repairs.chosen_bookings, ids=ids)
    run_params = {
        "days": days,
        "ids": ids.agg(bit_xor(xxhash64("appointment_id"))).first()[0],
    }
    steps = [auditing.build_prebirth_repair(select_bookings, *days)]
    run = _run_repair_job(
        spark, "repair_signed_off_bookings", data_dir, output_dir, steps, **run_params
    )

    def write_review(txn: Transaction) -> None:
        repaired_df = select_bookings(txn.read("appointments"))
        txn.replace(
            "review",
            repairs.reconcile_repair_selection(
                tables.appointments, repaired_df, tables.patients
            ),
        )

    run.once("review", write_review)
    return run.warehouse.read("review")


def _build_prebirth_plan(
    spark: SparkSession, data_dir: DataDir, patient_id: int | None
) -> DataFrame:
    tables = open_tables(spark, data_dir)
    selected_df = repairs.chosen_bookings(tables.appointments, patient_id)
    return repairs.plan_prebirth_dates(selected_df, tables.patients)
