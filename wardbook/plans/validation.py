"""Jobs that report violations of the clinic's business rules without modifying their input."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from wardbook.concurrency import run_concurrently
from wardbook.functions.times import CLOSING_TIME, OPENING_TIME, SLOT_SECONDS
from wardbook.operators import checks
from wardbook.operators.relational import count_rows
from wardbook.period import DEFAULT_PERIOD, ReportingPeriod
from wardbook.sources.scratch import scratch_scope
from wardbook.sources.tables import DataDir, open_tables, read_table
from wardbook.sources.warehouse import open_output_warehouse


@scratch_scope()
def validate_clinic_data(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    output_dir: str | None = None,
    period: ReportingPeriod = DEFAULT_PERIOD,
) -> DataFrame:
    """Run the nine standard checks, write their findings and return a count per check.

    Writes one table per check, named after it, and `check_counts` in a single commit.
    """
    findings = checks.all_findings(open_tables(spark, data_dir), period.today)
    with open_output_warehouse(
        spark, output_dir, "validate_clinic_data"
    ).transaction() as txn:
        written_dfs = run_concurrently(
            spark, [partial(txn.replace, *item) for item in findings.items()]
        )
        counts = count_rows(
            dict(zip(findings, written_dfs)), "check_name", "finding_count"
        )
        return txn.replace("check_counts", counts)


def null_appointment_dates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List appointments with a null date."""
    return checks.null_appointment_dates(read_table(spark, data_dir, "appointments"))


def invalid_birth_dates(
    spark: SparkSession, data_dir: DataDir, *, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """List patients whose birth date is null or later than `period.today`."""
    return checks.invalid_birth_dates(
        read_table(spark, data_dir, "patients"), period.today
    )


def inactive_diagnoses(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List diagnosis codes recorded on canceled or no-show appointments."""
    return checks.inactive_diagnoses(open_tables(spark, data_dir))


def inactive_diagnosis_count(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count cases on canceled or no-show appointments, which cleaning would delete, as `bad_dx`."""
    cases = checks.cases_on_inactive_bookings(open_tables(spark, data_dir))
    return cases.agg(count("*").alias("bad_dx"))


def doctor_double_bookings(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List every appointment that shares its doctor, date and time with another."""
    return checks.doctor_double_bookings(read_table(spark, data_dir, "appointments"))


def patient_double_bookings(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List each (patient, date, time) with more than one appointment, along with the count."""
    return checks.patient_double_bookings(read_table(spark, data_dir, "appointments"))


def completed_without_diagnosis(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List completed appointments with no recorded diagnosis."""
    return checks.completed_without_diagnosis(open_tables(spark, data_dir))


def appointments_before_birth(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List appointments dated before the patient's date of birth."""
    tables = open_tables(spark, data_dir)
    return checks.appointments_before_birth(tables.appointments, tables.patients)


def after_hours_appointments(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    opens: int = OPENING_TIME,
    closes: int = CLOSING_TIME,
) -> DataFrame:
    """List appointments that start outside opening hours (08:00 to 17:00 by default)."""
    appointments = read_table(spark, data_dir, "appointments")
    return checks.after_hours_appointments(appointments, opens, closes)


def weekend_appointments(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List appointments that fall on a Saturday or Sunday."""
    return checks.weekend_appointments(read_table(spark, data_dir, "appointments"))


def overlapping_appointments(
    spark: SparkSession, data_dir: DataDir, *, duration: int = SLOT_SECONDS
) -> DataFrame:
    """List appointments that overlap for a doctor or patient, if each lasts `duration` seconds."""
    return checks.overlapping_appointments(
        read_table(spark, data_dir, "appointments"), duration
    )


def questionable_prescriptions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List prescriptions whose visit did not occur, is after the issue date or has no diagnosis."""
    return checks.questionable_prescriptions(open_tables(spark, data_dir))


def clinic_quality_scorecard(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare clinics by how many of their appointments violate each business rule."""
    return checks.clinic_quality_scorecard(open_tables(spark, data_dir))
