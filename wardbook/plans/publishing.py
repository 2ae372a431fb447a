"""Jobs that publish the fourteen standard reports, a dashboard table and shareable counts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardbook.operators import checks, diagnoses, disclosure, patients, volume
from wardbook.operators.relational import count_rows
from wardbook.operators.reporting_table import reporting_table
from wardbook.period import DEFAULT_PERIOD, ReportingPeriod
from wardbook.plans.auditing import STANDARD_REPAIRS, apply_repairs
from wardbook.plans.loading import CORE_TABLE_NAMES, load_tables
from wardbook.plans.steps import Run, write_table
from wardbook.sources import publication
from wardbook.sources.scratch import materialize, scratch_scope
from wardbook.sources.tables import ClinicTables, DataDir, open_tables
from wardbook.sources.warehouse import Transaction, open_output_warehouse


@scratch_scope()
def publish_reports(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    output_dir: str | None = None,
    period: ReportingPeriod = DEFAULT_PERIOD,
) -> DataFrame:
    """Write each of the fourteen standard reports to its own directory and return the row counts.

    `<output_dir>/<report>` is plain Parquet; reading its files in name order preserves row order.
    The reports are staged and moved into place only after all are complete, so readers never see
    a partially written report. Previous versions are archived under `_superseded`.
    """
    warehouse = open_output_warehouse(spark, output_dir, "publish_reports")
    with warehouse.transaction() as txn:
        _stage_reports(open_tables(spark, data_dir), period, txn)
    publication.release(warehouse)
    return warehouse.read("report_index")


@scratch_scope()
def run_end_to_end(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    output_dir: str | None = None,
    period: ReportingPeriod = DEFAULT_PERIOD,
) -> DataFrame:
    """Load, validate, clean, revalidate and publish; return the diagnosis shares per clinic.

    The stages write to the `loaded`, `checks`, `cleaned` and `reports` subdirectories. Rerunning
    with the same input, period and `output_dir` resumes at the first incomplete step.
    """
    input_tables = (*CORE_TABLE_NAMES, "reschedule_requests")
    run = Run.start(
        spark, "run_end_to_end", data_dir, input_tables, output_dir, period=period
    )
    checks_stage = run.stage("checks")
    reports_stage = run.stage("reports")

    loaded_tables = load_tables(open_tables(spark, data_dir), run.stage("loaded"))
    checks_stage.once(
        "before", partial(_write_check_counts, "before_cleaning", loaded_tables, period)
    )
    cleaned_tables = apply_repairs(
        loaded_tables, run.stage("cleaned"), STANDARD_REPAIRS
    )
    checks_stage.once(
        "after", partial(_write_check_counts, "after_cleaning", cleaned_tables, period)
    )
    reports_stage.once("publish", partial(_stage_reports, cleaned_tables, period))
    publication.release(reports_stage.warehouse)
    return reports_stage.warehouse.read("diagnosis_share_by_clinic")


@scratch_scope()
def build_reporting_table(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Write a wide, denormalized bookings table for dashboards."""
    return write_table(
        reporting_table(open_tables(spark, data_dir)), "reporting_table", output_dir
    )


@scratch_scope()
def publish_shareable_diagnoses(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    output_dir: str | None = None,
    period: ReportingPeriod = DEFAULT_PERIOD,
    min_patients: int = disclosure.MIN_PATIENTS,
) -> DataFrame:
    """Write diagnosis counts for external use, generalizing or suppressing small patient groups.

    The groups are staged, and the staged data is validated before it is moved as a whole to
    `<output_dir>/shareable_diagnoses`, which is the directory to share. The suppressed case count
    is stored outside that directory, in the `withheld_cases` table.
    """
    tables = open_tables(spark, data_dir)
    table_name = "shareable_diagnoses"
    cases = disclosure.cases_with_quasi_identifiers(
        diagnoses.period_diagnoses(tables, period), tables
    )
    disclosure_plan = disclosure.coarsen_small_groups(cases, min_patients)
    warehouse = open_output_warehouse(spark, output_dir, "publish_shareable_diagnoses")
    with warehouse.transaction() as txn:
        staged_df = publication.stage(txn, {table_name: disclosure_plan.groups})[
            table_name
        ]
        disclosure.verify_disclosure(
            disclosure_plan._replace(groups=staged_df), min_patients
        )
        counts = [(disclosure_plan.total_cases, disclosure_plan.withheld_cases)]
        txn.replace(
            "withheld_cases", spark.createDataFrame(counts, "total long, withheld long")
        )
    publication.release(warehouse)
    return warehouse.read(table_name)


def build_standard_reports(
    tables: ClinicTables, period: ReportingPeriod
) -> dict[str, DataFrame]:
    """Return the fourteen reports by name. The four diagnosis reports share a materialized join."""
    diagnoses_df = materialize(
        diagnoses.period_diagnoses(tables, period).drop("appointment_date")
    )
    return {
        "completed_by_clinic": volume.completed_by_clinic(tables),
        "monthly_volume_by_clinic": volume.monthly_volume_by_clinic(tables, period),
        "outcomes_by_clinic": volume.outcomes_by_clinic(tables, period),
        "patient_volume_by_clinic": volume.patient_volume_by_clinic(tables, period),
        "monthly_unique_patients": volume.monthly_unique_patients(tables, period),
        "daily_volume_by_clinic": volume.daily_volume_by_clinic(tables, period),
        "busiest_doctors": volume.busiest_doctors(tables, period),
        "patient_ages": patients.patient_ages(tables.patients, period.today),
        "age_distribution": patients.age_distribution(tables.patients, period.today),
        "gender_distribution": patients.gender_distribution(tables.patients),
        "diagnosis_share": diagnoses.diagnosis_share(diagnoses_df, tables),
        "diagnosis_share_by_clinic": diagnoses.diagnosis_share_by_clinic(
            diagnoses_df, tables
        ),
        "multi_condition_patients": diagnoses.multi_condition_patients(
            diagnoses_df, tables
        ),
        "multi_condition_patients_with_age": diagnoses.multi_condition_patients_with_age(
            diagnoses_df, tables, period
        ),
    }


def _stage_reports(
    tables: ClinicTables, period: ReportingPeriod, draft: Transaction
) -> None:
    staged_reports = publication.stage(draft, build_standard_reports(tables, period))
    draft.replace(
        "report_index", count_rows(staged_reports, "report_name", "row_count")
    )


def _write_check_counts(
    name: str, tables: ClinicTables, period: ReportingPeriod, draft: Transaction
) -> None:
    findings = checks.all_findings(tables, period.today)
    draft.replace(name, count_rows(findings, "check_name", "finding_count"))
