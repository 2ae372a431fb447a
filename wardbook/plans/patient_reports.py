"""Jobs that report on patient demographics and care utilization."""

from pyspark.sql import DataFrame, SparkSession

from wardbook.operators import episodes, follow_up, patients
from wardbook.period import DEFAULT_PERIOD, ReportingPeriod
from wardbook.sources.scratch import scratch_scope
from wardbook.sources.tables import DataDir, open_tables, read_table
from wardbook.sources.warehouse import open_output_warehouse


def patient_ages(
    spark: SparkSession, data_dir: DataDir, *, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return each patient's age in completed years as of `period.today`, oldest first."""
    return patients.patient_ages(read_table(spark, data_dir, "patients"), period.today)


def age_distribution(
    spark: SparkSession, data_dir: DataDir, *, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return a single row of patient counts for nine age bands as of `period.today`."""
    return patients.age_distribution(
        read_table(spark, data_dir, "patients"), period.today
    )


def gender_distribution(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return a single row of patient counts by gender."""
    return patients.gender_distribution(read_table(spark, data_dir, "patients"))


def patient_visit_summary(
    spark: SparkSession, data_dir: DataDir, *, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Summarize each patient's visits, no-shows, clinics, longest gap and next booking."""
    return patients.patient_visit_summary(open_tables(spark, data_dir), period.today)


@scratch_scope()
def missed_visit_follow_up(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    output_dir: str | None = None,
    period: ReportingPeriod = DEFAULT_PERIOD,
) -> DataFrame:
    """Match each canceled or missed booking to the patient's next visit or booking.

    Writes and returns `follow_ups`. Also writes a `call_back_list` of patients who have neither.
    """
    tables = open_tables(spark, data_dir)
    with open_output_warehouse(
        spark, output_dir, "missed_visit_follow_up"
    ).transaction() as txn:
        follow_ups_df = txn.replace(
            "follow_ups", follow_up.missed_visit_follow_up(tables, period.today)
        )
        txn.replace(
            "call_back_list", follow_up.call_back_list(follow_ups_df, tables.patients)
        )
    return follow_ups_df


def patient_retention_cohorts(
    spark: SparkSession, data_dir: DataDir, *, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Compute clinic retention rates in each later month for monthly cohorts of new patients."""
    return follow_up.patient_retention_cohorts(
        open_tables(spark, data_dir), period.yesterday
    )


def medication_episodes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List each patient's continuous medication episodes, with renewals, overlaps and gaps."""
    return episodes.medication_episodes(open_tables(spark, data_dir))
