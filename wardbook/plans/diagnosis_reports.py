"""Jobs that report on diagnoses recorded for active bookings in the reporting period."""

from pyspark.sql import DataFrame, SparkSession

from wardbook.operators import comorbidity, diagnoses
from wardbook.operators.diagnoses import patient_conditions, period_diagnoses
from wardbook.period import DEFAULT_PERIOD, ReportingPeriod
from wardbook.sources.tables import DataDir, open_tables


def diagnosis_share(
    spark: SparkSession, data_dir: DataDir, *, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Rank the period's diagnoses by frequency, with each one's share of the total."""
    tables = open_tables(spark, data_dir)
    return diagnoses.diagnosis_share(period_diagnoses(tables, period), tables)


def diagnosis_share_by_clinic(
    spark: SparkSession, data_dir: DataDir, *, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Rank the period's diagnoses within each clinic, with each one's share of the clinic total."""
    tables = open_tables(spark, data_dir)
    return diagnoses.diagnosis_share_by_clinic(period_diagnoses(tables, period), tables)


def multi_condition_patients(
    spark: SparkSession, data_dir: DataDir, *, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return patients with multiple distinct diagnoses in the period, listing those diagnoses."""
    tables = open_tables(spark, data_dir)
    return diagnoses.multi_condition_patients(period_diagnoses(tables, period), tables)


def multi_condition_patients_with_age(
    spark: SparkSession, data_dir: DataDir, *, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return patients with multiple distinct diagnoses in the period, with age at period end."""
    tables = open_tables(spark, data_dir)
    diagnoses_df = period_diagnoses(tables, period)
    return diagnoses.multi_condition_patients_with_age(diagnoses_df, tables, period)


def top_diagnoses_by_age_and_gender(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    period: ReportingPeriod = DEFAULT_PERIOD,
    places: int = 5,
) -> DataFrame:
    """Return the most frequent diagnoses per age band and gender, including ties."""
    tables = open_tables(spark, data_dir)
    diagnoses_df = period_diagnoses(tables, period)
    return diagnoses.top_diagnoses_by_age_and_gender(diagnoses_df, tables, places)


def diagnosis_pairs(
    spark: SparkSession, data_dir: DataDir, *, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Find pairs of conditions that co-occur in the same patients, with the lift of each pair."""
    tables = open_tables(spark, data_dir)
    return comorbidity.diagnosis_pairs(
        patient_conditions(period_diagnoses(tables, period), tables)
    )


def frequent_diagnosis_sets(
    spark: SparkSession, data_dir: DataDir, *, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Find condition sets shared by at least ten patients and 1% of diagnosed patients."""
    tables = open_tables(spark, data_dir)
    conditions = patient_conditions(period_diagnoses(tables, period), tables)
    return comorbidity.frequent_diagnosis_sets(conditions)
