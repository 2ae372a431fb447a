"""Approximate aggregation jobs that accept a small, known error to reduce shuffle volume."""

from pyspark.sql import DataFrame, SparkSession

from wardbook.operators import estimates
from wardbook.operators.diagnoses import period_diagnoses
from wardbook.period import DEFAULT_PERIOD, ReportingPeriod
from wardbook.plans.steps import write_table
from wardbook.sources.scratch import scratch_scope
from wardbook.sources.tables import DataDir, open_tables


def approx_monthly_unique_patients(
    spark: SparkSession, data_dir: DataDir, *, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate the distinct patient count per clinic and month, through yesterday."""
    return estimates.monthly_unique_patients(open_tables(spark, data_dir), period)


@scratch_scope()
def approx_unique_patients_rollup(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    output_dir: str | None = None,
    period: ReportingPeriod = DEFAULT_PERIOD,
) -> DataFrame:
    """Estimate distinct patient counts per year, clinic and network from monthly sketches.

    Writes `monthly_patient_sketches` and computes the rollup from that table only.
    """
    sketches = estimates.monthly_patient_sketches(open_tables(spark, data_dir), period)
    stored_sketches = write_table(sketches, "monthly_patient_sketches", output_dir)
    return estimates.roll_up_patient_sketches(stored_sketches)


def approx_visit_age_percentiles(
    spark: SparkSession, data_dir: DataDir, *, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate the quartiles and 90th percentile of patient age in days for each clinic."""
    return estimates.visit_age_percentiles(open_tables(spark, data_dir), period)


def approx_frequent_diagnoses(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    period: ReportingPeriod = DEFAULT_PERIOD,
    min_pct: float = 1.0,
) -> DataFrame:
    """Estimate which diagnoses account for at least `min_pct` percent of the period's cases."""
    tables = open_tables(spark, data_dir)
    return estimates.frequent_diagnoses(
        period_diagnoses(tables, period), tables, min_pct
    )
