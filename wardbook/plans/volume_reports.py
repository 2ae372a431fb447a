"""Jobs that report appointment volume by clinic and doctor.

An appointment is active unless it is canceled or a no-show. Clinics with the same name are grouped
together, except in reports that include the clinic ID.
"""

from pyspark.sql import DataFrame, SparkSession

from wardbook.operators import volume
from wardbook.period import DEFAULT_PERIOD, ReportingPeriod
from wardbook.sources.tables import DataDir, open_tables


def completed_by_clinic(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count all-time completed appointments per clinic, including clinics with none."""
    return volume.completed_by_clinic(open_tables(spark, data_dir))


def monthly_volume_by_clinic(
    spark: SparkSession, data_dir: DataDir, *, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Count active appointments per clinic and month in the period, including clinics with none."""
    return volume.monthly_volume_by_clinic(open_tables(spark, data_dir), period)


def outcomes_by_clinic(
    spark: SparkSession, data_dir: DataDir, *, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Count canceled, no-show, completed and pending appointments per clinic through today."""
    return volume.outcomes_by_clinic(open_tables(spark, data_dir), period)


def outcome_rates_rollup(
    spark: SparkSession, data_dir: DataDir, *, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Report outcome rates through today per clinic and month, per clinic and network-wide."""
    return volume.outcome_rates_rollup(open_tables(spark, data_dir), period)


def patient_volume_by_clinic(
    spark: SparkSession, data_dir: DataDir, *, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Count active appointments and distinct patients for every clinic through yesterday."""
    return volume.patient_volume_by_clinic(open_tables(spark, data_dir), period)


def monthly_unique_patients(
    spark: SparkSession, data_dir: DataDir, *, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Count distinct patients with an active appointment per clinic and month through yesterday."""
    return volume.monthly_unique_patients(open_tables(spark, data_dir), period)


def daily_volume_by_clinic(
    spark: SparkSession, data_dir: DataDir, *, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Count active appointments per clinic and day in the period, omitting days with none."""
    return volume.daily_volume_by_clinic(open_tables(spark, data_dir), period)


def daily_volume_trend(
    spark: SparkSession, data_dir: DataDir, *, period: ReportingPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return gap-filled daily volume per clinic with a 7-day average and week-over-week change."""
    return volume.daily_volume_trend(open_tables(spark, data_dir), period)


def busiest_doctors(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    period: ReportingPeriod = DEFAULT_PERIOD,
    places: int = 5,
) -> DataFrame:
    """List the doctors with the most active appointments in the period, including ties."""
    return volume.busiest_doctors(open_tables(spark, data_dir), period, places)


def busiest_doctors_by_clinic(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    period: ReportingPeriod = DEFAULT_PERIOD,
    places: int = 5,
) -> DataFrame:
    """Rank doctors within each clinic and report the top doctors' share of its volume."""
    return volume.busiest_doctors_by_clinic(
        open_tables(spark, data_dir), period, places
    )
