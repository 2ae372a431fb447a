"""Jobs that train and apply models on historical bookings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardbook.models import forecast, no_shows, segments, suggestions
from wardbook.period import DEFAULT_PERIOD, ReportingPeriod
from wardbook.sources.tables import DataDir, open_tables

# Both dates precede `DEFAULT_PERIOD.today`, so predictions can be backtested against actuals.
DEFAULT_CUTOFF = date(2025, 7, 1)
DEFAULT_FORECAST_START = date(2025, 9, 1)


def predict_no_shows(
    spark: SparkSession, data_dir: DataDir, *, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on outcomes before `cutoff` and predict each later booking's no-show probability."""
    return no_shows.predict_no_shows(open_tables(spark, data_dir), cutoff)


def forecast_daily_volume(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    first_day: date = DEFAULT_FORECAST_START,
    days: int = 28,
) -> DataFrame:
    """Forecast each clinic's daily active booking count from the history before `first_day`."""
    return forecast.forecast_daily_volume(open_tables(spark, data_dir), first_day, days)


def suggest_missing_diagnoses(
    spark: SparkSession, data_dir: DataDir, *, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Suggest a likely code for each completed visit without a diagnosis, for manual review."""
    return suggestions.suggest_diagnoses(open_tables(spark, data_dir), cutoff)


def patient_segments(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    period: ReportingPeriod = DEFAULT_PERIOD,
    groups: int = 5,
) -> DataFrame:
    """Cluster the period's patients by age, care utilization and conditions."""
    return segments.patient_segments(open_tables(spark, data_dir), period, groups)
