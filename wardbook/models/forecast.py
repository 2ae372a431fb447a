"""Forecast the daily volume of active bookings per clinic."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_diff,
    floor,
    lit,
    try_divide,
    weekday,
    zeroifnull,
)

from wardbook.operators.volume import (
    DAYS_PER_WEEK,
    build_clinic_date_spine,
    daily_counts,
)
from wardbook.sources.tables import ClinicTables

# Half-life of the exponential decay used to weight past weeks in a clinic's level.
LEVEL_HALF_LIFE_WEEKS = 4
# Prior strength, in bookings, for smoothing a clinic's weekday shares toward the network's.
PATTERN_PRIOR_BOOKINGS = 1000


def forecast_daily_volume(
    tables: ClinicTables, start_date: date, days: int = 28
) -> DataFrame:
    """Forecast `predicted_appointments` per clinic and `forecast_date` from data before `start_date`.

    Each forecast is the clinic's exponentially weighted weekly level times its weekday share.
    Shares are shrunk toward the network-wide shares, since a small clinic's own are mostly
    noise. A clinic with no booking history gets 0.
    """
    decay = 0.5 ** (1 / LEVEL_HALF_LIFE_WEEKS)
    history_end = start_date - timedelta(days=1)
    weeks_ago = floor(date_diff(lit(history_end), "appointment_date") / DAYS_PER_WEEK)
    volume = col("total_appointments")
    history_df = (
        daily_counts(tables, None, history_end)
        .groupBy("clinic_name", weekday("appointment_date").alias("weekday"))
        .agg(
            F.sum(volume).alias("bookings"),
            F.sum(volume * F.pow(lit(decay), weeks_ago)).alias("recent_bookings"),
            F.max(weeks_ago + 1).alias("weeks_open"),
        )
    )
    weekday_stats_df = (
        build_clinic_date_spine(
            tables, "day", start_date, start_date + timedelta(days=DAYS_PER_WEEK - 1)
        )
        .select("clinic_name", weekday("day").alias("weekday"))
        .join(history_df, ["clinic_name", "weekday"], "left")
        .fillna(0)
        .withColumn(
            "network_bookings", F.sum("bookings").over(Window.partitionBy("weekday"))
        )
    )

    clinic_window = Window.partitionBy("clinic_name")
    total_weight = (1 - F.pow(lit(decay), F.max("weeks_open").over(clinic_window))) / (
        1 - decay
    )
    level = try_divide(F.sum("recent_bookings").over(clinic_window), total_weight)
    network_share = try_divide(
        "network_bookings", F.sum("network_bookings").over(clinic_window)
    )
    weekday_share = (col("bookings") + PATTERN_PRIOR_BOOKINGS * network_share) / (
        F.sum("bookings").over(clinic_window) + PATTERN_PRIOR_BOOKINGS
    )
    weekday_forecast_df = weekday_stats_df.select(
        "clinic_name",
        "weekday",
        zeroifnull(level * weekday_share).alias("predicted_appointments"),
    )
    return (
        build_clinic_date_spine(
            tables, "forecast_date", start_date, start_date + timedelta(days=days - 1)
        )
        .withColumn("weekday", weekday("forecast_date"))
        .join(weekday_forecast_df, ["clinic_name", "weekday"])
        .drop("weekday")
    )
