"""Merge prescription intervals into continuous medication episodes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    expr,
    isnotnull,
    lag,
    lead,
    posexplode,
    unix_date,
    when,
)

from wardbook.sources.tables import ClinicTables

_EPISODE_KEYS = ["patient_id", "medication_name"]


def medication_episodes(tables: ClinicTables) -> DataFrame:
    """Return one row per continuous period of prescription coverage, by patient and medication.

    A prescription covers its issue date through its expiration date, inclusive. It is excluded if
    its name or a date is null, its booking or patient is unknown, or it expires before it is
    issued. Each episode has a `prescription_count`, the `overlap_days` covered by more than one
    prescription, and the uncovered `gap_days` since the patient's previous episode of that
    medication.

    Prescriptions are aggregated into daily deltas before sorting, so each window partition has at
    most one row per day, however many prescriptions a patient has.
    """
    start_day = unix_date("issue_date")
    end_day_exclusive = unix_date("expiration_date") + 1
    daily_deltas = (
        tables.prescriptions.where(
            isnotnull("medication_name") & (start_day < end_day_exclusive)
        )
        .join(
            tables.appointments.select("appointment_id", "patient_id"), "appointment_id"
        )
        .select(
            *_EPISODE_KEYS,
            posexplode(array(end_day_exclusive, start_day)).alias("issued", "day")
        )
        .groupBy(*_EPISODE_KEYS, "day")
        .agg(
            F.sum("issued").alias("issued"),
            F.sum(2 * col("issued") - 1).alias("change"),
        )
        .join(tables.patients, "patient_id", "semi")
    )
    window = Window.partitionBy(*_EPISODE_KEYS).orderBy("day")
    day = col("day")
    is_episode_start = col("covering") == col("change")
    return (
        daily_deltas.withColumn("covering", F.sum("change").over(window))
        .withColumns(
            {
                "start_date": date_from_unix_date(
                    F.max(when(is_episode_start, day)).over(window)
                ),
                "until": lead(day).over(window),
                "gap": when(is_episode_start, day - lag(day).over(window)),
            }
        )
        .where(col("covering") > 0)
        .groupBy(*_EPISODE_KEYS, "start_date")
        .agg(
            date_from_unix_date(F.max("until") - 1).alias("end_date"),
            F.sum("issued").alias("prescription_count"),
            F.sum(expr("if(covering > 1, until - day, 0)"))
            .cast("int")
            .alias("overlap_days"),
            F.max("gap").alias("gap_days"),
        )
    )
