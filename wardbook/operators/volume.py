"""Booking volume and outcome reports by clinic and doctor.

A booking belongs to its doctor's clinic. Reports by `clinic_name` merge clinics that share a name.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    dense_rank,
    desc,
    explode,
    isnull,
    lag,
    lit,
    sequence,
    when,
    zeroifnull,
)

from wardbook.functions.labels import COMPLETED, INACTIVE_STATUSES, outcome_buckets
from wardbook.functions.measures import percentage
from wardbook.operators.bookings import (
    active_bookings,
    is_in_date_range,
    filter_by_status,
    with_clinic,
    with_doctor,
    with_status_name,
    with_month_start,
)
from wardbook.operators.relational import join_skewed_to_aggregate
from wardbook.period import ReportingPeriod
from wardbook.sources.tables import ClinicTables

DAYS_PER_WEEK = 7


def completed_by_clinic(tables: ClinicTables) -> DataFrame:
    """Count all-time completed bookings per `clinic_id`, including clinics with none."""
    completed = filter_by_status(tables.appointments, tables.statuses, COMPLETED)
    per_clinic = (
        with_doctor(
            completed.groupBy("doctor_id").count(),
            tables.staff,
            "clinic_id",
            how="inner",
        )
        .groupBy("clinic_id")
        .agg(F.sum("count").alias("total_completed_appointments"))
    )
    return (
        tables.clinics.select("clinic_id", "clinic_name")
        .join(per_clinic, "clinic_id", "left")
        .fillna(0, "total_completed_appointments")
        .orderBy("clinic_name", "clinic_id")
    )


def monthly_volume_by_clinic(
    tables: ClinicTables, period: ReportingPeriod
) -> DataFrame:
    """Count active bookings per clinic and month in the period.

    A month with only inactive bookings has a count of 0. A clinic with no staff, or with a doctor
    who has no bookings in the period, also gets one row with a null month.
    """
    period_bookings = tables.appointments.where(
        is_in_date_range(period.start, period.end)
    )
    per_doctor = (
        with_status_name(with_month_start(period_bookings), tables.statuses, "left")
        .groupBy(col("doctor_id").alias("staff_id"), "month_start")
        .agg(count_if(~col("status_name").isin(*INACTIVE_STATUSES)).alias("active"))
    )
    per_clinic = (
        tables.staff.join(per_doctor, "staff_id", "left")
        .groupBy("clinic_id", "month_start")
        .agg(F.sum("active").alias("active"))
    )
    return (
        tables.clinics.join(per_clinic, "clinic_id", "left")
        .groupBy("clinic_name", "month_start")
        .agg(zeroifnull(F.sum("active")).alias("appointments_count"))
        .orderBy("clinic_name", "month_start")
    )


def count_outcomes(
    bookings: DataFrame, tables: ClinicTables, weight: Column, *extra_group_keys: str
) -> DataFrame:
    """Sum `weight` per clinic, in total and by outcome, over bookings with a known status."""
    buckets = {"total_appointments": lit(True), **outcome_buckets(col("status_name"))}
    per_doctor = (
        with_status_name(bookings, tables.statuses)
        .groupBy("doctor_id", *extra_group_keys)
        .agg(
            *[
                F.sum(when(condition, weight).otherwise(0)).alias(name)
                for name, condition in buckets.items()
            ]
        )
    )
    return (
        with_clinic(per_doctor, tables)
        .groupBy("clinic_name", *extra_group_keys)
        .agg(*[F.sum(name).alias(name) for name in buckets])
    )


def outcomes_by_clinic(tables: ClinicTables, period: ReportingPeriod) -> DataFrame:
    """Count bookings per clinic and outcome through today.

    A status that maps to no outcome counts only toward the total.
    """
    bookings_to_date = tables.appointments.where(is_in_date_range(end=period.today))
    return count_outcomes(bookings_to_date, tables, lit(1)).orderBy("clinic_name")


def outcome_rates_rollup(tables: ClinicTables, period: ReportingPeriod) -> DataFrame:
    """Roll up outcome percentages through today at each `level`: month, clinic and network."""
    bookings_to_date = with_month_start(
        tables.appointments.where(is_in_date_range(end=period.today))
    )
    total = F.sum("total_appointments")
    rates = [
        percentage(F.sum(f"{outcome}_count"), total).alias(f"{outcome}_pct")
        for outcome in ("canceled", "no_show", "completed")
    ]
    level = (
        when(isnull("clinic_name"), "network")
        .when(isnull("month_start"), "clinic")
        .otherwise("month")
    )
    return (
        count_outcomes(bookings_to_date, tables, lit(1), "month_start")
        .rollup("clinic_name", "month_start")
        .agg(total.alias("total_appointments"), *rates)
        .select(level.alias("level"), "*")
    )


def patient_volume_by_clinic(
    tables: ClinicTables, period: ReportingPeriod
) -> DataFrame:
    """Count active bookings and exact distinct patients for every clinic, through yesterday."""
    counts = (
        with_clinic(active_bookings(tables, end=period.yesterday), tables)
        .groupBy("clinic_name")
        .agg(
            count("*").alias("total_appointments"),
            count_distinct("patient_id").alias("unique_patients"),
        )
    )
    return (
        distinct_clinic_names(tables)
        .join(counts, "clinic_name", "left")
        .fillna(0)
        .orderBy(desc("total_appointments"), "clinic_name")
    )


def monthly_unique_patients(tables: ClinicTables, period: ReportingPeriod) -> DataFrame:
    """Count exact distinct patients with active bookings per clinic and month through yesterday."""
    return (
        with_clinic(
            with_month_start(active_bookings(tables, end=period.yesterday)), tables
        )
        .groupBy("clinic_name", "month_start")
        .agg(count_distinct("patient_id").alias("unique_patients"))
        .orderBy("clinic_name", "month_start")
    )


def daily_counts(tables: ClinicTables, start: date | None, end: date) -> DataFrame:
    """Count active bookings per clinic and day, omitting days with none."""
    return (
        with_clinic(active_bookings(tables, start, end), tables)
        .groupBy("clinic_name", "appointment_date")
        .agg(count("*").alias("total_appointments"))
    )


def daily_volume_by_clinic(tables: ClinicTables, period: ReportingPeriod) -> DataFrame:
    """Count active bookings per clinic and day in the period, omitting days with none."""
    return daily_counts(tables, period.start, period.end).orderBy(
        "clinic_name", "appointment_date"
    )


def daily_volume_trend(tables: ClinicTables, period: ReportingPeriod) -> DataFrame:
    """Return daily active bookings per clinic, with a 7-day average and week-over-week change.

    Missing days are filled with 0. Windows at the start of the period include the preceding week.
    """
    lookback_start = period.start - timedelta(days=DAYS_PER_WEEK)
    clinic_window = Window.partitionBy("clinic_name").orderBy("appointment_date")
    total = col("total_appointments")
    return (
        build_clinic_date_spine(tables, "appointment_date", lookback_start, period.end)
        .join(
            daily_counts(tables, lookback_start, period.end),
            ["clinic_name", "appointment_date"],
            "left",
        )
        .fillna(0)
        .withColumns(
            {
                "avg_7_days": F.sum(total).over(
                    clinic_window.rowsBetween(1 - DAYS_PER_WEEK, 0)
                )
                / DAYS_PER_WEEK,
                "change_from_last_week": total
                - lag(total, DAYS_PER_WEEK).over(clinic_window),
            }
        )
        .where(is_in_date_range(period.start))
    )


def busiest_doctors(
    tables: ClinicTables, period: ReportingPeriod, top_n: int = 5
) -> DataFrame:
    """Return the doctors whose active booking count is among the `top_n` highest distinct counts.

    Ties can produce far more than `top_n` rows, so only the distinct counts are ranked, which
    avoids ranking all doctors in a single task.
    """
    doctor_counts = _count_bookings_by_doctor(tables, period).withColumnRenamed(
        "doctor_id", "staff_id"
    )
    doctors = tables.staff.join(doctor_counts, "staff_id")
    top_counts = (
        doctors.select("appointments_count")
        .distinct()
        .orderBy(desc("appointments_count"))
        .limit(top_n)
    )
    return (
        doctors.join(broadcast(top_counts), "appointments_count", "semi")
        .select(
            "staff_id",
            "first_name",
            "last_name",
            "specialization",
            "appointments_count",
        )
        .orderBy(desc("appointments_count"), "last_name", "first_name", "staff_id")
    )


def busiest_doctors_by_clinic(
    tables: ClinicTables, period: ReportingPeriod, top_n: int = 5
) -> DataFrame:
    """Return each clinic's busiest doctors, including ties, and their share of its active bookings.

    Only distinct counts are ranked, so window partitions stay small even for large clinics.
    """
    doctors = with_clinic(_count_bookings_by_doctor(tables, period), tables)
    join_keys = ["clinic_name", "appointments_count"]
    clinic_window = Window.partitionBy("clinic_name")
    booking_count = col("appointments_count")
    clinic_total = F.sum(booking_count * col("count")).over(clinic_window)
    top_counts = (
        doctors.groupBy(*join_keys)
        .count()
        .withColumn("pct_within_clinic", percentage(booking_count, clinic_total))
        .withColumn(
            "clinic_rank",
            dense_rank().over(clinic_window.orderBy(booking_count.desc())),
        )
        .where(col("clinic_rank") <= top_n)
    )
    return join_skewed_to_aggregate(doctors, top_counts, join_keys, "inner").select(
        "clinic_name",
        col("doctor_id").alias("staff_id"),
        "appointments_count",
        "clinic_rank",
        "pct_within_clinic",
    )


def distinct_clinic_names(tables: ClinicTables) -> DataFrame:
    """Return the distinct `clinic_name` values."""
    return tables.clinics.select("clinic_name").distinct()


def build_clinic_date_spine(
    tables: ClinicTables, date_column: str, start: date, end: date
) -> DataFrame:
    """Return one row per `clinic_name` and date (`date_column`) from `start` to `end` inclusive."""
    dates = explode(sequence(lit(start), lit(end)))
    return distinct_clinic_names(tables).withColumn(date_column, dates)


def _count_bookings_by_doctor(
    tables: ClinicTables, period: ReportingPeriod
) -> DataFrame:
    bookings = active_bookings(tables, period.start, period.end)
    return bookings.groupBy("doctor_id").agg(count("*").alias("appointments_count"))
