"""Reports on patient demographics and clinic utilization."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    date_diff,
    desc,
    lit,
    nullifzero,
    struct,
    when,
)

from wardbook.functions.dates import AGE_BANDS, age_in_years, in_age_band
from wardbook.functions.labels import COMPLETED, GENDERS, INACTIVE_STATUSES, NO_SHOW
from wardbook.functions.measures import count_if_nullable
from wardbook.functions.text import to_canonical_value
from wardbook.operators.bookings import is_in_date_range, with_doctor, with_status_name
from wardbook.sources.tables import ClinicTables


def with_age(patients: DataFrame, as_of: date, column: str = "age") -> DataFrame:
    """Return each patient's id, names, birth date and age in completed years on `as_of`."""
    age = age_in_years("date_of_birth", lit(as_of)).alias(column)
    return patients.select(
        "patient_id", "first_name", "last_name", "date_of_birth", age
    )


def patient_ages(patients: DataFrame, today: date) -> DataFrame:
    """Return every patient with their current age, oldest first."""
    return with_age(patients, today).orderBy(desc("age"), "patient_id")


def age_distribution(patients: DataFrame, today: date) -> DataFrame:
    """Return one row with the patient count per age band. The last band includes age 85."""
    return with_age(patients, today).agg(
        *[
            count_if_nullable(in_age_band(col("age"), low, high)).alias(
                f"patients_over_{low}" if high is None else f"patients_{low}_to_{high}"
            )
            for low, high in AGE_BANDS
        ]
    )


def gender_distribution(patients: DataFrame) -> DataFrame:
    """Return one row with the patient count per gender. Unrecognized values are excluded."""
    genders = patients.select(to_canonical_value("gender", GENDERS).alias("gender"))
    return genders.agg(
        *[
            count_if_nullable(col("gender") == gender).alias(f"{gender.lower()}_count")
            for gender in GENDERS
        ]
    )


def patient_visit_summary(tables: ClinicTables, today: date) -> DataFrame:
    """Summarize visits, no-shows, clinics, longest gap, last visit and next booking per patient.

    A visit is a completed booking through today. Bookings are pre-aggregated by patient, day and
    clinic, so the window partition used to find gaps stays small even for a placeholder patient.
    """
    day = col("appointment_date")
    status = col("status_name")
    is_visit = (status == COMPLETED) & (day <= today)
    is_no_show = (status == NO_SHOW) & (day <= today)
    is_upcoming = ~status.isin(*INACTIVE_STATUSES) & (day > today)
    bookings = with_status_name(
        tables.appointments.where(is_in_date_range()), tables.statuses
    ).where(is_visit | is_no_show | is_upcoming)
    visit = struct(day, "appointment_time", "appointment_id", "doctor_id")
    daily_activity = (
        with_doctor(bookings, tables.staff, "clinic_id")
        .groupBy("patient_id", day, when(is_visit, col("clinic_id")).alias("clinic_id"))
        .agg(
            count_if(is_visit).alias("visits"),
            count_if(is_no_show).alias("no_shows"),
            F.max(when(is_visit, visit)).alias("visit"),
        )
    )
    visit_date = col("visit.appointment_date")
    preceding_window = (
        Window.partitionBy("patient_id")
        .orderBy(day)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = (
        daily_activity.withColumn(
            "gap", date_diff(visit_date, F.max(visit_date).over(preceding_window))
        )
        .groupBy("patient_id")
        .agg(
            F.sum("visits").alias("visit_count"),
            F.sum("no_shows").alias("no_show_count"),
            count_distinct("clinic_id").alias("clinic_count"),
            F.max(visit_date).alias("last_visit_date"),
            F.max("visit")["doctor_id"].alias("last_doctor_id"),
            nullifzero(F.max("gap")).alias("longest_gap_days"),
            F.min(when(day > today, day)).alias("next_appointment_date"),
        )
    )
    return (
        tables.patients.select("patient_id")
        .join(summaries, "patient_id", "left")
        .fillna(0, ["visit_count", "no_show_count", "clinic_count"])
    )
