"""Filter bookings and enrich them with columns from related tables.

These joins use no broadcast hints. Each joins a single table whose size Spark knows, so Spark
broadcasts the table if it is small and otherwise shuffles and splits skewed partitions.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wardbook.functions.dates import month_start
from wardbook.functions.labels import INACTIVE_STATUSES, STATUS_ALIASES
from wardbook.operators.relational import recode_values
from wardbook.sources.tables import ClinicTables


def standardize_statuses(statuses_df: DataFrame) -> DataFrame:
    """Map `status_name` aliases to their standard spelling."""
    return recode_values(statuses_df, "status_name", STATUS_ALIASES)


def is_in_date_range(start: date | None = None, end: date | None = None) -> Column:
    """Return whether `appointment_date` is non-null and within the optional inclusive bounds."""
    appointment_date = col("appointment_date")
    condition = appointment_date.isNotNull()
    if start:
        condition &= appointment_date >= start
    if end:
        condition &= appointment_date <= end
    return condition


def with_status_name(
    bookings_df: DataFrame, statuses_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the standardized `status_name`. An inner join drops bookings without a known status."""
    return bookings_df.join(standardize_statuses(statuses_df), "status_id", how)


def filter_by_status(
    bookings_df: DataFrame, statuses_df: DataFrame, *status_names: str
) -> DataFrame:
    """Return bookings with any of the given statuses, adding `status_name`."""
    return with_status_name(bookings_df, statuses_df).where(
        col("status_name").isin(*status_names)
    )


def active(bookings_df: DataFrame, statuses_df: DataFrame) -> DataFrame:
    """Return bookings with a known status other than canceled or no-show."""
    active_statuses_df = standardize_statuses(statuses_df).where(
        ~col("status_name").isin(*INACTIVE_STATUSES)
    )
    return bookings_df.join(active_statuses_df, "status_id", "semi")


def active_bookings(
    tables: ClinicTables, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return active bookings dated within the optional inclusive bounds."""
    return active(
        tables.appointments.where(is_in_date_range(start, end)), tables.statuses
    )


def with_doctor(
    df: DataFrame, staff_df: DataFrame, *columns: str, how: str = "left"
) -> DataFrame:
    """Add the given staff columns by joining on `doctor_id`."""
    doctors_df = staff_df.select(col("staff_id").alias("doctor_id"), *columns)
    return df.join(doctors_df, "doctor_id", how)


def with_clinic(df: DataFrame, tables: ClinicTables) -> DataFrame:
    """Add the doctor's `clinic_id` and `clinic_name`, dropping rows with no matching doctor or clinic."""
    with_clinic_id_df = with_doctor(df, tables.staff, "clinic_id", how="inner")
    return with_clinic_id_df.join(
        tables.clinics.select("clinic_id", "clinic_name"), "clinic_id"
    )


def with_birth_date(
    df: DataFrame, patients_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the patient's `date_of_birth`. An inner join drops rows with no matching patient."""
    return df.join(patients_df.select("patient_id", "date_of_birth"), "patient_id", how)


def born_after_first_booking(
    patients_df: DataFrame, bookings_df: DataFrame
) -> DataFrame:
    """Return the ID and birth date of patients born after the earliest booking date.

    Only these patients can have a booking dated before their birth.
    """
    min_booking_date = bookings_df.agg(F.min("appointment_date")).scalar()
    return patients_df.select("patient_id", "date_of_birth").where(
        col("date_of_birth") > min_booking_date
    )


def with_has_case(bookings_df: DataFrame, cases_df: DataFrame) -> DataFrame:
    """Add `has_case`, true if any case references the booking, regardless of its diagnosis code."""
    case_flags_df = cases_df.groupBy("appointment_id").agg(lit(True).alias("has_case"))
    return bookings_df.join(case_flags_df, "appointment_id", "left").fillna(
        False, "has_case"
    )


def with_month_start(bookings_df: DataFrame) -> DataFrame:
    """Add or overwrite `month_start`, the first day of the booking's month."""
    return bookings_df.withColumn("month_start", month_start("appointment_date"))


def is_before_birth() -> Column:
    """Return whether the booking predates the patient's birth. Requires `date_of_birth`."""
    return col("appointment_date") < col("date_of_birth")
