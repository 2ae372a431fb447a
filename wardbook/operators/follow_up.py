"""Reports on follow-up after missed visits and on monthly patient retention."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    col,
    collect_list,
    collect_set,
    date_diff,
    explode,
    lit,
    map_from_entries,
    months_between,
    sequence,
    struct,
    when,
    zeroifnull,
)

from wardbook.functions.dates import month_start
from wardbook.functions.labels import COMPLETED, INACTIVE_STATUSES
from wardbook.functions.measures import percentage
from wardbook.operators.bookings import (
    is_in_date_range,
    filter_by_status,
    with_clinic,
    with_status_name,
)
from wardbook.operators.relational import join_skewed_to_aggregate
from wardbook.sources.tables import ClinicTables


def missed_visit_follow_up(tables: ClinicTables, today: date) -> DataFrame:
    """Return each canceled or missed booking through today with the patient's follow-up booking.

    The follow-up is the first booking on a later date that is either completed by today or active
    and in the future. `follow_up` is `seen` or `booked` respectively, or `lost` if there is none.
    Bookings are pre-aggregated to one row per patient and day to bound the window partition size.
    """
    day = col("appointment_date")
    status = col("status_name")
    is_missed = (day <= today) & status.isin(*INACTIVE_STATUSES)
    is_contact = when(day <= today, status == COMPLETED).otherwise(
        ~status.isin(*INACTIVE_STATUSES)
    )
    bookings = with_status_name(
        tables.appointments.where(is_in_date_range()), tables.statuses
    )
    contact = when(is_contact, struct(day, "appointment_time", "appointment_id"))
    later_days_window = (
        Window.partitionBy("patient_id")
        .orderBy(day.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    patient_day_keys = ["patient_id", "appointment_date"]
    next_contacts = (
        bookings.where(is_missed | is_contact)
        .groupBy(*patient_day_keys)
        .agg(F.min(contact).alias("contact"), bool_or(is_missed).alias("missed"))
        .withColumn("next", F.min("contact").over(later_days_window))
        .where("missed")
        .join(tables.patients, "patient_id", "semi")
        .select(*patient_day_keys, "next")
    )
    next_date = col("next.appointment_date")
    outcome = (
        when(next_date <= today, "seen")
        .when(next_date > today, "booked")
        .otherwise("lost")
    )
    return join_skewed_to_aggregate(
        bookings.where(is_missed), next_contacts, patient_day_keys, "inner"
    ).select(
        "appointment_id",
        *patient_day_keys,
        col("next.appointment_id").alias("next_appointment_id"),
        date_diff(next_date, day).alias("days_to_next"),
        outcome.alias("follow_up"),
    )


def call_back_list(follow_ups: DataFrame, patients: DataFrame) -> DataFrame:
    """Return the contact details and `latest_lost_date` of each patient lost to follow-up."""
    lost_patients = (
        follow_ups.where(col("follow_up") == "lost")
        .groupBy("patient_id")
        .agg(F.max("appointment_date").alias("latest_lost_date"))
    )
    contact_details = patients.select(
        "patient_id", "first_name", "last_name", "contact_number", "email"
    )
    return contact_details.join(lost_patients, "patient_id")


def patient_retention_cohorts(tables: ClinicTables, end_date: date) -> DataFrame:
    """Compute monthly retention for patient cohorts, defined by clinic and month of first visit.

    Visits are completed bookings through `end_date`. Clinics with the same name are combined.
    """
    visits = filter_by_status(
        tables.appointments.where(is_in_date_range(end=end_date)),
        tables.statuses,
        COMPLETED,
    )
    cohort_keys = ["clinic_name", "cohort_month"]
    cohort_counts = (
        with_clinic(visits, tables)
        .groupBy("clinic_name", "patient_id")
        .agg(collect_set(month_start("appointment_date")).alias("months"))
        .join(tables.patients, "patient_id", "semi")
        .select(
            "clinic_name", array_min("months").alias("cohort_month"), explode("months")
        )
        .groupBy(*cohort_keys, _months_since_cohort(col("col")).alias("months_since"))
        .count()
        .groupBy(*cohort_keys)
        .agg(
            map_from_entries(collect_list(struct("months_since", "count"))).alias(
                "seen"
            )
        )
    )
    month_offsets = sequence(lit(0), _months_since_cohort(month_start(lit(end_date))))
    cohort_size = col("seen")[0]
    retained_count = zeroifnull(col("seen")[col("months_since")])
    return cohort_counts.select(
        "*", explode(month_offsets).alias("months_since")
    ).select(
        *cohort_keys,
        "months_since",
        cohort_size.alias("cohort_size"),
        retained_count.alias("patients_seen"),
        percentage(retained_count, cohort_size).alias("retention_pct"),
    )


def _months_since_cohort(month: Column) -> Column:
    return months_between(month, "cohort_month").cast("int")
