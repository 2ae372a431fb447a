"""Denormalized table with one row per booking, for dashboards and ad hoc queries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    array_size,
    collect_set,
    count,
    sort_array,
    when,
    zeroifnull,
)

from wardbook.functions.dates import age_in_years
from wardbook.functions.labels import GENDERS
from wardbook.functions.text import normalize_diagnosis_code, to_canonical_value
from wardbook.operators.bookings import (
    is_before_birth,
    with_doctor,
    with_status_name,
    with_month_start,
)
from wardbook.operators.slots import SLOT_KEY
from wardbook.sources.tables import ClinicTables


def reporting_table(tables: ClinicTables) -> DataFrame:
    """Return every booking with its clinic, doctor, status, patient, diagnoses and prescriptions.

    Null or unmatched foreign keys produce nulls. Cases and prescriptions are aggregated together
    to one row per booking, whose set of codes is bounded by the size of the diagnosis catalogue.
    """
    valid_cases = tables.cases.select(
        "appointment_id",
        normalize_diagnosis_code("diagnosis_code").alias("diagnosis_code"),
    ).join(tables.diagnosis_types, "diagnosis_code", "semi")
    clinical_summary = (
        valid_cases.unionByName(tables.prescriptions, allowMissingColumns=True)
        .groupBy("appointment_id")
        .agg(
            sort_array(collect_set("diagnosis_code")).alias("codes"),
            count("prescription_id").alias("prescription_count"),
        )
    )
    patients = tables.patients.select(
        "patient_id",
        "date_of_birth",
        to_canonical_value("gender", GENDERS).alias("gender"),
    )
    # Join the narrow tables first so that names and codes pass through the fewest shuffles.
    bookings = tables.appointments.join(patients, "patient_id", "left")
    bookings = with_doctor(bookings, tables.staff, "specialization", "clinic_id")
    bookings = with_status_name(
        bookings.join(clinical_summary, "appointment_id", "left"),
        tables.statuses,
        "left",
    )
    bookings = bookings.join(
        tables.clinics.select("clinic_id", "clinic_name"), "clinic_id", "left"
    )
    age = when(~is_before_birth(), age_in_years("date_of_birth", "appointment_date"))
    code_count = zeroifnull(array_size("codes")).cast("long")
    return with_month_start(bookings).select(
        *("appointment_id", "patient_id", "doctor_id", *SLOT_KEY, "month_start"),
        *("specialization", "clinic_id", "clinic_name", "status_name", "gender"),
        age.alias("patient_age"),
        code_count.alias("diagnosis_count"),
        when(code_count > 0, array_join("codes", "; ")).alias("diagnosis_codes"),
        zeroifnull("prescription_count").alias("prescription_count"),
    )
