"""Diagnosis reports by code, clinic and patient demographics.

All reports take the output of `period_diagnoses`, the only join between the two largest tables, so
a job that builds several reports can compute it once.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    dense_rank,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    size,
    sort_array,
)

from wardbook.functions.dates import age_band, age_in_years
from wardbook.functions.labels import GENDERS
from wardbook.functions.measures import percentage
from wardbook.functions.text import normalize_diagnosis_code, to_canonical_value
from wardbook.operators.bookings import active_bookings, with_clinic
from wardbook.operators.patients import with_age
from wardbook.period import ReportingPeriod
from wardbook.sources.tables import ClinicTables


def coded_cases(cases: DataFrame) -> DataFrame:
    """Return the `appointment_id` and normalized `diagnosis_code` of each case that has a code."""
    code = normalize_diagnosis_code("diagnosis_code").alias("diagnosis_code")
    return cases.where(isnotnull("diagnosis_code")).select("appointment_id", code)


def filter_catalogued(df: DataFrame, diagnosis_types: DataFrame) -> DataFrame:
    """Keep rows whose `diagnosis_code` is in the catalogue."""
    return df.join(diagnosis_types.select("diagnosis_code"), "diagnosis_code")


def period_diagnoses(tables: ClinicTables, period: ReportingPeriod) -> DataFrame:
    """Return one row per coded case, catalogued or not, on an active booking in the period."""
    bookings = active_bookings(tables, period.start, period.end)
    return (
        coded_cases(tables.cases)
        .join(bookings, "appointment_id")
        .select("patient_id", "doctor_id", "appointment_date", "diagnosis_code")
    )


def with_age_band_and_gender(diagnoses: DataFrame, patients: DataFrame) -> DataFrame:
    """Add `age_band` at the booking date and canonical `gender`, dropping rows missing either."""
    demographics = patients.select(
        "patient_id",
        "date_of_birth",
        to_canonical_value("gender", GENDERS).alias("gender"),
    )
    return (
        diagnoses.join(demographics.dropna(), "patient_id")
        .where(col("date_of_birth") <= col("appointment_date"))
        .withColumn("age", age_in_years("date_of_birth", "appointment_date"))
        .withColumn("age_band", age_band(col("age")))
        .drop("date_of_birth", "age")
    )


def diagnosis_share(diagnoses: DataFrame, tables: ClinicTables) -> DataFrame:
    """Return each catalogued code's count and percentage of catalogued cases, highest first."""
    return _compute_shares(
        diagnoses, tables.diagnosis_types, [], "pct_of_all_diagnoses"
    )


def diagnosis_share_by_clinic(diagnoses: DataFrame, tables: ClinicTables) -> DataFrame:
    """Return each catalogued code's case count and percentage within each clinic, highest first."""
    clinic_diagnoses = with_clinic(diagnoses, tables)
    return _compute_shares(
        clinic_diagnoses, tables.diagnosis_types, ["clinic_name"], "pct_within_clinic"
    )


def patient_conditions(diagnoses: DataFrame, tables: ClinicTables) -> DataFrame:
    """Return each diagnosed patient with `codes`, a sorted array of distinct catalogued codes.

    The array is bounded by the catalogue size, so it stays small however many cases a patient has.
    """
    conditions = (
        filter_catalogued(diagnoses, tables.diagnosis_types)
        .groupBy("patient_id")
        .agg(sort_array(collect_set("diagnosis_code")).alias("codes"))
    )
    return conditions.join(tables.patients, "patient_id")


def multi_condition_patients(diagnoses: DataFrame, tables: ClinicTables) -> DataFrame:
    """Return patients with multiple distinct catalogued codes, with a formatted diagnosis list.

    Rows are range-partitioned before the descriptions are joined, so the long strings are never
    shuffled as long as the catalogue is small enough to broadcast.
    """
    patient_columns = ["patient_id", "first_name", "last_name", "diagnosis_count"]
    sort_order = [desc("diagnosis_count"), "last_name", "first_name", "patient_id"]
    description = coalesce("diagnosis_description", lit(""))
    diagnoses_list = expr("listagg(entry, '; ') WITHIN GROUP (ORDER BY diagnosis_code)")
    return (
        patient_conditions(diagnoses, tables)
        .withColumn("diagnosis_count", size("codes").cast("long"))
        .where(col("diagnosis_count") > 1)
        .repartitionByRange(*sort_order)
        .select(*patient_columns, explode("codes").alias("diagnosis_code"))
        .join(tables.diagnosis_types, "diagnosis_code")
        .withColumn("entry", concat_ws(" - ", "diagnosis_code", description))
        .groupBy(*patient_columns)
        .agg(diagnoses_list.alias("diagnoses_list"))
        .orderBy(*sort_order)
    )


def multi_condition_patients_with_age(
    diagnoses: DataFrame, tables: ClinicTables, period: ReportingPeriod
) -> DataFrame:
    """Return patients with multiple distinct codes, catalogued or not, and age at period end."""
    counts = (
        diagnoses.groupBy("patient_id")
        .agg(count_distinct("diagnosis_code").alias("diagnoses_count"))
        .where(col("diagnoses_count") > 1)
    )
    return (
        with_age(tables.patients, period.end, "patient_age")
        .join(counts, "patient_id")
        .orderBy(desc("diagnoses_count"), desc("patient_age"), "patient_id")
    )


def top_diagnoses_by_age_and_gender(
    diagnoses: DataFrame, tables: ClinicTables, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` catalogued codes per gender and age band at booking, including ties."""
    rank_window = Window.partitionBy("age_band", "gender").orderBy(
        desc("diagnosis_count")
    )
    return (
        filter_catalogued(diagnoses, tables.diagnosis_types)
        .transform(with_age_band_and_gender, tables.patients)
        .groupBy("age_band", "gender", "diagnosis_code")
        .agg(F.count("*").alias("diagnosis_count"))
        .withColumn("diagnosis_rank", dense_rank().over(rank_window))
        .where(col("diagnosis_rank") <= top_n)
    )


def _compute_shares(
    diagnoses: DataFrame,
    diagnosis_types: DataFrame,
    partition_columns: list[str],
    share_column: str,
) -> DataFrame:
    """Compute each catalogued code's case count and percentage within `partition_columns`.

    Cases are aggregated first, so a window partition holds at most one row per catalogue entry.
    """
    count = col("diagnosis_count")
    share = percentage(count, F.sum(count).over(Window.partitionBy(*partition_columns)))
    return (
        diagnoses.groupBy(*partition_columns, "diagnosis_code")
        .agg(F.count("*").alias("diagnosis_count"))
        .join(diagnosis_types, "diagnosis_code")
        .select(*partition_columns, "diagnosis_code", "diagnosis_description", count)
        .withColumn(share_column, share)
        .orderBy(*partition_columns, count.desc(), "diagnosis_code")
    )
