"""Approximate aggregations. Every row is scanned, but only fixed-size sketches are shuffled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    date_diff,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    year,
)

from wardbook.operators.bookings import (
    active_bookings,
    with_birth_date,
    with_clinic,
    with_month_start,
)
from wardbook.operators.diagnoses import filter_catalogued
from wardbook.period import ReportingPeriod
from wardbook.sources.tables import ClinicTables

# Relative standard error of a monthly distinct count.
MONTHLY_RELATIVE_ERROR = 0.015
# Stored HLL sketches have 2^14 registers: 16 kB at most, for a relative standard error of 0.8%.
SKETCH_PRECISION = 14
# Percentiles have a relative rank error of at most 1/1000.
PERCENTILE_ACCURACY = 1000
AGE_PERCENTILES = (25, 50, 75, 90)
# This many counters keep the error in a code's estimated share below 0.04 percentage points.
TRACKED_CODES = 10_000
SHARE_MARGIN_PCT = 0.05


def monthly_unique_patients(tables: ClinicTables, period: ReportingPeriod) -> DataFrame:
    """Estimate distinct patients with an active booking per clinic and month, through yesterday.

    The estimate depends only on the set of patients, not on row order or duplicates.
    """
    approx_patient_count = approx_count_distinct("patient_id", MONTHLY_RELATIVE_ERROR)
    return (
        _bookings_to_date(tables, period)
        .groupBy("clinic_name", "month_start")
        .agg(approx_patient_count.alias("approx_unique_patients"))
    )


def monthly_patient_sketches(
    tables: ClinicTables, period: ReportingPeriod
) -> DataFrame:
    """Return the active booking count and a mergeable patient HLL sketch per clinic and month."""
    return (
        _bookings_to_date(tables, period)
        .groupBy("clinic_name", "month_start")
        .agg(
            count("*").alias("total_appointments"),
            hll_sketch_agg("patient_id", SKETCH_PRECISION).alias("patient_sketch"),
        )
    )


def roll_up_patient_sketches(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches per clinic and year, per clinic, per year and into a grand total."""
    approx_patient_count = hll_sketch_estimate(hll_union_agg("patient_sketch"))
    return (
        sketches.withColumn("visit_year", year("month_start"))
        .cube("clinic_name", "visit_year")
        .agg(
            F.sum("total_appointments").alias("total_appointments"),
            approx_patient_count.alias("approx_unique_patients"),
        )
    )


def visit_age_percentiles(tables: ClinicTables, period: ReportingPeriod) -> DataFrame:
    """Estimate percentiles of patient age in days at active bookings, per clinic."""
    bookings = with_birth_date(
        active_bookings(tables, period.start, period.end), tables.patients
    )
    age_days = date_diff("appointment_date", "date_of_birth")
    quantiles = [percentile / 100 for percentile in AGE_PERCENTILES]
    return (
        with_clinic(bookings.where(age_days >= 0), tables)
        .groupBy("clinic_name")
        .agg(
            count("*").alias("visit_count"),
            percentile_approx(age_days, quantiles, PERCENTILE_ACCURACY).alias("ages"),
        )
        .withColumns(
            {
                f"age_days_p{percentile}": col("ages")[i]
                for i, percentile in enumerate(AGE_PERCENTILES)
            }
        )
        .drop("ages")
    )


def frequent_diagnoses(
    diagnoses: DataFrame, tables: ClinicTables, min_pct: float = 1.0
) -> DataFrame:
    """Return catalogued codes with at least `min_pct` percent of cases, and their estimated shares.

    Codes just below the threshold may be included, to avoid false negatives.
    """
    top_codes = expr(f"approx_top_k(diagnosis_code, {TRACKED_CODES}, {TRACKED_CODES})")
    return (
        filter_catalogued(diagnoses, tables.diagnosis_types)
        .agg(top_codes.alias("commonest"), count("*").alias("total"))
        .select(inline("commonest"), "total")
        .select(
            col("item").alias("diagnosis_code"),
            (100 * col("count") / col("total")).alias("approx_pct"),
        )
        .where(col("approx_pct") >= min_pct - SHARE_MARGIN_PCT)
    )


def _bookings_to_date(tables: ClinicTables, period: ReportingPeriod) -> DataFrame:
    return with_clinic(
        with_month_start(active_bookings(tables, end=period.yesterday)), tables
    )
