"""Segment patients by age, care utilization and number of conditions."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, lit, log1p

from wardbook.operators.bookings import active_bookings
from wardbook.operators.diagnoses import filter_catalogued, period_diagnoses
from wardbook.operators.patients import with_age
from wardbook.period import ReportingPeriod
from wardbook.sources.scratch import materialize
from wardbook.sources.tables import ClinicTables

MAX_ITERATIONS = 50
# K-means has converged once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.005

_FEATURE_COLUMNS = ["age", "appointments_count", "diagnosis_count"]


def patient_segments(
    tables: ClinicTables, period: ReportingPeriod, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Assign a zero-based `segment` to each patient with an active booking in the period.

    Patients born after the period's end are excluded. K-means runs on standardized age, log
    booking count and log count of distinct catalogued codes. The raw features are small integers,
    so the model is fitted on their distinct combinations, weighted by patient count.
    """
    patients_df = materialize(_build_patient_features(tables, period))
    points_df = materialize(
        patients_df.groupBy(*_FEATURE_COLUMNS).agg(count("*").alias("weight"))
    )
    if points_df.count() < 2:
        return patients_df.withColumn("segment", lit(0))

    features = _standardized_features(points_df)
    model = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        weightCol="weight",
        predictionCol="segment",
    ).fit(points_df.withColumn("features", features))
    return model.transform(patients_df.withColumn("features", features)).drop(
        "features"
    )


def _build_patient_features(tables: ClinicTables, period: ReportingPeriod) -> DataFrame:
    booking_counts_df = (
        active_bookings(tables, period.start, period.end)
        .groupBy("patient_id")
        .agg(count("*").alias("appointments_count"))
    )
    diagnosis_counts_df = (
        filter_catalogued(period_diagnoses(tables, period), tables.diagnosis_types)
        .groupBy("patient_id")
        .agg(count_distinct("diagnosis_code").alias("diagnosis_count"))
    )
    return (
        with_age(tables.patients.where(col("date_of_birth") <= period.end), period.end)
        .join(booking_counts_df, "patient_id")
        .join(diagnosis_counts_df, "patient_id", "left")
        .select("patient_id", *_FEATURE_COLUMNS)
        .fillna(0, "diagnosis_count")
    )


def _standardized_features(points_df: DataFrame) -> Column:
    """Return the feature vector, scaled to zero mean and unit variance across all patients."""
    features = [col("age"), log1p("appointments_count"), log1p("diagnosis_count")]

    def compute_weighted_means(columns: list[Column]) -> list[float]:
        means = [F.sum(column * col("weight")) / F.sum("weight") for column in columns]
        return list(points_df.agg(*means).first())

    centered = [
        value - mean for value, mean in zip(features, compute_weighted_means(features))
    ]
    variances = compute_weighted_means([value * value for value in centered])
    scaled = [
        value / (variance**0.5 or 1) for value, variance in zip(centered, variances)
    ]
    return array_to_vector(array(*scaled))
