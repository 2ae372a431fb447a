"""Suggest the most likely diagnosis code for completed visits."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, struct, zeroifnull

from wardbook.functions.labels import COMPLETED
from wardbook.operators.bookings import (
    is_in_date_range,
    filter_by_status,
    with_doctor,
    with_has_case,
)
from wardbook.operators.diagnoses import filter_catalogued, coded_cases
from wardbook.operators.relational import join_skewed_to_aggregate
from wardbook.sources.scratch import materialize
from wardbook.sources.tables import ClinicTables

# Prior strength of a specialization's code distribution, measured in the patient's own cases.
# A short patient history is mostly noise, so only a long one should outweigh the prior.
PRIOR_CASES = 100

_CONTEXT_KEYS = ["patient_id", "specialization"]


def suggest_diagnoses(tables: ClinicTables, cutoff: date) -> DataFrame:
    """Return a `suggested_code` for manual review for each completed visit without a case.

    Diagnosed visits on or after `cutoff` are also scored, with `is_missing` false, as a holdout
    set for measuring the hit rate. Training uses only catalogued codes from before the cutoff.

    A code's score is the patient's case count for it, plus `PRIOR_CASES` times its share of the
    cases in the doctor's specialization. The top code is therefore either in the patient's history
    or the specialization's most frequent one, so no other candidates need to be scored.
    """
    completed_df = filter_by_status(tables.appointments, tables.statuses, COMPLETED)
    visits_df = with_doctor(completed_df, tables.staff, "specialization").fillna(
        "", "specialization"
    )
    code_counts_df = materialize(
        filter_catalogued(coded_cases(tables.cases), tables.diagnosis_types)
        .join(visits_df.where(col("appointment_date") < cutoff), "appointment_id")
        .groupBy("patient_id", "specialization", "diagnosis_code")
        .count()
    )
    targets_df = materialize(
        with_has_case(visits_df, tables.cases)
        .withColumn("is_missing", ~col("has_case"))
        .where(col("is_missing") | is_in_date_range(cutoff))
        .select("appointment_id", "is_missing", *_CONTEXT_KEYS)
    )
    priors_df = materialize(_compute_priors(code_counts_df))
    top_prior_df = priors_df.groupBy("specialization").agg(
        _top_scoring_code(col("prior")).alias("usual")
    )
    scored_df = join_skewed_to_aggregate(
        targets_df,
        _best_codes_from_history(targets_df, code_counts_df, priors_df),
        _CONTEXT_KEYS,
        "left",
    )
    scored_df = join_skewed_to_aggregate(
        scored_df, top_prior_df, ["specialization"], "left"
    )
    suggested_code = coalesce(
        least("personal", "usual")["diagnosis_code"], _most_common_code(priors_df)
    )
    return scored_df.select(
        "appointment_id", "is_missing", suggested_code.alias("suggested_code")
    )


def _compute_priors(code_counts_df: DataFrame) -> DataFrame:
    """Compute the case `count` and `prior` score per specialization and code."""
    case_count = F.sum("count")
    share = case_count / F.sum(case_count).over(Window.partitionBy("specialization"))
    return code_counts_df.groupBy("specialization", "diagnosis_code").agg(
        case_count.alias("count"), (PRIOR_CASES * share).alias("prior")
    )


def _best_codes_from_history(
    targets_df: DataFrame, code_counts_df: DataFrame, priors_df: DataFrame
) -> DataFrame:
    """Return the patient's top-scoring past code for each target patient and specialization."""
    patient_codes_df = code_counts_df.groupBy("patient_id", "diagnosis_code").agg(
        F.sum("count").alias("count")
    )
    return (
        targets_df.select(*_CONTEXT_KEYS)
        .distinct()
        .join(patient_codes_df, "patient_id")
        .join(priors_df.drop("count"), ["specialization", "diagnosis_code"], "left")
        .groupBy(*_CONTEXT_KEYS)
        .agg(_top_scoring_code(col("count") + zeroifnull("prior")).alias("personal"))
    )


def _most_common_code(priors_df: DataFrame) -> Column:
    """Return the most frequent code, the fallback when patient and specialization have no history."""
    totals_df = priors_df.groupBy("diagnosis_code").agg(F.sum("count").alias("count"))
    return totals_df.agg(_top_scoring_code(col("count"))["diagnosis_code"]).scalar()


def _top_scoring_code(score: Column) -> Column:
    """Aggregate to the top-scoring code, as a struct that sorts best first. The lowest code wins ties."""
    return F.min(struct((-score).alias("shortfall"), "diagnosis_code"))
