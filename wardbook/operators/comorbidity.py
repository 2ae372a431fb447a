"""Find conditions that co-occur in the same patients.

Both operators take the output of `patient_conditions` and first aggregate patients with identical
code sets into one weighted row.
"""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    zeroifnull,
)

from wardbook.operators.relational import union_all
from wardbook.sources.scratch import materialize

# Pair counting is split across tasks for patients with more conditions than this.
CODES_PER_STRIPE = 64


def diagnosis_pairs(conditions: DataFrame) -> DataFrame:
    """Return each pair of codes that co-occurs in a patient, with its `lift` over independence.

    Pairs are aggregated map-side, so each task shuffles only one count per pair of catalogue
    entries.
    """
    code_sets, total_patients = _count_code_sets(conditions)
    num_codes = size("codes")
    stripes = (
        code_sets.where(num_codes > 1)
        .withColumn(
            "start", explode(sequence(lit(1), num_codes, lit(CODES_PER_STRIPE)))
        )
        .select(F.slice("codes", col("start"), num_codes).alias("codes"), "patients")
        .hint("rebalance")
    )
    left_codes = posexplode(F.slice("codes", 1, CODES_PER_STRIPE)).alias(
        "index", "code_a"
    )
    pair_counts = (
        stripes.select("*", left_codes)
        .withColumn("code_b", explode(F.slice("codes", col("index") + 2, num_codes)))
        .groupBy("code_a", "code_b")
        .agg(F.sum("patients").alias("patients_both"))
    )
    code_counts = (
        code_sets.select(explode("codes").alias("code"), "patients")
        .groupBy("code")
        .agg(F.sum("patients"))
    )
    marginal_product = col("patients_a").cast("double") * col("patients_b")
    lift = col("patients_both").cast("double") * total_patients / marginal_product
    return (
        pair_counts.join(code_counts.toDF("code_a", "patients_a"), "code_a")
        .join(code_counts.toDF("code_b", "patients_b"), "code_b")
        .select(
            "code_a",
            "code_b",
            "patients_both",
            "patients_a",
            "patients_b",
            lift.alias("lift"),
        )
    )


def frequent_diagnosis_sets(
    conditions: DataFrame,
    min_patients: int = 10,
    min_share: Fraction = Fraction(1, 100),
) -> DataFrame:
    """Return itemsets of two or more codes whose support meets `min_patients` and `min_share`.

    Infrequent codes are pruned first. Each iteration then extends only the frequent itemsets by
    one code. It scans the previous iteration's output and aggregates counts map-side, so unlike
    FP-growth, no single task has to hold all patients who share a code.
    """
    code_sets, total_patients = _count_code_sets(conditions)
    min_support = max(min_patients, ceil(total_patients * min_share))
    prefixes = _drop_infrequent_codes(code_sets, min_support).select(
        array().cast("array<string>").alias("chosen"), "codes", "patients"
    )
    frequent_itemsets = []
    while not frequent_itemsets or not prefixes.isEmpty():
        candidates = prefixes.select(
            "*", posexplode("codes").alias("index", "code")
        ).withColumn("chosen", array_append("chosen", col("code")))
        counts = candidates.groupBy("chosen").agg(
            F.sum("patients").alias("patient_count")
        )
        frequent_itemsets.append(
            materialize(counts.where(col("patient_count") >= min_support))
        )
        remaining_codes = F.slice("codes", col("index") + 2, size("codes"))
        prefixes = materialize(
            candidates.where(col("index") + 1 < size("codes"))
            .join(frequent_itemsets[-1], "chosen", "semi")
            .select("chosen", remaining_codes.alias("codes"), "patients")
        )
    return (
        union_all(frequent_itemsets)
        .where(size("chosen") > 1)
        .select(
            array_join("chosen", "; ").alias("codes"),
            size("chosen").alias("set_size"),
            "patient_count",
        )
    )


def _drop_infrequent_codes(code_sets: DataFrame, min_support: int) -> DataFrame:
    """Remove codes below `min_support` and re-aggregate the code sets that become identical."""
    exploded = code_sets.select("*", explode("codes").alias("code"))
    counts = exploded.groupBy("code").agg(F.sum("patients").alias("holders"))
    frequent_codes = materialize(counts.where(col("holders") >= min_support))
    return materialize(
        exploded.where(size("codes") > 1)
        .join(frequent_codes, "code", "semi")
        .groupBy("codes", "patients")
        .agg(sort_array(collect_list("code")).alias("kept"))
        .where(size("kept") > 1)
        .groupBy(col("kept").alias("codes"))
        .agg(F.sum("patients").alias("patients"))
    )


def _count_code_sets(conditions: DataFrame) -> tuple[DataFrame, int]:
    """Return the `patients` count for each distinct `codes` array, and the total patient count."""
    code_sets = materialize(
        conditions.groupBy("codes").agg(count("*").alias("patients"))
    )
    return code_sets, code_sets.agg(zeroifnull(F.sum("patients"))).first()[0]
