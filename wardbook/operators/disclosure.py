"""Aggregate diagnoses for external release, with a minimum group size against re-identification."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wardbook.functions.dates import month_start
from wardbook.operators.bookings import with_clinic
from wardbook.operators.diagnoses import filter_catalogued, with_age_band_and_gender
from wardbook.sources.scratch import materialize
from wardbook.sources.tables import ClinicTables

MIN_PATIENTS = 5
# Grouping columns, dropped from last to first during generalization. The first is never dropped.
QUASI_IDENTIFIERS = (
    "diagnosis_code",
    "age_band",
    "gender",
    "clinic_name",
    "month_start",
)


class DisclosureResult(NamedTuple):
    """The releasable `groups`, with the total and withheld case counts."""

    groups: DataFrame
    total_cases: int
    withheld_cases: int


def cases_with_quasi_identifiers(
    diagnoses: DataFrame, tables: ClinicTables
) -> DataFrame:
    """Return `patient_id` and `QUASI_IDENTIFIERS` for `period_diagnoses` rows with all known."""
    clinic_diagnoses = with_clinic(
        filter_catalogued(diagnoses, tables.diagnosis_types), tables
    )
    with_month = clinic_diagnoses.withColumn(
        "month_start", month_start("appointment_date")
    )
    return with_age_band_and_gender(with_month, tables.patients).select(
        "patient_id", *QUASI_IDENTIFIERS
    )


def coarsen_small_groups(
    cases: DataFrame, min_patients: int = MIN_PATIENTS
) -> DisclosureResult:
    """Assign each case to the most granular group with at least `min_patients` distinct patients.

    Level 0 groups by all `QUASI_IDENTIFIERS`. Cases in undersized groups move to the next `level`,
    where they are regrouped among themselves with one more column dropped (null in the output).
    Cases remaining after the last level are withheld. Each group has a `diagnosis_count` and a
    `patient_count`.
    """
    count = F.sum("diagnosis_count").alias("diagnosis_count")
    remaining = cases.withColumn("diagnosis_count", lit(1))
    groups = None
    for level in range(len(QUASI_IDENTIFIERS)):
        group_columns = list(QUASI_IDENTIFIERS[: len(QUASI_IDENTIFIERS) - level])
        per_patient = materialize(
            remaining.groupBy(*group_columns, "patient_id").agg(count)
        )
        releasable = materialize(
            per_patient.groupBy(lit(level).alias("level"), *group_columns)
            .agg(count, F.count("*").alias("patient_count"))
            .where(col("patient_count") >= min_patients)
        )
        if level == 0:
            groups = releasable
            total = _total_cases(per_patient)
        else:
            groups = groups.unionByName(releasable, allowMissingColumns=True)
        remaining = per_patient.join(releasable, group_columns, "anti")
    return DisclosureResult(groups, total, _total_cases(remaining))


def verify_disclosure(
    disclosure: DisclosureResult, min_patients: int = MIN_PATIENTS
) -> None:
    """Raise if any group is undersized, or released and withheld cases do not sum to the total."""
    if undersized_count := disclosure.groups.where(
        col("patient_count") < min_patients
    ).count():
        raise ValueError(
            f"{undersized_count} groups have fewer than {min_patients} patients"
        )
    if (
        _total_cases(disclosure.groups) + disclosure.withheld_cases
        != disclosure.total_cases
    ):
        raise ValueError(
            "The released and the withheld cases do not add up to all cases"
        )


def _total_cases(counts: DataFrame) -> int:
    return counts.agg(F.sum("diagnosis_count")).first()[0] or 0
