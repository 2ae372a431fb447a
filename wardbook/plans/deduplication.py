"""Jobs that detect, merge and remove duplicate records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardbook.functions.text import normalize_text
from wardbook.operators import consolidation, duplicates
from wardbook.operators.relational import join_skewed_to_aggregate, union_all
from wardbook.period import DEFAULT_PERIOD, ReportingPeriod
from wardbook.sources.schema import (
    APPOINTMENTS,
    CASES,
    PATIENTS,
    PRESCRIPTIONS,
    TableSpec,
)
from wardbook.sources.scratch import materialize, scratch_scope
from wardbook.sources.tables import DataDir, open_tables, read_table
from wardbook.sources.warehouse import Transaction, open_output_warehouse

# The front desk books unregistered people under a placeholder patient with this last name.
PLACEHOLDER_LAST_NAME = "walk-in"


def duplicate_patient_groups(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Group patient records transitively by matching email, or matching name and birth date."""
    return duplicates.duplicate_patient_groups(read_table(spark, data_dir, "patients"))


def match_similar_patients(
    spark: SparkSession, data_dir: DataDir, *, min_score: float = 0.5
) -> DataFrame:
    """Score likely duplicate patient pairs using fuzzy matching to allow for typos and changes.

    Records are paired with representative records, and each pair is labeled with its match group.
    """
    patients = read_table(spark, data_dir, "patients")
    return duplicates.with_match_groups(
        duplicates.match_similar_patients(patients, min_score)
    )


@scratch_scope()
def merge_duplicate_patients(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    output_dir: str | None = None,
    period: ReportingPeriod = DEFAULT_PERIOD,
) -> DataFrame:
    """Merge each duplicate group into one master record so that reports count each person once.

    Writes the merged `patients`, the `appointments` with remapped patient ids, and
    `replaced_patients`, which maps each removed id to its master id. Groups that appear to contain
    several people, such as a family sharing an email, are written to `groups_for_review` instead
    of being merged. Returns the merged patients with their `registrations` count.
    """
    tables = open_tables(spark, data_dir)
    master_key = "master_patient_id"
    groups = duplicates.duplicate_patient_groups(tables.patients).where(
        col("group_size") > 1
    )
    members = materialize(tables.patients.join(groups, "patient_id"))
    conflicts_df = duplicates.conflicting_groups(members, period.today)
    duplicates_df = members.where(col("patient_id") != col(master_key))
    duplicates_df = join_skewed_to_aggregate(
        duplicates_df, conflicts_df, [master_key], "anti"
    ).select("patient_id", master_key)
    with open_output_warehouse(
        spark, output_dir, "merge_duplicate_patients"
    ).transaction() as txn:
        txn.replace(
            "groups_for_review",
            join_skewed_to_aggregate(members, conflicts_df, [master_key], "semi"),
        )
        id_mapping = txn.replace(
            "replaced_patients", duplicates_df.toDF("row_id", "kept_row_id")
        )
        bookings = consolidation.remap_foreign_keys(
            tables.appointments, "patient_id", id_mapping
        )
        txn.replace("appointments", bookings)
        merged_df = consolidation.merge_patients(
            tables.patients, id_mapping, period.today
        )
        return txn.replace("patients", merged_df, shown=list(PATIENTS.columns))


@scratch_scope()
def remove_repeated_entries(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    output_dir: str | None = None,
    stand_in_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Deduplicate bookings, cases and prescriptions that were re-entered under a new id.

    Cases and prescriptions of a removed booking are remapped to the surviving booking before they
    are deduplicated, so none is orphaned. Writes the three tables and a `replaced_<table>` for
    each, and returns the mapping from every removed row to its surviving row.

    Identical bookings for a placeholder patient may belong to different people, so they are kept
    and listed in `repeats_for_review`. `stand_in_ids` identifies the placeholder patients and
    defaults to those with the last name Walk-In.
    """
    tables = open_tables(spark, data_dir)
    if stand_in_ids is None:
        placeholders = tables.patients.where(
            normalize_text("last_name") == PLACEHOLDER_LAST_NAME
        )
    else:
        placeholders = spark.createDataFrame(
            [(key,) for key in stand_in_ids], "patient_id long"
        )
    # Materialize so Spark knows the id set is small and avoids shuffling and sorting the bookings.
    placeholders = materialize(placeholders.select("patient_id"))
    regular_bookings = tables.appointments.join(placeholders, "patient_id", "anti")
    placeholder_bookings = tables.appointments.join(placeholders, "patient_id", "semi")
    with open_output_warehouse(
        spark, output_dir, "remove_repeated_entries"
    ).transaction() as txn:
        txn.replace(
            "repeats_for_review",
            consolidation.find_duplicate_replacements(
                placeholder_bookings, APPOINTMENTS
            ),
        )
        id_mappings = [
            _deduplicate_table(tables.appointments, regular_bookings, APPOINTMENTS, txn)
        ]
        for spec in (CASES, PRESCRIPTIONS):
            remapped_df = consolidation.remap_foreign_keys(
                tables[spec.name], APPOINTMENTS.key, id_mappings[0]
            )
            id_mappings.append(_deduplicate_table(remapped_df, remapped_df, spec, txn))
    return union_all(id_mappings)


def _deduplicate_table(
    rows: DataFrame, candidates_df: DataFrame, spec: TableSpec, txn: Transaction
) -> DataFrame:
    duplicates_df = consolidation.find_duplicate_replacements(candidates_df, spec)
    id_mapping = txn.replace(f"replaced_{spec.name}", duplicates_df)
    txn.replace(spec.name, consolidation.drop_replaced_rows(rows, spec.key, id_mapping))
    return id_mapping.select(lit(spec.name).alias("table_name"), "*")
