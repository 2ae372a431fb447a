"""Deduplicate rows and remap foreign keys to the surviving row.

A replacements table maps the `row_id` of each duplicate to the `kept_row_id` of its survivor.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, max_by, trim, when

from wardbook.functions.labels import GENDERS
from wardbook.functions.similarity import normalize_phone
from wardbook.functions.text import normalize_text, to_canonical_value
from wardbook.operators.duplicates import known_birth_date
from wardbook.operators.sparse_joins import join_sparse
from wardbook.operators.task_sizes import apply_by_key
from wardbook.sources.schema import PATIENTS, TableSpec
from wardbook.sources.scratch import materialize


def find_duplicate_replacements(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Map each duplicate row to the lowest-keyed row that matches it on all non-key columns.

    Text comparison ignores case and trailing spaces. Rows containing a null are never treated as
    duplicates, because the missing value might distinguish them.
    """
    key, *value_columns = spec.columns
    normalized = df.dropna().withColumns(
        {name: normalize_text(name) for name in spec.widths}
    )

    def aggregate_duplicates(records: DataFrame) -> DataFrame:
        min_key = F.min(key).alias("kept_row_id")
        return records.groupBy(*value_columns).agg(min_key, count("*").alias("entries"))

    duplicate_groups = materialize(
        apply_by_key(aggregate_duplicates, value_columns, normalized).where(
            col("entries") > 1
        )
    )
    return (
        join_sparse(normalized, duplicate_groups, value_columns, "inner")
        .where(col(key) != col("kept_row_id"))
        .select(col(key).alias("row_id"), "kept_row_id")
    )


def drop_replaced_rows(df: DataFrame, key: str, replacements: DataFrame) -> DataFrame:
    """Drop rows whose key appears as a `row_id` in `replacements`."""
    replaced_keys = replacements.select(col("row_id").alias(key))
    return join_sparse(df, replaced_keys, [key], "anti").select(*df.columns)


def remap_foreign_keys(
    children: DataFrame, column: str, replacements: DataFrame
) -> DataFrame:
    """Return all child rows, with references to replaced rows remapped to the surviving row."""
    key_mapping = replacements.select(col("row_id").alias(column), "kept_row_id")
    return (
        join_sparse(children, key_mapping, [column], "left")
        .withColumn(column, coalesce("kept_row_id", column))
        .select(*children.columns)
    )


def merge_patients(
    patients: DataFrame, replacements: DataFrame, today: date
) -> DataFrame:
    """Merge duplicate patients into one row per surviving ID, with a count of `registrations`.

    Each field takes its latest valid value, because patients re-register when their name or email
    changes. Nulls, blanks, placeholder or future birth dates, disallowed genders, phone numbers
    that are too short and emails without an @ are invalid. If a field has no valid value, its
    maximum value is used.
    """
    validity_checks = {
        "first_name": trim("first_name") != "",
        "last_name": trim("last_name") != "",
        "date_of_birth": known_birth_date(today).isNotNull(),
        "gender": to_canonical_value("gender", GENDERS).isNotNull(),
        "contact_number": normalize_phone("contact_number").isNotNull(),
        "email": col("email").contains("@"),
    }
    key = PATIENTS.key
    registrations = remap_foreign_keys(
        patients.withColumn("registration", col(key)), key, replacements
    )
    fields = [
        _latest_value(name, is_valid).alias(name)
        for name, is_valid in validity_checks.items()
    ]
    return registrations.groupBy(key).agg(*fields, count("*").alias("registrations"))


def _latest_value(column: str, is_valid: Column) -> Column:
    return coalesce(max_by(column, when(is_valid, col("registration"))), F.max(column))
