"""Validate tables against their declared constraints."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from wardbook.functions.logic import (
    true_condition_names,
    any_null,
    any_of,
    first_true_condition_name,
)
from wardbook.functions.text import (
    normalize_text,
    normalize_diagnosis_code,
    to_canonical_value,
)
from wardbook.operators.bookings import standardize_statuses
from wardbook.operators.relational import join_skewed_to_aggregate, union_all
from wardbook.operators.sparse_joins import join_sparse
from wardbook.operators.task_sizes import apply_by_key, rows_per_task
from wardbook.sources.schema import CASES, DIAGNOSIS_TYPES, STATUSES, TableSpec
from wardbook.sources.scratch import materialize
from wardbook.sources.tables import ClinicTables

# Reasons for rejecting a row at load time, in order of precedence.
REJECTION_REASONS = (
    "rejected_null",
    "rejected_length",
    "rejected_domain",
    "rejected_reference",
    "rejected_duplicate",
)


def missing_values(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per null value, with its `table_name`, `column_name` and `row_key`."""
    null_columns = true_condition_names({name: isnull(name) for name in spec.columns})
    return df.where(any_null(spec.columns)).select(
        lit(spec.name).alias("table_name"),
        explode(null_columns).alias("column_name"),
        _row_key(spec),
    )


def overlong_values(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the location and `length` in code points of each string over its column width."""
    violations = [
        when(
            length(name) > width,
            struct(lit(name).alias("column_name"), length(name).alias("length")),
        )
        for name, width in spec.widths.items()
    ]
    return (
        df.where(is_too_long(spec))
        .select(_row_key(spec), inline(array_compact(array(*violations))))
        .select(lit(spec.name).alias("table_name"), "column_name", "row_key", "length")
    )


def duplicate_values(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each duplicated `value` in the primary key or unique column, with its `row_count`."""

    def select_normalized_values(name: str) -> DataFrame:
        value = normalize_text(name) if name in spec.widths else col(name)
        return df.select(value.alias("value")).dropna()

    def count_values(values: DataFrame) -> DataFrame:
        return values.groupBy("value").agg(count("*").alias("row_count"))

    return union_all(
        apply_by_key(count_values, ["value"], select_normalized_values(name))
        .where(col("row_count") > 1)
        .select(
            *_location_columns(spec, name), col("value").cast("string"), "row_count"
        )
        for name in filter(None, (spec.key, spec.unique))
    )


def broken_references(tables: ClinicTables, spec: TableSpec) -> DataFrame:
    """Return one row per non-null foreign key with no matching parent, with its raw `value`."""
    violations = []
    for name, parent in spec.references.items():
        children = tables[spec.name].select(_row_key(spec), col(name).alias("value"))
        parent_keys = tables[parent.name].select(col(parent.key).alias("parent_key"))
        join_key = (
            normalize_diagnosis_code("value")
            if parent is DIAGNOSIS_TYPES
            else col("value")
        )
        children = children.dropna(subset="value").withColumn("parent_key", join_key)
        if _fits_in_one_task(parent_keys):
            orphans = _find_orphans(children, parent_keys)
        else:
            orphans = apply_by_key(_find_orphans, ["parent_key"], children, parent_keys)
        value = col("value").cast("string")
        violations.append(
            orphans.select(*_location_columns(spec, name), "row_key", value)
        )
    return union_all(violations)


def domain_violations(df: DataFrame, column: str, allowed: Iterable[str]) -> DataFrame:
    """Return rows whose `column` value is not in `allowed`. Nulls are not violations."""
    return df.where(_is_disallowed_value(column, allowed))


def rule_violations(df: DataFrame, rule: Column) -> DataFrame:
    """Return rows for which `rule` is false. A null result is not a violation."""
    return df.where(~rule)


def is_too_long(spec: TableSpec) -> Column:
    """Return a condition that is true if any string in the row exceeds its column width."""
    return any_of(length(name) > width for name, width in spec.widths.items())


def is_outside_domain(spec: TableSpec) -> Column:
    """Return a condition that is true if any value in the row is outside its column's domain."""
    return any_of(
        _is_disallowed_value(name, allowed) for name, allowed in spec.domains.items()
    )


def with_parent_exists_flags(
    df: DataFrame,
    spec: TableSpec,
    parents: ClinicTables,
    *extra_columns: str,
    mostly_known: bool = False,
) -> DataFrame:
    """Add `known_<column>` for each foreign key: true if the parent row exists, otherwise null.

    `extra_columns` are joined in from whichever parent has them. If none are requested and
    `mostly_known` is set, joining to a large parent shuffles only the keys rather than full rows.
    """
    input_df = df
    for name, parent in spec.references.items():
        parent_df = parents[parent.name].select(
            col(parent.key).alias(name),
            lit(True).alias(f"known_{name}"),
            *[column for column in extra_columns if column in parent.columns],
        )
        if mostly_known and not extra_columns and not _fits_in_one_task(parent_df):
            df = _with_parent_flags_via_exceptions(df, input_df.select(name), parent_df)
        else:
            df = df.join(parent_df, name, "left")
    return df


def standardize(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Normalize status labels, case diagnosis codes and enumerated values to canonical form."""
    if spec is STATUSES:
        return standardize_statuses(df)
    if spec is CASES:
        return df.withColumn(
            "diagnosis_code", normalize_diagnosis_code("diagnosis_code")
        )
    for name, allowed in spec.domains.items():
        df = df.withColumn(name, coalesce(to_canonical_value(name, allowed), name))
    return df


def with_rejection_reason(
    df: DataFrame, spec: TableSpec, parents: ClinicTables
) -> DataFrame:
    """Add a `reason` column: one of `REJECTION_REASONS` for a rejected row, null for a valid one.

    When otherwise valid rows share a value in the unique column, the lowest-keyed row is kept.
    """
    *row_level_reasons, duplicate_reason = REJECTION_REASONS
    conditions = (
        any_null(spec.columns),
        is_too_long(spec),
        is_outside_domain(spec),
        any_null(f"known_{name}" for name in spec.references),
    )
    reason = first_true_condition_name(dict(zip(row_level_reasons, conditions)))
    validated = with_parent_exists_flags(df, spec, parents, mostly_known=True)
    validated = validated.select(*spec.columns, reason.alias("reason"))
    if spec.unique is None:
        return validated

    validated = validated.withColumn("_value", normalize_text(spec.unique))
    duplicate_groups = (
        validated.where(isnull("reason"))
        .groupBy("_value")
        .agg(F.min(spec.key).alias("_holder"), count("*").alias("_rows"))
        .where(col("_rows") > 1)
    )
    reason = coalesce("reason", when(col(spec.key) > col("_holder"), duplicate_reason))
    return join_skewed_to_aggregate(
        validated, duplicate_groups, ["_value"], "left"
    ).select(*spec.columns, reason.alias("reason"))


def _fits_in_one_task(df: DataFrame) -> bool:
    return df.count() <= rows_per_task(df.sparkSession)


def _with_parent_flags_via_exceptions(
    df: DataFrame, foreign_keys: DataFrame, parent_df: DataFrame
) -> DataFrame:
    """Emulate a left join to the parent by joining only the keys with zero or multiple matches."""
    key_column, flag_column = parent_df.columns

    def find_exception_keys(child_keys: DataFrame, parent_keys: DataFrame) -> DataFrame:
        parent_counts = parent_keys.groupBy(key_column).agg(
            count("*").alias("_answers")
        )
        return (
            child_keys.distinct()
            .join(parent_counts, key_column, "left")
            .where(~col("_answers").eqNullSafe(1))
        )

    exception_keys = materialize(
        apply_by_key(
            find_exception_keys, [key_column], foreign_keys.dropna(), parent_df
        ).fillna(0, "_answers")
    )
    match_count = coalesce(
        col("_answers").cast("int"), isnotnull(key_column).cast("int")
    )
    return (
        join_sparse(df, exception_keys, [key_column], "left")
        .withColumn(flag_column, explode_outer(array_repeat(lit(True), match_count)))
        .drop("_answers")
    )


def _is_disallowed_value(column: str, allowed: Iterable[str]) -> Column:
    return isnotnull(column) & isnull(to_canonical_value(column, allowed))


def _find_orphans(children: DataFrame, parent_keys: DataFrame) -> DataFrame:
    return children.join(parent_keys, "parent_key", "anti")


def _row_key(spec: TableSpec) -> Column:
    return col(spec.key).cast("string").alias("row_key")


def _location_columns(spec: TableSpec, column: str) -> tuple[Column, Column]:
    return lit(spec.name).alias("table_name"), lit(column).alias("column_name")
