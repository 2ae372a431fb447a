"""Jobs that profile the tables and report constraint violations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardbook.operators import constraints
from wardbook.operators.profiling import profile_columns
from wardbook.operators.relational import union_all
from wardbook.sources.schema import CONSTRAINED_TABLES, PATIENTS
from wardbook.sources.tables import DataDir, open_tables, read_table


def profile_clinic_data(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each column's null, blank and distinct counts, value range and mode."""
    tables = open_tables(spark, data_dir)
    return profile_columns(
        {spec.name: tables[spec.name] for spec in CONSTRAINED_TABLES}
    )


def check_not_null(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List null values by table, column and row. All columns are required."""
    return union_all(
        constraints.missing_values(read_table(spark, data_dir, spec.name), spec)
        for spec in CONSTRAINED_TABLES
    )


def check_unique(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List duplicate values in key and unique columns, ignoring case and trailing spaces."""
    return union_all(
        constraints.duplicate_values(read_table(spark, data_dir, spec.name), spec)
        for spec in CONSTRAINED_TABLES
    )


def check_foreign_keys(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List foreign keys with no matching parent row. Null foreign keys are not violations."""
    tables = open_tables(spark, data_dir)
    return union_all(
        constraints.broken_references(tables, spec)
        for spec in CONSTRAINED_TABLES
        if spec.references
    )


def check_lengths(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List strings that exceed their column's maximum length, measured in code points."""
    return union_all(
        constraints.overlong_values(read_table(spark, data_dir, spec.name), spec)
        for spec in CONSTRAINED_TABLES
        if spec.widths
    )


def check_domain(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List patients whose gender is non-null and is not Male, Female or Other."""
    patients = read_table(spark, data_dir, "patients")
    return constraints.domain_violations(patients, "gender", PATIENTS.domains["gender"])


def check_row_rule(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List prescriptions whose expiration date is before their issue date."""
    prescriptions = read_table(spark, data_dir, "prescriptions")
    return constraints.rule_violations(
        prescriptions, col("expiration_date") >= col("issue_date")
    )
