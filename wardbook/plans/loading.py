"""Jobs that load the database and append new batches to it."""

from collections.abc import Callable
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit

from wardbook.concurrency import run_concurrently
from wardbook.operators import bookings, intake, numbering
from wardbook.operators.constraints import (
    REJECTION_REASONS,
    standardize,
    with_rejection_reason,
)
from wardbook.operators.intake import LINE_KEY
from wardbook.operators.relational import (
    count_rows,
    join_skewed_to_aggregate,
    preview,
    union_all,
)
from wardbook.plans.steps import Run, write_table
from wardbook.sources.schema import (
    APPOINTMENTS,
    CONSTRAINED_TABLES,
    CORE_TABLES,
    PATIENTS,
    TABLE_SPECS,
    TableSpec,
)
from wardbook.sources.scratch import materialize, scratch_scope
from wardbook.sources.tables import ClinicTables, DataDir, open_tables, read_table
from wardbook.sources.warehouse import Transaction, Warehouse, open_output_warehouse

CORE_TABLE_NAMES = tuple(spec.name for spec in CORE_TABLES)


@scratch_scope()
def load_clinic_database(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Load the seven core tables in dependency order, quarantining rows that violate a constraint.

    Writes each table, its `<table>_quarantine` with a rejection reason per row, and the returned
    `load_summary`. Children of quarantined rows are also quarantined. Source keys are preserved.
    """
    run = Run.start(
        spark, "load_clinic_database", data_dir, CORE_TABLE_NAMES, output_dir
    )
    load_tables(open_tables(spark, data_dir), run)
    return run.warehouse.read("load_summary")


@scratch_scope()
def load_appointment_batches(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Append booking batches with sequential ids, rejecting any batch that has an invalid line.

    A line is invalid if it has a missing value or a malformed date or time, or references an
    unknown patient, doctor or status. See `append_batches` for the outputs and return value.
    """
    tables = open_tables(spark, data_dir)
    return append_batches(
        open_output_warehouse(spark, output_dir, "load_appointment_batches"),
        APPOINTMENTS,
        tables.appointments,
        tables.appointment_batches,
        judge=lambda lines, _: intake.validate_booking_lines(lines, tables),
        parse=intake.parse_booking_lines,
    )


@scratch_scope()
def load_patient_batches(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Append patient batches in order, rejecting any batch that has an invalid line.

    A line is invalid if it violates a constraint of the patients table, including email uniqueness.
    See `append_batches` for the outputs and return value.
    """
    tables = open_tables(spark, data_dir)
    return append_batches(
        open_output_warehouse(spark, output_dir, "load_patient_batches"),
        PATIENTS,
        tables.patients,
        tables.patient_batches,
        judge=intake.judge_patient_lines,
        parse=intake.parse_patient_lines,
    )


def assign_identity(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    first: int = APPOINTMENTS.first_key,
    step: int = 1,
) -> DataFrame:
    """Assign a gapless `appointment_id` to each incoming booking line, in batch and line order."""
    lines = (
        read_table(spark, data_dir, "appointment_batches").select(*LINE_KEY).distinct()
    )
    return numbering.assign_identity(lines, APPOINTMENTS.key, LINE_KEY, first, step)


@scratch_scope()
def recode_values(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Write the statuses with the Cancelled and Checked_In labels standardized."""
    statuses = bookings.standardize_statuses(read_table(spark, data_dir, "statuses"))
    return write_table(statuses, "statuses", output_dir)


@scratch_scope()
def with_month_start(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Write the bookings with the first day of their month stored as `month_start`."""
    appointments = bookings.with_month_start(
        read_table(spark, data_dir, "appointments")
    )
    return write_table(appointments, "appointments", output_dir)


def preview_table(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    table: str = "patients",
    rows: int | None = 50,
) -> DataFrame:
    """Return the first `rows` rows by key for manual inspection, or all rows if `rows` is None."""
    return preview(read_table(spark, data_dir, table), TABLE_SPECS[table].key, rows)


def table_inventory(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the row count of each database table. Raises an error if a table is missing."""
    tables = open_tables(spark, data_dir)
    dfs_by_name = {spec.name: tables[spec.name] for spec in CONSTRAINED_TABLES}
    return count_rows(dfs_by_name, "table_name", "row_count")


def load_tables(raw: ClinicTables, run: Run) -> ClinicTables:
    """Load the core tables into the run's warehouse and return `raw` with those tables replaced.

    Tables whose parents are all loaded are written concurrently in a single step.
    """
    sorter = TopologicalSorter(
        {
            spec.name: [parent.name for parent in spec.references.values()]
            for spec in CORE_TABLES
        }
    )
    sorter.prepare()
    while names := sorted(sorter.get_ready()):
        run.once(
            f"load {', '.join(names)}", partial(_load_tables_concurrently, raw, names)
        )
        sorter.done(*names)
    run.once("confirm counts", partial(_reconcile_row_counts, raw))
    return raw.replace(**{name: run.warehouse.read(name) for name in CORE_TABLE_NAMES})


def append_batches(
    warehouse: Warehouse,
    spec: TableSpec,
    initial_df: DataFrame,
    lines: DataFrame,
    judge: Callable[[DataFrame, DataFrame], DataFrame],
    parse: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Append the valid batches in `lines` to a table and return all lines appended so far.

    The first run copies `initial_df` to the output directory, and later runs append to that copy.
    The new rows, their entries in `<table>_loaded_lines` and the rejected lines in
    `<table>_refused_lines` are committed atomically. Loaded lines are never reprocessed and keep
    their keys. Rejected batches are revalidated on every run, as missing data may have arrived.

    `judge` validates the pending lines against the current table and adds a `fault` column.
    `parse` casts the lines to their target types.
    """
    log_table = f"{spec.name}_loaded_lines"
    quarantine_table = f"{spec.name}_refused_lines"
    with warehouse.transaction() as txn:
        if spec.name not in txn.tables:
            txn.replace(spec.name, initial_df)
        current_df = txn.read(spec.name)
        if log_table in txn.tables:
            validated_df = judge(
                lines.distinct().join(txn.read(log_table), LINE_KEY, "anti"), current_df
            )
            validated_df = _reject_late_lines(validated_df, txn.read(log_table))
        else:
            validated_df = judge(lines.distinct(), current_df)
        accepted_df, rejected_df = intake.split_batches(materialize(validated_df))
        first_key = numbering.next_identity(current_df, spec.key, spec.first_key)
        keyed_df = numbering.assign_identity(
            parse(accepted_df), spec.key, LINE_KEY, first_key
        )
        appended_df = txn.append(log_table, keyed_df.select(*spec.columns, *LINE_KEY))
        txn.append(spec.name, appended_df.drop(*LINE_KEY))
        txn.replace(quarantine_table, rejected_df)
    return warehouse.read(log_table)


def _reject_late_lines(validated_df: DataFrame, loaded_df: DataFrame) -> DataFrame:
    """Flag late-arriving lines for manual review, since each batch is appended only once."""
    loaded_batches = loaded_df.groupBy("batch_id").agg(
        lit("batch_already_loaded").alias("_late")
    )
    return (
        join_skewed_to_aggregate(validated_df, loaded_batches, ["batch_id"], "left")
        .withColumn("fault", coalesce("_late", "fault"))
        .drop("_late")
    )


def _load_tables_concurrently(
    raw: ClinicTables, names: list[str], draft: Transaction
) -> None:
    run_concurrently(
        draft.spark,
        [partial(_load_table, raw, TABLE_SPECS[name], draft) for name in names],
    )


def _load_table(raw: ClinicTables, spec: TableSpec, draft: Transaction) -> None:
    validated_df = with_rejection_reason(
        standardize(raw[spec.name], spec), spec, ClinicTables(draft.read)
    )
    draft.split(spec.name, f"{spec.name}_quarantine", validated_df, "reason")


def _reconcile_row_counts(raw: ClinicTables, draft: Transaction) -> None:
    """Write `load_summary` and verify that loaded plus quarantined rows equal the rows read."""
    outcomes = ("rows_loaded", *REJECTION_REASONS)
    labeled_df = union_all(
        df.select(lit(name).alias("table_name"), label.alias("tally"))
        for name in CORE_TABLE_NAMES
        for df, label in (
            (raw[name], lit("rows_read")),
            (draft.read(name), lit("rows_loaded")),
            (draft.read(f"{name}_quarantine"), col("reason")),
            # Add a placeholder row so that empty tables still appear in the summary.
            (draft.spark.range(1, numPartitions=1), lit("listed")),
        )
    )
    count_exprs = [
        count_if(col("tally") == name).alias(name) for name in ("rows_read", *outcomes)
    ]
    summary = draft.replace(
        "load_summary", labeled_df.groupBy("table_name").agg(*count_exprs)
    )
    mismatch = summary.where(col("rows_read") != sum(map(col, outcomes))).first()
    if mismatch:
        raise RuntimeError(
            f"The rows written do not add up to the rows read: {mismatch}"
        )
