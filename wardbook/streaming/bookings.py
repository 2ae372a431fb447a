"""Streaming jobs for new bookings, booking lines and diagnoses.

Each job returns its output table. When restarted with the same `output_dir`, it resumes from its
checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit

from wardbook.functions.labels import INACTIVE_STATUSES
from wardbook.operators import intake, volume
from wardbook.operators.bookings import is_in_date_range, with_status_name
from wardbook.operators.id_ranges import cluster_by_id, build_id_range_filter
from wardbook.operators.slots import (
    PERSON_SLOT_KEY,
    PERSON_ID_COLUMNS,
    SLOT_KEY,
    explode_person_slots,
    find_slot_conflicts,
)
from wardbook.operators.task_sizes import bytes_per_task, spread_scans
from wardbook.period import DEFAULT_PERIOD, ReportingPeriod
from wardbook.plans.running_counts import increment_counts
from wardbook.sources.schema import CASES
from wardbook.sources.scratch import materialize, scratch_scope
from wardbook.sources.tables import (
    DataDir,
    estimate_files_per_batch,
    open_tables,
    read_table,
    stream_table,
)
from wardbook.sources.warehouse import Transaction, open_output_warehouse
from wardbook.streaming.deduplication import deduplicate_stream
from wardbook.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream


@scratch_scope()
def stream_validate_booking_lines(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Validate each incoming booking line once, against the constraints and then the business rules.

    Valid lines are parsed and appended to `accepted_lines`. Invalid lines are appended unparsed to
    `quarantined_lines` with their `verdict`. Returns the verdict for every line processed so far.
    """

    def validate_batch(batch_df: DataFrame, txn: Transaction) -> None:
        # Reopen the tables for each batch to pick up newly registered patients.
        tables = open_tables(spark, data_dir)
        validated_df = intake.validate_booking_lines(
            materialize(batch_df, spark), tables, business_rules=True
        )
        validated_df = materialize(validated_df.withColumnRenamed("fault", "verdict"))
        valid_df = validated_df.where(isnull("verdict")).drop("verdict")
        txn.append("accepted_lines", intake.parse_booking_lines(valid_df))
        txn.append("quarantined_lines", validated_df.dropna(subset="verdict"))

    warehouse = open_output_warehouse(
        spark, output_dir, "stream_validate_booking_lines"
    )
    lines_stream = stream_table(
        spark, data_dir, "appointment_batches", pace.files_per_batch
    )
    run_stream(deduplicate_stream(lines_stream), warehouse, validate_batch, pace)
    accepted_df = warehouse.read("accepted_lines").withColumn("verdict", lit("ok"))
    quarantined_df = intake.parse_booking_lines(warehouse.read("quarantined_lines"))
    return accepted_df.unionByName(quarantined_df).select(
        *intake.LINE_KEY, *SLOT_KEY, "verdict"
    )


@scratch_scope()
def stream_daily_volume_by_clinic(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    period: ReportingPeriod = DEFAULT_PERIOD,
) -> DataFrame:
    """Incrementally update `daily_volume`, the count of active bookings per clinic and day.

    Each micro-batch is aggregated separately and added to the stored counts. A streaming aggregation
    would disable adaptive query execution, and with it skew join handling for very busy doctors.
    """

    def update_counts(batch_df: DataFrame, txn: Transaction) -> None:
        tables = open_tables(spark, data_dir).replace(appointments=batch_df)
        counts_df = volume.daily_counts(tables, period.start, period.end)
        increment_counts(
            txn, "daily_volume", counts_df, ["clinic_name", "appointment_date"]
        )

    warehouse = open_output_warehouse(
        spark, output_dir, "stream_daily_volume_by_clinic"
    )
    bookings_stream = stream_table(
        spark, data_dir, "appointments", pace.files_per_batch
    )
    projected_stream = bookings_stream.select(
        "doctor_id", "appointment_date", "status_id"
    )
    in_period_stream = projected_stream.where(
        is_in_date_range(period.start, period.end)
    )
    run_stream(
        in_period_stream,
        warehouse,
        update_counts,
        pace,
        start=period.start,
        end=period.end,
    )
    return warehouse.read("daily_volume")


@scratch_scope()
def stream_double_booking_alerts(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Write an alert as soon as a doctor or a patient gets a second booking in one slot.

    Further bookings in that slot update its row in `double_booking_alerts`. Each micro-batch is
    aggregated in memory, so a backlog is processed in batches sized to the available cores.
    Small files are pre-aggregated map-side, so only their partial counts are shuffled.
    """

    def upsert_alerts(conflicts_df: DataFrame, txn: Transaction) -> None:
        txn.upsert("double_booking_alerts", conflicts_df, PERSON_SLOT_KEY)

    warehouse = open_output_warehouse(spark, output_dir, "stream_double_booking_alerts")
    num_cores = spark.sparkContext.defaultParallelism
    max_files = estimate_files_per_batch(
        spark, data_dir, "appointments", bytes_per_task(spark) * num_cores
    )
    bookings_stream = stream_table(
        spark, data_dir, "appointments", min(pace.files_per_batch, max_files)
    )
    if max_files < len(PERSON_ID_COLUMNS) * num_cores:
        # One file may explode into more rows than a task should aggregate, so repartition first.
        bookings_stream = bookings_stream.repartition("appointment_id")
    with spread_scans(spark):
        run_stream(
            find_slot_conflicts(
                explode_person_slots(bookings_stream, "appointment_id"), PERSON_SLOT_KEY
            ),
            warehouse,
            upsert_alerts,
            pace,
        )
    return warehouse.read("double_booking_alerts")


@scratch_scope()
def stream_inactive_diagnoses(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append cases on canceled or no-show bookings to `flagged_cases`, regardless of arrival order.

    A stream-stream join would keep every case in state indefinitely and could not handle skew from
    a booking with many cases. Instead, the job stores each booking's status in `seen_bookings` and
    buffers a case in `waiting_cases` only until its booking arrives. Both tables are clustered by
    id. Each micro-batch reads only the relevant id ranges and writes only the changed rows.
    """

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        batch_df = materialize(batch_df.dropna(subset="appointment_id"), spark)
        with_status_df = with_status_name(
            batch_df.where(isnull("case_id")), statuses_df, "left"
        )
        new_bookings_df = with_status_df.select("appointment_id", "status_name")
        _match_cases(
            batch_df.dropna(subset="case_id").select(*CASES.columns),
            new_bookings_df,
            txn,
        )

    statuses_df = read_table(spark, data_dir, "statuses")
    cases_stream = stream_table(spark, data_dir, "cases", pace.files_per_batch)
    bookings_stream = stream_table(
        spark, data_dir, "appointments", pace.files_per_batch
    )
    booking_statuses_stream = bookings_stream.select("appointment_id", "status_id")
    combined_stream = cases_stream.unionByName(
        booking_statuses_stream, allowMissingColumns=True
    )
    warehouse = open_output_warehouse(spark, output_dir, "stream_inactive_diagnoses")
    run_stream(combined_stream, warehouse, process_batch, pace)
    return warehouse.read("flagged_cases")


def _match_cases(
    new_cases_df: DataFrame, new_bookings_df: DataFrame, txn: Transaction
) -> None:
    """Join new cases to all bookings seen so far, and pending cases to the new bookings."""
    join_key = "appointment_id"
    new_bookings_df = txn.append(
        "seen_bookings", cluster_by_id(new_bookings_df, join_key)
    )
    seen_bookings_df = txn.read("seen_bookings").where(
        build_id_range_filter(new_cases_df, join_key)
    )
    joined_df = materialize(
        new_cases_df.join(
            seen_bookings_df.withColumn("found", lit(True)), join_key, "left"
        )
    )
    pending_df = joined_df.where(isnull("found"))
    if "waiting_cases" in txn.tables:
        stored_pending_df = txn.read("waiting_cases").where(
            build_id_range_filter(new_bookings_df, join_key)
        )
        resolved_df = materialize(
            stored_pending_df.join(new_bookings_df, join_key).withColumn(
                "found", lit(True)
            )
        )
        joined_df = joined_df.unionByName(resolved_df)
        pending_df = pending_df.unionByName(resolved_df)
    flagged_df = joined_df.where(col("status_name").isin(*INACTIVE_STATUSES))
    txn.append(
        "flagged_cases",
        flagged_df.select("case_id", join_key, "status_name", "diagnosis_code"),
    )
    updates_df = pending_df.select(*CASES.columns, isnotnull("found").alias("found"))
    txn.upsert(
        "waiting_cases",
        cluster_by_id(updates_df, join_key),
        [join_key, "case_id"],
        deleted="found",
    )
