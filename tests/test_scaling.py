"""Tests that query plans scale to large and skewed tables."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.support.brute_force import QUARTER_HOURS
from tests.support.failures import list_data_files
from tests.support.rows import (
    MONDAY,
    SATURDAY,
    STATUSES,
    at,
    booking,
    make_case,
    make_dataframe,
    collect_rows,
    write_tables,
)
from tests.support.sessions import CLUSTER_SCALE_CONF, create_isolated_session
from wardbook import ClinicTables, Warehouse, open_tables, session
from wardbook.catalog import JOBS
from wardbook.operators import changes, checks, repairs, scheduling
from wardbook.operators.id_ranges import build_id_range_filter
from wardbook.operators.numbering import number_rows
from wardbook.operators.relational import join_skewed_to_aggregate
from wardbook.sources.scratch import materialize, scratch_scope
from wardbook.sources.tables import stream_table
from wardbook.streaming.runner import AVAILABLE_NOW, run_stream

NUM_ROWS = 60_000
REPORT_MODULES = (
    "integrity",
    "validation",
    "volume_reports",
    "diagnosis_reports",
    "dashboards",
)
REPORTS = [
    name for name, job in JOBS.items() if job.__module__.endswith(REPORT_MODULES)
]


def plan_of(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def build_skewed_tables(spark):
    """Build tables with hot keys.

    A third of the bookings are identical apart from their ID, and a third of the cases
    reference the same appointment ID.
    """
    spark = create_isolated_session(spark, CLUSTER_SCALE_CONF)

    def skewed_column(hot_value, default_value):
        return when(col("id") % 3 == 0, hot_value).otherwise(default_value)

    base_df = spark.range(NUM_ROWS, numPartitions=8)
    key = xxhash64("id")
    appointments_df = base_df.select(
        key.alias("appointment_id"),
        skewed_column(1, col("id") % 4999).alias("patient_id"),
        skewed_column(1, col("id") % 211).alias("doctor_id"),
        date_add(lit(MONDAY), skewed_column(0, F.hash("id") % 90)).alias(
            "appointment_date"
        ),
        skewed_column(at(7), at(12) + F.hash("id", key) % 16 * 900).alias(
            "appointment_time"
        ),
        skewed_column(5, col("id") % 8 + 1).alias("status_id"),
    )
    cases_df = base_df.select(
        key.alias("case_id"),
        lit("A").alias("diagnosis_code"),
        skewed_column(0, key).alias("appointment_id"),
    )
    requests_df = appointments_df.sample(0.1, seed=1).select(
        col("appointment_id").alias("request_id"),
        "doctor_id",
        "patient_id",
        lit(at(10)).alias("new_time"),
    )
    return ClinicTables(
        appointments=appointments_df,
        cases=cases_df,
        reschedule_requests=materialize(requests_df),
        statuses=make_dataframe(spark, "statuses", STATUSES),
    )


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cartesian_joins_and_python_udfs(spark, folders, name):
    plan = plan_of(JOBS[name](spark, folders["small"]))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )


def test_period_filter_and_column_pruning_are_pushed_down_to_scan(spark, folders):
    spark = create_isolated_session(
        spark, {"spark.sql.maxMetadataStringLength": "1000"}
    )
    plan = plan_of(JOBS["busiest_doctors"](spark, folders["small"]))
    assert "GreaterThanOrEqual(appointment_date,2025-01-01)" in plan
    assert "LessThanOrEqual(appointment_date,2025-12-31)" in plan
    assert "struct<doctor_id:bigint,appointment_date:date,status_id:bigint>" in plan


def test_reports_do_not_force_broadcast_joins(spark, folders):
    spark = create_isolated_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    for name in (
        "diagnosis_share_by_clinic",
        "clinic_quality_scorecard",
        "check_foreign_keys",
    ):
        assert "Broadcast" not in plan_of(JOBS[name](spark, folders["small"]))


def test_skew_aware_join_spreads_hot_key_across_partitions_unlike_plain_join(spark):
    def get_max_partition_share(joined_df):
        partition_stats_df = joined_df.groupBy(spark_partition_id()).agg(
            count("*"), F.max(F.hash("*"))
        )
        return (
            max(row_count for _, row_count, _ in collect_rows(partition_stats_df))
            / NUM_ROWS
        )

    bookings_df = build_skewed_tables(spark).appointments
    doctor_counts_df = bookings_df.groupBy("doctor_id").count()
    assert (
        get_max_partition_share(bookings_df.join(doctor_counts_df, "doctor_id")) > 1 / 3
    )
    assert (
        get_max_partition_share(
            join_skewed_to_aggregate(
                bookings_df, doctor_counts_df, ["doctor_id"], "inner"
            )
        )
        < 1 / 10
    )


@pytest.mark.parametrize(
    "operator",
    [
        lambda t: checks.doctor_double_bookings(t.appointments),
        lambda t: checks.overlapping_appointments(t.appointments),
        lambda t: scheduling.double_booked_day_schedules(t.appointments),
        lambda t: repairs.reschedule_time(t.appointments, t.reschedule_requests),
        repairs.delete_inactive_diagnoses,
    ],
    ids=[
        "double bookings",
        "overlaps",
        "day schedules",
        "requested times",
        "inactive diagnoses",
    ],
)
def test_hot_key_joins_use_aqe_skew_join(spark, operator):
    result_df = operator(build_skewed_tables(spark))
    assert result_df.toArrow().num_rows >= NUM_ROWS / 3
    assert "skew=true" in plan_of(result_df)


def test_row_numbering_splits_skewed_group_across_partitions(spark):
    numbered_df = number_rows(
        build_skewed_tables(spark).appointments, "n", ["appointment_id"], ["patient_id"]
    )
    file_row_counts = [
        pq.read_metadata(file).num_rows for file in numbered_df.inputFiles()
    ]
    assert (
        NUM_ROWS <= sum(file_row_counts) <= NUM_ROWS + 2 * 24
        and max(file_row_counts) < NUM_ROWS / 10
    )


def test_after_hours_moves_apply_window_limit_before_shuffle_and_report_all_rows(spark):
    bookings_df = build_skewed_tables(spark).appointments
    moves_df = scheduling.plan_after_hours_moves(bookings_df)
    assert re.search(r"WindowGroupLimit.*37, Partial", plan_of(moves_df))
    day_schedule_df = scheduling.doctor_day_schedule(bookings_df, 1, MONDAY)
    free_slots = QUARTER_HOURS - set(collect_rows(day_schedule_df, "appointment_time"))
    assert collect_rows(moves_df.agg(count("*"), count("new_time"))) == [
        (NUM_ROWS / 3, len(free_slots))
    ]


def test_stateless_stream_keeps_aqe_enabled(spark, folders, output_dir):
    def record_aqe_setting(batch_df, txn):
        txn.notes["adaptive"] = batch_df.sparkSession.conf.get(
            "spark.sql.adaptive.enabled"
        )

    warehouse = Warehouse(spark, output_dir)
    run_stream(
        stream_table(spark, folders["small"], "cases"),
        warehouse,
        record_aqe_setting,
        AVAILABLE_NOW,
    )
    assert warehouse.notes["adaptive"] == "true"


def test_shuffle_partitions_scale_with_input_size_unless_set_explicitly(
    spark, folders, monkeypatch
):
    spark = spark.newSession()
    conf_key = "spark.sql.shuffle.partitions"
    input_bytes = sum(
        path.stat().st_size for path in list_data_files(folders["awkward"])
    )
    monkeypatch.setattr(session, "STORED_BYTES_PER_PARTITION", 100)
    session.configure_shuffle_partitions(spark, [folders["awkward"]])
    assert spark.conf.get(conf_key) == "8"
    spark.conf.unset(conf_key)
    session.configure_shuffle_partitions(spark, [folders["awkward"]])
    assert int(spark.conf.get(conf_key)) == input_bytes // 100


def count_scanned_rows(rows):
    """Run the query and count the rows output by its Parquet scans. Assumes no exchanges."""
    rows.collect()
    scans = rows._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    )


def test_batch_with_distant_ids_scans_only_matching_id_ranges(
    spark, input_dir, output_dir
):
    spark = create_isolated_session(spark, {"spark.sql.adaptive.enabled": "false"})
    write_tables(input_dir)
    ids_df = spark.range(800_000).withColumnRenamed("id", "appointment_id")
    bookings_df = ids_df.withColumn("status_id", lit(5).cast("long"))
    bookings_df.repartition(4).write.mode("append").parquet(
        f"{input_dir}/appointments.parquet"
    )
    JOBS["stream_inactive_diagnoses"](spark, input_dir, output_dir=output_dir)
    with Warehouse(spark, output_dir).transaction() as txn:
        txn.upsert("seen_bookings", txn.read("seen_bookings"), ["appointment_id"])

    batch_df = make_dataframe(
        spark,
        "cases",
        [
            make_case(1, 3),
            make_case(2, 799_000),
            make_case(3, 2**62),
            make_case(4, None),
        ],
    )
    in_range_df = txn.read("seen_bookings").where(
        build_id_range_filter(batch_df, "appointment_id")
    )
    assert count_scanned_rows(in_range_df) < 800_000 / 5
    assert sorted(collect_rows(in_range_df, "appointment_id")) == [3, 799_000]


def test_id_range_filter_handles_sparse_ids_and_empty_input(spark):
    ids_df = spark.range(30_000).select(xxhash64("id").alias("id"))
    assert ids_df.where(build_id_range_filter(ids_df, "id")).count() == 30_000
    assert ids_df.where(build_id_range_filter(ids_df.limit(0), "id")).isEmpty()


def test_routine_checks_avoid_global_sorts_and_rescanning_appointments(spark, folders):
    with scratch_scope() as scratch_paths:
        findings = checks.all_findings(open_tables(spark, folders["small"]), MONDAY)
        plans = "".join(map(plan_of, findings.values()))
        input_files = {file for df in findings.values() for file in df.inputFiles()}
    assert len(scratch_paths) == 2 and "rangepartitioning" not in plans
    assert not any("appointments" in file for file in input_files)


def test_appointment_history_uses_at_most_six_hash_shuffles(spark, folders):
    spark = create_isolated_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    tables = open_tables(spark, folders["small"])
    history_df = changes.appointment_history(
        tables.appointments, tables.appointment_changes
    )
    assert plan_of(history_df).count("Exchange hashpartitioning") <= 6


def test_weekend_move_rounds_stop_when_no_bookings_are_pending(spark):
    with scratch_scope() as scratch_paths:
        bookings_df = make_dataframe(
            spark, "appointments", [booking(1, SATURDAY), booking(2, SATURDAY)]
        )
        assert sorted(
            collect_rows(scheduling.plan_weekend_moves(bookings_df), "round_no")
        ) == [1, 2]
    assert len(scratch_paths) == 4
