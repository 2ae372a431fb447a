"""Test that streaming output is independent of micro-batch boundaries and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest

from tests.support.awkward import generate_edge_case_tables
from tests.support.comparison import assert_matches_definition
from tests.support.failures import list_data_files, stopped_at_commit
from tests.support.rows import (
    CANCELED,
    MONDAY,
    append_parquet_file,
    at,
    booking,
    make_booking_line,
    make_case,
    collect_rows,
    write_tables,
)
from tests.support.sessions import create_isolated_session
from wardbook import Warehouse
from wardbook.catalog import JOBS
from wardbook.operators.task_sizes import TASK_ROWS, TASK_ROWS_SETTING
from wardbook.streaming import bookings
from wardbook.streaming.runner import STATE_STORE_SETTINGS, TriggerConfig

STREAMING_INPUTS = {
    "stream_validate_booking_lines": ["appointment_batches"],
    "stream_daily_volume_by_clinic": ["appointments"],
    "stream_double_booking_alerts": ["appointments"],
    "stream_inactive_diagnoses": ["appointments", "cases"],
    "stream_current_appointments": ["appointment_changes"],
    "stream_outcomes_by_clinic": ["appointment_changes"],
    "stream_hourly_changes": ["appointment_changes"],
}
NUM_MICRO_BATCHES = 4


@pytest.mark.parametrize("name", STREAMING_INPUTS)
def test_restarted_stream_processes_input_exactly_once(
    spark, input_dir, output_dir, name
):
    def run_stream():
        return JOBS[name](
            spark,
            input_dir,
            output_dir=output_dir,
            pace=TriggerConfig(files_per_batch=1),
        )

    def get_batch(batch_index):
        return {
            table: tables[table][batch_index::NUM_MICRO_BATCHES]
            for table in STREAMING_INPUTS[name]
        }

    def append_batch(batch_index):
        for table, rows in get_batch(batch_index).items():
            append_parquet_file(input_dir, table, rows)

    tables = generate_edge_case_tables(seed=3)
    write_tables(input_dir, **tables | get_batch(0))
    run_stream()
    append_batch(1)
    for committed in (False, True):
        with stopped_at_commit(output_dir, 1, committed):
            run_stream()
    append_batch(2)
    append_batch(3)
    assert_matches_definition(run_stream().toArrow(), name, input_dir)


def test_parses_valid_lines_and_quarantines_invalid_lines_as_raw_text(
    spark, input_dir, output_dir
):
    lines = [
        make_booking_line(1, 1),
        make_booking_line(1, 2, "2025-02-30"),
        make_booking_line(1, 1),
    ]
    write_tables(input_dir, appointment_batches=lines)
    bookings.stream_validate_booking_lines(spark, input_dir, output_dir=output_dir)
    read_table = Warehouse(spark, output_dir).read
    assert collect_rows(
        read_table("accepted_lines"), "line_no", "appointment_date"
    ) == [(1, MONDAY)]
    quarantined = collect_rows(
        read_table("quarantined_lines"), "appointment_date", "verdict"
    )
    assert quarantined == [("2025-02-30", "bad_date")]


def test_case_is_buffered_until_matching_booking_arrives(spark, input_dir, output_dir):
    def run_and_collect_case_ids():
        flagged_df = bookings.stream_inactive_diagnoses(
            spark, input_dir, output_dir=output_dir
        )
        pending_df = Warehouse(spark, output_dir).read("waiting_cases")
        return collect_rows(flagged_df, "case_id"), sorted(
            collect_rows(pending_df, "case_id")
        )

    write_tables(
        input_dir,
        cases=[make_case(1, 1), make_case(2, 2), make_case(3, 3), make_case(4, None)],
    )
    assert run_and_collect_case_ids() == ([], [1, 2, 3])
    append_parquet_file(
        input_dir,
        "appointments",
        [booking(1, status=CANCELED), booking(2, status=None)],
    )
    assert run_and_collect_case_ids() == ([1], [3])


def test_processes_new_file_with_old_modification_time(spark, input_dir, output_dir):
    write_tables(input_dir, appointments=[booking(1)])
    bookings.stream_daily_volume_by_clinic(spark, input_dir, output_dir=output_dir)
    append_parquet_file(input_dir, "appointments", [booking(2)])
    os.utime(
        max(list_data_files(Path(input_dir, "appointments.parquet"))), (86_400, 86_400)
    )
    volume_df = bookings.stream_daily_volume_by_clinic(
        spark, input_dir, output_dir=output_dir
    )
    assert collect_rows(volume_df) == [("North", MONDAY, 2)]


def test_stream_rejects_restart_with_different_parameters(spark, folders, output_dir):
    job = partial(
        JOBS["stream_hourly_changes"], spark, folders["small"], output_dir=output_dir
    )
    job()
    with pytest.raises(ValueError, match="use a new output folder"):
        job(late_after_seconds=60)


def test_running_stream_alerts_when_conflicting_booking_arrives(
    spark, input_dir, output_dir
):
    def wait_for_alerts(batch_id):
        deadline = time.monotonic() + 600
        while (warehouse := Warehouse(spark, output_dir)).notes.get(
            "micro_batch"
        ) != batch_id:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)
        return collect_rows(warehouse.read("double_booking_alerts"))

    write_tables(input_dir, appointments=[booking(5)])
    job = bookings.stream_double_booking_alerts
    trigger = TriggerConfig(poll_interval="200 milliseconds")
    stream_session = spark.newSession()
    with ThreadPoolExecutor(1) as executor:
        future = executor.submit(
            job, stream_session, input_dir, output_dir=output_dir, pace=trigger
        )
        try:
            assert wait_for_alerts(0) == []
            append_parquet_file(input_dir, "appointments", [booking(2, patient=2)])
            assert wait_for_alerts(1) == [("doctor", 1, MONDAY, at(9), 2, 2, 5)]
        finally:
            for query in stream_session.streams.active:
                query.stop()
    assert future.result().count() == 1
    assert all(
        stream_session.conf.get(name, None) is None for name in STATE_STORE_SETTINGS
    )


@pytest.mark.parametrize(("task_rows", "shuffles"), [(TASK_ROWS, 1), (1, 2)])
def test_only_large_files_are_repartitioned_before_slot_aggregation(
    spark, input_dir, output_dir, task_rows, shuffles
):
    bookings_with_nulls = [
        booking(None, doctor=None),
        booking(7, None),
        booking(8, time=None),
    ]
    write_tables(input_dir, appointments=[booking(5), booking(5), *bookings_with_nulls])
    spark = create_isolated_session(spark, {TASK_ROWS_SETTING: str(task_rows)})
    original_conf = spark.conf.getAll
    job = bookings.stream_double_booking_alerts
    trigger = TriggerConfig(poll_interval="200 milliseconds")
    with ThreadPoolExecutor(1) as executor:
        future = executor.submit(
            job, spark, input_dir, output_dir=output_dir, pace=trigger
        )
        try:
            deadline = time.monotonic() + 600
            while "micro_batch" not in Warehouse(spark, output_dir).notes:
                assert time.monotonic() < deadline and not future.done()
                time.sleep(0.2)
            plan = spark.streams.active[0]._jsq.explainInternal(False)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert sorted(collect_rows(future.result())) == [
        ("doctor", 1, MONDAY, at(9), 2, 5, 5),
        ("patient", 1, MONDAY, at(9), 3, 5, 5),
    ]
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("name", STREAMING_INPUTS)
def test_stream_without_input_files_returns_empty_table(spark, input_dir, name):
    write_tables(input_dir)
    feeds_dir = Path(input_dir, "feeds")
    for table in STREAMING_INPUTS[name]:
        (feeds_dir / f"{table}.parquet").mkdir(parents=True)
    assert JOBS[name](spark, [input_dir, feeds_dir]).isEmpty()
