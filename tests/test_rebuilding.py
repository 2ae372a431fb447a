"""Tests that schedule rebuilding gives each booking the least disruptive remedy available."""

from collections import defaultdict
from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from tests.support.brute_force import QUARTER_HOURS
from tests.support.rows import (
    MONDAY,
    SCHEDULED,
    at,
    collect_multiset,
    booking,
    collect_dicts,
    doctor,
    collect_rows,
    make_clinic_tables,
)
from wardbook.operators import remedies
from wardbook.operators.rebuilding import summarize_schedule_changes, rebuild_schedule


def build_overbooked_tables():
    """Return booking rows skewed toward one patient and two doctors, one with busy colleagues."""
    rng = Random(1)
    return [
        booking(
            key,
            MONDAY + timedelta(rng.choice([0, 0, 0, 1, 2, 4, 8])),
            rng.choice(sorted(QUARTER_HOURS)),
            doctor=rng.choice([1, 1, 1, 2, 3, 4, 4, 4, 5, None]),
            patient=rng.choice(
                [1, 1, 1, 2, rng.randrange(3, 40), rng.randrange(40, 999), None]
            ),
        )
        for key in range(1200)
    ]


@pytest.mark.parametrize("task_rows", [remedies.ROWS_PER_TASK, 150])
def test_uses_least_disruptive_remedy_and_earliest_available_day(spark, task_rows):
    staff = [doctor(1), doctor(2), doctor(3), doctor(4, 2)]
    tables = make_clinic_tables(
        spark, staff=staff, appointments=build_overbooked_tables()
    )
    rebuilt_rows = collect_dicts(rebuild_schedule(tables, task_rows=task_rows))
    booked_slots = defaultdict(set)
    for row in rebuilt_rows:
        for id_column in ("doctor_id", "patient_id"):
            if row[id_column] is not None:
                day = booked_slots[id_column, row[id_column], row["appointment_date"]]
                assert row["appointment_time"] not in day
                day.add(row["appointment_time"])

    def has_free_slot(row, doctor_id, day):
        busy_slots = (
            booked_slots["doctor_id", doctor_id, day]
            | booked_slots["patient_id", row["patient_id"], day]
        )
        return day.weekday() < 5 and busy_slots != QUARTER_HOURS

    assert {row["remedy"] for row in rebuilt_rows} == {
        "kept",
        "same_day",
        "colleague",
        "later_day",
    }
    for row in rebuilt_rows:
        old_doctor_id, day = row["old_doctor_id"], row["old_date"]
        if row["remedy"] == "colleague":
            assert not has_free_slot(row, old_doctor_id, day)
        if row["remedy"] == "later_day":
            assert not any(
                has_free_slot(row, colleague_id, day)
                for colleague_id in (1, 2, 3)
                if old_doctor_id in (1, 2, 3)
            )
            skipped_offsets = range((row["appointment_date"] - day).days)
            assert not any(
                has_free_slot(row, old_doctor_id, day + timedelta(offset))
                for offset in skipped_offsets
            )


@pytest.mark.parametrize("task_rows", [remedies.ROWS_PER_TASK, 8])
def test_reassigns_all_displaced_bookings_to_only_available_doctor(spark, task_rows):
    existing_bookings = [
        booking(100 * doctor_id + n, MONDAY, time, doctor=doctor_id, patient=None)
        for doctor_id in range(1, 10)
        for n, time in enumerate(QUARTER_HOURS)
    ]
    conflicting_bookings = [
        booking(key, patient=key, status=SCHEDULED) for key in range(20)
    ]
    tables = make_clinic_tables(
        spark,
        staff=list(map(doctor, range(1, 11))),
        appointments=existing_bookings + conflicting_bookings,
    )
    rebuilt_df = rebuild_schedule(tables, task_rows=task_rows)
    moved_df = rebuilt_df.where("appointment_id < 100")
    assert collect_multiset(moved_df, "remedy", "doctor_id", "appointment_date") == {
        ("colleague", 10, MONDAY): 20
    }
    assert sorted(
        collect_rows(summarize_schedule_changes(rebuilt_df, tables.statuses))
    ) == [
        ("colleague", "Scheduled", 20, 0, 0),
        ("kept", "Completed", len(existing_bookings), 0, 0),
    ]


def test_keeps_booking_when_its_only_conflicting_booking_is_moved(spark):
    conflict_chain = [
        booking(n, time=at(9, 7), doctor=n // 2, patient=(n + 1) // 2) for n in range(5)
    ]
    rebuilt_df = rebuild_schedule(
        make_clinic_tables(spark, appointments=conflict_chain)
    ).orderBy("appointment_id")
    assert collect_rows(rebuilt_df, "remedy") == [
        "kept",
        "same_day",
        "kept",
        "same_day",
        "kept",
    ]


def test_reschedules_up_to_max_date(spark):
    thursday = date.max - timedelta(1)
    tables = make_clinic_tables(
        spark, appointments=[booking(key, thursday) for key in range(2 * 37)]
    )
    assert collect_multiset(rebuild_schedule(tables), "appointment_date") == {
        thursday: 37,
        date.max: 37,
    }


def test_skewed_queue_is_distributed_evenly_across_tasks(spark):
    booking_columns = {
        name: lit(value) for name, value in booking(0, time=at(9)).items()
    }
    queue_df = spark.range(400_000).withColumns(
        booking_columns | {"appointment_id": col("id")}
    )
    calendars_df = spark.createDataFrame(
        [], "kind string, person_id long, day int, taken long"
    )
    assigned_df = remedies.assign_queues_to_tasks(
        queue_df, calendars_df, tasks=40, task_rows=10_000, seed=0
    )
    task_sizes = collect_rows(assigned_df.groupBy("task").count(), "count")
    assert len(task_sizes) == 40 and max(task_sizes) < 11_000
