from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from tests.support import brute_force
from tests.support.brute_force import QUARTER_HOURS, get_slot_keys
from tests.support.rows import (
    CANCELED,
    MONDAY,
    SATURDAY,
    SCHEDULED,
    TUESDAY,
    WEDNESDAY,
    at,
    collect_multiset,
    booking,
    collect_dicts,
    doctor,
    make_dataframe,
    collect_rows,
    patient,
    read_table_rows,
    make_clinic_tables,
    write_tables,
)
from wardbook import Warehouse
from wardbook.operators import scheduling
from wardbook.operators.rebuilding import rebuild_schedule
from wardbook.plans import scheduling as jobs

INPUT_FOLDERS = ["medium", "awkward"]


def index_by_id(rows):
    rows_by_id = {row["appointment_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def get_doctor_day_key(row):
    return row["doctor_id"], row["appointment_date"]


def find_conflicting_groups(appointments):
    ids_by_slot = defaultdict(list)
    for key, row in sorted(appointments.items()):
        ids_by_slot[(*get_doctor_day_key(row), row["appointment_time"])].append(key)
    return [
        keys for slot, keys in ids_by_slot.items() if None not in slot and len(keys) > 1
    ]


def find_after_hours_ids(appointments):
    times_by_id = {key: row["appointment_time"] for key, row in appointments.items()}
    return {
        key
        for key, time in times_by_id.items()
        if time is not None and not at(8) <= time <= at(17)
    }


def assert_valid_slot_allocation(moves, original, warehouse):
    """Assert that moves get distinct free slots whenever available and are all persisted."""
    free_slots = defaultdict(QUARTER_HOURS.copy)
    for row in original.values():
        free_slots[get_doctor_day_key(row)].discard(row["appointment_time"])
    expected = dict(original)
    for key, move in moves.items():
        assert get_doctor_day_key(move) == get_doctor_day_key(original[key])
        assert move["old_time"] == original[key]["appointment_time"]
        if move["new_time"] is not None:
            assert None not in get_doctor_day_key(move)
            free_slots[get_doctor_day_key(move)].remove(move["new_time"])
            expected[key] = original[key] | {"appointment_time": move["new_time"]}
    overbooked_days = {
        get_doctor_day_key(move) for move in moves.values() if move["new_time"] is None
    }
    assert all(
        None in doctor_day or not free_slots[doctor_day]
        for doctor_day in overbooked_days
    )
    assert index_by_id(collect_dicts(warehouse.read("appointments"))) == expected
    return expected


def assert_conflict_free(schedule, birth_dates):
    assert not find_after_hours_ids(schedule)
    assert set(
        Counter(
            slot for row in schedule.values() for slot in get_slot_keys(row)
        ).values()
    ) == {1}
    for row in schedule.values():
        if day := row["appointment_date"]:
            assert day.weekday() < 5 and day >= (
                birth_dates.get(row["patient_id"]) or day
            )


def test_doctor_day_schedule_filters_by_doctor_and_day(spark, input_dir):
    appointments = [
        booking(1),
        booking(2, time=None),
        booking(3, TUESDAY),
        booking(4, doctor=2),
    ]
    write_tables(input_dir, appointments=appointments)
    schedule_df = jobs.doctor_day_schedule(spark, input_dir, doctor_id=1, day=MONDAY)
    assert collect_rows(schedule_df, "appointment_id") == [1, 2]
    with pytest.raises(ValueError, match="both a doctor and a day"):
        jobs.doctor_day_schedule(spark, input_dir, doctor_id=1)


@pytest.mark.parametrize("tables", INPUT_FOLDERS)
def test_double_bookings_move_to_free_slots_on_same_day(
    spark, folders, tables, output_dir
):
    data_dir = folders[tables]
    original = index_by_id(read_table_rows(data_dir, "appointments"))
    moves = index_by_id(
        collect_dicts(
            jobs.resolve_double_bookings(spark, data_dir, output_dir=output_dir)
        )
    )
    warehouse = Warehouse(spark, output_dir)
    assert set(moves) == {
        key for keys in find_conflicting_groups(original) for key in keys[1:]
    }
    updated = assert_valid_slot_allocation(moves, original, warehouse)
    remaining_count = sum(map(len, find_conflicting_groups(updated)))
    assert collect_rows(warehouse.read("remaining_findings")) == [
        ("doctor_double_bookings", remaining_count)
    ]


@pytest.mark.parametrize("tables", INPUT_FOLDERS)
def test_after_hours_bookings_move_to_free_slots_on_same_day(
    spark, folders, tables, output_dir
):
    data_dir = folders[tables]
    original = index_by_id(read_table_rows(data_dir, "appointments"))
    moves = index_by_id(
        collect_dicts(
            jobs.move_after_hours_appointments(spark, data_dir, output_dir=output_dir)
        )
    )
    warehouse = Warehouse(spark, output_dir)
    assert set(moves) == find_after_hours_ids(original)
    updated = assert_valid_slot_allocation(moves, original, warehouse)
    assert collect_rows(warehouse.read("remaining_findings"), "finding_count") == [
        len(find_after_hours_ids(updated))
    ]


def test_after_hours_moves_preserve_order_and_use_nearest_slots(spark):
    times = [at(6), at(7), at(8), at(18), at(19)]
    appointments_df = make_dataframe(
        spark, "appointments", [booking(n, time=time) for n, time in enumerate(times)]
    )
    moves = dict(
        collect_rows(
            scheduling.plan_after_hours_moves(appointments_df), "old_time", "new_time"
        )
    )
    assert moves == {
        at(6): at(8, 15),
        at(7): at(8, 30),
        at(18): at(16, 45),
        at(19): at(17),
    }


def test_overbooked_day_allocates_every_free_slot(spark):
    appointments_df = make_dataframe(
        spark, "appointments", [booking(key, time=at(20)) for key in range(50)]
    )
    new_times = collect_multiset(
        scheduling.plan_after_hours_moves(appointments_df), "new_time"
    )
    assert new_times == {None: 13, **dict.fromkeys(QUARTER_HOURS, 1)}


@pytest.mark.parametrize("tables", INPUT_FOLDERS)
def test_weekend_rescheduling_matches_brute_force(spark, folders, tables, output_dir):
    data_dir = folders[tables]
    original = index_by_id(read_table_rows(data_dir, "appointments"))
    expected = brute_force.reschedule_weekend_bookings(list(original.values()))
    moves_df = jobs.place_weekend_appointments(spark, data_dir, output_dir=output_dir)
    assert collect_multiset(moves_df) == Counter(expected)
    moved = {
        key: original[key] | {"appointment_date": day}
        for key, _, day, _ in expected
        if day
    }
    assert (
        index_by_id(collect_dicts(Warehouse(spark, output_dir).read("appointments")))
        == original | moved
    )


def test_eligible_weekend_booking_blocks_later_ones_even_if_unplaced(spark):
    doctor_patient_ids = {1: (1, 1), 2: (1, 2), 3: (3, 2), 4: (4, 4), 5: (5, 4)}
    weekend_bookings = [
        booking(key, SATURDAY, doctor=d, patient=p)
        for key, (d, p) in doctor_patient_ids.items()
    ]
    appointments_df = make_dataframe(
        spark, "appointments", [*weekend_bookings, booking(6, doctor=4, patient=None)]
    )
    moves_df = scheduling.plan_weekend_moves(appointments_df, days_to_try=1)
    expected_dates = {1: MONDAY, 2: None, 3: None, 4: None, 5: MONDAY}
    assert dict(collect_rows(moves_df, "appointment_id", "new_date")) == expected_dates


@pytest.mark.parametrize("tables", INPUT_FOLDERS)
def test_rebuild_fixes_all_violations_and_preserves_valid_bookings(
    spark, folders, tables, output_dir
):
    data_dir = folders[tables]
    original = index_by_id(read_table_rows(data_dir, "appointments"))
    birth_dates = {
        row["patient_id"]: row["date_of_birth"]
        for row in read_table_rows(data_dir, "patients")
    }
    staff = read_table_rows(data_dir, "staff")
    team_by_doctor = {
        row["staff_id"]: (row["clinic_id"], row["specialization"]) for row in staff
    }
    rebuilt_df = jobs.rebuild_conflict_free_schedule(
        spark, data_dir, output_dir=output_dir
    )
    schedule = index_by_id(collect_dicts(rebuilt_df))
    warehouse = Warehouse(spark, output_dir)

    assert schedule.keys() == original.keys()
    assert_conflict_free(schedule, birth_dates)
    assert set(collect_rows(warehouse.read("remaining_findings"), "finding_count")) == {
        0
    }
    slot_counts = Counter(
        slot for row in original.values() for slot in get_slot_keys(row)
    )
    after_hours_ids = find_after_hours_ids(original)
    for key, old in original.items():
        new, day = schedule[key], old["appointment_date"]
        changed_columns = {name for name in old if new[name] != old[name]}
        assert changed_columns <= {"doctor_id", "appointment_date", "appointment_time"}
        assert all(None not in (old[name], new[name]) for name in changed_columns)
        assert (new["remedy"] == "kept") == (not changed_columns)
        assert (new["remedy"] == "colleague") == ("doctor_id" in changed_columns)
        assert team_by_doctor.get(new["doctor_id"]) == team_by_doctor.get(
            old["doctor_id"]
        )
        has_invalid_date = day and (
            day.weekday() > 4 or day < (birth_dates.get(old["patient_id"]) or day)
        )
        has_conflict = any(slot_counts[slot] > 1 for slot in get_slot_keys(old))
        assert (
            not changed_columns
            or has_invalid_date
            or has_conflict
            or key in after_hours_ids
        )


def test_rebuild_applies_least_disruptive_remedy(spark):
    full_day_bookings = [
        booking(100 * doctor_id + n, WEDNESDAY, time, doctor=doctor_id, patient=None)
        for doctor_id in (2, 4)
        for n, time in enumerate(QUARTER_HOURS)
    ]
    tables = make_clinic_tables(
        spark,
        staff=[doctor(1, 9), doctor(2), doctor(3), doctor(4, specialization="Skin")],
        patients=[patient(4, TUESDAY)],
        appointments=[
            booking(1, status=CANCELED),
            booking(2, patient=2),
            booking(3, SATURDAY, at(19), patient=3),
            booking(4, MONDAY, at(12), patient=4),
            booking(5, WEDNESDAY, doctor=2, patient=5, status=SCHEDULED),
            booking(6, WEDNESDAY, doctor=4, patient=6, status=SCHEDULED),
            booking(7, None, at(6)),
            booking(8, time=at(8, 45), doctor=None),
            *full_day_bookings,
        ],
    )
    rebuilt_df = (
        rebuild_schedule(tables).where("appointment_id < 100").orderBy("appointment_id")
    )
    assert collect_rows(
        rebuilt_df, "remedy", "doctor_id", "appointment_date", "appointment_time"
    ) == [
        ("same_day", 1, MONDAY, at(9, 15)),
        ("kept", 1, MONDAY, at(9)),
        ("nearest_valid", 1, MONDAY, at(17)),
        ("nearest_valid", 1, TUESDAY, at(12)),
        ("colleague", 3, WEDNESDAY, at(9)),
        ("later_day", 4, WEDNESDAY + timedelta(1), at(9)),
        ("nearest_valid", 1, None, at(8)),
        ("kept", None, MONDAY, at(8, 45)),
    ]


def test_duplicate_bookings_fill_following_working_days_without_gaps(spark):
    max_date_bookings = [
        booking(key, date.max, doctor=2, patient=2) for key in range(-40, 0)
    ]
    tables = make_clinic_tables(
        spark,
        staff=[doctor(1), doctor(2)],
        appointments=[*max_date_bookings, *[booking(key) for key in range(37 * 7)]],
    )
    rebuilt_rows = collect_dicts(rebuild_schedule(tables, allow_other_doctor=False))
    placed = index_by_id([row for row in rebuilt_rows if row["remedy"] != "unplaced"])
    assert_conflict_free(placed, {})
    expected_days = [
        *[MONDAY + timedelta(offset) for offset in (0, 1, 2, 3, 4, 7, 8)],
        date.max,
    ]
    assert Counter(row["appointment_date"] for row in placed.values()) == dict.fromkeys(
        expected_days, 37
    )
    assert len(rebuilt_rows) - len(placed) == 3
