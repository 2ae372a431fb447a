from datetime import date, timedelta
from itertools import permutations

from tests.support.comparison import assert_matches_definition
from tests.support.failures import list_data_files
from tests.support.rows import (
    CANCELED,
    MONDAY,
    NO_SHOW,
    at,
    collect_multiset,
    booking,
    make_case,
    make_dataframe,
    collect_rows,
    patient,
    read_table_rows,
    make_clinic_tables,
)
from wardbook import Warehouse
from wardbook.operators import checks
from wardbook.plans.validation import validate_clinic_data


def test_business_hours_boundaries_are_inclusive(spark):
    times = [at(7, 59, 59), at(8), at(17), at(17, 0, 1), None]
    bookings_df = make_dataframe(
        spark, "appointments", [booking(n, time=time) for n, time in enumerate(times)]
    )
    assert collect_rows(
        checks.after_hours_appointments(bookings_df), "appointment_id"
    ) == [0, 3]
    custom_hours_df = checks.after_hours_appointments(
        bookings_df, opens=at(7), closes=at(16)
    )
    assert collect_rows(custom_hours_df, "appointment_id") == [2, 3]


def test_null_dates_count_as_double_booking_for_patients_but_not_doctors(spark):
    bookings_df = make_dataframe(
        spark, "appointments", [booking(1, None), booking(2, None, status=CANCELED)]
    )
    assert collect_rows(checks.doctor_double_bookings(bookings_df)) == []
    assert collect_rows(checks.patient_double_bookings(bookings_df)) == [
        (1, None, at(9), 2)
    ]


def test_birth_date_may_equal_booking_date_or_today(spark):
    tables = make_clinic_tables(
        spark,
        patients=[
            patient(1, MONDAY),
            patient(2, None),
            patient(3, MONDAY + timedelta(1)),
        ],
        appointments=[booking(1), booking(2, patient=2), booking(3, patient=3)],
    )
    before_birth_df = checks.appointments_before_birth(
        tables.appointments, tables.patients
    )
    assert collect_rows(before_birth_df) == [(3, 3, date(2025, 3, 4), MONDAY)]
    assert collect_rows(
        checks.invalid_birth_dates(tables.patients, MONDAY), "patient_id"
    ) == [2, 3]


def test_case_with_null_diagnosis_code_is_counted_but_not_listed(spark):
    inactive_bookings = [booking(1, status=CANCELED), booking(2, status=NO_SHOW)]
    tables = make_clinic_tables(
        spark,
        appointments=[*inactive_bookings, booking(3), booking(4)],
        cases=[
            make_case(1, 1),
            make_case(2, 1),
            make_case(3, 2, None),
            make_case(4, 3, None),
            make_case(5, None),
        ],
    )
    assert collect_multiset(checks.inactive_diagnoses(tables)) == {
        (1, "Canceled", "A"): 2
    }
    assert checks.cases_on_inactive_bookings(tables).count() == 3
    assert collect_rows(
        checks.completed_without_diagnosis(tables), "appointment_id"
    ) == [4]


def test_overlap_counts_match_brute_force_pairwise_comparison(spark, folders):
    rows = read_table_rows(folders["awkward"], "appointments")
    timed_rows = [
        row
        for row in rows
        if None not in (row["appointment_date"], row["appointment_time"])
    ]
    expected_counts = {row["appointment_id"]: [0, 0] for row in timed_rows}
    for left, right in permutations(timed_rows, 2):
        times_overlap = abs(left["appointment_time"] - right["appointment_time"]) < 3600
        if times_overlap and left["appointment_date"] == right["appointment_date"]:
            for index, id_column in enumerate(("doctor_id", "patient_id")):
                expected_counts[left["appointment_id"]][index] += (
                    left[id_column] == right[id_column] is not None
                )
    overlaps_df = checks.overlapping_appointments(
        make_dataframe(spark, "appointments", rows), duration=3600
    )
    assert set(
        collect_rows(
            overlaps_df, "appointment_id", "doctor_overlaps", "patient_overlaps"
        )
    ) == {(key, *counts) for key, counts in expected_counts.items() if any(counts)}


def test_validation_writes_findings_per_check_without_modifying_input(
    spark, folders, output_dir
):
    folder = folders["awkward"]
    input_snapshot = {path: path.read_bytes() for path in list_data_files(folder)}
    counts = dict(
        collect_rows(validate_clinic_data(spark, folder, output_dir=output_dir))
    )
    warehouse = Warehouse(spark, output_dir)
    assert len(counts) == 9
    for name, count in counts.items():
        findings = warehouse.read(name).toArrow()
        assert findings.num_rows == count > 0
        assert_matches_definition(findings, name, folder, in_order=False)
    assert {
        path: path.read_bytes() for path in list_data_files(folder)
    } == input_snapshot
