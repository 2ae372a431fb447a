from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support.rows import (
    CANCELED,
    CHECKED_IN,
    MONDAY,
    NO_SHOW,
    SCHEDULED,
    TUESDAY,
    WAITLISTED,
    at,
    booking,
    make_case,
    clinic,
    make_diagnosis_code,
    doctor,
    make_dataframe,
    collect_rows,
    patient,
    make_clinic_tables,
)
from wardbook import ReportingPeriod
from wardbook.operators import diagnoses, patients, volume

PERIOD = ReportingPeriod(today=TUESDAY, start=date(2025, 2, 1), end=date(2025, 3, 31))
FEBRUARY = date(2025, 2, 1)
MARCH = date(2025, 3, 1)


@pytest.fixture(scope="module")
def network(spark):
    """Return tables with two clinics named North and one clinic without staff.

    One of the North clinics has a doctor with no bookings.
    """
    return make_clinic_tables(
        spark,
        clinics=[clinic(1, "North"), clinic(2, "North"), clinic(3, "Empty")],
        staff=[doctor(1, 1), doctor(2, 2), doctor(3, 2), doctor(4, None)],
        appointments=[
            booking(1, FEBRUARY, status=CANCELED),
            booking(2, MONDAY),
            booking(3, MONDAY, doctor=2, status=WAITLISTED),
            booking(4, TUESDAY, patient=2, status=CHECKED_IN),
            booking(5, None),
            booking(6, MONDAY, doctor=4),
            booking(7, MONDAY, status=None),
        ],
    )


def test_completed_counts_cover_all_dates_and_group_by_clinic_id(network):
    completed_df = volume.completed_by_clinic(network)
    assert collect_rows(completed_df) == [
        (3, "Empty", 0),
        (1, "North", 2),
        (2, "North", 0),
    ]


def test_monthly_volume_includes_unbooked_doctors_and_months_without_active_bookings(
    network,
):
    assert collect_rows(volume.monthly_volume_by_clinic(network, PERIOD)) == [
        ("Empty", None, 0),
        ("North", None, 0),
        ("North", FEBRUARY, 0),
        ("North", MARCH, 3),
    ]


def test_outcomes_include_today_and_count_other_statuses_only_in_total(network):
    assert collect_rows(volume.outcomes_by_clinic(network, PERIOD)) == [
        ("North", 4, 1, 0, 1, 1)
    ]


def test_patient_counts_exclude_today_and_group_by_clinic_name(network):
    volume_df = volume.patient_volume_by_clinic(network, PERIOD)
    assert collect_rows(volume_df) == [("North", 2, 1), ("Empty", 0, 0)]
    assert collect_rows(volume.monthly_unique_patients(network, PERIOD)) == [
        ("North", MARCH, 1)
    ]


def test_trend_lookback_window_includes_days_before_period(spark):
    tables = make_clinic_tables(
        spark, appointments=[booking(n, FEBRUARY - timedelta(n)) for n in (6, 7, 8)]
    )
    trend_df = volume.daily_volume_trend(tables, PERIOD).orderBy("appointment_date")
    metrics = collect_rows(
        trend_df, "total_appointments", "avg_7_days", "change_from_last_week"
    )
    assert metrics == [(0, 1 / 7, -1), (0, 0.0, -1), *[(0, 0.0, 0)] * 57]


def test_busiest_doctors_returns_more_than_five_rows_on_ties(spark):
    counts = [9, 9, 8, 7, 6, 5, 5, 4, 20]
    doctor_ids = [
        doctor_id for doctor_id, count in enumerate(counts) for _ in range(count)
    ]
    tables = make_clinic_tables(
        spark,
        staff=[doctor(doctor_id) for doctor_id in range(8)],
        appointments=[
            booking(n, doctor=doctor_id) for n, doctor_id in enumerate(doctor_ids)
        ],
    )
    busiest_df = volume.busiest_doctors(tables, PERIOD)
    assert collect_rows(busiest_df, "staff_id", "appointments_count") == list(
        enumerate(counts[:7])
    )


def test_age_bands_are_contiguous_and_exclude_future_birth_dates(spark):
    birth_dates = [
        TUESDAY.replace(year=2025 - age) for age in (-1, 0, 17, 18, 84, 85, 120)
    ] + [None]
    patients_df = make_dataframe(
        spark,
        "patients",
        [patient(key, birth_date) for key, birth_date in enumerate(birth_dates)],
    )
    assert collect_rows(patients.age_distribution(patients_df, TUESDAY)) == [
        (2, 1, 0, 0, 0, 0, 0, 1, 2)
    ]


def test_gender_distribution_excludes_unrecognized_values(spark):
    genders = ["male ", "FEMALE", "Other", " Male", "", None]
    patients_df = make_dataframe(
        spark, "patients", [patient(n, gender=value) for n, value in enumerate(genders)]
    )
    assert collect_rows(patients.gender_distribution(patients_df)) == [(1, 1, 1)]
    assert collect_rows(patients.gender_distribution(patients_df.limit(0))) == [
        (None, None, None)
    ]


def test_gap_between_visits_ignores_no_shows(spark):
    tables = make_clinic_tables(
        spark,
        staff=[doctor(1, 1), doctor(2, 2), doctor(3, 3)],
        patients=[patient(1), patient(2), patient(3)],
        appointments=[
            booking(1, FEBRUARY),
            booking(2, MARCH, doctor=3, status=NO_SHOW),
            booking(3, MONDAY, at(8), doctor=2),
            booking(4, MONDAY, None),
            booking(5, date(2025, 4, 1), status=CANCELED),
            booking(6, date(2025, 5, 1), status=SCHEDULED),
            booking(7, patient=2),
            booking(8, patient=2, doctor=2),
        ],
    )
    assert sorted(collect_rows(patients.patient_visit_summary(tables, TUESDAY))) == [
        (1, 3, 1, 2, MONDAY, 2, 30, date(2025, 5, 1)),
        (2, 2, 0, 2, MONDAY, 2, None, None),
        (3, 0, 0, 0, None, None, None, None),
    ]


def test_diagnosis_share_counts_only_cases_with_known_codes(spark):
    codes = ["b ", *["A"] * 63, "unknown", None]
    tables = make_clinic_tables(
        spark,
        diagnosis_types=[make_diagnosis_code("A"), make_diagnosis_code("B", None)],
        appointments=[booking(1)],
        cases=[make_case(key, 1, code) for key, code in enumerate(codes)],
    )
    shares_df = diagnoses.diagnosis_share(
        diagnoses.period_diagnoses(tables, PERIOD), tables
    )
    assert collect_rows(shares_df) == [
        ("A", "A condition", 63, Decimal("98.438")),
        ("B", None, 1, Decimal("1.563")),
    ]


def test_conditions_are_deduplicated_and_sorted_by_code(spark):
    codes_by_patient = {1: ["A", "a "], 2: ["A 1", "A"], 3: ["A", "unknown"]}
    pairs = [(key, code) for key, codes in codes_by_patient.items() for code in codes]
    tables = make_clinic_tables(
        spark,
        patients=[patient(key, date(2000, 4, 1)) for key in codes_by_patient],
        diagnosis_types=[
            make_diagnosis_code("A", "zeta"),
            make_diagnosis_code("A 1", None),
        ],
        appointments=[booking(key, patient=key) for key in codes_by_patient],
        cases=[make_case(case_id, *pair) for case_id, pair in enumerate(pairs)],
    )
    diagnoses_df = diagnoses.period_diagnoses(tables, PERIOD)
    with_list_df = diagnoses.multi_condition_patients(diagnoses_df, tables)
    assert collect_rows(with_list_df, "patient_id", "diagnoses_list") == [
        (2, "A - zeta; A 1 - ")
    ]
    with_age_df = diagnoses.multi_condition_patients_with_age(
        diagnoses_df, tables, PERIOD
    )
    assert collect_rows(with_age_df, "patient_id", "diagnoses_count") == [
        (2, 2),
        (3, 2),
    ]
    assert collect_rows(with_age_df, "patient_age") == [24, 24]
