"""Test jobs against hand-computed results to catch errors shared with their SQL definitions."""

from datetime import date
from decimal import Decimal

from tests.support.rows import (
    CANCELED,
    MONDAY,
    NO_SHOW,
    SATURDAY,
    SCHEDULED,
    TUESDAY,
    WAITLISTED,
    at,
    collect_multiset,
    booking,
    make_case,
    make_change_event,
    clinic,
    make_diagnosis_code,
    collect_dicts,
    doctor,
    collect_rows,
    patient,
    make_request,
    write_tables,
)
from wardbook import Warehouse
from wardbook.catalog import JOBS

MARCH, APRIL = date(2025, 3, 1), date(2025, 4, 1)
# Thirty days after this Thursday is a Saturday, 5 April.
BIRTH_DATE = date(2025, 3, 6)


def make_prescription(
    prescription_id, appointment_id=1, issued=MONDAY, expires=TUESDAY, **overrides
) -> dict:
    return {
        "prescription_id": prescription_id,
        "appointment_id": appointment_id,
        "issue_date": issued,
        "expiration_date": expires,
        "medication_name": "Made-up tablets",
        "medication_dosage": "1 a day",
    } | overrides


def run(spark, data_dir, name, **tables):
    return JOBS[name](spark, write_tables(data_dir, **tables))


def assert_rows_equal(result_df, *expected):
    assert collect_multiset(result_df) == {row: expected.count(row) for row in expected}


def to_decimals(*values):
    return tuple(map(Decimal, values))


def test_not_null_check_reports_nulls_but_not_blank_strings(spark, input_dir):
    tables = {
        "patients": [patient(2**40, None, email=None, gender=" ")],
        "diagnosis_types": [
            make_diagnosis_code("A", None),
            make_diagnosis_code("B", ""),
        ],
    }
    assert_rows_equal(
        run(spark, input_dir, "check_not_null", **tables),
        ("patients", "date_of_birth", "1099511627776"),
        ("patients", "email", "1099511627776"),
        ("diagnosis_types", "diagnosis_description", "A"),
    )


def test_foreign_key_check_reports_raw_values(spark, input_dir):
    tables = {
        "staff": [doctor(1, 9), doctor(2, None)],
        "appointments": [booking(1), booking(2, doctor=7, patient=8, status=99)],
        "cases": [
            make_case(1, 2, "a "),
            make_case(2, 5, " a"),
            make_case(3, None, None),
        ],
        "prescriptions": [make_prescription(1, 6)],
    }
    assert_rows_equal(
        run(spark, input_dir, "check_foreign_keys", **tables),
        ("staff", "clinic_id", "1", "9"),
        ("appointments", "doctor_id", "2", "7"),
        ("appointments", "patient_id", "2", "8"),
        ("appointments", "status_id", "2", "99"),
        ("cases", "appointment_id", "2", "5"),
        ("cases", "diagnosis_code", "2", " a"),
        ("prescriptions", "appointment_id", "1", "6"),
    )


def test_length_check_counts_code_points_and_trailing_spaces(spark, input_dir):
    genders = ["😀" * 10, "Male" + " " * 7, "é" * 6, None]
    patients = [patient(key, gender=gender) for key, gender in enumerate(genders)]
    assert_rows_equal(
        run(spark, input_dir, "check_lengths", patients=patients),
        ("patients", "gender", "1", 11),
        ("patients", "gender", "2", 12),
    )


def test_gender_domain_check_ignores_only_case_and_trailing_spaces(spark, input_dir):
    genders = ["FEMALE  ", None, "", "M", " Male"]
    patients = [patient(key, gender=gender) for key, gender in enumerate(genders)]
    violations_df = run(spark, input_dir, "check_domain", patients=patients).orderBy(
        "patient_id"
    )
    assert collect_dicts(violations_df) == patients[2:]


def test_prescription_may_expire_on_issue_date(spark, input_dir):
    prescriptions = [
        make_prescription(1, expires=MONDAY),
        make_prescription(2, issued=None),
        make_prescription(3, 99, expires=SATURDAY),
    ]
    assert (
        collect_dicts(
            run(spark, input_dir, "check_row_rule", prescriptions=prescriptions)
        )
        == prescriptions[2:]
    )


def test_inventory_includes_invalid_rows_and_empty_tables(spark, input_dir):
    counts_df = run(
        spark, input_dir, "table_inventory", cases=[make_case(1, None), make_case(2, 9)]
    )
    single_row_counts = dict.fromkeys(
        ["clinics", "staff", "patients", "diagnosis_types"], 1
    )
    other_counts = {"statuses": 8, "appointments": 0, "cases": 2, "prescriptions": 0}
    assert dict(collect_rows(counts_df)) == single_row_counts | other_counts


def test_null_date_check_ignores_null_times(spark, input_dir):
    bookings = [booking(1, None, status=None), booking(2, time=None)]
    violations_df = run(
        spark, input_dir, "null_appointment_dates", appointments=bookings
    )
    assert collect_dicts(violations_df) == bookings[:1]


def test_flags_prescription_without_diagnosis_even_if_status_is_unknown(
    spark, input_dir
):
    statuses = {1: CANCELED, 2: None, 3: 99, 4: SCHEDULED}
    tables = {
        "appointments": [
            booking(key, status=status) for key, status in statuses.items()
        ],
        "cases": [make_case(1, 4, None)],
        "prescriptions": [
            *(make_prescription(key, key) for key in range(1, 6)),
            make_prescription(6, 2, SATURDAY),
        ],
    }
    violations_df = run(spark, input_dir, "questionable_prescriptions", **tables)
    assert_rows_equal(
        violations_df.select("prescription_id", "problem"),
        (1, "inactive_booking"),
        (2, "no_diagnosis"),
        (3, "no_diagnosis"),
        (6, "no_diagnosis"),
        (6, "issued_before_visit"),
    )


def test_scorecard_counts_booking_once_per_rule_and_once_in_total(spark, input_dir):
    tables = {
        "clinics": [clinic(1), clinic(2)],
        "patients": [patient(1), patient(2, BIRTH_DATE)],
        "appointments": [
            booking(1, None, status=SCHEDULED),
            booking(2, SATURDAY, at(7), patient=2),
            booking(3, status=NO_SHOW),
            booking(4, patient=None, status=None),
            booking(5, TUESDAY, status=SCHEDULED),
            booking(6, TUESDAY, doctor=99),
            booking(7, TUESDAY, at(17)),
        ],
        "cases": [make_case(1, 3), make_case(2, 7)],
    }
    assert_rows_equal(
        run(spark, input_dir, "clinic_quality_scorecard", **tables),
        (1, "North", 6, 1, 1, 1, 1, 2, 1, 1, 1, 5),
        (2, "North", *[0] * 10),
    )


def test_review_lists_dates_before_and_after_repair_in_date_order(spark, input_dir):
    bookings = [
        booking(1, TUESDAY),
        booking(2, MONDAY),
        booking(3, BIRTH_DATE),
        booking(4, patient=9),
    ]
    tables = {"patients": [patient(1, BIRTH_DATE)], "appointments": bookings}
    assert collect_rows(run(spark, input_dir, "review_appointments", **tables)) == [
        ("before", 2, 1, BIRTH_DATE, MONDAY, at(9)),
        ("before", 1, 1, BIRTH_DATE, TUESDAY, at(9)),
        ("after", 2, 1, BIRTH_DATE, date(2025, 4, 5), at(9)),
        ("after", 1, 1, BIRTH_DATE, date(2025, 4, 19), at(9)),
    ]


TABLES_NEEDING_THREE_REPAIRS = {
    "patients": [patient(1, BIRTH_DATE), patient(2)],
    "appointments": [
        booking(1, time=None),
        booking(2, date(2025, 4, 7), at(10), patient=2),
        *(
            booking(key, SATURDAY, doctor=None, patient=3, status=CANCELED)
            for key in (3, 4)
        ),
        *(booking(key, TUESDAY, patient=None, status=NO_SHOW) for key in (5, 6)),
    ],
    "cases": [make_case(8, 3), make_case(9, 1)],
    "reschedule_requests": [
        make_request(1, at(10)),
        make_request(2, None),
        make_request(3, at(10), patient=2),
    ],
}


def test_changelog_records_every_repair_step(spark, input_dir):
    saturday = date(2025, 4, 5)
    monday = date(2025, 4, 7)
    assert_rows_equal(
        run(spark, input_dir, "repair_changelog", **TABLES_NEEDING_THREE_REPAIRS),
        (1, "inactive_booking", "cases", 8, None, None, None, None),
        (2, "time_request", "appointments", 1, MONDAY, None, MONDAY, at(10)),
        (3, "before_birth", "appointments", 1, MONDAY, at(10), saturday, at(10)),
        (4, "weekend", "appointments", 1, saturday, at(10), monday, at(10)),
        *(
            (4, "weekend", "appointments", key, SATURDAY, at(9), MONDAY, at(9))
            for key in (3, 4)
        ),
    )


def test_only_new_or_worsened_conflicts_are_attributed_to_repairs(spark, input_dir):
    assert_rows_equal(
        run(spark, input_dir, "repair_induced_clashes", **TABLES_NEEDING_THREE_REPAIRS),
        ("doctor", 1, date(2025, 4, 7), at(10), 1, 2),
        ("patient", 3, MONDAY, at(9), 0, 2),
    )


def test_cleaning_impact_tracks_bookings_moved_between_months(spark, input_dir):
    assert_rows_equal(
        run(
            spark, input_dir, "cleaning_impact_by_month", **TABLES_NEEDING_THREE_REPAIRS
        ),
        ("North", MARCH, 1, 1, 0, 0),
        ("North", APRIL, 1, 0, 1, 2),
    )


def test_slot_is_occupied_only_by_exact_time_match(spark, input_dir):
    times = [*range(at(8, 15), at(17), 900), at(9), at(8, 1)]
    bookings = [
        booking(n, time=time, doctor=9, status=CANCELED) for n, time in enumerate(times)
    ]
    free_slots_df = run(
        spark, input_dir, "doctor_free_slots", appointments=[*bookings, booking(99)]
    )
    assert_rows_equal(free_slots_df, (9, MONDAY, at(8)), (9, MONDAY, at(17)))


def test_diagnosis_share_groups_clinics_by_name(spark, input_dir):
    tables = {
        "clinics": [clinic(1), clinic(2), clinic(3, "East")],
        "staff": [doctor(key, key) for key in (1, 2, 3)],
        "diagnosis_types": [make_diagnosis_code("A"), make_diagnosis_code("B", None)],
        "appointments": [
            *(booking(key, doctor=key) for key in (1, 2, 3, 4)),
            booking(5, status=NO_SHOW),
            booking(6, date(2024, 12, 31)),
        ],
        "cases": [
            *(make_case(n, n) for n in (1, 3, 4, 5, 6)),
            make_case(7, 2, "B"),
            make_case(8, 2, "b "),
        ],
    }
    tables["cases"].append(make_case(9, 3, "?"))
    assert collect_rows(
        run(spark, input_dir, "diagnosis_share_by_clinic", **tables)
    ) == [
        ("East", "A", "A condition", 1, 100),
        ("North", "B", None, 2, Decimal("66.667")),
        ("North", "A", "A condition", 1, Decimal("33.333")),
    ]


def test_outcome_rates_roll_up_by_month_clinic_and_network(spark, input_dir):
    tables = {
        "clinics": [clinic(1), clinic(2, "East")],
        "staff": [doctor(1), doctor(2, 2)],
        "appointments": [
            booking(1, status=CANCELED),
            booking(2, status=WAITLISTED),
            booking(3, APRIL),
            booking(4, doctor=2, status=NO_SHOW),
            booking(5, date(2025, 10, 13)),
            booking(6, status=99),
        ],
    }
    assert_rows_equal(
        run(spark, input_dir, "outcome_rates_rollup", **tables),
        ("month", "North", MARCH, 2, 50, 0, 0),
        ("month", "North", APRIL, 1, 0, 0, 100),
        ("month", "East", MARCH, 1, 0, 100, 0),
        ("clinic", "North", None, 3, *to_decimals("33.333", "0", "33.333")),
        ("clinic", "East", None, 1, 0, 100, 0),
        ("network", None, None, 4, 25, 25, 25),
    )


def test_tied_doctors_share_rank_and_total_includes_doctors_outside_top_n(
    spark, input_dir
):
    booking_counts = {1: 25, 2: 10, 3: 5, 4: 4, 5: 2, 6: 2, 7: 1, 8: 1}
    bookings = [
        booking(100 * d + n, doctor=d)
        for d, count in booking_counts.items()
        for n in range(count)
    ]
    bookings.append(booking(1, doctor=7, status=CANCELED))
    tables = {"staff": [doctor(key) for key in range(1, 10)], "appointments": bookings}
    expected = [
        ("North", key, booking_counts[key], min(key, 5), 2 * booking_counts[key])
        for key in range(1, 7)
    ]
    assert_rows_equal(
        run(spark, input_dir, "busiest_doctors_by_clinic", **tables), *expected
    )


def test_top_diagnoses_use_age_at_visit_date(spark, input_dir):
    tables = {
        "patients": [
            patient(1, date(2007, 3, 4), gender="MALE "),
            patient(2, gender="M"),
        ],
        "diagnosis_types": [
            make_diagnosis_code("A"),
            make_diagnosis_code("B"),
            make_diagnosis_code("C"),
        ],
        "appointments": [booking(1), booking(2, TUESDAY), booking(3, patient=2)],
        "cases": [
            make_case(1, 1),
            make_case(2, 3),
            *(make_case(3 + n, 2, c) for n, c in enumerate("ABbC")),
        ],
    }
    assert_rows_equal(
        run(spark, input_dir, "top_diagnoses_by_age_and_gender", **tables),
        ("0-17", "Male", "A", 1, 1),
        ("18-24", "Male", "B", 2, 1),
        ("18-24", "Male", "A", 1, 2),
        ("18-24", "Male", "C", 1, 2),
    )


def test_status_transitions_use_event_time_not_arrival_order(spark, input_dir):
    change_events = [
        make_change_event(1, 30, booking(1), "delete"),
        *[make_change_event(2, 10, booking(1, status=CANCELED))] * 2,
        make_change_event(3, 10, booking(2, status=SCHEDULED), "insert"),
        make_change_event(4, 20, booking(2, TUESDAY, status=SCHEDULED)),
        make_change_event(5, 20, booking(2, status=None)),
    ]
    tables = {
        "appointments": [booking(1, status=SCHEDULED)],
        "appointment_changes": change_events,
    }
    assert_rows_equal(
        run(spark, input_dir, "status_transitions", **tables),
        ("(new)", "Scheduled", 1, 100),
        ("Scheduled", "Canceled", 1, 50),
        ("Scheduled", "(unknown)", 1, 50),
        ("Canceled", "(deleted)", 1, 100),
    )


def test_reporting_table_keeps_every_booking(spark, input_dir):
    tables = {
        "patients": [
            patient(1, date(2000, 2, 29), gender="female "),
            patient(2, BIRTH_DATE),
        ],
        "staff": [doctor(1), doctor(2, 9)],
        "diagnosis_types": [make_diagnosis_code("A"), make_diagnosis_code("B")],
        "appointments": [
            booking(1, status=CANCELED),
            booking(2, doctor=2, patient=2, status=99),
        ],
        "cases": [
            make_case(1, 1, "b"),
            make_case(2, 1, "A"),
            make_case(3, 1, "a "),
            make_case(4, 2, "?"),
        ],
        "prescriptions": [make_prescription(1), make_prescription(2)],
    }
    common_values = MONDAY, at(9), MARCH, "General"
    assert_rows_equal(
        run(spark, input_dir, "build_reporting_table", **tables),
        (1, 1, 1, *common_values, 1, "North", "Canceled", "Female", 25, 2, "A; B", 2),
        (2, 2, 2, *common_values, 9, None, None, "Other", None, 0, None, 0),
    )


def test_missed_visits_link_to_next_appointment_or_call_back_list(
    spark, input_dir, output_dir
):
    write_tables(
        input_dir,
        patients=[patient(1), patient(2)],
        appointments=[
            booking(1, status=NO_SHOW),
            booking(2, time=at(10)),
            booking(3, TUESDAY),
            booking(4, TUESDAY, None),
            booking(5, date(2025, 10, 12), status=CANCELED),
            booking(6, date(2025, 10, 13), status=CANCELED),
            booking(7, date(2025, 10, 15), status=WAITLISTED),
            booking(8, patient=2, status=NO_SHOW),
            booking(9, TUESDAY, patient=2, status=CANCELED),
            booking(10, APRIL, patient=2, status=SCHEDULED),
            booking(11, patient=3, status=NO_SHOW),
        ],
    )
    assert_rows_equal(
        JOBS["missed_visit_follow_up"](spark, input_dir, output_dir=output_dir),
        (1, 1, MONDAY, 4, 1, "seen"),
        (5, 1, date(2025, 10, 12), 7, 3, "booked"),
        (8, 2, MONDAY, None, None, "lost"),
        (9, 2, TUESDAY, None, None, "lost"),
    )
    call_back_df = Warehouse(spark, output_dir).read("call_back_list")
    assert_rows_equal(
        call_back_df,
        (2, "Patient", "Number 2", "555-2", "patient2@home.example", TUESDAY),
    )


def test_retention_cohorts_include_months_without_visits(spark, input_dir):
    august = date(2025, 8, 1)
    october = date(2025, 10, 1)
    visits = [
        (1, august),
        (1, august),
        (2, date(2025, 8, 31)),
        (3, august),
        (9, august),
    ]
    visits += [(1, date(2025, 10, 11)), (2, date(2025, 10, 12)), (4, october)]
    tables = {
        "patients": [patient(key) for key in range(1, 5)],
        "appointments": [
            booking(n, day, patient=patient_id)
            for n, (patient_id, day) in enumerate(visits)
        ],
    }
    assert_rows_equal(
        run(spark, input_dir, "patient_retention_cohorts", **tables),
        ("North", august, 0, 3, 3, 100),
        ("North", august, 1, 3, 0, 0),
        ("North", august, 2, 3, 1, Decimal("33.333")),
        ("North", october, 0, 1, 1, 100),
    )
