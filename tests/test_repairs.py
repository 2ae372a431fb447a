from dataclasses import replace
from datetime import date
from functools import partial

import pytest
from pyspark.sql.functions import lit

from tests.support.comparison import assert_matches_definition
from tests.support.failures import stopped_at_commit
from tests.support.rows import (
    CANCELED,
    MONDAY,
    SATURDAY,
    SUNDAY,
    TUESDAY,
    append_parquet_file,
    at,
    collect_multiset,
    booking,
    make_case,
    collect_dicts,
    make_dataframe,
    collect_rows,
    patient,
    make_request,
    make_clinic_tables,
    write_tables,
)
from wardbook import Warehouse
from wardbook.operators import repairs
from wardbook.plans import auditing, cleaning
from wardbook.plans.steps import Run

BIRTH_DATE = date(2025, 7, 7)
BOOKINGS_BEFORE_BIRTH = [
    booking(3, date(2025, 2, 26)),
    booking(1, date(2025, 4, 17)),
    booking(2, date(2025, 6, 20)),
]


def collect_dates_by_id(bookings_df):
    return dict(collect_rows(bookings_df, "appointment_id", "appointment_date"))


def test_deletes_only_cases_on_inactive_bookings(spark):
    tables = make_clinic_tables(
        spark,
        appointments=[booking(1, status=CANCELED), booking(2, status=None), booking(3)],
        cases=[
            make_case(1, 1),
            make_case(2, 1, None),
            make_case(3, 2),
            make_case(4, 3),
            make_case(5, None),
            make_case(6, 99),
        ],
    )
    assert sorted(
        collect_rows(repairs.delete_inactive_diagnoses(tables), "case_id")
    ) == [3, 4, 5, 6]


def test_latest_non_null_requested_time_applies_to_all_bookings_of_doctor_patient_pair(
    spark,
):
    tables = make_clinic_tables(
        spark,
        appointments=[booking(1), booking(2, TUESDAY, None), booking(3, patient=None)],
        reschedule_requests=[
            make_request(1, at(10)),
            make_request(2, at(11, 45)),
            make_request(3, None),
            make_request(4, at(13), patient=None),
        ],
    )
    rescheduled_df = repairs.reschedule_time(
        tables.appointments, tables.reschedule_requests
    )
    times_by_id = dict(
        collect_rows(rescheduled_df, "appointment_id", "appointment_time")
    )
    assert times_by_id == {1: at(11, 45), 2: at(11, 45), 3: at(9)}


def test_prebirth_bookings_are_rescheduled_two_weeks_apart_in_date_order(spark):
    tables = make_clinic_tables(
        spark,
        patients=[patient(1, BIRTH_DATE)],
        appointments=[*BOOKINGS_BEFORE_BIRTH, booking(4, BIRTH_DATE)],
    )
    fixed_df = repairs.fix_prebirth_dates(tables.appointments, tables.patients)
    expected = {
        3: date(2025, 8, 6),
        1: date(2025, 8, 20),
        2: date(2025, 9, 3),
        4: BIRTH_DATE,
    }
    assert collect_dates_by_id(fixed_df) == expected


def test_review_and_repair_can_be_limited_to_selected_bookings(spark):
    tables = make_clinic_tables(
        spark, patients=[patient(1, BIRTH_DATE)], appointments=BOOKINGS_BEFORE_BIRTH
    )

    def get_review_ids(bookings_df, **options):
        selected_df = repairs.chosen_bookings(bookings_df, patient_id=1, ids=[1, 2])
        return collect_rows(
            repairs.build_booking_review(selected_df, tables.patients, **options),
            "appointment_id",
        )

    selected_df = repairs.chosen_bookings(tables.appointments, ids=[1, 2])
    plan_df = repairs.plan_prebirth_dates(
        selected_df, tables.patients, first_after_days=1, spacing_days=7
    )
    fixed_df = repairs.fix_prebirth_dates(tables.appointments, tables.patients, plan_df)
    assert collect_dates_by_id(fixed_df) == {
        3: date(2025, 2, 26),
        1: date(2025, 7, 8),
        2: date(2025, 7, 15),
    }
    assert (
        get_review_ids(tables.appointments, only_before_birth=True)
        == get_review_ids(fixed_df)
        == [1, 2]
    )
    assert get_review_ids(fixed_df, only_before_birth=True) == []


def test_shifts_saturday_to_monday_and_sunday_to_tuesday(spark):
    bookings = [
        booking(1, SATURDAY),
        booking(2, SUNDAY),
        booking(3, MONDAY),
        booking(4, None),
    ]
    shifted_df = repairs.shift_weekend_appointments(
        make_dataframe(spark, "appointments", bookings)
    )
    assert collect_dates_by_id(shifted_df) == {
        1: MONDAY,
        2: TUESDAY,
        3: MONDAY,
        4: None,
    }


def test_doctor_and_patient_conflicts_are_deduplicated(spark):
    doctor_patient_pairs = {
        1: (1, 9),
        2: (None, 1),
        3: (1, 1),
        4: (9, 9),
        5: (None, None),
    }
    weekend_bookings = [
        booking(key, SATURDAY, doctor=d, patient=p)
        for key, (d, p) in doctor_patient_pairs.items()
    ]
    weekday_bookings = [booking(6), booking(7), booking(8, doctor=None, patient=None)]
    conflicts_df = repairs.weekend_shift_conflicts(
        make_dataframe(spark, "appointments", weekend_bookings + weekday_bookings)
    )
    assert sorted(collect_rows(conflicts_df)) == [1, 2, 3]


def test_cleaning_resumes_after_interruption_and_is_idempotent(
    spark, folders, output_dir
):
    source_dir = folders["awkward"]
    with stopped_at_commit(output_dir, 3):
        cleaning.clean_clinic_data(spark, source_dir, output_dir=output_dir)
    interrupted_warehouse = Warehouse(spark, output_dir)
    assert collect_rows(interrupted_warehouse.read("repair_audit"), "step_no") == [1, 2]
    partially_cleaned_df = interrupted_warehouse.read("appointments").drop(
        "month_start"
    )
    assert_matches_definition(
        partially_cleaned_df.toArrow(), "reschedule_time", source_dir
    )

    cleaned_df = cleaning.clean_clinic_data(spark, source_dir, output_dir=output_dir)
    resumed_warehouse = Warehouse(spark, output_dir)
    assert_matches_definition(cleaned_df.toArrow(), "clean_clinic_data", source_dir)
    assert collect_rows(resumed_warehouse.read("repair_audit"), "step_no") == [
        1,
        2,
        3,
        4,
    ]
    assert resumed_warehouse.tables["cases"] == interrupted_warehouse.tables["cases"]
    assert collect_multiset(
        cleaning.clean_clinic_data(spark, [source_dir, output_dir])
    ) == collect_multiset(cleaned_df)


def test_rejected_step_leaves_data_unchanged_and_later_steps_still_run(
    spark, input_dir, output_dir
):
    unchanged_bookings = [
        booking(1),
        booking(2, time=at(10), patient=2),
        booking(3, SATURDAY, patient=3),
    ]
    write_tables(
        input_dir,
        patients=[patient(4, BIRTH_DATE)],
        appointments=[
            *unchanged_bookings,
            booking(4, TUESDAY, patient=4, status=CANCELED),
        ],
        cases=[make_case(1, 4), make_case(2, 1)],
        reschedule_requests=[make_request(1, at(9), patient=2)],
    )
    audit_df = cleaning.audited_repair(spark, input_dir, output_dir=output_dir)
    assert collect_rows(audit_df) == [
        (1, "delete_inactive_diagnoses", 1, 1, 0, 0, True),
        (2, "reschedule_time", 1, 0, 2, 0, False),
        (3, "fix_prebirth_dates", 1, 1, 0, 0, True),
        (4, "shift_weekend_appointments", 1, 1, 0, 1, False),
    ]
    warehouse = Warehouse(spark, output_dir)
    bookings_df = (
        warehouse.read("appointments").drop("month_start").orderBy("appointment_id")
    )
    assert collect_dicts(bookings_df) == [
        *unchanged_bookings,
        booking(4, date(2025, 8, 6), patient=4, status=CANCELED),
    ]
    assert collect_rows(warehouse.read("cases"), "case_id") == [2]
    assert collect_rows(warehouse.read("deleted_cases"), "case_id") == [1]


def test_accepted_step_can_prevent_conflict_in_later_step(spark, input_dir):
    write_tables(
        input_dir,
        appointments=[booking(1), booking(2, SATURDAY, patient=2)],
        reschedule_requests=[
            make_request(1, at(10), patient=2),
            make_request(2, at(9)),
        ],
    )
    audit_df = cleaning.audited_repair(spark, input_dir)
    assert collect_rows(audit_df, "rows_affected") == [0, 2, 0, 1] and all(
        collect_rows(audit_df, "accepted")
    )


def test_repair_is_not_committed_when_verification_fails(spark, output_dir):
    tables = make_clinic_tables(spark, appointments=[booking(1, SATURDAY)])
    noop_repair = replace(
        auditing.SHIFT_WEEKEND_APPOINTMENTS,
        mark=lambda t: t.appointments.withColumn(repairs.AFFECTED_COLUMN, lit(False)),
    )
    with pytest.raises(RuntimeError, match="left 1 violations"):
        auditing.apply_repairs(
            tables, Run(Warehouse(spark, output_dir), {}), [noop_repair]
        )
    assert Warehouse(spark, output_dir).tables == {}


def test_changed_input_is_reprocessed_in_same_output_dir(spark, input_dir, output_dir):
    write_tables(input_dir, appointments=[booking(1, SATURDAY)])
    cleaning.shift_weekend_appointments(spark, input_dir, output_dir=output_dir)
    append_parquet_file(
        input_dir, "appointments", [booking(2, SUNDAY), booking(3, MONDAY)]
    )
    shifted_df = cleaning.shift_weekend_appointments(
        spark, input_dir, output_dir=output_dir
    )
    assert collect_dates_by_id(shifted_df) == {1: MONDAY, 2: TUESDAY, 3: MONDAY}
    audit_df = Warehouse(spark, output_dir).read("repair_audit")
    assert collect_rows(audit_df) == [
        (1, "shift_weekend_appointments", 2, 2, 0, 1, True)
    ]


def test_repair_raises_when_affected_rows_exceed_violations(spark, output_dir):
    def mark_all_affected(tables):
        return repairs.mark_weekend_shift(tables.appointments).withColumn(
            "affected", lit(True)
        )

    overbroad_repair = replace(
        auditing.SHIFT_WEEKEND_APPOINTMENTS, mark=mark_all_affected
    )
    tables = make_clinic_tables(
        spark, appointments=[booking(1, SATURDAY), booking(2, TUESDAY)]
    )
    with pytest.raises(RuntimeError, match="changed 2 rows for 1 violations"):
        auditing.apply_repairs(
            tables, Run(Warehouse(spark, output_dir), {}), [overbroad_repair]
        )
    assert not Warehouse(spark, output_dir).tables


def test_previews_and_repairs_only_signed_off_bookings(spark, input_dir, output_dir):
    bookings = [*BOOKINGS_BEFORE_BIRTH, booking(4, BIRTH_DATE), booking(5, patient=2)]
    write_tables(
        input_dir,
        patients=[patient(1, BIRTH_DATE), patient(2, BIRTH_DATE)],
        appointments=bookings,
    )
    options = {"ids": [2, 3, 3, 4], "first_after_days": 1, "spacing_days": 7}
    run_repair = partial(
        cleaning.repair_signed_off_bookings, spark, output_dir=output_dir, **options
    )
    expected = [
        (1, date(2025, 4, 17), "not_signed_off"),
        (2, date(2025, 7, 15), "repaired"),
        (3, date(2025, 7, 8), "repaired"),
        (4, BIRTH_DATE, "not_needed"),
        (5, MONDAY, "not_signed_off"),
    ]
    for preview in (True, False, False):
        review_df = run_repair(input_dir, preview=preview)
        assert (
            sorted(collect_rows(review_df, "appointment_id", "new_date", "outcome"))
            == expected
        )
        assert bool(Warehouse(spark, output_dir).tables) != preview
    warehouse = Warehouse(spark, output_dir)
    assert collect_dates_by_id(warehouse.read("appointments")) == {
        key: day for key, day, _ in expected
    }
    assert collect_rows(
        warehouse.read("repair_audit"), "rows_affected", "violations_after"
    ) == [(2, 0)]

    rerun_df = run_repair([input_dir, output_dir], output_dir=f"{output_dir}-again")
    assert collect_multiset(rerun_df, "outcome") == {
        "not_needed": 3,
        "not_signed_off": 2,
    }


def test_repair_can_be_filtered_by_patient_or_sign_off_list(
    spark, input_dir, output_dir
):
    bookings = [booking(1), booking(2, patient=2)]
    write_tables(
        input_dir,
        patients=[patient(1, BIRTH_DATE), patient(2, BIRTH_DATE)],
        appointments=bookings,
    )
    for key in (1, 2):
        fixed_df = cleaning.fix_prebirth_dates(
            spark, input_dir, output_dir=output_dir, patient_id=key
        )
        assert collect_dates_by_id(fixed_df) == {3 - key: MONDAY, key: date(2025, 8, 6)}
    make_dataframe(spark, "appointments", bookings[1:] * 2).write.parquet(
        sign_off_path := f"{input_dir}/signed"
    )
    review_df = cleaning.repair_signed_off_bookings(
        spark, input_dir, sign_off_list=sign_off_path
    )
    assert dict(collect_rows(review_df, "appointment_id", "outcome")) == {
        1: "not_signed_off",
        2: "repaired",
    }
