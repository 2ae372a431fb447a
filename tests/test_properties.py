"""Property-based tests on randomly generated tables with nulls and orphaned foreign keys."""

from datetime import timedelta

from hypothesis import given
from hypothesis import strategies as st

from tests.support.rows import (
    SATURDAY,
    WAITLISTED,
    at,
    collect_multiset,
    booking,
    make_case,
    make_diagnosis_code,
    collect_dicts,
    doctor,
    make_dataframe,
    collect_rows,
    patient,
    make_request,
    make_clinic_tables,
)
from wardbook import DEFAULT_PERIOD
from wardbook.operators import checks, diagnoses, repairs, volume

days = st.sampled_from(
    [*[SATURDAY + timedelta(offset) for offset in range(-3, 9)], None]
)
time_strategy = st.sampled_from([at(9), at(10), at(18), None])
person_id_strategy = st.sampled_from([1, 2, 3, None])
statuses = st.sampled_from([*range(1, WAITLISTED), None])


@st.composite
def databases(draw):
    def draw_rows(*strategies):
        return enumerate(
            draw(st.lists(st.tuples(*strategies), min_size=20, max_size=40))
        )

    return {
        "staff": [doctor(1), doctor(2)],
        "patients": [patient(key, draw(days)) for key in (1, 2)],
        "diagnosis_types": [make_diagnosis_code(code) for code in "ABC"],
        "appointments": [
            booking(key, day, time, doctor=doctor_id, patient=patient_id, status=status)
            for key, (day, time, doctor_id, patient_id, status) in draw_rows(
                days, time_strategy, person_id_strategy, person_id_strategy, statuses
            )
        ],
        "cases": [
            make_case(key, *row)
            for key, row in draw_rows(st.integers(0, 24), st.sampled_from("ABc"))
        ],
        "reschedule_requests": [
            make_request(key, time, doctor=doctor_id, patient=patient_id)
            for key, (time, doctor_id, patient_id) in draw_rows(
                time_strategy, person_id_strategy, person_id_strategy
            )
        ],
    }


@given(databases())
def test_repairs_preserve_rows_clear_violations_and_are_idempotent(spark, table_rows):
    def repair(bookings_df):
        rescheduled_df = repairs.reschedule_time(
            bookings_df, tables.reschedule_requests
        )
        prebirth_fixed_df = repairs.fix_prebirth_dates(rescheduled_df, tables.patients)
        return make_dataframe(
            spark,
            "appointments",
            collect_dicts(repairs.shift_weekend_appointments(prebirth_fixed_df)),
        )

    tables = make_clinic_tables(spark, **table_rows)
    repaired_df = repair(tables.appointments)
    unchanged_columns = repaired_df.drop("appointment_date", "appointment_time").columns
    assert collect_multiset(repaired_df, *unchanged_columns) == collect_multiset(
        tables.appointments, *unchanged_columns
    )
    assert checks.weekend_appointments(repaired_df).isEmpty()
    assert checks.appointments_before_birth(repaired_df, tables.patients).isEmpty()
    assert collect_multiset(repair(repaired_df)) == collect_multiset(repaired_df)


@given(databases())
def test_each_case_is_either_flagged_as_inactive_or_retained(spark, table_rows):
    tables = make_clinic_tables(spark, **table_rows)
    retained_ids = collect_multiset(
        repairs.delete_inactive_diagnoses(tables), "case_id"
    )
    flagged_ids = collect_multiset(checks.cases_on_inactive_bookings(tables), "case_id")
    assert retained_ids + flagged_ids == collect_multiset(tables.cases, "case_id")


@given(databases())
def test_standard_outcome_counts_sum_to_total(spark, table_rows):
    outcomes_df = volume.outcomes_by_clinic(
        make_clinic_tables(spark, **table_rows), DEFAULT_PERIOD
    )
    assert all(
        total == sum(outcome_counts)
        for _, total, *outcome_counts in collect_rows(outcomes_df)
    )


@given(databases())
def test_multi_condition_reports_agree_regardless_of_partitioning(spark, table_rows):
    tables = make_clinic_tables(spark, **table_rows)
    diagnoses_df = diagnoses.period_diagnoses(tables, DEFAULT_PERIOD)
    with_list_df = diagnoses.multi_condition_patients(
        diagnoses_df.repartition(5), tables
    )
    with_age_df = diagnoses.multi_condition_patients_with_age(
        diagnoses_df.coalesce(1), tables, DEFAULT_PERIOD
    )
    counts = collect_multiset(with_list_df, "patient_id", "diagnosis_count")
    assert counts == collect_multiset(with_age_df, "patient_id", "diagnoses_count")
