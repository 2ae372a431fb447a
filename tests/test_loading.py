from collections import Counter
from operator import itemgetter
from random import Random

import pytest

from tests.support import brute_force
from tests.support.comparison import assert_matches_definition
from tests.support.failures import list_data_files, stopped_at_commit
from tests.support.rows import (
    MONDAY,
    append_parquet_file,
    at,
    collect_multiset,
    booking,
    make_booking_line,
    make_case,
    clinic,
    collect_dicts,
    doctor,
    make_dataframe,
    collect_rows,
    patient,
    make_patient_line,
    read_table_rows,
    write_tables,
)
from tests.support.sessions import NO_COALESCE_CONF, create_isolated_session
from wardbook import Warehouse
from wardbook.operators import intake
from wardbook.plans import integrity, loading


def assert_matches_sequential_registration(spark, folder):
    expected = brute_force.register_patients(
        read_table_rows(folder, "patient_batches"), read_table_rows(folder, "patients")
    )
    registered = collect_dicts(loading.load_patient_batches(spark, folder))
    assert expected and sorted(registered, key=itemgetter("patient_id")) == expected


def test_rows_are_normalized_or_quarantined_and_rejections_cascade(
    spark, input_dir, output_dir
):
    folder = write_tables(
        input_dir,
        clinics=[clinic(1), clinic(2, city=None, zip_code="0" * 11)],
        staff=[doctor(1), doctor(2, clinic_id=2)],
        patients=[
            patient(0, gender="F", email="one@home.example"),
            patient(1, gender="FEMALE" + " " * 9, email="one@home.example"),
            patient(2, email="ONE@home.example "),
            patient(3, gender="not stated at all"),
        ],
        appointments=[booking(1), booking(2, doctor=2), booking(3, patient=2)],
        cases=[make_case(1, 1, "a "), make_case(2, 2), make_case(3, 1, "")],
    )
    loading.load_clinic_database(spark, folder, output_dir=output_dir)
    read_table = Warehouse(spark, output_dir).read
    assert collect_rows(read_table("patients"), "patient_id", "gender") == [
        (1, "Female")
    ]
    assert collect_rows(read_table("cases")) == [(1, "A", 1)]
    assert {"Canceled", "Checked In"} < set(
        collect_rows(read_table("statuses"), "status_name")
    )
    assert collect_rows(read_table("clinics_quarantine"), "reason") == ["rejected_null"]
    assert dict(
        collect_rows(read_table("patients_quarantine"), "patient_id", "reason")
    ) == {
        0: "rejected_domain",
        2: "rejected_duplicate",
        3: "rejected_length",
    }
    for name in ("appointments", "cases"):
        assert collect_multiset(read_table(f"{name}_quarantine"), "reason") == {
            "rejected_reference": 2
        }


def test_interrupted_load_resumes_and_rerun_is_noop(spark, folders, output_dir):
    folder = folders["awkward"]
    with stopped_at_commit(output_dir, 3):
        loading.load_clinic_database(spark, folder, output_dir=output_dir)
    partial_warehouse = Warehouse(spark, output_dir)
    assert (
        "staff" in partial_warehouse.tables
        and "appointments" not in partial_warehouse.tables
    )

    loading.load_clinic_database(spark, folder, output_dir=output_dir)
    assert (
        Warehouse(spark, output_dir).tables["staff"]
        == partial_warehouse.tables["staff"]
    )
    files = list_data_files(output_dir)
    summary_df = loading.load_clinic_database(spark, folder, output_dir=output_dir)
    assert list_data_files(output_dir) == files
    assert_matches_definition(summary_df.toArrow(), "load_clinic_database", folder)


def test_detects_duplicate_primary_key(spark, input_dir):
    folder = write_tables(
        input_dir, appointments=[booking(-(2**40))] * 3 + [booking(1)]
    )
    expected = [("appointments", "appointment_id", "-1099511627776", 3)]
    assert collect_rows(integrity.check_unique(spark, folder)) == expected


def test_preview_without_row_limit_returns_full_table(spark, folders):
    folder = folders["small"]
    preview_df = loading.preview_table(spark, folder, table="cases", rows=None)
    expected_ids = sorted(row["case_id"] for row in read_table_rows(folder, "cases"))
    assert collect_rows(preview_df, "case_id") == expected_ids


def test_booking_batch_load_is_idempotent_with_stable_ids(spark, input_dir, output_dir):
    def load_batches():
        loaded_df = loading.load_appointment_batches(
            spark, input_dir, output_dir=output_dir
        )
        return sorted(collect_rows(loaded_df, "appointment_id", "batch_id", "line_no"))

    def read_rejected_lines():
        rejected_df = Warehouse(spark, output_dir).read("appointments_refused_lines")
        return sorted(
            collect_rows(
                rejected_df, "batch_id", "line_no", "appointment_time", "reason"
            )
        )

    valid_lines = [
        make_booking_line(5, 2),
        make_booking_line(5, 1, time="10:30:15"),
        make_booking_line(5, 2),
    ]
    invalid_lines = [
        make_booking_line(2, 1),
        make_booking_line(2, 2, time="9:00"),
        make_booking_line(3, 1, patient=2),
    ]
    write_tables(
        input_dir,
        appointments=[booking(70, None)],
        appointment_batches=valid_lines + invalid_lines,
    )
    with stopped_at_commit(output_dir, 1):
        load_batches()
    assert load_batches() == load_batches() == [(71, 5, 1), (72, 5, 2)]
    always_rejected = [
        (2, 1, "09:00", "other_line_in_batch"),
        (2, 2, "9:00", "bad_time"),
    ]
    assert read_rejected_lines() == [
        *always_rejected,
        (3, 1, "09:00", "unknown_patient"),
    ]

    append_parquet_file(input_dir, "patients", [patient(2)])
    append_parquet_file(
        input_dir, "appointment_batches", [make_booking_line(5, 3), *valid_lines]
    )
    assert load_batches() == [(71, 5, 1), (72, 5, 2), (73, 3, 1)]
    assert read_rejected_lines() == [
        *always_rejected,
        (5, 3, "09:00", "batch_already_loaded"),
    ]
    appointments_df = (
        Warehouse(spark, output_dir).read("appointments").orderBy("appointment_id")
    )
    assert collect_dicts(appointments_df) == [
        booking(70, None),
        booking(71, MONDAY, at(10, 30, 15)),
        booking(72),
        booking(73, patient=2),
    ]


def test_booking_ids_start_at_10000(spark, input_dir):
    folder = write_tables(input_dir, appointment_batches=[make_booking_line(1, 1)])
    assert collect_rows(
        loading.load_appointment_batches(spark, folder), "appointment_id"
    ) == [10000]


@pytest.mark.parametrize("tables", ["large", "awkward"])
def test_patient_batch_load_matches_sequential_registration(spark, folders, tables):
    assert_matches_sequential_registration(spark, folders[tables])


def test_chained_patient_batch_conflicts_are_resolved_across_tasks(spark, input_dir):
    spark = create_isolated_session(spark, NO_COALESCE_CONF)
    rng = Random(5)
    usernames_by_batch = {
        batch_id: [f"chain{batch_id}", f"chain{batch_id + 1}"]
        for batch_id in range(300)
    }
    usernames_by_batch |= {
        batch_id: ["popular", f"own{batch_id}"] for batch_id in range(300, 600)
    }
    usernames_by_batch |= {600: [f"pool{n}" for n in range(700)]}
    for batch_id in range(601, 1100):
        usernames_by_batch[batch_id] = [f"pool{n}" for n in rng.sample(range(1400), 2)]
    lines = [
        make_patient_line(batch_id, line_no, f"{username}@home.example")
        for batch_id, usernames in usernames_by_batch.items()
        for line_no, username in enumerate(usernames)
    ]
    assert_matches_sequential_registration(
        spark, write_tables(input_dir, patients=[], patient_batches=lines)
    )


def test_rejected_patient_batches_record_reason_and_do_not_block_later_batches(
    spark, input_dir, output_dir
):
    usernames_by_batch = {1: "ab", 2: "Bc", 3: "c", 4: "dd", 5: "d"}
    lines = [
        make_patient_line(batch_id, line_no, f"{letter}@home.example")
        for batch_id, letters in usernames_by_batch.items()
        for line_no, letter in enumerate(letters)
    ]
    write_tables(input_dir, patient_batches=lines)
    first_run_df = loading.load_patient_batches(spark, input_dir, output_dir=output_dir)
    assert sorted(collect_rows(first_run_df, "patient_id", "batch_id")) == [
        (2, 1),
        (3, 1),
        (4, 3),
        (5, 5),
    ]
    rejected_df = Warehouse(spark, output_dir).read("patients_refused_lines")
    assert sorted(collect_rows(rejected_df, "batch_id", "line_no", "reason")) == [
        (2, 0, "email_in_earlier_batch"),
        (2, 1, "other_line_in_batch"),
        (4, 0, "email_repeated_in_batch"),
        (4, 1, "email_repeated_in_batch"),
    ]

    append_parquet_file(
        input_dir, "patient_batches", [make_patient_line(0, 0, "a@home.example ")]
    )
    assert collect_multiset(
        loading.load_patient_batches(spark, input_dir, output_dir=output_dir)
    ) == collect_multiset(first_run_df)
    warehouse = Warehouse(spark, output_dir)
    assert sorted(collect_rows(warehouse.read("patients"), "patient_id")) == [
        1,
        2,
        3,
        4,
        5,
    ]
    late_batch_df = warehouse.read("patients_refused_lines").where("batch_id = 0")
    assert collect_rows(late_batch_df, "reason") == ["email_registered"]


@pytest.mark.parametrize(
    ("chains", "bids_per_task"), [(1, intake.CLAIMS_PER_TASK), (10, 150)]
)
def test_pass_count_is_bounded_regardless_of_shuffle_partitions(
    spark, monkeypatch, chains, bids_per_task
):
    lines = [
        make_patient_line(
            batch_id, line_no, f"link{batch_id + line_no * chains}@home.example"
        )
        for batch_id in range(300)
        for line_no in (0, 1)
    ]
    pass_counts = Counter()
    find_winners = intake._certain_winners

    def find_winners_spy(claims_df, num_tasks):
        pass_counts[claims_df.sparkSession] += 1
        return find_winners(claims_df, num_tasks)

    monkeypatch.setattr(intake, "_certain_winners", find_winners_spy)
    for num_partitions in ("2", "24"):
        session = create_isolated_session(
            spark, NO_COALESCE_CONF | {"spark.sql.shuffle.partitions": num_partitions}
        )
        input_dfs = make_dataframe(session, "patient_batches", lines), make_dataframe(
            session, "patients", []
        )
        accepted_df, _ = intake.split_batches(
            intake.judge_patient_lines(*input_dfs, bids_per_task)
        )
        assert set(collect_rows(accepted_df, "batch_id")) == {
            n for n in range(300) if n // chains % 2 == 0
        }
        assert 1 <= pass_counts[session] <= min(chains, 2)
