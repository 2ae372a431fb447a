from datetime import date, datetime

from tests.support.awkward import generate_edge_case_tables
from tests.support.comparison import assert_matches_definition
from tests.support.failures import stopped_at_commit
from tests.support.rows import (
    CANCELED,
    TUESDAY,
    append_parquet_file,
    collect_multiset,
    booking,
    make_change_event,
    clinic,
    collect_dicts,
    doctor,
    collect_rows,
    make_clinic_tables,
    write_tables,
)
from wardbook import Warehouse
from wardbook.operators import changes
from wardbook.plans import change_feed

JANUARY, FEBRUARY, MARCH, APRIL = (date(2025, month, 1) for month in (1, 2, 3, 4))


def make_delete_event(key, minute, appointment_id):
    return make_change_event(key, minute, {"appointment_id": appointment_id}, "delete")


def test_merge_applies_latest_change_by_event_time(spark):
    tables = make_clinic_tables(
        spark,
        appointments=[booking(1), booking(2), booking(3), booking(4)],
        appointment_changes=[
            make_change_event(9, 1, booking(1, status=CANCELED)),
            make_change_event(1, 2, booking(1, None)),
            make_change_event(2, 5, booking(2)),
            make_delete_event(3, 5, 2),
            make_delete_event(4, 1, 3),
            make_change_event(5, 2, booking(3, TUESDAY), "insert"),
            make_change_event(6, 1, booking(5)),
            make_delete_event(7, 1, 6),
        ],
    )
    merged_df = changes.merge_changes(tables.appointments, tables.appointment_changes)
    expected = [booking(1, None), booking(3, TUESDAY), booking(4), booking(5)]
    assert collect_dicts(merged_df.orderBy("appointment_id")) == expected


def test_delete_consumes_version_number_and_closes_current_version(spark):
    recreate_event = make_change_event(1, 30, booking(1, TUESDAY))
    tables = make_clinic_tables(
        spark,
        appointments=[booking(1)],
        appointment_changes=[
            recreate_event,
            make_delete_event(2, 10, 1),
            recreate_event,
        ],
    )
    history_df = changes.appointment_history(
        tables.appointments, tables.appointment_changes
    )
    assert sorted(collect_rows(history_df, "version_no", "valid_from", "valid_to")) == [
        (0, None, datetime(2025, 11, 1, 8, 10)),
        (2, datetime(2025, 11, 1, 8, 30), None),
    ]


def test_merge_is_idempotent(spark, folders, output_dir):
    folder = folders["awkward"]
    merge = change_feed.merge_appointment_changes
    first_df = merge(spark, folder, output_dir=output_dir)
    second_df = merge(spark, [folder, output_dir], output_dir=output_dir)
    assert collect_multiset(second_df) == collect_multiset(first_df)


def test_refresh_writes_only_changed_months_and_removes_empty_ones(
    spark, input_dir, output_dir
):
    appointments = [booking(1, JANUARY), booking(2, FEBRUARY), booking(3, MARCH)]
    feed = [
        make_change_event(1, 0, booking(2, APRIL)),
        make_change_event(2, 0, booking(3, TUESDAY)),
    ]
    write_tables(input_dir, appointments=appointments, appointment_changes=feed)
    for _ in range(2):
        change_feed.refresh_monthly_volume(spark, input_dir, output_dir=output_dir)
        warehouse = Warehouse(spark, output_dir)
        counts = dict(
            collect_rows(
                warehouse.read("monthly_volume"), "month_start", "appointments_count"
            )
        )
        assert counts == {JANUARY: 1, MARCH: 1, APRIL: 1}
    table = warehouse.tables["monthly_volume"]
    assert table.folders == warehouse.tables["monthly_volume_before_changes"].folders
    rewritten_df = spark.read.parquet(
        *[f"{output_dir}/{folder}" for folder in table.updates]
    )
    assert sorted(collect_rows(rewritten_df, "month_start")) == [FEBRUARY, APRIL]


def test_incremental_refresh_matches_full_recompute_after_failure_and_new_doctor(
    spark, input_dir, output_dir
):
    def refresh_and_verify():
        counts_df = change_feed.refresh_monthly_volume(
            spark, input_dir, output_dir=output_dir
        )
        assert_matches_definition(
            counts_df.toArrow(), "refresh_monthly_volume", input_dir
        )

    tables = generate_edge_case_tables(seed=2)
    feed = tables.pop("appointment_changes")
    write_tables(input_dir, **tables, appointment_changes=feed[:300])
    refresh_and_verify()
    append_parquet_file(input_dir, "appointment_changes", feed[300:600])
    with stopped_at_commit(output_dir, 1):
        refresh_and_verify()
    refresh_and_verify()
    append_parquet_file(input_dir, "appointment_changes", feed[600:])
    append_parquet_file(input_dir, "clinics", [clinic(50, "New")])
    append_parquet_file(input_dir, "staff", [doctor(999, 50)])
    refresh_and_verify()
