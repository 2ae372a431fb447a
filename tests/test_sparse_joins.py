"""Test that sparse joins avoid shuffling unmatched rows without changing the join result."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support.rows import (
    at,
    collect_multiset,
    booking,
    make_dataframe,
    collect_rows,
    patient,
    make_request,
    make_clinic_tables,
)
from tests.support.sessions import create_isolated_session
from wardbook.operators import checks, constraints, repairs
from wardbook.operators.sparse_joins import join_sparse
from wardbook.operators.task_sizes import TASK_ROWS_SETTING
from wardbook.sources.schema import APPOINTMENTS

NUM_ROWS = 2000
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_max_shuffle_rows(df):
    """Return the largest row count of any shuffle stage in the executed plan."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(df._jdf.queryExecution(), "formatted")
    return max(map(float, re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan)))


@pytest.mark.parametrize("how", ["inner", "semi", "left", "anti"])
def test_sparse_join_matches_regular_join_on_null_duplicate_and_mixed_type_keys(
    spark, how
):
    left_df = spark.createDataFrame(
        [(1, 1), (1, 2), (2, 3), (None, 4), (-5, 5)], "key long, a int"
    )
    right_df = spark.createDataFrame(
        [(1, 6), (1, 7), (None, 8), (9, 9), (-5, 0)], "key int, b int"
    )
    assert collect_multiset(
        join_sparse(left_df, right_df, ["key"], how)
    ) == collect_multiset(left_df.join(right_df, "key", how))


def test_checks_and_repairs_shuffle_only_candidate_bookings(spark):
    spark = create_isolated_session(spark, NO_BROADCAST_CONF)
    bookings_df = make_dataframe(
        spark, "appointments", [booking(key, patient=key) for key in range(NUM_ROWS)]
    )
    patients = [patient(0, date(2030, 1, 1)), *map(patient, range(1, NUM_ROWS))]
    before_birth_df = checks.appointments_before_birth(
        bookings_df, make_dataframe(spark, "patients", patients)
    )
    assert [row[0] for row in collect_rows(before_birth_df)] == [0]
    assert get_max_shuffle_rows(before_birth_df) < NUM_ROWS / 100

    requests_df = make_dataframe(
        spark, "reschedule_requests", [make_request(1, at(10))]
    )
    rescheduled_df = repairs.reschedule_time(bookings_df, requests_df)
    assert [row[0] for row in collect_rows(rescheduled_df) if row[4] == at(10)] == [1]
    assert get_max_shuffle_rows(rescheduled_df) < NUM_ROWS / 100


def test_foreign_key_validation_is_independent_of_parent_table_size(spark):
    def validate_bookings(session):
        bookings = [
            booking(key, patient=patient_id)
            for key, patient_id in enumerate([1, 2, 7, 7, None])
        ]
        patients = [patient(key) for key in (1, 2, 2, 3, 4)]
        tables = make_clinic_tables(session, patients=patients, appointments=bookings)
        return collect_multiset(
            constraints.with_rejection_reason(tables.appointments, APPOINTMENTS, tables)
        )

    assert validate_bookings(
        create_isolated_session(spark, {TASK_ROWS_SETTING: "3"})
    ) == validate_bookings(spark)
