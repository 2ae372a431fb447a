"""Test that each approximate aggregate is within its stated error bound of the exact result."""

from collections import defaultdict

import pytest

from tests.support.comparison import run_sql_definition
from tests.support.rows import collect_multiset, collect_rows, read_table_rows
from wardbook import DEFAULT_PERIOD, Warehouse, open_tables
from wardbook.operators import estimates
from wardbook.plans import dashboards

parametrize_input_tables = pytest.mark.parametrize("tables", ["large", "awkward"])


def read_active_bookings(folder):
    rows = run_sql_definition("clinic_bookings", folder)
    return [row for row in rows if row["is_active"] and row["appointment_date"]]


@parametrize_input_tables
def test_monthly_unique_patient_estimates_are_within_tolerance(spark, folders, tables):
    folder = folders[tables]
    rows = collect_rows(dashboards.approx_monthly_unique_patients(spark, folder))
    estimated = {
        (clinic_name, month): estimate for clinic_name, month, estimate in rows
    }
    exact = {
        (row["clinic_name"], row["month_start"]): row["unique_patients"]
        for row in run_sql_definition("monthly_unique_patients", folder)
    }
    assert estimated.keys() == exact.keys()
    errors = [(abs(estimated[key] - count), count) for key, count in exact.items()]
    assert all(error <= max(0.1 * count, 3) for error, count in errors)
    assert sum(error <= max(0.05 * count, 2) for error, count in errors) >= 0.95 * len(
        errors
    )


def test_duplicate_bookings_do_not_change_monthly_estimates(spark, folders):
    tables = open_tables(spark, folders["medium"])
    bookings_df = tables.appointments
    duplicated_tables = tables.replace(
        appointments=bookings_df.union(bookings_df).repartition(3)
    )
    expected_df, actual_df = (
        estimates.monthly_unique_patients(t, DEFAULT_PERIOD)
        for t in (tables, duplicated_tables)
    )
    assert collect_multiset(expected_df) == collect_multiset(actual_df)


@parametrize_input_tables
def test_rollup_is_within_tolerance_and_reads_only_sketches(
    spark, folders, tables, output_dir
):
    folder = folders[tables]
    patient_ids = defaultdict(list)
    for row in read_active_bookings(folder):
        if row["appointment_date"] <= DEFAULT_PERIOD.yesterday:
            for clinic_name in (row["clinic_name"], None):
                for year in (row["appointment_date"].year, None):
                    patient_ids[clinic_name, year].append(row["patient_id"])
    rollup_df = dashboards.approx_unique_patients_rollup(
        spark, folder, output_dir=output_dir
    )
    rows = collect_rows(rollup_df)
    assert len(rows) == len(patient_ids)
    for clinic_name, year, total, estimate in rows:
        exact = len(set(patient_ids[clinic_name, year]) - {None})
        assert total == len(patient_ids[clinic_name, year]) and abs(
            estimate - exact
        ) <= max(0.05 * exact, 3)
    sketches_df = Warehouse(spark, output_dir).read("monthly_patient_sketches")
    assert set(rollup_df.inputFiles()) == set(sketches_df.inputFiles())
    assert max(map(len, collect_rows(sketches_df, "patient_sketch"))) < 17_000


@parametrize_input_tables
def test_age_percentiles_are_within_one_percent_rank_error(spark, folders, tables):
    folder = folders[tables]
    birth_dates = {
        row["patient_id"]: row["date_of_birth"]
        for row in read_table_rows(folder, "patients")
    }
    ages = defaultdict(list)
    for row in read_active_bookings(folder):
        visit_date = row["appointment_date"]
        birth_date = birth_dates.get(row["patient_id"])
        if visit_date.year == 2025 and birth_date and birth_date <= visit_date:
            ages[row["clinic_name"]].append((visit_date - birth_date).days)
    rows = collect_rows(dashboards.approx_visit_age_percentiles(spark, folder))
    assert len(rows) == len(ages)
    for clinic_name, count, *percentiles in rows:
        assert count == len(ages[clinic_name]) and percentiles == sorted(percentiles)
        for percent, estimate in zip((25, 50, 75, 90), percentiles):
            assert estimate in ages[clinic_name]
            assert (
                100 * sum(age < estimate for age in ages[clinic_name])
                <= (percent + 1) * count
            )
            assert (
                100 * sum(age <= estimate for age in ages[clinic_name])
                >= (percent - 1) * count
            )


@parametrize_input_tables
def test_finds_all_frequent_diagnoses_with_shares_within_tolerance(
    spark, folders, tables
):
    estimated = dict(
        collect_rows(dashboards.approx_frequent_diagnoses(spark, folders[tables]))
    )
    exact = run_sql_definition("diagnosis_share", folders[tables])
    total = sum(row["diagnosis_count"] for row in exact)
    shares = {
        row["diagnosis_code"]: 100 * row["diagnosis_count"] / total for row in exact
    }
    assert {code for code, share in shares.items() if share >= 1} <= estimated.keys()
    for code, estimate in estimated.items():
        assert shares[code] >= 0.5 and abs(estimate - shares[code]) <= 0.25
