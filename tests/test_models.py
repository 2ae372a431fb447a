"""Test that each model beats a simple baseline on held-out data, without data leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.support.comparison import run_sql_definition
from tests.support.rows import (
    NO_SHOW,
    collect_multiset,
    booking,
    make_case,
    clinic,
    make_diagnosis_code,
    doctor,
    collect_rows,
    patient,
    read_table_rows,
    make_clinic_tables,
)
from wardbook import DEFAULT_PERIOD, open_tables
from wardbook.models.forecast import forecast_daily_volume
from wardbook.models.no_shows import predict_no_shows
from wardbook.models.segments import patient_segments
from wardbook.models.suggestions import PRIOR_CASES, suggest_diagnoses
from wardbook.plans import predictions

CUTOFF = date(2025, 7, 1)
FIRST_DAY = date(2025, 9, 1)
SAMPLE_SIZES = ["medium", "large"]


def filter_since_cutoff(bookings):
    return [row for row in bookings if (row["appointment_date"] or date.min) >= CUTOFF]


@pytest.mark.parametrize("tables", SAMPLE_SIZES)
def test_no_show_model_meets_auc_and_calibration_thresholds(spark, folders, tables):
    folder = folders[tables]
    probabilities = dict(collect_rows(predictions.predict_no_shows(spark, folder)))
    holdout_pdf = pd.DataFrame(
        [
            (probabilities[row["appointment_id"]], row["status_name"] == "No-Show")
            for row in filter_since_cutoff(
                run_sql_definition("labelled_bookings", folder)
            )
            if row["status_name"] in ("No-Show", "Completed")
            and row["appointment_date"] <= DEFAULT_PERIOD.today
        ],
        columns=["probability", "missed"],
    )
    num_positives = holdout_pdf.missed.sum()
    num_negatives = (~holdout_pdf.missed).sum()
    auc = (
        holdout_pdf.probability.rank()[holdout_pdf.missed].mean()
        - (num_positives + 1) / 2
    ) / num_negatives
    assert auc >= 0.65
    assert holdout_pdf.probability.mean() == pytest.approx(
        holdout_pdf.missed.mean(), abs=0.03
    )


def test_scores_all_holdout_bookings_without_label_leakage(spark, folders):
    folder = folders["awkward"]
    tables = open_tables(spark, folder)
    altered_status = when(col("appointment_date") >= CUTOFF, NO_SHOW).otherwise(
        col("status_id")
    )
    altered_tables = tables.replace(
        appointments=tables.appointments.withColumn("status_id", altered_status)
    )
    scores = collect_rows(predict_no_shows(tables, CUTOFF))
    holdout_rows = filter_since_cutoff(read_table_rows(folder, "appointments"))
    assert sorted(key for key, _ in scores) == sorted(
        row["appointment_id"] for row in holdout_rows
    )
    assert all(0 < probability < 1 for _, probability in scores)
    assert dict(
        collect_rows(predict_no_shows(altered_tables, CUTOFF))
    ) == pytest.approx(dict(scores))


def test_predicts_constant_low_probability_when_training_data_lacks_no_shows(spark):
    tables = make_clinic_tables(
        spark, appointments=[*map(booking, range(8)), booking(8, CUTOFF)]
    )
    assert collect_rows(predict_no_shows(tables, CUTOFF)) == [(8, 0.1)]


@pytest.mark.parametrize("tables", SAMPLE_SIZES)
def test_forecast_beats_seasonal_naive_baseline(spark, folders, tables):
    folder = folders[tables]
    daily_volume = Counter()
    for row in run_sql_definition("daily_volume_by_clinic", folder):
        daily_volume[row["clinic_name"], row["appointment_date"]] = row[
            "total_appointments"
        ]
    last_week = {
        day.weekday(): day for day in (FIRST_DAY - timedelta(n) for n in range(1, 8))
    }
    forecast = collect_rows(predictions.forecast_daily_volume(spark, folder))
    assert len(forecast) == 28 * len(
        {row["clinic_name"] for row in read_table_rows(folder, "clinics")}
    )
    predicted, actual, baseline = np.array(
        [
            (
                value,
                daily_volume[clinic_name, day],
                daily_volume[clinic_name, last_week[day.weekday()]],
            )
            for clinic_name, day, value in forecast
        ]
    ).T
    assert predicted.min() >= 0 and predicted.sum() == pytest.approx(
        actual.sum(), rel=0.25
    )
    assert np.sum((predicted - actual) ** 2) <= 0.85 * np.sum((baseline - actual) ** 2)


def test_forecast_reproduces_constant_weekly_pattern_and_ignores_future_data(spark):
    mondays = [FIRST_DAY - timedelta(weeks=weeks) for weeks in (1, 1, 2, 2, 3, 3)]
    tables = make_clinic_tables(
        spark,
        clinics=[clinic(1, "Steady"), clinic(2, "New")],
        staff=[doctor(1, 1), doctor(2, 2)],
        appointments=[
            *map(booking, range(6), mondays),
            booking(6, FIRST_DAY, doctor=2),
        ],
    )
    forecast = sorted(collect_rows(forecast_daily_volume(tables, FIRST_DAY, days=8)))
    assert [value for _, _, value in forecast] == pytest.approx(
        [0] * 8 + [2, *[0] * 6, 2]
    )


@pytest.mark.parametrize("tables", SAMPLE_SIZES)
def test_suggestions_beat_most_frequent_code_baseline(spark, folders, tables):
    folder = folders[tables]
    valid_codes = {
        row["diagnosis_code"] for row in read_table_rows(folder, "diagnosis_types")
    }
    codes_by_booking = defaultdict(list)
    for row in read_table_rows(folder, "cases"):
        normalized_code = (row["diagnosis_code"] or "").rstrip(" ").upper()
        codes_by_booking[row["appointment_id"]] += {normalized_code} & valid_codes
    bookings = run_sql_definition("labelled_bookings", folder)
    completed = [row for row in bookings if row["status_name"] == "Completed"]
    undiagnosed_ids = {
        row["appointment_id"] for row in completed
    } - codes_by_booking.keys()
    holdout_ids = {row["appointment_id"] for row in filter_since_cutoff(completed)}
    training_ids = [
        r["appointment_id"]
        for r in completed
        if (r["appointment_date"] or CUTOFF) < CUTOFF
    ]
    [(most_frequent_code, _)] = Counter(
        code for key in training_ids for code in codes_by_booking[key]
    ).most_common(1)

    suggestions = collect_rows(predictions.suggest_missing_diagnoses(spark, folder))
    expected = [
        (key, key in undiagnosed_ids) for key in sorted(undiagnosed_ids | holdout_ids)
    ]
    assert sorted(row[:2] for row in suggestions) == expected
    assert {code for _, _, code in suggestions} <= valid_codes
    hits = sum(code in codes_by_booking[key] for key, _, code in suggestions)
    assert hits >= 1.8 * sum(
        most_frequent_code in codes_by_booking[key] for key in holdout_ids
    )


def test_suggestions_fall_back_from_patient_to_specialization_to_global_frequency(
    spark,
):
    codes_by_booking = {1: "A" * PRIOR_CASES + "D", 2: "BBC", 3: "C" * 3 * PRIOR_CASES}
    pairs = [(key, code) for key, codes in codes_by_booking.items() for code in codes]
    tables = make_clinic_tables(
        spark,
        staff=[
            doctor(1),
            doctor(2, specialization="Skin"),
            doctor(3, specialization="Eye"),
        ],
        diagnosis_types=[make_diagnosis_code(code) for code in "ABCD"],
        appointments=[
            booking(1),
            booking(2, doctor=2, patient=2),
            booking(3, CUTOFF, doctor=2, patient=3),
            booking(4, None, doctor=2),
            booking(5, doctor=3, patient=None),
        ],
        cases=[make_case(case_id, *pair) for case_id, pair in enumerate(pairs)],
    )
    expected = [(3, False, "B"), (4, True, "A"), (5, True, "A")]
    assert sorted(collect_rows(suggest_diagnoses(tables, CUTOFF))) == expected
    assert collect_multiset(
        suggest_diagnoses(tables, date(2020, 1, 1)), "suggested_code"
    ) == {None: 5}


@pytest.mark.parametrize("tables", ["small", "large"])
def test_segments_are_compact_and_patients_are_assigned_to_nearest_centroid(
    spark, folders, tables
):
    rows = np.array(collect_rows(predictions.patient_segments(spark, folders[tables])))
    features, segments = (
        np.column_stack([rows[:, 1], np.log1p(rows[:, 2:4])]),
        rows[:, 4],
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_segments = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert np.mean(nearest_segments == segments) >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.5 * (features**2).sum()


def test_segment_output_includes_exact_feature_values(spark, folders):
    folder = folders["awkward"]
    booking_counts = Counter(
        row["patient_id"]
        for row in run_sql_definition("labelled_bookings", folder)
        if row["is_active"] and (row["appointment_date"] or date.min).year == 2025
    )
    condition_counts = Counter(
        row["patient_id"] for row in run_sql_definition("patient_codes", folder)
    )
    birth_dates = {
        row["patient_id"]: row["date_of_birth"]
        for row in read_table_rows(folder, "patients")
    }
    assert sorted(
        collect_rows(predictions.patient_segments(spark, folder).drop("segment"))
    ) == [
        (key, 2025 - birth_date.year, booking_counts[key], condition_counts[key])
        for key, birth_date in sorted(birth_dates.items())
        if birth_date and birth_date.year <= 2025 and booking_counts[key]
    ]


def test_identical_patients_form_one_segment(spark):
    tables = make_clinic_tables(
        spark,
        patients=[patient(key) for key in range(3)],
        appointments=[booking(key, patient=key) for key in range(3)],
    )
    assert collect_multiset(patient_segments(tables, DEFAULT_PERIOD), "segment") == {
        0: 3
    }
