from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.failures import stopped_at_commit
from tests.support.rows import (
    booking,
    make_case,
    clinic,
    make_diagnosis_code,
    doctor,
    collect_rows,
    patient,
    write_tables,
)
from wardbook import Warehouse
from wardbook.operators import disclosure
from wardbook.plans.publishing import publish_shareable_diagnoses

JOB_NAME = "shareable_diagnoses"


def write_cases(folder):
    """Write five patients per generalization level, differing in the attribute it suppresses."""
    birth_years = [1980] * 15 + [1990] * 5 + [2020] + [1960] * 4
    patients = [patient(n, date(year, 1, 1)) for n, year in enumerate(birth_years)]
    patients[15]["gender"] = "male "
    bookings = [
        booking(
            n, date(2025, 3 if n < 5 else 4 + n % 5, 3), doctor=n // 5 or 1, patient=n
        )
        for n in range(25)
    ]
    bookings[10]["doctor_id"] = 5
    cases = [make_case(n, n) for n in range(25)] + [make_case(25, 0, "a ")]
    cases += [make_case(30 + n, n % 4, "B") for n in range(12)]
    return write_tables(
        folder,
        clinics=[clinic(1), *(clinic(n, f"Branch {n}") for n in range(2, 6))],
        staff=[doctor(n, clinic_id=n) for n in range(1, 6)],
        diagnosis_types=[make_diagnosis_code("A"), make_diagnosis_code("B")],
        patients=patients,
        appointments=bookings,
        cases=cases,
    )


def test_small_groups_are_generalized_one_attribute_at_a_time(
    spark, input_dir, output_dir
):
    published_df = publish_shareable_diagnoses(
        spark, write_cases(input_dir), output_dir=output_dir
    )
    assert collect_rows(published_df.orderBy("level")) == [
        (0, "A", "45-54", "Other", "North", date(2025, 3, 1), 6, 5),
        (1, "A", "45-54", "Other", "North", None, 5, 5),
        (2, "A", "45-54", "Other", None, None, 5, 5),
        (3, "A", "35-44", None, None, None, 5, 5),
        (4, "A", None, None, None, None, 5, 5),
    ]
    assert pq.read_table(Path(output_dir, JOB_NAME)).num_rows == 5
    assert collect_rows(Warehouse(spark, output_dir).read("withheld_cases")) == [
        (38, 12)
    ]


def test_interrupted_run_leaves_previous_release_intact(spark, input_dir, output_dir):
    publish_shareable_diagnoses(spark, write_cases(input_dir), output_dir=output_dir)
    with stopped_at_commit(output_dir, 1):
        publish_shareable_diagnoses(
            spark, input_dir, output_dir=output_dir, min_patients=25
        )
    assert pq.read_table(Path(output_dir, JOB_NAME)).num_rows == 5


def test_verification_rejects_small_groups_and_unreconciled_case_counts(spark):
    groups_df = spark.createDataFrame(
        [(7, 5), (9, 4)], "diagnosis_count long, patient_count long"
    )
    disclosure.verify_disclosure(
        disclosure.DisclosureResult(groups_df, 20, 4), min_patients=4
    )
    with pytest.raises(ValueError, match="fewer than 5"):
        disclosure.verify_disclosure(disclosure.DisclosureResult(groups_df, 20, 4))
    with pytest.raises(ValueError, match="add up"):
        disclosure.verify_disclosure(
            disclosure.DisclosureResult(groups_df, 20, 3), min_patients=4
        )
