"""All names, phone numbers and emails here are synthetic, and some are intentionally misspelled."""

from datetime import date, timedelta
from random import Random
from string import ascii_lowercase

import pytest

from tests.support import brute_force
from tests.support.comparison import run_sql_definition
from tests.support.rows import (
    collect_multiset,
    booking,
    make_case,
    collect_dicts,
    make_dataframe,
    collect_rows,
    patient,
    write_tables,
)
from wardbook import Warehouse
from wardbook.operators import duplicates
from wardbook.plans import deduplication

BIRTH_DATE = date(1984, 3, 12)


def person(key, first_name, last_name, born=BIRTH_DATE, phone=None, email=None):
    return patient(
        key,
        born,
        first_name=first_name,
        last_name=last_name,
        contact_number=phone,
        email=email,
    )


def test_transitive_name_and_email_matches_form_one_group(spark):
    chained_patients = [
        person(
            500 - n, "Ann", f"Name {n // 2}", email=f"mail{(n + 1) // 2}@home.example"
        )
        for n in range(400)
    ]
    groups_df = duplicates.duplicate_patient_groups(
        make_dataframe(spark, "patients", chained_patients)
    )
    assert collect_multiset(groups_df, "master_patient_id", "group_size") == {
        (101, 400): 400
    }


def test_blank_values_and_concatenated_names_do_not_match(spark):
    patients = [
        person(1, "Ann", "Lee", email=""),
        person(2, "ANN ", "lee", email=None),
        person(3, "Annl", "ee", email="  "),
        person(4, " Ann", "Lee"),
        person(5, "", "Lee"),
        person(6, " ", "Lee"),
        person(7, "Bo", "Ek", None),
        person(8, "Bo", "Ek", None),
    ]
    groups_df = duplicates.duplicate_patient_groups(
        make_dataframe(spark, "patients", patients)
    )
    assert sorted(collect_rows(groups_df)) == [
        (1, 1, 2),
        (2, 1, 2),
        *[(n, n, 1) for n in range(3, 9)],
    ]


def test_fuzzy_matching_accepts_typos_and_name_changes_but_not_relatives(spark):
    patients = [
        person(1, "Zoë", "O'Hara", phone="(555) 010-0001"),
        person(2, "ZOE", "Ohara", phone="555-010-0001"),
        person(3, "Maren", "Thorsby"),
        person(4, "Maren", "Thorsyb"),
        person(5, "Ilka", "Verne", email="ilka@home.example"),
        person(6, "Ilka", "Brandt", date(1984, 3, 21), email="ILKA@home.example "),
        person(7, "Tovo", "Anand", phone="5550100002"),
        person(8, "Tovoo", "Quill", phone="+1 555 010 0002"),
        person(9, "Wen", "Jiahao"),
        person(10, "Jiahao", "Wen"),
        person(20, "Piet", "Dorn", date(1950, 1, 1), phone="5550100003"),
        person(21, "Piet", "Dorn", phone="5550100003"),
        person(22, "Saskia", "Dorn", phone="5550100003"),
        person(23, "Noor", "Haddad", date(1900, 1, 1), phone="", email=""),
        person(24, "Noor", "Haddad", date(1900, 1, 1), phone="", email=""),
        person(25, None, None, None),
        person(26, None, None, None),
    ]
    pairs_df = duplicates.match_similar_patients(
        make_dataframe(spark, "patients", patients)
    )
    scores = {
        (a, b): score for a, b, score in collect_rows(pairs_df.drop("matched_on"))
    }
    assert set(scores) == {(1, 2), (3, 4), (5, 6), (7, 8), (9, 10)}
    assert 1 == scores[1, 2] > scores[9, 10] > scores[5, 6] > scores[3, 4]
    assert min(scores.values()) > 0.9


def test_same_name_and_email_with_different_age_scores_low(spark):
    family = [
        person(1, "Piet", "Dorn", date(1950, 1, 1), email="dorn@home.example"),
        person(2, "Piet", "Dorn", email="dorn@home.example"),
    ]
    pairs_df = duplicates.match_similar_patients(
        make_dataframe(spark, "patients", family), min_score=0
    )
    [score] = collect_rows(pairs_df, "score")
    assert score < 0.5


def test_exact_duplicates_produce_one_pair_each(spark):
    identical_patients = [person(key, "No", "Name" + "x" * 600) for key in range(200)]
    pairs_df = duplicates.match_similar_patients(
        make_dataframe(spark, "patients", identical_patients)
    )
    assert sorted(collect_rows(pairs_df, "patient_id_a", "patient_id_b")) == [
        (0, n) for n in range(1, 200)
    ]


def test_fuzzy_matching_recalls_exact_duplicates_and_finds_additional_pairs(
    spark, folders
):
    folder = folders["medium"]
    scored_df = deduplication.match_similar_patients(spark, folder)
    pairs = collect_rows(scored_df, "patient_id_a", "patient_id_b")
    component_by_id = {
        key: component
        for component in brute_force.connected_components(pairs)
        for key in component
    }
    exact_pairs = [
        (row["patient_id"], row["master_patient_id"])
        for row in run_sql_definition("duplicate_patient_groups", folder)
        if row["patient_id"] != row["master_patient_id"]
    ]
    recall = sum(
        master_id in component_by_id.get(key, ()) for key, master_id in exact_pairs
    ) / len(exact_pairs)
    assert recall >= 0.95 and len(pairs) > len(exact_pairs)


def test_merged_patient_has_latest_values_and_all_bookings(
    spark, input_dir, output_dir
):
    write_tables(
        input_dir,
        patients=[
            person(1, "Ilka", "Verne", phone="555-0101", email="ilka@home.example"),
            person(2, "Ilka", "Brandt", None, phone=" ", email="ILKA@home.example"),
        ],
        appointments=[booking(1), booking(2, patient=2), booking(3, patient=None)],
    )
    deduplication.merge_duplicate_patients(spark, input_dir, output_dir=output_dir)
    read_table = Warehouse(spark, output_dir).read
    expected = person(1, "Ilka", "Brandt", phone="555-0101", email="ILKA@home.example")
    assert collect_dicts(read_table("patients")) == [expected]
    assert collect_multiset(read_table("appointments"), "patient_id") == {1: 2, None: 1}


def test_cases_of_duplicate_booking_are_reassigned_to_first_booking(
    spark, input_dir, output_dir
):
    write_tables(
        input_dir,
        appointments=[booking(1), booking(2), booking(3, None), booking(4, None)],
        cases=[make_case(1, 2, "A"), make_case(2, 1, "a "), make_case(3, 2, "B")],
    )
    removed_df = deduplication.remove_repeated_entries(
        spark, input_dir, output_dir=output_dir
    )
    assert sorted(collect_rows(removed_df)) == [("appointments", 2, 1), ("cases", 2, 1)]
    read_table = Warehouse(spark, output_dir).read
    assert sorted(collect_rows(read_table("appointments"), "appointment_id")) == [
        1,
        3,
        4,
    ]
    assert sorted(collect_rows(read_table("cases"))) == [(1, "A", 1), (3, "B", 1)]


def test_duplicate_record_matches_same_patient_not_parent_with_same_name(spark):
    birth_dates = [date(1950, 1, 1), BIRTH_DATE, date(1984, 3, 21)]
    shared_contact = {"phone": "5550100003", "email": "dorn@home.example"}
    family = [
        person(key, "Piet", "Dorn", birth_date, **shared_contact)
        for key, birth_date in enumerate(birth_dates)
    ]
    pairs_df = duplicates.match_similar_patients(
        make_dataframe(spark, "patients", family)
    )
    assert collect_rows(pairs_df, "patient_id_a", "patient_id_b", "score") == [
        (1, 2, 1)
    ]


@pytest.mark.parametrize("unknown", [None, duplicates.PLACEHOLDER_BIRTH_DATE])
@pytest.mark.parametrize("first_name", ["Piet", "Pite"])
def test_record_without_birth_date_scores_highest_against_same_patient(
    spark, unknown, first_name
):
    family = [
        person(0, "Piet", "Dorn", date(1950, 1, 1), "5550100003", "dorn@home.example"),
        person(1, "Piet", "Dorn", BIRTH_DATE, "5550100004", "dorn@home.example"),
        person(2, first_name, "Dorn", unknown, "5550100004", "dorn@home.example"),
    ]
    pairs_df = duplicates.match_similar_patients(
        make_dataframe(spark, "patients", family)
    )
    scores = {
        (a, b): score for a, b, score in collect_rows(pairs_df.drop("matched_on"))
    }
    assert (1, 2) in scores and (0, 1) not in scores
    assert scores[1, 2] > max(0.99, scores.get((0, 2), 0))


def test_skewed_blocking_key_produces_one_pair_per_record_and_one_group(
    spark, input_dir
):
    patients = [
        person(
            key,
            ["Anna", "Ana"][key % 2],
            "Ek",
            None,
            f"555{key:07d}",
            "ek@home.example",
        )
        for key in range(1_000)
    ]
    write_tables(input_dir, patients=[*patients, patients[7] | {"patient_id": 1_000}])
    pairs_df = deduplication.match_similar_patients(spark, input_dir)
    expected = {*((0, key) for key in range(1, 1_000)), (7, 1_000)}
    actual = collect_rows(pairs_df, "patient_id_a", "patient_id_b")
    assert expected <= set(actual) and len(set(actual)) == len(actual) <= 1_001
    assert set(collect_rows(pairs_df, "master_patient_id", "group_size")) == {
        (0, 1_001)
    }
    assert set(collect_rows(pairs_df, "matched_on")) == {
        "email_and_first_name",
        "all_fields",
    }


def test_same_name_relatives_with_many_phone_numbers_stay_in_separate_groups(
    spark, input_dir
):
    birth_dates = [date(1921, 7, 28), date(1950, 1, 1), BIRTH_DATE]
    family = [
        person(
            key,
            "Piet",
            "Dorn",
            birth_dates[key % 3],
            f"555{key:07d}",
            "dorn@home.example",
        )
        for key in range(900)
    ]
    pairs_df = deduplication.match_similar_patients(
        spark, write_tables(input_dir, patients=family)
    )
    assert collect_multiset(pairs_df, "master_patient_id", "group_size") == {
        (key, 300): 299 for key in range(3)
    }


def test_finds_injected_duplicates_among_relatives_with_lower_ids(spark):
    rng, patients, expected = Random(2), [], set()

    def random_name():
        return "".join(rng.sample(ascii_lowercase, 7))

    for key in range(0, 2400, 4):
        first_name = random_name()
        last_name = random_name()
        birth_date = date(
            rng.randrange(1975, 2005), rng.randrange(1, 13), rng.randrange(1, 13)
        )
        shared_contact = {
            "phone": f"555{key:07d}",
            "email": f"{last_name}@home.example",
        }
        perturbation = [
            {"first_name": first_name[1] + first_name[0] + first_name[2:]},
            {"last_name": last_name[:-1], "email": None},
            {"last_name": random_name(), "contact_number": None},
            {"date_of_birth": birth_date + timedelta(9)},
            {
                "date_of_birth": birth_date.replace(year=birth_date.year + 1),
                "email": None,
            },
            {"date_of_birth": date(birth_date.year, birth_date.day, birth_date.month)},
        ][key // 4 % 6]
        patients += [
            person(
                key,
                first_name,
                last_name,
                birth_date - timedelta(10_000),
                **shared_contact,
            ),
            person(
                key + 1,
                random_name(),
                last_name,
                birth_date - timedelta(rng.randrange(400, 3000)),
                **shared_contact,
            ),
            person(key + 2, first_name, last_name, birth_date, **shared_contact),
            person(key + 3, first_name, last_name, birth_date, **shared_contact)
            | perturbation,
        ]
        expected.add((key + 2, key + 3))
    pairs_df = duplicates.match_similar_patients(
        make_dataframe(spark, "patients", patients)
    )
    actual = set(collect_rows(pairs_df, "patient_id_a", "patient_id_b"))
    assert len(actual & expected) >= 0.99 * max(len(actual), len(expected))


def test_merge_ignores_placeholder_values_and_flags_relatives_for_review(
    spark, input_dir, output_dir
):
    master_record = person(1, "Ilka", "Verne", email="ilka@home.example") | {
        "gender": "Female"
    }
    placeholder_fields = {
        "patient_id": 2,
        "date_of_birth": date(1900, 1, 1),
        "gender": "unknown",
    }
    relatives = [
        person(3, "Maren", "Ek", date(1980, 5, 5), email="ek@home.example"),
        person(4, "Bo", "Ek", date(2020, 5, 5), email="ek@home.example"),
        person(5, "Piet", "Dorn", date(1950, 1, 1), email="dorn@home.example"),
        person(6, "Piet", "Dorn", email="dorn@home.example"),
    ]
    patients = [master_record, master_record | placeholder_fields, *relatives]
    bookings = [booking(1, patient=4)]
    write_tables(input_dir, patients=patients, appointments=bookings)
    deduplication.merge_duplicate_patients(spark, input_dir, output_dir=output_dir)
    read_table = Warehouse(spark, output_dir).read
    assert collect_dicts(read_table("patients").orderBy("patient_id")) == [
        master_record,
        *relatives,
    ]
    assert collect_multiset(read_table("groups_for_review"), "master_patient_id") == {
        3: 2,
        5: 2,
    }
    assert collect_dicts(read_table("appointments")) == bookings


@pytest.mark.parametrize(("stand_in_ids", "spared"), [(None, 1), ([2], 2)])
def test_walk_in_bookings_in_same_slot_are_not_deduplicated(
    spark, input_dir, output_dir, stand_in_ids, spared
):
    bookings = [
        booking(10 * patient_id + n, patient=patient_id)
        for patient_id in (1, 2)
        for n in (0, 1)
    ]
    write_tables(
        input_dir, patients=[person(1, "Any", "Walk-In")], appointments=bookings
    )
    removed_df = deduplication.remove_repeated_entries(
        spark, input_dir, output_dir=output_dir, stand_in_ids=stand_in_ids
    )
    assert collect_rows(removed_df, "row_id") == [10 * (3 - spared) + 1]
    review_df = Warehouse(spark, output_dir).read("repeats_for_review")
    assert collect_rows(review_df) == [(10 * spared + 1, 10 * spared)]
