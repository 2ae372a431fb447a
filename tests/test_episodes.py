from datetime import date

from tests.support.rows import (
    CANCELED,
    booking,
    collect_rows,
    patient,
    make_clinic_tables,
)
from wardbook.operators.episodes import medication_episodes


def may(day):
    return day and date(2025, 5, day)


def compute_episodes(spark, prescriptions):
    """Return sorted episodes for (appointment ID, medication, issue date, expiration date) tuples."""
    columns = ("appointment_id", "medication_name", "issue_date", "expiration_date")
    tables = make_clinic_tables(
        spark,
        patients=[patient(1), patient(2)],
        appointments=[
            booking(1),
            booking(2, patient=2, status=CANCELED),
            booking(3, patient=9),
        ],
        prescriptions=[
            dict(zip(columns, row), prescription_id=n)
            for n, row in enumerate(prescriptions)
        ],
    )
    return sorted(collect_rows(medication_episodes(tables)))


def test_renewals_extend_episode_and_one_day_gap_ends_it(spark):
    day_ranges = [(1, 5), (6, 8), (10, 20), (12, 13), (12, 13), (19, 22), (30, 30)]
    prescriptions = [(1, "Aloxin", may(start), may(end)) for start, end in day_ranges]
    prescriptions += [(1, "aloxin", may(9), may(9)), (2, "Aloxin", may(9), date.max)]
    assert compute_episodes(spark, prescriptions) == [
        (1, "Aloxin", may(1), may(8), 2, 0, None),
        (1, "Aloxin", may(10), may(22), 4, 4, 1),
        (1, "Aloxin", may(30), may(30), 1, 0, 7),
        (1, "aloxin", may(9), may(9), 1, 0, None),
        (2, "Aloxin", may(9), date.max, 1, 0, None),
    ]


def test_excludes_invalid_and_orphaned_prescriptions(spark):
    prescriptions = [
        (1, None, 1, 2),
        (1, "A", None, 2),
        (1, "A", 1, None),
        (1, "A", 2, 1),
    ]
    prescriptions += [(3, "A", 1, 2), (4, "A", 1, 2), (None, "A", 1, 2)]
    assert (
        compute_episodes(
            spark, [(*row[:2], *map(may, row[2:])) for row in prescriptions]
        )
        == []
    )
