"""Generate a small synthetic clinic network with a high rate of edge cases.

It has few people, days and times, so most bookings conflict. Keys include negative values and
values over 32 bits, each column is skewed so that one value fills a third of the rows, and some
text is deliberately corrupted.
"""

from datetime import date, datetime, timedelta
from random import Random

from tests.support import rows
from tests.support.rows import at

CLINIC_IDS = [1, 2, 3, 4, 5, 6, 7, 2**40]
DOCTOR_IDS = [100, -7, 2**35, *range(101, 118)]
PATIENT_IDS = [1000, -3, 2**36, *range(1001, 1070)]
BOOKING_IDS = [-5, 0, *range(10_000, 11_400), 2**41]
CODES = ["A1", "A1.5", "A10", "B2", "C3", "D4", "É5", "Z; 9", "b2", "X" * 26]
STATUS_LABELS = [
    *rows.LABELS,
    "Canceled",
    "Checked In",
    "completed",
    "No-Show ",
    "L" * 51,
]

DAYS = [
    start + timedelta(days=offset)
    for start in (
        date(2024, 12, 27),
        date(2025, 2, 26),
        date(2025, 5, 30),
        date(2025, 10, 9),
    )
    for offset in range(7)
] + [date(2025, 12, 31), date(2026, 1, 1), date(1969, 12, 27)]
TIMES = [
    at(9),
    at(8),
    at(17),
    at(7, 59, 59),
    at(17, 0, 1),
    at(9, 14, 59),
    at(9, 15),
    at(12),
    0,
]
BIRTH_DATES = [
    date(2025, 3, 1),
    date(2000, 2, 29),
    date(2007, 10, 12),
    date(2007, 10, 13),
    date(1940, 10, 12),
    date(1900, 1, 1),
    date(1975, 6, 1),
    date(1988, 1, 31),
    date(2025, 10, 12),
    date(2025, 12, 1),
    date(2031, 5, 5),
]
NAMES = [
    "Ann",
    "ann ",
    " Ann",
    "Zoë",
    "Zoë",
    "Юна",
    "O'Hara,\nJr",
    "",
    "😀" * 100,
    "n" * 101,
]
GENDERS = ["Female", "Male", "Other", "MALE", "female ", "Other" + " " * 9]
INVALID_GENDERS = [" Male", "", "F", "not stated at all", "Male\t"]
INVALID_DATES = [
    "2025-02-29",
    "2025-3-01",
    "2025-03-03\n",
    " 2025-03-03",
    "0000-01-01",
    "２０２５-03-03",
    "",
]
INVALID_TIMES = [
    "24:00",
    "9:00",
    "09:60",
    "09:00:60",
    "09:00\n",
    "09:00:00.5",
    "noon",
    "",
]


class RandomDataGenerator(Random):
    def skewed(self, values, edge_cases=(None,), odd_share=0.06):
        """Sample from a skewed distribution.

        Return an edge case with probability `odd_share`, the first value with probability 1/3,
        and otherwise a uniform choice from `values`.
        """
        draw = self.random()
        if draw < odd_share:
            return self.choice(edge_cases)
        return values[0] if draw < odd_share + 1 / 3 else self.choice(values)

    def booking(self, key: int) -> dict:
        return rows.booking(
            key,
            self.skewed(DAYS),
            self.skewed(TIMES, (None, None, -1, 2**31 - 1)),
            doctor=self.skewed(DOCTOR_IDS[:-2], (None, 999)),
            patient=self.skewed(PATIENT_IDS[:-3], (None, 999)),
            status=self.skewed([4, *range(1, len(STATUS_LABELS) + 1)], (None, 999)),
        )

    def person(self, num_emails: int, odd_share: float) -> dict:
        email = f"p{self.randrange(num_emails)}@home.example"
        return {
            "first_name": self.skewed(NAMES[:-1], (None, NAMES[-1]), odd_share),
            "last_name": self.skewed(NAMES[:-1], (None, NAMES[-1]), odd_share),
            "gender": self.skewed(
                GENDERS[:-1], (None, GENDERS[-1], *INVALID_GENDERS), 2 * odd_share
            ),
            "contact_number": self.skewed(["555-0100"], (None, "5" * 21), odd_share),
            "email": self.skewed(
                [email, email.upper(), f"{email} "], (None, "", " "), odd_share
            ),
        }

    def redelivered(self, records: list[dict]) -> list[dict]:
        """Return the records shuffled, with 10% duplicated and the first repeated many times."""
        with_duplicates = [
            *records,
            *self.sample(records, len(records) // 10),
            *[records[0]] * (len(records) // 2),
        ]
        return self.sample(with_duplicates, len(with_duplicates))


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = RandomDataGenerator(seed)
    clinic_names = ["North", "North", "north", "Émile", "South", "Idle", "Empty", "Far"]
    clinics = [rows.clinic(key, name) for key, name in zip(CLINIC_IDS, clinic_names)]
    clinics[2]["phone_number"] = clinics[1]["phone_number"] + " "
    clinics[5]["city"], clinics[6]["zip_code"] = "c" * 51, None
    staff = [
        rows.doctor(
            key,
            rng.skewed([*CLINIC_IDS[:5], CLINIC_IDS[-1]], (None, 999), 0.12),
            last_name=rng.skewed(NAMES[:-1]),
            specialization=rng.skewed(["General", "Skin"]),
            email=f"d{rng.randrange(60)}@clinic.example",
        )
        for key in DOCTOR_IDS[1:-1]
    ]
    return {
        "clinics": clinics,
        "staff": [rows.doctor(DOCTOR_IDS[0]), *staff, rows.doctor(DOCTOR_IDS[-1], 6)],
        "patients": [rows.patient(PATIENT_IDS[0], BIRTH_DATES[0])]
        + [
            rows.patient(key, rng.skewed(BIRTH_DATES[1:]), **rng.person(150, 0.05))
            for key in PATIENT_IDS[1:]
        ],
        "statuses": [
            {"status_id": key, "status_name": name}
            for key, name in enumerate(STATUS_LABELS, 1)
        ],
        "appointments": [
            rng.booking(key) for key in rng.sample(BOOKING_IDS, len(BOOKING_IDS))
        ],
        "diagnosis_types": [
            rows.make_diagnosis_code(
                name, {"C3": None, "D4": "d" * 2001}.get(name, f"About {name}; chronic")
            )
            for name in CODES
        ],
        "cases": [
            rows.make_case(
                key,
                rng.skewed(BOOKING_IDS, (None, 999)),
                rng.skewed(CODES, (None, "", " ", "a1", "é5 ", " A1", "unknown"), 0.2),
            )
            for key in range(-1, 1500)
        ],
        "prescriptions": [
            {
                "prescription_id": key,
                "appointment_id": rng.skewed(BOOKING_IDS, (None, 999)),
                "issue_date": rng.skewed(DAYS),
                "expiration_date": rng.skewed(DAYS),
                "medication_name": rng.skewed(["Pill", "Drops"], (None, "m" * 501)),
                "medication_dosage": rng.skewed(["daily"], (None, "d" * 301)),
            }
            for key in range(200)
        ],
        "reschedule_requests": [
            rows.make_request(
                key,
                rng.skewed(TIMES, odd_share=0.2),
                doctor=rng.skewed(DOCTOR_IDS),
                patient=rng.skewed(PATIENT_IDS),
            )
            for key in range(60)
        ],
        "appointment_batches": rng.redelivered(_generate_booking_lines(rng)),
        "patient_batches": rng.redelivered(_generate_patient_lines(rng)),
        "appointment_changes": rng.redelivered(
            [_generate_change_event(rng, key) for key in range(600)]
        ),
    }


def _generate_booking_lines(rng: RandomDataGenerator) -> list[dict]:
    return [
        rows.make_booking_line(
            batch_id,
            line_no,
            rng.skewed([day.isoformat() for day in DAYS], (None, *INVALID_DATES), 0.08),
            rng.skewed(
                ["09:00", "07:59:59", "17:00:00", "23:59"], (None, *INVALID_TIMES), 0.08
            ),
            doctor=rng.skewed(DOCTOR_IDS, (None, 999), 0.03),
            patient=rng.skewed(PATIENT_IDS, (None, 999), 0.03),
            status=rng.skewed([1, 2], (None, 999), 0.03),
        )
        for batch_id in (-1, *range(150), 2**40)
        for line_no in range(rng.randint(1, 4))
    ]


def _generate_patient_lines(rng: RandomDataGenerator) -> list[dict]:
    return [
        rows.make_patient_line(
            batch_id,
            line_no,
            born=rng.skewed(["1980-01-01", "2031-05-05"], (None, *INVALID_DATES), 0.03),
            **rng.person(500, 0.01),
        )
        for batch_id in (-1, *range(250), 2**40)
        for line_no in range(rng.randint(1, 4))
    ]


def _generate_change_event(rng: RandomDataGenerator, key: int) -> dict:
    change_type = rng.choice(["update", "update", "insert", "delete", "DELETE"])
    after_image = rng.booking(
        rng.skewed([*BOOKING_IDS[:150], *range(20_000, 20_040)], odd_share=0)
    )
    # This range includes the hour skipped by the spring DST transition in New York.
    changed_at = datetime(2026, 3, 8) + timedelta(minutes=20 * rng.randrange(15))
    delay = timedelta(seconds=rng.choice([0, 3600, 3600.000001, 90_000]))
    return {
        **(
            {"appointment_id": after_image["appointment_id"]}
            if change_type == "delete"
            else after_image
        ),
        "change_id": key,
        "change_type": change_type,
        "changed_at": changed_at,
        "received_at": changed_at + delay,
    }
