"""Brute-force Python reference implementations of the jobs that cannot be expressed in SQL."""

import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

QUARTER_HOURS = set(range(8 * 3600, 17 * 3600 + 1, 900))
PATIENT_MAX_LENGTHS = {
    "first_name": 100,
    "last_name": 100,
    "gender": 10,
    "contact_number": 20,
    "email": 255,
}


def normalize_text(text: str) -> str:
    return text.rstrip(" ").lower()


def try_parse_date(text: str) -> date | None:
    if not re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return date.fromisoformat(text)
    except ValueError:
        return None


def get_slot_keys(booking: dict) -> set[tuple]:
    slot = booking["appointment_date"], booking["appointment_time"]
    slot_keys = {
        (id_column, booking[id_column], *slot)
        for id_column in ("doctor_id", "patient_id")
    }
    return {slot_key for slot_key in slot_keys if None not in slot_key}


def register_patients(lines: list[dict], patients: list[dict]) -> list[dict]:
    batches = defaultdict(dict)
    for line in lines:
        batches[line["batch_id"]][line["line_no"]] = line
    used_emails = {
        normalize_text(row["email"]) for row in patients if row["email"] is not None
    }
    next_id = max((row["patient_id"] for row in patients), default=999) + 1
    registered = []
    for _, lines_by_number in sorted(batches.items()):
        batch = [line for _, line in sorted(lines_by_number.items())]
        if not all(map(_is_valid_patient, batch)):
            continue
        emails = {normalize_text(line["email"]) for line in batch}
        if len(emails) < len(batch) or emails & used_emails:
            continue
        used_emails |= emails
        for line in batch:
            parsed = {
                "patient_id": next_id + len(registered),
                "date_of_birth": try_parse_date(line["date_of_birth"]),
                "gender": normalize_text(line["gender"]).title(),
            }
            registered.append(line | parsed)
    return registered


def _is_valid_patient(line: dict) -> bool:
    return (
        None not in line.values()
        and try_parse_date(line["date_of_birth"]) is not None
        and normalize_text(line["gender"]) in ("male", "female", "other")
        and all(
            len(line[column]) <= max_length
            for column, max_length in PATIENT_MAX_LENGTHS.items()
        )
    )


def reschedule_weekend_bookings(bookings: list[dict]) -> set[tuple]:
    dated = [row for row in bookings if row["appointment_date"]]
    weekend = {
        row["appointment_id"]: row
        for row in dated
        if row["appointment_date"].weekday() > 4
    }
    weekday = [row for row in dated if row["appointment_id"] not in weekend]
    occupied_slots = {slot_key for row in weekday for slot_key in get_slot_keys(row)}
    candidate_dates = {
        key: row["appointment_date"] + timedelta(2)
        for key, row in sorted(weekend.items())
    }
    rescheduled = {}
    for attempt in range(1, 11):
        candidate_slots = {
            key: get_slot_keys(
                weekend[key] | {"appointment_date": candidate_dates[key]}
            )
            for key in candidate_dates
        }
        eligible = [
            key for key in candidate_dates if not candidate_slots[key] & occupied_slots
        ]
        requested_slots = set()
        for key in eligible:
            if not candidate_slots[key] & requested_slots:
                rescheduled[key] = (candidate_dates.pop(key), attempt)
                occupied_slots |= candidate_slots[key]
            requested_slots |= candidate_slots[key]
        candidate_dates = {
            key: day + timedelta(3 if day.weekday() == 4 else 1)
            for key, day in candidate_dates.items()
        }
    return {
        (key, row["appointment_date"], *rescheduled.get(key, (None, None)))
        for key, row in weekend.items()
    }


def find_frequent_itemsets(baskets: list[set[str]], min_count: float) -> set[tuple]:
    itemsets = set()
    item_counts = Counter(code for basket in baskets for code in basket)
    baskets = [
        sorted(code for code in basket if item_counts[code] >= min_count)
        for basket in baskets
    ]
    for size in range(2, len(item_counts) + 1):
        counts = Counter(
            subset for basket in baskets for subset in combinations(basket, size)
        )
        frequent = {
            ("; ".join(codes), size, n) for codes, n in counts.items() if n >= min_count
        }
        if not frequent:
            break
        itemsets |= frequent
    return itemsets


def connected_components(edges: list[tuple[int, int]]) -> set[frozenset]:
    component_by_node: dict[int, set] = {}
    for src, dst in edges:
        smaller, larger = sorted(
            (component_by_node.setdefault(n, {n}) for n in (src, dst)), key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    components = {id(component): component for component in component_by_node.values()}
    return {
        frozenset(component) for component in components.values() if len(component) > 1
    }
