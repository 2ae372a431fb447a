"""Greedily assign a task's pending bookings to slots where both doctor and patient are free.

Each assignment depends on the previous ones, which DataFrame operations cannot express. Days are
working day numbers, and each calendar day is a bitmask with one bit set per booked quarter hour.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle

from wardbook.functions.times import OPENING_TIME, SLOT_SECONDS, SLOTS_PER_DAY

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLOT_ASSIGNMENT_SCHEMA = pa.schema(
    {
        "appointment_id": pa.int64(),
        "patient_id": pa.int64(),
        "doctor_id": pa.int64(),
        "day": pa.int32(),
        "appointment_time": pa.int32(),
        "priority": pa.int32(),
    }
)
FULL_DAY_MASK = 2**SLOTS_PER_DAY - 1

_PersonKey = tuple[str, int]


def seat_in_pools(bookings: pa.Table, openings: pa.Table) -> pa.Table:
    """Assign each of one day's bookings to the doctor in its `pool` with the nearest free slot."""
    pool_calendars = defaultdict(dict)
    patient_masks = {}
    assignments = []
    for pool, doctor_id, booked_mask in _iter_rows(
        openings.sort_by("doctor_id"), "pool", "doctor_id", "taken"
    ):
        pool_calendars[pool][doctor_id] = booked_mask
    free_doctors_by_pool = {
        pool: _free_doctors_by_quarter(calendars)
        for pool, calendars in pool_calendars.items()
    }
    for booking in _sort_bookings(bookings, "priority", "appointment_time"):
        patient_id, free_doctors = booking["patient_id"], free_doctors_by_pool.get(
            booking["pool"], []
        )
        booked_mask = patient_masks.get(patient_id, booking["patient_taken"])
        pool_free_mask = sum(
            1 << quarter
            for quarter, doctor_ids in enumerate(free_doctors)
            if doctor_ids
        )
        if free_mask := pool_free_mask & ~booked_mask:
            quarter = _nearest_free_quarter(free_mask, booking["appointment_time"])
            if patient_id is not None:
                patient_masks[patient_id] = booked_mask | 1 << quarter
            assignments.append(
                _assign_slot(booking, quarter, doctor_id=free_doctors[quarter].pop())
            )
    return pa.Table.from_pylist(assignments, SLOT_ASSIGNMENT_SCHEMA)


def seat_on_later_days(bookings: pa.Table, calendars: pa.Table) -> pa.Table:
    """Assign each booking to the first day with a free slot after `day` and before `limit`.

    Bookings with the latest limit are processed first, so gaps are filled from the end of a queue.
    If a queue is split into `pieces` partitions, each partition (`piece`) uses only every n-th
    slot, so partitions never conflict.
    """
    availability = _AvailabilityIndex(calendars)
    assignments = []
    for booking in _sort_bookings(bookings, "-limit", "day", "priority"):
        day, free_mask = availability.first_room(
            booking, booking["piece"], booking["pieces"]
        )
        if free_mask:
            quarter = _nearest_free_quarter(free_mask, booking["appointment_time"])
            availability.take(booking, day, quarter)
            assignments.append(_assign_slot(booking, quarter, day=day))
    return pa.Table.from_pylist(assignments, SLOT_ASSIGNMENT_SCHEMA)


def with_room_before_limit(bookings: pa.Table, calendars: pa.Table) -> pa.Table:
    """Return the ids of bookings that have a free slot after `day` and before `limit`."""
    availability = _AvailabilityIndex(calendars)
    has_free_slot = [
        availability.first_room(booking)[1] > 0 for booking in bookings.to_pylist()
    ]
    return bookings.select(["appointment_id"]).filter(
        pa.array(has_free_slot, pa.bool_())
    )


class _AvailabilityIndex:
    """Booked slots per person and day, with skip pointers over runs of fully booked days."""

    def __init__(self, calendars: pa.Table) -> None:
        self._taken = defaultdict(dict)
        self._short_cuts = defaultdict(dict)
        for kind, person_id, day, booked_mask in _iter_rows(
            calendars, "kind", "person_id", "day", "taken"
        ):
            self._taken[kind, person_id][day] = booked_mask

    def first_room(
        self, booking: dict, partition_id: int = 0, num_partitions: int = 1
    ) -> tuple[int, int]:
        """Return the first day both doctor and patient are free and its slot mask (0 if none)."""
        person_keys, day = _get_person_keys(booking), booking["day"] + 1
        while day < booking["limit"]:
            if free_mask := self._free(person_keys, day, partition_id, num_partitions):
                return day, free_mask
            day = max(
                self._next_open(person_key, day + 1, partition_id, num_partitions)
                for person_key in person_keys
            )
        return day, 0

    def take(self, booking: dict, day: int, quarter: int) -> None:
        """Mark the slot as booked for the booking's doctor and patient."""
        for person_key in _get_person_keys(booking):
            self._taken[person_key][day] = (
                self._taken[person_key].get(day, 0) | 1 << quarter
            )

    def _free(
        self,
        person_keys: list[_PersonKey],
        day: int,
        partition_id: int,
        num_partitions: int,
    ) -> int:
        partition_quarters = range(
            (partition_id - day * SLOTS_PER_DAY) % num_partitions,
            SLOTS_PER_DAY,
            num_partitions,
        )
        free_mask = (
            FULL_DAY_MASK
            if num_partitions == 1
            else sum(1 << quarter for quarter in partition_quarters)
        )
        for person_key in person_keys:
            free_mask &= ~self._taken[person_key].get(day, 0)
        return free_mask

    def _next_open(
        self, person_key: _PersonKey, day: int, partition_id: int, num_partitions: int
    ) -> int:
        skip_pointers = self._short_cuts[person_key, partition_id, num_partitions]
        visited_days = []
        while not self._free([person_key], day, partition_id, num_partitions):
            visited_days.append(day)
            day = skip_pointers.get(day) or _next_day_in_partition(
                day + 1, partition_id, num_partitions
            )
        skip_pointers.update(dict.fromkeys(visited_days, day))
        return day


def _next_day_in_partition(day: int, partition_id: int, num_partitions: int) -> int:
    return day + (partition_id - day * SLOTS_PER_DAY) % num_partitions // SLOTS_PER_DAY


def _free_doctors_by_quarter(calendars: dict[int, int]) -> list[list[int]]:
    """List the free doctors per quarter hour, with the least busy last so it is popped first."""
    busiest_first = sorted(
        calendars, key=lambda doctor_id: -calendars[doctor_id].bit_count()
    )
    return [
        [
            doctor_id
            for doctor_id in busiest_first
            if not calendars[doctor_id] >> quarter & 1
        ]
        for quarter in range(SLOTS_PER_DAY)
    ]


def _nearest_free_quarter(free_mask: int, target_time: int) -> int:
    free_quarters = (
        quarter for quarter in range(SLOTS_PER_DAY) if free_mask >> quarter & 1
    )
    return min(
        free_quarters,
        key=lambda quarter: abs(OPENING_TIME + quarter * SLOT_SECONDS - target_time),
    )


def _assign_slot(booking: dict, quarter: int, **overrides: int) -> dict:
    return {
        **booking,
        **overrides,
        "appointment_time": OPENING_TIME + quarter * SLOT_SECONDS,
    }


def _get_person_keys(booking: dict) -> list[_PersonKey]:
    person_keys = ("doctor", booking["doctor_id"]), ("patient", booking["patient_id"])
    return [person_key for person_key in person_keys if person_key[1] is not None]


def _sort_bookings(bookings: pa.Table, *columns: str) -> list[dict]:
    """Return the rows sorted by `columns`, then by id. A "-" prefix sorts a column descending."""
    sort_columns = (*columns, "appointment_id")
    sort_keys = [
        (name.lstrip("-"), "descending" if name[0] == "-" else "ascending")
        for name in sort_columns
    ]
    return bookings.sort_by(sort_keys).to_pylist()


def _iter_rows(table: pa.Table, *columns: str) -> Iterator[tuple]:
    return zip(*(table[name].to_pylist() for name in columns))
