"""Detect slot conflicts and assign free slots.

A slot is an exact date and time. A booking has up to two person-slot keys, one for its doctor and
one for its patient, and two bookings conflict if they share one. Keys with a null never conflict.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    element_at,
    isnull,
    least,
    row_number,
    size,
    struct,
    when,
)

from wardbook.functions.times import SLOTS_PER_DAY, nearest_time_position
from wardbook.operators.relational import join_skewed_to_aggregate, shared_keys
from wardbook.operators.sparse_joins import apply_bloom_filter
from wardbook.operators.task_sizes import apply_by_key

PERSON_ID_COLUMNS = {"doctor": "doctor_id", "patient": "patient_id"}

SLOT_KEY = ["appointment_date", "appointment_time"]
DOCTOR_SLOT_KEY = ["doctor_id", *SLOT_KEY]
PATIENT_SLOT_KEY = ["patient_id", *SLOT_KEY]
DOCTOR_DAY_KEY = ["doctor_id", "appointment_date"]
PERSON_KEY = ["kind", "person_id"]
PERSON_DAY_KEY = [*PERSON_KEY, "appointment_date"]
PERSON_SLOT_KEY = [*PERSON_KEY, *SLOT_KEY]


def explode_person_slots(bookings: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpivot each booking to one row per person: `kind`, `person_id`, slot and `extra_columns`."""
    person_columns = [
        col(column).alias(kind) for kind, column in PERSON_ID_COLUMNS.items()
    ]
    return (
        bookings.dropna(subset=SLOT_KEY)
        .unpivot([*SLOT_KEY, *extra_columns], person_columns, "kind", "person_id")
        .dropna(subset="person_id")
        .select(*PERSON_SLOT_KEY, *extra_columns)
    )


def find_slot_conflicts(bookings: DataFrame, slot_keys: Sequence[str]) -> DataFrame:
    """Return each person's double-booked slots, with the `first_appointment_id` of each."""

    def count_per_slot(df: DataFrame) -> DataFrame:
        return df.groupBy(*slot_keys).agg(
            count("*").alias("booking_count"),
            F.min("appointment_id").alias("first_appointment_id"),
            F.max("appointment_id").alias("last_appointment_id"),
        )

    slot_counts = apply_by_key(
        count_per_slot, slot_keys, bookings.dropna(subset=slot_keys)
    )
    return slot_counts.where(col("booking_count") > 1)


def find_blocked_proposals(
    proposals: DataFrame, bookings: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct `keys` of proposals that conflict with an existing booking.

    Both sides are deduplicated on the person-slot key before they are matched, so a heavily booked
    slot produces one row instead of one per pair of bookings.
    """
    proposed_slots = explode_person_slots(proposals, *keys)
    booked_slots = shared_keys(
        proposed_slots,
        apply_bloom_filter(
            explode_person_slots(bookings), proposed_slots, PERSON_SLOT_KEY
        ),
        PERSON_SLOT_KEY,
    )
    return (
        join_skewed_to_aggregate(proposed_slots, booked_slots, PERSON_SLOT_KEY, "semi")
        .select(*keys)
        .distinct()
    )


def select_top_priority_proposals(
    proposals: DataFrame, priority_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the conflict-free proposals that rank first for both their doctor and patient slots.

    Proposals are ordered by `priority_columns`, then by `appointment_id`. A proposal that loses
    one of its slots still blocks lower-ranked proposals from the other.
    """
    sort_columns = [*priority_columns, "appointment_id"]
    proposal_struct = struct(
        *sort_columns, *[name for name in proposals.columns if name not in sort_columns]
    )
    person_columns = [
        col(column).alias(kind) for kind, column in PERSON_ID_COLUMNS.items()
    ]
    # Null keys must not conflict, so use the booking's id to put each such row in its own group.
    null_key_salt = when(
        isnull("person_id") | isnull("appointment_date") | isnull("appointment_time"),
        col("proposal.appointment_id"),
    )
    return (
        proposals.withColumn("proposal", proposal_struct)
        .unpivot([*SLOT_KEY, "proposal"], person_columns, "kind", "person_id")
        .groupBy(*PERSON_SLOT_KEY, null_key_salt)
        .agg(F.min("proposal").alias("proposal"))
        .select("proposal.*")
        .groupBy(*proposals.columns)
        .count()
        .where(col("count") == len(PERSON_ID_COLUMNS))
        .drop("count")
    )


def rank_and_limit_per_day(bookings: DataFrame, day_keys: Sequence[str]) -> DataFrame:
    """Rank bookings within `day_keys` as `turn` and keep at most `SLOTS_PER_DAY` per group.

    Spark applies the limit before the shuffle, so even a heavily skewed day shuffles few rows.
    """
    day_window = Window.partitionBy(*day_keys).orderBy(
        "appointment_time", "appointment_id"
    )
    ranked = bookings.withColumn("turn", row_number().over(day_window))
    return ranked.where(col("turn") <= SLOTS_PER_DAY)


def assign_free_times(ranked_bookings: DataFrame, day_keys: Sequence[str]) -> DataFrame:
    """Assign each booking from `rank_and_limit_per_day` a distinct `new_time` from `free_times`.

    Booking order is preserved. Each gets the free time nearest its own, unless an earlier booking
    took it or too few times would remain for later ones. Bookings that do not fit are dropped.
    """
    rank = col("turn")
    capacity = size("free_times")
    day_window = Window.partitionBy(*day_keys)
    nearest_position = nearest_time_position(col("free_times"), col("appointment_time"))
    preferred_position = rank + F.max(nearest_position - rank).over(
        day_window.orderBy(rank)
    )
    max_position = capacity - (F.max(rank).over(day_window) - rank)
    return ranked_bookings.where(rank <= capacity).withColumn(
        "new_time", element_at("free_times", least(preferred_position, max_position))
    )
