"""Helpers for times of day (stored as seconds since midnight) and 15-minute booking slots."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    bit_count,
    bit_or,
    call_function,
    getbit,
    lit,
    rpad,
    sequence,
    substring,
    transform,
    when,
)

# Opening hours, 08:00 to 17:00. Both bounds are valid booking start times.
OPENING_TIME = 8 * 3600
CLOSING_TIME = 17 * 3600
SLOT_SECONDS = 15 * 60
SLOTS_PER_DAY = (CLOSING_TIME - OPENING_TIME) // SLOT_SECONDS + 1

_TIME_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\z"


def parse_time(text: Column) -> Column:
    """Parse a strict HH:mm or HH:mm:ss string to seconds since midnight, or null if invalid."""
    padded = rpad(text, len("HH:mm:ss"), ":00")
    hours, minutes, seconds = (
        substring(padded, start, 2).cast("int") for start in (1, 4, 7)
    )
    return when(text.rlike(_TIME_PATTERN), hours * 3600 + minutes * 60 + seconds)


def is_after_hours(
    time: Column, opens_at: int = OPENING_TIME, closes_at: int = CLOSING_TIME
) -> Column:
    """Return whether the time is outside opening hours."""
    return ~time.between(opens_at, closes_at)


def clamp_to_opening_hours(time: Column) -> Column:
    """Clamp the time to the range from `OPENING_TIME` to `CLOSING_TIME`."""
    return (
        when(time < OPENING_TIME, OPENING_TIME)
        .when(time > CLOSING_TIME, CLOSING_TIME)
        .otherwise(time)
    )


def booked_slots_bitmask(time: Column) -> Column:
    """Aggregate times into a bitmask of booked slots, ignoring times that are not bookable.

    The mask is eight bytes regardless of a day's booking count and supports map-side aggregation.
    """
    is_bookable = ~is_after_hours(time) & ((time - OPENING_TIME) % SLOT_SECONDS == 0)
    slot_bit = call_function("shiftleft", lit(1).cast("long"), _slot_index(time))
    return bit_or(when(is_bookable, slot_bit).otherwise(0))


def count_free_slots(booked_mask: Column) -> Column:
    """Count the free slots in a mask from `booked_slots_bitmask`."""
    return SLOTS_PER_DAY - bit_count(booked_mask)


def is_slot_free(time: Column, booked_mask: Column) -> Column:
    """Return whether a bookable time is free in a mask from `booked_slots_bitmask`."""
    return getbit(booked_mask, _slot_index(time)) == 0


def free_slot_times(booked_mask: Column) -> Column:
    """Return an ascending array of the free slot times in a mask from `booked_slots_bitmask`."""
    slot_times = sequence(lit(OPENING_TIME), lit(CLOSING_TIME), lit(SLOT_SECONDS))
    return F.filter(
        slot_times, lambda _, slot_index: getbit(booked_mask, slot_index) == 0
    )


def nearest_time_position(times: Column, target_time: Column) -> Column:
    """Return the 1-based position of the time closest to `target_time`. Ties go to the first."""
    distances = transform(times, lambda time: F.abs(time.cast("long") - target_time))
    return array_position(distances, array_min(distances)).cast("int")


def _slot_index(time: Column) -> Column:
    return ((time - OPENING_TIME) / SLOT_SECONDS).cast("int")
