"""Date expressions for months, weekends, working days and ages."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    dayofmonth,
    floor,
    least,
    lit,
    month,
    pmod,
    trunc,
    unix_date,
    weekday,
    when,
    year,
)

# Reporting age bands as inclusive (min_age, max_age) pairs. The last has no upper bound.
AGE_BANDS = (
    (0, 17),
    (18, 24),
    (25, 34),
    (35, 44),
    (45, 54),
    (55, 64),
    (65, 74),
    (75, 84),
    (85, None),
)

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_WORKING_DAYS_PER_WEEK = 5
# The Unix epoch, 1970-01-01, was a Thursday (Monday = 0).
_EPOCH_WEEKDAY = 3


def parse_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD string, returning null for other formats or invalid dates."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def month_start(day: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(day, "month")


def is_weekend(day: Column | str) -> Column:
    """Return whether the date is a Saturday or Sunday, regardless of locale."""
    return weekday(day) >= _WORKING_DAYS_PER_WEEK


def working_day_number(day: Column | str) -> Column:
    """Return a consecutive index over Monday-to-Friday dates. Weekends map to the next Monday."""
    weeks = floor((unix_date(day) + _EPOCH_WEEKDAY) / 7)
    return (
        weeks * _WORKING_DAYS_PER_WEEK
        + least(weekday(day), lit(_WORKING_DAYS_PER_WEEK))
    ).cast("int")


def working_day_to_date(day_number: Column) -> Column:
    """Convert a `working_day_number` back to a date."""
    days = floor(day_number / _WORKING_DAYS_PER_WEEK) * 7 + pmod(
        day_number, lit(_WORKING_DAYS_PER_WEEK)
    )
    return date_from_unix_date((days - _EPOCH_WEEKDAY).cast("int"))


def age_in_years(birth_date: Column | str, as_of_date: Column | str) -> Column:
    """Return the age in completed years, which is negative before the birth date.

    A 29 February birthday falls on 1 March in non-leap years.
    """
    is_before_birthday = _month_and_day(birth_date) > _month_and_day(as_of_date)
    return year(as_of_date) - year(birth_date) - is_before_birthday.cast("int")


def in_age_band(age: Column, min_age: int, max_age: int | None) -> Column:
    """Return whether the age is within the inclusive bounds of the given `AGE_BANDS` entry."""
    return age >= min_age if max_age is None else age.between(min_age, max_age)


def age_band(age: Column) -> Column:
    """Return the age band label, such as 18-24 or 85+, or null for a negative age."""
    labels = [
        when(
            in_age_band(age, low, high), f"{low}+" if high is None else f"{low}-{high}"
        )
        for low, high in AGE_BANDS
    ]
    return coalesce(*labels)


def _month_and_day(day: Column | str) -> Column:
    return month(day) * 100 + dayofmonth(day)
