"""Normalization and fuzzy matching for manually entered names, phone numbers and dates."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    date_diff,
    day,
    greatest,
    length,
    levenshtein,
    lit,
    lower,
    month,
    nullif,
    overlay,
    regexp_replace,
    right,
    sequence,
    transform,
    translate,
    when,
    year,
)

# Length of a national number (no country code), and the minimum length of a usable number.
PHONE_DIGITS = 10
MIN_PHONE_DIGITS = 7

# Maps each precomposed lowercase Latin, Greek and Cyrillic letter to its base letter.
_BASE_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, [*range(0xC0, 0x500), *range(0x1E00, 0x2000)])
    if letter.islower() and not unicodedata.is_normalized("NFD", letter)
}


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and strip accents and non-alphanumerics. Returns null if nothing remains."""
    unaccented = translate(
        lower(name), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return nullif(regexp_replace(unaccented, r"[^\p{L}\p{N}]", ""), lit(""))


def normalize_phone(phone: Column | str) -> Column:
    """Extract the national number from any phone format. Returns null if it has too few digits."""
    digits = regexp_replace(phone, "[^0-9]", "")
    return when(length(digits) >= MIN_PHONE_DIGITS, right(digits, lit(PHONE_DIGITS)))


def deletion_variants(text: Column) -> Column:
    """Return an array of the text and all of its single-character deletions.

    Two strings share a variant if they differ by one insertion, deletion, substitution or
    adjacent transposition, so fuzzy matches can be found with an equi-join.
    """
    positions = sequence(lit(1), length(text) + 1)
    return transform(positions, lambda position: overlay(text, lit(""), position, 1))


def equality(one: Column, other: Column) -> Column:
    """Return an exact-match score: 1 if the values are equal and 0 if they differ."""
    return (one == other).cast("double")


def name_similarity(one: Column, other: Column) -> Column:
    """Return the squared normalized Levenshtein similarity, which is 1 for equal names.

    The score is squared because unrelated names share a few letters by chance.
    """
    return F.pow(1 - levenshtein(one, other) / greatest(length(one), length(other)), 2)


def date_similarity(one: Column, other: Column) -> Column:
    """Return 1 for equal dates, 0.5 for a likely data entry error, and 0 otherwise.

    Likely errors are dates within 31 days, up to two wrong digits, or a swapped day and month.
    """
    edit_distance = levenshtein(one.cast("string"), other.cast("string"))
    date_parts = array(year(one), month(one), day(one))
    is_swapped = date_parts == array(year(other), day(other), month(other))
    is_near_match = (
        (F.abs(date_diff(one, other)) <= 31) | (edit_distance <= 2) | is_swapped
    )
    return when(one == other, 1.0).when(is_near_match, 0.5).otherwise(0.0)
