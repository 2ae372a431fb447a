"""Text normalization for comparisons, which ignore only case and trailing spaces."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import create_map, lit, lower, rtrim, try_element_at, upper


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text and trim trailing spaces for comparison."""
    return lower(rtrim(text))


def normalize_diagnosis_code(code: Column | str) -> Column:
    """Uppercase a diagnosis code and trim trailing spaces to match the catalogue format."""
    return upper(rtrim(code))


def to_canonical_value(text: Column | str, allowed_values: Iterable[str]) -> Column:
    """Return the allowed value that matches the normalized text, or null if none matches."""
    pairs = [
        lit(part)
        for value in allowed_values
        for part in (value.rstrip(" ").lower(), value)
    ]
    return try_element_at(create_map(*pairs), normalize_text(text))
