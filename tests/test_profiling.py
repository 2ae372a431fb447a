from datetime import date

from tests.support.rows import collect_rows
from wardbook.operators.profiling import profile_columns


def test_profile_uses_native_type_ordering_and_breaks_ties_by_lowest_value(spark):
    rows = [
        (9, date(987, 1, 2), "😀", None),
        (10, date(2025, 3, 4), "￿", None),
        (9, None, "  ", None),
        (10, date(2025, 3, 4), "", None),
        (-(2**63), None, "\t", None),
    ]
    input_df = spark.createDataFrame(
        rows, "n long, day date, text string, `no.value` int"
    )
    profiles_df = profile_columns(
        {"full": input_df, "empty": input_df.select("n").limit(0)}
    )
    assert sorted(collect_rows(profiles_df)) == [
        ("empty", "n", 0, 0, 0, 0, None, None, None, 0),
        ("full", "day", 5, 2, 0, 2, "0987-01-02", "2025-03-04", "2025-03-04", 2),
        ("full", "n", 5, 0, 0, 3, str(-(2**63)), "10", "9", 2),
        ("full", "no.value", 5, 5, 0, 0, None, None, None, 0),
        ("full", "text", 5, 0, 2, 5, "", "😀", "", 1),
    ]
