"""Cluster a growing table by id, so that small batches can skip id ranges they do not need."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, shiftright

# Limits on the ranges in a filter and on the id buckets collected to build them.
MAX_RANGES = 64
_MAX_ID_BUCKETS = 10_000


def cluster_by_id(df: DataFrame, column: str) -> DataFrame:
    """Range-partition and sort by `column`, so each output file and page covers a narrow range."""
    return df.repartitionByRange(column).sortWithinPartitions(column)


def build_id_range_filter(df: DataFrame, column: str) -> Column:
    """Build a range predicate for Parquet pushdown that matches every id in `column` of `df`.

    Ranges are split at the widest gaps between ids, so an outlier, such as a very old or unknown
    id, gets its own range instead of widening another.
    """
    for shift_bits in range(10, 64, 6):
        buckets = df.dropna(subset=column).groupBy(shiftright(column, shift_bits))
        bounds = buckets.agg(F.min(column), F.max(column)).head(_MAX_ID_BUCKETS + 1)
        if len(bounds) <= _MAX_ID_BUCKETS:
            break
    if not bounds:
        return lit(False)
    _, min_ids, max_ids = zip(*sorted(bounds))
    indices_by_gap_desc = sorted(
        range(1, len(min_ids)), key=lambda i: max_ids[i - 1] - min_ids[i]
    )
    split_indices = sorted(indices_by_gap_desc[: MAX_RANGES - 1])
    ranges = zip([0, *split_indices], [*split_indices, len(min_ids)])
    return expr(
        " OR ".join(
            f"`{column}` BETWEEN {min_ids[start]}L AND {max_ids[end - 1]}L"
            for start, end in ranges
        )
    )
