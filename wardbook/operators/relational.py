"""Generic DataFrame operations shared by the other operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def join_skewed_to_aggregate(
    skewed_df: DataFrame, aggregate_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join skewed data, where one key may hold a third of the rows, to a per-key aggregate.

    Adaptive query execution splits a hot key across tasks only if both sides of a join come
    directly from a shuffle. An aggregate on the join keys does not, so a plain join would process
    that key in a single task. The rebalance hint gives the aggregate its own shuffle. Spark still
    broadcasts it instead if runtime statistics show that it is small.
    """
    return skewed_df.join(aggregate_df.hint("rebalance"), list(keys), how)


def shared_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct non-null keys present on both sides. Either side may have duplicates."""
    return (
        right.select(*keys)
        .distinct()
        .join(left.select(*keys).distinct(), list(keys), "semi")
    )


def count_rows(
    dfs: Mapping[str, DataFrame], name_column: str, count_column: str
) -> DataFrame:
    """Return one row per named DataFrame with its row count, including empty DataFrames."""
    return union_all(
        df.agg(lit(name).alias(name_column), F.count("*").alias(count_column))
        for name, df in dfs.items()
    )


def recode_values(df: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Replace column values that exactly match a key of `mapping`, leaving others unchanged."""
    return df.replace(dict(mapping), subset=[column])


def preview(df: DataFrame, key: str, count: int | None = None) -> DataFrame:
    """Return the rows sorted by `key`, limited to the first `count` if given."""
    sorted_df = df.orderBy(key)
    return sorted_df if count is None else sorted_df.limit(count)
