"""Compute exact column statistics for data profiling."""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    get,
    inline,
    isnotnull,
    lit,
    struct,
    trim,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, IntegralType, StructField

from wardbook.operators.relational import union_all
from wardbook.operators.task_sizes import apply_by_key, rows_per_task

_VALUE_KEY = ["place", "number", "text"]


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of statistics per column of the given tables, including empty tables.

    Counts rows, nulls, blank strings (empty or all spaces) and distinct values. `min_value`,
    `max_value` and the mode, `top_value`, are returned as strings, and `top_count` is the mode's
    frequency. Integers and dates are compared by value, and all other types as strings, by code
    point. Ties for the mode resolve to the lowest value.
    """
    return union_all(
        _profile_table(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def _profile_table(df: DataFrame) -> DataFrame:
    fields = df.schema.fields
    frequency = col("n")
    value_counts = _value_counts(df)
    column_indices = df.sparkSession.range(len(fields), numPartitions=1)
    zero_counts = column_indices.select(
        col("id").cast("int").alias("place"), lit(0).alias("n")
    )
    is_not_null = isnotnull("number") | isnotnull("text")
    value = struct("number", "text")
    mode = F.min(when(is_not_null, struct(-frequency, value.alias("value"))))["value"]
    date_indices = [
        index
        for index, field in enumerate(fields)
        if isinstance(field.dataType, DateType)
    ]

    def format_value(value_struct: Column) -> Column:
        number = value_struct["number"]
        date_value = when(
            col("place").isin(date_indices), date_from_unix_date(number.cast("int"))
        )
        return coalesce(
            date_value.cast("string"), number.cast("string"), value_struct["text"]
        )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, frequency).otherwise(0))

    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("place")
        .agg(
            get(lit(df.columns), "place").alias("column_name"),
            F.sum(frequency).alias("row_count"),
            count_rows_where(~is_not_null).alias("null_count"),
            count_rows_where(trim("text") == "").alias("blank_count"),
            count_if(is_not_null).alias("distinct_count"),
            format_value(F.min(when(is_not_null, value))).alias("min_value"),
            format_value(F.max(when(is_not_null, value))).alias("max_value"),
            format_value(mode).alias("top_value"),
            F.max(when(is_not_null, frequency).otherwise(0)).alias("top_count"),
        )
        .drop("place")
    )


def _value_counts(df: DataFrame) -> DataFrame:
    """Return the frequency `n` of each value in each column, with the column index as `place`.

    Low-cardinality columns, whose combined distinct values fit in one task, use map-side
    aggregation. High-cardinality columns such as ids would exhaust task memory, so they are
    aggregated after the shuffle.
    """
    values = [_to_stackable_value(field) for field in df.schema.fields]
    cardinalities = df.agg(
        *(approx_count_distinct(xxhash64(value)) for value in values)
    ).first()
    sorted_indices = sorted(range(len(values)), key=lambda index: cardinalities[index])
    max_rows = rows_per_task(df.sparkSession)
    num_low_cardinality = sum(
        total <= max_rows for total in accumulate(sorted(cardinalities))
    )

    def unpivot_columns(indices: list[int]) -> DataFrame:
        indexed_values = (
            values[index].withField("place", lit(index)) for index in indices
        )
        return df.select(inline(array(*indexed_values)))

    def count_values(unpivoted_df: DataFrame) -> DataFrame:
        return unpivoted_df.groupBy(*_VALUE_KEY).agg(count("*").alias("n"))

    count_dfs = (
        [count_values(unpivot_columns(sorted_indices[:num_low_cardinality]))]
        if num_low_cardinality
        else []
    )
    if sorted_indices[num_low_cardinality:]:
        count_dfs.append(
            apply_by_key(
                count_values,
                _VALUE_KEY,
                unpivot_columns(sorted_indices[num_low_cardinality:]),
            )
        )
    return union_all(count_dfs)


def _to_stackable_value(field: StructField) -> Column:
    """Encode a value as a (`number`, `text`) struct so all column types can be unpivoted together."""
    value = col(f"`{field.name}`")
    if isinstance(field.dataType, DateType):
        number, text = unix_date(value), lit(None)
    elif isinstance(field.dataType, IntegralType):
        number, text = value, lit(None)
    else:
        number, text = lit(None), value
    return struct(
        number.cast("long").alias("number"), text.cast("string").alias("text")
    )
