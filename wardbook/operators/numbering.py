"""Assign gapless row numbers without shuffling a whole table or group into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lead,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from wardbook.sources.scratch import materialize


def number_rows(
    df: DataFrame,
    column: str,
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
    lead_columns: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group as the long `column`, ordered by `order_by`.

    For each of `lead_columns`, also add its value from the group's next row as `next_<name>`.

    Rows are range-partitioned and sorted, so a large group spans many partitions, and each
    partition is numbered independently. Only a partition's first and last groups can cross its
    boundaries, so only those need offsets. The partitions are materialized first because range
    bounds are sampled and would change on recomputation. `order_by` must be unique within a group,
    and `group_by` must not be null.
    """
    sort_keys = [*group_by, *order_by]
    partitioned_df = materialize(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"_piece": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    segment_keys = [*group_by, "_piece"]
    lead_struct = struct("_place", *lead_columns)
    window = Window.partitionBy(*segment_keys).orderBy("_place")
    row_number, next_row = F.row_number().over(window).cast("long"), lead(
        lead_struct
    ).over(window)
    if len(partitioned_df.inputFiles()) > 1:
        partitioned_df = partitioned_df.join(
            _compute_partition_boundaries(partitioned_df, group_by, lead_struct),
            segment_keys,
            "left",
        )
        local_row_number = (
            row_number if group_by else col("_place") - col("_first._place") + 1
        )
        row_number, next_row = local_row_number + zeroifnull("_before"), coalesce(
            next_row, "_beyond"
        )
    return partitioned_df.select(
        *df.columns,
        row_number.alias(column),
        *(next_row[name].alias(f"next_{name}") for name in lead_columns),
    )


def assign_identity(
    df: DataFrame, column: str, order_by: Sequence[str], start: int = 1, step: int = 1
) -> DataFrame:
    """Add an identity column that begins at `start` and increments by `step`, in `order_by` order."""
    if step == 0:
        raise ValueError("A step of 0 would give every row the same key")
    numbered_df = number_rows(df, column, order_by)
    return numbered_df.withColumn(column, start + step * (col(column) - 1))


def next_identity(existing_df: DataFrame, column: str, start: int) -> int:
    """Return the highest existing key plus one, or `start` if the table is empty."""
    max_id = existing_df.agg(F.max(column)).first()[0]
    return start if max_id is None else max_id + 1


def _compute_partition_boundaries(
    partitioned_df: DataFrame, group_by: Sequence[str], lead_struct: Column
) -> DataFrame:
    """For each partition's first and last group, return its first row there (`_first`), its row
    count in earlier partitions (`_before`), and its first row in the next partition (`_beyond`).
    """
    segment_keys = [*group_by, "_piece"]
    min_max_keys = array(F.min(struct(*segment_keys)), F.max(struct(*segment_keys)))
    boundary_groups = (
        partitioned_df.groupBy("_piece")
        .agg(min_max_keys.alias("ends"))
        .select(inline("ends"))
    )
    group_window = Window.partitionBy(*group_by).orderBy("_piece")
    return materialize(
        (
            partitioned_df.join(materialize(boundary_groups), segment_keys, "semi")
            if group_by
            else partitioned_df
        )
        .groupBy(*segment_keys)
        .agg(count("*").alias("_size"), F.min(lead_struct).alias("_first"))
        .withColumn("_before", F.sum("_size").over(group_window) - col("_size"))
        .withColumn("_beyond", lead("_first").over(group_window))
    )
