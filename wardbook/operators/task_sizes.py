"""Bound the number of rows each task holds in memory, regardless of table size.

Spark sizes tasks by compressed bytes. Narrow rows of ids and dates take 10 to 30 times as much
space in a hash table or a sort, so a default-sized task would need gigabytes of memory.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from wardbook.operators.relational import union_all

# Session config key that overrides the default number of rows per task.
TASK_ROWS_SETTING = "spark.wardbook.taskRows"
TASK_ROWS = 500_000

_NUM_BUCKETS = 8192
_STORED_ROW_BYTES = 16


def rows_per_task(spark: SparkSession) -> int:
    """Return the session's target number of in-memory rows per task."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS)))


def bytes_per_task(spark: SparkSession) -> int:
    """Estimate the size of one task's narrow rows in Parquet or in a shuffle file."""
    return rows_per_task(spark) * _STORED_ROW_BYTES


def apply_by_key(
    func: Callable[..., DataFrame], keys: Sequence[str], *dfs: DataFrame
) -> DataFrame:
    """Apply `func(*dfs)`, an aggregation or join that handles each value of `keys` independently.

    High-cardinality keys gain nothing from map-side aggregation, which holds a whole input split
    in memory, so they are first repartitioned according to their row count. Counts per hash bucket
    identify the hot keys, whose buckets are left to Spark's partial aggregation or skew handling.
    The inputs are read more than once and should be cheap to compute.
    """
    spark = dfs[0].sparkSession
    keys_df = union_all(df.select(*keys) for df in dfs)
    if keys_df.isStreaming:
        return func(*dfs)
    typed_keys = [col(field.name).cast(field.dataType) for field in keys_df.schema]
    bucket = pmod(xxhash64(*typed_keys), lit(_NUM_BUCKETS))
    max_rows = rows_per_task(spark)
    bucket_sizes = dict(keys_df.groupBy(bucket).count().collect())
    if (total_rows := sum(bucket_sizes.values())) <= max_rows:
        return func(*dfs)
    hot_buckets = {
        bucket_id: size
        for bucket_id, size in bucket_sizes.items()
        if size > max_rows + 2 * total_rows / _NUM_BUCKETS
    }
    num_partitions = max(
        ceil((total_rows - sum(hot_buckets.values())) / max_rows),
        spark.sparkContext.defaultParallelism,
    )
    is_hot = bucket.isin(list(hot_buckets)) if hot_buckets else lit(False)
    result = func(*(df.where(~is_hot).repartition(num_partitions, *keys) for df in dfs))
    return (
        result.unionByName(func(*(df.where(is_hot) for df in dfs)))
        if hot_buckets
        else result
    )


@contextmanager
def small_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily tune task sizes for actions that shuffle up to `rows` narrow rows.

    Session settings that are already stricter are kept. The rest are restored on exit.
    """
    max_rows = rows_per_task(spark)
    task_bytes = bytes_per_task(spark)
    size_limits = {
        "spark.sql.files.maxPartitionBytes": task_bytes,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2 * task_bytes,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 4 * task_bytes,
        "spark.sql.autoBroadcastJoinThreshold": task_bytes // 2,
    }
    overrides = {
        conf_key: size
        for conf_key, size in size_limits.items()
        if _parse_byte_size(spark.conf.get(conf_key)) > size
    }
    # Cap records per file, or highly compressible rows would be read back by a single task.
    if not 0 < int(spark.conf.get("spark.sql.files.maxRecordsPerFile")) <= max_rows:
        overrides["spark.sql.files.maxRecordsPerFile"] = max_rows
    if int(spark.conf.get("spark.sql.shuffle.partitions")) * max_rows < rows:
        overrides["spark.sql.shuffle.partitions"] = ceil(rows / max_rows)
    original_conf = {conf_key: spark.conf.get(conf_key, None) for conf_key in overrides}
    for conf_key, value in overrides.items():
        spark.conf.set(conf_key, value)
    try:
        yield
    finally:
        for conf_key, value in original_conf.items():
            if value is None:
                spark.conf.unset(conf_key)
            else:
                spark.conf.set(conf_key, value)


@contextmanager
def spread_scans(spark: SparkSession) -> Iterator[None]:
    """Temporarily raise file scan parallelism to the shuffle partition count to avoid a shuffle.

    A value already set on the session is kept. Streams re-read the setting on every micro-batch.
    """
    conf_key = "spark.sql.files.minPartitionNum"
    if spark.conf.get(conf_key, None) is not None:
        yield
        return
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set(
        conf_key, max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    )
    try:
        yield
    finally:
        spark.conf.unset(conf_key)


def _parse_byte_size(size: str) -> int:
    """Parse a size setting such as 64MB, 8m or -1 into bytes."""
    size = size.strip().lower().removesuffix("b")
    exponent = "kmgtp".find(size[-1]) + 1
    return int(size[:-1] if exponent else size) * 1024**exponent
