"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    get,
    getbit,
    lit,
    max_by,
    pmod,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)

from wardbook.concurrency import run_concurrently
from wardbook.llm.arrays import CHUNK_BYTES
from wardbook.llm.words import WORD_PATTERN
from wardbook.operators.relational import union_all
from wardbook.sources.scratch import materialize, scratch_scope

# Capacity of a 16 MB bitmap at a false positive rate of about 1/16.
MAX_BITMAP_IDS = 2**23

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Record = TypeVar("Record")


def word_count(text_col: str = "text") -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for a null text."""
    return coalesce(regexp_count(text_col, lit(WORD_PATTERN)), lit(0)).cast("long")


def deterministic_uniform(seed: int, *columns: Column | str) -> Column:
    """Return a uniform value in the open interval (0, 1), determined by the seed and columns."""
    return (shiftrightunsigned(xxhash64(lit(seed), *columns), 12) + 0.5) / 2.0**52


def fingerprint(*columns: Column | str) -> Column:
    """Return a 128-bit hash of the columns, wide enough to use as a content key in any corpus."""
    return struct(
        *(xxhash64(lit(half), *columns).alias(half) for half in ("high", "low"))
    )


def null_safe_key(*columns: str) -> Column:
    """Build a join key on which nulls compare equal."""
    return struct(*columns)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few chunks, unless the session already sets a limit.

    Spark's default 64 MB batches use several times that much off-heap memory per executor core.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 3 * CHUNK_BYTES)


class BroadcastDataclass(Generic[Record]):
    """Broadcasts a dataclass of bounded size. Tasks call this wrapper to get the instance.

    Only the fields are broadcast, since executors may not be able to import the class.
    """

    def __init__(self, spark: SparkSession, record: Record) -> None:
        self._kind, self._fields = type(record), spark.sparkContext.broadcast(
            vars(record)
        )

    def __call__(self) -> Record:
        return self._kind(**self._fields.value)

    def release(self) -> None:
        """Destroy the broadcast variable. Call only once no task will need it again."""
        self._fields.destroy()


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each write in the block as soon as it completes.

    Otherwise they fill up executor disks until a later garbage collection. The setting is
    session-wide, so concurrent threads should use their own sessions.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def end_phase(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to the shared scratch directory and delete the upstream shuffle files."""
    with freeing_shuffles(rows.sparkSession):
        return materialize(rows)


def materialize_and_clean_up(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build_df` and delete the intermediate scratch data it wrote."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(end_phase, build_df())


def deduplicate_by_key(
    rows: DataFrame, key: str = "doc_id", order_by: Sequence[str] = ("text",)
) -> DataFrame:
    """Keep one row per `key`, with the greatest `order_by` values. All null-key rows are kept.

    The duplicate check reads only the key column, so a table without duplicates is not shuffled.
    """
    keyed_rows = rows.where(col(key).isNotNull())
    if keyed_rows.groupBy(key).count().where(col("count") > 1).isEmpty():
        return rows
    deduped = keyed_rows.groupBy(key).agg(
        max_by(struct("*"), struct(*order_by)).alias("row")
    )
    return deduped.select("row.*").union(rows.where(col(key).isNull()))


def bitmap_prefilter(ids: DataFrame, column: str) -> Column:
    """Build a predicate matching every `column` value in `ids`, with about 1/16 false positives.

    Applied before a join, it keeps most texts out of the shuffle. The bitmap is capped at 16 MB,
    so the false positive rate rises beyond about eight million ids.
    """
    num_words = min(ids.count(), MAX_BITMAP_IDS) // 4 + 1
    id_hash = xxhash64(col(column).cast("long"))
    word_idx = pmod(shiftright(id_hash, 6), lit(num_words))
    bit_idx = id_hash.bitwiseAND(63).cast("int")
    word_bits = bit_or(call_function("shiftleft", lit(1).cast("long"), bit_idx))
    indices, values = ids.groupBy(word_idx).agg(word_bits).toArrow().columns
    bitmap = np.zeros(num_words, np.int64)
    bitmap[indices.to_numpy()] = values.to_numpy()
    bitmap_df = ids.sparkSession.createDataFrame(pa.table({"bitmap": [bitmap]}))
    return getbit(get(bitmap_df.scalar(), word_idx.cast("int")), bit_idx) == 1


def join_sparse(
    rows: DataFrame, sparse_df: DataFrame, key: str, bitmap_ids: int = MAX_BITMAP_IDS
) -> DataFrame:
    """Left join wide `rows` to narrow `sparse_df`, using a shuffle hash join to avoid sorting.

    If the keys of `sparse_df` fit in one bitmap, most unmatched rows also skip the shuffle.
    """
    build_side = sparse_df.hint("shuffle_hash")
    if sparse_df.count() > bitmap_ids:
        return rows.join(build_side, key, "left")
    might_match = bitmap_prefilter(sparse_df, key)
    joined = rows.where(might_match).join(build_side, key, "left")
    return joined.unionByName(rows.where(~might_match), allowMissingColumns=True)


def source_file_hash(rows: DataFrame) -> Column:
    """Return an `origin` column with the hash of each row's source file path, or 0 if unknown."""
    try:
        return F.hash(rows.metadataColumn("_metadata")["file_path"]).alias("origin")
    except AnalysisException:
        return lit(0).alias("origin")


def prefilter_rows(
    rows: DataFrame, keys_df: DataFrame, column: str, bitmap_ids: int = MAX_BITMAP_IDS
) -> DataFrame:
    """Keep rows matching `keys_df` on `column` and `source_file_hash`, plus some false positives.

    `rows` is not shuffled. If the keys do not fit in one bitmap, the source files are hashed into
    buckets with one bitmap each. Spark prunes the files outside a bucket, so each file is still
    read only once. Rows with no source file share one bucket, so their false positive rate rises
    when there are many keys.
    """
    num_buckets = -(-keys_df.count() // bitmap_ids)
    if num_buckets <= 1:
        return rows.where(bitmap_prefilter(keys_df, column))
    bucket = pmod("origin", lit(num_buckets))
    bucketed_keys = materialize(
        keys_df.select(bucket.alias("lot"), column).repartitionByRange("lot", column)
    )

    def filter_bucket(bucket_id: int) -> DataFrame:
        might_match = bitmap_prefilter(
            bucketed_keys.where(col("lot") == bucket_id), column
        )
        return materialize(rows.where((bucket == bucket_id) & might_match))

    jobs = [
        partial(filter_bucket, bucket_id)
        for [bucket_id] in bucketed_keys.select("lot").distinct().collect()
    ]
    return union_all(run_concurrently(rows.sparkSession, jobs))


def with_exclusive_prefix_sum(
    rows: DataFrame,
    output_col: str,
    value: Column,
    order_by: Sequence[str],
    group_by: Sequence[str],
) -> DataFrame:
    """Add `output_col`, the sum of `value` over the preceding rows of each group.

    Group keys must not be null. Rows are range partitioned, so a large group spans many tasks and
    only one subtotal per partition is accumulated in a single task. Range boundaries come from
    sampling, so the partitioned rows are materialized first to keep them stable.
    """
    partitioned = materialize(
        rows.repartitionByRange(*group_by, *order_by).withColumn(
            "_piece", spark_partition_id()
        )
    )
    partition_keys = [*group_by, "_piece"]
    group_window = Window.partitionBy(*group_by).orderBy("_piece")
    offsets = materialize(
        partitioned.groupBy(*partition_keys)
        .agg(F.sum(value).alias("_subtotal"))
        .select(
            *partition_keys,
            (F.sum("_subtotal").over(group_window) - col("_subtotal")).alias("_carried")
        )
    )
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = partitioned.withColumn(
        output_col, F.sum(value).over(running_window) - value
    )
    return local_sums.join(offsets, partition_keys).select(
        *rows.columns, (col(output_col) + col("_carried")).alias(output_col)
    )
