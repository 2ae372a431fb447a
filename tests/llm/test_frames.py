from itertools import accumulate
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, nullif

from tests.support.rows import collect_rows
from tests.support.sessions import NO_COALESCE_CONF, create_isolated_session
from wardbook.llm.frames import (
    source_file_hash,
    join_sparse,
    bitmap_prefilter,
    prefilter_rows,
    limit_arrow_batch_size,
    with_exclusive_prefix_sum,
)
from wardbook.sources.scratch import materialize


def test_bitmap_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    ids_df = spark.range(-5_000, 5_000)
    other_ids_df = spark.range(10_000, 60_000)
    might_contain = bitmap_prefilter(ids_df, "id")
    assert (
        ids_df.where(might_contain).count() == 10_000
        and other_ids_df.where(might_contain).count() < 50_000 / 12
    )
    assert ids_df.where(bitmap_prefilter(ids_df.limit(0), "id")).isEmpty()


@pytest.mark.parametrize("bitmap_ids", [10, 1_000])
def test_sparse_join_matches_left_join_with_or_without_bitmap(spark, bitmap_ids):
    left_df = spark.range(500).select(nullif("id", lit(0)).alias("id"))
    sparse_df = spark.range(0, 600, 7).withColumn("double", 2 * col("id"))
    joined = collect_rows(
        join_sparse(left_df, sparse_df, "id", bitmap_ids).orderBy("id")
    )
    assert joined == [
        (None, None),
        *((n, None if n % 7 else 2 * n) for n in range(1, 500)),
    ]


def test_large_id_list_is_prefiltered_in_batches_with_file_pruning(spark, input_dir):
    spark.range(0, 6_000, 1, 3).write.parquet(input_dir)
    source_df = spark.read.parquet(input_dir)
    df = source_df.select("id", source_file_hash(source_df))
    file_hashes = collect_rows(df.where(col("id") % 2_000 == 0).orderBy("id"), "origin")
    lookup_df = materialize(df.where((col("id") < 4_000) & (col("id") % 10 == 0)))
    batch_size = next(
        n
        for n in range(1, 99)
        if len({file_hash % -(-400 // n) for file_hash in file_hashes}) == 3
    )
    # Corrupt the last file so that the test fails if it is read.
    last_file = max(Path(input_dir).glob("part-*"))
    last_file.write_bytes(bytes(last_file.stat().st_size))
    result_ids = collect_rows(
        prefilter_rows(df, lookup_df, "id", bitmap_ids=batch_size), "id"
    )
    assert (
        set(result_ids) >= set(range(0, 4_000, 10))
        and len(set(result_ids)) == len(result_ids) < 800
    )


def test_prefix_sum_continues_across_partitions_of_skewed_group(spark):
    df = (
        create_isolated_session(spark, NO_COALESCE_CONF)
        .range(3_000)
        .withColumn("hot", col("id") % 10 > 0)
    )
    result_df = with_exclusive_prefix_sum(
        df, "before", col("id"), ["id"], ["hot"]
    ).orderBy("id")
    for is_hot in (True, False):
        ids, totals = zip(
            *collect_rows(result_df.where(col("hot") == is_hot), "id", "before")
        )
        assert list(totals) == list(accumulate(ids[:-1], initial=0))


def test_preserves_explicitly_configured_arrow_batch_size(spark):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    limit_arrow_batch_size(
        session := create_isolated_session(spark, {conf_key: "12345"})
    )
    assert session.conf.get(conf_key) == "12345"
