"""Bloom filter joins for large tables with few matching rows. Only likely matches are shuffled."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from wardbook.operators.relational import join_skewed_to_aggregate

# Maximum number of 64-bit words in the Bloom filter table, regardless of the number of keys.
BLOOM_FILTER_WORDS = 2**19


def with_bloom_match(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], output_column: str
) -> DataFrame:
    """Add a boolean `output_column` that is true for rows whose keys may be in `other_df`.

    With tens of millions of keys the filter saturates and most rows are flagged. False positives
    cost extra work, but there are no false negatives.
    """
    key_schema = df.select(*keys).unionByName(other_df.select(*keys)).schema
    key_hash = xxhash64(*(col(field.name).cast(field.dataType) for field in key_schema))
    word_index = pmod(key_hash, lit(BLOOM_FILTER_WORDS))
    bit_mask = _bloom_bit_mask(key_hash)
    bloom_filter = other_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    might_match = zeroifnull("_bits").bitwiseAND(bit_mask) == bit_mask
    return (
        df.withColumn("_word", word_index)
        .join(broadcast(bloom_filter), "_word", "left")
        .withColumn(output_column, might_match)
        .drop("_word", "_bits")
    )


def apply_bloom_filter(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose keys are in `other_df`, plus false positives, without shuffling `df`."""
    return (
        with_bloom_match(df, other_df, keys, "_likely").where("_likely").drop("_likely")
    )


def join_sparse(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an exact inner, semi, left or anti join. Both sides may be read twice."""
    flagged = with_bloom_match(df, other_df, keys, "_likely")
    might_match = col("_likely")
    joined = join_skewed_to_aggregate(
        flagged.where(might_match).drop("_likely"), other_df, keys, how
    )
    if how in ("inner", "semi"):
        return joined
    return joined.unionByName(
        flagged.where(~might_match).drop("_likely"), allowMissingColumns=True
    )


def _bloom_bit_mask(key_hash: Column) -> Column:
    """Build a mask of up to three bits from parts of the hash not used for the word index."""
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (32, 40, 48)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    return reduce(lambda left, right: left.bitwiseOR(right), bits)
