"""Split a corpus into shuffled shards stratified by source, using only DataFrame operations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    element_at,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import BinaryType, NumericType, StringType

from wardbook.llm.frames import null_safe_key
from wardbook.operators.numbering import number_rows
from wardbook.sources.scratch import materialize

# Rows sharing an id and source are joined to their positions in groups of at most this size.
MAX_ROWS_PER_IDENTITY = 256

_HASHABLE_TYPES = (BinaryType, NumericType, StringType)


def interleave_shards(
    documents: DataFrame, num_shards: int, seed: int = 0
) -> DataFrame:
    """Add a zero-based `shard` and a contiguous `slot` within it, based on `doc_id` and `source`.

    Each source's rows are shuffled using the seed and ranked, and the k-th of n rows gets the
    fractional rank (k - 1/2) / n. Sorting all rows by this rank spreads each source evenly, so any
    contiguous range has the corpus's source proportions. The sorted rows are split into
    `num_shards` ranges whose row counts differ by at most one.

    Only ids are ranked, and ranking is distributed regardless of source size. The other columns
    are shuffled once to join with their positions by id, and again when `write_shards` sorts them.
    Texts of any length pass through unchanged. Existing `shard` and `slot` columns are replaced.

    A null source is its own stratum, and rank ties are broken by source, nulls first. Rows sharing
    an id and source, such as upsampled copies or rows with a null id, are shuffled independently
    and assigned positions in order of a hash of their string, binary and numeric columns. Heavily
    skewed keys are salted across tasks first. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    hashable_columns = [
        field.name
        for field in documents.schema
        if isinstance(field.dataType, _HASHABLE_TYPES)
    ]
    content_hash = xxhash64("identity", *map(col("row").getField, hashable_columns))
    keyed_rows, identity_counts = _assign_row_identities(documents, content_hash)
    stratum = null_safe_key("identity.source").alias("stratum")
    stratum_counts = materialize(
        identity_counts.groupBy(stratum).agg(F.sum("repeats").alias("rows"))
    )
    total_rows = stratum_counts.agg(F.sum("rows")).first()[0] or 1

    copies = identity_counts.select(
        "identity", stratum, explode(sequence(lit(1), "repeats")).alias("copy")
    )
    randomized = copies.withColumn("draw", xxhash64(lit(seed), "identity", "copy"))
    ranked = number_rows(randomized, "rank", ["draw", "identity", "copy"], ["stratum"])
    fractional_ranks = ranked.join(stratum_counts, "stratum").select(
        "identity", "stratum", ((col("rank") - 0.5) / col("rows")).alias("fraction")
    )
    ordered = number_rows(
        materialize(fractional_ranks), "position", ["fraction", "stratum"]
    )
    positions = sort_array(collect_list(col("position") - 1))
    positions_by_identity = ordered.groupBy("identity").agg(
        positions.alias("positions")
    )

    copy_number = row_number().over(
        Window.partitionBy("identity").orderBy(content_hash)
    )
    shard_sql = f"(position * {num_shards} div {total_rows})"
    slot = expr(
        f"position - ({shard_sql} * {total_rows} + {num_shards - 1}) div {num_shards}"
    )
    sharded_row = (
        col("row")
        .withField("shard", expr(shard_sql).cast("int"))
        .withField("slot", slot)
    )
    return (
        keyed_rows.join(positions_by_identity, "identity")
        .select("row", element_at("positions", copy_number).alias("position"))
        .select(sharded_row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write each shard to `output_dir/shard=N`. Reading its files by name gives `slot` order.

    Large shards are written by multiple tasks. The output directory must not already exist.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def _assign_row_identities(
    documents: DataFrame, content_hash: Column
) -> tuple[DataFrame, DataFrame]:
    """Return each `row` with its `identity` key, and the row count (`repeats`) per identity.

    An identity is an id and source, plus a salt (`lot`) for skewed keys so that no identity has
    more than `MAX_ROWS_PER_IDENTITY` rows.
    """

    def count_by_identity(df: DataFrame) -> DataFrame:
        return materialize(df.groupBy("identity").agg(count("*").alias("repeats")))

    identity = null_safe_key("doc_id", "source").withField(
        "lot", lit(None).cast("long")
    )
    keyed_rows = documents.select(struct("*").alias("row"), identity.alias("identity"))
    identity_counts = count_by_identity(keyed_rows)
    is_skewed = col("repeats") > MAX_ROWS_PER_IDENTITY
    if identity_counts.where(is_skewed).isEmpty():
        return keyed_rows, identity_counts

    skewed_keys = materialize(identity_counts.where(is_skewed))
    # Break ties between identical rows with an arbitrary id, materialized to be stable on retry.
    sort_keys = {"content": content_hash, "tie": monotonically_increasing_id()}
    skewed_rows = materialize(
        keyed_rows.join(skewed_keys, "identity", "semi").withColumns(sort_keys)
    )
    salted_identity = col("identity").withField(
        "lot", expr(f"(nth - 1) div {MAX_ROWS_PER_IDENTITY}")
    )
    numbered = number_rows(skewed_rows, "nth", list(sort_keys), ["identity"])
    salted_rows = numbered.select("row", salted_identity.alias("identity"))
    unsalted_rows = keyed_rows.join(skewed_keys, "identity", "anti")
    return unsalted_rows.unionByName(salted_rows), identity_counts.where(
        ~is_skewed
    ).unionByName(count_by_identity(salted_rows))
