"""Link matching rows within each block through representatives, without enumerating all pairs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from wardbook.operators.components import connected_components
from wardbook.operators.relational import join_skewed_to_aggregate, union_all
from wardbook.sources.scratch import materialize

# Each block's candidate pairs are generated in tiles of about this many rows per side.
TILE_SIZE = 128
# The number of representatives grows by this factor each round.
_GROWTH_FACTOR = 16


def link_through_representatives(
    members: DataFrame, match_pairs: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return edges (`a`, `b`, `score`) with the same components as all in-block matching pairs.

    `members` has one row per `block` and `id`. `match_pairs` receives pairs of ids with `a` less
    than `b`, and returns the matching rows with a `score` column added.

    The lowest id in each block is compared with all others, and its matches join its cluster. In
    each later round, representatives from outside the block's largest cluster are compared with
    every other cluster. This continues until one cluster is left, so no link is missed. A block of
    n rows in a few clusters needs a small multiple of n comparisons and yields about n edges.
    """
    pending = members.withColumn("leader", col("id"))
    sample_size = 1
    edge_dfs = []
    while True:
        flagged = materialize(
            _choose_representatives(materialize(pending), sample_size)
        )
        edge_dfs.append(
            materialize(
                _prune_redundant_matches(
                    match_pairs(_generate_cross_class_pairs(flagged))
                )
            )
        )
        pending = flagged.where("not represents and one_in > 0").select(
            "block", "id", "leader"
        )
        if pending.isEmpty():
            return union_all(edge_dfs).select("a", "b", "score").distinct()
        components = connected_components(edge_dfs[-1].select("node", "neighbour"))
        pending = pending.join(components, col("leader") == col("node"), "left").select(
            "block", "id", coalesce("component", "leader").alias("leader")
        )
        sample_size *= _GROWTH_FACTOR


def _choose_representatives(pending: DataFrame, sample_size: int) -> DataFrame:
    """Return the rows of multi-cluster blocks, with `represents` flagging this round's sample.

    Among rows outside the largest cluster, the lowest id is always selected and the rest are
    sampled at a rate of 1 / `one_in`. `one_in` is 0 if all of them are selected.
    """
    by_cluster = pending.groupBy("block", "leader")
    clusters = by_cluster.agg(count("*").alias("n"), F.min("id").alias("id"))
    blocks = (
        clusters.groupBy("block")
        .agg(
            F.sum("n").alias("size"),
            F.max(struct("n", "id", "leader")).alias("largest"),
        )
        .where(col("size") > col("largest.n"))
    )
    is_eligible = col("leader") != col("largest.leader")
    eligible_count = expr("size - largest.n")
    blocks = (
        join_skewed_to_aggregate(clusters, blocks, ["block"], "inner")
        .where(is_eligible)
        .groupBy(*blocks.columns)
        .agg(F.min("id").alias("first"))
        .withColumn(
            "one_in",
            when(
                eligible_count > sample_size, ceil(eligible_count / sample_size)
            ).otherwise(0),
        )
        .withColumn(
            "own_strips", ceil(least(eligible_count, lit(sample_size)) / TILE_SIZE)
        )
    )
    is_sampled = pmod(xxhash64("id", lit(sample_size)), greatest("one_in", lit(1))) == 0
    is_representative = (col("id") == col("first")) | (
        is_eligible & is_sampled & lit(sample_size > 1)
    )
    return join_skewed_to_aggregate(pending, blocks, ["block"], "inner").select(
        *("block", "id", "leader", "one_in", "own_strips"),
        ceil(col("size") / TILE_SIZE).alias("other_strips"),
        is_representative.alias("represents"),
    )


def _generate_cross_class_pairs(members: DataFrame) -> DataFrame:
    """Pair each representative once with each row of its block's other clusters, with leader ids."""
    left, right = (
        df.select(
            "block",
            struct("id", "leader", "represents").alias(side),
            pmod(xxhash64("id"), f"{side}_strips").alias(f"{side}_strip"),
            explode(sequence(lit(0), col(f"{opposite_side}_strips") - 1)).alias(
                f"{opposite_side}_strip"
            ),
        )
        for df, side, opposite_side in [
            (members.where("represents"), "own", "other"),
            (members, "other", "own"),
        ]
    )
    # Force a sort-merge join: a broadcast would process all of a block's tiles in the reading task.
    tiled_pairs = left.join(right.hint("merge"), ["block", "own_strip", "other_strip"])
    return (
        tiled_pairs.where(
            "own.leader != other.leader and (own.id < other.id or not other.represents)"
        )
        .select(
            least("own.id", "other.id").alias("a"),
            greatest("own.id", "other.id").alias("b"),
            col("other.leader").alias("node"),
            col("own.leader").alias("neighbour"),
        )
        .distinct()
    )


def _prune_redundant_matches(matches: DataFrame) -> DataFrame:
    """Reduce the matches to a small subset that preserves connectivity between clusters.

    Each cluster keeps its best match with its *hub*, the lowest-id representative cluster it
    matches. Clusters sharing a hub are then connected, and together need only one match with any
    other cluster.
    """
    best_match = F.min(struct(-col("score"), *matches.columns)).alias("best")
    best_per_pair = materialize(matches.groupBy("node", "neighbour").agg(best_match))
    hubs = best_per_pair.groupBy("node").agg(F.min("neighbour").alias("hub"))
    spoke = when(col("neighbour") == col("hub"), col("node"))
    grouped = join_skewed_to_aggregate(best_per_pair, hubs, ["node"], "inner").groupBy(
        "hub", "neighbour", spoke
    )
    return grouped.agg(F.min("best").alias("best")).select(
        *(f"best.{name}" for name in matches.columns)
    )
