"""Count links within dense clusters of near-duplicate vectors without pairwise comparisons.

Angular distance satisfies the triangle inequality, so all vectors within half the threshold angle
of a given direction are linked to each other and form a clique.
"""

from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    hypot,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    try_divide,
    zip_with,
)

from wardbook.llm.frames import end_phase
from wardbook.operators.relational import join_skewed_to_aggregate
from wardbook.sources.scratch import materialize

_ROUNDING_TOLERANCE = 1e-9


def find_central_cliques(clusters: DataFrame, threshold: float) -> DataFrame:
    """Return link summaries (see `linking`) for the clique around each cluster's centroid.

    `clusters` has one row per `member`, with its cluster id (`crowd`), `copies` and `embedding`.
    Members outside the clique are omitted. Clusters are aggregated map-side, so no single task
    has to hold an entire cluster.
    """
    normalized = end_phase(clusters.withColumn("embedding", _l2_normalize("embedding")))
    dimension_sums = (
        normalized.select("crowd", posexplode("embedding").alias("axis", "value"))
        .groupBy("crowd", "axis")
        .agg(F.sum("value").alias("value"))
    )
    centroid = sort_array(collect_list(struct("axis", "value")))["value"]
    centroids = materialize(
        dimension_sums.groupBy("crowd").agg(centroid.alias("centre"))
    )
    in_clique = (
        _cosine_similarity("embedding", "centre")
        >= sqrt((1 + threshold) / 2) + _ROUNDING_TOLERANCE
    )
    clique_members = end_phase(
        normalized.join(centroids, "crowd")
        .where(in_clique)
        .select("crowd", "member", "copies")
    )
    clique_totals = clique_members.groupBy("crowd").agg(
        F.min("member").alias("leader"), F.sum("copies").alias("total")
    )
    n_links = (col("total") - col("copies")).alias("n_links")
    return materialize(
        join_skewed_to_aggregate(
            clique_members, clique_totals, ["crowd"], "inner"
        ).select("member", "leader", n_links)
    )


def _l2_normalize(vector_col: str) -> Column:
    """Scale a vector to unit length, computing the norm with `hypot` to avoid overflow."""
    return aggregate(
        vector_col,
        lit(0.0),
        hypot,
        lambda norm: transform(vector_col, lambda x: x / norm),
    )


def _cosine_similarity(col_a: str, col_b: str) -> Column:
    def dot(left: str, right: str) -> Column:
        products = zip_with(left, right, lambda x, y: x * y)
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)

    return try_divide(dot(col_a, col_b), F.sqrt(dot(col_a, col_a) * dot(col_b, col_b)))
