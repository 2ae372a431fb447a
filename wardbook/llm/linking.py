"""Shared similarity join helpers: tiling of large groups and connected components of links.

Links are never materialized as pairs. Each task emits *link summaries*: for every linked member,
its link count and the smallest member reachable from it, its `leader`.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from wardbook.llm.frames import end_phase
from wardbook.operators.components import connected_components
from wardbook.operators.relational import join_skewed_to_aggregate
from wardbook.sources.scratch import materialize

LINK_SUMMARY_SCHEMA = "member long, leader long, n_links long"


def assign_tiles(
    rows: DataFrame, in_core: Column, core_blocks: Column, other_blocks: Column
) -> DataFrame:
    """Hash each `member` to a `block` and replicate it to each `tile` (`low`, `high`) of the block.

    Every pair of blocks forms a tile, including a block paired with itself, unless both belong to
    the *core*, whose pairs are already resolved.
    """
    member_hash = xxhash64("member")
    block = when(in_core, other_blocks + pmod(member_hash, core_blocks))
    block = block.otherwise(pmod(member_hash, other_blocks))
    n_tiles = when(in_core, other_blocks).otherwise(other_blocks + core_blocks)
    tiles = transform(
        when(n_tiles > 0, sequence(lit(0).cast("long"), n_tiles - 1)),
        lambda other: struct(
            least("block", other).alias("low"), greatest("block", other).alias("high")
        ),
    )
    return rows.withColumn("block", block).withColumn("tile", explode(tiles))


def summarize_links(
    members: np.ndarray, copies: np.ndarray, adjacency: np.ndarray
) -> pa.Table:
    """Summarize a symmetric adjacency matrix. A link to a member counts once per copy."""
    n_links = np.einsum("ij,j->i", adjacency, copies)
    leaders, unvisited = members.copy(), n_links > 0
    for start in np.argsort(members):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            leaders[frontier], unvisited[frontier] = members[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    has_links = n_links > 0
    return pa.table(
        {
            "member": members[has_links],
            "leader": leaders[has_links],
            "n_links": n_links[has_links],
        }
    )


def group_exact_duplicates(contents: DataFrame, *extra_cols: str) -> DataFrame:
    """Group by `content`, counting `copies` and using the smallest `id` as the group's `member`."""
    grouped = contents.groupBy("content", *extra_cols)
    return materialize(
        grouped.agg(F.min("id").alias("member"), count("*").alias("copies"))
    )


def resolve_link_components(
    contents: DataFrame, groups: DataFrame, link_summaries: DataFrame
) -> DataFrame:
    """Return `n_links` and `component_id` for each linked `id`.

    `link_summaries` describes the links between the `groups` from `group_exact_duplicates`.
    """
    link_summaries = end_phase(link_summaries)
    linked_members = materialize(
        link_summaries.groupBy("member").agg(
            F.min("leader").alias("node"), F.sum("n_links").alias("n")
        )
    )
    # Most components are fully resolved by one task. Only leaders sharing a member need merging.
    leader_edges = (
        link_summaries.join(linked_members, "member")
        .where(col("leader") != col("node"))
        .select("node", col("leader").alias("neighbour"))
        .distinct()
    )
    components = connected_components(leader_edges)
    min_nodes = components.groupBy("component").agg(F.min("node").alias("smallest"))
    merged = materialize(
        join_skewed_to_aggregate(components, min_nodes, ["component"], "inner")
    )
    content_components = materialize(
        groups.join(linked_members.join(merged, "node", "left"), "member", "left")
        .select(
            "content",
            (coalesce("n", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("smallest", "node", "member").alias("component_id"),
        )
        .where(col("n_links") > 0)
    )
    return (
        contents.select("id", "content")
        .join(content_components, "content")
        .drop("content")
    )
