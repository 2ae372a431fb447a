"""Run a Voronoi similarity join on Spark, recursively splitting regions until each fits in a task.

A membership row assigns one `member` to one `region`, with its `copies`, `marks` and `n_shingles`.
All planning uses these rows. The shingle sets are joined in only to compute distances.
"""

from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    inline,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from wardbook.llm.frames import end_phase, bitmap_prefilter
from wardbook.llm.linking import LINK_SUMMARY_SCHEMA, assign_tiles
from wardbook.llm.voronoi import UNSPLITTABLE_RATIO, VoronoiPartitioner
from wardbook.operators.relational import union_all
from wardbook.sources.scratch import materialize

MEMBERSHIP_COLUMNS = ("region", "member", "copies", "marks", "n_shingles")
MAX_TASK_WEIGHT = 500_000

# Fixed weight added to each member's shingle count. It bounds the number of members per task.
_MEMBER_OVERHEAD = 384
_CELL_ASSIGNMENT_SCHEMA = (
    "region long, member long, copies long, marks array<long>, n_shingles long, "
    "home long, cells array<long>, central boolean"
)


def join_within_regions(
    memberships: DataFrame,
    shingle_sets: DataFrame,
    partitioner: VoronoiPartitioner,
    max_task_weight: int,
) -> DataFrame:
    """Return link summaries for each region. `shingle_sets` maps each `member` to its `shingles`.

    Each task holds about `max_task_weight` shingles at a time.
    """
    leaf_regions, clique_summaries = [], []
    fits_in_task = (col("weight") <= max_task_weight) | (col("size") == 2)
    for depth in count():
        memberships = materialize(memberships.select(*MEMBERSHIP_COLUMNS))
        region_sizes = materialize(
            _aggregate_group_sizes(memberships, "region").where(
                (col("size") > 1) & ~col("settled")
            )
        )
        leaf_regions.append(
            memberships.join(region_sizes.where(fits_in_task), "region", "semi")
        )
        if region_sizes.where(~fits_in_task).isEmpty():
            break
        assignments = end_phase(
            _assign_cells(
                memberships,
                shingle_sets,
                region_sizes.where(~fits_in_task),
                partitioner,
                max_task_weight,
            )
        )
        memberships, unsplittable = _split_regions(assignments, depth)
        tiles, clique_summary = _tile_unsplittable_regions(
            materialize(unsplittable), max_task_weight
        )
        leaf_regions.append(tiles)
        clique_summaries.append(clique_summary)
    regions = _with_shingle_sets(
        union_all(df.select(*MEMBERSHIP_COLUMNS) for df in leaf_regions), shingle_sets
    ).groupBy("region")
    return union_all(
        [
            regions.applyInArrow(
                lambda table: partitioner.join(table), LINK_SUMMARY_SCHEMA
            ),
            *clique_summaries,
        ]
    )


def _assign_cells(
    memberships: DataFrame,
    shingle_sets: DataFrame,
    region_sizes: DataFrame,
    partitioner: VoronoiPartitioner,
    max_task_weight: int,
) -> DataFrame:
    """Assign members of oversized regions to cells, replicating a region's pivots to each slice."""
    slice_counts = region_sizes.select(
        "region", ceil(col("weight") / max_task_weight).alias("slices")
    )
    memberships = memberships.join(slice_counts, "region")
    sample_hash = xxhash64("region", "member")
    pivots = (
        memberships.groupBy(
            "region",
            "slices",
            pmod(sample_hash, lit(partitioner.pivots)).alias("pivot"),
        )
        .agg(min_by("member", sample_hash).alias("member"))
        .withColumn("slice", explode(sequence(lit(0), col("slices") - 1)))
    )

    def assign_slice(table: pa.Table) -> pa.Table:
        candidate_pivots = table.filter(table["pivot"].is_valid()).sort_by("pivot")
        members = table.filter(table["pivot"].is_null())
        assignments = partitioner.place(
            members["shingles"], candidate_pivots["shingles"]
        )
        return pa.table(
            {**{name: members[name] for name in MEMBERSHIP_COLUMNS}, **assignments}
        )

    sliced = memberships.withColumn("slice", pmod(xxhash64("member"), "slices"))
    members_and_pivots = _with_shingle_sets(
        sliced.unionByName(pivots, allowMissingColumns=True), shingle_sets
    )
    return members_and_pivots.groupBy("region", "slice").applyInArrow(
        assign_slice, _CELL_ASSIGNMENT_SCHEMA
    )


def _with_shingle_sets(memberships: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    memberships = materialize(memberships)
    return memberships.join(
        shingle_sets.where(bitmap_prefilter(memberships, "member")), "member"
    )


def _split_regions(assignments: DataFrame, depth: int) -> tuple[DataFrame, DataFrame]:
    """Return the memberships of the next level's cells and those of unsplittable regions.

    A whole region is unsplittable if replication would add more pairs than splitting removes.
    """
    cell_members = assignments.withColumn("cell", explode("cells"))
    home_weight = when(col("cell") == col("home"), _member_weight()).otherwise(0)
    cell_weights = cell_members.groupBy("region", "cell").agg(
        F.sum(_member_weight()).alias("part"), F.sum(home_weight).alias("own")
    )
    split_plan = materialize(
        cell_weights.groupBy("region")
        .agg(
            F.sum("own").alias("weight"),
            F.sum(F.pow("part", 2)).alias("pairs"),
            collect_list(struct("cell", "part")).alias("cells"),
        )
        .where(col("pairs") <= F.pow("weight", 2))
        .select("region", "weight", inline("cells"))
        .select(
            "region",
            "cell",
            (col("part") <= UNSPLITTABLE_RATIO * col("weight")).alias("smaller"),
        )
    )
    marks = _append_mark_if(col("cell") != col("home"), "guest", lit(depth))
    subregions = cell_members.join(split_plan, ["region", "cell"]).withColumns(
        {"region": xxhash64("region", "cell"), "marks": marks}
    )
    unsplit = assignments.join(split_plan.select("region"), "region", "anti")
    unsplittable = unsplit.unionByName(
        subregions.where(~col("smaller")).select(*assignments.columns)
    )
    return subregions.where("smaller"), unsplittable


def _tile_unsplittable_regions(
    unsplittable: DataFrame, max_task_weight: int
) -> tuple[DataFrame, DataFrame]:
    """Partition regions that pivots cannot split into task-sized tiles.

    Such a region is mostly one cluster of near duplicates. Members are grouped (column `clan`) by
    a shared mark or by being central to the same pivot. The largest group needs no internal
    comparisons, so only the remaining members incur quadratic cost. Returns the tiles as regions,
    and the link summaries for the central groups.
    """
    central_group_key = when(col("central"), xxhash64("home"))
    unsplittable = unsplittable.withColumn(
        "clan", coalesce(get("marks", 0), central_group_key)
    )
    group_weight = when(col("clan").isNotNull(), col("weight")).otherwise(0)
    largest_group = F.max(
        struct(group_weight.alias("weight"), "clan", "total", "first")
    )
    groups_by_region = _aggregate_group_sizes(unsplittable, "region", "clan").groupBy(
        "region"
    )
    tiling_plan = materialize(
        groups_by_region.agg(
            F.sum("weight").alias("weight"), largest_group.alias("core")
        )
    )
    unsplittable = unsplittable.join(tiling_plan, "region")
    in_core = coalesce(col("clan") == col("core.clan"), lit(False))
    clique_summary = unsplittable.where(in_core & (size("marks") == 0)).select(
        "member",
        col("core.first").alias("leader"),
        (col("core.total") - col("copies")).alias("n_links"),
    )

    core_blocks = ceil(col("core.weight") * 2 / max_task_weight)
    other_blocks = ceil((col("weight") - col("core.weight")) * 2 / max_task_weight)
    tiles = assign_tiles(unsplittable, in_core, core_blocks, other_blocks)
    marks = _append_mark_if(col("tile.low") != col("tile.high"), "block", col("block"))
    return (
        tiles.withColumns({"region": xxhash64("region", "tile"), "marks": marks}),
        clique_summary,
    )


def _aggregate_group_sizes(memberships: DataFrame, *keys: str) -> DataFrame:
    """Aggregate totals per group.

    A group is `settled` if all members share their first mark, so their pairs are handled elsewhere.
    """
    first_mark = get("marks", 0)
    return memberships.groupBy(*keys).agg(
        F.count("*").alias("size"),
        F.sum(_member_weight()).alias("weight"),
        F.sum("copies").alias("total"),
        F.min("member").alias("first"),
        (
            (F.count(first_mark) == F.count("*"))
            & (F.min(first_mark) == F.max(first_mark))
        ).alias("settled"),
    )


def _member_weight() -> Column:
    return col("n_shingles") + _MEMBER_OVERHEAD


def _append_mark_if(condition: Column, kind: str, value: Column) -> Column:
    mark = xxhash64(lit(kind), value)
    return when(condition, array_append("marks", mark)).otherwise(col("marks"))
