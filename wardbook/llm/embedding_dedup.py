"""Find near-duplicate embeddings with binary codes, reading full vectors to verify candidates."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wardbook.llm.arrays import to_list_array
from wardbook.llm.bands import INNER_CELL, Bands, Plan
from wardbook.llm.binary_codes import Codec
from wardbook.llm.cliques import find_central_cliques
from wardbook.llm.frames import (
    end_phase,
    fingerprint,
    bitmap_prefilter,
    deduplicate_by_key,
    deterministic_uniform,
)
from wardbook.llm.linking import (
    LINK_SUMMARY_SCHEMA,
    group_exact_duplicates,
    summarize_links,
    resolve_link_components,
    assign_tiles,
)
from wardbook.sources.scratch import materialize

COSINE_THRESHOLD = 0.98

_CELL_KEY = ["space", "centre", "band", "cell"]
# Approximate number of vectors encoded per batch.
_ENCODE_BATCH_ROWS = 4_096


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    miss_rate: float = 1e-5,
    cell_rows: int = 256,
    block_rows: int = 512,
    sample_rows: int = 512,
    codec: Codec | None = None,
) -> DataFrame:
    """Link rows with the same `label` whose `embedding` cosine similarity is at least `threshold`.

    Returns one row per `vec_id`, with `n_links` (the number of directly linked vectors),
    `component_id` (the smallest id in its connected component) and `kept` (whether it has that id).

    1. Exact duplicates are collapsed, and each distinct vector is encoded as its residual from one
       of its label's centroids (see `binary_codes`).
    2. Each label is partitioned into LSH cells of about `cell_rows` rows, with enough bands (see
       `bands`) to miss only `miss_rate` of the pairs at the threshold. Centroids and cell
       granularity are fitted on about `sample_rows` vectors per label, which affects only cost.
       Hot cells are split into blocks of about `block_rows`, and each pair of blocks forms a tile.
       Pairs within the core of a dense near-duplicate cluster need no tiles (see `cliques`).
    3. Within each tile, the codes and correction factors alone are used to prune pairs whose upper
       confidence bound is below the threshold.
    4. Full vectors are fetched only for the remaining candidate pairs, which are verified in double
       precision, so there are no false positives.

    A vector has no links if its label is null, if it is null, empty or all zeros, or if it has a
    null or non-finite component. Vectors of different dimensions never link. Rows with a null id
    are dropped, and duplicate ids resolve to the row with the greatest (`label`, `embedding`). No
    other columns are read. Empty input returns an empty DataFrame.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    codec = codec or Codec()
    projected = vectors.select(
        col("vec_id").cast("long").alias("id"), "label", "embedding"
    )
    deduped = deduplicate_by_key(
        projected.dropna(subset="id"), "id", ["label", "embedding"]
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_rows = materialize(
        deduped.where(
            col("label").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
        )
        .withColumn("content", fingerprint("label", "embedding"))
        .select("id", "content", xxhash64("label", size("embedding")).alias("space"))
    )
    groups = group_exact_duplicates(valid_rows, "space")
    embeddings = deduped.select(col("id").alias("member"), "embedding")
    bands = Bands.at(threshold, miss_rate, codec.seed)
    plans = _build_lsh_plans(groups, embeddings, bands, cell_rows, sample_rows)
    encoded = end_phase(_encode_embeddings(groups, embeddings, plans, codec, bands))
    cell_sizes = (
        _explode_cells(encoded).groupBy(*_CELL_KEY).agg(count("*").alias("size"))
    )
    outlier_cells = materialize(cell_sizes.where(~col("size").between(2, block_rows)))
    dense_clusters = _join_embeddings(
        _find_hot_cell_members(encoded, outlier_cells), embeddings
    )
    cliques = find_central_cliques(dense_clusters, threshold)
    tiles = _replicate_to_tiles(encoded, outlier_cells, cliques, block_rows)
    candidates = end_phase(
        tiles.groupBy("tile").applyInArrow(
            lambda tile: _screen_candidates(tile, codec, threshold),
            "tile long, member long, copies long, doubts binary",
        )
    )
    link_summaries = (
        _join_embeddings(candidates, embeddings)
        .groupBy("tile")
        .applyInArrow(
            lambda tile: _verify_candidates(tile, threshold), LINK_SUMMARY_SCHEMA
        )
        .unionByName(cliques)
    )
    components = deduped.select("id").join(
        resolve_link_components(valid_rows, groups, link_summaries), "id", "left"
    )
    component_id = coalesce("component_id", "id")
    return components.select(
        col("id").alias("vec_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("id")).alias("kept"),
    )


def _build_lsh_plans(
    groups: DataFrame,
    embeddings: DataFrame,
    bands: Bands,
    cell_rows: int,
    sample_rows: int,
) -> DataFrame:
    """Return a `bands.Plan` and the member count `n` for each `space` too large for one cell."""

    def fit_plan(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("member").combine_chunks()
        plan = bands.plan(
            _to_unit_vectors(sample["embedding"].chunk(0)),
            sample["n"][0].as_py(),
            cell_rows,
        )
        fields = {name: [values.tolist()] for name, values in plan._asdict().items()}
        return pa.table({"space": sample["space"][:1], "n": sample["n"][:1], **fields})

    space_sizes = groups.groupBy("space").agg(count("*").alias("n"))
    large_space_members = groups.join(
        materialize(space_sizes.where(col("n") > cell_rows)), "space"
    )
    sampled = materialize(
        large_space_members.where(
            deterministic_uniform(bands.seed, "member") * col("n") < sample_rows
        )
    )
    samples_by_space = _join_embeddings(
        sampled.select("member", "space", "n"), embeddings
    ).groupBy("space")
    schema = "space long, n long, centres array<array<double>>, bits array<long>, bands array<long>"
    return end_phase(samples_by_space.applyInArrow(fit_plan, schema))


def _encode_embeddings(
    groups: DataFrame,
    embeddings: DataFrame,
    plans: DataFrame,
    codec: Codec,
    bands: Bands,
) -> DataFrame:
    """Compute each member's `codes`, `factors` and `cells` for every `centre` it is assigned to.

    Each space is salted into batches of bounded size, which are cogrouped with its plan. Small
    spaces have no plan and share batches.
    """

    def encode_same_dim(members: pa.Table, plan_rows: list[dict]) -> pa.Table:
        unit_vectors = _to_unit_vectors(members["embedding"].combine_chunks())
        parsed_plans = (
            Plan(*(np.array(row[name]) for name in Plan._fields)) for row in plan_rows
        )
        assignments, cells = bands.deal(
            unit_vectors, next(parsed_plans, Plan.one_cell(unit_vectors.shape[1]))
        )
        signs, factors = codec.encode(assignments.residuals)
        return pa.table(
            {
                **{
                    name: members[name].take(assignments.rows)
                    for name in ("member", "copies", "space")
                },
                "centre": assignments.centres,
                "is_guest": assignments.are_guests,
                "codes": _pack_bit_rows(signs.reshape(len(signs), -1)),
                "factors": _matrix_to_lists(factors),
                "cells": cells,
            }
        )

    def encode_batch(batch: pa.Table, plan: pa.Table) -> pa.Table:
        dims = batch["embedding"].combine_chunks().value_lengths().to_numpy()
        dim_groups = (batch.filter(dims == dim) for dim in np.unique(dims))
        return pa.concat_tables(
            encode_same_dim(members, plan.to_pylist()) for members in dim_groups
        )

    num_batches = ceil(col("n") / _ENCODE_BATCH_ROWS)
    num_shared_batches = groups.count() // _ENCODE_BATCH_ROWS + 1
    members = groups.join(plans.select("space", "n"), "space", "left").select(
        *("member", "copies", "space"),
        when(isnotnull("n"), col("space")).alias("planned"),
        pmod(xxhash64("member"), coalesce(num_batches, lit(num_shared_batches))).alias(
            "lot"
        ),
    )
    replicated_plans = plans.withColumn(
        "lot", explode(sequence(lit(0), num_batches - 1))
    )
    return (
        embeddings.join(members, "member")
        .groupBy("planned", "lot")
        .cogroup(replicated_plans.groupBy("space", "lot"))
        .applyInArrow(
            encode_batch,
            "member long, copies long, space long, centre long, is_guest boolean, "
            "codes binary, factors array<float>, cells array<int>",
        )
    )


def _explode_cells(encoded: DataFrame) -> DataFrame:
    return encoded.select("*", posexplode("cells").alias("band", "cell"))


def _join_embeddings(members: DataFrame, embeddings: DataFrame) -> DataFrame:
    return members.join(embeddings.where(bitmap_prefilter(members, "member")), "member")


def _find_hot_cell_members(encoded: DataFrame, outlier_cells: DataFrame) -> DataFrame:
    """Return the members that fall in a hot cell in most bands, or in a hot inner cell.

    Each member's largest cell determines its cluster id, `crowd`.
    """
    is_hot = (2 * count("*") > col("bands")) | (F.min("cell") == INNER_CELL)
    return materialize(
        _explode_cells(encoded.where("not is_guest").withColumn("bands", size("cells")))
        .join(outlier_cells.where(col("size") > 1), _CELL_KEY)
        .groupBy("member", "copies", "bands")
        .agg(
            is_hot.alias("is_crowded"),
            F.max(struct("size", *_CELL_KEY)).alias("fullest"),
        )
        .where("is_crowded")
        .select("member", "copies", xxhash64("fullest").alias("crowd"))
    )


def _replicate_to_tiles(
    encoded: DataFrame, outlier_cells: DataFrame, cliques: DataFrame, block_rows: int
) -> DataFrame:
    """Replicate each vector's codes to its tiles in every non-singleton cell it belongs to.

    `outlier_cells` holds the `size` of singleton cells and of cells larger than one block. The
    largest clique in such a cell is its core.
    """
    memberships = _explode_cells(
        encoded.join(cliques.select("member", "leader"), "member", "left")
    )
    clique_sizes = (
        memberships.dropna(subset="leader").groupBy(*_CELL_KEY, "leader").count()
    )
    cores = clique_sizes.groupBy(*_CELL_KEY).agg(
        F.max(struct("count", "leader")).alias("core")
    )
    cell_size = col("size")
    core_size = zeroifnull("core.count")
    with_cell_stats = memberships.withColumn(
        "cells", F.slice("cells", 1, col("band"))
    ).join(materialize(outlier_cells.join(cores, _CELL_KEY, "left")), _CELL_KEY, "left")
    return assign_tiles(
        with_cell_stats.where(~cell_size.eqNullSafe(1)),
        in_core=coalesce(col("leader") == col("core.leader"), lit(False)),
        core_blocks=ceil(core_size / block_rows),
        other_blocks=coalesce(ceil((cell_size - core_size) / block_rows), lit(1)),
    ).select(
        xxhash64(*_CELL_KEY, "tile").alias("tile"),
        when(col("tile.low") != col("tile.high"), col("block")).alias("side"),
        coalesce("leader", "member").alias("leader"),
        col("cells").alias("earlier_cells"),
        *("member", "copies", "is_guest", "codes", "factors"),
    )


def _screen_candidates(tile: pa.Table, codec: Codec, threshold: float) -> pa.Table:
    """Return the tile's candidate members in sorted order, each with an adjacency bitmap."""
    tile = tile.sort_by("member").combine_chunks()
    signs = _unpack_bit_rows(tile["codes"]).reshape(len(tile), 2, -1)
    factors = _lists_to_matrix(tile["factors"].chunk(0))
    margins = codec.margin(factors, signs.shape[2], threshold)
    may_link = codec.estimate(signs, factors) + margins >= threshold
    # Count each pair only once: in its clique if it has one, otherwise in the tile for its two
    # blocks, in the first cell they share under the primary centroid of one of the two vectors.
    is_secondary = tile["is_guest"].to_numpy()
    left, right = np.nonzero(
        np.triu(may_link & ~np.outer(is_secondary, is_secondary), 1)
    )
    exclusion_keys = [
        tile["leader"].to_numpy(),
        *_lists_to_matrix(tile["earlier_cells"].chunk(0)).T,
    ]
    if not tile["side"].null_count:
        exclusion_keys.append(tile["side"].to_numpy())
    for keys in exclusion_keys if len(left) else []:
        keys_differ = keys[left] != keys[right]
        left = left[keys_differ]
        right = right[keys_differ]
    adjacency = np.zeros((len(tile), len(tile)), bool)
    adjacency[left, right] = adjacency[right, left] = True
    is_candidate = adjacency.any(axis=1)
    candidates = tile.select(["tile", "member", "copies"]).filter(is_candidate)
    return candidates.append_column(
        "doubts", _pack_bit_rows(adjacency[np.ix_(is_candidate, is_candidate)])
    )


def _verify_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    tile = tile.sort_by("member").combine_chunks()
    vectors = _to_scaled_matrix(tile["embedding"].chunk(0))
    sq_norms = (vectors * vectors).sum(axis=1)
    linked = np.triu(_unpack_bit_rows(tile["doubts"])[:, : len(tile)])
    for row in np.flatnonzero(linked.any(axis=1)):
        candidates = np.flatnonzero(linked[row])
        dot_products = (vectors[candidates] * vectors[row]).sum(axis=1)
        linked[row, candidates] = (
            dot_products / np.sqrt(sq_norms[candidates] * sq_norms[row]) >= threshold
        )
    return summarize_links(
        tile["member"].to_numpy(), tile["copies"].to_numpy(), linked | linked.T
    )


def _to_scaled_matrix(embeddings: pa.ListArray) -> np.ndarray:
    """Convert to a float64 matrix, scaling rows by powers of two so squaring cannot overflow."""
    vectors = _lists_to_matrix(embeddings).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])


def _to_unit_vectors(embeddings: pa.ListArray) -> np.ndarray:
    vectors = _to_scaled_matrix(embeddings)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _lists_to_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _pack_bit_rows(bits: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in np.packbits(bits, axis=1)], pa.binary())


def _unpack_bit_rows(column: pa.ChunkedArray) -> np.ndarray:
    packed = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(
        len(column), -1
    )
    return np.unpackbits(packed, axis=1).view(bool)
