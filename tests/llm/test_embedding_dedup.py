import numpy as np
import pyarrow.dataset as ds
import pytest

from tests.llm.support import (
    compute_link_components,
    read_columns,
    table,
    with_clashing_columns,
)
from tests.support.rows import collect_rows
from wardbook.llm import queries
from wardbook.llm.arrays import unnest_indices
from wardbook.llm.bands import Bands
from wardbook.llm.binary_codes import Codec
from wardbook.llm.cliques import find_central_cliques
from wardbook.llm.embedding_dedup import find_embedding_duplicates
from wardbook.sources.scratch import scratch_scope

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def generate_clustered_vectors(background, count, rng, directions=1):
    """Generate unit vectors with cosine similarity of about `background` within each cluster."""
    centroids = np.eye(64)[np.arange(count) % directions]
    noise = normalize_vectors(rng.normal(size=(count, 64)))
    return normalize_vectors(
        np.sqrt(background) * centroids + np.sqrt(1 - background) * noise
    )


def get_cell_assignments(visits, cells):
    """Return the visit index and packed (centre, band, cell) key of each cell assignment."""
    visit_idx, band_idx = unnest_indices(cells.value_lengths().to_numpy())
    return (
        visit_idx,
        (visits.centres[visit_idx] << 52)
        + (band_idx << 32)
        + cells.flatten().to_numpy(),
    )


def generate_pairs_with_cosine(cosine, count, rng, background=0.0, directions=1):
    base = generate_clustered_vectors(background, count, rng, directions)
    noise = rng.normal(size=(count, 64))
    orthogonal = normalize_vectors(
        noise - base * (base * noise).sum(axis=1, keepdims=True)
    )
    return base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal


def assert_matches_brute_force(result_df, rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    is_similar = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    links = ids[np.argwhere(np.triu(is_similar, 1))].tolist()
    components = compute_link_components(ids.tolist(), list(map(tuple, links)))
    assert sorted(collect_rows(result_df)) == sorted(
        (k, n, c, k == c) for k, (n, c) in components.items()
    )


@pytest.mark.parametrize(
    ("cosine", "background"), [(0.0, 0), (0.6, 0), (0.98, 0), (0.9, 0.85), (0.98, 0.85)]
)
def test_cosine_estimates_are_unbiased_and_match_error_bounds(cosine, background):
    left, right = generate_pairs_with_cosine(
        cosine, 1, np.random.default_rng(1), background
    )
    centroid = np.sqrt(background) * np.eye(64)[0]
    z_scores = []
    for seed in range(400):
        codec = Codec(bits=64, confidence=1, seed=seed)
        signs, factors = codec.encode(np.concatenate([left, right]) - centroid)
        std_dev = codec.margin(factors, 64, cosine)[0, 1]
        z_scores.append((codec.estimate(signs, factors)[0, 1] - cosine) / std_dev)
    assert abs(np.mean(z_scores)) < 0.15 and 0.85 < np.std(z_scores) < 1.15


@pytest.mark.parametrize("bits", [1, 6, 11, 15])
@pytest.mark.parametrize("cosine", [0.999, 0.98, 0.85, 0.5])
def test_residual_collision_rate_matches_predicted_probability(bits, cosine):
    bands = Bands.at(0.5, 1e-5)
    pairs = generate_pairs_with_cosine(cosine, 2_000, np.random.default_rng(5))
    left_cells, right_cells = (
        np.array(bands.cells(side, bits, 10).to_pylist())[:, :10] for side in pairs
    )
    assert (left_cells == right_cells).mean() == pytest.approx(
        bands.chance(bits, np.arccos(cosine)), abs=0.012
    )


@pytest.mark.parametrize(
    ("background", "directions"), [(0, 1), (0.7, 1), (0.85, 1), (0.3, 4)]
)
@pytest.mark.parametrize("size", [2_560, 10**6, 10**10])
def test_recall_at_threshold_holds_for_any_label_size(size, background, directions):
    codec = Codec()
    bands = Bands.at(0.98, 1e-5)
    rng = np.random.default_rng(2)
    plan = bands.plan(
        generate_clustered_vectors(background, 512, rng, directions), size, 256
    )
    vectors = np.concatenate(
        generate_pairs_with_cosine(0.98, 1000, rng, background, directions)
    )
    signs, factors = codec.encode(vectors - vectors.mean(axis=0))
    is_candidate = (
        codec.estimate(signs, factors) + codec.margin(factors, codec.bits, 0.98) >= 0.98
    )
    visits, cells = bands.deal(vectors, plan)
    visit_idx, cell_keys = get_cell_assignments(visits, cells)
    (pair_ids, _), counts = np.unique(
        [visits.rows[visit_idx] % 1000, cell_keys], axis=1, return_counts=True
    )
    assert is_candidate.diagonal(1000)[np.unique(pair_ids[counts == 2])].sum() >= 999
    assert np.triu(is_candidate[:1000, :1000], 1).mean() <= background / 10_000


@pytest.mark.parametrize(("background", "directions"), [(0.7, 1), (0.85, 1), (0.85, 2)])
def test_cost_scales_near_linearly_for_clustered_vectors(background, directions):
    codec = Codec()
    bands = Bands.at(0.98, 1e-5)
    tile_rows = []
    for size, max_pair_fraction in [(20_000, 0.3), (200_000, 0.05)]:
        vectors = generate_clustered_vectors(
            background, size, np.random.default_rng(6), directions
        )
        visits, cells = bands.deal(vectors, bands.plan(vectors[:512], size, 256))
        visit_idx, cells = get_cell_assignments(visits, cells)
        cell_keys, counts = np.unique(cells, return_counts=True)
        tile_rows.append((counts * np.ceil(counts / 512)).sum())
        assert (counts**2).sum() < max_pair_fraction * size**2
        signs, factors = codec.encode(
            visits.residuals[visit_idx[cells == cell_keys[counts.argmax()]]]
        )
        upper_bounds = codec.estimate(signs, factors) + codec.margin(
            factors, codec.bits, 0.98
        )
        assert np.triu(upper_bounds >= 0.98, 1).mean() < 0.005
    assert tile_rows[1] <= 20 * tile_rows[0]


@pytest.mark.parametrize(
    ("background", "directions"), [(0.85, 1), (0.85, 3), (0.96, 1)]
)
def test_clustered_vectors_match_brute_force(spark, background, directions):
    rng = np.random.default_rng(7)
    clustered = generate_clustered_vectors(background, 2_500, rng, directions)
    near_duplicates = clustered[:300] + rng.normal(0, 0.025, (300, 64))
    dense_clusters = [
        generate_clustered_vectors(similarity, 20, rng)
        for similarity in (0.93, 0.96, 0.98, 1)
    ]
    interpolated = np.linspace(np.eye(64)[0], np.eye(64)[1], 30)
    vectors = np.concatenate(
        [clustered, near_duplicates, *dense_clusters, interpolated]
    )
    rows = [(n, vector.tolist(), 1) for n, vector in enumerate(vectors)]
    result_df = find_embedding_duplicates(
        table(spark, rows, VECTORS_SCHEMA), cell_rows=48, block_rows=128
    )
    assert_matches_brute_force(result_df, rows)


def test_query_matches_brute_force(spark, folders):
    rows = read_columns(folders["medium"], "embeddings", "vec_id", "embedding", "label")
    assert_matches_brute_force(
        queries.near_duplicate_embeddings(spark, folders["medium"]), rows
    )


@pytest.mark.parametrize("sizes", [{}, {"cell_rows": 32, "block_rows": 40}])
def test_dense_clusters_duplicates_and_chains_match_brute_force(spark, sizes):
    rng = np.random.default_rng(3)
    centroid = rng.normal(size=64)
    angles = np.arange(25)[:, None] * 0.19
    chain = np.cos(angles) * np.eye(64)[0] + np.sin(angles) * np.eye(64)[1]
    borderline = [
        *generate_pairs_with_cosine(0.9801, 60, rng),
        *generate_pairs_with_cosine(0.9799, 60, rng),
    ]
    cluster = centroid + 0.14 * rng.normal(size=(200, 64))
    vectors = np.concatenate(
        [*borderline, chain, cluster, [centroid] * 50, [3 * centroid, -centroid]]
    )
    rows = [
        (1000 - n, vector.tolist(), int(n % 6 == 0)) for n, vector in enumerate(vectors)
    ]
    assert_matches_brute_force(
        find_embedding_duplicates(table(spark, rows, VECTORS_SCHEMA), **sizes), rows
    )


def test_intermediate_row_count_is_linear_in_dense_cluster_size(spark):
    rng = np.random.default_rng(4)
    noise_scales = np.repeat([0.02, 0.19, 5.0], [1500, 6, 200])[:, None]
    vectors = rng.normal(size=64) + noise_scales * rng.normal(
        size=(len(noise_scales), 64)
    )
    rows = [
        (n, vector.tolist(), 1) for n, vector in enumerate([*vectors, *vectors[:30]])
    ]
    with scratch_scope() as scratch_dirs:
        result_df = find_embedding_duplicates(
            table(spark, rows, VECTORS_SCHEMA), cell_rows=8, block_rows=32
        )
        assert_matches_brute_force(result_df, rows)
        # All-pairs tiling would replicate each cluster member once per block, nearly 50 times.
        assert max(
            ds.dataset(folder.location).count_rows() for folder in scratch_dirs
        ) < 8 * len(rows)


def test_clique_radius_is_half_the_threshold_angle_at_any_magnitude(spark):
    half_angle = np.arccos(0.98) / 2
    angles = half_angle * np.array([0.99, -0.99, 1.01, -1.01])
    norms = [1e300, 1e-300, 1.0, 7.0]
    vectors = (
        np.column_stack([np.cos(angles), np.sin(angles)]) * np.array(norms)[:, None]
    )
    rows = [(n, n + 1, 0, vector.tolist()) for n, vector in enumerate(vectors)]
    opposite_rows = [(8, 1, 1, [1.0, 0.0]), (9, 1, 1, [-1.0, 0.0])]
    schema = "member long, copies long, crowd long, embedding array<double>"
    cliques_df = find_central_cliques(table(spark, rows + opposite_rows, schema), 0.98)
    assert sorted(collect_rows(cliques_df)) == [(0, 0, 2), (1, 0, 1)]


def test_invalid_vectors_never_match_but_extreme_magnitudes_do(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0, 0.0], 1)]
    extreme_rows = [
        (30, [1e300, 1e300], 1),
        (31, [1e-300, 1e-300], 1),
        (31, [1e-300, 1e-300], 1),
    ]
    input_df = with_clashing_columns(
        table(spark, [*rows, *extreme_rows, (None, [1.0, 1.0], 1)], VECTORS_SCHEMA)
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    expected = [*singletons, (30, 1, 30, True), (31, 1, 30, False)]
    assert sorted(collect_rows(find_embedding_duplicates(input_df))) == expected


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(table(spark, [], VECTORS_SCHEMA)).collect() == []
