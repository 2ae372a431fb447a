from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    compute_link_components,
    perturb_words,
    prose,
    read_columns,
    table,
    with_clashing_columns,
    split_words,
)
from tests.support.rows import collect_multiset, collect_rows
from wardbook.llm import queries
from wardbook.llm.jaccard_join import drop_near_duplicates, jaccard_join
from wardbook.llm.regions import join_within_regions
from wardbook.llm.voronoi import VoronoiPartitioner


def compute_shingles(text, width):
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - width + 1, bool(words)))
    return {hash(tuple(words[start : start + width])) for start in starts}


def find_similar_pairs(shingle_sets, threshold):
    return [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingle_sets.items(), 2)
        if (overlap := len(a & b))
        and overlap >= threshold * (len(a) + len(b) - overlap)
    ]


def assert_matches_brute_force(result_df, texts, threshold, width):
    shingle_sets = {
        doc_id: compute_shingles(text, width) for doc_id, text in texts.items()
    }
    components = compute_link_components(
        shingle_sets, find_similar_pairs(shingle_sets, Fraction(str(threshold)))
    )
    rows = collect_rows(result_df, "doc_id", "n_shingles", "n_links", "component_id")
    assert sorted(rows) == sorted(
        (key, len(shingle_sets[key]), *components[key]) for key in shingle_sets
    )


def generate_near_duplicate_texts(num_clusters, cluster_size):
    """Generate near-duplicate clusters with a common prefix, plus a chain of overlapping texts."""
    bases = [
        prose("common", 50) + prose(cluster_id, 10 * cluster_id)
        for cluster_id in range(num_clusters)
    ]
    texts = [
        perturb_words(base, n % 5, (len(base), n))
        for base in bases
        for n in range(cluster_size)
    ]
    return texts + [
        prose("chain", 400)[2 * step : 2 * step + 60] for step in range(100)
    ]


def build_region_table(shingle_sets):
    assignments = {
        "member": list(shingle_sets),
        "copies": [1] * len(shingle_sets),
        "region": [0] * len(shingle_sets),
    }
    marks = pa.array([[]] * len(shingle_sets), pa.list_(pa.int64()))
    sizes = list(map(len, shingle_sets.values()))
    shingles = list(map(sorted, shingle_sets.values()))
    return pa.table(
        {**assignments, "marks": marks, "n_shingles": sizes, "shingles": shingles}
    )


def test_query_matches_brute_force(spark, folders):
    texts = dict(read_columns(folders["medium"], "documents", "doc_id", "text"))
    assert_matches_brute_force(
        queries.near_duplicate_documents(spark, folders["medium"]), texts, 0.9, 3
    )


@pytest.mark.parametrize(("threshold", "width"), [(0.9, 3), (0.8, 5), (0.5, 1)])
def test_clusters_chains_and_edge_cases_match_brute_force_with_small_tasks(
    spark, threshold, width
):
    base_words = prose("crowd", 300)
    long_words = prose("long", 50_000)
    texts = generate_near_duplicate_texts(5, 25) + [
        perturb_words(base_words, 1 + 5 * (n % 9 == 0), n) for n in range(90)
    ]
    texts += [base_words] * 40 + [
        long_words,
        perturb_words(long_words, 300, 0),
        perturb_words(long_words, 9000, 0),
    ]
    texts += [prose(n, n % 7, vocabulary=3) for n in range(60)]
    texts = [
        *map(" ".join, texts),
        " ".join(base_words).upper(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts_by_id = {n * 7919 % 1009 - 500: text for n, text in enumerate(texts)}
    result_df = jaccard_join(
        table(spark, texts_by_id.items()), threshold, width, 20_000, 20_000
    )
    assert_matches_brute_force(result_df, texts_by_id, threshold, width)


def test_recursive_partitioning_of_large_region_preserves_all_links(spark):
    shingle_sets = {
        n: compute_shingles(" ".join(text), 1)
        for n, text in enumerate(generate_near_duplicate_texts(20, 15))
    }
    region_df = spark.createDataFrame(build_region_table(shingle_sets))
    partitioner = VoronoiPartitioner(Fraction(9, 10), pivots=8)
    matches = join_within_regions(
        region_df, region_df.select("member", "shingles"), partitioner, 40_000
    ).collect()
    degrees = defaultdict(int)
    for row in matches:
        degrees[row.member] += row.n_links
    components = compute_link_components(
        shingle_sets, [(row.member, row.leader) for row in matches]
    )
    expected = compute_link_components(
        shingle_sets, find_similar_pairs(shingle_sets, partitioner.threshold)
    )
    assert {key: (degrees[key], components[key][1]) for key in shingle_sets} == expected


def test_voronoi_windows_prune_most_comparisons_without_losing_links():
    shingle_sets = {
        n: compute_shingles(" ".join(text), 1)
        for n, text in enumerate(generate_near_duplicate_texts(30, 12))
    }
    region = build_region_table(shingle_sets)
    partitioner = VoronoiPartitioner(Fraction(9, 10))
    matches = partitioner.join(region).to_pylist()
    expected = compute_link_components(
        shingle_sets, find_similar_pairs(shingle_sets, partitioner.threshold)
    )
    expected_linked = {key: value for key, value in expected.items() if value[0]}
    assert {
        row["member"]: (row["n_links"], row["leader"]) for row in matches
    } == expected_linked
    pivots = region["shingles"].take(np.arange(0, len(shingle_sets), 16))
    cell_sizes = np.bincount(
        partitioner.place(region["shingles"], pivots)["cells"].flatten()
    )
    assert (
        cell_sizes.sum() > len(shingle_sets)
        and (cell_sizes**2).sum() < len(shingle_sets) ** 2 / 4
    )


def test_similarity_threshold_is_inclusive(spark):
    words = prose("edge", 11)
    rows = [
        (1, " ".join(words[:10])),
        (2, " ".join(words[:9])),
        (3, " ".join(words[:8])),
    ]
    result_df = jaccard_join(table(spark, rows), 0.9, 1).orderBy("doc_id")
    assert collect_rows(result_df, "component_id", "n_links") == [
        (1, 1),
        (1, 1),
        (3, 0),
    ]


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = [
        (2, "a b"),
        (2, "a b"),
        (1, "A B"),
        (3, "c"),
        (3, "d"),
        (4, "d"),
        (5, ""),
        (6, ""),
    ]
    input_df = with_clashing_columns(table(spark, [*rows, (None, "a b"), (7, None)]))
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert collect_multiset(deduplicated_df, "doc_id") == dict.fromkeys(
        [1, 3, 5, 6, 7, None], 1
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []
