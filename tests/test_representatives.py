from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import lit

from tests.support import brute_force
from tests.support.rows import collect_rows
from wardbook.operators.representatives import link_through_representatives


def run_pair_matching(spark, blocks, condition):
    """Match pairs on a SQL condition and return the linked pairs and the number of comparisons."""
    comparison_counts = []

    def match_pairs(pairs_df):
        comparison_counts.append(pairs_df.count())
        return pairs_df.where(condition).withColumn("score", lit(1))

    rows = [
        (block_id, member_id)
        for block_id, member_ids in enumerate(blocks)
        for member_id in member_ids
    ]
    members_df = spark.createDataFrame(rows, "block long, id long")
    return collect_rows(
        link_through_representatives(members_df, match_pairs), "a", "b"
    ), sum(comparison_counts)


def get_sorted_components(pairs):
    return sorted(map(sorted, brute_force.connected_components(pairs)))


@pytest.mark.parametrize("rarity", [3, 41, 173])
def test_connected_components_match_brute_force(spark, rarity):
    rng = Random(rarity)
    blocks = [
        sorted(rng.sample(range(400), size)) for size in (1, 2, 3, 3, 9, 18, 40, 170)
    ]
    candidate_pairs = {pair for block in blocks for pair in combinations(block, 2)}
    matching_pairs = {
        (a, b)
        for a, b in candidate_pairs
        if (a * a + 31 * a * b + b) % 1009 % rarity == 0
    }
    linked_pairs, _ = run_pair_matching(
        spark, blocks, f"(a * a + 31 * a * b + b) % 1009 % {rarity} = 0"
    )
    assert (
        len(set(linked_pairs)) == len(linked_pairs)
        and set(linked_pairs) <= matching_pairs
    )
    assert get_sorted_components(linked_pairs) == get_sorted_components(matching_pairs)


def test_single_match_between_non_representatives_merges_components(spark):
    linked_pairs, _ = run_pair_matching(
        spark, [range(200)], "a % 2 = b % 2 or (a = 150 and b = 177)"
    )
    assert (
        get_sorted_components(linked_pairs) == [list(range(200))]
        and len(linked_pairs) < 230
    )


@pytest.mark.parametrize("condition", ["true", "a >= 5"])
def test_large_component_needs_linear_comparisons_even_with_leading_unmatched_ids(
    spark, condition
):
    linked_pairs, num_comparisons = run_pair_matching(spark, [range(5_000)], condition)
    assert (
        len(get_sorted_components(linked_pairs)) == 1
        and 4_994 <= len(linked_pairs) < 5_030
    )
    assert num_comparisons <= (4_999 if condition == "true" else 30 * 5_000)
