import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql.functions import col, concat_ws, when, xxhash64

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    prose,
    table,
    with_clashing_columns,
    split_words,
)
from tests.support.rows import collect_rows
from tests.support.sessions import create_isolated_session
from wardbook.llm import queries
from wardbook.llm.counting_bloom import CountingBloom
from wardbook.llm.filter_audit import (
    audit_filters,
    count_failures,
    compute_failure_masks,
    heuristic_filters,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def get_failed_filters(doc_id, text, rows):
    text, words = text or "", split_words(text)
    same_text_ids = [
        key
        for key, other_text, _ in rows
        if (other_text or "") == text and key is not None
    ]
    failures = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": re.search("[#$%&*|]", text),
        "E": doc_id is not None and min(same_text_ids) < doc_id,
    }
    return {name for name, failed in failures.items() if failed}


def reference_audit(rows, labels):
    """Compute the expected audit by applying the filters to each source in every order."""
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[n] == 1} - {None} for n in (1, 2)
    )
    evaluated = [
        (source or "", key, get_failed_filters(key, text, rows))
        for key, text, source in rows
    ]
    steps, total_removed = [], Counter()
    for partition in {partition for partition, *_ in evaluated}:
        docs = [
            (key, failed) for source, key, failed in evaluated if source == partition
        ]
        for order in map("".join, permutations("ABCDE")):
            remaining = docs
            for step, name in enumerate(order, start=1):
                removed = [key for key, failed in remaining if name in failed]
                remaining = [
                    (key, failed) for key, failed in remaining if name not in failed
                ]
                failing = [failed for _, failed in docs if name in failed]
                counts = (
                    len(remaining),
                    len(removed),
                    len(failing) - len(removed),
                    failing.count({name}),
                )
                removed_by_label = (
                    sum(key in ids for key in removed) for ids in (good_ids, toxic_ids)
                )
                steps.append(
                    (name, (partition, order, step, *counts, *removed_by_label))
                )
                total_removed[partition, name] += len(removed)
    return sorted((*row, total_removed[row[0], name]) for name, row in steps)


def run_audit(spark, rows, labels=()):
    input_dfs = table(spark, rows), table(spark, labels, LABELS_SCHEMA)
    return sorted(
        collect_rows(
            audit_filters(*map(with_clashing_columns, input_dfs), heuristic_filters())
        )
    )


def test_query_matches_sql_definition(spark, folders):
    result_df = queries.filter_interactions(spark, folders["medium"])
    sql = queries.sql_definition("filter_interactions")
    assert_matches_sql(result_df, sql, folders["medium"], "documents", "labels")


def test_merged_bloom_filters_have_no_false_negatives_and_few_false_positives(spark):
    session = create_isolated_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}
    )
    # One hot value covers a third of the rows, and 1,000 others are duplicated across partitions.
    value = when(col("id") % 3 == 0, -1).otherwise(col("id") % 58_500)
    hashed_df = session.range(0, 60_000, 1, 7).select(xxhash64(value).alias("hash"))
    counts = Counter(
        collect_rows(CountingBloom.of(hashed_df).possible_repeats(hashed_df), "hash")
    )
    frequencies = Counter(counts.values())
    assert (frequencies[20_000], frequencies[2]) == (1, 1_000) and frequencies[
        1
    ] < 38_000 / 200


def test_each_heuristic_fails_just_past_its_threshold(spark):
    words = [f"w{n}" for n in range(100)]
    cases = {
        " ".join(words[:49]): "A",
        "\v".join(words[:50]): "",
        " ".join(words): "A",
        " ".join(words[:64] + ["w0"] * 36): "B",
        " ".join(words[:64] + ["W0"] + ["w0"] * 35): "",
        "A" + "É" * 19: "A",
        "A" + "😀" * 18: "AC",
        **{" ".join(words) + symbol: "D" for symbol in "#$%&*|"},
        None: "A",
    }
    failure_cols = [
        when(condition, name) for name, condition in heuristic_filters().items()
    ]
    result_df = table(spark, enumerate(cases)).select(
        concat_ws("", *failure_cols).alias("failed")
    )
    assert collect_rows(result_df, "failed") == list(cases.values())


def test_duplicates_long_texts_and_edge_cases_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        " ".join(prose(n, rng.choice([9, 70]), rng.choice([30, 900])))
        for n in range(80)
    ]
    texts = [rng.choice([str, str.upper])(text) + rng.choice(" |") for text in texts]
    long_text = " ".join(prose("long", 200_000))
    texts += [
        *rng.choices(texts, k=40),
        *[texts[3]] * 60,
        *EDGE_CASE_TEXTS * 2,
        long_text,
        long_text,
        long_text + "!",
    ]
    sources = ["web", "web", "code", "", None]
    rows = [
        (n * 7919 % 1009 - 500, text, rng.choice(sources))
        for n, text in enumerate(texts)
    ]
    rows += [
        *rows[:5],
        (rows[6][0], texts[7], "alone"),
        (None, texts[3], "web"),
        (None, "x", None),
    ]
    labels = [
        (key, *rng.choices([0, 1, None], k=2)) for key, *_ in rng.choices(rows, k=150)
    ]
    labels += [(None, 1, 1), (10**12, 1, 1)]
    assert run_audit(spark, rows, labels) == reference_audit(rows, labels)


def test_failure_mask_encodes_failed_filters_for_each_row(spark):
    clean_text = " ".join(prose(0, 80))
    texts = [
        clean_text,
        clean_text.upper(),
        clean_text + " |",
        "word " * 60,
        *EDGE_CASE_TEXTS,
    ] * 3
    rows = [(n, text, ["web", None][n % 2]) for n, text in enumerate(texts)]
    rows += [rows[0], rows[12], (12, "another text", "web"), (None, clean_text, "web")]
    expected = Counter(
        (
            key,
            source or "",
            sum(
                1 << "ABCDE".index(name) for name in get_failed_filters(key, text, rows)
            ),
        )
        for key, text, source in rows
    )
    failure_conditions = list(heuristic_filters().values())
    masks_df = compute_failure_masks(
        with_clashing_columns(table(spark, rows)), failure_conditions
    )
    assert Counter(collect_rows(masks_df)) == expected
    assert compute_failure_masks(table(spark, []), failure_conditions).collect() == []


@pytest.mark.parametrize("counters_per_text", [0.01, 16])
def test_counts_are_independent_of_bloom_filter_size(spark, counters_per_text):
    docs_df = table(
        spark,
        [(n, f"text {n % 900}", "web", [None, "en"][n % 2]) for n in range(1_000)],
    )
    labels_df = table(spark, [(1, 1, 0), (901, 1, 1)], LABELS_SCHEMA)
    counts_df = count_failures(
        docs_df, labels_df, [col("lang") == "en"], counters_per_text
    )
    assert sorted(collect_rows(counts_df, "mask", "documents", "good", "toxic")) == [
        (0, 450, 0, 0),
        (1, 450, 1, 0),
        (2, 50, 0, 0),
        (3, 50, 1, 1),
    ]


@pytest.mark.parametrize("names", [["E"], ["short"], list("1234567")])
def test_rejects_invalid_filter_names(names):
    with pytest.raises(ValueError):
        audit_filters(None, None, dict.fromkeys(names))


def test_handles_empty_documents_or_labels(spark):
    assert run_audit(spark, [], [(1, 1, 1)]) == []
    assert run_audit(spark, [(1, None, None)]) == reference_audit([(1, None, None)], [])
