import re
from collections import Counter
from itertools import pairwise
from math import exp, log1p, log2, sqrt

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    get_executed_plan,
    prose,
    read_columns,
    table,
    with_clashing_columns,
)
from tests.support.rows import collect_multiset, collect_rows
from wardbook.llm import queries
from wardbook.llm.quality import fit_bradley_terry, rank_corpus, train_quality_model
from wardbook.llm.text_features import extract_features

LABELS_SCHEMA = "doc_id long, quality int"


def build_corpus(spark):
    """Return documents and labels, with every fourth text corrupted and the first half labeled."""
    texts = [(" " if n % 4 else "### ").join(prose(n, 20 + n)) for n in range(200)]
    labels = [(n, int(n % 4 > 0)) for n in range(100)]
    return table(spark, enumerate(texts)), table(spark, labels, LABELS_SCHEMA)


def reference_features(text):
    data = (text or "").encode()
    words = data.lower().split()
    lines = data.split(b"\n")
    size = max(len(data), 1)
    char_classes = (
        rb"a-z\x80-\xff A-Z 0-9 \s \n .,;: !? |/\\_=- #$%&*+<>@^~`{}[\]".split()
    )
    trigrams = list(zip(words, words[1:], words[2:]))
    word_count = max(len(words), 1)
    return [
        *(
            sqrt(len(re.findall(b"[%s]" % char_class, data)) / size)
            for char_class in char_classes
        ),
        -sum(n / size * log2(n / size) for n in Counter(data).values()) / 8,
        min(log1p(len(words)) / 5, 1),
        min(sum(map(len, words)) / word_count / 20, 1),
        sum(len(word) <= 3 for word in words) / word_count,
        sum(left == right for left, right in pairwise(words)) / word_count,
        (len(words) - len(set(words))) / word_count,
        (len(trigrams) - len(set(trigrams))) / max(len(trigrams), 1),
        sum(len(line) * (n - 1) for line, n in Counter(lines).items()) / size,
    ]


def reference_score(text, weights):
    hinges = [
        max(value - knot / 5, 0)
        for value in reference_features(text)
        for knot in range(5)
    ]
    return sum(weight * hinge for weight, hinge in zip(weights, hinges))


def test_features_match_reference():
    texts = [
        *EDGE_CASE_TEXTS,
        "A a b c\nd\nA a b c",
        "c c " * 9,
        bytes(range(128)).decode(),
        "x" * 900,
    ]
    expected = np.array([reference_features(text) for text in texts])
    assert extract_features(pa.array(texts)) == pytest.approx(expected)


def test_scores_and_cutoff_match_reference_with_noisy_labels(spark):
    documents, _ = build_corpus(spark)
    labels = {n: int((n % 4 > 0) != (n % 11 == 0)) for n in range(150)}
    ranked = rank_corpus(documents, table(spark, labels.items(), LABELS_SCHEMA))
    model = ranked.model
    texts = collect_rows(documents, "text")
    raw_scores = [reference_score(text, model.weights) for text in texts]
    scores = [1 / (1 + exp(model.cutoff - raw_score)) for raw_score in raw_scores]
    expected = [
        (n, pytest.approx(score), score >= 0.5) for n, score in enumerate(scores)
    ]
    assert sorted(
        collect_rows(ranked.scores())
    ) == expected and "Python" not in get_executed_plan(ranked.scores())
    assert (
        collect_rows(model.classify(documents), "doc_id", "score", "predicted")
        == expected
    )
    assert collect_rows(ranked.accepted(), "doc_id") == [
        n for n, _, accepted in expected if accepted
    ]

    def count_errors(cutoff):
        return sum((raw_scores[n] >= cutoff) != label for n, label in labels.items())

    assert count_errors(model.cutoff) == min(map(count_errors, raw_scores))


@pytest.mark.parametrize(
    ("quantile", "rejected"), [(0.25, 20), (0.45, 20), (0.55, 80), (1, 100)]
)
def test_cutoff_snaps_to_nearest_boundary_of_tied_scores(spark, quantile, rejected):
    texts = (
        ["### " * 9] * 20
        + ["some words ### ###"] * 60
        + ["some words of plain prose"] * 20
    )
    documents = table(spark, enumerate(texts))
    labels = table(spark, [(0, 0), (99, 1)], LABELS_SCHEMA)
    accepted_df = rank_corpus(documents, labels, reject_quantile=quantile).accepted()
    assert collect_rows(accepted_df, "doc_id") == list(range(rejected, 100))


def test_rows_with_duplicate_ids_are_scored_independently(spark):
    documents, labels = build_corpus(spark)
    good = collect_rows(documents, "text")[199]
    bad = collect_rows(documents, "text")[196]
    extra_rows = [(doc_id, text) for doc_id in (1, 4, None) for text in (good, bad)]
    accepted_df = rank_corpus(
        documents.union(table(spark, extra_rows)), labels
    ).accepted()
    assert (
        collect_multiset(accepted_df, "text")[good],
        collect_multiset(accepted_df, "text")[bad],
        accepted_df.count(),
    ) == (4, 0, 153)


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(50_000, 3))
    first_wins = rng.random(50_000) < 1 / (1 + np.exp(-differences @ weights))
    fitted = fit_bradley_terry(np.where(first_wins[:, None], differences, -differences))
    assert fitted == pytest.approx(weights, abs=0.06)


def test_predicts_held_out_labels_without_leakage(spark, folders, input_dir):
    folder = folders["medium"]
    rows = queries.quality_scores(spark, folder).orderBy("doc_id").collect()
    true_labels = dict(read_columns(folder, "labels", "doc_id", "quality"))
    held_out = [row for row in rows if row.held_out and row.doc_id in true_labels]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out]) >= 0.97
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )

    flipped_labels = true_labels | {
        row.doc_id: 1 - true_labels[row.doc_id] for row in held_out
    }
    table(spark, flipped_labels.items(), LABELS_SCHEMA).write.parquet(
        f"{input_dir}/labels.parquet"
    )
    documents = queries.read_corpus_table(spark, folder, "documents").select(
        "doc_id", "text"
    )
    documents.repartition(3).write.parquet(f"{input_dir}/documents.parquet")
    assert queries.quality_scores(spark, input_dir).orderBy("doc_id").collect() == rows


def test_reject_quantile_applies_to_all_documents(spark):
    documents, labels = build_corpus(spark)
    model = train_quality_model(documents, labels, reject_quantile=0.4, max_labelled=20)
    accepted_ids = collect_rows(model.keep_accepted(documents), "doc_id")
    assert len(accepted_ids) == pytest.approx(120, abs=4) and all(
        doc_id % 4 for doc_id in accepted_ids
    )


def test_handles_edge_case_rows_invalid_labels_and_trailing_junk_in_long_text(spark):
    documents, labels = build_corpus(spark)
    corrupted_text = " ".join(prose("start", 2_000)) + "### ".join(
        prose("rest", 300_000)
    )
    edge_case_rows = [
        (None, corrupted_text),
        *((300 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    input_df = with_clashing_columns(documents.union(table(spark, edge_case_rows * 2)))
    invalid_labels = table(
        spark, [(None, 1), (1, None), (2, 0), (999, 0), (3, 7)], LABELS_SCHEMA
    )
    model = train_quality_model(input_df, labels.union(invalid_labels))
    classified_df = model.classify(input_df)
    assert (
        classified_df.columns
        == input_df.columns
        == model.keep_accepted(input_df).columns
    )
    regular_df = classified_df.where(col("doc_id") < 200)
    assert collect_multiset(regular_df, col("doc_id") % 4 > 0, "predicted") == {
        (True, 1): 150,
        (False, 0): 50,
    }
    scores = dict(collect_rows(classified_df, "doc_id", "score"))
    assert scores[None] < 0.5 and scores[300] == scores[301]
    assert all(0 <= score <= 1 for score in scores.values())


def test_accepts_all_documents_without_preference_pairs(spark):
    documents, labels = build_corpus(spark)
    single_class_model = train_quality_model(documents, labels.where("quality = 1"))
    assert collect_multiset(
        single_class_model.classify(documents), "score", "predicted"
    ) == {(0.5, 1): 200}
    empty_df = documents.limit(0)
    assert (
        train_quality_model(empty_df, labels.limit(0)).classify(empty_df).collect()
        == []
    )
