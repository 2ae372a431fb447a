from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    get_executed_plan,
    prose,
    read_columns,
    table,
    with_clashing_columns,
)
from tests.support.rows import collect_rows
from wardbook.llm import gru, queries
from wardbook.llm.language_id import (
    LanguageModel,
    train_language_model,
    sample_training_documents,
    build_training_segments,
)


def reference_probabilities(network, text):
    """Run the bidirectional GRU one byte at a time and return the mean class probabilities."""

    def softsign(values):
        return values / (1 + abs(values))

    def iter_logits(direction, segment):
        state = np.zeros(network.recurrent.shape[2])
        for byte in segment:
            input_proj = np.split(network.inputs[direction, byte], 3)
            hidden_proj = np.split(network.recurrent[direction] @ state, 3)
            update, reset = (
                (1 + softsign(input_proj[n] + hidden_proj[n])) / 2 for n in (0, 1)
            )
            state = update * state + (1 - update) * softsign(
                input_proj[2] + reset * hidden_proj[2]
            )
            yield network.outputs[direction] @ state

    data, byte_probs = text.encode(), []
    for segment in (data[start : start + 64] for start in range(0, len(data), 64)):
        for forward, backward in zip(
            iter_logits(0, segment), [*iter_logits(1, segment[::-1])][::-1]
        ):
            exp_logits = np.exp(forward + backward + network.bias[:, 0])
            byte_probs.append(exp_logits / exp_logits.sum())
    return np.mean(byte_probs, axis=0)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.Network(
        *(array.astype(float) for array in gru.Network.random(3, 2, rng))
    )
    sequences = rng.integers(4, size=(7, 3))
    classes = np.array([0, 1, 1])
    sequences[4:, 1] = gru.PADDING_TOKEN

    def compute_loss():
        target_probs = network.probabilities(sequences)[:, classes, np.arange(3)]
        return -np.log(target_probs[sequences != gru.PADDING_TOKEN]).mean()

    for weights, gradient in zip(network, network.gradients(sequences, classes)):
        delta = 1e-7 * rng.normal(size=weights.shape)
        loss_before = compute_loss()
        weights += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3, abs=1e-14
        )


def test_network_uses_bidirectional_context_and_ignores_padding():
    network = gru.Network.random(4, 2, np.random.default_rng(0))
    pad = gru.PADDING_TOKEN
    sequences = np.array([[1, 2, 3, pad], [9, 2, 3, pad], [1, 2, 9, pad]]).T
    probs = network.probabilities(sequences)
    assert len(set(probs[1, 0])) == 3 and not probs[3].any()
    assert np.allclose(probs[:3], network.probabilities(sequences[:3]))


def test_predictions_match_reference_and_ties_resolve_to_first_language(spark):
    network = gru.Network.random(5, 3, np.random.default_rng(1))
    network = network._replace(inputs=10 * network.inputs)
    texts = ["a", "é😀" * 30, *(" ".join(prose(n, 7 * n)) for n in range(1, 9))]
    docs_df = table(spark, enumerate(texts))
    predictions = collect_rows(
        LanguageModel(tuple("xyz"), network).identify(docs_df), "lang_pred", "score"
    )
    expected_probs = [reference_probabilities(network, text) for text in texts]
    assert predictions == [
        ("xyz"[probs.argmax()], pytest.approx(probs.max(), abs=2e-5))
        for probs in expected_probs
    ]
    uniform_model = LanguageModel(
        tuple("xyz"), network._replace(outputs=0 * network.outputs)
    )
    assert set(collect_rows(uniform_model.identify(docs_df), "lang_pred", "score")) == {
        ("x", 0.33333)
    }


def test_learns_both_languages_from_heavily_duplicated_texts(spark):
    texts = [
        (["abc", "cba"][n % 2] * (9 + n), ["up", "down"][n % 2]) for n in range(20)
    ]
    distinct_df = spark.createDataFrame(
        [(n, *sample) for n, sample in enumerate(texts)], ["n", "text", "lang"]
    )
    train_df = spark.range(400_000).join(distinct_df, col("id") % 20 == col("n"))
    predictions_df = train_language_model(train_df, steps=80).identify(distinct_df)
    assert collect_rows(predictions_df, "lang_pred") == [
        language for _, language in texts
    ]


def test_training_sample_is_balanced_and_includes_rare_languages(spark):
    rows = [(n, f"text {n}", None, "common") for n in range(5_000)]
    rows += [(n, f"text {n % 300}", None, "copied") for n in range(5_000)]
    rows += [(n, "123", None, "rare") for n in range(5_000)] + [
        (0, "one", None, "rare")
    ]
    sample = collect_rows(
        sample_training_documents(table(spark, rows), 200), "lang", "text"
    )
    language_counts = Counter(language for language, _ in set(sample))
    assert (
        len(sample) == language_counts.total() == 200 and language_counts["rare"] == 1
    )
    assert 80 < language_counts["copied"] < 120
    assert sorted(
        collect_rows(sample_training_documents(table(spark, rows), 1), "lang")
    ) == sorted(language_counts)


def test_training_covers_every_byte_and_oversamples_low_resource_languages(spark):
    long_text = " ".join(prose(0, 100_000))
    short_text = "é😀" * 40
    docs_df = table(
        spark, [(1, long_text, None, "long"), (2, short_text, None, "short")]
    )
    languages, segments_df = build_training_segments(
        sample_training_documents(docs_df, 10)
    )
    training_bytes = [
        b"".join(collect_rows(segments_df.where(f"language = {n}"), "segment"))
        for n in (0, 1)
    ]
    assert languages == ("long", "short") and training_bytes[0] == long_text.encode()
    assert len(training_bytes[1]) > len(training_bytes[0]) / 3
    predictions_df = train_language_model(docs_df, steps=40).identify(docs_df)
    assert collect_rows(predictions_df, "lang_pred") == ["long", "short"]


def test_held_out_labels_do_not_affect_predictions(spark, input_dir, output_dir):
    def run_query(folder, held_out_label):
        rows = [
            (n, ["abc", "cba"][n % 2] * (5 + n), None, "ab"[n % 2]) for n in range(60)
        ]
        held_out = [crc32(str(n).encode()) % 4 == 2 for n in range(60)]
        rows = [
            (*row[:3], held_out_label) if is_held_out else row
            for row, is_held_out in zip(rows, held_out)
        ]
        table(spark, rows).write.parquet(f"{folder}/documents.parquet")
        predictions = sorted(collect_rows(queries.document_languages(spark, folder)))
        assert [row[1] for row in predictions] == held_out
        return predictions

    assert run_query(input_dir, "a") == run_query(output_dir, "other")


def test_identifies_language_of_held_out_documents(spark, folders):
    result_df = queries.document_languages(spark, folders["medium"])
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and get_executed_plan(result_df).count("predict(") == 1
    )
    rows = result_df.collect()
    true_labels = dict(read_columns(folders["medium"], "documents", "doc_id", "lang"))
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert (
        len(rows) == len(true_labels)
        and len(is_correct) > len(rows) / 5
        and np.mean(is_correct) >= 0.97
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_learns_byte_order_scores_full_text_and_marks_invalid_rows_undetermined(spark):
    # Two synthetic languages that share an alphabet and differ only in letter order.
    samples = [(n, "abc" * (5 + n), None, "up") for n in range(60)]
    samples += [(n, "cba" * (5 + n), None, "down") for n in range(20)]
    samples += [
        (None, None, None, "never"),
        (1, "123", None, "never"),
        (2, "abc", None, None),
    ]
    model = train_language_model(with_clashing_columns(table(spark, samples)), steps=80)
    assert model.languages == ("down", "up")

    texts = [
        "abcabcabc",
        "abcabcabc",
        "abc" * 100_000 + "cba" * 900_000,
        None,
        "",
        "12 !? 😀",
    ]
    input_df = with_clashing_columns(table(spark, enumerate(texts)))
    predictions = collect_rows(
        model.identify(input_df).orderBy("doc_id"), "lang_pred", "score"
    )
    assert predictions[0] == predictions[1] and predictions[0][0] == "up"
    assert predictions[2:] == [
        ("down", pytest.approx(0.9, abs=0.02)),
        *[("und", 0)] * 3,
    ]
    assert model.identify(input_df.limit(0)).collect() == []


def test_empty_training_set_predicts_undetermined(spark):
    predictions_df = train_language_model(table(spark, [])).identify(
        table(spark, [(1, "abc")])
    )
    assert collect_rows(predictions_df, "lang_pred", "score") == [("und", 0)]
