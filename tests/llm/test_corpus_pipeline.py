from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    perturb_words,
    prose,
    table,
    with_clashing_columns,
)
from tests.support.failures import stopped_at_commit
from tests.support.rows import collect_multiset, collect_rows
from wardbook import Warehouse

LABELS = "doc_id long, quality int"
ITEMS = "item_id long, text string"


def write_corpus(spark, data_dir, documents_df, labels=(), items=()):
    documents_df.write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels, LABELS).write.parquet(f"{data_dir}/labels.parquet")
    table(spark, items, ITEMS).write.parquet(f"{data_dir}/benchmark.parquet")


def test_each_stage_removes_only_its_target_documents(spark, input_dir, output_dir):
    clean = {n: prose(n, 150 + n) for n in range(60)}
    passage = prose("benchmark", 20)
    low_quality = {
        100 + n: [f"{word.upper()}!!" for word in prose(-n, 150 + 3 * n)]
        for n in range(20)
    }
    duplicates = {
        200: clean[1],
        201: perturb_words(clean[1], 2, 0),
        202: perturb_words(clean[2], 1, 0),
    }
    contaminated = {300: prose("before", 80) + passage[3:15] + prose("after", 80)}
    texts = {**clean, **low_quality, **duplicates, **contaminated}
    rows = [
        (doc_id, " ".join(words), "abc"[doc_id % 3], "en")
        for doc_id, words in texts.items()
    ]
    labels = [
        (doc_id, int(doc_id in clean))
        for doc_id in [*clean, *low_quality]
        if doc_id % 2
    ]
    write_corpus(spark, input_dir, table(spark, rows), labels, [(1, " ".join(passage))])

    with stopped_at_commit(output_dir, 2, committed=True):
        corpus_pipeline.run(spark, input_dir, output_dir)
    committed_tables = Warehouse(spark, output_dir).tables
    sharded_df = corpus_pipeline.run(spark, input_dir, output_dir)
    warehouse = Warehouse(spark, output_dir)
    assert len(committed_tables) == 2 and all(
        warehouse.tables[name] == committed_tables[name] for name in committed_tables
    )

    stage_outputs = {
        name: warehouse.read(name) for name, _ in corpus_pipeline.STAGES[:-1]
    }
    assert all(
        df.columns == ["doc_id", "text", "source", "lang"]
        for df in stage_outputs.values()
    )
    assert collect_multiset(stage_outputs["quality"], "doc_id") == Counter(
        [*clean, *duplicates, *contaminated]
    )
    assert collect_multiset(stage_outputs["near_duplicates"], "doc_id") == Counter(
        [*clean, *contaminated]
    )
    assert collect_multiset(stage_outputs["decontamination"], "doc_id") == Counter(
        list(clean)
    )
    word_counts = Counter()
    total_words = sum(map(len, clean.values()))
    for source, text in collect_rows(stage_outputs["mixing"], "source", "text"):
        word_counts[source] += len(text.split())
    assert all(
        abs(word_counts[source] - total_words * weight / 6) < 100
        for weight, source in enumerate("abc", 1)
    )
    assert collect_multiset(sharded_df.drop("shard", "slot")) == collect_multiset(
        stage_outputs["mixing"]
    )
    assert set(collect_rows(sharded_df, "shard")) == set(range(8))


def test_edge_case_rows_and_extra_columns_pass_through(spark, input_dir):
    rows = [
        (n, text, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, " ".join(prose(0, 300_000))])
    ]
    input_df = with_clashing_columns(table(spark, [*rows, *rows, (None, "no id")]))
    write_corpus(spark, input_dir, input_df, [(None, None)], [(None, None)])
    result_df = corpus_pipeline.run(spark, input_dir)
    assert result_df.columns == input_df.columns
    assert collect_multiset(result_df, "doc_id") == Counter([*range(len(rows)), None])


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, input_dir, name, stage):
    clean = [(n, " ".join(prose(n, 150 + n)), "ab"[n % 2]) for n in range(40)]
    low_quality = [
        (100 + n, "!! ".join(prose(-n, 150 + n)).upper(), "a") for n in range(20)
    ]
    blank = [(200, None, None), (201, "", "a"), (202, " \n", "a")]
    passage = " ".join(prose("benchmark", 20))
    long_text = " ".join(prose("book", 200_000, 10**7))
    contaminated = (300, f"{' '.join(prose('leak', 150))} {passage}", None)
    duplicates = [clean[1], contaminated, low_quality[1], (400, clean[2][1], "b")]
    null_id_rows = [
        (None, clean[3][1], "a"),
        (None, contaminated[1], None),
        (None, low_quality[2][1], "a"),
    ]
    rows = [
        *clean,
        *low_quality,
        *blank,
        contaminated,
        (301, f"{long_text} {passage}", "c"),
        *duplicates,
        *null_id_rows,
    ]
    labels = [
        (doc_id, int(doc_id < 100))
        for doc_id, *_ in [*clean[1::2], *low_quality[1::2], *blank]
    ]
    labels += [(301, 1), (1, 1), (2, 0), (2, 1), (4, None), (None, 0), (999, 1)]
    items = [(None, passage), (None, passage), (1, None), (2, "")]
    write_corpus(spark, input_dir, table(spark, []), labels, items)

    input_df = with_clashing_columns(table(spark, rows))
    result_df = stage(spark, input_df, input_dir)
    actual = collect_multiset(result_df, "doc_id", "text", "source")
    assert result_df.columns == input_df.columns and set(
        collect_rows(result_df, "score")
    ) == {"extra"}
    removed_by_stage = {
        "quality": [*low_quality, low_quality[1], null_id_rows[2], *blank],
        "near_duplicates": duplicates,
        "decontamination": [row for row in rows if passage in (row[1] or "")],
        "sharding": [],
    }
    if name == "mixing":
        # The long document in source "c" dominates, so the other sources hit the upsampling cap.
        expected_copies = {
            row: 1 if row in blank or row[2] == "c" else 3 for row in rows
        }
        assert actual == {
            row: count * expected_copies[row] for row, count in Counter(rows).items()
        }
    else:
        assert actual == Counter(rows) - Counter(removed_by_stage[name])


def test_handles_empty_tables(spark, input_dir):
    write_corpus(spark, input_dir, table(spark, []))
    assert corpus_pipeline.run(spark, input_dir).collect() == []
