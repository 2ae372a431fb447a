import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_matches_sql,
    get_executed_plan,
    prose,
    table,
    with_clashing_columns,
)
from tests.support.rows import collect_multiset, collect_rows
from wardbook.llm import decontamination, queries
from wardbook.llm.decontamination import decontaminate, drop_contaminated
from wardbook.llm.fm_index import FmIndex, WaveletTree, build_suffix_array

BENCHMARK_SCHEMA = "item_id long, text string"
SYMBOL_SEQUENCES = st.lists(
    st.sampled_from([1, 2, 3, 70_000]), min_size=1, max_size=300
)


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


@settings(max_examples=100)
@given(SYMBOL_SEQUENCES, st.integers(1, 4))
def test_fm_index_matches_brute_force_search(symbols, ngram_size):
    text = [*symbols, 0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda n: text[n:]
    )
    decoded, ranks = WaveletTree(np.array(text), max(text) + 1).read(
        np.arange(len(text))
    )
    assert decoded.tolist() == text
    assert ranks.tolist() == [
        text[:pos].count(symbol) for pos, symbol in enumerate(text)
    ]

    ngrams = np.random.default_rng(0).choice(symbols, (10, ngram_size))
    matches = zip(*FmIndex(np.array(symbols)).find(ngrams))
    assert sorted(matches) == [
        (row, pos)
        for row, ngram in enumerate(ngrams.tolist())
        for pos in range(len(symbols))
        if symbols[pos : pos + ngram_size] == ngram
    ]


def test_query_matches_sql_definition_without_shuffle(spark, folders):
    result_df = queries.benchmark_overlap(spark, folders["medium"])
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and get_executed_plan(result_df).count("search(") == 1
    )
    sql = queries.sql_definition("benchmark_overlap")
    assert_matches_sql(result_df, sql, folders["medium"], "documents", "benchmark")


def test_multiple_blocks_use_one_scan_and_one_index_per_shard(spark, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)
    indexes_built = spark.sparkContext.accumulator(0)

    def build_and_count_index(symbols):
        # Concurrent tests also see this patch, but none of them has a shard of this length.
        indexes_built.add(int(len(symbols) == 8 * 30))
        return FmIndex(symbols)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(decontamination, "FmIndex", build_and_count_index)
    passages = [(n, " ".join(prose(n, 29))) for n in range(50)]
    input_df = table(spark, passages[::7]).coalesce(1)
    benchmark_df = table(spark, passages, BENCHMARK_SCHEMA)
    block_bytes = 2_100
    assert len(decontamination._split_benchmark(benchmark_df, block_bytes)) == 5
    instrumented_df = input_df.mapInArrow(count_rows, input_df.schema)
    result_df = decontaminate(instrumented_df, benchmark_df, block_bytes=block_bytes)
    assert collect_rows(result_df, "item_ids") == [[str(n)] for n in range(0, 50, 7)]
    assert (rows_read.value, indexes_built.value) == (
        8,
        1,
    ) and "Exchange" not in get_executed_plan(result_df)


@pytest.mark.parametrize(
    "sizes",
    [
        {},
        {"shard_bytes": 200, "block_bytes": 250},
        {"block_bytes": 90, "scan_bytes": 200},
    ],
)
def test_matches_brute_force_across_shard_and_block_sizes(spark, sizes):
    first = prose("first", 30)
    second = prose("second", 12)
    items = [(10, " ".join(first)), (9, " ".join(first[5:])), (2, ", ".join(second))]
    items += [(3, "Short É item"), (3, "twice"), (None, "no id"), (4, None), (5, "?!")]
    texts = [first[:9], first[:10], first[8:20] + second, second[:6], second[6:]]
    texts += [prose("long", 400_000) + second, ["twice"] * 50]
    texts = [
        *map(" ".join, texts),
        "SHORT-É-Item.",
        "short é item",
        "with no id",
        *EDGE_CASE_TEXTS,
    ]
    result_df = decontaminate(
        table(spark, enumerate(texts)), table(spark, items, BENCHMARK_SCHEMA), **sizes
    )

    item_ids_by_ngram = {}
    for item_id, words in ((item_id, split(text)) for item_id, text in items):
        for pos in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram.setdefault(tuple(words[pos : pos + 10]), set()).add(
                item_id
            )
    rows = result_df.orderBy("doc_id").collect()
    assert [row.text for row in rows] == texts
    for row in rows:
        words, hit_positions, matched_ids = split(row.text), set(), set()
        for ngram_size in {len(ngram) for ngram in item_ids_by_ngram}:
            for pos in range(len(words) - ngram_size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[pos : pos + ngram_size])
                ):
                    hit_positions, matched_ids = (
                        hit_positions | set(range(pos, pos + ngram_size)),
                        matched_ids | item_ids,
                    )
        assert (row.n_words, row.item_ids) == (
            len(words),
            sorted(map(str, matched_ids - {None})),
        )
        assert [pos for span in row.hit_spans for pos in range(*span)] == sorted(
            hit_positions
        )
        assert split(row.clean_text) == [
            word for pos, word in enumerate(words) if pos not in hit_positions
        ]


def test_filters_rows_independently_and_preserves_columns(spark):
    rows = [(1, "clean"), (1, "clean"), (1, "a leak"), (None, "leak"), (None, None)]
    input_df = with_clashing_columns(table(spark, rows))
    benchmark_df = table(spark, [(1, "leak")], BENCHMARK_SCHEMA)
    clean_df = drop_contaminated(input_df, with_clashing_columns(benchmark_df))
    assert (
        clean_df.columns
        == input_df.columns
        == decontaminate(input_df, benchmark_df).columns
    )
    assert collect_multiset(clean_df, "text", "hit_spans") == {
        ("clean", "extra"): 2,
        (None, "extra"): 1,
    }


def test_handles_empty_documents_or_benchmark(spark):
    documents_df = table(spark, [(1, "a b")])
    benchmark_df = table(spark, [(1, "a b")], BENCHMARK_SCHEMA)
    assert decontaminate(documents_df.limit(0), benchmark_df).collect() == []
    result_df = decontaminate(documents_df, benchmark_df.limit(0))
    assert collect_rows(result_df, "n_words", "hit_spans", "item_ids") == [(2, [], [])]
