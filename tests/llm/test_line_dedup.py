import random
import zlib
from collections import defaultdict
from itertools import pairwise

import pyarrow as pa
import pyarrow.dataset as ds
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_matches_sql,
    table,
    with_clashing_columns,
)
from tests.support.rows import collect_multiset, collect_rows
from tests.support.sessions import NO_COALESCE_CONF, create_isolated_session
from wardbook import scratch_scope
from wardbook.llm import queries
from wardbook.llm.line_dedup import (
    LineDedupRule,
    _scan_sorted_lines,
    drop_repeated_lines,
    build_keep_bitmaps,
)

NOTICE = "All rights are reserved."
LINE_RULES = st.builds(
    LineDedupRule, min_documents=st.integers(1, 4), once=st.booleans()
)


def get_dropped_positions(
    positions_by_key: dict[object, list[tuple[int, int]]], rule: LineDedupRule
) -> list[tuple]:
    """Return the sorted (doc_id, position) pairs that the rule drops across all keys."""
    dropped = []
    for positions in positions_by_key.values():
        doc_ids = {doc_id for doc_id, _ in positions}
        kept_doc_id = max(doc_ids) if rule.latest_keeps else min(doc_ids)
        kept_positions = sorted(pos for pos in positions if pos[0] == kept_doc_id)[
            : 1 if rule.once else None
        ]
        if len(doc_ids) >= rule.min_documents:
            dropped += set(positions) - set(kept_positions)
    return sorted(dropped)


def reference_line_dedup(
    texts: dict[int, str | None], rule: LineDedupRule
) -> list[tuple]:
    lines_by_doc = {doc_id: (text or "").split("\n") for doc_id, text in texts.items()}
    positions_by_key = defaultdict(list)
    for doc_id, lines in lines_by_doc.items():
        for position, line in enumerate(lines):
            if len(key := ascii_lower(line.strip(" \t\n\v\f\r"))) >= rule.min_chars:
                positions_by_key[key].append((doc_id, position))
    dropped = set(get_dropped_positions(positions_by_key, rule))
    result = []
    for doc_id, lines in sorted(lines_by_doc.items()):
        kept_lines = [
            line
            for position, line in enumerate(lines)
            if (doc_id, position) not in dropped
        ]
        result.append(
            (
                doc_id,
                texts[doc_id] and "\n".join(kept_lines),
                len(lines),
                len(lines) - len(kept_lines),
            )
        )
    return result


def run_line_dedup(df, rule=LineDedupRule()):
    deduped_df = drop_repeated_lines(df, rule).orderBy("doc_id")
    return collect_rows(deduped_df, "doc_id", "text", "n_lines", "n_dropped")


@settings(max_examples=400)
@given(
    st.sets(st.tuples(*[st.integers(0, n) for n in (1, 1, 6, 2)])),
    LINE_RULES,
    st.randoms(),
)
def test_dropped_lines_are_independent_of_partition_and_batch_boundaries(
    lines, rule, rng
):
    def split_randomly(rows):
        boundaries = sorted(
            {0, len(rows), *rng.choices(range(len(rows) + 1), k=rng.randrange(9))}
        )
        return [rows[start:stop] for start, stop in pairwise(boundaries)]

    def scan(rows, whole_keys):
        columns = ["high", "low", "doc_id", "position"]
        batches = (
            pa.record_batch([*map(list, zip(*chunk))], columns)
            for chunk in split_randomly(rows)
        )
        output_batches = _scan_sorted_lines(rule, whole_keys, batches)
        return [
            tuple(row.values()) for batch in output_batches for row in batch.to_pylist()
        ]

    def sort_rows(rows):
        return sorted(rows, key=lambda row: (row[0], row[1], -row[2], row[3]))

    scanned = [
        row
        for partition in split_randomly(sort_rows(lines))
        for row in scan(partition, False)
    ]
    scanned += scan(sort_rows(row for row in scanned if row[0] is not None), True)
    positions_by_key = {
        line[:2]: [other[2:] for other in lines if other[:2] == line[:2]]
        for line in lines
    }
    assert sorted(
        row[2:] for row in scanned if row[0] is None
    ) == get_dropped_positions(positions_by_key, rule)


def test_document_repeating_one_line_is_scanned_in_few_passes():
    count = 100_000
    zeros = dict.fromkeys(["high", "low", "doc_id"], [0] * count)
    lines = pa.record_batch({**zeros, "position": range(count)})
    batches = (lines[start : start + 100] for start in range(0, count, 100))
    *resolved, unresolved = _scan_sorted_lines(LineDedupRule(), False, batches)
    assert unresolved == lines and len(resolved) < 30


def test_query_matches_sql_definition(spark, folders):
    result = queries.deduplicated_lines(spark, folders["medium"])
    sql = queries.sql_definition("deduplicated_lines")
    assert_matches_sql(result, sql, folders["medium"], "documents")


def test_ignores_only_surrounding_ascii_whitespace_and_ascii_case(spark):
    short, long = "😀" * 19, "é" * 20
    texts = [
        f"{NOTICE}\n{short}\n{long}",
        f"\v {NOTICE.upper()}\r\n  {short}\n{long}\n",
    ]
    texts += [f"{short}\n{NOTICE}\n{long}\n{NOTICE}", f" {NOTICE}\n{long.upper()}"]
    assert run_line_dedup(table(spark, enumerate(texts))) == [
        (0, short, 3, 2),
        (1, f"  {short}\n", 4, 2),
        (2, texts[2], 4, 0),
        (3, texts[3], 2, 0),
    ]


@pytest.mark.parametrize(
    "rule", [LineDedupRule(), LineDedupRule(1, 1, latest_keeps=False, once=True)]
)
def test_hot_lines_long_texts_and_edge_cases_match_reference(spark, rule):
    rng = random.Random(0)
    pool = (
        [NOTICE] * 300
        + [f"Line number {n} of the pool" for n in range(600)]
        + ["", "short"]
    )
    texts = [
        "\n".join(rng.choices(pool, k=n % 12)) for n in range(400)
    ] + EDGE_CASE_TEXTS * 3
    texts += ["\n".join(rng.choices(pool, k=60_000)), *["one long line " * 200_000] * 3]
    texts_by_id = {
        (n * 7919 % 1009 - 500) * 2**53: text for n, text in enumerate(texts)
    }
    df = table(create_isolated_session(spark, NO_COALESCE_CONF), texts_by_id.items())
    assert run_line_dedup(df, rule) == reference_line_dedup(texts_by_id, rule)


def test_line_in_every_document_is_spread_across_tasks(spark):
    df = table(
        create_isolated_session(spark, NO_COALESCE_CONF),
        [(n, NOTICE) for n in range(8_000)],
    )
    with scratch_scope() as scratch_paths:
        assert sorted(collect_rows(build_keep_bitmaps(df), "doc_id")) == list(
            range(7_999)
        )
        scan_output = ds.dataset(scratch_paths[1].location)
        assert (
            max(file.count_rows() for file in scan_output.get_fragments()) < 8_000 / 4
        )
        assert (
            scan_output.count_rows(ds.field("high").is_valid())
            <= 8 * LineDedupRule.min_documents
        )


def test_bitmap_has_one_bit_per_line_and_is_compressed(spark):
    texts = [f"a\n{NOTICE}\nb", "\n" * 800_000 + NOTICE, NOTICE]
    short, long = collect_rows(
        build_keep_bitmaps(table(spark, enumerate(texts))).orderBy("doc_id")
    )
    assert short[:2] == (0, 1) and zlib.decompress(short[2]) == bytes([0b11111101])
    assert (
        zlib.decompress(long[2]) == b"\xff" * 100_000 + b"\xfe" and len(long[2]) < 200
    )


def test_handles_duplicate_ids_null_ids_and_extra_columns(spark):
    rows = [
        (1, NOTICE),
        (1, NOTICE),
        (2, "A"),
        (2, NOTICE),
        (None, NOTICE),
        (None, NOTICE),
    ]
    input_df = with_clashing_columns(table(spark, rows))
    deduped_df = drop_repeated_lines(input_df)
    assert deduped_df.columns == input_df.columns and set(
        collect_rows(deduped_df, "row", "position")
    ) == {("extra",) * 2}
    assert collect_multiset(deduped_df, "doc_id", "n_dropped") == {
        (1, 0): 1,
        (2, 0): 1,
        (None, 0): 2,
    }
    deduped_df = drop_repeated_lines(table(spark, [*rows, (3, NOTICE)]))
    assert collect_multiset(deduped_df, "doc_id", "text") == {
        (1, ""): 1,
        (2, ""): 1,
        (3, NOTICE): 1,
        (None, NOTICE): 2,
    }


def test_handles_empty_table(spark):
    assert run_line_dedup(table(spark, [])) == []
