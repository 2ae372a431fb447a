"""Run every query on tables whose rows all share one edge case. Texts and turns are synthetic."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import prose
from wardbook.llm import queries

TEXT = " ".join(prose(0, 70)).encode()
VECTOR = [n / 768 for n in range(768)]
EXTREME_IDS = [-(2**63), -1, 0, 2**63 - 2, 2**63 - 1]

# The (ids, texts, vectors) for each test case. The last case deliberately contains invalid UTF-8.
TABLE_CONTENTS = {
    "all null": (range(5), [None] * 5, [None] * 5),
    "one row": ([7], [TEXT], [VECTOR]),
    "copies with extreme ids": (EXTREME_IDS, [TEXT] * 5, [VECTOR] * 5),
    "not UTF-8": (
        range(6),
        [TEXT + b" \xff\xfe caf\xc3", b"\x80" * 30 + b"\n" + TEXT] * 3,
        [[1e-45] * 16, [3e38] * 16, [-3e38] * 16] * 2,
    ),
}
ROW_PRESERVING_QUERIES = [
    queries.near_duplicate_embeddings,
    queries.conversation_digests,
    queries.deduplicated_passages,
    queries.document_languages,
    queries.page_texts,
    queries.benchmark_overlap,
    queries.source_mix,
    queries.shard_assignments,
    queries.quality_scores,
    queries.near_duplicate_documents,
    queries.deduplicated_lines,
]


def write_tables(data_dir, ids, texts, vectors):
    def to_string_array(values):
        return pa.array(values, pa.binary()).view(pa.string())

    def make_constant_array(value, dtype):
        return pa.array([text and value for text in texts], dtype)

    ids = pa.array(ids, pa.int64())
    text = to_string_array(texts)
    name = make_constant_array("user", pa.string())
    labels = pa.array(
        [raw_text and n % 2 for n, raw_text in enumerate(texts)], pa.int32()
    )
    embedding = pa.array(vectors, pa.list_(pa.float32()))
    tables = {
        "documents": {"doc_id": ids, "text": text, "lang": name, "source": name},
        "labels": {"doc_id": ids, "quality": labels, "toxic": labels},
        "benchmark": {"item_id": ids[:1], "text": text[:1]},
        "embeddings": {
            "vec_id": ids,
            "embedding": embedding,
            "label": make_constant_array(1, pa.int32()),
        },
        "pages": {"page_id": ids, "url": name, "html": text},
        "conversations": {"conv_id": ids, "turn": labels, "role": name, "text": text},
    }
    Path(data_dir).mkdir()
    for table_name, columns in tables.items():
        pq.write_table(pa.table(columns), f"{data_dir}/{table_name}.parquet")


@pytest.mark.parametrize("query", ROW_PRESERVING_QUERIES)
@pytest.mark.parametrize("content", TABLE_CONTENTS)
def test_query_returns_one_row_per_input_row(spark, input_dir, content, query):
    write_tables(input_dir, *TABLE_CONTENTS[content])
    ids = query(spark, input_dir).toArrow().column(0).to_pylist()
    assert sorted(ids) == list(TABLE_CONTENTS[content][0])


@pytest.mark.parametrize("content", TABLE_CONTENTS)
def test_every_non_null_vector_is_encoded(spark, input_dir, content):
    ids, _, vectors = TABLE_CONTENTS[content]
    write_tables(input_dir, *TABLE_CONTENTS[content])
    encoded_ids = (
        queries.compressed_embeddings(spark, input_dir).toArrow()["vec_id"].to_pylist()
    )
    assert sorted(encoded_ids) == [
        vec_id for vec_id, vector in zip(ids, vectors) if vector
    ]


@pytest.mark.parametrize("content", TABLE_CONTENTS)
def test_filter_audit_counts_every_document(spark, input_dir, content):
    write_tables(input_dir, *TABLE_CONTENTS[content])
    first_steps = (
        queries.filter_interactions(spark, input_dir).where("step = 1").collect()
    )
    assert [row.kept + row.removed for row in first_steps] == [
        len(TABLE_CONTENTS[content][0])
    ] * 120


@pytest.mark.parametrize("content", TABLE_CONTENTS)
def test_pipeline_keeps_only_uncontaminated_documents(spark, input_dir, content):
    ids, texts, _ = TABLE_CONTENTS[content]
    write_tables(input_dir, *TABLE_CONTENTS[content])
    output_ids = corpus_pipeline.run(spark, input_dir).toArrow()["doc_id"].to_pylist()
    assert sorted(output_ids) == [
        doc_id for doc_id, text in zip(ids, texts) if text is None
    ]
