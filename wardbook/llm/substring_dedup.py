"""Remove passages that occur in an earlier document, using Rabin-Karp hashes of word windows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, when

from wardbook.llm.arrays import chunk_slices, iter_document_chunks, unnest_indices
from wardbook.llm.frames import end_phase, deduplicate_by_key
from wardbook.llm.postings import (
    POSTINGS_PER_BUCKET,
    PACKED_SCHEMA,
    Postings,
    min_doc_id_per_key,
    apply_per_bucket,
    collect_posting_stats,
    unpack_postings,
)
from wardbook.llm.spans import SPANS_TYPE, remove_spans, merge_spans
from wardbook.llm.words import HASH_BASES, TokenizedTexts, rolling_hashes

WINDOW_WORDS = 13


def remove_repeated_passages(
    documents: DataFrame,
    window_words: int = WINDOW_WORDS,
    postings_per_bucket: int = POSTINGS_PER_BUCKET,
) -> DataFrame:
    """Remove the spans found by `find_repeated_spans` from `text` and add them as `removed_spans`.

    The remaining text keeps its spacing and line breaks, and long texts are never truncated. Null
    texts, texts shorter than a window and rows with a null `doc_id` are unchanged. Rows with a null
    `doc_id` also never cause removals from other rows. Rows sharing an id are deduplicated to one
    with the greatest text. Other columns pass through, and an existing `removed_spans` column is
    replaced. Empty input produces empty output.
    """
    documents = deduplicate_by_key(documents)
    repeated_spans = find_repeated_spans(documents, window_words, postings_per_bucket)
    spans = col("found.spans")
    cleaned_text = _remove_spans_from_text(
        when(spans.isNotNull(), col("given.text")), spans
    )
    return (
        documents.alias("given")
        .join(
            repeated_spans.alias("found"),
            col("given.doc_id") == col("found.doc_id"),
            "left",
        )
        .withColumns(
            {
                "text": coalesce(cleaned_text, "given.text"),
                "removed_spans": coalesce(spans, array().cast(SPANS_TYPE)),
            }
        )
        .drop(col("found.doc_id"), spans)
    )


def find_repeated_spans(
    documents: DataFrame,
    window_words: int = WINDOW_WORDS,
    postings_per_bucket: int = POSTINGS_PER_BUCKET,
) -> DataFrame:
    """Return the `doc_id` and merged word `spans` of each document that repeats earlier text.

    Words are split on ASCII whitespace and compared without normalization. A window of
    `window_words` words is repeated if it also occurs in a document with a smaller id. Ids must be
    unique.

    Windows are hash-partitioned into buckets of about `postings_per_bucket` each. Within a bucket,
    each occurrence is compared with the smallest document id for its hash, and later occurrences
    are regrouped by document. Two windows are treated as equal if they have the same 64-bit hash
    and the same bucket, which is derived from a second hash. The probability of removing a given
    window by mistake is therefore below 10**-13 regardless of corpus size.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    texts = documents.select(col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    get_stats = collect_posting_stats(
        texts,
        lambda ids, chunk: _window_postings(ids, chunk, window_words)[0],
        postings_per_bucket,
    )

    def partition_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_document_chunks(batches):
            windows, positions = _window_postings(*chunk, window_words)
            buckets = get_stats().buckets_of(windows)
            yield from get_stats().pack(
                buckets, windows.keys, windows.doc_ids, positions
            ).to_batches()

    def find_repeats(bucket: pa.Table) -> pa.Table:
        keys, doc_ids, positions = unpack_postings(
            bucket, np.uint64, np.int64, np.int32
        )
        is_repeated = min_doc_id_per_key(keys, doc_ids) < doc_ids
        hot_rows, known_doc_ids = get_stats().known_holders(keys)
        is_repeated[hot_rows] |= known_doc_ids < doc_ids[hot_rows]
        doc_ids = doc_ids[is_repeated]
        positions = positions[is_repeated]
        return get_stats().pack(
            get_stats().buckets_of_documents(doc_ids), doc_ids, positions
        )

    def merge_windows(bucket: pa.Table) -> pa.Table:
        doc_ids, positions = unpack_postings(bucket, np.int64, np.int32)
        doc_ids, row_indices = np.unique(doc_ids, return_inverse=True)
        spans = merge_spans(
            row_indices, positions, positions + window_words, len(doc_ids)
        )
        return pa.table({"doc_id": doc_ids, "spans": spans})

    repeats = apply_per_bucket(
        texts.mapInArrow(partition_windows, PACKED_SCHEMA), get_stats(), find_repeats
    )
    return end_phase(
        apply_per_bucket(
            repeats, get_stats(), merge_windows, f"doc_id long, spans {SPANS_TYPE}"
        )
    )


def _window_postings(
    doc_ids: np.ndarray, texts: pa.Array, width: int
) -> tuple[Postings, np.ndarray]:
    """Return a posting for every window, and each window's starting word position in its text."""
    words = TokenizedTexts(texts)
    word_hashes = words.hashes()
    text_indices, positions = unnest_indices(np.maximum(words.counts - width + 1, 0))
    starts = words.offsets[text_indices] + positions
    keys, partition_hashes = (
        rolling_hashes(word_hashes, starts, starts + width, base) for base in HASH_BASES
    )
    return Postings(keys, partition_hashes, doc_ids[text_indices]), positions.astype(
        np.int32
    )


def _remove_spans_from_text(text: Column, spans: Column) -> Column:
    def remove_batch_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        chunks = chunk_slices(texts)
        return pa.concat_arrays(
            [remove_spans(TokenizedTexts(texts[rows]), spans[rows]) for rows in chunks]
        )

    return arrow_udf(remove_batch_spans, "string")(text, spans)
