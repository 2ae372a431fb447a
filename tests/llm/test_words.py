import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import ascii_lower, split_words
from wardbook.llm.arrays import chunk_slices
from wardbook.llm.postings import (
    PostingStats,
    Postings,
    min_doc_id_per_key,
    unpack_postings,
)
from wardbook.llm.spans import merge_spans
from wardbook.llm.words import HASH_BASES, TokenizedTexts, rolling_hashes, shingle_sets

TEXTS = st.lists(
    st.none() | st.text("abAÉé\0 \n\t\u00a0", max_size=60), min_size=1, max_size=6
)
thorough_settings = settings(max_examples=200)


@thorough_settings
@given(TEXTS)
def test_tokens_match_reference_and_hash_without_collisions(texts):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()))
    expected = [split_words(text) for text in texts]
    all_words = [word for words in expected for word in words]
    assert tokenized.counts.tolist() == [len(words) for words in expected]
    assert tokenized.to_arrow().to_pylist() == [word.encode() for word in all_words]
    hashes = tokenized.hashes().tolist()
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


def test_word_hashes_avoid_known_polynomial_hash_collisions():
    thue_morse = "".join("ab"[i.bit_count() % 2] for i in range(2**14))
    swapped = thue_morse.translate(str.maketrans("ab", "ba"))
    words = [thue_morse, swapped, "12345678abcdefgh", "abcdefgh12345678", "a", "a\0"]
    assert len(set(TokenizedTexts(pa.array(words)).hashes())) == len(words)


def test_rolling_hash_equals_polynomial_hash_of_window():
    tokens = np.random.default_rng(0).integers(2**64, size=40, dtype=np.uint64)
    starts = np.arange(28)
    expected = [
        sum(
            int(token) * HASH_BASES[0] ** (12 - n)
            for n, token in enumerate(tokens[start : start + 13])
        )
        for start in starts
    ]
    assert rolling_hashes(tokens, starts, starts + 13).tolist() == [
        h % 2**64 for h in expected
    ]


@thorough_settings
@given(TEXTS)
def test_shingle_set_sizes_match_reference(texts):
    _, offsets = shingle_sets(pa.array(texts, pa.string()), 3)
    for text, size in zip(texts, np.diff(offsets)):
        words = split_words(ascii_lower(text))
        shingles = {
            tuple(words[start : start + 3]) for start in range(max(len(words) - 2, 1))
        } - {()}
        assert size == len(shingles)


@thorough_settings
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 30), st.integers(1, 6))))
def test_merged_spans_preserve_coverage_and_are_maximal(intervals):
    rows, starts, lengths = np.array(intervals, np.int64).reshape(-1, 3).T
    for row, spans in enumerate(
        merge_spans(rows, starts, starts + lengths, 4).to_pylist()
    ):
        covered = {
            start + n
            for span_row, start, length in intervals
            if span_row == row
            for n in range(length)
        }
        assert [
            position for span in spans for position in range(*span.values())
        ] == sorted(covered)
        assert all(span["stop"] not in covered for span in spans)


def test_chunks_cover_each_text_once_without_splitting():
    texts = pa.array(["a" * 4, None, "b" * 30, "", "c" * 3])
    assert chunk_slices(texts, 10) == [slice(0, 3), slice(3, 5)]


def test_packed_columns_round_trip_grouped_by_bucket():
    values = np.array([-(2**63), 5, -1, 2**40, 7])
    stats = PostingStats(10, 1, values[:0], values[:0])
    packed = stats.pack(np.array([2, 0, 2, 0, 9]), values, np.arange(5, dtype=np.int32))
    assert packed["bucket"].to_pylist() == [0, 2, 9]
    unpacked = [
        column.tolist() for column in unpack_postings(packed, np.int64, np.int32)
    ]
    assert unpacked == [[5, 2**40, -(2**63), -1, 7], [1, 3, 0, 2, 4]]
    assert len(stats.pack(values[:0], values[:0])) == 0


def test_hot_key_is_salted_only_after_its_known_doc_id():
    doc_ids = np.arange(10_000)
    key = np.full(10_000, 2**63 + 5, np.uint64)
    buckets = PostingStats(20, 1, key[:1], np.array([7])).buckets_of(
        Postings(key, key, doc_ids)
    )
    assert np.bincount(buckets).max() < 600 and len(set(buckets[:8])) == 1
    assert min_doc_id_per_key(
        np.array([4, 3, 4, 3]), np.array([9, 2, 1, 8])
    ).tolist() == [1, 2, 1, 2]
