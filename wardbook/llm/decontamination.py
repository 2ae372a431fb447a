"""Find and remove benchmark passages in training texts, with an FM-index per training shard."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    floor,
    inline,
    octet_length,
    size,
    sort_array,
    struct,
)

from wardbook.llm.arrays import (
    chunk_slices,
    to_list_array,
    find_run_starts,
    unnest_indices,
)
from wardbook.llm.fm_index import FmIndex
from wardbook.llm.frames import (
    BroadcastDataclass,
    fingerprint,
    with_exclusive_prefix_sum,
)
from wardbook.llm.spans import SPANS_TYPE, remove_spans, merge_spans
from wardbook.llm.words import NOT_ALPHANUMERIC, TokenizedTexts
from wardbook.operators.relational import union_all
from wardbook.sources.scratch import materialize

WINDOW_WORDS = 10
SHARD_BYTES = 2 * 2**20
BLOCK_BYTES = 4 * 2**20
# Maximum benchmark size per scan. A task needs about three times the broadcast size in memory.
SCAN_BYTES = 128 * 2**20

# Shard index symbols: 0 is the terminator, 1 is the document separator, and word IDs start at 2.
_BETWEEN_DOCUMENTS, _FIRST_WORD = 1, 2
_HITS_TYPE = (
    f"struct<n_words: long, spans: {SPANS_TYPE}, item_ids: array<string>, rest: string>"
)
_EMPTY_MATCHES = pa.schema({"row": pa.int64(), "item_id": pa.string()}).empty_table()


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
    scan_bytes: int = SCAN_BYTES,
) -> DataFrame:
    """Annotate each document with the spans of its `text` that match a benchmark `text`.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A phrase is an
    n-gram of `window_words` words from a benchmark item, or the whole item if it is shorter.
    Adds the following columns:

    - `n_words`: the number of words in the text,
    - `hit_spans`: the maximal word intervals covered by phrase matches,
    - `item_ids`: the distinct `item_id` values of the matched items, as sorted strings,
    - `clean_text`: the text with the matched words removed.

    Each task indexes its documents once, in shards of about `shard_bytes`, and queries each index
    with every benchmark block of about `block_bytes`. The corpus is scanned once, with no shuffle,
    if the benchmark fits in `scan_bytes`, the most that is broadcast at a time. Each additional
    batch of blocks requires another scan, whose hits are joined back to the documents.

    Each row is matched independently on its full text, regardless of length, so IDs may be null or
    duplicated. Null and empty texts have no words in either input. Items with a null ID are matched
    but omitted from `item_ids`. Other columns pass through, unless their names collide with the
    four output columns. Either input may be empty.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    documents_df, text = documents.alias("given"), col("given.text")
    spans, item_ids = array().cast(SPANS_TYPE), array().cast("array<string>")

    def broadcast_blocks(blocks: list[DataFrame]) -> list[BroadcastDataclass[_Phrases]]:
        phrase_blocks = (_Phrases.of(block.toArrow(), window_words) for block in blocks)
        return [
            BroadcastDataclass(documents.sparkSession, phrases)
            for phrases in phrase_blocks
        ]

    def scan_batch(blocks: list[DataFrame]) -> DataFrame:
        broadcasts = broadcast_blocks(blocks)
        hits_df = _find_contaminated_texts(
            documents_df, _search_benchmark(broadcasts, shard_bytes, text, spans)
        )
        for phrases in broadcasts:
            phrases.release()
        return hits_df

    blocks = _split_benchmark(benchmark, block_bytes)
    blocks_per_scan = max(scan_bytes // block_bytes, 1)
    final_batch, *extra_batches = (
        blocks[i : i + blocks_per_scan] for i in range(0, len(blocks), blocks_per_scan)
    )
    if extra_batches:
        earlier_hits_df = _merge_hits_by_text(
            union_all(map(scan_batch, extra_batches))
        ).alias("earlier")
        documents_df = documents_df.join(
            earlier_hits_df, fingerprint(text) == col("earlier.content"), "left"
        )
        spans, item_ids = coalesce("earlier.spans", spans), coalesce(
            "earlier.items", item_ids
        )
    hits = _search_benchmark(broadcast_blocks(final_batch), shard_bytes, text, spans)
    annotated_df = documents_df.withColumns(
        {
            "n_words": hits["n_words"],
            "hit_spans": hits["spans"],
            "item_ids": sort_array(array_union(hits["item_ids"], item_ids)),
            "clean_text": coalesce(hits["rest"], text),
        }
    )
    if extra_batches:
        return annotated_df.drop(
            *(col(f"earlier.{name}") for name in earlier_hits_df.columns)
        )
    return annotated_df


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows in which `decontaminate` finds no benchmark phrase, unchanged."""
    packed_df = documents.select("text", struct("*").alias("row"))
    annotated_df = decontaminate(packed_df, benchmark, window_words)
    return annotated_df.where(size("hit_spans") == 0).select("row.*")


@dataclass(frozen=True)
class _Phrases:
    """A block of benchmark items, with their IDs and `words` encoded as `vocabulary` indices.

    `by_length` maps each phrase length to the sorted start offsets of the distinct phrases in
    `words`, and to the indices of the items that contain each phrase.
    """

    item_ids: pa.Array
    vocabulary: pa.Array
    words: np.ndarray
    by_length: dict[int, tuple[np.ndarray, pa.ListArray]]

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> "_Phrases":
        words = TokenizedTexts(
            items["text"].combine_chunks(), NOT_ALPHANUMERIC, fold_case=True
        )
        encoded = words.to_arrow().dictionary_encode()
        item_idx, positions = unnest_indices(
            np.maximum(words.counts - window_words + 1, words.counts > 0)
        )
        starts = words.offsets[item_idx] + positions
        lengths = np.minimum(words.counts[item_idx], window_words)
        word_ids = encoded.indices.to_numpy()
        by_length = {}
        for length in np.unique(lengths).tolist():
            window_idx = np.flatnonzero(lengths == length)
            windows = _extract_windows(word_ids, starts[window_idx], length).view(
                f"V{word_ids.itemsize * length}"
            )
            _, first_idx, phrase_idx = np.unique(
                windows.ravel(), return_index=True, return_inverse=True
            )
            phrase_starts, phrase_items = _distinct_pairs(
                starts[window_idx[first_idx[phrase_idx]]], item_idx[window_idx]
            )
            run_starts = find_run_starts(phrase_starts)
            items_by_phrase = to_list_array(
                phrase_items.astype(np.int32), np.append(run_starts, len(phrase_starts))
            )
            by_length[length] = (
                phrase_starts[run_starts].astype(np.int32),
                items_by_phrase,
            )
        return cls(
            items["item_id"].combine_chunks(), encoded.dictionary, word_ids, by_length
        )


class _Shard:
    """A batch of tokenized texts with an FM-index over their words."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = TokenizedTexts(texts, NOT_ALPHANUMERIC, fold_case=True)
        encoded = self.words.to_arrow().dictionary_encode()
        offsets = self.words.offsets
        symbols = encoded.indices.to_numpy() + _FIRST_WORD
        self._index = FmIndex(np.insert(symbols, offsets[1:], _BETWEEN_DOCUMENTS))
        self._vocabulary = encoded.dictionary
        self._text_starts = offsets + np.arange(len(offsets))

    def hits(self, phrases: _Phrases) -> Iterator[tuple[list[np.ndarray], pa.Table]]:
        """Yield each hit's row, start and stop, and each row's matched items, per phrase length."""
        shard_word_ids = pc.index_in(phrases.vocabulary, self._vocabulary)
        symbols = (
            pc.add(shard_word_ids, _FIRST_WORD).fill_null(0).to_numpy()[phrases.words]
        )
        for length, (starts, items_by_phrase) in phrases.by_length.items():
            candidates = np.flatnonzero(self._anchor_occurs(symbols, starts, length))
            windows = _extract_windows(symbols, starts[candidates], length)
            in_vocabulary = windows.all(axis=1)
            query_idx, positions = self._index.find(windows[in_vocabulary])
            hit_rows = np.searchsorted(self._text_starts, positions, side="right") - 1
            hit_starts = positions - self._text_starts[hit_rows]
            row_idx, phrase_idx = _distinct_pairs(
                hit_rows, candidates[in_vocabulary][query_idx]
            )
            matched_items = items_by_phrase.take(phrase_idx)
            row_idx, item_idx = _distinct_pairs(
                row_idx.repeat(matched_items.value_lengths()), matched_items.flatten()
            )
            matches = pa.table(
                {"row": row_idx, "item_id": phrases.item_ids.take(item_idx)}
            )
            yield [hit_rows, hit_starts, hit_starts + length], matches

    def _anchor_occurs(
        self, symbols: np.ndarray, starts: np.ndarray, length: int
    ) -> np.ndarray:
        """Return a mask of the phrases whose anchor occurs in this shard.

        An anchor is a short n-gram shared by overlapping phrases. Prefiltering on anchors avoids
        most full-phrase searches.
        """
        width = max(2 * length // 5, 1)
        stride = length - width + 1
        anchors = -(-starts // stride) * stride
        run_starts = find_run_starts(anchors)
        windows = _extract_windows(symbols, anchors[run_starts], width)
        occurs = np.zeros(len(run_starts), bool)
        in_vocabulary_idx = np.flatnonzero(windows.all(axis=1))
        occurs[in_vocabulary_idx[self._index.search(windows[in_vocabulary_idx])[0]]] = (
            True
        )
        return occurs.repeat(np.diff(run_starts, append=len(starts)))


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split the items into one or more blocks, each exceeding `block_bytes` by at most one item."""
    items_df = benchmark.select(col("item_id").cast("string"), "text").dropna(
        subset="text"
    )
    item_bytes = octet_length(concat_ws(" ", "item_id", "text")) + 1
    total_bytes = items_df.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= block_bytes:
        return [items_df]
    offsets_df = materialize(
        with_exclusive_prefix_sum(
            items_df, "before", item_bytes, ["item_id", "text"], []
        )
    )
    block_id = floor(col("before") / block_bytes)
    return [
        offsets_df.where(block_id == i) for i in range(-(-total_bytes // block_bytes))
    ]


def _find_contaminated_texts(rows: DataFrame, hits: Column) -> DataFrame:
    """Materialize the hits for each distinct contaminated text, keyed by text fingerprint."""
    return materialize(
        rows.select(fingerprint("text").alias("content"), inline(array(hits)))
        .where(size("spans") > 0)
        .select("content", "spans", "item_ids")
        .dropDuplicates(["content"])
    )


def _merge_hits_by_text(hits_df: DataFrame) -> DataFrame:
    spans = flatten(collect_list("spans"))
    item_ids = flatten(collect_list("item_ids"))
    merged_df = hits_df.groupBy("content").agg(
        spans.alias("spans"), item_ids.alias("items")
    )
    return merged_df.hint("rebalance")


def _search_benchmark(
    blocks: list[BroadcastDataclass[_Phrases]],
    shard_bytes: int,
    text: Column,
    earlier_spans: Column,
) -> Column:
    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        phrase_blocks = [block() for block in blocks]
        shard_slices = chunk_slices(texts, shard_bytes)
        return pa.concat_arrays(
            [
                _search_shard(texts[rows], earlier[rows], phrase_blocks)
                for rows in shard_slices
            ]
        )

    return arrow_udf(search, _HITS_TYPE)(text, earlier_spans)


def _search_shard(
    texts: pa.Array, earlier: pa.ListArray, blocks: list[_Phrases]
) -> pa.StructArray:
    shard = _Shard(texts)
    earlier_intervals = [pc.list_parent_indices(earlier), *earlier.flatten().flatten()]
    intervals = [[column.to_numpy() for column in earlier_intervals]]
    match_tables = [_EMPTY_MATCHES]
    for phrases in blocks:
        for hit_intervals, matches in shard.hits(phrases):
            intervals.append(hit_intervals)
            match_tables.append(matches)
    spans = merge_spans(*np.concatenate(intervals, axis=1), len(texts))
    rows, item_ids = pa.concat_tables(match_tables).drop_null().sort_by("row").columns
    item_ids_by_row = to_list_array(
        item_ids.combine_chunks(), np.searchsorted(rows, np.arange(len(texts) + 1))
    )
    return pa.StructArray.from_arrays(
        [shard.words.counts, spans, item_ids_by_row, remove_spans(shard.words, spans)],
        ["n_words", "spans", "item_ids", "rest"],
    )


def _extract_windows(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    return words[starts[:, None] + np.arange(length)]


def _distinct_pairs(
    firsts: np.ndarray, seconds: np.ndarray | pa.Array
) -> tuple[np.ndarray, ...]:
    """Deduplicate and sort integer pairs. All values must be below 2**31."""
    return np.divmod(np.unique(firsts << 32 | np.asarray(seconds)), 2**32)
