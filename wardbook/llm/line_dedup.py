"""Remove lines repeated across many documents, using sorted line hashes and keep bitmaps."""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    inline,
    isnull,
    lit,
    octet_length,
    replace,
    struct,
    when,
    zeroifnull,
)

from wardbook.llm.arrays import (
    iter_document_chunks,
    find_run_starts,
    unnest_indices,
    encode_utf8,
)
from wardbook.llm.frames import end_phase, join_sparse, deduplicate_by_key
from wardbook.sources.scratch import materialize

_LINE_SCHEMA = "high long, low long, doc_id long, position int"


@dataclass(frozen=True)
class LineDedupRule:
    """Line deduplication settings. A line's *key* is the line trimmed and ASCII-lowercased.

    A key with at least `min_chars` code points that appears in at least `min_documents` documents
    is kept in only one of them: the one with the largest id if `latest_keeps`, otherwise the
    smallest. That document keeps every occurrence, or only the first if `once` is set.
    """

    min_chars: int = 20
    min_documents: int = 3
    latest_keeps: bool = True
    once: bool = False

    def __post_init__(self) -> None:
        if self.min_documents < 1:
            raise ValueError("A line is in at least one document")


def drop_repeated_lines(
    documents: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Filter each `text` by its `build_keep_bitmaps` bitmap, and add `n_lines` and `n_dropped`.

    Lines are split on \\n, and retained lines are unchanged. A null or empty text counts as one
    empty line and is returned as is. A text that loses every line becomes empty. Long texts are
    never truncated. Rows with a null `doc_id` are left unchanged and excluded from duplicate
    counts. Rows are deduplicated by id, keeping one with the greatest text. Other columns pass
    through, unless an added column overwrites them. Empty input produces empty output.
    """
    documents = deduplicate_by_key(documents)
    rows = documents.select(col("doc_id").cast("long"), struct("*").alias("row"))
    text = col("row.text")
    bitmap = col("keep_bitmap")
    newline_count = octet_length(text) - octet_length(replace(text, lit("\n")))
    row = (
        col("row")
        .withField("text", coalesce(filter_lines_by_bitmap(text, bitmap), text))
        .withField("n_lines", zeroifnull(newline_count).cast("long") + 1)
        .withField("n_dropped", zeroifnull("n_dropped"))
    )
    with_bitmaps = join_sparse(rows, build_keep_bitmaps(documents, rule), "doc_id")
    return with_bitmaps.select(inline(array(row)))


def build_keep_bitmaps(
    documents: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Return `doc_id`, `n_dropped` and `keep_bitmap` for each document with lines to drop.

    Each bitmap is zlib-compressed and has a set bit for every retained line. It may end after the
    last dropped line. Ids must be unique, and keys are compared by their 128-bit hashes.

    Only hashes are shuffled. They are range-partitioned and sorted by hash, document and position,
    so the document that keeps a key is scanned first, and a hot key spans many partitions. A second
    pass resolves the few lines left undecided at partition boundaries.
    """
    texts = documents.select(col("doc_id").cast("long"), "text").dropna()
    # Range partitioning samples its input, so materialize the hashes to avoid rereading the texts.
    lines = materialize(
        texts.mapInArrow(partial(_hash_lines, rule.min_chars), _LINE_SCHEMA)
    )
    sort_cols = [
        "high",
        "low",
        desc("doc_id") if rule.latest_keeps else asc("doc_id"),
        "position",
    ]

    def scan_partitions(partitioned: DataFrame, whole_keys: bool) -> DataFrame:
        scan = partial(_scan_sorted_lines, rule, whole_keys)
        return partitioned.sortWithinPartitions(sort_cols).mapInArrow(
            scan, _LINE_SCHEMA
        )

    first_pass = end_phase(
        scan_partitions(lines.repartitionByRange(*sort_cols), whole_keys=False)
    )
    boundary_drops = scan_partitions(
        first_pass.dropna().repartition("high", "low"), whole_keys=True
    )
    dropped = first_pass.where(isnull("high")).union(boundary_drops)
    return end_phase(
        dropped.groupBy("doc_id").agg(
            count("*").alias("n_dropped"),
            arrow_udf(_encode_bitmaps, "binary")(collect_list("position")).alias(
                "keep_bitmap"
            ),
        )
    )


def filter_lines_by_bitmap(text: Column, keep_bitmap: Column) -> Column:
    """Return the lines selected by the bitmap, joined by \\n, or null if the bitmap is null."""

    def filter_batch(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
        pairs = zip(encode_utf8(texts), bitmaps.to_pylist())
        filtered = [bitmap and _apply_bitmap(text, bitmap) for text, bitmap in pairs]
        return pa.array(filtered, pa.binary()).view(pa.string())

    return arrow_udf(filter_batch, "string")(
        when(keep_bitmap.isNotNull(), text), keep_bitmap
    )


def _hash_lines(
    min_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for doc_ids, texts in iter_document_chunks(batches):
        lines = pc.split_pattern(texts, "\n")
        doc_index, position = unnest_indices(lines.value_lengths().to_numpy())
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
        eligible = pc.utf8_length(keys).to_numpy() >= min_chars
        digests = (
            blake2b(key, digest_size=16).digest()
            for key in encode_utf8(keys.filter(eligible))
        )
        high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
        locations = {
            "doc_id": doc_ids[doc_index[eligible]],
            "position": position[eligible].astype(np.int32),
        }
        yield pa.record_batch({"high": high, "low": low, **locations})


def _scan_sorted_lines(
    rule: LineDedupRule, whole_keys: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Scan sorted lines, yielding those to drop (with a null hash) and those still undecided.

    If a key may continue in another batch or partition, the lines from its first `min_documents`
    documents are deferred. They are enough to resolve the key, since lines from any further
    document are always dropped.
    """
    pending, first_key = None, None
    for batch in batches:
        lines = (
            batch if pending is None else _extend_pending_lines(pending, batch, batches)
        )
        first_key = first_key or _key_at(lines, 0)
        should_drop, in_first_docs = _classify_lines(lines, rule)
        is_pending = in_first_docs & _has_key(lines, _key_at(lines, -1))
        at_boundary = (
            in_first_docs & ~is_pending & _has_key(lines, first_key) & (not whole_keys)
        )
        yield lines.filter(at_boundary)
        yield _nullify_hashes(lines.filter(should_drop & ~is_pending & ~at_boundary))
        pending = lines.filter(is_pending)
    if pending is not None:
        yield (
            _nullify_hashes(pending.filter(_classify_lines(pending, rule)[0]))
            if whole_keys
            else pending
        )


def _extend_pending_lines(
    pending: pa.RecordBatch,
    batch: pa.RecordBatch,
    remaining_batches: Iterator[pa.RecordBatch],
) -> pa.RecordBatch:
    """Append at least as many new lines as are pending, so reclassifying takes linear time."""
    buffered = [pending, batch]
    rows_needed = len(pending) - len(batch)
    while rows_needed > 0 and (batch := next(remaining_batches, None)) is not None:
        buffered.append(batch)
        rows_needed -= len(batch)
    return pa.concat_batches(buffered)


def _classify_lines(
    lines: pa.RecordBatch, rule: LineDedupRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of lines to drop (assuming complete keys) and lines in a key's first documents."""
    high, low, doc_ids = (lines[name].to_numpy() for name in ("high", "low", "doc_id"))
    is_new_key = np.zeros(len(lines), bool)
    is_new_key[find_run_starts(high)] = is_new_key[find_run_starts(low)] = True
    is_new_doc = is_new_key.copy()
    is_new_doc[find_run_starts(doc_ids)] = True
    key_index = np.cumsum(is_new_key) - 1
    doc_index = np.cumsum(is_new_doc)
    starts = np.flatnonzero(is_new_key)
    rank = doc_index - doc_index[starts][key_index]
    is_common = np.maximum.reduceat(rank, starts)[key_index] + 1 >= rule.min_documents
    return (
        is_common & (~is_new_key if rule.once else rank > 0),
        rank < rule.min_documents,
    )


def _key_at(lines: pa.RecordBatch, row: int) -> tuple[int, int]:
    return lines["high"][row].as_py(), lines["low"][row].as_py()


def _has_key(lines: pa.RecordBatch, key: tuple[int, int]) -> np.ndarray:
    return (lines["high"].to_numpy() == key[0]) & (lines["low"].to_numpy() == key[1])


def _nullify_hashes(lines: pa.RecordBatch) -> pa.RecordBatch:
    nulls = pa.nulls(len(lines), pa.int64())
    return pa.record_batch(
        [nulls, nulls, lines["doc_id"], lines["position"]], schema=lines.schema
    )


def _encode_bitmaps(dropped: pa.Array) -> pa.Array:
    def encode_bitmap(positions: list[int]) -> bytes:
        bits = bytearray(b"\xff") * (max(positions) // 8 + 1)
        for position in positions:
            bits[position // 8] ^= 1 << position % 8
        return zlib.compress(bits)

    return pa.array(map(encode_bitmap, dropped.to_pylist()), pa.binary())


def _apply_bitmap(text: bytes, bitmap: bytes) -> bytes:
    lines = text.split(b"\n")
    bits = np.frombuffer(
        zlib.decompress(bitmap).ljust(len(lines) // 8 + 1, b"\xff"), np.uint8
    )
    return b"\n".join(compress(lines, np.unpackbits(bits, bitorder="little").tolist()))
