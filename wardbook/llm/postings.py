"""Co-locate equal hashes, for operators that emit about one hash per word of the corpus.

One Spark row per hash would shuffle several times the size of the corpus. Instead, each row packs
all postings of one document chunk for one bucket into arrays. A first pass counts the hashes, so
that bucket size stays constant as the corpus grows, and detects hot keys, whose postings are then
salted across all buckets.

With very many buckets, each chunk would have very few postings per bucket. Postings are then
shuffled in two stages, first by bundle of buckets and then by bucket, to keep rows large in both.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, spark_partition_id

from wardbook.llm.arrays import iter_document_chunks, find_run_starts, splitmix64
from wardbook.llm.frames import BroadcastDataclass

PACKED_SCHEMA = "bucket long, n long, planes binary"
POSTINGS_PER_BUCKET = 1_000_000
MAX_HOT_KEYS = 2**18

# A chunk reports keys that occur at least this often. A key is hot once seen half as often overall.
_MIN_CHUNK_KEY_COUNT = 16
# Other keys are counted in a document sample of about this many postings in total, or this many per
# bucket in a large corpus, so that a key that would fill 2% of a bucket is reliably detected.
_SAMPLED_POSTINGS = 1_000_000
_SAMPLED_PER_BUCKET = 1_024
_MIN_POSTINGS_PER_ROW = 64
_PREFILTER_BITS = 22


class Postings(NamedTuple):
    """Unsigned hashes and the documents they occur in. `routes` is a second hash, for bucketing."""

    keys: np.ndarray
    routes: np.ndarray
    doc_ids: np.ndarray


@dataclass(frozen=True)
class PostingStats:
    """Bucket count, buckets per bundle, sorted hot keys and each one's smallest observed doc id."""

    buckets: int
    bundle: int
    hot_keys: np.ndarray
    hot_holders: np.ndarray

    def known_holders(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the hot keys in `keys`, and the doc id recorded for each."""
        key_indices, hot_key_indices = _lookup_sorted_keys(keys, self.hot_keys)
        return key_indices, self.hot_holders[hot_key_indices]

    def buckets_of(self, postings: Postings) -> np.ndarray:
        """Return the bucket of each posting.

        Equal keys share a bucket, except that a hot key is salted for doc ids above its recorded one.
        """
        routing_hashes = postings.routes.copy()
        hot_indices, min_doc_ids = self.known_holders(postings.keys)
        salted_indices = hot_indices[postings.doc_ids[hot_indices] > min_doc_ids]
        routing_hashes[salted_indices] ^= splitmix64(postings.doc_ids[salted_indices])
        return self._bucket(routing_hashes)

    def buckets_of_documents(self, doc_ids: np.ndarray) -> np.ndarray:
        """Return the bucket that collects all results for each document."""
        return self._bucket(splitmix64(doc_ids))

    def pack(self, buckets: np.ndarray, *columns: np.ndarray) -> pa.Table:
        """Pack posting columns into `PACKED_SCHEMA` rows, one per bucket or bundle.

        Each row stores byte planes (all first bytes, then all second bytes and so on), which lets
        shuffle compression remove the high bytes of ids and positions.
        """
        if self.bundle > 1:
            buckets, bundle_offsets = np.divmod(buckets, self.bundle)
            columns = (*columns, bundle_offsets.astype(np.uint16))
        order = np.argsort(buckets, kind="stable")
        column_bytes = (
            column[order].view(np.uint8).reshape(-1, column.itemsize)
            for column in columns
        )
        return _pack_byte_planes(
            buckets[order],
            np.stack([plane for column in column_bytes for plane in column.T]),
        )

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        buckets = (hashes >> 32) * np.uint64(self.buckets) >> 32
        return buckets.astype(np.min_scalar_type(self.buckets))


def collect_posting_stats(
    texts: DataFrame,
    extract_postings: Callable[[np.ndarray, pa.Array], Postings],
    postings_per_bucket: int,
) -> BroadcastDataclass[PostingStats]:
    """Count the postings of all (`doc_id`, `text`) rows, and find up to `MAX_HOT_KEYS` hot keys.

    A frequent key may be concentrated in a few chunks or spread thinly across all of them. Each
    chunk therefore reports exact counts for its frequent keys and weighted counts for the other
    keys in sampled documents, and Spark sums them. The statistics are broadcast. They are only used
    for load balancing and never affect results.
    """
    samples_per_document = _SAMPLED_POSTINGS / max(texts.count(), 1)
    min_rate = min(_SAMPLED_PER_BUCKET / postings_per_bucket, 1)

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for chunk in iter_document_chunks(batches):
            postings = extract_postings(*chunk)
            total += len(postings.keys)
            yield _summarize_chunk_keys(
                postings,
                _sample_weights(postings.doc_ids, samples_per_document, min_rate),
            )
        total_row = {"n": [total], "seen": [_MIN_CHUNK_KEY_COUNT], "holder": [0]}
        yield pa.record_batch({"key": pa.nulls(1, pa.int64()), **total_row})

    # The row holding the total has a null key and sorts first.
    top_keys = (
        texts.mapInArrow(count_keys, "key long, n long, seen long, holder long")
        .groupBy("key")
        .agg(
            F.sum("n").alias("n"),
            F.sum("seen").alias("seen"),
            F.min("holder").alias("holder"),
        )
        .where(2 * col("seen") >= _MIN_CHUNK_KEY_COUNT)
        .orderBy(isnotnull("key"), desc("n"), "key")
        .limit(1 + MAX_HOT_KEYS)
        .drop("seen")
        .toArrow()
    )
    n_buckets = sum(top_keys["n"][:1].to_pylist()) // postings_per_bucket + 1
    bundle_size = (
        1
        if n_buckets * _MIN_POSTINGS_PER_ROW <= postings_per_bucket
        else isqrt(n_buckets)
    )
    keys = top_keys["key"][1:].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    min_doc_ids = top_keys["holder"][1:].to_numpy()[order]
    return BroadcastDataclass(
        texts.sparkSession,
        PostingStats(n_buckets, bundle_size, keys[order], min_doc_ids),
    )


def min_doc_id_per_key(keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """For each posting, return the smallest document id among the postings with the same key."""
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    counts = np.diff(starts, append=len(keys))
    min_doc_ids = np.empty_like(doc_ids)
    min_doc_ids[order] = np.repeat(np.minimum.reduceat(doc_ids[order], starts), counts)
    return min_doc_ids


def unpack_postings(bucket: pa.Table, *dtypes: type) -> list[np.ndarray]:
    """Unpack one bucket's postings into the columns that were passed to `PostingStats.pack`."""
    end_offsets = np.cumsum([np.dtype(dtype).itemsize for dtype in dtypes])
    columns = np.split(_unpack_byte_planes(bucket), end_offsets[:-1])
    return [
        np.stack(list(planes), axis=1).view(dtype).ravel()
        for planes, dtype in zip(columns, dtypes)
    ]


def apply_per_bucket(
    packed: DataFrame,
    stats: PostingStats,
    func: Callable[[pa.Table], pa.Table],
    schema: str = PACKED_SCHEMA,
) -> DataFrame:
    """Shuffle packed rows, in two stages if they are bundled, and apply `func` to each bucket."""
    bundle_size = stats.bundle

    def split_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            planes = _unpack_byte_planes(batch)
            buckets = np.repeat(batch["bucket"].to_numpy() * bundle_size, batch["n"])
            buckets += np.stack(list(planes[-2:]), axis=1).view(np.uint16).ravel()
            order = np.argsort(buckets, kind="stable")
            yield from _pack_byte_planes(
                buckets[order], planes[:-2].take(order, axis=1)
            ).to_batches()

    if bundle_size > 1:
        salted = packed.withColumn("lane", spark_partition_id() % bundle_size)
        ordered = salted.repartition("bucket", "lane").sortWithinPartitions("bucket")
        packed = ordered.mapInArrow(split_bundles, PACKED_SCHEMA)
    return packed.groupBy("bucket").applyInArrow(func, schema)


def _sample_weights(
    doc_ids: np.ndarray, samples_per_document: float, min_rate: float
) -> np.ndarray:
    """Return each posting's inverse sampling rate, or 0 if its document is not sampled."""
    starts = find_run_starts(doc_ids)
    lengths = np.diff(starts, append=len(doc_ids))
    inverse_rates = (1 / np.clip(samples_per_document / lengths, min_rate, 1)).astype(
        np.uint32
    )
    return np.repeat(
        inverse_rates * (splitmix64(~doc_ids[starts]) % inverse_rates == 0), lengths
    )


def _summarize_chunk_keys(postings: Postings, weights: np.ndarray) -> pa.RecordBatch:
    """Return a chunk's frequent and sampled keys with estimated (`n`) and observed (`seen`) counts."""
    sorted_keys = np.sort(postings.keys)
    shifted_keys = sorted_keys[_MIN_CHUNK_KEY_COUNT - 1 :]
    frequent_keys = shifted_keys[shifted_keys == sorted_keys[: len(shifted_keys)]]
    keys = np.union1d(frequent_keys, postings.keys[weights > 0]).astype(np.uint64)
    posting_indices, key_indices = _lookup_sorted_keys(postings.keys, keys)
    exact, estimated, seen = (
        np.bincount(key_indices, bin_weights).astype(np.int64)
        for bin_weights in (
            None,
            weights[posting_indices],
            weights[posting_indices] > 0,
        )
    )
    min_doc_ids = np.full(len(keys), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, key_indices, postings.doc_ids[posting_indices])
    n, seen = np.where(exact >= _MIN_CHUNK_KEY_COUNT, exact, [estimated, seen])
    return pa.record_batch(
        {"key": keys.view(np.int64), "n": n, "seen": seen, "holder": min_doc_ids}
    )


def _pack_byte_planes(buckets: np.ndarray, planes: np.ndarray) -> pa.Table:
    starts = find_run_starts(buckets)
    payloads = [
        bucket_planes.copy().tobytes()
        for bucket_planes in np.split(planes, starts, axis=1)[1:]
    ]
    return pa.table(
        {
            "bucket": buckets[starts].astype(np.int64),
            "n": np.diff(starts, append=len(buckets)),
            "planes": pa.array(payloads, pa.binary()),
        }
    )


def _unpack_byte_planes(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    payloads = zip(rows["planes"].to_pylist(), rows["n"].to_pylist())
    return np.hstack(
        [np.frombuffer(payload, np.uint8).reshape(-1, n) for payload, n in payloads]
    )


def _lookup_sorted_keys(
    keys: np.ndarray, table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matching keys in `keys` and in the sorted `table`.

    A bitmap prefilter skips the binary search for most keys.
    """
    mask = 2**_PREFILTER_BITS - 1
    prefilter = np.zeros(mask + 1, bool)
    prefilter[table & mask] = True
    candidates = np.flatnonzero(prefilter[keys & mask])
    table_indices = np.minimum(np.searchsorted(table, keys[candidates]), len(table) - 1)
    is_match = table[table_indices] == keys[candidates]
    return candidates[is_match], table_indices[is_match]
