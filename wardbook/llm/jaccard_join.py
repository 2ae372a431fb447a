"""Find near-duplicate documents with an exact metric-space similarity join on word shingles."""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    lit,
    posexplode,
    sequence,
    sort_array,
    transform,
    xxhash64,
)

from wardbook.llm.arrays import (
    chunk_slices,
    iter_document_chunks,
    to_list_array,
    find_run_starts,
)
from wardbook.llm.frames import (
    end_phase,
    fingerprint,
    bitmap_prefilter,
    deduplicate_by_key,
)
from wardbook.llm.linking import group_exact_duplicates, resolve_link_components
from wardbook.llm.postings import (
    POSTINGS_PER_BUCKET,
    PACKED_SCHEMA,
    Postings,
    min_doc_id_per_key,
    apply_per_bucket,
    collect_posting_stats,
    unpack_postings,
)
from wardbook.llm.regions import MAX_TASK_WEIGHT, join_within_regions
from wardbook.llm.voronoi import VoronoiPartitioner
from wardbook.llm.words import shingle_sets
from wardbook.operators.relational import join_skewed_to_aggregate

SHINGLE_WORDS = 5
THRESHOLD = 0.8


def jaccard_join(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    bucket_postings: int = POSTINGS_PER_BUCKET,
    task_weight: int = MAX_TASK_WEIGHT,
) -> DataFrame:
    """Link all document pairs whose shingle sets have a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace and A-Z are lowercased. A `text` with fewer than
    `shingle_words` words forms one shingle; a null or blank text has none and is never linked.
    Shingles are compared by 64-bit hash. Returns one row per `doc_id`, with `n_shingles`,
    `component_id` (the smallest id in its connected component) and `n_links` (the number of
    directly linked documents).

    Exact duplicates are collapsed into one representative. Representatives are assigned to initial
    regions (`_select_initial_pivots`), which are partitioned into Voronoi cells and joined (see
    `regions` and `voronoi`). `bucket_postings` and `task_weight` limit the shingles per task in
    those two steps and do not affect results.

    Texts are never truncated. Rows with a null id are dropped, and for duplicate ids the greatest
    text is used. No other column is read, and empty input yields empty output.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    texts = deduplicate_by_key(
        documents.select(col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    )
    profiles = end_phase(
        _select_initial_pivots(texts, exact_threshold, shingle_words, bucket_postings)
    )
    candidate_regions = end_phase(_find_candidate_regions(profiles, threshold))
    candidates = end_phase(
        texts.where(bitmap_prefilter(candidate_regions, "doc_id"))
        .select(col("doc_id").alias("id"), _shingle_hashes(shingle_words))
        .withColumn("content", fingerprint("shingles"))
    )
    duplicate_groups = group_exact_duplicates(candidates)
    # A pair is evaluated only in its first shared region, so track earlier regions in `marks`.
    assignments = (
        candidate_regions.join(duplicate_groups, col("doc_id") == col("member"))
        .select("*", posexplode("regions").alias("earlier", "region"))
        .withColumn("marks", F.slice("regions", 1, col("earlier")))
    )
    member_shingles = candidates.select(col("id").alias("member"), "shingles")
    matches = join_within_regions(
        assignments, member_shingles, VoronoiPartitioner(exact_threshold), task_weight
    )
    components = resolve_link_components(candidates, duplicate_groups, matches)
    return (
        texts.select("doc_id")
        .join(profiles, "doc_id", "left")
        .join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        .select(
            "doc_id",
            coalesce("n_shingles", lit(0)).alias("n_shingles"),
            coalesce("component_id", "doc_id").alias("component_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
        )
    )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each `jaccard_join` component, unchanged.

    Rows with a null id or no words are kept. At most one row is kept per non-null id.
    """
    documents = deduplicate_by_key(documents)
    components = jaccard_join(documents, threshold, shingle_words)
    duplicates = end_phase(
        components.where(col("doc_id") != col("component_id")).select("doc_id")
    )
    maybe_duplicate = bitmap_prefilter(duplicates, "doc_id")
    same_id = documents["doc_id"] == duplicates["doc_id"]
    return documents.where(~maybe_duplicate).union(
        documents.where(maybe_duplicate).join(duplicates, same_id, "anti")
    )


def _select_initial_pivots(
    texts: DataFrame, threshold: Fraction, width: int, bucket_postings: int
) -> DataFrame:
    """Return `n_shingles` and the `pivots` of the initial regions for each non-blank document.

    Random pivots cannot partition a whole corpus: unrelated texts are all at distance 1 from them,
    and so fall in every window. The top level uses prefix filtering instead. A shingle's pivot is
    the first document that contains it, and shingles are sorted by descending pivot, which puts
    rare ones first. Two sets with similarity t share a shingle among the first n - ceil(t n) + 1 of
    each, so assigning each to the regions of its prefix guarantees a common region. Most documents
    are assigned only to their own.
    """
    build_postings = partial(_shingle_postings, width=width)
    get_stats = collect_posting_stats(texts, build_postings, bucket_postings)

    def bucket_by_shingle(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_document_chunks(batches):
            keys, _, doc_ids = postings = build_postings(*chunk)
            # Store the size of each shingle set on its first posting.
            starts = find_run_starts(doc_ids)
            sizes = np.zeros(len(keys), np.int32)
            sizes[starts] = np.diff(starts, append=len(keys))
            packed = get_stats().pack(
                get_stats().buckets_of(postings), keys, doc_ids, sizes
            )
            yield from packed.to_batches()

    def assign_pivots(bucket: pa.Table) -> pa.Table:
        keys, doc_ids, sizes = unpack_postings(bucket, np.uint32, np.int64, np.int32)
        pivots = min_doc_id_per_key(keys, doc_ids)
        hot, known_doc_ids = get_stats().known_holders(keys)
        # A hot shingle's known document may not be its first, so rank it below all typical ids.
        pivots[hot] = (known_doc_ids >> 2) - 3 * 2**61
        emit_mask = (pivots != doc_ids) | (sizes > 0)
        buckets = get_stats().buckets_of_documents(doc_ids[emit_mask])
        return get_stats().pack(
            buckets, doc_ids[emit_mask], pivots[emit_mask], sizes[emit_mask]
        )

    def compute_prefixes(bucket: pa.Table) -> pa.Table:
        doc_ids, pivots, sizes = unpack_postings(bucket, np.int64, np.int64, np.int32)
        order = np.argsort(doc_ids, kind="stable")
        starts = find_run_starts(doc_ids[order])
        doc_ids = doc_ids[order[starts]]
        sizes = np.add.reduceat(sizes[order], starts)
        prefixes = []
        for doc_id, size, emitted_pivots in zip(
            doc_ids, sizes.tolist(), np.split(pivots[order], starts[1:])
        ):
            all_pivots = np.append(
                emitted_pivots, np.full(size - len(emitted_pivots), doc_id)
            )
            min_overlap = -(-size * threshold.numerator // threshold.denominator)
            prefix = np.sort(all_pivots)[min_overlap - 1 :]
            prefixes.append(prefix[find_run_starts(prefix)])
        return pa.table({"doc_id": doc_ids, "n_shingles": sizes, "pivots": prefixes})

    pivot_postings = apply_per_bucket(
        texts.mapInArrow(bucket_by_shingle, PACKED_SCHEMA), get_stats(), assign_pivots
    )
    schema = "doc_id long, n_shingles long, pivots array<long>"
    return apply_per_bucket(pivot_postings, get_stats(), compute_prefixes, schema)


def _shingle_postings(doc_ids: np.ndarray, texts: pa.Array, width: int) -> Postings:
    shingles, offsets = shingle_sets(texts, width)
    # A 32-bit hash collision only makes shingles share a pivot, so no links are missed.
    hashes = shingles.view(np.uint64)
    return Postings(
        hashes.astype(np.uint32), hashes, np.repeat(doc_ids, np.diff(offsets))
    )


def _find_candidate_regions(profiles: DataFrame, threshold: float) -> DataFrame:
    """Return each document's `regions` that contain another document of compatible size."""
    # The threshold bounds the size ratio of linked sets, so their size classes differ by at most 1.
    size_class = floor(F.log("n_shingles") / (0.001 - log(threshold)))
    assignments = profiles.select(
        "doc_id",
        "n_shingles",
        size_class.alias("size_class"),
        explode("pivots").alias("pivot"),
    )
    adjacent_classes = explode(sequence(col("size_class") - 1, col("size_class") + 1))
    shared_keys = (
        assignments.select("pivot", adjacent_classes.alias("size_class"))
        .groupBy("pivot", "size_class")
        .count()
        .where(col("count") > 1)
    )
    sorted_pivots = sort_array(collect_list("pivot"))
    regions = transform(sorted_pivots, lambda pivot: xxhash64(lit("pivot"), pivot))
    candidates = join_skewed_to_aggregate(
        assignments, shared_keys, ["pivot", "size_class"], "semi"
    )
    return candidates.groupBy("doc_id", "n_shingles").agg(regions.alias("regions"))


def _shingle_hashes(width: int) -> Column:
    def hash_shingles(texts: pa.Array) -> pa.Array:
        chunks = chunk_slices(texts)
        return pa.concat_arrays(
            [to_list_array(*shingle_sets(texts[rows], width)) for rows in chunks]
        )

    return arrow_udf(hash_shingles, "array<long>")("text").alias("shingles")
