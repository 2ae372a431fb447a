"""Audit the overlap between corpus filters, and what each removes under every filter ordering.

Documents are aggregated once into counts per *mask*, a bitmask of the filters they fail. Every
metric for every ordering is a sum of those counts, so the corpus never has to be filtered.
"""

from collections.abc import Mapping, Sequence
from itertools import permutations
from math import factorial
from string import ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    instr,
    lit,
    sequence,
    split,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from wardbook.llm.arrays import encode_utf8
from wardbook.llm.counting_bloom import COUNTERS_PER_HASH, CountingBloom
from wardbook.llm.frames import end_phase, source_file_hash, prefilter_rows
from wardbook.operators.relational import join_skewed_to_aggregate

MAX_FILTERS = 7

_UPPERCASE_BYTES = ascii_uppercase.encode()


def heuristic_filters(
    min_words: int = 50,
    min_distinct_percent: int = 65,
    max_uppercase_percent: int = 5,
    symbols: str = "#$%&*|",
) -> dict[str, Column]:
    """Return the failure conditions of four heuristic filters on the `text` column.

    A text fails for (A) too few words, (B) too low a share of distinct words, (C) too high a share
    of uppercase letters or (D) containing any of `symbols`.

    Words are split on ASCII whitespace and are case-sensitive. The uppercase share counts A to Z
    out of all code points. A null text is treated as empty.
    """

    def compute_text_stats(texts: pa.Array) -> pa.Array:
        counts = []
        for text in encode_utf8(texts):
            words, decoded = text.split(), text.decode(errors="replace")
            num_upper = len(text) - len(text.translate(None, _UPPERCASE_BYTES))
            num_symbols = sum(symbol in decoded for symbol in symbols)
            counts.append(
                [len(words), len(set(words)), len(decoded), num_upper, num_symbols]
            )
        return pa.array(counts, pa.list_(pa.int64()))

    stats = arrow_udf(compute_text_stats, "array<long>")("text")
    num_words, num_distinct, num_chars, num_upper, num_symbols = (
        stats[i] for i in range(5)
    )
    return {
        "A": num_words < min_words,
        "B": 100 * num_distinct < min_distinct_percent * num_words,
        "C": 100 * num_upper > max_uppercase_percent * num_chars,
        "D": num_symbols > 0,
    }


def audit_filters(
    documents: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, Column],
    dedup_filter: str = "E",
) -> DataFrame:
    """Compare all orderings of `filters` plus an exact deduplication filter named `dedup_filter`.

    Each filter name is a single character. See `compare_filter_orders` for the output columns and
    `count_failures` for edge cases.
    """
    names = [*filters, dedup_filter]
    _validate_filter_names(names)
    return compare_filter_orders(
        count_failures(documents, labels, list(filters.values())), names
    )


def count_failures(
    documents: DataFrame,
    labels: DataFrame,
    fail_conditions: Sequence[Column],
    counters_per_text: float = COUNTERS_PER_HASH,
) -> DataFrame:
    """Count total, `good` and `toxic` documents per `part` and `mask`.

    Bit i of the mask is set if the document meets `fail_conditions[i]`. The next bit marks a
    duplicate: a row with a smaller `doc_id` anywhere in the table has the same `text`. `part` is
    the document's `source`.

    A counting Bloom filter sized by `counters_per_text` rules out nearly all unique texts. Only the
    remaining candidates are shuffled, each text at most once per task, and they are compared in
    full. The counts are therefore exact regardless of filter size or hash collisions.

    A null text or source is treated as empty, a null condition passes, and texts are never
    truncated. Every row is counted, and rows that share an id are not duplicates of each other.
    Rows with a null id are excluded from duplicate detection. A document is good if any of its
    `labels` has `quality` 1, and toxic if any has `toxic` 1. Other columns are read only by the
    conditions. Either table may be empty.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        bool_or(col("quality") == 1).alias("good"),
        bool_or(col("toxic") == 1).alias("toxic"),
    )
    profiles = end_phase(
        join_skewed_to_aggregate(
            _build_profiles(documents, fail_conditions), doc_labels, ["doc_id"], "left"
        )
    )
    duplicates = _find_duplicate_profiles(documents, profiles, counters_per_text)

    # Counts are additive, so emit -1 for each duplicate's old mask and +1 for its new one. This
    # avoids joining the duplicates back to all documents.
    deltas = duplicates.withColumn("sign", explode(lit([-1, 1]))).withColumn(
        "mask",
        col("mask") + when(col("sign") > 0, 1 << len(fail_conditions)).otherwise(0),
    )
    return end_phase(
        profiles.withColumn("sign", lit(1))
        .unionByName(deltas)
        .groupBy("part", "mask")
        .agg(
            F.sum("sign").alias("documents"),
            *(
                _sum_where(col(label), "sign").alias(label)
                for label in ("good", "toxic")
            ),
        )
        .where(col("documents") > 0)
    )


def compute_failure_masks(
    documents: DataFrame,
    fail_conditions: Sequence[Column],
    counters_per_text: float = COUNTERS_PER_HASH,
) -> DataFrame:
    """Return each row's `doc_id`, `part` and `mask`, to inspect or drop the rows behind a count.

    Masks and edge cases are as in `count_failures`. A row with mask 0 passes every filter.
    """
    profiles = end_phase(_build_profiles(documents, fail_conditions))
    join_keys = ["doc_id", "hash"]
    duplicates = (
        _find_duplicate_profiles(documents, profiles, counters_per_text)
        .select(*join_keys)
        .distinct()
    )
    flags = duplicates.withColumn("flag", lit(1 << len(fail_conditions)))
    mask = col("mask") + zeroifnull("flag")
    return join_skewed_to_aggregate(profiles, flags, join_keys, "left").select(
        "doc_id", "part", mask.alias("mask")
    )


def compare_filter_orders(counts: DataFrame, names: Sequence[str]) -> DataFrame:
    """Expand `count_failures` output into one row per `part`, `filter_order` and 1-based `step`.

    `names` has one character per mask bit. Each metric is a document count, zeros included:

    - `kept`: remain after this step.
    - `removed`: are removed by this step.
    - `good_lost`, `toxic_lost`: are removed by this step and labelled good or toxic.
    - `redundant`: fail this step's filter but were removed by an earlier step.
    - `unique_fails`: fail this step's filter and no other.
    - `shapley`: are removed by this step's filter, summed over all orderings.
    """
    _validate_filter_names(names)
    mask = col("mask")
    order = col("filter_order")
    step = col("step")
    name_to_bit = create_map(
        *(lit(x) for bit, name in enumerate(names) for x in (name, 1 << bit))
    )
    earlier_mask = sum(
        when(instr(order, name) < step, 1 << bit).otherwise(0)
        for bit, name in enumerate(names)
    )
    orders = split(lit(" ".join(map("".join, permutations(names)))), " ")
    # Among the filters a document fails, each comes first in the same number of orderings.
    shapley_weight = expr(f"{factorial(len(names))} div greatest(bit_count(mask), 1)")
    steps = (
        counts.repartition("part")
        .withColumn("credit", col("documents") * shapley_weight)
        .withColumn("filter_order", explode(orders))
        .withColumn("step", explode(sequence(lit(1), lit(len(names)))))
        .withColumns(
            {"own": name_to_bit[substring(order, step, 1)], "earlier": earlier_mask}
        )
    )
    fails = mask.bitwiseAND(col("own")) > 0
    passed_earlier = mask.bitwiseAND(col("earlier")) == 0
    return steps.groupBy("part", "filter_order", "step").agg(
        _sum_where(passed_earlier & ~fails).alias("kept"),
        _sum_where(passed_earlier & fails).alias("removed"),
        _sum_where(~passed_earlier & fails).alias("redundant"),
        _sum_where(mask == col("own")).alias("unique_fails"),
        _sum_where(passed_earlier & fails, "good").alias("good_lost"),
        _sum_where(passed_earlier & fails, "toxic").alias("toxic_lost"),
        _sum_where(fails, "credit").alias("shapley"),
    )


def _text_or_empty() -> Column:
    return coalesce("text", lit(""))


def _identity_columns(documents: DataFrame) -> list[Column]:
    return [
        col("doc_id"),
        xxhash64(_text_or_empty()).alias("hash"),
        source_file_hash(documents),
    ]


def _build_profiles(
    documents: DataFrame, fail_conditions: Sequence[Column]
) -> DataFrame:
    """Project each row to its identity columns, `part` and failure `mask`, dropping the text."""
    bits = (
        when(failed, 1 << bit).otherwise(0)
        for bit, failed in enumerate(fail_conditions)
    )
    part = coalesce(col("source").cast("string"), lit("")).alias("part")
    return documents.select(
        *_identity_columns(documents), part, sum(bits, lit(0)).alias("mask")
    )


def _find_duplicate_profiles(
    documents: DataFrame, profiles: DataFrame, counters_per_text: float
) -> DataFrame:
    """Return the profiles of rows whose text also appears under a smaller `doc_id`."""
    candidates = end_phase(
        CountingBloom.of(profiles, counters_per_text).possible_repeats(profiles)
    )
    originals = (
        prefilter_rows(
            documents.select(
                *_identity_columns(documents), _text_or_empty().alias("text")
            ),
            candidates,
            "hash",
        )
        .groupBy("hash", "text")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    return candidates.dropna(subset="doc_id").join(
        originals, ["hash", "doc_id"], "anti"
    )


def _validate_filter_names(names: Sequence[str]) -> None:
    valid_names = {name for name in names if len(name) == 1 and name.isalnum()}
    if not 0 < len(valid_names) == len(names) <= MAX_FILTERS:
        raise ValueError(
            f"Up to {MAX_FILTERS} filters must each have a letter or digit of its own"
        )


def _sum_where(condition: Column, value_col: str = "documents") -> Column:
    return F.sum(when(condition, col(value_col)).otherwise(0))
