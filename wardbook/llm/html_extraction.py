"""Extract the main text of web pages with a wrapper inferred from all pages of their host.

Inference runs on *outlines*, which are compact page summaries: the page's *layout* (its sequence of
block tokens), plus a checksum and a length for each text node.

Per-token arrays compress about 100x, so Spark would underestimate the size of their tables. Join
hints therefore prevent broadcasting them, and expensive stages prevent partition coalescing.
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from hashlib import blake2b
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    arrays_zip,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from wardbook.llm.arrays import encode_utf8
from wardbook.llm.articles import (
    KEEP,
    MIN_TEMPLATE_EVIDENCE,
    Binding,
    SlotStats,
    classify_text_tokens,
)
from wardbook.llm.frames import end_phase, materialize_and_clean_up
from wardbook.llm.html_tokens import TEXT, Page, Token, parse_page
from wardbook.llm.wrappers import Term, format_wrapper, infer_wrapper
from wardbook.operators.relational import join_skewed_to_aggregate, union_all

COHORT_BYTES = 2**19
# About 15,000 terms. Pages that need more share no template, so their wrappers are not merged.
MAX_WRAPPER_BYTES = 2**19

# Minimum average number of samples per cohort, so that every merge round reduces the sample count.
_MIN_FAN_IN = 4
# A slot holds constant rather than rotating text if one variant makes up at least this fraction of
# all occurrences of repeated variants.
_CONSTANT_TEXT_THRESHOLD = 0.9
_HOST_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)"
_OUTLINE_SCHEMA = (
    "layout binary, page long, tokens string, labels array<string>, "
    "checksum array<long>, chars array<int>, link_chars array<int>"
)
_ALIGNED_SCHEMA = (
    "host string, sample binary, wrapper binary, terms string, n_pages long, is_whole boolean, "
    "bindings array<struct<term: int, group: int, optional: boolean, repeats: boolean, "
    "is_slot: boolean>>"
)


def extract_main_text(
    pages: DataFrame,
    cohort_bytes: int = COHORT_BYTES,
    max_wrapper_bytes: int = MAX_WRAPPER_BYTES,
) -> DataFrame:
    """Return the `page_id`, `url` and main `text` extracted from each page's `html`.

    1. Align each host's distinct layouts into wrappers (see `wrappers`), about `cohort_bytes` per
       task. Merge the wrappers iteratively until the host has a single one, or several that each
       exceed `max_wrapper_bytes`.
    2. Bind every text node to its wrapper slot and compute slot statistics over all distinct pages.
       Each text variant counts once and lengths are log-scaled, so no page dominates its host.
    3. Use those statistics to select the article slots of each layout (see `articles`), and
       concatenate their texts in document order, separated by a space.

    Pages are scanned twice, once for outlines and once for texts, so that they are never
    materialized and the texts are shuffled only once. Pages are not truncated by depth or length.

    The only page of a host is its own wrapper. Pages without a url are grouped as one host. A null,
    empty or boilerplate-only page yields an empty text. Ties between article candidates go to the
    first. Each input row yields one output row, and duplicate pages count once in the statistics.
    No other column is read, and empty input yields empty output.
    """

    def parse_texts(hosts: pa.Array, html_docs: pa.Array) -> pa.Array:
        rows = [
            (layout, page_hash, page.texts)
            for layout, page_hash, _, page in _parse_pages(hosts, html_docs)
        ]
        return pa.array(rows, to_arrow_type(schema))

    schema = StructType.fromDDL("layout binary, page long, texts array<string>")
    masks = materialize_and_clean_up(
        lambda: _article_masks(
            _WrapperInference(pages, cohort_bytes, max_wrapper_bytes)
        )
    )
    parsed = pages.select(
        "page_id",
        "url",
        arrow_udf(parse_texts, schema)(_extract_host(), "html").alias("read"),
    )
    article_texts = F.filter("texts", lambda _, position: get("mask", position))
    return (
        parsed.select("page_id", "url", "read.*")
        .join(masks.hint("shuffle_hash"), ["layout", "page"], "left")
        .select("page_id", "url", array_join(article_texts, " ").alias("text"))
    )


def infer_wrappers(
    pages: DataFrame,
    cohort_bytes: int = COHORT_BYTES,
    max_wrapper_bytes: int = MAX_WRAPPER_BYTES,
) -> DataFrame:
    """Return each formatted `wrapper` with its `host` and distinct `n_pages`, for inspection."""

    def format_wrappers(wrappers: pa.Array, template_slot_ids: pa.Array) -> pa.Array:
        pairs = zip(wrappers.to_pylist(), template_slot_ids.to_pylist())
        return pa.array(
            [
                format_wrapper(_deserialize_terms(terms), set(slots or ()))
                for terms, slots in pairs
            ]
        )

    inference = _WrapperInference(pages, cohort_bytes, max_wrapper_bytes)
    template_slots = inference.slots.where(_is_template()).groupBy("wrapper")
    formatted = arrow_udf(format_wrappers, "string")("terms", "fixed").alias("wrapper")
    slots_per_wrapper = template_slots.agg(collect_list("slot").alias("fixed"))
    return inference.wrappers.join(slots_per_wrapper, "wrapper", "left").select(
        "host", "n_pages", formatted
    )


class _WrapperInference:
    """Intermediate DataFrames of wrapper inference across all hosts.

    - `outlines`: one row per distinct `page` of a host, with its `layout`.
    - `wrappers`: the `terms` of each `wrapper`.
    - `layouts`: each layout's `tokens` and their `bindings` in its `wrapper`.
    - `wordings`: the text variants of each `slot`, with a page count and one example `page`.
    - `slots`: per-slot statistics, as in `articles.SlotStats`.
    """

    def __init__(
        self, pages: DataFrame, cohort_bytes: int, max_wrapper_bytes: int
    ) -> None:
        self.outlines = end_phase(
            _build_outlines(pages).dropDuplicates(["layout", "page"])
        )
        layouts = end_phase(_distinct_layouts(self.outlines))
        self.wrappers, layout_bindings = _merge_layouts(
            layouts, cohort_bytes, max_wrapper_bytes
        )
        self.layouts = end_phase(
            layouts["layout", "tokens"].join(layout_bindings.hint("merge"), "layout")
        )
        self.wordings = end_phase(_slot_text_variants(self.outlines, self.layouts))
        self.slots = end_phase(_slot_statistics(self.wordings))


def _extract_host() -> Column:
    return lower(regexp_extract(coalesce("url", lit("")), _HOST_PATTERN, 1))


def _to_json(rows: Iterable[Sequence]) -> str:
    return json.dumps(rows, separators=(",", ":"))


def _deserialize_terms(serialized: str) -> list[Term]:
    return [Term(*fields) for fields in json.loads(serialized)]


def _digest(content: bytes) -> bytes:
    return blake2b(content, digest_size=16).digest()


def _parse_pages(
    hosts: pa.Array, html_docs: pa.Array
) -> Iterator[tuple[bytes, int, str, Page]]:
    """Yield the layout hash, content hash, serialized tokens and parsed `Page` of each page."""
    for host, html in zip(encode_utf8(hosts), encode_utf8(html_docs)):
        page = parse_page(html.decode(errors="replace"))
        tokens = _to_json(page.tokens)
        layout_hash = _digest(tokens.encode() + host)
        content_hash = _digest(
            layout_hash
            + "\n".join(page.texts).encode()
            + _to_json(page.link_chars).encode()
        )
        yield layout_hash, int.from_bytes(
            content_hash[:8], "little", signed=True
        ), tokens, page


def _build_outlines(pages: DataFrame) -> DataFrame:
    def parse_outlines(hosts: pa.Array, html_docs: pa.Array) -> pa.Array:
        rows = []
        for layout, page_hash, tokens, page in _parse_pages(hosts, html_docs):
            labels = sorted(
                {token.label for token in page.tokens if "." in token.label} | {"body"}
            )
            checksums = [crc32(text.encode()) for text in page.texts]
            lengths = map(len, page.texts)
            rows.append(
                (
                    layout,
                    page_hash,
                    tokens,
                    labels,
                    checksums,
                    [*lengths],
                    page.link_chars,
                )
            )
        return pa.array(rows, to_arrow_type(schema))

    schema = StructType.fromDDL(_OUTLINE_SCHEMA)
    outline = arrow_udf(parse_outlines, schema)("host", "html").alias("outline")
    pages_with_host = pages.select(_extract_host().alias("host"), "html")
    return pages_with_host.select("host", outline).select("host", "outline.*")


def _distinct_layouts(outlines: DataFrame) -> DataFrame:
    """Return distinct layouts, stripping classes and ids unique to a page of a multi-page host."""

    def strip_names(labels: set[str], tokens: str) -> str:
        if not labels or "body" in labels:
            return tokens
        tag_by_label = {label: label.partition(".")[0] for label in labels}
        return _to_json(
            [
                (depth, tag_by_label.get(label, label), level)
                for depth, label, level in json.loads(tokens)
            ]
        )

    def generalize_tokens(label_lists: pa.Array, tokens: pa.Array) -> pa.Array:
        pairs = zip(label_lists.to_pylist(), tokens.to_pylist())
        return pa.array(
            [
                strip_names(set(labels or ()), serialized)
                for labels, serialized in pairs
            ],
            pa.string(),
        )

    by_layout = outlines.groupBy("host", "layout", "tokens", "labels")
    layouts = by_layout.agg(count("*").alias("n_pages"))
    single_page_labels = (
        layouts.withColumn("label", explode("labels"))
        .groupBy("host", "label")
        .agg(F.sum("n_pages").alias("n_pages"), F.min("layout").alias("layout"))
        .where(col("n_pages") == 1)
        .groupBy("layout")
        .agg(collect_list("label").alias("lone"))
    )
    tokens = arrow_udf(generalize_tokens, "string")("lone", "tokens").alias("tokens")
    return layouts.join(single_page_labels, "layout", "left").select(
        "host", "layout", "n_pages", tokens
    )


def _merge_layouts(
    layouts: DataFrame, cohort_bytes: int, max_wrapper_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the final wrappers, and each `layout` with its `wrapper` and `bindings`."""
    samples = layouts.withColumnsRenamed({"layout": "sample", "tokens": "terms"})
    aligned = _align_cohorts(samples, cohort_bytes, are_layouts=True)
    layout_bindings = aligned.select(
        col("sample").alias("layout"), "wrapper", "bindings"
    )
    final_wrappers = []
    is_final = col("is_whole") | (octet_length("terms") > max_wrapper_bytes)
    while True:
        wrappers = aligned.dropna(subset="terms").drop("sample", "bindings")
        final_wrappers.append(wrappers.where(is_final))
        samples = wrappers.where(~is_final).withColumnRenamed("wrapper", "sample")
        if samples.isEmpty():
            return union_all(final_wrappers), layout_bindings
        aligned = _align_cohorts(samples, cohort_bytes, are_layouts=False)
        wrapper_mapping = aligned.select("sample", "wrapper", "bindings").toDF(
            "wrapper", "merged", "moves"
        )
        remapped = transform(
            "bindings", lambda binding: coalesce(get("moves", binding["term"]), binding)
        )
        layout_bindings = layout_bindings.join(
            wrapper_mapping.hint("merge"), "wrapper", "left"
        ).select(
            "layout",
            coalesce("merged", "wrapper").alias("wrapper"),
            remapped.alias("bindings"),
        )


def _align_cohorts(
    samples: DataFrame, cohort_bytes: int, are_layouts: bool
) -> DataFrame:
    """Infer one `wrapper` per cohort and return each `sample` with its `bindings` in that wrapper.

    One row per cohort also carries the wrapper's `terms` and an `is_whole` flag, which is true if
    the cohort is the only one for its host.
    """
    schema = to_arrow_schema(StructType.fromDDL(_ALIGNED_SCHEMA))

    def parse_terms(serialized: str) -> list[Term]:
        return (
            [Term(*token[:2]) for token in json.loads(serialized)]
            if are_layouts
            else _deserialize_terms(serialized)
        )

    def align_cohort(cohort: pa.Table) -> pa.Table:
        rows = cohort.sort_by(
            [("n_pages", "descending"), ("sample", "ascending")]
        ).to_pylist()
        terms, term_indices = infer_wrapper(parse_terms(row["terms"]) for row in rows)
        bindings = [
            Binding(i, *term[2:], term.label == TEXT) for i, term in enumerate(terms)
        ]
        wrapper = _digest(b"".join(row["sample"] for row in rows))
        aligned_rows = [
            {
                "sample": row["sample"],
                "wrapper": wrapper,
                "bindings": [bindings[i] for i in indices],
            }
            for row, indices in zip(rows, term_indices)
        ]
        aligned_rows[0] |= {
            "host": rows[0]["host"],
            "n_pages": sum(row["n_pages"] for row in rows),
        }
        aligned_rows[0] |= {
            "terms": _to_json(terms),
            "is_whole": rows[0]["cohorts"] == 1,
        }
        return pa.Table.from_pylist(aligned_rows, schema)

    target_cohorts = ceil(F.sum(octet_length("terms")) / cohort_bytes)
    n_cohorts = greatest(least(target_cohorts, floor(count("*") / _MIN_FAN_IN)), lit(1))
    hosts = samples.groupBy("host").agg(n_cohorts.alias("cohorts")).hint("merge")
    cohort = pmod(F.hash("sample"), "cohorts")
    assigned = join_skewed_to_aggregate(samples, hosts, ["host"], "inner").withColumn(
        "cohort", cohort
    )
    by_cohort = _repartition_by_keys(assigned, "host", "cohort").groupBy(
        "host", "cohort"
    )
    return end_phase(by_cohort.applyInArrow(align_cohort, _ALIGNED_SCHEMA))


def _repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _ordered_slot_ids() -> Column:
    return F.filter("bindings", lambda binding: binding["is_slot"])["term"]


def _slot_text_variants(outlines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Count the pages that share each text variant of a slot.

    A variant is all of a page's texts in that slot, identified by their count and summed metrics.
    """
    metrics = ["checksum", "chars", "link_chars"]
    layout_slots = layouts.select(
        "layout", "wrapper", _ordered_slot_ids().alias("slot")
    )
    return (
        outlines.join(layout_slots.hint("merge"), "layout")
        .select("wrapper", "page", inline(arrays_zip("slot", *metrics)))
        .groupBy("wrapper", "slot", "page")
        .agg(
            count("*").alias("n_texts"), *(F.sum(name).alias(name) for name in metrics)
        )
        .groupBy("wrapper", "slot", "n_texts", *metrics)
        .agg(count("*").alias("n_pages"), F.min("page").alias("page"))
    )


def _slot_statistics(variants: DataFrame) -> DataFrame:
    def deterministic_mean(value: Column) -> Column:
        # Sum in fixed point (thousandths) so that the result does not depend on row order.
        return F.sum(F.round(value * 1000).cast("long")) / count("*") / 1000

    chars = col("chars")
    n_repeated = F.sum(when(col("n_pages") > 1, col("n_pages")))
    return variants.groupBy("wrapper", "slot").agg(
        F.sum("n_pages").alias("n_pages"),
        count("*").alias("n_wordings"),
        exp(deterministic_mean(log(chars))).alias("page_chars"),
        exp(deterministic_mean(log(chars / col("n_texts")))).alias("text_chars"),
        deterministic_mean(col("link_chars") / chars).alias("link_share"),
        (F.max("n_pages") >= _CONSTANT_TEXT_THRESHOLD * n_repeated).alias(
            "has_constant"
        ),
    )


def _is_template() -> Column:
    return col("n_pages") >= MIN_TEMPLATE_EVIDENCE * col("n_wordings")


def _article_masks(inference: _WrapperInference) -> DataFrame:
    """Return a `mask` selecting the article texts of each `layout` and `page` that has text."""

    def classify_layouts(*columns: pa.Array) -> pa.Array:
        decisions = [
            classify_text_tokens(
                [Token(*fields) for fields in json.loads(tokens.as_py())],
                [Binding(**fields) for fields in bindings.as_py()],
                {fields.pop("slot"): SlotStats(**fields) for fields in slots.as_py()},
            )
            for tokens, bindings, slots in zip(*columns)
        ]
        return pa.array(decisions, pa.list_(pa.int32()))

    layouts = inference.layouts
    slot_keys = ["wrapper", "slot"]
    slot_stats = (
        layouts.withColumn("slot", explode(array_distinct(_ordered_slot_ids())))
        .join(inference.slots.hint("merge"), slot_keys)
        .transform(_repartition_by_keys, "layout")
        .groupBy("layout")
        .agg(collect_list(struct("slot", *SlotStats._fields)).alias("slots"))
    )
    decisions = arrow_udf(classify_layouts, "array<int>")(
        "tokens", "bindings", "slots"
    ).alias("verdicts")
    classified = layouts.join(slot_stats.hint("merge"), "layout").select(
        "layout", decisions
    )
    template_overrides = (
        inference.wordings.where(col("n_pages") == 1)
        .join(
            inference.slots.where(_is_template() & col("has_constant")),
            slot_keys,
            "semi",
        )
        .groupBy("page")
        .agg(collect_list("slot").alias("own"))
    )
    mask = transform(
        "verdicts",
        lambda decision: (decision == KEEP) | array_contains("own", decision),
    )
    pages = inference.outlines.join(template_overrides, "page", "left")
    return join_skewed_to_aggregate(
        pages, classified.hint("merge"), ["layout"], "inner"
    ).select("layout", "page", mask.alias("mask"))
