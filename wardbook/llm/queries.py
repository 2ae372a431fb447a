"""Queries that run each operator on a full input table and return a compact result for auditing.

The input directory must contain a Parquet file or directory `<table>.parquet` for each table read.
"""

from hashlib import sha256
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    regexp_extract_all,
    sha2,
    size,
    try_sum,
)

from wardbook.llm.chat_formatting import (
    turns_to_events,
    format_conversations,
    compute_conversation_digests,
)
from wardbook.llm.decontamination import decontaminate
from wardbook.llm.embedding_dedup import find_embedding_duplicates
from wardbook.llm.filter_audit import audit_filters, heuristic_filters
from wardbook.llm.frames import null_safe_key, limit_arrow_batch_size
from wardbook.llm.html_extraction import extract_main_text
from wardbook.llm.jaccard_join import jaccard_join
from wardbook.llm.language_id import train_language_model
from wardbook.llm.line_dedup import drop_repeated_lines
from wardbook.llm.mixing import plan_mix
from wardbook.llm.quality import rank_corpus
from wardbook.llm.sharding import interleave_shards
from wardbook.llm.spans import count_span_words
from wardbook.llm.substring_dedup import remove_repeated_passages
from wardbook.llm.vector_codes import train_quantizer
from wardbook.llm.words import WORD_PATTERN
from wardbook.sources.scratch import materialize

WEIGHT_CYCLE = (1, 2, 3)
SHARDS = 8


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir`, setting a small Arrow batch size if none is configured."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def sql_definition(name: str) -> str:
    """Return the reference DuckDB SQL used to test the named query."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and cluster within its label, at cosine similarity >= 0.98."""
    return find_embedding_duplicates(read_corpus_table(spark, data_dir, "embeddings"))


def conversation_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `digests_of_turns` to the conversations table."""
    return digests_of_turns(read_corpus_table(spark, data_dir, "conversations"))


def digests_of_turns(turns: DataFrame) -> DataFrame:
    """Return digests of each rendered conversation and of the content under its loss mask."""
    return compute_conversation_digests(format_conversations(turns_to_events(turns)))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as repeats of earlier documents, and hash the rest."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    tokenized = deduplicated.select(
        "doc_id",
        count_span_words("removed_spans").alias("n_removed"),
        regexp_extract_all(coalesce("text", lit("")), lit(WORD_PATTERN), 0).alias(
            "kept"
        ),
    )
    return tokenized.select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of them are `held_out` as a test set."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = train_language_model(documents.where(~held_out)).identify(documents)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return decontaminate(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        count_span_words("hit_spans").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (size("hit_spans") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and its source's target in a corpus-sized mix."""
    mix_plan = plan_mix(
        read_corpus_table(spark, data_dir, "documents"), WEIGHT_CYCLE, ids_only=True
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "rate", "copies"
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position across eight shards, with its record size and checksum.

    `law` names the balancing criterion, which is row count. `grown_shard`, the assignment after
    adding one more shard, is always null because adding a shard moves every shard boundary.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    return interleave_shards(
        read_corpus_table(spark, data_dir, "documents"), SHARDS
    ).select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        *("shard", "slot"),
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A third of the labels are `held_out` as a test set."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(1, of=3)
    scores = rank_corpus(documents, labels.where(~held_out)).scores()
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and links, at Jaccard similarity >= 0.9 on 3-word shingles."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return jaccard_join(documents, threshold=0.9, shingle_words=3)


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid vector's 16-byte code, error, label's total error and codebook digest.

    Null labels form a single group. A label's total error is null if it overflows 64 bits.
    """
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    quantizer = train_quantizer(vectors)
    label_key = null_safe_key("label").alias("label")
    codes = materialize(
        quantizer.encode(vectors).select("vec_id", label_key, "code", "error")
    )
    label_errors = materialize(
        codes.groupBy("label").agg(try_sum("error").alias("label_error"))
    )
    digest = sha256(",".join(map(str, quantizer.codebooks.flat)).encode()).hexdigest()
    return (
        codes.dropna(subset="code")
        .join(label_errors, "label")
        .withColumns({"code": lower(F.hex("code")), "codebooks_sha256": lit(digest)})
        .drop("label")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines and those dropped in favor of later copies, and hash the rest."""
    deduplicated = drop_repeated_lines(
        read_corpus_table(spark, data_dir, "documents")["doc_id", "text"]
    )
    digest = sha2(coalesce("text", lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256")
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-source losses for every ordering of four heuristic filters and deduplication."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return audit_filters(documents, labels, heuristic_filters())


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
