"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

The input directory contains the tables `documents`, `labels` and `benchmark`. Every stage except
the last preserves its input columns, regardless of their names. All stages process texts of any
length without truncation and return an empty table for empty input.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py INPUT OUTPUT
"""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardbook import build_session, scratch_scope
from wardbook.llm.decontamination import drop_contaminated
from wardbook.llm.frames import freeing_shuffles, limit_arrow_batch_size
from wardbook.llm.jaccard_join import drop_near_duplicates
from wardbook.llm.mixing import mix_sources
from wardbook.llm.quality import rank_corpus
from wardbook.llm.queries import SHARDS, WEIGHT_CYCLE, read_corpus_table
from wardbook.llm.sharding import interleave_shards, write_shards
from wardbook.plans.steps import Run
from wardbook.session import configure_shuffle_partitions
from wardbook.sources.warehouse import Transaction

INPUT_TABLES = ("documents", "labels", "benchmark")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality ranker trained on `labels`.

    Rows are scored on text only, with null treated as empty, so identical texts get the same result.
    Labels containing nulls are ignored. All rows are kept unless both classes have labels.
    """
    labels_df = read_corpus_table(spark, sf_dir, "labels")
    return rank_corpus(docs, labels_df).accepted()


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Documents are linked if they share 80% of their 5-word shingles. Rows with a null id or no words
    are never linked and are kept. Among rows with the same id, at most one is kept: one whose text
    sorts last.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram, or an entire shorter item, from `benchmark`.

    Rows are matched on text only, so ids may be null or duplicated. Null and empty texts are kept.
    Benchmark items with no words match nothing; items with a null id are matched as usual.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents, up to three copies each, so that sources reach their target weights.

    Null is treated as a separate source, and null or empty texts are emitted once. Rows with the
    same source, id (including null) and word count get the same number of copies.
    """
    return mix_sources(docs, WEIGHT_CYCLE)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `shard` and `slot` columns so that every shard reflects the overall source mixture.

    Every row gets a unique (shard, slot) pair, including duplicates and rows with nulls. Existing
    columns with either name are overwritten.
    """
    return interleave_shards(docs, SHARDS)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each output as Parquet for the next stage to read.

    Outputs are stored by stage name in `work_dir`, which defaults to a new subdirectory of the
    shared directory. A rerun with the same input and `work_dir` resumes after the last completed
    stage.
    """
    pipeline_run = Run.start(spark, "corpus_pipeline", sf_dir, INPUT_TABLES, work_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        pipeline_run.once(
            name,
            partial(_run_and_write_stage, name, partial(stage, spark, docs, sf_dir)),
        )
        docs = pipeline_run.warehouse.read(name)
    return docs


def _run_and_write_stage(
    name: str, stage: Callable[[], DataFrame], draft: Transaction
) -> None:
    with scratch_scope():
        output_df = stage()
        with freeing_shuffles(draft.spark):
            draft.replace(name, output_df)


def main() -> None:
    """Run the pipeline from the command line and write its shards."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input", help="the folder of the tables")
    parser.add_argument("output", help="a new folder for the shards")
    parser.add_argument(
        "--work-dir", help="where to keep each stage's result, to resume from"
    )
    args = parser.parse_args()
    spark = build_session()
    configure_shuffle_partitions(spark, [args.input])
    write_shards(run(spark, args.input, args.work_dir), args.output)


if __name__ == "__main__":
    main()
