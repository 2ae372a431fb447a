"""SparkSession setup and recommended configuration for these jobs."""

from collections.abc import Iterable, Mapping

from pyspark.sql import SparkSession

from wardbook.sources.files import StoragePath

# Parquet data expands several-fold in a shuffle, so this on-disk size keeps partitions manageable.
STORED_BYTES_PER_PARTITION = 64 * 2**20
MAX_SHUFFLE_PARTITIONS = 200_000

RECOMMENDED_SETTINGS = {
    # Let adaptive query execution (AQE) split joins skewed on a doctor, patient or appointment key.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark reports average block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A shuffled hash join avoids both sorts. AQE picks it only if all partitions fit this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The default 64 MB Arrow batches use several times that much off-heap memory per core.
    "spark.sql.execution.arrow.maxBytesPerBatch": "6m",
    # Multi-step jobs have more distinct plans than the default 100 codegen cache entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of each expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `settings` override `RECOMMENDED_SETTINGS`.

    Omit `master` when using spark-submit. The jobs produce the same results in any other session.
    """
    builder = SparkSession.builder.appName("wardbook")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def configure_shuffle_partitions(spark: SparkSession, folders: Iterable[str]) -> None:
    """Set the shuffle partition count from the input size, unless it is already configured.

    Spark's default of 200 is too many for a laptop and far too few for terabytes. AQE coalesces
    small partitions, so it is safe to overestimate.
    """
    if spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        paths = [StoragePath(spark, folder) for folder in folders]
        input_bytes = sum(path.size() for path in paths if path.exists())
        num_partitions = max(
            input_bytes // STORED_BYTES_PER_PARTITION,
            spark.sparkContext.defaultParallelism,
        )
        spark.conf.set(
            "spark.sql.shuffle.partitions", min(num_partitions, MAX_SHUFFLE_PARTITIONS)
        )
