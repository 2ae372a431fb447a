"""Session configs that make Spark plan small test tables as if they were large."""

from pyspark.sql import SparkSession

# Disable partition coalescing so that work is actually spread across tasks.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

# Lower the thresholds so that almost nothing is broadcast and a partition of a few kilobytes
# counts as large.
CLUSTER_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.autoBroadcastJoinThreshold": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def create_isolated_session(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    """Create a separate session so that its config does not leak into other tests."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session
