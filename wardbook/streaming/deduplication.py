"""Remove duplicate rows from a stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    `dropDuplicates` would shuffle every copy of a row to one task, whereas an aggregation combines
    duplicates map-side. In a stream, `current_timestamp` is fixed per micro-batch and is unchanged
    on replay, so a row is new if its first-seen and last-seen timestamps are equal.
    Requires the update output mode.
    """
    return (
        stream_df.withColumn("_seen", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg(F.min("_seen").alias("_first_seen"), F.max("_seen").alias("_last_seen"))
        .where(col("_first_seen") == col("_last_seen"))
        .select(*stream_df.columns)
    )
