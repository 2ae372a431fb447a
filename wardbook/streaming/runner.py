"""Run a streaming query that commits each micro-batch to an output directory exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from wardbook.sources.scratch import is_local_mode, scratch_scope
from wardbook.sources.tables import empty_table
from wardbook.sources.warehouse import Transaction, Warehouse

# Late data is never dropped, so there is no watermark to evict state. RocksDB keeps the state on
# executor disks rather than on the heap, and only its changelog is checkpointed.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the number of state rows costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Start queries one at a time, because each temporarily modifies the shared session config.
_STREAM_START_LOCK = Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a streaming query.

    By default the query processes all available files and stops, which suits scheduled runs. With
    `poll_interval`, such as "1 minute", it runs until it is stopped. `files_per_batch` limits how
    much input must be reprocessed after a failure.
    """

    files_per_batch: int = 1000
    poll_interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def run_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    write_batch: Callable[[DataFrame, Transaction], object],
    pace: TriggerConfig,
    **fixed_params: object,
) -> None:
    """Pass each micro-batch to `write_batch` and commit its writes together with the batch id.

    For a streaming aggregation, each micro-batch contains only the updated groups.

    Spark replays a batch if the query stopped before checkpointing it as complete. The stored id
    shows whether the first attempt was committed, which makes the replay idempotent.

    Input is read only once, so `fixed_params` must not change between runs.
    """
    params = {name: str(value) for name, value in fixed_params.items()}
    if (stored_params := warehouse.notes.get("stream_parameters", params)) != params:
        raise ValueError(
            f"{warehouse.root} was written with {stored_params}; use a new output folder"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= warehouse.notes.get("micro_batch", -1):
            # Already committed, but the batch must still execute for Spark to save its state.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(), warehouse.transaction() as txn:
            write_batch(batch_df, txn)
            txn.notes.update(micro_batch=batch_id, stream_parameters=params)

    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/_checkpoint")
        .foreachBatch(commit_batch)
    )
    if pace.poll_interval:
        writer = writer.trigger(processingTime=pace.poll_interval)
    else:
        writer = writer.trigger(availableNow=True)
    with _STREAM_START_LOCK, _temporary_stream_settings(stream_df.sparkSession):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if "micro_batch" not in warehouse.notes:
        # No files have arrived yet. Write an empty batch so that the output tables exist.
        with warehouse.transaction() as txn:
            write_batch(empty_table(stream_df.sparkSession, stream_df.schema), txn)


@contextmanager
def _temporary_stream_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply streaming defaults to unset session configs. A query copies them on start."""
    settings = dict(STATE_STORE_SETTINGS)
    if is_local_mode(spark):
        # Each shuffle partition opens a state store, and the default 200 are never coalesced.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
