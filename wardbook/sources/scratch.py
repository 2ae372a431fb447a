"""Scratch storage for intermediate results, on shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wardbook.sources.files import StoragePath


class _ScratchFolder(StoragePath):
    """A scratch directory with a generated unique name. No other kind of path is ever deleted."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(spark, new_scratch_path(spark, "scratch"))

    def remove(self) -> None:
        self._system.delete(self._path, True)


_scoped_scratch_folders: ContextVar[list[_ScratchFolder]] = ContextVar(
    "written_in_scope"
)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_scratch_root(spark: SparkSession) -> str:
    """Return spark.checkpoint.dir, falling back to the SparkContext's checkpoint directory.

    If neither is set, local mode uses a temporary directory. On a cluster this raises an error
    instead, because executors cannot read each other's local files.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardbook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's scratch directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_scratch_root(spark)}/wardbook/{app_id}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute `df` once, write it to scratch storage and read it back.

    This truncates the lineage and, unlike a checkpoint, gives the planner accurate size statistics.
    The data is read back with `spark` if given, because a streaming query's own session has
    adaptive query execution disabled.
    """
    spark = spark or df.sparkSession
    scratch_dir = _ScratchFolder(spark)
    df.write.mode("errorifexists").parquet(scratch_dir.location)
    if (scoped_dirs := _scoped_scratch_folders.get(None)) is not None:
        scoped_dirs.append(scratch_dir)
    return spark.read.schema(df.schema).parquet(scratch_dir.location)


@contextmanager
def scratch_scope() -> Iterator[Sequence[StoragePath]]:
    """Track the directories that `materialize` creates in the block and delete them on exit.

    DataFrames created in the block may depend on them, so write or collect those before exiting.
    Yields the tracked directories. Can also decorate a job that returns its written output.
    """
    scoped_dirs: list[_ScratchFolder] = []
    token = _scoped_scratch_folders.set(scoped_dirs)
    try:
        yield scoped_dirs
    finally:
        _scoped_scratch_folders.reset(token)
        for scratch_dir in scoped_dirs:
            scratch_dir.remove()
