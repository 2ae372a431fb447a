"""Run a job as resumable steps, each committed exactly once across restarts."""

import logging
from collections.abc import Callable, Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wardbook.sources.tables import DataDir, fingerprint_inputs
from wardbook.sources.warehouse import Transaction, Warehouse, open_output_warehouse

_log = logging.getLogger(__name__)


class Run:
    """A job's progress, stored in its output directory and committed with each step's tables.

    `identity` is a fingerprint of the job name, inputs and parameters. Progress recorded under a
    different identity is ignored, so a job with new input starts over and overwrites its tables.
    """

    def __init__(self, warehouse: Warehouse, identity: Mapping[str, str]) -> None:
        self.warehouse = warehouse
        self.identity = dict(identity)

    @classmethod
    def start(
        cls,
        spark: SparkSession,
        job: str,
        data_dir: DataDir,
        reads: Iterable[str],
        output_dir: str | None,
        **parameters: object,
    ) -> "Run":
        """Start `job`, or resume it if `output_dir` holds progress for the same input."""
        identity = fingerprint_inputs(spark, data_dir, reads, job=job, **parameters)
        return cls(open_output_warehouse(spark, output_dir, job), identity)

    def stage(self, name: str) -> "Run":
        """Return a child run with the same identity that writes to the subdirectory `name`."""
        return Run(
            Warehouse(self.warehouse.spark, f"{self.warehouse.root}/{name}"),
            self.identity,
        )

    def once(self, step_name: str, step_fn: Callable[[Transaction], Any]) -> Any:
        """Run and commit a step unless it has already completed, and return its `step_fn` result.

        The result is stored in the commit, so it must be small and JSON-serializable.
        """
        progress = self.warehouse.notes.get("run", {})
        completed_steps = (
            progress["finished"] if progress.get("identity") == self.identity else {}
        )
        if step_name in completed_steps:
            _log.info(
                "Skipping %r, which is finished in %s", step_name, self.warehouse.root
            )
        else:
            with self.warehouse.transaction() as txn:
                completed_steps = {**completed_steps, step_name: step_fn(txn)}
                txn.notes["run"] = {
                    "identity": self.identity,
                    "finished": completed_steps,
                }
        return completed_steps[step_name]


def write_table(df: DataFrame, name: str, output_dir: str | None) -> DataFrame:
    """Atomically overwrite one table in an output directory and return the written data."""
    with open_output_warehouse(df.sparkSession, output_dir, name).transaction() as txn:
        return txn.replace(name, df)


def build_summary_table(
    spark: SparkSession, records: list[dict[str, Any]], schema: str
) -> DataFrame:
    """Build a single-partition DataFrame of job metrics, such as per-step counts."""
    return spark.createDataFrame(pa.Table.from_pylist(records), schema).coalesce(1)
