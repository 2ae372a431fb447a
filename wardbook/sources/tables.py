"""Read the clinic tables, individually or as a collection of DataFrames."""

from collections.abc import Callable, Iterable, Sequence
from functools import cache, partial
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, xxhash64
from pyspark.sql.types import StructType

from wardbook.sources.files import StoragePath
from wardbook.sources.schema import TABLE_SPECS
from wardbook.sources.warehouse import Warehouse

# One or more input directories; each table is read from the last one that contains it. A directory
# holds a <table>.parquet file or subdirectory per table, or is the output of an upstream job.
DataDir = str | PathLike | Sequence[str | PathLike]


class ClinicTables:
    """DataFrames by table name. Construct directly, or load from a directory with `open_tables`."""

    clinics: DataFrame
    staff: DataFrame
    patients: DataFrame
    statuses: DataFrame
    appointments: DataFrame
    diagnosis_types: DataFrame
    cases: DataFrame
    prescriptions: DataFrame
    reschedule_requests: DataFrame
    appointment_batches: DataFrame
    patient_batches: DataFrame
    appointment_changes: DataFrame

    def __init__(
        self, loader: Callable[[str], DataFrame] | None = None, **frames: DataFrame
    ) -> None:
        """Store `frames`. Any other table is loaded lazily by calling `loader` on access."""
        if unknown_tables := frames.keys() - TABLE_SPECS.keys():
            raise ValueError(f"Unknown tables: {', '.join(sorted(unknown_tables))}")
        self._read = loader
        self._frames = frames

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._frames:
            return self._frames[name]
        if self._read is None:
            raise LookupError(f"The table {name} is needed but was not given")
        return self._read(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_SPECS:
            raise AttributeError(name)
        return self[name]

    def replace(self, **frames: DataFrame) -> "ClinicTables":
        """Return a copy with the given tables replaced."""
        return ClinicTables(self._read, **{**self._frames, **frames})


def open_tables(spark: SparkSession, data_dir: DataDir) -> ClinicTables:
    """Open the tables in `data_dir` lazily. Only tables that are accessed need to exist."""
    return ClinicTables(cache(partial(read_table, spark, data_dir)))


def read_table(spark: SparkSession, data_dir: DataDir, name: str) -> DataFrame:
    """Read a table with its declared columns and types, without schema inference."""
    spec = TABLE_SPECS[name]
    source = _resolve_table_location(spark, data_dir, name)
    if isinstance(source, Warehouse):
        return source.read(name).select(*spec.columns)
    return spark.read.schema(spec.schema).parquet(source)


def stream_table(
    spark: SparkSession,
    data_dir: DataDir,
    name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a Parquet file stream with its declared schema."""
    source = _resolve_table_location(spark, data_dir, name)
    if isinstance(source, Warehouse):
        raise ValueError(
            f"{name} in {source.root} is a job's output and cannot be streamed"
        )
    if StoragePath(spark, source).is_file():
        # The file source rejects a path to a single file but accepts a glob that matches it.
        source = f"{source[:-1]}[{source[-1]}]"
    # The default maxFileAge would skip files moved in with a timestamp more than a week old.
    reader = spark.readStream.schema(TABLE_SPECS[name].schema).option(
        "maxFileAge", "36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def estimate_files_per_batch(
    spark: SparkSession, data_dir: DataDir, name: str, target_bytes: int
) -> int:
    """Estimate how many files fit in `target_bytes` from the table's largest file (minimum 1)."""
    source = _resolve_table_location(spark, data_dir, name)
    if isinstance(source, Warehouse) or StoragePath(spark, source).is_file():
        return 1
    max_file_bytes = _list_files(spark, source).agg(F.max("length")).first()[0]
    return max(target_bytes // (max_file_bytes or 1), 1)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame. `limit(0)` lets the optimizer eliminate joins against it."""
    return spark.createDataFrame([], schema).limit(0)


def fingerprint_inputs(
    spark: SparkSession,
    data_dir: DataDir,
    table_names: Iterable[str],
    **parameters: object,
) -> dict[str, str]:
    """Return a fingerprint per table and parameter for change detection. No rows are read."""
    fingerprints = {name: str(value) for name, value in parameters.items()}
    for name in table_names:
        source = _resolve_table_location(spark, data_dir, name)
        if isinstance(source, Warehouse):
            fingerprints[name] = f"{source.root}, version {source.version}"
        else:
            fingerprints[name] = f"{source}, {_fingerprint_files(spark, source)}"
    return fingerprints


def _fingerprint_files(spark: SparkSession, location: str) -> str:
    """Fingerprint the files at `location` by path, size and modification time."""
    path = StoragePath(spark, location)
    if path.is_file():
        return f"{path.size()} bytes, modified {path.modified_at()}"
    files = _list_files(spark, location)
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return "{} files, digest {}".format(*files.agg(count("*"), digest).first())


def _list_files(spark: SparkSession, location: str) -> DataFrame:
    # Spark lists large directories in parallel and only opens files if `content` is selected.
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(location)
    )


def _resolve_table_location(
    spark: SparkSession, data_dir: DataDir, name: str
) -> str | Warehouse:
    input_dirs = [data_dir] if isinstance(data_dir, (str, PathLike)) else data_dir
    for input_dir in reversed(input_dirs):
        location = f"{str(input_dir).rstrip('/')}/{name}.parquet"
        if StoragePath(spark, location).exists():
            return location
        warehouse = Warehouse(spark, input_dir)
        if name in warehouse.tables:
            return warehouse
    raise FileNotFoundError(f"No table {name} in {', '.join(map(str, input_dirs))}")
