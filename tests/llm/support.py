"""Helpers for small test corpora. All texts are synthetic, and some are deliberately malformed."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support.brute_force import connected_components

DOCUMENTS_SCHEMA = "doc_id long, text string, source string, lang string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "nul\0byte \u00a0 no-break\u2003em",
    "😀 É é " * 20,
]

# Column names that the operators use internally or add to their output.
CONFLICTING_COLUMN_NAMES = (
    "row given found earlier content spans items size rate copies target source_size multiplier "
    "identity position positions shard slot score predicted lang_pred bucket id member count host "
    "cohort section part n_words hit_spans item_ids clean_text removed_spans component_id _piece "
    "quality with.dot code error n_lines n_dropped keep_bitmap hash origin mask sign good block "
    "_metadata"
).split()


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with up to three partitions. Missing trailing values in a row are null."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct))
    return spark.createDataFrame(arrow_table, struct).coalesce(3)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in rows.columns
        }
    )


def prose(seed: object, num_words: int, vocabulary: int = 50_000) -> list[str]:
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def perturb_words(words: list[str], num_changes: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    perturbed = list(words)
    for index in rng.sample(range(len(words)), num_changes):
        perturbed[index] = f"typo{rng.randrange(10**6)}"
    return perturbed


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def compute_link_components(
    ids: Iterable[int], edges: list[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each id to its degree and the smallest id in its connected component."""
    degrees = dict.fromkeys(ids, 0)
    for node in (node for edge in edges for node in edge):
        degrees[node] += 1
    component_ids = {
        node: min(component)
        for component in connected_components(edges)
        for node in component
    }
    return {
        node: (degree, component_ids.get(node, node))
        for node, degree in degrees.items()
    }


def read_columns(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        Path(data_dir) / f"{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def assert_matches_sql(
    result_df: DataFrame, sql: str, data_dir: str, *table_names: str
) -> None:
    connection = duckdb.connect()
    for name in table_names:
        connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
    expected = connection.sql(sql)
    actual = connection.from_arrow(result_df.toArrow())
    assert (actual.columns, actual.types) == (expected.columns, expected.types)
    assert sorted(actual.fetchall()) == sorted(expected.fetchall())


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
