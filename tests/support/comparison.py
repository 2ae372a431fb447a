"""Compare a job's result with its SQL definition run in DuckDB."""

from pathlib import Path

import duckdb
import pyarrow as pa

from wardbook.definitions import has_order_by, build_sql_definition
from wardbook.sources.schema import TABLE_SPECS


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with a view for each table in the folder."""
    conn = duckdb.connect()
    for name in TABLE_SPECS:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            pattern = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(pattern)).create_view(name)
    return conn


def run_sql_definition(name: str, folder: str | Path) -> list[dict]:
    """Run a SQL definition against the folder's tables and return its rows."""
    return (
        connect_duckdb(folder)
        .sql(build_sql_definition(name))
        .to_arrow_table()
        .to_pylist()
    )


def assert_matches_definition(
    result: pa.Table, name: str, folder: str | Path, in_order: bool = True
) -> None:
    """Assert that column names, types and rows match the SQL definition.

    Row order is also checked if `in_order` is set and the definition has an ORDER BY.
    """
    conn = connect_duckdb(folder)
    expected = conn.sql(build_sql_definition(name)).to_arrow_table()
    got = conn.from_arrow(result)
    wanted = conn.from_arrow(expected)
    assert got.columns == wanted.columns, f"columns {got.columns}, not {wanted.columns}"
    assert got.types == wanted.types, f"types {got.types}, not {wanted.types}"
    unexpected = conn.sql("FROM got EXCEPT ALL FROM wanted LIMIT 3").fetchall()
    missing = conn.sql("FROM wanted EXCEPT ALL FROM got LIMIT 3").fetchall()
    assert (
        not unexpected and not missing
    ), f"surplus rows {unexpected}, missing rows {missing}"
    if in_order and has_order_by(name):
        assert got.to_arrow_table().equals(
            wanted.to_arrow_table()
        ), "the rows are out of order"
