"""Reference SQL queries that define each job's result with its default parameters.

The queries target DuckDB views named after the tables and are not optimised for scale. The tests
compare each job's output with its query. A file's `-- uses:` lines list the other SQL files it
depends on.
"""

from collections.abc import Iterator
from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"

_SQL_FILES = {
    file.name.removesuffix(".sql"): file
    for package in ("wardbook.plans", "wardbook.streaming")
    for file in (files(package) / "sql").iterdir()
}


def has_sql_definition(name: str) -> bool:
    """Return whether the job has a SQL definition. Estimates and open-ended searches have none."""
    return name in _SQL_FILES


def build_sql_definition(name: str) -> str:
    """Return the query in `<name>.sql` with its dependencies inlined as CTEs."""
    *dependencies, _ = dict.fromkeys(_resolve_dependencies(name))
    if not dependencies:
        return _read_sql(name)
    ctes = ",\n".join(
        f"{dependency} AS (\n{_read_sql(dependency)})" for dependency in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{_read_sql(name)})"


def has_order_by(name: str) -> bool:
    """Return whether the query has a top-level ORDER BY clause."""
    return any(line.startswith("ORDER BY") for line in _read_sql(name).splitlines())


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> Iterator[str]:
    for line in _read_sql(name).splitlines():
        if line.startswith(_USES_DIRECTIVE):
            for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                yield from _resolve_dependencies(dependency.strip())
    yield name
