"""Inject a failure at a chosen commit to simulate a node crash."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from wardbook.sources.files import StoragePath

INJECTED_FAILURE_MESSAGE = "stopped on purpose"

_original_create_text = StoragePath.create_text
_planned_outcomes: dict[str, Iterator[str]] = {}


def create_text_or_stop(path: StoragePath, text: str) -> None:
    """Fault-injecting replacement for `StoragePath.create_text`, which every commit calls."""
    target_dirs = [
        folder
        for folder in map(str, Path(path.location).parents)
        if folder in _planned_outcomes
    ]
    outcome = next(_planned_outcomes[target_dirs[0]]) if target_dirs else "go on"
    if outcome != "stop before":
        _original_create_text(path, text)
    if outcome != "go on":
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)


@contextmanager
def stopped_at_commit(
    output_dir: str, number: int, committed: bool = False
) -> Iterator[None]:
    """Inject a failure at the nth commit to `output_dir` and expect the block to raise.

    The failure occurs just before the commit, or just after it if `committed` is set.
    """
    final_outcome = "stop after" if committed else "stop before"
    _planned_outcomes[output_dir] = iter([*["go on"] * (number - 1), final_outcome])
    try:
        with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
            yield
    finally:
        del _planned_outcomes[output_dir]


def list_data_files(folder: str | Path) -> set[Path]:
    return {path for path in Path(folder).rglob("*.parquet") if path.is_file()}
