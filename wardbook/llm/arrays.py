"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process text in chunks of roughly this size to bound Python worker memory.
CHUNK_BYTES = 2 * 2**20


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return contiguous row slices that each exceed `chunk_bytes` by at most their last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    bounds = [
        *find_run_starts((np.cumsum(sizes) - sizes) // chunk_bytes).tolist(),
        len(texts),
    ]
    return [slice(start, stop) for start, stop in pairwise(bounds)]


def iter_document_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield the `doc_id` and `text` columns of the input batches in chunks."""
    for batch in batches:
        for row_slice in chunk_slices(batch["text"]):
            yield batch["doc_id"][row_slice].to_numpy(), batch["text"][row_slice]


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Convert list lengths to start offsets in a flattened array, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def unnest_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each flattened element's list index and position in that list."""
    list_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        list_indices,
        np.arange(len(list_indices)) - counts_to_offsets(counts)[list_indices],
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit integers."""
    mixed = values.view(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)
