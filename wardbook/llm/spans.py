"""Merge half-open intervals of word positions and remove them from text."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit

from wardbook.llm.arrays import to_list_array
from wardbook.llm.words import TokenizedTexts

SPANS_TYPE = "array<struct<start: long, stop: long>>"


def merge_spans(
    row_indices: np.ndarray, starts: np.ndarray, stops: np.ndarray, row_count: int
) -> pa.ListArray:
    """Return the sorted, merged intervals for each row index below `row_count`.

    Overlapping and adjacent intervals are merged.
    """
    # Offset each row into its own disjoint range so that a single sweep handles all rows.
    stride = int(stops.max(initial=0)) + 1
    global_starts = np.sort(row_indices * stride + starts)
    global_stops = np.sort(row_indices * stride + stops)
    is_new_span = np.ones(len(global_starts), bool)
    is_new_span[1:] = global_starts[1:] > global_stops[:-1]
    global_starts = global_starts[is_new_span]
    global_stops = global_stops[np.roll(is_new_span, -1)]
    spans = pa.StructArray.from_arrays(
        [global_starts % stride, global_stops % stride], ["start", "stop"]
    )
    return to_list_array(
        spans, np.searchsorted(global_starts, np.arange(row_count + 1) * stride)
    )


def remove_spans(words: TokenizedTexts, spans: pa.ListArray) -> pa.Array:
    """Return each text with the words in its spans removed, or null if it has no spans.

    The separator between a span and the next word is also removed. Everything else is preserved.
    """
    cleaned_texts = []
    for row, (text, row_spans) in enumerate(zip(words.texts, spans.to_pylist())):
        if not row_spans:
            cleaned_texts.append(None)
            continue
        global_starts = words.starts[words.offsets[row] : words.offsets[row + 1]]
        word_starts = np.append(global_starts - words.text_starts[row], len(text))
        keep_starts = [0, *(word_starts[span["stop"]] for span in row_spans)]
        keep_stops = [*(word_starts[span["start"]] for span in row_spans), len(text)]
        cleaned_texts.append(
            b"".join(text[start:stop] for start, stop in zip(keep_starts, keep_stops))
        )
    return pa.array(cleaned_texts, pa.binary()).view(pa.string())


def count_span_words(spans_col: str) -> Column:
    """Count the words covered by a column of disjoint spans."""
    zero = lit(0).cast("long")
    return aggregate(
        spans_col, zero, lambda total, span: total + span["stop"] - span["start"]
    )
