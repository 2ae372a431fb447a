"""Reconstruct conversations from an event log and render them with a loss mask.

Each event has a `conv_id`, the `turn` it applies to, a per-conversation sequence number `seq`,
a `kind`, a `role` and a `text`. The event kinds are:

- `message` starts a new message, whose text may initially be empty,
- `delta` appends streamed text to the turn's latest message,
- `edit` replaces that message's text, and `regenerate` restarts it with the given text.

An edit or regeneration rolls back the conversation: prior events in later turns are discarded.
"""

from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    floor,
    isnull,
    lit,
    make_valid_utf8,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardbook.llm.arrays import CHUNK_BYTES
from wardbook.llm.chat_template import ChatTemplate
from wardbook.llm.frames import end_phase, null_safe_key, with_exclusive_prefix_sum
from wardbook.llm.spans import SPANS_TYPE

EVENT_KINDS = ("message", "delta", "edit", "regenerate")
SECTION_TURNS = 1_000

_MESSAGE, _DELTA, _EDIT, _REGENERATE = range(len(EVENT_KINDS))
_SECTION_START = -1
_NO_SEQ = -(2**63)
_PIECE = ["conv_id", "section", "piece"]
_ORDER = ["turn", "seq", "kind", "role", "text"]
_PARTS_SCHEMA = (
    f"section long, part long, whole boolean, text string, loss_spans {SPANS_TYPE}"
)
_DIGESTS_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert completed turns (`conv_id`, `turn`, `role`, `text`) to a log of `message` events."""
    kind = lit(EVENT_KINDS[_MESSAGE])
    seq = lit(None).cast("long")
    return turns.select(
        "conv_id", "turn", seq.alias("seq"), kind.alias("kind"), "role", "text"
    )


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Iterable[str] = ("assistant",),
    section_turns: int = SECTION_TURNS,
    part_chars: int = CHUNK_BYTES,
) -> DataFrame:
    """Replay each conversation's events and render the final messages as `text`.

    `loss_spans` holds the code point ranges of the message bodies from `loss_roles`. Most
    conversations produce a single row, flagged as `whole`. Very large ones are distributed across
    tasks in sections of `section_turns` turns, and split further if many messages share a turn.
    Output is chunked at message boundaries into parts of about `part_chars` characters, so a
    message is never split. Concatenate the rows in `section`, `part` order to get the full text.

    Null roles and texts are treated as empty, and all null `conv_id` rows form one conversation.
    Null turns sort last, and events without a `seq` sort first within their turn. Ties are broken
    by kind, role and text. Every `message` event starts a new message, even if its turn already
    has one. Duplicate events with the same `seq` are deduplicated; events without a `seq` are not.
    Unknown event kinds and extra columns are ignored. Invalid UTF-8 is replaced with U+FFFD. Empty
    input returns an empty DataFrame.
    """
    loss_roles = frozenset(loss_roles)
    turn = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    event_log = events.where(col("kind").isin(*EVENT_KINDS)).select(
        col("conv_id").cast("long"),
        floor(turn / section_turns).alias("section"),
        turn.alias("turn"),
        coalesce(col("seq").cast("long"), lit(_NO_SEQ)).alias("seq"),
        (array_position(lit(list(EVENT_KINDS)), col("kind")) - 1).alias("kind"),
        *(
            coalesce(make_valid_utf8(name), lit("")).alias(name)
            for name in ("role", "text")
        ),
    )

    def render_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, section, piece), group in groupby(rows, itemgetter(*_PIECE)):
            first_event = next(group)
            key = {"conv_id": conv_id, "section": section}
            parts = _render_messages(
                _replay_events(chain([first_event], group)),
                template,
                loss_roles,
                part_chars,
            )
            for part_id, part in enumerate(parts, start=piece << 32):
                is_split = (
                    first_event["kind"] == _SECTION_START
                    or len(part["text"]) >= part_chars
                )
                yield {
                    **key,
                    "part": part_id,
                    "whole": part_id == 0 and not is_split,
                    **part,
                }

    event_log = _split_large_sections(event_log, 2 * section_turns)
    sorted_events = (
        event_log.unionByName(
            _build_section_start_events(event_log), allowMissingColumns=True
        )
        .repartition(*_PIECE)
        .sortWithinPartitions(*_PIECE, *_ORDER)
    )
    return _map_partition_rows(
        sorted_events, render_partition, f"conv_id long, {_PARTS_SCHEMA}"
    )


def compute_conversation_digests(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and compute checksums of the content a trainer would see.

    Returns, per `conv_id`: `n_turns`; `turns_sha256` over each turn's role and text, each followed
    by a newline; `loss_chars` and `loss_sha256` of the unescaped text under the loss mask; and
    `formatted_chars`. Single-row conversations are hashed without a shuffle. Hashing is
    sequential, so all parts of a split conversation are streamed through one task.
    """

    def compute_digest(conv_id: int | None, parts: Iterable[dict]) -> dict:
        turns_hash, loss_hash = sha256(), sha256()
        row = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
        for part in parts:
            row["formatted_chars"] += len(part["text"])
            for role, text in template.parse(part["text"]):
                row["n_turns"] += 1
                turns_hash.update(f"{role}\n{text}\n".encode())
            for span in part["loss_spans"]:
                text = template.unescape(part["text"][span["start"] : span["stop"]])
                row["loss_chars"] += len(text)
                loss_hash.update(text.encode())
        return {
            **row,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }

    def digest_unsplit(rows: Iterator[dict]) -> Iterator[dict]:
        return (
            compute_digest(row["conv_id"], [row]) if row["whole"] else row
            for row in rows
        )

    def digest_split(rows: Iterator[dict]) -> Iterator[dict]:
        return (
            compute_digest(*group) for group in groupby(rows, itemgetter("conv_id"))
        )

    first_pass = end_phase(
        _map_partition_rows(
            formatted,
            digest_unsplit,
            f"conv_id long, {_PARTS_SCHEMA}, {_DIGESTS_SCHEMA}",
        )
    )
    split_parts = first_pass.where(isnull("n_turns")).repartition("conv_id")
    sorted_parts = split_parts.sortWithinPartitions("conv_id", "section", "part")
    split_digests = _map_partition_rows(
        sorted_parts, digest_split, f"conv_id long, {_DIGESTS_SCHEMA}"
    )
    return (
        first_pass.dropna(subset="n_turns")
        .select(split_digests.columns)
        .union(split_digests)
    )


def _split_large_sections(event_log: DataFrame, max_messages: int) -> DataFrame:
    """Add a `piece` column that splits sections with over `max_messages` messages (0 elsewhere)."""
    is_message = (col("kind") == _MESSAGE).cast("long")
    keyed = event_log.withColumn("key", null_safe_key("conv_id", "section"))
    skewed_keys = end_phase(
        keyed.groupBy("key")
        .agg(F.sum(is_message).alias("n"))
        .where(f"n > {max_messages}")
    )
    if skewed_keys.isEmpty():
        return event_log.withColumn("piece", lit(0))
    # Deduplicate first so that copies of an event cannot land in different pieces.
    skewed_events = keyed.join(skewed_keys, "key", "semi")
    has_seq = col("seq") != _NO_SEQ
    skewed_events = (
        skewed_events.where(has_seq).distinct().union(skewed_events.where(~has_seq))
    )
    with_counts = with_exclusive_prefix_sum(
        skewed_events, "begun", is_message, _ORDER, ["key"]
    )
    split_events = with_counts.select(
        *event_log.columns, floor((col("begun") + is_message) / max_messages)
    )
    unsplit_events = keyed.join(skewed_keys, "key", "anti")
    return unsplit_events.select(*event_log.columns, lit(0).alias("piece")).union(
        split_events
    )


def _build_section_start_events(event_log: DataFrame) -> DataFrame:
    """Build a sentinel event for each piece of a split conversation.

    The sentinel carries the `seq` of the latest rollback in any preceding piece.
    """
    rollback_seq = F.max(when(col("kind").isin(_EDIT, _REGENERATE), col("seq")))
    conv_window = Window.partitionBy("conv_id")
    preceding_window = conv_window.orderBy("section", "piece").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_rollback_seq = coalesce(F.max("seq").over(preceding_window), lit(_NO_SEQ))
    return (
        event_log.groupBy(*_PIECE)
        .agg(rollback_seq.alias("seq"))
        .withColumns(
            {"seq": prior_rollback_seq, "pieces": count("*").over(conv_window)}
        )
        .where(col("pieces") > 1)
        .select(*_PIECE, "seq", lit(_SECTION_START).alias("kind"))
    )


def _replay_events(events: Iterable[dict]) -> Iterator[tuple[str, str]]:
    """Yield the final role and text of each message from events sorted by `turn` and `seq`."""
    rollback_seq, prev_event = _NO_SEQ, None
    role, chunks = "", []
    for event in events:
        if event["seq"] < rollback_seq or (
            event == prev_event and event["seq"] != _NO_SEQ
        ):
            continue
        if event["kind"] in (_SECTION_START, _EDIT, _REGENERATE):
            rollback_seq = event["seq"]
        if event["kind"] == _SECTION_START:
            continue
        if prev_event and (
            event["kind"] == _MESSAGE or event["turn"] != prev_event["turn"]
        ):
            yield role, "".join(chunks)
            role, chunks = "", []
        if event["kind"] != _DELTA:
            chunks.clear()
        chunks.append(event["text"])
        role, prev_event = role or event["role"], event
    if prev_event:
        yield role, "".join(chunks)


def _render_messages(
    messages: Iterable[tuple[str, str]],
    template: ChatTemplate,
    loss_roles: frozenset,
    part_chars: int,
) -> Iterator[dict]:
    chunks, spans, length = [], [], 0
    for role, text in messages:
        prefix, body, suffix = template.render(role, text)
        start = length + len(prefix)
        if role in loss_roles:
            spans.append({"start": start, "stop": start + len(body)})
        chunks += prefix, body, suffix
        length = start + len(body) + len(suffix)
        if length >= part_chars:
            yield {"text": "".join(chunks), "loss_spans": spans}
            chunks, spans, length = [], [], 0
    if chunks:
        yield {"text": "".join(chunks), "loss_spans": spans}


def _map_partition_rows(
    df: DataFrame, transform: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through `transform`, emitting size-bounded Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for row in transform(row for batch in batches for row in batch.to_pylist()):
            buffer.append(row)
            buffer_size += 256 + len(row.get("text") or "")
            if buffer_size >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_batches, schema)
