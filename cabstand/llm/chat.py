"""Chat formatting with round-trip validation: text is emitted only if it parses back to its source turns.

In the grammar below, a backslash after ``<`` or ``[`` is an escape character and not part of the content::

    chat      = "<s>" { system | user | assistant | other }
    system    = "<<SYS>> " content " <</SYS>>"
    user      = "[INST] " content " [/INST]"
    assistant = " " content " </s>"
    other     = "[ROLE] " content " [/ROLE] " content " [/TURN]"
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, floor, lit
from pyspark.sql.pandas.types import from_arrow_schema

from cabstand.operators.joins import join_on_keys
from cabstand.scratch import materialize

PART_CHARS = 1_000_000
SECTION_TURNS = 1024
TRAINED_ROLE = "assistant"

BOS_TOKEN = "<s>"
# Opening and closing markers for each built-in role, followed by the markers around a custom role's name and content.
ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("", "</s>"),
}
CUSTOM_ROLE_MARKERS = ("[ROLE]", "[/ROLE]", "[/TURN]")
CONTROL_STRINGS = (
    BOS_TOKEN,
    *(marker for pair in ROLE_MARKERS.values() for marker in pair if marker),
    *CUSTOM_ROLE_MARKERS,
)

_CONTROL_PATTERN = "|".join(map(re.escape, CONTROL_STRINGS))
_LEXER = re.compile(f"({_CONTROL_PATTERN})")
_ESCAPE = re.compile(r"([<\[])\\")
# What each successive level escapes: nothing, control strings, then control strings and literal escape sequences.
_ESCAPE_LEVELS = (
    None,
    re.compile(rf"(?={_CONTROL_PATTERN})[<\[]"),
    re.compile(rf"(?={_CONTROL_PATTERN}|.\\)[<\[]"),
)
_ROLES_BY_MARKERS = {
    tuple(filter(None, markers)): role for role, markers in ROLE_MARKERS.items()
}
_CLOSING_MARKERS = {
    *(suffix for _, suffix in ROLE_MARKERS.values()),
    CUSTOM_ROLE_MARKERS[-1],
}
_TURN_OVERHEAD_CHARS = 16
_BATCH_CHARS = 4_000_000
_LAST_SECTION = (1 << 63) - 1

_PART_KEY_FIELDS = {"conv_id": pa.int64(), "section": pa.int64(), "part": pa.int32()}
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_FORMATTED_SCHEMA = pa.schema(
    {**_PART_KEY_FIELDS, "text": pa.string(), "loss_spans": pa.list_(_SPAN_TYPE)}
)
_COUNT_FIELDS = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), pa.int64())
_PARSED_PART_SCHEMA = pa.schema(
    {**_PART_KEY_FIELDS, **_COUNT_FIELDS, "turns": pa.binary(), "trained": pa.binary()}
)
_SUMMARY_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


class Turn(NamedTuple):
    role: str
    text: str


def format_conversations(
    turns_df: DataFrame,
    part_chars: int = PART_CHARS,
    section_turns: int = SECTION_TURNS,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as chat ``text`` with ``loss_spans``.

    Loss spans are the code point ranges of assistant content. A conversation with more than ``section_turns`` rows
    is flagged ``is_cut`` and split into ranges of that many turn numbers, so each ``section`` can be rendered by a
    separate task. Sections are streamed rather than collected: a new ``part`` starts once the current one reaches
    ``part_chars``, and a turn is never split. Sort by ``conv_id``, ``section`` and ``part`` to order the result.

    Turns are ordered by number (nulls last), then by role and text. Duplicate rows are kept as separate turns. A
    null role or text is treated as empty, and rows with a null id form one conversation. Other columns are ignored,
    and empty input returns an empty DataFrame.
    """

    def render_sections(rows: Iterable[tuple]) -> Iterator[tuple]:
        for section_key, section in groupby(rows, itemgetter(0, 1)):
            for part_index, part in enumerate(
                _split_into_parts((Turn(*row[2:]) for row in section), part_chars)
            ):
                yield *section_key, part_index, *render(part)

    def format_by_section(df: DataFrame, section: Column) -> DataFrame:
        partitioned_df = df.withColumn("section", section.cast("long")).repartition(
            "conv_id", "section"
        )
        sorted_df = partitioned_df.sortWithinPartitions(
            "conv_id", "section", asc_nulls_last("turn"), "role", "text"
        )
        return _map_rows(
            sorted_df.select("conv_id", "section", "role", "text"),
            render_sections,
            _FORMATTED_SCHEMA,
        )

    turn_columns = (coalesce(name, lit("")).alias(name) for name in Turn._fields)
    filled_df = turns_df.select(col("conv_id").cast("long"), "turn", *turn_columns)
    long_convs_df = materialize(
        filled_df.groupBy("conv_id").count().where(col("count") > section_turns)
    )
    unsplit_df = format_by_section(
        join_on_keys(filled_df, long_convs_df, ["conv_id"], "left_anti"), lit(0)
    )
    section_id = coalesce(floor(col("turn") / section_turns), lit(_LAST_SECTION))
    split_df = format_by_section(
        join_on_keys(filled_df, long_convs_df, ["conv_id"], "left_semi"), section_id
    )
    return unsplit_df.withColumn("is_cut", lit(False)).union(
        split_df.withColumn("is_cut", lit(True))
    )


def summarize_formatted(df: DataFrame, in_order: bool = False) -> DataFrame:
    """Parse formatted parts and return counts and SHA-256 digests of each conversation's turns and loss text.

    Parts are parsed before any shuffle. Only hashing, which is sequential, needs a conversation's parts in one
    partition. Set ``in_order`` for the direct output of ``format_conversations`` to shuffle only ``is_cut`` rows.
    """
    needs_shuffle = col("is_cut") if in_order else lit(True)
    parsed_df = _map_rows(
        df.where(needs_shuffle).select(_FORMATTED_SCHEMA.names),
        _parse_parts,
        _PARSED_PART_SCHEMA,
    )
    shuffled_summary_df = _map_rows(
        parsed_df.repartition("conv_id").sortWithinPartitions(*_PART_KEY_FIELDS),
        _summarize_conversations,
        _SUMMARY_SCHEMA,
    )
    colocated_df = df.where(~needs_shuffle).select(_FORMATTED_SCHEMA.names)
    return _map_rows(
        colocated_df,
        lambda parts: _summarize_conversations(_parse_parts(parts)),
        _SUMMARY_SCHEMA,
    ).union(shuffled_summary_df)


def render(turns: Sequence[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """Return the chat text and its loss spans, raising each turn's escape level until it round-trips."""
    levels = [0] * len(turns)
    for _ in _ESCAPE_LEVELS:
        text, spans = _serialize_turns(turns, levels)
        if _round_trips(text, turns):
            return text, spans
        levels = [
            level + (not _round_trips(_serialize_turns([turn], [level])[0], [turn]))
            for turn, level in zip(turns, levels)
        ]
    raise ValueError("a chat does not read back as its turns, even fully escaped")


def parse(text: str) -> list[Turn]:
    """Parse a formatted chat into turns in one left-to-right pass. Raise ``ValueError`` if it is malformed."""
    lexemes = _LEXER.split(text)
    if lexemes[:2] != ["", BOS_TOKEN] or lexemes[-1]:
        raise ValueError("a chat must begin with its marker and end with a turn")
    turns, markers, contents = [], (), []
    for segment, marker in zip(lexemes[2::2], lexemes[3::2]):
        if markers or marker in _CLOSING_MARKERS:
            if len(segment) < 2 or segment[0] + segment[-1] != "  ":
                raise ValueError(f"no content before {marker}")
            contents.append(unescape(segment[1:-1]))
        elif segment:
            raise ValueError(f"text outside a turn before {marker}")
        markers += (marker,)
        if markers in _ROLES_BY_MARKERS or markers == CUSTOM_ROLE_MARKERS:
            turns.append(
                Turn(_ROLES_BY_MARKERS[markers], *contents)
                if markers in _ROLES_BY_MARKERS
                else Turn(*contents)
            )
            markers, contents = (), []
        elif len(markers) >= len(CUSTOM_ROLE_MARKERS):
            break
    if markers:
        raise ValueError(f"no turn is marked by {' '.join(markers)}")
    return turns


def unescape(content: str) -> str:
    return _ESCAPE.sub(r"\1", content)


def _escape(content: str, level: int) -> str:
    return _ESCAPE_LEVELS[level].sub(r"\g<0>\\", content) if level else content


def _serialize_turns(
    turns: Sequence[Turn], levels: Sequence[int]
) -> tuple[str, list[tuple[int, int]]]:
    pieces = [BOS_TOKEN]
    spans = []
    length = len(BOS_TOKEN)
    role_start, role_end, turn_end = CUSTOM_ROLE_MARKERS
    for (role, text), level in zip(turns, levels):
        prefix, suffix = ROLE_MARKERS.get(role) or (
            f"{role_start} {_escape(role, level)} {role_end}",
            turn_end,
        )
        content = _escape(text, level)
        if role == TRAINED_ROLE:
            start = length + len(prefix) + 1
            spans.append((start, start + len(content)))
        pieces.append(f"{prefix} {content} {suffix}")
        length += len(pieces[-1])
    return "".join(pieces), spans


def _round_trips(text: str, turns: Sequence[Turn]) -> bool:
    try:
        return parse(text) == list(turns)
    except ValueError:
        return False


def _split_into_parts(turns: Iterable[Turn], part_chars: int) -> Iterator[list[Turn]]:
    part, n_chars = [], 0
    for turn in turns:
        if n_chars >= part_chars:
            yield part
            part, n_chars = [], 0
        part.append(turn)
        n_chars += len(turn.role) + len(turn.text) + _TURN_OVERHEAD_CHARS
    yield part


def _parse_parts(parts: Iterable[tuple]) -> Iterator[tuple]:
    for *part_key, text, spans in parts:
        turns = parse(text)
        turns_text = "".join(f"{turn.role}\n{turn.text}\n" for turn in turns)
        loss_text = "".join(
            unescape(text[span["start"] : span["end"]]) for span in spans
        )
        yield *part_key, len(turns), len(loss_text), len(
            text
        ), turns_text.encode(), loss_text.encode()


def _summarize_conversations(readings: Iterable[tuple]) -> Iterator[tuple]:
    for conv_id, parts in groupby(readings, itemgetter(0)):
        turns_digest = hashlib.sha256()
        loss_digest = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for (
            *_,
            part_turns,
            part_loss_chars,
            part_chars,
            turns_bytes,
            loss_bytes,
        ) in parts:
            turns_digest.update(turns_bytes)
            loss_digest.update(loss_bytes)
            n_turns += part_turns
            loss_chars += part_loss_chars
            formatted_chars += part_chars
        yield conv_id, n_turns, turns_digest.hexdigest(), loss_chars, loss_digest.hexdigest(), formatted_chars


def _map_rows(
    df: DataFrame,
    transform: Callable[[Iterable[tuple]], Iterable[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    """Stream each partition's rows through ``transform``."""
    return df.mapInArrow(
        lambda batches: _to_record_batches(transform(_rows(batches)), schema),
        from_arrow_schema(schema),
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, n_chars = [], 0
    for row in rows:
        buffer.append(dict(zip(schema.names, row)))
        n_chars += sum(len(value) for value in row if isinstance(value, str | bytes))
        if n_chars >= _BATCH_CHARS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_chars = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
