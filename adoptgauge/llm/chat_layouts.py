"""Normalize chat records with different layouts into one table of turns using schema fingerprinting.

A record's fingerprint is a hash of its nested field paths. It selects a `Layout`, a declarative mapping of role
and text fields that Spark then applies. Supporting a new source only requires declaring a new layout.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    posexplode_outer,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from adoptgauge.llm.arrays import let
from adoptgauge.llm.batches import apply_sliced_udf

SCHEMA = "fingerprint string, layout string, unread array<string>"


@dataclass(frozen=True)
class Turn:
    """Maps the text at a field path to one turn with a fixed role. Any text at `extra` is appended.

    An `optional` turn is omitted when its text is empty.
    """

    role: str
    text: str
    extra: str | None = None
    optional: bool = False

    def paths(self) -> set[str]:
        """Return the required field paths."""
        return set() if self.optional else {self.text}

    def reads(self) -> set[str]:
        """Return the field paths used to build the turns."""
        return set(filter(None, (self.text, self.extra)))

    def turns(self, record: Column) -> Column:
        """Extract the array of turns from a parsed record."""
        turns = array(
            _build_turn(lit(self.role), _join_paragraphs(record, self.text, self.extra))
        )
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class Messages:
    """Maps each element of the array at a field path to a turn. `aliases` renames roles; other roles are unchanged.

    An element's value at `extra`, such as its tool calls, is appended to its text, as JSON if it is nested.
    """

    at: str
    role: str
    text: str
    aliases: Mapping[str, str] = field(default_factory=dict)
    extra: str | None = None

    def paths(self) -> set[str]:
        """Return the required field paths."""
        return {f"{self.at}[].{self.role}", f"{self.at}[].{self.text}"}

    def reads(self) -> set[str]:
        """Return the field paths used to build the turns."""
        return {
            f"{self.at}[].{path}" for path in (self.role, self.text, self.extra) if path
        }

    def turns(self, record: Column) -> Column:
        """Extract the array of turns from a parsed record."""

        def message_to_turn(message: Column) -> Column:
            role = _extract_text(message, self.role)
            alias_cases = [
                when(role == alias, name) for alias, name in self.aliases.items()
            ]
            return _build_turn(
                coalesce(*alias_cases, role),
                _join_paragraphs(message, self.text, self.extra),
            )

        return transform(
            try_variant_get(record, f"$.{self.at}", "array<variant>"), message_to_turn
        )


@dataclass(frozen=True)
class Exchanges:
    """Maps each (user, assistant) text pair in the array at a field path to two turns. The field is optional."""

    at: str

    def paths(self) -> set[str]:
        """Return the required field paths."""
        return set()

    def reads(self) -> set[str]:
        """Return the field paths used to build the turns."""
        return {f"{self.at}[][]"}

    def turns(self, record: Column) -> Column:
        """Extract the array of turns from a parsed record."""

        def pair_to_turns(pair: Column) -> Column:
            texts = [coalesce(get(pair, index), lit("")) for index in (0, 1)]
            return array(
                _build_turn(lit("user"), texts[0]),
                _build_turn(lit("assistant"), texts[1]),
            )

        pairs = array_compact(
            try_variant_get(record, f"$.{self.at}", "array<array<string>>")
        )
        return coalesce(flatten(transform(pairs, pair_to_turns)), array())


@dataclass(frozen=True)
class Layout:
    """An ordered mapping from the fields of one record format to turns."""

    name: str
    parts: tuple[Turn | Messages | Exchanges, ...]

    def fits(self, paths: set[str]) -> bool:
        """Return whether a record's `field_paths` include every field this layout requires."""
        return all(part.paths() <= paths for part in self.parts)

    def unread(self, paths: set[str]) -> list[str]:
        """Return the record's `field_paths` that are not mapped to any turn."""
        mapped_paths = set().union(*(part.reads() for part in self.parts))

        def matches_path(path: str, mapped: str) -> bool:
            return (
                path == mapped
                or path.startswith((f"{mapped}.", f"{mapped}[]"))
                or mapped.startswith(f"{path}[]")
            )

        return sorted(
            path
            for path in paths
            if not any(matches_path(path, mapped) for mapped in mapped_paths)
        )


SYSTEM = Turn("system", "system", optional=True)
HISTORY = Exchanges("history")
INSTRUCTION = Turn("user", "instruction", "input")
ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}

# Order matters: a record is assigned the first layout whose required fields it has.
LAYOUTS = (
    Layout(
        "content_blocks",
        (SYSTEM, Messages("messages", "role", "content[].text", extra="tool_calls")),
    ),
    Layout("authored_parts", (Messages("messages", "author.role", "content.parts[]"),)),
    Layout(
        "messages",
        (SYSTEM, Messages("messages", "role", "content", extra="tool_calls")),
    ),
    Layout(
        "speakers", (SYSTEM, Messages("conversations", "from", "value", ROLE_ALIASES))
    ),
    Layout("contents", (Messages("contents", "role", "parts[].text", ROLE_ALIASES),)),
    Layout(
        "instruction_output",
        (SYSTEM, HISTORY, INSTRUCTION, Turn("assistant", "output")),
    ),
    Layout(
        "instruction_response",
        (SYSTEM, Turn("user", "instruction", "context"), Turn("assistant", "response")),
    ),
    Layout(
        "prompt_completion",
        (SYSTEM, Turn("user", "prompt"), Turn("assistant", "completion")),
    ),
    Layout(
        "prompt_response",
        (SYSTEM, Turn("user", "prompt"), Turn("assistant", "response")),
    ),
    Layout(
        "question_answer",
        (SYSTEM, Turn("user", "question", "context"), Turn("assistant", "answer")),
    ),
    Layout(
        "query_response",
        (SYSTEM, HISTORY, Turn("user", "query"), Turn("assistant", "response")),
    ),
    # For human preference pairs, train on the chosen response.
    Layout("chosen_messages", (Messages("chosen", "role", "content"),)),
    Layout(
        "prompt_chosen", (SYSTEM, Turn("user", "prompt"), Turn("assistant", "chosen"))
    ),
    # Logs store a request and its response as separate records.
    Layout("prompt", (SYSTEM, Turn("user", "prompt"))),
    Layout("instruction", (SYSTEM, INSTRUCTION)),
    Layout("completion", (Turn("assistant", "completion"),)),
    Layout(
        "choices",
        (
            Messages(
                "choices", "message.role", "message.content", extra="message.tool_calls"
            ),
        ),
    ),
)


def detect_layouts(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Parse the JSON string in `record` and add its `fingerprint`, `layout` and `turns` (role and text).

    `unread` lists the fields not mapped to any turn, so a layout cannot drop content silently. Null roles and
    texts become empty strings. A record that matches no layout is kept, with null layout and turns and all its
    fields in `unread`. Null or malformed JSON has no fingerprint and no fields.
    """
    layout_info = apply_sliced_udf(
        partial(_detect_batch_layouts, layouts=tuple(layouts)), SCHEMA, col("record")
    )
    detected = records.withColumn("layout", layout_info)
    detected = detected.withColumns(
        {name: col("layout")[name] for name in ("fingerprint", "layout", "unread")}
    )

    def extract_turns(record: Column) -> Column:
        turns = {
            layout.name: concat(*(part.turns(record) for part in layout.parts))
            for layout in layouts
        }
        return coalesce(
            *(
                when(col("layout") == name, layout_turns)
                for name, layout_turns in turns.items()
            )
        )

    return detected.withColumn("turns", let(try_parse_json("record"), extract_turns))


def explode_turns(parsed_records: DataFrame) -> DataFrame:
    """Explode parsed records into one row per turn: `conv_id`, the record's `position`, `step`, `role` and `text`."""
    turns = parsed_records.select(
        "conv_id", "position", posexplode_outer("turns").alias("step", "turn")
    )
    return turns.filter(col("step").isNotNull()).select(
        "conv_id", "position", "step", "turn.*"
    )


def field_paths(value: object, path: str = "") -> Iterator[str]:
    """Yield the path of every scalar in parsed JSON. All elements of an array share one path ending in `[]`."""
    if isinstance(value, dict):
        for name, child in value.items():
            yield from field_paths(child, f"{path}.{name}" if path else name)
    elif isinstance(value, list):
        for child in value:
            yield from field_paths(child, f"{path}[]")
    else:
        yield path


def _detect_batch_layouts(
    records: pa.Array, layouts: Sequence[Layout]
) -> pa.StructArray:
    layout_cache: dict[str, tuple[str | None, list[str]]] = {}

    def detect_layout(record: str | None) -> tuple[str | None, str | None, list[str]]:
        try:
            paths = set(field_paths(json.loads(record or "")))
        except (ValueError, RecursionError):
            return None, None, []
        fingerprint = hashlib.blake2b(
            json.dumps(sorted(paths)).encode(), digest_size=8
        ).hexdigest()
        if fingerprint not in layout_cache:
            layout = next((layout for layout in layouts if layout.fits(paths)), None)
            layout_cache[fingerprint] = (
                (layout.name, layout.unread(paths)) if layout else (None, sorted(paths))
            )
        return fingerprint, *layout_cache[fingerprint]

    fields = {
        "fingerprint": pa.string(),
        "layout": pa.string(),
        "unread": pa.list_(pa.string()),
    }
    return pa.array(list(map(detect_layout, records.to_pylist())), pa.struct(fields))


def _build_turn(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


def _join_paragraphs(value: Column, path: str, extra_path: str | None) -> Column:
    """Join the texts at two paths, separated by a blank line when both are non-empty."""
    if extra_path is None:
        return _extract_text(value, path)
    return array_join(
        array_remove(
            array(_extract_text(value, path), _extract_text(value, extra_path)), ""
        ),
        "\n\n",
    )


def _extract_text(value: Column, path: str) -> Column:
    """Extract the text at a path. For a `[]` path, concatenate the elements' texts, falling back to a plain string."""
    outer, array_marker, inner = path.partition("[]")
    candidates = [try_variant_get(value, f"$.{outer}", "string"), lit("")]
    if array_marker:
        elements = try_variant_get(value, f"$.{outer}", "array<variant>")
        candidates.insert(
            0,
            array_join(
                transform(
                    elements, lambda e: try_variant_get(e, f"${inner}", "string")
                ),
                "",
            ),
        )
    return coalesce(*candidates)
