"""Render chat turns as training text with a loss mask, in a format that can be parsed back losslessly."""

from __future__ import annotations

import re
from dataclasses import astuple, dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    collect_list,
    concat,
    expr,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from adoptgauge.errors import InvalidSettingError
from adoptgauge.llm.arrays import prefix_scan

ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the format of a turn: `opening`, role, `separator`, text, `closing` and a newline.

    In roles and texts, backslashes are doubled and a backslash is inserted after the first character of each control
    string. This prevents turn injection, even with a tokenizer that treats the control strings as special tokens.
    """

    opening: str = "<turn>"
    separator: str = "<says>"
    closing: str = "</turn>"

    def __post_init__(self) -> None:
        controls = astuple(self)
        if any(
            len(control) < 2 or ESCAPE in control or "\n" in control
            for control in controls
        ):
            raise InvalidSettingError(
                "a control string needs two characters, and no backslash or line break"
            )
        if any(
            a[0] in a[1:] + b[1:] or a.startswith(b)
            for a, b in permutations(controls, 2)
        ):
            raise InvalidSettingError("control strings must not be able to overlap")

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings. Null becomes an empty string."""
        text = replace(coalesce(text, lit("")), lit(ESCAPE), lit(ESCAPE * 2))
        for control in astuple(self):
            text = replace(text, lit(control), lit(control[0] + ESCAPE + control[1:]))
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse `escape` to recover the original text."""
        return regexp_replace(text, f"(?s){re.escape(ESCAPE)}(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text back into an array of `role` and `text` structs."""
        opening, separator, closing = map(re.escape, astuple(self))
        turn_pattern = lit(f"(?s){opening}(.*?){separator}(.*?){closing}")
        return zip_with(
            regexp_extract_all(formatted, turn_pattern, 1),
            regexp_extract_all(formatted, turn_pattern, 2),
            lambda role, text: struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )

    def read_loss(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text of all loss spans, concatenated without a separator."""
        texts = transform(
            loss_spans,
            lambda span: formatted.substr(
                span["start"] + 1, span["end"] - span["start"]
            ),
        )
        return self.unescape(array_join(texts, ""))


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_role: str = "assistant",
    piece_positions: int = 128,
) -> DataFrame:
    """Format the output of `explode_turns` as rows of `conv_id`, `piece`, `formatted` and `loss_spans`.

    Each conversation is split into ordered pieces of `piece_positions` consecutive positions, so a very long
    conversation is distributed across tasks. A loss span gives the `start` (zero-based, in code points) and
    exclusive `end` of the escaped text of one `loss_role` turn.

    Turns are sorted by position and step, with ties broken by role and text; duplicates are kept. Turns with no
    position go last, in a null piece. Null roles and texts become empty, and a null `conv_id` forms its own group.
    """
    filled = turns.select("conv_id", "position", "step", "role", "text").fillna(
        "", ["role", "text"]
    )
    pieces = filled.groupBy(
        "conv_id", expr(f"position div {piece_positions:d}").alias("piece")
    )
    pieces = pieces.agg(
        sort_array(collect_list(struct("position", "step", "role", "text"))).alias(
            "turns"
        )
    )
    suffix = template.closing + "\n"

    def escape_turn(turn: Column) -> Column:
        header = concat(
            lit(template.opening),
            template.escape(turn["role"]),
            lit(template.separator),
        )
        body = template.escape(turn["text"])
        return struct(
            header.alias("head"),
            body.alias("body"),
            (turn["role"] == loss_role).alias("learned"),
        )

    def build_loss_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(suffix)
        return when(
            turn["learned"],
            struct((end - length(turn["body"])).alias("start"), end.alias("end")),
        )

    turn_texts = transform(
        "turns", lambda turn: concat(turn["head"], turn["body"], lit(suffix))
    )
    end_offsets = prefix_scan(transform(turn_texts, length), lambda a, b: a + b)
    return pieces.withColumn("turns", transform("turns", escape_turn)).select(
        "conv_id",
        "piece",
        array_join(turn_texts, "").alias("formatted"),
        array_compact(zip_with("turns", end_offsets, build_loss_span)).alias(
            "loss_spans"
        ),
    )
