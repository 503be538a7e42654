"""Render canonical turns as a single training text with a loss mask, in a format that round-trips losslessly."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payout_directory.functions.binding import let
from payout_directory.llm.chat_layouts import LAYOUTS, Layout, with_canonical_turns
from payout_directory.llm.corpus import collection_literal, with_struct_fields


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``turn_start``, role, ``role_end``, text, ``turn_end``.

    These markers and the ``reserved`` strings of other templates are control strings. Within a role or text, each is
    escaped with a backslash after its first character and backslashes are doubled, so content cannot inject a turn.
    """

    turn_start: str = "<s>"
    role_end: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: Sequence[str] = (
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|startoftext|>",
        "<|endoftext|>",
    )
    loss_roles: Sequence[str] = ("assistant",)

    def __post_init__(self):
        controls = self.control_strings
        if len(set(controls)) < len(controls) or any(
            len(text) < 2 or "\\" in text for text in controls
        ):
            raise ValueError(
                "control strings must differ, and have two or more characters and no backslash"
            )
        for marker in controls[:3]:
            for other in controls:
                if _overlaps(marker, other) or _overlaps(other, marker):
                    raise ValueError(
                        f"{other!r} could be read into {marker!r} and the text beside it"
                    )

    @property
    def control_strings(self) -> tuple[str, ...]:
        """The three markers, followed by the reserved strings."""
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape all control strings and backslashes in the text."""
        patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.control_strings
        )
        return F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape``."""
        return F.regexp_replace(text, r"\\(\\?)", "$1")

    def render(self, turns: Column) -> Column:
        """Return a struct of ``formatted`` text and ``loss_spans`` (0-based ``start``, ``length``) in code points."""
        start, role_end, end = map(F.lit, self.control_strings[:3])

        def escape_turn(turn: Column) -> Column:
            header = F.concat(start, self.escape(turn["role"]), role_end)
            text = self.escape(turn["text"])
            return F.struct(
                header.alias("head"),
                text.alias("text"),
                turn["role"].isin(*self.loss_roles).alias("loss"),
            )

        def state(length: Column, spans: Column) -> Column:
            return F.struct(length.alias("length"), spans.alias("spans"))

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            offset = acc["length"] + F.length(turn["head"])
            length = F.length(turn["text"])
            new_spans = F.array_append(
                acc["spans"], F.struct(offset.alias("start"), length.alias("length"))
            )
            return state(
                offset + length + len(self.turn_end),
                F.when(turn["loss"], new_spans).otherwise(acc["spans"]),
            )

        def build_output(escaped: Column) -> Column:
            formatted = F.array_join(
                F.transform(
                    escaped, lambda turn: F.concat(turn["head"], turn["text"], end)
                ),
                "",
            )
            initial_state = state(
                F.lit(0),
                collection_literal([], "array<struct<start: int, length: int>>"),
            )
            spans = F.aggregate(escaped, initial_state, accumulate_spans)["spans"]
            return F.struct(formatted.alias("formatted"), spans.alias("loss_spans"))

        return let(F.transform(turns, escape_turn), build_output)

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text back into its original turns."""
        pattern = F.lit(
            "(?s){}(.*?){}(.*?){}".format(*map(re.escape, self.control_strings[:3]))
        )
        return F.zip_with(
            F.regexp_extract_all(formatted, pattern, 1),
            F.regexp_extract_all(formatted, pattern, 2),
            lambda role, text: F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )

    def loss_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the concatenated, unescaped text of all loss spans."""
        texts = F.transform(
            loss_spans,
            lambda span: self.unescape(
                formatted.substr(span["start"] + 1, span["length"])
            ),
        )
        return F.array_join(texts, "")


def _overlaps(left: str, right: str) -> bool:
    """Return whether ``right`` is a proper substring of ``left`` or starts with a proper suffix of it."""
    return (left != right and right in left) or any(
        right.startswith(left[i:]) for i in range(1, len(left))
    )


def format_chats(
    records_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Apply ``with_canonical_turns``, then add ``formatted`` and ``loss_spans`` from ``ChatTemplate.render``.

    Both are null when ``turns`` is null. An empty text in a loss role gets a zero-length span, and text is never
    truncated. Existing columns with these names are replaced.
    """
    return with_struct_fields(
        with_canonical_turns(records_df, layouts), template.render(F.col("turns"))
    )
