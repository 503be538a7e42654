"""Normalize chat records with different layouts to canonical turns, using a fingerprint of each record's field paths.

A path lists the keys from the root of a JSON record, with ``[]`` for array elements: ``messages[].role``. A layout
declares which paths hold the turns. Supporting a new layout only requires declaring it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import accumulate, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payout_directory.functions.binding import let
from payout_directory.functions.documents import JSON_STRING, is_json, read_json
from payout_directory.functions.text import fill_missing
from payout_directory.llm.corpus import collection_literal, with_struct_fields

TURNS_PER_PART = 1024

_KEY_OR_BRACKET = rf"({JSON_STRING}(?=\s*+:)|[\[\]{{}}])|{JSON_STRING}"


@dataclass(frozen=True)
class FieldTurn:
    """A single turn with a fixed role, read from ``path``. Any text at ``addition`` is appended after a blank line.

    An ``optional`` turn is omitted if the record has no text for it.
    """

    role: str
    path: str
    addition: str | None = None
    optional: bool = False

    def paths(self) -> dict[str, bool]:
        """Map each path this source reads to whether it is required."""
        return {self.path: not self.optional} | (
            {self.addition: False} if self.addition else {}
        )

    def turns(self, record: Column) -> Column:
        """Extract the turn as a single-element array, or an empty array if it is omitted."""
        text = F.concat_ws(
            "\n\n",
            *(
                F.nullif(_extract_path(record, path, "STRING"), F.lit(""))
                for path in self.paths()
            ),
        )
        turns = F.array(_build_turn(F.lit(self.role), text))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class MessageList:
    """One turn per element of ``array``, with its ``role`` mapped through ``aliases``.

    If ``part`` is set, the element's ``text`` may be an array of objects whose values for that key are concatenated.
    """

    array: str
    role: str
    text: str
    part: str | None = None
    aliases: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> dict[str, bool]:
        """Map each path this source reads to whether it is required."""
        text_path = f"{self.text}[].{self.part}" if self.part else self.text
        return {
            f"{self.array}[].{self.role}": True,
            f"{self.array}[].{text_path}": True,
        }

    def turns(self, record: Column) -> Column:
        """Extract the record's messages as an array of turns."""

        def parse_message(message: Column) -> Column:
            role = _extract_path(message, self.role, "STRING")
            text = _extract_path(message, self.text, "STRING")
            if self.part:
                parts = _extract_path(
                    message, self.text, f"ARRAY<STRUCT<`{self.part}`: STRING>>"
                )[self.part]
                text = F.coalesce(F.array_join(parts, ""), text)
            aliases = collection_literal(dict(self.aliases), "map<string, string>")
            return _build_turn(
                let(
                    role, lambda name: F.coalesce(F.try_element_at(aliases, name), name)
                ),
                text,
            )

        return F.transform(
            _extract_path(record, self.array, "ARRAY<STRING>"), parse_message
        )


@dataclass(frozen=True)
class Layout:
    """The ordered sources of a record's turns. ``ignores`` lists paths read by other layouts that may also appear."""

    name: str
    sources: Sequence[FieldTurn | MessageList]
    ignores: Sequence[str] = ()

    def path_sets(self) -> list[frozenset[str]]:
        """Return every set of paths that a record with this layout can have, including parent paths."""
        paths = dict.fromkeys(self.ignores, False)
        for source in self.sources:
            paths |= source.paths()
        required = [path for path, is_required in paths.items() if is_required]
        optional = [path for path, is_required in paths.items() if not is_required]
        subsets = (
            subset
            for size in range(len(optional) + 1)
            for subset in combinations(optional, size)
        )
        return [_with_parent_paths([*required, *subset]) for subset in subsets]


_SYSTEM = FieldTurn("system", "system", optional=True)

# Field names commonly used by public chat and instruction datasets.
LAYOUTS = (
    Layout(
        "messages",
        [_SYSTEM, MessageList("messages", "role", "content")],
        ignores=["prompt"],
    ),
    Layout(
        "message_parts",
        [_SYSTEM, MessageList("messages", "role", "content", part="text")],
    ),
    Layout(
        "contents",
        [
            MessageList(
                "contents", "role", "parts", part="text", aliases={"model": "assistant"}
            )
        ],
    ),
    Layout(
        "speakers",
        [
            _SYSTEM,
            MessageList(
                "conversations",
                "from",
                "value",
                aliases={"human": "user", "gpt": "assistant"},
            ),
        ],
    ),
    Layout(
        "instruction",
        [
            _SYSTEM,
            FieldTurn("user", "instruction", "input"),
            FieldTurn("assistant", "output"),
        ],
    ),
    Layout(
        "context",
        [
            _SYSTEM,
            FieldTurn("user", "instruction", "context"),
            FieldTurn("assistant", "response"),
        ],
    ),
    Layout(
        "prompt",
        [_SYSTEM, FieldTurn("user", "prompt"), FieldTurn("assistant", "completion")],
    ),
    Layout(
        "question",
        [_SYSTEM, FieldTurn("user", "question"), FieldTurn("assistant", "answer")],
    ),
)


def with_canonical_turns(
    records_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns`` (``role``, ``text``) from a JSON or struct ``record`` column.

    The fingerprint hashes only the record's paths that some layout declares, so ids, metadata and key order do not
    affect it. A null role or text becomes an empty string. Records that are null, invalid JSON or of an unknown layout
    are kept with null ``layout`` and ``turns``; use ``layout_census`` to inspect them. Rows are converted
    independently, so duplicates are preserved. Existing columns with these three names are replaced.
    """
    by_fingerprint: dict[str, str] = {}
    for layout in layouts:
        for paths in layout.path_sets():
            fingerprint = hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()
            if by_fingerprint.setdefault(fingerprint, layout.name) != layout.name:
                raise ValueError(
                    f"the layouts {by_fingerprint[fingerprint]} and {layout.name} cannot be told apart"
                )
    declared_paths = sorted(
        {path for layout in layouts for paths in layout.path_sets() for path in paths}
    )
    record = _record_as_json(records_df)

    def parse_record(fingerprint: Column) -> Column:
        name = F.try_element_at(
            collection_literal(by_fingerprint, "map<string, string>"), fingerprint
        )
        branches = (
            F.when(
                name == layout.name,
                F.concat(*(source.turns(record) for source in layout.sources)),
            )
            for layout in layouts
        )
        return F.struct(
            fingerprint.alias("fingerprint"),
            name.alias("layout"),
            F.coalesce(*branches).alias("turns"),
        )

    matched_paths = F.array_intersect(
        collection_literal(declared_paths, "array<string>"), field_paths(record)
    )
    return with_struct_fields(
        records_df, let(F.sha2(F.array_join(matched_paths, "\n"), 256), parse_record)
    )


def layout_census(
    records_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Count ``records`` by their set of ``paths`` and matching ``layout``, which is null if none matches."""
    canonical_df = with_canonical_turns(records_df.select("record"), layouts)
    paths = F.sort_array(field_paths(_record_as_json(records_df))).alias("paths")
    return canonical_df.groupBy("layout", paths).agg(F.count("*").alias("records"))


def field_paths(record: Column) -> Column:
    """Return the distinct paths of all keys in a JSON string, at any depth, or null for invalid JSON."""

    def state(stack: Column, current_path: Column, paths: Column) -> Column:
        return F.struct(
            stack.alias("open"), current_path.alias("here"), paths.alias("found")
        )

    def consume_token(acc: Column, token: Column) -> Column:
        parent = F.get(acc["open"], 0)
        pushed_stack = F.array_prepend(acc["open"], acc["here"])
        path = F.concat_ws(".", parent, token.substr(F.lit(2), F.length(token) - 2))
        return (
            F.when(token == "{", state(pushed_stack, acc["here"], acc["found"]))
            .when(
                token == "[",
                state(
                    pushed_stack,
                    F.concat_ws("", acc["here"], F.lit("[]")),
                    acc["found"],
                ),
            )
            .when(
                token.isin("}", "]"),
                state(
                    F.slice(acc["open"], 2, F.array_size(acc["open"])),
                    parent,
                    acc["found"],
                ),
            )
            .otherwise(
                state(acc["open"], path, F.array_union(acc["found"], F.array(path)))
            )
        )

    tokens = F.array_remove(F.regexp_extract_all(record, F.lit(_KEY_OR_BRACKET), 1), "")
    empty = collection_literal([], "array<string>")
    paths = F.aggregate(
        tokens,
        state(empty, F.lit(None).cast("string"), empty),
        consume_token,
        lambda acc: acc["found"],
    )
    return F.when(is_json(record), paths)


def gather_turn_rows(
    turns_df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Group turns (``conv_id``, ``turn``, ``role``, ``text``) into a messages ``record`` per ``conv_id`` and ``part``.

    Conversations are split into parts of ``turns_per_part`` turn numbers, so a very long one is not collected in a
    single task. Turns without a number form a final part with a null ``part``. Ties are ordered by role and text, and
    duplicates are preserved. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    message = F.struct(
        "turn",
        fill_missing("role", "").alias("role"),
        fill_missing("text", "").alias("content"),
    )
    messages = F.transform(
        F.sort_array(F.collect_list(message)), lambda msg: msg.dropFields("turn")
    )
    by_part = turns_df.groupBy("conv_id", F.expr(f"turn DIV {turns_per_part} AS part"))
    return by_part.agg(F.struct(messages.alias("messages")).alias("record"))


def _record_as_json(records_df: DataFrame) -> Column:
    is_string = dict(records_df.dtypes)["record"] == "string"
    return (
        F.col("record")
        if is_string
        else F.to_json("record", {"ignoreNullFields": "true"})
    )


def _with_parent_paths(paths: Iterable[str]) -> frozenset[str]:
    prefixes = (
        prefix
        for path in paths
        for prefix in accumulate(path.split("."), "{}.{}".format)
    )
    return frozenset(prefix.removesuffix("[]") for prefix in prefixes)


def _extract_path(document: Column, path: str, data_type: str) -> Column:
    keys = path.split(".")
    schema = reduce(
        lambda inner, key: f"STRUCT<`{key}`: {inner}>", reversed(keys), data_type
    )
    return reduce(lambda value, key: value[key], keys, read_json(document, schema))


def _build_turn(role: Column, text: Column) -> Column:
    return F.struct(
        fill_missing(role, "").alias("role"), fill_missing(text, "").alias("text")
    )
