"""Validate, parse, normalise and compare JSON documents of any size. For duplicate keys, the last value is used.

Parsing uses ``from_json``, which ignores content after the first value and does not distinguish ``0`` from ``"0"``.
Validation therefore appends a checksum to the document, and types are inferred from ``blank_string_values`` output.
Variants preserve types but reject large documents and duplicate keys, round numbers and corrupt non-ASCII text, so
they are used only for values they can represent losslessly.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payout_directory.functions.binding import let, with_computed_once
from payout_directory.functions.numbers import (
    normalize_number,
    expand_scientific_notation,
)

_JSON_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
JSON_STRING = f'"{_JSON_STRING_BODY}"'

_NO_LIMIT = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": _NO_LIMIT,
    "maxNumLen": _NO_LIMIT,
}

_OBJECT_START = r"\A\s*+\{"
_NON_STRING_VALUE = r'"\s*+:\s*+[^"]'
_EXPONENT = r"\d[eE][+-]?\d+\s*(?:[,\]}]|\z)"
_ESCAPED_SURROGATE = r"\\u[dD][89a-fA-F]"
_LONE_SURROGATE = (
    rf"\A(?:[^\\]++|\\u[dD][89abAB]..\\u[dD][c-fC-F]|(?!{_ESCAPED_SURROGATE})\\.)*+\\"
)
_VARIANT_UNSAFE_PATTERN = rf"[^\x00-\x7F]|\\u|[\d.]{{19}}|{_EXPONENT}"


def is_json(text: Column | str) -> Column:
    """Check whether the entire text is a single JSON value."""
    is_single_value = F.get(_parse_with_checksum(text, "STRING"), 1).eqNullSafe(
        _checksum_json(text)
    )
    return F.when(F.rlike(text, F.lit(_OBJECT_START)), is_object(text)).otherwise(
        is_single_value
    )


def is_object(text: Column | str) -> Column:
    """Check whether the entire text is a single JSON object, without materialising its members."""
    checksum_ok = F.get(_parse_with_checksum(text, "STRUCT<seal: STRING>"), 1)[
        "seal"
    ].eqNullSafe(F.xxhash64(text).cast("string"))
    return F.coalesce(F.rlike(text, F.lit(_OBJECT_START)) & checksum_ok, F.lit(False))


def has_key(document: Column | str, key: str) -> Column:
    """Check whether a valid JSON object has the top-level key, even if its value is null."""
    return F.array_contains(F.json_object_keys(document), key)


def is_integer_zero(document: Column | str, key: str) -> Column:
    """Check whether ``key`` in a valid JSON object holds the integer ``0``. ``"0"`` and ``0.0`` do not match."""

    def is_zero(value: Column) -> Column:
        return F.coalesce(
            (F.schema_of_variant(value) == "BIGINT") & (value.try_cast("bigint") == 0),
            F.lit(False),
        )

    return let(read_json(document, f"{key} VARIANT")[key], is_zero)


def read_json(text: Column | str, schema: str) -> Column:
    """Parse strict JSON with ``from_json``, allowing strings and numbers of any length."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def with_parsed_document(df: DataFrame, column: str, schema: str) -> DataFrame:
    """Parse ``column`` into ``document`` using ``schema``, dropping rows where it is not a valid JSON object."""
    document = F.when(is_object(column), read_json(column, schema))
    return with_computed_once(df, "document", document).filter("document IS NOT NULL")


def string_schema(keys: Iterable[str]) -> str:
    """Build a schema that reads ``keys`` as strings. Numbers become text; null or missing values become null."""
    return f"STRUCT<{', '.join(f'{key}: STRING' for key in keys)}>"


def blank_string_values(valid_json: Column | str) -> Column:
    """Empty every string except keys in valid JSON, so that a value's type can be inferred when read as text."""
    return F.regexp_replace(
        valid_json, rf'({JSON_STRING}\s*+:)|("){_JSON_STRING_BODY}(")', "$1$2$3"
    )


def json_type(blanked_value: Column) -> Column:
    """Return the JSON type of a value read from ``blank_string_values`` output.

    The result is ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``.
    """
    return (
        F.when(blanked_value.isNull(), "null")
        .when(blanked_value == "", "string")
        .when(blanked_value.startswith("{"), "object")
        .when(blanked_value.startswith("["), "array")
        .when(blanked_value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def object_entries(document: Column | str) -> Column:
    """Return a valid JSON object's ``key`` and ``value`` pairs as strings, deduplicated by key."""

    def deduplicate_keys(entries: Column) -> Column:
        keys, size = entries["key"], F.array_size(entries)
        deduped = F.filter(
            entries,
            lambda entry, i: ~F.array_contains(
                F.slice(keys, i + 2, size), entry["key"]
            ),
        )
        return F.when(F.array_size(F.array_distinct(keys)) == size, entries).otherwise(
            deduped
        )

    return let(
        F.map_entries(read_json(document, "MAP<STRING, STRING>")), deduplicate_keys
    )


def elements(text: Column | str, key: str, element_type: str) -> Column:
    """Parse the array under ``key``. Objects read as ``STRING`` become compact JSON with key order preserved."""
    return read_json(text, f"{key} ARRAY<{element_type}>")[key]


def parse_object_array(text: Column | str, key: str, schema: str) -> Column:
    """Parse the array of objects under ``key``, replacing non-object elements with null."""

    def parse_object(element: Column, blanked_value: Column) -> Column:
        return F.when(blanked_value.startswith("{"), read_json(element, schema))

    per_element = F.zip_with(
        elements(text, key, "STRING"),
        elements(blank_string_values(text), key, "STRING"),
        parse_object,
    )
    return F.coalesce(elements(text, key, schema), per_element)


def to_json_string(text: Column | str) -> Column:
    """Encode text as a JSON string with minimal escaping."""
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def plainly_spelt(text: Column | str) -> Column:
    """Undo the scientific notation and emoji escapes that ``from_json`` introduces when it reserialises an object."""
    tokens = F.regexp_extract_all(
        text, F.lit(rf'{JSON_STRING}|-?\d[\d.eE+-]*+|[^"\d-]++'), 0
    )
    normalized = F.transform(
        tokens,
        lambda t: F.when(t.startswith('"'), _normalize_json_string(t)).otherwise(
            expand_scientific_notation(t)
        ),
    )
    needs_normalization = F.rlike(text, F.lit(f"{_EXPONENT}|{_ESCAPED_SURROGATE}"))
    return F.coalesce(F.when(needs_normalization, F.array_join(normalized, "")), text)


def canonical_json(column: str) -> Column:
    """Return the canonical form shared by all equivalent JSON documents, or null for invalid JSON.

    The output is compact, with unique sorted keys and minimal escaping, and writes ``1.0`` and ``1e0`` as ``1``.
    The conversion is lossless: strings with a lone surrogate and numbers with a very large exponent are left as is.
    """
    return _canonical_json(SparkContext.getOrCreate(), column)


def document_digest(column: str) -> Column:
    """Return the 32-byte SHA-256 of the canonical JSON, so documents can be compared without shuffling them."""
    return F.unhex(F.sha2(canonical_json(column), 256))


def struct_to_json(struct_col: Column | str) -> Column:
    """Serialise a struct of strings to compact JSON, omitting null fields."""
    return F.to_json(struct_col, {"ignoreNullFields": "true"})


def struct_digest(column: str, keys: Iterable[str]) -> Column:
    """Hash a struct of strings with the given ``keys``. Matches ``document_digest`` but is much cheaper."""
    return F.unhex(
        F.sha2(
            struct_to_json(F.struct(*(f"{column}.{key}" for key in sorted(keys)))), 256
        )
    )


def _checksum_json(text: Column | str) -> Column:
    return F.concat(F.lit('{"seal":"'), F.xxhash64(text).cast("string"), F.lit('"}'))


def _parse_with_checksum(text: Column | str, element_type: str) -> Column:
    """Parse ``[text, checksum]`` as an array. The checksum is the second element only if the text is a single value."""
    return read_json(
        F.concat(F.lit("["), text, F.lit(","), _checksum_json(text), F.lit("]")),
        f"ARRAY<{element_type}>",
    )


@lru_cache(maxsize=8)
def _canonical_json(_context: SparkContext, column: str) -> Column:
    """Build the canonical JSON expression, which is cached because it is large.

    Two fast paths cover most documents and produce the same output as ``_canonicalize_tokens``.
    """
    text = F.col(column)

    def canonicalize_string_map(parsed: Column) -> Column:
        document = parsed[0]
        checksum_ok = F.get(parsed, 1)["seal"] == F.xxhash64(text).cast("string")
        has_unique_keys = F.array_size(
            F.array_distinct(F.map_keys(document))
        ) == F.size(document)
        return F.when(
            checksum_ok,
            F.when(
                has_unique_keys,
                F.to_json(F.map_from_entries(F.sort_array(F.map_entries(document)))),
            ),
        )

    is_string_map = (
        text.startswith("{")
        & ~text.rlike(_NON_STRING_VALUE)
        & ~text.rlike(_ESCAPED_SURROGATE)
    )
    variant_json = F.when(
        ~text.rlike(_VARIANT_UNSAFE_PATTERN), F.to_json(F.try_parse_json(text))
    )
    return F.coalesce(
        F.when(
            is_string_map,
            let(
                _parse_with_checksum(text, "MAP<STRING, STRING>"),
                canonicalize_string_map,
            ),
        ),
        F.when(is_json(text), F.coalesce(variant_json, _canonicalize_tokens(text))),
    )


def _canonicalize_tokens(valid_json: Column) -> Column:
    """Build canonical JSON token by token, using a stack with one frame of items per open array or object."""

    def append_to_top(stack: Column, item: Column) -> Column:
        return F.concat(F.array(F.array_append(stack[0], item)), pop_frame(stack))

    def pop_frame(stack: Column) -> Column:
        return F.slice(stack, 2, F.array_size(stack))

    def consume_token(stack: Column, token: Column) -> Column:
        scalar = F.when(token.startswith('"'), _normalize_json_string(token)).otherwise(
            normalize_number(token)
        )
        array_json = F.concat(F.lit("["), F.array_join(stack[0], ","), token)
        container_json = F.when(token == "]", array_json).otherwise(
            _build_sorted_object(stack[0])
        )
        return (
            F.when(token.isin("[", "{"), F.concat(empty_frame, stack))
            .when(token.isin("]", "}"), append_to_top(pop_frame(stack), container_json))
            .otherwise(append_to_top(stack, scalar))
        )

    empty_frame = F.array(F.array()).cast("array<array<string>>")
    tokens = F.regexp_extract_all(
        valid_json, F.lit(rf"{JSON_STRING}|[\[\]{{}}]|[\w.+-]++"), 0
    )
    return F.aggregate(tokens, empty_frame, consume_token)[0][0]


def _build_sorted_object(items: Column) -> Column:
    """Build a JSON object from alternating keys and values, sorted and deduplicated by key."""

    def build_entry(item: Column, i: Column) -> Column:
        member = F.concat(item, F.lit(":"), items[i + 1]).alias("member")
        return F.when(
            i % 2 == 0,
            F.struct(_decode_json_string(item), item.alias("key"), i, member),
        )

    def deduplicate_keys(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, i: ~entry["key"].eqNullSafe(F.get(entries, i + 1)["key"]),
        )["member"]

    members = let(
        F.sort_array(F.array_compact(F.transform(items, build_entry))), deduplicate_keys
    )
    return F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}"))


def _decode_json_string(token: Column) -> Column:
    unescaped = read_json(F.concat(F.lit("["), token, F.lit("]")), "ARRAY<STRING>")[0]
    return F.when(token.contains("\\"), unescaped).otherwise(F.btrim(token, F.lit('"')))


def _normalize_json_string(token: Column) -> Column:
    can_normalize = token.contains("\\") & ~token.rlike(_LONE_SURROGATE)
    return F.when(can_normalize, to_json_string(_decode_json_string(token))).otherwise(
        token
    )
