"""Tests comparing column expressions with Python's built-in string, codec and JSON handling."""

import json

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from payout_directory.functions import codes, documents, text
from tests.support import evaluate_expression

NAME_CHARACTERS = "abcxyzABCXYZ  '-.,&()019\t\n\u00a0éÉøØçÇßǆǅİıжЖйЙアン\u0301\u0308🏦"

json_text = st.text(
    st.characters(codec="utf-8", min_codepoint=32) | st.sampled_from('\n\t"\\/'),
    max_size=8,
)
json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-(10**17), 10**17) | json_text,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.text("abA é\uffee🏦", max_size=3), inner, max_size=3),
    max_leaves=6,
)


def compact_elements(key):
    return F.transform(
        documents.elements("value", key, "STRING"), documents.plainly_spelt
    )


def test_title_case_restarts_after_every_uncased_character(spark):
    expected = {
        "o'neil BANK": "O'Neil Bank",
        "AL-AMIN ltd.": "Al-Amin Ltd.",
        "1st bank": "1St Bank",
        "people's  bank ": "People'S  Bank ",
        "SÃO joão": "São João",
        "cre\u0301dit": "Cre\u0301Dit",
        "ΟΔΟΣ ΑΘΗΝΑΣ": "Οδος Αθηνας",
        "アンbank": "アンBank",
        "": "",
        None: None,
    }
    assert evaluate_expression(spark, text.title_case("value"), list(expected)) == list(
        expected.values()
    )


@given(st.lists(st.text(NAME_CHARACTERS, max_size=20), min_size=150, max_size=150))
def test_title_case_matches_python_str_title(spark, names):
    assert evaluate_expression(spark, text.title_case("value"), names) == [
        name.title() for name in names
    ]


def test_long_strings_are_not_truncated(spark):
    name = "é-b " * 50_000
    assert evaluate_expression(spark, text.title_case("value"), [name]) == [
        name.title()
    ]
    assert evaluate_expression(
        spark,
        text.drop_invalid_utf8(F.col("value")),
        [name.encode() + b"\xff"],
        pa.binary(),
    ) == [name]
    note = '"\\' * 50_000 + "🏦"
    [[element]] = evaluate_expression(
        spark, compact_elements("L"), [json.dumps({"L": [{"n": note}]})]
    )
    assert element == json.dumps({"n": note}, ensure_ascii=False, separators=(",", ":"))


# Synthetic byte strings: valid characters mixed with boundary values of the UTF-8 byte ranges.
byte_fragments = st.sampled_from(
    [
        bytes([byte])
        for byte in b"\x00a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe3\xed\xf0\xf4\xf5\xff"
    ]
)
malformed_utf8_bytes = st.lists(
    byte_fragments | st.sampled_from("é\ufffdス🏦\n").map(str.encode), max_size=10
).map(b"".join)


@given(st.lists(malformed_utf8_bytes, min_size=200, max_size=200))
def test_drop_invalid_utf8_matches_python_decode(spark, values):
    cleaned = evaluate_expression(
        spark, text.drop_invalid_utf8(F.col("value")), values, pa.binary()
    )
    assert cleaned == [value.decode(errors="ignore") for value in values]


def test_trigrams_count_code_points(spark):
    actual = evaluate_expression(
        spark, text.trigrams("value"), ["a🏦b\nc", "aaaa", "ab", None]
    )
    assert actual == [["a🏦b", "🏦b\n", "b\nc"], ["aaa"], [], None]


def test_restores_leading_zeros_in_float_formatted_codes(spark):
    values = [
        "101.0",
        "0.0",
        "1234567890123456789012.0",
        "101.00",
        "101.0\n",
        " 101.0",
        "١٠١.0",
        ".0",
        "101",
        None,
    ]
    restored = F.when(
        codes.is_float_formatted("value"), codes.restore_leading_zeros("value", 8)
    )
    assert (
        evaluate_expression(spark, restored, values)
        == ["00000101", "00000000", "1234567890123456789012"] + [None] * 7
    )


def test_normalize_phone_requires_at_least_seven_digits(spark):
    actual = evaluate_expression(
        spark,
        codes.normalize_phone("value"),
        ["(555) 010-0", "+55 50 10", "١٢٣٤٥٦٧", "N/A", None],
    )
    assert actual == ["5550100", None, None, None, None]


def test_canonical_json_requires_exactly_one_valid_value(spark):
    # Synthetic inputs, all intentionally malformed.
    invalid = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}{}',
        '{"a": 1},2',
        '{"a": 1},0]',
        '{"a": NaN}',
        "{'a': 1}",
        "",
        " ",
        None,
        '{"a": "b"},{}',
        '{"a": "b",}',
        '{"a": "\\x"}',
        '{"a": "\n"}',
        "[1,]",
        "1,2",
        "01",
        '"a" "b"',
        "[Infinity]",
    ]
    assert evaluate_expression(spark, documents.canonical_json("value"), invalid) == [
        None
    ] * len(invalid)
    valid = [' {"a": 1}\n', "null", "[]"]
    assert evaluate_expression(spark, documents.canonical_json("value"), valid) == [
        '{"a":1}',
        "null",
        "[]",
    ]


def test_duplicate_json_keys_resolve_to_last_value(spark):
    expected = {
        '{"b": "1", "a": "2", "b": "3"}': '{"a":"2","b":"3"}',
        '{"a": [{"x": 1, "\\u0078": null}], "c": {}, "b": []}': '{"a":[{"x":null}],"b":[],"c":{}}',
    }
    assert evaluate_expression(
        spark, documents.canonical_json("value"), list(expected)
    ) == list(expected.values())
    statuses = [
        '{"s": 1, "s": 0}',
        '{"s": 0, "s": "0"}',
        '{"s": 0, "s": null}',
        '{"s": 0.0}',
        '{"t": {"s": 0}}',
    ]
    assert (
        evaluate_expression(spark, documents.is_integer_zero("value", "s"), statuses)
        == [True] + [False] * 4
    )
    assert evaluate_expression(
        spark, documents.object_entries("value"), ['{"b": "1", "a": "2", "b": "3"}']
    ) == [[("a", "2"), ("b", "3")]]


def test_canonical_json_preserves_values(spark):
    # The lone surrogate is synthetic test data.
    unchanged = [
        '{"a":1e400}',
        f'{{"a":{10**40 + 1}}}',
        f'{{"a":0.{"1" * 50}}}',
        '{"a":"x\\ud83dy"}',
        '{"a":"x?y"}',
    ]
    normalized = {
        '["\\ud83c\\udfe6", "\\\\ud83d", "\\/"]': '["🏦","\\\\ud83d","/"]',
        '["é", 1.50, -0.0, 100.0, 12e-3, 1e40]': f'["é",1.5,0,100,0.012,{10**40}]',
        '["e", 1.50, -0.0, 100.0, 0.0000001]': '["e",1.5,0,100,0.0000001]',
    }
    assert evaluate_expression(
        spark, documents.canonical_json("value"), [*unchanged, *normalized]
    ) == [*unchanged, *normalized.values()]


def test_parses_document_larger_than_128_mib(spark):
    body = F.concat(
        F.lit('{"Padding": ['),
        F.repeat(F.concat(F.lit(f'"{"x" * 1000}'), "id", F.lit('",')), 140_000),
    )
    df = spark.range(1).select(
        F.concat(body, F.lit('0], "List": [{"Name": "Kiosk"}]}')).alias("body")
    )
    names = documents.parse_object_array(
        "body", "List", documents.string_schema(["Name"])
    )["Name"]
    actual = df.select(
        documents.is_object("body"), documents.has_key("body", "List"), names
    ).first()
    assert actual == (True, True, ["Kiosk"])


def test_documents_are_compared_by_value(spark):
    equal = [
        '{"a": 10000000, "b": "\\u00e9"}',
        '{"b":"é","a":10000000.0}',
        '{"a":1e7,"b":"é"}',
        '{"a":1.0E+7,"b":"é"}',
    ]
    different = [
        '{"a":"10000000","b":"é"}',
        '{"a":10000000,"b":"É"}',
        '{"a":10000000,"b":"é","c":null}',
    ]
    digests = evaluate_expression(
        spark, F.hex(documents.document_digest("value")), equal + different
    )
    assert len(set(digests[: len(equal)])) == 1
    assert len(set(digests)) == 1 + len(different)


@given(st.lists(json_values, min_size=60, max_size=60))
def test_canonical_json_is_compact_sorted_and_unescaped(spark, values):
    actual = evaluate_expression(
        spark,
        documents.canonical_json("value"),
        [json.dumps(value) for value in values],
    )
    assert actual == [
        json.dumps(value, ensure_ascii=False, separators=(",", ":"), sort_keys=True)
        for value in values
    ]


@given(st.lists(json_values, min_size=60, max_size=60))
def test_compact_elements_preserves_key_order_and_types(spark, values):
    objects = [
        {
            "z": value,
            "a": [1.0, 0.25, 12345678.5, 20000000.0, 0.0005, "1e5]", "\\uD83C"],
        }
        for value in values
    ]
    [actual] = evaluate_expression(
        spark, compact_elements("List"), [json.dumps({"List": objects})]
    )
    assert actual == [
        json.dumps(item, ensure_ascii=False, separators=(",", ":")) for item in objects
    ]
