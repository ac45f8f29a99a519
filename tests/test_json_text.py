"""Test strict JSON parsing against Python's parser. The corrupt documents are synthetic."""

import json
from decimal import Decimal
from itertools import product

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlake.functions.identity import parse_id
from feedlake.functions.json_text import (
    parse_array_entries,
    field_types,
    is_json,
    parse_object_fields,
    to_json_object,
    parse_object,
)
from tests.support import get_query_plan, collect_records, table

STRINGS = st.text('ab"\\{}[]:,$ \n\té🚀', max_size=6) | st.sampled_from(
    ['{"id": 1}', "null", "7"]
)
SCALARS = (
    st.none() | st.booleans() | st.integers() | st.sampled_from([1.5, -0.25]) | STRINGS
)
VALUES = st.recursive(
    SCALARS, lambda v: st.lists(v) | st.dictionaries(STRINGS, v), max_leaves=8
)

CORRUPT_JSON = [
    None,
    "",
    '{"id": 1',
    '{"id": 1,}',
    '{"id": 1} tail',
    '{"id": 1}{"id": 2}',
    '{"id": 1},{"id": 2}',
    '{"id": 1}]',
    '{"id": 1}]}',
    '{"id": 1},{"id": 2}]}',
    '{"id":1},{"feedlake_end_mark":""}]} junk',
    '{"id":1},"feedlake_end_mark"]} junk',
    "{'id': 1}",
    '{"id": 01}',
    '{"id": NaN}',
    '{"id": 1, "skipped": "raw\ttab"}',
    '{"id": 1, "skipped": [1 2]}',
]


def evaluate(spark, expression, texts):
    df = table(spark, "text string", [(text,) for text in texts])
    return [
        row["result"] for row in collect_records(df.select(expression.alias("result")))
    ]


def test_rejects_malformed_json(spark):
    assert set(evaluate(spark, is_json(F.col("text")), CORRUPT_JSON)) == {False}
    assert evaluate(spark, parse_object(F.col("text"), ["id"]), CORRUPT_JSON) == [
        None
    ] * len(CORRUPT_JSON)


def test_parsing_truncated_and_mutated_pages_matches_python(spark):
    results = [
        {"id": 12, "title": 'a "b" \\', "authors": [{"name": "é"}]},
        None,
        {"id": "3"},
    ]
    body = json.dumps({"count": -1.5, "results": results, "next": None})
    offsets = range(len(body) + 1)
    texts = [body[:offset] for offset in offsets]
    for typo, deleted_chars in product(["", *'{}[]",:\\0x '], [0, 1]):
        texts += [
            body[:offset] + typo + body[offset + deleted_chars :] for offset in offsets
        ]

    def parse_with_python(text):
        try:
            parsed_results = json.loads(text).get("results")
        except ValueError:
            return None
        return parsed_results if isinstance(parsed_results, list) else None

    entries = evaluate(
        spark,
        parse_array_entries(F.col("text"), "results", ["id"], True)["text"],
        texts,
    )
    parsed = [page and list(map(json.loads, page)) for page in entries]
    assert parsed == list(map(parse_with_python, texts))


@given(values=st.lists(VALUES, min_size=20))
def test_is_json_accepts_any_value_but_parse_object_requires_object(spark, values):
    texts = [f" {json.dumps(value)}\n" for value in values]
    assert set(evaluate(spark, is_json(F.col("text")), texts)) == {True}
    parsed = evaluate(spark, parse_object(F.col("text"), ["id"]).isNotNull(), texts)
    assert parsed == [isinstance(value, dict) for value in values]


@given(arrays=st.lists(st.lists(VALUES, max_size=4), min_size=10))
def test_array_elements_round_trip(spark, arrays):
    bodies = [json.dumps({"results": array}, indent=1) for array in arrays]
    entries = evaluate(
        spark, parse_array_entries(F.col("text"), "results", ["id"], True), bodies
    )
    assert [[json.loads(entry["text"]) for entry in page] for page in entries] == arrays


def test_preserves_numeric_precision(spark):
    numbers = (
        "12345678901234567.89, 1e-400, 1E+400, -0.10, 123456789012345678901234567890"
    )
    item = f'{{"id": 1, "note": "1.50 \\" 2e5", "deep": {{"values": [{numbers}]}}, "last": 1e400}}'
    bodies = [
        f'{{"results": [{elements}]}}'
        for elements in (item, f'{item}, {numbers}, "1.0"')
    ]
    pages = evaluate(
        spark,
        parse_array_entries(F.col("text"), "results", ["id"], True)["text"],
        bodies,
    )
    for body, page in zip(bodies, pages):
        parsed = [json.loads(text, parse_float=Decimal) for text in page]
        assert repr(parsed) == repr(json.loads(body, parse_float=Decimal)["results"])


@given(objects=st.lists(st.dictionaries(STRINGS, VALUES), min_size=20))
def test_non_null_object_fields_round_trip(spark, objects):
    texts = [json.dumps(fields, indent=1) for fields in objects]
    rebuilt = evaluate(spark, to_json_object(parse_object_fields(F.col("text"))), texts)
    non_null = [
        {k: v for k, v in fields.items() if v is not None} for fields in objects
    ]
    assert [json.loads(text or "{}") for text in rebuilt] == non_null


def test_object_fields_are_case_sensitive_and_keep_last_duplicate(spark):
    text = '{"id": 1, "ID": 2, "a": 1, "a": 1.10, "b": 1, "b": null}'
    rebuilt = evaluate(
        spark, to_json_object(parse_object_fields(F.col("text"), skip=["id"])), [text]
    )
    assert rebuilt == ['{"ID":2,"a":1.10}']


def test_non_object_entries_are_not_parsed_as_items(spark):
    body = json.dumps({"results": ['{"id": 1}', {"id": 2}, [{"id": 3}]]})
    ids = parse_array_entries(F.col("text"), "results", ["id"], False)["item"]["id"]
    assert evaluate(spark, ids, [body]) == [[None, "2", None]]


def test_parse_object_keeps_last_value_of_duplicate_key(spark):
    parsed = evaluate(
        spark, parse_object(F.col("text"), ["id"]), ['{"id": 1, "id": 2, "ID": 3}']
    )
    assert parsed == [{"id": "2"}]


def test_field_types_does_not_coerce_strings(spark):
    examples = {
        "null": [None],
        "boolean": [True, False],
        "number": [0, -1.5, 10**30],
        "string": ["", "7", "true", "[]", '{"a": 1}', 'a": "b'],
        "object": [{}, {"a": "b"}],
        "empty_array": [[]],
        "object_array": [[{}, 1]],
        "value_array": [["{"], [None, {}], [[{}]]],
    }
    cases = [
        (value, json_type) for json_type, values in examples.items() for value in values
    ]
    document = json.dumps(
        {f'f"{n}': value for n, (value, _) in enumerate(cases)}, indent=1
    )
    expected = [
        {"field": f'f"{n}', "json_type": json_type}
        for n, (_, json_type) in enumerate(cases)
    ]
    assert evaluate(spark, field_types(F.col("text")), [document, "[1]"]) == [
        expected,
        None,
    ]


def test_parse_id_accepts_only_64_bit_integers(spark):
    valid_ids = [4, -4, 2**63 - 1, -(2**63)]
    invalid_ids = [None, "", "x", "4.0", "1e3", " 4", "4\n", str(2**63)]
    ids = evaluate(spark, parse_id(F.col("text")), [*map(str, valid_ids), *invalid_ids])
    assert ids == valid_ids + [None] * len(invalid_ids)


def test_only_pages_with_float_literals_are_rewritten_before_parsing(spark):
    values = ["1", "1.10", "1.10 ", "1e400\n", "[2.50]", '"1.10,"']
    bodies = [f'{{"results": [{{"a": {value}}}]}}' for value in values]
    texts = parse_array_entries(F.col("text"), "results", ["id"], True)["text"]
    assert evaluate(spark, texts, bodies) == [
        [f'{{"a":{value.strip()}}}'] for value in values
    ]
    pages = spark.range(1).select(F.explode(F.lit(bodies)).alias("text"))
    assert "THEN regexp_replace(text" in get_query_plan(
        pages.select(texts.alias("texts"))
    )


def test_preserves_string_fields_regardless_of_whitespace_and_escapes(spark):
    fields = {
        "a": "plain / ~",
        "b: ": 'q"\\\n',
        "c": "é",
        "d": [":", "x: "],
        "e": {"f": ""},
    }
    colons = [":", ": ", " : ", ":\n  "]
    texts = [json.dumps(fields, separators=(",", colon)) for colon in colons]
    rebuilt = evaluate(spark, to_json_object(parse_object_fields(F.col("text"))), texts)
    assert set(rebuilt) == {
        json.dumps(fields, separators=(",", ":"), ensure_ascii=False)
    }
