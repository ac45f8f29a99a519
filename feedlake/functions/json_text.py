"""Strict JSON parsing.

``from_json`` ignores trailing content after the first value and returns partial results on
error. To detect both cases, the input is wrapped in an envelope and followed by a sentinel. It is
a single complete value if and only if the parser reaches the sentinel next, without error.

A field declared as a string accepts any JSON type: strings yield their content and other types
yield their JSON text. An unexpected type therefore never makes a valid document fail to parse.

The parser rounds decimal numbers to doubles before re-serialising them. Where full precision is
required, those numbers are passed through as tagged strings.
"""

import secrets
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlake.functions.binding import let

_ENVELOPE = "feedlake_envelope"
_SENTINEL_FIELD = "feedlake_end_mark"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

_STRING_CONTENT = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_STRING_LITERAL = f'"{_STRING_CONTENT}"'

# Matches the end of a number with a fraction or exponent. May also match inside a string.
_FRACTION_END = r"[0-9][.eE][0-9eE+-]*+\s*+(?:[,\]}]|\z)"

# Randomly generated per process to avoid collisions with input data.
_END_VALUE, _STRING_TAG, _NUMBER_TAG = (f"x{secrets.token_hex(8)}" for _ in range(3))


def is_json(text: Column) -> Column:
    """Return whether ``text`` is exactly one valid JSON value of any type; false for null."""
    values = _parse_with_sentinel(
        text, "string", f'"{_END_VALUE}"', lambda last: last == _END_VALUE
    )
    return values.isNotNull()


def parse_object(text: Column, fields: Iterable[str]) -> Column:
    """Parse ``fields`` into a struct of strings; null unless ``text`` is one valid JSON object."""
    return let(
        _parse_typed(text, _string_fields_ddl(fields)),
        lambda item: item.dropFields(_SENTINEL_FIELD),
    )


def parse_array_entries(
    text: Column, array_field: str, fields: Iterable[str], with_text: bool
) -> Column:
    """Parse the elements of a JSON object's array field; null if there is no such object or array.

    Each element becomes a struct whose ``item`` holds the requested fields (null for non-objects).
    If ``with_text`` is set, its ``text`` holds the element's JSON at full numeric precision.
    """
    item_type = f"struct<{_string_fields_ddl(fields)}>"

    def build_entry(item: Column, element_json: Column | None) -> Column:
        text_cols = (
            [F.coalesce(element_json, F.lit("null")).alias("text")] if with_text else []
        )
        return F.struct(item.alias("item"), *text_cols)

    def parse_elements(source: Column, element_type: str) -> Column:
        return _parse_typed(source, f"`{array_field}` array<{element_type}>")[
            array_field
        ]

    def parse_mixed_entry(tagged: Column) -> Column:
        return let(
            _untag_value(tagged),
            lambda raw: build_entry(F.from_json(raw, item_type), raw),
        )

    # Fast path for arrays containing only objects. Other arrays use the slower mixed-type fallback.
    items = parse_elements(text, item_type)
    if with_text:
        raw_elements = F.transform(
            parse_elements(_tag_numbers(text), "string"), _untag_numbers
        )
        object_entries = F.zip_with(items, raw_elements, build_entry)
    else:
        object_entries = F.transform(items, lambda item: build_entry(item, None))
    mixed_entries = F.transform(
        parse_elements(_tag_values(text), "string"), parse_mixed_entry
    )
    return F.coalesce(object_entries, F.when(is_json(text), mixed_entries))


def parse_object_fields(text: Column, skip: Iterable[str] = ()) -> Column:
    """Return the non-null top-level fields of a valid JSON object, excluding those in ``skip``.

    Each is a struct of ``field`` and ``value``. The value is JSON text of any type, with strings
    quoted and numeric precision preserved. For duplicate keys, the last value is used.
    """

    def deduplicate_entries(entries: Column) -> Column:
        def should_keep(entry: Column, index: Column) -> Column:
            later_keys = F.slice(entries, index + 2, F.size(entries))["key"]
            return entry["value"].isNotNull() & ~F.array_contains(
                later_keys, entry["key"]
            )

        return F.filter(entries, should_keep)

    parsed = F.from_json(_tag_values(text), "map<string,string>")
    selected_entries = F.filter(
        F.map_entries(parsed), lambda entry: ~entry["key"].isin(list(skip))
    )
    return F.transform(
        let(selected_entries, deduplicate_entries),
        lambda e: F.struct(
            e["key"].alias("field"), _untag_value(e["value"]).alias("value")
        ),
    )


def to_json_object(fields: Column) -> Column:
    """Serialise the output of ``parse_object_fields`` as a JSON object; null if it is empty."""
    members = F.transform(
        fields,
        lambda f: F.concat(_quote_json_string(f["field"]), F.lit(":"), f["value"]),
    )
    return F.when(
        F.size(fields) > 0, F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}"))
    )


def field_types(text: Column) -> Column:
    """Return a JSON object's distinct top-level ``(field, json_type)`` pairs; null for other input.

    The types are null, boolean, number, string, object, empty_array, object_array (its first
    element is an object) and value_array.
    """

    def infer_field_type(field: Column) -> Column:
        value = field["value"]
        json_type = (
            F.when(value.isNull(), "null")
            .when(value.startswith(_STRING_TAG), "string")
            .when(value == "[]", "empty_array")
            .when(value.startswith("[{"), "object_array")
            .when(value.startswith("["), "value_array")
            .when(value.startswith("{"), "object")
            .when(value.isin("true", "false"), "boolean")
            .otherwise("number")
        )
        return F.struct(field["key"].alias("field"), json_type.alias("json_type"))

    fields = F.map_entries(F.from_json(_tag_strings(text), "map<string,string>"))
    is_object = parse_object(text, ["id"]).isNotNull()
    return F.when(is_object, F.array_distinct(F.transform(fields, infer_field_type)))


def _string_fields_ddl(fields: Iterable[str]) -> str:
    return ", ".join(f"`{name}` string" for name in fields)


def _parse_typed(text: Column, fields_ddl: str) -> Column:
    object_type = f"struct<{fields_ddl}, {_SENTINEL_FIELD} string>"
    sentinel = f'{{"{_SENTINEL_FIELD}":"{_END_VALUE}"}}'
    return _parse_with_sentinel(
        text, object_type, sentinel, lambda last: last[_SENTINEL_FIELD] == _END_VALUE
    )[0]


def _parse_with_sentinel(
    text: Column,
    value_type: str,
    sentinel: str,
    is_sentinel: Callable[[Column], Column],
) -> Column:
    """Parse ``text`` into a ``[value, sentinel]`` array; null unless it is exactly one value."""

    def get_values_if_complete(envelope: Column) -> Column:
        values = envelope[_ENVELOPE]
        is_complete = (F.size(values) == 2) & is_sentinel(F.get(values, 1))
        return F.when(envelope["corrupt"].isNull() & is_complete, values)

    wrapped = F.concat(F.lit(f'{{"{_ENVELOPE}":['), text, F.lit(f",{sentinel}]}}"))
    schema = f"{_ENVELOPE} array<{value_type}>, corrupt string"
    return let(
        F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS), get_values_if_complete
    )


def _tag_strings(text: Column) -> Column:
    """Prefix each string value with a tag to distinguish it from other types after parsing.

    A string that follows a colon is a value, so the regex skips trying to match it as a field name.
    """
    field_names_and_syntax = rf'(?:[^"]++|(?<!:|: ){_STRING_LITERAL}\s*+:)*+'
    pattern = rf'\G({field_names_and_syntax}")({_STRING_CONTENT}")'
    return F.regexp_replace(text, pattern, rf"$1\{_STRING_TAG}$2")


def _tag_numbers(text: Column) -> Column:
    """Convert each number with a fraction or exponent to a tagged string.

    A cheap regex pre-check avoids scanning every string literal when there are no such numbers.
    """
    skip_pattern = rf'(?:[^"0-9-]++|{_STRING_LITERAL}|-?[0-9]++(?![.eE]))*+'
    pattern = rf"\G({skip_pattern})(-?[0-9]++[.eE][0-9eE+-]*+)"
    tagged = F.regexp_replace(text, pattern, f'$1"{_NUMBER_TAG}$2"')
    return F.when(text.rlike(_FRACTION_END), tagged).otherwise(text)


def _tag_values(text: Column) -> Column:
    return let(_tag_strings(text), _tag_numbers)


def _untag_numbers(value: Column) -> Column:
    untagged = F.regexp_replace(value, f'"?{_NUMBER_TAG}([0-9.eE+-]++)"?', "$1")
    return F.when(value.contains(_NUMBER_TAG), untagged).otherwise(value)


def _untag_value(value: Column) -> Column:
    """Convert a parsed value with tagged strings and numbers back to JSON text."""
    content = F.replace(value, F.lit(_STRING_TAG))
    as_string = F.when(value.startswith(_STRING_TAG), _quote_json_string(content))
    return as_string.otherwise(_untag_numbers(content))


def _quote_json_string(content: Column) -> Column:
    """Quote text as a JSON string, skipping ``to_json`` in the common case of nothing to escape."""
    fast_path = F.when(
        content.rlike(r"^[ !#-\[\]-~]*+\z"), F.concat(F.lit('"'), content, F.lit('"'))
    )
    return fast_path.otherwise(F.to_json(content.cast("variant")))
