"""Column expressions for JSON object strings whose schema is not known in advance.

``is_json_object`` and ``parse_with_checksum`` accept any string. The others expect a single
well-formed object.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_remove,
    concat,
    concat_ws,
    from_json,
    get,
    json_object_keys,
    lit,
    map_entries,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    schema_of_variant,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    url_decode,
    url_encode,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

_STRING = r'"((?:[^"\\]++|\\.)*+)"'

# Fast path for the typical client payload: a flat object without whitespace or escapes.
_PLAIN_STRING = r'"[^"\\\x00-\x1f]*+"'
_PLAIN_FIELD = f"{_PLAIN_STRING}:(?:{_PLAIN_STRING}|[1-9][0-9]{{0,19}}+|0|null)"
_PLAIN_OBJECT = rf"\A\{{{_PLAIN_FIELD}(?:,{_PLAIN_FIELD})*+\}}\z"

# The parser would convert these numbers to doubles, turning 2.10 into 2.1. To preserve them, they
# are quoted and prefixed with a marker made of two Unicode noncharacters before parsing.
_LOSSY_NUMBER = r"(?:-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+|-0)(?=\s*+[,}\]])"
_NEXT_LOSSY_NUMBER = (
    rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^":,\[]++|[:,\[](?!\s*+{_LOSSY_NUMBER}))*+[:,\[]\s*+)'
    f"({_LOSSY_NUMBER})"
)
# Matches the start of any such number, as a much cheaper pre-check.
_LOSSY_NUMBER_START = r"[:,\[]\s*+(?:-0|-?[0-9]++[.eE])"
_NUMBER_MARKER = "\ufdd0\ufdef"


def _checksum(text: Column) -> Column:
    return xxhash64(text).cast("string")


def parse_with_checksum(text: Column, fields: Sequence[str]) -> Column:
    """Parse the top-level ``fields`` as strings, for use with ``extract_verified_fields``.

    ``from_json`` ignores anything after the first value, so it would accept two messages merged
    into one line. The text is therefore parsed inside an array, between two sentinels holding its
    checksum. They are the first and third elements only if exactly one value lies between them.
    """
    sentinel = concat(lit(f'{{"{fields[0]}":"'), _checksum(text), lit('"}'))
    marked = regexp_replace(text, _NEXT_LOSSY_NUMBER, f'$1"{_NUMBER_MARKER}$2"')
    body = when(text.rlike(_LOSSY_NUMBER_START), marked).otherwise(text)
    envelope = concat(
        lit('{"items":['), sentinel, lit(","), body, lit(","), sentinel, lit("]}")
    )
    item_schema = ", ".join(f"`{name}` STRING" for name in fields)
    return from_json(
        envelope,
        f"items ARRAY<STRUCT<{item_schema}>>, fault STRING",
        _STRICT_JSON_OPTIONS,
    )


def extract_verified_fields(
    parsed: Column, text: Column, fields: Sequence[str]
) -> Column:
    """Extract a struct of ``fields`` from the result of ``parse_with_checksum``.

    Returns null unless ``text`` is exactly one object. Numbers keep their original formatting at
    any nesting depth.
    """
    header, body, trailer = (get(parsed["items"], position) for position in range(3))
    checksums_match = (header[fields[0]] == _checksum(text)) & (
        trailer[fields[0]] == header[fields[0]]
    )
    marker_pattern = f'\\A{_NUMBER_MARKER}|"{_NUMBER_MARKER}([^"]*)"'

    def strip_markers(value: Column) -> Column:
        restored = regexp_replace(value, marker_pattern, "$1")
        return when(value.contains(_NUMBER_MARKER), restored).otherwise(value)

    values = struct(*(strip_markers(body[name]).alias(name) for name in fields))
    return when(parsed["fault"].isNull() & checksums_match & body.isNotNull(), values)


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one well-formed object. Plain objects skip the parser."""
    fields = ["seal"]
    is_parseable = _evaluate_once(
        parse_with_checksum(text, fields),
        lambda parsed: extract_verified_fields(parsed, text, fields).isNotNull(),
    )
    return text.isNotNull() & (text.rlike(_PLAIN_OBJECT) | is_parseable)


def get_string_field(text: Column, name: str) -> Column:
    """Return the top-level field ``name`` if it is a string, otherwise null."""
    return _evaluate_once(
        from_json(text, f"`{name}` VARIANT")[name],
        lambda value: when(schema_of_variant(value) == "STRING", value.cast("string")),
    )


def set_number_field(text: Column, name: str, value: Column) -> Column:
    """Set the top-level field ``name`` to ``value`` and return the object as a single line.

    The string is edited directly rather than re-serialized, so numbers keep their precision.
    Usually the field is just prepended. Objects that already contain it, have duplicate keys, span
    lines or escape letters are normalized, so that a substring search agrees with a JSON parser.
    """
    new_field = concat(lit(f'"{name}":'), value.cast("string"))
    can_prepend = (
        text.startswith('{"')
        & ~text.rlike(r"[\r\n]|\\u00[4-7]")
        & ~_evaluate_once(array_append(json_object_keys(text), name), _has_duplicates)
    )
    prepended = concat(lit("{"), new_field, lit(","), substr(text, lit(2)))
    normalized = concat_ws(",", new_field, _normalize_fields(text, without=name))
    return when(can_prepend, prepended).otherwise(
        concat(lit("{"), normalized, lit("}"))
    )


def get_field_types(text: Column) -> Column:
    """Return the top-level fields as an array of ``(name, json_type)``, keeping the last per key.

    Spark parses ``"1"`` and ``1`` to the same string, so every JSON string is first prefixed with
    ``s``. The first character of a value then identifies its type.
    """

    def infer_field_type(entry: Column) -> Column:
        first_char = substring(entry["value"], 1, 1)
        json_type = (
            when(first_char == "s", "string")
            .when(first_char.isNull(), "null")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        name = substr(entry["key"], lit(2))
        return struct(name.alias("name"), json_type.alias("json_type"))

    prefixed_map = from_json(
        regexp_replace(text, _STRING, '"s$1"'), "map<string, string>"
    )
    return transform(
        _evaluate_once(map_entries(prefixed_map), _keep_last_per_key), infer_field_type
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]


def _has_duplicates(names: Column) -> Column:
    return size(array_distinct(names)) < size(names)


def _keep_last_per_key(entries: Column) -> Column:
    keys = entries["key"]

    def is_last(entry: Column, i: Column) -> Column:
        return ~array_contains(F.slice(keys, i + 2, size(keys)), entry["key"])

    return when(_has_duplicates(keys), F.filter(entries, is_last)).otherwise(entries)


def _normalize_fields(text: Column, without: str) -> Column:
    """Return single-line ``"name":value`` pairs, deduplicated by key and excluding ``without``."""

    def to_entry(field: Column) -> Column:
        key = json_object_keys(concat(lit("{"), field, lit("}")))[0]
        return struct(key.alias("key"), field.alias("field"))

    # Line breaks and tabs are always escaped inside strings, so this only strips formatting
    # whitespace and the outer braces.
    line = regexp_replace(text, r"\A\s*\{\s*|\}\s*\z|[\r\n\t]", "")
    entries = _evaluate_once(
        transform(_split_fields(_unescape_letters(line)), to_entry), _keep_last_per_key
    )
    return F.filter(entries, lambda entry: entry["key"] != without)["field"]


def _unescape_letters(text: Column) -> Column:
    """Decode ``\\u``-escaped ASCII letters via percent-encoding."""
    encoded = replace(url_encode(text), lit("%5C%5C"), lit("\\\\"))
    return url_decode(
        regexp_replace(encoded, "(?i)%5Cu00([46][1-9a-f]|[57][0-9a])", "%$1")
    )


def _split_fields(line: Column) -> Column:
    """Split a line of ``"name":value`` pairs on commas outside strings and brackets."""

    def append_segment(acc: Column, segment: Column) -> Column:
        without_strings = regexp_replace(segment, _STRING, "")
        depth_delta = regexp_count(without_strings, lit(r"[{\[]")) - regexp_count(
            without_strings, lit(r"[}\]]")
        )
        separator = when(acc["depth"] == 0, "\n").otherwise(",")
        return struct(
            concat(acc["text"], separator, segment).alias("text"),
            (acc["depth"] + depth_delta).alias("depth"),
        )

    segments = regexp_extract_all(line, lit(f'(?:{_STRING}|[^",]++)++'), 0)
    initial = struct(lit("").alias("text"), lit(0).alias("depth"))
    return array_remove(
        split(aggregate(segments, initial, append_segment)["text"], "\n"), ""
    )
