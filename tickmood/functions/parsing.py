"""Strict parsers for the numbers, timestamps and JSON that producers send.

Each returns null for malformed input. Spark's built-in casts are more lenient: they accept
``NaN``, ``1d`` or a bare year, and its JSON parser ignores anything after the first value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    replace,
    reverse,
    size,
    struct,
    substr,
    substring,
    transform,
    try_validate_utf8,
    unix_micros,
    when,
    xxhash64,
)

from tickmood.functions.clock import from_epoch_micros

_NUMBER = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
_STANDARD_TIME = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"
_EXTENDED_TIME = r"\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d([.,]\d+)?)?"
_BASIC_TIME = r"\d{8}T\d{4}(\d\d([.,]\d+)?)?"
_TIME_FIELDS = r"\A(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d):?(\d*)[.,]?(\d*)"
_ZONE = r"(Z|[+-]\d\d(:?\d\d)?)"
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_FIELD = "end_of_input"


def read_number(text: Column) -> Column:
    """Parse a decimal number with an optional sign and exponent."""
    return when(text.rlike(_NUMBER), text.try_cast("double"))


def parse_json_number(field: Column, raw_json: Column, field_name: str) -> Column:
    """Parse a ``field`` from :func:`parse_json_fields` that holds a number or a quoted number.

    A number that overflows a double is extracted as the same text as a string containing a
    quoted "Infinity", so such a field is parsed again from ``raw_json`` by ``field_name``.
    """
    overflow_value = from_json(raw_json, f"{field_name} double", _STRICT_JSON)[
        field_name
    ]
    return when(field.endswith('Infinity"'), overflow_value).otherwise(
        read_number(field)
    )


def read_local_time(text: Column) -> Column:
    """Parse a timezone-naive ISO 8601 timestamp (basic or extended, minute precision or finer)."""
    return _normalize_timestamp(text, "").try_cast("timestamp_ntz")


def parse_utc_time(text: Column) -> Column:
    """Like :func:`read_local_time`, but also accept a zone offset and convert to UTC."""
    zoned_timestamp = _normalize_timestamp(text, _ZONE).try_cast("timestamp_ltz")
    return coalesce(
        from_epoch_micros(unix_micros(zoned_timestamp)), read_local_time(text)
    )


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(data.cast("string"))


def parse_json_fields(text: Column, field_names: tuple[str, ...]) -> Column:
    """Parse the named top-level fields of exactly one JSON object into a struct of strings."""
    fields_ddl = ", ".join(f"{name}: string" for name in (*field_names, _END_FIELD))
    return _parse_single_object(text, f"struct<{fields_ddl}>")


def parse_json_shape(text: Column) -> Column:
    """Extract the top-level keys and types of exactly one JSON object, for :func:`field_types`.

    Objects with the same structure produce equal results.
    """
    # Values are parsed as strings, so prefix each JSON string with "s" to distinguish "1" from 1.
    prefixed_json = regexp_replace(text, _JSON_STRING, '"s$1"')
    return transform(
        map_entries(_parse_single_object(prefixed_json, "map<string, string>")),
        lambda entry: struct(
            entry["key"].alias("key"), _json_type(entry["value"]).alias("type")
        ),
    )


def field_types(shape: Column) -> Column:
    """Return ``(field_name, json_type)`` per top-level field, keeping the last duplicate key."""
    reversed_fields = reverse(shape)
    deduplicated_fields = F.filter(
        reversed_fields,
        lambda field, index: array_position(reversed_fields["key"], field["key"])
        == index + 1,
    )
    return transform(
        deduplicated_fields,
        lambda field: struct(
            substr(field["key"], lit(2)).alias("field_name"),
            field["type"].alias("json_type"),
        ),
    )


def _normalize_timestamp(text: Column, zone_pattern: str) -> Column:
    """Normalize a timestamp ending in ``zone_pattern`` to the format Spark casts correctly."""
    reformatted = regexp_replace(text, _TIME_FIELDS, r"$1-$2-$3T$4:$5:$6.$7\0")
    return when(text.rlike(rf"\A{_STANDARD_TIME}{zone_pattern}\z"), text).when(
        text.rlike(rf"\A({_EXTENDED_TIME}|{_BASIC_TIME}){zone_pattern}\z"),
        replace(reformatted, lit(":."), lit(":00.")),
    )


def _json_type(prefixed_value: Column) -> Column:
    first_char = substring(prefixed_value, 1, 1)
    return (
        when(first_char.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def _parse_single_object(text: Column, object_type: str) -> Column:
    """Parse exactly one JSON object by wrapping it as ``[text, sentinel]``.

    The sentinel is parsed as the second element only if the text is a single complete value.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(f',{{"{_END_FIELD}":"'), sentinel, lit('"}]'))
    valid_parses = F.filter(
        array(from_json(wrapped, f"array<{object_type}>", _STRICT_JSON)),
        lambda values: (size(values) == 2) & (get(values, 1)[_END_FIELD] == sentinel),
    )
    return get(get(valid_parses, 0), 0)
