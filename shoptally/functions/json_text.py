"""Strict JSON parsing and deterministic serialisation for string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, from_json, lit, schema_of_variant, when

_UNLIMITED = str(2**31 - 1)
_STRICT_PARSE_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "timeZone": "UTC",
    "maxNestingDepth": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
    "maxStringLen": _UNLIMITED,
}
_OUTPUT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss",
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}

# Fast path: most payloads are flat objects of simple numbers and strings, which need no parser.
_SIMPLE_PROPERTY_PATTERN = (
    r'"\w++":(?:-?(?:0|[1-9]\d*+)(?:\.\d++)?+|"[^"\\\x00-\x1F]*+")'
)
_SIMPLE_OBJECT_PATTERN = (
    rf"\A\{{{_SIMPLE_PROPERTY_PATTERN}(?:,{_SIMPLE_PROPERTY_PATTERN})*+\}}\z"
)

_NON_STRING_VALUE_PATTERN = r'\A(?:[\[{"]|(?:true|false|[-+.\deE]+)\z)'


def parse_json(json_col: Column | str, schema: str) -> Column:
    """Parse a JSON object with the given schema. A type mismatch nulls only the affected field."""
    return from_json(json_col, schema, _STRICT_PARSE_OPTIONS)


def _is_single_json_value(json_col: str) -> Column:
    # Spark's parser ignores anything after the first value. To detect trailing content, wrap the
    # input once in an object and once in an array, each followed by a marker field. Both markers
    # can be parsed only if the value is followed by nothing but whitespace.
    def parses_to_marker(prefix: str, suffix: str) -> Column:
        wrapped = concat(lit(prefix), col(json_col), lit(suffix + ',"marker":true}'))
        return parse_json(wrapped, "marker boolean")["marker"].isNotNull()

    is_valid = parses_to_marker('{"value":', "") & parses_to_marker('{"value":[', "]")
    return col(json_col).rlike(_SIMPLE_OBJECT_PATTERN) | is_valid


def is_json_object(json_col: str) -> Column:
    """Check for exactly one strictly valid JSON object, allowing surrounding whitespace."""
    return col(json_col).rlike(r"\A[ \t\r\n]*\{") & _is_single_json_value(json_col)


def is_json_document(json_col: str) -> Column:
    """Check for exactly one strictly valid JSON object or array. Top-level scalars are rejected."""
    return col(json_col).rlike(r"\A[ \t\r\n]*[\[{]") & _is_single_json_value(json_col)


def string_or_null(json_col: str, field_name: str, value: Column) -> Column:
    """Return the `value` read by `parse_json` if the field is a JSON string, otherwise null.

    Spark coerces non-string values in a string field to their JSON text. Values that may have been
    coerced are reparsed as a variant to check their type. The field is parsed in isolation because
    a variant that fails mid-parse corrupts subsequent fields.
    """
    variant = parse_json(json_col, f"{field_name} variant")[field_name]
    is_string = (schema_of_variant(variant) == "STRING") & (
        variant.cast("string") == value
    )
    return when(~value.rlike(_NON_STRING_VALUE_PATTERN) | is_string, value)


def to_json(record: Column) -> Column:
    """Serialise a struct to compact JSON, omitting null fields.

    Timestamps are written in UTC and truncated to seconds.
    """
    return F.to_json(record, _OUTPUT_OPTIONS)
