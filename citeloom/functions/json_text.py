"""Strict parsers for strings that must contain exactly one JSON object.

Spark's JSON functions ignore anything after the first value, so two concatenated records would parse as one. The input
is therefore wrapped in an envelope, as the only element of an array followed by a sentinel. The input cannot spoof the
envelope: the sentinel is the input's own hash, and closing the array early gives the envelope a third key.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    regexp_replace,
    size,
    transform,
    try_parse_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType, StructType

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

# Matches a JSON string literal (left unchanged) or a NumberInt(...) wrapper from a MongoDB export.
_STRING_OR_WRAPPED_INTEGER = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|NumberInt\((-?[0-9]+)\)'

# Captures everything before the next unquoted number with a fraction or exponent, then the number itself.
_NEXT_FLOAT_PATTERN = (
    r'\G((?:[^"\d-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+"|-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
)


def _quote_floats(text: Column) -> Column:
    """Quote float literals to preserve them verbatim; Spark would read ``3.10`` into a string field as ``3.1``."""
    may_contain_float = text.rlike(r"[:,\[]\s*+-?\d++[.eE]")
    return when(
        may_contain_float, regexp_replace(text, _NEXT_FLOAT_PATTERN, '$1"$2"')
    ).otherwise(text)


def _evaluate_once(value: Column, func) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once."""
    return transform(array(value), func)[0]


def parse_json_struct(text: Column, schema: StructType) -> Column:
    """Parse a string into a struct, returning null unless it is exactly one JSON object compatible with ``schema``.

    Undeclared keys are dropped, missing fields are null, and numbers in string fields are preserved verbatim.
    """
    envelope_schema = (
        StructType()
        .add("values", ArrayType(schema))
        .add("end", StringType())
        .add("broken", StringType())
    )
    sentinel = xxhash64(text).cast("string")
    envelope = concat(
        lit('{"values": ['),
        _quote_floats(text),
        lit('], "end": "'),
        sentinel,
        lit('"}'),
    )

    def extract_payload(raw: Column, parsed: Column) -> Column:
        is_valid = (
            parsed["broken"].isNull()
            & (parsed["end"] == sentinel)
            & (size(parsed["values"]) == 1)
        )
        return when(
            is_valid & (size(json_object_keys(raw)) == 2), get(parsed["values"], 0)
        )

    return _evaluate_once(
        envelope,
        lambda raw: _evaluate_once(
            from_json(raw, envelope_schema, _STRICT_JSON_OPTIONS),
            lambda parsed: extract_payload(raw, parsed),
        ),
    )


def is_json_object(text: Column) -> Column:
    """Check whether the string is exactly one valid JSON object."""
    return parse_json_struct(text, StructType().add("_id", StringType())).isNotNull()


def parse_json_variant(text: Column) -> Column:
    """Parse a string into a variant, returning null unless it is exactly one valid JSON object."""
    return when(is_json_object(text), try_parse_json(text))


def unwrap_integers(text: Column) -> Column:
    """Replace ``NumberInt(7)`` with ``7``, leaving JSON string literals unchanged."""
    return regexp_replace(text, _STRING_OR_WRAPPED_INTEGER, "$1$2")
