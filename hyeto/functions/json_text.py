"""Strict JSON parsing on top of ``from_json``.

Spark's parsers stop after the first value and ignore trailing content. To detect this, the text is
wrapped in an array and followed by a sentinel. The sentinel is parsed as the second element only
if the text was exactly one complete value.
"""

import secrets
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    get,
    get_json_object,
    lit,
    regexp_replace,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, BooleanType, DataType, IntegralType, StructType

from hyeto.schemas import INT, STRING, struct

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomised so that the sentinel cannot collide with input text.
_END_MARKER = f"_end_{secrets.token_hex(8)}"

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_UP_TO_STRING_VALUE = (
    rf'\G(?<kept>(?:[^"]++|{_STRING_PATTERN}\s*+:)*+){_STRING_PATTERN}'
)
_UP_TO_NUMBER = rf'\G(?<kept>(?:[^"\d-]++|{_STRING_PATTERN})*+)[\d-][\d.eE+-]*+'


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one complete JSON value of any type. Never returns null."""
    wrapped = concat(lit("["), text, lit(f',"{_END_MARKER}"]'))
    trailing = F.slice(
        from_json(wrapped, ArrayType(STRING), _STRICT_JSON_OPTIONS), 2, 2
    )
    return trailing.eqNullSafe(array(lit(_END_MARKER)))


def is_array(text: Column) -> Column:
    return text.rlike(r"\A\s*\[") & is_json(text)


def is_object(text: Column) -> Column:
    return text.rlike(r"\A\s*\{") & is_json(text)


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse the text into a struct, or return null if it is not one complete JSON object.

    Fields with a type mismatch become null; the rest are preserved. Valid text is parsed once.
    Only text with a parse error is parsed again, to distinguish type mismatches from syntax
    errors. As with ``with_optimizer_barrier``, the result is a generator expression and must be
    selected as a top-level column.
    """
    envelope = struct(
        values=ArrayType(struct(schema, **{_END_MARKER: INT})), error=STRING
    )
    wrapped = concat(lit('{"values":['), text, lit(f',{{"{_END_MARKER}":1}}]}}'))
    parsed = from_json(
        wrapped,
        envelope,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "error"},
    )

    def extract_first_value(result: Column) -> Column:
        has_end_marker = get(result["values"], 1)[_END_MARKER].isNotNull()
        is_complete = has_end_marker & (result["error"].isNull() | is_json(text))
        return when(is_complete, get(result["values"], 0).dropFields(_END_MARKER))

    return explode(transform(array(parsed), extract_first_value))


def parse_array_elements(text: Column) -> Column:
    """Return each element's JSON text, or null if the input is not one complete JSON array.

    String elements become null because, once unquoted, they could be mistaken for other types.
    """
    elements = zip_with(
        from_json(text, ArrayType(STRING), _STRICT_JSON_OPTIONS),
        from_json(_blank_strings(text), ArrayType(STRING), _STRICT_JSON_OPTIONS),
        lambda element, blanked: when(blanked != "", element),
    )
    return when(is_array(text), elements)


def extract_typed_value(text: Column, path: str, dtype: DataType) -> Column:
    """Extract a string, number or boolean from valid JSON at a path such as ``weather[0].main``.

    Returns null if the value is missing, overflows or has the wrong type, such as a quoted number
    or a decimal where an integer is expected.
    """
    token = get_json_object(_blank_strings(text), f"$.{path}")
    if dtype == STRING:
        return when(token == "", get_json_object(text, f"$.{path}"))
    if dtype == BooleanType():
        return when(token.isin("true", "false"), token == "true")
    return (
        token.try_cast(dtype)
        if isinstance(dtype, IntegralType)
        else finite_or_null(token.try_cast(dtype))
    )


def shape(text: Column) -> Column:
    """Reduce valid JSON to its structure: keep keys, blank string values and set numbers to 0."""
    return regexp_replace(_blank_strings(text), _UP_TO_NUMBER, "${kept}0")


def one_line(text: Column) -> Column:
    """Collapse valid JSON to one line. This is safe as line breaks only occur between tokens."""
    return regexp_replace(text, r"[\r\n]\s*", "")


def finite_or_null(number: Column) -> Column:
    """Return the JSON number, or null if it overflowed a double."""
    return when(F.abs(number) <= sys.float_info.max, number)


def with_optimizer_barrier(value: Column) -> Column:
    """Wrap the value in a one-row generator so Catalyst does not inline it into later filters."""
    return explode(array(value))


def _blank_strings(text: Column) -> Column:
    return regexp_replace(text, _UP_TO_STRING_VALUE, '${kept}""')
