"""Column expressions for parsing raw CSV lines and fields."""

from string import digits

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    expr,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    trim,
    when,
)
from pyspark.sql.types import DataType, FractionalType, IntegralType

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = (
    r"\A *(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]+)?|NaN) *\z"
)


def parse_field(column: str, data_type: DataType) -> Column:
    """Parse a string field as ``data_type``, returning null if it is malformed.

    A plain cast is too lenient: it accepts `` 1`` as an integer and ``2d`` or ``inf`` as doubles.
    Nearly all fields are plain numbers, which are safe to cast and skip the regex check.
    """
    quoted_col = f"`{column}`"
    cast_expr = f"try_cast({quoted_col} AS {data_type.simpleString()})"
    if isinstance(data_type, IntegralType):
        numeric_chars, pattern = digits, _INTEGER_PATTERN
    elif isinstance(data_type, FractionalType):
        numeric_chars = f".{digits}"
        pattern = _DECIMAL_PATTERN
    else:
        return expr(cast_expr)
    is_plain_number = f"trim(TRAILING '{numeric_chars}' FROM {quoted_col}) = ''"
    return expr(
        f"CASE WHEN {is_plain_number} OR {quoted_col} RLIKE r'{pattern}' THEN {cast_expr} END"
    )


def is_blank(column: str) -> Column:
    """Return whether a line is empty or contains only spaces."""
    return trim(column) == ""


def field_count(column: str) -> Column:
    """Count the fields in a line, ignoring commas inside double quotes."""
    line = col(column)
    unquoted = when(line.contains('"'), regexp_replace(line, '"[^"]*"', "")).otherwise(
        line
    )
    return octet_length(unquoted) - octet_length(replace(unquoted, lit(","))) + 1


def parse_header(column: str) -> Column:
    """Parse a header line into unquoted, trimmed, lowercase column names."""
    fields = regexp_extract_all(concat(column, lit(",")), lit('((?:"[^"]*"|[^,])*+),'))
    return transform(fields, lambda name: lower(btrim(name, lit('" '))))
