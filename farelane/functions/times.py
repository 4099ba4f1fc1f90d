"""Parsing and arithmetic for wall-clock timestamps.

Meters report local times without a time zone. They are stored as ``timestamp_ntz``, and arithmetic
uses intervals because ``timestampdiff`` and ``date_trunc`` convert to the session time zone, which
shifts timestamps that fall in a daylight-saving gap.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    substring,
    try_to_timestamp,
    unix_seconds,
    when,
)

from farelane.settings import DEFAULT_RULES, ISO_FORMAT, SPACE_FORMAT

_FORMAT_TOKENS = ("yyyy", "MM", "dd", "HH", "mm", "ss")
_FORMAT_TOKEN_PATTERN = re.compile("|".join(_FORMAT_TOKENS))
_SEPARATORS = set("-/.: T")


def parse_time(column: str, formats: Sequence[str]) -> Column:
    """Parse a timestamp using the first format that matches exactly, or return null."""
    return coalesce(*(_parse_format(column, pattern) for pattern in formats))


def parse_pickup(
    column: str = "pickup_text", formats: Sequence[str] = DEFAULT_RULES.pickup_formats
) -> Column:
    """Parse the pickup timestamp from any of the three vendor formats."""
    return parse_time(column, formats)


def parse_dropoff(
    column: str = "dropoff_text", formats: Sequence[str] = DEFAULT_RULES.dropoff_formats
) -> Column:
    """Parse the dropoff timestamp. Unlike for pickups, the default formats exclude ISO."""
    return parse_time(column, formats)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock difference from ``start`` to ``end`` in whole seconds."""
    return (end - start).cast("bigint")


def add_seconds(time: Column, seconds: Column) -> Column:
    """Add ``seconds`` to a wall-clock timestamp."""
    return time + seconds * expr("INTERVAL 1 SECOND")


def clock_seconds(time: Column) -> Column:
    """Return wall-clock seconds since 1970-01-01 00:00:00."""
    return seconds_between(_epoch(), time)


def to_utc_timestamp_ntz(instant: Column) -> Column:
    """Convert an instant to a ``timestamp_ntz`` in UTC."""
    return add_seconds(_epoch(), unix_seconds(instant))


def hour_start(column: str) -> Column:
    """Truncate a timestamp to the hour. ``date_trunc`` would apply the session time zone."""
    return expr(
        f"to_timestamp_ntz(date(`{column}`)) + make_dt_interval(0, hour(`{column}`))"
    )


def month_number(year: Column, month: Column) -> Column:
    """Return the number of months since year 0, for computing month differences."""
    return year * 12 + month - 1


def file_month(column: str = "source_file") -> Column:
    """The :func:`month_number` of a file named like ``trips_2019-03.csv``, or null."""
    suffix = substring(column, -11, 11)
    year = suffix.substr(1, 4).try_cast("int")
    month = suffix.substr(6, 2).try_cast("int")
    return when(
        suffix.rlike(r"\A[0-9]{4}-(0[1-9]|1[0-2])\.csv"), month_number(year, month)
    )


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _parse_format(column: str, pattern: str) -> Column:
    """Parse one timestamp format using the cheapest method that matches it strictly.

    Spark's pattern parser throws and catches an exception for every non-matching string, so it
    is only a fallback for formats other than six zero-padded numeric fields with simple separators.
    """
    unquoted_pattern = pattern.replace("'T'", "T")
    if pattern in (SPACE_FORMAT, ISO_FORMAT):
        return _cast_timestamp_strict(f"`{column}`", separator=unquoted_pattern[10])

    tokens = _FORMAT_TOKEN_PATTERN.findall(unquoted_pattern)
    separators = set(_FORMAT_TOKEN_PATTERN.sub("", unquoted_pattern))
    if sorted(tokens) == sorted(_FORMAT_TOKENS) and separators <= _SEPARATORS:
        return _rearrange_and_cast(f"`{column}`", unquoted_pattern)

    utc_text = concat(col(column), lit(" Z"))
    return to_utc_timestamp_ntz(try_to_timestamp(utc_text, lit(f"{pattern} X")))


def _cast_timestamp_strict(quoted_col: str, separator: str) -> Column:
    """Parse a year-first timestamp without a regex, guarding against Spark's lenient cast.

    Prepending a sign and appending a fraction makes the cast reject input with its own whitespace
    padding, sign, fraction or time zone. Given a four-digit year, the string is then 19 bytes long
    only if all other fields are zero-padded.
    """
    return expr(f"""
        CASE WHEN octet_length({quoted_col}) = 19
              AND substr({quoted_col}, 5, 1) = '-' AND substr({quoted_col}, 11, 1) = '{separator}'
             THEN try_cast(concat('+', {quoted_col}, '.0') AS TIMESTAMP_NTZ) END
        """)


def _rearrange_and_cast(quoted_col: str, pattern: str) -> Column:
    regex = _FORMAT_TOKEN_PATTERN.sub(
        lambda match: "[0-9]" * len(match[0]), pattern.replace(".", "[.]")
    )
    parts = (
        f"substr({quoted_col}, {pattern.index(token) + 1}, {len(token)})"
        for token in _FORMAT_TOKENS
    )
    normalized_expr = "concat({}, '-', {}, '-', {}, ' ', {}, ':', {}, ':', {})".format(
        *parts
    )
    return expr(
        rf"CASE WHEN {quoted_col} RLIKE r'\A{regex}\z' THEN try_cast({normalized_expr} AS TIMESTAMP_NTZ) END"
    )
