"""Human-readable labels for codes, months and files."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    create_map,
    format_string,
    lit,
    regexp_extract,
    try_element_at,
    xxhash64,
)

# Payment codes reported by the meters. "Unknown" is its own code, not a default for unmapped ones.
PAYMENT_LABELS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
CARD, CASH = 1, 2


def payment_label(
    column: str = "payment_type", labels: Mapping[int, str] = PAYMENT_LABELS
) -> Column:
    """Map a payment code to its label, returning null for null or unmapped codes."""
    label_map = create_map(*(lit(item) for pair in labels.items() for item in pair))
    return try_element_at(label_map, column)


def year_month_label(
    year: Column | str = "year", month: Column | str = "month"
) -> Column:
    """Format a year and month as a string that sorts chronologically, such as ``2019-02``."""
    return format_string("%04d-%02d", year, month)


def file_key(column: str) -> Column:
    """Derive a short, path-safe, unique partition key from a file name."""
    prefix = regexp_extract(column, "^[A-Za-z0-9_-]{0,60}", 0)
    return concat_ws("-", prefix, F.hex(xxhash64(column)))
