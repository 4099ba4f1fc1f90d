"""Helpers that prevent name collisions between input columns and an operator's working columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from farelane.llm.texts import text_bytes
from farelane.operators.cleaning import with_column_no_pushdown


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add the given working columns."""
    aliased_cols = (column.alias(name) for name, column in columns.items())
    return df.select(struct("*").alias("row"), *aliased_cols)


def unpack_rows(df: DataFrame, *added_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``added_cols``, replacing fields of the same name."""
    names = (
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    )
    return df.select(*(col("row")[name].alias(name) for name in names), *added_cols)


def with_text_fields(docs: DataFrame, text_fn: Callable[[Column], Column]) -> DataFrame:
    """Apply ``text_fn`` to each text's bytes and add the resulting struct's fields as columns.

    The function is evaluated once per row, however many downstream filters use its fields.
    """
    result = with_column_no_pushdown(
        pack_rows(docs, text=text_bytes()), "result", text_fn(col("text"))
    )
    return unpack_rows(
        result.select("row", "result.*"), *result.schema["result"].dataType.names
    )
