"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    lit,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row.

    An expression inside an array lambda is otherwise re-evaluated for every element.
    """
    return transform(array(value), func)[0]


def positions(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, which is empty if ``count`` is null or below 1."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def document_key() -> Column:
    """Return a sortable composite key that identifies documents even when ids are not unique.

    Keys sort by id with nulls last, then by text hash. Rows with the same id and text have the
    same key.
    """
    id_is_null = col("doc_id").isNull()
    text_hash = xxhash64("text")
    return struct(id_is_null.alias("unnamed"), "doc_id", text_hash.alias("text_hash"))


def matches_document_key(key: Column) -> Column:
    """Return the null-safe join condition between documents and a :func:`document_key` column."""
    return col("doc_id").eqNullSafe(key["doc_id"]) & (
        xxhash64("text") == key["text_hash"]
    )


def unused_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to the lowercase ``name`` until it matches no column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
