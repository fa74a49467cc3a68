"""String matching and null-handling helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, nullif

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def matches_fully(text: ColumnOrName, pattern: str) -> Column:
    """Check whether all of ``text`` matches; false for null. Unlike ``$``, the anchor rejects a trailing newline."""
    text = as_column(text)
    return text.isNotNull() & text.rlike(rf"\A(?:{pattern})\z")


def null_to_empty(text: ColumnOrName) -> Column:
    return coalesce(text, lit(""))


def empty_to_null(text: ColumnOrName) -> Column:
    return nullif(text, lit(""))
