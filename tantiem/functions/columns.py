"""Helpers for arguments that can be either a Column or a column name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def as_text(value: ColumnOrName) -> Column:
    """Cast a column, such as a number or date, to string."""
    return column(value).cast("string")
