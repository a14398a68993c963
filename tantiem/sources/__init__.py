"""Schemas and readers for the raw source tables."""

from tantiem.sources.schemas import SOURCE_TABLES
from tantiem.sources.tables import (
    Sources,
    SourceSchemaError,
    Years,
    as_years,
    of_years,
    tidy,
    years_in,
)

__all__ = [
    "SOURCE_TABLES",
    "SourceSchemaError",
    "Sources",
    "Years",
    "as_years",
    "of_years",
    "tidy",
    "years_in",
]
