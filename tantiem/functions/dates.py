"""Parsers for dates and durations stored as numbers, strings or sentinel values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_add,
    day,
    lit,
    nullif,
    raise_error,
    substring,
    trunc,
    try_to_date,
    when,
    year,
)

from tantiem.functions.columns import ColumnOrName, as_text, column
from tantiem.functions.text import parse_number

# Usage dates before this year are placeholders for "not reported".
FIRST_YEAR_OF_USE = 1990
# Sentinels for the settlement time of an open reservation and a living person's date of death.
OPEN_RESERVATION_SENTINEL = "0001-01-01 00:00:00"
ALIVE_SENTINEL = "1899-12-30"


def date_from_number(number: ColumnOrName) -> Column:
    """Parse a ``yyyymmdd`` number as a date, or return null if it is not a valid 8-digit date."""
    digits = as_text(number)
    return when(digits.rlike("^[0-9]{8}$"), try_to_date(digits, "yyyyMMdd"))


def birth_date(identity_number: ColumnOrName) -> Column:
    """Parse the first eight digits of a personal identity number as a date, or null if invalid."""
    return date_from_number(substring(as_text(identity_number), 1, 8))


def parse_duration_seconds(text: ColumnOrName) -> Column:
    """Parse fixed-width ``HH:MM:SS`` into seconds. Hours may exceed 23 and blank fields are 0."""
    hours, minutes, seconds = (
        parse_number(substring(text, start, 2)) for start in (1, 4, 7)
    )
    return ((hours * 60 + minutes) * 60 + seconds).cast("int")


def date_of_use(timestamp: ColumnOrName) -> Column:
    """Return the date the music was used, or null if none was reported."""
    return when(year(timestamp) >= FIRST_YEAR_OF_USE, column(timestamp).cast("date"))


def settled_date(timestamp: ColumnOrName) -> Column:
    """Return a reservation's settlement date, or null if it is still open."""
    return nullif(timestamp, lit(OPEN_RESERVATION_SENTINEL).cast("timestamp_ntz")).cast(
        "date"
    )


def date_of_death(timestamp: ColumnOrName) -> Column:
    """Return a rights holder's date of death, or null if they are alive."""
    return nullif(column(timestamp).cast("date"), lit(ALIVE_SENTINEL).cast("date"))


def same_day_in_first_month_of_quarter(date: ColumnOrName) -> Column:
    """Shift a date to the same day in the first month of its quarter, e.g. 15 June to 15 April.

    Raises an error if that day does not exist, as for 31 May.
    """
    shifted = date_add(trunc(date, "quarter"), day(date) - 1)
    message = concat(
        as_text(date), lit(" has no counterpart in its quarter's first month")
    )
    return when(day(shifted) != day(date), raise_error(message)).otherwise(shifted)
