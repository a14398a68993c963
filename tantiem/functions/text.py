"""String helpers for labels, names and codes. Nulls propagate unless stated otherwise."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    create_map,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    lower,
    lpad,
    ltrim,
    nullif,
    regexp_replace,
    rtrim,
    substring,
    trim,
    try_element_at,
    when,
)

from tantiem.functions.columns import ColumnOrName, as_text, column

MISSING_DATE_LABEL = "<Saknar datum>"
MAX_SHORT_ORGANISATION_NUMBER = 9_999_999_999


def label_with_key(text: ColumnOrName, key: ColumnOrName) -> Column:
    """Format as ``text (key)`` to disambiguate identical labels in a pick list."""
    return concat(text, lit(" ("), as_text(key), lit(")"))


def label_with_date(
    text: ColumnOrName, date: ColumnOrName, key: ColumnOrName
) -> Column:
    """Format as ``text -- yyyy-MM-dd (key)``, using a placeholder if the date is null."""
    date_label = coalesce(as_text(date), lit(MISSING_DATE_LABEL))
    return label_with_key(concat(text, lit(" -- "), date_label), key)


def composite_key(system: ColumnOrName, local_key: ColumnOrName) -> Column:
    """Build a ``system-key`` identifier so that ids from different systems do not collide."""
    return concat(system, lit("-"), as_text(local_key))


def format_full_name(first_name: ColumnOrName, last_name: ColumnOrName) -> Column:
    """Format as ``first last``, trimming leading spaces. The first name is optional."""
    trimmed_first_name = nullif(ltrim(first_name), lit(""))
    return when(
        isnotnull(last_name), concat_ws(" ", trimmed_first_name, ltrim(last_name))
    )


def format_register_name(
    name: ColumnOrName, first_name: ColumnOrName, is_organisation: Column
) -> Column:
    """Format as ``name, first``, omitting a first name that is null or equals the organisation's."""
    is_duplicate = is_organisation & (fold_case(first_name) == fold_case(name))
    full_name = concat(name, lit(", "), first_name)
    return when(isnull(first_name) | is_duplicate, column(name)).otherwise(full_name)


def fold_case(text: ColumnOrName) -> Column:
    """Lowercase and trim trailing spaces for case-insensitive comparison."""
    return lower(rtrim(text))


def normalise_text(text: ColumnOrName) -> Column:
    """Lowercase, trim and collapse repeated spaces."""
    return regexp_replace(trim(lower(text)), " {2,}", " ")


def zero_pad(number: ColumnOrName, width: int) -> Column:
    """Left-pad a number with zeros to ``width``. Longer numbers become null, not truncated."""
    digits = as_text(number)
    return when(length(digits) <= width, lpad(digits, width, "0"))


def is_numeric(text: ColumnOrName) -> Column:
    """Check whether a trimmed string is empty or contains only the digits 0-9."""
    return ~trim(text).rlike("[^0-9]")


def parse_number(text: ColumnOrName) -> Column:
    """Parse a string as a bigint. Blank gives 0; non-digit characters or overflow give null."""
    return when(is_numeric(text), concat(lit("0"), trim(text)).try_cast("bigint"))


def label_numeric_code(
    code: ColumnOrName, labels: Mapping[int, str], unknown_label: str
) -> Column:
    """Format a code as ``number - label``, or as ``unknown_label (code)`` if it is unmapped."""
    entries = [
        lit(part) for key, label in labels.items() for part in (key, f"{key} - {label}")
    ]
    mapped_label = try_element_at(create_map(*entries), parse_number(code))
    return coalesce(mapped_label, label_with_key(lit(unknown_label), code))


def allowed_or_default(
    code: ColumnOrName, allowed: Sequence[str], default: str
) -> Column:
    """Return the code if it is in ``allowed`` (case-sensitive), else ``default``, even for null."""
    code = column(code)
    return when(code.isin(*allowed), code).otherwise(default)


def format_organisation_number(number: ColumnOrName) -> Column:
    """Format as ``NNNNNN-NNNN``, or as ``NNNNNNNN-NNNN`` if there are more than ten digits."""
    digits = as_text(number)
    prefix_len = when(column(number) > MAX_SHORT_ORGANISATION_NUMBER, 8).otherwise(6)
    return concat(
        left(digits, prefix_len), lit("-"), substring(digits, prefix_len + 1, 4)
    )
