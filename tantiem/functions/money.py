"""Exact decimal arithmetic for money. Every result is rounded once, half away from zero."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error, when, zeroifnull

from tantiem.functions.columns import ColumnOrName, column

AMOUNT_TYPE = "decimal(38,4)"
RATIO_TYPE = "decimal(38,12)"

# Dividing two values of this type yields RATIO_TYPE in Spark; wider operands lose scale.
_DIVISION_OPERAND_TYPE = "decimal(26,4)"


def amount_or_zero(amount: ColumnOrName) -> Column:
    """Cast an amount to ``AMOUNT_TYPE``, replacing null with 0."""
    return zeroifnull(amount).cast(AMOUNT_TYPE)


def total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum an amount, optionally filtered by ``where``. Returns 0 if there are no values."""
    return amount_or_zero(
        F.sum(amount if where is None else when(where, column(amount)))
    )


def totals(**amounts: ColumnOrName) -> list[Column]:
    """Build one :func:`total` aggregate per keyword argument, aliased to the keyword."""
    return [total(amount).alias(name) for name, amount in amounts.items()]


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` rounded to twelve decimal places."""
    return (
        column(numerator).cast(_DIVISION_OPERAND_TYPE)
        / column(denominator).cast(_DIVISION_OPERAND_TYPE)
    ).cast(RATIO_TYPE)


def multiply_amount(amount: ColumnOrName, factor: ColumnOrName) -> Column:
    """Return ``amount * factor`` rounded to four decimal places.

    Spark rounds a product of this precision to six decimals, and rounding again to four gives the
    wrong result for one amount in 200. Scaling by 0.01 first avoids the double rounding, because
    Spark's sixth decimal then corresponds to the result's fourth.
    """
    scaled_amount = column(amount) * Decimal("0.01")
    return (scaled_amount * column(factor).cast(RATIO_TYPE) * 100).cast(AMOUNT_TYPE)


def commission_factor(percent: ColumnOrName) -> Column:
    """Return the commission per unit of net amount, e.g. 0.25 for 20%. Raises an error for 100%."""
    percent = column(percent)
    error = raise_error(
        "a commission of 100 percent cannot be added back to a net amount"
    )
    factor = when(percent == 100, error).otherwise(ratio(percent, 100 - percent))
    return factor.cast("decimal(18,12)")
