"""Money: decimal arithmetic rounded half up, and display text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"


def money(c: Column) -> Column:
    """Cast to the stored money type (18 digits, cents)."""
    return c.cast(MONEY_TYPE)


def cents_half_up(c: Column) -> Column:
    """Round a decimal to cents, halves away from zero (Spark's ``round``)."""
    return F.round(c, 2)


def line_subtotal(qty: Column, price_unit: Column) -> Column:
    """``qty x price_unit`` rounded half up to cents."""
    return cents_half_up(qty.cast("decimal(10,0)") * price_unit)


def line_tax(subtotal: Column, tax_rate: Column) -> Column:
    """``subtotal x tax_rate`` rounded half up to cents; a NULL rate is 0."""
    return cents_half_up(subtotal * F.coalesce(tax_rate, F.lit(0).cast("decimal(5,4)")))


def display_amount(amount: Column, currency: Column) -> Column:
    """Display text such as ``1,234.50 COP``; the amount is not converted.

    The amount is rounded half up first, because ``format_number`` alone would
    round half to even.
    """
    text = F.format_number(cents_half_up(amount), 2)
    return F.when(amount.isNull(), F.lit(None)).otherwise(
        F.concat_ws(" ", text, F.coalesce(currency, F.lit(""))).cast("string")
    )
