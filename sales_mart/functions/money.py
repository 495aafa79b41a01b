"""Exact money arithmetic on decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sales_mart.schemas import AMOUNT, MONEY


def line_amount(quantity: Column, price: Column) -> Column:
    """Signed line value quantity * price as an exact decimal(29,4)."""
    return (quantity.cast("decimal(10,0)") * price).cast(AMOUNT)


def round_money(value: Column) -> Column:
    """Round to two places, halves away from zero, as decimal(38,2)."""
    return F.round(value, 2).cast(MONEY)


def format_money(value: Column) -> Column:
    """Two-decimal text without grouping or exponent: '10248.60', '-0.50'."""
    return round_money(value).cast("string")
