"""Column expressions: cleaning, parsing, keys, calendar and money helpers.

Every helper returns a built-in Spark ``Column`` so that it runs inside
whole-stage code generation; none of them is a Python UDF.
"""

from sales_mart.functions.dates import weekday_code, year_month_label
from sales_mart.functions.cleaning import (
    NULL_TOKENS,
    null_token_to_null,
    parse_invoice_time,
    price_value,
    quantity_value,
)
from sales_mart.functions.keys import surrogate_key
from sales_mart.functions.money import format_money, line_amount, round_money

__all__ = [
    "NULL_TOKENS",
    "format_money",
    "line_amount",
    "null_token_to_null",
    "parse_invoice_time",
    "price_value",
    "quantity_value",
    "round_money",
    "surrogate_key",
    "weekday_code",
    "year_month_label",
]
