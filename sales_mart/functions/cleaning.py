"""Null tokens and the safe conversion of raw invoice text to typed values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sales_mart.schemas import PRICE

# The missing-value tokens of the usual CSV readers (pandas' defaults). A field
# equal to one of them, or empty, means "no value". Matching is exact and
# case-sensitive.
NULL_TOKENS = [
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Whole-value patterns. ``\z`` is the very end of the text: Java's ``$`` would
# also accept a trailing line break.
_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
_WHOLE_TEXT = r"^[+-]?[0-9]+(\.0+)?\z"
_INVOICE_TIME = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})\z"
_ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def null_token_to_null(col: Column) -> Column:
    """The value, or null when it is empty or a missing-value token."""
    return F.when((col == "") | col.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(col)


def quantity_value(text: Column) -> Column:
    """Integer quantity: a plain decimal number equal to a whole int, else null.

    Surrounding spaces are ignored; '3.0' gives 3, '1.5', '1e3', 'abc' and
    values beyond the int range give null.
    """
    t = F.trim(text)
    whole_part = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
    return F.when(t.rlike(_WHOLE_TEXT), whole_part.try_cast("int"))


def price_value(text: Column) -> Column:
    """Price as decimal(18,4), rounded half away from zero, else null.

    Rounding to four places depends only on the fifth fraction digit, so the
    text is cut after it before the exact decimal cast; the result is exact
    whatever the length of the input.
    """
    t = F.trim(text)
    head = F.regexp_extract(t, r"^[+-]?[0-9]+(\.[0-9]{0,5})?", 0)
    exact = head.try_cast("decimal(38,5)")
    return F.when(t.rlike(_DECIMAL_TEXT), F.round(exact, 4).try_cast(PRICE))


def parse_invoice_time(text: Column) -> Column:
    """Month-first invoice time 'M/d/yyyy H:m' as a zone-less timestamp.

    One or two digits per part except a four-digit year, one space, nothing
    else. Impossible dates or times give null; the wall-clock value is kept
    whatever the session time zone.
    """
    year_first = F.regexp_replace(text, _INVOICE_TIME, "$3-$1-$2 $4:$5:00")
    return F.when(text.rlike(_INVOICE_TIME), year_first.try_cast("timestamp_ntz"))


def parse_iso_time(text: Column) -> Column:
    """Year-first time 'yyyy-MM-dd HH:mm:ss', written out in full, as a zone-less timestamp; else null."""
    return F.when(text.rlike(_ISO_TIME), text.try_cast("timestamp_ntz"))
