"""Column helpers on small made-up rows, including awkward values."""

import datetime
import hashlib
import os
from decimal import Decimal

from pyspark.sql import functions as F

from sales_mart.functions.keys import time_key
from sales_mart.functions import (
    format_money,
    line_amount,
    null_token_to_null,
    parse_invoice_time,
    price_value,
    quantity_value,
    round_money,
    surrogate_key,
    weekday_code,
    year_month_label,
)


def _one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_null_tokens_are_exact_and_case_sensitive(spark):
    values = ["NA", "nan", "NULL", "", "#N/A", "<NA>", " NA", "na", " ", "x", None, "None", "-nan"]
    got = _one_column(spark, values, null_token_to_null)
    assert got == [None, None, None, None, None, None, " NA", "na", " ", "x", None, None, None]


def test_null_tokens_applied_twice_change_nothing(spark):
    values = ["NA", " NA", "x", None, ""]
    once = _one_column(spark, values, null_token_to_null)
    twice = _one_column(spark, once, null_token_to_null)
    assert once == twice


def test_quantity_value(spark):
    values = ["3", " 3 ", "3.0", "-2", "+7", "007", "1.5", "abc", "1e3", "3000000000", "", "3.", ".5", "3\n"]
    got = _one_column(spark, values, quantity_value)
    assert got == [3, 3, 3, -2, 7, 7, None, None, None, None, None, None, None, None]


def test_price_value_rounds_half_away_from_zero(spark):
    values = ["2.1", " 0.85 ", "1250.0", "-3.5", "0.00005", "-0.00005", "0.00004", "1,250.00", "inf", "free", "NaN", "-0.0"]
    got = _one_column(spark, values, price_value)
    assert got == [
        Decimal("2.1000"),
        Decimal("0.8500"),
        Decimal("1250.0000"),
        Decimal("-3.5000"),
        Decimal("0.0001"),
        Decimal("-0.0001"),
        Decimal("0.0000"),
        None,
        None,
        None,
        None,
        Decimal("0.0000"),
    ]


def test_parse_invoice_time(spark):
    values = [
        "1/8/2010 17:37",
        "01/08/2010 17:37",
        "12/1/2010 8:00",
        "3/14/2010 2:30",
        "2/30/2010 10:00",
        "1/8/2010 24:00",
        "2010-01-08 17:37:00",
        "1/8/2010 17:37:00",
        "1/8/2010  17:37",
        "1/8/10 17:37",
        "1/8/2010 17:37\n",
    ]
    got = _one_column(spark, values, parse_invoice_time)
    assert got == [
        datetime.datetime(2010, 1, 8, 17, 37),
        datetime.datetime(2010, 1, 8, 17, 37),
        datetime.datetime(2010, 12, 1, 8, 0),
        datetime.datetime(2010, 3, 14, 2, 30),
        None,
        None,
        None,
        None,
        None,
        None,
        None,
    ]


def test_surrogate_key_encoding(spark):
    df = spark.createDataFrame([("A1", None, "x"), ("É€", "b", None)], "a string, b string, c string")
    got = df.select(surrogate_key(F.col("a")), surrogate_key(F.col("b"), F.col("c"))).collect()
    md5 = lambda s: hashlib.md5(s.encode("utf-8")).hexdigest()
    assert got[0][0] == md5("2:A1")
    assert got[0][1] == md5("-1:x")
    assert got[1][0] == md5("2:É€")
    assert got[1][1] == md5("1:b-")


def test_money_rounding_and_text(spark):
    values = [Decimal("2.345"), Decimal("-2.345"), Decimal("10248.6"), Decimal("-0.5"), Decimal("-0.004"), Decimal("0")]
    rounded = _one_column(spark, values, round_money, "decimal(38,4)")
    text = _one_column(spark, values, format_money, "decimal(38,4)")
    assert rounded == [Decimal("2.35"), Decimal("-2.35"), Decimal("10248.60"), Decimal("-0.50"), Decimal("0.00"), Decimal("0.00")]
    assert text == ["2.35", "-2.35", "10248.60", "-0.50", "0.00", "0.00"]


def test_line_amount_is_exact(spark):
    df = spark.createDataFrame([(2147483647, Decimal("99999999999999.9999")), (-3, Decimal("0.0001"))], "q int, p decimal(18,4)")
    got = [r[0] for r in df.select(line_amount(F.col("q"), F.col("p"))).collect()]
    assert got == [Decimal(2147483647) * Decimal("99999999999999.9999"), Decimal("-0.0003")]


def test_weekday_and_year_month(spark):
    df = spark.createDataFrame(
        [(datetime.datetime(2010, 1, 3, 23, 59),), (datetime.datetime(2010, 1, 9, 0, 0),)], "t timestamp_ntz"
    )
    got = df.select(weekday_code(F.col("t")), year_month_label(F.year("t"), F.month("t"))).collect()
    assert [tuple(r) for r in got] == [("0", "2010-01"), ("6", "2010-01")]


def test_time_keys_do_not_depend_on_the_session_zone(spark):
    minutes = "select explode(array(timestamp_ntz'2010-03-14 02:30:00', timestamp_ntz'2010-03-14 03:30:00')) as t"
    zone = spark.conf.get("spark.sql.session.timeZone")
    keys = spark.sql(minutes).select(time_key(F.col("t"))).collect()
    try:
        # Clocks skip this hour in New York.
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert spark.sql(minutes).select(time_key(F.col("t"))).collect() == keys
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert keys[0] != keys[1]
