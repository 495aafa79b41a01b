"""Returns, baskets, product texts and customer scores, checked on small rows against plain Python."""

import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from sales_mart.operators.asof import latest_up_to
from sales_mart.operators.ranking import latest_per_key
from sales_mart.operators.scoring import relative_score
from sales_mart.plans import selling

STAGED = (
    "invoice_number string, stock_code string, description string, quantity int, full_date timestamp_ntz, "
    "price decimal(18,4), customer_id string"
)


def _line(invoice, code, quantity, when, customer="c", text=None):
    return (invoice, code, text, quantity, when, Decimal("1.5"), customer)


def _latest(key, moment, facts):
    found = [(at, value) for k, at, value in facts if k == key and at <= moment]
    if not found:
        return None, None
    at = max(at for at, _ in found)
    return min(value for t, value in found if t == at), at


def test_as_of_lookup_equals_brute_force_for_a_hot_key(spark):
    draw = random.Random(3)
    start = datetime(2010, 1, 1)
    # Key "a" has nine tenths of all rows; facts pause for months, so that lookups cross several of them.
    times = [start + timedelta(days=draw.choice([0, 1, 29, 31, 200, 390]), minutes=draw.randrange(40)) for _ in range(60)]
    facts = [(draw.choice("a" * 9 + "b"), draw.choice(times), draw.choice("xyzé")) for _ in range(150)]
    moments = [(draw.choice("a" * 9 + "bc"), draw.choice(times) + timedelta(minutes=draw.randrange(3))) for _ in range(200)]
    got = latest_up_to(
        spark.createDataFrame(moments + [(None, start)], "k string, at timestamp_ntz"),
        spark.createDataFrame(facts + [(None, start, "x"), ("a", start, None)], "k string, at timestamp_ntz, v string"),
        ["k"], "at", "v", "found_at",
    )
    assert Counter(map(tuple, got.collect())) == Counter((k, at, *_latest(k, at, facts)) for k, at in set(moments))


def test_returns_are_matched_and_never_lost(spark):
    noon = datetime(2010, 3, 1, 12)
    rows = [
        _line("s1", "A", 5, noon - timedelta(days=70)),
        _line("s3", "A", 5, noon),
        _line("s2", "A", 5, noon),
        _line("s4", "A", 5, noon + timedelta(minutes=1)),
        _line("r1", "A", -1, noon),
        _line("r1", "A", -1, noon),
        _line("r2", "A", -1, noon - timedelta(minutes=1)),
        _line("r3", "B", -1, noon),
        _line("r4", "A", -1, noon, customer=None),
    ]
    got = selling.match_returns(spark.createDataFrame(rows, STAGED))
    found = sorted((r["invoice_number"], r["sale_invoice"] or "", r["sold_at"]) for r in got.collect())
    assert found == [
        ("r1", "s2", noon), ("r1", "s2", noon), ("r2", "s1", noon - timedelta(days=70)), ("r3", "", None), ("r4", "", None),
    ]
    assert selling.match_returns(spark.createDataFrame([], STAGED)).count() == 0


def test_pairs_equal_brute_force_at_the_exact_share(spark):
    draw = random.Random(5)
    baskets = {f"i{n}": set(draw.sample("ABCDEFGH", draw.randrange(1, 5))) for n in range(40)}
    now = datetime(2010, 1, 1)
    rows = [_line(i, code, 1, now) for i, codes in baskets.items() for code in codes for _ in range(draw.randrange(1, 3))]
    rows.append(_line("i0", "Z", -1, now))
    single = Counter(code for codes in baskets.values() for code in codes)
    both = Counter(pair for codes in baskets.values() for pair in combinations(sorted(codes), 2))
    limit = sorted(both.values())[len(both) // 2]  # Some pairs lie exactly at the least share.
    got = selling.products_bought_together(spark.createDataFrame(rows, STAGED), Decimal(limit) / 40)
    assert {tuple(r)[:5]: pytest.approx(r["lift"]) for r in got.collect()} == {
        (a, b, n, single[a], single[b]): n * 40 / (single[a] * single[b]) for (a, b), n in both.items() if n >= limit
    }


def test_a_description_that_returns_opens_a_new_period(spark):
    texts = {1: ["red", "red", "RED"], 2: ["red"], 4: ["b", "a"], 7: ["red"]}
    rows = [_line("i", "A", 1, datetime(2010, month, 5), text=t) for month, all_ in texts.items() for t in all_]
    rows.append(_line("i", "A", 1, datetime(2010, 5, 1)))
    got = selling.description_history(spark.createDataFrame(rows, STAGED)).orderBy("version").collect()
    assert [(r["version"], r["description"], str(r["valid_from"]), str(r["valid_to"])) for r in got] == [
        (1, "red", "2010-01-01", "2010-04-01"), (2, "a", "2010-04-01", "2010-07-01"), (3, "red", "2010-07-01", "None"),
    ]


@pytest.mark.parametrize("ranges", [2, 7, 1024])
def test_scores_follow_the_number_of_worse_rows(spark, ranges):
    draw = random.Random(8)
    values = [Decimal(draw.choice([0, 0, 0, 1, draw.randrange(-50, 90)])) / 4 for _ in range(211)]
    rows = spark.createDataFrame([(v,) for v in values], "v decimal(38,2)")
    got = rows.select("v", relative_score(rows, "v", 5, ranges).alias("score"))
    expected = Counter((v, 1 + 5 * sum(w < v for w in values) // len(values)) for v in values)
    assert Counter(map(tuple, got.collect())) == expected
    none = rows.where("v > 1000")
    assert none.select(relative_score(none, "v")).count() == 0


def test_latest_value_needs_no_sorted_aggregate(spark, capsys):
    rows = spark.createDataFrame([("a", "y", 2), ("a", "x", 2), ("a", "w", 1), ("b", "z", 0)], "k string, v string, t int")
    latest = latest_per_key(rows, "k", "v", F.col("t"))
    assert sorted(map(tuple, latest.collect())) == [("a", "x"), ("b", "z")]
    latest.explain()
    assert "SortAggregate" not in capsys.readouterr().out


def test_missing_values_come_from_the_own_invoice_only(spark):
    rows = [("1", "a"), ("1", "a"), ("1", None), ("2", "a"), ("2", "A"), ("2", None), ("3", None), ("4", ""), ("4", None)]
    filled = selling.fill_from_invoice(spark.createDataFrame(rows, "invoice_number string, country string"), "country")
    expected = [("1", "a")] * 3 + [("2", "a"), ("2", "A"), ("2", None), ("3", None), ("4", ""), ("4", "")]
    assert Counter(map(tuple, filled.collect())) == Counter(expected)


def test_prices_at_the_limits_are_outliers(spark):
    def sale(price, quantity=2):
        return ("i", "A", None, quantity, datetime(2010, 1, 1), Decimal(price), "c")

    rows = [sale(p) for p in ("1", "1", "2", "2", "3", "3.0001", "0.9999", "2.9999")] + [sale("9", -1), sale("-9")]
    found = selling.price_outliers(spark.createDataFrame(rows, STAGED)).collect()
    assert {r["usual_price"] for r in found} == {Decimal("2.0000")}
    assert sorted((str(r["price"]), str(r["difference"])) for r in found) == [
        ("0.9999", "-2.0002"), ("1.0000", "-2.0000"), ("1.0000", "-2.0000"), ("3.0000", "2.0000"), ("3.0001", "2.0002"),
    ]


def test_an_empty_cube_has_no_grand_total(spark):
    assert selling.sales_cube(spark.createDataFrame([], f"{STAGED}, country string")).count() == 0
