"""Recovering quarantined lines: stopped and repeated runs neither lose nor double a line."""

import pytest

from sales_mart.plans import recovery
from sales_mart.plans.staging import ingest
from sales_mart.schemas import INVOICE_LINES
from sql_compare import spark_rows

# Lines made up for the test: (quantity, invoice_date).
TIMES = [
    ("2", "2010-01-08 17:37:05"),
    ("2", "2010-01-08 17:37:05"),
    ("0", "2010-01-08 17:37:05"),
    ("2", "2010-02-30 17:37:05"),
    ("2", "2010-01-08 24:00:00"),
    ("2", "2010-01-08 17:37"),
    ("2", " 2010-01-08 17:37:05"),
    ("2", "1/8/2010 17:37"),
]


@pytest.fixture()
def tables(spark, scratch):
    rows = [("i", "A", "NA", q, when, "1.25", "nan", "UK", "f", 1, None) for q, when in TIMES]
    lines = spark.createDataFrame(rows, INVOICE_LINES).selectExpr("* EXCEPT (landed_at)", "timestamp_ntz'2010-02-01' AS landed_at")
    paths = f"{scratch}/order_items", f"{scratch}/defected_order_items"
    ingest(spark, lines, *paths)
    return paths


def _state(spark, staging, quarantine):
    recovered = recovery.recovered_lines(spark, staging)
    left = recovery.read_quarantine(spark, quarantine)
    return sorted(spark_rows(recovered.drop("id")), key=str), sorted(r["invoice_date"] for r in left.collect())


def test_only_lines_with_a_year_first_time_are_recovered(spark, tables):
    recovery.recover_quarantined(spark, *tables)
    recovered, left = _state(spark, *tables)
    assert len(recovered) == 2 and {row[5][1] for row in recovered} == {"2010-01-08T17:37:05"}
    assert left == sorted(when for q, when in TIMES[2:7])
    assert {(row[2], row[7], row[4]) for row in recovered} == {(None, None, "2010-01-08 17:37:05")}


def test_a_stopped_run_is_finished_by_the_next(spark, tables, monkeypatch):
    staging, quarantine = tables
    # Stopped while staging: one of two lines has been written.
    whole = recovery.recoverable
    monkeypatch.setattr(recovery, "recoverable", lambda rows: whole(rows).orderBy("id").limit(1))
    recovery.stage_recovered(spark, staging, quarantine)
    monkeypatch.undo()
    assert len(_state(spark, *tables)[0]) == 1
    recovery.stage_recovered(spark, staging, quarantine)

    # Stopped after writing the remaining quarantine, before listing it.
    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(recovery, "append_table", stop)
    with pytest.raises(RuntimeError):
        recovery.release_recovered(spark, staging, quarantine)
    monkeypatch.undo()
    for _ in range(2):
        recovery.recover_quarantined(spark, staging, quarantine)
        recovered, left = _state(spark, *tables)
        assert (len(recovered), len(left)) == (2, 5)
