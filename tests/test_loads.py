"""Laws of the stored-warehouse loads."""
from sales_mart.jobs.inputs import lines as read_lines
from sales_mart.jobs.inputs import stored_dims
from sales_mart.plans.warehouse import Warehouse
from sales_mart.schemas import PUBLIC_COLUMNS
from sql_compare import spark_rows


def _seeded(spark, tables, root):
    wh = Warehouse(spark, root)
    wh.seed(**stored_dims(spark, tables))
    return wh


def test_loading_in_small_runs_equals_one_load(spark, odd_tables, scratch):
    lines = read_lines(spark, odd_tables)
    whole = _seeded(spark, odd_tables, f"{scratch}/whole")
    whole.load(lines)
    runs = _seeded(spark, odd_tables, f"{scratch}/runs")
    assert runs.load_all(lines, batches_per_run=250) > 0
    for name in PUBLIC_COLUMNS:
        assert sorted(spark_rows(whole.public(name))) == sorted(spark_rows(runs.public(name))), name
