"""Inputs shared by the jobs."""

from pyspark.sql import DataFrame, SparkSession

from sales_mart.operators.validation import typed, validate, valid_typed
from sales_mart.plans.star import build_star, product_members
from sales_mart.schemas import DIM_CUSTOMER, DIM_LOCATION, DIM_PRODUCT, INVOICE_FILES
from sales_mart.sources.lines import delivered_lines, read_invoice_lines, spread_evenly
from sales_mart.session import run_dir
from sales_mart.sources.tables import COMPRESSION, conform, overwrite_table, read_table


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_invoice_lines(spark, f"{tables_dir}/invoice_lines.parquet")


def files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded files, spread over the cores: each row is a whole file to parse."""
    uploads = conform(spark.read.parquet(f"{tables_dir}/invoice_files.parquet"), INVOICE_FILES)
    return uploads.repartition(spark.sparkContext.defaultParallelism, "batch_id")


def stored_dims(spark: SparkSession, tables_dir: str) -> dict:
    """The stored customer, product and location dimensions, typed."""
    return {
        "customers": conform(spark.read.parquet(f"{tables_dir}/dw_customer.parquet"), DIM_CUSTOMER),
        "products": conform(spark.read.parquet(f"{tables_dir}/dw_product.parquet"), DIM_PRODUCT),
        "locations": conform(spark.read.parquet(f"{tables_dir}/dw_location.parquet"), DIM_LOCATION),
    }


def validated_delivered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate(delivered_lines(lines(spark, tables_dir)))


def staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid delivered lines in the staging layout, without ids."""
    return valid_typed(validated_delivered(spark, tables_dir))


def staged_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``staged`` for plans that read it repeatedly: validated once and kept as a table in the shared folder.

    The lines are kept before the invalid ones are left out, since Spark
    would work out a line's values a second time to filter by them.
    """
    checked = typed(validate(spread_evenly(delivered_lines(lines(spark, tables_dir)))), "is_valid")
    path = f"{run_dir(spark, 'staged_once')}/lines"
    checked.write.option("compression", COMPRESSION).parquet(path)
    return spark.read.schema(checked.schema).parquet(path).where("is_valid").drop("is_valid")


def staged_with_products(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Staged lines and their product members.

    The members are written first, so that Spark knows their size when it
    plans the join: it broadcasts them if they are small, and the lines of a
    frequent stock code stay where they are.
    """
    rows = staged_once(spark, tables_dir)
    path = f"{run_dir(spark, 'product_members')}/dim_product"
    overwrite_table(product_members(rows), path, DIM_PRODUCT)
    return rows, read_table(spark, path, DIM_PRODUCT)


def star(spark: SparkSession, tables_dir: str) -> dict:
    """The star schema of all delivered lines as built into an empty warehouse (lazy)."""
    return build_star(*staged_with_products(spark, tables_dir))
