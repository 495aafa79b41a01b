"""Jobs that clean, type and validate invoice lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_mart.functions.cleaning import parse_invoice_time
from sales_mart.jobs import inputs
from sales_mart.operators.validation import (
    defects_as_text as rejected_as_text,
    load_counts as count_lines,
    validate,
    with_null_tokens,
    with_safe_cast,
)
from sales_mart.schemas import TEXT_FIELDS
from sales_mart.sources.lines import delivered_lines
from sales_mart.jobs.warehouse_sql import with_warehouse


def null_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with empty cells and missing-value tokens made null."""
    return with_null_tokens(inputs.lines(spark, tables_dir))


def safe_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with typed quantity, price and invoice time and conversion flags."""
    typed = with_safe_cast(with_null_tokens(inputs.lines(spark, tables_dir)))
    return typed.select(
        "invoice",
        "stock_code",
        "description",
        "customer_id",
        "country",
        "quantity_value",
        "price_value",
        "full_date",
        "quantity_ok",
        "price_ok",
        "date_ok",
        "batch_id",
    )


def row_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line as delivered with its ordered defect reasons and validity."""
    checked = validate(inputs.lines(spark, tables_dir))
    return checked.select(*TEXT_FIELDS, "batch_id", "landed_at", "defect_reasons", "is_valid")


def split_valid_defect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line routed to exactly one output, 'valid' or 'defect'."""
    checked = validate(inputs.lines(spark, tables_dir))
    output = F.when(F.col("is_valid"), F.lit("valid")).otherwise(F.lit("defect"))
    return checked.select(*TEXT_FIELDS, "batch_id", "landed_at", output.alias("output"))


def defects_as_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected line with its raw text and reasons."""
    return rejected_as_text(validate(inputs.lines(spark, tables_dir)))


def load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered, valid and defective line counts of one load."""
    return count_lines(inputs.validated_delivered(spark, tables_dir))


def parse_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct non-null invoice time text with its parsed minute."""
    texts = with_null_tokens(inputs.lines(spark, tables_dir), ["invoice_date"])
    distinct = texts.where(F.col("invoice_date").isNotNull()).select("invoice_date").distinct()
    return distinct.select("invoice_date", parse_invoice_time(F.col("invoice_date")).alias("full_date"))


def filter_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid delivered lines that have both a customer and a country."""
    rows = inputs.staged(spark, tables_dir)
    return rows.where(F.col("customer_id").isNotNull() & F.col("country").isNotNull()).select(
        "invoice_number", "stock_code", "customer_id", "country", "quantity", "price", "full_date", "batch_id"
    )


def project_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loader's columns of every line under their warehouse names."""
    return inputs.lines(spark, tables_dir).select(
        F.col("invoice").alias("invoice_number"), "stock_code", "customer_id", "country", "batch_id"
    )


def defect_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of rejected delivered lines per defect reason."""
    rejected = inputs.validated_delivered(spark, tables_dir).where(~F.col("is_valid"))
    reasons = rejected.select(F.explode(F.array_distinct("defect_reasons")).alias("reason"))
    return reasons.groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))


def batch_load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: file, first landing, deliveries and the first delivery's line counts."""
    raw = inputs.lines(spark, tables_dir)
    per_batch = raw.groupBy("batch_id").agg(
        F.min("file_name").alias("file_name"),
        F.min("landed_at").alias("first_landed_at"),
        F.count_distinct("landed_at").alias("deliveries"),
    )
    counts = validate(delivered_lines(raw)).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if("is_valid").alias("valid_rows"),
        F.count_if(~F.col("is_valid")).alias("defective_rows"),
    )
    return per_batch.join(counts, "batch_id", "left").select(
        "batch_id",
        "file_name",
        "first_landed_at",
        F.col("deliveries").cast("long"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("total_rows", "valid_rows", "defective_rows")],
    )



# What the jobs above return, stated in SQL over the same tables.

_RAW_TEXT = ", ".join(f"raw_{f} AS {f}" for f in TEXT_FIELDS)

NULL_TOKENS_SQL = with_warehouse(
    """
SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
       file_name, batch_id, landed_at
FROM tokens
"""
)

SAFE_CAST_SQL = with_warehouse(
    """
SELECT invoice, stock_code, description, customer_id, country, quantity_value, price_value, full_date,
       quantity IS NULL OR quantity_value IS NOT NULL AS quantity_ok,
       price IS NULL OR price_value IS NOT NULL AS price_ok,
       invoice_date IS NULL OR full_date IS NOT NULL AS date_ok,
       batch_id
FROM typed
"""
)

ROW_VALIDITY_SQL = with_warehouse(
    f"""
SELECT {_RAW_TEXT}, batch_id, landed_at, defect_reasons, is_valid
FROM validity
"""
)

SPLIT_VALID_DEFECT_SQL = with_warehouse(
    f"""
SELECT {_RAW_TEXT}, batch_id, landed_at, CASE WHEN is_valid THEN 'valid' ELSE 'defect' END AS output
FROM validity
"""
)

DEFECTS_AS_TEXT_SQL = with_warehouse(
    f"""
SELECT {_RAW_TEXT}, defect_reasons, batch_id
FROM validity WHERE NOT is_valid
"""
)

LOAD_COUNTS_SQL = with_warehouse(
    """
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE is_valid) AS valid_rows,
       count(*) FILTER (WHERE NOT is_valid) AS defective_rows
FROM delivered
"""
)

PARSE_TIMESTAMP_SQL = with_warehouse(
    """
SELECT DISTINCT invoice_date, full_date FROM typed WHERE invoice_date IS NOT NULL
"""
)

FILTER_NOT_NULL_SQL = with_warehouse(
    """
SELECT invoice_number, stock_code, customer_id, country, quantity, price, full_date, batch_id
FROM staged WHERE customer_id IS NOT NULL AND country IS NOT NULL
"""
)

PROJECT_RENAME_SQL = """
SELECT invoice AS invoice_number, stock_code, customer_id, country, batch_id FROM invoice_lines
"""

DEFECT_REASON_COUNTS_SQL = with_warehouse(
    """
SELECT reason, count(*) AS lines
FROM (SELECT unnest(list_distinct(defect_reasons)) AS reason FROM delivered WHERE NOT is_valid)
GROUP BY reason
"""
)

BATCH_LOAD_COUNTS_SQL = with_warehouse(
    """
SELECT b.batch_id, b.file_name, b.first_landed_at, b.deliveries,
       coalesce(c.total_rows, 0) AS total_rows, coalesce(c.valid_rows, 0) AS valid_rows,
       coalesce(c.defective_rows, 0) AS defective_rows
FROM (
  SELECT batch_id, min(file_name) AS file_name, min(landed_at) AS first_landed_at,
         count(DISTINCT landed_at) AS deliveries
  FROM invoice_lines GROUP BY batch_id
) b
LEFT JOIN (
  SELECT batch_id, count(*) AS total_rows, count(*) FILTER (WHERE is_valid) AS valid_rows,
         count(*) FILTER (WHERE NOT is_valid) AS defective_rows
  FROM delivered GROUP BY batch_id
) c ON b.batch_id = c.batch_id
"""
)
