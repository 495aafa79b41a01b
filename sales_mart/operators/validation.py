"""Row validation: null tokens, typed values, defect reasons and the split."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sales_mart.functions.cleaning import (
    null_token_to_null,
    parse_invoice_time,
    price_value,
    quantity_value,
)
from sales_mart.schemas import TEXT_FIELDS

# Defect reason codes, in the order they are listed for a line.
REASONS = [
    "missing_invoice",
    "missing_stock_code",
    "missing_quantity",
    "bad_quantity",
    "zero_quantity",
    "missing_date",
    "bad_date",
    "missing_price",
    "bad_price",
    "zero_price",
]
MALFORMED = "malformed_row"


def require_columns(df: DataFrame, columns) -> None:
    """Raise a ValueError naming every required column the frame lacks."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing required column(s): {', '.join(missing)}")


def with_null_tokens(df: DataFrame, fields=TEXT_FIELDS) -> DataFrame:
    """Replace empty cells and missing-value tokens by null in ``fields``."""
    return df.withColumns({f: null_token_to_null(F.col(f)) for f in fields})


def typed_values(df: DataFrame, prefix: str = "") -> dict:
    """Typed quantity, price and invoice time of raw (token-cleaned) fields."""
    return {
        f"{prefix}quantity_value": quantity_value(F.col("quantity")),
        f"{prefix}price_value": price_value(F.col("price")),
        f"{prefix}full_date": parse_invoice_time(F.col("invoice_date")),
    }


def with_safe_cast(clean: DataFrame) -> DataFrame:
    """Add quantity_value, price_value, full_date and the three *_ok flags.

    ``clean`` has already been through ``with_null_tokens``. A flag is false
    exactly when the field is present but could not be converted.
    """
    out = clean.withColumns(typed_values(clean))
    return out.withColumns(
        {
            "quantity_ok": F.col("quantity").isNull() | F.col("quantity_value").isNotNull(),
            "price_ok": F.col("price").isNull() | F.col("price_value").isNotNull(),
            "date_ok": F.col("invoice_date").isNull() | F.col("full_date").isNotNull(),
        }
    )


def defect_reasons(clean_prefix: str = "_c_") -> "F.Column":
    """Ordered array of defect reasons from cleaned fields and typed values."""

    def c(name):
        return F.col(clean_prefix + name)

    checks = [
        F.when(c("invoice").isNull(), "missing_invoice"),
        F.when(c("stock_code").isNull(), "missing_stock_code"),
        F.when(c("quantity").isNull(), "missing_quantity")
        .when(c("quantity_value").isNull(), "bad_quantity")
        .when(c("quantity_value") == 0, "zero_quantity"),
        F.when(c("invoice_date").isNull(), "missing_date").when(c("full_date").isNull(), "bad_date"),
        F.when(c("price").isNull(), "missing_price")
        .when(c("price_value").isNull(), "bad_price")
        .when(c("price_value") == 0, "zero_price"),
    ]
    return F.array_compact(F.array(*checks))


def validate(raw: DataFrame) -> DataFrame:
    """Raw lines plus cleaned and typed values and the defect reasons.

    The raw text columns are left as delivered. Cleaned values are added as
    ``_c_<field>`` columns, typed values as ``_c_quantity_value``,
    ``_c_price_value`` and ``_c_full_date``; ``defect_reasons`` lists every
    defect in a fixed order and ``is_valid`` is true exactly when it is empty
    (never null).
    """
    require_columns(raw, TEXT_FIELDS)
    cleaned = {f"_c_{f}": null_token_to_null(F.col(f)) for f in TEXT_FIELDS}
    out = raw.withColumns(cleaned)
    out = out.withColumns(
        {
            "_c_quantity_value": quantity_value(F.col("_c_quantity")),
            "_c_price_value": price_value(F.col("_c_price")),
            "_c_full_date": parse_invoice_time(F.col("_c_invoice_date")),
        }
    )
    out = out.withColumn("defect_reasons", defect_reasons())
    return out.withColumn("is_valid", F.size("defect_reasons") == 0)


def drop_work_columns(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_c_")])


def kept_by_outcome(validated: DataFrame) -> DataFrame:
    """Validated lines with only what their outcome needs, to be stored before they are parted.

    Valid lines lose the delivered text of the fields that ``valid_typed``
    returns cleaned, rejected ones their cleaned values.
    """
    text = {f: F.when(~F.col("is_valid"), F.col(f)) for f in TEXT_FIELDS if f != "invoice_date"}
    cleaned = {c: F.when(F.col("is_valid"), F.col(c)) for c in validated.columns if c.startswith("_c_")}
    unused = ["_c_quantity", "_c_price", "_c_invoice_date", "file_name", "landed_at"]
    return validated.withColumns({**text, **cleaned}).drop(*unused)


def valid_typed(validated: DataFrame, *extra) -> DataFrame:
    """Valid lines in the staging layout (without the id), plus ``extra`` columns."""
    return typed(validated.where("is_valid"), *extra)


def typed(validated: DataFrame, *extra) -> DataFrame:
    """All validated lines in the staging layout (without the id), plus ``extra`` columns."""
    return validated.select(
        F.col("_c_invoice").alias("invoice_number"),
        F.col("_c_stock_code").alias("stock_code"),
        F.col("_c_description").alias("description"),
        F.col("_c_quantity_value").alias("quantity"),
        F.col("invoice_date"),
        F.col("_c_full_date").alias("full_date"),
        F.col("_c_price_value").alias("price"),
        F.col("_c_customer_id").alias("customer_id"),
        F.col("_c_country").alias("country"),
        F.col("batch_id"),
        *extra,
    )


def defects_as_text(validated: DataFrame, *extra) -> DataFrame:
    """Rejected lines with their raw delivered text and defect reasons, plus ``extra`` columns.

    Text stays exactly as delivered (tokens and spaces included); a field that
    was truly null stays null.
    """
    return validated.where(~F.col("is_valid")).select(
        *[F.col(f).cast("string").alias(f) for f in TEXT_FIELDS],
        "defect_reasons",
        "batch_id",
        *extra,
    )


def load_counts(validated: DataFrame) -> DataFrame:
    """One row: total, valid and defective line counts."""
    return validated.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("is_valid")).alias("valid_rows"),
        F.count_if(~F.col("is_valid")).alias("defective_rows"),
    )
