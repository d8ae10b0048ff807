"""Clean the two raw feeds. All transformations are row-level and support batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemline.functions.parsing import is_number, parse_date, parse_number, nan_to_null

# Order line statuses that count as a sale. An exact match is required.
SHIPPED_STATUSES = ("Shipped", "Shipped - Delivered to Buyer")

UNKNOWN = "Unknown"
INTERNATIONAL_SOURCE = "International"
INVOICE_MEASURES = ("pcs", "rate", "gross_amt")


def is_shipped() -> Column:
    """Return whether an order line counts as a sale; false if its status is null."""
    return F.expr(f"status IS NOT NULL AND status IN {SHIPPED_STATUSES}")


def filter_dated_rows(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``date``."""
    # With a plain filter, Catalyst would inline the date parser into the predicate and parse every date twice.
    return df.withColumn("date", F.explode(F.array("date"))).filter("date IS NOT NULL")


def normalize_order_lines(raw_df: DataFrame) -> DataFrame:
    """Parse ``date``, fill null dimensions and replace NaN with null, for order lines of any status."""
    return raw_df.withColumns(
        {
            "order_date": parse_date("order_date"),
            "category": F.coalesce("category", F.lit(UNKNOWN)),
            "size": F.coalesce("size", F.lit(UNKNOWN)),
            "qty": nan_to_null("qty"),
            "amount": nan_to_null("amount"),
        }
    ).withColumnRenamed("order_date", "date")


def clean_marketplace(raw_df: DataFrame) -> DataFrame:
    """Return the shipped order lines, adding ``total_revenue`` and ``quantity`` with missing values set to 0.

    Duplicates and lines with unparseable dates are kept. Columns that aren't cleaned pass through unchanged.
    """
    return normalize_order_lines(raw_df.filter(is_shipped())).withColumns(
        {
            "total_revenue": F.coalesce("amount", F.lit(0.0)),
            "quantity": F.coalesce("qty", F.lit(0.0)),
        }
    )


def has_valid_numbers() -> Column:
    """Return whether the quantity, rate and amount of a raw invoice line are all numeric."""
    pcs_valid, rate_valid, gross_amt_valid = (
        is_number(name) for name in INVOICE_MEASURES
    )
    return F.coalesce(pcs_valid & rate_valid & gross_amt_valid, F.lit(False))


def parse_invoice_date() -> Column:
    """Parse the date of a raw invoice line, returning null if it is invalid."""
    return parse_date("invoice_date")


def clean_international(raw_df: DataFrame) -> DataFrame:
    """Return the invoice lines with valid numbers and a valid date, typed and tagged with their ``source``."""
    parsed_measures = {name: parse_number(name) for name in INVOICE_MEASURES}
    typed_df = raw_df.filter(has_valid_numbers()).withColumns(
        {"invoice_date": parse_invoice_date(), **parsed_measures}
    )
    return filter_dated_rows(
        typed_df.withColumnRenamed("invoice_date", "date")
    ).withColumns(
        {
            "total_revenue": F.col("gross_amt"),
            "quantity": F.col("pcs"),
            "source": F.lit(INTERNATIONAL_SOURCE),
        }
    )
