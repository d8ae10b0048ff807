"""Transform cleaned feeds into the three warehouse tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemline.functions.money import exact_total
from hemline.operators.cleaning import filter_dated_rows

DAILY_KEY = ("date", "category")
INVOICE_KEY = ("date", "customer", "sku")

# Maps measure columns in the cleaned feed to their names in the international table.
_STORED_INVOICE_MEASURES = {"pcs": "quantity", "gross_amt": "revenue"}


def sales_detail(order_lines: DataFrame) -> DataFrame:
    """Return one row per cleaned order line. Missing quantities and amounts stay null so that averages skip them."""
    return order_lines.select(
        "order_id",
        "date",
        "sku",
        "category",
        "size",
        F.col("qty").alias("quantity"),
        "amount",
        "status",
        "fulfilment",
        "b2b",
        "line_id",
    )


def filter_rows_with_sku(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null SKU."""
    return df.filter(F.col("sku").isNotNull())


def filter_priced_lines(detail: DataFrame) -> DataFrame:
    """Return the lines with a positive quantity and amount, from which a unit price can be derived."""
    return detail.filter((F.col("quantity") > 0) & (F.col("amount") > 0))


def daily_sales(detail: DataFrame) -> DataFrame:
    """Sum revenue and quantity and count lines with an order ID per day and category. Excludes undated lines."""
    return (
        filter_dated_rows(detail)
        .groupBy(*DAILY_KEY)
        .agg(
            exact_total("amount").alias("total_revenue"),
            exact_total("quantity").alias("total_quantity"),
            F.count("order_id").alias("order_count"),
        )
    )


def merge_daily_sales(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Sum two daily tables, giving the same result as running :func:`daily_sales` on their combined lines."""
    return (
        existing.unionByName(incoming)
        .groupBy(*DAILY_KEY)
        .agg(
            exact_total("total_revenue").alias("total_revenue"),
            exact_total("total_quantity").alias("total_quantity"),
            F.sum("order_count").alias("order_count"),
        )
    )


def deduplicate_invoice_lines(cleaned: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate by date, customer and SKU, keeping ``columns`` from the line with the lowest ``line_id``.

    Uses an aggregate rather than a window so that partial aggregation removes duplicates before the shuffle.
    """
    first_values = [F.min_by(name, "line_id").alias(name) for name in columns]
    return cleaned.groupBy(*INVOICE_KEY).agg(
        F.min("line_id").alias("line_id"), *first_values
    )


def international_sales(cleaned: DataFrame, keep_line_id: bool = False) -> DataFrame:
    """Return the first line per date, customer and SKU, with the measure columns present in the input.

    Later duplicates are dropped, not summed. The key columns are required.
    """
    missing_keys = [name for name in INVOICE_KEY if name not in cleaned.columns]
    if missing_keys:
        raise ValueError(
            f"International sales can't be de-duplicated without the columns {missing_keys}."
        )
    available_measures = [
        name for name in _STORED_INVOICE_MEASURES if name in cleaned.columns
    ]
    deduplicated = deduplicate_invoice_lines(
        cleaned, available_measures
    ).withColumnsRenamed(_STORED_INVOICE_MEASURES)
    return deduplicated if keep_line_id else deduplicated.drop("line_id")
