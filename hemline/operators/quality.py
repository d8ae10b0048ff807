"""Data quality reports that profile the feeds and audit the rows removed by cleaning and deduplication."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemline.functions.dates import month_start
from hemline.functions.money import exact_total
from hemline.functions.parsing import is_number, parse_date, nan_to_null
from hemline.operators.cleaning import (
    INVOICE_MEASURES,
    filter_dated_rows,
    has_valid_numbers,
    parse_invoice_date,
    is_shipped,
    normalize_order_lines,
)
from hemline.operators.joins import LookupTable
from hemline.operators.ranking import add_running_totals
from hemline.operators.sales import INVOICE_KEY, filter_rows_with_sku
from hemline.runtime import create_local_dataframe, materialize

_DATE_STRING_COLUMNS = ("order_date", "invoice_date")


def marketplace_stage_counts() -> list[Column]:
    """Build aggregates that count the raw marketplace rows remaining after each cleaning stage."""
    return [F.count("*").alias("read"), F.count_if(is_shipped()).alias("shipped")]


def international_stage_counts() -> list[Column]:
    """Build aggregates that count the raw international rows remaining after each stage before deduplication."""
    is_numeric = has_valid_numbers()
    return [
        F.count("*").alias("read"),
        F.count_if(is_numeric).alias("valid_numbers"),
        F.count_if(is_numeric & parse_invoice_date().isNotNull()).alias("valid_date"),
    ]


def marketplace_audit(feed: DataFrame) -> DataFrame:
    """Count the raw marketplace rows kept and removed by each cleaning stage, in a single scan."""
    return _unpivot_stage_counts("marketplace", feed.agg(*marketplace_stage_counts()))


def international_audit(feed: DataFrame) -> DataFrame:
    """Count the raw international rows kept and removed by each cleaning stage, in a single scan."""
    validated = feed.withColumns(
        {"numeric": has_valid_numbers(), "date": parse_invoice_date()}
    )
    key_counts = validated.groupBy("numeric", *INVOICE_KEY).agg(
        F.count("*").alias("lines")
    )
    is_valid = F.col("numeric") & F.col("date").isNotNull()
    stage_aggs = [
        _sum_lines_if(F.lit(True)).alias("read"),
        _sum_lines_if(F.col("numeric")).alias("valid_numbers"),
        _sum_lines_if(is_valid).alias("valid_date"),
        F.count_if(is_valid).alias("deduplicated"),
    ]
    return _unpivot_stage_counts("international", key_counts.agg(*stage_aggs))


def _sum_lines_if(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("lines"))), F.lit(0))


def _unpivot_stage_counts(feed_name: str, stage_counts: DataFrame) -> DataFrame:
    """Unpivot a single row of stage counts into one row per stage."""
    stage_structs = [
        F.struct(
            F.lit(stage).alias("stage"),
            F.col(stage).alias("rows_kept"),
            (F.col(previous_stage) - F.col(stage)).alias("rows_removed"),
        )
        for previous_stage, stage in pairwise(
            [stage_counts.columns[0], *stage_counts.columns]
        )
    ]
    return stage_counts.select(
        F.lit(feed_name).alias("feed"), F.inline(F.array(*stage_structs))
    )


def key_violations(detail: DataFrame) -> DataFrame:
    """Find null and duplicate values of ``order_id``, the detail table's declared key.

    ``distinct_skus`` distinguishes multi-item orders from resent lines.
    """
    order_counts = detail.groupBy("order_id").agg(
        F.count("*").alias("line_count"), F.count_distinct("sku").alias("distinct_skus")
    )
    is_null = F.col("order_id").isNull()
    violation = F.when(is_null, "null_key").otherwise("repeated_key")
    return order_counts.filter(is_null | (F.col("line_count") > 1)).select(
        "order_id", violation.alias("violation"), "line_count", "distinct_skus"
    )


def discarded_invoice_lines(records: DataFrame) -> DataFrame:
    """Return the parsed CSV records that the international load rejects, with the first applicable reason."""
    validation_error = (
        F.when(F.col("has_surplus"), "too_many_fields")
        .when(~has_valid_numbers(), "bad_number")
        .when(F.col("date").isNull(), "bad_date")
    )
    validated = records.withColumn("date", parse_invoice_date()).withColumn(
        "fault", validation_error
    )
    duplicate_keys = (
        validated.filter(F.col("fault").isNull())
        .groupBy(*INVOICE_KEY)
        .agg(F.min("line_id").alias("kept_line"), F.count("*").alias("lines"))
        .filter(F.col("lines") > 1)
    )
    reason = F.coalesce(
        "fault", F.when(F.col("line_id") > F.col("kept_line"), "duplicate")
    )
    joined = LookupTable(duplicate_keys, INVOICE_KEY).join(validated, "left")
    return joined.select("line_id", reason.alias("reason"), "csv_line").filter(
        F.col("reason").isNotNull()
    )


def duplicate_loss_by_customer(cleaned: DataFrame) -> DataFrame:
    """Report lines and revenue dropped by deduplication per customer, and how many conflict with the kept line."""
    variants = cleaned.groupBy(*INVOICE_KEY, "pcs", "gross_amt").agg(
        F.count("*").alias("lines"),
        F.min("line_id").alias("first_line"),
        exact_total("gross_amt").alias("revenue"),
    )
    key_stats = variants.groupBy(*INVOICE_KEY).agg(
        (F.sum("lines") - 1).alias("dropped"),
        (F.sum("lines") - F.min_by("lines", "first_line")).alias("conflicting"),
        exact_total("revenue").alias("revenue"),
        F.min_by("gross_amt", "first_line").alias("kept_revenue"),
    )
    return (
        key_stats.filter(F.col("dropped") > 0)
        .groupBy("customer")
        .agg(
            F.sum("dropped").alias("dropped_lines"),
            F.sum("conflicting").alias("conflicting_lines"),
            (exact_total("revenue") - exact_total("kept_revenue")).alias(
                "dropped_revenue"
            ),
        )
    )


def daily_detail_reconciliation(detail: DataFrame) -> DataFrame:
    """Break down each category's detail lines and revenue by whether the daily table includes them."""
    subtotals = detail.groupBy(
        "category", F.col("date").isNotNull().alias("has_date")
    ).agg(
        F.count("*").alias("lines"),
        F.count("order_id").alias("with_id"),
        exact_total("amount").alias("amount"),
    )
    has_date = F.col("has_date")
    daily_orders = F.sum(F.when(has_date, F.col("with_id")).otherwise(0))
    return subtotals.groupBy("category").agg(
        F.sum("lines").alias("detail_lines"),
        daily_orders.alias("daily_orders"),
        (_sum_lines_if(has_date) - daily_orders).alias("lines_without_id"),
        _sum_lines_if(~has_date).alias("undated_lines"),
        exact_total("amount").alias("detail_revenue"),
        exact_total("amount", where="has_date").alias("daily_revenue"),
        exact_total("amount", where="NOT has_date").alias("undated_revenue"),
    )


def resent_lines_by_month(detail: DataFrame) -> DataFrame:
    """Count exact duplicate lines (ignoring ``line_id``) and the revenue they add per month.

    Marketplace lines aren't deduplicated, so this shows how much the reports may overstate sales. Lines
    without an order ID are never counted as duplicates because they can't be matched to each other.
    """
    compare_columns = [name for name in detail.columns if name != "line_id"]
    line_counts = detail.groupBy(*compare_columns).agg(F.count("*").alias("lines"))
    resent_counts = line_counts.withColumn(
        "resent", F.when(F.col("order_id").isNotNull(), F.col("lines") - 1).otherwise(0)
    )
    return resent_counts.groupBy(month_start()).agg(
        F.sum("lines").alias("line_count"),
        F.sum("resent").alias("resent_lines"),
        exact_total("(amount * lines)").alias("revenue"),
        exact_total("(amount * resent)").alias("resent_revenue"),
    )


def sku_category_conflicts(detail: DataFrame) -> DataFrame:
    """Find SKUs sold under multiple categories, which the SKU report splits, and their most frequent category."""
    sku_category_totals = (
        filter_rows_with_sku(detail)
        .groupBy("sku", "category")
        .agg(F.count("*").alias("lines"), exact_total("amount").alias("revenue"))
    )
    sku_stats = sku_category_totals.groupBy("sku").agg(
        F.count("*").alias("categories"),
        F.min(F.struct(-F.col("lines"), "category", "lines", "revenue")).alias("usual"),
        F.sum("lines").alias("lines"),
        exact_total("revenue").alias("revenue"),
    )
    return sku_stats.filter(F.col("categories") > 1).select(
        "sku",
        F.col("usual.category").alias("usual_category"),
        "categories",
        (F.col("lines") - F.col("usual.lines")).alias("stray_lines"),
        (F.col("revenue") - F.col("usual.revenue")).alias("stray_revenue"),
    )


def arrival_delays(cleaned: DataFrame) -> DataFrame:
    """Return the distribution of order-to-arrival delays in days, with the cumulative share of lines.

    This shows how long late-arriving data keeps changing a day's metrics, and therefore the lookback
    window that a backfill needs.
    """
    delays = (
        filter_dated_rows(cleaned)
        .groupBy(
            F.datediff(F.col("received_at").cast("date"), "date").alias("delay_days")
        )
        .agg(F.count("*").alias("line_count"), exact_total("amount").alias("revenue"))
    )
    return add_running_totals(delays, [], ["delay_days"], ["line_count"]).select(
        *delays.columns,
        (F.col("line_count_so_far") / F.col("line_count_in_all")).alias("arrived_share")
    )


def status_mix(feed: DataFrame) -> DataFrame:
    """Return the line count, amount and line share of every status, loaded or not, per category and fulfilment."""
    group_keys = ("category", "fulfilment")
    totals = materialize(
        normalize_order_lines(feed)
        .groupBy(*group_keys, "status")
        .agg(F.count("*").alias("line_count"), exact_total("amount").alias("amount"))
    )
    group_sizes = LookupTable(
        totals.groupBy(*group_keys).agg(F.sum("line_count").alias("group_lines")),
        group_keys,
    )
    share = F.col("line_count") / F.col("group_lines")
    return group_sizes.join(totals).select(
        *totals.columns, share.alias("share"), is_shipped().alias("is_loaded")
    )


def feed_health(feed: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Count raw marketplace lines and data quality issues per arrival date. Supports streaming input."""
    lines = normalize_order_lines(feed).withColumn(
        "arrival_date", F.col("received_at").cast("date")
    )
    return lines.groupBy("arrival_date").agg(
        F.count("*").alias("line_count"),
        F.count_if(~is_shipped()).alias("not_shipped"),
        F.count_if(F.col("date").isNull()).alias("bad_dates"),
        F.count_if(F.col("amount").isNull()).alias("missing_amounts"),
        F.count_if(F.datediff("arrival_date", "date") > late_after_days).alias(
            "late_lines"
        ),
    )


def column_profile(
    feed: DataFrame, exclude: Sequence[str] = ("line_id", "received_at")
) -> DataFrame:
    """Profile each column of a raw feed: null count, exact distinct count, maximum length and unparseable count.

    All columns are counted in one scan and one shuffle, and each distinct value is parsed only once.
    """
    dtypes = {name: dtype for name, dtype in feed.dtypes if name not in exclude}
    # Adding 0.0 normalizes -0.0 to 0.0, so that both cast to the same string.
    values = [
        nan_to_null(name) + 0.0 if dtype == "double" else F.col(name)
        for name, dtype in dtypes.items()
    ]
    string_values = feed.select(
        *(value.cast("string").alias(name) for name, value in zip(dtypes, values))
    )
    value_counts = (
        string_values.unpivot([], list(dtypes), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("lines"))
    )
    placeholder_rows = create_local_dataframe(
        feed.sparkSession,
        [{"column_name": name, "lines": 0} for name in dtypes],
        "column_name string, value string, lines bigint",
    )

    column = F.col("column_name")
    value = F.col("value")
    is_string = column.isin(
        [name for name, dtype in dtypes.items() if dtype == "string"]
    )
    is_date_column = column.isin(*_DATE_STRING_COLUMNS)
    is_number_column = column.isin(*INVOICE_MEASURES)
    is_invalid = F.when(is_date_column, parse_date("value").isNull()).when(
        is_number_column, ~is_number("value")
    )
    return (
        value_counts.unionByName(placeholder_rows)
        .groupBy("column_name")
        .agg(
            _sum_lines_if(value.isNull()).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.when(is_string, F.length(value))).alias("max_length"),
            F.when(
                is_date_column | is_number_column,
                _sum_lines_if(value.isNotNull() & is_invalid),
            ).alias("invalid_count"),
        )
    )
