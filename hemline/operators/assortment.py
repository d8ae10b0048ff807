"""SKU sales analysis: channel comparison, monthly top sellers and ABC classification."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hemline.functions.dates import month_start
from hemline.functions.money import exact_total, round_to_cents
from hemline.operators.cleaning import filter_dated_rows
from hemline.operators.ranking import add_running_totals
from hemline.operators.sales import filter_rows_with_sku
from hemline.operators.trends import MARKETPLACE_SOURCE, union_channels


def sku_channel_comparison(detail: DataFrame, international: DataFrame) -> DataFrame:
    """Return each SKU's quantity and revenue per channel, with 0 for channels where it isn't sold."""
    sales = filter_rows_with_sku(union_channels(detail, international))
    sales = sales.withColumn("on_marketplace", F.col("channel") == MARKETPLACE_SOURCE)
    sold_in = F.when(F.bool_and("on_marketplace"), "marketplace").when(
        F.bool_or("on_marketplace"), "both"
    )
    totals = [
        exact_total(measure, where=channel_filter).alias(f"{channel}_{measure}")
        for channel, channel_filter in (
            ("marketplace", "on_marketplace"),
            ("international", "NOT on_marketplace"),
        )
        for measure in ("quantity", "revenue")
    ]
    return sales.groupBy("sku").agg(
        sold_in.otherwise("international").alias("sold_in"), *totals
    )


def top_skus_per_category_month(detail: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top ``limit`` SKUs by revenue for each category and month.

    Spark applies the limit in every task before the shuffle, which avoids a full sort of large categories.
    """
    totals = (
        filter_rows_with_sku(filter_dated_rows(detail))
        .groupBy(month_start(), "category", "sku")
        .agg(
            exact_total("amount").alias("revenue"),
            exact_total("quantity").alias("quantity"),
        )
    )
    rank_window = Window.partitionBy("month_start", "category").orderBy(
        round_to_cents("revenue").desc(), "sku"
    )
    return totals.withColumn("position", F.row_number().over(rank_window)).filter(
        F.col("position") <= limit
    )


def sku_abc_classes(
    detail: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank SKUs with positive revenue and assign ABC classes by the cumulative revenue share of higher-ranked SKUs."""
    skus = (
        filter_rows_with_sku(detail)
        .groupBy("sku")
        .agg(round_to_cents(exact_total("amount")).alias("revenue"))
        .filter(F.col("revenue") > 0)
        .withColumns({"cents": F.rint(F.col("revenue") * 100), "skus": F.lit(1)})
    )
    ranked_df = add_running_totals(
        skus, [], [F.desc("revenue"), "sku"], ["cents", "skus"]
    )
    # Compare whole cents without dividing, so that a SKU exactly on a boundary is classified correctly.
    prior_cents = F.col("cents_so_far") - F.col("cents")
    total_cents = F.col("cents_in_all")
    abc_class = F.when(prior_cents * 100 < total_cents * a_percent, "A").when(
        prior_cents * 100 < total_cents * b_percent, "B"
    )
    return ranked_df.select(
        "sku",
        "revenue",
        F.col("skus_so_far").alias("position"),
        (F.col("cents_so_far") / total_cents).alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )
