import math
import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from hemline.operators import pricing, sketches
from hemline.queries import analysis, inputs
from hemline.queries.views import MONTH_START, with_views
from tests.compare import assert_matches_sql, assert_same_rows
from tests.samples import make_detail_df


def test_price_index_matches_dense_least_squares_fit(spark, odd_landing):
    priced_df = inputs.detail(spark, odd_landing).where("quantity > 0 AND amount > 0")
    rows = priced_df.dropna(subset=["sku", "date"]).collect()
    row_months = [row.date.replace(day=1) for row in rows]
    months = sorted(set(row_months))
    skus = sorted({row.sku for row in rows})
    design_matrix = [
        [month == row_month for month in months] + [sku == row.sku for sku in skus]
        for row, row_month in zip(rows, row_months)
    ]
    log_prices = [math.log(row.amount / row.quantity) for row in rows]
    month_effects = np.linalg.lstsq(np.array(design_matrix, dtype=float), log_prices)[
        0
    ][: len(months)]
    counts = [row_months.count(month) for month in months]
    expected = zip(
        months,
        counts,
        np.exp(month_effects - np.average(month_effects, weights=counts)),
    )
    assert_same_rows(
        analysis.monthly_price_index(spark, odd_landing).collect(), expected
    )


def test_price_index_centres_disconnected_months_separately_and_ignores_product_mix(
    spark,
):
    sales = [
        ("a", 1, 100),
        ("a", 2, 400),
        ("dear", 3, 9000),
        ("dear", 4, 1000),
        ("alone", 5, 7),
    ]
    lines = [
        {"sku": sku, "date": date(2024, month, 5), "amount": float(amount)}
        for sku, month, amount in sales
    ]
    index_rows = pricing.monthly_price_index(make_detail_df(spark, *lines)).collect()
    assert [row.price_index for row in index_rows] == pytest.approx(
        [0.5, 2, 3, 1 / 3, 1]
    )
    assert pricing.monthly_price_index(make_detail_df(spark)).count() == 0


def test_distinct_counts_are_exact_at_low_cardinality(spark, odd_landing):
    expected_sql = with_views(f"""
        SELECT category, {MONTH_START} AS month_start, count(*) AS line_count,
               count(DISTINCT order_id) AS distinct_orders, count(DISTINCT sku) AS distinct_skus
        FROM detail WHERE date IS NOT NULL GROUP BY GROUPING SETS ((category, month_start), (category))
    """)
    assert_matches_sql(
        analysis.approx_distinct_orders(spark, odd_landing), expected_sql, odd_landing
    )


def test_high_cardinality_sketches_have_bounded_error_and_size_and_ignore_duplicates(
    spark,
):
    detail_df = spark.range(300_000).select(
        F.date_add(F.lit(date(2024, 1, 30)), (F.col("id") % 4).cast("int")).alias(
            "date"
        ),
        F.lit("kurta").alias("category"),
        F.col("id").cast("string").alias("order_id"),
        (F.col("id") % 50_001).cast("string").alias("sku"),
    )
    sketches_df = sketches.daily_sketches(detail_df)
    totals = sketches.distinct_between(
        sketches_df, date(2024, 1, 1), date(2024, 2, 1)
    ).first()
    assert totals.line_count == 225_000
    assert (totals.distinct_orders, totals.distinct_skus) == pytest.approx(
        (225_000, 50_001), rel=0.03
    )
    assert sketches_df.agg(F.max(F.length("orders"))).first()[0] < 140_000
    baseline_counts, counts_with_duplicates = (
        sketches.distinct_by_month(sketches.daily_sketches(df))
        .drop("line_count")
        .collect()
        for df in (detail_df, detail_df.union(detail_df).repartition(5))
    )
    assert_same_rows(baseline_counts, counts_with_duplicates)


def test_quantiles_are_observed_values_within_one_percent_rank_error(spark):
    rng = random.Random(6)
    amounts = {
        f"{size} lines": [
            float(round(rng.lognormvariate(6, 1)) - 200) for _ in range(size)
        ]
        for size in (1, 2, 3, 4, 10, 37, 100, 1001, 30_000)
    }
    lines = [
        {"category": name, "amount": amount}
        for name, values in amounts.items()
        for amount in (*values, None)
    ]
    quantiles = sketches.amount_quantiles(
        make_detail_df(spark, *lines, {"category": "gifts", "amount": None})
    ).collect()
    assert len(quantiles) == 5 * len(amounts)
    for category, percent, count, amount in quantiles:
        values = np.array(amounts[category])
        assert count == len(values) and amount in values
        assert (values < amount).mean() * 100 <= percent + 1 and (
            values <= amount
        ).mean() * 100 >= percent - 1


def test_quantile_query_covers_all_categories_with_amounts(spark, odd_landing):
    amounts = (
        inputs.detail(spark, odd_landing)
        .toPandas()
        .dropna(subset="amount")
        .groupby("category")
        .amount
    )
    quantiles_df = analysis.approx_amount_quantiles(spark, odd_landing)
    assert quantiles_df.columns == ["category", "percent", "value_count", "amount"]
    assert quantiles_df.count() == 5 * amounts.ngroups
    for category, percent, count, amount in quantiles_df.collect():
        values = amounts.get_group(category)
        assert count == len(values)
        assert (values < amount).mean() * 100 <= percent + 1 and (
            values <= amount
        ).mean() * 100 >= percent - 1


def test_frequent_skus_finds_heavy_hitters_in_long_tailed_data(spark):
    row_id = F.col("id")
    sku = (
        F.when(row_id % 3 == 1, "hot")
        .when(row_id % 999 == 0, "just")
        .when(row_id % 1002 == 2, "nearly")
    )
    df = spark.range(300_000).select(
        sku.otherwise(F.col("id").cast("string")).alias("sku")
    )
    frequent_df = sketches.frequent_skus(
        df.where("sku <> 'nearly'").union(df.where("sku = 'nearly'").limit(299))
    )
    assert_same_rows(
        frequent_df.collect(), [("hot", 100_000, 299_999), ("just", 301, 299_999)]
    )
