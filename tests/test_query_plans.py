"""Tests for the physical plan properties that determine query performance at scale."""

import re
from datetime import date

import pytest

from hemline.operators import reports
from hemline.queries import analysis, dashboard, feeds, inputs, models, quality


def get_query_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


@pytest.mark.parametrize(
    ("query", "scans", "shuffles"),
    [
        (feeds.clean_marketplace, 1, 0),
        (feeds.clean_international, 1, 0),
        (feeds.daily_sales, 1, 1),
        (feeds.dedupe_international, 1, 1),
        (dashboard.top_skus, 1, 1),
        (dashboard.size_distribution, 1, 1),
        (dashboard.recent_breakdown, 1, 1),
        (quality.key_violations, 1, 2),
        (analysis.sales_cube, 1, 2),
        (analysis.sku_channel_comparison, 2, 2),
        (models.engineer_features, 1, 0),
        (models.train_test_split, 1, 0),
        (models.target_encode, 2, 0),
        (models.linear_revenue_model, 1, 0),
    ],
)
def test_plan_has_expected_scans_and_shuffles_and_no_udfs_or_cross_joins(
    spark, odd_landing, query, scans, shuffles
):
    operators = get_plan_operators(query(spark, odd_landing))
    assert (operators.count("Scan"), operators.count("Exchange")) == (scans, shuffles)
    assert not [
        name
        for name in operators
        if re.search("Python|Pandas|Cartesian|NestedLoop", name)
    ]


def test_scan_pushes_down_status_filter_and_prunes_columns(spark, odd_landing):
    plan = get_query_plan(dashboard.size_distribution(spark, odd_landing))
    assert "In(status, [Shipped,Shipped - Delivered to Buyer])" in plan
    assert "ReadSchema: struct<status:string,size:string,amount:double>" in plan


def test_deduplication_and_top_n_reduce_rows_before_shuffle(spark, odd_landing):
    assert (
        get_plan_operators(feeds.dedupe_international(spark, odd_landing)).count(
            "HashAggregate"
        )
        == 2
    )
    assert "TakeOrderedAndProject" in get_plan_operators(
        dashboard.top_skus(spark, odd_landing)
    )
    assert (
        get_plan_operators(
            analysis.top_skus_per_category_month(spark, odd_landing)
        ).count("WindowGroupLimit")
        == 2
    )


def test_table_reads_prune_partitions_and_push_down_filters(spark, odd_landing):
    daily_table = inputs.create_empty_warehouse(spark).daily
    daily_table.replace(inputs.daily(spark, odd_landing))
    plan = get_query_plan(
        reports.selected_category_timeline(daily_table.read([202401]), ["kurta", "Set"])
    )
    assert re.search(r"PartitionFilters: .*202401", plan) and "In(category" in plan


def test_date_range_and_sql_month_filter_prune_partitions(spark, odd_landing):
    warehouse = inputs.create_empty_warehouse(spark)
    warehouse.detail.replace(inputs.detail(spark, odd_landing))
    sql_df = warehouse.sql(
        "SELECT sku FROM marketplace_sales_detail WHERE year_month >= 202406"
    )
    for df in (warehouse.detail.read(since=date(2024, 6, 1)), sql_df):
        assert re.search(r"PartitionFilters: .*>= 202406", get_query_plan(df))
