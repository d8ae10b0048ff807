"""Tests for warehouse and report business rules, using inputs small enough to verify by hand."""

from datetime import date

import pytest

from hemline.operators import reports, sales
from hemline.operators.cleaning import clean_international, clean_marketplace
from tests.compare import assert_same_rows
from tests.samples import NAN, make_detail_df, make_raw_invoices, make_raw_orders

DAY = date(2023, 4, 30)


def test_daily_sales_counts_non_null_order_ids_and_excludes_null_dates_retained_in_detail(
    spark,
):
    feed_df = make_raw_orders(
        spark,
        {},
        {"amount": NAN},
        {"order_id": None},
        {"order_date": "soon"},
        {"status": "shipped"},
    )
    detail_df = sales.sales_detail(clean_marketplace(feed_df))
    assert_same_rows(
        sales.daily_sales(detail_df).collect(), [(DAY, "kurta", 200.0, 3.0, 2)]
    )
    assert_same_rows(
        reports.category_stats(detail_df).collect(),
        [("kurta", 4, 4.0, 300.0, 100.0, 1)],
    )


def test_deduplication_keeps_lowest_valid_line_id_regardless_of_date_format(spark):
    feed_df = make_raw_invoices(
        spark,
        {"line_id": 9, "gross_amt": "20"},
        {"line_id": 5, "invoice_date": "4-30-23"},
        {"line_id": 1, "rate": "tbd", "gross_amt": "30"},
    )
    assert_same_rows(
        sales.international_sales(clean_international(feed_df)).collect(),
        [(DAY, "Loom", "K-M", 1.0, 10.0)],
    )


def test_international_sales_requires_keys_but_not_measures(spark):
    cleaned_df = clean_international(make_raw_invoices(spark, {}))
    assert sales.international_sales(cleaned_df.drop("pcs")).columns == [
        "date",
        "customer",
        "sku",
        "revenue",
    ]
    with pytest.raises(ValueError, match="customer"):
        sales.international_sales(cleaned_df.drop("customer"))


def test_top_skus_ranks_null_revenue_first_and_breaks_ties_by_sku_nulls_last(spark):
    detail_df = make_detail_df(
        spark,
        {"sku": None},
        {"sku": "b"},
        {"sku": "B"},
        {"sku": "gift", "amount": None},
    )
    ranked = [
        (row.sku, row.position, row.revenue_label)
        for row in reports.top_skus(detail_df).collect()
    ]
    assert ranked == [
        ("gift", 1, None),
        ("B", 2, "₹100.00"),
        ("b", 3, "₹100.00"),
        (None, 4, "₹100.00"),
    ]


def test_size_distribution_computes_shares_after_limit(spark):
    detail_df = make_detail_df(spark, *({"size": size} for size in "MMMLS"))
    top_sizes = reports.size_distribution(detail_df, limit=2).collect()
    assert [(row.size, row.share) for row in top_sizes] == [("M", 0.75), ("L", 0.25)]


def test_timeline_is_sorted_by_date_and_empty_without_selected_categories(spark):
    days = [date(2023, 5, 2), date(2023, 5, 1), date(2023, 5, 3)]
    daily_df = sales.daily_sales(
        make_detail_df(spark, *({"date": day} for day in days), {"category": "Set"})
    )
    assert [
        row.date
        for row in reports.selected_category_timeline(daily_df, ["kurta"]).collect()
    ] == sorted(days)
    assert reports.selected_category_timeline(daily_df, []).count() == 0
