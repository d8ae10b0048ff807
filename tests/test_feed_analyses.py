"""Tests for the feed data quality analyses, using hand-calculated expected results."""

from datetime import date, datetime, timedelta

from hemline.operators import corrections, quality, trends
from hemline.operators.cleaning import clean_marketplace
from hemline.operators.sales import daily_sales
from tests.compare import assert_same_rows
from tests.samples import make_detail_df, make_raw_orders


def test_resent_lines_counts_only_exact_duplicates_with_order_id(spark):
    april_lines = [{}, {}, {}, {"amount": 40.0}, {"order_id": None}, {"order_id": None}]
    undated_lines = [{"date": None, "amount": None}] * 2
    monthly_df = quality.resent_lines_by_month(
        make_detail_df(spark, *april_lines, *undated_lines)
    )
    assert_same_rows(
        monthly_df.collect(),
        [(date(2023, 4, 1), 6, 2, 540.0, 200.0), (None, 2, 1, 0.0, 0.0)],
    )


def test_sku_category_conflicts_reports_most_frequent_category(spark):
    conflicting_lines = [
        {},
        {},
        {"category": "Set", "amount": 30.0},
        {"category": "Top", "amount": 5.0},
    ]
    other_lines = [{"sku": "steady"}, {"sku": None}, {"sku": None, "category": "Set"}]
    conflicts_df = quality.sku_category_conflicts(
        make_detail_df(spark, *conflicting_lines, *other_lines)
    )
    assert_same_rows(conflicts_df.collect(), [("K-M", "kurta", 3, 2, 35.0)])


def test_arrival_delays_reports_calendar_days_and_cumulative_shares(spark):
    just_after_midnight = datetime(2023, 5, 1, 0, 5)
    late = datetime(2023, 5, 10, 23)
    lines = [
        {},
        {},
        {"received_at": just_after_midnight},
        {"received_at": late, "amount": 7.0},
        {"order_date": "soon"},
    ]
    delays_df = quality.arrival_delays(
        clean_marketplace(make_raw_orders(spark, *lines))
    )
    assert_same_rows(
        delays_df.collect(),
        [(0, 2, 200.0, 0.5), (1, 1, 100.0, 0.75), (10, 1, 7.0, 1.0)],
    )


def test_status_transitions_compares_latest_feed_status_with_latest_update(spark):
    feed_df = make_raw_orders(
        spark, {"status": "Pending"}, {}, {"order_id": "B"}, {"order_id": "untouched"}
    )
    updates = [
        {"status": "Lost"},
        {"status": "Returned", "amount": 9.0},
        {"order_id": "B", "status": "Returned"},
    ]
    df = corrections.status_transitions(
        feed_df, make_raw_orders(spark, *updates, {"order_id": "new"}, {"sku": None})
    )
    assert_same_rows(
        df.collect(),
        [(False, "Shipped", "Returned", 2, 109.0), (True, None, "Shipped", 1, 100.0)],
    )


def test_flags_days_above_double_or_below_half_median_given_two_weeks_of_history(spark):
    start_date = date(2023, 4, 1)
    amounts = [100.0] * 13 + [900.0, 201.0, 200.0, 50.0, 49.0]
    lines = [
        {"date": start_date + timedelta(day), "amount": amount}
        for day, amount in enumerate(amounts)
    ]
    outliers_df = trends.unusual_sales_days(daily_sales(make_detail_df(spark, *lines)))
    expected = [
        (date(2023, 4, 15), "kurta", 201.0, 100.0, 2.01),
        (date(2023, 4, 18), "kurta", 49.0, 100.0, 0.49),
    ]
    assert_same_rows(outliers_df.collect(), expected)
