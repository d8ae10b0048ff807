import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from hemline.ml import features
from hemline.ml.forecast import sku_demand_forecast
from hemline.ml.segments import customer_segments
from hemline.queries import inputs, models
from hemline.queries.views import with_views
from hemline.runtime import create_local_dataframe
from hemline.sources.warehouse import INTERNATIONAL_SCHEMA
from tests.compare import assert_matches_sql, assert_same_rows
from tests.samples import make_detail_df

JUNE = date(2024, 6, 1)


def test_split_is_proportional_within_groups_and_independent_of_row_order(
    spark, usual_landing
):
    training_df = inputs.training_set(spark, usual_landing)
    split_df = features.with_split(
        training_df.repartition(5).sortWithinPartitions("sku")
    )
    feed_order_df = models.train_test_split(spark, usual_landing)
    assert_same_rows(
        feed_order_df.collect(), split_df.select("line_id", "split").collect()
    )
    for group_key in (F.lit("all"), F.col("category"), F.trunc("date", "month")):
        shares_df = split_df.groupBy(group_key).agg(
            F.count("*"), F.avg((F.col("split") == "test").cast("int"))
        )
        assert all(
            abs(share - 0.2) <= 0.005 + 2 / math.sqrt(count)
            for _, count, share in shares_df.collect()
        )
    assert features.with_split(training_df, seed=1).exceptAll(split_df).count() > 0


def test_train_only_encoding_ignores_test_amounts(spark, odd_landing):
    pdf = models.target_encode_train_only(spark, odd_landing).toPandas()
    expected = pdf.category.map(
        pdf[pdf.split == "train"].groupby("category").amount.mean()
    )
    assert len(pdf) == inputs.training_set(spark, odd_landing).count()
    assert pdf.category_target_enc.to_numpy() == pytest.approx(
        expected.to_numpy(), nan_ok=True
    )


def test_feature_matrix_excludes_constant_features_and_encodes_before_dropping_rows(
    spark,
):
    lines = [
        {"amount": 10.0},
        {"amount": 30.0, "date": None},
        {"category": "Set", "quantity": 2.0},
    ]
    expected = [(1, [1.0, 20.0], math.log(11)), (3, [2.0, 100.0], math.log(101))]
    assert_same_rows(
        features.feature_matrix(make_detail_df(spark, *lines)).collect(), expected
    )


def test_forecast_outperforms_mean_and_naive_baselines_on_holdout_month(
    spark, usual_landing
):
    pdf = models.sku_demand_forecast(spark, usual_landing).toPandas()
    error = pdf.forecast_quantity - pdf.actual_quantity
    assert (error**2).sum() < 0.5 * (
        (pdf.last_month_quantity.mean() - pdf.actual_quantity) ** 2
    ).sum()
    assert (
        error.abs().sum() < (pdf.last_month_quantity - pdf.actual_quantity).abs().sum()
    )


def test_forecast_covers_all_previously_sold_skus_without_data_leakage(
    spark, odd_landing
):
    forecast_df = models.sku_demand_forecast(spark, odd_landing)
    expected_sql = with_views("""
        SELECT sku, coalesce(sum(quantity) FILTER (strftime(date, '%Y%m') = '202405'), 0) AS last_month_quantity,
               coalesce(sum(quantity) FILTER (strftime(date, '%Y%m') = '202406'), 0) AS actual_quantity
        FROM detail WHERE quantity > 0 AND sku IS NOT NULL GROUP BY sku HAVING min(date) < '2024-06-01'
    """)
    assert_matches_sql(forecast_df.drop("forecast_quantity"), expected_sql, odd_landing)
    history_only_df = sku_demand_forecast(
        inputs.detail(spark, odd_landing).where(F.col("date") < JUNE), JUNE
    )
    assert_same_rows(
        *(
            df.select("sku", "forecast_quantity").collect()
            for df in (forecast_df, history_only_df)
        )
    )
    assert all(0 <= row.forecast_quantity < math.inf for row in forecast_df.collect())


@pytest.mark.parametrize("landing", ["usual_landing", "odd_landing"])
def test_segments_are_compact_and_rfm_metrics_match_sql(spark, request, landing):
    landing_dir = request.getfixturevalue(landing)
    segments_df = models.customer_segments(spark, landing_dir)
    rfm_sql = with_views("""
        SELECT customer, ((SELECT max(date) FROM first_invoices) - max(date))::INT AS recency_days,
               count(DISTINCT date) AS purchase_days, fsum(revenue) AS revenue
        FROM first_invoices WHERE customer IS NOT NULL GROUP BY customer
    """)
    assert_matches_sql(segments_df.drop("segment"), rfm_sql, landing_dir)

    pdf = segments_df.toPandas()
    points = np.log1p(
        pdf[["recency_days", "purchase_days", "revenue"]].clip(lower=0).to_numpy()
    )
    points /= points.std(axis=0)
    assert set(pdf.segment) == set(range(5))
    centroids = np.array(
        [points[pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == pdf.segment).mean() >= 0.95
    assert (
        distances[range(len(pdf)), pdf.segment].sum()
        <= 0.5 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize(
    ("revenues", "used"),
    [
        ([], 0),
        ([5, 5], 1),
        ([1, 1, 9, -4], 3),
        ([10] * 50 + [10.01, 10.02, 11, 1e6], 5),
    ],
)
def test_segment_count_matches_distinct_feature_vector_count(spark, revenues, used):
    sales = [
        {"date": JUNE, "customer": f"c{i}", "revenue": float(value)}
        for i, value in enumerate(revenues)
    ]
    anonymous_sale = {"date": date(2024, 6, 4), "revenue": 1.0}
    rows = customer_segments(
        create_local_dataframe(spark, [*sales, anonymous_sale], INTERNATIONAL_SCHEMA)
    ).collect()
    assert [row.recency_days for row in rows] == [3] * len(revenues)
    assert {row.segment for row in rows} == set(range(used))
