"""Tests for the ML models: holdout accuracy, no data leakage, and handling of edge-case input."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, when

from marginloom import Warehouse
from marginloom.models import customer_outlook, demand, risk, segments
from marginloom.models.regression import predict_mean, predict_probability
from marginloom.plans import PLANS, models
from marginloom.plans.definitions import load_sql_definition
from tests.comparing import assert_matches_sql, run_sql
from tests.tables import day, make_records, create_raw_table_df


def compute_roc_auc(scores_df, label_col):
    """Compute the ROC AUC from score ranks, ignoring rows with a null label."""
    labelled_pdf = scores_df.dropna(subset=[label_col]).toPandas()
    positive = labelled_pdf[label_col].astype(bool)
    rank_sum = labelled_pdf.probability.rank()[positive].sum()
    return (rank_sum - positive.sum() * (positive.sum() + 1) / 2) / (
        positive.sum() * (~positive).sum()
    )


def assert_same_scores(left_df, right_df, num_keys):
    """Assert that the scores (last column) match for each key (first `num_keys` columns)."""
    left, right = (
        {row[:num_keys]: row[-1] for row in df.collect()} for df in (left_df, right_df)
    )
    assert len(set(left.values())) > 1
    assert left == pytest.approx(right, abs=1e-9)


class TestHeldOutAccuracy:
    @pytest.mark.parametrize(
        ("plan", "label", "least"),
        [
            ("repeat_purchase_model", "repeated", 0.67),
            ("subscription_churn_model", "churned", 0.58),
            ("refund_risk_model", "refunded", 0.65),
        ],
    )
    def test_classifiers_meet_minimum_roc_auc(
        self, spark, large_sample, plan, label, least
    ):
        assert compute_roc_auc(PLANS[plan](spark, large_sample), label) >= least

    def test_top_predicted_ltv_quintile_meets_minimum_revenue_share(
        self, spark, large_sample
    ):
        labelled_df = models.ltv_prediction(spark, large_sample).dropna()
        pdf = labelled_df.toPandas().astype({"actual_revenue": float})
        top_quintile = pdf.nlargest(len(pdf) // 5, "predicted_revenue")
        assert top_quintile.actual_revenue.sum() >= 0.4 * pdf.actual_revenue.sum()
        assert 0.5 <= pdf.predicted_revenue.mean() / pdf.actual_revenue.mean() <= 2

    def test_forecast_beats_naive_last_week_baseline(self, spark, large_sample):
        weekly_units_sql = load_sql_definition("weekly_units")
        statement = f"SELECT product_id, units FROM ({weekly_units_sql}) WHERE week_start = '2025-10-27'"
        baseline = dict(run_sql(large_sample, statement)[1])
        rows = models.demand_forecast(spark, large_sample).collect()
        forecast_error = sum(abs(row.forecast_units - row.actual_units) for row in rows)
        assert forecast_error < sum(
            abs(baseline.get(row.product_id, 0) - row.actual_units) for row in rows
        )

    def test_clusters_are_compact_and_converged(self, spark, sample):
        pdf = models.customer_value_clusters(spark, sample).toPandas()
        revenue = pdf.revenue.astype(float).clip(lower=0)
        features = np.column_stack(
            [pdf.recency_days, np.log(pdf.orders), np.log1p(revenue)]
        )
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        centroids = np.array(
            [features[pdf.segment == segment].mean(axis=0) for segment in range(5)]
        )
        squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        assert (squared_distances.argmin(axis=1) == pdf.segment).mean() >= 0.95
        assert (
            squared_distances[pdf.index, pdf.segment].sum() <= 0.3 * (features**2).sum()
        )
        assert list(centroids[:, 2]) == sorted(centroids[:, 2])


@pytest.mark.parametrize("tables", ["awkward", "empty"])
@pytest.mark.parametrize(
    ("plan", "outcomes", "highest"),
    [
        ("repeat_purchase_model", "repeat_outcomes", 1),
        ("ltv_prediction", "later_revenue_outcomes", 1e6),
        ("subscription_churn_model", "churn_outcomes", 1),
        ("refund_risk_model", "refund_outcomes", 1),
        ("demand_forecast", "demand_outcomes", 1e3),
        ("customer_value_clusters", "purchase_profiles", 4),
    ],
)
def test_outcomes_match_sql_and_scores_are_in_range(
    request, spark, tables, plan, outcomes, highest
):
    data_dir = request.getfixturevalue(tables)
    result_df = PLANS[plan](spark, data_dir)
    assert_matches_sql(
        result_df.drop(result_df.columns[-1]), data_dir, load_sql_definition(outcomes)
    )
    assert all(0 <= row[-1] <= highest for row in result_df.collect())


def test_clustering_handles_fewer_distinct_customers_than_segments(spark):
    columns = "order_id customer_id order_date net_revenue_before_refunds"
    revenue = {"a": 7, "b": 7, "c": 7, "d": 99}
    orders = make_records(
        columns,
        *[(name, name, "2025-01-01", amount) for name, amount in revenue.items()],
    )
    for rows, expected in ((orders, [0, 0, 0, 1]), (orders[:3], [0, 0, 0])):
        result_df = segments.customer_value_clusters(
            create_raw_table_df(spark, "fact_orders", rows)
        )
        assert [
            row.segment for row in result_df.orderBy("customer_id").collect()
        ] == expected


def test_forecasts_seasonal_product_after_ten_months_without_sales(spark):
    dates = [day("2024-11-04") + timedelta(weeks=week) for week in range(52)]
    orders = make_records("order_id order_date", *[(str(date), date) for date in dates])
    sales = [("all year", date) for date in dates] + [
        ("winter", date) for date in dates[:8]
    ]
    items = make_records(
        "order_item_id order_id product_id quantity",
        *[
            (f"{product_id} {date}", str(date), product_id, 200)
            for product_id, date in sales
        ],
    )
    products = make_records(
        "product_id launch_date", ("all year", dates[0]), ("winter", dates[0])
    )
    tables = {
        "fact_order_items": items,
        "fact_orders": orders,
        "dim_products": products,
        "dim_events": [],
    }
    input_dfs = [
        create_raw_table_df(spark, table, rows) for table, rows in tables.items()
    ]
    min_forecast = dict(
        demand.demand_forecast(*input_dfs, day("2025-11-03"))
        .groupBy("product_id")
        .min("forecast_units")
        .collect()
    )
    assert min_forecast["all year"] == 200 and min_forecast["winter"] > 10


def test_predict_probability_handles_high_cardinality_feature(spark):
    train_df = spark.range(100_000).selectExpr(
        "id % 5000 AS campaign", "id % 2 = 0 AS returned"
    )
    scored_df = predict_probability(
        train_df, train_df.distinct(), {"campaign": "campaign"}, "returned"
    )
    assert scored_df.where(
        F.abs(col("returned").cast("int") - col("probability")) > 0.3
    ).isEmpty()


def test_predict_mean_handles_high_cardinality_feature(spark):
    train_df = spark.range(1_000_000).selectExpr(
        "id % 5000 AS channel", "double(1 + id % 5) AS revenue"
    )
    scored_df = predict_mean(
        train_df, train_df.distinct(), {"channel": "channel"}, col("revenue")
    )
    count, max_error = scored_df.agg(
        F.count("prediction"), F.max(expr("abs(prediction / revenue - 1)"))
    ).first()
    assert count == 5000 and max_error < 0.05


class TestNoDataLeakage:
    """Scores must not change when data unavailable at prediction time is removed from the inputs."""

    @pytest.fixture
    def books(self, spark, awkward):
        return Warehouse(spark, awkward)

    @pytest.mark.parametrize(
        ("model", "days_seen"),
        [
            (customer_outlook.repeat_purchase_model, 1),
            (customer_outlook.ltv_prediction, 30),
        ],
    )
    def test_customer_models_ignore_holdout_orders_after_observation_window(
        self, books, model, days_seen
    ):
        dates = (day("2024-10-01"), day("2025-04-01"), day("2025-12-31"))
        is_after_window = datediff("order_date", "first_order_date") >= days_seen
        holdout_customers_df = books.customers.where(
            col("first_order_date") >= dates[0]
        )
        future_orders_df = books.orders.join(holdout_customers_df, "customer_id").where(
            is_after_window
        )
        observed_df = books.orders.join(
            future_orders_df.select("order_id"), "order_id", "left_anti"
        )
        scores = [
            model(books.customers, orders_df, *dates)
            for orders_df in (books.orders, observed_df)
        ]
        assert_same_scores(*scores, 1)

    def test_churn_model_ignores_future_activity_and_cancellation_reasons(self, books):
        cutoff_date = day("2025-09-30")
        cancellation_date = col("cancellation_date")
        observed_df = (
            books.subscriptions.where(col("start_date") <= cutoff_date)
            .withColumn(
                "cancellation_date",
                when(cancellation_date <= cutoff_date, cancellation_date),
            )
            .drop("cancellation_reason")
        )
        scores = [
            risk.subscription_churn_model(
                subscriptions_df, books.customers, cutoff_date
            )
            for subscriptions_df in (books.subscriptions, observed_df)
        ]
        assert_same_scores(*scores, 1)

    def test_refund_model_ignores_future_refunds(self, books):
        cutoff_date = day("2025-10-01")
        scores = [
            risk.refund_risk_model(
                books.items, books.orders, refunds_df, books.products, cutoff_date
            )
            for refunds_df in (
                books.refunds,
                books.refunds.where(col("refund_date") < cutoff_date),
            )
        ]
        assert_same_scores(*scores, 1)

    def test_forecast_ignores_future_orders(self, books):
        cutoff_date = day("2025-11-03")
        forecasts = [
            demand.demand_forecast(
                books.items, orders_df, books.products, books.events, cutoff_date
            )
            for orders_df in (
                books.orders,
                books.orders.where(col("order_date") < cutoff_date),
            )
        ]
        assert_same_scores(*forecasts, 2)
