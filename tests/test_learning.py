"""Test that models outperform their baselines on held-out data, avoid data leakage and are deterministic."""

from datetime import date, timedelta
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, run_sql_definition
from tests.samples import create_df, make_sales_row, write_source
from tillhouse.learning import (
    categories,
    forecasts,
    seasonality,
    segments,
    service_time,
    unusual,
)
from tillhouse.model.star import fact_lines

START = forecasts.DEFAULT_START


def total_absolute_error(pdf, prediction_col, actual_col):
    return (
        (pdf[prediction_col].astype(float) - pdf[actual_col].astype(float)).abs().sum()
    )


def test_sales_forecast_outperforms_last_week_baseline(spark, medium_source):
    forecast_pdf = forecasts.forecast_restaurant_sales(spark, medium_source).toPandas()
    daily_rows = run_sql_definition(medium_source, "restaurant_days").to_pylist()
    daily_sales = {
        (row["restaurant"], row["accounting_date"]): row["net_amount"]
        for row in daily_rows
    }
    assert len(forecast_pdf) == 28 * len(
        {restaurant for restaurant, day in daily_sales if day < START}
    )
    for row in forecast_pdf.itertuples():
        baseline_date = START + timedelta((row.accounting_date - START).days % 7 - 7)
        assert row.actual_amount == daily_sales.get(
            (row.restaurant, row.accounting_date), 0
        )
        assert row.baseline_amount == daily_sales.get(
            (row.restaurant, baseline_date), 0
        )
    assert forecast_pdf.forecast_amount.between(0, 1e12).all()
    assert total_absolute_error(
        forecast_pdf, "forecast_amount", "actual_amount"
    ) < total_absolute_error(forecast_pdf, "baseline_amount", "actual_amount")


def test_demand_forecast_outperforms_last_week_baseline(spark, medium_source):
    forecast_pdf = forecasts.forecast_dish_demand(spark, medium_source).toPandas()
    lines_pdf = (
        run_sql_definition(medium_source, "fact_lines")
        .to_pandas()
        .query("dish_qty > 0")
    )
    weekly_qty = lines_pdf.groupby(
        ["dish_id", lines_pdf.accounting_date.map(lambda day: (day - START).days // 7)]
    ).dish_qty.sum()
    assert forecast_pdf.dish_id.value_counts().to_dict() == {
        dish: 4 for dish, week in weekly_qty.index if -4 <= week < 0
    }
    for row in forecast_pdf.itertuples():
        assert row.actual_qty == weekly_qty.get(
            (row.dish_id, (row.week_start - START).days // 7), 0
        )
        assert row.baseline_qty == weekly_qty.get((row.dish_id, -1), 0)
    assert forecast_pdf.forecast_qty.between(0, 1e12).all()
    assert total_absolute_error(
        forecast_pdf, "forecast_qty", "actual_qty"
    ) < total_absolute_error(forecast_pdf, "baseline_qty", "actual_qty")


def test_forecasts_follow_weekly_seasonality_and_ignore_future_data(spark):
    def make_daily_sale(offset, **overrides):
        return make_sales_row(
            offset + 100,
            accounting_date=str(START + timedelta(offset)),
            receipt_number=str(offset),
            **overrides,
        )

    history = [
        make_daily_sale(offset, net_amount=str(100 * (offset % 7)))
        for offset in range(-56, 0)
    ]
    future = [
        make_daily_sale(3, net_amount="99999", dish_qty="500"),
        make_daily_sale(4, source_sheet="new", dish_name="Новинка"),
    ]
    lines_df = fact_lines(
        create_df(spark, history + future), "dish_id", "dish_qty", "net_amount"
    )
    sales_forecast = sorted(forecasts.build_sales_forecast(lines_df, START).collect())
    assert [row.forecast_amount for row in sales_forecast] == pytest.approx(
        [100 * (offset % 7) for offset in range(28)]
    )
    assert [
        row.forecast_qty
        for row in forecasts.build_demand_forecast(lines_df, START).collect()
    ] == pytest.approx([7] * 4)


def test_sales_forecast_decays_forty_week_old_sale_and_clips_negatives_to_zero(
    spark, tmp_path
):
    rows = [
        make_sales_row(2, accounting_date=str(START - timedelta(weeks=40))),
        make_sales_row(
            2, source_sheet="r2", accounting_date="2026-01-30", net_amount="-5"
        ),
    ]
    forecast = forecasts.forecast_restaurant_sales(
        spark, write_source(tmp_path, raw_receipt_lines=rows)
    ).collect()
    weights = 0.5 ** (np.arange(40) / forecasts.SALES_HALF_LIFE)
    expected_sunday = forecasts.MEAN_SHARE * 100 * weights[-1] / weights.sum()
    assert [row.forecast_amount for row in sorted(forecast)] == pytest.approx(
        [expected_sunday, 0, 0, 0, 0, 0, 0] * 4 + [0] * 28
    )


def test_forty_week_old_sale_affects_demand_forecast(spark):
    def run_forecast(old_quantity):
        rows = [
            make_sales_row(1, accounting_date="2026-01-30"),
            make_sales_row(
                2,
                accounting_date=str(START - timedelta(weeks=40)),
                dish_qty=old_quantity,
            ),
            make_sales_row(
                3, accounting_date=str(START - timedelta(weeks=40)), dish_name="Чай"
            ),
        ]
        return forecasts.build_demand_forecast(
            fact_lines(create_df(spark, rows), "dish_id", "dish_qty"), START
        ).first()

    assert run_forecast("9").forecast_qty > run_forecast("1").forecast_qty


def test_seasonality_collects_one_aggregate_per_outlier_month(spark):
    days = [START + timedelta(offset) for offset in range(200)] + [
        date(year, 3, 1) for year in range(1, 2001)
    ]
    receipts = [
        (f"r{n % 3}", day, f"{n}")
        for day in days
        for n in range(1 + day.toordinal() % 11)
    ]
    lines_df = spark.createDataFrame(
        receipts, ["restaurant", "accounting_date", "receipt_id"]
    )
    to_arrow = type(lines_df).toArrow
    collected_tables = []
    with patch.object(
        type(lines_df),
        "toArrow",
        lambda df: collected_tables.append(to_arrow(df)) or collected_tables[-1],
    ):
        adjusted_pdf = pd.DataFrame(
            row.asDict()
            for row in seasonality.adjust_for_seasonality(lines_df).collect()
        )
    assert max(map(len, collected_tables)) < 2100
    for margin in (
        adjusted_pdf.restaurant,
        adjusted_pdf.accounting_date.map(date.weekday),
        adjusted_pdf.accounting_date.astype(str).str[:7],
    ):
        totals = adjusted_pdf.groupby(margin)[
            ["receipt_count", "expected_receipts"]
        ].sum()
        assert totals.expected_receipts.to_numpy() == pytest.approx(
            totals.receipt_count, rel=1e-9
        )


def test_seasonal_factors_match_iterative_proportional_fitting(spark, mixed_source):
    adjusted_df = seasonality.seasonally_adjusted_receipts(spark, mixed_source)
    assert_same_rows(
        adjusted_df.select(adjusted_df.columns[:3]),
        run_sql_definition(mixed_source, "restaurant_days").drop("net_amount"),
    )
    daily_pdf = adjusted_df.toPandas()
    dates = pd.to_datetime(daily_pdf.accounting_date).dt
    margins = [
        pd.factorize(values)[0]
        for values in (daily_pdf.restaurant, dates.weekday, dates.to_period("M"))
    ]
    expected = np.ones(len(daily_pdf))
    for margin in margins * 5000:
        expected *= (
            np.bincount(margin, daily_pdf.receipt_count) / np.bincount(margin, expected)
        )[margin]
    assert daily_pdf.expected_receipts.to_numpy() == pytest.approx(expected, rel=1e-9)
    assert daily_pdf.adjusted_index.to_numpy() == pytest.approx(
        daily_pdf.receipt_count / expected, rel=1e-9
    )


def test_restaurant_days_without_shared_factors_are_fitted_exactly(spark, tmp_path):
    rows = [
        make_sales_row(2),
        make_sales_row(3, receipt_number="2"),
        make_sales_row(2, source_sheet="r2", accounting_date="2025-07-01"),
    ]
    adjusted = seasonality.seasonally_adjusted_receipts(
        spark, write_source(tmp_path, raw_receipt_lines=rows)
    ).collect()
    assert [row.adjusted_index for row in adjusted] == pytest.approx([1, 1])


def test_category_predictions_meet_holdout_accuracy_threshold(spark, medium_source):
    predictions_df = categories.predict_dish_category(spark, medium_source)
    predictions_pdf = predictions_df.toPandas()
    holdout_pdf = predictions_pdf[predictions_pdf.split == "test"]
    assert (
        len(holdout_pdf) >= 50
        and (holdout_pdf.predicted_category == holdout_pdf.known_category).mean() >= 0.7
    )
    assert set(predictions_pdf.predicted_category) <= set(
        predictions_pdf[predictions_pdf.split == "train"].known_category
    )
    assert_same_rows(
        predictions_df, categories.predict_dish_category(spark, medium_source)
    )


def test_holdout_labels_do_not_leak_and_every_name_is_classified(spark):
    labelled_rows = [
        ("Чай чёрный", "ЧАЙ", "train"),
        ("Чай зелёный", "ЧАЙ", "train"),
        ("Борщ", "СУПЫ", "train"),
        ("борш ", "ДЕСЕРТЫ", "test"),
        ("🍵 100", None, "unlabelled"),
    ]
    names_df = spark.createDataFrame(
        labelled_rows, "dish_name string, known_category string, split string"
    )
    predictions = {
        row.dish_name: row.predicted_category
        for row in categories.predict_categories(names_df).collect()
    }
    assert (predictions["борш "], predictions["🍵 100"]) == ("СУПЫ", "ЧАЙ")


def test_unrelated_names_share_no_join_key(spark):
    names_df = spark.createDataFrame([("Чай",), ("Борщ",), ("🍵",)], ["dish_name"])
    assert (
        categories._with_tokens(names_df)
        .groupBy("token")
        .count()
        .where("count > 1")
        .isEmpty()
    )


def test_known_category_is_most_frequent_uppercased_category(spark):
    counts = [
        ("a", "я", 2),
        ("a", "Я", 1),
        ("a", "б", 2),
        ("a", "", 9),
        ("b", "я", 1),
        ("b", "б", 1),
        ("c", "", 1),
    ]
    labelled_df = categories.label_dish_names(
        spark.createDataFrame(counts, ["dish_name", "category_name", "line_count"])
    )
    assert sorted(labelled_df.collect()) == [
        ("a", "Я", "test"),
        ("b", "Б", "train"),
        ("c", None, "unlabelled"),
    ]


@pytest.mark.parametrize(
    ("training", "expected"),
    [
        (
            [make_sales_row(9, accounting_date="2025-12-01", receipt_number="9")],
            pytest.approx(60, rel=1e-4),
        ),
        ([], None),
    ],
)
def test_service_time_ignores_closing_time_and_handles_minimal_training_data(
    spark, tmp_path, training, expected
):
    rows = [
        make_sales_row(2, order_type_name=None),
        make_sales_row(
            3, receipt_number="2", order_type_name="Новый", closed_at="2026-02-09"
        ),
    ]
    predictions_df = service_time.predict_service_time(
        spark, write_source(tmp_path, raw_receipt_lines=rows + training)
    )
    assert [row[2:] for row in predictions_df.collect()] == [(expected, expected)] * 2


@pytest.mark.parametrize("source", ["mixed_source", "medium_source"])
def test_segments_have_low_within_cluster_variance(spark, request, source):
    segments_pdf = segments.segment_receipts(
        spark, request.getfixturevalue(source)
    ).toPandas()
    measures_pdf = segments_pdf[
        ["total_net_amount", "guest_qty", "line_count", "minutes"]
    ].astype(float)
    features = np.column_stack([segments_pdf.opening_hour, np.log1p(measures_pdf)])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments_pdf.segment) == set(range(6))
    centroids = np.array(
        [features[segments_pdf.segment == segment].mean(axis=0) for segment in range(6)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[segments_pdf.index, segments_pdf.segment].sum()
        <= 0.5 * (features**2).sum()
    )
    assert (squared_distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.95


def test_identical_receipts_share_a_segment(spark, tmp_path):
    rows = [
        make_sales_row(number, receipt_number=str(number), net_amount=amount)
        for number, amount in enumerate(["100"] * 3 + ["0"])
    ]
    actual = segments.segment_receipts(
        spark, write_source(tmp_path, raw_receipt_lines=rows)
    ).collect()
    assert [row.segment for row in actual] == [0, 0, 0]


def test_injected_anomalies_get_highest_scores(spark, tmp_path):
    normal_rows = [
        make_sales_row(number, receipt_number=str(number)) for number in range(10, 200)
    ]
    # Both anomalous receipts are synthetic.
    anomalous_rows = [
        make_sales_row(1, net_amount="30"),
        make_sales_row(2, net_amount="-20", dish_qty="-1"),
        make_sales_row(3, category_name="СТАФФ", net_amount="90"),
        make_sales_row(4, receipt_number="2", closed_at="2026-02-03"),
    ]
    scored_df = unusual.score_unusual_receipts(
        spark, write_source(tmp_path, raw_receipt_lines=normal_rows + anomalous_rows)
    )
    multi_anomaly, duration_anomaly, *others = scored_df.orderBy(
        F.desc("score")
    ).collect()
    assert (
        multi_anomaly.reversed_lines,
        multi_anomaly.staff_lines,
        multi_anomaly.discount_share,
    ) == (1, 1, pytest.approx(70 / 190))
    assert duration_anomaly.main_reason == "minutes open: 2048-4096"
    assert (
        len(others) == len(normal_rows) and others[0].score < 1 < duration_anomaly.score
    )
