"""Forecast volatility and large drops with models trained on all coins and tested on the most recent days.

To avoid look-ahead bias, features use no data later than their row, and a row is used for training only
if its label was known by the cutoff date.
"""

import datetime
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    date_sub,
    datediff,
    expr,
    greatest,
    lead,
    least,
    lit,
    log1p,
    stddev_samp,
    when,
)

from wickline.functions.numbers import LARGE_DROP_PCT
from wickline.functions.statistics import MAX_ABS_MOVE
from wickline.operators import series
from wickline.operators.risk import MIN_RETURNS
from wickline.session import materialize

TEST_DAYS = 60

_L2_PENALTY = 1e-4


class ForecastResult(NamedTuple):
    """Predictions for the test period and a single row of evaluation metrics."""

    rows: DataFrame
    quality: DataFrame


def _with_features(prices: DataFrame) -> DataFrame:
    """Add ``features`` (recent and long-run move magnitudes) and ``known_returns`` (the trailing return count)."""
    week_window = series.trailing_window(7)
    month_window = series.trailing_window(MIN_RETURNS)
    history_window = series.cumulative_window()
    day_range = "abs(try_divide(double(high_price - low_price), double(close_price)))"
    moves = series.with_returns(prices).selectExpr(
        "*",
        f"nvl2(daily_return, least(abs(daily_return), {MAX_ABS_MOVE}), NULL) * 100 AS move",
        f"least(coalesce({day_range}, abs(daily_return)), {MAX_ABS_MOVE}) * 100 AS day_range",
    )
    feature_cols = [
        col("move"),
        avg("move").over(week_window),
        avg("move").over(month_window),
        avg("move").over(history_window),
        avg("day_range").over(week_window),
        datediff("price_date", "previous_date") - 1,
    ]
    return moves.withColumns(
        {
            "features": array(*map(log1p, feature_cols)),
            "known_returns": count("daily_return").over(month_window),
        }
    )


def _fit_and_predict(
    examples: DataFrame, prices: DataFrame, estimator: Estimator, untrained: Column
) -> DataFrame:
    """Train on examples whose ``label`` was known by the cutoff and add a ``prediction`` to later examples."""
    latest_date = prices.agg(F.max("price_date")).first()[0] or datetime.date.max
    cutoff = date_sub(lit(latest_date), TEST_DAYS)
    examples = materialize(examples).withColumn(
        "features", array_to_vector(col("features"))
    )
    train_df = examples.where(col("known_on") <= cutoff)
    test_df = examples.where(col("price_date") > cutoff)
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return test_df.withColumn("prediction", untrained)
    clipped_prediction = greatest(lit(min_label), least(lit(max_label), "prediction"))
    return (
        estimator.fit(train_df)
        .transform(test_df)
        .withColumn("prediction", clipped_prediction)
    )


def volatility_forecast(prices: DataFrame, horizon: int = 7) -> ForecastResult:
    """Forecast log volatility with ridge regression, falling back to trailing volatility without training data."""
    forward_window = series.coin_window().rowsBetween(1, horizon)
    examples = (
        _with_features(prices)
        .withColumns(
            {
                "trailing_pct": stddev_samp("daily_return").over(
                    series.trailing_window(MIN_RETURNS)
                )
                * 100,
                "actual_pct": stddev_samp("daily_return").over(forward_window) * 100,
                "coming_returns": count("daily_return").over(forward_window),
                "known_on": F.max("price_date").over(forward_window),
            }
        )
        .where(f"known_returns = {MIN_RETURNS} AND coming_returns = {horizon}")
        .selectExpr(
            "coin_id",
            "price_date",
            "trailing_pct",
            "actual_pct",
            "features",
            "known_on",
            "log1p(actual_pct) AS label",
        )
    )
    regression = GeneralizedLinearRegression(family="gaussian", regParam=_L2_PENALTY)
    predictions = _fit_and_predict(
        examples, prices, regression, untrained=log1p("trailing_pct")
    ).selectExpr(
        "coin_id",
        "price_date",
        "trailing_pct",
        "actual_pct",
        "expm1(prediction) AS forecast_pct",
    )
    metrics = predictions.selectExpr(
        "count(*) AS test_rows",
        "avg(pow(log1p(forecast_pct) - log1p(actual_pct), 2)) AS forecast_squared_log_error",
        "avg(pow(log1p(trailing_pct) - log1p(actual_pct), 2)) AS trailing_squared_log_error",
    )
    return ForecastResult(predictions, metrics)


def large_drop_forecast(
    prices: DataFrame, threshold_pct: float = LARGE_DROP_PCT
) -> ForecastResult:
    """Predict the probability of a large drop in each coin's next row with logistic regression.

    Without training data, falls back to the coin's historical drop rate.
    """
    window = series.coin_window()
    is_drop = col("daily_return_pct") <= threshold_pct
    examples = (
        _with_features(prices)
        .withColumns(
            {
                "dropped": lead(is_drop).over(window),
                "known_on": lead("price_date").over(window),
                "drop_rate": avg(is_drop.cast("double")).over(
                    series.cumulative_window()
                ),
            }
        )
        .where(f"known_returns = {MIN_RETURNS} AND dropped IS NOT NULL")
        .selectExpr(
            "coin_id",
            "price_date",
            "dropped",
            "drop_rate",
            "features",
            "known_on",
            "double(dropped) AS label",
        )
    )
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=_L2_PENALTY, tol=1e-3
    )
    predictions = _fit_and_predict(
        examples, prices, regression, untrained=col("drop_rate")
    ).selectExpr("coin_id", "price_date", "dropped", "prediction AS probability")
    scored = predictions.selectExpr(
        "probability AS rawPrediction", "double(dropped) AS label"
    )
    area_under_roc = BinaryClassificationEvaluator().evaluate(scored)
    metrics = predictions.select(
        count("*").alias("test_rows"),
        expr("avg(double(dropped)) AS share_dropped"),
        avg("probability").alias("mean_probability"),
        when(F.min("dropped") != F.max("dropped"), area_under_roc).alias(
            "area_under_roc"
        ),
    )
    return ForecastResult(predictions, metrics)
