"""Per-currency AR(1) models of hourly returns."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import instant_literal
from tickloom.market.bars import MIN_HOURS, hour_before, hourly_returns


def fit_autoregressions(
    ticks: DataFrame, test_from: datetime, min_examples: int = MIN_HOURS
) -> DataFrame:
    """Fit least-squares AR(1) models on data before `test_from` and report RMSE on the rest.

    A positive slope indicates momentum and a negative slope indicates mean reversion.
    """
    is_training = F.col("hour_start") < instant_literal(test_from)
    y = F.col("log_return")
    x = F.col("previous_return")
    training_x = F.when(is_training, x)
    currency_window = Window.partitionBy("currency")
    residual = y - (F.col("intercept") + F.col("slope") * x)
    return (
        hourly_returns(ticks)
        .withColumn("previous_return", hour_before("log_return"))
        .where(x.isNotNull())
        .withColumns(
            {
                "slope": F.regr_slope(y, training_x).over(currency_window),
                "intercept": F.regr_intercept(y, training_x).over(currency_window),
                "varies": F.min(training_x).over(currency_window)
                < F.max(training_x).over(currency_window),
            }
        )
        .where("varies")
        .groupBy("currency")
        .agg(
            F.count_if(is_training).alias("train_count"),
            F.max("slope").alias("slope"),
            F.max("intercept").alias("intercept"),
            F.count_if(~is_training).alias("test_count"),
            F.sqrt(F.avg(F.when(~is_training, residual * residual))).alias("test_rmse"),
        )
        .where(F.col("train_count") >= min_examples)
    )
