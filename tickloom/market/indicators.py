"""Indicators over hourly prices: Bollinger Bands, drawdowns and an equal-weight market index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import epoch_hour, utc_hour
from tickloom.market.bars import hourly_closes, hourly_returns
from tickloom.operators.median import median_rates
from tickloom.operators.ticks import usable_quotes


def moving_bands(
    ticks: DataFrame, hours: int = 24, min_closes: int = 12, num_stddevs: float = 2.0
) -> DataFrame:
    """Classify each hourly close as above, below or inside its Bollinger Bands.

    The output includes the moving average and standard deviation over the trailing `hours` hours.
    """
    rolling_window = (
        Window.partitionBy("currency").orderBy("hour_no").rangeBetween(1 - hours, 0)
    )
    deviation = F.col("close_rate") - F.col("moving_average")
    half_width = num_stddevs * F.col("moving_stddev")
    band = (
        F.when(deviation > half_width, "above")
        .when(deviation < -half_width, "below")
        .otherwise("inside")
    )
    return (
        hourly_closes(ticks)
        .withColumn("hour_no", epoch_hour("hour_start"))
        .select(
            "hour_start",
            "currency",
            "close_rate",
            F.count("*").over(rolling_window).alias("close_count"),
            F.avg("close_rate").over(rolling_window).alias("moving_average"),
            F.stddev_samp("close_rate").over(rolling_window).alias("moving_stddev"),
        )
        .where(F.col("close_count") >= min_closes)
        .withColumn("band", band)
    )


def max_drawdowns(quotes: DataFrame) -> DataFrame:
    """Compute each currency's maximum drawdown from hourly median prices.

    The output includes the peak, trough and recovery hours.
    """
    quotes_with_hour = usable_quotes(quotes).withColumn("hour_start", utc_hour("ts"))
    hour = F.col("hour_start")
    price = F.col("median_rate")
    drawdown = F.col("drawdown")
    currency_window = Window.partitionBy("currency")
    worst_drawdown = F.min(F.struct((-drawdown).alias("rank"), hour, "peak")).over(
        currency_window
    )
    has_drawdown = F.col("worst.rank") < 0
    trough_hour = F.when(has_drawdown, F.col("worst.hour_start"))
    at_peak = price >= F.col("worst.peak")
    return (
        median_rates(quotes_with_hour, ["currency", "hour_start"])
        .withColumn("peak", F.max(price).over(currency_window.orderBy(hour)))
        .withColumn("drawdown", 1 - price / F.col("peak"))
        .withColumn("worst", worst_drawdown)
        .groupBy("currency")
        .agg(
            F.max(drawdown).alias("max_drawdown"),
            F.min(F.when(at_peak & (hour < trough_hour), hour)).alias("peak_hour"),
            F.min(trough_hour).alias("trough_hour"),
            F.min(F.when(at_peak & (hour > trough_hour), hour)).alias("recovery_hour"),
        )
    )


def equal_weight_index(ticks: DataFrame, base: float = 100.0) -> DataFrame:
    """Compute an equal-weight index by compounding the mean hourly log return of all currencies."""
    log_return = F.col("log_return")
    # An unpartitioned window is safe here because its input has only one row per hour.
    cumulative_window = Window.orderBy("hour_start")
    return (
        hourly_returns(ticks)
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("member_count"),
            F.count_if(log_return > 0).alias("rising_count"),
            F.count_if(log_return < 0).alias("falling_count"),
            F.avg(log_return).alias("move"),
        )
        .withColumn("index_level", base * F.exp(F.sum("move").over(cumulative_window)))
        .drop("move")
    )
