"""Named market analytics queries over a recording, with equivalent SQL where possible."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions import sql
from tickloom.functions.times import from_utc_ntz
from tickloom.market import bars, deadband, indicators, pairs, resample, sketches
from tickloom.market.smoothing import smooth_exponentially
from tickloom.market.trailing import trailing_statistics
from tickloom.sources.folders import Warehouse
from tickloom.sources.recording import read_table

_RATES = f"{sql.TICKS}, rates AS (SELECT currency, ts, max(rate) AS rate FROM ticks GROUP BY ALL)"
_OPEN = "first(rate ORDER BY ts, rate)"
_CLOSE = "last(rate ORDER BY ts, rate)"

HOURLY_CANDLES_SQL = f"""
WITH {sql.TICKS},
candles AS (
    SELECT {sql.utc_floor("ts")} AS hour_start, currency, {_OPEN} AS open_rate,
           max(rate) AS high_rate, min(rate) AS low_rate, {_CLOSE} AS close_rate,
           count(*) AS tick_count
    FROM ticks GROUP BY ALL)
SELECT a.*, a.close_rate::DOUBLE / b.close_rate AS change_ratio
FROM candles a LEFT JOIN candles b
  ON a.currency = b.currency AND epoch(a.hour_start) = epoch(b.hour_start) + 3600
"""


def hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly OHLC candles per currency, with the change from the previous hour."""
    return bars.build_candles(read_table(spark, data_dir, "landed_ticks"))


TIME_WEIGHTED_AVERAGE_SQL = f"""
WITH {_RATES},
holds AS (
    SELECT *, least(lead(ts) OVER (PARTITION BY currency ORDER BY ts),
                    ts + INTERVAL 60 MINUTE) AS ends
    FROM rates),
shares AS (
    SELECT *, epoch_us(least(ends, hour_start + INTERVAL 60 MINUTE))
              - epoch_us(greatest(ts, hour_start)) AS micros
    FROM (SELECT *, {sql.utc_floor("ts")} + to_minutes(unnest([0, 60])) AS hour_start FROM holds))
SELECT hour_start, currency, sum(micros) / 1e6 AS covered_seconds,
       sum(rate::DOUBLE * micros) / sum(micros) AS weighted_rate
FROM shares WHERE micros > 0 GROUP BY ALL
"""


def time_weighted_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted average rate per currency and hour."""
    return resample.time_weighted_rates(read_table(spark, data_dir, "landed_ticks"))


REGULAR_GRID_FILL_SQL = f"""
WITH {_RATES}
SELECT currency, grid_ts, arg_max(rate, ts) AS rate, max(ts) AS source_ts,
       grid_ts >= source_ts + INTERVAL 15 MINUTE AS is_filled
FROM (SELECT *, {sql.utc_floor("ts", 900)} + to_minutes(15 * unnest(range(9))) AS grid_ts
      FROM rates)
WHERE grid_ts >= ts AND grid_ts < ts + INTERVAL 120 MINUTE GROUP BY currency, grid_ts
"""


def regular_grid_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample ticks to a 15-minute grid, forward-filling short gaps."""
    return resample.fill_grid(read_table(spark, data_dir, "landed_ticks"))


AMOUNT_CONVERSION_ASOF_SQL = f"""
WITH {_RATES}
SELECT event_id, value AS amount, r.ts AS rate_ts, rate, value * rate AS converted_amount
FROM events e ASOF LEFT JOIN (SELECT * FROM rates WHERE currency = 'XVK') r
  ON epoch_us(e.ts) >= epoch_us(r.ts)
"""


def amount_conversion_asof(
    spark: SparkSession, data_dir: str, target: str = "XVK"
) -> DataFrame:
    """Convert the amounts in `events` to the `target` currency at the rate as of event time."""
    events = read_table(spark, data_dir, "events")
    is_timestamp_ltz = dict(events.dtypes)["ts"] == "timestamp"
    event_ts = F.col("ts") if is_timestamp_ltz else from_utc_ntz("ts")
    amounts = events.select(
        "event_id", F.col("value").alias("amount"), event_ts.alias("ts")
    )
    ticks = read_table(spark, data_dir, "landed_ticks")
    return resample.convert_amounts(amounts, ticks, target).drop("ts")


DAILY_CROSS_RATES_SQL = f"""
WITH {sql.TICKS},
closes AS (
    SELECT {sql.utc_date("ts")} AS rate_date, currency, {_CLOSE}::DOUBLE AS close_rate FROM ticks
    WHERE currency IN (SELECT currency FROM ticks GROUP BY ALL
                       HAVING count(DISTINCT {sql.utc_floor("ts")}) >= 24)
    GROUP BY ALL)
SELECT rate_date, a.currency AS currency_a, b.currency AS currency_b,
       b.close_rate / a.close_rate AS cross_rate
FROM closes a JOIN closes b USING (rate_date) WHERE a.currency < b.currency
"""


def daily_cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily cross rate for each pair of regularly quoted currencies."""
    return pairs.cross_rates(read_table(spark, data_dir, "landed_ticks"))


TRAILING_HOUR_STATS_SQL = f"""
WITH {sql.QUOTES}
SELECT id, currency, ts, count(*) OVER span AS quote_count, avg(rate) OVER span AS average_rate,
       min(rate) OVER span AS min_rate, max(rate) OVER span AS max_rate
FROM quotes WINDOW span AS (PARTITION BY currency ORDER BY epoch_us(ts) RANGE 3599999999 PRECEDING)
"""


def trailing_hour_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics over a trailing 60-minute window for each stored quote."""
    return trailing_statistics(read_table(spark, data_dir, "raw_rates"))


MOVING_AVERAGE_BANDS_SQL = f"""
WITH {sql.CLOSES}
SELECT *, count(*) OVER span AS close_count, avg(close_rate) OVER span AS moving_average,
       stddev_samp(close_rate) OVER span AS moving_stddev,
       CASE WHEN close_rate - moving_average > 2 * moving_stddev THEN 'above'
            WHEN moving_average - close_rate > 2 * moving_stddev THEN 'below'
            ELSE 'inside' END AS band
FROM closes WINDOW span AS (PARTITION BY currency ORDER BY epoch(hour_start) RANGE 82800 PRECEDING)
QUALIFY close_count >= 12
"""


def moving_average_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 24-hour Bollinger Bands over hourly closes and flag closes outside the bands."""
    return indicators.moving_bands(read_table(spark, data_dir, "landed_ticks"))


DAILY_TOP_MOVERS_SQL = f"""
WITH {sql.TICKS}
SELECT rate_date, if(change_ratio > 1, 'up', 'down') AS direction,
       (row_number() OVER (PARTITION BY rate_date, change_ratio > 1
                           ORDER BY sign(1 - change_ratio) * change_ratio, currency))::INT AS place,
       currency, change_ratio
FROM (SELECT {sql.utc_date("ts")} AS rate_date, currency, {_CLOSE}::DOUBLE / {_OPEN} AS change_ratio
      FROM ticks GROUP BY ALL)
WHERE change_ratio != 1 QUALIFY place <= 5
"""


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five gainers and top five losers for each day."""
    return bars.top_movers(read_table(spark, data_dir, "landed_ticks"))


DAILY_REALIZED_VOLATILITY_SQL = f"""
WITH {sql.TICKS},
moves AS (
    SELECT *, lag(last_rate) OVER (PARTITION BY rate_date, currency ORDER BY slot) AS previous,
           ln(last_rate / previous) AS x
    FROM (SELECT {sql.utc_date("ts")} AS rate_date, {sql.utc_floor("ts", 300)} AS slot, currency,
                 {_CLOSE}::DOUBLE AS last_rate
          FROM ticks GROUP BY ALL))
SELECT rate_date, currency, count(*) AS move_count, sqrt(sum(x * x)) AS volatility
FROM moves WHERE abs(x) <= 0.2 GROUP BY ALL
"""


def daily_realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily realized volatility per currency from five-minute closes."""
    return bars.realized_volatility(read_table(spark, data_dir, "landed_ticks"))


MAX_DRAWDOWN_SQL = f"""
WITH {sql.QUOTES},
prices AS (
    SELECT *, max(price) OVER (PARTITION BY currency ORDER BY hour) AS peak
    FROM (SELECT currency, {sql.utc_floor("ts")} AS hour, quantile_disc(rate, 0.5)::DOUBLE AS price
          FROM quotes GROUP BY ALL)),
worst AS (
    SELECT currency, peak, 1 - price / peak AS max_drawdown,
           if(price < peak, hour, NULL) AS trough_hour
    FROM prices
    QUALIFY row_number() OVER (PARTITION BY currency ORDER BY max_drawdown DESC, hour) = 1)
SELECT currency, max_drawdown,
       min(hour) FILTER (price = w.peak AND hour < trough_hour) AS peak_hour,
       trough_hour, min(hour) FILTER (price >= w.peak AND hour > trough_hour) AS recovery_hour
FROM worst w JOIN prices USING (currency) GROUP BY currency, max_drawdown, trough_hour
"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's maximum drawdown, with its peak, trough and recovery hours."""
    return indicators.max_drawdowns(read_table(spark, data_dir, "raw_rates"))


RETURN_CORRELATION_SQL = f"WITH {sql.CORRELATIONS} SELECT * FROM correlations"


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate hourly returns for each currency pair with enough overlapping history."""
    return pairs.correlate_returns(
        pairs.return_series(read_table(spark, data_dir, "landed_ticks"))
    )


MARKET_INDEX_SQL = f"""
WITH {sql.RETURNS}
SELECT hour_start, count(*) AS member_count, count(*) FILTER (log_return > 0) AS rising_count,
       count(*) FILTER (log_return < 0) AS falling_count,
       100 * exp(sum(avg(log_return)) OVER (ORDER BY hour_start)) AS index_level
FROM returns GROUP BY hour_start
"""


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an equal-weight hourly market index, with counts of rising and falling currencies."""
    return indicators.equal_weight_index(read_table(spark, data_dir, "landed_ticks"))


def smoothed_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponentially smoothed rate at each stored quote."""
    return smooth_exponentially(read_table(spark, data_dir, "raw_rates"))


def deadband_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive only quotes that differ from the last archived quote by more than 0.5%."""
    archive = Warehouse.scratch(spark).table(deadband.QUOTE_ARCHIVE)
    deadband.archive_quotes(read_table(spark, data_dir, "raw_rates"), archive)
    return archive.read()


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each currency's rate per day."""
    return sketches.daily_quantiles(read_table(spark, data_dir, "landed_ticks"))


def approx_distinct_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct currencies and quotes per day, month and overall from stored sketches."""
    sketch_table = Warehouse.scratch(spark).table(sketches.DAY_SKETCHES)
    sketch_table.replace(
        sketches.build_daily_sketches(read_table(spark, data_dir, "landed_ticks"))
    )
    return sketches.estimate_distinct_counts(sketch_table.read())


BUSIEST_CURRENCIES_SQL = """
SELECT currency, count(*) AS tick_estimate, (sum(count(*)) OVER ())::BIGINT AS total_ticks
FROM landed_ticks GROUP BY currency QUALIFY 50 * tick_estimate >= total_ticks
"""


def approx_busiest_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currencies that account for at least 2% of the landed ticks."""
    return sketches.find_frequent_currencies(
        read_table(spark, data_dir, "landed_ticks")
    )


def stratified_rate_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted random sample of stored quotes, stratified by currency and day."""
    return sketches.sample_strata(read_table(spark, data_dir, "raw_rates"))
