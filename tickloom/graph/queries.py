"""Named graph queries over a recording, with reference SQL where SQL can express the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions import sql
from tickloom.graph import arbitrage, groups, routes
from tickloom.sources.recording import read_table


def _build_trades_cte(period: str) -> str:
    return f"""{sql.SPOTS},
latest AS (
    SELECT *, {period} AS period FROM spots
    WHERE base != '' AND counter != '' AND base != counter AND amount > 0 AND isfinite(amount)
    QUALIFY row_number() OVER (PARTITION BY period, least(base, counter), greatest(base, counter)
                               ORDER BY sent_at DESC, msg_partition DESC, msg_offset DESC) = 1),
trades AS (
    SELECT period, base AS source, counter AS target, amount FROM latest
    UNION ALL SELECT period, counter, base, 1 / amount FROM latest)"""


CONVERSION_ROUTES_SQL = f"""
WITH RECURSIVE {_build_trades_cte("'all'")},
routes(currency, hop_count, next_currency, home_price) USING KEY (currency) AS (
    SELECT 'ORU', 0, NULL::VARCHAR, 1::DOUBLE
    UNION ALL
    SELECT source, min(hop_count) + 1, min(target), arg_min(amount * home_price, target)
    FROM routes JOIN trades ON target = currency
    WHERE source NOT IN (SELECT currency FROM recurring.routes) GROUP BY source)
SELECT * FROM routes WHERE hop_count > 0
"""


def conversion_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price every currency in the home currency along its shortest path of quoted pairs."""
    return routes.find_shortest_routes(read_table(spark, data_dir, "spot_messages"))


BEST_CONVERSION_RATES_SQL = f"""
WITH RECURSIVE {_build_trades_cte(sql.utc_date("sent_at"))},
routes AS (
    SELECT DISTINCT period, 'ORU' AS currency, 0 AS trade_count, 1::DOUBLE AS proceeds FROM trades
    UNION ALL
    SELECT period, source, trade_count + 1, max(0.999 * amount * proceeds)
    FROM routes JOIN trades USING (period)
    WHERE target = currency AND source != 'ORU' AND trade_count < 4 GROUP BY ALL)
SELECT period AS rate_date, currency, max(proceeds) AS best_amount,
       max(proceeds) FILTER (trade_count = 1) AS direct_amount
FROM routes WHERE trade_count > 0 GROUP BY ALL
"""


def best_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each currency's best daily rate to the home currency within four trades, after fees."""
    return routes.find_best_routes(read_table(spark, data_dir, "spot_messages"))


CONVERTIBLE_GROUPS_SQL = f"""
WITH RECURSIVE {_build_trades_cte(sql.utc_date("sent_at"))},
reached AS (
    SELECT period, source AS currency, source AS other FROM trades
    UNION
    SELECT period, target, other FROM reached JOIN trades USING (period)
    WHERE source = currency AND other < target)
SELECT *, count(*) OVER members AS group_size,
       bool_or(currency = 'ORU') OVER members AS reaches_home
FROM (SELECT period AS rate_date, currency, min(other) AS group_code FROM reached GROUP BY ALL)
WINDOW members AS (PARTITION BY rate_date, group_code)
"""


def convertible_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's connected components of currencies and flag which has the home currency."""
    return groups.find_daily_convertible_groups(
        read_table(spark, data_dir, "spot_messages")
    )


COMOVEMENT_GROUPS_SQL = f"""
WITH RECURSIVE {sql.CORRELATIONS},
links AS (
    SELECT unnest([currency_a, currency_b]) AS source, unnest([currency_b, currency_a]) AS target
    FROM correlations WHERE correlation >= 0.6),
reached AS (
    SELECT currency, currency AS other FROM returns GROUP BY currency HAVING count(*) >= 24
    UNION SELECT target, other FROM reached JOIN links ON source = currency)
SELECT *, count(*) OVER (PARTITION BY group_code) AS group_size
FROM (SELECT currency, min(other) AS group_code FROM reached GROUP BY ALL)
"""


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group currencies that are transitively linked by strongly correlated returns."""
    return groups.find_correlated_groups(read_table(spark, data_dir, "landed_ticks"))


TRIANGULAR_ARBITRAGE_SQL = f"""
WITH {_build_trades_cte(sql.utc_floor("sent_at"))}
SELECT a.period AS hour_start, a.source AS currency_a, b.source AS currency_b,
       c.source AS currency_c, a.amount * b.amount * c.amount AS round_trip
FROM trades a
JOIN trades b ON b.period = a.period AND b.source = a.target
JOIN trades c ON c.period = a.period AND c.source = b.target AND c.target = a.source
WHERE a.source < b.source AND b.source < c.source AND greatest(round_trip, 1 / round_trip) > 1.001
"""


def triangular_arbitrage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find triples of currencies whose spot quotes within one hour are inconsistent."""
    return arbitrage.find_triangular_arbitrage(
        read_table(spark, data_dir, "spot_messages")
    )


def arbitrage_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search each hour's quoted pairs for cycles of any length that are profitable after fees."""
    return arbitrage.find_arbitrage_cycles(read_table(spark, data_dir, "spot_messages"))
