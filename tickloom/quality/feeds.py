"""Consistency checks across feeds and between hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.defaults import HOME_CURRENCY
from tickloom.functions.payloads import listed_codes, decode_payload
from tickloom.functions.times import HOUR, utc_hour
from tickloom.operators.asof import with_rate_asof
from tickloom.operators.lookup import join_lookup
from tickloom.operators.ticks import (
    snapshot_ticks,
    spot_prices,
    text_ticks,
    usable_ticks,
)
from tickloom.scratch import materialize


def reconcile_feeds(
    snapshots: DataFrame, lines: DataFrame, max_ratio: float = 1.01
) -> DataFrame:
    """Compare the feeds' mean rates per UTC hour and currency, with the result in `finding`."""
    snapshot_df = snapshot_ticks(snapshots).withColumn("is_text", F.lit(False))
    text_df = text_ticks(lines.select("line_text")).withColumn("is_text", F.lit(True))
    mean_cols = ("snapshot_average", "text_average")
    match_status = (
        F.when(F.isnull("text_average"), "snapshot_only")
        .when(F.isnull("snapshot_average"), "text_only")
        .when(F.greatest(*mean_cols) > max_ratio * F.least(*mean_cols), "differ")
        .otherwise("agree")
    )
    return (
        usable_ticks(snapshot_df.unionByName(text_df))
        .groupBy(utc_hour("ts").alias("hour_start"), "currency")
        .agg(
            F.avg(F.when(~F.col("is_text"), F.col("rate"))).alias("snapshot_average"),
            F.avg(F.when(F.col("is_text"), F.col("rate"))).alias("text_average"),
        )
        .withColumn("finding", match_status)
    )


def detect_listing_changes(snapshots: DataFrame) -> DataFrame:
    """Find currency codes "added" or "removed" since the previous hour with any listings."""
    listings = materialize(
        snapshots.select(
            utc_hour("sent_at").alias("listed_hour"),
            F.explode(listed_codes(decode_payload("msg_value"))).alias("currency"),
        ).distinct()
    )
    # Both windows stay small: each partition has at most one row per calendar hour.
    global_window = Window.orderBy("listed_hour")
    currency_window = Window.partitionBy("currency").orderBy("listed_hour")
    adjacent_hours = (
        listings.select("listed_hour")
        .distinct()
        .withColumn("hour_before", F.lag("listed_hour").over(global_window))
        .withColumn("hour_after", F.lead("listed_hour").over(global_window))
    )
    is_added = (
        ~F.lag("listed_hour").over(currency_window).eqNullSafe(F.col("hour_before"))
    )
    is_removed = (
        ~F.lead("listed_hour").over(currency_window).eqNullSafe(F.col("hour_after"))
    )
    changes = F.stack(
        F.lit(2),
        *("is_added", "listed_hour", "hour_before", F.lit("added")),
        *("is_removed", "hour_after", "listed_hour", F.lit("removed")),
    )
    return (
        join_lookup(listings, adjacent_hours, ["listed_hour"])
        .withColumns({"is_added": is_added, "is_removed": is_removed})
        .select(
            "currency",
            changes.alias("holds", "hour_start", "previous_hour", "listing_change"),
        )
        .where("holds")
        .select("hour_start", "currency", "previous_hour", "listing_change")
    )


def check_spot_prices(
    spots: DataFrame,
    ticks: DataFrame,
    max_age: int = HOUR,
    home_currency: str = HOME_CURRENCY,
) -> DataFrame:
    """Match each spot price to its currency's latest landed rate using an as-of join.

    Prices and rates are reciprocal, so `price_ratio`, their product, is near 1 if the feeds agree.
    """
    prices = (
        spot_prices(spots, home_currency).distinct().withColumnRenamed("sent_at", "ts")
    )
    joined_df = with_rate_asof(prices, usable_ticks(ticks), max_age)
    return joined_df.withColumn(
        "price_ratio", F.col("amount") * F.col("tick_rate")
    ).drop("ts")
