"""Parse each feed's raw rows into ticks and quotes. Shared by batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.defaults import HOME_CURRENCY
from tickloom.functions import payloads
from tickloom.functions.binding import evaluate_once
from tickloom.functions.rates import is_positive_finite, parse_double, parse_float
from tickloom.functions.times import parse_iso_time, parse_utc_time

MESSAGE_KEY = ["msg_partition", "msg_offset"]


def with_float_rate(ticks: DataFrame) -> DataFrame:
    """Parse the `rate` string as a 32-bit float; unparseable values become null."""
    return ticks.withColumn("rate", evaluate_once(parse_float("rate")))


def usable_ticks(ticks: DataFrame) -> DataFrame:
    """Parse `rate` as a float and keep the ticks where it is finite and positive."""
    return with_float_rate(ticks).where(is_positive_finite("rate"))


def usable_quotes(quotes: DataFrame) -> DataFrame:
    """Filter raw quotes to those with a non-null timestamp and a finite, positive rate."""
    return quotes.where(F.col("ts").isNotNull() & is_positive_finite("rate"))


def max_rate_per_timestamp(ticks: DataFrame) -> DataFrame:
    """Return (currency, ts, rate) with the maximum rate per currency and timestamp."""
    return ticks.groupBy("currency", "ts").agg(F.max("rate").alias("rate"))


def deduplicate_messages(messages: DataFrame, *extra_columns: str) -> DataFrame:
    """Drop redelivered messages; as exact duplicates, most are removed before the shuffle."""
    return messages.select(
        *MESSAGE_KEY, "sent_at", "msg_value", *extra_columns
    ).distinct()


def message_members() -> Column:
    """Parse the snapshot in `msg_value` into an array of (currency, rate) structs."""
    return payloads.snapshot_members(payloads.decode_payload("msg_value"))


def snapshot_ticks(messages: DataFrame) -> DataFrame:
    """One (currency, rate, ts) per member of each snapshot, at the time it was sent."""
    return messages.select(F.inline(message_members()), F.col("sent_at").alias("ts"))


def parse_spot_messages(messages: DataFrame) -> DataFrame:
    """Add the string columns `base`, `counter` and `amount`; missing payload fields are null."""
    quote = F.col("quote")
    return (
        messages.withColumn(
            "quote",
            evaluate_once(payloads.spot_fields(payloads.decode_payload("msg_value"))),
        )
        .withColumns(
            {
                "base": quote["base"],
                "counter": quote["currency"],
                "amount": quote["amount"],
            }
        )
        .drop("quote")
    )


def spot_prices(messages: DataFrame, home_currency: str = HOME_CURRENCY) -> DataFrame:
    """Return valid spot prices, where `amount` is one unit of `currency` in `home_currency`."""
    return (
        parse_spot_messages(messages)
        .where(F.col("base").isNotNull() & (F.col("counter") == home_currency))
        .withColumn("amount", evaluate_once(parse_double("amount")))
        .where(is_positive_finite("amount"))
        .select(*MESSAGE_KEY, "sent_at", F.col("base").alias("currency"), "amount")
    )


def parse_mixed_payloads(messages: DataFrame) -> DataFrame:
    """Replace `msg_value` by (shape, currency, rate), whichever payload shape it has."""
    text, shape = F.col("text"), F.col("shape")
    spot_members = F.transform(
        F.array(payloads.spot_fields(text)),
        lambda quote: F.struct(
            quote["base"].alias("currency"), quote["amount"].alias("rate")
        ),
    )
    members = (
        F.when(shape == "envelope", payloads.envelope_members(text))
        .when(shape == "spot", spot_members)
        .when(shape == "map", payloads.snapshot_members(text))
    )
    return (
        messages.withColumn("text", payloads.decode_payload("msg_value"))
        .withColumn("shape", evaluate_once(payloads.payload_shape(text)))
        .select("*", F.inline(members))
        .drop("msg_value", "text")
    )


def parse_text_lines(lines: DataFrame) -> DataFrame:
    """Add (currency, rate, ts) from `line_text`; `ts` is null exactly for the invalid lines.

    A valid line has three comma-separated fields, the last a real UTC time. There is no quoting.
    """
    fields = F.col("fields")
    return (
        lines.withColumn("fields", F.split("line_text", ","))
        .withColumns({"currency": F.get(fields, 0), "rate": F.get(fields, 1)})
        .withColumn(
            "ts",
            evaluate_once(
                F.when(F.size(fields) == 3, parse_utc_time(F.get(fields, 2)))
            ),
        )
        .drop("fields")
    )


def text_ticks(lines: DataFrame) -> DataFrame:
    """The valid lines, with (currency, rate, ts) in place of `line_text`."""
    return parse_text_lines(lines).where(F.col("ts").isNotNull()).drop("line_text")


def parse_json_lines(lines: DataFrame) -> DataFrame:
    """Add (currency, rate, ts) from `line_text`, and `line_kind`: "tick", "blank" or "broken".

    A line is a tick if it is a whole JSON object with a currency, whatever its rate and time.
    """
    tick = F.col("tick")
    line_kind = (
        F.when(tick["currency"].isNotNull(), "tick")
        .when(F.col("line_text").rlike(r"\S"), "broken")
        .otherwise("blank")
    )
    return (
        lines.withColumn("tick", evaluate_once(payloads.tick_fields("line_text")))
        .withColumns(
            {
                "currency": tick["currency"],
                "rate": tick["rate"],
                "ts": parse_iso_time(tick["ts"]),
                "line_kind": line_kind,
            }
        )
        .drop("tick")
    )
