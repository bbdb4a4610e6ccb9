"""Incrementally maintain each currency's rate history as validity intervals (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import instant_literal, to_utc_ntz
from tickloom.operators.lookup import join_lookup
from tickloom.operators.ordered import RangeBlocks
from tickloom.operators.runs import equal_rate_runs
from tickloom.scratch import materialize, scratch_scope, store
from tickloom.sources.folders import Warehouse
from tickloom.sources.tables import DayPartitioning, TimeRange, TableSpec

# Intervals invalidated by a later load are soft-deleted (`is_retired`) and filtered out on read.
INTERVALS = TableSpec(
    "rate_history",
    "currency string, valid_from timestamp, valid_to timestamp, rate float, is_current boolean,"
    " is_retired boolean",
    key=("currency", "valid_from"),
    partitioning=DayPartitioning("valid_from"),
)

# Quotes deduplicated by currency and timestamp. When a late-arriving quote splits an interval,
# these determine when the interval's rate was next observed.
OBSERVATIONS = TableSpec(
    "rate_observations",
    "id bigint, currency string, rate float, ts timestamp",
    key=("currency", "ts"),
    partitioning=DayPartitioning("ts"),
)


def deduplicate_quotes(quotes: DataFrame) -> DataFrame:
    """Keep the quote with the highest id for each currency and timestamp."""
    return quotes.groupBy("currency", "ts").agg(
        F.max("id").alias("id"), F.max_by("rate", "id").alias("rate")
    )


class RateHistory:
    """Manages the rate history table in `warehouse` and the observations it is derived from."""

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self._intervals = warehouse.table(INTERVALS)
        self._observations = warehouse.table(OBSERVATIONS)

    def read(self) -> DataFrame:
        """Return (currency, valid_from, valid_to, rate, is_current); `valid_to` is exclusive."""
        return self._intervals.read().where(~F.col("is_retired")).drop("is_retired")

    def merge(self, quotes: DataFrame) -> None:
        """Take in (id, currency, rate, ts) quotes of any age. Repeating a load changes nothing.

        Each currency is rebuilt from its earliest new quote on, so the work follows the load and
        not the length of the history. A load that was interrupted must be offered again.
        """
        quotes = quotes.where(F.col("ts").isNotNull())
        self._intervals.recover()
        with scratch_scope(self._spark):
            if self._intervals.is_empty():
                self._build(quotes)
            else:
                self._revise(quotes)

    def _build(self, quotes: DataFrame) -> None:
        """Build the history from all observations when no intervals are stored yet."""
        self._observations.merge(quotes, _merge_quotes)
        observations = self._observations.read()
        self._intervals.upsert(
            _with_status_flags(
                _intervals(observations, RangeBlocks.fit(observations, "ts"))
            )
        )

    def _revise(self, quotes: DataFrame) -> None:
        """Rebuild the intervals affected by an incremental load.

        The new quotes and the stale intervals are materialized because each is used twice.
        """
        staged = self._observations.stage(quotes)
        if not staged.row_count:
            return
        cutoffs = store(
            staged.frame.groupBy("currency").agg(F.min("ts").alias("cut")),
            earliest=F.min(to_utc_ntz("cut")),
        )
        self._observations.merge_staged(staged, _merge_quotes)
        min_cutoff = cutoffs.metrics["earliest"]
        recent = self._observations.read(TimeRange("ts", min_cutoff))
        observations = join_lookup(recent, cutoffs, ["currency"]).where("ts >= cut")
        candidates = self.read().where(_is_valid_until(instant_literal(min_cutoff)))
        stale = join_lookup(candidates, cutoffs, ["currency"]).where(
            _is_valid_until(F.col("cut"))
        )
        stale = materialize(stale.select(*INTERVALS.key, "rate", "cut"))
        self._intervals.upsert(
            _rebuild_intervals(stale, observations, RangeBlocks.fit(recent, "ts"))
        )


def _merge_quotes(old: DataFrame, new: DataFrame) -> DataFrame:
    return deduplicate_quotes(old.unionByName(new))


def _is_valid_until(timestamp: Column) -> Column:
    return F.col("is_current") | (F.col("valid_to") >= timestamp)


def _rebuild_intervals(
    stale: DataFrame, observations: DataFrame, blocks: RangeBlocks
) -> DataFrame:
    """Recompute intervals from each currency's cutoff on and soft-delete obsolete `stale` rows."""
    at_cutoff = stale.where("valid_from < cut").selectExpr(
        "currency", "rate", "valid_from AS ts"
    )
    points = observations.drop("cut").unionByName(at_cutoff, allowMissingColumns=True)
    rebuilt = _intervals(points, blocks)
    return _with_status_flags(
        rebuilt.join(stale.select(*INTERVALS.key), list(INTERVALS.key), "full")
    )


def _intervals(points: DataFrame, blocks: RangeBlocks) -> DataFrame:
    return equal_rate_runs(points, blocks).selectExpr(
        "currency", "run_start AS valid_from", "next_start AS valid_to", "rate"
    )


def _with_status_flags(intervals: DataFrame) -> DataFrame:
    has_rate = F.col("rate").isNotNull()
    return intervals.withColumns(
        {"is_current": has_rate & F.col("valid_to").isNull(), "is_retired": ~has_rate}
    )
