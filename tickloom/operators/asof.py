"""As-of join that matches each row to the rate in effect at its timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import micros_between
from tickloom.operators.ordered import RangeBlocks, previous, with_running
from tickloom.operators.ticks import max_rate_per_timestamp
from tickloom.scratch import materialize


def with_rate_asof(
    rows: DataFrame, ticks: DataFrame, max_age: int | None = None
) -> DataFrame:
    """Add `tick_ts` and `tick_rate` from the latest tick of each row's `currency` up to its `ts`.

    `ticks` has (currency, ts, rate); timestamp ties resolve to the highest rate. Both new columns
    are null if no tick matches, or if the match is more than `max_age` microseconds old.

    Rows and ticks are unioned into one timeline and the latest tick is forward-filled, so the
    cost is a sort of both inputs and no row is ever paired with more than one tick.
    """
    # Unique row IDs let duplicate rows be split across blocks. Ticks have a null ID, so they sort
    # before rows with the same timestamp.
    indexed_rows = rows.withColumn("row_no", F.monotonically_increasing_id())
    deduped_ticks = max_rate_per_timestamp(ticks).withColumnRenamed("rate", "told_rate")
    timeline = materialize(
        indexed_rows.unionByName(deduped_ticks, allowMissingColumns=True)
    )

    has_join_keys = F.col("currency").isNotNull() & F.col("ts").isNotNull()
    joinable = timeline.where(has_join_keys)
    tick_columns = {
        "tick_ts": previous(F.when(F.isnotnull("told_rate"), F.col("ts"))),
        "tick_rate": previous("told_rate"),
    }
    matched = with_running(
        joinable,
        ["currency"],
        RangeBlocks.fit(joinable, "ts", "row_no"),
        **tick_columns,
    )
    if max_age is not None:
        is_fresh = micros_between("tick_ts", "ts") <= max_age
        matched = matched.withColumns(
            {name: F.when(is_fresh, F.col(name)) for name in tick_columns}
        )
    return (
        matched.unionByName(timeline.where(~has_join_keys), allowMissingColumns=True)
        .where(F.col("row_no").isNotNull())
        .select(*rows.columns, *tick_columns)
    )
