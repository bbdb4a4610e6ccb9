"""Many-to-one lookup joins that handle large tables and skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.scratch import MaterializedResult, materialize, store
from tickloom.session import get_shuffle_partitions

BROADCAST_BYTES = 32 * 1024 * 1024

# Per-row overhead in a broadcast hash table.
_ENTRY_BYTES = 64

_LANE, _LANES = "_lookup_lane", "_lookup_lanes"


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame | MaterializedResult,
    keys: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int | None = None,
    key_rows: str | Literal[1] | None = None,
) -> DataFrame:
    """Join `rows` to `lookup`, which has at most one row per key, using null-safe equality.

    The lookup is materialized to measure its size. If it fits in `broadcast_bytes`, it is
    broadcast and `rows` is not shuffled. Otherwise a single salted join spreads each hot key over
    a number of tasks proportional to its row count.

    If the lookup was aggregated from `rows`, pass the name of its count column as `key_rows`.
    Pass 1 if the keys in `rows` are unique. Without either, the keys are counted in an extra pass.

    `how` is "inner", "left", "left_semi" or "left_anti".
    """
    materialized = lookup if isinstance(lookup, MaterializedResult) else store(lookup)
    if fits_broadcast(materialized, broadcast_bytes):
        return _null_safe_join(rows, F.broadcast(materialized.frame), keys, how)
    if key_rows == 1:
        return _null_safe_join(rows, materialized.frame.hint("merge"), keys, how)

    if key_rows:
        counts = materialized.frame.select(*keys, F.col(key_rows).alias(_LANES))
    else:
        counts = rows.groupBy(*keys).agg(F.count("*").alias(_LANES))
    hot_keys = F.broadcast(materialize(_hot_key_salt_counts(counts)))
    num_salts = F.coalesce(_LANES, F.lit(1))
    # Salting by input partition ID also spreads duplicate rows and is stable across task retries.
    salted = _null_safe_join(rows, hot_keys, keys, "left").withColumn(
        _LANE, F.spark_partition_id() % num_salts
    )
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    replicated = _null_safe_join(materialized.frame, hot_keys, keys, "left").withColumn(
        _LANE, all_salts
    )
    joined = _null_safe_join(
        salted.drop(_LANES), replicated.drop(_LANES).hint("merge"), [*keys, _LANE], how
    )
    return joined.drop(_LANE)


def fits_broadcast(
    lookup: MaterializedResult, broadcast_bytes: int | None = None
) -> bool:
    estimated_bytes = lookup.byte_count + _ENTRY_BYTES * lookup.row_count
    return estimated_bytes <= (
        BROADCAST_BYTES if broadcast_bytes is None else broadcast_bytes
    )


def _hot_key_salt_counts(counts: DataFrame) -> DataFrame:
    """Return salt counts for the most frequent keys, up to one key per shuffle partition.

    Every other key has fewer rows than an average partition, so it needs no salting.
    """
    num_partitions = get_shuffle_partitions(counts.sparkSession)
    hot_keys = (
        counts.where(F.col(_LANES) > 0).orderBy(F.desc(_LANES)).limit(num_partitions)
    )
    row_fraction = F.col(_LANES) / F.sum(_LANES).over(Window.partitionBy())
    return hot_keys.withColumn(
        _LANES, F.ceil(row_fraction * num_partitions).cast("int")
    )


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_lookup_key_{n}" for n, key in enumerate(keys)}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
