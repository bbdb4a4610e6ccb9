"""Partition pairwise currency computations into tiles of bounded size.

Currency pairs form a triangular matrix. Hashing each axis into bands of about `BAND_SIZE`
currencies produces independent tiles of roughly equal size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BAND_SIZE = 128
TILE = ["low_band", "high_band"]


def replicate_to_tiles(
    rows: DataFrame, currency_count: int, band_size: int
) -> DataFrame:
    """Replicate each row to every tile that includes its currency's band.

    Adds the row's `band` and the tile key (`low_band`, `high_band`). Each currency pair belongs to
    exactly one tile, identified by the bands of its two currencies.
    """
    num_bands = max(1, math.ceil(currency_count / band_size))
    return (
        rows.withColumn("band", F.pmod(F.xxhash64("currency"), F.lit(num_bands)))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(num_bands - 1))))
        .withColumn("low_band", F.least("band", "other"))
        .withColumn("high_band", F.greatest("band", "other"))
        .drop("other")
    )
