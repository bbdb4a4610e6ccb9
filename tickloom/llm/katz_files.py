"""Save and load a language model as a directory of Parquet tables, for reuse across applications."""

from __future__ import annotations

import json
from dataclasses import asdict
from typing import Any

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tickloom.llm.katz import Discounts, KatzModel, NgramLevel
from tickloom.llm.sharded import TableLayout, ShardedTable
from tickloom.llm.vocabulary import Vocabulary
from tickloom.llm.workspace import bulk_writes


def save_model(model: KatzModel, path: str) -> None:
    """Save the model to a new directory. Metadata is written last and marks the save as complete."""
    vocabulary = model.vocabulary
    spark = vocabulary.table.rows.sparkSession

    def save_table(table: ShardedTable | tuple[float, float], name: str) -> Any:
        if not isinstance(table, ShardedTable):
            return table
        table.rows.write.parquet(f"{path}/{name}")
        return {"name": name, "layout": asdict(table.layout)}

    with bulk_writes(spark):
        metadata = {
            "vocabulary": save_table(vocabulary.table, "vocabulary"),
            "sizes": [vocabulary.tokens, vocabulary.size, vocabulary.id_bytes],
            "levels": [
                {
                    "counts": save_table(level.counts, f"counts/order={n}"),
                    "freed": level.discounts.freed.tolist(),
                    "histories": save_table(level.histories, f"histories/order={n}"),
                }
                for n, level in enumerate(model.levels, start=1)
            ],
        }
    metadata_df = spark.range(1, numPartitions=1).select(F.lit(json.dumps(metadata)))
    metadata_df.write.text(f"{path}/description")


def load_model(spark: SparkSession, path: str) -> KatzModel:
    """Load the model that `save_model` wrote to `path`."""

    def load_table(table_spec: Any) -> ShardedTable | tuple[float, float]:
        if isinstance(table_spec, list):
            return tuple(table_spec)
        df = spark.read.parquet(f"{path}/{table_spec['name']}")
        return ShardedTable(df, TableLayout(**table_spec["layout"]))

    metadata = json.loads(spark.read.text(f"{path}/description").first()[0])
    levels = [
        NgramLevel(
            load_table(level["counts"]),
            Discounts(np.array(level["freed"])),
            load_table(level["histories"]),
        )
        for level in metadata["levels"]
    ]
    return KatzModel(
        Vocabulary(load_table(metadata["vocabulary"]), *metadata["sizes"]), levels
    )
