"""Helpers for building column expressions that avoid redundant evaluation."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` in a generator so it is evaluated once. Use in `select` or `withColumn`.

    Predicate pushdown inlines a projected expression into every filter that references it, which
    would parse the same text several times. Filters on a generator's output are not pushed down.
    """
    return F.explode(F.array(expr))


def let(expr: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(expr)`, evaluating `expr` once no matter how often `body` references it."""
    return F.transform(F.array(expr), lambda x: body(x))[0]


def array_literal(values: Sequence[float | str], element_type: str) -> Column:
    """Build an array literal, sent to the JVM in one call instead of one per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
