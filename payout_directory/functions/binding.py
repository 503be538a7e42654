"""Helpers that evaluate an expensive expression once where Spark's optimizer would inline it at every use."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it for every array element."""
    return F.transform(F.array(value), body)[0]


def with_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column via a generator, which blocks predicate pushdown so that filters on it do not recompute it."""
    return df.withColumn(name, F.explode(F.array(value)))
