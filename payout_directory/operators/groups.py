"""Select one row per group using aggregates, so that partial aggregation reduces the data before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], *aggs: Column
) -> DataFrame:
    """Return the first row of each group by ``order_by``, with the group's aggregates ``aggs`` appended."""
    return _one_per_key(F.min_by, df, keys, order_by, aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], *aggs: Column
) -> DataFrame:
    """Return the last row of each group by ``order_by``, with the group's aggregates ``aggs`` appended."""
    return _one_per_key(F.max_by, df, keys, order_by, aggs)


def _one_per_key(
    selector: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggs: Sequence[Column],
) -> DataFrame:
    values = F.struct(*(column for column in df.columns if column not in keys))
    aggregated = df.groupBy(*keys).agg(
        selector(values, F.struct(*order_by)).alias("_row"), *aggs
    )
    return aggregated.select(
        *("_row.*" if column == "_row" else column for column in aggregated.columns)
    )
