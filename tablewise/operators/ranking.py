"""Top-k and latest-version selection without global windows.

A window with no partition (``rank() over (order by ...)``) moves every row to
one task. These operators instead use Spark's ``TakeOrderedAndProject`` (each
partition keeps its own best k, then k x partitions rows are merged) and hash
aggregation with ``max`` over a struct (partial per partition, then per key).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_row(df: DataFrame, *order: Column) -> DataFrame:
    """The single first row under ``order`` (a total order: add tie-breakers)."""
    return df.orderBy(*order).limit(1)


def top_k_with_ties(df: DataFrame, value: str, k: int) -> DataFrame:
    """Rows whose ``value`` is at least the k-th largest ``value`` of ``df``
    (counting rows; the smallest value when ``df`` has fewer than k rows),
    so all rows tied at the boundary are kept. NULL values are never kept."""
    if k < 1:
        raise ValueError("k must be at least 1")
    cutoff = (
        df.where(F.col(value).isNotNull())
        .select(value)
        .orderBy(F.col(value).desc())
        .limit(k)
        .agg(F.min(value).alias("c"))
        .scalar()
    )
    return df.where(F.col(value) >= cutoff)


def latest_versions(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row that is greatest on ``order`` compared
    left to right, NULL counting as smallest. Columns outside ``keys`` and
    ``order`` are carried along and also break remaining ties, so the choice
    never depends on input order; exact copies collapse to one row."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in list(order) + rest])).alias("__best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col("__best")[c].alias(c) for c in df.columns if c not in keys]).select(
        *df.columns
    )
