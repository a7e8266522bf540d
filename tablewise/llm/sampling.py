"""Which rows a model may learn from, and bounded samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One row in so many is held out to measure a model and never learned from.
HELD_OUT_SHARE = 5


def held_out(key: Column | str) -> Column:
    """Whether a row is kept out of training; a null key is never held out."""
    text = F.coalesce(F.col(key) if isinstance(key, str) else key, F.lit("")).cast("string")
    return F.crc32(text.cast("binary")) % HELD_OUT_SHARE == 0


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """At most `size` rows, spread evenly over the keys and the same ones on every run."""
    return rows.orderBy(F.xxhash64(key), key).limit(size)


def hashed_share(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About `size` rows, or all if there are fewer, picked by their keys' hashes without a sort."""
    share = size / max(size, rows.select(key).count())
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < share * (1 << 20))
