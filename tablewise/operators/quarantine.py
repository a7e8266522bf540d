"""Typed loads that set bad rows aside in the same pass.

A load parses one text column (a date) and splits the rows in two: rows it
can type, and rows whose non-NULL text does not parse, kept with that raw text.
Both halves come from **one** scan and **one** write, partitioned by
``outcome``. The typed table is the ``outcome=typed`` partition and the
quarantine is the ``outcome=quarantine`` one. A reader names its half, and
partition pruning keeps it from touching the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

TYPED = "typed"
QUARANTINE = "quarantine"


def mark(df: DataFrame, text: str, parsed: Column) -> DataFrame:
    """``df`` with ``text`` replaced by ``parsed``, plus ``raw_text`` (the
    original text of rows set aside, else NULL) and ``outcome``."""
    bad = F.col(text).isNotNull() & parsed.isNull()
    return df.select(
        *[parsed.alias(text) if c == text else F.col(c) for c in df.columns],
        F.when(bad, F.col(text)).alias("raw_text"),
        F.when(bad, F.lit(QUARANTINE)).otherwise(F.lit(TYPED)).alias("outcome"),
    )


def marked_schema(schema: StructType, text: str, typed: DataType, partitions=()) -> StructType:
    """Schema of :func:`mark`'s output as written, with any outer partition columns."""
    fields = [StructField(f.name, typed, True) if f.name == text else f for f in schema.fields]
    fields += [StructField("raw_text", StringType(), True), StructField("outcome", StringType(), True)]
    fields += [StructField(name, dtype, True) for name, dtype in partitions]
    return StructType(fields)


def write_marked(marked: DataFrame, path: str, mode: str = "errorifexists") -> None:
    marked.write.mode(mode).partitionBy("outcome").parquet(path)


def read_typed(spark: SparkSession, path: str, schema: StructType, columns) -> DataFrame:
    """The typed half of a marked table at ``path``."""
    return spark.read.schema(schema).parquet(path).where(F.col("outcome") == TYPED).select(*columns)


def read_quarantine(spark: SparkSession, path: str, schema: StructType, text: str, columns) -> DataFrame:
    """The rows set aside, with their raw text back under ``text`` and the broken rule."""
    rows = spark.read.schema(schema).parquet(path).where(F.col("outcome") == QUARANTINE)
    return rows.select(*[F.col("raw_text").alias(text) if c == text else F.col(c) for c in columns],
                       F.lit(text).alias("rule"))
