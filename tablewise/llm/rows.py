"""Leaving documents out of a table by what an operator found."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key() -> Column:
    """A number for a document's id and text, so that rows with the same id stay apart."""
    return F.xxhash64("doc_id", "text")


def unused_name(frame: DataFrame, name: str) -> str:
    """The name, or one like it that no column of the table has."""
    taken = {column.lower() for column in frame.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def without(documents: DataFrame, gone: DataFrame) -> DataFrame:
    """The documents whose row key isn't in the `doc` column of `gone`, with all their columns."""
    name = unused_name(documents, "doc_key")
    return documents.join(gone.select(F.col("doc").alias(name)).distinct(), row_key() == F.col(name), "left_anti")


def only_once(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents without further copies of whole rows; `keys` has each row's key as `doc`."""
    name = unused_name(documents, "doc_key")
    repeated = keys.groupBy("doc").count().where("count > 1").select(F.col("doc").alias(name))
    if repeated.isEmpty():
        return documents
    copies = documents.join(repeated, row_key() == F.col(name), "left_semi").dropDuplicates(["doc_id", "text"])
    return documents.join(repeated, row_key() == F.col(name), "left_anti").unionByName(copies)
