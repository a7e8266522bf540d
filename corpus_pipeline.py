"""From raw documents to token ids, in five stages.

Each stage takes the documents that the last one kept and returns those that it keeps. `run`
writes every stage's result to the shared folder as Parquet, so a failure costs one stage.

Documents have doc_id, text, lang and source; further columns stay until the last stage. Null and
empty texts fall to the quality model, like any other text that it scores low. Of rows repeated as a
whole, one stays. An empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.contamination import find_contamination
from tablewise.llm.near_duplicates import group_near_duplicates
from tablewise.llm.pieces import encode_documents, model_path, read_model
from tablewise.llm.quality_model import THRESHOLD, quality_score, train
from tablewise.llm.rows import only_once, unused_name, without
from tablewise.llm.secrets import redact, secret_spans
from tablewise.llm.secrets import train as train_secrets
from tablewise.workspace import new_run_dir


#: Documents that share this percentage of their shingles count as copies of each other.
COPY_LIMIT = 80


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model doesn't reject."""
    model = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality_score("text", model) >= THRESHOLD)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    found = group_near_duplicates(docs, limit=COPY_LIMIT)
    return only_once(without(docs, found.where(~F.col("chosen"))), found.where("chosen"))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that benchmark passages don't cover to a twentieth or more."""
    found = find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return without(docs, found.where("contaminated"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    found = unused_name(docs, "spans")
    masked = docs.withColumn(found, secret_spans("text", train_secrets(docs)))
    masked = masked.withColumn("text", redact(F.col("text"), F.col(found)))
    if "n_chars" in docs.columns:
        changed = F.when(F.size(found) > 0, F.length("text").cast(docs.schema["n_chars"].dataType))
        masked = masked.withColumn("n_chars", F.coalesce(changed, "n_chars"))
    return masked.select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of all documents, and whether they decode to the same text."""
    encoded = encode_documents(docs.select("doc_id", "lang", "source", "text"), read_model(model_path()))
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", "lang", "source", "piece_ids", same.alias("lossless"))


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("contamination", drop_benchmark_texts),
    ("secrets", mask_secrets),
    ("pieces", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, on the documents of a folder."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
