"""The pipeline on rows built here: what each stage takes out or changes, odd rows and columns included."""

from __future__ import annotations

import hashlib

import pytest

import corpus_pipeline

BENCHMARK = "which of these towns lies at the mouth of the river that crosses the plain from east to west"


def _documents(spark, rows):
    """Documents with columns that have the names of intermediate ones."""
    rows = [(*row, "en", None, 1, "x") for row in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, doc_key long, spans string")


def test_stages_keep_odd_columns_and_rows(spark, tmp_path):
    """The secret is made up for this test."""
    words, others = (" ".join(f"{letter}{i}" for i in range(60)) for letter in "wv")
    secret = hashlib.sha1(b"made up").hexdigest()
    docs = _documents(spark, [(1, f"{others} key {secret} end"), (2, f"note {BENCHMARK}"), (3, words), (3, words), (4, None), (5, "")])
    spark.createDataFrame([("q", BENCHMARK)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    once = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path))
    assert sorted(row.doc_id for row in once.collect()) == [1, 2, 3, 4, 5]
    clean = corpus_pipeline.drop_benchmark_texts(spark, once, str(tmp_path))
    assert sorted(row.doc_id for row in clean.collect()) == [1, 3, 4, 5]
    masked = corpus_pipeline.mask_secrets(spark, clean, str(tmp_path))
    assert masked.columns == docs.columns
    texts = {row.doc_id: row.text for row in masked.collect()}
    assert texts[1] == f"{others} key [SECRET] end" and texts[3] == words and texts[4] is None and texts[5] == ""
    encoded = {row.doc_id: row for row in corpus_pipeline.encode_texts(spark, masked, str(tmp_path)).collect()}
    assert all(row.lossless for row in encoded.values()) and len(encoded[3].piece_ids) > 60 and encoded[5].piece_ids == []


@pytest.mark.parametrize("number", [0, 300])
def test_whole_pipeline(spark, sf_small, tmp_path, number):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").limit(number).write.parquet(f"{tmp_path}/{name}.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == ["doc_id", "lang", "source", "piece_ids", "lossless"]
    assert (found.count() > 0) == (number > 0) and found.where("not lossless").isEmpty()
