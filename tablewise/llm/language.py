"""Language identification with string kernels.

Two texts are alike as far as the same runs of 2 to 4 bytes are present in both (the blended
spectrum kernel, on presence rather than counts). A bounded number of labelled texts serve as
landmarks. Kernel ridge regression on the landmarks (the Nyström approximation) learns one
scorer for each language against the rest. Texts are then scored in batches: presence matrix
times landmark matrix times weights.

A null text or one without a letter is `und` with score 0, and so is every text if no row has
a language to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.sampling import held_out
from tablewise.llm.words import in_slices, split_column

UNKNOWN = "und"
GRAM_BYTES = (2, 3, 4)
TABLE_BITS = 18
#: Texts scored by one matrix product.
BATCH_TEXTS = 512
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


def grams(data: np.ndarray, left: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and codes of all runs of n bytes; left: bytes up to the end of the text."""
    low = np.concatenate((_LOWER[data], np.zeros(n, np.uint32)))
    code = np.zeros(len(data), np.uint64)
    for i in range(n):
        code = code << np.uint64(8) | low[i : i + len(data)]
    at = np.flatnonzero(left >= n)
    return at, code[at] | np.uint64(n << 32)


def slot(codes: np.ndarray) -> np.ndarray:
    return (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)


@dataclass
class LanguageModel:
    """Landmarks (by n-gram), weights (landmark by language) and where each n-gram's column is."""

    languages: list[str]
    codes: np.ndarray
    columns: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray

    def presence(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """A row per text with equal weights, of length 1 in all, for the n-grams present."""
        lengths = np.diff(offsets)
        text = np.repeat(np.arange(len(lengths)), lengths)
        left = np.repeat(offsets[1:], lengths) - np.arange(len(data))
        found = np.zeros((len(lengths), self.landmarks.shape[1]), np.float32)
        for n in GRAM_BYTES:
            at, codes = grams(data, left, n)
            slots = slot(codes)
            known = self.codes[slots] == codes
            found[text[at[known]], self.columns[slots[known]]] = 1
        return found / np.sqrt(np.maximum(found.sum(1, keepdims=True), 1))

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability-like scores, a row per text and a column per language."""
        kernel = self.presence(data, offsets) @ self.landmarks.T
        scores = np.exp(8 * (kernel @ self.weights))
        return scores / scores.sum(1, keepdims=True)


def fit(texts: list[str], languages: list[str], landmarks: int, max_grams: int, ridge: float = 1e-3) -> LanguageModel:
    """Learn from some labelled texts. Short pieces of them are learned from as well."""
    names = sorted(set(languages))
    truth = np.array([names.index(x) for x in languages])
    random = np.random.default_rng(7)
    examples, labels = list(texts), list(truth)
    for size in (16, 40, 120):
        for text, label in zip(texts, truth):
            at = int(random.integers(max(1, len(text) - size)))
            examples.append(text[at : at + size])
            labels.append(label)
    # Shares of each language's text, so that one with long texts doesn't take all columns.
    seen: dict[int, float] = {}
    for language in range(len(names)):
        own = [text for text, label in zip(texts, truth) if label == language]
        total = sum(len(text.encode()) for text in own)
        for _, data, offsets in split_column(pa.array(own, pa.string()), 1 << 16):
            left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
            for n in GRAM_BYTES:
                for code, count in zip(*np.unique(grams(data, left, n)[1], return_counts=True)):
                    seen[int(code)] = seen.get(int(code), 0) + int(count) / total
    common = sorted(seen, key=lambda code: (-seen[code], code))[:max_grams]
    codes, columns = np.zeros(1 << TABLE_BITS, np.uint64), np.zeros(1 << TABLE_BITS, np.int32)
    for column, code in reversed(list(enumerate(common))):
        at = int(slot(np.array([code], np.uint64))[0])
        codes[at], columns[at] = code, column
    model = LanguageModel(names, codes, columns, np.zeros((0, len(common)), np.float32), np.zeros((0, 0)))
    rows = [model.presence(data, offsets) for _, data, offsets in split_column(pa.array(examples), 1 << 18)]
    presence, labels = np.concatenate(rows), np.array(labels)
    chosen = [np.flatnonzero(truth == i)[:landmarks] for i in range(len(names))]
    model.landmarks = presence[np.concatenate(chosen)]
    kernel = (presence @ model.landmarks.T).astype(np.float64)
    among = (model.landmarks @ model.landmarks.T).astype(np.float64)
    share = np.bincount(labels, minlength=len(names))[labels]
    target = np.where(labels[:, None] == np.arange(len(names)), 1.0, -1.0)
    weighted = kernel / share[:, None]
    system = weighted.T @ kernel + ridge * among + 1e-8 * np.eye(len(among))
    model.weights = np.linalg.solve(system, weighted.T @ target).astype(np.float32)
    return model


def train(
    documents: DataFrame, per_language: int = 160, landmarks: int = 40, max_grams: int = 6000, max_chars: int = 6000
) -> LanguageModel | None:
    """Learn from at most `per_language` texts of each language, and a piece of `max_chars` of longer ones.

    Texts of under 20 characters are only learned from if their language has no others.
    """
    labelled = documents.where(~held_out("doc_id") & F.col("lang").isNotNull())
    labelled = labelled.where(F.col("text").rlike(r"\pL"))
    enough = F.length("text") >= 20
    found = labelled.groupBy("lang").agg(F.count("*").alias("n"), F.count_if(enough).alias("enough")).collect()
    counts = {r["lang"]: r["enough"] or r["n"] for r in found}
    usable = labelled.where(enough | F.col("lang").isin([r["lang"] for r in found if not r["enough"]]))
    if not counts:
        return None
    # A share of each language by hash first, so that only a bounded number of texts is sorted.
    share = F.lit(0.0)
    for language, count in counts.items():
        share = F.when(F.col("lang") == language, min(1.0, 2 * per_language / count)).otherwise(share)
    order = F.xxhash64("doc_id", "lang")
    # Long texts often begin with a preface or licence, so the piece is from anywhere in them.
    start = F.pmod(F.xxhash64("doc_id", "text"), F.greatest(F.lit(1), F.length("text") - max_chars + 1)).cast("int")
    piece = F.substring("text", start + 1, F.lit(max_chars)).alias("text")
    few = usable.where(F.pmod(order, F.lit(1 << 20)) < share * (1 << 20)).select("lang", piece, order.alias("rank"))
    taken: dict[str, list[str]] = {language: [] for language in counts}
    for row in few.orderBy("rank", "text").limit(2 * per_language * len(counts)).collect():
        if len(taken[row["lang"]]) < per_language:
            taken[row["lang"]].append(row["text"])
    pairs = [(text, language) for language, texts in sorted(taken.items()) for text in texts]
    return fit([text for text, _ in pairs], [language for _, language in pairs], landmarks, max_grams)


def identify(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add each text's language (`lang_pred`) and how sure that is (`score`, 0 to 1)."""

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def language_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in in_slices(batches):
            best, score = np.full(len(texts), -1), np.zeros(len(texts))
            if model is not None:
                for first in range(0, len(texts), BATCH_TEXTS):
                    for row, data, offsets in split_column(texts.slice(first, BATCH_TEXTS)):
                        scores = model.scores(data, offsets)
                        rows = slice(first + row, first + row + len(scores))
                        best[rows], score[rows] = scores.argmax(1), scores.max(1)
            letters = pc.match_substring_regex(texts.cast(pa.large_string()).fill_null(""), r"\pL")
            best[~letters.to_numpy(zero_copy_only=False)] = -1
            names = [*(model.languages if model else []), UNKNOWN]
            score[best < 0] = 0
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()).take(pa.array(best % len(names))), pa.array(score)],
                ["lang_pred", "score"],
            )

    found = documents.withColumn("_language", language_of("text"))
    return found.withColumns({"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")}).drop(
        "_language"
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that aren't held out."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    found = identify(documents.select("doc_id", "text"), train(documents))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
