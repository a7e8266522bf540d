"""Text quality by attention-based multiple-instance learning.

Only whole documents carry a label, but usually a few passages decide it. A document is a bag of
passages. Every passage is encoded from its characters and words; gated attention weighs the
passages; a logistic layer scores the weighted sum. All layers are learned together from the
labels of a bounded number of documents.

Texts without words count as one empty passage. If there is nothing to learn from, every
document scores 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.sampling import bounded_sample, held_out
from tablewise.llm.words import TextBlock, in_slices, text_blocks

PASSAGE_WORDS = 48
THRESHOLD = 0.3
HIDDEN = 12
#: How far back a word is looked for to call it repeated.
REPEAT_REACH = 6


def _kinds() -> np.ndarray:
    """A row per kind of byte, true where the byte is of that kind."""
    byte = np.arange(256)
    members = [
        (byte >= 97) & (byte < 123),
        (byte >= 65) & (byte < 91),
        (byte >= 48) & (byte < 58),
        np.isin(byte, np.frombuffer(b"#*$%&<>{}[]\\^~_=+@/", np.uint8)),
        byte == ord("|"),
        np.isin(byte, np.frombuffer(b"!?", np.uint8)),
        np.isin(byte, np.frombuffer(b".,;:'\"()-", np.uint8)),
        byte >= 128,
        byte == 10,
    ]
    return np.array(members)


KINDS = _kinds()
FEATURES = len(KINDS) + 5


def passages(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """A row of features per passage, and the first passage of each text (n + 1 offsets)."""
    counts = block.n_words()
    per_text = np.maximum(1, -(-counts // PASSAGE_WORDS))
    offsets = np.concatenate(([0], np.cumsum(per_text)))
    nth = np.arange(offsets[-1]) - np.repeat(offsets[:-1], per_text)
    first = np.repeat(block.words[:-1], per_text) + nth * PASSAGE_WORDS
    last = np.minimum(first + PASSAGE_WORDS, np.repeat(block.words[1:], per_text))
    words = last - first
    begin = np.concatenate((block.starts, [len(block.data)]))[first]
    end = np.where(words > 0, np.concatenate((block.ends, [0]))[last - 1], begin)
    size = np.maximum(end - begin, 1)
    shares = []
    for kind in KINDS:
        total = np.concatenate(([0], np.cumsum(kind[block.data], dtype=np.int64)))
        shares.append((total[end] - total[begin]) / size)
    hashes = block.word_hashes()
    again = np.zeros(len(hashes), bool)
    for back in range(1, REPEAT_REACH + 1):
        again[back:] |= hashes[back:] == hashes[:-back]
    straight = np.zeros(len(hashes), bool)
    straight[1:] = hashes[1:] == hashes[:-1]
    in_words = np.concatenate(([0], np.cumsum(block.ends - block.starts)))
    number = np.maximum(words, 1)
    for flags in (again, straight):
        total = np.concatenate(([0], np.cumsum(flags)))
        shares.append((total[last] - total[first]) / number)
    shares += [(in_words[last] - in_words[first]) / number / 10, np.log1p(words) / 4, words == 0]
    return np.stack(shares, 1).astype(np.float32), offsets


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """Centre and scale of the features, and the layers' weights."""

    centre: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, rows: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
        w, starts = self.weights, offsets[:-1]
        x = np.clip((rows - self.centre) / self.scale, -8, 8)
        encoded = np.tanh(x @ w["encode"] + w["encode_bias"])
        tanh, gate = np.tanh(encoded @ w["tanh"]), _sigmoid(encoded @ w["gate"])
        raw = (tanh * gate) @ w["attend"]
        bag = np.repeat(np.arange(len(starts)), np.diff(offsets))
        weight = np.exp(raw - np.maximum.reduceat(raw, starts)[bag])
        weight /= np.add.reduceat(weight, starts)[bag]
        pooled = np.add.reduceat(weight[:, None] * encoded, starts)
        score = _sigmoid(pooled @ w["score"] + w["score_bias"])
        return {"x": x, "encoded": encoded, "tanh": tanh, "gate": gate, "bag": bag, "weight": weight,
                "pooled": pooled, "score": score}

    def score(self, rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return self.forward(rows, offsets)["score"]

    def gradients(self, rows: np.ndarray, offsets: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self.forward(rows, offsets)
        error = (f["score"] - labels) / len(labels)
        to_pooled = (error[:, None] * w["score"])[f["bag"]]
        to_weight = (to_pooled * f["encoded"]).sum(1)
        mean = np.add.reduceat(f["weight"] * to_weight, offsets[:-1])[f["bag"]]
        to_raw = f["weight"] * (to_weight - mean)
        to_tanh = to_raw[:, None] * w["attend"] * f["gate"] * (1 - f["tanh"] ** 2)
        to_gate = to_raw[:, None] * w["attend"] * f["tanh"] * f["gate"] * (1 - f["gate"])
        to_encoded = f["weight"][:, None] * to_pooled + to_tanh @ w["tanh"].T + to_gate @ w["gate"].T
        to_encoded *= 1 - f["encoded"] ** 2
        return {
            "encode": f["x"].T @ to_encoded,
            "encode_bias": to_encoded.sum(0),
            "tanh": f["encoded"].T @ to_tanh,
            "gate": f["encoded"].T @ to_gate,
            "attend": (f["tanh"] * f["gate"]).T @ to_raw,
            "score": f["pooled"].T @ error,
            "score_bias": error.sum(keepdims=True),
        }


def fit(bags: list[np.ndarray], labels: np.ndarray, steps: int = 250, rate: float = 0.02) -> QualityModel:
    """Learn from the passages of some documents and the documents' labels (0 or 1)."""
    rows, offsets = np.concatenate(bags), np.concatenate(([0], np.cumsum([len(bag) for bag in bags])))
    random = np.random.default_rng(3)
    shapes = {"encode": (FEATURES, HIDDEN), "encode_bias": (HIDDEN,), "tanh": (HIDDEN, HIDDEN),
              "gate": (HIDDEN, HIDDEN), "attend": (HIDDEN,), "score": (HIDDEN,), "score_bias": (1,)}
    weights = {name: random.normal(0, 0.3, shape) for name, shape in shapes.items()}
    model = QualityModel(rows.mean(0), rows.std(0) + 0.02, weights)
    mean = {name: np.zeros(shape) for name, shape in shapes.items()}
    square = {name: np.zeros(shape) for name, shape in shapes.items()}
    for step in range(1, steps + 1):
        for name, gradient in model.gradients(rows, offsets, labels).items():
            gradient = gradient + 1e-4 * weights[name]
            mean[name] = 0.9 * mean[name] + 0.1 * gradient
            square[name] = 0.99 * square[name] + 0.01 * gradient**2
            change = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
            weights[name] -= rate * change
    return model


def passage_features(text: Column | str) -> Column:
    """The features of a text's passages, one after the other."""

    @F.arrow_udf("array<float>")
    def features_of(texts: pa.Array) -> pa.Array:
        values, counts = [np.zeros(0, np.float32)], [np.zeros(1, np.int64)]
        for _, block in text_blocks(texts):
            rows, offsets = passages(block)
            values.append(rows.ravel())
            counts.append(np.diff(offsets) * FEATURES)
        return pa.ListArray.from_arrays(np.cumsum(np.concatenate(counts)).astype(np.int32), np.concatenate(values))

    return features_of(text)


def train(documents: DataFrame, labels: DataFrame, size: int = 2000, max_chars: int = 60_000) -> QualityModel | None:
    """Learn from at most `size` labelled documents of at most `max_chars` characters each."""
    labelled = labels.where(~held_out("doc_id") & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    chosen = bounded_sample(labelled, "doc_id", size)
    texts = documents.where(F.length("text") <= max_chars).select("doc_id", "text")
    found = texts.join(chosen, "doc_id").select("doc_id", "quality", passage_features("text").alias("rows"))
    rows = sorted((r["doc_id"], r["quality"], r["rows"]) for r in found.toLocalIterator())
    if len({label for _, label, _ in rows}) < 2:
        return None
    bags = [np.array(values, np.float32).reshape(-1, FEATURES) for _, _, values in rows]
    return fit(bags, np.array([label for _, label, _ in rows], float))


def quality_score(text: Column | str, model: QualityModel | None) -> Column:
    """How likely a text is of good quality, 0 to 1."""

    @F.arrow_udf("double")
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in in_slices(batches):
            scores = [np.zeros(0)]
            for _, block in text_blocks(texts):
                scores.append(model.score(*passages(block)) if model else np.full(len(block), 0.5))
            yield pa.array(np.concatenate(scores))

    return score_texts(text)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learned from the labelled ones that aren't held out."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    model = train(documents, spark.read.parquet(f"{root}/labels.parquet"))
    return documents.select(
        "doc_id", held_out("doc_id").alias("held_out"), quality_score("text", model).alias("score")
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
