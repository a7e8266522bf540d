"""Secrets in texts: fixed patterns, and a small convolutional network for what these miss.

The patterns find assigned values, cloud access keys and long hexadecimal strings. Every other
run of 8 or more token characters is a candidate. A character network, written in numpy, reads the
candidate and the text before it. Its labelled secrets are a bounded sample of what the patterns
find in all texts. As a corpus may only have secrets of one form, it also learns from shorter pieces
of them and from such pieces in other alphabets. The text before them is often blanked or put
before ordinary words, so that the value itself has to tell; words in capitals, numbers and dates are
among these. The threshold is the highest that still
finds a set share of held-out secrets.

A null text counts as an empty one, which has no secrets. If the patterns find nothing to learn
from, only they count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.sampling import hashed_share
from tablewise.llm.words import in_slices, split_column, spread

#: Kinds in the order in which spans that begin together are listed; `model` is the network's.
KINDS = ("assign", "access", "hex", "model")
#: Pattern, group that holds the secret and the least length of that group.
PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        2,
        8,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 32),
}
#: Texts without a match of this have none of the patterns above.
HINT = r"(?i:passw|secret|token|api_?key)|AKIA|[0-9a-f]{32}"

CANDIDATE_BYTES = 8
BEFORE, INSIDE = 16, 40
WIDTH = BEFORE + INSIDE
FILTERS, REACH, EMBED = 16, 5, 8
#: Places of the filters before the candidate and inside it.
PARTS = (slice(0, BEFORE - REACH + 1), slice(BEFORE, WIDTH - REACH + 1))

_TOKEN = np.isin(
    np.arange(256),
    np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-", np.uint8),
)
#: Alphabets of made-up variants of the labelled secrets.
_ALPHABETS = [np.frombuffer(letters, np.uint8) for letters in (
    b"0123456789abcdef",
    b"abcdefghijklmnopqrstuvwxyz0123456789",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
)]


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of what the patterns find, in order."""
    found = []
    for kind, (pattern, group, least) in enumerate(PATTERNS.values()):
        for match in pattern.finditer(text):
            if len(match[group]) >= least:
                found.append((match.start(), kind, match.end()))
    return sorted(found)


def candidates(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number and byte range of every run of enough token characters.

    What follows an equals sign is a run of its own, so that a value is apart from its name.
    """
    token = np.concatenate(([False], _TOKEN[data], [False]))
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    equals = data == 0x3D
    cut[1:-1] |= equals[:-1] & ~equals[1:]
    starts = np.flatnonzero(token[1:-1] & (~token[:-2] | cut[:-1]))
    ends = np.flatnonzero(token[1:-1] & (~token[2:] | cut[1:])) + 1
    long = ends - starts >= CANDIDATE_BYTES
    starts, ends = starts[long], ends[long]
    return np.searchsorted(offsets, starts, "right") - 1, starts, ends


def windows(data: np.ndarray, offsets: np.ndarray, text: np.ndarray, starts: np.ndarray, ends: np.ndarray):
    """Which candidate each window shows, and its characters (0 outside the text and behind the
    candidate, 128 if not ASCII).

    A long candidate has several windows, so that all of it is read.
    """
    number = np.maximum(1, -(-(ends - starts) // INSIDE))
    which = np.repeat(np.arange(len(starts)), number)
    # The last window of several ends with the candidate.
    first = starts[which] + spread(np.zeros(len(starts), np.int64), number) * INSIDE
    first = np.maximum(starts[which], np.minimum(first, ends[which] - INSIDE))
    padded = np.concatenate((np.zeros(BEFORE, np.uint8), np.minimum(data, 128), np.zeros(INSIDE, np.uint8)))
    chars = np.lib.stride_tricks.sliding_window_view(padded, WIDTH)[first]
    place = np.arange(WIDTH, dtype=np.int32) - BEFORE
    left = np.minimum(first - offsets[text[which]], BEFORE).astype(np.int32)
    right = np.minimum(ends[which] - first, INSIDE).astype(np.int32)
    chars[(place < -left[:, None]) | (place >= right[:, None])] = 0
    return which, chars


@dataclass
class SecretModel:
    """Character vectors, filters, output weights, calibration and threshold."""

    weights: dict[str, np.ndarray]
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5

    def forward(self, chars: np.ndarray):
        """Activity of the filters at each place, its maxima and means before and inside, and the score."""
        w = self.weights
        n = WIDTH - REACH + 1
        active = np.zeros((len(chars), n, FILTERS), np.float32) + w["filter_bias"].astype(np.float32)
        for i, part in enumerate(w["filter"].reshape(REACH, EMBED, FILTERS)):
            active += (w["embed"] @ part).astype(np.float32).take(chars[:, i : i + n], 0)
        np.maximum(active, 0, out=active)
        pooled = np.concatenate([f(active[:, part], 1) for part in PARTS for f in (np.max, np.mean)], 1)
        return active, pooled, pooled @ w["out"] + w["out_bias"][0]

    def probability(self, chars: np.ndarray) -> np.ndarray:
        parts = [self.forward(chars[i : i + 512])[-1] for i in range(0, len(chars), 512)]
        raw = np.concatenate(parts) if parts else np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(self.slope * raw + self.shift, -30, 30)))

    def gradients(self, chars: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        active, pooled, raw = self.forward(chars)
        runs = np.lib.stride_tricks.sliding_window_view(w["embed"][chars], REACH, axis=1).transpose(0, 1, 3, 2)
        error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels) * weight / weight.sum()
        to_pooled = (error[:, None] * w["out"]).reshape(len(chars), len(PARTS), 2, FILTERS)
        to_active = np.zeros(active.shape)
        rows, columns = np.indices((len(chars), FILTERS))
        for i, part in enumerate(PARTS):
            seen = active[:, part]
            to_active[:, part] = to_pooled[:, i, 1][:, None] / seen.shape[1]
            to_active[rows, part.start + seen.argmax(1), columns] += to_pooled[:, i, 0]
        to_active *= active > 0
        flat = to_active.reshape(-1, FILTERS)
        to_runs = (to_active @ w["filter"].T).reshape(len(chars), -1, REACH, EMBED)
        to_embed = np.zeros_like(w["embed"])
        for i in range(REACH):
            np.add.at(to_embed, chars[:, i : i + active.shape[1]], to_runs[:, :, i])
        return {
            "embed": to_embed,
            "filter": runs.reshape(-1, REACH * EMBED).T @ flat,
            "filter_bias": flat.sum(0),
            "out": pooled.T @ error,
            "out_bias": error.sum(keepdims=True),
        }


def variants(secrets: np.ndarray, number: int, random: np.random.Generator) -> np.ndarray:
    """Windows with pieces of labelled secrets, half of them in another alphabet."""
    made = secrets[random.integers(len(secrets), size=number)].copy()
    for row in made:
        value = row[BEFORE:][row[BEFORE:] > 0]
        size = int(random.integers(min(CANDIDATE_BYTES, len(value)), len(value) + 1))
        at = int(random.integers(len(value) - size + 1))
        piece = value[at : at + size]
        if random.random() < 0.5:
            piece = random.choice(_ALPHABETS[random.integers(len(_ALPHABETS))], size)
        row[BEFORE:] = 0
        row[BEFORE : BEFORE + size] = piece
    return made


def ordinary_variants(others: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Ordinary windows in capitals, and as many with plain numbers and dates, which a corpus may lack."""
    capitals = others[random.random(len(others)) < 0.4].copy()
    value = capitals[:, BEFORE:]
    value[(value >= 97) & (value <= 122)] -= 32
    numbers = capitals.copy()
    for row in numbers:
        size = int(random.integers(CANDIDATE_BYTES, 21))
        digits = random.integers(48, 58, size)
        if random.random() < 0.5:
            digits[[4, 7] if random.random() < 0.5 else [2, 5]] = random.choice([45, 47])  # - or /
        row[BEFORE:] = 0
        row[BEFORE : BEFORE + size] = digits
    return np.concatenate((capitals, numbers))


def fit(chars: np.ndarray, labels: np.ndarray, recall: float = 0.98, steps: int = 600) -> SecretModel | None:
    """Learn from windows and labels (1: secret). A third is held out for the threshold.

    None if there are no windows of either label.
    """
    if labels.all() or not labels.any():
        return None
    random = np.random.default_rng(5)
    made = variants(chars[labels > 0], max(2000, int(labels.sum())), random)
    other = ordinary_variants(chars[labels == 0], random)
    labels = np.concatenate((labels, np.ones(len(made), int), np.zeros(len(other), int)))
    chars = np.concatenate((chars, made, other))
    order = random.permutation(len(labels))
    order = order[np.argsort(labels[order], kind="stable")]
    chars, labels = chars[order], labels[order].astype(float)
    held = np.arange(len(labels)) % 3 == 1  # of both labels, and never the only ordinary window
    shapes = {"embed": (129, EMBED), "filter": (REACH * EMBED, FILTERS), "filter_bias": (FILTERS,),
              "out": (2 * len(PARTS) * FILTERS,), "out_bias": (1,)}
    model = SecretModel({name: random.normal(0, 0.25, shape) for name, shape in shapes.items()})
    square = {name: np.zeros(shape) for name, shape in shapes.items()}
    mean = {name: np.zeros(shape) for name, shape in shapes.items()}
    training, share = np.flatnonzero(~held), labels[~held].mean()
    secret = training[labels[training] > 0]
    for step in range(1, steps + 1):
        batch = random.choice(training, 192)
        seen = chars[batch].copy()
        blank = random.random(len(batch)) < 0.5
        seen[np.ix_(blank, np.r_[:BEFORE])] = 32
        behind = ~blank & (labels[batch] == 0) & (random.random(len(batch)) < 0.5)
        seen[behind, :BEFORE] = chars[random.choice(secret, behind.sum()), :BEFORE]
        weight = np.where(labels[batch] > 0, 0.5 / share, 0.5 / (1 - share))
        for name, gradient in model.gradients(seen, labels[batch], weight).items():
            mean[name] = 0.9 * mean[name] + 0.1 * gradient
            square[name] = 0.99 * square[name] + 0.01 * gradient**2
            change = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
            model.weights[name] -= 0.01 * change
    seen, truth = chars[held].copy(), labels[held]
    seen[:, :BEFORE] = 32
    raw = model.forward(seen)[-1]
    for _ in range(200):  # calibration on the held-out windows, by gradient steps
        error = 1 / (1 + np.exp(-np.clip(model.slope * raw + model.shift, -30, 30))) - truth
        model.slope -= 0.05 * float((error * raw).mean())
        model.shift -= 0.5 * float(error.mean())
    likely = model.probability(seen)
    model.threshold = float(np.quantile(likely[truth > 0], 1 - recall))
    return model


def free_of(found: list[list[tuple[int, int, int]]], text: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which ranges of characters, in order of their texts, overlap none of the spans found there."""
    free = np.ones(len(text), bool)
    for i in np.unique(text):
        if found[i]:
            spans = np.array(found[i])
            latest = np.concatenate(([0], np.maximum.accumulate(spans[:, 2])))
            some = slice(*np.searchsorted(text, [i, i + 1]))
            free[some] = latest[np.searchsorted(spans[:, 0], end[some])] <= start[some]
    return free


def characters(data: np.ndarray, offsets: np.ndarray, text: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Places in bytes of a block as characters of their texts."""
    count = np.concatenate(([0], np.cumsum(data & 0xC0 != 0x80)))
    return count[places] - count[offsets[text]]


def scan(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, list[list[tuple[int, int, int]]], tuple]]:
    """Bytes and offsets of blocks of texts, the patterns' spans by text, and the candidates."""
    for row, data, offsets in split_column(texts):
        n = len(offsets) - 1
        part = texts.slice(row, n).cast(pa.large_string()).fill_null("")
        hinted = pc.match_substring_regex(part, HINT).to_numpy(zero_copy_only=False)
        found: list[list[tuple[int, int, int]]] = [[] for _ in range(n)]
        for i in np.flatnonzero(hinted):
            found[i] = pattern_spans(part[int(i)].as_py())
        yield data, offsets, found, candidates(data, offsets)


def labelled_windows(text: str) -> Iterator[bytes]:
    """A window for the value of each of the patterns' findings."""
    for pattern, group, least in PATTERNS.values():
        for match in pattern.finditer(text):
            if len(match[group]) >= least:
                start = match.start(group)
                before = text[max(0, start - BEFORE) : start].encode()[-BEFORE:].rjust(BEFORE, b"\0")
                shown = before + match[group][:INSIDE].encode().ljust(INSIDE, b"\0")
                yield bytes(min(char, 128) for char in shown)


def train(documents: DataFrame, size: int = 5000, max_windows: int = 6000) -> SecretModel | None:
    """Learn from the patterns' findings in all documents and from ordinary candidates of about
    `size` documents, `max_windows` at most of each."""

    def secret_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column("text"):
                yield pa.RecordBatch.from_arrays([pa.array(labelled_windows(text.as_py()), pa.binary())], ["chars"])

    def other_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, offsets, found, (text, starts, ends) in scan(batch.column("text")):
                other = free_of(found, text, *(characters(data, offsets, text, x) for x in (starts, ends)))
                _, chars = windows(data, offsets, text[other], starts[other], ends[other])
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in chars], pa.binary())], ["chars"])

    hinted = documents.select("text").where(F.col("text").rlike(HINT))
    few = hashed_share(documents, "doc_id", size).select("text")
    taken = []
    for label, found in enumerate((few.mapInArrow(other_windows, "chars binary"), hinted.mapInArrow(secret_windows, "chars binary"))):
        rows = found.distinct().orderBy(F.xxhash64("chars"), "chars").limit(max_windows)
        taken += [(row["chars"], label) for row in rows.collect()]
    if not taken:
        return None
    chars = np.frombuffer(b"".join(bytes(chars) for chars, _ in taken), np.uint8).reshape(-1, WIDTH)
    return fit(chars, np.array([label for _, label in taken], int))


SPANS = "array<struct<start:int,kind:int,end:int>>"


def secret_spans(text: Column | str, model: SecretModel | None) -> Column:
    """All secrets of a text in order: start and end (exclusive) in characters, kind as in KINDS."""

    @F.arrow_udf(SPANS)
    def find_secrets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
        for texts in in_slices(batches):
            out: list[list[tuple[int, int, int]]] = []
            for data, offsets, found, (text, starts, ends) in scan(texts):
                if model is not None and len(starts):
                    which, chars = windows(data, offsets, text, starts, ends)
                    likely = np.zeros(len(starts))
                    np.maximum.at(likely, which, model.probability(chars))
                    secret = likely >= model.threshold
                    text, starts, ends = text[secret], starts[secret], ends[secret]
                    starts, ends = (characters(data, offsets, text, x) for x in (starts, ends))
                    free = free_of(found, text, starts, ends)
                    changed = np.unique(text[free])
                    for i, start, end in zip(text[free].tolist(), starts[free].tolist(), ends[free].tolist()):
                        found[i].append((start, len(KINDS) - 1, end))
                    for i in changed:
                        found[i].sort()
                out += found
            yield pa.array([[dict(zip(("start", "kind", "end"), x)) for x in spans] for spans in out], kind)

    return find_secrets(text)


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every span replaced by a mark; overlapping spans share one."""

    @F.arrow_udf("string")
    def mask(texts: pa.Array, found: pa.Array) -> pa.Array:
        masked = []
        for content, secrets in zip(texts.to_pylist(), found.to_pylist()):
            parts, at = [], 0
            for span in secrets or ():
                if span["start"] >= at:
                    parts += [content[at : span["start"]], mark]
                at = max(at, span["end"])
            masked.append("".join([*parts, content[at:]]) if parts else content)
        return pa.array(masked, pa.string())

    return mask(text, spans)


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", names[x["kind"]], x["start"], x["end"])))


def _number(spans: Column, kind: int) -> Column:
    # A function of two parameters would get each span's place in the list as its second one.
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: numbers by kind, a digest of the patterns' spans, and all spans."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = documents.select("doc_id", secret_spans("text", train(documents)).alias("found"))
    fixed = F.filter("found", lambda x: x["kind"] < len(PATTERNS))
    numbers = [_number(F.col("found"), i).alias(f"n_{kind}") for i, kind in enumerate(PATTERNS)]
    digest = F.sha2(_listed(fixed).cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *numbers, digest, _listed(F.col("found")).alias("spans"))
