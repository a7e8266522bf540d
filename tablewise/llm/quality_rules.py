"""Heuristic quality rules for texts, run as a short-circuit cascade.

Every text gets some base measures and fails at once if it has too few words or repeats itself.
The other rules each look for one kind of junk. On a sample, each rule's running time and the
share of texts that it rejects are measured. The rules then run in order of rejections per
second, and each looks only at the texts that no earlier rule rejected. The order changes how
long this takes, never which texts are kept.

A null text counts as an empty one: all measures are 0 and it fails.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.sampling import hashed_share
from tablewise.llm.words import SHINGLE_WORDS, TextBlock, hash_spans, in_slices, spread, text_blocks

MIN_WORDS = 10
MAX_REPEATED_SHARE = 0.2
SYMBOLS = b"#*$%&|<>"

_IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS, np.uint8))
_IS_UPPER = (np.arange(256) >= 65) & (np.arange(256) < 91)
_IS_LOWER = (np.arange(256) >= 97) & (np.arange(256) < 123)
_IS_LETTER = _IS_UPPER | _IS_LOWER | (np.arange(256) >= 128)
_IS_SHOUT = np.isin(np.arange(256), np.frombuffer(b"!?", np.uint8))


def found_before(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For hashes in reading order: which the same text has earlier, and which it has twice or more."""
    order = np.lexsort((hashes, text))
    same = (text[order][1:] == text[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    before, twice = np.zeros(len(order), bool), np.zeros(len(order), bool)
    before[order[1:]] = same
    twice[order[1:]] |= same
    twice[order[:-1]] |= same
    return before, twice


def duplicate_lines(block: TextBlock) -> np.ndarray:
    """Lines with a word that are equal to an earlier line of the text."""
    line = block.data == 0x0A
    starts = np.union1d(block.offsets[:-1][np.diff(block.offsets) > 0], np.flatnonzero(line) + 1)
    text = np.searchsorted(block.offsets, starts, "right") - 1
    inside = text < len(block)
    starts, text = starts[inside], text[inside]
    stops = np.append(np.flatnonzero(line), len(block.data))
    ends = np.minimum(stops[np.searchsorted(stops, starts)], block.offsets[text + 1])
    worded = np.searchsorted(block.starts, ends) > np.searchsorted(block.starts, starts)
    text, starts, ends = text[worded], starts[worded], ends[worded]
    before, _ = found_before(text, hash_spans(block.data, starts, ends, caseless=False))
    return np.bincount(text[before], minlength=len(block))


def repeated_words(block: TextBlock) -> np.ndarray:
    """Words in runs of five words that the text has twice or more."""
    runs, offsets = block.shingles(caseless=False)
    counts = np.diff(offsets)
    text = np.repeat(np.arange(len(block)), counts)
    _, twice = found_before(text, runs)
    twice &= block.n_words()[text] >= SHINGLE_WORDS
    at = np.flatnonzero(twice)
    first = block.words[text[at]] + at - offsets[text[at]]
    covered = np.zeros(len(block.starts), bool)
    for i in range(SHINGLE_WORDS):
        covered[first + i] = True
    total = np.concatenate(([0], np.cumsum(covered)))
    return np.diff(total[block.words])


def measures(block: TextBlock) -> dict[str, np.ndarray]:
    """The base measures of each text."""
    size = np.concatenate(([0], np.cumsum(block.data & 0xC0 != 0x80)))
    in_words = np.concatenate(([0], np.cumsum(size[block.ends] - size[block.starts])))
    return {
        "n_words": block.n_words(),
        "word_chars": np.diff(in_words[block.words]),
        "n_symbols": block.sums(_IS_SYMBOL[block.data]),
        "n_dup_lines": duplicate_lines(block),
        "n_repeat_words": repeated_words(block),
    }


@dataclass(frozen=True)
class Rule:
    """`rejects` takes texts and says which of them are junk of one kind."""

    name: str
    rejects: Callable[[TextBlock], np.ndarray]


def _symbol_heavy(block: TextBlock) -> np.ndarray:
    return block.sums(_IS_SYMBOL[block.data]) > 0.3 * block.n_words()


def _shouting(block: TextBlock) -> np.ndarray:
    upper, lower = block.sums(_IS_UPPER[block.data]), block.sums(_IS_LOWER[block.data])
    return (upper > 2 * lower) | (block.sums(_IS_SHOUT[block.data]) > 0.5 * block.n_words())


def _few_letters(block: TextBlock) -> np.ndarray:
    return block.sums(_IS_LETTER[block.data]) < 0.35 * np.diff(block.offsets)


def _odd_word_length(block: TextBlock) -> np.ndarray:
    """Scripts that do without spaces, such as Chinese and Thai, have no word length to judge."""
    first_bytes = block.data & 0xC0 != 0x80
    chars, unspaced = block.sums(first_bytes), block.sums((block.data >= 0xE0) & first_bytes)
    mean = chars / np.maximum(block.n_words(), 1)
    return (mean < 2) | (mean > 40) & (2 * unspaced < chars)


def _stuttering(block: TextBlock) -> np.ndarray:
    words = block.word_hashes()
    again = np.zeros(len(words) + 1, np.int64)
    again[2:] = np.cumsum(words[1:] == words[:-1])
    return np.diff(again[block.words]) > 0.25 * block.n_words()


RULES = (
    Rule("symbol_heavy", _symbol_heavy),
    Rule("shouting", _shouting),
    Rule("few_letters", _few_letters),
    Rule("odd_word_length", _odd_word_length),
    Rule("stuttering", _stuttering),
)


def subset(block: TextBlock, rows: np.ndarray) -> TextBlock:
    lengths = np.diff(block.offsets)[rows]
    data = block.data[spread(block.offsets[rows], lengths)]
    return TextBlock(data, np.concatenate(([0], np.cumsum(lengths))))


def passes(block: TextBlock, candidates: np.ndarray, rules: Sequence[Rule]) -> np.ndarray:
    """Which candidates no rule rejects. A rejected text isn't shown to later rules."""
    alive = np.flatnonzero(candidates)
    left = block if len(alive) == len(block) else subset(block, alive)
    for rule in rules:
        if not len(alive):
            break
        good = ~rule.rejects(left)
        if not good.all():
            alive, left = alive[good], subset(left, np.flatnonzero(good))
    kept = np.zeros(len(block), bool)
    kept[alive] = True
    return kept


def order_rules(documents: DataFrame, rules: Sequence[Rule] = RULES, size: int = 1000, max_chars: int = 20_000) -> list[Rule]:
    """The rules by rejections per second, most first, on about `size` texts of the table."""
    short = documents.where(F.length("text") <= max_chars).select("doc_id", "text")
    # A hashed share, so that no task sends more than its part; the limit holds for repeated ids.
    texts = hashed_share(short, "doc_id", size).limit(2 * size)
    blocks = [block for _, block in text_blocks(pa.array([row["text"] for row in texts.collect()], pa.string()))]
    value = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = sum(int(rule.rejects(block).sum()) for block in blocks)
        value[rule.name] = rejected / (time.perf_counter() - began + 1e-9)
    return sorted(rules, key=lambda rule: -value[rule.name])


_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the base measures, whether a text failed on them, and whether it is kept."""
    fields = ",".join(f"{name}:long" for name in _COLUMNS)

    @F.arrow_udf(f"struct<{fields},base_failed:boolean,kept:boolean>")
    def judge_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in in_slices(batches):
            parts = []
            for _, block in text_blocks(texts):
                found = measures(block)
                n = found["n_words"]
                failed = (n < MIN_WORDS) | (100 * found["n_repeat_words"] > round(100 * MAX_REPEATED_SHARE) * n)
                columns = [*(found[name].astype(np.int64) for name in _COLUMNS), failed, passes(block, ~failed, rules)]
                parts.append(pa.StructArray.from_arrays([pa.array(x) for x in columns], [*_COLUMNS, "base_failed", "kept"]))
            kind = pa.struct([(name, pa.int64()) for name in _COLUMNS] + [("base_failed", pa.bool_()), ("kept", pa.bool_())])
            yield pa.concat_arrays([pa.array([], kind), *parts])

    judged = documents.withColumn("_judged", judge_texts("text"))
    names = [*_COLUMNS, "base_failed", "kept"]
    return judged.withColumns({name: F.col(f"_judged.{name}") for name in names}).drop("_judged")


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """The measures of every document, and whether the rules keep it."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return judge(documents, order_rules(documents)).drop("text")
