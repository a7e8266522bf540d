"""Spelling variants: words that differ by one letter, found in a trie of letter counts.

A word's vector says how many letters of each group it has. One letter more, less or another adds at
most one to one count and takes at most one from another. The trie has a level for each group and
a branch for each count. A word looks for its neighbours depth first: on the way down it may once
turn to a branch with one letter more and, after that, once to one with a letter less. Words at the
leaves that it reaches are then compared letter by letter. Looking from the shorter word, or from the
one with more of the first group that differs, finds every pair once.

The trie is spread over the cluster by its upper branches. Where a branch holds too many words for
one task, it is split at its next levels, however deep; words go to all branches they may turn to.

Words are runs of letters (A-Z, a-z and U+00C0 to U+00FF) with A-Z as a-z. To have misspellings of a
known kind, one letter is left out of about one in 97 different words of a document, picked by a
hash. Null and empty texts have no words; a null id counts as an empty one.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.words import spread
from tablewise.workspace import new_run_dir

RUN = re.compile("[a-zÀ-ÿ]+")
#: One in so many words of a document loses a letter.
SLIPS = 97
MIN_LETTERS, MIN_COUNT = 5, 3
#: A word's form has at least so many times its count.
MORE_OFTEN = 2
#: Different words that a task holds before it passes on their counts.
WORDS_AT_ONCE = 500_000
#: Levels of the trie, frequent letters first; the last four are for letters beyond a-z.
GROUPS = ("e", "a", "i", "n", "t", "r", "o", "s", "l", "h", "d", "u", "c", "m", "g", "p", "bv", "fw", "ky", "jqxz")
LEVELS = len(GROUPS) + 4
#: Levels by which a branch is split at once, and words (with those that look there) in one task.
STEP, BRANCH_WORDS = 3, 60_000
#: Words up to this length are compared as rows of a matrix.
SHORT = 32

_GROUP = len(GROUPS) + np.arange(256) % 4
for _number, _letters in enumerate(GROUPS):
    _GROUP[list(_letters.encode())] = _number


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of documents (id, text) and their counts."""
    total: Counter[str] = Counter()

    def flush() -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])
        total.clear()

    for batch in batches:
        for key, text in zip(batch.column("id"), batch.column("text")):
            start = zlib.crc32(f"{key.as_py() or ''}:".encode())
            # Lower-casing bytes changes A-Z only.
            runs = Counter(RUN.findall((text.as_py() or "").encode().lower().decode()))
            for run, n in runs.items():
                slip = zlib.crc32(run.encode(), start)
                if slip % SLIPS == 0:
                    at = slip % len(run)
                    run = run[:at] + run[at + 1 :]
                total[run] += n
            if len(total) > WORDS_AT_ONCE:
                yield from flush()
    yield from flush()


def count_words(documents: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Words (word, n) of documents (doc_id, text) that are long and frequent enough."""
    texts = documents.select(F.col("doc_id").cast("string").alias("id"), "text")
    counted = texts.mapInArrow(_words, "word string, n long").where(F.length("word") >= MIN_LETTERS)
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def letter_counts(words: list[str]) -> np.ndarray:
    """The vector of each word."""
    letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    row = np.repeat(np.arange(len(words)), [len(word) for word in words])
    counts = np.bincount(row * LEVELS + _GROUP[letters], minlength=len(words) * LEVELS)
    return np.minimum(counts, 60_000).reshape(-1, LEVELS)


def _turns(depth: int) -> np.ndarray:
    """All changes that a search may make to the first counts."""
    one = np.eye(depth, dtype=np.int64)
    both = [one[i] - one[j] for i in range(depth) for j in range(i + 1, depth)]
    return np.array([np.zeros(depth, np.int64), *one, *both])


def _descend(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[pa.RecordBatch]:
    """Rows (branch, home, word, n) moved on to the branches `STEP` levels below."""
    turns = _turns(depth)
    for batch in batches:
        for at in range(0, len(batch), 2000):
            part = batch.slice(at, 2000)
            home = part.column("home").to_numpy(zero_copy_only=False)
            counts = letter_counts(part.column("word").to_pylist())[:, :depth]
            reached = counts[:, None] + turns
            above = np.frombuffer(b"".join(part.column("branch").to_pylist()), "<u2").reshape(len(part), depth - STEP)
            fits = (reached >= 0).all(2) & (reached[:, :, : depth - STEP] == above[:, None]).all(2)
            fits[home, 1:] = False  # a word lives in the branch of its own counts
            row, turn = np.nonzero(fits)
            names = [counts.tobytes() for counts in reached[row, turn].astype("<u2")]
            moved = part.select(["home", "word", "n"]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), *moved.columns], ["branch", "home", "word", "n"])


def _differ_by_one(a: str, b: str) -> bool:
    """Whether one letter was inserted into the first word or replaced in it."""
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and a[at + (len(a) == len(b)) :] == b[at + 1 :]


def neighbours(words: list[str], homes: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (number of a word, number of a home) that the search from each word finds."""
    counts, leaves = letter_counts(words), letter_counts(homes)
    order = np.lexsort(leaves.T[::-1])
    leaves = leaves[order]
    # The branches of each level: the node above and the count.
    node, branches = np.zeros(len(homes), np.int64), []
    for level in range(LEVELS):
        found, node = np.unique(node << 16 | leaves[:, level], return_inverse=True)
        branches.append(found)
    first = np.searchsorted(node, np.arange(node[-1] + 2))
    length = np.array([len(word) for word in words]), np.array([len(homes[i]) for i in order])
    matrix = [np.array([word[:SHORT] for word in part], f"U{SHORT + 1}").view(np.uint32).reshape(-1, SHORT + 1)
              for part in (words, [homes[i] for i in order])]
    pairs = [np.zeros((2, 0), np.int64)]
    for begin in range(0, len(words), 5000):
        word = np.arange(begin, min(begin + 5000, len(words)))
        at, spent = np.zeros(len(word), np.int64), np.zeros(len(word), np.int64)
        for level, found in enumerate(branches):
            turning = spent < 2
            word = np.concatenate((word, word[turning]))
            change = np.concatenate((np.zeros(len(spent), np.int64), 1 - 2 * spent[turning]))
            count = counts[word, level] + change
            key = np.concatenate((at, at[turning])) << 16 | np.maximum(count, 0)
            spent = np.concatenate((spent, spent[turning] + 1))
            at = np.minimum(np.searchsorted(found, key), len(found) - 1)
            exists = (found[at] == key) & (count >= 0)
            word, at, spent = word[exists], at[exists], spent[exists]
        number = first[at + 1] - first[at]
        word, spent, home = np.repeat(word, number), np.repeat(spent, number), spread(first[at], number)
        # Letter by letter, in parts of bounded size.
        for some in np.array_split(np.arange(len(word)), len(word) // 200_000 + 1):
            a, b = word[some], home[some]
            size, other = length[0][a], length[1][b]
            left, right = matrix[0][a], matrix[1][b]
            differ = left != right
            place = np.where(differ.any(1), differ.argmax(1), SHORT + 1)[:, None]
            behind = np.arange(SHORT) >= place
            replaced = (size == other) & (differ.sum(1) == 1)
            inserted = (size + 1 == other) & ~((left[:, :-1] != right[:, 1:]) & behind).any(1)
            near = replaced | inserted
            for i in np.flatnonzero(np.maximum(size, other) > SHORT):
                near[i] = size[i] <= other[i] <= size[i] + 1 and _differ_by_one(words[a[i]], homes[order[b[i]]])
            for i in np.flatnonzero(near & (spent[some] == 0)):  # equal vectors see each other
                near[i] = words[a[i]] < homes[order[b[i]]]
            pairs.append(np.stack((a[near], order[b[near]])))
    return tuple(np.concatenate(pairs, 1))


def _search(rows: pa.Table) -> pa.Table:
    """For the words of a branch and those that look there: number of near words and the best one."""
    words, n = rows.column("word").to_pylist(), rows.column("n").to_numpy()
    home = rows.column("home").to_numpy()
    guests, homes = np.flatnonzero(~home), np.flatnonzero(home)
    a = b = np.zeros(0, np.int64)
    if len(guests) and len(homes):
        a, b = neighbours([words[i] for i in guests], [words[i] for i in homes])
    word, near = np.concatenate((guests[a], homes[b])), np.concatenate((homes[b], guests[a]))
    rank = np.empty(len(words), np.int64)
    rank[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    order = np.lexsort((rank[near], -n[near], word))
    word, near = word[order], near[order]
    first = np.flatnonzero(np.diff(word, prepend=-1))
    names = rows.column("word").combine_chunks()
    return pa.table({
        "word": names.take(pa.array(word[first])), "n_near": np.diff(np.append(first, len(word))),
        "form_n": n[near[first]], "form": names.take(pa.array(near[first])),
    })


def near_words(words: DataFrame, folder: str, branch_words: int = BRANCH_WORDS) -> DataFrame:
    """For words (word, n) with near ones: their number, and the most frequent one with its count."""
    spark, schema = words.sparkSession, "branch binary, home boolean, word string, n long"
    rows = words.select(F.lit(b"").alias("branch"), F.explode(F.array(F.lit(True), F.lit(False))).alias("home"), "word", "n")
    ready = []
    for depth in range(STEP, LEVELS + 1, STEP):
        below = rows.mapInArrow(lambda batches, depth=depth: _descend(batches, depth), schema)
        below.write.parquet(f"{folder}/level-{depth}")
        below = spark.read.schema(schema).parquet(f"{folder}/level-{depth}")
        sizes = below.groupBy("branch").agg(F.count("*").alias("rows"), F.count_if("home").alias("homes"))
        sizes.where(F.col("homes") > 0).select("branch", (F.col("rows") > branch_words).alias("large")).write.parquet(f"{folder}/sizes-{depth}")
        sizes = spark.read.schema("branch binary, large boolean").parquet(f"{folder}/sizes-{depth}")
        large = sizes.where("large")
        if depth == LEVELS or large.isEmpty():
            ready.append(below.join(sizes, "branch", "left_semi"))
            break
        ready.append(below.join(sizes.where(~F.col("large")), "branch", "left_semi"))
        rows = below.join(large, "branch", "left_semi")
    all_rows = ready[0]
    for more in ready[1:]:
        all_rows = all_rows.unionByName(more)
    found = all_rows.groupBy("branch").applyInArrow(_search, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", (-F.col("best.n")).alias("form_n"), F.col("best.form").alias("form")
    )


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """The last form that each word (word, form) leads to. Forms are ever more frequent, so all end."""
    spark, number = forms.sparkSession, 0
    forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")).write.parquet(f"{folder}/roots-0")
    found = spark.read.parquet(f"{folder}/roots-0")
    while not found.where("moved").isEmpty():
        number += 1
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = found.select("word", "root").join(further, "root", "left")
        moved.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).write.parquet(
            f"{folder}/roots-{number}"
        )
        found = spark.read.parquet(f"{folder}/roots-{number}")
    return found.select("word", "root")


def spelling_variants(documents: DataFrame, min_count: int = MIN_COUNT, branch_words: int = BRANCH_WORDS) -> DataFrame:
    """Each word of documents (doc_id, text) with the frequent word that it may be a variant of
    (`form`), the last one that forms lead to (`root`), and the number of near words."""
    spark, folder = documents.sparkSession, new_run_dir(documents.sparkSession, "spelling")
    count_words(documents, min_count).write.parquet(f"{folder}/words")
    words = spark.read.schema("word string, n long").parquet(f"{folder}/words")
    near_words(words, folder, branch_words).write.parquet(f"{folder}/near")
    near = spark.read.schema("word string, n_near long, form_n long, form string").parquet(f"{folder}/near")
    often = F.col("form_n") >= MORE_OFTEN * F.col("n")
    found = words.join(near, "word", "left").withColumns(
        {"form": F.when(often, F.col("form")), "form_n": F.when(often, F.col("form_n"))}
    )
    roots = _roots(found.where(F.col("form").isNotNull()), folder)
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"
    )


def document_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_variants(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
