"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from tablewise.llm.spelling import neighbours, spelling_variants

#: Made up for these tests: no words, other scripts, a long run, signs between accented letters.
ODD = [None, "", "123 -- 漢字 Ж", "ab" * 40_000, "Ünder×ünder÷ÜNDER", "'Twas"]


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(rows, min_count):
    counts = Counter()
    for key, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{key}:{run}".encode())
            if h % 97 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            counts[run] += 1
    words = {word: n for word, n in counts.items() if len(word) >= 5 and n >= min_count}
    near = {word: [other for other in words if _near(word, other)] for word in words}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-words[x], x), default=None)
        forms[word] = best if best and words[best] >= 2 * words[word] else None
    result = {}
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        result[word] = (form, root, words[word], len(near[word]), words[form] if form else None)
    return result


def _rows():
    """Frequent words with rarer variants of them, some of these with variants of their own."""
    pick = random.Random(5)
    letters = "abcdeé"
    known = ["".join(pick.choice(letters) for _ in range(pick.randint(5, 9))) for _ in range(40)]
    known += ["x" * 60 + "abc" * 5, "x" * 60 + "abc" * 4 + "abd"]
    texts = []
    for number in range(400):
        words = []
        for _ in range(pick.randint(0, 30)):
            word = known[min(pick.randrange(42), pick.randrange(42))]
            for _ in range(pick.choice([0, 0, 0, 1, 2])):
                at = pick.randrange(len(word))
                word = word[:at] + pick.choice(["", pick.choice(letters), word[at] + pick.choice(letters)]) + word[at + 1 :]
            words.append(word.upper() if pick.random() < 0.1 and "é" not in word else word)
        texts.append(" ".join(words))
    return list(enumerate(texts + ODD + texts[:9]))


@pytest.mark.parametrize("branch_words", [60_000, 30])
def test_variants_equal_a_comparison_of_all_words(spark, branch_words):
    rows = _rows()
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r[0]: tuple(r[1:]) for r in spelling_variants(documents, 2, branch_words).collect()}
    expected = _expected(rows, 2)
    assert found == expected
    assert any(root != form for form, root, *_ in expected.values() if form)


def test_each_pair_is_found_once():
    pick = random.Random(2)
    words = sorted({"".join(pick.choice("abzé") for _ in range(pick.choice([3, 4, 5, 31, 32, 33, 34]))) for _ in range(600)})
    words += [words[-1] + "a", words[-1] + "b", words[-1][1:]]
    words = sorted(set(words))
    pairs = sorted(tuple(sorted((int(a), int(b)))) for a, b in zip(*neighbours(words, words)))
    assert pairs == [(i, j) for i in range(len(words)) for j in range(i + 1, len(words)) if _near(words[i], words[j])]


def test_no_documents(spark):
    assert spelling_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert spelling_variants(spark.createDataFrame([(None, None), (1, "")], "doc_id long, text string")).count() == 0
