"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

from tablewise.llm.collocations import collocations

#: Made up for these tests: no words, repeated words, separators of all kinds, odd characters.
ODD = [None, "", " \t ", ".;:", "a a a a a a a a a a a a", "É é,B\x0bb\tC\x01 c!D", "one", "tail of it\r\ntail of it"]


def _expected(rows, min_count, covered, first):
    words, phrases = Counter(), {}
    for lang, text in rows:
        found = phrases.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            run = re.findall(r"[^ \t]+", piece)
            words[lang or "und"] += len(run)
            for size in (1, 2, 3):
                found.update(tuple(run[i : i + size]) for i in range(len(run) - size + 1))
    result = []
    for lang, found in phrases.items():
        often = {phrase: n for phrase, n in found.items() if len(phrase) > 1 and n >= min_count}
        scored = []
        for phrase, a in often.items():
            if len(phrase) == 2 and any(
                len(longer) == 3 and phrase in (longer[:2], longer[1:]) and 100 * n >= covered * a for longer, n in often.items()
            ):
                continue
            cuts = [(found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, left, right = min((10**6 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:first], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(result)


def _found(spark, rows, **options):
    documents = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    return sorted(map(tuple, collocations(documents, **options).collect()))


def _rows():
    """Random words, one very common pair, and a long passage that many texts share."""
    pick = random.Random(7)
    passage = " ".join(f"p{i}" for i in range(70))
    rows = []
    for number in range(300):
        words = [pick.choice("abcdefghij") + pick.choice(["", "x", "É"]) for _ in range(pick.randint(0, 60))]
        text = "".join(word + pick.choice([" ", " ", " ", "  ", ", ", "\n", " of the "]) for word in words)
        rows.append((pick.choice(["en", "en", "zh Hant%\n", None]), text + (passage if number % 7 == 0 else "")))
    return rows + [("en", text) for text in ODD] * 2


def test_phrases_equal_a_plain_count(spark):
    rows = _rows()
    for options in ({"min_count": 10, "covered": 50, "first": 2000}, {"min_count": 2, "covered": 90, "first": 15}):
        found = _found(spark, rows, **options)
        assert found == _expected(rows, **options) and len(found) > 20


def test_counts_go_on_over_batches(spark):
    """Runs of equal edges that end with a batch, and edges counted in many small parts."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "3")
    try:
        rows = _rows()[:80]
        assert _found(spark, rows, min_count=3, covered=50, first=50) == _expected(rows, 3, 50, 50)
    finally:
        spark.conf.set(name, before)


def test_large_counts_are_exact(spark):
    from pyspark.sql import functions as F

    from tablewise.llm.collocations import _score

    a, left, right = 10**12 + 7, 10**12 + 9, 10**12 + 11
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long").select(_score("a", F.col("l"), F.col("r")))
    assert row.first()[0] == 10**6 * a * a // (left * right)


def test_no_documents(spark):
    assert _found(spark, [], min_count=2) == []
    assert _found(spark, [("en", None), (None, "")], min_count=2) == []
