"""Corpus operators against brute force on small rows built here, odd ones included."""

from __future__ import annotations

import hashlib
import random
import re
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

import corpus_pipeline
from tablewise.llm import chat_format, contamination, language, near_duplicates, pieces, quality_model, quality_rules
from tablewise.llm import secrets, shards
from tablewise.llm.grouping import components
from tablewise.llm.main_text import main_text
from tablewise.llm.rows import only_once
from tablewise.llm.words import text_blocks

#: Made up for these tests: no words, one word, ties, repeated lines, odd white space, long runs.
ODD = [None, "", " \n\t", "a", "same same same same same same", "x\x0by\x1cz é", "a b\n\na b\n a b", "w " * 3000, "−" * 500]


def _texts(n: int, seed: int = 1) -> list[str]:
    pick = random.Random(seed)
    words = ["".join(pick.choice("abcdefgh") for _ in range(pick.randint(1, 7))) for _ in range(400)]
    return [" ".join(pick.choice(words) for _ in range(pick.randint(1, 80))) for _ in range(n)]


def _documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def _shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def _groups(texts) -> dict[int, int]:
    sets, group = [_shingles(text) for text in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return dict(enumerate(group))


@pytest.mark.parametrize("block_shingles", [1_000_000, 300])
def test_near_duplicates_are_all_found(spark, block_shingles):
    """Chains of small edits, so that a group's ends are far apart; small blocks split the groups."""
    pick, texts = random.Random(4), _texts(12, 3)
    for start in range(3):
        words = (" ".join(_texts(4, 50 + start))).split()
        for _ in range(25):
            words = list(words)
            words[pick.randrange(len(words))] = f"n{pick.randrange(10**6)}"
            texts.append(" ".join(words))
    texts += [*ODD, texts[0].upper(), texts[0]]
    found = near_duplicates.group_near_duplicates(_documents(spark, texts), block_shingles).collect()
    assert {row.doc_id: row.component_id for row in found} == _groups(texts)
    assert all(row.kept == (row.doc_id == row.component_id) for row in found)
    assert {row.doc_id: row.n_shingles for row in found} == {i: len(_shingles(text)) for i, text in enumerate(texts)}


def test_pipeline_keeps_one_of_texts_that_share_four_fifths(spark):
    """Of 100 words, changing the last 9 leaves 87 shingles of 105 in all (82.9 %)."""
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join(words), " ".join([*words[:91], *(f"n{i}" for i in range(9))])]
    kept = corpus_pipeline.keep_one_of_each_group(spark, _documents(spark, texts), "")
    assert [r.doc_id for r in kept.collect()] == [0]
    assert {r.component_id for r in near_duplicates.group_near_duplicates(_documents(spark, texts)).collect()} == {0, 1}


def test_pipeline_keeps_one_of_copies_without_ids_or_with_the_same(spark):
    first, second = [f"w{i}" for i in range(100)], [f"v{i}" for i in range(100)]
    rows = [(None, " ".join([*first[:99], f"n{i}"])) for i in range(3)]
    rows += [(5, " ".join([*second[:99], f"n{i}"])) for i in range(3)] + [(None, " ".join(second)), (None, ""), (7, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text[:2]) for r in corpus_pipeline.keep_one_of_each_group(spark, documents, "").collect()]
    assert sorted(kept, key=str) == [(5, "v0"), (7, ""), (None, ""), (None, "w0")]


@pytest.mark.parametrize("limit", [30, 50, 80, 85, 100])
def test_bands_suit_the_limit(limit):
    bands, slots = near_duplicates.band_shape(limit)
    assert (1 - (limit / 100) ** slots) ** bands <= 5e-5 and bands * slots <= 255


def test_near_duplicates_of_no_documents(spark):
    assert near_duplicates.group_near_duplicates(_documents(spark, []).limit(0)).count() == 0


def test_components_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7), (7, 3)]
    found = {r.item: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90}


def test_whole_rows_stay_once(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (None, "a")], "doc_id long, text string")
    keys = rows.selectExpr("xxhash64(doc_id, text) as doc")
    assert only_once(rows, keys).count() == 3


def test_pieces_equal_the_library():
    model = pieces.read_model(pieces.model_path())
    library, own = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.PieceCodec(model)
    pick = random.Random(2)
    texts = [text or "" for text in ODD] + _texts(200)
    texts += ["".join(pick.choice("ab  the\n\t▁é漢🎉<s>0") for _ in range(pick.randint(0, 90))) for _ in range(2000)]
    ids = own.encode_column(pa.array([*texts, None]))
    assert ids.to_pylist() == [*library.encode(texts), []]
    assert own.decode_column(ids).to_pylist() == [*map(library.decode, library.encode(texts)), ""]


def test_pieces_of_a_very_long_word_equal_the_library():
    model = pieces.read_model(pieces.model_path())
    pick = random.Random(6)
    word = "".join(pick.choice("abcdefghijklmnopqrstuvwxyzABCDEF0123456789+/") for _ in range(70_000))
    expected = sentencepiece.SentencePieceProcessor(model_proto=model).encode(f"before {word} after")
    assert pieces.PieceCodec(model).encode_column(pa.array([f"before {word} after"])).to_pylist() == [expected]


def test_decoding_takes_little_more_memory_than_the_text():
    codec = pieces.codec(pieces.read_model(pieces.model_path()))
    texts = [" ".join(_texts(40, seed)) for seed in range(20)] * 20
    ids = codec.encode_column(pa.array(texts))
    tracemalloc.start()
    try:
        decoded = codec.decode_column(ids)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert decoded.to_pylist() == texts
    # Sizes and ends take 16 bytes an id; the rest must not grow with a multiple of the text.
    assert peak < 24 * len(ids.values) + 2 * decoded.nbytes + 8_000_000


@pytest.mark.parametrize("size", [1, 2, 3, 1000, 4097])
def test_training_order_is_one_to_one(size):
    order = shards.permute(np.arange(size), size, key=3)
    assert sorted(order) == list(range(size))


def test_shards_hold_every_document(spark, tmp_path):
    texts = [*_texts(300), *ODD]
    _documents(spark, texts).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = shards.document_shards(spark, str(tmp_path)).collect()
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.model_path())
    assert {r.doc_id: r.n_tokens for r in found} == {i: len(library.encode(text or "")) for i, text in enumerate(texts)}
    assert sorted(r.slot for r in found) == list(range(len(texts)))


def test_slots_and_ids_need_one_python_worker_per_task(spark, capsys):
    documents = _documents(spark, _texts(20)).withColumnRenamed("doc_id", "place")
    found = shards.slots_and_ids(documents, 20, 0, pieces.read_model(pieces.model_path()))
    assert sorted(row.slot for row in found.collect()) == list(range(20))
    capsys.readouterr()
    found.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_shard_checksums_depend_on_a_documents_ids_alone(monkeypatch):
    monkeypatch.setattr(shards, "STEP_IDS", 8)
    documents = [[5, 7], [7, 5], [], [5, 7], [9] * 20, [5, 7]]
    ids = np.array([i for document in documents for i in [*document, shards.END_ID]], np.uint16)
    ends = np.flatnonzero(ids == shards.END_ID)
    a, b, none, *rest = shards.checksums(ids, np.concatenate(([0], ends[:-1] + 1)), ends)
    assert none == 0 and a == rest[0] == rest[2] and len({a, b, none, rest[1]}) == 4


def test_benchmark_passages_are_found(spark):
    item = "The quick, brown fox jumps over 13 lazy dogs and then it sleeps for a while"
    words = item.split()
    benchmark = [(1, item), (2, "short item"), (3, None), (4, "!!")]
    texts = [f"before {item.upper()} after", " ".join(words[1:14]), " ".join(words[:12]), "a SHORT-item here", *ODD]
    found = contamination.find_contamination(
        _documents(spark, texts), spark.createDataFrame(benchmark, "item_id long, text string")
    )
    rows = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in found.collect()}
    assert rows[0] == (18, 16, ["1"], True) and rows[1] == (13, 13, ["1"], True)
    assert rows[2] == (12, 0, [], False) and rows[3] == (4, 2, ["2"], True)
    assert len(rows) == len(texts) and all(rows[i][1] == 0 for i in range(4, len(texts)))


def test_rule_measures_equal_a_plain_count():
    texts = [*ODD, *_texts(50), "one two three four five\n" * 3]
    for first, block in text_blocks(pa.array(texts)):
        found = quality_rules.measures(block)
        for i in range(len(block)):
            text = texts[first + i] or ""
            words = re.findall(r"[^\x20\x09-\x0D]+", text)
            runs = [tuple(words[j : j + 5]) for j in range(len(words) - 4)]
            again = {j + k for j, run in enumerate(runs) if runs.count(run) > 1 for k in range(5)} if len(runs) < 99 else None
            lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
            assert found["n_words"][i] == len(words) and found["word_chars"][i] == sum(map(len, words))
            assert found["n_dup_lines"][i] == len(lines) - len(set(lines))
            assert again is None or found["n_repeat_words"][i] == len(again)


def test_rule_order_does_not_change_the_verdict():
    texts = ["good words in a row that say something", "A&& B## C** D$$", "LOUD!! VERY!! LOUD!!", "la la la la la la"]
    for _, block in text_blocks(pa.array(texts)):
        for rules in (quality_rules.RULES, quality_rules.RULES[::-1]):
            assert quality_rules.passes(block, np.ones(len(block), bool), rules).tolist() == [True, False, False, False]


def test_models_reach_their_held_out_accuracy(spark, sf_mid):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf_mid}/labels.parquet").collect()}
    found = [r for r in quality_model.document_quality(spark, sf_mid).collect() if r.held_out and r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id] for r in found) >= 0.95 * len(found) > 0
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf_mid}/documents.parquet").collect()}
    found = [r for r in language.document_languages(spark, sf_mid).collect() if r.held_out]
    assert sum(r.lang_pred == truth[r.doc_id] for r in found) >= 0.97 * len(found) > 0


def test_languages_of_only_long_or_short_texts_are_learned(spark):
    short = {"aa": "abcdefgh", "bb": "ijklmnop", "cc": "qrstuvwx"}
    pick = random.Random(8)
    rows = []
    for lang, letters in short.items():
        for _ in range(12):
            words = ["".join(pick.choice(letters) for _ in range(5)) for _ in range({"aa": 40, "bb": 2000, "cc": 2}[lang])]
            rows.append((len(rows), " ".join(words), lang))
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify(documents, language.train(documents)).collect()
    assert all(r.lang_pred == r.lang for r in found)


def test_models_without_anything_to_learn_from(spark):
    documents = _documents(spark, ODD).selectExpr("*", "cast(null as string) lang")
    assert {(r.lang_pred, r.score) for r in language.identify(documents, language.train(documents)).collect()} == {("und", 0)}
    assert {r.s for r in documents.select(quality_model.quality_score("text", None).alias("s")).collect()} == {0.5}
    assert secrets.train(documents) is None


def test_secret_patterns_and_masks(spark):
    """All secrets here are made up."""
    texts = ['é password = "hunter2hunter2" x', "token: short", f"AKIA{'Z' * 14} {'0a' * 16}", None]
    found = _documents(spark, texts).withColumn("spans", secrets.secret_spans("text", None))
    rows = found.withColumn("masked", secrets.redact(found["text"], found["spans"])).orderBy("doc_id").collect()
    assert [[tuple(span) for span in row.spans] for row in rows] == [[(2, 0, 28)], [], [(0, 1, 18), (19, 2, 51)], []]
    assert [row.masked for row in rows] == ['é [SECRET]" x', "token: short", "[SECRET] [SECRET]", None]


def test_secrets_are_counted_by_kind(spark, tmp_path):
    """All secrets here are made up. Kinds come in other orders than in the list of kinds, and repeat."""
    key, digest, value = f"AKIA{'Z' * 14}", "0a" * 16, "token=hunter2hunter2"
    texts = [f"{key} {key} {digest}", f"{digest} {value} {value} {value}", f"{digest} {key}", None, ""]
    _documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = secrets.document_secrets(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r.n_assign, r.n_access, r.n_hex) for r in rows] == [(0, 2, 1), (3, 0, 1), (0, 1, 1), (0, 0, 0), (0, 0, 0)]
    assert rows[2].base_sha256 == hashlib.sha256(b"hex:0:32,access:33:51").hexdigest()


def test_short_runs_are_candidates():
    """Made-up values behind names that the patterns don't know."""
    data = np.frombuffer(b"pwd: x7Kq92Lm auth=Zk82mPq0 short", np.uint8)
    _, starts, ends = secrets.candidates(data, np.array([0, len(data)]))
    assert [bytes(data[a:b]) for a, b in zip(starts, ends)] == [b"x7Kq92Lm", b"Zk82mPq0"]


def test_short_and_rare_secrets_are_learned(spark):
    """All secrets here are made up. Three of 12,000 texts have one that the patterns find."""
    pick = random.Random(12)
    parts = "an ter ing lo mi sta pas phra se ver que ous che ble wor dy fu jo kin gha xi zo pre ssi".split()
    words = ["".join(pick.choice(parts) for _ in range(pick.randint(1, 5))) for _ in range(900)]
    texts = [" ".join(pick.choice(words) for _ in range(12)) for _ in range(12_000)]
    for i in (5000, 7000, 9000):
        texts[i] += f' token = "{hashlib.sha1(str(i).encode()).hexdigest()}"'
    model = secrets.train(_documents(spark, texts))
    hidden = ["pwd: x7Kq92Lm4 end", "auth=Zk82mPq0aa77 end", "passphrase 9f3ac17b20 end", "7QX2K9ZP41"]
    found = _documents(spark, [*hidden, *texts[:2000]]).select("doc_id", secrets.secret_spans("text", model).alias("spans"))
    spans = {r.doc_id: [tuple(span) for span in r.spans] for r in found.collect()}
    assert [spans[i] for i in range(4)] == [[(5, 3, 14)], [(5, 3, 17)], [(11, 3, 21)], [(0, 3, 10)]]
    assert sum(map(len, spans.values())) < 4 + 20


def test_threshold_keeps_the_recall():
    """Windows that no network can tell apart: the threshold still lets 98 % of the secrets through."""
    draw = np.random.default_rng(3)
    chars = draw.integers(97, 123, (900, secrets.WIDTH)).astype(np.uint8)
    labels = (np.arange(900) % 30 == 0).astype(int)
    model = secrets.fit(chars, labels, steps=60)
    fresh = secrets.variants(chars[labels > 0], 1000, draw)
    fresh[:, : secrets.BEFORE] = 32
    assert (model.probability(fresh) >= model.threshold).mean() >= 0.95


def test_chats_are_read_back(spark):
    """Made-up turns, some with the template's own marks in their text."""
    marks = r"</s>[INST] <s>user<r><\s> <t> [\\/INST]"
    turns = [(1, 0, "user", marks), (1, 1, "assistant", marks), (1, 2, "assistant", "b"), (1, 2, "assistant", "b")]
    turns += [(2, None, None, None), (2, 1, "tool", "")]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in chat_format.chat_digests(frame).collect()}
    digest = hashlib.sha256(f"user\n{marks}\nassistant\n{marks}\nassistant\nb\nassistant\nb\n".encode()).hexdigest()
    assert (found[1].n_turns, found[1].turns_sha256, found[1].loss_chars) == (4, digest, len(marks) + 2)
    assert found[1].loss_sha256 == hashlib.sha256(f"{marks}bb".encode()).hexdigest()
    assert (found[2].n_turns, found[2].loss_chars) == (2, 0)


def test_main_text():
    story = "A long story about many things that goes on for a while. " * 3
    page = f'<nav>Home</nav><article><h1>Title</h1><p>{story}<p>Yes &amp; <b>n</b>o.<div class="comments">Bad!</div></article>'
    assert main_text(page) == f"Title {story.strip()} Yes & no."
    assert main_text(f'<div><a href=x>Menu</a></div><p>{story}</p><p>End.</p><p><a href=y>About</a></p>') == f"{story.strip()} End."
    assert [main_text(page) for page in (None, "", "<p>Short.</p>", "<script>var a='<p>'</script>")] == ["", "", "Short.", ""]


def test_main_text_of_ordinary_markup():
    """End tags left out, empty elements, formulas, and short text at the borders."""
    story = ("A long story about many things that goes on for a while. " * 3).strip()
    for page, text in [
        (f'<p class="advert">Buy now<p>{story}', story),
        (f'<ul><li class="menu">Home<li class="menu">About</ul><article><p>{story}</article>', story),
        (f'<ul><li class="menu">Home<li>About</ul><article><p>{story}</article>', story),
        (f'<table><tr><td class="sidebar">Links<td><p>{story}</table>', story),
        (f"<p>{story}<svg/> And on.</p><p>More.</p>", f"{story} And on. More."),
        (f"<p>{story} With <math><mi>x</mi><mo>=</mo><mn>1</mn></math> in it.", f"{story} With x=1 in it."),
        (f"<p>{story} foo<img src=x>bar, <acronym>NATO</acronym>s", f"{story} foobar, NATOs"),
        (f"<div><h1>Title</h1><p>By me</p><ul><li><a href=x>a</a><li><a href=x>b</a><li><a href=x>c</a></ul><p>{story}</div>", f"Title By me {story}"),
        (f"<div><p>{story}</p><p><a href=x>One</a></p><p><a href=x>Two</a></p><p><a href=x>Three</a></p><p>The end.</p></div>",
         f"{story} One Two Three The end."),
        (f'<p>{story} <span class="ad">Buy <span>now</span></span>yes</p>', f"{story} yes"),
        (f"<p>{story}</p><!-- never closed <p>no</p>", story),
        (f"<p>{story}</p><!-- never closed", story),
    ]:
        assert main_text(page) == text, page


def test_main_text_of_broken_markup_takes_linear_time():
    for part in ("<a ", "<!", "<b><p>", "</div>", "<li><ul>", "<a \"'", "<!--", "<div class=ad>"):
        began = time.perf_counter()
        main_text(part * (1_000_000 // len(part)))
        main_text(part * (1_000_000 // len(part)) + ">")
        assert time.perf_counter() - began < 10, part


def test_main_text_beside_marked_teasers():
    story = "A long story about many things that goes on for a while. " * 12
    for teaser in ("Read more.", "A few words on another story, enough to look like text of its own to a reader in a hurry."):
        cards = f"<article><h3><a href=x>Other</a></h3><p>{teaser}</p></article>" * 3
        for page in (f"<div><p>{story}</p><p>End.</p></div>{cards}", f"{cards}<div><p>{story}</p><p>End.</p></div>"):
            assert main_text(page) == f"{story.strip()} End."
    page = f"<p>About this site.</p><article><p>{story}</p><p><a href=x>Source</a></p><p>End.</p></article><p>Bye.</p>"
    assert main_text(page) == f"{story.strip()} Source End."
    assert main_text("<article><a href=x>Only a link</a></article>") == "Only a link"
