"""Phrases of two and three words that belong together, by a weighted de Bruijn graph.

Texts are cut into pieces at punctuation and line ends. The graph of a language has a node for
every pair of neighbouring words and an edge for every three, from the first pair to the second.

1. Edges are counted in all texts. A piece also gives an edge for its last two words and one for
   its last word, which lead nowhere: they are the corrections for its end.
2. All shorter counts come from the flow: a pair is as frequent as all edges that leave it, a word
   as all pairs that it begins. So only edges cross the network.
3. A node that all of its flow enters by one edge and leaves by one edge is no branch. Edges joined
   by such nodes are compacted to a path, which has one count. Pairs inside a path never stand on
   their own, as the path's phrases of three words hold all their occurrences.
4. Phrases are scored at their weakest cut: count squared over the product of the parts' counts.

Null and empty texts have no words; a null language is `und`. Repeated rows count again.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.llm.words import split_column, spread
from tablewise.workspace import new_run_dir

#: Phrases rarer than this are no candidates.
MIN_COUNT = 10
#: A phrase is dropped if one longer candidate holds this percentage of its occurrences.
COVERED = 50
FIRST = 2000
SCALE = 1_000_000
#: Edges of a task that are counted together before they cross the network.
EDGES_AT_ONCE = 2_000_000

#: What a byte counts as: A-Z as a-z, the ends of pieces as line feeds and tabs as spaces.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[list(b".,;:!?\n\x0b\x0c\r")] = 10
_PLAIN[9] = 32


def edges(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """From each word of some texts: it and the next two in its piece, or fewer at the end of one."""
    data = _PLAIN[data]
    inside = (data != 32) & (data != 10)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (~np.roll(inside, 1) | edge[:-1]))
    sizes = np.flatnonzero(inside & (~np.roll(inside, -1) | edge[1:])) + 1 - starts
    piece = np.cumsum((data == 10) | edge[:-1])[starts]
    # All words in a row, each with one space behind it.
    places = np.cumsum(sizes + 1) - sizes - 1
    words = np.full(int((sizes + 1).sum()), 32, np.uint8)
    words[spread(places, sizes)] = data[spread(starts, sizes)]
    last = np.arange(len(starts))
    for step in (1, 2):
        last[:-step] += piece[:-step] == piece[step:]
    lengths = places[last] + sizes[last] - places
    ends = np.concatenate(([0], np.cumsum(lengths)))
    buffers = [None, pa.py_buffer(ends), pa.py_buffer(words[spread(places, lengths)])]
    return pa.Array.from_buffers(pa.large_string(), len(starts), buffers)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges (key, n) of documents (lang, text), each once per so many edges of a task.

    A key is the language, encoded as in addresses, a line feed and the words.
    """
    found: dict[str, list[pa.Array]] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        for lang, parts in found.items():
            counts = pa.chunked_array(parts, pa.large_string()).value_counts()
            for at in range(0, len(counts), 100_000):
                phrases, numbers = (counts.slice(at, 100_000).field(i) for i in (0, 1))
                keys = pc.binary_join_element_wise(quote(lang), phrases.cast(pa.string()), "\n")
                yield pa.RecordBatch.from_arrays([keys, numbers], ["key", "n"])
        found.clear()
        pa.default_memory_pool().release_unused()

    waiting = 0
    for batch in batches:
        langs = batch.column("lang")
        for lang in langs.unique():
            texts = batch.column("text").filter(pc.equal(langs, lang))
            for _, data, offsets in split_column(texts):
                found.setdefault(lang.as_py(), []).append(edges(data, offsets))
                waiting += len(found[lang.as_py()][-1])
                if waiting >= EDGES_AT_ONCE:
                    yield from flush()
                    waiting = 0
    yield from flush()


def _first_words(phrase: Column | str, number: int) -> Column:
    return F.substring_index(phrase, " ", number)


def _flows(batches: Iterator[pa.RecordBatch], min_count: int) -> Iterator[pa.RecordBatch]:
    """Counts (size, key, n) from sorted edges (node, key, n): frequent edges and nodes, and for the
    words every node's flow under its own key."""
    # The last run of a batch may go on in the next one.
    nothing = pa.array([], pa.string()), np.zeros(0, np.int64)
    open_runs = {"key": nothing, "node": nothing}

    def rows(name: str, keys: pa.Array, sums: np.ndarray) -> Iterator[pa.RecordBatch]:
        often = pa.array(sums >= min_count)
        parts = [(3 if name == "key" else 2, keys.filter(often), sums[sums >= min_count])]
        if name == "node":
            parts.append((1, keys, sums))
        for size, phrases, numbers in parts:
            columns = [pa.array(np.full(len(phrases), size, np.int32)), phrases, pa.array(numbers)]
            yield pa.RecordBatch.from_arrays(columns, ["size", "key", "n"])

    for batch in batches:
        for name, (last, rest) in open_runs.items():
            keys = pa.concat_arrays([last, batch.column(name)])
            if len(keys):
                runs = pc.run_end_encode(keys)
                ends = runs.run_ends.to_numpy()
                sums = np.add.reduceat(np.concatenate((rest, batch.column("n").to_numpy())), np.concatenate(([0], ends[:-1])))
                open_runs[name] = runs.values[-1:], sums[-1:]
                yield from rows(name, runs.values[:-1], sums[:-1])
    for name, (last, rest) in open_runs.items():
        yield from rows(name, last, rest)


def write_counts(documents: DataFrame, min_count: int, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Counts (lang, phrase, n) of all words, and of pairs and triples from `min_count` on."""
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counted = texts.mapInArrow(_counted, "key string, n long")
    # The edges of a node meet in one partition and follow one another. Each task sends an edge
    # once, so a node has at most as many rows there as different edges in each task.
    node = _first_words("key", 2)
    dealt = counted.repartition(node).withColumn("node", node).withColumn("place", F.xxhash64("node"))
    ordered = dealt.sortWithinPartitions("place", "node", "key").select("node", "key", "n")
    found = ordered.mapInArrow(lambda batches: _flows(batches, min_count), "size int, key string, n long")
    key = F.when(F.col("size") == 1, _first_words("key", 1)).otherwise(F.col("key")).alias("key")
    counts = found.groupBy("size", key).agg(F.sum("n").alias("n"))
    lang, phrase = (F.substring_index("key", "\n", side) for side in (1, -1))
    counts.select("size", F.url_decode(lang).alias("lang"), phrase.alias("phrase"), "n").write.partitionBy("size").parquet(
        f"{folder}/counts"
    )
    counts = documents.sparkSession.read.schema("lang string, phrase string, n long, size int").parquet(f"{folder}/counts")
    # Edges that end a piece have fewer words than their level.
    whole = counts.where(F.size(F.split("phrase", " ")) == F.col("size"))
    words, pairs, triples = (whole.where(F.col("size") == size).drop("size") for size in (1, 2, 3))
    return words, pairs, triples


def paths(triples: DataFrame, pairs: DataFrame, folder: str) -> DataFrame:
    """Edges joined by nodes without a branch: paths (lang, words, n, and the flow of both ends).

    `triples` and `pairs` are phrases with their counts. The first edge of a path is found by
    doubling steps, so that long paths take few rounds. No path is a ring, as texts begin somewhere.
    """
    spark = triples.sparkSession
    head, tail = _first_words("phrase", 2), F.substring_index("phrase", " ", -2)
    enters = triples.select("lang", tail.alias("node"), "n", F.col("phrase").alias("before"))
    leaves = triples.select("lang", head.alias("node"), "n", F.col("phrase").alias("phrase"))
    flows = pairs.select("lang", F.col("phrase").alias("node"), "n")
    # An edge with the node's own count leaves nothing for others.
    steps = flows.join(enters, ["lang", "node", "n"]).join(leaves, ["lang", "node", "n"])
    steps = steps.select("lang", "phrase", F.col("before").alias("first"), F.lit(1).alias("distance"))
    steps.write.parquet(f"{folder}/steps-0")
    found, number = spark.read.parquet(f"{folder}/steps-0"), 0
    while True:
        number += 1
        further = found.select("lang", F.col("phrase").alias("first"), F.col("first").alias("next"), F.col("distance").alias("more"))
        moved = found.join(further, ["lang", "first"], "left")
        moved.select(
            "lang", "phrase", F.coalesce("next", "first").alias("first"),
            (F.col("distance") + F.coalesce("more", F.lit(0))).alias("distance"), F.col("next").isNotNull().alias("moved"),
        ).write.parquet(f"{folder}/steps-{number}")
        found = spark.read.parquet(f"{folder}/steps-{number}")
        if found.where("moved").isEmpty():
            break
    last = F.substring_index("phrase", " ", -1)
    joined = triples.join(found.select("lang", "phrase", "first", "distance"), ["lang", "phrase"], "left")
    joined = joined.select("lang", F.coalesce("first", "phrase").alias("first"), F.coalesce("distance", F.lit(0)).alias("at"), last.alias("word"), "n")
    # A path is no longer than the longest piece of a text.
    rows = joined.groupBy("lang", "first", "n").agg(F.sort_array(F.collect_list(F.struct("at", "word")))["word"].alias("rest"))
    words = F.concat(F.slice(F.split("first", " "), 1, 2), "rest")
    rows = rows.select("lang", words.alias("words"), "n")
    for name, pair in (("first_flow", F.slice("words", 1, 2)), ("last_flow", F.slice("words", -2, 2))):
        flow = flows.select("lang", "node", F.col("n").alias(name))
        rows = rows.withColumn("node", F.concat_ws(" ", pair)).join(flow, ["lang", "node"]).drop("node")
    return rows


def _score(n: str, left: Column, right: Column) -> Column:
    """Exact, as the products may pass 64 bits."""
    wide = [x.cast("decimal(18,0)") for x in (F.col(n), left, right)]
    return F.call_function("div", wide[0] * wide[0] * F.lit(SCALE).cast("decimal(7,0)"), wide[1] * wide[2])


def best_of_each(scored: DataFrame, first: int) -> DataFrame:
    """The `first` rows of each language by score, count and phrase, with their rank.

    Rows are counted by rough levels of this order, so that only those near the top are ranked.
    """
    certain = F.when(F.col("score") == SCALE, F.length(F.bin("a"))).otherwise(0)
    leveled = scored.withColumn("level", F.floor(F.col("score") / (SCALE // 100)) * 64 + certain)
    above = F.sum("count").over(Window.partitionBy("lang").orderBy(F.desc("level"))) - F.col("count")
    needed = leveled.groupBy("lang", "level").count().withColumn("above", above).where(F.col("above") < first)
    near = leveled.join(needed.select("lang", "level"), ["lang", "level"], "left_semi")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= first)


def collocations(
    documents: DataFrame, min_count: int = MIN_COUNT, covered: int = COVERED, first: int = FIRST
) -> DataFrame:
    """The `first` phrases of each language of documents (lang, text), best first.

    a, l and r are the counts of the phrase and of the parts at its weakest cut; n is the number of
    words in the language.
    """
    folder = new_run_dir(documents.sparkSession, "collocations")
    words, pairs, triples = write_counts(documents, min_count, folder)
    # Phrases of three words, from the paths. Inside a path, pairs are as frequent as the path.
    at = F.explode(F.sequence(F.lit(1), F.size("words") - 2)).alias("at")
    parts = paths(triples, pairs, folder).select("*", at).select(
        "lang", F.slice("words", F.col("at"), 3).alias("words"), F.col("n").alias("a"),
        F.when(F.col("at") == 1, F.col("first_flow")).otherwise(F.col("n")).alias("left_pair"),
        F.when(F.col("at") == F.size("words") - 2, F.col("last_flow")).otherwise(F.col("n")).alias("right_pair"),
    )
    # Pairs, unless a phrase of three words holds too many of their occurrences.
    ends = F.explode(F.array(_first_words("phrase", 2), F.substring_index("phrase", " ", -2))).alias("phrase")
    held = triples.select("lang", "n", ends).groupBy("lang", "phrase").agg(F.max("n").alias("most"))
    free = pairs.join(held, ["lang", "phrase"], "left").where(
        F.col("most").isNull() | (100 * F.col("most") < covered * F.col("n"))
    )
    none = F.lit(None).cast("long")
    found = parts.unionByName(
        free.select("lang", F.split("phrase", " ").alias("words"), F.col("n").alias("a"), none.alias("left_pair"), none.alias("right_pair"))
    )
    for name, place in (("left_word", 0), ("right_word", -1)):
        count = words.select("lang", F.col("phrase").alias("word"), F.col("n").alias(name))
        found = found.withColumn("word", F.col("words")[0] if place == 0 else F.element_at("words", -1))
        found = found.join(count, ["lang", "word"]).drop("word")

    def cut(after: int, left: Column, right: Column) -> Column:
        return F.struct(_score("a", left, right).alias("score"), F.lit(after).alias("after"), left.alias("l"), right.alias("r"))

    one = cut(1, F.col("left_word"), F.coalesce("right_pair", "right_word"))
    two = F.when(F.col("left_pair").isNotNull(), cut(2, F.col("left_pair"), F.col("right_word")))
    scored = found.select("lang", F.concat_ws(" ", "words").alias("phrase"), "a", F.least(one, two).alias("cut"))
    scored = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    scored.write.parquet(f"{folder}/scored")
    ranked = best_of_each(documents.sparkSession.read.parquet(f"{folder}/scored"), first)
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of each language in the documents."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet").select("lang", "text"))
