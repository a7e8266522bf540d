"""Benchmark passages in training documents, found with a positional inverted index.

A benchmark item is searched for by its windows of 13 words. Each window is looked up by the one
of its terms that is rarest in the documents, so the index stores the postings of these terms
only: document, position and the words around it. A match needs the window's other terms in their
places, and these are checked from the rarest on, at the offsets that the posting gives them. With
`slack`, terms may also be a few words off their places, which finds phrases with small changes.

Everything is DataFrame operations. Only index terms are broadcast, in blocks of a fixed size.

Words are runs of letters, digits and characters beyond ASCII; `A-Z` count as `a-z`. An item of
fewer than 13 words is one window. A text without words, or a null one, has no windows and no hits.
Rows that are equal in id and text get equal results.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.rows import row_key
from tablewise.workspace import new_run_dir

WINDOW_WORDS = 13
#: Index terms broadcast at once, each a word of at most a few hundred bytes.
BLOCK_TERMS = 200_000
#: A document is contaminated if a benchmark covers one in so many of its words.
CONTAMINATED_SHARE = 20

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def split_words(text: Column) -> Column:
    """An empty string, the words of a text in order, and perhaps another empty string."""
    text = F.concat(F.lit(" "), F.coalesce(text, F.lit("")))
    ascii_only = F.octet_length(text) == F.length(text)
    low = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))
    return F.split(low, _BETWEEN_WORDS)


def _n_words(words: Column) -> Column:
    return F.size(words) - 1 - (F.element_at(words, -1) == "").cast("int")


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Every window of every item: item_id and its terms."""
    items = benchmark.select("item_id", split_words(F.col("text")).alias("words"))
    items = items.select("item_id", F.slice("words", 2, _n_words(F.col("words"))).alias("words"))
    items = items.where(F.size("words") > 0)
    first = F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - size + 1)))
    return items.select("item_id", "words", first.alias("first")).select(
        "item_id", F.slice("words", F.col("first"), size).alias("terms")
    )


def _in_blocks(terms: DataFrame) -> list[DataFrame]:
    """Distinct terms, split into parts that are small enough to broadcast."""
    blocks = -(-terms.count() // BLOCK_TERMS)
    return [terms.where(F.pmod(F.xxhash64("term"), F.lit(blocks)) == i) for i in range(blocks)]


def count_terms(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """How often each of some distinct terms occurs in all documents (those that do)."""
    words = documents.select(F.explode(split_words(F.col("text"))).alias("term"))
    counts = [words.join(F.broadcast(block), "term").groupBy("term").count() for block in _in_blocks(terms)]
    return reduce(DataFrame.unionByName, counts)


def order_by_rarity(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """Windows with all terms as (count, term, offset), rarest first.

    Windows with a term that no document has are left out.
    """
    numbered = windows.withColumn("window", F.xxhash64("item_id", "terms")).distinct()
    placed = numbered.select("window", "item_id", F.posexplode("terms").alias("offset", "term"), F.size("terms").alias("n"))
    ranked = placed.join(counts, "term").groupBy("window", "item_id", "n")
    ranked = ranked.agg(F.sort_array(F.collect_list(F.struct("count", "term", "offset"))).alias("ranked"))
    return ranked.where(F.size("ranked") == F.col("n")).select(
        "item_id", "n", "ranked", F.col("ranked")[0]["term"].alias("term"), F.col("ranked")[0]["offset"].alias("offset")
    )


def build_index(documents: DataFrame, terms: DataFrame, reach: int) -> DataFrame:
    """Postings of some distinct terms, with up to `reach` words on either side.

    Position 0 of every document has a row as well, which says how many words it has.
    """
    split = documents.select(
        "doc_id", row_key().alias("doc"), split_words(F.col("text")).alias("words")
    ).withColumn("n_words", _n_words(F.col("words")))
    placed = split.select("*", F.posexplode("words").alias("position", "term"))
    before = F.least(F.col("position") - 1, F.lit(reach))
    around = F.slice("words", F.col("position") - before + 1, before + 1 + reach)
    blocks = _in_blocks(terms) or [terms]
    parts = []
    for i, block in enumerate(blocks):
        found = placed.join(F.broadcast(block.withColumn("indexed", F.lit(True))), "term", "left")
        wanted = F.col("indexed") & (F.col("position") > 0)
        wanted = F.coalesce(wanted, F.lit(False)) | (F.col("position") == 0) if i == 0 else wanted
        posting = F.col("position") > 0
        parts.append(
            found.where(wanted).select(
                "doc", "doc_id", F.col("n_words").cast("long").alias("n_words"), "position", "term",
                F.when(posting, before).alias("before"), F.when(posting, around).alias("around"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def find_windows(index: DataFrame, windows: DataFrame, slack: int = 0) -> DataFrame:
    """Where windows occur: doc, item_id, and the first and last word's positions."""
    found = index.where(F.col("position") > 0).join(windows, "term")

    def in_place(ranked: Column) -> Column:
        at = F.col("before") + 1 + ranked["offset"] - F.col("offset")
        if slack == 0:
            return F.coalesce(F.get("around", at - 1) == ranked["term"], F.lit(False))
        first = F.greatest(F.lit(1), at - slack)
        near = F.slice("around", first, F.greatest(F.lit(0), at + slack - first + 1))
        return F.array_contains(near, ranked["term"])

    start = F.col("position") - F.col("offset")
    matches = found.where((start > 0) & F.forall("ranked", in_place))
    return matches.select("doc", "item_id", start.alias("first"), (start + F.col("n") - 1).alias("last"))


def _covered(spans: Column) -> Column:
    """Positions in at least one of some (first, last) spans, sorted by their beginning."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach"))
    return F.aggregate(
        spans,
        start,
        lambda got, span: F.struct(
            (got["n"] + F.greatest(F.lit(0), span["last"] - F.greatest(got["reach"], span["first"] - 1))).alias("n"),
            F.greatest(got["reach"], span["last"]).alias("reach"),
        ),
        lambda got: got["n"].cast("long"),
    )


def find_contamination(documents: DataFrame, benchmark: DataFrame, slack: int = 0) -> DataFrame:
    """Per document: its words, those in benchmark windows, the items these are from, and a verdict."""
    spark = documents.sparkSession
    folder = new_run_dir(spark, "contamination")
    all_windows = benchmark_windows(benchmark)
    terms = all_windows.select(F.explode("terms").alias("term")).distinct()
    if benchmark.isEmpty() or terms.isEmpty():
        counts = terms.withColumn("count", F.lit(0).cast("long"))
    else:
        counts = count_terms(documents, terms)
    order_by_rarity(all_windows, counts).write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")
    index_terms = windows.select("term").distinct()
    build_index(documents, index_terms, WINDOW_WORDS - 1 + slack).write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    hits = find_windows(index, windows, slack).groupBy("doc")
    hits = hits.agg(
        F.sort_array(F.collect_set(F.struct("first", "last"))).alias("spans"),
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
    )
    found = index.where(F.col("position") == 0).select("doc", "doc_id", "n_words").join(hits, "doc", "left")
    n_hit = F.coalesce(_covered(F.col("spans")), F.lit(0).cast("long"))
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"), "doc"
    ).withColumn("contaminated", (F.col("n_hit") > 0) & (CONTAMINATED_SHARE * F.col("n_hit") >= F.col("n_words")))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is benchmark text, and a digest of the items it has."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = find_contamination(documents, spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), "contaminated",
    )
