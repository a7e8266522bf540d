"""Groups of documents that share most of their shingles, checked on the full sets.

Texts are sets of word shingles, and two are linked if they share at least a set percentage of the
shingles that either has. A group is all that links lead to.

1. Documents with equal sets form a class, and only one text per class goes on.
2. Every class comes with some keys. Linked classes must share one, and classes that share a key
   are candidates. Those that hang together form a cluster.
3. The links of a cluster are confirmed by a sparse matrix product, without listing all pairs.
4. A cluster too large for one task is split into blocks that all meet one common block. Members
   that this leaves outside the cluster's largest group are then compared with all other blocks.

Texts without words have an empty set and no links. A document without an id has the group of its
text.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.llm.grouping import components
from tablewise.llm.rows import row_key
from tablewise.llm.words import TextBlock, mix, spread, text_blocks
from tablewise.workspace import new_run_dir, release_shuffles

#: Shingles compared within one task; clusters with more are split.
BLOCK_SHINGLES = 2_000_000
#: Entries of the product that are held at once.
PRODUCT_ENTRIES = 4_000_000


def distinct_shingles(block: TextBlock, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's different shingles, sorted, and where each text's begin (n + 1 offsets)."""
    shingles, offsets = block.shingles(words)
    sets = [np.unique(shingles[a:b]) for a, b in zip(offsets, offsets[1:])]
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.concatenate(([0], np.cumsum([len(x) for x in sets])))


def class_keys(shingles: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """128 bits that stand for each set."""
    keys = []
    for salt in (0x2545F4914F6CDD1D, 0xD1342543DE82EF95):
        total = np.concatenate(([0], np.cumsum(mix(shingles ^ np.uint64(salt))))).astype(np.uint64)
        keys.append(total[offsets[1:]] - total[offsets[:-1]])
    return [row.tobytes() for row in np.stack(keys, 1)]


def needed_columns(sizes: np.ndarray, limit: int) -> np.ndarray:
    """How many of a set's members, in an order common to all sets, must hold one of any linked set.

    A linked set shares at least `limit` percent of the members, so it can't miss all of these.
    """
    return np.where(sizes > 0, sizes - -(-limit * sizes // 100) + 1, 0)


def linked_groups(members: np.ndarray, offsets: np.ndarray, limit: int) -> np.ndarray:
    """For each of some sets, the least number of a set in its group by links within them. Exact.

    Sets are the rows of a sparse matrix and their members the columns, rarest first. Blocks of rows
    are multiplied with the transposed matrix over the columns that a link can't do without. Pairs
    that can't reach the overlap their sizes ask for are discarded, and the others counted in full.
    A column whose open rows are all in one group has nothing left to find, so large groups of
    similar sets cost a few rows only.
    """
    n, sizes = len(offsets) - 1, np.diff(offsets)
    _, codes, often = np.unique(members, return_inverse=True, return_counts=True)
    rank = np.empty(len(often), np.int64)
    rank[np.argsort(often, kind="stable")] = np.arange(len(often))
    codes = rank[codes]
    codes = codes[np.lexsort((codes, np.repeat(np.arange(n), sizes)))]
    needed = needed_columns(sizes, limit)
    rows = np.repeat(np.arange(n), needed)
    columns = codes[spread(offsets[:-1], needed)]
    last = np.zeros(n, np.int64)
    last[needed > 0] = codes[(offsets[:-1] + needed - 1)[needed > 0]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    group, done, present = np.arange(n), np.zeros(n, bool), np.zeros(len(often), bool)

    def join(row: int, others: np.ndarray) -> None:
        """Count the overlaps of a row with others and join the groups of those it is linked with."""
        others = others[group[others] != group[row]]
        if len(others):
            present[codes[offsets[row] : offsets[row + 1]]] = True
            held = present[codes[spread(offsets[others], sizes[others])]]
            shared = np.add.reduceat(held, np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
            present[codes[offsets[row] : offsets[row + 1]]] = False
            linked = others[100 * shared >= limit * (sizes[row] + sizes[others] - shared)]
            if len(linked):
                joined = np.unique(np.append(group[linked], group[row]))
                group[np.isin(group, joined)] = joined[0]

    while len(rows):
        starts = np.flatnonzero(np.diff(columns, prepend=-1))
        lengths = np.diff(np.append(starts, len(rows)))
        groups = group[rows]
        open_ = np.repeat(np.minimum.reduceat(groups, starts) != np.maximum.reduceat(groups, starts), lengths)
        if not open_.all():
            rows, columns = rows[open_], columns[open_]
            continue
        # Rows outside the largest group; its own are compared from the other side.
        outside = np.flatnonzero(groups != np.bincount(groups).argmax())
        outside = outside[np.argsort(rows[outside], kind="stable")]
        column = np.repeat(np.arange(len(starts)), lengths)[outside]
        work = np.cumsum(lengths[column])
        end = rows[outside[min(np.searchsorted(work, PRODUCT_ENTRIES), len(outside) - 1)]]
        block = rows[outside] <= max(end - 1, rows[outside[0]])
        left, column = rows[outside[block]], column[block]
        pairs = np.repeat(left, lengths[column]) * n + rows[spread(starts[column], lengths[column])]
        pairs, shared = np.unique(pairs, return_counts=True)
        a, b = pairs // n, pairs % n
        # What both may still share lies behind the columns of the one whose columns end first.
        rest = np.where(last[a] <= last[b], sizes[a] - needed[a], sizes[b] - needed[b])
        possible = (a != b) & ((100 + limit) * (shared + rest) >= limit * (sizes[a] + sizes[b]))
        a, b = a[possible], b[possible]
        cuts = np.flatnonzero(np.diff(a, prepend=-1))
        for row, others in zip(a[cuts], np.split(b, cuts[1:])):
            join(int(row), others)
        done[left] = True
        rows, columns = rows[~done[rows]], columns[~done[rows]]
    return group


def _candidates(keyed: DataFrame) -> DataFrame:
    """Links (a, b) from every class (doc, key) to the first class that shares one of its keys."""
    shared = keyed.groupBy("key").agg(F.min("doc").alias("a"), F.count("*").alias("n")).where("n > 1")
    return keyed.join(shared, "key").where("doc <> a").select("a", F.col("doc").alias("b")).distinct()


def _verified(
    clusters: DataFrame, texts: DataFrame, folder: str, words: int, limit: int, block_shingles: int
) -> DataFrame:
    """Confirmed links (a, b) within clusters (cluster, class, n_shingles)."""
    spark = clusters.sparkSession

    def confirm(members: pa.Table) -> pa.Table:
        """Links from each member to the first one of its group."""
        parts = [distinct_shingles(block, words) for _, block in text_blocks(members.column("text"))]
        sizes = np.concatenate([np.diff(offsets) for _, offsets in parts])
        group = linked_groups(np.concatenate([x for x, _ in parts]), np.concatenate(([0], np.cumsum(sizes))), limit)
        other = np.flatnonzero(group != np.arange(len(group)))
        names = members.column("class").combine_chunks()
        return pa.table({"a": names.take(pa.array(group[other])), "b": names.take(pa.array(other))})

    # Only the few clusters that need several blocks are looked up, so no join meets on a cluster.
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("blocks"))
    sizes.where("blocks > 1").write.parquet(f"{folder}/large")
    large = spark.read.schema("cluster long, blocks int").parquet(f"{folder}/large")
    members = clusters.join(large, "cluster", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    block = F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int")
    # Block 0 of a large cluster meets every other block.
    meets = F.when(block == 0, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(block))
    placed = members.join(texts, "class").select("cluster", F.explode(meets).alias("block"), "class", "text")
    placed.groupBy("cluster", "block").applyInArrow(confirm, "a binary, b binary").write.parquet(f"{folder}/links-0")
    release_shuffles(spark)
    links = spark.read.schema("a binary, b binary").parquet(f"{folder}/links-0")
    if large.isEmpty():
        return links
    roots = components(links).select(F.col("item").alias("class"), "root")
    grouped = clusters.join(large, "cluster").join(roots, "class", "left")
    grouped.withColumn("root", F.coalesce("root", "class")).write.parquet(f"{folder}/grouped")
    grouped = spark.read.parquet(f"{folder}/grouped")
    counts = grouped.groupBy("cluster", "root").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
    largest = counts.groupBy("cluster").agg(
        F.max_by("root", F.struct("n", "root")).alias("largest"),
        F.ceil((F.sum("size") - F.max_by("size", F.struct("n", "root"))) / block_shingles).cast("int").alias("parts"),
    )
    largest.where("parts > 0").write.parquet(f"{folder}/open")
    split = grouped.join(spark.read.schema("cluster long, largest binary, parts int").parquet(f"{folder}/open"), "cluster")
    part = F.pmod(F.xxhash64("class"), F.col("parts")).cast("int")
    rare = split.where("root <> largest").select(
        "cluster", "class", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    )
    whole = split.select("cluster", "class", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), block.alias("block"))
    pairs = rare.unionByName(whole).distinct().join(texts, "class")
    checked = pairs.groupBy("cluster", "part", "block").applyInArrow(confirm, "a binary, b binary")
    checked.write.parquet(f"{folder}/links-1")
    return links.unionByName(spark.read.schema("a binary, b binary").parquet(f"{folder}/links-1"))


def group_by_overlap(
    documents: DataFrame, described: Column, words: int, limit: int, block_shingles: int = BLOCK_SHINGLES,
    keys_of: Callable[[DataFrame, str], DataFrame] = lambda classes, folder: classes.select("doc", F.explode("keys").alias("key")),
) -> DataFrame:
    """Per document (doc_id, text): n_shingles, component_id (the group's least id), the row's key
    (`doc`), and whether the row is the one to keep of its group (`chosen`).

    `described` gives a text's n_shingles, class and what `keys_of` needs to find the keys of
    classes, which it names by the row key of one text (`doc`); it may write to a folder. `chosen` holds for one row key of each group: the least id, or
    else the least key among equal ids.
    """
    spark, folder = documents.sparkSession, new_run_dir(documents.sparkSession, "overlaps")
    sets = documents.select("doc_id", row_key().alias("doc"), described.alias("set")).select("doc_id", "doc", "set.*")
    sets.write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    # Rows without an id come last.
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "doc")
    classes = sets.where("n_shingles > 0").groupBy("class").agg(
        F.min("doc_id").alias("first_id"), F.min("doc").alias("doc"), F.min(order).alias("first_row"),
        *[F.first(name).alias(name) for name in sets.columns if name not in ("doc_id", "doc", "class")]
    )
    classes.write.parquet(f"{folder}/classes")
    release_shuffles(spark)
    classes = spark.read.parquet(f"{folder}/classes")
    clusters = components(_candidates(keys_of(classes, folder))).select(F.col("item").alias("doc"), F.col("root").alias("cluster"))
    clusters = clusters.join(classes.select("class", "n_shingles", "doc"), "doc")
    release_shuffles(spark)
    # Any text of a class will do, as all have the same shingles.
    texts = documents.select(row_key().alias("doc"), "text").join(clusters.select("class", "doc"), "doc")
    texts.dropDuplicates(["doc"]).select("class", "text").write.parquet(f"{folder}/texts")
    release_shuffles(spark)
    texts = spark.read.schema("class binary, text string").parquet(f"{folder}/texts")
    links = _verified(clusters.select("cluster", "class", "n_shingles"), texts, folder, words, limit, block_shingles)
    roots = components(links).select(F.col("item").alias("class"), "root")
    named = classes.select("class", "first_id", "first_row").join(roots, "class", "left")
    named = named.withColumn("root", F.coalesce("root", "class"))
    least = named.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.min("first_row")["doc"].alias("first_doc")
    )
    groups = named.join(least, "root").select("class", "component_id", "first_doc")
    found = sets.select("doc_id", "n_shingles", "class", "doc").join(groups, "class", "left")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    chosen = (F.col("n_shingles") == 0) | (F.col("doc") == F.col("first_doc"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), "doc", chosen.alias("chosen"))
