"""Documents as token ids in training order, in binary shards for sequential reading.

A keyed Feistel permutation gives every document a place in the training order (its slot) without
sorting anything by random numbers. Results beyond the number of documents are permuted again
until they fit (cycle-walking). Each shard takes a range of slots. Its documents, each closed by an
end id, follow one another through records of a fixed number of ids, and the last one is filled up.

Shards are plain files: every record takes `RECORD_BYTES` bytes, little-endian 16-bit ids and one
line feed. Record k of a shard begins at byte k * RECORD_BYTES, so a reader resumes where it
stopped by seeking. Spark's own writer makes the files, on any file system and with retries.

The order depends on the key and on where rows lie in the table's files. Null and empty texts have
their end id only.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.llm.pieces import codec, model_path, read_model
from tablewise.llm.words import in_slices, mix
from tablewise.workspace import new_run_dir

RECORD_IDS = 1024
RECORD_BYTES = 2 * RECORD_IDS + 1
SHARD_DOCUMENTS = 4096
END_ID, FILL_ID = 2, 0
ROUNDS = 4
#: Ids that are hashed at once when shards are read.
STEP_IDS = 1 << 20


def permute(places: np.ndarray, size: int, key: int) -> np.ndarray:
    """A one-to-one reordering of the numbers below `size`; each key gives another one."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    values, open_ = places.astype(np.uint64), np.arange(len(places))
    while len(open_):
        left, right = values[open_] >> np.uint64(half), values[open_] & low
        for number in range(ROUNDS):
            salt = mix(np.array([key * ROUNDS + number + 1], np.uint64))
            left, right = right, left ^ (mix(right ^ salt) & low)
        values[open_] = left << np.uint64(half) | right
        open_ = open_[values[open_] >= size]
    return values.astype(np.int64)


def _slot(place: Column, size: int, key: int) -> Column:
    @F.arrow_udf("long")
    def slots(places: pa.Array) -> pa.Array:
        return pa.array(permute(places.to_numpy(), size, key))

    return slots(place)


def with_places(documents: DataFrame) -> tuple[DataFrame, int]:
    """The documents of a Parquet table with their `place` in it, and how many there are."""
    spark = documents.sparkSession
    located = documents.withColumns({"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")})
    # One row per file: as many rows as the table has files.
    files = located.groupBy("_file").count()
    before = F.sum("count").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1))
    rows = files.select("_file", "count", F.coalesce(before, F.lit(0)).alias("_before")).collect()
    size = sum(row["count"] for row in rows)
    starts = spark.createDataFrame([(row["_file"], row["_before"]) for row in rows], "_file string, _before long")
    placed = located.join(F.broadcast(starts), "_file")
    return placed.withColumn("place", F.col("_before") + F.col("_row")).drop("_file", "_row", "_before"), size


def slots_and_ids(documents: DataFrame, size: int, key: int, model: bytes) -> DataFrame:
    """Each document's `slot`, and its ids and end id as 16-bit numbers (`ids`).

    These take less room in a shuffle than a list. Both columns come from one function, as Spark
    would keep a Python worker per task for each of two.
    """

    @F.arrow_udf("struct<slot:long,ids:binary>")
    def pack(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        encoder = codec(model)
        for places, texts in batches:
            done = 0
            for part in in_slices([texts]):
                slots = permute(places.slice(done, len(part)).to_numpy(), size, key)
                done += len(part)
                lists = encoder.encode_column(part)
                ends = lists.offsets.to_numpy()
                ids = np.insert(lists.values.to_numpy(), ends[1:], END_ID).astype("<u2")
                offsets = (2 * (ends + np.arange(len(ends)))).astype(np.int32)
                buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
                packed = pa.Array.from_buffers(pa.binary(), len(part), buffers)
                yield pa.StructArray.from_arrays([pa.array(slots), packed], ["slot", "ids"])

    packed = documents.select(pack("place", "text").alias("packed"))
    return packed.select("packed.slot", "packed.ids")


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Send Python workers at most so many rows at once while this is open."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_shards(documents: DataFrame, size: int, key: int, model: bytes, folder: str) -> None:
    """Write documents (place, text) as shards. Shard k is the file of partition k."""
    if len(codec(model).ids) > 1 << 16:
        raise ValueError("ids of this model don't fit into 16 bits")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = b""
        for batch in batches:
            ids = b"".join([rest, *batch.column("ids").to_pylist()])
            full = len(ids) // (2 * RECORD_IDS) * 2 * RECORD_IDS
            rest = ids[full:]
            rows = [ids[i : i + 2 * RECORD_IDS] for i in range(0, full, 2 * RECORD_IDS)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["record"])
        if rest:
            fill = np.full(RECORD_IDS - len(rest) // 2, FILL_ID, "<u2").tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([rest + fill], pa.binary())], ["record"])

    shards = max(1, -(-size // SHARD_DOCUMENTS))
    shard = F.floor(F.col("slot") / SHARD_DOCUMENTS).cast("int")
    encoded = slots_and_ids(documents, size, key, model)
    ordered = encoded.repartitionById(shards, shard).sortWithinPartitions("slot")
    written = ordered.select("ids").mapInArrow(records, "record binary")
    with small_batches(documents.sparkSession):
        written.select(F.col("record").cast("string")).write.text(folder)


def checksums(ids: np.ndarray, firsts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each document's ids and their order, wherever it lies in a shard."""
    steps = np.flatnonzero(np.diff(ends // STEP_IDS)) + 1
    sums = [np.zeros(0, np.uint64)]
    for first, end in zip(np.split(firsts, steps), np.split(ends, steps)):
        if len(first):
            place = np.arange(first[0], end[-1] + 1) - np.repeat(first, end - first + 1)
            values = mix(place.astype(np.uint64) << np.uint64(16) | ids[first[0] : end[-1] + 1])
            values[end - first[0]] = 0
            sums.append(np.add.reduceat(values, first - first[0]))
    return np.concatenate(sums)


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """What the shards hold, by slot: shard, first id's place in it, number of ids, and the ids' hash.

    The end id is not counted.
    """

    def documents_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec.cache_clear()  # a worker that has encoded texts still holds the encoder's tables
        for batch in batches:
            for shard, content in zip(batch.column("shard").to_pylist(), batch.column("content")):
                record = np.dtype([("ids", "<u2", RECORD_IDS), ("end", "u1")])
                ids = np.frombuffer(content.as_buffer(), record)["ids"].ravel()
                ends = np.flatnonzero(ids == END_ID)
                firsts = np.concatenate(([0], ends + 1))[:-1]
                columns = [
                    shard * SHARD_DOCUMENTS + np.arange(len(ends)), np.full(len(ends), shard), firsts, ends - firsts,
                    checksums(ids, firsts, ends).view(np.int64),
                ]
                names = ["slot", "shard", "first_id", "n_tokens", "checksum"]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    shard = F.regexp_extract("path", r"part-(\d+)", 1).cast("long").alias("shard")
    schema = "slot long, shard long, first_id long, n_tokens long, checksum long"
    return files.select(shard, "content").mapInArrow(documents_of, schema)


def document_shards(spark: SparkSession, root: str, model: str | None = None, key: int = 0) -> DataFrame:
    """Write all documents as shards; where each one is, as read back from the files."""
    documents, size = with_places(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "_metadata"))
    folder = f"{new_run_dir(spark, 'shards')}/ids"
    write_shards(documents, size, key, read_model(model or model_path()), folder)
    slots = documents.select("doc_id", _slot(F.col("place"), size, key).alias("slot"))
    return slots.join(read_shards(spark, folder), "slot")
