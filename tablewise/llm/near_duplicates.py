"""Near-duplicate documents, by SuperMinHash signatures and exact verification.

Texts are sets of five-word shingles, and two are linked if they share at least a set percentage
(the limit, by default 85) of the shingles that either has. A group is all that links lead to.

In SuperMinHash every shingle has its own permutation of the signature's slots and offers each slot
a value that grows along the permutation. Slots keep their least value, and shingles stop as soon as
they can't lower any. Texts that agree on a band of slots are candidates, whose links are then
checked on the full sets (see `overlaps`).

The number of bands follows from the limit: a pair right at it is no candidate with a probability
of about 5 in 100,000, more similar ones with far less. Texts without words have an empty set and
no links. A document without an id has the group of its text.

`kept` compares ids, so it can hold for several rows of a group, if they share an id or have none.
`chosen` holds for one row key of each group: the least id, or else the least key among equal ids.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.overlaps import BLOCK_SHINGLES, class_keys, distinct_shingles, group_by_overlap
from tablewise.llm.words import SHINGLE_WORDS, in_slices, mix, text_blocks

#: Linked if 100 * shared shingles >= limit * all different shingles.
LIMIT = 85
#: Slots in a band at most, and in a signature, where places take 8 bits.
BAND_SLOTS, MAX_SLOTS = 6, 255
#: How likely a pair right at the limit may share no band.
MISSED = 5e-5
_VALUE_BITS = 24


def band_shape(limit: int) -> tuple[int, int]:
    """Number of bands and slots in each for a limit in percent."""
    for slots in range(BAND_SLOTS, 0, -1):
        share = (limit / 100) ** slots
        bands = 1 if share >= 1 else math.ceil(math.log(MISSED) / math.log1p(-share))
        if bands * slots <= MAX_SLOTS:
            return bands, slots
    raise ValueError(f"no signature is long enough for a limit of {limit} %")


def signatures(shingles: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """The SuperMinHash signature of each set, a row of `size` values."""
    n = len(offsets) - 1
    slots = np.full(n * size, np.iinfo(np.uint32).max, np.uint32)
    owner = np.repeat(np.arange(n), np.diff(offsets))
    chosen: list[np.ndarray] = []
    for step in range(size):
        random = mix(shingles + np.uint64(0x9E3779B97F4A7C15 * (step + 1) % 2**64))
        place = (step + (random >> np.uint64(40)) % np.uint64(size - step)).astype(np.uint8)
        # Earlier exchanges of the permutation decide which slot is at this place now.
        slot = place.copy()
        for earlier in range(step - 1, -1, -1):
            slot[slot == chosen[earlier]] = earlier
        value = (random & np.uint64((1 << _VALUE_BITS) - 1)).astype(np.uint32) | np.uint32(step << _VALUE_BITS)
        np.minimum.at(slots, owner * size + slot, value)
        chosen.append(place)
        open_sets = slots.reshape(n, size).max(1) >= (step + 1) << _VALUE_BITS
        going_on = open_sets[owner]
        count = np.count_nonzero(going_on)
        if count == 0:
            break
        if count < 0.8 * len(owner):
            owner, shingles = owner[going_on], shingles[going_on]
            chosen = [places[going_on] for places in chosen]
    return slots.reshape(n, size)


def shingle_sets(text: Column | str, limit: int = LIMIT) -> Column:
    """Of each text: number of shingles, the key of its set, and its bands (none if it's empty)."""
    n_bands, band_slots = band_shape(limit)

    @F.arrow_udf("struct<n_shingles:long,class:binary,keys:array<long>>")
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in in_slices(batches):
            sizes, keys, bands = [np.zeros(0, np.int64)], [], [np.zeros((0, n_bands), np.int64)]
            for _, block in text_blocks(texts):
                shingles, offsets = distinct_shingles(block, SHINGLE_WORDS)
                sizes.append(np.diff(offsets))
                keys += class_keys(shingles, offsets)
                slots = signatures(shingles, offsets, n_bands * band_slots).astype(np.uint64)
                slots = slots.reshape(-1, n_bands, band_slots)
                band = np.tile(np.arange(n_bands, dtype=np.uint64), (len(slots), 1))
                for i in range(band_slots):
                    band = mix(band * np.uint64(0x9FB21C651E98DF25) + slots[:, :, i])
                bands.append(band.view(np.int64))
            size = np.concatenate(sizes)
            number = np.concatenate(([0], np.cumsum(np.where(size > 0, n_bands, 0)))).astype(np.int32)
            yield pa.StructArray.from_arrays(
                [
                    pa.array(size),
                    pa.array(keys, pa.binary()),
                    pa.ListArray.from_arrays(number, np.concatenate(bands)[size > 0].ravel()),
                ],
                ["n_shingles", "class", "keys"],
            )

    return describe(text)


def group_near_duplicates(
    documents: DataFrame, block_shingles: int = BLOCK_SHINGLES, limit: int = LIMIT
) -> DataFrame:
    """Per document (doc_id, text): n_shingles, component_id (the group's least id), kept, the
    row's key (`doc`), and whether the row is the one to keep of its group (`chosen`)."""
    found = group_by_overlap(documents, shingle_sets("text", limit), SHINGLE_WORDS, limit, block_shingles)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one to keep."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return group_near_duplicates(documents).drop("doc", "chosen")
