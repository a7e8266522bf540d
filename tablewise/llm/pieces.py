"""SentencePiece BPE encoding and decoding of whole text columns.

Instead of merging pairs, the encoder fills a *prefix table*: for every prefix of a word, the
one piece that can end the prefix's encoding. An automaton finds the vocabulary pieces that end
at each position, and a piece fits if byte-pair merging would leave it apart from the last piece
of the prefix before it. The ids are then read backwards from the end of the word.

Merges never cross from a word to the next word's leading space. So the different words of a
batch are encoded side by side, as numpy arrays, and their ids are copied to where they occur.

Null texts encode like empty ones, to no ids. Null id lists decode to an empty text.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.words import hash_spans, in_slices, split_column, spread

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Longer words are encoded one at a time, so that a batch takes few steps.
LONG_WORD_BYTES = 64
#: Bytes of text that are split into different words at once, and bytes of words encoded side by side.
BATCH_BYTES = 1 << 18
STEP_BYTES = 1 << 17
#: Ids that are turned into text at once.
STEP_IDS = 1 << 16
NEVER = 1 << 40
#: Sizes of the tables of tested pairs and of encoded words, as powers of two.
PAIR_BITS, WORD_BITS = 21, 19
#: Words of more ids aren't remembered.
WORD_IDS = 8


def model_path(folder: str | None = None) -> str:
    """The model's path in a folder of tokenizer files, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


class PieceCodec:
    """Encoder and decoder for one SentencePiece BPE model with byte fallback.

    The model must leave texts as they are but for a space in front and visible spaces.
    """

    def __init__(self, model: bytes) -> None:
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.ids: dict[str, int] = {}
        self.rank: dict[str, int] = {}
        self.byte_ids = [0] * 256
        self.texts: list[bytes] = []
        for i in range(library.get_piece_size()):
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.texts.append(bytes([int(piece[3:5], 16)]))
            elif library.is_control(i) or library.is_unknown(i):
                self.texts.append(b"" if library.is_control(i) else " ⁇ ".encode())
            else:
                self.ids[piece] = i
                self.rank[piece] = -round(library.get_score(i))
                self.texts.append(piece.replace(SPACE, " ").encode())
        self.text_sizes = np.array([len(text) for text in self.texts])
        self.text_starts = np.cumsum(self.text_sizes) - self.text_sizes
        self.text_bytes = np.frombuffer(b"".join(self.texts), np.uint8)
        self.byte_table = np.array(self.byte_ids, np.int32)
        self.halves: dict[str, tuple[str, str]] = {}
        # Runs of spaces all have the same rank, so they are encoded by their length alone.
        usable = [p for p in self.ids if len(p) == 1 or p.strip(SPACE) and self._find_halves(p)]
        self._build_automaton(usable)
        self.runs = {len(piece) for piece in self.ids if not piece.strip(SPACE)}
        self.right_edge = functools.cache(functools.partial(self._edge, side=1))
        self.left_edge = functools.cache(functools.partial(self._edge, side=0))
        self.names = {i: piece for piece, i in self.ids.items()}
        #: Pairs of pieces tested before, twice their key plus whether they fit. Of pairs with the
        #: same place in the table, it holds the latest.
        self.pairs = np.full(1 << PAIR_BITS, -1, np.int64)
        #: Words encoded before: their hashes (at first, none that belongs to its place) and ids.
        self.word_hashes = np.zeros(1 << WORD_BITS, np.uint64)
        self.word_hashes[0] = ~np.uint64(0)
        self.word_counts = np.zeros(1 << WORD_BITS, np.int8)
        self.word_ids = np.zeros((1 << WORD_BITS, WORD_IDS), np.int32)

    def _build_automaton(self, pieces: list[str]) -> None:
        """next[256 * state + byte] is the state after a byte, 0 if no piece goes on that way."""
        nodes: dict[bytes, int] = {b"": 0}
        for piece in pieces:
            text = self.texts[self.ids[piece]]
            for end in range(1, len(text) + 1):
                nodes.setdefault(text[:end], len(nodes))
        self.next = np.zeros(len(nodes) * 256, np.uint16 if len(nodes) < 1 << 16 else np.int32)
        for text, node in nodes.items():
            if text:
                self.next[nodes[text[:-1]] * 256 + text[-1]] = node
        self.piece_at = np.full(len(nodes), -1, np.int32)
        for piece in pieces:
            self.piece_at[nodes[self.texts[self.ids[piece]]]] = self.ids[piece]
        self.lengths = np.array([max(1, len(text)) for text in self.texts], np.int64)

    def _find_halves(self, piece: str) -> bool:
        """Note the last merge that makes a piece; False if merging never arrives at it."""
        parts = list(piece)
        while len(parts) > 2:
            ranked = [(self.rank.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            rank, i = min(ranked)
            if rank == NEVER:
                return False
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        self.halves[piece] = (parts[0], parts[1])
        return True

    def _edge(self, piece: str, side: int) -> list[tuple[str, int, int]]:
        """The parts of a piece that ever touched its right (1) or left (0) edge, latest first,
        with the ranks of the merges that made and used each."""
        parts, used = [], NEVER
        while True:
            made = self.rank[piece] if len(piece) > 1 else -1
            parts.append((piece, made, used))
            if len(piece) == 1:
                return parts
            piece, used = self.halves[piece][side], made

    def _fits(self, left: str, right: str) -> bool:
        """Whether merging leaves two neighbouring pieces apart.

        Going back in time, the parts that touch both sides of the border are looked at. The
        border goes if two of them merge before either is used for something else; of equal
        merges the leftmost is first.
        """
        rank, i, j = self.rank, 0, 0
        lefts, rights = self.right_edge(left), self.left_edge(right)
        while True:
            (a, a_made, a_used), (b, b_made, b_used) = lefts[i], rights[j]
            merged = rank.get(a + b)
            if merged is not None and merged < a_used and merged <= b_used:
                return False
            if a_made > b_made:
                i += 1
            elif b_made >= 0:
                j += 1
            else:
                return True

    def fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging leaves neighbouring pieces apart, for arrays of ids."""
        n = len(self.texts)
        keys = left.astype(np.int64) * n + right
        places = ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - PAIR_BITS)).astype(np.int64)
        known = self.pairs[places]
        new = np.flatnonzero(known >> 1 != keys)
        if len(new):
            pairs, first, which = np.unique(keys[new], return_index=True, return_inverse=True)
            tested = np.zeros(len(pairs), np.int64)
            for i, key in enumerate(pairs.tolist()):
                a, b = self.names.get(key // n), self.names.get(key % n)
                # Nothing merges with the bytes of a character outside the vocabulary.
                tested[i] = 2 * key + (a is None or b is None or self._fits(a, b))
            self.pairs[places[new[first]]] = tested
            known[new] = tested[which]
        return known & 1 != 0

    def _matches(self, data: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and id of every piece in the data; left: the bytes up to the end of the word."""
        at = np.flatnonzero(data & 0xC0 != 0x80)
        state = np.zeros(len(at), np.int64)
        width = np.ones(len(data), np.int8)
        width[data >= 0xC0], width[data >= 0xE0], width[data >= 0xF0] = 2, 3, 4
        unknown = data & 0xC0 != 0x80
        starts, ids, depth = [], [], 0
        while len(at):
            state = self.next[state * 256 + data[at + depth]].astype(np.int64)
            depth += 1
            piece = self.piece_at[state]
            found = np.flatnonzero((piece >= 0) & (state > 0))
            starts.append(at[found])
            ids.append(piece[found])
            if depth <= 4:
                unknown[at[found][width[at[found]] == depth]] = False
            alive = np.flatnonzero((state > 0) & (left[at] > depth))
            at, state = at[alive], state[alive]
        lost = np.flatnonzero(unknown)
        lost = spread(lost, np.minimum(width[lost], left[lost]).astype(np.int64))
        return np.concatenate([*starts, lost]), np.concatenate([*ids, self.byte_table[data[lost]]])

    def _words(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that lie one after the other in the data, and how many each has."""
        ends = np.cumsum(lengths)
        begins = ends - lengths
        begin = np.repeat(begins, lengths)
        starts, ids = self._matches(data, np.repeat(ends, lengths) - np.arange(len(data)))
        stops = starts + self.lengths[ids]
        prefix = stops - begin[starts]
        # 16 bits sort faster, but only hold the prefixes of words that aren't very long.
        narrow = lengths.max(initial=0) < 1 << 16
        order = np.argsort(prefix.astype(np.uint16) if narrow else prefix, kind="stable")
        starts, ids, stops = starts[order], ids[order], stops[order]
        first = starts == begin[starts]
        last = np.full(len(data), -1, np.int32)
        bounds = np.searchsorted(prefix[order], np.arange(1, lengths.max(initial=0) + 2))
        for a, b in zip(bounds, bounds[1:]):
            fits = first[a:b].copy()
            later = np.flatnonzero(~fits)
            fits[later] = self.fit(last[starts[a:b][later] - 1], ids[a:b][later])
            last[stops[a:b][fits] - 1] = ids[a:b][fits]
        word, end, found = np.arange(len(lengths)), ends.copy(), []
        while len(word):
            piece = last[end - 1]
            found.append((word, piece))
            end = end - self.lengths[piece]
            more = end > begins[word]
            word, end = word[more], end[more]
        counts = np.zeros(len(lengths), np.int64)
        for word, _ in found:
            counts[word] += 1
        slots, out = np.cumsum(counts), np.zeros(counts.sum(), np.int32)
        for back, (word, piece) in enumerate(found):
            out[slots[word] - 1 - back] = piece
        return out, counts

    def _spaced(self, chunk: bytes) -> np.ndarray:
        """Ids of a long word or one behind several spaces."""
        word = chunk.lstrip(b" ")
        spaces = len(chunk) - len(word)
        ids = np.zeros(0, np.int32)
        if word:
            word = b" " * bool(spaces) + word
            ids, _ = self._words(np.frombuffer(word, np.uint8), np.array([len(word)]))
            if spaces and ids[0] == self.ids[SPACE]:
                ids = ids[1:]
            elif spaces:
                spaces -= 1
        runs: list[int] = []
        for _ in range(spaces):
            runs.append(1)
            while len(runs) > 1 and runs[-2] + runs[-1] in self.runs:
                runs[-2:] = [runs[-2] + runs[-1]]
        return np.concatenate([np.array([self.ids[SPACE * n] for n in runs], np.int32), ids])

    def _remember(self, hashes: np.ndarray, places: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        """Note the ids of words, in place of others that have the same places in the table."""
        short = counts <= WORD_IDS
        _, last = np.unique(places[short][::-1], return_index=True)
        kept = np.flatnonzero(short)[::-1][last]
        places, counts, begins = places[kept], counts[kept], (np.cumsum(counts) - counts)[kept]
        rows = np.zeros((len(kept), WORD_IDS), np.int32)
        rows[np.arange(WORD_IDS) < counts[:, None]] = ids[spread(begins, counts)]
        self.word_hashes[places], self.word_counts[places], self.word_ids[places] = hashes[kept], counts, rows

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts that each begin with a space, and how many each has."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets) - 1, np.int64)
        space, line = data == 0x20, data == 0x0A
        begin = line.copy()
        begin[1:] |= line[:-1] | space[1:] & ~space[:-1]
        begin[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(begin)
        lengths = np.diff(starts, append=len(data))
        hashes, first, which = np.unique(
            hash_spans(data, starts, starts + lengths, caseless=False), return_index=True, return_inverse=True
        )
        at, size = starts[first], lengths[first]
        odd = (size > LONG_WORD_BYTES) | space[at] & space[np.minimum(at + 1, len(data) - 1)] & (size > 1)
        places = (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)
        known = ~odd & (self.word_hashes[places] == hashes)
        old, new = np.flatnonzero(known), np.flatnonzero(~odd & ~known)
        counts = np.zeros(len(at), np.int64)
        counts[old] = self.word_counts[places[old]]
        found = [(old, self.word_ids[places[old]][np.arange(WORD_IDS) < counts[old, None]])]
        steps = np.flatnonzero(np.diff(np.cumsum(size[new]) // STEP_BYTES)) + 1
        for words in np.split(new, steps):
            ids, counts[words] = self._words(data[spread(at[words], size[words])], size[words])
            self._remember(hashes[words], places[words], ids, counts[words])
            found.append((words, ids))
        for i in np.flatnonzero(odd):
            ids = self._spaced(data[at[i] : at[i] + size[i]].tobytes())
            counts[i] = len(ids)
            found.append((np.array([i]), ids))
        order = np.concatenate([words for words, _ in found])
        slots = np.zeros(len(at), np.int64)
        slots[order] = np.cumsum(counts[order]) - counts[order]
        ids = np.concatenate([ids for _, ids in found])[spread(slots[which], counts[which])]
        total = np.concatenate(([0], np.cumsum(counts[which])))
        return ids, np.diff(total[np.searchsorted(starts, offsets)])

    def encode_column(self, texts: pa.Array) -> pa.Array:
        """The ids of each text as a list, without begin and end ids."""
        texts = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), SPACE, " ")
        texts = pc.replace_substring_regex(texts, r"\A([\s\S])", r" \1")
        ids, counts = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for _, data, offsets in split_column(texts, BATCH_BYTES):
            found = self.encode(data, offsets)
            ids.append(found[0])
            counts.append(found[1])
        return pa.ListArray.from_arrays(np.cumsum(np.concatenate(counts)).astype(np.int32), np.concatenate(ids))

    def decode_column(self, lists: pa.Array) -> pa.Array:
        """The text of each list of ids, without the space that encoding puts in front."""
        bounds = lists.offsets.to_numpy()
        ids = lists.values.to_numpy()[bounds[0] : bounds[-1]]
        sizes = self.text_sizes[ids]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        offsets, data = ends[bounds - bounds[0]], np.empty(ends[-1], np.uint8)
        for first in range(0, len(ids), STEP_IDS):
            step = slice(first, first + STEP_IDS)
            part = self.text_bytes[spread(self.text_starts[ids[step]], sizes[step])]
            data[ends[first] : ends[first] + len(part)] = part
        texts = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(lists), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        )
        try:
            texts = texts.cast(pa.large_string())
        except pa.ArrowInvalid:  # ids of some bytes that are no whole character
            texts = pa.array([text.as_py().decode(errors="replace") for text in texts], pa.large_string())
        return pc.replace_substring_regex(texts, r"\A ", "")


@functools.lru_cache(2)
def codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode(text: Column | str, model: bytes) -> Column:
    """The piece ids of a text column as an array of integers."""

    @F.arrow_udf("array<int>")
    def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = codec(model)
        for texts in in_slices(batches):
            yield encoder.encode_column(texts)

    return encode_pieces(text)


def decode(ids: Column | str, model: bytes) -> Column:
    """The text of a column of piece ids."""

    @F.arrow_udf("string")
    def decode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = codec(model)
        for lists in in_slices(batches):
            yield decoder.decode_column(lists.fill_null([])).cast(pa.string())

    return decode_pieces(ids)


def encode_documents(documents: DataFrame, model: bytes) -> DataFrame:
    """The documents with their piece ids (`piece_ids`) and the text these decode to (`decoded`)."""

    @F.arrow_udf("struct<piece_ids:array<int>,decoded:string>")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        both = codec(model)
        for texts in in_slices(batches):
            ids = both.encode_column(texts)
            decoded = both.decode_column(ids).cast(pa.string())
            yield pa.StructArray.from_arrays([ids, decoded], ["piece_ids", "decoded"])

    encoded = documents.withColumn("_pieces", encode_and_decode("text"))
    found = {name: F.col(f"_pieces.{name}") for name in ("piece_ids", "decoded")}
    return encoded.withColumns(found).drop("_pieces")


def document_pieces(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Digests of every document's piece ids and of the text that they decode to."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return encode_documents(documents, read_model(model or model_path())).select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", "piece_ids").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
