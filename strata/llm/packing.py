"""Pack tokenised documents into sequences of a fixed length.

Texts are tokenised where they are read; only the lengths of pieces are shuffled.  Each group of
pieces is packed online by best fit with a fixed number of open sequences: a piece goes where the
least space stays free, found in one step from a bitset of the free spaces at hand.  When too many
sequences are open, the fullest is closed.  The longest pieces of a group arrive first, so the short
ones fill the gaps that they leave.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.words import return_memory, slices, spans, words_of

#: Open sequences of a group, and documents in a group, about.
OPEN, GROUP_DOCS = 1 << 16, 100_000
_PIECE = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Known segments that an encoder keeps, and bytes of text that it works on at once: workers live on with both.
_KNOWN, _SLICE_BYTES = 400_000, 1 << 19
#: How the vocabulary splits a text before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoder:
    """Token ids of whole texts, each followed by an end id.

    Byte-level BPE never merges across a segment, which is a word with the white-space character
    before it.  Segments repeat, so each is tokenised once, by the vocabulary's rank file, and its ids
    are copied.  Texts with white space beyond ASCII, or with a control token's string, are tokenised
    whole by the tokenizer file.
    """

    def __init__(self, tokenizer: str, ranks: str, end: int):
        self.model = Tokenizer.from_str(tokenizer)
        by_bytes = {base64.b64decode(a): int(b) for a, b in map(str.split, ranks.splitlines())}
        self.segment = tiktoken.Encoding("segments", pat_str=_SPLIT, mergeable_ranks=by_bytes, special_tokens={})
        self.control = [t.content.encode() for t in self.model.get_added_tokens_decoder().values()]
        self.end = end
        self._forget()

    def _forget(self) -> None:
        self.names, self.at = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.begins, self.pool = np.array([0, 1]), np.array([self.end], np.uint32)  # entry 0 is the end

    def _learn(self, names: np.ndarray, texts: list[str]) -> None:
        ids = [self.segment.encode_ordinary(x) for x in texts]
        entries = len(self.begins) - 1 + np.arange(len(ids))
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        self.begins = np.append(self.begins, self.begins[-1] + np.cumsum(sizes))
        self.pool = np.append(self.pool, np.fromiter((i for x in ids for i in x), np.uint32, int(sizes.sum())))
        names, entries = np.append(self.names, names), np.append(self.at, entries)
        order = np.argsort(names, kind="stable")
        self.names, self.at = names[order], entries[order]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and where each text's ids begin, with their number at the end."""
        words = words_of(texts)
        data, bounds = words.data, words.bounds
        following = np.append(data[1:], 0) if len(data) else data
        odd = (data >= 0xE1) & (data <= 0xE3) | (data == 0xC2) & ((following == 0x85) | (following == 0xA0))
        whole = np.diff(np.append(0, np.cumsum(odd))[bounds]) > 0
        raw = data.tobytes()
        for token in self.control:
            at = raw.find(token)
            while at >= 0:
                whole[np.searchsorted(bounds, at, "right") - 1] = True
                at = raw.find(token, at + 1)
        text = words.text
        cuts = np.unique(np.concatenate([bounds[:-1][np.diff(bounds) > 0], np.maximum(words.starts - 1, bounds[text])]))
        owner = np.searchsorted(bounds, cuts, "right") - 1
        ends = np.append(cuts[1:], len(data))
        use = ~whole[owner]
        cuts, ends, owner = cuts[use], ends[use], owner[use]
        names = spans(data, cuts, ends)
        name, first, which = np.unique(names, return_index=True, return_inverse=True)
        if len(self.names) + len(name) > _KNOWN:
            self._forget()
        new = ~np.isin(name, self.names, assume_unique=True)
        self._learn(name[new], [raw[a:b].decode() for a, b in zip(cuts[first[new]].tolist(), ends[first[new]].tolist())])
        entry = self.at[np.searchsorted(self.names, name)][which] if len(name) else np.zeros(0, np.int64)
        at = np.searchsorted(owner, np.arange(len(bounds) - 1), "right")
        entry = np.insert(entry, at, 0)                      # the end id of each text
        owner = np.insert(owner, at, np.arange(len(bounds) - 1))
        sizes = np.diff(self.begins)[entry]
        stop = np.cumsum(sizes)
        ids = self.pool[np.repeat(self.begins[entry] - stop + sizes, sizes) + np.arange(stop[-1] if len(stop) else 0)]
        begins = np.append(0, stop[np.append(owner[1:] != owner[:-1], True)]) if len(owner) else np.zeros(1, np.int64)
        if whole.any():
            parts = np.split(ids, begins[1:-1])
            for k in np.flatnonzero(whole):
                own = self.model.encode(raw[bounds[k]:bounds[k + 1]].decode(), add_special_tokens=False).ids
                parts[k] = np.array([*own, self.end], np.uint32)
            ids, begins = np.concatenate(parts), np.append(0, np.cumsum([len(p) for p in parts]))
        return ids, begins


_encoders: dict[tuple[int, int], Encoder] = {}


def _encoder(tokenizer: str, ranks: str, end: int) -> Encoder:
    key = (zlib.crc32(tokenizer.encode()), end)
    if key not in _encoders:
        _encoders[key] = Encoder(tokenizer, ranks, end)
    return _encoders[key]


def cut_pieces(docs: DataFrame, vocabulary: str, end: int, size: int) -> DataFrame:
    """Token ranges of at most `size` that cover each document and its end id; the first may be shorter."""
    files = []
    for name in (f"{vocabulary}.json", f"{vocabulary}.tiktoken"):
        with open(name, encoding="utf-8") as file:
            files.append(file.read())
    sent = docs.sparkSession.sparkContext.broadcast(files)  # two vocabulary files

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        encode = _encoder(*sent.value, end)
        for batch in batches:
            for part in slices(batch, most=_SLICE_BYTES):
                ids, begins = encode(part["text"])
                length = np.diff(begins)
                pieces = -(-length // size)
                doc = np.repeat(np.arange(len(length)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                stop = length[doc] - (pieces[doc] - 1 - piece) * size
                start = np.maximum(stop - size, 0)
                data = memoryview(np.ascontiguousarray(ids, "<u4")).cast("B")
                crc = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip((begins[doc] + start).tolist(), (begins[doc] + stop).tolist())]
                yield pa.RecordBatch.from_arrays([part["doc_id"].take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start),
                                                  pa.array(stop - start), pa.array(crc, pa.int64())], schema=_PIECE)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(of, PIECES)


def best_fit(lengths: list[int], size: int, most_open: int = OPEN) -> tuple[list[int], list[int]]:
    """For pieces in order of arrival: the number of each one's sequence, and its place there."""
    open_with: list[list[int]] = [[] for _ in range(size + 1)]   # open sequences by free space
    free_spaces, n_open, opened = 0, 0, 0                        # bit f: some sequence has f free
    sequence, offset = [], []
    for length in lengths:
        fitting = free_spaces >> length
        if fitting and length:
            free = length + (fitting & -fitting).bit_length() - 1
            own = open_with[free].pop()
            if not open_with[free]:
                free_spaces ^= 1 << free
            n_open -= 1
        else:
            own, free, opened = opened, size, opened + 1
            if n_open >= most_open:
                fullest = (free_spaces & -free_spaces).bit_length() - 1
                open_with[fullest].pop()
                if not open_with[fullest]:
                    free_spaces ^= 1 << fullest
                n_open -= 1
        sequence.append(own)
        offset.append(size - free)
        if free > length:
            open_with[free - length].append(own)
            free_spaces |= 1 << (free - length)
            n_open += 1
    return sequence, offset


def pack(docs: DataFrame, vocabulary: str, end: int, size: int = 1024, most_open: int = OPEN) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    `vocabulary` is the path of a byte-level BPE vocabulary without its suffix: the tokenizer file ends
    in .json, the rank file in .tiktoken.  A null or empty text is its end id
    alone.  Rows that repeat a doc_id are packed each; a null doc_id is kept.  Columns other than
    doc_id and text are ignored.
    """
    groups = 1 + docs.count() // GROUP_DOCS

    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("ids_crc32", "ascending"), ("doc_id", "ascending"), ("piece", "ascending")])
        sequence, offset = best_fit(table["length"].to_pylist(), size, most_open)
        group = table["group"][0].as_py()
        return (table.drop_columns("group").append_column("sequence_id", pa.array(np.array(sequence, np.int64) * groups + group))
                .append_column("offset", pa.array(offset, pa.int64())))

    pieces = cut_pieces(docs, vocabulary, end, size)
    return (pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
            .groupBy("group").applyInArrow(place, f"{PIECES}, sequence_id long, offset long"))


def packed_documents(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """All documents in sequences of 1024 tokens of a public byte-level vocabulary; id 2 ends each.

    `vocabularies` is the folder of the vocabulary files, by default the one that TOKENIZER_DIR names.
    """
    path = os.path.join(vocabularies or os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    return pack(spark.read.parquet(f"{folder}/documents.parquet"), path, end=2)
