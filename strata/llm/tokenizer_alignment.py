"""Align the tokens that two vocabularies give the same texts.

Both token lists of a batch of texts are flattened, with the text that each token came from, and summed
up to byte offsets within each text.  A hash join of both tables on (text, end) finds the offsets where
a token of either kind ends; they cut the text into groups.  Tokens whose bytes overlap are linked.
How many documents link two token ids is counted per batch and added up by Spark.
"""

from __future__ import annotations

import base64
import hashlib
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.blocks import keep_checkpoints
from strata.llm.words import slices

#: How the byte-level vocabulary splits a text before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: One row per document; and one row without `row` per batch, with its distinct id pairs and their documents.
_ALIGNED = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
            "pairs array<long>, times array<int>")
_B_BITS = 32


class Vocabularies:
    """Ids and bytes of the tokens of a byte-level vocabulary (A) and one of pieces (B)."""

    def __init__(self, ranks: str, pieces: bytes):
        by_bytes = {base64.b64decode(a): int(b) for a, b in map(str.split, ranks.splitlines())}
        self.a = tiktoken.Encoding("a", pat_str=_SPLIT, mergeable_ranks=by_bytes, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        a_bytes = [b""] * (1 + max(by_bytes.values()))
        for token, number in by_bytes.items():
            a_bytes[number] = token
        b_bytes = []
        for k in range(self.b.get_piece_size()):
            piece = self.b.id_to_piece(k)
            b_bytes.append(bytes([int(piece[3:-1], 16)]) if self.b.is_byte(k) else piece.replace("▁", " ").encode())
        self.a_bytes, self.b_bytes = pa.array(a_bytes, pa.large_binary()), pa.array(b_bytes, pa.large_binary())
        self.numbers = pa.array([str(k) for k in range(max(len(a_bytes), len(b_bytes)))], pa.large_string())

    def encode(self, texts: list[str]) -> tuple[pa.Array, pa.Array]:
        """Ids of a space and each text, by both vocabularies; the second adds the space itself."""
        a = self.a.encode_ordinary_batch([" " + text for text in texts], num_threads=1)
        b = self.b.encode(texts, num_threads=1)
        kind = pa.large_list(pa.int32())
        return pa.array(a, kind), pa.array(b, kind)


def _lossless(ids: pa.Array, token_bytes: pa.Array, spaced: list[bytes]) -> np.ndarray:
    """Whether the joined bytes of each text's tokens are those of the text after a space."""
    joined = token_bytes.take(ids.flatten())
    at = np.frombuffer(joined.buffers()[1], np.int64)[np.asarray(ids.offsets)] if len(joined) else np.zeros(len(spaced) + 1, np.int64)
    data = joined.buffers()[2].to_pybytes() if len(joined) else b""
    return np.array([data[a:b] == text for a, b, text in zip(at[:-1].tolist(), at[1:].tolist(), spaced)], bool)


def _token_table(ids: pa.Array, token_bytes: pa.Array) -> pa.Table:
    """One row per token: its text, id, place among all tokens, and first and last byte offset in the text."""
    flat, text = ids.flatten(), pc.list_parent_indices(ids).cast(pa.int64())
    size = pc.binary_length(token_bytes).take(flat)
    total = pc.cumulative_sum(size.cast(pa.int64()))
    before = np.append(0, np.asarray(total))[np.asarray(ids.offsets)[:-1]]   # bytes of all earlier texts
    end = pc.subtract(total, pa.array(before).take(text))
    return pa.table({"text": text, "id": flat, "at": pa.array(np.arange(len(flat))), "start": pc.subtract(end, size), "end": end})


def _mark(separator: str) -> pa.Scalar:
    return pa.scalar(separator, pa.large_string())


def _grouped(ids: pa.Array, last: np.ndarray, numbers: pa.Array) -> pa.Array:
    """Decimal ids of each group, joined by commas; `last` holds the place of each group's last token."""
    return pc.binary_join(pa.LargeListArray.from_arrays(np.append(0, last + 1), numbers.take(ids)), _mark(","))


def align(texts: list[str], known: Vocabularies) -> dict[str, pa.Array]:
    """The columns of `_ALIGNED` from n_a on, one row per text, and the tables' counts over distinct pairs last."""
    a_ids, b_ids = known.encode(texts)
    spaced = [b" " + text.encode() for text in texts]
    whole = _lossless(a_ids, known.a_bytes, spaced) & _lossless(b_ids, known.b_bytes, spaced) & np.array([len(x) > 1 for x in spaced], bool)
    if not whole.all():
        nothing = pa.array([[]], a_ids.type)
        keep = pa.array(np.where(whole, np.arange(len(texts)), len(texts)))
        a_ids, b_ids = (pa.concat_arrays([x, nothing]).take(keep) for x in (a_ids, b_ids))
    a, b = _token_table(a_ids, known.a_bytes), _token_table(b_ids, known.b_bytes)
    n = len(texts)

    both = a.select(["text", "end", "at"]).join(b.select(["text", "end", "at"]), ["text", "end"], join_type="inner",
                                                right_suffix="_b", use_threads=False).sort_by("at")
    a_last, b_last = np.asarray(both["at"]), np.asarray(both["at_b"])
    groups = np.bincount(np.asarray(both["text"]), minlength=n)
    lines = pc.binary_join_element_wise(_grouped(a["id"].combine_chunks(), a_last, known.numbers),
                                        _grouped(b["id"].combine_chunks(), b_last, known.numbers), _mark("|"))
    written = pc.binary_join(pa.LargeListArray.from_arrays(np.append(0, np.cumsum(groups)), lines), _mark(";"))
    digests = [hashlib.sha256(x.as_buffer()).hexdigest() if k else "" for k, x in zip(groups.tolist(), written)]

    base = np.cumsum([0, *map(len, spaced)])[:-1]                       # offsets that grow from text to text
    b_end = np.asarray(b["end"]) + base[np.asarray(b["text"])]
    a_base = base[np.asarray(a["text"])]
    first = np.searchsorted(b_end, np.asarray(a["start"]) + a_base, "right")
    links = np.searchsorted(b_end, np.asarray(a["end"]) + a_base, "left") - first + 1
    of_a = np.repeat(np.arange(len(a)), links)
    of_b = np.arange(len(of_a)) - np.repeat(np.cumsum(links) - links - first, links)
    linked = pa.table({"text": a["text"].take(pa.array(of_a)),
                       "pair": np.asarray(a["id"]).astype(np.int64)[of_a] << _B_BITS | np.asarray(b["id"])[of_b]})
    per_text = linked.group_by(["text", "pair"], use_threads=False).aggregate([([], "count_all")]).sort_by("text")
    docs = per_text.group_by("pair", use_threads=False).aggregate([([], "count_all")])

    owner = np.asarray(per_text["text"])
    bounds = np.append(np.searchsorted(owner, np.arange(n)), len(owner)).astype(np.int32)
    times = per_text["count_all"].combine_chunks().cast(pa.int32())
    return {
        "n_a": pc.list_value_length(a_ids), "n_b": pc.list_value_length(b_ids), "n_groups": pa.array(groups),
        "n_links": pa.array(np.diff(np.append(0, np.cumsum(np.asarray(times)))[bounds])), "groups_sha256": pa.array(digests, pa.string()),
        "pairs": pa.ListArray.from_arrays(pa.array(bounds), per_text["pair"].combine_chunks()),
        "times": pa.ListArray.from_arrays(pa.array(bounds), times),
        "counted": docs["pair"].combine_chunks(), "docs": docs["count_all"].combine_chunks().cast(pa.int32()),
    }


def _row(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


_known: dict[tuple[str, str], Vocabularies] = {}


def aligned_batches(docs: DataFrame, ranks: str, pieces: str) -> DataFrame:
    """Every document with its distinct linked id pairs, and each batch's pairs with their documents."""
    with open(ranks, encoding="utf-8") as a, open(pieces, "rb") as b:
        sent = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))    # two vocabulary files

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (ranks, pieces) not in _known:
            _known[ranks, pieces] = Vocabularies(*sent.value)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in slices(batch):
                found = align([text or "" for text in part["text"].to_pylist()], _known[ranks, pieces])
                n = part.num_rows
                counts = [found.pop("counted"), found.pop("docs")]
                yield pa.RecordBatch.from_pydict({"row": pa.array(np.arange(row, row + n)), "doc_id": part["doc_id"]}
                                                 | {k: v if isinstance(v.type, pa.ListType) or v.type == pa.string() else v.cast(pa.int64())
                                                    for k, v in found.items()})
                row += n
                none, text = pa.nulls(1, pa.int64()), pa.nulls(1, pa.string())
                yield pa.RecordBatch.from_arrays([none, none, none, none, none, none, text, *map(_row, counts)],
                                                 ["row", "doc_id", *found])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(of, _ALIGNED)


def align_vocabularies(docs: DataFrame, ranks: str, pieces: str) -> tuple[DataFrame, DataFrame]:
    """How two vocabularies cut the same texts: a row per document, and the linked pairs of token ids.

    `ranks` is the path of a byte-level rank file, `pieces` that of a piece model with byte fallback.
    Documents: doc_id, n_a, n_b (tokens), n_groups, n_links, groups_sha256, n_best (links whose pair is
    in more documents than any other pair of its A id, or as many), count_sum (documents of the pair,
    added up over links).  Pairs: a_id, b_id, docs, best.  A text that is null, empty, or not given back
    by both vocabularies has zeros and an empty digest.  Rows that repeat a doc_id, or have none, are kept
    and counted each; columns other than doc_id and text are ignored.

    The aligned batches are written to the shared checkpoint folder once and read for counts and sums.
    Spark broadcasts the pair counts only if they turn out small; otherwise both sides are shuffled by
    pair, and a pair that most documents have is split among tasks.
    """
    spark = docs.sparkSession
    keep_checkpoints(spark)
    path = f"{spark.sparkContext.getCheckpointDir()}/aligned-{uuid.uuid4().hex}"
    aligned_batches(docs, ranks, pieces).write.parquet(path)
    rows = spark.read.parquet(path)

    batches = rows.where(F.col("row").isNull())
    each = F.explode(F.arrays_zip("pairs", "times")).alias("x")
    counts = batches.select(each).groupBy(F.col("x.pairs").alias("pair")).agg(F.sum("x.times").alias("docs"))
    a_id = F.shiftright("pair", _B_BITS)
    pairs = counts.withColumn("best", F.col("docs") == F.max("docs").over(Window.partitionBy(a_id)))

    texts = rows.where(F.col("row").isNotNull())
    links = texts.select("row", each).select("row", F.col("x.pairs").alias("pair"), F.col("x.times").alias("times"))
    sums = links.join(pairs, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("docs")).alias("count_sum"))
    zero = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")]
    documents = (texts.drop("pairs", "times").join(sums, "row", "left")
                 .select("doc_id", "n_a", "n_b", "n_groups", "n_links", *zero, "groups_sha256"))
    b_id = F.col("pair").bitwiseAND(F.lit((1 << _B_BITS) - 1))
    return documents, pairs.select(a_id.alias("a_id"), b_id.alias("b_id"), "docs", "best")


def aligned_documents(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """All documents, aligned between a byte-level vocabulary and one of pieces.

    `vocabularies` is the folder of the vocabulary files, by default the one that TOKENIZER_DIR names.
    """
    path = vocabularies or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return align_vocabularies(docs, os.path.join(path, "byte_bpe_50k.tiktoken"), os.path.join(path, "piece_bpe_32k.model"))[0]
