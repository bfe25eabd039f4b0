"""Predict a text's language from how short it could be written, by partial matching.

Every language has a tree of byte contexts up to three bytes long.  A byte that followed the longest
context in training is coded by its frequency there; otherwise an escape is paid and the next shorter
context is asked, down to a uniform code.  The language with the shortest code for the whole text
wins.  Statistics are frozen after training, so the cost of a byte depends on four bytes alone and is
looked up in tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.words import LETTERS, LOWER, return_memory, slices, texts_of

#: Labelled documents per language that the trees are grown from, about.
SAMPLE = 2000
#: Symbols that bytes are told apart by: the most frequent ones in training, and one for all others.
SYMBOLS = 64
_ORDER, _BITS = 3, 6
#: Bytes of text at which a lead in code length is fully trusted.
_TRUSTED = 40
UNKNOWN = "und"


def _codes(data: np.ndarray, order: int) -> np.ndarray:
    """Each symbol with the `order` symbols before it, as one number; a text begins after spaces."""
    code = data.astype(np.uint32)
    out = code.copy()
    for k in range(1, order + 1):
        out[k:] |= code[:-k] << np.uint32(_BITS * k)
    return out


class Trees:
    """Code lengths in bits for every language, from counts of (language, four symbols)."""

    def __init__(self, langs: list[str], symbol: np.ndarray, lang: np.ndarray, code: np.ndarray, count: np.ndarray):
        self.langs, self.symbol = langs, symbol
        n = len(langs)
        shorter = np.full((n, 1), np.log2(SYMBOLS))           # uniform code
        for k in range(_ORDER):
            size = SYMBOLS ** (k + 1)
            counts = np.stack([np.bincount(code[lang == x] % size, count[lang == x], size) for x in range(n)])
            shorter = self._bits(counts.reshape(n, -1, SYMBOLS), shorter)
        self.shorter = shorter                                # by three symbols
        contexts = SYMBOLS ** _ORDER
        total = np.stack([np.bincount((code[lang == x] // SYMBOLS), count[lang == x], contexts) for x in range(n)])
        kinds = np.stack([np.bincount((code[lang == x] // SYMBOLS), minlength=contexts) for x in range(n)])
        self.escape = np.where(total > 0, -np.log2(np.maximum(kinds, 1) / np.maximum(total + kinds, 1)), 0).astype(np.float32)
        seen, at = np.unique(code, return_inverse=True)
        self.known = np.zeros(SYMBOLS ** (_ORDER + 1), np.int32)
        self.known[seen] = 1 + np.arange(len(seen))
        self.bits = np.zeros((n, len(seen) + 1), np.float32)
        for x in range(n):
            self.bits[x, 1:] = self.escape[x][seen // SYMBOLS] + self.shorter[x][seen % contexts]
            own = lang == x
            context = code[own] // SYMBOLS
            self.bits[x, 1 + at[own]] = -np.log2(count[own] / (total[x][context] + kinds[x][context]))
        self.shorter = self.shorter.astype(np.float32)

    @staticmethod
    def _bits(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Bits of every symbol after every context of one length, given those of the shorter contexts."""
        total, kinds = counts.sum(2, keepdims=True), (counts > 0).sum(2, keepdims=True)
        contexts = counts.shape[1]
        below = shorter.reshape(len(counts), -1, SYMBOLS if shorter.shape[1] > 1 else 1)
        below = np.tile(below, (1, contexts // below.shape[1], 1)) + np.zeros((1, 1, SYMBOLS))
        pay = np.where(total > 0, -np.log2(np.maximum(kinds, 1) / np.maximum(total + kinds, 1)), 0)
        with np.errstate(divide="ignore"):
            own = -np.log2(counts / np.maximum(total + kinds, 1))
        return np.where(counts > 0, own, pay + below).reshape(len(counts), -1)

    def lengths(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Bits of each text by language; texts must not be empty."""
        code = _codes(self.symbol[data], _ORDER)
        for k in range(_ORDER):                               # contexts end where the text begins
            at = bounds[:-1][bounds[:-1] + k < bounds[1:]] + k
            code[at] &= np.uint32(SYMBOLS ** (k + 1) - 1)
        known = self.known[code]
        new = np.flatnonzero(known == 0)
        context, short = code[new] >> np.uint32(_BITS), code[new] & np.uint32(SYMBOLS ** _ORDER - 1)
        out = np.empty((len(self.langs), len(bounds) - 1))
        for x in range(len(self.langs)):
            bits = self.bits[x][known]
            bits[new] = self.escape[x][context] + self.shorter[x][short]
            out[x] = np.add.reduceat(bits, bounds[:-1], dtype=np.float64)
        return out


def _sampled(docs: DataFrame, training: Column, sample: int) -> DataFrame:
    """About `sample` labelled texts of each language, chosen by a hash of doc_id."""
    labelled = docs.where(training & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n"))         # a row per language: a few hundred at most
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.least(F.lit(1.0), F.lit(float(sample)) / F.col("n"))
    return labelled.join(F.broadcast(sizes), "lang").where(place < share).select("lang", "text")


def grow_trees(docs: DataFrame, training: Column, sample: int = SAMPLE) -> Trees | None:
    """Trees of all languages in the rows where `training` holds; None if there are none."""
    chosen = _sampled(docs, training, sample)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, bounds = texts_of(part["text"])
                data = LETTERS[data].astype(np.uint32)
                code = data.copy()
                for k in range(1, _ORDER + 1):                # four whole bytes; symbols are chosen later
                    before = np.append(np.full(k, 32, np.uint32), data[:-k])
                    for j in range(k):
                        at = bounds[:-1][bounds[:-1] + j < bounds[1:]] + j
                        before[at] = 32
                    code |= before << np.uint32(8 * k)
                langs = np.array(part["lang"].to_pylist(), object)
                owner = np.repeat(np.arange(len(langs)), np.diff(bounds))
                for lang in sorted(set(langs)):
                    found, n = np.unique(code[(langs == lang)[owner]], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found.astype(np.int64)), pa.array(n)],
                                                     ["lang", "code", "n"])

    counts = (chosen.mapInArrow(counted, "lang string, code long, n long")
              .groupBy("lang", "code").agg(F.sum("n").alias("n")).toArrow())
    if not counts.num_rows:
        return None
    names = counts["lang"].to_pylist()
    langs = sorted(set(names))
    place = {x: k for k, x in enumerate(langs)}
    lang = np.array([place[x] for x in names])
    code, count = counts["code"].to_numpy(), counts["n"].to_numpy().astype(float)
    often = np.bincount(code & 255, count, 256)
    often[32] = np.inf                                        # a text begins after spaces: symbol 0
    symbol = np.full(256, SYMBOLS - 1, np.uint32)
    top = np.argsort(-often, kind="stable")[:SYMBOLS - 1]
    symbol[top] = np.arange(len(top))
    packed = sum(symbol[(code >> (8 * k)) & 255].astype(np.int64) << (_BITS * k) for k in range(_ORDER + 1))
    both, which = np.unique(lang.astype(np.int64) << 32 | packed, return_inverse=True)
    return Trees(langs, symbol[LETTERS], both >> 32, both & 0xFFFFFFFF, np.bincount(which, count))


def predict(docs: DataFrame, trees: Trees | None, carried: Column | None = None) -> DataFrame:
    """doc_id, lang_pred, score and bits of every document, from its whole text alone.

    `carried`, a column computed from a row of `docs`, is returned with that row as `carried`, and so is
    its `text`.
    `bits` is the mean code length of a byte in the predicted language.  A text that is null or has no
    letter is "und", with score 0 and no bits, and so is every text when no language was learnt.  Of
    languages with equal code lengths, the first by name is taken.  Columns other than doc_id and text
    are ignored.
    """
    carries = carried is not None
    packed = docs.sparkSession.sparkContext.broadcast(
        None if trees is None else (trees.langs, trees.symbol, np.flatnonzero(trees.known).astype(np.uint32), trees.bits, trees.escape, trees.shorter))

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        own = None
        if packed.value is not None:
            own = Trees.__new__(Trees)
            own.langs, own.symbol, seen, own.bits, own.escape, own.shorter = packed.value
            own.known = np.zeros(SYMBOLS ** (_ORDER + 1), np.int32)
            own.known[seen] = 1 + np.arange(len(seen))
        for batch in batches:
            for part in slices(batch, most=2 << 20):
                data, bounds = texts_of(part["text"])
                spoken = _has_letter(part["text"], data, bounds)
                n = part.num_rows
                lang, score, bits = np.full(n, UNKNOWN, object), np.zeros(n), np.full(n, np.nan)
                full = np.diff(bounds) > 0
                if own is not None and full.any():
                    sizes = np.diff(bounds)[full]
                    length = own.lengths(data, np.append(bounds[:-1][full], len(data)))
                    best = length.argmin(0)
                    least = length.min(0)
                    weight = np.minimum(1, _TRUSTED / sizes)
                    sure = 1 / np.exp2(-(length - least) * weight).sum(0)
                    use = spoken[full]
                    at = np.flatnonzero(full)[use]
                    lang[at] = np.array(own.langs, object)[best[use]]
                    score[at], bits[at] = sure[use], (least / sizes)[use]
                given = [part["carried"], part["text"]] if carries else []
                yield pa.RecordBatch.from_arrays([part["doc_id"], *given, pa.array(lang, pa.string()), pa.array(score),
                                                  pa.array(bits, from_pandas=True)], names)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *([carried.alias("carried")] if carries else []),
                       F.col("text").cast("string").alias("text"))
    schema = T.StructType([*(rows.schema if carries else rows.schema[:1]), T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType()), T.StructField("bits", T.DoubleType())])
    names = schema.names
    return rows.mapInArrow(of, schema)


def _has_letter(texts: pa.Array, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    lower = LOWER[data]
    plain = np.append(0, np.cumsum((lower >= 97) & (lower <= 122)))[bounds]
    found = np.diff(plain) > 0
    for k in np.flatnonzero(~found & (np.diff(bounds) > 0)):
        found[k] = any(c.isalpha() for c in texts[int(k)].as_py())
    return found


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; those with a crc32 of 2 modulo 4 are held out of training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = predict(docs, grow_trees(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits")
