"""Mix sources to target weights in blocks of words.

Each source is laid out as one long row of words and cut into blocks of a fixed length.  A source
gets as many draws as its target needs; a multinomial draw deals them to the output shards.  The
n-th draw of a source takes the block that a pseudorandom permutation of its block numbers has at
place n, so a block comes a second time only after all others have come once.  Draws and documents
meet by source and block number, which splits a large source evenly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from strata.llm.blocks import keep_checkpoints, stored
from strata.llm.words import return_memory, slices, words_of

#: Words in a block, draws in an output shard, and documents in a stretch of a source, about.
BLOCK_WORDS, SHARD_DRAWS, STRETCH = 128, 1 << 16, 50_000
#: Weights of the sources in order of their names, repeating.
WEIGHTS = (3, 1, 2)


def targets(sizes: list[int], total: float, weights: tuple[int, ...] = WEIGHTS, most: float = 2.0) -> list[float]:
    """Share `total` by repeating weights; what a source may not take goes to the others by weight."""
    found, open_, left = [0.0] * len(sizes), {i for i, s in enumerate(sizes) if s}, total
    while open_:
        weight = sum(weights[i % len(weights)] for i in open_)
        share = {i: left * weights[i % len(weights)] / weight for i in open_}
        full = {i for i in open_ if share[i] > most * sizes[i]}
        for i in full or open_:
            found[i] = most * sizes[i] if full else share[i]
            left -= found[i] if full else 0
        open_ = open_ - full if full else set()
    return found


def permuted(place: np.ndarray, size: int, key: int) -> np.ndarray:
    """Pseudorandom permutation of 0..size-1: a four-round Feistel network, repeated until in range."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    out = place.astype(np.uint64)
    todo = np.ones(len(out), bool)
    while todo.any():
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for turn in range(4):
            mixed = (right + np.uint64((key * 4 + turn) % (1 << 32))) * np.uint64(0x9E3779B97F4A7C15)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(40)) & mask
        out[todo] = left << np.uint64(half) | right
        todo = out >= size
    return out.astype(np.int64)


def word_counts(docs: DataFrame) -> DataFrame:
    """doc_id, source and size, the number of words, of every document."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        for batch in batches:
            for part in slices(batch):
                size = np.diff(words_of(part["text"]).first).astype(np.int64)
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["source"], pa.array(size)], ["doc_id", "source", "size"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                        F.col("text").cast("string").alias("text")).mapInArrow(of, "doc_id long, source string, size long"))


def laid_out(docs: DataFrame) -> DataFrame:
    """Add first, the place of a document's first word in its source; the order is pseudorandom."""
    keep_checkpoints(docs.sparkSession)
    sizes = stored(word_counts(docs))
    stretches = 1 + sizes.count() // STRETCH
    sizes = sizes.withColumn("stretch", F.pmod(F.xxhash64("doc_id", "size"), F.lit(stretches)))
    before = W.partitionBy("source").orderBy("stretch").rowsBetween(W.unboundedPreceding, -1)
    begins = (sizes.groupBy("source", "stretch").agg(F.sum("size").alias("words"))
              .select(F.col("source").alias("of"), F.col("stretch").alias("at"),
                      F.coalesce(F.sum("words").over(before), F.lit(0)).alias("begin")))
    inside = W.partitionBy("source", "stretch").orderBy("doc_id", "size").rowsBetween(W.unboundedPreceding, -1)
    placed = sizes.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    same = placed["source"].eqNullSafe(begins["of"]) & (placed["stretch"] == begins["at"])
    return placed.join(begins, same).select("doc_id", "source", "size", (F.col("begin") + F.col("inside")).alias("first"))


def mix(docs: DataFrame, share: float = 1.5, weights: tuple[int, ...] = WEIGHTS, most: float = 2.0, seed: int = 7,
        block_words: int = BLOCK_WORDS, shard_draws: int = SHARD_DRAWS) -> tuple[DataFrame, DataFrame]:
    """The documents with their place and target, and the mixture as ranges of their words.

    The first table has doc_id, source, size, first, source_size and target.  The second has a row for
    each range that a draw takes from a document: shard, draw, repeat (0 the first time that the block
    comes), doc_id, source, first, start and length, in words.

    Sources are ordered by code point, the null source last, and weighed in turn.  A source's target is
    at most `most` times its size.  A null text has no words; it is listed and never drawn.  The same
    documents give the same mixture, in any order of rows.  Only the totals of each source reach the
    driver.
    """
    spark = docs.sparkSession
    placed = stored(laid_out(docs))
    totals = sorted(((r[0], r[1]) for r in placed.groupBy("source").agg(F.sum("size")).collect()),
                    key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [size for _, size in totals]
    wanted = targets(sizes, share * sum(sizes), weights, most)
    blocks = [-(-size // block_words) for size in sizes]
    draws = [min(int(most * b), round(b * t / s)) if s else 0 for s, t, b in zip(sizes, wanted, blocks)]
    shards = 1 + sum(draws) // shard_draws
    random = np.random.default_rng(seed)
    dealt = []
    for k, n in enumerate(draws):
        counts = random.multinomial(n, np.full(shards, 1 / shards))
        dealt += [(shard, k, blocks[k], int(end - count), int(count))
                  for shard, (end, count) in enumerate(zip(np.cumsum(counts), counts)) if count]

    def drawn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                place = row["begin"] + np.arange(row["count"])
                block = permuted(place % row["blocks"], row["blocks"], seed * 1_000_003 + row["number"])
                same = np.ones(len(place), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                    same * row["shard"], place, place // row["blocks"], same * row["number"], block)],
                    ["shard", "draw", "repeat", "number", "block"])

    listed = spark.createDataFrame([(k, name, size, target) for k, ((name, size), target) in enumerate(zip(totals, wanted))],
                                   "number long, name string, source_size long, target double")
    placed = placed.join(listed, placed["source"].eqNullSafe(listed["name"])).drop("name")
    taken = (spark.createDataFrame(dealt, "shard long, number long, blocks long, begin long, count long")
             .repartition(max(1, min(len(dealt), shards))).mapInArrow(drawn, "shard long, draw long, repeat long, number long, block long"))
    last = F.col("first") + F.col("size")
    held = (placed.where("size > 0").withColumn("block", F.explode(F.sequence(
                F.floor(F.col("first") / block_words), F.floor((last - 1) / block_words))))
            .withColumn("start", F.greatest(F.col("first"), F.col("block") * block_words) - F.col("first"))
            .withColumn("length", F.least(last, (F.col("block") + 1) * block_words) - F.col("first") - F.col("start")))
    ranges = taken.hint("merge").join(held, ["number", "block"]).select("shard", "draw", "repeat", "doc_id", "source", "first", "start", "length")
    return placed.drop("number"), ranges


def take_ranges(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    """The documents as a mixture takes them: one row per document and repeat, with the words taken.

    Neighbouring ranges stay as they stand in the text; others are joined by a line feed.  n_chars, where
    `docs` has it, follows the new text.  Ranges meet their document by doc_id and source, which must not
    repeat among `docs`; rows that repeat both get each other's ranges as well.
    """
    taken = ranges.groupBy(F.col("doc_id").alias("_doc_id"), F.col("source").alias("_source"), "first", "repeat").agg(
        F.sort_array(F.collect_list(F.struct("start", "length"))).alias("_ranges")).drop("first", "repeat")
    joined = docs.join(taken, docs["doc_id"].eqNullSafe(taken["_doc_id"]) & docs["source"].eqNullSafe(taken["_source"]))

    columns = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        for part in (part for batch in batches for part in slices(batch)):
            words, texts = words_of(part["text"]), []
            data = memoryview(words.data)
            for row, spans in enumerate(part["_ranges"].to_pylist()):
                first, last, pieces = words.first[row], words.first[row + 1], []
                for span in spans:
                    begin, end = first + span["start"], min(first + span["start"] + span["length"], last)
                    if pieces and pieces[-1][1] == begin:
                        pieces[-1][1] = end
                    elif begin < end:
                        pieces.append([begin, end])
                texts.append(b"\n".join(bytes(data[words.starts[a] if a > first else words.bounds[row]:words.ends[b - 1] if b < last else words.bounds[row + 1]])
                                        for a, b in pieces).decode())
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if name == "text" else part[name] for name in columns], names=columns)

    found = joined.select(*[docs[c] for c in columns], "_ranges").mapInArrow(cut, docs.schema)
    return found.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in columns else found


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mixture takes, with its source's size and target."""
    placed, ranges = mix(spark.read.parquet(f"{folder}/documents.parquet"))
    taken = ranges.groupBy("doc_id", F.col("source").alias("of"), F.col("first").alias("at")).agg(F.sum("length").alias("taken"))
    taken = taken.withColumnRenamed("doc_id", "id")
    same = placed["doc_id"].eqNullSafe(taken["id"]) & placed["source"].eqNullSafe(taken["of"]) & (placed["first"] == taken["at"]) & (placed["size"] > 0)
    return placed.join(taken, same, "left").select("doc_id", "size", "source_size", "target",
                                                   F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
