"""Find exact copies with a minimal perfect hash over the distinct digests of texts seen before.

The index is a table of shards of about a thousand digests.  A shard has one slot per digest, with
the full digest and the document that stays, and a small array of seeds.  A lookup joins a document
to its shard, computes the slot from the digest and the seed, and compares all bytes of the digest,
so a text that the index does not know can never pass for a copy.  Digests are grouped before they
are indexed: a text that makes up a third of all rows is one slot, and since the index is a stored
table, Spark can split the join of its copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.blocks import keep_checkpoints, stored
from strata.llm.words import return_memory

#: Digests in a shard, about, and digests per seed.
SHARD, PER_SEED = 1024, 4
_SLOTS = "array<struct<digest: binary, keep_id: bigint, copies: bigint>>"


def digests(docs: DataFrame) -> DataFrame:
    """doc_id and the SHA-256 of each text, after lower-casing A-Z alone; a null text counts as empty."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        for batch in batches:
            texts = pc.ascii_lower(batch["text"].fill_null("")).cast(pa.large_binary())
            found = [hashlib.sha256(x.as_buffer()).digest() for x in texts]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.binary())], ["doc_id", "digest"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(of, "doc_id long, digest binary"))


def _number(first: int) -> Column:
    """31 bits of a digest as a number."""
    return F.conv(F.hex(F.substring("digest", first + 1, 4)), 16, 10).cast("long").bitwiseAND(0x7FFFFFFF)


def _slots(a: np.ndarray, b: np.ndarray, seeds: np.ndarray, size: int) -> np.ndarray:
    return (((a * seeds[:, None]) ^ b) >> 13) % size


def _seeds(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Seeds that give each digest of a shard a slot of its own, and these slots."""
    size = len(numbers)
    parts = -(-size // PER_SEED)
    group = numbers[:, 0] % parts
    order = np.argsort(group, kind="stable")
    at = np.searchsorted(group[order], np.arange(parts + 1))
    seeds, slots, free = np.zeros(parts, np.int64), np.zeros(size, np.int64), np.ones(size, bool)
    for g in np.argsort(-np.diff(at), kind="stable"):
        own = order[at[g]:at[g + 1]]
        begin, found = 1, not len(own)
        while not found:
            tried = np.arange(begin, begin + 1024)
            places = _slots(numbers[own, 1], numbers[own, 2], tried, size)
            apart = np.sort(places, axis=1)
            fits = free[places].all(1) & (apart[:, 1:] != apart[:, :-1]).all(1)
            if fits.any():
                k = int(fits.argmax())
                seeds[g], slots[own], found = tried[k], places[k], True
                free[places[k]] = False
            begin += 1024
            if begin > 1 << 31:
                raise ValueError("two different digests agree in all the bits that choose a slot")
    return seeds, slots


def build_index(found: DataFrame) -> DataFrame:
    """Index of the distinct digests in a table of doc_id and digest; of equal texts the largest doc_id stays."""
    spark = found.sparkSession
    keep_checkpoints(spark)
    groups = stored(found.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("copies")))
    shards = 1 + groups.count() // SHARD

    def shard(table: pa.Table) -> pa.Table:
        table = table.sort_by("digest").combine_chunks()
        numbers = np.stack([table[c].to_numpy() for c in ("a", "b", "c")], axis=1)
        seeds, slots = _seeds(numbers)
        rows = table.select(["digest", "keep_id", "copies"]).take(pa.array(np.argsort(slots))).to_pylist()
        return pa.table({"shard": table["shard"][:1], "seeds": pa.array([seeds.tolist()], pa.list_(pa.int64())),
                         "slots": pa.array([rows], pa.list_(pa.struct([("digest", pa.binary()), ("keep_id", pa.int64()), ("copies", pa.int64())])))})

    return stored(groups.select("digest", "keep_id", "copies", _number(4).alias("a"), _number(8).alias("b"), _number(12).alias("c"),
                          _shard(shards).alias("shard"))
            .groupBy("shard").applyInArrow(shard, f"shard long, seeds array<bigint>, slots {_SLOTS}")
            .withColumn("shards", F.lit(shards)))


def _shard(shards: int) -> Column:
    return F.pmod(_number(0), F.lit(shards))


def look_up(found: DataFrame, index: DataFrame) -> DataFrame:
    """Add keep_id and copies from the index to doc_id and digest; both are null for digests it lacks."""
    first = index.select("shards").first()
    known = index.drop("shards")
    seed = F.get("seeds", F.pmod(F.col("a"), F.size("seeds")).cast("int"))
    slot = F.get("slots", F.pmod(F.shiftright((F.col("b") * seed).bitwiseXOR(F.col("c")), 13), F.size("slots")).cast("int"))
    joined = (found.withColumns({"a": _number(4), "b": _number(8), "c": _number(12), "shard": _shard(first[0] if first else 1)})
              .join(known, "shard", "left").select("doc_id", "digest", slot.alias("slot")))
    same = F.col("slot.digest") == F.col("digest")
    return joined.select("doc_id", "digest", F.when(same, F.col("slot.keep_id")).alias("keep_id"),
                         F.when(same, F.col("slot.copies")).alias("copies"), F.coalesce(same, F.lit(False)).alias("known"))


def find_copies(docs: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """One row per document: doc_id, digest, keep_id, copies, known.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.  With a `history`
    of documents, a text that it holds is known and yields to the history's largest doc_id; other
    texts are grouped among themselves, and the largest doc_id stays.  Without one, the documents are
    their own history.  A null doc_id stays only where its whole group has none; rows that repeat a
    doc_id and a text all name that doc_id.
    """
    keep_checkpoints(docs.sparkSession)
    found = stored(digests(docs))
    if history is None:
        return look_up(found, build_index(found))
    looked_up = stored(look_up(found, build_index(digests(history))))
    new = looked_up.where(~F.col("known")).select("doc_id", "digest")
    own = look_up(new, build_index(new)).withColumn("known", F.lit(False))
    return looked_up.where("known").unionByName(own)


def without_copies(docs: DataFrame) -> DataFrame:
    """The documents less those whose text another one with a larger doc_id has; rows that repeat both are one."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.translate(F.coalesce("text", F.lit("")), upper, upper.lower())
    stay = (find_copies(docs).where(F.col("doc_id").eqNullSafe(F.col("keep_id")))
            .select(F.col("doc_id").alias("_keep_id"), F.col("digest").alias("_kept")).distinct())
    marked = docs.withColumn("_digest", F.unhex(F.sha2(plain, 256)))
    same = (F.col("_digest") == F.col("_kept")) & F.col("doc_id").eqNullSafe(F.col("_keep_id"))
    return marked.join(stay, same, "left_semi").dropDuplicates(["_digest", "doc_id"]).drop("_digest")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    found = find_copies(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "keep_id", F.col("copies").alias("group_size"),
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))
