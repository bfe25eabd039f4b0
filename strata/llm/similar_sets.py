"""Link documents whose sets of word shingles are similar, and name the component of each.

Two sets link when their Jaccard similarity reaches a threshold.  The join runs in four steps:

1. Blocks of documents ask how many documents have each of their shingles.  A set with too few shared
   shingles has no partner.  The rest keep a sorted array of shingles, bitmaps of hashed shingles, and
   the rarest shingles, of which linked sets always have one in common.
2. Every set is compared with a few hubs: sets that many of its rare shingles lead to.  This joins
   most copies of one text at a cost that grows with their number, not with its square.
3. A tile holds the sets of one size band that share rare shingles.  Tiles within one component are
   done.  In others, each set is compared with the one of another component whose bitmap is nearest.
4. Of what is still apart, sets are paired when the bits in which their bitmaps differ leave room for
   enough overlap; the sorted arrays decide.

Large tiles are cut into cells of bounded size.  Nothing is sampled: hubs only save later work.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from strata.llm import blocks
from strata.llm.components import components
from strata.llm.words import LOWER, join, mix, return_memory, slices, windows, words_of

#: Largest ratio of sizes in a band; linked sets lie in one band or in neighbours.
BAND = 1.4
#: Widest bitmap in bits, sets of a cell, and hubs that each set is compared with.
WIDEST, CELL, HUBS = 4096, 2048, 4
_SETS = "doc_id long, n_shingles long, node long, names binary, band int, own_bits binary, next_bits binary, rare array<bigint>"
_SETS_OUT = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("node", pa.int64()), ("names", pa.binary()), ("band", pa.int32()),
                       ("own_bits", pa.binary()), ("next_bits", pa.binary()), ("rare", pa.list_(pa.int64()))])
_PAIRS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each text, one text after another, and where each text's begin.

    A text of fewer than `n` words has its whole sequence as its only shingle; one without words has none.
    """
    words = words_of(texts, LOWER)
    sizes = np.diff(words.first)
    text = words.text
    name = windows(words.names, n)
    inside = text[:len(name)] == text[len(text) - len(name):]
    name, owner = name[inside], text[:len(name)][inside]
    for size in range(1, n):
        short = np.flatnonzero(sizes == size)
        at = words.first[short]
        whole = words.names[at]
        for k in range(1, size):
            whole = join(whole, words.names[at + k])
        name, owner = np.append(name, mix(whole + np.uint64(size))), np.append(owner, short)
    order = np.lexsort((name, owner))
    name, owner = name[order], owner[order]
    if len(name):
        new = np.append(True, (name[1:] != name[:-1]) | (owner[1:] != owner[:-1]))
        name, owner = name[new], owner[new]
    return name, np.searchsorted(owner, np.arange(len(sizes) + 1))


def _bitmap(names: np.ndarray, band: int) -> bytes:
    """Bits of hashed shingles; all sets of a band get the same width."""
    width = min(WIDEST, 64 << max(0, math.ceil(math.log2(BAND ** (band + 1) / 16))))
    bits = np.zeros(width, bool)
    bits[(names >> np.uint64(7)) & np.uint64(width - 1)] = True
    return np.packbits(bits).tobytes()


def shingle_sets(docs: DataFrame, n: int, percent: int, block_bytes: int = blocks.BLOCK_BYTES) -> DataFrame:
    """doc_id, n_shingles and node, a name of the set, of every document; node is null for an empty set.

    Sets that may have a partner also have names, band, own_bits, next_bits and rare.
    """
    blocked, count = blocks.in_blocks(docs, block_bytes)
    buckets = 1 + count // 2

    def sets_of(texts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        names, at, total = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)], 0
        for part in slices(texts):
            name, begins = shingles(part["text"], n)
            names.append(name)
            at.append(begins[1:] + total)
            total += len(name)
        return np.concatenate(names), np.concatenate(at)

    def ask(texts: pa.Table) -> pa.Table:
        name, held = np.unique(sets_of(texts.combine_chunks())[0], return_counts=True)
        return blocks.question(texts["block"][0].as_py(), name, np.minimum(held, 255).astype(np.uint8), buckets, short=True)

    def frequency(names: np.ndarray, held: np.ndarray, at: np.ndarray) -> list[bytes]:
        """Documents with each shingle, as eighths of a power of two; 0 means one document."""
        order = np.argsort(names, kind="stable")
        run = blocks.runs(names[order])
        level = np.zeros(len(names), np.uint8)
        if len(run):
            level[order] = np.ceil(8 * np.log2(np.bincount(run, held[order])))[run]
        return [level[a:b].tobytes() for a, b in zip(at[:-1], at[1:])]

    def keep(_: int, texts: pa.Table, answers: list[bytes]) -> pa.Table:
        if not texts.num_rows:
            return _SETS_OUT.empty_table()
        name, at = sets_of(texts)
        level = np.frombuffer(b"".join(answers), np.uint8)[np.searchsorted(np.unique(name), name)]
        size = np.diff(at)
        shared = np.diff(np.append(0, np.cumsum(level > 0))[at])
        total = np.append(np.uint64(0), np.cumsum(mix(name ^ np.uint64(0x5DEECE66D))))[at]
        node = mix(total[1:] - total[:-1] + size.astype(np.uint64)).view(np.int64)
        rows = []
        for k in range(len(size)):
            if not size[k] or 100 * shared[k] < percent * size[k]:
                rows.append((None,) * 5)
                continue
            own, often = name[at[k]:at[k + 1]], level[at[k]:at[k + 1]]
            first = size[k] - -(-percent * size[k] // 100) + 1     # linked sets share one of so many rarest
            rare = np.lexsort((own, often))[:first]
            band = int(math.log(size[k]) / math.log(BAND))
            rows.append((own.tobytes(), band, _bitmap(own, band), _bitmap(own, band + 1), own[rare[often[rare] > 0]].view(np.int64)))
        names, band, own_bits, next_bits, rare = zip(*rows)
        return pa.Table.from_arrays([texts["doc_id"], pa.array(size), pa.array(node, mask=size == 0), pa.array(names, pa.binary()), pa.array(band, pa.int32()),
                                     pa.array(own_bits, pa.binary()), pa.array(next_bits, pa.binary()), pa.array(rare, pa.list_(pa.int64()))], schema=_SETS_OUT)

    asked = blocked.groupBy("block").applyInArrow(ask, blocks.ASKED)
    return blocks.with_answers(blocked, blocks.answered(asked, frequency, np.uint32, np.uint8), keep, _SETS)


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose sets are similar, by intersecting their sorted arrays."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        for batch in batches:
            linked = []
            for left, right in zip(batch["left"], batch["right"]):
                x, y = np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64)
                x, y = (x, y) if len(x) < len(y) else (y, x)
                both = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    arrays = sets.select("node", "names")
    return (pairs.join(arrays.select(F.col("node").alias("b"), F.col("names").alias("right")), "b")
            .join(arrays.select(F.col("node").alias("a"), F.col("names").alias("left")), "a")
            .select("a", "b", "left", "right").mapInArrow(check, "a long, b long"))


def _hub_pairs(sets: DataFrame) -> DataFrame:
    """For each set the hubs that most of its rare shingles lead to; a shingle leads to its smallest sets by hash."""
    tiles = sets.select("node", F.explode("rare").alias("rare"))
    orders = [F.struct(F.xxhash64("node", F.lit(k)), "node") for k in range(3)]
    hubs = tiles.groupBy("rare").agg(F.array(*[F.min(x)["node"] for x in orders]).alias("hubs"), F.count("*").alias("n")).where("n > 1")
    met = (tiles.join(hubs, "rare").select(F.col("node").alias("a"), F.explode("hubs").alias("b")).where("a != b")
           .groupBy("a", "b").agg(F.count("*").alias("met")))
    place = F.row_number().over(W.partitionBy("a").orderBy(F.desc("met"), "b"))
    return met.withColumn("place", place).where(F.col("place") <= HUBS).select("a", "b")


def _cells(sets: DataFrame, roots: DataFrame) -> DataFrame:
    """Sets that share rare shingles but not the component, dealt into cells.

    A shingle's lead is its smallest set by hash.  Copies of one text share many rare shingles, and mostly
    one lead, so a tile holds all sets of a size band that share a rare shingle with one lead.  Sets of a
    tile's largest component meet only the others; the others meet all.  Both are cut into parts of about
    CELL sets, and a cell holds two parts.
    """
    placed = (sets.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"), "band", F.explode("rare").alias("rare"))
              .select("node", "root", "band", "rare", F.explode(F.array("band", F.col("band") + 1)).alias("tile")))
    own = F.col("band") == F.col("tile")
    leads = (placed.groupBy("rare", "tile").agg(F.min(F.struct(F.xxhash64("node"), "node"))["node"].alias("lead"), F.min("root").alias("low"),
                                                F.max("root").alias("high"), F.max(own.cast("int")).alias("own"))
             .where("low != high and own = 1").select("rare", "tile", "lead"))
    members = placed.join(leads, ["rare", "tile"]).select("lead", "tile", "node", "root", own.alias("own")).distinct()
    tiles = (members.groupBy("lead", "tile", "root").agg(F.count("*").alias("n"))
             .groupBy("lead", "tile").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.max("n").alias("n_main"), F.sum("n").alias("n"))
             .select("lead", "tile", "main", F.ceil(F.col("n_main") / CELL).alias("mains"), F.ceil((F.col("n") - F.col("n_main")) / CELL).alias("others")))
    main = F.col("root") == F.col("main")
    mains, others = (F.sequence(F.lit(0).cast("long"), F.col(c) - 1) for c in ("mains", "others"))
    part = F.pmod(F.xxhash64("node"), F.when(main, F.col("mains")).otherwise(F.col("others")))

    def cell(kind: int, p: Column, q: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), p.alias("p"), q.alias("q"))

    cells = F.when(main, F.transform(others, lambda q: cell(0, F.col("part"), q))).otherwise(F.concat(
        F.transform(mains, lambda p: cell(0, p, F.col("part"))),
        F.when(F.col("others") > 1, F.transform(others, lambda q: cell(1, F.least("part", q), F.greatest("part", q)))).otherwise(F.array().cast(
            "array<struct<kind:int,p:bigint,q:bigint>>"))))
    dealt = members.join(tiles, ["lead", "tile"]).withColumn("part", part).select("lead", "tile", "node", "root", "own", F.explode(cells).alias("cell"))
    bits = F.when(F.col("own"), F.col("own_bits")).otherwise(F.col("next_bits"))
    return (dealt.join(sets.select("node", "own_bits", "next_bits", "n_shingles"), "node")
            .select(F.xxhash64("lead", "tile", "cell").alias("cell"), "node", "root", F.col("n_shingles").alias("size"), "own", bits.alias("bits")))


def _candidates(cells: DataFrame, percent: int, best: bool = False) -> DataFrame:
    """Pairs of different components in a cell whose bitmaps leave room for enough overlap.

    With `best`, each set is paired only with the one that its bitmap resembles most.
    """
    def pairs(cell: pa.Table) -> pa.Table:
        node, root, size, own = (cell[c].to_numpy() for c in ("node", "root", "size", "own"))
        bits = np.frombuffer(b"".join(cell["bits"].to_pylist()), np.uint64).reshape(len(node), -1)
        found = []
        for k in range(len(node)) if best else np.flatnonzero(own):
            apart = root != root[k]
            other = np.flatnonzero(apart & (own | own[k]) if best else apart & (~own | (node > node[k])))
            differ = np.bitwise_count(bits[other] ^ bits[k]).sum(1, dtype=np.int64)
            both = size[other] + size[k]
            most = (both - differ) // 2                      # shingles in common, at most
            fits = 100 * most >= percent * (both - most)
            if best and fits.any():
                fits = [int(np.argmax(most / (both - most)))]
            other = other[fits]
            found.append(np.stack([np.minimum(node[other], node[k]), np.maximum(node[other], node[k])]))
        a, b = np.concatenate(found, 1) if found else np.zeros((2, 0), np.int64)
        return pa.Table.from_arrays([pa.array(a), pa.array(b)], schema=_PAIRS)

    return cells.groupBy("cell").applyInArrow(pairs, "a long, b long").distinct()


def link_similar(docs: DataFrame, n: int = 5, percent: int = 75, block_bytes: int = blocks.BLOCK_BYTES) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Documents link when the distinct `n`-word shingles that they share are at least `percent` of those
    that either has; A-Z count as a-z.  component_id is the smallest doc_id that links lead to.  A
    document with fewer words has one shingle, the whole sequence; one without words (or a null text) has
    none and stands alone.  Every row is a document of its own, also where a doc_id repeats.  A null
    doc_id never names a component of others.  Columns other than doc_id and text are ignored.
    """
    blocks.keep_checkpoints(docs.sparkSession)
    found = blocks.stored(shingle_sets(docs, n, percent, block_bytes))
    sets = blocks.stored(found.where("names is not null").drop("doc_id").dropDuplicates(["node"]))
    links = blocks.stored(verified(_hub_pairs(sets), sets, percent))
    nearest = blocks.stored(_candidates(_cells(sets, components(links)), percent, best=True))
    joining = blocks.stored(verified(nearest, sets, percent))
    near = blocks.stored(components(links.union(joining)))
    far = blocks.stored(verified(blocks.stored(_candidates(_cells(sets, near), percent)), sets, percent))
    root = near.select(F.col("node").alias("of"), "root")
    for side in ("a", "b"):                                       # links between components
        far = far.join(root, F.col(side) == F.col("of"), "left").withColumn(side, F.coalesce("root", side)).drop("of", "root")
    top = components(far).select(F.col("node").alias("root"), F.col("root").alias("top"))
    linked = near.join(top, "root", "left").select("node", F.coalesce("top", "root").alias("root")).union(
        top.join(near, top["root"] == near["node"], "left_anti").select("root", "top"))
    nodes = found.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    rooted = blocks.stored(nodes.join(linked, "node", "left").where("n > 1 or root is not null").withColumn("root", F.coalesce("root", "node")))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(least, "root").select("node", "component_id")
    return (found.select("doc_id", "n_shingles", "node").join(named, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the component of those that share three quarters of its 5-word shingles."""
    return link_similar(spark.read.parquet(f"{folder}/documents.parquet"))
