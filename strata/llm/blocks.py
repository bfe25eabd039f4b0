"""Ask all documents a question about names, without moving names to where they are not needed.

Documents are dealt into blocks of a few megabytes.  Each block sends the distinct names that it
wants to know about, dealt by name into buckets; each bucket answers every block that asked; and
the answers meet the texts of their block again.  A name that is in every document is sent once
per block, so no task receives more than the number of blocks for it.  Spark shuffles the texts
once, however many questions follow, because every step reads the same exchange.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import return_memory

#: Bytes of text in a block, about.
BLOCK_BYTES = 8 << 20

ASKED = "block int, bucket int, names binary, notes binary"
ANSWERED = "block int, bucket int, answer binary"
_ASKED = pa.schema([("block", pa.int32()), ("bucket", pa.int32()), ("names", pa.binary()), ("notes", pa.binary())])
_ANSWERED = pa.schema([("block", pa.int32()), ("bucket", pa.int32()), ("answer", pa.binary())])


def keep_checkpoints(spark: SparkSession) -> None:
    """Make checkpoint() usable: the session's shared folder, or a new one where none is named."""
    if spark.sparkContext.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        spark.sparkContext.setCheckpointDir(folder or tempfile.mkdtemp(prefix="checkpoints-"))


def stored(rows: DataFrame) -> DataFrame:
    """Checkpoint rows, and remove the shuffle files that they were made from: nothing reads those again.

    Meanwhile rows go to Python in batches of a few megabytes, since one row may hold all shingles of a long text.
    """
    conf = rows.sparkSession.conf
    options = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
               "spark.sql.execution.arrow.maxBytesPerBatch": "8m"}
    before = {option: conf.get(option, None) for option in options}
    for option, value in options.items():
        conf.set(option, value)
    try:
        return rows.select("*").checkpoint()
    finally:
        for option, value in before.items():
            conf.unset(option) if value is None else conf.set(option, value)


def in_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES, *more: Column) -> tuple[DataFrame, int]:
    """doc_id, text, further columns and block of every document, and the number of blocks."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = 1 + size // block_bytes
    block = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(n)).cast("int")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       *more, block.alias("block")), n


def bucket_bounds(names: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's share of sorted names begins, and their number at the end."""
    edges = [(k << 64) // buckets for k in range(buckets)]
    return np.append(np.searchsorted(names, np.array(edges, np.uint64)), len(names))


def question(block: int, names: np.ndarray, notes: np.ndarray, buckets: int, short: bool = False) -> pa.Table:
    """Rows that ask for sorted distinct names, one row per bucket, with a note on each name.

    `short` sends 32 bits of each name.  As there are more buckets for more data, about one name in
    a thousand is then taken for another, at any size.
    """
    at = bucket_bounds(names, buckets)
    full = np.flatnonzero(np.diff(at))
    names = names.astype(np.uint32) if short else names
    return pa.Table.from_arrays([
        pa.array(np.full(len(full), block, np.int32)), pa.array(full.astype(np.int32)),
        pa.array([names[at[k]:at[k + 1]].tobytes() for k in full], pa.binary()),
        pa.array([notes[at[k]:at[k + 1]].tobytes() for k in full], pa.binary())], schema=_ASKED)


def answered(asked: DataFrame, answer: Callable[[np.ndarray, np.ndarray, np.ndarray], list[bytes]],
             name_type: type, note_type: type) -> DataFrame:
    """Answer every question.

    `answer` gets all names asked of one bucket, their notes, and where each question begins; it
    returns the bytes that go back to each.
    """
    def of_bucket(table: pa.Table) -> pa.Table:
        return_memory()
        table = table.sort_by("block")
        names, notes = table["names"].to_pylist(), table["notes"].to_pylist()
        width = np.dtype(name_type).itemsize
        at = np.cumsum([0] + [len(x) // width for x in names])
        found = answer(np.frombuffer(b"".join(names), name_type), np.frombuffer(b"".join(notes), note_type), at)
        return pa.Table.from_arrays([table["block"], table["bucket"], pa.array(found, pa.binary())], schema=_ANSWERED)

    return asked.groupBy("bucket").applyInArrow(of_bucket, ANSWERED)


def with_answers(blocked: DataFrame, answers: DataFrame,
                 work: Callable[[int, pa.Table, list[bytes]], pa.Table], schema: str) -> DataFrame:
    """Run `work` on each block with the answers to its questions, in the order of the buckets."""
    def of_block(texts: pa.Table, found: pa.Table) -> pa.Table:
        return_memory()
        block = (texts if texts.num_rows else found)["block"][0].as_py()
        return work(block, texts.combine_chunks(), found.sort_by("bucket")["answer"].to_pylist())

    return blocked.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(of_block, schema)


def distinct(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct names, and where each begins in the sorted input."""
    names = np.sort(names)
    new = np.flatnonzero(np.append(True, names[1:] != names[:-1])) if len(names) else np.zeros(0, np.int64)
    return names[new], new


def runs(sorted_names: np.ndarray) -> np.ndarray:
    """Number of the run of equal values that each sorted value is in."""
    return np.cumsum(np.append(False, sorted_names[1:] != sorted_names[:-1])) if len(sorted_names) else np.zeros(0, np.int64)
