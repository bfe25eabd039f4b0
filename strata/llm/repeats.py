"""Remove passages that an earlier document already holds, by recompression.

Each round of recompression first names maximal runs of one symbol, then pairs of neighbours of
which the first falls in a "left" and the second in a "right" half of all names.  Both choices
depend on the symbols alone, so equal passages get equal symbols inside, wherever they stand; only
symbols near the ends of a passage may differ.  A symbol therefore carries the words it rests on.

1. Every block of documents asks which of its high-level symbols another document has too.
2. A window of words can repeat only where all symbols that rest on it alone are shared.  Blocks ask
   for the smallest document of those windows, by the name of all their words.
3. Words under a window that starts in a smaller document are removed.

Nothing is sampled or capped: the symbols only rule out windows that cannot repeat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import blocks
from strata.llm.words import Words, join, mix, slices, whole_windows, windows, words_of

#: Rounds of recompression; symbols of a third round rest on more words than a window has.
ROUNDS = 2
_FAR = 1 << 40
_NO_ID = np.iinfo(np.int64).max
_SMALLEST = np.dtype([("doc", "<i8"), ("many", "?")])
_KEPT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])


def symbols(words: Words, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Names after some rounds, the first word and the word after the last that each rests on, and its text."""
    name, text = words.names, words.text
    low = np.arange(len(name))
    high = low + 1
    for turn in range(rounds):
        if not len(name):
            break
        edge = np.append(True, np.append(text[1:] != text[:-1], True))
        same = np.append(False, np.append(name[1:] == name[:-1], False)) & ~edge
        start, end = np.flatnonzero(~same[:-1]), np.flatnonzero(~same[1:])
        before = np.where(edge[start], -_FAR, low[start - 1])
        after = np.where(edge[end + 1], _FAR, high[np.minimum(end + 1, len(name) - 1)])
        size = end - start + 1
        name = np.where(size > 1, join(name[start], size.astype(np.uint64)), name[start])
        text, low, high = text[start], np.minimum(before, low[start]), np.maximum(after, high[end])

        edge = np.append(True, np.append(text[1:] != text[:-1], True))
        left = (mix(name + np.uint64(turn + 1)) >> np.uint64(63)).astype(bool)
        head = left & ~np.append(left[1:], True) & ~edge[1:]
        tail = np.append(False, head[:-1])
        after, before = np.minimum(np.arange(len(name)) + 1, len(name) - 1), np.maximum(np.arange(len(name)) - 1, 0)
        # a left symbol is settled by its right neighbour, a right symbol by its left one
        new_low = np.where(left, np.minimum(low, np.where(edge[1:], low, low[after])),
                           np.where(edge[:-1], -_FAR, np.minimum(low, low[before])))
        new_high = np.where(left, np.where(edge[1:], _FAR, np.maximum(high, high[after])),
                            np.maximum(high, np.where(edge[:-1], high, high[before])))
        name = np.where(head, join(name, name[after]), name)[~tail]
        text, low, high = text[~tail], new_low[~tail], new_high[~tail]
    return name, low, high, text


def _settled(words: Words, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    name, low, high, text = symbols(words, ROUNDS)
    fits = high - low <= n
    return name[fits], low[fits], high[fits], text[fits]


def _block_symbols(texts: pa.Table, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct symbols of a block, and whether two of its documents have each."""
    names, owners, done = [], [], 0
    for part in slices(texts):
        name, _, _, text = _settled(words_of(part["text"]), n)
        names.append(name)
        owners.append(text + done)
        done += part.num_rows
    name, owner = np.concatenate(names or [np.zeros(0, np.uint64)]), np.concatenate(owners or [np.zeros(0, np.int64)])
    order = np.argsort(name)
    name, owner = name[order], owner[order]
    new = np.flatnonzero(np.append(True, name[1:] != name[:-1])) if len(name) else np.zeros(0, np.int64)
    if not len(new):
        return name, np.zeros(0, bool)
    return name[new], np.minimum.reduceat(owner, new) != np.maximum.reduceat(owner, new)


def _shared(names: np.ndarray, many: np.ndarray, at: np.ndarray) -> list[bytes]:
    """For each question a bit per symbol: whether two documents have it."""
    order = np.argsort(names, kind="stable")
    run = blocks.runs(names[order])
    total = np.bincount(run, 1 + many[order])
    found = np.zeros(len(names), bool)
    found[order] = total[run] > 1
    return [np.packbits(found[a:b]).tobytes() for a, b in zip(at[:-1], at[1:])]


def _smallest(names: np.ndarray, notes: np.ndarray, at: np.ndarray) -> list[bytes]:
    """For each question its windows that two documents have, and the smallest document of each."""
    order = np.argsort(names, kind="stable")
    run = blocks.runs(names[order])
    docs, many = notes["doc"][order], notes["many"][order]
    smallest, repeated = np.zeros(len(names), np.int64), np.zeros(len(names), bool)
    if len(names):
        begins = np.flatnonzero(np.append(True, run[1:] != run[:-1]))
        smallest[order] = np.minimum.reduceat(docs, begins)[run]
        repeated[order] = np.bincount(run, 1 + many)[run] > 1
    answers = []
    for a, b in zip(at[:-1], at[1:]):
        hit = np.flatnonzero(repeated[a:b]) + a
        answers.append(names[hit].tobytes() + smallest[hit].tobytes())
    return answers


def _doc_ids(part: pa.Table) -> np.ndarray:
    return part["doc_id"].fill_null(_NO_ID).to_numpy()


def _kept_texts(words: Words, removed: np.ndarray) -> pa.Array:
    """The words that stay in each text, joined by one space."""
    stay = np.flatnonzero(~removed)
    text = words.text[stay]
    mark = np.zeros(len(words.data) + 1, np.int8)
    mark[words.starts[stay]] += 1
    mark[words.ends[stay]] -= 1
    keep = np.cumsum(mark[:-1], dtype=np.int8).astype(bool)
    spaced = words.ends[stay[:-1][text[1:] == text[:-1]]]
    keep[spaced] = True
    data = words.data.copy()
    data[spaced] = 0x20
    offsets = np.append(0, np.cumsum(keep))[words.bounds].astype(np.int64)
    size = len(words.bounds) - 1
    return pa.LargeStringArray.from_buffers(size, pa.py_buffer(offsets), pa.py_buffer(data[keep])).cast(pa.string())


def remove_repeats(docs: DataFrame, n: int = 13, block_bytes: int = blocks.BLOCK_BYTES) -> DataFrame:
    """doc_id, n_words, n_removed and kept: each document without the words that earlier ones hold.

    A word goes when one of the windows of `n` words over it starts, word for word, in a document
    with a smaller doc_id as well.  Windows are judged on the texts as given.  A null or empty text
    has no words and stays an empty text.  Rows that repeat a doc_id do not remove each other's
    words.  A null doc_id counts as larger than all others.  Columns other than doc_id and text are
    ignored.
    """
    blocked, count = blocks.in_blocks(docs, block_bytes)
    buckets = 1 + count // 2

    def ask_symbols(texts: pa.Table) -> pa.Table:
        name, many = _block_symbols(texts, n)
        return blocks.question(texts["block"][0].as_py(), name, many, buckets, short=True)

    def ask_windows(block: int, texts: pa.Table, answers: list[bytes]) -> pa.Table:
        known, _ = _block_symbols(texts, n)
        sizes = np.diff(blocks.bucket_bounds(known, buckets))
        bits = [np.unpackbits(np.frombuffer(a, np.uint8), count=s) for a, s in zip(answers, sizes[sizes > 0])]
        alone = known[np.concatenate(bits) == 0] if bits else known
        names, docs_of = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for part in slices(texts):
            words = words_of(part["text"])
            name, low, high, _ = _settled(words, n)
            single = np.isin(name, alone)
            ruled_out = np.zeros(len(words.names) + 2, np.int64)
            np.add.at(ruled_out, np.maximum(high[single] - n, 0), 1)
            np.add.at(ruled_out, low[single] + 1, -1)
            inside = whole_windows(words, n)
            ask = np.flatnonzero(inside & (np.cumsum(ruled_out)[:len(inside)] == 0))
            names.append(windows(words.names, n)[ask])
            docs_of.append(_doc_ids(part)[words.text[ask]])
        name, doc = np.concatenate(names), np.concatenate(docs_of)
        order = np.argsort(name)
        name, doc = name[order], doc[order]
        new = np.flatnonzero(np.append(True, name[1:] != name[:-1])) if len(name) else np.zeros(0, np.int64)
        notes = np.zeros(len(new), _SMALLEST)
        if len(new):
            notes["doc"] = np.minimum.reduceat(doc, new)
            notes["many"] = notes["doc"] != np.maximum.reduceat(doc, new)
        return blocks.question(block, name[new], notes, buckets)

    def remove(_: int, texts: pa.Table, answers: list[bytes]) -> pa.Table:
        halves = [(a[:len(a) // 2], a[len(a) // 2:]) for a in answers]
        known = np.frombuffer(b"".join(a for a, _ in halves), np.uint64)
        first = np.frombuffer(b"".join(b for _, b in halves), np.int64)
        out = []
        for part in slices(texts):
            words = words_of(part["text"])
            doc = _doc_ids(part)
            removed = np.zeros(len(words.names), bool)
            name = windows(words.names, n)
            if len(known) and len(name):
                at = np.minimum(np.searchsorted(known, name), len(known) - 1)
                hit = np.flatnonzero((known[at] == name) & whole_windows(words, n) & (first[at] < doc[words.text[:len(name)]]))
                cover = np.zeros(len(words.names) + 1, np.int64)
                cover[hit] += 1
                cover[hit + n] -= 1
                removed = np.cumsum(cover)[:-1] > 0
            gone = np.append(0, np.cumsum(removed))[words.first]
            out.append(pa.Table.from_arrays([part["doc_id"], pa.array(np.diff(words.first).astype(np.int64)),
                                             pa.array(np.diff(gone).astype(np.int64)), _kept_texts(words, removed)], schema=_KEPT))
        return pa.concat_tables(out) if out else _KEPT.empty_table()

    symbols_asked = blocked.groupBy("block").applyInArrow(ask_symbols, blocks.ASKED)
    shared = blocks.answered(symbols_asked, _shared, np.uint32, np.bool_)
    windows_asked = blocks.with_answers(blocked, shared, ask_windows, blocks.ASKED)
    smallest = blocks.answered(windows_asked, _smallest, np.uint64, _SMALLEST)
    return blocks.with_answers(blocked, smallest, remove, "doc_id long, n_words long, n_removed long, kept string")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many of them stood in an earlier document, and a digest of the rest."""
    kept = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
