"""Words of whole texts as numpy arrays: where each word lies, and a 64-bit name for its bytes.

Equal words have equal names in every task, so names can be compared, joined and counted across a
cluster without a shared dictionary.  Two different words share a name with probability 2**-64.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Most bytes of text that are turned into arrays at once; one longer text is taken whole.
SLICE_BYTES = 2 << 20

_WORD = np.ones(256, bool)
_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
#: Bytes as they are compared: as they are, with A-Z as a-z, and with all ASCII but letters as space too.
SAME = np.arange(256, dtype=np.uint8)
LOWER = SAME.copy()
LOWER[65:91] += 32
LETTERS = np.where((SAME < 128) & ((LOWER < 97) | (LOWER > 122)), 32, LOWER).astype(np.uint8)
_BYTE = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
#: Longest span in bytes that is named by powers.
_LONG = 64
_STEP = 0x9E3779B97F4A7C15 | 3
_BACK = pow(_STEP, -1, 2**64)


def return_memory() -> None:
    """Give freed memory back to the system.

    Python workers live on from task to task and from stage to stage, and would hold on to it.  Tasks call
    this as they begin; where the C library cannot trim its heap, only Arrow's memory is given back.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


class Words(NamedTuple):
    data: np.ndarray    #: bytes of all texts, one after another
    starts: np.ndarray  #: first byte of each word
    ends: np.ndarray    #: byte after each word
    names: np.ndarray   #: uint64 name of each word
    first: np.ndarray   #: index of each text's first word, and the number of words at the end
    bounds: np.ndarray  #: first byte of each text, and the number of bytes at the end

    @property
    def text(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def join(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Name of the sequence `a` then `b`, given the names of both."""
    return mix(a * np.uint64(0xD6E8FEB86659FD93) + b + np.uint64(0x2545F4914F6CDD1D))


def windows(names: np.ndarray, n: int) -> np.ndarray:
    """Name of the `n` words from each position on; the last n - 1 positions have none."""
    size = max(0, len(names) - n + 1)
    out = names[:size]
    for k in range(1, n):
        out = join(out, names[k:k + size])
    return out


def whole_windows(words: Words, n: int) -> np.ndarray:
    """For each position of `windows`, whether its n words lie in one text."""
    text = words.text
    size = max(0, len(text) - n + 1)
    return text[:size] == text[len(text) - size:]


_powers: dict[str, np.ndarray] = {}


def _power(kind: str, step: int, size: int) -> np.ndarray:
    """The first `size` powers of a step; those that only a very long text needs are not kept."""
    powers = _powers.get(kind, np.zeros(0, np.uint64))
    if len(powers) < size:
        steps = np.full(max(size, SLICE_BYTES + 1), step, np.uint64)
        steps[0] = 1
        powers = np.cumprod(steps)
        if size <= SLICE_BYTES + 1:
            _powers[kind] = powers
    return powers[:size]


def spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """uint64 names of the given spans of bytes.

    Names are computed for all spans at once from powers modulo 2**64, which certain long patterns of two
    letters defeat; so long spans get a cryptographic digest instead.
    """
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _power("step", _STEP, len(data)), out=total[1:])
    back = _power("back", _BACK, len(data) + 1)
    names = mix((total[ends] - total[starts]) * back[starts] + (ends - starts).astype(np.uint64))
    for k in np.flatnonzero(ends - starts > _LONG).tolist():
        names[k] = int.from_bytes(blake2b(data[starts[k]:ends[k]], digest_size=8).digest(), "little")
    return names


def texts_of(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and the bounds of each; a null text has no bytes."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], texts.type)
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def words_of(texts: pa.Array | pa.ChunkedArray, seen_as: np.ndarray = SAME) -> Words:
    """Words of each text, after replacing each byte by what it is seen as."""
    data, bounds = texts_of(texts)
    if seen_as is not SAME:
        data = seen_as[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = _WORD[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    cut = bounds[:-1]  # words of neighbouring texts may touch
    first_byte = inside & ~before
    first_byte[cut] |= inside[cut]
    last_byte = before & ~inside
    last_byte[bounds[1:]] |= before[bounds[1:]]
    starts, ends = np.flatnonzero(first_byte), np.flatnonzero(last_byte)
    return Words(data, starts, ends, spans(data, starts, ends), np.searchsorted(starts, bounds), bounds)


def slices(table: pa.Table | pa.RecordBatch, column: str = "text",
           most: int = SLICE_BYTES) -> Iterator[pa.Table | pa.RecordBatch]:
    """Cut a table into runs of rows whose texts hold about `most` bytes together."""
    texts = table.column(column)
    sizes = np.cumsum(np.diff(texts_of(texts)[1]))
    at = 0
    while at < len(sizes):
        done = sizes[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(sizes, done + most, "right")))
        yield table.slice(at, upto - at)
        at = upto
