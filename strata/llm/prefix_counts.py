"""Exact token counts of every prefix of a text, for a BPE vocabulary with word ends.

A prefix of a word ends in a token t, and what precedes t is again a prefix, tokenised as it would be
alone.  Two tokens may stand side by side only if merging their joined characters gives back these
two, and only one last token fits.  So the counts of a word's prefixes follow from those of shorter
ones, without encoding any of them.  A document's table lays its words' tables end to end; how many
tokens a prefix has, and which prefix fits a budget, is then read from it.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import slices

#: Segments, and neighbouring tokens, that a worker remembers.
_KNOWN, _PAIRS = 400_000, 1_000_000
NEVER = float("inf")
#: Contractions, runs of letters, single digits, runs of signs; and white space, which has no tokens.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SEGMENT = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+")
_GAP = regex.compile(f"[{_SPACE}]")
COUNTS = "doc_id long, n_bytes long, counts array<int>"


def _byte_characters() -> dict[int, str]:
    """The printable character that a byte-level vocabulary writes for each byte.

    Bytes that print as themselves in Latin-1 keep their character; the others follow from U+0100 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + k) for k, b in enumerate(others)}


class PrefixCounter:
    """Token counts of all prefixes of texts, by the rules in a tokenizer file's text."""

    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.rank = {tuple(pair): k for k, pair in enumerate(pairs)}
        self.made = {a + b: (a, b) for a, b in self.rank}
        final = {t[:-len(self.end)]: t for t in model["vocab"] if t.endswith(self.end)}
        inner = {t: t for t in model["vocab"] if not t.endswith(self.end)}
        self.tokens = {part: (inner.get(part), final.get(part)) for part in inner | final}
        self.longest = max(map(len, self.tokens))
        control = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.control = regex.compile("(" + "|".join(map(regex.escape, control)) + ")") if control else None
        self.letters = _byte_characters()
        self.edges: dict[tuple[str, int], list[tuple[str, float]]] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}
        self.word, self.last, self.count, self.whole = "", [""], [0], []

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """The outermost part of a token as it is merged, from one character on, on its left (0) or
        right (1) side; with the rank at which each is merged into the next."""
        key = (token, side)
        if key not in self.edges:
            made = self.made.get(token)
            if made is None:
                self.edges[key] = [(token, NEVER)]
            else:
                inner = self._edge(made[side], side)
                self.edges[key] = [*inner[:-1], (inner[-1][0], self.rank[made]), (token, NEVER)]
        return self.edges[key]

    def _crossing(self, left: str, right: str) -> tuple[str, str] | None:
        """The first parts that merge across the border of two tokens, or None if none ever do.

        Merges go by rank, and among equals from the left, so both edges are walked in that order.
        """
        lefts, rights = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (a, a_next), (b, b_next) = lefts[i], rights[j]
            rank = self.rank.get((a, b), NEVER)
            if rank < a_next and rank <= b_next:
                return a, b
            if a_next == b_next == NEVER:
                return None
            if a_next <= b_next:
                i += 1
            else:
                j += 1

    def _beside(self, left: str, right: str) -> bool:
        """Whether a text reads as these two tokens; `left` may be empty."""
        key = (left, right)
        found = self.pairs.get(key)
        if found is None:
            if left:
                found = self._crossing(left, right) is None and self._beside("", right)
            else:
                made = self.made.get(right)
                found = made is None or (self._crossing(*made) == made and self._beside("", made[0]) and self._beside("", made[1]))
            if len(self.pairs) >= _PAIRS:
                self.pairs.clear()
            self.pairs[key] = found
        return found

    def _word(self, word: str) -> list[int]:
        """Tokens of each prefix of a word of byte characters, as a word of its own.

        What the word shares with the one before is kept, so sorted words cost their differences only.
        """
        shared, most = 0, min(len(word), len(self.word))
        while shared < most and word[shared] == self.word[shared]:
            shared += 1
        last, count, whole = self.last[:shared + 1], self.count[:shared + 1], self.whole[:shared]
        for stop in range(shared + 1, len(word) + 1):
            inner = final = 0
            for start in range(max(0, stop - self.longest), stop):
                found = self.tokens.get(word[start:stop])
                if found is None:
                    continue
                if not inner and found[0] and self._beside(last[start], found[0]):
                    inner, token = count[start] + 1, found[0]
                if not final and found[1] and self._beside(last[start], found[1]):
                    final = count[start] + 1
                if inner and final:
                    break
            last.append(token)
            count.append(inner)
            whole.append(final)
        self.word, self.last, self.count, self.whole = word, last, count, whole
        return whole

    def _segment(self, segment: str) -> bytes:
        """Tokens of each prefix of a segment by characters, as 32-bit numbers."""
        if _GAP.match(segment):
            counts = [0] * len(segment)
        else:
            counts = self._word("".join(self.letters[b] for b in segment.encode()))
            if not segment.isascii():
                counts = [counts[k - 1] for k in np.cumsum([len(c.encode()) for c in segment])]
            if len(segment) == 3 and segment in ("'re", "'ve", "'ll"):  # before its last letter it is two segments
                counts[1] = counts[0] + self._word(segment[1])[0]
        return np.array(counts, np.int32).tobytes()

    def _plain(self, text: str) -> np.ndarray:
        segments = _SEGMENT.findall(text)
        new = set(segments).difference(self.known)
        if len(self.known) + len(new) > _KNOWN:
            self.known.clear()
            new = set(segments)
        for segment in sorted(new):
            self.known[segment] = self._segment(segment)
        inside = np.frombuffer(b"".join(map(self.known.__getitem__, segments)), np.int32)
        sizes = np.fromiter(map(len, segments), np.int64, len(segments))
        totals = inside[np.cumsum(sizes) - 1] if len(segments) else inside
        return inside + np.repeat(np.cumsum(totals) - totals, sizes).astype(np.int32)

    @staticmethod
    def seen(text: str) -> str:
        """The text as its words are looked up: composed characters in lower case."""
        text = text if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return text.lower()

    def counts(self, text: str) -> np.ndarray:
        """Tokens of the first 1, 2, ... characters of `seen(text)`; a control token's string is one token."""
        parts = self.control.split(text) if self.control else [text]
        if len(parts) == 1:
            return self._plain(self.seen(text))
        out, before = [], 0
        for k in range(0, len(parts), 2):
            own = self.seen(parts[k])
            token = parts[k + 1] if k + 1 < len(parts) else ""
            counts = before + self._plain(own + token)
            before = int(counts[len(own) - 1]) if own else before
            if token:
                before += 1
                counts[-1] = before
            out.append(counts)
        return np.concatenate(out)

    def tables(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """`counts` of all texts in one array, and where each text's begin, with their number at the end."""
        texts = [text if self.control and self.control.search(text) else self.seen(text) for text in texts]
        joined = self._plain("\n".join(texts))             # a line break ends every segment and has no tokens
        stops = np.cumsum([len(text) + 1 for text in texts])
        starts = np.append(0, stops[:-1])
        counts = joined - np.repeat(np.append(0, joined)[starts], np.diff(np.append(0, stops)))[:len(joined)].astype(np.int32)
        parts = [counts[a:b - 1] for a, b in zip(starts.tolist(), stops.tolist())]
        for k, text in enumerate(texts):
            if self.control and self.control.search(text):
                parts[k] = self.counts(text)
        return np.concatenate(parts), np.append(0, np.cumsum([len(part) for part in parts]))


_counters: dict[str, PrefixCounter] = {}


def prefix_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, n_bytes and counts of every document: the tokens of its first 1, 2, ... characters.

    `tokenizer` is the path of a tokenizer file with lower-cased words and word ends.  Characters are
    those of the composed, lower-cased text.  A null or empty text has 0 bytes and an empty array.
    Rows that repeat a doc_id, or have none, are kept each; columns other than doc_id and text are ignored.
    """
    with open(tokenizer, encoding="utf-8") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())    # one vocabulary file

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _counters:
            _counters[tokenizer] = PrefixCounter(sent.value)
        counter = _counters[tokenizer]
        for batch in batches:
            for part in slices(batch):
                found, bounds = counter.tables([text or "" for text in part["text"].to_pylist()])
                counts = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(found, pa.int32()))
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["n_bytes"], counts], ["doc_id", "n_bytes", "counts"])

    text = F.col("text").cast("string")
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), size.alias("n_bytes")).mapInArrow(of, COUNTS)


def tokens_of_prefix(counts: Column, length: Column | int) -> Column:
    """Tokens of the first `length` characters, or of the whole text if it is shorter."""
    at = F.least(F.size(counts), F.lit(length) if isinstance(length, int) else length)
    return F.coalesce(F.get(counts, at - 1), F.lit(0))


def longest_prefix(counts: Column, budget: int) -> Column:
    """Characters of the longest prefix with at most `budget` tokens."""
    over = F.array_position(F.reverse(F.transform(counts, lambda n: n <= budget)), True)
    return F.when(over > 0, F.size(counts) + 1 - over).otherwise(0).cast("int")


def token_counts(spark: SparkSession, folder: str, vocabularies: str | None = None, limit: int = 2048) -> DataFrame:
    """Size and tokens of every document, and whether it has more than `limit` tokens.

    `vocabularies` is the folder of the vocabulary files, by default the one that TOKENIZER_DIR names.
    """
    path = os.path.join(vocabularies or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = prefix_counts(spark.read.parquet(f"{folder}/documents.parquet"), path)
    tokens = F.coalesce(F.get("counts", F.size("counts") - 1), F.lit(0)).cast("long")
    return counted.select("doc_id", "n_bytes", tokens.alias("n_tokens"), (tokens > limit).alias("over_limit"))
