"""Score texts for toxicity with a factorization machine over hashed terms.

Terms are words and the beginnings of words, which catch inflected forms.  Besides a weight, each term
has a few factors; the product of two terms' factors is the weight of their meeting in one text, such
as an insult with the mention of a group.  The machine is fitted on a bounded sample of labelled texts
and scores every text where it is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import LETTERS, slices, spans, words_of

#: Labelled texts that the machine is fitted on, at most about, half of each label where there are enough.
SAMPLE = 16_000
#: Bits of a term's hash, terms that the machine knows, and factors of each.
HASH_BITS, TERMS, FACTORS = 20, 2048, 4
#: Standard errors by which a term's share of toxic texts must differ from the mean.
SURPRISE = 4.0
#: Bytes of a word that are terms of their own.
BEGINNINGS = (4, 6)
_STEPS, _BATCH, _RATE, _DECAY = 500, 256, 0.1, 1e-4


def hashed_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct terms of each text, one text after another, and where each text's begin."""
    words = words_of(texts, LETTERS)
    names = [words.names] + [spans(words.data, words.starts, np.minimum(words.starts + k, words.ends)) for k in BEGINNINGS]
    text = words.text.astype(np.int64)
    both = np.unique(np.concatenate([text << HASH_BITS | (n >> np.uint64(64 - HASH_BITS)).astype(np.int64) for n in names]))
    return both & ((1 << HASH_BITS) - 1), np.searchsorted(both >> HASH_BITS, np.arange(len(words.first)))


class Machine:
    """Weights and factors of known terms, and the bias."""

    def __init__(self, terms: np.ndarray, factors: int = FACTORS, seed: int = 5):
        self.terms, self.bias = terms, 0.0
        self.weight = np.zeros(len(terms))
        self.factor = np.random.default_rng(seed).normal(0, 0.01, (len(terms), factors))

    def known(self, terms: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the known ones among the terms of each text, and where each text's begin."""
        if not len(self.terms):
            return np.zeros(0, np.int64), np.zeros(len(at), np.int64)
        place = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        hit = self.terms[place] == terms
        return place[hit], np.append(0, np.cumsum(hit))[at]

    def _sums(self, place: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        own = self.factor[place]
        total = np.stack([np.bincount(text, own[:, f], n) for f in range(own.shape[1])], 1)
        squares = np.bincount(text, (own ** 2).sum(1), n)
        return self.bias + np.bincount(text, self.weight[place], n) + ((total ** 2).sum(1) - squares) / 2, total

    def scores(self, place: np.ndarray, at: np.ndarray) -> np.ndarray:
        n = len(at) - 1
        margin, _ = self._sums(place, np.repeat(np.arange(n), np.diff(at)), n)
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))

    def fit(self, texts: list[np.ndarray], toxic: np.ndarray, seed: int = 5) -> None:
        """Adaptive gradient descent on the logistic loss, in which both labels weigh the same."""
        random, size = np.random.default_rng(seed), len(self.terms)
        seen_w, seen_v, seen_b = np.full(size, 1e-6), np.full(self.factor.shape, 1e-6), 1e-6
        bad = min(max(toxic.mean(), 1e-3), 1 - 1e-3)
        weigh = np.where(toxic > 0, 0.5 / bad, 0.5 / (1 - bad))
        for _ in range(-(-_STEPS * _BATCH // max(len(texts), _BATCH))):
            order = random.permutation(len(texts))
            for start in range(0, len(order), _BATCH):
                batch = order[start:start + _BATCH]
                place = np.concatenate([texts[k] for k in batch])
                text = np.repeat(np.arange(len(batch)), [len(texts[k]) for k in batch])
                margin, total = self._sums(place, text, len(batch))
                wrong = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic[batch]) * weigh[batch] / len(batch)
                slope = np.bincount(place, wrong[text], size) + _DECAY * self.weight
                pull = wrong[text][:, None] * (total[text] - self.factor[place])
                curve = np.stack([np.bincount(place, pull[:, f], size) for f in range(pull.shape[1])], 1) + _DECAY * self.factor
                seen_w, seen_v, seen_b = seen_w + slope ** 2, seen_v + curve ** 2, seen_b + wrong.sum() ** 2
                self.weight -= _RATE * slope / np.sqrt(seen_w)
                self.factor -= _RATE / 10 * curve / np.sqrt(seen_v)
                self.bias -= _RATE * wrong.sum() / np.sqrt(seen_b)


def _sampled(docs: DataFrame, labels: DataFrame, sample: int) -> DataFrame:
    """text and toxic of about half of `sample` documents of each label, chosen by a hash of doc_id."""
    known = labels.where("doc_id is not null and toxic is not null").groupBy(F.col("doc_id").cast("long").alias("id")).agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    sizes = {r[0]: r[1] for r in known.groupBy("toxic").count().collect() if r[0] in (0, 1)}
    share = F.lit(0.0)
    for label, size in sizes.items():
        share = F.when(F.col("toxic") == label, F.lit(min(1.0, sample / 2 / size))).otherwise(share)
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000 < share)
    # as many rows of two numbers as the sample has, whatever the size of the tables
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.join(F.broadcast(chosen), texts["doc_id"] == chosen["id"]).select("text", "toxic")


def fit_machine(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, terms: int = TERMS) -> Machine:
    """A machine fitted to a table of doc_id and toxic, 0 or 1.

    Known terms are at most `terms` of those that surely occur more with one label than the other.  Rows without a doc_id
    or a label teach nothing; of labels that differ for one doc_id, 1 counts.  Without any label the
    machine gives every text one half.
    """
    chosen = _sampled(docs, labels, sample)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                term, at = hashed_terms(part["text"])
                toxic = np.repeat(part["toxic"].to_numpy(), np.diff(at))
                name, place = np.unique(term, return_inverse=True)
                yield pa.RecordBatch.from_arrays([pa.array(name), pa.array(np.bincount(place, toxic, len(name)).astype(np.int64)),
                                                  pa.array(np.bincount(place, minlength=len(name)))], ["term", "toxic", "n"])

    sizes = chosen.agg(F.sum("toxic"), F.count("*")).first()
    bad, n = sizes[0] or 0, sizes[1]
    rate, expected = F.col("n") / max(n, 1), F.col("n") * (bad / max(n, 1))
    surprise = F.abs(F.col("toxic") - expected) / F.sqrt(expected * (1 - rate) * (1 - bad / max(n, 1)) + 1)
    top = (chosen.mapInArrow(counted, "term long, toxic long, n long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
           .where(surprise >= SURPRISE).orderBy(surprise.desc(), "term").limit(terms))
    machine = Machine(np.sort(np.array([r[0] for r in top.select("term").collect()], np.int64)))

    def learnt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                place, at = machine.known(*hashed_terms(part["text"]))
                yield pa.RecordBatch.from_arrays([pa.array([place[a:b].astype(np.uint16).tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary()),
                                                  part["toxic"]], ["terms", "toxic"])

    rows = chosen.mapInArrow(learnt, "terms binary, toxic int").orderBy(F.xxhash64("terms"), "toxic").toArrow()
    if rows.num_rows:
        machine.fit([np.frombuffer(x, np.uint16).astype(np.int64) for x in rows["terms"].to_pylist()], rows["toxic"].to_numpy().astype(float))
    return machine


def score_toxicity(docs: DataFrame, machine: Machine) -> DataFrame:
    """doc_id and score, from 0 to 1, of every document, from its whole text alone.

    A null or empty text, or one without a known term, gets the machine's bias alone.  Columns other than
    doc_id and text are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(machine)   # TERMS times FACTORS numbers

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                score = sent.value.scores(*sent.value.known(*hashed_terms(part["text"])))
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(score)], ["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(of, "doc_id long, score double"))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; labels with a crc32 of 1 modulo 3 are held out of training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    machine = fit_machine(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = score_toxicity(docs, machine)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
