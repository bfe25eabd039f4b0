"""Score texts with a word n-gram model held as a weighted backoff automaton.

The model is counted over all training documents and never gathered in one place.  Each block of
documents asks for the total counts of its own n-grams, builds the part of the automaton that its
texts can reach, and reads every text once from left to right:

* a state is a context seen in training; the root is the empty context;
* an arc carries a word's log-probability from a state to the longest context that the words read
  so far end with;
* a failure arc leads from a context without the next word to the context less its first word, at
  the cost of the backoff weight.

Probabilities are smoothed with a Dirichlet prior: P(w | h) = (c(h w) + k P(w | h')) / (c(h) + k),
where h' is h less its first word.  At the root, P(w) = (c(w) + 1) / (N + V + 1), for N tokens and V
distinct ones in training; all unseen words share the last 1.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import blocks
from strata.llm.words import LOWER, slices, windows, words_of

#: Longest n-gram, and the weight k of the shorter context in tokens.
ORDER, PRIOR = 2, 200.0
#: Tokens of a text that are read in one go.
STRETCH = 64
_START, _END = np.uint64(1), np.uint64(2)
_SCORES = "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
_SCORED = pa.schema([("doc_id", pa.int64()), ("training", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                     ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])


def _tokens(texts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Names of all tokens, each text between a start and an end, and the start of each text."""
    parts, sizes = [], []
    for part in slices(texts):
        words = words_of(part["text"], LOWER)
        size = np.diff(words.first) + 2
        begins = np.cumsum(size) - size
        tokens = np.full(size.sum(), _END, np.uint64)
        tokens[begins] = _START
        tokens[np.arange(len(words.names)) + 2 * words.text + 1] = words.names
        parts.append(tokens)
        sizes.append(size)
    size = np.concatenate(sizes or [np.zeros(0, np.int64)])
    return np.concatenate(parts or [np.zeros(0, np.uint64)]), np.append(0, np.cumsum(size))


class _Grams:
    """All n-grams of a block up to some order: distinct names, and which of them ends at each token."""

    def __init__(self, texts: pa.Table, order: int):
        self.tokens, self.at = _tokens(texts)
        text = np.repeat(np.arange(len(self.at) - 1), np.diff(self.at))
        names, self.ends = [], []
        for k in range(1, order + 1):
            ends = np.flatnonzero(text[k - 1:] == text[:max(0, len(text) - k + 1)]) + k - 1
            names.append(windows(self.tokens, k)[ends - k + 1])
            self.ends.append(ends)
        self.text = text
        names = np.concatenate(names)
        by_name = np.argsort(names)
        run = blocks.runs(names[by_name])
        self.names = names[by_name][np.flatnonzero(np.append(True, run[1:] != run[:-1]))] if len(run) else names
        found = np.empty(len(names), np.int64)
        found[by_name] = run
        self.ids = np.split(found, np.cumsum([len(e) for e in self.ends])[:-1])

    def counts(self, weight: np.ndarray) -> np.ndarray:
        """How often each distinct n-gram occurs, texts counted by weight."""
        total = np.zeros(len(self.names))
        for ids, ends in zip(self.ids, self.ends):
            total += np.bincount(ids, weight[self.text[ends]], len(self.names))
        return total.astype(np.uint32)


def _total(names: np.ndarray, counts: np.ndarray, at: np.ndarray) -> list[bytes]:
    order = np.argsort(names, kind="stable")
    run = blocks.runs(names[order])
    total = np.zeros(len(names), np.int64)
    total[order] = np.bincount(run, counts[order])[run] if len(run) else 0
    return [total[a:b].tobytes() for a, b in zip(at[:-1], at[1:])]


def _read(grams: _Grams, count: np.ndarray, tokens: int, distinct: int, prior: float) -> np.ndarray:
    """Log10 probability of each text, by the automaton of the block's n-grams.

    A state is named by its length, because its words are always the last ones read; so is the arc that
    the next word takes.  Texts are cut into stretches that are read side by side.  A stretch first reads
    as many words of the one before it as a state can hold, which leads to the state that one ends in.
    """
    order, n = len(grams.ids), len(grams.tokens)
    ending = np.full((order + 1, n), len(grams.names), np.int32)    # n-gram of each length that ends at each token
    weight, backoff = np.zeros(len(count)), np.log10(prior / (count + prior))
    chance = (count[grams.ids[0]] + 1.0) / (tokens + distinct + 1.0)
    for k, (ids, ends) in enumerate(zip(grams.ids, grams.ends), 1):
        ending[k, ends] = ids
        if k > 1:
            chance[ends] = (count[ids] + prior * chance[ends]) / (count[ending[k - 1, ends - 1]] + prior)
        weight[ids] = np.log10(chance[ends])

    scored = np.diff(grams.at) - 1                                  # all but the start
    parts = -(-scored // STRETCH)
    text = np.repeat(np.arange(len(parts)), parts)
    part = np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)
    own = grams.at[text] + 1 + part * STRETCH
    stop = np.minimum(own + STRETCH, grams.at[text + 1])
    at = np.maximum(own - max(1, order - 1), grams.at[text])
    length, score = np.zeros(len(text), np.int64), np.zeros(len(text))
    live = np.arange(len(text))
    while len(live):
        here, state, cost = at[live], length[live], np.zeros(len(live))
        arc = ending[state + 1, here]
        lost = np.flatnonzero((state > 0) & (count[arc] == 0))
        while len(lost):                                            # failure arcs
            cost[lost] += backoff[ending[state[lost], here[lost] - 1]]
            state[lost] -= 1
            arc[lost] = ending[state[lost] + 1, here[lost]]
            lost = lost[(state[lost] > 0) & (count[arc[lost]] == 0)]
        score[live] += np.where(here >= own[live], cost + weight[arc], 0)
        length[live] = np.where(count[arc] > 0, np.minimum(state + 1, order - 1), 0)
        at[live] += 1
        live = live[at[live] < stop[live]]
    return np.bincount(text, score, len(parts))


def _vocabulary(docs: DataFrame, training: Column) -> tuple[int, int]:
    """Tokens and distinct tokens of all training documents; each text's end is a token."""
    def names(batches):
        for batch in batches:
            for part in slices(batch):
                tokens, at = _tokens(part)
                name, count = np.unique(np.delete(tokens, at[:-1]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(name.view(np.int64)), pa.array(count)], ["name", "n"])

    counted = (docs.where(training).select(F.col("text").cast("string").alias("text"))
               .mapInArrow(names, "name long, n long").groupBy("name").agg(F.sum("n").alias("n")))
    found = blocks.stored(counted.agg(F.sum("n").alias("tokens"), F.count("*").alias("distinct"))).first()
    return found[0] or 0, found[1]


def score_texts(docs: DataFrame, training: Column, order: int = ORDER, prior: float = PRIOR,
                block_bytes: int = blocks.BLOCK_BYTES) -> DataFrame:
    """Log10 probability of every document under a model of the documents where `training` holds.

    Returns doc_id, training, n_tokens, n_known (tokens seen in training), train_tokens, base_score
    (the root's probabilities alone) and score.  A-Z count as a-z.  A null or empty text is one end
    token.  Where `training` is null, it is false.  With no training documents every token gets the
    unseen word's probability, 1.  Columns other than doc_id and text are read only by `training`.
    """
    blocks.keep_checkpoints(docs.sparkSession)
    training = F.coalesce(training, F.lit(False))
    tokens, distinct = _vocabulary(docs, training)
    blocked, count = blocks.in_blocks(docs, block_bytes, training.alias("training"))
    buckets = 1 + count // 2

    def ask(texts: pa.Table) -> pa.Table:
        grams = _Grams(texts.combine_chunks(), order)
        learnt = grams.counts(texts["training"].to_numpy().astype(float))
        return blocks.question(texts["block"][0].as_py(), grams.names, learnt, buckets)

    def score(_: int, texts: pa.Table, answers: list[bytes]) -> pa.Table:
        if not texts.num_rows:
            return _SCORED.empty_table()
        grams = _Grams(texts, order)
        count = np.append(np.frombuffer(b"".join(answers), np.int64), 0)
        seen = count[grams.ids[0]]
        inside = np.ones(len(seen), bool)
        inside[grams.at[:-1]] = False               # the start is no token of the text
        base = np.where(inside, np.log10((seen + 1.0) / (tokens + distinct + 1.0)), 0)
        sums = [np.add.reduceat(x, grams.at[:-1]) for x in (inside.astype(np.int64), (inside & (seen > 0)).astype(np.int64), base)]
        return pa.Table.from_arrays([
            texts["doc_id"], texts["training"], pa.array(sums[0]), pa.array(sums[1]),
            pa.array(np.full(len(sums[0]), tokens)), pa.array(sums[2]),
            pa.array(_read(grams, count, tokens, distinct, prior))], schema=_SCORED)

    asked = blocked.groupBy("block").applyInArrow(ask, blocks.ASKED)
    return blocks.with_answers(blocked, blocks.answered(asked, _total, np.uint64, np.uint32), score, _SCORES)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document; those with a crc32 of 2 modulo 7 are held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = score_texts(spark.read.parquet(f"{folder}/documents.parquet"), ~held_out)
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
