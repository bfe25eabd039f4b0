"""Mine phrases whose words occur together far more often than apart.

Every word of every text begins a suffix of up to four words of its sentence part.  Each batch of texts
sorts its distinct suffixes and counts them; Spark routes them by their leading words, so that each task
holds one range of all suffixes.  A sample of texts tells where ranges should begin to be of like size.  There, a three-way quicksort by one word after another
splits pointers to the suffixes into partitions with equal first words: a partition's size is the count
of the phrase that it shares, and one below the least count is abandoned with everything in it.  Phrases
at the edges of a range may go on in the next one; their counts are added up.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.blocks import keep_checkpoints
from strata.llm.words import LOWER, slices, texts_of

#: Most words of a phrase.
LONGEST = 4
#: Bytes of text whose suffixes are counted before they are sent, and bytes of text per range, about.
#: A task holds one range as numbers, some 10 to 20 times its text; larger executors can take larger ranges.
BATCH_BYTES, RANGE_BYTES = 4 << 20, 16 << 20
#: Partitions with at most this many suffixes are sorted at once.
_SMALL = 2000
#: What bytes are: 1 for white space between words, 2 for marks that end a sentence part, else 0.
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = 1
_KIND[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = 2
_SUFFIX = "lang string, words string, times long, range int"
Suffix = tuple[str, list[str]]                                 # a language, and up to four words
_PHRASE = "lang string, words string, length int, times long"


def _suffixes(texts: pa.Array, langs: pa.Array, bounds_of_ranges: Sequence[Suffix] = ()) -> pa.Table:
    """The distinct suffixes of the texts by language, in order, with their counts and ranges."""
    data, bounds = texts_of(texts)
    kind = _KIND[data]
    inside = kind == 0
    begins = inside & np.append(True, ~inside[:-1])[:len(data)]
    first = bounds[:-1][np.diff(bounds) > 0]                   # words of neighbouring texts may touch
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    text = np.searchsorted(bounds, starts, "right") - 1
    part = np.cumsum(kind == 2)[starts] + text                 # grows at every mark and every new text
    letters = np.append(0, np.cumsum(inside))
    ends = np.append(letters[starts[1:]], letters[-1]) if len(starts) else letters[:0]
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(0, ends).astype(np.int64)),
                                             pa.py_buffer(LOWER[data[inside]])).dictionary_encode()
    texts_by_name, order = words.dictionary, np.asarray(pc.sort_indices(words.dictionary))
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order), dtype=np.int32)
    names, texts_by_name = rank[np.asarray(words.indices)], texts_by_name.take(pa.array(order)).cast(pa.string())
    columns = {"lang": langs.take(pa.array(text))}
    for k in range(LONGEST):
        word = np.full(len(names), -1, np.int32)
        stop = len(names) - k
        if stop > 0:
            word[:stop] = np.where(part[k:] == part[:stop], names[k:], -1)
        columns[f"w{k}"] = word
    found = pa.table(columns).group_by(list(columns), use_threads=False).aggregate([([], "count_all")])
    found = found.sort_by([(name, "ascending") for name in columns])
    codes = [np.asarray(found[f"w{k}"]) for k in range(LONGEST)]

    def suffix(at: int) -> Suffix:
        return found["lang"][at].as_py(), [texts_by_name[int(own[at])].as_py() for own in codes if own[at] >= 0]

    steps = np.zeros(len(found) + 1, np.int32)
    for bound in bounds_of_ranges:
        steps[bisect_left(range(len(found)), bound, key=suffix)] += 1
    parts = [texts_by_name.take(pa.array(own, mask=own < 0)) for own in codes]
    joined = pc.binary_join_element_wise(*parts, " ", null_handling="skip")
    return pa.table({"lang": found["lang"].cast(pa.string()), "words": joined, "times": found["count_all"],
                     "range": np.cumsum(steps[:-1], dtype=np.int32)})


def suffix_counts(docs: DataFrame, bounds: Sequence[Suffix] = ()) -> DataFrame:
    """lang, words, times and range of every distinct suffix of each batch of texts; a null lang is "und"."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def whole(waiting: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in slices(pa.Table.from_batches(waiting), most=BATCH_BYTES):
                part = part.combine_chunks()
                yield from _suffixes(part["text"], part["lang"].combine_chunks(), bounds).to_batches(max_chunksize=100_000)

        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += batch.nbytes
            if size >= BATCH_BYTES:
                yield from whole(waiting)
                waiting, size = [], 0
        if waiting:
            yield from whole(waiting)

    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang")
    return docs.select(lang, F.col("text").cast("string").alias("text")).mapInArrow(of, _SUFFIX)


def equal_partitions(words: list[np.ndarray], times: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """(a suffix, number of first words, count) for every run of first words with at least `least`.

    `words` holds the first, second, ... word of each suffix as a number, negative where it has ended.
    """
    found = []
    todo = [(np.arange(len(times)), 0)]
    while todo:
        at, depth = todo.pop()
        keys = words[depth][at]
        if len(at) <= _SMALL:
            order = np.argsort(keys, kind="stable")
            at, keys = at[order], keys[order]
            cuts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else keys[:0]
            sizes = np.add.reduceat(times[at], cuts) if len(cuts) else cuts
            stops = np.append(cuts[1:], len(keys))
            equal = [(at[cuts[k]:stops[k]], int(sizes[k])) for k in np.flatnonzero((sizes >= least) & (keys[cuts] >= 0))]
        else:
            pivot = np.partition(keys[::max(1, len(keys) // 99)], 49)[49]
            same = keys == pivot
            for rest in (at[keys < pivot], at[keys > pivot]):
                if times[rest].sum() >= least:
                    todo.append((rest, depth))
            size = int(times[at[same]].sum())
            equal = [(at[same], size)] if pivot >= 0 and size >= least else []
        for part, size in equal:
            found.append((int(part[0]), depth + 1, size))
            if depth + 1 < len(words):
                todo.append((part, depth + 1))
    return found


def _edges(words: list[np.ndarray], times: np.ndarray) -> set[tuple[int, int, int]]:
    """As `equal_partitions`, for all first words of the least and of the greatest suffix."""
    found = set()
    for pick in (np.min, np.max):
        at = np.arange(len(times))
        path = []
        for own in words:
            at = at[own[at] == pick(own[at])]
            path.append(own[at[0]])
        same = np.arange(len(times))
        for depth, (own, word) in enumerate(zip(words, path)):
            same = same[own[same] == word]
            if word < 0:
                break
            found.add((int(same[0]), depth + 1, int(times[same].sum())))
    return found


def _numbered(parts: list[pa.DictionaryArray]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of texts in their byte order, and the text of each number."""
    unified = pa.chunked_array(parts).unify_dictionaries()
    texts = unified.chunk(0).dictionary
    order = np.asarray(pc.sort_indices(texts))
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order), dtype=np.int32)
    return np.concatenate([rank[np.asarray(part.indices)] for part in unified.chunks]), np.array(texts.to_pylist(), object)[order]


def _phrases_of_range(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Counts of the frequent phrases of one range of suffixes, and of those at its edges."""
    langs, words, sizes, times = [], [], [], []
    for batch in batches:                                      # texts are not kept, only which ones they are
        if batch.num_rows:
            split = pc.split_pattern(batch["words"], " ")
            langs.append(batch["lang"].dictionary_encode())
            words.append(split.flatten().dictionary_encode())
            sizes.append(np.asarray(pc.list_value_length(split)).astype(np.int8))
            times.append(np.asarray(batch["times"]).copy())
    if not times:
        return
    lang, lang_texts = _numbered(langs)
    flat, word_texts = _numbered(words)
    del langs, words
    sizes, times = np.concatenate(sizes), np.concatenate(times)
    begins = np.cumsum(sizes, dtype=np.int64) - sizes
    columns = [lang]
    for k in range(LONGEST):
        columns.append(np.full(len(times), -1, np.int32))
        long = np.flatnonzero(sizes > k)
        columns[-1][long] = flat[begins[long] + k]
    del flat, begins

    found = {tuple(int(c[at]) for c in columns[:depth]): n
             for at, depth, n in [*equal_partitions(columns, times, least), *_edges(columns, times)]}
    found |= {(x,): int(n) for x, n in enumerate(np.bincount(lang, times, len(lang_texts)))}
    yield pa.RecordBatch.from_arrays([
        pa.array([lang_texts[x[0]] for x in found], pa.string()), pa.array([" ".join(word_texts[list(x[1:])]) for x in found], pa.string()),
        pa.array([len(x) - 1 for x in found], pa.int32()), pa.array(found.values(), pa.int64())], ["lang", "words", "length", "times"])


def range_bounds(docs: DataFrame, size: int, ranges: int) -> list[Suffix]:
    """Suffixes at which ranges after the first begin, from those of a sample of texts.

    The sample holds a thousandth of the text, 1 MB at least, and gives 200 suffixes a range, a million at
    most.  It decides how evenly ranges are filled, never what is counted.
    """
    if ranges < 2:
        return []
    part = min(1.0, max(1 << 20, size / 1000) / size)
    suffixes = suffix_counts(docs.sample(part, seed=1)).sample(min(1.0, min(200 * ranges, 1_000_000) / (part * size / 8)), seed=2)
    found = sorted((row["lang"], row["words"].split(" ")) for row in suffixes.select("lang", "words").collect())
    return [found[k * len(found) // ranges] for k in range(1, ranges)] if found else []


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """lang, words, length and times of every phrase of up to four words that occurs `least` times or more.

    The row with length 0 holds the number of all words of a language.
    """
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    ranges = 1 + size // RANGE_BYTES
    routed = suffix_counts(docs, range_bounds(docs, size, ranges)).repartitionById(ranges, "range")
    found = routed.mapInArrow(lambda batches: _phrases_of_range(batches, least), _PHRASE)
    return (found.groupBy("lang", "words", "length").agg(F.sum("times").alias("times"))
            .where((F.col("length") == 0) | (F.col("times") >= least)))


def _slice(words: Column, start: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, covered: int = 80) -> DataFrame:
    """The strongest phrases of two to four words of each language: lang, rank, phrase, a, l, r, n, score.

    `a` counts the phrase, `l` and `r` the two parts of its weakest cut, `n` all words of the language;
    score is 2,000,000 a / (l + r), rounded down.  Words are split at spaces and tabs, and no phrase
    crosses punctuation or a line end; A-Z count as a-z.  Phrases with fewer than `least` occurrences are
    left out, and so are those of which `covered` percent or more lie in one longer phrase.  Equal scores
    are ranked by `a`, then by phrase.  Null and empty texts hold no words; a null lang is "und"; repeated
    rows count each; columns other than text and lang are ignored.
    """
    spark = docs.sparkSession
    keep_checkpoints(spark)
    path = f"{spark.sparkContext.getCheckpointDir()}/phrases-{uuid.uuid4().hex}"
    phrase_counts(docs, least).write.parquet(path)             # read four times below, and small
    counts = spark.read.schema(_PHRASE).parquet(path)
    phrases = counts.where("length > 1").select("lang", F.col("words").alias("phrase"), "length", F.col("times").alias("a"))

    words = F.split("phrase", " ")
    cuts = phrases.select("lang", "phrase", "length", "a", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _slice(words, 1, F.col("k")).alias("_left"),
                       _slice(words, F.col("k") + 1, F.col("length") - F.col("k")).alias("_right"))
    left = counts.select("lang", F.col("words").alias("_left"), F.col("times").alias("l")).where("_left != ''")
    right = counts.select("lang", F.col("words").alias("_right"), F.col("times").alias("r")).where("_right != ''")
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + cast(r as decimal(20, 0)))")
    weakest = (cuts.join(left, ["lang", "_left"]).join(right, ["lang", "_right"]).withColumn("score", score.cast("long"))
               .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))

    inner = phrases.where("length > 2").select("lang", "length", "a", "phrase", F.explode(F.sequence(F.lit(2), F.col("length") - 1)).alias("size"))
    inner = inner.select("lang", "a", "phrase", "size", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)).alias("at"))
    longer = (inner.select("lang", "a", _slice(words, F.col("at"), F.col("size")).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("_longer")))
    is_covered = F.col("_longer").cast("decimal(20, 0)") * 100 >= F.col("a").cast("decimal(20, 0)") * covered
    kept = weakest.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(is_covered, F.lit(False)))

    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    totals = counts.where("length = 0").select("lang", F.col("times").alias("n"))
    return (kept.withColumn("rank", place).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of every language of the documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
