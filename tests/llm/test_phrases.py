"""Phrase mining against plain counting."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from strata.llm import phrases


def _plain(rows, least, top, covered):
    count, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for i in range(len(words)):
                for k in range(1, 5):
                    if i + k <= len(words):
                        count[lang, tuple(words[i:i + k])] += 1
    found = {}
    chosen = {key: a for key, a in count.items() if len(key[1]) > 1 and a >= least}
    for (lang, words), a in chosen.items():
        cuts = []
        for k in range(1, len(words)):
            l, r = count[lang, words[:k]], count[lang, words[k:]]
            cuts.append((2_000_000 * a // (l + r), k, l, r))
        if not any(other[0] == lang and len(other[1]) > len(words) and 100 * b >= covered * a
                   and any(other[1][i:i + len(words)] == words for i in range(len(other[1]))) for other, b in chosen.items()):
            found.setdefault(lang, []).append((min(cuts), a, " ".join(words)))
    out = []
    for lang, own in found.items():
        own.sort(key=lambda x: (-x[0][0], -x[1], x[2].encode()))
        out += [(lang, k, phrase, a, cut[2], cut[3], total[lang], cut[0]) for k, (cut, a, phrase) in enumerate(own[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of few words, with control characters, marks, several white spaces and odd langs."""
    pick = random.Random(5)
    words = ["New", "york", "city", "hall", "of", "the", "of\x01", "é", " ", "the\x00x", "漢字"]
    made = []
    for _ in range(300):
        text = "".join(pick.choice(words) + pick.choice([" ", " ", "  ", "\t", ", ", ".", "\n"]) for _ in range(pick.randrange(60)))
        made.append((pick.choice(["en", "en", "a b", None]), text))
    return [*made, ("en", None), ("en", ""), (None, " . "), ("en", "new york city hall " * 500), *[("xx", "one two three")] * 40]


@pytest.mark.parametrize("ranges", [1, 23])
def test_collocations_equal_plain_counting(spark, rows, ranges, monkeypatch):
    size = sum(len((t or "").encode()) for _, t in rows)
    monkeypatch.setattr(phrases, "RANGE_BYTES", size // ranges + 1)
    docs = spark.createDataFrame([(k, lang, text, "x") for k, (lang, text) in enumerate(rows)], "times long, lang string, text string, words string")
    for least, top, covered in ((30, 2000, 80), (5, 40, 60)):
        got = sorted(tuple(r) for r in phrases.collocations(docs, least, top, covered).collect())
        assert got == _plain(rows, least, top, covered)


def test_no_texts_have_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_large_partitions_are_split_by_pivots():
    rng = np.random.default_rng(3)
    columns = [rng.integers(0, 9, 20_000), rng.integers(-1, 40, 20_000)]
    times = rng.integers(1, 4, 20_000)
    got = {tuple(int(c[at]) for c in columns[:d]): n for at, d, n in phrases.equal_partitions(columns, times, 100)}
    expected = Counter()
    for a, b, n in zip(*map(np.ndarray.tolist, (*columns, times))):
        expected[(a,)] += n
        if b >= 0:
            expected[a, b] += n
    assert got == {k: n for k, n in expected.items() if n >= 100}
