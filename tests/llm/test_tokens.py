"""Token counts of prefixes and aligned vocabularies, against the tokenizer libraries and plain loops."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import prefix_counts, tokenizer_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
#: Made-up texts: contractions, control strings, several scripts, long runs, white space of every kind.
TEXTS = [
    "We've SAID they're o'clock; it's 2024's best 'll' test!!'s", "x!<|endoftext|>!y <|startoftext|><|endoftext|>",
    "Élan été ΣΑΣ İstanbul 漢字かな １２ ½ \U0001f600\U0001f600 ＡＢ", "a\x1cb\x85c d　\x00 \t\n e",
    "piece ▁ mark", "<s> </s> <unk> <0x41>", "", None, " ", "word", "word", "ab" * 3000, "the quick brown fox " * 400,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "made up", 7) for k, t in enumerate(TEXTS)] + [(None, "no id", None, None), (9, "word", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, counts string, row int")


def test_prefix_counts_equal_encoding_each_prefix(spark, docs):
    path = f"{FOLDER}/word_bpe_49k.json"
    model = Tokenizer.from_file(path)
    rows = prefix_counts.prefix_counts(docs, path).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in rows) == sorted((k is None, k or 0) for k in [*range(len(TEXTS)), None, 9])
    for row in rows:
        text = (TEXTS[row.doc_id] if row.doc_id is not None else "no id") or ""
        assert row.n_bytes == len(text.encode())
        assert (row.counts or [0])[-1] == len(model.encode(text, add_special_tokens=False).ids)
        seen = text if "<|" in text else prefix_counts.PrefixCounter.seen(text)
        assert len(row.counts) == len(seen)
        for p in [*range(1, min(len(seen), 80)), *range(80, len(seen), 997)]:
            assert row.counts[p - 1] == len(model.encode(seen[:p], add_special_tokens=False).ids), (seen[:p], p)


def test_budgets_are_read_from_the_table(spark, docs):
    counted = prefix_counts.prefix_counts(docs, f"{FOLDER}/word_bpe_49k.json").where("doc_id < 13")
    got = counted.select("counts", prefix_counts.longest_prefix(F.col("counts"), 5).alias("fits"),
                         prefix_counts.tokens_of_prefix(F.col("counts"), 10).alias("ten")).collect()
    for r in got:
        assert r.fits == max([0, *[p for p, n in enumerate(r.counts, 1) if n <= 5]])
        assert r.ten == ([0, *r.counts])[min(10, len(r.counts))]


def _plain_alignment(texts):
    a_model = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {chr(b): b for b in own}
    letters |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in own)}

    def b_bytes(k):
        piece = b_model.id_to_piece(k)
        return bytes([int(piece[3:-1], 16)]) if b_model.is_byte(k) else piece.replace("▁", " ").encode()

    docs_of, per_doc = Counter(), []
    for text in texts:
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        sides = [[bytes(letters[c] for c in a_model.id_to_token(k)) for k in a], [b_bytes(k) for k in b]]
        if not text or any(b"".join(x) != (" " + text).encode() for x in sides):
            per_doc.append(([], [], [], []))
            continue
        spans, ends = [], []
        for side in sides:
            at, own_spans = 0, []
            for x in side:
                own_spans.append((at, at + len(x)))
                at += len(x)
            spans.append(own_spans)
            ends.append({e for _, e in own_spans})
        links, k = [], 0
        for i, (s, e) in enumerate(spans[0]):
            while spans[1][k][1] <= s:
                k += 1
            j = k
            while j < len(b) and spans[1][j][0] < e:
                links.append((a[i], b[j]))
                j += 1
        groups, at = [], [0, 0]
        for end in sorted(ends[0] & ends[1]):
            cut = []
            for side, ids in enumerate((a, b)):
                upto = at[side]
                while upto < len(ids) and spans[side][upto][1] <= end:
                    upto += 1
                cut.append(",".join(map(str, ids[at[side]:upto])))
                at[side] = upto
            groups.append("|".join(cut))
        docs_of.update(set(links))
        per_doc.append((a, b, groups, links))
    best = defaultdict(int)
    for (x, _), n in docs_of.items():
        best[x] = max(best[x], n)
    return [(len(a), len(b), len(g), len(l), sum(docs_of[x] == best[x[0]] for x in l), sum(docs_of[x] for x in l),
             hashlib.sha256(";".join(g).encode()).hexdigest() if g else "") for a, b, g, l in per_doc], docs_of


def test_alignment_equals_plain_loops(spark, docs):
    documents, pairs = tokenizer_alignment.align_vocabularies(
        docs, f"{FOLDER}/byte_bpe_50k.tiktoken", f"{FOLDER}/piece_bpe_32k.model")
    rows = sorted(tuple(-1 if v is None else v for v in r) for r in documents.collect())
    expected, docs_of = _plain_alignment([*TEXTS, "no id", "word"])
    ids = [*range(len(TEXTS)), -1, 9]
    assert rows == sorted((k, *values) for k, values in zip(ids, expected))
    assert {(r.a_id, r.b_id): r.docs for r in pairs.collect()} == dict(docs_of)
    assert rows[5][1] == 0 or rows[5][0] != 4                     # the text with a piece mark has no tokens


def test_no_documents_have_no_tokens(spark, docs):
    nothing = docs.where("false")
    assert prefix_counts.prefix_counts(nothing, f"{FOLDER}/word_bpe_49k.json").count() == 0
    documents, pairs = tokenizer_alignment.align_vocabularies(
        nothing, f"{FOLDER}/byte_bpe_50k.tiktoken", f"{FOLDER}/piece_bpe_32k.model")
    assert documents.count() == pairs.count() == 0
