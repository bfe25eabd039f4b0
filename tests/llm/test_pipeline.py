"""Each pipeline stage on small made-up documents."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

ENGLISH = "the old house by the river was quiet and the children played in the garden until the evening came number {}"
FRENCH = "la vieille maison au bord de la rivière était calme et les enfants jouaient dans le jardin jusqu'au soir {}"


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(k, (FRENCH if k % 3 == 0 else ENGLISH).format(f"{k} {k * 7} " * 9), None if k == 5 else "fr" if k % 3 == 0 else "en", f"s{k % 2}") for k in range(30)]
    rows += [(100, None, "en", "s0"), (101, "", None, None), (102, "12 34 !", "en", "s0"), (103, rows[4][1], "en", "s1"), (104, rows[4][1].upper(), "en", "s1"),
             (105, rows[7][1] + " indeed", "en", None)]
    return spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars int")


def _ids(rows):
    return sorted(r.doc_id for r in rows.select("doc_id").collect())


def test_texts_without_a_language_go_and_missing_labels_are_filled(spark, documents):
    kept = pipeline.known_languages(spark, documents, "")
    assert kept.columns == documents.columns and _ids(kept) == [*range(30), 103, 104, 105]
    assert kept.where("doc_id = 5").first().lang == "en"
    assert kept.drop("lang").exceptAll(documents.drop("lang")).isEmpty()


def test_one_of_equal_texts_stays(spark, documents):
    kept = pipeline.exact_copies(spark, documents, "")
    assert kept.columns == documents.columns and _ids(kept) == [*[k for k in range(30) if k != 4], 101, 102, 104, 105]


def test_one_of_similar_texts_stays(spark, documents):
    kept = pipeline.near_copies(spark, documents.where("doc_id in (4, 7, 8, 102, 105)"), "")
    assert kept.columns == documents.columns and _ids(kept) == [4, 7, 8, 102]


def test_mixed_sources_hold_words_of_the_documents(spark, documents):
    mixed = pipeline.mixed_sources(spark, documents.where("doc_id < 30"), "")
    assert mixed.columns == documents.columns and set(_ids(mixed)) <= set(range(30))
    words = {r.doc_id: set(r.text.split()) for r in documents.where("doc_id < 30").collect()}
    assert all(set(r.text.split()) <= words[r.doc_id] for r in mixed.collect())


def test_packed_sequences_are_gapless(spark, documents):
    packed = pipeline.packed_sequences(spark, documents, "")
    assert set(_ids(packed)) == set(_ids(documents))
    ends = packed.groupBy("sequence_id").agg(F.max(F.col("offset") + F.col("length")).alias("end"), F.sum("length").alias("sum")).collect()
    assert all(r.end == r.sum <= 1024 for r in ends)


def test_no_documents_pass_all_stages(spark, documents, scratch):
    documents.where("false").write.parquet(f"{scratch}/no-documents/documents.parquet")
    assert pipeline.run(spark, f"{scratch}/no-documents").count() == 0
