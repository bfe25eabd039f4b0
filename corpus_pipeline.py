"""Turn raw documents into packed training sequences.

Each stage reads what the stage before it has written, so a lost executor repeats one stage at most.

    run(spark, folder)   # reads folder/documents.parquet
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import language_id, mixing, packing
from strata.llm.blocks import keep_checkpoints
from strata.llm.exact_copies import without_copies
from strata.llm.similar_sets import link_similar

#: Mean code length of a byte, in bits, above which a text is in none of the learnt languages.
MOST_BITS = 5.0


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; a missing lang is filled in.

    Texts that are null, have no letter, or read like no learnt language go.  Without any labelled
    document there is nothing to judge by, and only texts without letters go.
    """
    trees = language_id.grow_trees(docs, F.lit(True))
    others = [c for c in docs.columns if c != "text"]                     # the text goes to Python once
    found = language_id.predict(docs, trees, F.struct(*others))
    if trees is not None:
        found = found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("bits") <= MOST_BITS))
    else:
        found = found.where(F.col("text").rlike(r"\p{L}"))
    lang = F.coalesce("carried.lang", F.nullif("lang_pred", F.lit(language_id.UNKNOWN))).alias("lang")
    return found.select(*[lang if c == "lang" else F.col("text" if c == "text" else f"carried.`{c}`") for c in docs.columns])


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts: the one with the largest doc_id."""
    return without_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that similar 5-word shingles link: the one with the smallest doc_id.

    Rows that share a doc_id count as one document here.  Documents without a doc_id stay unless they
    are linked to one that has it.
    """
    linked = link_similar(docs)
    stay = linked.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_stay")).distinct()
    return docs.join(stay, docs["doc_id"].eqNullSafe(stay["_stay"]), "left_semi")


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The words that a mixture by source weights takes, as documents; a repeated document comes twice."""
    return mixing.take_ranges(docs, mixing.mix(docs)[1])


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all documents in sequences of 1024 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k"), end=2)


STAGES = [
    ("known languages", known_languages),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("mixed sources", mixed_sources),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; the results are kept in the shared checkpoint folder."""
    keep_checkpoints(spark)
    shared = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{shared}/{number}")
        docs = spark.read.parquet(f"{shared}/{number}")
    return docs
