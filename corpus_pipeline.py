"""Prepare a training corpus: filter, deduplicate, mix and pack ``documents``.

Each stage takes (spark, docs, tables folder) and returns the documents that go on, with
the columns of ``documents``; the last returns packed pieces.  ``run`` writes every stage
to the shared checkpoint folder, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alphaloom.llm import exact_copies, jobs, mixing, packing, simhash, toxicity
from alphaloom.llm.texts import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    sample = toxicity.training_sample(docs, jobs.read(spark, tables_dir, "labels"), jobs.TOXICITY_FOLDS)
    lexicon = toxicity.learn_lexicon(sample)
    return docs.where(toxicity.toxicity_score(lexicon, F.col("text")) < 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with identical texts."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group linked by SimHash fingerprints of three-word shingles."""
    return simhash.drop_near_copies(docs, shingle_words=3, max_bits=3)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated to the target weights of their sources, in random order."""
    return mixing.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 1024 tokens, with their token ids."""
    return packing.pack(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in order over ``documents``."""
    docs = jobs.read(spark, tables_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
