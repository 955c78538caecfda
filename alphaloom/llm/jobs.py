"""The text operators applied to a folder of landed tables.

Each job takes a Spark session and the folder, works on whole tables, and returns a
DataFrame.  Tables: ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic)
and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os
import secrets
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alphaloom.llm import (
    context_tree,
    exact_copies,
    filter_audit,
    languages,
    lexicon_prints,
    main_text,
    mixing,
    packing,
    pseudonyms,
    repeated_lines,
    simhash,
    spellings,
    toxicity,
)
from alphaloom.session import send_package

#: Labelled documents with this remainder of a hash of their id are never trained on.
TOXICITY_FOLDS = 5
MODEL_FOLDS = 10
#: Spark hides settings with "secret" in their name from its logs.
SECRET_SETTING = "alphaloom.pseudonyms.secret"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder; also makes sure that the executors have this package."""
    send_package(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a lexicon learned from the labelled ones that aren't held out."""
    documents = read(spark, tables_dir, "documents")
    sample = toxicity.training_sample(documents, read(spark, tables_dir, "labels"), TOXICITY_FOLDS)
    lexicon = toxicity.learn_lexicon(sample)
    return documents.select(
        "doc_id",
        toxicity.held_out(F.col("doc_id"), TOXICITY_FOLDS).alias("held_out"),
        toxicity.toxicity_score(lexicon, F.col("text")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents repeated so that each source weighs the square root of its size."""
    return mixing.mix_sources(read(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in sequences of 1024 tokens, with a checksum of their ids."""
    pieces = packing.pack(read(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"])
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def exact_copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the newest document with the same text, which stays."""
    return exact_copies.copy_groups(read(spark, tables_dir, "documents"))


def near_copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its SimHash fingerprint and the group of near copies it belongs to."""
    found = simhash.near_copies(read(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, and how far it withstands a replaced second half."""
    return lexicon_prints.edit_fingerprints(read(spark, tables_dir, "documents"))


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced.

    Set ``alphaloom.pseudonyms.secret`` to a secret of your own to get the same pseudonyms in
    every session.  Without it, the session draws one that nobody knows.
    """
    if not spark.conf.get(SECRET_SETTING, None):
        warnings.warn(f"{SECRET_SETTING} is not set: pseudonyms will differ in other sessions", stacklevel=2)
        spark.conf.set(SECRET_SETTING, secrets.token_hex(32))
    return pseudonyms.pseudonymise(read(spark, tables_dir, "documents"), spark.conf.get(SECRET_SETTING))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document's text is, by a context tree learned from nine tenths of them."""
    held_out = toxicity.held_out(F.col("doc_id"), MODEL_FOLDS)
    return context_tree.score_texts(read(spark, tables_dir, "documents"), held_out)


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every page and its probability."""
    return languages.identify_languages(read(spark, tables_dir, "pages"), read(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = main_text.extract_main_text(read(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many lines it loses to newer documents, and a digest of what stays."""
    documents = read(spark, tables_dir, "documents")
    index = repeated_lines.insert(repeated_lines.LineIndex(min_documents=3, min_chars=20), documents)
    return repeated_lines.clean(index, documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def filter_interactions_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five quality filters removes per source, in every order of applying them."""
    failures = filter_audit.document_failures(read(spark, tables_dir, "documents"))
    # Grouped, so that a repeated label doesn't repeat its document.
    labels = read(spark, tables_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    return filter_audit.filter_interactions(
        failures.join(labels, "doc_id", "left"),
        F.col("source"),
        {name: F.col(name) for name in "ABCDE"},
        {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")},
    )


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word of the documents with its more frequent spelling; one word in 97 has lost a letter."""
    words = spellings.count_words(read(spark, tables_dir, "documents"), min_letters=5, min_count=3, typo_one_in=97)
    return spellings.group_spellings(words)
