"""The jobs over a folder of tables and the corpus pipeline, on a small corpus made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from alphaloom.llm import jobs
from alphaloom.llm.texts import stage

WORDS = [f"{a}{b}" for a in ("bal", "ner", "tok", "sum", "vil") for b in ("ito", "ado", "uri", "ene", "osa", "ami")]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Plain texts, an invented insult in every fifth, exact copies, near copies, an empty and a null text."""
    rng = random.Random(11)
    texts = {i: " ".join(rng.choices(WORDS, k=60)) for i in range(300)}
    toxic = {i for i in texts if i % 5 == 0}
    for i in toxic:
        texts[i] = texts[i].replace(" ", " groblik ", 3)
    texts |= {400: texts[1], 401: texts[1], 402: texts[2] + " end", 403: "", 404: None}
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", "web" if i % 2 else "books") for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in texts]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, texts, toxic


def test_toxicity_scores(spark, corpus):
    folder, texts, toxic = corpus
    found = jobs.toxicity_scores(spark, folder).collect()
    assert sorted(r.doc_id for r in found) == sorted(texts)
    for row in found:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert row.predicted == int(row.score >= 0.5) == int(row.doc_id in toxic) and 0 <= row.score <= 1


def test_fingerprints_compare_with_the_next_document(spark, corpus):
    folder, texts, _ = corpus
    found = {r.doc_id: r for r in jobs.document_fingerprints(spark, folder).collect()}
    order = sorted(texts, reverse=True)
    assert sorted(found, reverse=True) == order
    for i, following in zip(order, [*order[1:], order[0]], strict=True):
        text, other = texts[i] or "", texts[following] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + other[:half]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert found[1].fingerprint == found[400].fingerprint


def test_packed_pieces_have_the_checksum_of_their_ids(spark, corpus):
    folder, texts, _ = corpus
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in texts.items()}
    covered = Counter()
    for piece in jobs.packed_sequences(spark, folder).collect():
        own = np.array(ids[piece.doc_id][piece.start : piece.start + piece.length], "<u4")
        assert piece.ids_crc32 == zlib.crc32(own.tobytes()) and piece.doc_tokens == len(ids[piece.doc_id])
        covered[piece.doc_id] += piece.length
    assert covered == {i: len(own) for i, own in ids.items()}


def test_pipeline_applies_every_stage(spark, corpus):
    folder, texts, toxic = corpus
    docs = jobs.read(spark, folder, "documents")
    columns, kept = docs.columns, []
    for _, apply in corpus_pipeline.STAGES[:3]:
        docs = stage(apply(spark, docs, folder), "tested")
        assert docs.columns == columns
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    clean = set(texts) - toxic
    assert kept[0] == clean
    assert kept[1] == clean - {1, 400, 403}  # the newest of equal texts stays
    assert len(kept[2] & {2, 402}) <= 2 and kept[2] <= kept[1] and len(kept[2]) >= len(kept[1]) - 1
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()}
    assert packed and packed <= kept[2]
