"""Toxicity, language, language-model and fingerprint operators on texts made up for the tests."""

from __future__ import annotations

import functools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from alphaloom.llm import context_tree, languages, lexicon_prints, toxicity


def test_lexicon_folds_look_alikes_and_spares_exceptions():
    lexicon = toxicity.Lexicon({"moron": 5.0, "fool ": 4.0})
    assert lexicon.density("You M0RON!") == lexicon.density("you mоrоn") == 5.0 / 22
    assert lexicon.density("morons") and not lexicon.density("oxymoron")
    assert lexicon.density("a fool.") and not lexicon.density("foolproof")
    assert not lexicon.density("the moron language") and not lexicon.density("")


def test_learned_lexicon_finds_held_out_insults(spark):
    rng = random.Random(2)
    plain = [f"{a}{b}" for a in ("bal", "ner", "tok", "sum") for b in ("ito", "ado", "uri", "ene", "osa")]
    rows = []
    for i in range(600):
        words = rng.choices(plain, k=40)
        if toxic := i % 4 == 0:  # an invented insult with varying endings
            for _ in range(2):
                words[rng.randrange(40)] = "grobl" + rng.choice(["", "er", "ing", "s"])
        rows.append((i, " ".join(words), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(toxicity.training_sample(table, table.drop("text"), 5))
    scored = table.where(toxicity.held_out(F.col("doc_id"), 5)).select(
        "toxic", toxicity.toxicity_score(lexicon, F.col("text")).alias("score")
    )
    held = scored.collect()
    assert len(held) > 50 and all((r.score >= 0.5) == (r.toxic == 1) for r in held)
    odd = spark.createDataFrame([(None,), ("",), ("grobl " * 50_000,)], "text string")
    empty, none, long = (r[0] for r in odd.select(toxicity.toxicity_score(lexicon, F.col("text"))).collect())
    assert empty == none < 0.5 < long
    assert toxicity.learn_lexicon(table.limit(0).select("text", "toxic")).weights


def log_kt(zeros, ones):
    return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.log(math.pi) - math.lgamma(zeros + ones + 1)


def brute_scores(training: list[bytes], texts: list[bytes]) -> list[float]:
    """Context-tree weighting written out: a node is a context and the bits of the byte so far."""
    depth = context_tree.DEPTH

    def decisions(text):
        padded = b"\n" * depth + text
        for i in range(depth, len(padded)):
            bits = f"{padded[i]:08b}"
            for k in range(8):
                yield padded[i - depth : i], bits[:k], int(bits[k])

    counts, longer = defaultdict(lambda: [0, 0]), defaultdict(set)
    for text in training:
        for context, prefix, bit in decisions(text):
            for d in range(depth + 1):
                counts[context[depth - d :], prefix][bit] += 1
                if d:
                    longer[context[depth - d + 1 :], prefix].add((context[depth - d :], prefix))

    @functools.cache
    def weighted(node):
        alone = log_kt(*counts[node])
        if len(node[0]) == depth:
            return alone
        return np.logaddexp(alone, sum(map(weighted, longer[node]))) - math.log(2)

    def one(context, prefix, d=0):
        node = context[depth - d :], prefix
        zeros, ones = counts[node]
        estimate = (ones + 0.5) / (zeros + ones + 1)
        if d == depth or (context[depth - d - 1 :], prefix) not in counts:
            return estimate
        stop = math.exp(log_kt(zeros, ones) - math.log(2) - weighted(node))
        return stop * estimate + (1 - stop) * one(context, prefix, d + 1)

    def log10(context, prefix, bit):
        p = one(context, prefix) if (b"", prefix) in counts else 0.5
        return math.log10(p if bit else 1 - p)

    return [sum(log10(*decision) for decision in decisions(text)) for text in texts]


@pytest.mark.parametrize("frequent", [2.0**-6, 2.0**-22, 2.0])
def test_scores_match_brute_force(spark, monkeypatch, frequent):
    """Whether a gram or word travels with the texts or is joined, and in portions of any size."""
    monkeypatch.setattr(context_tree, "FREQUENT_GRAMS", frequent)
    monkeypatch.setattr(context_tree, "FREQUENT_WORDS", frequent)
    rng = random.Random(5)
    words = ["the", "theme", "Of", "thésis", "a", "naïve", "\x01", "theses"]
    texts = {i: rng.choice([" ", "\n\t "]).join(rng.choices(words, k=rng.randint(0, 25))) for i in range(40)}
    texts |= {40: None, 41: "unheard WORDS words", 42: texts[3]}
    table = spark.createDataFrame([(t, i, i % 4 == 1, "x") for i, t in texts.items()], "text string, doc_id long, row boolean, id string")
    found = {r.doc_id: r for r in context_tree.score_texts(table, F.col("row")).collect()}
    tokens = {i: [w.lower().encode() for w in (t or "").split()] for i, t in texts.items()}
    streams = {i: b" ".join(t) + b"\n" for i, t in tokens.items()}
    expected = brute_scores([s for i, s in streams.items() if i % 4 != 1], list(streams.values()))
    seen = Counter(w for i, t in tokens.items() if i % 4 != 1 for w in [*t, b"\n"])
    total = sum(seen.values())
    assert len(found) == len(texts)
    for (i, own), score in zip(tokens.items(), expected, strict=True):
        row, own = found[i], [*own, b"\n"]
        base = sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in own)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (i % 4 == 1, len(own), sum(w in seen for w in own), total)
        assert row.base_score == pytest.approx(base) and row.score == pytest.approx(score)


def test_contexts_with_the_same_nearest_bytes_stay_together(monkeypatch):
    monkeypatch.setattr(context_tree, "GRAMS_AT_ONCE", 3)
    codes = np.sort(np.array([c << 8 | b for c in range(6) for b in range(c + 1)], np.int64))
    table = pa.table({"gram": codes, "times": codes})
    portions = [c for c, _ in context_tree._whole_contexts(table.to_batches(max_chunksize=2))]
    assert np.concatenate(portions).tolist() == codes.tolist() and len(portions) > 2
    contexts = [set((p >> np.uint64(8)).tolist()) for p in portions]
    assert sum(map(len, contexts)) == len(set().union(*contexts)) == 6


def test_model_grows_with_the_corpus(spark):
    """Every gram of twice the text is in the model, however rare."""
    rng = random.Random(7)
    texts = ["".join(rng.choices("abcdefghijklmnop ", k=400)) for _ in range(100)]
    sizes = []
    for n in (50, 100):
        rows = [(t.encode(), False) for t in texts[:n]]
        model = context_tree.gram_probabilities(spark.createDataFrame(rows, "text binary, held_out boolean"))
        sizes.append(model.count())
        expected = {int(c) for t in texts[:n] for c in context_tree.grams([context_tree.as_stream(t.encode().split())])}
        assert sizes[-1] == len(expected)
    assert sizes[1] > 1.9 * sizes[0]


def test_scores_beat_single_words_on_held_out_texts(spark):
    rng = random.Random(4)
    parts = ["ba", "ne", "to", "ri", "su", "la"]
    rows = [(i, " ".join("".join(rng.choices(parts, k=rng.randint(2, 5))) for _ in range(60))) for i in range(300)]
    rows += [(900, None), (901, ""), (902, "New words HERE"), (902, "New words HERE")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = context_tree.score_texts(table, toxicity.held_out(F.col("doc_id"), 10)).collect()
    assert len(found) == len(rows)
    held = [r for r in found if r.held_out and r.doc_id < 900]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    by_id = {r.doc_id: r for r in found}
    assert by_id[900].n_tokens == by_id[901].n_tokens == 1 and by_id[900].score == by_id[901].score
    assert by_id[902].n_tokens == 4
    assert context_tree.score_texts(table.limit(0), F.lit(False)).count() == 0


def test_fingerprints_follow_edits(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(3_000)]
    texts = [" ".join(rng.choices(words, k=rng.randint(20, 300))) for _ in range(80)]
    rows = list(enumerate(texts)) + [(200, texts[3]), (201, None), (None, "x"), (5, texts[5])]
    found = lexicon_prints.edit_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    assert by_id[200].fingerprint == by_id[3].fingerprint != by_id[4].fingerprint
    assert sum(by_id[i].near_edited > by_id[i].near_next for i in range(80)) > 70
    assert by_id[201].n_chars == 0
    assert lexicon_prints.edit_fingerprints(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_rare_languages_are_learned_and_copies_count_once(spark):
    rows = [(f"common words number {i}", "en") for i in range(3_000)] + [("one text in many copies", "en")] * 1_500
    rows += [("harvinainen kieli", "fi"), ("harvinainen kieli", "FI"), (None, "sv")]
    table = spark.createDataFrame(rows, "text string, lang string")
    model = languages.learn_trigrams(table, limit=100)
    assert set(model) == {"en", "fi"}
    once = languages.learn_trigrams(table.distinct(), limit=100)
    assert all(np.array_equal(model[lang], once[lang]) for lang in model)


@pytest.mark.parametrize("limit", [None, 0])
def test_languages_combine_evidence(spark, limit):
    texts = {"en": "the weather was fine and they went there with the others", "de": "das wetter war schön und sie gingen mit den anderen dorthin"}
    documents = spark.createDataFrame([(t, lang) for lang, t in texts.items() for _ in range(20)], "text string, lang string")
    pages = [
        (1, "http://a.site.de/x", f"<html lang='en'><p>{texts['de']}"),  # declared wrongly
        (2, "http://a.site.de/y", f"<html><p>{texts['de']}"),
        (3, "http://a.site.de/z", ""),  # nothing but its host
        (4, "http://b.org/en/", f"<html lang=en>{texts['en']}"),
        (5, None, None),
        (5, None, None),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = languages.identify_languages(table, documents if limit is None else documents.limit(limit)).collect()
    assert len(found) == len(pages)
    if limit is None:
        assert {r.page_id: r.lang for r in found if r.page_id < 5} == {1: "de", 2: "de", 3: "de", 4: "en"}
    else:
        assert all(r.lang is None for r in found)


def test_posterior_matches_plain_python(spark):
    """Every step written out, with the page itself left out of its prior."""
    texts = {"en": "open today with the others", "ca": "avui obert amb els altres", "de": "heute mit den anderen offen"}
    documents = spark.createDataFrame([(t, lang, "x") for lang, t in texts.items()], "text string, lang string, host string")
    pages = [
        (1, "http://shop.ca/", "<p>Open today"),
        (2, "http://www.shop.at/", "<p>Menu"),
        (3, "http://www.shop.at/ca/x", "<html lang=de><p>obert"),
        (4, "http://m.shop.at/", ""),
        (5, "http://shop.co.uk/", "<p>offen"),
        (6, "http://shop.cat/", None),
        (7, None, "<p>els altres"),
    ]
    table = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, evidence string")
    found = {r.page_id: r for r in languages.identify_languages(table, documents).collect()}
    assert found[1].lang == "en" and found[1].in_address == "en,fr" and found[2].lang == "de" and found[6].lang == "ca"

    names = sorted(texts)
    model = languages.learn_trigrams(documents)
    named = {1: (None, ["en"]), 2: (None, ["de"]), 3: ("de", ["ca"]), 4: (None, ["de"]), 5: (None, ["en"]), 6: (None, ["ca"]), 7: (None, [])}
    hosts = {1: "shop.ca", 2: "www.shop.at", 3: "www.shop.at", 4: "m.shop.at", 5: "shop.co.uk", 6: "shop.cat", 7: ""}

    def normal(logs):
        weights = np.exp(np.array(logs) - max(logs))
        return weights / weights.sum()

    evidence = {}
    for page, _, html in pages:
        slots = languages.trigram_slots(languages.MARKUP.sub(" ", html or "").encode())
        logs = np.array([0.3 * model[lang][slots].sum() for lang in names])
        logs = np.maximum(logs - logs.max(), -30.0)
        declared, address = named[page]
        for codes, right in (([declared] if declared else [], 0.9), (address, 0.8)):
            if codes:
                logs += [math.log(right if lang in codes else (1 - right) / 2) for lang in names]
        evidence[page] = logs
    own = {page: normal(logs) for page, logs in evidence.items()}
    for page, logs in evidence.items():
        prior = np.full(3, 1 / 3)
        for level in (lambda h: "", lambda h: ".".join(h.split(".")[-2:]), lambda h: h):
            others = sum((own[o] for o in own if o != page and level(hosts[o]) == level(hosts[page])), np.zeros(3))
            prior = (others + 5 * prior) / (others.sum() + 5)
        expected = normal(logs + np.log(prior))
        assert found[page].probability == pytest.approx(expected.max()) and found[page].lang == names[expected.argmax()]
