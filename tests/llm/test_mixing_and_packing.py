"""Source mixing by its statistics, and packing by an exact round trip."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from alphaloom.llm import mixing, packing


def test_poisson_counts_invert_the_distribution_function(spark):
    rows = [(m, (i + 0.5) / 200) for m in (0.0, 0.3, 2.0, 8.0) for i in range(200)]
    found = spark.createDataFrame(rows, "m double, u double").select(
        "m", "u", mixing.poisson_count(F.col("m"), F.col("u")).alias("k")
    )
    for m, u, k in found.collect():
        below = lambda n: sum(math.exp(-m) * m**i / math.factorial(i) for i in range(n + 1))
        assert below(k) >= u and (k == 0 or below(k - 1) < u)


def test_sources_reach_their_weights(spark):
    rows = [(i, "big" if i % 10 else "small", None) for i in range(5_000)] + [(-1, None, "x")]
    documents = spark.createDataFrame(rows, "doc_id long, source string, rate string")
    mixed = mixing.mix_sources(documents, {"big": 1.0, "small": 3.0}, size=2.0)
    assert mixed.columns == documents.columns
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(counts) == {"big", "small"}
    assert abs(counts["big"] - 2_500) < 250 and abs(counts["small"] - 7_500) < 450
    assert sorted(mixed.collect()) == sorted(mixing.mix_sources(documents, {"big": 1.0, "small": 3.0}, size=2.0).collect())
    assert mixing.mix_sources(documents.limit(0)).count() == 0


TEXTS = ["Plain text.", None, "", "  two  blanks \n and \t tabs  ", "a\n \nb <|endoftext|> é 漢字", "<|endoftext|><|endoftext|>  a \n<|endoftext|>", "it's 12 345's " * 900, "Plain text."]


def test_packing_round_trip(spark):
    folder = os.environ["TOKENIZER_DIR"]
    rows = [(i % 6, t, i) for i, t in enumerate(TEXTS)]
    pieces = packing.pack(spark.createDataFrame(rows, "doc_id long, text string, ids int"), folder).collect()
    pieces.sort(key=lambda p: (p.sequence_id, p.offset))
    place = 0
    for piece in pieces:
        assert piece.sequence_id * 1024 + piece.offset == place and piece.offset + piece.length <= 1024
        place += piece.length
    stream = np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist()
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    expected = Counter(tuple(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in TEXTS)
    found, document = Counter(), []
    for token in stream:
        if token == packing.END_OF_DOCUMENT:
            found[tuple(document)] += 1
            document = []
        else:
            document.append(token)
    assert found == expected and not document


def test_nothing_to_pack(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), os.environ["TOKENIZER_DIR"]).count() == 0


def test_long_white_space_has_the_ids_of_the_pattern(monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = packing.Tokenizer(packing.read_ranks(folder), {})
    for space in (" ", "\n", " \n\t"):
        assert len(tokenizer.ids("a" + space * 1_000_000 + "b")) >= 4_000
    rng = random.Random(2)
    parts = ["a", "é", "1", ".", " ", "  ", "\n", "\t", "\u3000", "\xa0", "\x1c", "'s", "    "]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 25))) for _ in range(3_000)]
    expected = [np.array(tokenizer.encoding.encode_ordinary(text), "<u4").tobytes() for text in texts]
    monkeypatch.setattr(packing, "LONG", 3)
    monkeypatch.setattr(packing, "LONG_SPACE", re.compile(packing.LONG_SPACE.pattern.replace("10000", "3"), re.DOTALL))
    assert [tokenizer.ids(text) for text in texts] == expected
