"""Repeated lines, filter interactions and spelling variants against brute force, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from alphaloom.llm import filter_audit, jobs, repeated_lines, spellings
from alphaloom.llm.repeated_lines import CuckooFilter, LineIndex

BLANKS = "".join(map(chr, [32, *range(9, 14)]))
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def make_texts(seed: int) -> list[tuple[int | None, str | None]]:
    rng = random.Random(seed)
    shared = [f"Shared passage number {i} of some length" for i in range(12)] + ["é" * 19, "É" * 20, "short line"]
    rows = []
    for i in range(80):
        lines = []
        for _ in range(rng.randrange(1, 12)):
            line = rng.choice(shared) if rng.random() < 0.5 else f"a line of document {i} and {rng.random()}"
            line = line.upper() if rng.random() < 0.2 and line.isascii() else line
            lines.append(rng.choice(["", " ", "\t\r", "\x0b"]) + line + rng.choice(["", "  ", "\r"]))
        rows.append((i, "\n".join(lines)))
    return [*rows, (200, None), (201, ""), (202, "\n\n"), (203, "word " * 60_000), (204, shared[0] + "\n" + shared[0])]


def brute_lines(indexed, cleaned):
    """Expected (n_lines, n_dropped, text) per document."""
    def key(line):
        key = line.strip(BLANKS).translate(LOWER)
        return key if len(key) >= 20 else None

    holders = {}
    for doc_id, text in indexed:
        for k in {key(line) for line in (text or "").split("\n")} - {None}:
            holders.setdefault(k, []).append(doc_id)
    out = {}
    for doc_id, text in cleaned:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < 3 or max(holders[key(x)]) == doc_id]
        out[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def table(spark, rows):
    """Documents with extra columns named like internal ones."""
    clash = F.lit("clash")
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns(dict.fromkeys(("key", "keys", "held", "of"), clash))


def cleaned_rows(index, documents):
    return {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in repeated_lines.clean(index, documents).collect()}


@pytest.mark.parametrize("filter_bytes", [repeated_lines.FILTER_BYTES, 0])
def test_inserting_and_deleting_equals_building_anew(spark, monkeypatch, filter_bytes):
    monkeypatch.setattr(repeated_lines, "FILTER_BYTES", filter_bytes)
    rows = make_texts(1)
    documents = table(spark, rows)
    first = repeated_lines.insert(LineIndex(), documents.where("doc_id % 3 <> 0"))
    both = repeated_lines.insert(first, documents.where("doc_id % 3 = 0"))
    assert cleaned_rows(both, documents) == brute_lines(rows, rows)
    fewer = repeated_lines.delete(both, documents.where("doc_id % 3 = 0").select("doc_id").union(spark.range(900, 902)))
    left = [r for r in rows if r[0] % 3]
    assert cleaned_rows(fewer, documents.where("doc_id % 3 <> 0")) == brute_lines(left, left)
    again = repeated_lines.insert(fewer, documents.where("doc_id % 3 = 0"))
    assert cleaned_rows(again, documents) == brute_lines(rows, rows)


def test_lines_of_repeated_rows_and_null_ids(spark):
    line = "one line that is long enough"
    documents = table(spark, [(None, line), (5, line), (5, line)])
    assert sorted(
        (r.doc_id or 0, r.text) for r in repeated_lines.clean(repeated_lines.insert(LineIndex(), documents), documents).collect()
    ) == [(0, ""), (5, line), (5, line)]
    assert repeated_lines.clean(repeated_lines.insert(LineIndex(), documents.limit(0)), documents.limit(0)).count() == 0
    assert repeated_lines.clean(LineIndex(), documents).count() == 3


def test_cuckoo_filter_keeps_what_is_in_it():
    rng = np.random.default_rng(4)
    hashes = np.unique(rng.integers(0, 1 << 63, 60_000, np.uint64) * np.uint64(2) + rng.integers(0, 2, 60_000, np.uint64))
    found = CuckooFilter()
    for part in np.array_split(hashes[:40_000], 7):
        found.add(part)
    assert found.contains(hashes[:40_000]).all()
    assert found.contains(hashes[40_000:]).mean() < 0.01
    found = CuckooFilter.from_bytes(found.to_bytes())
    found.remove(hashes[:20_000])
    assert found.contains(hashes[20_000:40_000]).all()
    assert found.contains(hashes[:20_000]).mean() < 0.01
    found.remove(hashes[20_000:40_000])
    assert not any(t.any() for t in found.tables)


def brute_audit(rows, labels):
    """Apply the filters one after the other, in every order, to each part's documents."""
    def fails(doc_id, text, name):
        words = [w for w in re.split("[" + re.escape(BLANKS) + "]+", text) if w]
        return {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": any(other < doc_id and (t or "") == text for other, t, _ in rows),
        }[name]

    failed = {i: {n for n in "ABCDE" if fails(i, t or "", n)} for i, t, _ in rows}
    out = {}
    for part in {s or "" for *_, s in rows}:
        ids = [i for i, _, s in rows if (s or "") == part]
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = ids
            for step, name in enumerate(order, 1):
                gone = [i for i in left if name in failed[i]]
                left = [i for i in left if name not in failed[i]]
                shapley[name] += len(gone)
                out[part, "".join(order), step] = (
                    len(left),
                    len(gone),
                    sum(name in failed[i] for i in ids) - len(gone),
                    sum(failed[i] == {name} for i in ids),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone),
                    sum(labels.get(i, (0, 0))[1] == 1 for i in gone),
                )
        for (p, order, step), row in out.items():
            if p == part:
                out[p, order, step] = (*row, shapley[order[step - 1]])
    return out


def test_filter_interactions_match_applying_the_filters(spark, tmp_path):
    rng = random.Random(6)
    texts = ["", None, "Tiny", "price: 5 $", "long " * 300, "é" * 50 + "A"]
    for _ in range(12):
        words = [rng.choice(["word", "Word", "X"]) + str(rng.randrange(rng.choice([20, 900]))) for _ in range(rng.choice([150, 260]))]
        texts.append(rng.choice([" ", "\n\x0b", "  "]).join(words) + rng.choice(["", "&", "."]))
    rows = [(i, rng.choice(texts), rng.choice(["a", "b", None, ""])) for i in range(90)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 120, 2)}
    spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("part", F.lit(1)).write.parquet(f"{tmp_path}/documents.parquet")
    marks = [(i, *x) for i, x in labels.items()]
    spark.createDataFrame(marks + marks[:9], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = jobs.filter_interactions_by_source(spark, str(tmp_path))
    expected = brute_audit(rows, labels)
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == expected and len(expected) == 3 * 600


def test_equal_rows_do_not_remove_each_other(spark):
    rows = spark.createDataFrame([(4, "same", "s"), (4, "same", "s"), (7, "same", "s"), (None, "x", "s"), (1, "x", "s")], "doc_id long, text string, source string")
    assert sorted((r.doc_id or 0, r.E) for r in filter_audit.document_failures(rows).collect()) == [(0, False), (1, True), (4, False), (4, False), (7, True)]
    none = filter_audit.document_failures(rows.limit(0))
    assert filter_audit.filter_interactions(none, F.col("source"), {"E": F.col("E")}, {}).count() == 0


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def brute_spellings(counts):
    out, forms = {}, {}
    for word, n in counts.items():
        near = [other for other in counts if one_edit(word, other)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None
        out[word] = [forms[word], word, n, len(near), counts.get(forms[word])]
    for word, row in out.items():
        while forms[row[1]]:
            row[1] = forms[row[1]]
    return {word: tuple(row) for word, row in out.items()}


def test_spelling_groups_match_brute_force(spark):
    rng = random.Random(8)
    words = {"".join(rng.choices("abcé", k=rng.randrange(5, 8))) for _ in range(500)} | {"aaaaa", "aaaaaa", "aaaaaaa", "ababab", "bababa"}
    for word in sorted(words)[:100]:  # chains of variants
        at = rng.randrange(len(word))
        words |= {word[:at] + "z" + word[at:], word + "z" * 2, word + "z"}
    counts = {w: int(3 * 2 ** rng.choice([0, 1, 1, 2, 3, 6, 9])) for w in words}
    found = spellings.group_spellings(spark.createDataFrame([*counts.items()], "word string, n long")).collect()
    expected = brute_spellings(counts)
    assert len(found) == len(expected) and {r.word: tuple(r)[1:] for r in found} == expected
    assert spellings.group_spellings(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_are_counted_with_their_missing_letters(spark):
    rng = random.Random(9)
    texts = [" ".join(rng.choices(["Straße", "naïve", "ÀÉÎÕ÷ü", "hello", "WORLDS", "don't", "日本hello日本", "x", "привет"], k=60)) for _ in range(90)]
    rows = [*enumerate(texts), (500, None), (501, ""), (502, "hello, " * 50_000)]
    expected = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(LOWER)
            check = zlib.crc32(f"{doc_id}:{run}".encode())
            if check % 7 == 0:
                run = run[: check % len(run)] + run[check % len(run) + 1 :]
            expected[run] += 1
    found = spellings.count_words(table(spark, rows), 5, 3, typo_one_in=7)
    assert {r.word: r.n for r in found.collect()} == {w: n for w, n in expected.items() if len(w) >= 5 and n >= 3}


def test_registered_columns(spark, tmp_path):
    rows = make_texts(2)
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.documents_without_repeated_lines(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n_lines", "n_dropped", "kept_sha256"]
    expected = brute_lines(rows, rows)
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in found.collect()} == {
        i: (n, lost, hashlib.sha256(text.encode()).hexdigest()) for i, (n, lost, text) in expected.items()
    }
    assert jobs.spelling_variants(spark, str(tmp_path)).columns == ["word", "form", "root", "n", "n_near", "form_n"]
