"""Exact and near deduplication against brute force, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from alphaloom.llm import components, exact_copies, simhash
from alphaloom.llm.components import connected_components

SCHEMA = "doc_id long, text string, content string, row string"
ROWS = [(5, "same"), (9, "same"), (9, "same"), (None, "same"), (2, None), (3, ""), (None, "alone"), (4, "Same"), (7, "x" * 300_000)]


@pytest.fixture(scope="module")
def documents(spark):
    """Nulls, ties, repeated rows, a long text, and extra columns named like internal ones."""
    return spark.createDataFrame([(i, t, "clash", None) for i, t in ROWS], SCHEMA)


def test_exact_copies_match_brute_force(documents):
    found = exact_copies.copy_groups(documents).collect()
    expected = {}
    for i, text in ROWS:
        expected.setdefault(text or "", []).append(i)
    by_sha = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in expected.items()}
    assert len(found) == len(ROWS)
    for row in found:
        ids = by_sha[row.text_sha256]
        assert row.doc_id in ids and row.group_size == len(ids)
        assert row.keep_id == max((i for i in ids if i is not None), default=None)
    assert sum(r.kept for r in found) == len(by_sha)


def test_exact_copies_spill_without_losing_any():
    rng = random.Random(1)
    records = [(str(rng.randrange(400)).encode() * 50, i, i, 1, None) for i in range(2_000)]
    groups = dict(exact_copies.resolve(iter(records), table_bytes=5_000))
    assert len(groups) == len({r[0] for r in records})
    assert sum(g.size for g in groups.values()) == len(records)
    assert all(g.id == max(r[1] for r in records if r[0] == content) for content, g in groups.items())


def test_dropping_copies_keeps_columns(documents):
    kept = exact_copies.drop_copies(documents)
    assert kept.columns == documents.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [
        (0, "alone"), (3, ""), (4, "Same"), (7, "x" * 300_000), (9, "same")
    ]


def brute_components(prints, radius):
    label = np.arange(len(prints))
    for i, x in enumerate(prints):
        for j in np.flatnonzero(np.bitwise_count(prints ^ x) <= radius):
            a, b = sorted((label[i], label[j]))
            label[label == b] = a
    return label


def test_trees_find_all_links():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 40, np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (400, 2), np.uint64)
    prints = np.unique(np.r_[base, base[rng.integers(0, 40, 400)] ^ flips[:, 0] ^ flips[:, 1]])
    high, low = simhash.shard_links(prints, np.zeros(len(prints), np.int64), 3)
    linked = dict(zip(high.tolist(), low.tolist(), strict=True))
    expected = prints[brute_components(prints, 3)]
    assert [linked.get(int(p), int(p)) for p in prints] == expected.tolist()


@pytest.mark.parametrize("count", [10, 10**8, 10**12])
def test_any_three_changed_bits_leave_a_mask_untouched(count):
    rng = random.Random(count)
    masks = simhash.block_masks(3, count)
    for _ in range(300):
        change = sum(1 << b for b in rng.sample(range(64), 3))
        assert any(not mask & change for mask in masks)


def test_near_copies_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 4)  # so that shards are split
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words, k=120)) for _ in range(12)]
    rows = [(i, t) for i, t in enumerate(texts)]
    for i in range(60):
        copy = rng.choice(texts[:3]).split()
        copy[rng.randrange(120)] = "changed"
        rows.append((100 + i, " ".join(copy)))
    rows += [(500, None), (501, " \n "), (502, "Two words"), (503, "two  WORDS"), (504, texts[5].upper())]
    found = simhash.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    prints = {r.doc_id: np.int64(r.fingerprint).view(np.uint64) for r in found}
    assert prints[500] == prints[501] == 0 and prints[502] == prints[503] and prints[504] == prints[5]
    ids = sorted(prints)
    label = brute_components(np.array([prints[i] for i in ids]), 3)
    assert {r.doc_id: r.component_id for r in found} == {i: ids[label[n]] for n, i in enumerate(ids)}


def test_one_row_of_each_near_group_stays(spark):
    rows = [(3, "a b c d", "x"), (1, "A  b c d", "y"), (1, "A  b c d", "y"), (None, "other text here", "z")]
    kept = simhash.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string, key string")).collect()
    assert sorted(r.key for r in kept) == ["y", "z"]


@pytest.mark.parametrize("busy_one_in", [1_000, 3])
def test_components_of_a_chain(spark, monkeypatch, busy_one_in):
    """With every node busy, and with none."""
    monkeypatch.setattr(components, "BUSY_ONE_IN", busy_one_in)
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 95), (95, 93), (7, 7), (None, 1)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == dict.fromkeys(range(41), 0) | dict.fromkeys((90, 93, 95), 90)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert exact_copies.copy_groups(empty).count() == exact_copies.drop_copies(empty).count() == 0
    assert simhash.near_copies(empty).count() == simhash.drop_near_copies(empty).count() == 0
