"""Near-duplicate groups against a brute-force comparison of all sets."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from orderlens.llm import near_duplicates
from orderlens.llm.components import component_roots
from orderlens.llm.near_duplicates import near_duplicate_groups, parity_sketch, shingle_set

SCHEMA = "doc_id long, text string, n_shingles string, bucket int"


def expected_groups(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return {i: (len(sets[i]), group[i]) for i in texts}


def varied(rng: random.Random, words: list[str], changes: int) -> str:
    out = list(words)
    for k in rng.sample(range(len(out)), changes):
        out[k] = f"new{rng.random()}"
    return " ".join(out)


@pytest.mark.parametrize("large_bucket", [64, 2])
def test_groups_equal_brute_force(spark, monkeypatch, large_bucket):
    """Both ways through divided buckets give every link."""
    monkeypatch.setattr(near_duplicates, "LARGE_BUCKET", large_bucket)
    rng = random.Random(3)
    texts: dict[int, str | None] = {}
    for family in range(4):
        words = [f"w{rng.randrange(5000)}" for _ in range(120)]
        for _ in range(14):
            texts[len(texts) + 5] = varied(rng, words, rng.randrange(0, 9))
    texts |= {1000: None, 1001: "", 1002: " \n\t", 1003: "Two Words", 1004: "two words", 1005: "two", 1006: "a a a a a a a a", 1007: "A a a a a a"}
    rows = [(i, t, "x", 1) for i, t in texts.items()]
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected_groups(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_repeated_and_missing_ids(spark):
    rows = [(1, "one two three four five six", None, None)] * 2 + [(None, "one two three four five six", None, None), (None, None, None, None)]
    found = sorted(near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect(), key=str)
    assert len(found) == 4
    assert [(r.component_id, r.kept) for r in found if r.doc_id == 1] == [(1, True)] * 2
    assert all(r.kept for r in found if r.doc_id is None)


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).collect() == []


def test_parity_never_exceeds_the_difference():
    rng = random.Random(1)
    for _ in range(30):
        words = [f"w{rng.randrange(400)}" for _ in range(200)]
        a, b = shingle_set(" ".join(words)), shingle_set(varied(rng, words, rng.randrange(40)))
        bits = np.bitwise_count((parity_sketch(a) ^ parity_sketch(b)).view(np.uint64)).sum()
        assert bits <= len(np.setxor1d(a, b))


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 150)]
    roots = {r.node: r.root for r in component_roots(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert roots == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)} | {200: 150}
