"""The hash tree, the run finder and the language model against plain versions of each; all texts are made up."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderlens.llm import merkle, neural_lm, periodic_runs
from orderlens.llm.common import BoundedCache

DOCS = "doc_id long, source string, lang string, n_chars long, text string, node string, row int"


def hashed(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_tree(nodes):
    """The root over nodes and, per node, the siblings on its way up, level by level."""
    siblings, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, merged = [], []
        for at in range(0, len(nodes), 3):
            run, members = nodes[at : at + 3], groups[at : at + 3]
            for i, group in enumerate(members):
                for leaf in group:
                    siblings[leaf] += run[:i] + run[i + 1 :]
            parents.append(hashed(*run))
            merged.append(sum(members, []))
        nodes, groups = parents, merged
    return nodes[0], siblings


@pytest.mark.parametrize("levels", [1, 7])
def test_hash_tree_matches_a_plain_one(spark, levels):
    rows = [(i, "hot", "en", i, f"line {i}\nmore é" if i % 2 else f"no line {i}", "clash", i) for i in range(40)]
    rows += [(2**60 + i, None, None, None, None if i else "", "clash", 0) for i in range(4)]
    rows += [(100, "", "de", 3, "a\nb", None, None), (7, "hot", "en", 7, "same id\n", None, None), (None, "zü", "en", 1, "x\n", None, None)]
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    got = merkle.verify_documents(docs, F.translate("text", "\n", ""), levels).collect()

    by_source = {}
    for r in rows:
        by_source.setdefault(r[1], []).append((r[0], hashed(*map(field, r[:5])), "\n" in (r[4] or "")))
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf for _, leaf, _ in sorted(by_source[s])]) for s in order}
    root, above = plain_tree([trees[s][0] for s in order])
    expected = {}
    for s, upper in zip(order, above, strict=True):
        for (doc_id, leaf, changed), path in zip(sorted(by_source[s]), trees[s][1], strict=True):
            expected[doc_id, leaf] = (trees[s][0], root, hashed(*path, *upper), not changed)
    assert {(r.doc_id, r.leaf): (r.subroot, r.root, r.proof_sha256, r.verified) for r in got} == expected
    assert all((r.folded_root == root) == r.verified for r in got) and len(got) == len(rows)


def test_hash_tree_of_no_documents(spark):
    assert merkle.verify_documents(spark.createDataFrame([], DOCS), F.col("text")).count() == 0


def plain_runs(words):
    """Every maximal stretch of each period, kept with its smallest one."""
    least = {}
    for q in range(len(words) // 2, 0, -1):
        alike = [a == b for a, b in zip(words, words[q:], strict=False)] + [False]
        start = 0
        for i, same in enumerate(alike):
            if not same:
                if i - start + q >= max(12, 2 * q):
                    least[start, i - start + q] = q
                start = i + 1
    return sorted((start, length, q) for (start, length), q in least.items())


def test_runs_match_brute_force():
    rng = random.Random(3)
    for _ in range(600):
        words = [rng.randrange(rng.choice([1, 2, 4])) for _ in range(rng.randrange(70))]
        if rng.random() < 0.5:
            period = rng.randint(1, 8)
            words += [words[i % period] if words else 0 for i in range(rng.randrange(60))] if len(words) >= period else []
        assert periodic_runs.find_runs(np.array([*words, 9])) == plain_runs(words), words


def test_runs_of_documents(spark):
    texts = {1: "a b c " * 5 + "x", 2: None, 3: "", 4: "b c a " * 4, 5: "word " * 30_000, 2**60: "no run here"}
    rows = [*texts.items(), (1, texts[1]), (None, "q q\tz\n" * 6)]
    got = periodic_runs.periodic_runs(spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit(0)))
    runs = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed_sha256) for r in got.collect()]
    none, empty = [], hashed("")
    expected = [
        (1, [(0, 15, 3)], hashed("a b c x")), (2, none, empty), (3, none, empty), (4, [(0, 12, 3)], hashed("b c a")), (5, [(0, 30_000, 1)], hashed("word")),
        (2**60, none, hashed("no run here")), (1, [(0, 15, 3)], hashed("a b c x")), (None, [(0, 12, 2)], hashed("q q z")),
    ]
    assert sorted(runs, key=str) == sorted(expected, key=str)


def test_language_model_scores(spark, monkeypatch):
    monkeypatch.setattr(neural_lm, "SHARED_WORDS", 40)  # so that most words are looked up by the join
    rng = random.Random(5)
    vocabularies = [[f"{a}{b}{end}" for a in "bdfg" for b in "aeiou"] for end in ("X", "y", "z")]
    # Made-up languages: words of a text come from one of them.
    rows = [(i, " ".join(rng.choices(vocabularies[i % 3], k=rng.randrange(30, 80)))) for i in range(400)]
    rows += [(1000, None), (1001, ""), (1002, "unseen Words\tonly"), (None, rows[0][1]), (5, rows[5][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("clash"))
    got = neural_lm.score_texts(docs, F.col("doc_id") % 7 != 2).collect()

    texts = [(i, [*(t or "").lower().split(), ""]) for i, t in rows]
    counts = Counter(w for i, ws in texts if i is not None and i % 7 != 2 for w in ws)
    total = sum(counts.values())
    expected = sorted(
        (str(i), len(ws), sum(w in counts for w in ws), total, round(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws), 6))
        for i, ws in texts
    )
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == expected
    held = [r for r in got if r.doc_id is not None and r.doc_id < 400 and r.doc_id % 7 == 2]
    # The words before give the language away, which counts alone cannot.
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 0.15 * sum(r.n_tokens for r in held)


def test_the_language_model_looks_a_repeated_word_up_once():
    looked_up = []
    known = BoundedCache(lambda word: looked_up.append(word) or len(word), limit=0)  # so that it forgets each word at once
    words = neural_lm.Words.of(pd.Series(["\t Often  seldom " + "often\n" * 1000, None, " ", "OFTEN\u00a0\u00c9"]))
    assert words.places_in(known).tolist() == [5, 6, *[5] * 1000, 0, 0, 0, 9, 0]
    assert words.sizes.tolist() == [1003, 1, 1, 2]
    assert sorted(looked_up) == [b"", b"often", "often\u00a0\u00c9".encode(), b"seldom"]


def test_language_model_without_documents_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    got = neural_lm.score_texts(docs, F.lit(False)).collect()
    assert {(r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in got} == {(1, 3, 0, 0), (2, 1, 0, 0)}
    assert all(r.base_score == 0 and r.score < 0 for r in got)
    assert neural_lm.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_probabilities_of_all_next_words_add_up_to_one():
    share = np.full(12, 1 / 12)
    trainer = neural_lm.Trainer(neural_lm.Network.start(share), share)
    rng = np.random.default_rng(0)
    contexts, outputs = rng.integers(0, 13, (500, neural_lm.CONTEXT)), rng.integers(0, 12, 500)
    for _ in range(20):
        trainer.step(contexts, outputs)
    total = sum(np.exp(trainer.network.log_probabilities(contexts[:9], np.full(9, word))) for word in range(12))
    np.testing.assert_allclose(total, 1, rtol=1e-5)
    assert zlib.crc32(b"ab") % neural_lm.GROUPS + neural_lm.OUTPUTS == -1 - neural_lm.Vocabulary({}, *[np.zeros(0)] * 4).entry(b"xab")


def test_thousands_of_words_have_an_output_of_their_own(spark):
    number = F.lit(9000) - F.col("id")
    counts = spark.range(3000).select(F.format_string("%dxy", "id").cast("binary").alias("word"), number.alias("n"), number.alias("learnt"))
    vocabulary = neural_lm.vocabulary(counts)
    assert len(set(vocabulary.output.tolist())) == 3000


def test_probabilities_add_up_to_one_with_many_outputs():
    share = 1 / np.arange(1, 401)
    trainer = neural_lm.Trainer(neural_lm.Network.start(share / share.sum()), share / share.sum())
    rng = np.random.default_rng(0)
    contexts = rng.integers(0, 401, (2000, neural_lm.CONTEXT))
    follows = contexts[:, 0] % 400  # each word is followed by itself
    untrained = trainer.network.log_probabilities(contexts, follows).mean()
    for _ in range(60):
        trainer.step(contexts, follows)
    total = sum(np.exp(trainer.network.log_probabilities(contexts[:5], np.full(5, word))) for word in range(400))
    np.testing.assert_allclose(total, 1, rtol=1e-4)
    assert trainer.network.log_probabilities(contexts, follows).mean() > untrained + 0.5
