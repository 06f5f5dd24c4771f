"""Quality rules, toxicity, licences, shards and the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random
import re
import textwrap
from collections import Counter

import pytest

import corpus_pipeline
from orderlens.llm.licenses import SENTENCES, find_licenses
from orderlens.llm.quality_rules import judge_quality, text_statistics
from orderlens.llm.sharding import assign_shards
from orderlens.llm.toxicity import score_toxicity, train_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Columns named like those that operators add.
CLASHING = "doc_id long, text string, n_words string, shard string, kept string, score string, size string"
ODD = [None, "", " \t\n", "one", "a b c d e a b c d e a b c d e", "Long line " * 4000, "x\n\nx\n x\ny y\n\n", "É### ÜBER $$$ %%% 12 34"]


def expected_statistics(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def made_up_corpus(rng: random.Random, n: int = 400):
    """Sentences of invented words; every fourth document is a list of marks, every fifth holds invented insults."""
    words = [f"{a}{b}{c}" for a in ("ba", "lo", "mi", "te") for b in ("ra", "su", "ni") for c in ("ka", "do", "pel", "")]
    docs, labels = [], []
    for i in range(n):
        text = [rng.choice(words) + rng.choice(("", "", "", ".")) for _ in range(rng.randrange(40, 160))]
        if i % 4 == 0:
            text = [f"{w} ###" for w in text]
        if i % 5 == 0:
            for _ in range(4):
                text[rng.randrange(len(text))] = rng.choice(("zorgug", "zorgon", "vlimp"))
        docs.append((i, " ".join(text), "xx", "made-up", 0))
        labels.append((i, int(i % 4 != 0), int(i % 5 == 0)))
    return docs, labels


@pytest.fixture(scope="module")
def corpus(spark):
    docs, labels = made_up_corpus(random.Random(4))
    return spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_statistics_equal_brute_force(spark):
    docs = spark.createDataFrame([(i, t, *"abcde") for i, t in enumerate(ODD)], CLASHING)
    for r in text_statistics(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected_statistics(ODD[r.doc_id])


def test_rules_find_poor_documents(corpus):
    docs, labels = corpus
    judged = judge_quality(docs, labels.where("doc_id < 200")).where("doc_id >= 200").collect()
    assert sum(r.kept == (r.doc_id % 4 != 0) for r in judged) >= 0.97 * len(judged)


def test_quality_without_labels_or_rows(spark, corpus):
    docs, labels = corpus
    assert judge_quality(docs, labels.limit(0)).where("kept <> base_failed").count() == 400
    assert judge_quality(docs.limit(0), labels).count() == 0


def test_toxic_words_are_found_in_new_documents(spark, corpus):
    docs, labels = corpus
    model = train_toxicity(docs, labels.where("doc_id < 250"))
    scored = score_toxicity(docs.where("doc_id >= 250"), model).join(docs, "doc_id").collect()
    assert all(r.predicted == (r.doc_id % 5 == 0) for r in scored)
    for r in scored:
        assert {r.text[a:b].strip(".") for a, b in r.spans} <= {"zorgug", "zorgon", "vlimp", "zorgug ###"}
    odd = score_toxicity(spark.createDataFrame([(i, t, *"abcde") for i, t in enumerate(ODD)], CLASHING), model).collect()
    assert all(r.predicted == 0 and 0 <= r.score <= 1 for r in odd)
    assert score_toxicity(docs.limit(0), model).count() == 0


def test_toxicity_without_toxic_labels(corpus):
    docs, labels = corpus
    model = train_toxicity(docs, labels.where("toxic = 0"))
    assert model is None
    assert score_toxicity(docs, model).where("score = 0").count() == 400


def test_licences_by_ordered_rules(spark):
    bsd = [f"{SENTENCES[k]}." for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")]
    texts = [
        "Some text.\nReleased under the MIT License.\nMore text.",
        "\n".join(bsd),
        "\n".join(bsd[:3]),
        "\n".join(reversed(bsd)),
        "This work is licensed under the GNU General Public License, version 3. LICENSED UNDER CC BY-NC 4.0!",
        "the license of a driver",
        None,
        "",
    ]
    found = {r.doc_id: r.licenses for r in find_licenses(spark.createDataFrame([(i, t, *"abcde") for i, t in enumerate(texts)], CLASHING)).collect()}
    assert found == {0: ["MIT"], 1: ["BSD-3-Clause"], 2: ["BSD-2-Clause"], 3: [], 4: ["GPL-3.0-only", "CC-BY-NC-4.0"], 5: [], 6: [], 7: []}


def test_licences_of_wrapped_notices(spark):
    """Notices wrapped at 70 columns, plain and inside comments, next to short one-line notices."""
    notices = {
        "Apache-2.0": ["apache-header", "apache-copy", "apache-warranty"],
        "BSD-3-Clause": ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"],
        "GPL-3.0-or-later": ["gpl-free", "gpl-hope"],
        "ISC": ["isc-grant"],
        "MIT": ["mit-grant", "mit-notice"],
    }
    texts, expected = [], []
    for name, ids in notices.items():
        for mark in ("", " * ", "# ", "! ", "@rem "):
            lines = ["Copyright 2020 Nobody"]
            for number, i in enumerate(ids):
                lines += textwrap.wrap(f"{number}. {SENTENCES[i]}.", 70)
            texts.append("\r\n".join(mark + line for line in [*lines, "", "Licensed under", "CC0 1.0", "and more"]))
            expected.append(([name, "CC0-1.0"], [*ids, "cc0"]))
    texts += ["A file\nMIT License\nCopyright 2020 Nobody", "Licensed under the\n\nMIT License, they say", "We like the\nMIT License a lot"]
    expected += [(["MIT"], ["mit-name"]), ([], []), ([], [])]
    found = {r.doc_id: (r.licenses, r.sentence_ids) for r in find_licenses(spark.createDataFrame([(i, t, *"abcde") for i, t in enumerate(texts)], CLASHING)).collect()}
    assert found == dict(enumerate(expected))


#: Notices as they stand in source files, with holders of their own.
NOTICES = {
    "BSD-3-Clause": """Copyright (c) 1999 The Regents of the University.
Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright
   notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright
   notice, this list of conditions and the following disclaimer in the
   documentation and/or other materials provided with the distribution.
3. Neither the name of the University nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission.""",
    "Apache-2.0": "// SPDX-License-Identifier: Apache-2.0\nint main;",
    "LGPL-2.1-or-later": """ * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version.""",
    "EPL-2.0": """ * This program and the accompanying materials are made
 * available under the terms of the Eclipse Public License 2.0
 * which is available at some address""",
    "BSD-2-Clause": "# SPDX-License-Identifier: BSD-2-Clause",
}


def test_licences_of_whole_notices(spark):
    rows = spark.createDataFrame([(i, t, *"abcde") for i, t in enumerate(NOTICES.values())], CLASHING)
    found = {r.doc_id: r.licenses for r in find_licenses(rows).collect()}
    assert found == {i: [name] for i, name in enumerate(NOTICES)}


def test_equal_texts_share_a_shard_unless_they_are_too_many(spark):
    texts = [f"text {i} " + "z" * (i % 50) for i in range(5000)]
    rows = [(i, t, *"abcde") for i, t in enumerate(texts * 2)]
    # Made-up copies without an id fill several shards.
    rows += [(None, "one text of many copies", *"abcde")] * 20_000
    placed = assign_shards(spark.createDataFrame(rows, CLASHING)).collect()
    shards, sizes = {}, Counter()
    for r in placed:
        sizes[r.shard] += r.size
        if r.doc_id is not None:
            shards.setdefault(texts[r.doc_id % 5000], set()).add(r.shard)
    assert len(placed) == len(rows) and all(len(s) == 1 for s in shards.values())
    assert sum(sizes.values()) == sum(len(r[1]) + 1 for r in rows)
    assert len(sizes) == 8 and max(sizes.values()) <= 1.01 * min(sizes.values())


def test_shards_are_balanced_and_numbered(spark):
    rng = random.Random(9)
    rows = [(i, "same text" if i % 3 == 0 else "y" * rng.randrange(40), *"abcde") for i in range(6000)] + [(None, None, *"abcde")] * 3
    placed = assign_shards(spark.createDataFrame(rows, CLASHING)).collect()
    assert len(placed) == len(rows)
    sizes, slots = Counter(), {}
    for r in placed:
        sizes[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert max(sizes.values()) <= 1.05 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_of_tiny_tables(spark):
    assert assign_shards(spark.createDataFrame([], CLASHING)).count() == 0
    assert assign_shards(spark.createDataFrame([(1, "a", *"abcde"), (1, "a", *"abcde")], CLASHING)).count() == 2


def test_pipeline_keeps_good_distinct_documents(spark, corpus, tmp_path):
    docs, labels = corpus
    copies = docs.where("doc_id % 20 in (1, 2)").withColumn("doc_id", docs.doc_id + 1000)
    docs.union(copies).write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    packed = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()}
    wanted = {i for i in range(400) if i % 4 and i % 5}
    assert packed <= set(range(400))
    assert len(packed ^ wanted) <= 0.03 * len(wanted)
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality_rules", "toxicity", "near_duplicates", "packing"]
