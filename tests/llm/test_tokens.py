"""Token counts, byte-level encoding and packing against the tokenizer libraries."""

from __future__ import annotations

import base64
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from orderlens.llm.byte_bpe import encode_texts, encoding
from orderlens.llm.common import BoundedCache, tokenizer_file
from orderlens.llm.near_duplicates import _word_hash, shingle_set
from orderlens.llm.packing import _word_ids, pack_documents, pack_pieces, plan_runs, token_ids
from orderlens.llm.token_counts import count_tokens

SCHEMA = "doc_id long, text string, length string, n_tokens int"
#: Invented texts with odd white space, marks and strings that look like special tokens.
ODD = [
    None,
    "",
    " ",
    "   a  b ",
    "it's they'RE I'LL 'S's",
    "Hello, World!! x.y;z <|endoftext|> <|ENDOFTEXT|> </s><s>a<|endoftext|>.",
    "tabs\tand\nlines\r\n\n  end\x1c \x1f\x85   　 ​",
    "▁under▁ scores ▁",
    "ÀÉ é ΑΣ ΟΔΟΣ. İstanbul ß ﬁ 漢字かな 😀👩‍👩‍👧 १२३ x̸",
    "a" * 3000,
    "word " * 3000,
    "\x00 null",
]


def rows_of(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)


def test_counts_equal_the_library(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(rows_of(spark, ODD), tokenizer_file("piece_bpe_32k.model")).collect()}
    assert found == {i: (len((t or "").encode()), len(model.encode(t or ""))) for i, t in enumerate(ODD)}


@pytest.mark.parametrize("chunk", [50_000, 40])
def test_byte_ids_equal_the_library_for_any_chunks(spark, chunk):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    texts = [*ODD, "many words, it's 1234 of   them\n\n" * 60]
    found = {r.doc_id: r for r in encode_texts(rows_of(spark, texts), path, chunk=chunk, overlap=16).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert np.frombuffer(found[i].ids, "<u4").tolist() == encoding(path).encode_ordinary(text or "")
        assert found[i].decoded.decode() == (text or "")


def test_chunks_do_not_join_line_breaks(spark, tmp_path):
    """With a token for two line breaks, ids are the library's wherever a chunk starts."""
    ranks = tmp_path / "made_up.tiktoken"
    tokens = [*(bytes([i]) for i in range(256)), b"\n\n"]
    ranks.write_text("".join(f"{base64.b64encode(t).decode()} {i}\n" for i, t in enumerate(tokens)))
    texts = ["a" * n + "\n\nwords after a blank line" for n in range(30, 42)]
    found = {r.doc_id: r.ids for r in encode_texts(rows_of(spark, texts), str(ranks), chunk=40, overlap=16).collect()}
    for i, text in enumerate(texts):
        assert np.frombuffer(found[i], "<u4").tolist() == encoding(str(ranks)).encode_ordinary(text)


def test_repeated_long_rows_come_back(spark):
    docs = spark.createDataFrame([(1, "ab cd " * 40, "", 0)] * 3 + [(None, "ab cd " * 40, "", 0)], SCHEMA)
    found = encode_texts(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"), chunk=50, overlap=10).collect()
    assert sorted(str(r.doc_id) for r in found) == ["1", "1", "1", "None"]


def test_word_ids_equal_the_library():
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    for text, ids in zip(ODD, token_ids(ODD, path), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids, text


def test_a_repeated_word_is_looked_up_once(monkeypatch):
    class Counted(dict):
        lookups = 0

        def __getitem__(self, key):
            self.lookups += 1
            return super().__getitem__(key)

    path = tokenizer_file("word_bpe_49k.json")
    once = token_ids(["often,"], path)[0]
    monkeypatch.setattr(_word_ids(path), "known", counted := Counted())
    assert token_ids(["often, " * 1000, None, " often,"], path) == [once * 1000, b"", once]
    assert counted.lookups < 20


def test_packing_is_complete_and_tight(spark):
    path = tokenizer_file("word_bpe_49k.json")
    rng = random.Random(5)
    texts = [*ODD, *("word " * rng.randrange(1, 900) for _ in range(150))]
    found = pack_documents(rows_of(spark, texts), path, capacity=512).collect()
    sequences: dict[int, list] = {}
    encoded = [ids + bytes(4) for ids in token_ids(texts, path)]
    for r in found:
        sequences.setdefault(r.sequence_id, []).append(r)
        assert r.ids_crc32 == zlib.crc32(encoded[r.doc_id][4 * r.start : 4 * (r.start + r.length)])
    for rows in sequences.values():
        end = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 512
    total = sum(map(len, encoded)) // 4
    assert sum(r.length for r in found) == total
    assert len(sequences) <= 1.1 * total / 512 + 1


def test_packing_repeated_rows_and_empty_table(spark):
    schema = "doc_id long, piece int, length long"
    found = pack_pieces(spark.createDataFrame([(1, 0, 5)] * 7 + [(None, 0, 5)], schema), capacity=10).collect()
    assert len({(r.sequence_id, r.offset) for r in found}) == 8
    assert pack_pieces(spark.createDataFrame([], schema)).collect() == []


def test_plan_places_every_length_once():
    rng = random.Random(2)
    counts = {n: rng.randrange(1, 40) for n in rng.sample(range(1, 2049), 300)}
    runs = plan_runs(counts)
    for length, n in counts.items():
        assert sum(r[2] for r in runs if r[0] == length) == n
    used = sum(k * n for k, n in counts.items()) / 2048
    assert max(r[3] + r[2] for r in runs) <= 1.03 * used + 1


def test_cache_forgets_but_keeps_fixed_entries():
    cache = BoundedCache(len, limit=3, fixed={"fixed": -1})
    assert [cache[w] for w in ("a", "bb", "ccc", "dddd", "fixed", "a")] == [1, 2, 3, 4, -1, 1]
    assert len(cache) <= 4


def test_a_worker_keeps_the_words_of_one_operator_at_a_time():
    vocabulary = tokenizer_file("word_bpe_49k.json")
    for _ in range(2):
        first = token_ids(["Some words, known to packing."], vocabulary)
        assert _word_ids(vocabulary).known and not _word_hash
        shingles = shingle_set("some words known to the search for duplicates")
        assert _word_hash and not _word_ids(vocabulary).known
    assert token_ids(["Some words, known to packing."], vocabulary) == first
    assert (shingle_set("some words known to the search for duplicates") == shingles).all()
