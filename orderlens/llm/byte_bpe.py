"""Byte-level BPE encoding and decoding of whole texts, however long.

A long text is cut into overlapping chunks that tasks pre-tokenise in parallel.
A chunk may begin inside a pre-token, so its first boundaries can differ from
those of the chunk before it.  Splitting depends only on what follows a
boundary: from the first boundary that both chunks find, they agree.  The text
is cut there, but never after white space, which splits differently at the end of
a text.  The pieces are encoded in parallel, and their ids are joined in order.  Decoding joins the tokens' bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.common import share_library

#: How the rank files expect texts to be split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a chunk, and of its overlap with the next one.
CHUNK, OVERLAP = 50_000, 2_000


@lru_cache(maxsize=2)
def encoding(rank_file: str) -> tiktoken.Encoding:
    """The encoder of a rank file, without special tokens."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def boundaries(chunk: str) -> list[int]:
    """Starts of a chunk's pre-tokens.  The end of the chunk is none: the last pre-token may go on."""
    return [m.start() for m in regex.finditer(SPLIT_PATTERN, chunk)]


def _edge_boundaries(chunks: pd.Series, size: pd.Series, overlap: pd.Series) -> pd.DataFrame:
    """Boundaries in a chunk's first characters and, counted from the next chunk's start, those in its overlap not after white space."""
    head, tail = [], []
    for chunk, n, more in zip(chunks, size, overlap, strict=True):
        found = boundaries(chunk)
        head.append([p for p in found if p < more])
        tail.append([p - n for p in found if p >= n and not chunk[p - 1].isspace()])
    return pd.DataFrame({"head": head, "tail": tail})


def _pieces(long_texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Cut texts at pre-token boundaries near every ``chunk`` characters: row_id, piece, text."""
    starts = F.sequence(F.lit(0), F.length("text") - 1, F.lit(chunk))
    chunks = long_texts.select("row_id", "text", F.explode(starts).alias("start")).select(
        "row_id", "start", F.expr(f"substring(text, start + 1, {chunk + overlap})").alias("part")
    )
    found = F.pandas_udf(_edge_boundaries, "head array<int>, tail array<int>")("part", F.lit(chunk), F.lit(overlap))
    edges = chunks.repartition("row_id", "start").select("row_id", "start", found.alias("e"))
    heads = edges.where("start > 0").select("row_id", "start", "e.head")
    tails = edges.select("row_id", (F.col("start") + chunk).alias("start"), "e.tail")
    # Without a common boundary in the overlap the two chunks stay one piece.
    cuts = (
        heads.join(tails, ["row_id", "start"])
        .select("row_id", (F.col("start") + F.array_min(F.array_intersect("head", "tail"))).alias("cut"))
        .groupBy("row_id")
        .agg(F.array_sort(F.collect_list("cut")).alias("cuts"))
    )
    spans = long_texts.join(cuts, "row_id").select(
        "row_id", "text", F.posexplode(F.concat(F.array(F.lit(0)), "cuts")).alias("piece", "begin"), "cuts"
    )
    return spans.select(
        "row_id", "piece", F.expr("substring(text, begin + 1, coalesce(get(cuts, piece), length(text)) - begin)").alias("text")
    )


def encode_texts(
    docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text", chunk: int = CHUNK, overlap: int = OVERLAP
) -> DataFrame:
    """Encode whole texts and decode their ids again.

    Returns one row per input row: doc_id, ids (little-endian unsigned 32-bit
    integers) and decoded (the bytes that the ids stand for).  A null text
    counts as empty and has no ids.  Null and repeated ids are kept as they
    are; other columns are ignored.
    """

    share_library(docs.sparkSession)

    @F.pandas_udf("ids binary, decoded binary")
    def coded(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = encoding(rank_file)
        for batch in texts:
            ids = [encoder.encode_to_numpy(t, disallowed_special=()).astype("<u4") for t in batch]
            yield pd.DataFrame({"ids": [i.tobytes() for i in ids], "decoded": [encoder.decode_bytes(i.tolist()) for i in ids]})

    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    whole = texts.where(F.length("text") <= chunk).select("doc_id", coded("text").alias("c")).select("doc_id", "c.*")
    # Equal rows share a key and are counted, so a repeated row comes back as often as it came.
    long_texts = (
        texts.where(F.length("text") > chunk)
        .withColumn("row_id", F.sha2(F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("null")), "text"), 256))
        .groupBy("row_id")
        .agg(F.first("doc_id").alias("doc_id"), F.first("text").alias("text"), F.count("*").cast("int").alias("copies"))
    )
    joined = lambda part: F.unhex(F.array_join(F.transform("parts", lambda p: F.hex(p[part])), ""))
    stitched = (
        _pieces(long_texts.select("row_id", "text"), chunk, overlap)
        .repartition("row_id", "piece")
        .select("row_id", "piece", coded("text").alias("c"))
        .groupBy("row_id")
        .agg(F.array_sort(F.collect_list(F.struct("piece", "c.ids", "c.decoded"))).alias("parts"))
        .select("row_id", joined("ids").alias("ids"), joined("decoded").alias("decoded"))
        .join(long_texts.select("row_id", "doc_id", "copies"), "row_id")
        .select("doc_id", "ids", "decoded", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    )
    return whole.union(stitched.select("doc_id", "ids", "decoded"))


def encoding_digests(coded: DataFrame) -> DataFrame:
    """Number of tokens and SHA-256 digests of ids and decoded bytes."""
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
