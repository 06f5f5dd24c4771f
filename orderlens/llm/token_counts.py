"""Token counts of whole texts by a SentencePiece model, through a two-tier lookup of pre-tokens.

The model never merges across the start of a run of spaces, so a text's count is
the sum over its pre-tokens: a run of spaces with the characters up to the next.
Frequent pre-tokens have their lengths in a compact table that every task gets;
the others are encoded once per worker and remembered there.  Pre-tokens are
never shuffled: each task sums up its frequent ones in a single row of bounded
size, and such rows are merged a few at a time until one is left.
"""

from __future__ import annotations

import heapq
import re
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.common import BoundedCache, share_library
from orderlens.session import reliable_checkpoint

#: Entries of the shared table, and the longest pre-token in it: it stays below a few MB.
FREQUENT, LONGEST = 50_000, 24
#: Pre-tokens a task counts at once, those it hands on, and how many summaries are merged at a time.
COUNTED, HANDED_ON, MERGED = 200_000, 20_000, 16
SUMMARY = "place long, parts array<string>, counts array<long>"
TOKEN_LIMIT = 4096

_SPACED = re.compile(" +[^ ]*|[^ ]+")


@lru_cache(maxsize=2)
def _model(path: str) -> sentencepiece.SentencePieceProcessor:
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    if any("▁" in model.id_to_piece(i).lstrip("▁") for i in range(model.get_piece_size())):
        raise ValueError(f"{path} has pieces that span a space; counts per pre-token would not add up")
    return model


def pre_tokens(text: str) -> list[str]:
    """Split a text where the model cannot merge; each part lacks its first space, which encoding puts back."""
    if not text:
        return []
    text = text.replace("▁", " ")
    parts = text.split(" ")
    return parts if "" not in parts else [p[1:] for p in _SPACED.findall(" " + text)]


def _length(path: str):
    model = _model(path)
    return lambda part: len(model.encode(part)) if part else 1


def _frequent_in_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: Counter[str] = Counter()
    for batch in batches:
        for text in batch["text"].dropna():
            counts.update(pre_tokens(text))
            if len(counts) > COUNTED:
                counts = Counter(dict(counts.most_common(COUNTED // 2)))
    top = [(w, n) for w, n in counts.most_common(HANDED_ON) if 0 < len(w) <= LONGEST and n > 1]
    yield _summary(TaskContext.get().partitionId(), top)


def _summary(place: int, top: list[tuple[str, int]]) -> pd.DataFrame:
    return pd.DataFrame({"place": [place], "parts": [[w for w, _ in top]], "counts": [[n for _, n in top]]})


def _merged(summaries: pd.DataFrame) -> pd.DataFrame:
    """One summary of several; ties go to the smaller pre-token."""
    total: Counter[str] = Counter()
    for parts, counts in zip(summaries["parts"], summaries["counts"], strict=True):
        for part, n in zip(parts, counts, strict=True):
            total[part] += int(n)
    return _summary(summaries["place"].iloc[0] // MERGED, heapq.nsmallest(FREQUENT, total.items(), key=lambda x: (-x[1], x[0])))


def frequent_lengths(texts: DataFrame, model_file: str) -> dict[str, int]:
    """Token counts of the most frequent short pre-tokens over all texts."""
    summaries = reliable_checkpoint(texts.mapInPandas(_frequent_in_task, SUMMARY))
    last = summaries.agg(F.max("place")).first()[0] or 0
    while True:
        summaries = summaries.groupBy(F.floor(F.col("place") / MERGED)).applyInPandas(_merged, SUMMARY)
        last //= MERGED
        if not last:
            break
    length = _length(model_file)
    return {part: length(part) for row in summaries.select("parts").collect() for part in row.parts}


#: The worker's lengths, by the shared table that they started from.
_lengths: dict[str, BoundedCache] = {}


def count_tokens(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", limit: int = TOKEN_LIMIT) -> DataFrame:
    """Count each whole text's tokens, without begin or end tokens.

    Returns one row per input row: doc_id, n_bytes, n_tokens and over_limit.  A
    null text counts as empty; an empty text has no tokens.  Null and repeated
    ids are kept as they are; other columns are ignored.
    """
    share_library(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    table = docs.sparkSession.sparkContext.broadcast(frequent_lengths(texts, model_file))
    table_name = uuid.uuid4().hex

    @F.pandas_udf("long")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if table_name not in _lengths:
            _lengths.clear()
            _lengths[table_name] = BoundedCache(_length(model_file), fixed=table.value)
        lengths = _lengths[table_name]
        for batch in batches:
            yield pd.Series([sum(map(lengths.__getitem__, pre_tokens(t))) for t in batch], dtype="int64")

    counted = texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), n_tokens("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
