"""Near-duplicate documents by min-max hashing of word shingles.

A document's set holds its distinct five-word shingles.  One evaluation of a
hash function over the set gives two signature values, its minimum and its
maximum; each agrees between two documents with the probability of their
Jaccard similarity.  Bands of signature values propose candidates, and every
link is confirmed on the full sets.

Candidates are not expanded into all pairs of a band bucket.  First each member
is compared with the bucket's smallest document.  Then only members that this
left in different components are compared, so a large group of copies costs one
comparison per document and yet no link between different groups is passed over.
Where a large bucket stays divided, an exact prefix filter finds the pairs worth
comparing: sets that similar must share one of their few rarest shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from operator import add

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.common import BoundedCache, share_library, take_caches
from orderlens.llm.components import component_roots
from orderlens.session import reliable_checkpoint

SHINGLE_WORDS = 5
#: 40 bands of 5 values: two documents at similarity 0.75 share no band in about 1 of 50,000 cases.
BANDS, BAND_VALUES = 40, 5
MIN_PERCENT = 75
#: Divided buckets of more documents than this go through the prefix filter, smaller ones are compared across.
LARGE_BUCKET = 64
#: Set sizes that differ by less than this factor share a size class of the prefix filter.
SIZE_STEP = 1.05
#: Parity sketches hold so many 64-bit words.
PARITY_WORDS = 16
#: Shingles are counted by so many hash values.
COUNTERS = 65_536

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_word_hash = BoundedCache(xxhash.xxh3_64_intdigest)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles; empty without words.

    A-Z are lower-cased and words end at ASCII white space.  A text of fewer
    than five words has one shingle, its whole word sequence.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    take_caches("near duplicates")
    hashes = np.fromiter(map(_word_hash.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    out = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        out = _mixed(out * _MULTIPLIER + hashes[i : len(hashes) - width + 1 + i])
    return np.unique(out)


@lru_cache(maxsize=1)
def _functions() -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(20_240_229)
    n = BANDS * BAND_VALUES // 2
    odd = draw.integers(0, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return odd[:, None], draw.integers(0, 2**63, n, dtype=np.uint64)[:, None]


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; the minimum and maximum of a hash function fall into different bands."""
    times, plus = _functions()
    low = np.full(len(times), np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(len(times), np.uint64)
    for start in range(0, len(shingles), 2048):
        values = times * shingles[start : start + 2048] + plus
        np.minimum(low, values.min(axis=1), out=low)
        np.maximum(high, values.max(axis=1), out=high)
    values = np.concatenate([low, high]).reshape(BANDS, BAND_VALUES)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(BAND_VALUES):
        key = _mixed(key * _MULTIPLIER + values[:, i])
    return key.view(np.int64)


def _signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            s = shingle_set(text)
            rows.append((doc_id, len(s), xxhash.xxh3_128_digest(s.tobytes()), band_keys(s)) if len(s) else (doc_id, 0, None, None))
        yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_key", "bands"]).astype({"doc_id": "Int64"})


def _linked(left: pd.Series, right: pd.Series, percent: pd.Series) -> pd.Series:
    """Whether two texts' full sets reach the similarity; rows come sorted, so a repeated left text is hashed once."""
    out, seen, a = [], None, None
    for x, y, p in zip(left, right, percent, strict=True):
        if x != seen:
            seen, a = x, shingle_set(x)
        b = shingle_set(y)
        both = len(np.intersect1d(a, b, assume_unique=True))
        out.append(100 * both >= p * (len(a) + len(b) - both))
    return pd.Series(out, dtype=bool)


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) whose texts are linked."""
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    linked = F.pandas_udf(_linked, "boolean")("text_a", "text_b", F.lit(percent))
    return pairs.join(right, "b").join(left, "a").where(linked).select("a", "b")


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Per bit, whether an odd number of shingles falls on it.

    Sketches differ in no more bits than their sets differ in shingles.
    """
    odd = np.bincount((shingles >> np.uint64(11)) % np.uint64(64 * PARITY_WORDS), minlength=64 * PARITY_WORDS) % 2
    return np.packbits(odd.astype(bool)).view(np.int64)


def _sets(texts: pd.Series) -> pd.DataFrame:
    sets = [shingle_set(t) for t in texts]
    return pd.DataFrame({"shingles": [s.view(np.int64) for s in sets], "parity": [parity_sketch(s) for s in sets]})


def _sharing_rare_shingles(placed: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of documents with different roots that may be linked, by prefix filtering.

    With shingles sorted by rarity, sets of x and y shingles (x <= y) at
    similarity t have t / (1 + t) * (x + y) in common, so their beginnings of
    x and y less that number, plus one, overlap.  Parity sketches then rule out
    most pairs that differ in too many shingles.  ``placed`` has doc_id and root.
    """
    t = percent / 100
    sets = F.pandas_udf(_sets, "shingles array<long>, parity array<long>")("text")
    sets = reliable_checkpoint(texts.join(placed, "doc_id").select("doc_id", "root", sets.alias("s")).select("doc_id", "root", "s.*"))
    # Any order is right as long as all sets share it; counts by hash value tell the common shingles well enough.
    held = np.zeros(COUNTERS, np.int64)
    counts = sets.select(F.explode("shingles").alias("s")).groupBy(F.pmod("s", F.lit(COUNTERS)).alias("i")).count()
    for row in counts.collect():
        held[row.i] = row["count"]
    rarest_first = F.pandas_udf(lambda batch: batch.map(lambda s: s[np.lexsort((s, held[s % COUNTERS]))]), "array<long>")
    ordered = reliable_checkpoint(sets.select("doc_id", "root", "parity", F.size("shingles").alias("n"), rarest_first("shingles").alias("s")))
    size_class = lambda n: F.floor(F.log(n) / F.log(F.lit(SIZE_STEP)))
    rest = lambda n, common: F.expr(f"slice(s, 1, least(n, cast(n - ceil({common} - 1e-6) + 1 as int)))")
    short = ordered.select(
        F.col("doc_id").alias("x"),
        F.col("root").alias("rx"),
        F.col("n").alias("nx"),
        F.col("parity").alias("px"),
        size_class(F.col("n")).alias("class"),
        F.explode(rest("n", f"{2 * t / (1 + t)} * n")).alias("shingle"),
    )
    classes = F.sequence(size_class(F.greatest(F.lit(1), F.ceil(F.col("n") * t - 1e-6))), size_class(F.col("n")))
    long = ordered.withColumn("class", F.explode(classes)).select(
        "doc_id", "root", "n", "parity", "class", F.explode(rest("n", f"{t / (1 + t)} * (n + floor(power({SIZE_STEP}, class)))")).alias("shingle")
    )
    # Where one root holds most documents of a shingle, these meet only the others, never each other.
    key = ["class", "shingle"]
    holders = long.select(*key, "root").union(short.select(*key, "rx")).groupBy(*key, "root").count()
    mixed = holders.groupBy(*key).agg(F.max_by("root", F.struct("count", "root")).alias("main"), F.count("*").alias("roots"))
    mixed = reliable_checkpoint(mixed.where("roots > 1").drop("roots"))
    long, short = long.join(mixed, key), short.join(mixed.withColumnRenamed("main", "main_x"), key)
    met = long.where("root <> main").join(short, key).union(long.where("root = main").join(short.where("rx <> main_x"), key))
    different = reduce(add, (F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("px")[i])) for i in range(PARITY_WORDS)))
    return (
        met.where("root <> rx and nx <= n")
        .where(different <= (1 - t) / (1 + t) * (F.col("n") + F.col("nx")) + 1e-6)
        .select(F.least("doc_id", "x").alias("a"), F.greatest("doc_id", "x").alias("b"))
        .distinct()
    )


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_percent: int = MIN_PERCENT) -> DataFrame:
    """Group documents that near-duplicate links connect.

    Returns one row per input row: doc_id, n_shingles, component_id (the
    smallest id of the group) and kept (whether the row's id is that one).
    Documents without words are linked with nothing.  Rows that repeat an id
    are one document and get equal results when their texts are equal.  A row
    without an id is linked with nothing, has no component_id and is kept.
    Other columns are ignored.
    """
    share_library(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = reliable_checkpoint(
        texts.mapInPandas(_signatures, "doc_id long, n_shingles long, set_key binary, bands array<long>")
    )
    # Equal sets are one class, stood for by its smallest id.
    classes = (
        signed.where("doc_id is not null and set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("class_id"))
    )
    found = signed.select("doc_id", "n_shingles", "set_key").join(classes, "set_key", "left")
    heads = signed.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
    members = heads.select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))
    hubs = (
        members.groupBy("bucket")
        .agg(F.min(F.struct("doc_id", "n_shingles")).alias("hub"), F.max("doc_id").alias("last"))
        .where("last > hub.doc_id")
    )
    shared = reliable_checkpoint(members.join(hubs.select("bucket", "hub"), "bucket"))

    def similar_sizes(x: str, y: str):
        return F.expr(f"100 * least({x}, {y}) >= {min_percent} * greatest({x}, {y})")

    first = shared.where(similar_sizes("n_shingles", "hub.n_shingles")).select(F.col("hub.doc_id").alias("a"), F.col("doc_id").alias("b"))
    in_buckets = texts.join(shared.select("doc_id").distinct(), "doc_id", "left_semi")
    candidates = reliable_checkpoint(in_buckets)
    links = reliable_checkpoint(_confirmed(first.where("a < b").distinct(), candidates, min_percent))

    # What the first comparisons left apart within a bucket is compared across, never within, components.
    roots = component_roots(links)
    placed = shared.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "bucket", "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("root")
    )
    mixed = placed.groupBy("bucket").agg(F.min("root").alias("main"), F.max("root").alias("other"), F.count("*").alias("n")).where("main < other")
    divided = reliable_checkpoint(placed.join(mixed.select("bucket", "main", "n"), "bucket"))
    apart = divided.where(F.col("n") <= LARGE_BUCKET).drop("n")
    large = divided.where(F.col("n") > LARGE_BUCKET).select("doc_id", "root").distinct()
    outside = apart.where("root > main").select("bucket", F.col("doc_id").alias("x"), F.col("n_shingles").alias("nx"), F.col("root").alias("rx"))
    second = (
        apart.join(outside, "bucket")
        .where("root < rx")
        .where(similar_sizes("n_shingles", "nx"))
        .select(F.least("doc_id", "x").alias("a"), F.greatest("doc_id", "x").alias("b"))
        .union(_sharing_rare_shingles(large, candidates, min_percent))
        .distinct()
        .join(first.distinct(), ["a", "b"], "left_anti")
    )
    more = _confirmed(second, candidates, min_percent)
    roots = component_roots(links.union(more))
    return (
        found.join(roots.withColumnRenamed("node", "class_id"), "class_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("root", "class_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
