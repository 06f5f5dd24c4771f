"""Approximate nearest vectors by multi-probe p-stable hashing.

Largest inner products become smallest distances by one more coordinate that
gives base vectors of similar norms the same norm, so that a few very long ones
do not press the others together.  Each table hashes a vector by a few random
projections cut into cells of equal width.  A query visits its own bucket and
perturbed ones, those first whose cells are likeliest to hold near vectors, as
estimated from its distances to the cells' borders.  The tables' candidates are
merged and ranked by their exact inner products.

Queries and base vectors meet in blocks of bounded size.  A block keeps only the
best of its candidates per query, so few rows are shuffled.  A query that finds too
few candidates in a block is compared with the whole block.
"""

from __future__ import annotations

import itertools
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.common import share_library

TOP = 20
#: Tables, projections per table, cell width in units of the common norm, and buckets visited per table.
TABLES, PROJECTIONS, WIDTH, PROBES = 10, 6, 1.4, 120
#: Vectors of a base block and of a query block.
BASE_BLOCK, QUERY_BLOCK = 8_192, 4_096


@lru_cache(maxsize=4)
def _projections(size: int) -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(7)
    return draw.standard_normal((size, TABLES * PROJECTIONS)), draw.random(TABLES * PROJECTIONS)


#: Steps to neighbouring cells, per projection.
_STEPS = np.array(list(itertools.product((0, -1, 1), repeat=PROJECTIONS)))
_MIX = np.array([1_009**i for i in range(PROJECTIONS)], dtype=np.int64)


def _places(points: np.ndarray) -> np.ndarray:
    """Positions on all projections in cell widths."""
    times, plus = _projections(points.shape[1])
    return points @ times / WIDTH + plus


def common_norms(vectors: np.ndarray) -> np.ndarray:
    """For each vector the largest norm in its range; norms within a range differ by a factor of two at most."""
    norms = np.linalg.norm(vectors, axis=1)
    _, ranges = np.unique(np.floor(np.log2(norms.max()) - np.log2(norms)), return_inverse=True)
    largest = np.zeros(ranges.max() + 1)
    np.maximum.at(largest, ranges, norms)
    return largest[ranges]


def bucket_keys(vectors: np.ndarray) -> np.ndarray:
    """Each base vector's bucket in every table, after lifting it to its range's common norm."""
    scaled = vectors / common_norms(vectors)[:, None]
    more = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
    cells = np.floor(_places(np.column_stack([scaled, more]))).astype(np.int64).reshape(-1, TABLES, PROJECTIONS)
    return (cells * _MIX).sum(axis=2)


def probe_keys(queries: np.ndarray, probes: int = PROBES) -> np.ndarray:
    """Buckets that each query visits in every table, in the estimated order of success; they hold for all ranges of norms."""
    scaled = queries / np.linalg.norm(queries, axis=1, keepdims=True)
    places = _places(np.column_stack([scaled, np.zeros(len(scaled))])).reshape(-1, TABLES, PROJECTIONS)
    cells = np.floor(places)
    down = places - cells
    # The chance of a near vector beyond a border falls with the squared distance to it.
    cost = np.stack([np.zeros_like(down), (1 - down) ** 2, down**2], axis=-1)  # by step: 0, 1, -1
    total = sum(cost[:, :, i, _STEPS[:, i]] for i in range(PROJECTIONS))
    best = np.argsort(total, axis=2, kind="stable")[:, :, :probes]
    return ((cells.astype(np.int64)[:, :, None, :] + _STEPS[best]) * _MIX).sum(axis=3)


def _best(ids: np.ndarray, scores: np.ndarray, top: int) -> np.ndarray:
    """Positions of the largest scores, ties to smaller ids."""
    if len(scores) > top:
        least = np.partition(scores, -top)[-top]
        near = np.flatnonzero(scores >= least)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:top]]


def _once(rows: pd.DataFrame, id_col: str) -> pd.DataFrame:
    """One row per id; of different vectors the smallest, whatever the order of the rows."""
    if rows[id_col].is_unique:
        return rows
    return rows.assign(order=rows["vector"].map(tuple)).sort_values([id_col, "order"]).drop_duplicates(id_col)


def _search_block(base: pd.DataFrame, queries: pd.DataFrame, top: int, probes: int) -> pd.DataFrame:
    out = []
    if len(base) and len(queries):
        # All rows of an id are in the same block.
        base, queries = _once(base, "vec_id"), _once(queries, "query_id")
        ids, vectors = base["vec_id"].to_numpy(), np.stack(base["vector"].to_numpy()).astype(float)
        wanted = np.stack(queries["vector"].to_numpy()).astype(float)
        buckets = [np.unique(keys, return_inverse=True) for keys in bucket_keys(vectors).T]
        probed = np.concatenate([probe_keys(wanted[i : i + 128], probes) for i in range(0, len(wanted), 128)])
        for i, query_id in enumerate(queries["query_id"].to_numpy()):
            found = np.zeros(len(ids), bool)
            for table, (keys, of_row) in enumerate(buckets):
                found |= np.isin(keys, probed[i, table])[of_row]
            others = ids != query_id
            found &= others
            rows = np.flatnonzero(found if found.sum() >= top else others)
            scores = vectors[rows] @ wanted[i]
            best = _best(ids[rows], scores, top)
            out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[rows[best]], "score": scores[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def usable_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """vec_id, vector and its norm, without vectors that are null or zero or hold null or non-finite components."""
    v = F.col(vector_col).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col(id_col).cast("long").alias("vec_id"), v.alias("vector")).where(finite & F.col("vec_id").isNotNull())
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    return rows.withColumn("norm", norm).where("norm > 0")


def nearest_vectors(base: DataFrame, queries: DataFrame, top: int = TOP, probes: int = PROBES) -> DataFrame:
    """The ``top`` base vectors found for each query, by inner product.

    Both tables come from ``usable_vectors`` and have vectors of one length.
    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    vec_id.  A query is never its own candidate.  Rows that repeat an id count
    once, with the smallest of their vectors.
    """
    share_library(base.sparkSession)
    n_base, n_queries = base.count(), queries.count()
    schema = "query_id long, vec_id long, score double"
    base_blocks, query_blocks = 1 + n_base // BASE_BLOCK, 1 + n_queries // QUERY_BLOCK
    block = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    base = base.select("vec_id", "vector", block("vec_id", base_blocks).alias("b"), every(query_blocks).alias("q"))
    queries = queries.select(F.col("vec_id").alias("query_id"), "vector", every(base_blocks).alias("b"), block("vec_id", query_blocks).alias("q"))
    search = lambda x, y: _search_block(x, y, top, probes)
    found = base.groupBy("b", "q").cogroup(queries.groupBy("b", "q")).applyInPandas(search, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")
