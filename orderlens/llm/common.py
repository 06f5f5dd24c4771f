"""Small helpers shared by the training-data operators."""

from __future__ import annotations

import os
import weakref
from collections.abc import Iterator, Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class BoundedCache(dict):
    """A worker's memory of values it has computed, emptied once it holds ``limit`` entries.

    ``compute`` gives the value of a missing key.  ``fixed`` entries survive
    the emptying.  Values depend on their key only, so losing them costs time
    and nothing else.
    """

    #: All caches of this worker.  Workers outlive a job and would keep what only earlier ones used.
    alive: list[weakref.ref] = []

    def __init__(self, compute, limit: int = 400_000, fixed: dict | None = None):
        super().__init__(fixed or {})
        self.alive.append(weakref.ref(self))
        self.compute, self.limit, self.fixed = compute, limit + len(fixed or {}), fixed or {}

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.empty()
        value = self[key] = self.compute(key)
        return value

    def empty(self) -> None:
        """Keep only the fixed entries."""
        self.clear()
        self.update(self.fixed)


#: The operator that filled this worker's caches last.
_filled_by = ""


def take_caches(operator: str) -> None:
    """Empty the caches of this worker if another operator filled them.

    Called before an operator fills caches of its own, so that what a worker keeps
    from job to job does not add up, in whatever order and however often they run.
    """
    global _filled_by
    if _filled_by == operator:
        return
    _filled_by = operator
    for reference in BoundedCache.alive:
        if (cache := reference()) is not None:
            cache.empty()


def text_slices(texts: Sequence[str | None], characters: int = 4_000_000) -> Iterator[slice]:
    """Cut a batch so that the texts of a slice have about that many characters, or are a single text.

    Words as Python objects take many times the memory of their text, so they are held for a slice at a time.
    """
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text or "") > characters:
            yield slice(start, i)
            start, size = i, 0
        size += len(text or "")
    if start < len(texts):
        yield slice(start, len(texts))


def share_library(spark: SparkSession) -> None:
    """Let Python workers import this library from where the driver found it.

    Executors on other machines need it installed or passed with ``--py-files``.
    """
    root, environment = str(Path(__file__).resolve().parents[2]), spark.sparkContext.environment
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*paths, root]))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def with_fixed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once per row, however often later expressions use them.

    A plain projection may be merged into its consumers, which then repeat
    costly work; the result of a generator never is.
    """
    return df.select("*", F.inline(F.array(F.struct(*(c.alias(k) for k, c in columns.items())))))
