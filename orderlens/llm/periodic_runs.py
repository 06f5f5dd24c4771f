"""Stretches of a text that repeat themselves at once, such as stuck generators and pasted lists leave behind.

A run is a stretch of words with smallest period q that is at least two periods
long and that no neighbouring word continues.  Two places that start the same
words, and that differ in the word before and the word after, are a maximal
pair.  A run of period q and length n holds the pair of its start and the place q
words on, which share n - q words; and every maximal pair that is no further
apart than it is long spans a run from end to end.  So nothing has to be extended.

Pairs are read off the tree of common prefixes: places sorted by what follows
them, with the lengths that neighbours share, form intervals that are merged
from the longest prefix up.  Each interval lists its places by the word before,
so that only places with another word before meet.  A place takes part only if
its next words come twice in the text, as shorter pairs make no run.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from orderlens.llm.common import share_library, text_slices

#: Words of the shortest run.  Half of them are shared by the places of its pair.
SHORTEST = 12


def _starts(values: np.ndarray) -> np.ndarray:
    """For sorted values, where the stretch of equal ones around each begins."""
    first = np.r_[True, values[1:] != values[:-1]]
    return np.maximum.accumulate(np.where(first, np.arange(len(values)), 0))


def _alike(ranks: np.ndarray) -> np.ndarray:
    """Places whose rank another place shares."""
    return np.flatnonzero(np.bincount(ranks, minlength=1)[ranks] > 1)


def _ranks(words: np.ndarray) -> list[np.ndarray]:
    """Ranks of the next 1, 2, 4, ... words at every place, until no two places are alike.

    A rank counts the places that come before in the order of what follows.
    Texts end with a word of their own, so that no two agree beyond an end.
    """
    counts = np.bincount(words, minlength=1)
    ranks, step = [(np.cumsum(counts) - counts)[words]], 1
    while len(alike := _alike(last := ranks[-1])):
        # Places that are alike have room ahead: the word that ends the text comes later.
        key = last[alike] * len(last) + last[np.minimum(alike + step, len(last) - 1)]
        order = np.argsort(key, kind="stable")
        following = last.copy()
        following[alike[order]] += _starts(key[order]) - _starts(last[alike[order]])
        ranks.append(following)
        step *= 2
    return ranks


def _shared(ranks: Sequence[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words follow alike at places ``a`` and ``b``."""
    length = np.zeros(len(a), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        rank, end = ranks[level], len(ranks[level]) - 1
        length += (rank[np.minimum(a + length, end)] == rank[np.minimum(b + length, end)]).astype(np.int64) << level
    return length


class Interval:
    """Places that share a prefix: all of them, and by the word before them, both in text order."""

    __slots__ = ("before", "places")

    def __init__(self, place: int, before: int):
        self.places, self.before = [place], {before: [place]}

    def partners(self, place: int, before: int, reach: int) -> Iterator[int]:
        """Places at most ``reach`` words away with another word before."""
        first, last = bisect_left(self.places, place - reach), bisect_right(self.places, place + reach)
        if last - first <= len(self.before):
            own = self.before.get(before, ())
            for other in self.places[first:last]:
                at = bisect_left(own, other)
                if at == len(own) or own[at] != other:
                    yield other
        else:
            for word, places in self.before.items():
                if word != before:
                    yield from places[bisect_left(places, place - reach) : bisect_right(places, place + reach)]

    def merge(self, other: Interval, shared: int, found: list[tuple[int, int, int]]) -> Interval:
        """Join two intervals that share ``shared`` words and note (start, length, distance) of the pairs between them."""
        large, small = (self, other) if len(self.places) >= len(other.places) else (other, self)
        for before, places in small.before.items():
            for place in places:
                for partner in large.partners(place, before, shared):
                    distance = abs(place - partner)
                    if shared + distance >= SHORTEST:
                        found.append((min(place, partner), shared + distance, distance))
        for before, places in small.before.items():
            own = large.before.setdefault(before, [])
            for place in places:
                insort(own, place)
                insort(large.places, place)
        return large


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs as (start, length, period), by start, then period.

    ``words`` are small numbers; joined texts are kept apart by a number that occurs once.
    """
    ranks, least = _ranks(words), SHORTEST // 2
    # The next six words: the next four, and four from the third.
    four = ranks[min(2, len(ranks) - 1)]
    places = _alike(four)
    _, six, times = np.unique(four[places] * len(four) + four[np.minimum(places + least - 4, len(four) - 1)], return_inverse=True, return_counts=True)
    places = places[times[six] > 1]
    places = places[np.argsort(ranks[-1][places], kind="stable")]
    shared = _shared(ranks, places[:-1], places[1:]).tolist()
    before = np.where(places > 0, words[places - 1], -1).tolist()
    found: list[tuple[int, int, int]] = []
    open_intervals: list[tuple[int, Interval]] = []
    current = None
    for i, place in enumerate(places.tolist()):
        length = shared[i - 1] if i else 0
        while open_intervals and open_intervals[-1][0] >= max(length, least):
            depth, interval = open_intervals.pop()
            current = interval.merge(current, depth, found)
            if depth == length:
                break
        if length >= least:
            open_intervals.append((length, current))
        current = Interval(place, before[i])
    while open_intervals:
        depth, interval = open_intervals.pop()
        current = interval.merge(current, depth, found)
    # A run also holds the pairs that are several periods apart: the nearest pair has its period.
    nearest: dict[tuple[int, int], int] = {}
    for start, length, distance in found:
        nearest[start, length] = min(distance, nearest.get((start, length), distance))
    return sorted(((start, length, period) for (start, length), period in nearest.items()), key=lambda run: (run[0], run[2]))


def without_repeats(count: int, runs: Sequence[tuple[int, int, int]]) -> np.ndarray:
    """Which of ``count`` words stay when each run keeps its first period only."""
    kept = np.ones(count, bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return kept


def _described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for part in text_slices(batch.text):
            texts = [(text or "").encode().split() for text in batch.text.iloc[part]]
            # Words are numbered anew in each text, so that texts never agree; the last number ends the text.
            joined, used = [], 0
            for text in texts:
                numbers: dict[bytes, int] = {}
                own = [numbers.setdefault(word, len(numbers)) for word in text]
                joined.append(np.array([*own, len(numbers)], np.int64) + used)
                used += len(numbers) + 1
            starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
            runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
            found = find_runs(np.concatenate(joined))
            for text, (start, length, period) in zip(np.searchsorted(starts, [r[0] for r in found], "right") - 1, found, strict=True):
                runs[text].append((int(start - starts[text]), length, period))
            rows = []
            for text, own in zip(texts, runs, strict=True):
                if own:
                    text = [text[i] for i in np.flatnonzero(without_repeats(len(text), own))]
                rows.append((
                    [{"start": a, "length": b, "period": c} for a, b, c in own],
                    sha256("".join(f"{a},{b},{c}\n" for a, b, c in own).encode()).hexdigest(),
                    sha256(b" ".join(text)).hexdigest(),
                ))
            ids = batch.doc_id.iloc[part].to_numpy()
            yield pd.DataFrame(rows, columns=["runs", "runs_sha256", "collapsed_sha256"]).assign(doc_id=ids)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of at least twelve words in every text, words being what stands between ASCII white space.

    Returns one row per row of ``docs``: doc_id, runs (start, length and period in
    words, by start), runs_sha256 (of ``start,length,period`` lines) and
    collapsed_sha256 (of the words that remain when each run keeps its first
    period, joined by a space).  Null and empty texts have no words and no runs.
    """
    share_library(docs.sparkSession)
    # Ids pass through the workers as text, which keeps null and large ones.
    rows = docs.selectExpr("CAST(doc_id AS STRING) AS doc_id", "text")
    run = "struct<start: long, length: long, period: long>"
    found = rows.mapInPandas(_described, f"doc_id string, runs array<{run}>, runs_sha256 string, collapsed_sha256 string")
    return found.withColumn("doc_id", found.doc_id.cast(docs.schema["doc_id"].dataType))
