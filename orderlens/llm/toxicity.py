"""Toxic spans and document scores by a linear-chain conditional random field.

The field tags each word as toxic or not, from the word, its beginnings and its
neighbour's tag.  Its training tokens come from documents labelled as a whole:
words that hardly occur outside toxic documents are chosen until each toxic
document is explained by a few of them; similar words that are not needed for
that stay out of training.  Forward-backward marginals above one
half are a text's toxic spans, and their sum gives its score.

Only labelled rows up to fixed numbers are used for fitting.  Every text is
scored as a whole.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.common import BoundedCache, share_library, take_caches, text_slices
from orderlens.session import reliable_checkpoint

#: Bounds of the training sample: documents per class, training windows per kind, words of a window.
SAMPLE_DOCS, SAMPLE_WINDOWS, WINDOW_WORDS = 5_000, 5_000, 48
#: Candidates for toxic words: documents they need, and share of toxic ones among these.
MIN_DOCS, MIN_TOXIC_SHARE = 3, 0.98
#: Chosen words that explain a toxic document.
EXPLAINING_WORDS = 2
#: Feature weights live in a table of this size; beginnings of these lengths are features.
TABLE_BITS, BEGINNINGS = 17, (4, 5, 6)
TRAINING_STEPS = 60
#: How fast the score rises with the logarithm of the toxic mass.
SLOPE = 3.0


def plain_word(token: str) -> str:
    """Lower case without marks around it."""
    token = token.lower()
    if token.isalnum():
        return token
    inner = [i for i, c in enumerate(token) if c.isalnum()]
    return token[inner[0] : inner[-1] + 1] if inner else ""


def word_features(word: str) -> list[int]:
    """Positions of a word's features in the weight table."""
    keys = [f"={word}", *(f"{n}{word[:n]}" for n in BEGINNINGS if len(word) > n)]
    return [xxhash.xxh32_intdigest(k) >> (32 - TABLE_BITS) for k in keys]


class Chains:
    """Texts of different lengths side by side, so that one array step advances all of them by a word."""

    def __init__(self, lengths: np.ndarray):
        self.order = np.argsort(-lengths, kind="stable")
        self.starts = (np.cumsum(lengths) - lengths)[self.order]
        steps = np.arange(lengths.max(initial=0))
        self.active = len(lengths) - np.searchsorted(np.sort(lengths), steps, side="right")

    def odds(self, word_odds: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward and backward odds of the toxic tag; their product is the odds of its marginal.

        ``links[i, j]`` is the factor for tag i followed by tag j.
        """
        (same, enter), (leave, stay) = links
        forward, backward = word_odds.copy(), np.ones_like(word_odds)
        for step in range(1, len(self.active)):
            at = self.starts[: self.active[step]] + step
            before = forward[at - 1]
            forward[at] *= (enter + before * stay) / (same + before * leave)
        for step in range(len(self.active) - 1, 0, -1):
            at = self.starts[: self.active[step]] + step
            after = backward[at] * word_odds[at]
            backward[at - 1] = (leave + stay * after) / (same + enter * after)
        return forward, backward


@dataclass
class ToxicityModel:
    """Weights of the field, and where a text's toxic mass reaches a score of one half."""

    weights: np.ndarray
    bias: float
    links: np.ndarray
    middle: float = 0.0

    def word_odds(self) -> Callable[[str], float]:
        """A function that gives the toxic tag's odds for a token by itself."""
        weights, bias = self.weights.tolist(), self.bias

        def odds(token: str) -> float:
            word = plain_word(token)
            total = bias + sum([weights[i] for i in word_features(word)]) if word else bias
            return math.exp(max(-30.0, min(30.0, total)))

        return odds

    def marginals(self, texts: list[list[str]], odds: BoundedCache) -> list[np.ndarray]:
        """The probability of the toxic tag for every word of every text."""
        lengths = np.array([len(t) for t in texts], dtype=np.int64)
        flat = np.fromiter(map(odds.__getitem__, chain.from_iterable(texts)), float, lengths.sum())
        forward, backward = Chains(lengths).odds(flat, np.exp(self.links))
        product = forward * backward
        return np.split(product / (1 + product), np.cumsum(lengths)[:-1])

    def score(self, mass: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(SLOPE * (np.log(mass + 1e-3) - self.middle), -30, 30)))


def toxic_mass(marginals: np.ndarray) -> float:
    """The expected number of toxic words among those tagged so; without any, a tenth of the likeliest word's marginal.

    The many near-zero marginals of a long text do not add up.
    """
    tagged = marginals[marginals > 0.5]
    return float(tagged.sum()) if len(tagged) else 0.1 * float(marginals.max(initial=0.0))


def _explaining(documents: list[list[str]]) -> set[str]:
    """Words chosen greedily until they explain the documents; a word that only a few still need is no proof."""
    holders: dict[str, list[int]] = defaultdict(list)
    for i, words in enumerate(documents):
        for word in words:
            holders[word].append(i)
    needs = [min(EXPLAINING_WORDS, len(words)) for words in documents]
    queue = [(-len(d), w) for w, d in holders.items()]
    heapq.heapify(queue)
    chosen = set()
    while queue:
        _, word = heapq.heappop(queue)
        gain = sum(needs[i] > 0 for i in holders[word])
        if queue and -gain > queue[0][0]:
            if gain:
                heapq.heappush(queue, (-gain, word))
            continue
        if gain < MIN_DOCS:
            break
        chosen.add(word)
        for i in holders[word]:
            needs[i] -= needs[i] > 0
    return chosen


def _fit_field(windows: list[list[str]], toxic: set[str], unsure: set[str]) -> ToxicityModel:
    """Maximise the tags' conditional likelihood by gradient steps with adaptive rates."""
    words = [[w for w in map(plain_word, window) if w not in unsure] for window in windows]
    words = [w for w in words if w]
    lengths = np.array([len(w) for w in words])
    chains, flat = Chains(lengths), [w for window in words for w in window]
    index: dict[str, int] = {}
    of_token = np.array([index.setdefault(w, len(index)) for w in flat])
    features = [word_features(w) for w in index]
    of_word = np.repeat(np.arange(len(index)), [len(f) for f in features])
    of_feature = np.concatenate(features)
    tags = np.array([w in toxic for w in index], float)[of_token]
    starts = np.cumsum(lengths) - lengths
    follows = np.ones(len(flat), bool)
    follows[starts] = False
    after = np.flatnonzero(follows)
    pairs = np.array([[0, ((1 - tags[after - 1]) * tags[after]).sum()], [(tags[after - 1] * (1 - tags[after])).sum(), (tags[after - 1] * tags[after]).sum()]])

    size = 1 << TABLE_BITS
    parameters = np.zeros(size + 4)
    parameters[size] = -3.0
    squares = np.full(size + 4, 1e-8)
    for _ in range(TRAINING_STEPS):
        links = np.array([[0.0, parameters[size + 1]], [parameters[size + 2], parameters[size + 3]]])
        scores = parameters[size] + np.bincount(of_word, parameters[of_feature], len(index))
        odds = np.exp(np.clip(scores, -30, 30))[of_token]
        forward, backward = chains.odds(odds, np.exp(links))
        marginal = forward * backward / (1 + forward * backward)
        left, right = forward[after - 1], odds[after] * backward[after]
        joint = np.stack([np.ones_like(left), right * np.exp(links[0, 1]), left * np.exp(links[1, 0]), left * right * np.exp(links[1, 1])])
        expected = (joint / joint.sum(axis=0)).sum(axis=1)
        error = np.bincount(of_token, tags - marginal, len(index))
        gradient = np.concatenate(
            [
                np.bincount(of_feature, error[of_word], size),
                [error.sum(), pairs[0, 1] - expected[1], pairs[1, 0] - expected[2], pairs[1, 1] - expected[3]],
            ]
        )
        gradient -= 0.1 * parameters
        squares += gradient**2
        parameters += 0.5 * gradient / np.sqrt(squares)
    links = np.array([[0.0, parameters[size + 1]], [parameters[size + 2], parameters[size + 3]]])
    return ToxicityModel(parameters[:size].astype("float32"), float(parameters[size]), links)


def best_middle(mass: np.ndarray, toxic: np.ndarray) -> float:
    """The logarithmic mass that separates the labelled documents with fewest errors, amid the widest gap of such."""
    x = np.log(mass + 1e-3)
    order = np.argsort(x, kind="stable")
    x, toxic = x[order], toxic[order]
    errors = np.cumsum(toxic) + (1 - toxic).sum() - np.cumsum(1 - toxic)
    gaps = np.diff(x, append=x[-1])
    at = np.lexsort((-gaps, errors))[0]
    return float(x[at] + gaps[at] / 2)


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel | None:
    """Fit the field and the score on labelled documents (``toxic`` 1 or 0); None without both kinds."""
    share_library(docs.sparkSession)
    chosen = [
        labels.where(F.col("toxic") == kind).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS) for kind in (0, 1)
    ]
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # At most twice SAMPLE_DOCS ids.
    sample = reliable_checkpoint(texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id"))
    marks = r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$"
    word = lambda t: F.regexp_replace(F.lower(t), marks, "")
    tokens = F.split("text", r"\s+")
    words = sample.select("doc_id", "toxic", F.explode(F.array_distinct(F.transform(tokens, word))).alias("word")).where("word <> ''")
    candidates = (
        words.groupBy("word")
        .agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))
        .where((F.col("bad") >= MIN_DOCS) & (F.col("bad") >= MIN_TOXIC_SHARE * F.col("n")))
    )
    per_document = words.where("toxic = 1").join(candidates, "word").groupBy("doc_id").agg(F.sort_array(F.collect_set("word")).alias("words"))
    documents = [r.words for r in per_document.orderBy("doc_id").collect()]
    if not documents:
        return None
    toxic = _explaining(documents)
    unsure = {w for words_ in documents for w in words_} - toxic

    cut = F.transform(F.sequence(F.lit(0), F.size("tokens") - 1, F.lit(WINDOW_WORDS)), lambda i: F.slice("tokens", i + 1, WINDOW_WORDS))
    windows = sample.select("toxic", tokens.alias("tokens")).select("toxic", F.explode(cut).alias("window"))
    has_toxic = F.arrays_overlap(F.transform("window", word), F.array(*map(F.lit, sorted(toxic))))
    windows = windows.select("window", "toxic", has_toxic.alias("hit"))
    some = lambda rows: [r.window for r in rows.orderBy(F.xxhash64("window")).limit(SAMPLE_WINDOWS).select("window").collect()]
    model = _fit_field(some(windows.where("hit")) + some(windows.where("toxic = 0")), toxic, unsure)
    scored = sample.select("toxic", toxicity(model, F.col("text"))["mass"].alias("mass")).toPandas()
    model.middle = best_middle(scored["mass"].to_numpy(float), scored["toxic"].to_numpy(float))
    return model


def toxicity(model: ToxicityModel | None, text: Column) -> Column:
    """Struct of a whole text's score (0 to 1), toxic mass and toxic spans (start and end in characters).

    A null or empty text has no mass and the lowest score.  Without a model
    every score is 0.
    """

    @F.pandas_udf("score double, mass double, spans array<array<int>>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        take_caches("toxicity")
        odds = BoundedCache(model.word_odds()) if model else None
        for batch in batches:
            mass, spans = np.zeros(len(batch)), [[] for _ in range(len(batch))]
            if model and len(batch):
                texts = [t or "" for t in batch]
                marginals = (p for part in text_slices(texts) for p in model.marginals([t.split() for t in texts[part]], odds))
                for i, p in enumerate(marginals):
                    mass[i] = toxic_mass(p)
                    if (p > 0.5).any():
                        words = re.finditer(r"\S+", texts[i])
                        spans[i] = [[m.start(), m.end()] for m, toxic in zip(words, p > 0.5, strict=True) if toxic]
            yield pd.DataFrame({"score": model.score(mass) if model else mass, "mass": mass, "spans": spans})

    return scored(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document: doc_id, score, predicted (1 from one half on) and toxic spans.

    Null and repeated ids are kept as they are; other columns are ignored.
    """
    share_library(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), toxicity(model, F.col(text_col)).alias("t"))
    return rows.select("doc_id", "t.score", (F.col("t.score") >= 0.5).cast("int").alias("predicted"), "t.spans")
