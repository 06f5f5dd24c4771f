"""Texts scored by a log-bilinear neural language model and by word counts.

Words are counted over the whole corpus.  Thousands of frequent ones are an
output of the network each; the others share one of a few hundred groups by how
they end, and a group's words are told apart by their counts.  The network adds
up a vector for each word before, weighted by its distance.  The outputs are the
leaves of a binary tree: at each node on the way down, the sum is compared with
the node's vector, which gives the probability of turning right.  So a word costs
as many comparisons as its way has nodes, however many outputs there are, and the
probabilities of all texts add up to one.  Every task trains on its own documents
and the weights are averaged; half of the documents teach the first round and the
others the second.

A bounded table of frequent words goes to every task.  What a text holds besides
is looked up by a join on the word.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.common import BoundedCache, share_library, text_slices
from orderlens.session import reliable_checkpoint

#: Words with an output of their own, groups of other words, numbers in a word's vector, and words before that count.
OUTPUTS, GROUPS, WIDTH, CONTEXT = 8192, 128, 16, 4
#: Words that every task knows by heart.
SHARED_WORDS = 200_000
#: Weights that travel together.
BLOCK = 4096
#: A task adds up its counts when it holds more than this, and sends them on when half as many are left.
COUNTED_WORDS = 1_000_000
#: Nodes at the top of the tree that are computed for all words at once.
TOP_NODES = 16
#: Most and fewest words per training step, the length of a step, and the usual gradient of a weight that all words use.
BATCH, LEAST_BATCH, RATE, START = 8192, 128, 0.1, 0.05
#: The end of a text; no word is empty.
END = b""


@dataclass
class Words:
    """The words of some texts one after another: each as its place among the distinct ones, and the text it stands in."""

    distinct: pa.Array
    place: np.ndarray
    text: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pd.Series) -> Words:
        """Words between ASCII white space with A-Z in lower case, then the end of each text."""
        lower = pc.ascii_trim_whitespace(pc.ascii_lower(pa.array(texts, pa.large_string(), from_pandas=True).fill_null("")))
        # White space after the last word leaves an empty one behind it, and so does a text without words.
        empty, space = pa.array(["", " "], pa.large_string())
        words = pc.ascii_split_whitespace(pc.if_else(pc.equal(lower, empty), lower, pc.binary_join_element_wise(lower, empty, space)))
        coded, sizes = words.values.dictionary_encode(), np.diff(words.offsets.to_numpy())
        return cls(coded.dictionary.cast(pa.large_binary()), coded.indices.to_numpy(), np.repeat(np.arange(len(sizes)), sizes), sizes)

    def places_in(self, known: BoundedCache) -> np.ndarray:
        """What ``known`` holds for each word; every distinct word is looked up once."""
        words = self.distinct.to_numpy(zero_copy_only=False)
        return np.fromiter(map(known.__getitem__, words), int, len(words))[self.place]


@dataclass
class Tree:
    """A binary tree with the outputs as leaves, frequent ones near the root; its inner nodes are numbered from the root.

    A way down turns right (1) or left (-1) at each node.  ``top`` has the turns
    of every output at the first nodes, which most ways pass, and 0 at nodes off
    its way.  The others stand in ``nodes`` and ``turns``, those of output i from
    ``starts[i]`` to ``starts[i + 1]``.
    """

    top: np.ndarray
    starts: np.ndarray
    nodes: np.ndarray
    turns: np.ndarray

    @classmethod
    def over(cls, share: np.ndarray) -> tuple[Tree, np.ndarray]:
        """The tree with the shortest ways on average (a Huffman tree), and the share that goes left and right at each node."""
        size = len(share)
        heap, above, sides = [(float(s), i) for i, s in enumerate(share)], {}, np.empty((size - 1, 2))
        heapq.heapify(heap)
        for node in range(size - 2, -1, -1):
            (low, left), (high, right) = heapq.heappop(heap), heapq.heappop(heap)
            above[left], above[right], sides[node] = (node, -1), (node, 1), (low, high)
            heapq.heappush(heap, (low + high, size + node))
        top, starts, rest = np.zeros((size, min(TOP_NODES, size - 1)), np.float32), [0], []
        for i in range(size):
            at = i
            while at in above:
                node, turn = above[at]
                if node < TOP_NODES:
                    top[i, node] = turn
                else:
                    rest.append((node, turn))
                at = size + node
            starts.append(len(rest))
        nodes, turns = np.array(rest, np.int64).reshape(-1, 2).T
        return cls(top, np.array(starts), nodes.copy(), turns.astype(np.float32)), sides

    def below_top(self, outputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The turns below the top on the ways to the outputs: position in ``outputs``, node and turn."""
        first, length = self.starts[outputs], np.diff(self.starts)[outputs]
        step = np.arange(length.sum()) + np.repeat(first - np.cumsum(length) + length, length)
        return np.repeat(np.arange(len(outputs)), length), self.nodes[step], self.turns[step]


@dataclass
class Network:
    """Vectors of the words before (the last one for the start), of the tree's nodes, their biases, and the weight of each distance."""

    before: np.ndarray
    node: np.ndarray
    bias: np.ndarray
    distance: np.ndarray
    tree: Tree

    @classmethod
    def start(cls, share: np.ndarray) -> Network:
        """An untrained network that gives every output its share of the corpus."""
        (tree, sides), size = Tree.over(share), len(share)
        before = np.random.default_rng(0).normal(0, 0.1, (size + 1, WIDTH))
        parts = before, np.zeros((size - 1, WIDTH)), np.log(sides[:, 1] / sides[:, 0]), np.ones((CONTEXT, WIDTH))
        return cls(*(p.astype(np.float32) for p in parts), tree)

    def weights(self) -> list[np.ndarray]:
        return [self.before, self.node, self.bias, self.distance]

    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights()])

    def with_weights(self, flat: np.ndarray) -> Network:
        ends = np.cumsum([w.size for w in self.weights()])[:-1]
        parts = (part.reshape(w.shape).astype(np.float32) for part, w in zip(np.split(flat, ends), self.weights(), strict=True))
        return Network(*parts, self.tree)

    def log_probabilities(self, contexts: np.ndarray, outputs: np.ndarray) -> np.ndarray:
        """Natural logarithm of each output's probability after its context."""
        tables, result, top = self.before * self.distance[:, None], np.empty(len(outputs)), self.tree.top.shape[1]
        for start in range(0, len(outputs), 1024):  # scores of a slice stay in the processor's cache
            rows = slice(start, start + 1024)
            query = sum(table.take(contexts[rows, j], axis=0) for j, table in enumerate(tables))
            turns = self.tree.top.take(outputs[rows], axis=0)
            against = np.log1p(np.exp(-turns * (query @ self.node[:top].T + self.bias[:top]))) * np.abs(turns)
            at, nodes, turns = self.tree.below_top(outputs[rows])
            below = np.log1p(np.exp(-turns * (np.einsum("ij,ij->i", query.take(at, axis=0), self.node.take(nodes, axis=0)) + self.bias[nodes])))
            result[rows] = -against.sum(axis=1) - np.bincount(at, below, len(query))
        return result


def contexts_of(outputs: np.ndarray, text: np.ndarray, start: int) -> np.ndarray:
    """The CONTEXT outputs before each position of its text, nearest first; before a text there is ``start``."""
    at = np.arange(len(outputs)) + CONTEXT * (text + 1)
    padded = np.full(at[-1] + 1, start)
    padded[at] = outputs
    return padded[at[:, None] - np.arange(1, CONTEXT + 1)]


def _summed_by(keys: np.ndarray, columns: Iterable[np.ndarray], size: int) -> np.ndarray:
    """Sum the rows that share a key; columns come one at a time, so that each stays in the processor's cache."""
    return np.stack([np.bincount(keys, column, size) for column in columns], axis=1)


class Trainer:
    """Maximum likelihood by stochastic gradient steps that shrink for weights that moved much."""

    def __init__(self, network: Network, share: np.ndarray):
        self.network = network.with_weights(network.flat())
        tree = network.tree
        below = np.bincount(tree.nodes, np.repeat(share, np.diff(tree.starts)), len(share) - 1)
        passed = np.append(share @ np.abs(tree.top), below[tree.top.shape[1] :])
        # A rare word is in few positions of a batch, so its mean gradient is small; its steps shall not be.
        usual = np.append(share, share.max())[:, None], passed[:, None], passed, np.ones((1, 1))
        self.moved = [np.broadcast_to((START * u) ** 2, w.shape).astype(np.float32) for u, w in zip(usual, network.weights(), strict=True)]

    def step(self, contexts: np.ndarray, outputs: np.ndarray) -> None:
        """One step over a batch of positions."""
        net, top = self.network, self.network.tree.top.shape[1]
        before = net.before.take(contexts, axis=0)
        query = np.einsum("ijk,jk->ik", before, net.distance)
        to_query, to_top, to_top_bias = np.empty_like(query), 0.0, 0.0
        for start in range(0, len(outputs), 1024):  # scores of a slice stay in the processor's cache
            rows = slice(start, start + 1024)
            turns = net.tree.top.take(outputs[rows], axis=0)
            against = query[rows] @ net.node[:top].T
            against += net.bias[:top]
            against *= turns
            np.exp(against, out=against)
            against += 1
            wrong = np.divide(-turns, against, out=against)
            to_query[rows], to_top, to_top_bias = wrong @ net.node[:top], to_top + wrong.T @ query[rows], to_top_bias + np.ones(len(wrong), np.float32) @ wrong
        at, nodes, turns = net.tree.below_top(outputs)
        wrong = -turns / (1 + np.exp(turns * (np.einsum("ij,ij->i", query.take(at, axis=0), net.node.take(nodes, axis=0)) + net.bias[nodes])))
        wrong = wrong.astype(float)
        to_query = to_query.T + [np.bincount(at, wrong * column[nodes], len(query)) for column in net.node.T.astype(float)]
        to_below = _summed_by(nodes, (wrong * column[at] for column in query.T.astype(float)), len(net.node))
        to_node = np.concatenate([to_top, to_below[top:]])
        to_bias = np.append(to_top_bias, np.bincount(nodes, wrong, len(net.node))[top:])
        words = contexts.T.ravel()
        to_before = _summed_by(words, (np.outer(*pair).ravel() for pair in zip(net.distance.T, to_query, strict=True)), len(net.before))
        gradients = to_before, to_node, to_bias, np.einsum("ik,ijk->jk", to_query.T.astype(np.float32), before)
        for weights, moved, gradient in zip(net.weights(), self.moved, gradients, strict=True):
            gradient = (gradient / len(outputs)).astype(np.float32)
            moved += gradient**2
            weights -= RATE * gradient / np.sqrt(moved)


@dataclass
class Vocabulary:
    """Corpus figures: shared words with output and training count, and per output its training tokens and distinct words."""

    index: dict[bytes, int]
    output: np.ndarray
    count: np.ndarray
    tokens: np.ndarray
    words: np.ndarray

    def entry(self, word: bytes) -> int:
        """Place of a word that is not shared: below zero, from its output."""
        return -1 - (OUTPUTS + zlib.crc32(word[-2:]) % GROUPS)

    def cache(self) -> BoundedCache:
        return BoundedCache(self.entry, SHARED_WORDS, self.index)

    def outputs(self, places: np.ndarray) -> np.ndarray:
        return np.where(places < 0, -1 - places, self.output[places])

    def share(self) -> np.ndarray:
        """Share of each output in the training tokens, none zero."""
        return (self.tokens + 1) / (self.tokens + 1).sum()

    def within(self) -> np.ndarray:
        """What to divide a word's count + 1 by: its output's tokens, distinct words and one for all unseen words."""
        return self.tokens + self.words + 1.0


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.Table] = []

    def summed() -> pa.Table:
        return pa.concat_tables(held).group_by("word", use_threads=False).aggregate([("n", "sum"), ("learnt", "sum")]).rename_columns(["word", "n", "learnt"])

    for batch in batches:
        texts, learns = batch["text"].to_pandas(), batch["learns"].to_numpy(zero_copy_only=False)
        for part in text_slices(texts):
            words = Words.of(texts.iloc[part])
            n = np.bincount(words.place)
            learnt = np.bincount(words.place, learns[part][words.text], len(n)).astype(int)
            held.append(pa.table({"word": words.distinct.cast(pa.binary()), "n": n, "learnt": learnt}))
            if sum(map(len, held)) > COUNTED_WORDS:
                held = [summed()]
                if len(held[0]) > COUNTED_WORDS // 2:
                    yield from held.pop().to_batches()
    if held:
        yield from summed().to_batches()


def count_words(docs: DataFrame) -> DataFrame:
    """Every word of the corpus: how often it stands in all texts (n) and in those to learn from (learnt)."""
    parts = docs.select("text", "learns").mapInArrow(_word_counts, "word binary, n long, learnt long")
    return reliable_checkpoint(parts.groupBy("word").agg(F.sum("n").alias("n"), F.sum("learnt").alias("learnt")))


def vocabulary(counts: DataFrame) -> Vocabulary:
    """The shared words and the figures of every output; both are of bounded size."""
    # Words by size class of their count: the largest classes that fit are shared, so each task sends only those.
    size = F.floor(F.log2("n") * 16)
    classes = sorted(counts.groupBy(size.alias("size")).count().collect(), reverse=True)
    total = np.cumsum([0, *(c["count"] for c in classes)])
    least = min((c["size"] for c, held in zip(classes, total[1:], strict=True) if held <= SHARED_WORDS), default=10**9)
    shared = counts.where(size >= least).toPandas()
    own = counts.where("learnt > 0").orderBy(F.desc("learnt"), "word").limit(OUTPUTS).toPandas()
    place = {bytes(word): i for i, word in enumerate(own.word)}
    words = [bytes(word) for word in shared.word]
    group = F.crc32(F.substring("word", -2, 2)) % GROUPS + OUTPUTS
    groups = counts.where("learnt > 0").groupBy(group.alias("output")).agg(F.sum("learnt").alias("tokens"), F.count("*").alias("words")).toPandas()
    tokens, distinct = np.zeros(OUTPUTS + GROUPS), np.zeros(OUTPUTS + GROUPS)
    tokens[groups.output], distinct[groups.output] = groups.tokens, groups.words
    # Words with an output of their own leave their group.
    for word, learnt in zip(place, own.learnt, strict=True):
        left = OUTPUTS + zlib.crc32(word[-2:]) % GROUPS
        tokens[left] -= learnt
        distinct[left] -= 1
        tokens[place[word]] = learnt
    learnt = dict(zip(words, shared.learnt, strict=True)) | dict(zip(place, own.learnt, strict=True))
    known = {word: i for i, word in enumerate(learnt)}
    output = [place[w] if w in place else OUTPUTS + zlib.crc32(w[-2:]) % GROUPS for w in known]
    return Vocabulary(known, np.array(output, int), np.array([learnt[w] for w in known], float), tokens, distinct)


def _summed_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add up the blocks of weights with the same number; a network has few."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, weights in zip(batch.block, batch.weights, strict=True):
            sums[block] = sums.get(block, 0.0) + np.frombuffer(weights)
    if sums:
        yield pd.DataFrame({"block": [*sums], "weights": [w.tobytes() for w in sums.values()]})


def train(docs: DataFrame, vocab: Vocabulary) -> Network:
    """Train on all documents to learn from, in two rounds, each over half of them."""
    spark, network = docs.sparkSession, Network.start(vocab.share())
    shared = spark.sparkContext.broadcast(vocab)
    for half in (0, 1):
        begun = spark.sparkContext.broadcast(network)

        def trained(batches: Iterable[pd.DataFrame], begun: Broadcast = begun) -> Iterator[pd.DataFrame]:
            known, trainer, positions = shared.value.cache(), Trainer(begun.value, shared.value.share()), 0
            for batch in batches:
                for part in text_slices(batch.text):
                    words = Words.of(batch.text.iloc[part])
                    targets = shared.value.outputs(words.places_in(known))
                    contexts = contexts_of(targets, words.text, len(begun.value.before) - 1)
                    # Few texts still make some steps.
                    size = min(BATCH, max(LEAST_BATCH, len(targets) // 64))
                    for at in range(0, len(targets), size):
                        trainer.step(contexts[at : at + size], targets[at : at + size])
                    positions += len(targets)
            if positions:
                # The number of positions is the last weight, so it is added up like the others.
                weights = np.append(trainer.network.flat() * float(positions), positions)
                blocks = [weights[at : at + BLOCK].tobytes() for at in range(0, len(weights), BLOCK)]
                yield pd.DataFrame({"block": range(len(blocks)), "weights": blocks})

        rows = docs.where(F.col("learns") & (F.pmod(F.xxhash64("text"), F.lit(2)) == half)).select("text")
        blocks = "block int, weights binary"
        summed = rows.mapInPandas(trained, blocks).repartition("block").mapInPandas(_summed_blocks, blocks).toPandas()
        if len(summed):
            total = np.concatenate([np.frombuffer(w) for w in summed.sort_values("block").weights])
            network = network.with_weights(total[:-1] / total[-1])
    return network


def score_texts(docs: DataFrame, learns: Column) -> DataFrame:
    """Score the text of every document; those where ``learns`` holds teach the counts and the network.

    Returns one row per row of ``docs``: doc_id, n_tokens (words and the end),
    n_known (tokens seen in training), train_tokens, base_score (log10 by add-one
    word counts) and score (log10 by the network).  A null text is empty: its end
    is its only token.  Repeated rows each count.  Without a document to learn
    from every word is unseen.
    """
    share_library(docs.sparkSession)
    # Ids pass through the workers as text, which keeps null and large ones.
    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text", F.coalesce(learns, F.lit(False)).alias("learns"))
    counts = count_words(rows)
    totals = counts.agg(F.coalesce(F.sum("learnt"), F.lit(0)).alias("tokens"), F.count_if(F.col("learnt") > 0).alias("words")).first()
    vocab = vocabulary(counts)
    network, within = train(rows, vocab), np.log10(vocab.within())
    within[:OUTPUTS] = 0
    shared = docs.sparkSession.sparkContext.broadcast(vocab)

    def scored(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value.cache()
        count = np.log10(shared.value.count + 1)
        for batch in batches:
            for part in text_slices(batch.text):
                words = Words.of(batch.text.iloc[part])
                place, text, texts = words.places_in(known), words.text, len(words.sizes)
                flat, base = shared.value.outputs(place), np.where(place >= 0, count[place], 0.0)
                score = network.log_probabilities(contexts_of(flat, text, len(network.before) - 1), flat) / np.log(10) - within[flat] + np.where(flat < OUTPUTS, 0.0, base)
                rare = np.flatnonzero(place < 0)
                rare_words = words.distinct.take(pa.array(words.place[rare])).to_numpy(zero_copy_only=False)
                yield pd.DataFrame({
                    "row": batch.row.iloc[part].to_numpy(),
                    "doc_id": batch.doc_id.iloc[part].to_numpy(),
                    "n_tokens": words.sizes,
                    "n_known": np.bincount(text, (place >= 0) & (base > 0), texts).astype(int),
                    "base": np.bincount(text, base, texts),
                    "score": np.bincount(text, score, texts),
                    "rare": np.split(rare_words, np.searchsorted(text[rare], np.arange(1, texts))),
                })

    numbered = rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    parts = numbered.mapInPandas(scored, "row long, doc_id string, n_tokens long, n_known long, base double, score double, rare array<binary>")
    parts = reliable_checkpoint(parts)
    found = parts.select("row", F.explode("rare").alias("word")).join(counts.where("learnt > 0").select("word", "learnt"), "word")
    rare = found.groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("learnt") + 1)).alias("rare_log"))
    log = F.coalesce("rare_log", F.lit(0.0))
    return parts.join(rare, "row", "left").select(
        F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"),
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(totals.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + log - F.col("n_tokens") * float(np.log10(totals.tokens + totals.words + 1))).alias("base_score"),
        (F.col("score") + log).alias("score"),
    )
