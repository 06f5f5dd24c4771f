"""Pack tokenised documents into as few fixed-length sequences as possible.

Lengths are whole numbers up to the sequence length, so a histogram describes
any number of documents.  The plan is made on the histogram:

1. Large lengths are put into groups of equal cardinality and rounded up to the
   longest of their group, which leaves few distinct sizes.
2. Configurations of these sizes that fill a sequence best are chosen, each as
   often as the counts allow.
3. Documents with their true lengths take the places of the rounded ones.
4. The small lengths, longest first, go where the least room is left.

The plan is a short list of runs ("the next n documents of this length go to
the next n sequences, at this offset").  Spark numbers the documents of each
length and joins them to the runs.
"""

from __future__ import annotations

import re
import weakref
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from orderlens.llm.common import BoundedCache, share_library, take_caches, text_slices
from orderlens.session import reliable_checkpoint

SEQUENCE_TOKENS = 2048
#: Lengths above this share of a sequence are large; they form so many groups.
LARGE_SHARE, GROUPS = 0.25, 400
#: Documents of one length are numbered in so many independent cells.
CELLS = 256
END_OF_DOCUMENT = 0
#: Per line, a lower-case Latin word and the ASCII marks after it, which the vocabulary encodes separately; nothing for other lines.
_WORD_AND_MARKS = re.compile(r"^(?:([a-z\u00df-\u00f6\u00f8-\u024f]+)([!-/:-@\[-`{-~]*)$|.*$)", re.MULTILINE)


def _encode(tokenizer: Tokenizer, texts: list[str], at_once: int = 256) -> Iterator[np.ndarray]:
    # What the tokenizer returns takes far more memory than the ids, so it is held for few texts at a time.
    for start in range(0, len(texts), at_once):
        for encoded in tokenizer.encode_batch_fast(texts[start : start + at_once], add_special_tokens=False):
            yield np.array(encoded.ids, "<u4")


class WordIds:
    """Ids of white-space-separated words as bytes.

    The vocabulary drops white space, never merges across it and marks the last token of a word.
    """

    def __init__(self, tokenizer_file: str, limit: int = 700_000):
        self.tokenizer, self.limit = Tokenizer.from_file(tokenizer_file), limit
        self.model = self.tokenizer.model
        # The vocabulary spells other letters than ASCII by their bytes.
        spelling = ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelling = {letter: spelling.pre_tokenize_str(chr(letter))[0][0] for letter in range(0xDF, 0x250)}
        self.known: dict[str, bytes] = {}
        BoundedCache.alive.append(weakref.ref(self))

    def empty(self) -> None:
        """Forget all words."""
        self.known.clear()

    def plain(self, word: str) -> bytes:
        """Ids of a lower-case Latin word or of marks, which are in normal form and undivided already."""
        if (ids := self.known.get(word)) is None:
            tokens = self.model.tokenize(word if word.isascii() else word.translate(self.spelling))
            ids = self.known[word] = array("I", [t.id for t in tokens]).tobytes()
        return ids

    def learn(self, words: list[str]) -> None:
        """Encode those words that are new; no word holds a line feed.

        Most are a plain word and marks, which many words share.
        """
        unknown = [w for w in words if w not in self.known]
        # A new word may bring a plain word and marks with it.
        if len(self.known) + 2 * len(unknown) > self.limit:
            self.known.clear()
            unknown = words
        self.known[""] = b""
        unknown, others = [w for w in unknown if w], []
        for word, (start, marks) in zip(unknown, _WORD_AND_MARKS.findall("\n".join(unknown).lower()) if unknown else [], strict=True):
            if start:
                self.known[word] = self.plain(start) + self.plain(marks) if marks else self.plain(start)
            else:
                others.append(word)
        for other, ids in zip(others, _encode(self.tokenizer, others), strict=True):
            self.known[other] = ids.tobytes()


@lru_cache(maxsize=1)
def _word_ids(tokenizer_file: str) -> WordIds:
    return WordIds(tokenizer_file)


def token_ids(texts: list[str | None], tokenizer_file: str) -> list[bytes]:
    """Ids of whole texts as little-endian unsigned 32-bit integers."""
    take_caches("packing")
    ids, out = _word_ids(tokenizer_file), []
    for part in text_slices(texts):
        # Words are looked up once per slice.  Those with other white space inside are left to the tokenizer.
        words = pc.ascii_split_whitespace(pa.array([t or "" for t in texts[part]], pa.large_string()))
        coded = words.values.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids.learn(distinct)
        encoded = pa.array(map(ids.known.__getitem__, distinct), pa.large_binary()).take(coded.indices)
        # The ids of all words now stand one after another.
        _, starts, joined = encoded.buffers()
        ends = np.frombuffer(starts, np.int64)[words.offsets.to_numpy()].tolist()
        out += [joined[start:end].to_pybytes() for start, end in pairwise(ends)]
    return out


def tokenised_pieces(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Documents as token pieces of at most ``capacity``: doc_id, piece, start, length, ids."""

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        end = np.asarray([END_OF_DOCUMENT], "<u4").tobytes()
        slices = (batch.iloc[part] for batch in batches for part in text_slices(list(batch["text"]), 1_000_000))
        for some in slices:
            rows = []
            for doc_id, ids in zip(some["doc_id"], token_ids(list(some["text"]), tokenizer_file), strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, part))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"]).astype({"doc_id": "Int64"})

    share_library(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInPandas(pieces, "doc_id long, piece int, start long, length long, ids binary")


def _rounded_groups(counts: dict[int, int], smallest: int) -> dict[int, list[list[int]]]:
    """Large lengths in groups of about equal cardinality: longest length -> [[length, count], ...], longest first."""
    large = sorted((n for n in counts if n >= smallest), reverse=True)
    per_group = max(1, -(-sum(counts[n] for n in large) // GROUPS))
    groups: dict[int, list[list[int]]] = {}
    top, room = 0, 0
    for length in large:
        left = counts[length]
        while left:
            if not room:
                top, room = length, per_group
                groups.setdefault(top, [])
            take = min(left, room)
            groups[top].append([length, take])
            left, room = left - take, room - take
    return groups


def _best_configuration(left: dict[int, int], capacity: int) -> list[int]:
    """Sizes that start with the largest one left and fill a sequence as far as possible."""
    sizes = sorted((s for s, n in left.items() if n), reverse=True)
    first = sizes[0]
    reach: dict[int, tuple[int, ...]] = {first: (first,)}
    for size in sizes:
        for used, chosen in sorted(reach.items()):
            taken = chosen.count(size)
            while used + size <= capacity and taken < left[size]:
                used, chosen, taken = used + size, (*chosen, size), taken + 1
                if used in reach:
                    break
                reach[used] = chosen
    return list(reach[max(reach)])


def plan_runs(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Runs (length, first_rank, n, first_sequence, offset) that place every counted length once."""
    runs: list[tuple[int, int, int, int, int]] = []
    ranks: dict[int, int] = defaultdict(int)
    #: Room left -> runs of sequences (first, how many) with that room.
    rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)
    sequences = 0

    def place(length: int, n: int, first: int, offset: int) -> None:
        runs.append((length, ranks[length], n, first, offset))
        ranks[length] += n

    groups = _rounded_groups(counts, max(2, int(capacity * LARGE_SHARE)))
    left = {top: sum(n for _, n in parts) for top, parts in groups.items()}
    while any(left.values()):
        configuration = _best_configuration(left, capacity)
        times = min(left[s] // configuration.count(s) for s in set(configuration))
        open_runs = [(sequences, times, 0)]
        sequences += times
        for size in configuration:
            left[size] -= times
            next_runs = []
            for first, n, used in open_runs:
                while n:
                    length, there = groups[size][0]
                    take = min(n, there)
                    place(length, take, first, used)
                    next_runs.append((first, take, used + length))
                    first, n = first + take, n - take
                    if take == there:
                        groups[size].pop(0)
                    else:
                        groups[size][0][1] -= take
            open_runs = next_runs
        for first, n, used in open_runs:
            rooms[capacity - used].append((first, n))

    small = sorted((n for n in counts if n < max(2, int(capacity * LARGE_SHARE))), reverse=True)
    for length in small:
        n = counts[length]
        while n:
            room = min((r for r, there in rooms.items() if r >= length and there), default=None)
            if room is None:
                # Open as many sequences as this length needs; shorter ones fill what stays free.
                new = -(-n // (capacity // length))
                rooms[capacity].append((sequences, new))
                sequences += new
                continue
            first, there = rooms[room].pop()
            take = min(n, there)
            place(length, take, first, capacity - room)
            if there > take:
                rooms[room].append((first + take, there - take))
            rooms[room - length].append((first, take))
            n -= take
    return runs


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to pieces with the columns doc_id, piece and length.

    Sequences have no gaps and hold at most ``capacity`` tokens.  Equal pieces
    get places of their own.  ``pieces`` must give the same rows each time it is
    read.
    """
    spark = pieces.sparkSession
    cell = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(CELLS)).cast("int")
    cells = pieces.groupBy("length", cell.alias("cell")).count()
    cells = reliable_checkpoint(
        cells.withColumn("before", F.sum("count").over(Window.partitionBy("length").orderBy("cell")) - F.col("count"))
    )
    counts = {r.length: r.n for r in cells.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    runs = spark.createDataFrame(plan_runs(counts, capacity), "length long, first_rank long, n long, first_sequence long, offset long")
    ranked = (
        pieces.withColumn("cell", cell)
        .withColumn("in_cell", F.row_number().over(Window.partitionBy("length", "cell").orderBy("doc_id", "piece")) - 1)
        .join(F.broadcast(cells.select("length", "cell", "before")), ["length", "cell"])
        .withColumn("rank", F.col("before") + F.col("in_cell"))
    )
    # Both tables are bounded by the number of lengths, not by the documents.
    placed = ranked.join(F.broadcast(runs), "length").where("rank >= first_rank and rank < first_rank + n")
    return placed.select(*pieces.columns, (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where each piece of each document goes: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    A null or empty text is a document of one token, its end mark.  Only
    documents longer than a sequence are cut.  Null and repeated ids are kept,
    each row with places of its own; other columns are ignored.
    """
    pieces = tokenised_pieces(docs, tokenizer_file, id_col, text_col, capacity)
    pieces = reliable_checkpoint(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return pack_pieces(pieces, capacity)
