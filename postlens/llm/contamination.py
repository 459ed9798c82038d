"""Benchmark items that leaked into training documents, exactly or edited.

Every three-word window of an item is a seed.  Wherever a document holds one,
Smith-Waterman alignment scores the passage around it against the item, so that
changed, missing or added words lower the score instead of hiding the copy.

Most seeds that documents share with an item by chance stand among other words.
A score cannot be higher than the share of the item's words that the passage
has, so these passages are passed over without an alignment, and no copy is lost.

Documents are read once and never shuffled; the items go to every executor, in
blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.words import window_hashes, word_hashes

SEED_WORDS = 3
#: Characters of benchmark text that are sent to the executors at a time.
BLOCK_CHARS = 32_000_000

MATCH, MISMATCH, GAP = 2, -1, -1
LEAST_SCORE = 0.5

#: Upper case to lower case, ASCII punctuation to spaces.
FOLD = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def fold(text: str | bytes | None) -> np.ndarray:
    """Hashes of the words of a text, without case and punctuation."""
    data = text.encode() if isinstance(text, str) else text or b""
    return word_hashes(data.translate(FOLD).split())


def align(item: np.ndarray, passage: np.ndarray) -> float:
    """Score of the best local alignment, as a share of a full copy's."""
    steps = GAP * np.arange(len(passage) + 1)
    row, best = np.zeros(len(passage) + 1), 0.0
    for word in item:
        new = np.zeros_like(row)
        new[1:] = np.maximum(row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP)
        # A gap in the item costs the same at each step, so a running maximum finds the best start.
        row = np.maximum(np.maximum.accumulate(np.maximum(new, 0) - steps) + steps, 0)
        best = max(best, row.max())
    return float(best) / (MATCH * len(item))


def may_leak(item: np.ndarray, passage: np.ndarray) -> bool:
    """Whether the passage has enough of the item's words for the least score, in any order."""
    return np.count_nonzero((item[:, None] == passage).any(axis=1)) >= LEAST_SCORE * len(item)


class Seeds:
    """Windows of items in sorted order, with the item and place that each comes from."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.items = items
        windows = [window_hashes(words, SEED_WORDS) for _, words in items]
        self.hash = np.concatenate([*windows, np.zeros(0, np.uint64)])
        self.item = np.repeat(np.arange(len(items)), [len(w) for w in windows])
        self.place = np.concatenate([*(np.arange(len(w)) for w in windows), np.zeros(0, np.int64)]).astype(np.int64)
        order = np.argsort(self.hash, kind="stable")
        self.hash, self.item, self.place = self.hash[order], self.item[order], self.place[order]
        self.top = np.zeros(1 << 20, bool)  # a quick test by the first 20 bits
        self.top[self.hash >> np.uint64(44)] = True

    def hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in a document, and the first seed with the hash found there."""
        windows = window_hashes(words, SEED_WORDS)
        at = np.flatnonzero(self.top[windows >> np.uint64(44)])
        seed = np.searchsorted(self.hash, windows[at])
        good = (seed < len(self.hash)) & (self.hash[np.minimum(seed, len(self.hash) - 1)] == windows[at]) if len(self.hash) else np.zeros(0, bool)
        return at[good], seed[good]

    def slack(self, item: int) -> int:
        """Words by which a copy may be shifted against its item within one passage."""
        return max(8, len(self.items[item][1]) // 2)

    def leaks(self, words: np.ndarray) -> Iterator[tuple[int, float]]:
        """Items that the document has a copy of, with their scores."""
        at, seed = self.hits(words)
        passages: dict[int, set[int]] = {}
        last = np.searchsorted(self.hash, self.hash[seed], side="right")
        for place, first, end in zip(at.tolist(), seed.tolist(), last.tolist(), strict=True):
            for s in range(first, end):  # a window can stand in several items
                item = int(self.item[s])
                passages.setdefault(item, set()).add((place - int(self.place[s])) // self.slack(item))
        for item, starts in passages.items():
            (name, own), slack = self.items[item], self.slack(item)
            passed = (words[max(0, (start - 1) * slack) : (start + 2) * slack + len(own)] for start in starts)
            score = max((align(own, passage) for passage in passed if may_leak(own, passage)), default=0.0)
            if score >= LEAST_SCORE:
                yield name, score


def leak_columns(docs: DataFrame, benchmark: DataFrame) -> list[Column]:
    """For each block of the benchmark, an array of the items (item_id, score) that a text has copies of."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").dropna().distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    columns = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        seeds = Seeds([(r.item_id, words) for r in own if len(words := fold(r.text)) >= SEED_WORDS])
        columns.append(_search(docs, seeds))
    return columns


def _search(docs: DataFrame, seeds: Seeds) -> Column:
    every = docs.sparkSession.sparkContext.broadcast(seeds)
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64())]))

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = (every.value.leaks(fold(text)) for text in texts.cast(pa.binary()).to_pylist())
            yield pa.array([[{"item_id": item, "score": score} for item, score in own] for own in found], kind)

    return F.arrow_udf(search, "array<struct<item_id: long, score: double>>").asNondeterministic()("text")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for each document and benchmark item that it holds a copy of: doc_id, item_id, score.

    The score is 1 for an exact copy.  Case and punctuation do not count.  Items
    that are null or have fewer than three words name no passage.  Rows that
    repeat a doc_id or an item_id count once, with the highest score.
    """
    found = docs.select("doc_id", F.concat(*leak_columns(docs, benchmark)).alias("leaks")).select("doc_id", F.explode("leaks").alias("leak"))
    return found.groupBy("doc_id", "leak.item_id").agg(F.max("leak.score").alias("score"))


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no copy of a benchmark item."""
    return docs.where(F.size(F.concat(*leak_columns(docs, benchmark))) == 0)
