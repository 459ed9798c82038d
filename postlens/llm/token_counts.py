"""Token counts under a unigram model, without keeping the tokens.

A piece's best split maximises the sum of its tokens' log probabilities, found
by a forward pass over its bytes.  The score at a byte depends only on the
bytes before it, so the pieces of a batch go into a trie and each shared prefix
is scored once.  A piece ends at a node, and the node's number of tokens is
what its documents add up.

The rank file holds no frequencies.  They come from the tokens of all documents.
The ranks speak for tokens that are rare there: merged tokens are the more
frequent the lower their rank, while single bytes come first in any rank file.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.bpe import CHUNKS, SPLIT, Codec, read_ranks
from postlens.llm.storage import small_batches

#: Documents whose words are scored together, and words that a worker remembers.
GROUP = 500
REMEMBERED_WORDS = 400_000

#: What the ranks weigh against the documents, in tokens.
RANK_TOKENS = 200_000


def token_costs(ranks: dict[bytes, int], seen: dict[int, int]) -> dict[bytes, float]:
    """Negative log probability of each token, from its rank and its number in the documents."""
    merged = sorted(rank for token, rank in ranks.items() if len(token) > 1)
    place = {rank: i for i, rank in enumerate(merged, 2)}
    shares = {rank: 1 / place.get(rank, len(ranks)) for rank in ranks.values()}
    each = RANK_TOKENS / sum(shares.values())
    total = math.log(RANK_TOKENS + sum(seen.values()))
    return {token: total - math.log(shares[rank] * each + seen.get(rank, 0)) for token, rank in ranks.items()}


def token_frequencies(docs: DataFrame, ranks: dict[bytes, int]) -> dict[int, int]:
    """How often each token occurs in all documents, split by byte-pair merges.

    Words are counted first, so that each different one is split once.
    """
    codec = docs.sparkSession.sparkContext.broadcast(Codec(ranks))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(CHUNKS.findall(text or ""))
            if len(seen) > REMEMBERED_WORDS:
                yield counted(seen, pa.string())
                seen.clear()
        yield counted(seen, pa.string())

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(max(codec.value.ranks.values()) + 1, "int64")
        for batch in batches:
            found = [codec.value.encode_chunk(word) for word in batch.column(0).to_pylist()]
            times = np.repeat(batch.column(1).to_numpy(), np.array([len(ids) // 4 for ids in found], "int64"))
            np.add.at(seen, np.frombuffer(b"".join(found), "<u4"), times)
        yield counted({token: int(seen[token]) for token in np.flatnonzero(seen).tolist()}, pa.int64())

    words = docs.select("text").mapInArrow(count_words, "item string, n long").groupBy("item").agg(F.sum("n").alias("n"))
    return {r.item: r.n for r in words.mapInArrow(count_tokens, "item long, n long").groupBy("item").agg(F.sum("n").alias("n")).collect()}


def counted(seen: dict, kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(seen.keys(), kind), pa.array(seen.values(), pa.int64())], names=["item", "n"])


class UnigramCounter:
    """Numbers of tokens of texts, for tokens of known cost."""

    def __init__(self, costs: dict[bytes, float]):
        # Every ending of a token: a longer token can end here only if this one does.
        self.endings = dict.fromkeys((token[i:] for token in costs for i in range(1, len(token))), math.inf) | costs
        self.split = regex.compile(SPLIT)
        # Words seen lately, and those before them.
        self.memory: dict[str, int] = {}
        self.older: dict[str, int] = {}

    def piece_counts(self, pieces: set[str]) -> dict[str, int]:
        """The number of tokens of each piece.

        Sorted pieces are a walk through their trie, depth first: ``spent`` and
        ``tokens`` have the cost and the number of tokens at each node from the
        root down, and a new piece goes on from the node where it leaves the last one.
        """
        out, last, spent, tokens = {}, b"", [0.0], [0]
        cost_of, never = self.endings.get, math.inf
        for piece in sorted(pieces):  # the order of their bytes, too
            word, shared = piece.encode(), 0
            for a, b in zip(last, word, strict=False):
                if a != b:
                    break
                shared += 1
            del spent[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                least, fewest, start = never, 0, end - 1
                while start >= 0 and (cost := cost_of(word[start:end])) is not None:
                    if cost is not never:
                        cost += spent[start]
                        if cost < least or cost == least and tokens[start] < fewest:
                            least, fewest = cost, tokens[start]
                    start -= 1
                spent.append(least)
                tokens.append(fewest + 1)
            out[piece] = tokens[-1]
            last = word
        return out

    def count(self, texts: list[str | None]) -> list[int]:
        """The number of tokens of each text; none for a null."""
        words = [CHUNKS.findall(t or "") for t in texts]
        # The difference to a dict looks up the new words only; to its keys, it would go through all of them.
        new = set().union(*words).difference(self.memory)
        again = new.intersection(self.older)
        self.memory.update((w, self.older[w]) for w in again)
        new -= again
        if len(self.memory) + len(new) > REMEMBERED_WORDS // 2:
            # The words at hand stay; the rest is remembered until the next time.
            known = self.memory
            self.memory, self.older = {w: known[w] for w in set().union(*words).difference(new)}, known
        # Plain letters, with or without the space before them, are one piece.
        plain = [w for w in new if w.isascii() and w.removeprefix(" ").isalpha()]
        pieces = {w: self.split.findall(w) for w in new.difference(plain)}
        counts = self.piece_counts(set(plain).union(*pieces.values()))
        self.memory.update((w, counts[w]) for w in plain)
        self.memory.update((w, sum(map(counts.__getitem__, own))) for w, own in pieces.items())
        return [sum(map(self.memory.__getitem__, own)) for own in words]


def token_count(spark: SparkSession, text: Column, costs: dict[bytes, float]) -> Column:
    """The number of tokens of each text, for tokens of known cost."""
    known = spark.sparkContext.broadcast(costs)

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = UnigramCounter(known.value)
        for texts in batches:
            yield pa.array([n for i in range(0, len(texts), GROUP) for n in counter.count(texts[i : i + GROUP].to_pylist())], pa.int64())

    return F.arrow_udf(count, "long")(text)


def document_token_counts(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Per document: its number of tokens; 0 for a null or empty text.

    Repeated rows are counted each by itself.
    """
    small_batches(docs.sparkSession)
    ranks = read_ranks(path)
    costs = token_costs(ranks, token_frequencies(docs, ranks))
    return docs.select("doc_id", token_count(docs.sparkSession, F.col("text"), costs).alias("n_tokens"))
