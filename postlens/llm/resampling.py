"""Drawing the documents that are most like a target set (importance resampling).

Documents and target texts are compared by their word runs, hashed into buckets
(Xie et al. 2023).  A document's weight is the sum of the gains of its buckets:
how much likelier each is in the target than in the documents.  With Gumbel noise
added, the highest scores are a draw without replacement by weight.

A dictionary of frequent words is an Aho-Corasick automaton whose entries carry
the CRC and length of their word.  One scan of a text gives these for its words in
order, and words outside the dictionary are hashed by themselves.  The CRC of a
run of words follows from those of its words, so that no run is ever spelt out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.storage import small_batches
from postlens.session import written

BUCKETS = 10_000
LEAST_WORDS = 20
DRAWN = 10  # per cent
SEED = 2024

#: Lower case for A-Z, and a space for each ASCII character that is no letter or digit.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
#: Frequent words for the dictionary, from the target and this many documents.  Results do not depend on them.
DICTIONARY_WORDS, DICTIONARY_DOCS = 30_000, 2_000


def _shifts() -> np.ndarray:
    """Tables that turn the CRC of a text into that of the text and 2^k zero bytes, before the last step."""
    single = np.array([crc32(bytes([b])) ^ crc32(b"\0") for b in range(256)], np.uint32)
    tables = np.zeros((32, 4, 256), np.uint32)
    values = np.arange(256, dtype=np.uint32)
    for place in range(4):
        crc = values << np.uint32(8 * place)
        tables[0, place] = single[crc & 255] ^ crc >> np.uint32(8)
    for k in range(1, 32):
        tables[k] = _through(tables[k - 1], tables[k - 1])
    return tables


def _through(table: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    return table[0][crcs & 255] ^ table[1][crcs >> 8 & 255] ^ table[2][crcs >> 16 & 255] ^ table[3][crcs >> 24]


SHIFTS = _shifts()


def composed(first: np.ndarray, second: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRCs of joined texts, from those of the two halves and the lengths of the second."""
    for k in range(int(lengths.max(initial=0)).bit_length()):
        first = np.where(lengths >> k & 1, _through(SHIFTS[k], first), first)
    return first ^ second


class Dictionary:
    """Words of texts as CRCs and lengths, by one scan of an automaton."""

    def __init__(self, words: list[bytes]):
        self.words = words
        self.automaton = ahocorasick.Automaton()
        for word in words:
            self.automaton.add_word(f" {word.decode('latin-1')} ", (crc32(word), len(word)))
        if words:
            self.automaton.make_automaton()

    def __reduce__(self) -> tuple:
        return Dictionary, (self.words,)

    def scan(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """CRC and length of each word of a text, in order.

        Entries stand between spaces, so only whole words match; what lies
        between two matches are words that the dictionary does not have.
        """
        plain = b" %s " % text.encode().translate(PLAIN)
        crcs, lengths, at = [], [], 0
        for end, (crc, length) in self.automaton.iter(plain.decode("latin-1")) if self.words else ():
            if end - length > at + 1:
                for word in plain[at : end - length].split():
                    crcs.append(crc32(word))
                    lengths.append(len(word))
            crcs.append(crc)
            lengths.append(length)
            at = end
        for word in plain[at:].split():
            crcs.append(crc32(word))
            lengths.append(len(word))
        return np.array(crcs, np.uint32), np.array(lengths, np.int64)

    def buckets(self, text: str | None, longest: int) -> tuple[int, np.ndarray]:
        """Number of words, and the buckets of all runs of 1 to ``longest`` words; null has none."""
        words, lengths = self.scan(text or "")
        runs, found = words, [words]
        for size in range(2, longest + 1):
            spaced = composed(runs[:-1], np.full(max(0, len(runs) - 1), crc32(b" "), np.uint32), np.ones(max(0, len(runs) - 1), np.int64))
            runs = composed(spaced, words[size - 1 :], lengths[size - 1 :])
            found.append(runs)
        return len(words), np.concatenate(found) % BUCKETS


def frequent_words(docs: DataFrame, target: DataFrame) -> Dictionary:
    """A dictionary of the most frequent words of the target and of a bounded number of documents."""
    some = docs.select("text").where("text is not null").limit(DICTIONARY_DOCS).unionByName(target.select("text"))
    words = some.select(F.explode(F.split(F.lower("text"), "[^0-9a-z\\x{80}-\\x{10FFFF}]+")).alias("word")).where("length(word) between 1 and 32")
    top = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS)
    return Dictionary([r.word.encode() for r in top.collect()])


def bucket_counts(texts: DataFrame, dictionary: Broadcast, longest: int) -> np.ndarray:
    """Number of features in each bucket over all texts; each task sends one row per bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                total += np.bincount(dictionary.value.buckets(text, longest)[1], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], names=["bucket", "n"])

    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(BUCKETS, np.int64)
    for r in rows:
        out[r.bucket] = r.n
    return out


def gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much likelier each bucket is in the target, with one added to each count."""
    all_own, all_target = int(own.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    logs = (math.log((t + 1) * all_own / ((s + 1) * all_target)) for s, t in zip(own.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * x) for x in logs], np.int64)


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, the same for a document in every run; a null id counts as an empty string."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 2**32)))


def resample(docs: DataFrame, target: DataFrame, longest: int = 1, drawn: int = DRAWN, seed: int = SEED) -> DataFrame:
    """Per document: doc_id, n_features, weight, score, and its rank if it is drawn.

    Features are runs of 1 to ``longest`` words.  Of the documents with at least
    LEAST_WORDS words, ``drawn`` per cent with the highest scores are drawn, the
    smaller id first among equals.  A null or blank text has no features and weighs
    nothing.  Repeated rows count and are ranked each by itself.
    """
    small_batches(docs.sparkSession)
    dictionary = docs.sparkSession.sparkContext.broadcast(frequent_words(docs, target))
    gain = gains(bucket_counts(docs, dictionary, longest), bucket_counts(target, dictionary, longest))

    def weigh(texts: pa.Array) -> pa.Array:
        rows = [dictionary.value.buckets(t, longest) for t in texts.to_pylist()]
        columns = [[n for n, _ in rows], [len(b) for _, b in rows], [int(gain[b].sum()) for _, b in rows]]
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["n_words", "n_features", "weight"])

    weighed = docs.select("doc_id", F.arrow_udf(weigh, "n_words long, n_features long, weight long").asNondeterministic()("text").alias("own"))
    scored = written(weighed.select("doc_id", "own.*", (F.col("own.weight") + noise(F.col("doc_id"), seed)).alias("score")), "scores")
    return ranked(scored, drawn)


def ranked(scored: DataFrame, drawn: int) -> DataFrame:
    """The scored documents with the rank of those that are drawn.

    All rows are sorted over all tasks; a row's rank is its place in its own task
    and the number of rows in those before, so that no task sees them all.
    """
    fit = F.col("n_words") >= LEAST_WORDS
    order = [fit.desc(), F.col("score").desc(), F.col("doc_id").asc()]
    placed = scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    placed = written(placed, "ranks")
    task, within = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    sizes = sorted(placed.groupBy(task.alias("task")).agg(F.count(F.lit(1)).alias("n"), F.count_if(fit).alias("fit")).collect())
    before, first = 0, []
    for r in sizes:
        first.append((r.task, before))
        before += r.n
    take = sum(r.fit for r in sizes) * drawn // 100
    starts = scored.sparkSession.createDataFrame(first, "task int, before long")
    rank = F.col("before") + within + 1
    # One row for each task of the sort.
    joined = placed.withColumn("task", task.cast("int")).join(F.broadcast(starts), "task")
    return joined.select("doc_id", "n_features", "weight", "score", F.when(rank <= take, rank).alias("rank"))
