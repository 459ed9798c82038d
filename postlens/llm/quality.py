"""Quality rules: plain limits on word counts, then trees over document statistics.

The trees learn from labelled documents.  More symbols, repeated lines or
repeated wording can only lower a document's score, which the monotonic
constraints guarantee also for texts unlike any labelled one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm import trees
from postlens.llm.words import window_hashes, word_hashes

SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
LEAST_WORDS = 50
MOST_REPEATED = 50  # per cent of the words

#: Labelled documents that the trees are fitted on, chosen by a hash of the id.
TRAINING_ROWS = 20_000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_upper", "n_lines")
SHARES = ("symbols per word", "repeated lines", "words in repeated windows", "distinct words", "upper-case letters", "letters per word", "words")
MONOTONIC = [-1, -1, -1, 0, 0, 0, 0]


def repeated_words(hashes: np.ndarray) -> int:
    """How many words stand in a three-word window that the text has twice or more."""
    windows = window_hashes(hashes, 3)
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    hit = np.isin(windows, again)
    covered = np.zeros(len(hashes), bool)
    for place in range(3):
        covered[place : place + len(hit)] |= hit
    return int(covered.sum())


def counts(text: bytes) -> tuple[int, ...]:
    """The COUNTS of a UTF-8 text."""
    words = text.split()
    joined = b"".join(words)
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    continuation = np.count_nonzero((np.frombuffer(joined, np.uint8) & 0xC0) == 0x80)
    return (
        len(words),
        len(joined) - int(continuation),
        len(joined) - len(joined.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(word_hashes(words)),
        len(set(words)),
        len(joined) - len(joined.translate(None, UPPER)),
        len(lines),
    )


def shares(c: np.ndarray) -> np.ndarray:
    """The features of the trees, from rows of COUNTS."""
    n, chars, symbols, dup, repeat, distinct, upper, lines = np.asarray(c, float).reshape(-1, len(COUNTS)).T
    words, letters = np.maximum(n, 1), np.maximum(chars, 1)
    return np.stack([symbols / words, dup / np.maximum(lines, 1), repeat / words, distinct / words, upper / letters, chars / words, n], axis=1)


def text_counts(texts: pa.Array) -> pa.Array:
    return pa.array([counts(t or b"") for t in texts.cast(pa.binary()).to_pylist()], pa.list_(pa.int64()))


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> trees.Trees:
    """Trees fitted on up to ``rows`` documents that ``labels`` rates (quality 1: good).

    Labels without id or rating are ignored.  Without labelled documents, every
    document scores as good.
    """
    chosen = labels.select("doc_id", "quality").dropna().distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", F.arrow_udf(text_counts, "array<long>")("text").alias("counts")).toPandas()
    if sample.empty:
        return trees.fit(np.zeros((0, len(SHARES))), np.zeros(0), MONOTONIC)
    order = np.lexsort(np.array([*np.array(sample.counts.tolist()).T, sample.quality]))
    return trees.fit(shares(np.array(sample.counts.tolist()))[order], (sample.quality.to_numpy() > 0).astype(float)[order], MONOTONIC)


def judge(text: Column, model: trees.Trees) -> Column:
    """A struct of the COUNTS, ``base_failed``, ``score`` and ``kept``; a null text has no words."""
    kind = pa.struct([*((name, pa.int64()) for name in COUNTS), ("base_failed", pa.bool_()), ("score", pa.float64()), ("kept", pa.bool_())])

    def rate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            got = np.array([counts(t or b"") for t in texts.cast(pa.binary()).to_pylist()], np.int64).reshape(-1, len(COUNTS))
            failed = (got[:, 0] < LEAST_WORDS) | (100 * got[:, 4] > MOST_REPEATED * got[:, 0])
            score = model.score(shares(got))
            yield pa.StructArray.from_arrays([*map(pa.array, got.T), pa.array(failed), pa.array(score), pa.array(~failed & (score >= 0.5))], fields=list(kind))

    schema = ", ".join(f"{name} long" for name in COUNTS) + ", base_failed boolean, score double, kept boolean"
    return F.arrow_udf(rate, schema).asNondeterministic()(text)


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: its counts, whether it fails the plain limits, and whether it is kept.

    A null or empty text fails for having no words.  Repeated rows are judged
    each by itself.
    """
    model = fit(docs, labels)
    judged = docs.select("doc_id", judge(F.col("text"), model).alias("verdict"))
    return judged.select("doc_id", *(f"verdict.{name}" for name in COUNTS[:5]), "verdict.base_failed", "verdict.kept", "verdict.score")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the rules keep, with their columns as they are."""
    model = fit(docs, labels)
    return docs.where(judge(F.col("text"), model)["kept"])
