"""How filters interact: what each one removes, by itself and after others.

A document is described by the set of filters that it fails, so the counts of
these sets say everything about any order in which the filters may run.  The
documents that a set of filters removes together are the worth of that coalition
in a game.  Its potential (Hart and Mas-Colell 1989) is found from smaller
coalitions to larger ones, and a filter's Shapley value is the potential of all
filters less that of the others.  The difference between two coalitions is what
one step of an order removes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.storage import small_batches
from postlens.session import written

FILTERS = "ABCDE"
COALITIONS = 1 << len(FILTERS)
#: Fails when the text is that of a document with a smaller id; the others look at the text alone.
REPEATED = FILTERS.index("E")

LEAST_WORDS = 200
LEAST_DISTINCT = 50  # per cent of the words
MOST_CAPITALS = 2  # per cent of the characters
SIGNS = re.compile(r"[#$%&*|]")
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
REPORT = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS)


def text_failures(text: str) -> int:
    """The filters that a text fails by itself, as bits: few words, few distinct words, capitals, signs."""
    data = text.encode()
    words = data.split()
    fails = (
        len(words) < LEAST_WORDS,
        100 * len(set(words)) < LEAST_DISTINCT * len(words),
        100 * (len(data) - len(data.translate(None, CAPITALS))) > MOST_CAPITALS * len(text),
        SIGNS.search(text) is not None,
    )
    return sum(failed << i for i, failed in enumerate(fails))


def described(texts: pa.Array) -> pa.Array:
    """Failed filters and a digest for each text; null counts as empty."""
    own = [t or "" for t in texts.to_pylist()]
    digests = pa.array([sha256(t.encode()).digest() for t in own], pa.binary())
    return pa.StructArray.from_arrays([pa.array([text_failures(t) for t in own], pa.int32()), digests], names=["fails", "digest"])


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part and set of failed filters: documents, good ones and toxic ones.

    The part is the document's source, or an empty string.  A text's first
    document is looked up by digest and id together, so that copies by the
    million are still dealt to all tasks.  A repeated row counts again but is no
    copy of itself; a row without an id is one if the text has an id elsewhere.
    Repeated labels count as one that has all their marks.
    """
    small_batches(docs.sparkSession)
    marks = labels.groupBy("doc_id").agg(*(F.max(F.coalesce(F.col(c) == 1, F.lit(False))).alias(m) for c, m in (("quality", "good"), ("toxic", "bad"))))
    facts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.arrow_udf(described, "fails int, digest binary").asNondeterministic()("text").alias("own"))
    facts = written(facts.select("doc_id", "part", "own.fails", "own.digest").join(marks, "doc_id", "left"), "failures")
    first = facts.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    first = first.withColumnRenamed("digest", "of").withColumnRenamed("doc_id", "first_id")
    placed = facts.join(first, (F.col("digest") == F.col("of")) & F.col("doc_id").eqNullSafe(F.col("first_id")), "left")
    fails = F.col("fails") + F.when(F.col("first"), 0).otherwise(1 << REPEATED)
    return placed.groupBy("part", fails.alias("fails")).agg(F.count(F.lit(1)).alias("docs"), *(F.count_if(m).alias(m) for m in ("good", "bad")))


def removed_by(counts: np.ndarray) -> np.ndarray:
    """Documents that each coalition removes, from the numbers that fail exactly each set of filters."""
    sets = np.arange(len(counts))
    return ((sets[:, None] & sets) != 0) @ counts


def potentials(worth: np.ndarray, players: int) -> list[int]:
    """Potential of each coalition, times ``players!`` so that it is a whole number."""
    scale, out = factorial(players), [0] * len(worth)
    for coalition in range(1, len(worth)):
        members = [i for i in range(players) if coalition >> i & 1]
        out[coalition] = (scale * int(worth[coalition]) + sum(out[coalition ^ 1 << i] for i in members)) // len(members)
    return out


def report(docs: np.ndarray, good: np.ndarray, bad: np.ndarray) -> Iterator[tuple]:
    """A row for each order of the filters and step: the order, the step and COUNTS."""
    gone, gone_good, gone_bad = removed_by(docs), removed_by(good), removed_by(bad)
    potential, total, everyone = potentials(gone, len(FILTERS)), int(docs.sum()), COALITIONS - 1
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, own in enumerate(order, 1):
            after = before | 1 << own
            removed = int(gone[after] - gone[before])
            yield (
                "".join(FILTERS[i] for i in order),
                step,
                total - int(gone[after]),
                removed,
                int(gone[1 << own]) - removed,
                int(docs[1 << own]),
                int(gone_good[after] - gone_good[before]),
                int(gone_bad[after] - gone_bad[before]),
                potential[everyone] - potential[everyone ^ 1 << own],
            )
            before = after


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part, order of the filters and step: what is kept and removed there, and what that costs.

    ``redundant`` fail the step's filter but were removed before, and
    ``unique_fails`` fail no other.  ``shapley`` is what the filter removes summed
    over all orders.  An empty table has no parts and so no rows.
    """
    counts = failure_counts(docs, labels)
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("fails", "docs", "good", "bad")).alias("sets"))

    def reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, sets in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                table = np.zeros((3, COALITIONS), np.int64)
                for s in sets:
                    table[:, s["fails"]] = s["docs"], s["good"], s["bad"]
                columns = list(zip(*report(*table), strict=True))
                types = [pa.string(), pa.int32()] + [pa.int64()] * len(COUNTS)
                arrays = [pa.array([part] * len(columns[0]), pa.string())] + [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=["part", "filter_order", "step", *COUNTS])

    return parts.mapInArrow(reported, REPORT)
