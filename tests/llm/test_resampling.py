"""Importance resampling against a plain pass over all words."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pandas as pd

from postlens.llm import resampling

DOCS = "doc_id long, text string, score int, rank int"


def runs(text, longest=1):
    words = [w for w in re.split(rb"[^0-9a-z\x80-\xff]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode())) if w]
    return words, [b" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain(docs, target, longest=1):
    """(doc_id, n_features, weight, score, rank) of each document (id, text)."""
    count = lambda texts: Counter(crc32(r) % 10_000 for t in texts for r in runs(t, longest)[1])
    own, other = count(t for _, t in docs), count(target)
    s_all, t_all = sum(own.values()) + 10_000, sum(other.values()) + 10_000
    gain = {b: math.floor(1000 * math.log((other[b] + 1) * s_all / ((own[b] + 1) * t_all))) for b in own}
    rows = []
    for i, text in docs:
        words, found = runs(text, longest)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[crc32(r) % 10_000] for r in found)
        rows.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, len(words)])
    fit = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(fit[: len(fit) * 10 // 100], 1):
        row[4] = rank
    return sorted(tuple(r[:5]) for r in rows)


def test_equals_a_plain_pass_over_the_table(spark, any_root):
    docs, target = (spark.read.parquet(f"{any_root}/{t}.parquet") for t in ("documents", "benchmark"))
    table = pd.read_parquet(f"{any_root}/documents.parquet")
    got = sorted(tuple(r) for r in resampling.resample(docs, target).collect())
    assert got == plain(list(zip(table.doc_id.tolist(), table.text, strict=True)), pd.read_parquet(f"{any_root}/benchmark.parquet").text)


def test_longer_runs_and_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "One two"), (4, "x" * 300_000), *((i, f"the Mill—of {i}, été {i} " * 12) for i in range(5, 30)), (4, "--- ?!")]
    table = spark.createDataFrame([(*r, 0, 0) for r in rows], DOCS)
    target = spark.createDataFrame([("the mill of 7",), (None,)], "text string")
    assert sorted(tuple(r) for r in resampling.resample(table, target, longest=3).collect()) == plain(rows, ["the mill of 7", None], 3)
    assert resampling.resample(spark.createDataFrame([], DOCS), target).count() == 0


def test_words_outside_the_dictionary_are_found_too():
    text = "A b  c été_x 12 b"
    for words in ([], [b"b"], [b"a", b"b", b"c", b"12", "été".encode(), b"x"]):
        crcs, lengths = resampling.Dictionary(words).scan(text)
        assert crcs.tolist() == [crc32(w) for w in runs(text)[0]]
        assert lengths.tolist() == [len(w) for w in runs(text)[0]]


def test_crcs_compose():
    parts = [(b"a" * i, b"word%d" % i * (i + 1)) for i in range(40)]
    first, second = (np.array([crc32(p[k]) for p in parts], np.uint32) for k in (0, 1))
    joined = resampling.composed(first, second, np.array([len(b) for _, b in parts]))
    assert joined.tolist() == [crc32(a + b) for a, b in parts]
