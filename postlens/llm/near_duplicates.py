"""Near-duplicate documents by SetSketch registers.

A document is the set of its shingles, which are windows of a few words; the
caller says how many.  Its sketch has one register
for each of many hash functions: the smallest hash over the set, on a scale of
small exponential steps and cut off at both ends.  Sketches of parts merge by
taking the higher register, and registers of two sets agree about as often as
the sets' shingles do.

Documents with equal sets are one class from the start.  Classes that agree on
a band of registers are candidates; the likelihood of their registers estimates
how alike they are, and the full sets of the likely ones decide.

In a large group of near copies the pairs would grow with its square.  So each
class is first linked to the most similar of its bands' centres.  Only classes
that this leaves apart from their band are then compared with all others there,
which finds every link that joins two components.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.storage import small_batches
from postlens.llm.words import PLACES, window_hashes, word_hashes
from postlens.operators.graphs import components
from postlens.session import written, written_and_seen

#: Two sets at the limit miss all bands once in eight million times.
BANDS, BAND_SIZE = 40, 5
REGISTERS = BANDS * BAND_SIZE
FACTORS = np.random.default_rng(20).integers(0, 2**31, REGISTERS, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
BAND_FACTORS = np.random.default_rng(5).integers(0, 2**63, BAND_SIZE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
STEP, RATE, TOP = np.log(1.001), 20.0, 65_535

SHINGLE_WORDS = 2
LEAST_SHARED = 80  # per cent of the union
#: Pairs estimated under this are not compared in full: five standard deviations below the limit.
LEAST_LIKELY = 0.66
CENTRE_ROUNDS = 1
#: Ids that are sent to every executor at most (16 MB).
BROADCAST_IDS = 2_000_000
#: Characters of text that are compared with all others at a time.
BLOCK_CHARS = 16_000_000
CHUNK = 4096


def shingles(text: bytes | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of the distinct shingles of ``width`` words in order; of the whole text if it has fewer words."""
    words = word_hashes((text or b"").lower().split())
    return np.unique(window_hashes(words, min(width, len(words)))) if len(words) else words


def registers(found: np.ndarray) -> np.ndarray:
    """The sketch of a set that is not empty."""
    mixed = ((found ^ (found >> np.uint64(29))) * PLACES[2] >> np.uint64(32)).astype(np.uint32)
    least = np.full(REGISTERS, 2**32 - 1, np.uint32)
    for i in range(0, len(mixed), CHUNK):
        np.minimum(least, (mixed[i : i + CHUNK] * FACTORS).min(axis=1), out=least)
    waiting = -np.log1p(-(least + 0.5) / 2**32) / RATE
    return np.clip(np.floor(1 - np.log(waiting) / STEP), 0, TOP).astype("<u2")


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of the union of two sketched sets."""
    return np.maximum(a, b)


def similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of pairs of sketches (rows), given the sizes of the sets."""
    higher, lower = (a > b).sum(axis=1), (a < b).sum(axis=1)
    equal = a.shape[1] - higher - lower
    share_a, share_b = size_a / (size_a + size_b), size_b / (size_a + size_b)
    passes = lambda x: -np.log1p(-np.clip(x, 0, 1) * (1 - np.exp(-STEP))) / STEP

    def likelihood(j: np.ndarray) -> np.ndarray:
        up, down = passes(share_a - share_b * j), passes(share_b - share_a * j)
        return higher * np.log(up + 1e-12) + lower * np.log(down + 1e-12) + equal * np.log(np.maximum(1 - up - down, 1e-12))

    low, high = np.zeros(len(a)), np.minimum(share_a / share_b, share_b / share_a)
    for _ in range(30):
        third = (high - low) / 3
        left = likelihood(low + third) < likelihood(high - third)
        low, high = np.where(left, low + third, low), np.where(left, high, high - third)
    return (low + high) / 2


def sketched(texts: pa.Array, width: int) -> pa.Array:
    sets = [shingles(t, width) for t in texts.cast(pa.binary()).to_pylist()]
    return pa.StructArray.from_arrays(
        [
            pa.array([len(s) for s in sets], pa.int32()),
            pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
            pa.array([registers(s).tobytes() if len(s) else None for s in sets], pa.binary()),
        ],
        names=["size", "code", "sketch"],
    )


def estimated(sketch_a: pa.Array, sketch_b: pa.Array, size_a: pa.Array, size_b: pa.Array) -> pa.Array:
    if not len(sketch_a):
        return pa.array([], pa.float64())
    rows = [np.frombuffer(b"".join(s.to_pylist()), "<u2").reshape(-1, REGISTERS) for s in (sketch_a, sketch_b)]
    return pa.array(similarity(*rows, size_a.to_numpy(zero_copy_only=False).astype(float), size_b.to_numpy(zero_copy_only=False).astype(float)))


def share_enough(a: np.ndarray, b: np.ndarray) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= LEAST_SHARED * (len(a) + len(b) - both)


def alike(texts_a: pa.Array, texts_b: pa.Array, width: int) -> pa.Array:
    """Whether the full sets of two texts share enough of their union."""
    pairs = zip(texts_a.cast(pa.binary()).to_pylist(), texts_b.cast(pa.binary()).to_pylist(), strict=True)
    return pa.array([share_enough(shingles(a, width), shingles(b, width)) for a, b in pairs], pa.bool_())


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id and whether it is the one to keep.

    The component is the smallest doc_id that links can reach; links join texts
    that share 80 % of their shingles of ``width`` words.  A null or blank text has none and stays
    by itself.  Rows that repeat a doc_id are one document with several texts.
    """

    def sketch(texts: pa.Array) -> pa.Array:
        return sketched(texts, width)

    small_batches(docs.sparkSession)
    each = written(docs.select("doc_id", F.arrow_udf(sketch, "size int, code binary, sketch binary").asNondeterministic()("text").alias("s")).select("doc_id", "s.size", "s.code", "s.sketch"), "sketches")
    classes = each.where("size > 0 and doc_id is not null").groupBy("code").agg(F.min("doc_id").alias("id"), F.first("size").alias("size"), F.first("sketch").alias("sketch"))
    classes = written(classes, "classes")
    found = link_classes(classes, docs.select("doc_id", "text"), width)
    same = each.where("size > 0 and doc_id is not null").select("doc_id", "code").join(classes.select("code", "id"), "code")
    ids = same.join(found, same["id"] == found["node"], "left").select("doc_id", F.coalesce("component", "id").alias("component_id"))
    ids = ids.groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    return each.select("doc_id", F.col("size").cast("long").alias("n_shingles")).join(ids, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def link_classes(classes: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Components (node, component) of the classes that are linked to another."""
    band = lambda i: F.xxhash64(i, F.substring("sketch", i * (2 * BAND_SIZE) + 1, F.lit(2 * BAND_SIZE)))
    bands = classes.select("id", F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), band)).alias("band"))
    shared = bands.groupBy("band").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("band")
    members = written(bands.join(shared, "band"), "bands")
    # Only classes that share a band are looked at again.
    ids = members.select("id").distinct()
    near = written(texts.join(_sendable(ids.withColumnRenamed("id", "doc_id")), "doc_id").withColumnRenamed("doc_id", "id").join(classes, "id"), "near")

    links = found = None
    for turn in range(CENTRE_ROUNDS):
        placed = _placed(members, found)
        centres = placed.groupBy("band").agg(F.min_by(F.struct("id", "component"), F.xxhash64("id", F.lit(turn))).alias("centre"))
        pairs = placed.join(centres, "band").where("component != centre.component").select("id", F.col("centre.id").alias("other")).distinct()
        likely = _likely(pairs, near).groupBy("id").agg(F.max_by("other", F.struct("chance", "other")).alias("other"))
        new = written(_confirmed(likely, near, width), "links")
        links = new if links is None else links.unionByName(new)
        found = components(links)

    # Whatever is not in the largest component of its band is compared with all others there.
    placed = _placed(members, found)
    counted = placed.groupBy("band", "component").count()
    largest = counted.groupBy("band").agg(F.max_by("component", F.struct("count", "component")).alias("largest"))
    apart = placed.join(largest, "band").where("component != largest").select("id").distinct()
    of = found.withColumnRenamed("node", "id")
    near = near.join(of, "id", "left").withColumn("component", F.coalesce("component", "id"))
    more, (count,) = written_and_seen(_compared(near.join(apart, "id", "left_semi"), near, width), "joined", F.count(F.lit(1)))
    if not count:
        return found
    joined = components(more)
    to = joined.select(F.col("node").alias("component"), F.col("component").alias("joined"))
    return found.join(to, "component", "left").select("node", F.coalesce("joined", "component").alias("component")).unionByName(joined)


def _compared(queries: DataFrame, near: DataFrame, width: int) -> DataFrame:
    """Pairs (a, b) of components that a link joins between ``queries`` and any row of ``near``.

    The queries go to every executor in blocks of bounded size, so that only
    links become rows, and not the pairs that were compared.
    """
    queries, (chars,) = written_and_seen(queries, "queries", F.sum(F.length("text")))
    blocks = 1 + (chars or 0) // BLOCK_CHARS
    links = None
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).select("component", "sketch", "text").toArrow()
        own = near.sparkSession.sparkContext.broadcast(Queries(rows, width))

        def match(batches: Iterator[pa.RecordBatch], own=own) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [link for row in zip(*(c.to_pylist() for c in batch.columns), strict=True) for link in own.value.links(*row)]
                yield pa.RecordBatch.from_arrays([pa.array([link[i] for link in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

        new = near.select("component", "sketch", F.encode("text", "utf-8")).mapInArrow(match, "a long, b long")
        links = new if links is None else links.unionByName(new)
    return links


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """A number for each band of each sketch (rows)."""
    bands = sketches.reshape(-1, BANDS, BAND_SIZE).astype(np.uint64)
    return (bands * BAND_FACTORS).sum(axis=2) + np.arange(BANDS, dtype=np.uint64) * PLACES[2]


class Queries:
    """Documents that others are compared with, found by the bands of their sketches."""

    def __init__(self, rows: pa.Table, width: int):
        self.width = width
        self.components = rows["component"].to_numpy().astype(np.int64)
        self.sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), "<u2").reshape(-1, REGISTERS)
        self.sets = [shingles(text, width) for text in rows["text"].cast(pa.binary()).to_pylist()]
        self.sizes = np.array([len(s) for s in self.sets], float)
        keys = band_keys(self.sketches).ravel()
        order = np.argsort(keys)
        self.keys, self.rows = keys[order], (order // BANDS).astype(np.int32)

    def links(self, component: int, sketch: bytes, text: bytes) -> Iterator[tuple[int, int]]:
        """The other components that a document is linked to, each with its own."""
        own_keys = band_keys(np.frombuffer(sketch, "<u2"))[0]
        first, last = np.searchsorted(self.keys, own_keys), np.searchsorted(self.keys, own_keys, side="right")
        at = np.unique(np.concatenate([self.rows[i:j] for i, j in zip(first, last, strict=True)]))
        at = at[self.components[at] != component]
        if not len(at):
            return
        own = shingles(text, self.width)
        same = np.broadcast_to(np.frombuffer(sketch, "<u2"), (len(at), REGISTERS))
        chance = similarity(same, self.sketches[at], np.full(len(at), float(len(own))), self.sizes[at])
        joined = set()
        for i in at[np.argsort(-chance)][: np.count_nonzero(chance >= LEAST_LIKELY)]:
            if self.components[i] not in joined and share_enough(own, self.sets[i]):
                joined.add(self.components[i])
                yield component, int(self.components[i])


def _sendable(ids: DataFrame) -> DataFrame:
    """Ids to join with: sent to every executor if they are few, else shuffled."""
    ids, (count,) = written_and_seen(ids, "ids", F.count(F.lit(1)))
    return F.broadcast(ids) if count <= BROADCAST_IDS else ids


def _placed(members: DataFrame, found: DataFrame | None) -> DataFrame:
    """Members of bands with the component that each is in so far."""
    if found is None:
        return members.withColumn("component", F.col("id"))
    return members.join(found, members["id"] == found["node"], "left").select("band", "id", F.coalesce("component", "id").alias("component"))


def _likely(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs whose estimated similarity may reach the limit."""
    side = lambda name, key: sketches.select(F.col("id").alias(key), F.col("size").alias(f"size_{name}"), F.col("sketch").alias(f"sketch_{name}"))
    close = F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * LEAST_SHARED
    both = pairs.join(side("a", "id"), "id").join(side("b", "other"), "other").where(close)
    chance = F.arrow_udf(estimated, "double").asNondeterministic()("sketch_a", "sketch_b", "size_a", "size_b")
    return both.select("id", "other", chance.alias("chance")).where(F.col("chance") >= LEAST_LIKELY)


def _confirmed(pairs: DataFrame, near: DataFrame, width: int) -> DataFrame:
    """Links (a, b): the pairs whose full sets share enough."""
    pairs = written(pairs, "pairs")
    side = lambda key, name: near.select(F.col("id").alias(key), F.col("text").alias(name)).join(_sendable(pairs.select(key).distinct()), key)
    both = pairs.join(side("id", "text_a"), "id").join(side("other", "text_b"), "other")

    def confirm(texts_a: pa.Array, texts_b: pa.Array) -> pa.Array:
        return alike(texts_a, texts_b, width)

    return both.where(F.arrow_udf(confirm, "boolean")("text_a", "text_b")).select(F.col("id").alias("a"), F.col("other").alias("b")).distinct()


def keep_one(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """The documents that stand for their group of near copies; of a doc_id's rows, all stay."""
    gone = near_duplicates(docs, width).where("not kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)
