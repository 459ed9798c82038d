"""Byte-level BPE: text to token ids and back.

Every piece of text that the split pattern finds is encoded by itself, in two
tiers.  A minimal perfect hash over the vocabulary answers pieces that are
tokens as they stand.  Any other piece starts as single bytes linked in a
list, and a heap names the adjacent pair to merge next, lowest rank first, so
that a piece of n bytes takes O(n log n) steps however long it is.

Ids are kept packed, as little-endian unsigned 32-bit integers in a binary
column: a quarter of the size of an array of longs, and ready to be written as
training data.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from postlens.llm.storage import small_batches

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Words with the space before them, and white space.  No match of SPLIT crosses
#: their bounds, so a chunk has the same ids wherever it stands.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNKS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")

#: Chunks and pieces whose ids a process surely remembers; it keeps up to twice as many (about 80 MB).
REMEMBERED = 160_000
LONGEST_REMEMBERED = 64


class Recent(dict):
    """Remembers what a function gave for the strings asked for last.

    When it is full, its entries become the older half, from which those that
    are asked for again come back.
    """

    def __init__(self, function: Callable[[str], bytes]):
        super().__init__()
        self.function = function
        self.older: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        value = self.older.get(key)
        if value is None:
            value = self.function(key)
        if len(key) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


class PerfectHash:
    """Minimal perfect hash: each of n keys has its own slot below n.

    Keys are dealt to buckets.  A bucket holds the shift that sends its keys to
    free slots (largest buckets are placed first), or, for a single key, the
    slot itself as a negative number.
    """

    def __init__(self, keys: list[bytes]):
        n = self.size = len(keys)
        self.shifts = [0] * n
        self.slots: list[int] = [-1] * n
        self.keys = keys
        buckets: dict[int, list[int]] = {}
        hashes = [xxh3_64_intdigest(k) for k in keys]
        for i, h in enumerate(hashes):
            buckets.setdefault(h % n, []).append(i)
        order = sorted(buckets.items(), key=lambda item: -len(item[1]))
        single = next((i for i, (_, own) in enumerate(order) if len(own) == 1), len(order))
        for bucket, own in order[:single]:
            shift = 1
            while True:
                at = {self._slot(hashes[i], shift) for i in own}
                if len(at) == len(own) and all(self.slots[s] < 0 for s in at):
                    break
                shift += 1
            self.shifts[bucket] = shift
            for i in own:
                self.slots[self._slot(hashes[i], shift)] = i
        free = (s for s, i in enumerate(self.slots) if i < 0)
        for (bucket, (i,)), slot in zip(order[single:], list(free), strict=False):
            self.shifts[bucket] = -slot - 1
            self.slots[slot] = i

    def _slot(self, h: int, shift: int) -> int:
        return ((h >> 20) * shift ^ h >> 41) % self.size

    def find(self, key: bytes) -> int:
        """The key's place in the list, or -1."""
        h = xxh3_64_intdigest(key)
        shift = self.shifts[h % self.size]
        i = self.slots[-shift - 1 if shift < 0 else self._slot(h, shift)]
        return i if self.keys[i] == key else -1


class Codec:
    """The vocabulary of a rank file, for encoding and decoding."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.hash = PerfectHash(list(ranks))
        self._prepare()

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "hash": self.hash}

    def __setstate__(self, state: dict) -> None:
        self.__dict__ |= state
        self._prepare()

    def _prepare(self) -> None:
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.packed = [rank.to_bytes(4, "little") for rank in self.ranks.values()]
        self.known = Recent(self.encode_chunk)
        self.split = regex.compile(SPLIT)

    def encode_piece(self, piece: bytes) -> bytes:
        """Packed ids of one piece of text."""
        i = self.hash.find(piece)
        return self.packed[i] if i >= 0 else self.merge(piece)

    def merge(self, piece: bytes) -> bytes:
        """Merge linked bytes, the pair of lowest rank first, the leftmost of equals."""
        rank_of, n = self.ranks.get, len(piece)
        after = list(range(1, n + 2))  # where the part that starts here ends; 0: merged into the one before
        before = list(range(-1, n))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank_of(piece[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, left, end = heapq.heappop(heap)
            middle = after[left]
            if not middle or middle >= end or after[middle] != end:
                continue  # one of the two parts has been merged meanwhile
            after[middle], after[left] = 0, end
            if end < n:
                before[end] = left
                if (r := rank_of(piece[left : after[end]])) is not None:
                    heapq.heappush(heap, (r, left, after[end]))
            if left and (r := rank_of(piece[(first := before[left]) : end])) is not None:
                heapq.heappush(heap, (r, first, end))
        ids, at = [], 0
        while at < n:
            ids.append(rank_of(piece[at : after[at]]))
            at = after[at]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode_chunk(self, chunk: str) -> bytes:
        """Packed ids of a chunk, which is one piece (letters with or without a space before them) or several."""
        if chunk.isalpha() or chunk[0] == " " and chunk[1:].isalpha():
            return self.encode_piece(chunk.encode())
        pieces = self.split.findall(chunk)
        return self.encode_piece(chunk.encode()) if len(pieces) == 1 else b"".join(map(self.known.__getitem__, pieces))

    def encode(self, text: str) -> bytes:
        """Packed ids of a text."""
        return b"".join(map(self.known.__getitem__, CHUNKS.findall(text)))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """The vocabulary of a rank file (a base64 token and its rank on each line).

    The path is one that the driver can open; by default the file
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Tokenizer:
    """A column function that encodes texts with one vocabulary and decodes the ids again.

    The vocabulary is sent to each executor once.  It is as large as its file
    (some MB at most) and does not grow with the data.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        codec = spark.sparkContext.broadcast(Codec(read_ranks(path)))

        def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                ids = [None if t is None else codec.value.encode(t) for t in texts.to_pylist()]
                back = [None if i is None else codec.value.decode(i) for i in ids]
                yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(back, pa.binary())], names=["ids", "decoded"])

        # Marked as nondeterministic so that no text is encoded twice.
        self._round_trip = F.arrow_udf(round_trip, "ids binary, decoded binary").asNondeterministic()

    def round_trip(self, text: Column) -> Column:
        """A struct of the packed token ``ids`` of a text and the UTF-8 bytes ``decoded`` from them.

        A null text gives two nulls, an empty text no ids.
        """
        return self._round_trip(text)


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Documents with their packed ``token_ids`` and the ``decoded_text`` bytes.

    A null text counts as empty.  Repeated rows are encoded each by itself; an
    input column of the same name as an added one is replaced.
    """
    small_batches(docs.sparkSession)
    added = {"token_ids": "ids", "decoded_text": "decoded"}
    own = [c for c in docs.columns if c not in added]
    both = Tokenizer(docs.sparkSession, path).round_trip(F.coalesce("text", F.lit("")))
    encoded = docs.select(F.struct(*own).alias("doc"), both.alias("tokens"))
    return encoded.select("doc.*", *(F.col(f"tokens.{field}").alias(name) for name, field in added.items()))


def token_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Per document: number of tokens, and digests of its ids and of the decoded bytes."""
    return encode_documents(docs.select("doc_id", "text"), path).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )
