"""Language identification in two steps: the family first, then the language.

Texts become counts of byte trigrams.  One linear support vector machine for
each family tells it from the rest; within a family, one for each pair of
languages decides by votes, which is where closely related languages need a
boundary of their own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Families of common languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af",
    "romance": "fr es it pt ro ca gl",
    "slavic": "ru uk be pl cs sk sl hr sr bg mk",
    "uralic": "fi et hu",
    "turkic": "tr az kk uz",
}
FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages.split()}

SLOTS = 4096
#: Texts per language that the model is fitted on, chosen by a hash of text and id.
TEXTS_PER_LANGUAGE = 500
#: Languages that the model learns: those with the most texts.
MOST_LANGUAGES = 200
UNKNOWN = "und"

#: ASCII bytes that are no letters count as one kind of gap.
FOLD = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
ASCII_LETTER = re.compile("[A-Za-z]")


def has_letter(text: str) -> bool:
    return bool(ASCII_LETTER.search(text)) or any(map(str.isalpha, text))


def features(text: str) -> np.ndarray:
    """Square roots of trigram counts, as a unit vector."""
    b = np.frombuffer(b" " + text.lower().encode().translate(FOLD) + b" ", np.uint8).astype(np.uint32)
    slots = (b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA6B) + b[2:] * np.uint32(0xC2B2AE35)) >> np.uint32(20)
    root = np.sqrt(np.bincount(slots, minlength=SLOTS)).astype(np.float32)
    return root / max(float(np.linalg.norm(root)), 1e-9)


def fit_svm(rows: np.ndarray, signs: np.ndarray, rounds: int = 12, cost: float = 10.0) -> np.ndarray:
    """Weights of a linear support vector machine, by dual coordinate descent."""
    weights, alpha = np.zeros(rows.shape[1], np.float32), np.zeros(len(rows))
    order = np.random.default_rng(7)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            slope = signs[i] * float(rows[i] @ weights) - 1
            new = min(max(alpha[i] - slope, 0.0), cost)
            if new != alpha[i]:
                weights += np.float32((new - alpha[i]) * signs[i]) * rows[i]
                alpha[i] = new
    return weights


class LanguageModel:
    """The machines of every family and of every pair of languages within one."""

    def __init__(self, rows: np.ndarray, languages: list[str]):
        names = np.array(languages, object)
        family = np.array([FAMILY_OF.get(x, x) for x in languages], object)
        self.members = {f: sorted(set(names[family == f])) for f in sorted(set(family))}
        self.pairs = [(f, a, b) for f, own in self.members.items() for a, b in combinations(own, 2)]
        machines = [fit_svm(rows, np.where(family == f, 1, -1)) for f in self.members] if len(self.members) > 1 else []
        for _, a, b in self.pairs:
            own = (names == a) | (names == b)
            machines.append(fit_svm(rows[own], np.where(names[own] == a, 1, -1)))
        self.weights = np.array(machines, np.float32).reshape(-1, SLOTS).T.copy()

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and confidence from 0 to 1; ``und`` for a text without letters."""
        if not self.members or text is None or not has_letter(text):
            return UNKNOWN, 0.0
        margins = features(text) @ self.weights
        families = list(self.members)
        split = len(families) if len(families) > 1 else 0
        best = int(np.argmax(margins[:split])) if split else 0
        score = _chance(margins[best]) if split else 1.0
        votes = {language: [0, 0.0] for language in self.members[families[best]]}
        for (family, a, b), margin in zip(self.pairs, margins[split:], strict=True):
            if family == families[best]:
                winner = votes[a if margin >= 0 else b]
                winner[0] += 1
                winner[1] += abs(float(margin))
        language = max(votes, key=lambda x: (*votes[x], x))
        won, margin = votes[language]
        return language, float(score * (_chance(margin / won) if won else 1.0))


def _chance(margin: float) -> float:
    return float(1 / (1 + np.exp(-3 * margin)))


def fit(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """A model of the languages in column ``lang``, from a bounded number of texts each.

    At most MOST_LANGUAGES are learned, so a column full of typing errors does not
    make the model grow.
    """
    known = docs.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "lang").limit(MOST_LANGUAGES)
    # Ids are taken in the order of their hashes.  Only about twice as many as needed are put in order.
    place = F.xxhash64("doc_id")
    near = known.select("doc_id", "lang").join(F.broadcast(sizes), "lang").where(place / 2.0**64 + 0.5 < 2 * per_language / F.col("n")).select("doc_id", "lang").distinct()
    ranked = near.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(place, "doc_id")))
    chosen = ranked.where(F.col("place") <= per_language).select("doc_id", "lang")
    texts = known.join(F.broadcast(chosen), ["doc_id", "lang"]).groupBy("doc_id", "lang").agg(F.min("text").alias("text"))
    vector = F.arrow_udf(_vectors, "binary")
    sample = texts.select("lang", vector("text").alias("v")).toPandas().sort_values(["lang", "v"])
    rows = np.frombuffer(b"".join(sample.v), np.float16).reshape(-1, SLOTS).astype(np.float32)
    return LanguageModel(rows, sample.lang.tolist())


def _vectors(texts: pa.Array) -> pa.Array:
    return pa.array([features(t).astype(np.float16).tobytes() for t in texts.to_pylist()], pa.binary())


def detect(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang_pred`` and ``score`` for each text."""

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            got = [model.predict(t) for t in texts.to_pylist()]
            yield pa.StructArray.from_arrays([pa.array([g[0] for g in got], pa.string()), pa.array([g[1] for g in got], pa.float64())], names=["lang_pred", "score"])

    return F.arrow_udf(predict, "lang_pred string, score double").asNondeterministic()(text)


def held_out_languages(docs: DataFrame) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them.

    A document is held out of the fit if the CRC-32 of its id leaves 1 when
    divided by 3.  Null texts and texts without letters are ``und`` with score 0.
    Repeated rows are predicted each by itself.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), detect(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
