"""Personal data, found by fixed forms and by a skip-chain conditional random field.

The forms miss what is written in short: a phone number without its country
code the second time it is named, say.  The field labels every token that has
a digit or an ``@``.  Neighbours in the text are linked, and so is each token
with the last one before it of the same digits or letters, however far away.
Messages along these links (loopy belief propagation) let a sure label carry
over to the other mentions in the document.  Shapes that nearly always belong
to personal data are enough by themselves.

The fixed forms label a bounded sample of documents.  The weights are those
under which each token's label is most likely, both by its shape alone and next
to the labels that it is linked with (a composite likelihood).  What the forms
find is always kept; the field only adds spans.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.patterns import KINDS, Span, find

#: Documents with a digit or an @ that the field is fitted on, chosen by a hash of the id.
TRAINING_DOCS = 4_000

TOKEN = re.compile(r"[^\s]*[0-9@][^\s]*")
EDGE = ".,;:!?\"'<>[]{}|#*$%&="
LABELS = ("none", *KINDS)
SURE = 0.7
#: Parts of phone numbers, such as +1, also stand in other text; alone they are no number.
LEAST_PHONE_DIGITS = 7
#: Messages have settled when none changes by more.  After some rounds they move half the way, which calms
#: most loops; after three for each token, enough to cross any chain, ever less, so that they always settle.
SETTLED, FREE_ROUNDS, SLOWING = 1e-3, 20, 0.9
#: Log weights before any example: most tokens are no personal data, and tokens that are alike agree.
UNSEEN = np.log(np.array([0.96, *[0.01] * len(KINDS)]))
AGREE = 3.0 * np.eye(len(LABELS))
#: A shape is only a hint: more examples make it no surer.
EXAMPLES_OF_A_SHAPE = 100
FITTING_STEPS, STEP = 400, 0.1


class Token:
    """A word with a digit or an @, without the punctuation around it."""

    __slots__ = ("end", "key", "shape", "start")

    def __init__(self, text: str, start: int, end: int):
        word = text[start:end]
        start += len(word) - len(word.lstrip(EDGE))
        end -= len(word) - len(word.rstrip(EDGE))
        self.start, self.end = start, max(start, end)
        word = text[self.start : self.end]
        digits = re.sub("[^0-9]", "", word)
        self.key = digits[-7:] if len(digits) >= 7 else word.lower() if len(word) >= 7 else ""
        shape = re.sub(r"[^\W\d_]+", "a", re.sub("[0-9]", "9", word))
        self.shape = shape if len(shape) <= 32 else blake2b(shape.encode("utf-8", "replace"), digest_size=16).hexdigest()


def tokens(text: str) -> list[Token]:
    found = (Token(text, *m.span()) for m in TOKEN.finditer(text))
    return [t for t in found if t.start < t.end]


def links(text: str, found: list[Token]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Pairs of neighbours, and pairs of distant tokens that are alike; at most one of each per token."""
    near = [(i, i + 1) for i, (a, b) in enumerate(zip(found, found[1:], strict=False)) if b.start - a.end <= 3]
    last: dict[str, int] = {}
    skip = []
    for i, t in enumerate(found):
        if t.key:
            if t.key in last:
                skip.append((last[t.key], i))
            last[t.key] = i
    return near, skip


def rule_labels(found: list[Token], spans: list[Span]) -> np.ndarray:
    """The label that the fixed forms give each token."""
    labels, at = np.zeros(len(found), np.int64), 0
    for i, t in enumerate(found):
        while at < len(spans) and spans[at][1] <= t.start:
            at += 1
        if at < len(spans) and spans[at][0] < t.end:
            labels[i] = LABELS.index(spans[at][2])
    return labels


class Field:
    """Weights of token shapes, and of label pairs along either kind of link."""

    def __init__(self, shapes: dict[str, np.ndarray], near: np.ndarray, skip: np.ndarray):
        self.shapes, self.near, self.skip = shapes, near, skip

    def beliefs(self, found: list[Token], labels: np.ndarray, text: str) -> np.ndarray:
        """Probability of each label for each token, by loopy message passing."""
        own = np.array([self.shapes.get(t.shape, UNSEEN) for t in found])
        own[labels > 0] = -8.0
        own[np.flatnonzero(labels), labels[labels > 0]] = 0.0
        near, skip = links(text, found)
        if not near and not skip:
            return _normal(own)
        ends = np.array(near + skip, np.int64)
        pair = np.concatenate([np.repeat(self.near[None], len(near), 0), np.repeat(self.skip[None], len(skip), 0)])
        source, target = np.concatenate([ends[:, 0], ends[:, 1]]), np.concatenate([ends[:, 1], ends[:, 0]])
        pair = np.concatenate([pair, pair.transpose(0, 2, 1)])
        back = np.r_[len(ends) : 2 * len(ends), : len(ends)]
        sent = np.zeros((len(source), len(LABELS)))
        step, change, rounds = 1.0, np.inf, 0
        while change > SETTLED:
            total = own.copy()
            np.add.at(total, target, sent)
            out = np.logaddexp.reduce((total[source] - sent[back])[:, :, None] + pair, axis=1)
            moved = step * (out - np.logaddexp.reduce(out, axis=1, keepdims=True) - sent)
            sent, change, rounds = sent + moved, np.abs(moved).max(), rounds + 1
            step = 1.0 if rounds < FREE_ROUNDS else 0.5 * SLOWING ** max(0, rounds - FREE_ROUNDS - 3 * len(found))
        total = own.copy()
        np.add.at(total, target, sent)
        return _normal(total)

    def spans(self, text: str | None) -> list[tuple[int, int, str, bool]]:
        """Spans (start, end, kind, whether a fixed form found it), in order."""
        by_rule = find(text or "")
        out = [(*s, True) for s in by_rule]
        found = tokens(text or "")
        if found:
            labels = rule_labels(found, sorted(by_rule))
            chance = self.beliefs(found, labels, text)
            best = chance.argmax(axis=1)
            added: list[tuple[int, int, str, bool]] = []
            for i in np.flatnonzero((labels == 0) & (best > 0) & (chance.max(axis=1) >= SURE)):
                t, kind = found[i], LABELS[best[i]]
                if added and added[-1][2] == kind and t.start - added[-1][1] <= 3 and i and labels[i - 1] == 0:
                    added[-1] = (added[-1][0], t.end, kind, False)
                else:
                    added.append((t.start, t.end, kind, False))
            out += [s for s in added if s[2] != "phone" or len(re.findall("[0-9]", text[s[0] : s[1]])) >= LEAST_PHONE_DIGITS]
        return sorted(out, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def _normal(logs: np.ndarray) -> np.ndarray:
    return np.exp(logs - np.logaddexp.reduce(logs, axis=1, keepdims=True))


def fit(docs: DataFrame, rows: int = TRAINING_DOCS) -> Field:
    """A field whose weights come from up to ``rows`` documents, labelled by the fixed forms."""
    ids = docs.where("text rlike '[0-9@]'").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
    seen = sample.select(F.explode(F.arrow_udf(_examples, "array<string>")("text")).alias("example")).groupBy("example").count().orderBy("example").collect()
    return fit_weights([(*r["example"].split(" ", 2), r["count"]) for r in seen])


def fit_weights(examples: list[tuple[str, str, str, int]]) -> Field:
    """The most likely weights for examples of (label, labels linked with it, shape, count).

    The linked labels are those of the neighbours before and after and of the
    like tokens before and after, each a digit, or ``-`` for none.
    """
    shapes = {s: i for i, s in enumerate(sorted({e[2] for e in examples}))}
    totals = Counter()
    for *_, shape, n in examples:
        totals[shape] += n
    label = np.array([int(e[0]) for e in examples], np.int64)
    # The row after the last label stands for a link that is absent, and stays 0.
    linked = np.array([[len(LABELS) if c == "-" else int(c) for c in e[1]] for e in examples], np.int64).reshape(-1, 4)
    shape = np.array([shapes[e[2]] for e in examples], np.int64)
    count = np.array([e[3] * min(1.0, EXAMPLES_OF_A_SHAPE / totals[e[2]]) for e in examples])[:, None]
    truth = np.eye(len(LABELS))[label]

    start = np.concatenate([np.repeat(UNSEEN[None], len(shapes), 0), np.zeros((len(LABELS),) * 2), AGREE])
    weights, near, skip = start.copy(), slice(len(shapes), len(shapes) + len(LABELS)), slice(len(shapes) + len(LABELS), None)
    mean, square = np.zeros_like(start), np.zeros_like(start)
    none = np.zeros((1, len(LABELS)))
    for step in range(1, FITTING_STEPS + 1):
        pairs = [np.concatenate([w, none]) for w in (weights[near], weights[near].T, weights[skip], weights[skip].T)]
        alone = weights[shape]
        beside = alone + sum(w[linked[:, i]] for i, w in enumerate(pairs))
        off_alone, off_beside = count * (_normal(alone) - truth), count * (_normal(beside) - truth)
        slope = weights - start  # weights stay near their start unless examples speak against it
        np.add.at(slope, shape, off_alone + off_beside)
        sides = np.zeros((4, len(LABELS) + 1, len(LABELS)))
        for i in range(4):
            np.add.at(sides[i], linked[:, i], off_beside)
        before, after, like_before, like_after = sides[:, :-1]
        slope[near] += before + after.T
        slope[skip] += (like_before + like_after.T + like_before.T + like_after) / 2
        # Adam: steps of a similar size for frequent and rare weights, smaller towards the end.
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        size = STEP * (1 - step / (FITTING_STEPS + 1))
        weights -= size * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Field({s: weights[i] for s, i in shapes.items()}, weights[near], weights[skip])


def _examples(texts: pa.Array) -> pa.Array:
    """Per token: its label, the labels linked with it, and its shape.

    A token that the forms miss although it repeats one that they find is no
    example of anything, so it is left out with its links.
    """
    out = []
    for text in texts.to_pylist():
        found = tokens(text or "")
        labels = rule_labels(found, sorted(find(text or "")))
        near, skip = links(text or "", found)
        missed = {i for a, b in skip if (labels[a] > 0) != (labels[b] > 0) for i in (a, b) if not labels[i]}
        linked = [["-"] * 4 for _ in found]
        for first, pairs in ((0, near), (2, skip)):
            for a, b in pairs:
                if not missed & {a, b}:
                    linked[b][first], linked[a][first + 1] = str(labels[a]), str(labels[b])
        out.append([f"{n} {''.join(own)} {t.shape}" for i, (t, n, own) in enumerate(zip(found, labels, linked, strict=True)) if i not in missed])
    return pa.array(out, pa.list_(pa.string()))


SPANS = "array<struct<start: int, end: int, kind: string, by_rule: boolean>>"


def spans(text: Column, field: Field) -> Column:
    """An array of the spans of each text; a null or empty text has none."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("by_rule", pa.bool_())]))
    names = ("start", "end", "kind", "by_rule")

    def label(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([[dict(zip(names, s, strict=True)) for s in field.spans(t)] for t in texts.to_pylist()], kind)

    return F.arrow_udf(label, SPANS).asNondeterministic()(text)


def personal_data(docs: DataFrame) -> DataFrame:
    """Per document: how many spans of each kind the fixed forms find, their digest, and all spans.

    A span is written ``kind:start:end`` in code points, the end exclusive.
    Repeated rows are searched each by itself.
    """
    found = docs.select("doc_id", spans(F.col("text"), fit(docs)).alias("found"))
    rules = F.filter("found", lambda s: s["by_rule"])
    number = lambda kind: F.size(F.filter(rules, lambda s: s["kind"] == kind)).cast("long")
    written = lambda own: F.array_join(F.transform(own, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *(number(k).alias(f"n_{k}") for k in KINDS),
        F.sha2(written(rules), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"),
    )


def mask(docs: DataFrame) -> DataFrame:
    """Documents with every span replaced by its kind in brackets, and ``n_chars`` set anew."""
    field = fit(docs)

    def hide(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([None if t is None else masked(t, field.spans(t)) for t in texts.to_pylist()], pa.string())

    hidden = docs.withColumn("text", F.arrow_udf(hide, "string").asNondeterministic()("text"))
    return hidden.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else hidden


def masked(text: str, found: list[tuple[int, int, str, bool]]) -> str:
    """The text with its spans replaced; overlapping spans become one, named for the first."""
    out, at = [], 0
    for start, end, kind, _ in found:
        if start >= at:
            out += text[at:start], f"[{kind.upper()}]"
        at = max(at, end)
    return "".join(out) + text[at:]
