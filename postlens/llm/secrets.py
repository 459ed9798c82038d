"""Secrets in texts, found by fixed forms and by a linear-chain conditional random field.

The forms know a few notations.  The field labels every word of a text as the
begin of a secret, its inside, or outside.  It looks at the word's shape, at the
words and signs around it and at how much the whole text looks like code.
Viterbi's algorithm finds the best labels of the whole text.  Most words are
outside whatever their neighbours are, so only the stretches between such words
are walked through one by one.

What the forms find in a bounded sample of documents trains the field.  Most of
it has one form, so the examples are also written in other ways: another key
word, another sign between the two, another value, or plain words as the value.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.storage import small_batches

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("(?<![0-9a-f])[0-9a-f]{32,}")

#: Documents that the field is fitted on, half of them with a secret of a fixed form, chosen by a hash of the id.
TRAINING_DOCS = 2_000
#: Runs of words that are taken from one of their texts at most, and words of a run.
TRAINING_RUNS, LONGEST_RUN = 2, 12
#: Runs that the field is fitted on at most, chosen by a hash.
ALL_RUNS = 10_000
WITH_SECRET = r"(?i)(password|passwd|secret|token|api_?key)[\"']? *[:=]|AKIA[A-Z0-9]{12}|[0-9a-f]{32}"

PIECE = re.compile(r"[A-Za-z0-9+/_.-]+")
WORD = re.compile(r"[A-Za-z]+")
SIGNS = {"a": re.compile("[a-z]"), "A": re.compile("[A-Z]"), "0": re.compile("[0-9]"), "-": re.compile("[^A-Za-z0-9]")}
TURN = re.compile("[0-9][A-Za-z]|[A-Za-z](?=[0-9])")
CASES = re.compile("[a-z](?=[A-Z])")
#: Words that differ only in which letters and digits they have are of one shape.
LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
OUTLINE = str.maketrans(LOWER + UPPER + DIGITS, 26 * "a" + 26 * "A" + 10 * "0")
AROUND = 40  # characters before and after a secret that its rewordings keep
LABELS = OUTSIDE, BEGIN, INSIDE = range(3)

Span = tuple[int, int, str]


def find(text: str) -> list[Span]:
    """Spans (start, end, kind) of the fixed forms, by start and then by the order of KINDS."""
    found = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8] if "=" in text or ":" in text else []
    found += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def codelike(text: str) -> str:
    """A feature of the whole text: how many signs of code it has for its length."""
    signs = sum(map(text.count, "={};"))
    return f"text {min(3, 1000 * signs // (len(text) + 1))}"


def shape(piece: str) -> list[str]:
    """What the field sees of a word by itself; a full stop at its end is not part of it."""
    piece = piece.rstrip(".")
    kinds = "".join([k for k, own in SIGNS.items() if own.search(piece)])
    turns = min(6, len(TURN.findall(piece))) if "0" in kinds else 0
    cases = min(4, len(CASES.findall(piece))) if "aA" in kinds else 0
    signs = "".join(SIGNS["-"].findall(piece))[:4] if "-" in kinds else ""
    size = min(len(piece), 40) // 4
    return ["always", f"kinds {kinds}", f"signs {signs}", f"size {size}", f"turns {turns}", f"cases {cases}", f"shape {kinds} {size} {turns} {cases}"]


def to_next(piece: str) -> str:
    """The feature that a word gives to the two words after it."""
    return f"before {(WORD.findall(piece) or [''])[-1].lower()}"


def to_previous(piece: str) -> str:
    """The feature that a word gives to the word before it."""
    found = WORD.search(piece)
    return f"after {found[0].lower() if found else ''}"


def between(gap: str) -> str:
    """The feature of the signs between a word and the one before it."""
    return f"between {''.join(gap.split())[:4]}"


def features(words: list[str], gaps: list[str], i: int, whole: str) -> list[str]:
    """All that the field sees of word ``i``; ``gaps`` has what stands before each word."""
    return [*shape(words[i]), whole, between(gaps[i]), *map(to_next, words[max(0, i - 2) : i]), *map(to_previous, words[i + 1 : i + 2])]


class Field:
    """Weights of features for each label, and of each label after another."""

    def __init__(self, names: dict[str, int], own: np.ndarray, pair: np.ndarray):
        self.names, self.own, self.pair = names, own, pair

        self.seen: dict[str, bytes] = {}  # scores of words and gaps met before
        self.shapes: dict[str, bytes] = {}  # and of their outlines
        self.sums: dict[tuple[int, ...], bytes] = {}

    def weigh(self, *names: str) -> bytes:
        """Score of each label for some features, packed; those that training never saw say nothing."""
        known = tuple([i for n in names if (i := self.names.get(n)) is not None])
        if known not in self.sums:
            self.sums[known] = self.own[list(known)].sum(axis=0).tobytes()
        return self.sums[known]

    def scores(self, words: list[str], gaps: list[str], whole: str) -> np.ndarray:
        """Score of each label for each word of a text, from :func:`features`."""
        for word in set(words).difference(self.seen):
            outline = word.translate(OUTLINE)
            if outline not in self.shapes:
                self.shapes[outline] = self.weigh(*shape(outline))
            self.seen[word] = self.shapes[outline] + self.weigh(to_next(word)) + self.weigh(to_previous(word))
        for gap in set(gaps).difference(self.seen):
            self.seen[gap] = self.weigh(between(gap))
        own, after, before = np.frombuffer(b"".join(map(self.seen.__getitem__, words))).reshape(-1, 3, 3).transpose(1, 0, 2)
        out = own + np.frombuffer(b"".join(map(self.seen.__getitem__, gaps))).reshape(-1, 3) + np.frombuffer(self.weigh(whole))
        out[1:] += after[:-1]
        out[2:] += after[:-2]
        out[:-1] += before[1:]
        return out

    def surely_outside(self, scores: np.ndarray) -> np.ndarray:
        """Which words are outside on the best path, whatever their neighbours' labels are.

        That is so where changing any other label to outside gains, at the worst
        neighbours.  An inside after it then has to become a begin.
        """
        pair, sure = self.pair, np.ones(len(scores), bool)
        begun = np.append(scores[1:, BEGIN] - scores[1:, INSIDE], np.inf)
        for label, ahead in ((BEGIN, LABELS), (INSIDE, (BEGIN, INSIDE))):
            enter = min(0, *(pair[a, OUTSIDE] - pair[a, label] for a in ahead))
            leave = min(0, *(pair[OUTSIDE, b] - pair[label, b] for b in (OUTSIDE, BEGIN)))
            turned = pair[OUTSIDE, BEGIN] - pair[label, INSIDE] + min(0, *(pair[BEGIN] - pair[INSIDE]))
            sure &= scores[:, OUTSIDE] - scores[:, label] + enter + np.minimum(leave, turned + begun) > 0
        return sure

    def best_labels(self, scores: np.ndarray) -> np.ndarray:
        """The best labels of a whole text: those of :meth:`labels`, in less time."""
        sure = self.surely_outside(scores)
        out = np.full(len(scores), OUTSIDE)
        fixed = np.where(sure[:, None] & (np.arange(3) != OUTSIDE), -np.inf, scores)
        edges = np.flatnonzero(np.diff(np.concatenate([[True], sure, [True]]))).reshape(-1, 2)
        if len(edges):
            # Each stretch with the outside words next to it.
            starts, ends = np.maximum(edges[:, 0] - 1, 0), np.minimum(edges[:, 1] + 1, len(scores))
            self.label_runs(fixed, starts, ends - starts, out)
        return out

    def labels(self, scores: np.ndarray) -> list[int]:
        """The best labels of a run, by Viterbi's algorithm; nothing is inside without a begin before it."""
        out = np.full(len(scores), OUTSIDE)
        self.label_runs(scores, np.array([0]), np.array([len(scores)]), out)
        return out.tolist()

    def label_runs(self, scores: np.ndarray, starts: np.ndarray, sizes: np.ndarray, out: np.ndarray) -> None:
        """Write the best labels of some runs of a text to ``out``, a step of all runs at a time."""
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        pair = self.pair.copy()
        pair[OUTSIDE, INSIDE] = -np.inf
        best = scores[starts]
        best[:, INSIDE] = -np.inf
        # How many runs, the longest first, have a word at each place.
        going = np.searchsorted(-sizes, -np.arange(1, sizes[0]), side="left").tolist()
        came = []
        for place, runs in enumerate(going, 1):
            steps = best[:runs, :, None] + pair
            came.append(steps.argmax(axis=1))
            best[:runs] = steps.max(axis=1) + scores[starts[:runs] + place]
        label = best.argmax(axis=1)
        for place in range(len(going), 0, -1):
            runs = going[place - 1]
            out[starts[:runs] + place] = label[:runs]
            label[:runs] = came[place - 1][np.arange(runs), label[:runs]]
        out[starts] = label

    def spans(self, text: str | None) -> list[tuple[int, int, str, bool]]:
        """Spans (start, end, kind, whether a fixed form found it), in order.

        A span of the field that touches one of a fixed form is left out.
        """
        text = text or ""
        sure = find(text)
        out = [(*s, True) for s in sure]
        if self.names:
            at, words = 0, PIECE.findall(text)
            added: list[list[int]] = []
            labels = self.best_labels(self.scores(words, PIECE.split(text)[:-1], codelike(text))) if words else np.zeros(0, int)
            found = np.flatnonzero(labels != OUTSIDE).tolist()
            places = [m.span() for m in PIECE.finditer(text)] if found else []
            for i in found:
                if labels[i] == BEGIN:
                    added.append(list(places[i]))
                else:
                    added[-1][1] = places[i][1]
            ends = np.maximum.accumulate([s[1] for s in sure]) if sure else []
            for start, end in added:
                while at < len(sure) and ends[at] <= start:
                    at += 1
                if at == len(sure) or sure[at][0] >= end:
                    out.append((start, end, kind_of(text[start:end]), False))
        return sorted(out, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def kind_of(secret: str) -> str:
    """The kind that a secret without a fixed form looks most like."""
    return "hex" if re.fullmatch("[0-9a-f]+", secret) else "access" if re.fullmatch("[0-9A-Z]+", secret) else "assign"


def reworded(text: str, span: Span) -> Iterator[tuple[str, int, int]]:
    """A found secret's surroundings with invented key words and values, and where the value stands.

    Plain numbers and words after a key word are examples of what is no secret (an empty span).
    """
    start, end, _ = span
    draw = random.Random(crc32(text[start:end].encode()))
    before, after = text[max(0, start - AROUND) : start], text[end : end + AROUND]
    plain = " ".join(w for w in PIECE.findall(before + after) if w.isalpha())
    letters = ("0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789")
    for alphabet in (*letters, letters[2][:-10], letters[2] + "+/_-", letters[2] + 4 * "!#%&"):
        value = "".join(draw.choices(alphabet, k=draw.randint(8, 48)))
        key, sign = draw.choice(["password", "passwd", "secret", "token", "api key", "key"]), draw.choice([" ", " is ", ": ", " = ", '="', " '"])
        head = f"{before} {key}{sign}"
        yield head + value + f"{draw.choice(['', chr(34), '.'])} {after}", len(head), len(head) + len(value)
        yield f"{head}{draw.randint(0, 10 ** draw.randint(1, 6))} {after}", 0, 0
        yield f"{head}{plain}", 0, 0


def examples(text: str | None) -> list[list[dict]]:
    """Labelled runs of a text and of its reworded secrets."""
    text = text or ""
    whole, sure = codelike(text), find(text)
    # Of an assignment, the value is the secret.
    values = [ASSIGN.match(text, s[0]).span(2) if s[2] == "assign" else s[:2] for s in sure]
    texts = [(text, sorted(values))] + [(t, [(a, b)]) for s in sure[:3] for t, a, b in reworded(text, s)]
    out = []
    for own, spans in texts:
        words, gaps, labels, at, last = PIECE.findall(own), PIECE.split(own), [], 0, -1
        for start, end in (m.span() for m in PIECE.finditer(own)):
            while at < len(spans) and spans[at][1] <= start:
                at += 1
            within = at < len(spans) and spans[at][0] < end
            labels.append(OUTSIDE if not within else INSIDE if at == last else BEGIN)
            last = at if within else -1
        # Runs with a secret first, then the others as they come.
        starts = sorted(range(0, len(words), LONGEST_RUN), key=lambda i: not any(labels[i : i + LONGEST_RUN]))[:TRAINING_RUNS]
        out += [[{"label": labels[i], "features": features(words, gaps, i, whole)} for i in range(s, min(s + LONGEST_RUN, len(words)))] for s in starts]
    return out


def fit(docs: DataFrame, rows: int = TRAINING_DOCS) -> Field:
    """A field trained on up to ``rows`` documents; without any secret among them it adds nothing."""
    order, half = F.xxhash64("doc_id"), rows // 2
    ids = [docs.where(own).select("doc_id").distinct().orderBy(order, "doc_id").limit(half) for own in (F.col("text").rlike(WITH_SECRET), F.col("text").isNotNull())]
    kind = pa.list_(pa.list_(pa.struct([("label", pa.int32()), ("features", pa.list_(pa.string()))])))

    def label(texts: pa.Array) -> pa.Array:
        return pa.array([examples(t) for t in texts.to_pylist()], kind)

    seen = docs.select("doc_id", "text").join(F.broadcast(ids[0].union(ids[1]).distinct()), "doc_id")
    found = seen.select(F.explode(F.arrow_udf(label, "array<array<struct<label: int, features: array<string>>>>")("text")).alias("run")).distinct()
    return train([r.run for r in found.orderBy(F.xxhash64("run")).limit(ALL_RUNS).collect()])


def train(rows: list[list], steps: int = 80, rate: float = 0.3, decay: float = 1e-3) -> Field:
    """Weights that make the labels of all runs likeliest, by gradient steps on all of them at a time (Adam)."""
    names: dict[str, int] = {}
    if not any(p["label"] for run in rows for p in run):
        return Field(names, np.zeros((0, 3)), np.zeros((3, 3)))
    width = max(len(p["features"]) for run in rows for p in run)
    longest = max(map(len, rows))
    seen = np.zeros((len(rows), longest, width), np.int64)  # 0: no feature
    labels = np.full((len(rows), longest), -1)
    for i, run in enumerate(rows):
        for j, piece in enumerate(run):
            labels[i, j] = piece["label"]
            own = [names.setdefault(f, len(names) + 1) for f in piece["features"]]
            seen[i, j, : len(own)] = own
    weights = [np.zeros((len(names) + 1, 3)), np.zeros((3, 3))]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    at = labels >= 0
    flat = seen[at]
    for step in range(1, steps + 1):
        weights[0][0] = 0
        scores = np.zeros((len(rows), longest, 3))
        scores[at] = weights[0][flat].sum(axis=1)
        own, pair = expected(scores, weights[1], at)
        own[at, labels[at]] -= 1
        both = at[:, 1:]
        np.add.at(pair, (labels[:, :-1][both], labels[:, 1:][both]), -1)
        slope = np.stack([np.bincount(flat.ravel(), np.repeat(own[at][:, k], width), len(names) + 1) for k in range(3)], axis=1)
        for w, gradient, moment in zip(weights, (slope, pair), moments, strict=True):
            gradient = gradient / len(rows) + decay * w
            moment[0] += 0.1 * (gradient - moment[0])
            moment[1] += 0.01 * (gradient**2 - moment[1])
            w -= rate * (moment[0] / (1 - 0.9**step)) / (np.sqrt(moment[1] / (1 - 0.99**step)) + 1e-8)
    return Field({f: i - 1 for f, i in names.items()}, weights[0][1:], weights[1])


def expected(scores: np.ndarray, pair: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label of each piece, and expected number of each pair of neighbouring labels.

    The forward-backward algorithm over runs (rows) of pieces; ``at`` says where a run has one.
    """
    length = scores.shape[1]
    ahead, back = scores.copy(), np.zeros_like(scores)
    for j in range(1, length):
        ahead[:, j] += np.logaddexp.reduce(ahead[:, j - 1, :, None] + pair, axis=1)
    for j in range(length - 2, -1, -1):
        back[:, j] = np.where(at[:, j + 1, None], np.logaddexp.reduce(pair + (scores[:, j + 1] + back[:, j + 1])[:, None], axis=2), 0)
    total = np.logaddexp.reduce(ahead + back, axis=2, keepdims=True)
    own = np.where(at[:, :, None], np.exp(ahead + back - total), 0)
    pairs = np.zeros((3, 3))
    for j in range(1, length):
        chance = np.exp(ahead[:, j - 1, :, None] + pair + (scores[:, j] + back[:, j])[:, None] - total[:, j, :, None])
        pairs += chance[at[:, j]].sum(axis=0)
    return own, pairs


SPANS = "array<struct<start: int, end: int, kind: string, by_rule: boolean>>"


def secrets(docs: DataFrame) -> DataFrame:
    """Per document: how many secrets of each kind the fixed forms find, their digest, and all spans.

    A span is written ``kind:start:end`` in code points, the end exclusive.  A
    null or empty text has none; repeated rows are searched each by itself.
    """
    small_batches(docs.sparkSession)
    field = fit(docs)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("by_rule", pa.bool_())]))
    names = ("start", "end", "kind", "by_rule")

    def label(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            field.seen.clear()
            field.shapes.clear()
            yield pa.array([[dict(zip(names, s, strict=True)) for s in field.spans(t)] for t in texts.to_pylist()], kind)

    found = docs.select("doc_id", F.arrow_udf(label, SPANS).asNondeterministic()("text").alias("found"))
    rules = F.filter("found", lambda s: s["by_rule"])
    number = lambda kind: F.size(F.filter(rules, lambda s: s["kind"] == kind)).cast("long")
    written = lambda own: F.array_join(F.transform(own, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *(number(k).alias(f"n_{k}") for k in KINDS),
        F.sha2(written(rules), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"),
    )
