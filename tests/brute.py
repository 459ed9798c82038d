"""Plain-Python versions of the text and collocation rules, used as test
oracles.  They are slow and meant for small inputs only."""

from __future__ import annotations

import re
from collections import defaultdict
from fractions import Fraction

WS = re.compile(r"[ \t\n\x0b\f\r]+")
PUNCT = re.compile(r"[\x21-\x26\x28-\x2f\x3a-\x40\x5b-\x60\x7b-\x7e]+")


def fold(text):
    if text is None:
        return None
    return "".join(ch for ch in text if ord(ch) < 128).lower()


def tokens(text, stop):
    if text is None:
        return []
    out = []
    for chunk in WS.split(fold(text)):
        if not chunk:
            continue
        chunk = chunk.replace("'s", "").replace("'", "")
        if chunk.startswith("http") or chunk.startswith("@"):
            out.append(chunk)
            continue
        for piece in PUNCT.split(chunk):
            if piece and piece not in stop:
                out.append(piece)
    return out


def pairs(toks, signed=False, max_d=4):
    out = []
    for d in range(1, max_d + 1):
        for i in range(len(toks) - d):
            out.append((toks[i], toks[i + d], d))
            if signed:
                out.append((toks[i + d], toks[i], -d))
    return out


def stats(texts, stop, signed=False):
    acc = defaultdict(list)
    for t in texts:
        for w1, w2, d in pairs(tokens(t, stop), signed):
            acc[(w1, w2)].append(d)
    out = {}
    for (w1, w2), ds in acc.items():
        n = len(ds)
        s1 = sum(ds)
        s2 = sum(d * d for d in ds)
        var = Fraction(n * s2 - s1 * s1, n * n)
        out[f"{w1} {w2}"] = (n, Fraction(s1, n), var)
    return out


def top(texts, stop, k=25, signed=False):
    st = stats(texts, stop, signed)
    rows = [(var, -n, ph, n, mean) for ph, (n, mean, var) in st.items() if var > 0]
    rows.sort()
    return [(i + 1, ph, float(mean), float(var) ** 0.5, n) for i, (var, _, ph, n, mean) in enumerate(rows[:k])]


def tag(texts, ranked):
    out = []
    for t in texts:
        if t is None:
            continue
        f = fold(t)
        for rank, ph in ranked:
            w1, w2 = ph.split(" ", 1)
            a = f.find(w1 + " ")
            b = f.find(w2 + " ")
            if a >= 0 and b > a:
                out.append((ph, rank, f))
                break
    return out


def epoch_seconds(ms_text):
    """The event-time rule on one value: whole seconds or None."""
    if ms_text is None:
        return None
    s = ms_text.strip(" \t\n\x0b\f\r")
    m = re.fullmatch(r"([0-9]+)(\.[0-9]+)?", s)
    if not m:
        return None
    secs = int(m.group(1)) // 1000
    return secs if secs <= (2**63 - 1) // 10**6 else None


def replay_counts(batches, width=60, delay=60):
    """Append-mode window counts of a list of micro-batches of event seconds.

    Returns ({window_start: count} emitted, [(batch, secs, window_start, watermark)] dropped).
    """
    mark = None
    state = defaultdict(int)
    dropped = []
    seen_max = None
    for k, batch in enumerate(batches):
        w = 0 if seen_max is None else seen_max - delay
        for s in batch:
            if s is None:
                continue
            start = s - s % width
            if start + width <= w:
                dropped.append((k, s, start, w))
            else:
                state[start] += 1
        times = [s for s in batch if s is not None]
        if times:
            seen_max = max(times) if seen_max is None else max(seen_max, max(times))
        mark = w
    final = 0 if seen_max is None else seen_max - delay
    emitted = {st: c for st, c in state.items() if st + width <= final}
    return emitted, dropped
