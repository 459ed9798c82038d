"""The filter audit against running every order of the filters over the documents."""

import random
from collections import defaultdict
from itertools import permutations

from postlens.llm import filter_audit

DOCS = "doc_id long, text string, source string, fails int, part string"
LABELS = "doc_id long, quality int, toxic int"


def failed(docs):
    """The filters that each document (id, text, source) fails."""
    first = {}
    for i, text, _ in docs:
        first[text or ""] = min(i, first.get(text or "", i))
    out = []
    for i, text, _ in docs:
        text = text or ""
        words = text.encode().split()
        own = "A" if len(words) < 200 else ""
        own += "B" if 100 * len(set(words)) < 50 * len(words) else ""
        own += "C" if 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text) else ""
        own += "D" if any(c in text for c in "#$%&*|") else ""
        out.append(own + ("E" if i > first[text] else ""))
    return out


def plain(docs, labels):
    rows = {}
    fails = failed(docs)
    parts = defaultdict(list)
    for (i, _, source), own in zip(docs, fails, strict=True):
        parts[source or ""].append((own, *labels.get(i, (0, 0))))
    for part, members in parts.items():
        shapley = defaultdict(int)
        for order in permutations("ABCDE"):
            left = members
            for step, f in enumerate(order, 1):
                gone = [m for m in left if f in m[0]]
                left = [m for m in left if f not in m[0]]
                shapley[f] += len(gone)
                failing = sum(f in m[0] for m in members)
                rows[part, "".join(order), step] = [len(left), len(gone), failing - len(gone), sum(m[0] == f for m in members), sum(m[1] == 1 for m in gone), sum(m[2] == 1 for m in gone)]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return rows


def made_up(n):
    draw = random.Random(5)
    texts = [None, "", "few words", "FEW WORDS", " ".join(f"w{i}" for i in range(250)), " ".join(f"w{i}" for i in range(250)) + " #", "a b c " * 90, "A b c | " * 90]
    return [(i, draw.choice(texts), draw.choice(["web", "", None])) for i in range(n)]


def as_rows(df):
    return {(r.part, r.filter_order, r.step): [r[c] for c in filter_audit.COUNTS] for r in df.collect()}


def test_equals_running_every_order(spark):
    docs = made_up(60)
    labels = {i: (i % 3 == 0, i % 5 == 0) for i in range(0, 60, 2)}
    table = spark.createDataFrame([(*d, 7, "x") for d in docs], DOCS)
    marks = spark.createDataFrame([(i, int(a), int(b)) for i, (a, b) in labels.items()] + [(0, None, 0), (None, 1, 1)], LABELS)
    got = as_rows(filter_audit.audit(table, marks))
    assert len(got) == 2 * 600
    assert got == plain(docs, labels)


def test_repeated_rows_and_empty_tables(spark):
    none = spark.createDataFrame([], LABELS)
    twice = spark.createDataFrame([(1, "a", "web", 0, ""), (1, "a", "web", 0, ""), (2, "a", "web", 0, "")], DOCS)
    got = as_rows(filter_audit.audit(twice, none))
    assert got["web", "EABCD", 1][:2] == [2, 1]
    assert filter_audit.audit(spark.createDataFrame([], DOCS), none).count() == 0
