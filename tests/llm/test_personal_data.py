"""The random field over tokens, against sums over all labellings."""

from itertools import product

import numpy as np
import pytest

from postlens.llm import pii


def all_labellings(field, text, found, labels):
    """Exact label probabilities of each token."""
    near, skip = pii.links(text, found)
    out = np.zeros((len(found), len(pii.LABELS)))
    for own in product(range(len(pii.LABELS)), repeat=len(found)):
        if any(sure and sure != k for sure, k in zip(labels, own, strict=True)):
            continue
        log = sum(field.shapes.get(t.shape, pii.UNSEEN)[k] for t, k, sure in zip(found, own, labels, strict=True) if not sure)
        log += sum(field.near[own[a], own[b]] for a, b in near) + sum(field.skip[own[a], own[b]] for a, b in skip)
        for i, k in enumerate(own):
            out[i, k] += np.exp(log)
    return out / out.sum(axis=1, keepdims=True)


@pytest.mark.parametrize(
    ("text", "exact"),
    [
        ("1 22 333 4444 55555 6", True),  # one chain
        ("room 12 ... later 5551234 ... then 5551234, ... or 5551234", True),  # made-up number; like tokens far apart
        ("5551234 1 22 5551234 7", False),  # a loop, where messages only come near the exact value
    ],
)
def test_messages_give_the_sums_over_all_labellings(text, exact):
    rng = np.random.default_rng(1)
    found = pii.tokens(text)
    skip = rng.normal(size=(5, 5))
    field = pii.Field({t.shape: rng.normal(size=5) for t in found}, rng.normal(size=(5, 5)), skip + skip.T)
    labels = np.zeros(len(found), np.int64)
    want = all_labellings(field, text, found, labels)
    assert field.beliefs(found, labels, text) == pytest.approx(want, abs=5e-3 if exact else 0.15)


def test_a_sure_label_reaches_the_end_of_a_long_chain():
    text = " ".join(str(i % 10) for i in range(60))
    near = np.full((5, 5), -9.0) + 18 * np.eye(5)
    found = pii.tokens(text)
    labels = np.zeros(len(found), np.int64)
    labels[0] = 4
    beliefs = pii.Field({"9": np.zeros(5)}, near, pii.AGREE).beliefs(found, labels, text)
    assert (beliefs.argmax(axis=1) == 4).all() and beliefs[-1, 4] > 0.9


def test_messages_settle_where_links_contradict_each_other():
    text = "5551234 5551234 5551234 5551234"  # made-up number; neighbours must differ and like tokens agree
    field = pii.Field({}, -8 * np.eye(5), 8 * np.eye(5))
    beliefs = field.beliefs(pii.tokens(text), np.zeros(4, np.int64), text)
    assert np.isfinite(beliefs).all() and beliefs.sum(axis=1) == pytest.approx(1)


def test_fitted_weights_give_the_shares_of_the_examples():
    examples = [("0", "----", "a9", 30), ("4", "----", "a9", 70), ("4", "--4-", "b9", 50), ("0", "--0-", "b9", 50)]
    field = pii.fit_weights(examples)
    assert np.exp(field.shapes["a9"] - np.logaddexp.reduce(field.shapes["a9"]))[4] == pytest.approx(0.7, abs=0.05)
    assert (field.shapes["b9"] + field.skip[4]).argmax() == 4 and (field.shapes["b9"] + field.skip[0]).argmax() == 0
    assert pii.fit_weights([]).shapes == {}


def test_long_shapes_are_told_apart_to_their_end():
    one, other = pii.tokens("1-" * 40 + "1 " + "1-" * 40 + "1/1")
    assert one.shape != other.shape and max(len(one.shape), len(other.shape)) <= 32


def test_a_part_of_a_number_is_no_number_whatever_else_the_text_holds(spark):
    known = [f"call +1 (263) 555-{5300 + i} today" for i in range(60)]  # made-up numbers and address
    docs = spark.createDataFrame(list(enumerate([*known, "room +1 of us", "room +1 of us, write to ann@mail.example"])), "doc_id long, text string")
    rows = {r.doc_id: r.spans for r in pii.personal_data(docs).where("doc_id >= 60").collect()}
    assert rows == {60: "", 61: "email:24:40"}
