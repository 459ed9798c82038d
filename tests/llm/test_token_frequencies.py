"""Token frequencies come from every document."""

from collections import Counter

import numpy as np

from postlens.llm import token_counts
from postlens.llm.bpe import Codec, read_ranks
from postlens.llm.token_counts import token_frequencies


def test_every_document_counts(spark):
    texts = [f"The river {i % 7}  runs\n past house {i}." for i in range(2_600)] + [None, "", "The river"]
    ranks = read_ranks()
    codec = Codec(ranks)
    plain = Counter(i for t in texts for i in np.frombuffer(codec.encode(t or ""), "<u4").tolist())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert token_frequencies(docs, ranks) == plain


def test_words_seen_lately_are_not_scored_again(monkeypatch):
    """A full memory forgets old words, not those of the texts just before."""
    monkeypatch.setattr(token_counts, "REMEMBERED_WORDS", 8)
    counter = token_counts.UnigramCounter({bytes([b]): 1.0 for b in range(256)} | {b" on": 1.5})
    scored, score = [], counter.piece_counts
    counter.piece_counts = lambda pieces: scored.append(set(pieces)) or score(pieces)
    assert [counter.count([text]) for text in ("the cat on", "a dog, é", " cat on", None)] == [[8], [9], [5], [0]]
    assert scored == [{"the", " cat", " on"}, {"a", " dog", ",", " é"}, set(), set()]
