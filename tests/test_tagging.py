"""The best-ranked phrase of a text, against the rule in plain Python."""

import random

from pyspark.sql import functions as F

from postlens.operators import tagging


def test_phrases_are_tried_in_order_until_one_matches(spark):
    draw = random.Random(4)
    phrases = [(i + 1, " ".join(draw.choices(["a", "b", "ab", "c", "bc"], k=2))) for i in range(12)]
    texts = [" ".join(draw.choices(["a", "b", "ab", "c", "bc", "x"], k=draw.randint(0, 5))) for _ in range(300)]

    def rank(text):
        at = lambda word: text.find(word + " ")
        return next((r for r, p in phrases if 0 <= at(p.split()[0]) < at(p.split()[1])), None)

    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    got = docs.select("text", tagging.best_match_rank(F.col("text"), phrases).alias("rank")).collect()
    assert [(r["text"], r["rank"]) for r in got] == [(t, rank(t)) for t in texts]
