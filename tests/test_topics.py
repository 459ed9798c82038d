"""Topics: planted ones are found again."""

import random
from collections import Counter, defaultdict

from postlens.operators.topics import post_topics
from postlens.plans import posts as P

SUBJECTS = ["shoes boots laces heel sole leather", "coffee roast beans espresso mug filter", "laptop screen keyboard charger battery mouse", "garden soil seeds spade tulip hose"]


def test_planted_topics_are_found(spark):
    draw = random.Random(2)
    rows = [(str(i), " ".join(["the", *draw.choices(SUBJECTS[i % 4].split(), k=7)])) for i in range(800)] + [("none", None), ("stop", "the the"), ("once", "unheard")]
    found = {r.id_str: r for r in post_topics(spark.createDataFrame(rows, "id_str string, text string"), ["the"], topics=4).collect()}
    assert len(found) == len(rows) and all(r.topic is not None for r in found.values())
    groups = defaultdict(Counter)
    for i in range(800):
        groups[found[str(i)].topic][i % 4] += 1
    assert sum(max(c.values()) for c in groups.values()) >= 0.95 * 800 and len(groups) == 4
    assert set(found["0"].words[:6]) == set(SUBJECTS[0].split())
    assert found["none"].share == found["stop"].share == 0


def test_every_row_of_the_table_gets_a_topic(spark, any_root):
    got = P.post_topics(spark, any_root)
    assert got.count() == spark.read.parquet(f"{any_root}/posts.parquet").count()
    assert got.where("topic is null or words is null or share is null").count() == 0


def test_without_posts(spark):
    assert post_topics(spark.createDataFrame([], "id_str string, text string"), []).count() == 0
