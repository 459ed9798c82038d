"""Topics of posts, by latent Dirichlet allocation.

Posts become sparse counts of the words that several posts use, and the model is
fitted in small batches, each a pass over a part of the posts.  What is sent around
is a table of topics by words, whatever the number of posts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.collocations import tokenize_posts
from postlens.session import written

TOPICS = 10
#: The most frequent words are counted, if so many posts use them.
VOCABULARY, LEAST_POSTS = 20_000, 3
LEADING_WORDS = 8
ROUNDS = 30
#: Posts of a round, about.
BATCH_POSTS = 20_000


def post_topics(posts: DataFrame, stopwords: Iterable[str], topics: int = TOPICS, seed: int = 1) -> DataFrame:
    """Per post: its ``topic``, the ``share`` of the post that belongs to it, and the topic's leading ``words``.

    A post without any counted word gets the topic that is most common, with a
    share of 0.  Repeated rows get the same topic.  An empty table has no topics.
    """
    schema = "id_str string, topic int, share double, words array<string>"
    tokens = written(tokenize_posts(posts, stopwords), "tokens")
    used = tokens.where(F.size("tokens") > 0)
    n = used.count()
    if not n:
        return tokens.select("id_str", F.lit(0).alias("topic"), F.lit(0.0).alias("share"), F.array().cast("array<string>").alias("words")).to(posts.sparkSession.createDataFrame([], schema).schema)
    counter = CountVectorizer(inputCol="tokens", outputCol="counts", vocabSize=VOCABULARY, minDF=min(LEAST_POSTS, n)).fit(used)
    counts = written(counter.transform(tokens).select("id_str", "counts"), "word_counts")
    model = LDA(k=topics, maxIter=ROUNDS, seed=seed, featuresCol="counts", subsamplingRate=min(1.0, BATCH_POSTS / n), optimizeDocConcentration=True).fit(counts)
    leading = {r.topic: [counter.vocabulary[i] for i in r.termIndices] for r in model.describeTopics(LEADING_WORDS).collect()}
    common = int(model.estimatedDocConcentration().toArray().argmax())
    placed = model.transform(counts).select("id_str", vector_to_array("topicDistribution").alias("shares"))
    best = F.array_max("shares")
    topic = F.when(best > 0, F.array_position("shares", best) - 1).otherwise(common).cast("int")
    words = F.array(*(F.array(*map(F.lit, leading[t])) for t in range(topics)))
    return placed.select("id_str", topic.alias("topic"), best.alias("share")).withColumn("words", F.get(words, F.col("topic")))
