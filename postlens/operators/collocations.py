"""Collocations: tokens, skip pairs, pair statistics and the steadiest pairs.

A collocation here is an ordered word pair whose distance (1 to 4 tokens,
counted after stop words are removed) barely varies: the mean-and-variance
method of Manning and Schuetze, Foundations of Statistical NLP, section 5.2.

Plan shape: tokens and pairs are narrow projections and one Generate; the
statistics are one partial + final hash aggregate over ``(w1, w2)`` holding
the integer moments ``n``, ``sum(d)`` and ``sum(d*d)``; the top k is a
``TakeOrderedAndProject`` that keeps k rows per partition, so only k rows
per task cross the network for the ranking.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.pairs import MAX_DISTANCE, skip_pair_array
from postlens.functions.plan import fence
from postlens.functions.text import tokens as tokens_expr

TOP_K = 25
# Exact-key digits are base 2^31 with this many after the point: enough to
# separate any two different variances while counts stay below 1e12.
_BASE = 2**31
_CHUNKS = 6
# Below this count n*n < 2^31, so every digit step fits in a long.
_SMALL_COUNT = 46341
_DEC = "DECIMAL(38,0)"
# Below this count, count * sum(d*d) fits in a long (distances are at most 4).
LONG_COUNT = 500_000_000


def tokenize_posts(
    posts: DataFrame,
    stopwords: Iterable[str],
    text_col: str = "text",
    keep: Sequence[str] = ("id_str",),
) -> DataFrame:
    """One row per post: the kept columns and ``tokens`` in text order."""
    return posts.select(*keep, tokens_expr(F.col(text_col), stopwords).alias("tokens"))


def skip_pairs(
    tokenized: DataFrame,
    keep: Sequence[str] = ("id_str",),
    max_distance: int = MAX_DISTANCE,
    signed: bool = False,
) -> DataFrame:
    """Every ordered token pair 1..max_distance apart: ``keep + (w1, w2, distance)``.

    A post of L >= 4 tokens gives 4L - 10 rows (twice that when signed).
    """
    arr = skip_pair_array(F.col("tokens"), max_distance, signed)
    return tokenized.select(*keep, F.inline(arr))


def pair_moments(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Integer moments per ``by + (w1, w2)``: count, sum_d, sum_d2 and the
    distance range, in one partial/final aggregate (map-side combined, so a
    hot pair never sends more than one row per task)."""
    d = F.col("distance").cast("long")
    return pairs.groupBy(*by, "w1", "w2").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum(d).alias("sum_d"),
        F.sum(d * d).alias("sum_d2"),
        F.min(d).alias("min_d"),
        F.max(d).alias("max_d"),
    )


def deviation() -> Column:
    """Population sd from the moments count, sum_d and sum_d2.

    The difference under the root is exact: in longs while its terms fit, else
    in decimals.
    """
    n, s1, s2 = F.col("count"), F.col("sum_d"), F.col("sum_d2")
    wide = [F.col(c).cast("decimal(19,0)") for c in ("count", "sum_d", "sum_d2")]
    in_decimals = (wide[0] * wide[2] - wide[1] * wide[1]).cast("double")
    spread = F.when(n < LONG_COUNT, (n * s2 - s1 * s1).cast("double")).otherwise(in_decimals)
    return F.sqrt(spread) / n


def with_stats(moments: DataFrame) -> DataFrame:
    """Add phrases, mean, population sd and cov (sd / mean) to moments."""
    sd = deviation()
    mean = F.col("sum_d") / F.col("count")
    return moments.select(
        "*",
        F.concat_ws(" ", "w1", "w2").alias("phrases"),
        mean.alias("mean"),
        sd.alias("sd"),
        F.try_divide(sd, mean).alias("cov"),
    )


def pair_stats(pairs: DataFrame) -> DataFrame:
    """Per ordered pair: phrases, w1, w2, count, mean, sd, cov."""
    return with_stats(pair_moments(pairs)).select("phrases", "w1", "w2", "count", "mean", "sd", "cov")


def pair_shares(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Pair statistics within each ``by`` group, and the group's share of all
    occurrences of the pair.

    The totals come from the groups' counts and are joined back to them, so
    adaptive execution can split a pair that very many groups use.  The fence
    keeps the moments the same for both, so that they are shuffled once; the
    statistics are worked out after the join.
    """
    own = fence(pair_moments(pairs, by).select(*by, "w1", "w2", "count", "sum_d", "sum_d2"))
    totals = own.groupBy("w1", "w2").agg(F.sum("count").alias("_total"))
    share = (F.col("count") / F.col("_total")).alias("share")
    return with_stats(own.join(totals, ["w1", "w2"])).select(*by, "phrases", "count", "mean", "sd", "cov", share)


def varying_pairs(stats: DataFrame) -> DataFrame:
    """Pairs whose distance varies (sd > 0): drops pairs seen once or always
    at one distance.  Exact, from the distance range."""
    return stats.where(F.col("max_d") > F.col("min_d"))


def review_stats_table(top: DataFrame) -> DataFrame:
    """A ranked top table narrowed to the stored review_stats types."""
    return top.select(
        "phrases",
        F.col("mean").cast("float").alias("mean"),
        F.col("sd").cast("float").alias("sd"),
        F.col("count").cast("int").alias("count"),
        F.col("cov").cast("float").alias("cov"),
    )


def _with_variance_key(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Exact ordering key of the variance (n*s2 - s1^2) / n^2.

    The key is the integer part followed by base-2^31 digits of the
    fraction, from exact integer arithmetic, so pairs with equal variances
    get identical keys and any two different variances are told apart,
    whatever floating-point rounding would do.  Counts below 46341 use long
    arithmetic; larger counts use decimals with the same digits.
    """
    small = F.col("count") < _SMALL_COUNT
    out = df.withColumn(
        "_lq", F.when(small, F.col("count") * F.col("count"))
    ).withColumn(
        "_lr", F.when(small, F.col("count") * F.col("sum_d2") - F.col("sum_d") * F.col("sum_d"))
    ).withColumn(
        "_dq", F.when(~small, F.expr(f"CAST(count AS {_DEC}) * CAST(count AS {_DEC})"))
    ).withColumn(
        "_dr",
        F.when(~small, F.expr(f"CAST(count AS {_DEC}) * CAST(sum_d2 AS {_DEC}) - CAST(sum_d AS {_DEC}) * CAST(sum_d AS {_DEC})")),
    )
    names = ["_vk0"]
    out = out.withColumn("_vk0", F.coalesce(F.expr("_lr div _lq"), F.expr("_dr div _dq")))
    out = out.withColumn("_lr", F.expr("_lr % _lq")).withColumn("_dr", F.expr("_dr % _dq"))
    for i in range(1, _CHUNKS + 1):
        out = out.withColumn("_lt", F.expr(f"_lr * {_BASE}")).withColumn("_dt", F.expr(f"_dr * CAST({_BASE} AS {_DEC})"))
        out = out.withColumn(f"_vk{i}", F.coalesce(F.expr("_lt div _lq"), F.expr("_dt div _dq")))
        out = out.withColumn("_lr", F.expr("_lt % _lq")).withColumn("_dr", F.expr("_dt % _dq"))
        names.append(f"_vk{i}")
    return out.drop("_lq", "_lr", "_dq", "_dr", "_lt", "_dt"), names


def ranking_order(key_names: Sequence[str]) -> list[Column]:
    """sd ascending (exactly), count descending, phrases ascending."""
    return [F.col(k).asc() for k in key_names] + [F.col("count").desc(), F.col("phrases").asc()]


OUTPUT_COLUMNS = ("rank", "phrases", "mean", "sd", "count", "cov")


def steadiest(stats: DataFrame, k: int = TOP_K, by: Sequence[str] = (), min_count: int | None = None) -> DataFrame:
    """The k pairs with the lowest non-zero sd, ranked 1..k (per ``by`` group).

    With ``min_count``, the pairs seen at least that often are ranked instead,
    those that always keep one distance included.

    Without groups this is a global top-k (``TakeOrderedAndProject``).  With
    groups, ``row_number() <= k`` lets Spark insert a partial per-group limit
    before the exchange, so each task ships at most k rows per group and a
    hot group cannot overload one reducer.
    """
    ranked_pairs = varying_pairs(stats) if min_count is None else stats.where(F.col("count") >= min_count)
    keyed, key_names = _with_variance_key(ranked_pairs)
    order = ranking_order(key_names)
    if not by:
        top = keyed.orderBy(*order).limit(k)
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    else:
        w = Window.partitionBy(*by).orderBy(*order)
        ranked = keyed.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select(*by, *OUTPUT_COLUMNS)


def top_collocations(
    posts: DataFrame,
    stopwords: Iterable[str],
    k: int = TOP_K,
    by: Sequence[str] = (),
    text_col: str = "text",
    signed: bool = False,
) -> DataFrame:
    """Posts to their k steadiest collocations: tokens, pairs, moments, rank."""
    src = posts.select(*by, text_col)
    toks = tokenize_posts(src, stopwords, text_col=text_col, keep=by)
    pairs = skip_pairs(toks, keep=by, signed=signed)
    return steadiest(with_stats(pair_moments(pairs, by)), k=k, by=by)
