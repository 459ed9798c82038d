"""URL filters: allow and block rules, and trust that spreads over links between hosts.

Rules decide the urls that they fit.  For the others, two personalised
PageRanks run over the graph of hosts: trust flows from allowed hosts along
links, and distrust flows from blocked hosts back to those who link to them.
A host that is more distrusted than trusted is blocked.

Everything here is DataFrame operations.  The graph has one edge for each pair
of linked hosts, however many pages link them, so a large host is no larger
than its number of neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.session import written, written_and_seen

#: (verdict, host and path).  A rule fits its host and all subdomains, and paths that start with its path.
RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]

FOLLOWED = 0.85
#: Scores have settled when a round adds no more than this share of what the seeds gave.
TOLERANCE = 0.01
#: Rounds that one job works out.
ROUNDS = 8
#: Parts that the links or pages of one host are dealt to at most.
PARTS = 64
#: A host is blocked if distrust makes up more than this share of its trust and distrust.
MOST_DISTRUST = 0.5

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: list[tuple[str, str]], value: int) -> Column:
    """Part ``value`` of the longest rule that fits, or null.

    The rules become one expression, which suits up to some hundreds of them.
    """
    whens = []
    for rule in sorted(rules, key=lambda r: -len(r[1])):
        its_host, slash, its_path = rule[1].partition("/")
        fits = ((host == its_host) | host.endswith(f".{its_host}")) & path.startswith(slash + its_path)
        whens.append(F.when(fits, F.lit(rule[value])))
    return F.coalesce(*whens, F.lit(None).cast("string"))


def host_links(pages: DataFrame) -> DataFrame:
    """Edges (source, target, weight) between hosts: links in pages, and from a host to its parent domain.

    The second kind joins hosts that pages do not link: who runs
    ``blog.example.net`` also answers for ``example.net``.
    """
    targets = F.expr(r"""regexp_extract_all(html, '(?i)href\\s*=\\s*["\']?\\s*([a-z]+://[^"\'\\s>]+)', 1)""")
    linked = pages.select(F.col("host").alias("source"), F.explode(F.array_distinct(F.transform(targets, host_of))).alias("target"))
    linked = linked.groupBy("source", "target").agg(F.count("*").cast("double").alias("weight"))
    hosts = pages.select("host").distinct().where("host like '%.%.%'")
    parents = hosts.select(F.col("host").alias("source"), F.regexp_extract("host", r"^[^.]*\.(.*)$", 1).alias("target"), F.lit(1.0).alias("weight"))
    both_ways = parents.unionByName(parents.select(F.col("target").alias("source"), F.col("source").alias("target"), "weight"))
    return linked.unionByName(both_ways).where("source != target and source != '' and target != ''").groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def host_scores(links: DataFrame, seeds: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Trust and distrust of each host.

    ``seeds`` has host, ``allowed`` and ``blocked``: how many of its pages rules
    allow and block.  Every round passes on what the last one added.  Rounds end
    when no further host is reached and all that was added is at most ``tolerance``
    of what the seeds gave.  Scores are written down every few rounds, so that a
    lost executor costs no more than those.
    """
    flows = links.select(F.lit("trust").alias("kind"), "source", "target", "weight").unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), "weight")
    )
    out = flows.groupBy("kind", "source").agg(F.sum("weight").alias("total"))
    part = F.pmod(F.xxhash64("target"), F.lit(PARTS)).cast("int").alias("part")
    shares = flows.join(out, ["kind", "source"]).select("kind", "source", "target", part, (FOLLOWED * F.col("weight") / F.col("total")).alias("share"))
    given = seeds.select("host", F.expr("stack(2, 'trust', double(allowed), 'distrust', double(blocked)) as (kind, seed)")).where("seed > 0")
    given = given.join(F.broadcast(given.groupBy("kind").agg(F.sum("seed").alias("total"))), "kind").select("kind", "host", ((1 - FOLLOWED) * F.col("seed") / F.col("total")).alias("score"))

    # A host's links are dealt to parts; a row to itself, in part -1, carries its sum and tells the parts.
    ends = shares.select("kind", "source", "part").unionByName(shares.select("kind", F.col("target").alias("source"), F.lit(-1).alias("part")))
    ends = ends.unionByName(given.select("kind", F.col("host").alias("source"), F.lit(-1).alias("part")))
    stays = ends.groupBy("kind", "source").agg(F.array_union(F.array(F.lit(-1)), F.collect_set("part")).alias("parts"))
    steps = shares.withColumn("parts", F.lit(None).cast("array<int>")).unionByName(
        stays.select("kind", "source", F.col("source").alias("target"), F.lit(-1).alias("part"), F.lit(None).cast("double").alias("share"), "parts")
    )
    steps = written(steps, "host_links")
    known = steps.where("part = -1").select("kind", F.col("source").alias("host"), "parts")

    scores, before = given.withColumn("added", F.col("score")), None
    while True:
        scores = scores.join(known, ["kind", "host"])
        for _ in range(ROUNDS):
            passed = scores.select("kind", F.col("host").alias("source"), "score", "added", F.explode("parts").alias("part")).join(steps, ["kind", "source", "part"])
            sums = passed.groupBy("kind", F.col("target").alias("host")).agg(
                F.coalesce(F.sum(F.when(F.col("part") == -1, F.col("score"))), F.lit(0.0)).alias("kept"),
                F.coalesce(F.sum(F.col("share") * F.col("added")), F.lit(0.0)).alias("added"),
            )
            scores = sums.select("kind", "host", (F.col("kept") + F.col("added")).alias("score"), "added").join(known, ["kind", "host"])
        scores, (added, reached) = written_and_seen(scores.drop("parts"), "host_scores", F.sum("added"), F.count(F.lit(1)))
        if (added or 0.0) <= tolerance and reached == before:
            break
        before = reached
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0))
    return scores.groupBy("host").agg(of("trust").alias("trust"), of("distrust").alias("distrust"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]] | None = None) -> DataFrame:
    """Per page: host, path, the rule that fits its url, and the verdict.

    A url that is null or has no ``://`` has an empty host, fits no rule and is
    allowed, as is a host that neither trust nor distrust reaches.  Repeated
    rows are judged each by itself.
    """
    rules = RULES if rules is None else rules
    placed = pages.select("page_id", "html", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    part = F.pmod(F.xxhash64("page_id"), F.lit(PARTS)).alias("part")
    ruled = placed.select("page_id", "host", "path", part, *(rule_for(F.col("host"), F.col("path"), rules, i).alias(name) for i, name in enumerate(("ruled", "rule"))))
    hosts = ruled.groupBy("host").agg(F.count(F.when(F.col("ruled") == "allow", 1)).alias("allowed"), F.count(F.when(F.col("ruled") == "block", 1)).alias("blocked"), F.collect_set("part").alias("parts"))
    scores = host_scores(host_links(placed), hosts)
    blocked = scores.where(F.col("distrust") > MOST_DISTRUST * (F.col("trust") + F.col("distrust"))).select("host")
    # A verdict goes to each part that holds pages of the host, so that a large host is not one task's work.
    spread = blocked.join(hosts, "host").select("host", F.explode("parts").alias("part"), F.lit("block").alias("spread"))
    return ruled.join(spread, ["host", "part"], "left").select("page_id", "host", "path", "rule", F.coalesce("ruled", "spread", F.lit("allow")).alias("verdict"))
