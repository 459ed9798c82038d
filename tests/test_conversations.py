"""Threads against union-find, and influence against a direct solution."""

import datetime as dt

import numpy as np
import pandas as pd

from postlens.operators.graphs import components
from postlens.operators import influence, threads
from postlens.plans import posts as P
from tests import brute

POSTS = (
    "id_str string, in_reply_to_status_id_str string, in_reply_to_user_id_str string, timestamp_ms string, "
    "user struct<id_str: string>, retweeted_status struct<id_str: string>"
)


def plain_threads(rows):
    """Threads of rows (id, answered id, account, time text) by union-find."""
    up = {}

    def root(x):
        up.setdefault(x, x)
        while up[x] != x:
            up[x] = up[up[x]]
            x = up[x]
        return x

    for i, to, *_ in rows:
        if i is not None and to is not None:
            a, b = sorted((root(i), root(to)))
            up[b] = a
    groups = {}
    for x in list(up):
        groups.setdefault(root(x), set()).add(x)
    out = set()
    for ids in groups.values():
        if len(ids) > 1:
            own = [r for r in rows if r[0] in ids]
            times = [s for r in own if (s := brute.epoch_seconds(r[3])) is not None]
            span = [dt.datetime(1970, 1, 1) + dt.timedelta(seconds=f(times)) if times else None for f in (min, max)]
            landed = {r[0] for r in own}
            out.add((min(ids), len(landed), len(ids - landed), len({r[2] for r in own} - {None}), *span))
    return out


def test_threads_of_the_table(spark, any_root):
    table = pd.read_parquet(f"{any_root}/posts.parquet").astype(object)
    table = table.where(table.notna(), None)
    rows = [(r.id_str, r.in_reply_to_status_id_str, r.user["id_str"], r.timestamp_ms) for r in table.itertuples()]
    got = [tuple(r) for r in P.reply_threads(spark, any_root).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_threads(rows)


def test_loops_long_chains_and_a_very_large_thread(spark):
    rows = [("a", "b", "u", "5"), ("b", "c", "u", None), ("c", "a", None, "x"), ("s", "s", "u", "1"), ("d", "e", "u", "9000"), ("d", "f", "v", "1000"), ("d", "f", "v", "1000")]
    rows += [(f"chain{i:03}", f"chain{i + 1:03}", f"u{i % 7}", str(i * 1000)) for i in range(150)]
    rows += [(f"star{i:05}", "post", f"u{i}", "1000") for i in range(5000)]
    table = spark.createDataFrame([(i, to, None, ms, (u,), None) for i, to, u, ms in rows], POSTS)
    assert {tuple(r) for r in threads.reply_threads(table).collect()} == plain_threads(rows)
    assert threads.reply_threads(table.limit(0)).count() == 0


def solved(rows):
    """Influence of each account by solving the linear equations; rows are (id, author, answered account, reposted id)."""
    authors = {}
    for i, u, *_ in rows:
        if i is not None and u is not None:
            authors.setdefault(i, set()).add(u)
    pairs = {(u, v) for _, u, v, _ in rows} | {(u, v) for _, u, _, again in rows for v in authors.get(again, ())}
    pairs = {(u, v) for u, v in pairs if u is not None and v is not None and u != v}
    names = sorted({x for _, u, v, _ in rows for x in (u, v)} - {None})
    at = {x: i for i, x in enumerate(names)}
    m = np.zeros((len(names), len(names)))
    for u, v in pairs:
        m[at[v], at[u]] = 1
    scaled = m / np.maximum(m.sum(axis=0), 1)
    x = np.linalg.solve(np.eye(len(names)) - 0.85 * scaled, np.full(len(names), 0.15))
    return {n: (int(m[at[n]].sum()), x[at[n]]) for n in names}


def close(got, want):
    assert {a: b for a, b, _ in got} == {a: b for a, (b, _) in want.items()}
    assert len(got) == len(want)
    for account, _, value in got:
        assert abs(value / want[account][1] - 1) <= 0.001


def test_influence_of_the_table(spark, any_root):
    table = pd.read_parquet(f"{any_root}/posts.parquet").astype(object)
    table = table.where(table.notna(), None)
    rows = [(r.id_str, r.user["id_str"], r.in_reply_to_user_id_str, (r.retweeted_status or {}).get("id_str")) for r in table.itertuples()]
    close([tuple(r) for r in P.account_influence(spark, any_root).collect()], solved(rows))


def test_influence_with_a_loop_a_chain_and_nobody(spark):
    rows = [("1", "a", "b", None), ("2", "b", "a", None), ("2", "b", "a", None), ("3", "c", None, "1"), ("4", "d", "d", "9"), ("5", None, "a", "1"), (None, "e", None, None)]
    rows += [(f"x{i}", f"u{i:02}", f"u{i + 1:02}", None) for i in range(40)]
    table = spark.createDataFrame([(i, None, v, None, (u,), (again,) if again else None) for i, u, v, again in rows], POSTS)
    close([tuple(r) for r in influence.account_influence(table).collect()], solved(rows))
    assert influence.account_influence(table.limit(0)).count() == 0


def test_a_small_graph_is_searched_in_one_task_a_round(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(40, i) for i in range(41, 60)], "a long, b long")
    tracker, sc = spark.sparkContext.statusTracker(), spark.sparkContext
    sc.setJobGroup("small-graph", "components of a small graph")
    try:
        found = {tuple(r) for r in components(links).collect()}
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert found == {(i, 0) for i in range(1, 21)} | {(i, 40) for i in range(41, 60)}
    # The first job deals out the links; each round is a job of its own.
    assert len(tracker.getJobIdsForGroup("small-graph")) <= 12
