"""Trust between hosts against a plain solution, and the sample that languages are learned from."""

import random

import numpy as np

from postlens.llm import langid, url_filter

PAGES = "page_id long, url string, html string"


def settled(links, seeds, hosts):
    """Scores by solving the linear system, for links {(source, target): weight}."""
    m = np.zeros((len(hosts), len(hosts)))
    for (a, b), w in links.items():
        m[hosts.index(b), hosts.index(a)] = w
    m /= np.maximum(m.sum(0), 1e-300)
    start = np.array([seeds.get(h, 0) for h in hosts], float)
    return np.linalg.solve(np.eye(len(hosts)) - 0.85 * m, 0.15 * start / start.sum())


def test_scores_equal_the_solved_system(spark):
    draw = random.Random(3)
    hosts = [f"h{i}" for i in range(60)]
    links = {(a, b): float(draw.randint(1, 4)) for a, b in (draw.sample(hosts, 2) for _ in range(150))}
    links |= {("h0", h): 1.0 for h in hosts[1:]}
    allowed, blocked = {"h1": 3, "h2": 1}, {"h3": 2, "h4": 2}
    seeds = spark.createDataFrame([(h, allowed.get(h, 0), blocked.get(h, 0)) for h in hosts], "host string, allowed long, blocked long")
    table = spark.createDataFrame([(a, b, w) for (a, b), w in links.items()], "source string, target string, weight double")
    got = {r.host: (r.trust, r.distrust) for r in url_filter.host_scores(table, seeds, tolerance=1e-5).collect()}
    trust = settled(links, allowed, hosts)
    distrust = settled({(b, a): w for (a, b), w in links.items()}, blocked, hosts)
    np.testing.assert_allclose([got.get(h, (0, 0)) for h in hosts], np.stack([trust, distrust], 1), atol=1e-4)


def test_distrust_reaches_the_start_of_a_long_chain(spark):
    pages = [(i, f"http://site{i}.net/", f'<a href="http://site{i + 1}.net/">') for i in range(25)]
    pages += [(25, "http://site25.net/", '<a href="http://bad.com/de/">'), (26, "http://bad.com/de/x", None), (27, "http://other.net/", None)]
    # A large host, whose pages lie in many tasks.
    pages += [(100 + i, f"http://site0.net/{i}", None) for i in range(500)]
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(spark.createDataFrame(pages, PAGES)).collect()}
    assert len(got) == len(pages)
    assert [i for i, verdict in got.items() if verdict == "allow"] == [27]


def test_urls_of_empty_and_repeated_rows(spark):
    rows = [(1, "http://a.net/", None), (1, "http://a.net/", None), (None, None, "")]
    table = spark.createDataFrame(rows, PAGES).selectExpr("*", "1 as part", "'x' as host", "2 as weight")
    assert url_filter.judge_urls(table).count() == 3
    assert url_filter.judge_urls(table.limit(0)).count() == 0


def test_a_dirty_language_column_does_not_grow_the_model(spark, monkeypatch):
    monkeypatch.setattr(langid, "MOST_LANGUAGES", 2)
    rows = [(i, "the river runs past the mill", "en") for i in range(40)] + [(i, "der Fluss fließt an der Mühle vorbei", "de") for i in range(40, 70)]
    rows += [(i, "typing error", f"e{i}") for i in range(70, 90)] + [(1, "the river runs past the mill", "en")] * 50
    model = langid.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"), per_language=10)
    assert model.members == {"germanic": ["de", "en"]}
    assert model.predict("an der Mühle vorbei")[0] == "de"
