"""Components, alias verdicts and near vectors on small made-up tables."""

from __future__ import annotations

import numpy as np

from orderwatch.llm import near_vectors
from orderwatch.llm.components import components
from orderwatch.llm.url_filter import Rule, judge_pages


def test_components_of_paths_and_stars(spark):
    edges = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 160)] + [(200, 200), (7, 6), (7, 6)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {k: 1 for k in range(1, 41)} | {k: 100 for k in range(100, 160)}


def test_page_verdicts(spark):
    rules = [Rule("block", "bad.org", "/"), Rule("allow", "bad.org", "/fine/"), Rule("allow", "good.org", "/")]
    canonical, refresh = '<link href="{}" rel="canonical">', '<meta http-equiv=refresh content="0; url={}">'
    pages = [  # made-up pages
        (1, "http://BAD.org/x?q", "", "bad.org", "/x", "bad.org/", "block"),
        (2, "http://www.bad.org/fine/1", "", "www.bad.org", "/fine/1", "bad.org/fine/", "allow"),
        (3, "https://a.net/1#top", canonical.format("http://bad.org/y"), "a.net", "/1", None, "block"),
        (4, "https://b.net/2", refresh.format("//a.net/1"), "b.net", "/2", None, "block"),
        (5, "https://c.net/3", canonical.format("https://good.org/"), "c.net", "/3", None, "allow"),
        (6, "https://c.net/3/4", canonical.format("/3") + refresh.format("http://bad.org/z"), "c.net", "/3/4", None, "allow"),
        (7, "notbad.org/x", None, "", "", None, "allow"),
        (8, None, None, "", "", None, "allow"),
        (9, "http://notbad.org", None, "notbad.org", "", None, "allow"),
        (9, "http://notbad.org", None, "notbad.org", "", None, "allow"),
    ]
    table = spark.createDataFrame([p[:3] for p in pages], "page_id long, url string, html string")
    got = judge_pages(table, rules).collect()
    assert sorted((r.page_id, r.host, r.path, r.rule or "", r.verdict) for r in got) == sorted(
        (p[0], *p[3:5], p[5] or "", p[6]) for p in pages)
    moved = spark.createDataFrame([("http://notbad.org", "http://bad.org/w")], "url string, target string")
    assert {r.verdict for r in judge_pages(table, rules, moved).where("page_id = 9").collect()} == {"block"}
    assert judge_pages(table.limit(0), rules).collect() == []


def test_near_vectors_match_brute_force(spark, monkeypatch):
    r = np.random.default_rng(1)
    centres = r.normal(size=(12, 20))
    x = [(centres[k % 12] + r.normal(size=20) * 0.11).tolist() for k in range(300)]
    rows = [(k, v, k % 12 % 3) for k, v in enumerate(x)] + [(400 + k, x[0], 0) for k in range(5)]
    odd = [(500, None, 1), (501, [], 1), (502, [0.0] * 20, 1), (503, [float("nan")] + [1.0] * 19, 1), (504, x[1], None),
           (505, [None] + [1.0] * 19, 1), (506, [1.0, 2.0], 1), (507, [float("inf")] * 20, 1)]
    ids, label = np.array([a[0] for a in rows]), np.array([a[2] for a in rows])
    unit = np.array([a[1] for a in rows])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    group = ids.copy()
    for _ in rows:
        group = np.minimum(group, np.where(near, group, 10**6).min(1))
    expected = {i: (n, g) for i, n, g in zip(ids.tolist(), near.sum(1).tolist(), group.tolist(), strict=True)} | {a[0]: (0, a[0]) for a in odd}
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    for most in (2048, 9):
        monkeypatch.setattr(near_vectors, "MOST", most)
        got = near_vectors.near_vector_groups(table, tables=16).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in got} == expected
        assert all(r.kept == (r.vec_id == r.component_id) for r in got)
    assert near.sum() > 100 and near_vectors.near_vector_groups(table.limit(0)).collect() == []
