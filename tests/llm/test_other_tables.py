"""URL lists and nearest neighbours against plain definitions."""

import datetime

import numpy as np

from noiselab.llm import neighbours, url_lists


def test_captures_are_judged_by_entries_active_when_fetched(spark):
    day = [datetime.datetime(2024, 1, d) for d in range(1, 10)]
    changes = spark.createDataFrame([
        ("bad.example", day[2], True), ("bad.example", day[5], False), ("bad.example", day[7], True),
        ("bad.example", day[7], True), ("ok.example/ads", day[0], True), (None, day[0], True), ("x.example", None, True),
        ("both.example", day[1], True), ("both.example", day[1], False), ("deep.example/a/b/c/d/e", day[0], True)], "entry string, changed_at timestamp, listed boolean")
    cases = [("http://www.BAD.example/a", 1, None), ("http://www.bad.example/a", 2, "bad.example"), ("//bad.example:80?q", 4, "bad.example"),
             ("http://bad.example", 5, None), ("http://bad.example", 8, "bad.example"), ("http://notbad.example", 3, None),
             ("https://u@ok.example/ads/1?x#y", 3, "ok.example/ads"), ("https://ok.example/adsense", 3, None),
             ("http://deep.example/a/b//c/d/e/f/g?h", 3, "deep.example/a/b/c/d/e"), ("http://deep.example/a/b/c/d", 3, None),
             ("http://deep.example/a/b/c/d/e" + "/f" * 10_000, 3, "deep.example/a/b/c/d/e"), ("http://" + "w." * 2000 + "bad.example/", 2, "bad.example"),
             ("http://both.example", 3, None), (None, 3, None), ("", 3, None), ("no url", 3, None)]
    rows = [(i, url, day[d], "extra") for i, (url, d, _) in enumerate(cases)] + [(99, "http://bad.example", None, "extra")]
    captures = spark.createDataFrame(rows + rows[:2], "page_id long, url string, fetched_at timestamp, entry string")
    found = url_lists.judge_captures(captures, changes).collect()
    assert len(found) == len(rows)
    assert {r.page_id: r.entry for r in found} == {i: c[2] for i, c in enumerate(cases)} | {99: None}
    assert all(r.blocked == (r.entry is not None) == (r.n_entries > 0) for r in found)
    unlisted = url_lists.judge_captures(captures, changes.limit(0)).collect()
    assert len(unlisted) == len(rows) and not any(r.blocked for r in unlisted)


def test_neighbours_reach_high_recall_with_exact_scores_and_ties(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 500)
    rnd = np.random.default_rng(4)
    vectors = rnd.standard_normal((2000, 16)).astype(np.float32)
    vectors[300:700] = vectors[300]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(3000, None, "x"), (3100, [0.0] * 16, "x"), (3200, [float("nan")] * 16, "x"), (3300, [None] * 16, "x"), (None, [1.0] * 16, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, block string")
    found = neighbours.nearest(table, table.where("vec_id % 100 = 0")).toPandas()
    exact, hits = vectors.astype(float), 0
    assert sorted(found.query_id.unique()) == list(range(0, 2000, 100))
    for query, own in found.sort_values("rank").groupby("query_id"):
        distance = np.sqrt(((exact - exact[query]) ** 2).sum(1))
        np.testing.assert_allclose(own.score, distance[own.vec_id], rtol=1e-12)
        distance[query] = np.inf
        best = np.lexsort((np.arange(2000), distance))[:10]
        hits += len(set(best) & set(own.vec_id))
        if 300 <= query < 700:
            assert own.vec_id.tolist() == best.tolist()
    assert hits >= 0.9 * 200
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0
