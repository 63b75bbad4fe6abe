"""URL verdicts and neighbour search, on small rows made up here."""

import numpy as np

from cohortkit.llm.neighbours import nearest
from cohortkit.llm.urls import judge_urls

RULES = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}


def test_hosts_paths_and_rules(spark):
    urls = {None: ("", "", None), "no scheme": ("", "", None), "http://A.Example.NET/en/x?q=1": ("a.example.net", "/en/x", "example.net/en/"),
            "http://example.net": ("example.net", "", None), "https://b.net/?x://y": ("b.net", "/", "net/"), "x://notnet/": ("notnet", "/", None),
            "http://ÄB.org/fr/#a": ("Äb.org", "/fr/", "org/fr/"), "http://c.org?/fr/": ("c.org", "", None), "http://" + "a" * 5000 + ".net/\n": ("a" * 5000 + ".net", "/\n", "net/")}
    rows = [(i, u, "clash") for i, u in enumerate(urls)] * 2
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string, host string"), RULES, trees=2).collect()
    assert len(got) == len(rows)
    for r in got:
        host, path, rule = list(urls.values())[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == RULES[rule] if rule else r.verdict in ("allow", "block")


def test_trees_learn_what_rules_teach(spark):
    rows = [(i, f"http://h{i}.net/{'x9' * 20}?a={i}&b=2" if i % 2 else f"http://h{i}.org/fr/page") for i in range(400)]
    rows += [(1000, "http://other.com/" + "x9" * 20 + "?a=1&b=2"), (1001, "http://other.com/fr/page")]
    got = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string"), RULES, trees=5).where("page_id >= 1000").collect()}
    assert got == {1000: "block", 1001: "allow"}


def test_without_labelled_urls(spark):
    table = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    assert judge_urls(table, RULES).first().verdict == "allow" and not judge_urls(table.limit(0), RULES).count()


def test_neighbours(spark):
    random = np.random.default_rng(4)
    vectors = random.normal(size=(3000, 16)).round(3).tolist()
    vectors[100] = vectors[7] = vectors[8] = vectors[9] = vectors[2000]  # copies tie, and the smaller identifiers win
    odd = [None, [], [0.0] * 16, [1.0] * 15 + [None], [float("nan")] * 16, [float("inf")] + [1.0] * 15]
    rows = list(enumerate(vectors)) + [(50 * (100 + i), v) for i, v in enumerate(odd)] + [(None, vectors[0])]
    got = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), candidates=6000, leaf_size=20).collect()
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = {}
    for r in sorted(got, key=lambda r: r["rank"]):
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert abs(r.score - unit[r.query_id] @ unit[r.vec_id]) < 1e-12
    hits = 0
    for q in range(0, 3000, 50):
        cosines = (unit @ unit[q]).round(12)
        cosines[q] = -2
        hits += len(set(np.lexsort((np.arange(3000), -cosines))[:5]) & set(found[q]))
    assert set(found) == set(range(0, 3000, 50)) and hits >= 0.9 * 5 * 60
    assert found[100][:4] == [7, 8, 9, 2000]


def test_search_widens_until_it_finds_enough(spark):
    vectors = np.random.default_rng(6).normal(size=(6000, 24))  # without structure, so near vectors lie in many leaves
    got = nearest(spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>"), candidates=300, leaf_size=20).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit[::50] @ unit.T
    cosines[np.arange(120), np.arange(0, 6000, 50)] = -2
    true = {(50 * q, i) for q, row in enumerate(np.argsort(-cosines, axis=1)[:, :5].tolist()) for i in row}
    assert len(true & {(r.query_id, r.vec_id) for r in got}) >= 0.9 * len(true)


def test_fewer_rows_than_neighbours(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0])], "vec_id long, embedding array<float>")
    assert [(r.vec_id, r.score) for r in nearest(table).collect()] == [(1, 0.0)]
    assert not nearest(table.limit(0)).count()
