"""Vector operators against brute force, and URL rules against a plain loop; all input is made up."""

from __future__ import annotations

import numpy as np
import pytest

from tracelake.llm import embedding_dedup, url_filter, vector_search

URLS = [None, "", "no scheme", "http://", "http://Example.NET/en/a?q#f", "https://a.example.net/en", "http://x.net", "http://x.net/",
        "ftp://badnet/", "http://b.example.com/de/1#top", "http://c.org/fr/?x", "http://org/fr/x", "http://c.org/en/", "http://net//",
        "http://example.net/en/http://other.com/de/"]


def host_path(url):
    if not url or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest] + [len(rest)])
    path = rest[end:]
    return rest[:end].lower(), path[:min([path.find(c) for c in "?#" if c in path] + [len(path)])]


def test_url_rules(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
    pages = spark.createDataFrame([(i, u, "extra") for i, u in enumerate(URLS * 2)], "page_id long, url string, host string")
    found = url_filter.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(found) == 2 * len(URLS)
    for r in found:
        host, path = host_path(r.url)
        fits = [x for x in rules if (host == x[0] or host.endswith("." + x[0])) and path.startswith(x[1])]
        best = max(fits, key=lambda x: len(x[0] + x[1]), default=None)
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, best and best[0] + best[1], best[2] if best else "allow")


def test_cascade_is_exact_over_its_universe(spark):
    rng = np.random.default_rng(1)
    keys = rng.integers(-1 << 62, 1 << 62, (20_000, 2))
    listed = rng.random(20_000) < 0.1
    universe = spark.createDataFrame([(int(a), int(b), bool(x)) for (a, b), x in zip(keys, listed, strict=True)], "h1 long, h2 long, listed boolean")
    cascade = url_filter.build_cascade(universe)
    assert len(cascade.levels) > 1
    assert (cascade.contains(keys[:, 0].view(np.uint64), keys[:, 1].view(np.uint64)) == listed).all()


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(700, 16))
    x[500:600] = x[0] + rng.normal(size=(100, 16)) * 0.05
    x[600:640] = x[1]
    rows = [(i, [float(v) for v in row], i % 3 if i < 500 else 1, "extra") for i, row in enumerate(x.astype(np.float32))]
    rows += [(700, None, 1, ""), (701, [0.0] * 16, 1, ""), (702, [float("nan")] * 16, 1, ""), (703, [None] * 16, 1, ""),
             (704, [1.0], 1, ""), (705, rows[1][1], None, "")]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, rank string")


def usable(vectors):
    rows = [r for r in vectors.collect() if r.embedding and len(r.embedding) == 16 and all(v is not None and v == v for v in r.embedding) and any(r.embedding)]
    return np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows]), [r.label for r in rows]


def test_near_duplicate_vectors_match_all_pairs(vectors, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 32)
    ids, x, labels = usable(vectors)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    same = np.array([[a == b and a is not None for b in labels] for a in labels])
    linked = (unit @ unit.T >= 0.98) & same & ~np.eye(len(ids), dtype=bool)
    root = ids.copy()
    for _ in range(len(ids)):
        root = np.minimum(root, np.where(linked, root, 1 << 60).min(axis=1))
    expected = {i: (0, i) for i in range(700, 706)} | {int(i): (int(n), int(r)) for i, n, r in zip(ids, linked.sum(axis=1), root, strict=True)}
    found = embedding_dedup.near_duplicate_vectors(vectors).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected
    assert len(found) == 706


def test_search_finds_nine_in_ten(vectors):
    ids, x, _ = usable(vectors)
    found = vector_search.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20).collect()
    hits = 0
    asked = [i for i in ids if i % 20 == 0]
    for q in asked:
        score = x @ x[ids == q][0]
        order = [int(i) for i in ids[np.lexsort((ids, -score))] if i != q][:20]
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 21)) and q not in {r.vec_id for r in own}
        assert [(-r.score, r.vec_id) for r in own] == sorted((-r.score, r.vec_id) for r in own)
        hits += len(set(order) & {r.vec_id for r in own})
    assert hits >= 0.9 * 20 * len(asked)


def test_few_and_no_vectors(vectors):
    few = vectors.where("vec_id in (0, 20, 21, 700)")
    assert sorted((r.query_id, r["rank"]) for r in vector_search.nearest(few, few).collect()) == [(0, 1), (0, 2), (20, 1), (20, 2), (21, 1), (21, 2)]
    none = vectors.where("false")
    assert vector_search.nearest(none, none).count() == 0
    assert embedding_dedup.near_duplicate_vectors(none).count() == 0


def test_a_mostly_empty_column_keeps_its_links_and_neighbours(spark):
    rows = [(i, [1.0, 2.0, 3.0 + i / 1000], 1) for i in range(3)] + [(i, None, 1) for i in range(3, 9)] + [(i, [0.0] * 4, 1) for i in range(9, 15)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_duplicate_vectors(table).collect()}
    assert found == {i: (2, 0) if i < 3 else (0, i) for i in range(15)}
    near = vector_search.nearest(table, table.where("vec_id = 0"), k=20).collect()
    assert {r.vec_id for r in near} == {1, 2}
