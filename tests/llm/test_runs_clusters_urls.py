"""Periodic runs, clusters of vectors and judged urls on small made-up rows, against plain-Python versions."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from sudsflow.llm.centroids import GREATEST, cluster_vectors
from sudsflow.llm.periodic_runs import periodic_runs, runs_of_texts
from sudsflow.llm.queries import URL_RULES, periodic_run_report
from sudsflow.llm.url_trust import judged_urls

RANDOM = random.Random(13)


def all_runs(words, least=12):
    """Every stretch with a period, each with its smallest one."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(least, 2 * period):
                found.setdefault((at, end + period - at), period)
            at = max(end, at + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive_text():
    words = [str(RANDOM.randrange(RANDOM.choice([1, 2, 4, 40]))).encode() for _ in range(RANDOM.choice([0, 1, 11, 12, 60, 300]))]
    for _ in range(RANDOM.randint(0, 4)):
        if len(words) > 12:
            start, period = RANDOM.randrange(len(words)), RANDOM.randint(1, len(words) // 3)
            for i in range(start + period, RANDOM.randint(start, len(words))):
                words[i] = words[i - period]
    return words


def test_runs_match_a_scan_of_all_periods():
    for _ in range(60):
        texts = [repetitive_text() for _ in range(8)]
        assert runs_of_texts(texts) == [all_runs(words) for words in texts]


def test_long_repetitive_texts():
    assert runs_of_texts([[b"td"] * 200_000]) == [[(0, 200_000, 1)]]
    word, more = [b"a"], [b"a", b"b"]
    while len(more) < 3000:
        word, more = more, more + word
    assert runs_of_texts([more]) == [all_runs(more)]


def test_report_of_runs(spark):
    texts = [None, "", " \n", "one", "a b " * 7, "x y " * 9 + "z", "é\tü  " * 30 + "ü " * 20]
    rows = [(i, t, 5) for i, t in enumerate(texts)] + [(None, texts[5], 1), (5, texts[5], 5)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, n_runs int")
    expected = []
    for doc_id, text, _ in rows:
        words = (text or "").encode().split()
        runs = all_runs(words)
        longest = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=None)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        numbers = (*longest, 1000 * longest[1] // longest[2]) if longest else (None,) * 4
        expected.append((doc_id, len(runs), *numbers, hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept).hexdigest()))
    assert sorted(map(tuple, periodic_run_report(frame).collect()), key=str) == sorted(expected, key=str)
    assert periodic_runs(frame).where("doc_id = 5").first()["collapsed"] == "x y z"
    assert periodic_run_report(frame.limit(0)).count() == 0


def nearest(vector, centroids):
    return min((sum((a - b) ** 2 for a, b in zip(vector, c)), i) for i, c in enumerate(centroids))


@pytest.mark.parametrize("pivots", [1, 3, 16])
def test_clusters_match_comparisons_with_all_centroids(spark, pivots):
    """Groups of vectors with copies, repeated and missing ids, and rows that are no vectors."""
    centres = [[RANDOM.uniform(-1, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [x + RANDOM.gauss(0, 0.2) for x in RANDOM.choice(centres)]) for i in range(300)]
    rows += [(i, rows[0][1]) for i in range(300, 400)] + [rows[7], (9, [1e30, -1e30, 0.0, 0.0, 0.0, 0.0])]
    odd = [(500, None), (501, [1.0]), (502, [0.0] * 5 + [None]), (503, [0.0] * 5 + [math.nan]), (504, [math.inf] * 6)]
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows + odd], "vec_id long, embedding array<double>, cluster int").repartition(5)
    bounded = lambda x: math.floor(max(-GREATEST, min(GREATEST, 256 * x)))
    vectors = [(i, [bounded(x) for x in v]) for i, v in rows]
    centroids = [v for _, v in sorted(vectors, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:12]]
    for _ in range(4):
        groups = {}
        for _, v in vectors:
            groups.setdefault(nearest(v, centroids)[1], []).append(v)
        for i, members in groups.items():
            centroids[i] = [sum(x) // len(members) for x in zip(*members)]
    expected = sorted((i, *reversed(nearest(v, centroids))) for i, v in vectors)
    assigned, found = cluster_vectors(frame, dimensions=6, clusters=12, rounds=4, pivots=pivots)
    assert found == centroids
    assert sorted(map(tuple, assigned.collect())) == expected


def test_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(None, [1.0, 2.0]), (3, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assigned, centroids = cluster_vectors(frame, dimensions=2)
    assert centroids == [[256, 512]] * 2 and {r.cluster for r in assigned.collect()} == {0}
    assigned, centroids = cluster_vectors(frame, dimensions=3)
    assert centroids == [] and assigned.count() == 0 and assigned.columns == ["vec_id", "cluster", "distance"]


def test_urls_take_the_longest_rule(spark):
    """The urls are made up for the test."""
    urls = {
        "HTTP://Www.Example.NET/en/a?b#c": ("www.example.net", "/en/a", "example.net/en/", "allow"),
        "http://www.example.net/EN/a": ("www.example.net", "/EN/a", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://x.org/fr/://y.net/": ("x.org", "/fr/://y.net/", "org/fr/", "allow"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "ftp://É.org?x/fr/": ("É.org", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i, url, None, "clash") for i, url in enumerate([*urls, None])]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, verdict string")
    got = judged_urls(frame, URL_RULES)
    assert sorted(map(tuple, got.collect())) == [(i, *urls[url]) for i, url, _, _ in rows]
    assert judged_urls(frame.limit(0), URL_RULES).count() == 0


def test_distrust_goes_against_the_links(spark):
    """Two made-up hosts link to blocked ones, one of them through another; trusted hosts link to a good one."""

    def page(host, *targets):
        return f"http://{host}/", " ".join(f'<a href="http://{t}/">{t}</a>' for t in targets)

    pages = [page("bad.test"), page("near.test", "bad.test", "worse.test"), page("far.test", "near.test"), page("good.test", "fine.test"), page("fine.test")]
    pages += [page("once.test", "bad.test")] + [page("once.test")] * 9 + [page("worse.test")]
    frame = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    got = {r.host: r.verdict for r in judged_urls(frame, [("block", "bad.test/"), ("block", "worse.test/"), ("allow", "good.test/")]).collect()}
    assert got == {"bad.test": "block", "worse.test": "block", "near.test": "block", "far.test": "block", "good.test": "allow", "fine.test": "allow", "once.test": "allow"}
