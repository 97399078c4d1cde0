"""Boilerplate lines and vector search against brute force on small rows."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from tributary.llm.boilerplate import drop_boilerplate, page_host, visible_text
from tributary.llm.neighbours import estimates, encode, nearest


def without_boilerplate(rows, ratio, least):
    pages, lines = defaultdict(set), defaultdict(set)
    for _, text, host, _ in rows:
        pages[host].add(text)
        for line in (text or "").split("\n"):
            lines[host, line.strip(" ")].add(text)
    bad = {k for k, v in lines.items() if k[1] and len(v) >= least and len(v) > ratio * len(pages[k[0]])}
    return [
        (i, None if t is None else "\n".join(x for x in t.split("\n") if (h, x.strip(" ")) not in bad), h, s)
        for i, t, h, s in rows
    ]


def test_boilerplate(spark):
    rows = [(i, f"Menu\nstory {i}\n\n Share  \nrare {i // 2}", "a", "x") for i in range(12)]
    rows += [(100 + i, "Menu\ncaptured again", "b", None) for i in range(20)] + [(200, "Menu\nstory", "b", "y")]
    rows += [(300 + i, f"Home\n{i}", None, "z") for i in range(4)] + [(None, None, None, None), (400, "", "a", "x"), (1, rows[1][1], "a", "x")]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, site string, page string")
    got = drop_boilerplate(frame, "site", ratio=0.3, least_pages=3)
    assert got.columns == frame.columns
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(without_boilerplate(rows, 0.3, 3), key=repr)
    assert drop_boilerplate(frame.limit(0), "site").count() == 0


def test_boilerplate_of_small_sites(spark):
    rows = [(i, f"Menu\nstory {i}\nrare {min(i, 22)}", "24 pages", "x") for i in range(24)]
    rows += [(100 + i, f"Menu\n{'Topics' if i < 3 else i}\nstory {i}", "24 stories", "x") for i in range(24)]
    rows += [(200 + i, f"Home\nstory {i}", "3 pages", "x") for i in range(3)] + [(300, "Home\nstory", "1 page", "x")] * 2
    got = {r["doc_id"]: r["text"] for r in drop_boilerplate(spark.createDataFrame(rows, "doc_id int, text string, site string, page string"), "site").collect()}
    assert got[0] == "story 0\nrare 0" and got[23] == "story 23\nrare 22"  # on 2 of 24 pages
    assert got[100] == "story 0" and got[103] == "3\nstory 3"  # on 3 of 24 pages
    assert got[200] == "story 0" and got[300] == "Home\nstory"


def test_visible_text(spark):
    html = "<head><title>T</title><style>p{}</style></head><!-- x --><p>a <b>b</b> &amp; c<br>d<script>var t='</p>';</script></p>"
    row = spark.createDataFrame([(html, "HTTP://WWW.Example.com:80/x?y#z"), (None, "not an address")], "html string, url string")
    got = row.select(visible_text(), page_host()).collect()
    assert got[0][0].split() == ["T", "a", "b", "&", "c", "d"] and got[0][0].strip().count("\n") == 2
    assert got[0][1] == "www.example.com" and tuple(got[1]) == (None, None)


def exact_neighbours(rows, k):
    usable = {i: v for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    out = {}
    for q, v in usable.items():
        if q % 50 == 0:
            near = [
                (-sum(a * b for a, b in zip(v, w, strict=True)) / math.sqrt(sum(a * a for a in v)) / math.sqrt(sum(b * b for b in w)), i)
                for i, w in usable.items() if i != q and len(w) == len(v)
            ]
            out[q] = [(i, -s) for s, i in sorted((round(s, 12), i) for s, i in near)[:k]]
    return out


def test_nearest_on_odd_rows(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=16).tolist()) for i in range(300)]
    rows += [(1000 + i, rows[0][1]) for i in range(20)] + [(1050, rows[0][1]), (50_000, [1.0, 2.0]), (50_001, [2.0, 1.0])]
    rows += [(2000, None), (2050, []), (2100, [0.0] * 16), (2150, [float("nan")] * 16), (2200, [None] + [1.0] * 15), (None, [1.0] * 16)]
    rows += [rows[3]]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = defaultdict(list)
    for r in nearest(frame, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
        assert r["rank"] == len(got[r["query_id"]])
    stored = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    expected = exact_neighbours(stored, 5)
    assert set(got) == {q for q, near in expected.items() if near}
    for q, near in got.items():
        assert [i for i, _ in near] == [i for i, _ in expected[q]]
        assert np.allclose([s for _, s in near], [s for _, s in expected[q]], atol=1e-9)
    assert nearest(frame.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_bounds_hold():
    rng = np.random.default_rng(4)
    data, queries = rng.normal(size=(2000, 64)), rng.normal(size=(50, 64))
    guess, error = estimates(*encode(data), queries)
    true = (queries / np.linalg.norm(queries, axis=1)[:, None]) @ (data / np.linalg.norm(data, axis=1)[:, None]).T
    assert (np.abs(guess - true) <= error).mean() > 0.99


def test_recall_on_the_embedding_table(spark, sf001):
    frame = spark.read.parquet(os.path.join(sf001, "embeddings.parquet"))
    expected = exact_neighbours([(r["vec_id"], r["embedding"]) for r in frame.collect()], 5)
    got = {(r["query_id"], r["vec_id"]) for r in nearest(frame, F.col("vec_id") % 50 == 0).collect()}
    wanted = {(q, i) for q, near in expected.items() for i, _ in near}
    assert len(got & wanted) >= 0.99 * len(wanted) == 0.99 * len(got)
