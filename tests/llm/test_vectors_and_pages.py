"""Vector and web page operators against plain Python over small tables.

All vectors, pages and URLs here are made up for the tests.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import random
import time

import numpy as np
from pyspark.sql import functions as F

from podium.llm import near_vectors, url_filter, vector_search, warc

VECTORS = "vec_id long, embedding array<float>, label int"
PAGES = "page_id long, url string, html string"


def vectors() -> list[tuple]:
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=8).astype("float32"), i % 3) for i in range(300)]
    rows += [(300 + i, rows[7][1] + rng.normal(0, 0.05, 8).astype("float32"), 1) for i in range(60)]
    rows += [(400 + i, rows[7][1], 1) for i in range(20)] + [(430, rows[7][1], 2), (431, 2 * rows[7][1], 1)]
    rows = [(i, [float(x) for x in v], label) for i, v, label in rows]
    nan, inf = float("nan"), float("inf")
    return rows + [(500, None, 1), (550, [0.0] * 8, 1), (501, [nan] * 8, 1), (502, [inf] + [0.0] * 7, 1), (503, [None] + [1.0] * 7, 1),
                   (504, [], 1), (505, rows[7][1], None), (450, [0.5, 0.5], 1), (506, [0.5, 0.4], 1)]


def finite(v) -> bool:
    return bool(v) and all(x is not None and math.isfinite(x) for x in v)


def test_top_k_matches_a_full_scan(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 64)
    rows = vectors()
    docs = spark.createDataFrame(rows, VECTORS).withColumn("score", F.lit("x"))
    found = vector_search.top_k(docs, F.col("vec_id") % 50 == 0)
    stored = {r["vec_id"]: r["embedding"] for r in docs.collect()}
    whole = {i: np.array([math.floor(256 * x) for x in v]) for i, v in stored.items() if finite(v)}
    expected = []
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))[:5]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, start=1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_near_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "CELL_VECTORS", 10)
    monkeypatch.setattr(near_vectors, "BLOCK_VECTORS", 16)
    docs = spark.createDataFrame(vectors(), VECTORS).withColumns({"copies": F.lit(1), "cell": F.lit(1)})
    found = {r["vec_id"]: r for r in near_vectors.near_vector_groups(docs).collect()}
    rows = [(r["vec_id"], np.array(r["embedding"], float), r["label"]) for r in docs.collect() if finite(r["embedding"]) and any(r["embedding"])]
    links = {r[0]: set() for r in vectors()}
    for a, x, i in rows:
        for b, y, j in rows:
            if a != b and i == j is not None and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93:
                links[a].add(b)
    group = {i: i for i in links}
    for _ in range(10):
        group = {i: min([group[i], *(group[j] for j in to)]) for i, to in links.items()}
    assert {i: (r["n_links"], r["component_id"], r["kept"]) for i, r in found.items()} == \
        {i: (len(to), group[i], group[i] == i) for i, to in links.items()}


def test_archives_round_trip(spark, scratch):
    pages = [(1, "http://a/é b\r\nWARC-Type: x", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b", None), (4, "http://c", ""), (5, "d", "x" * 3_000_000),
             (6, "e", "has\r\n\r\nblank lines\r\n\r\n"), (7, "f", "<p>é</p>"), (None, "g", "<p>é</p>")]
    table = spark.createDataFrame(pages, PAGES).withColumn("digest", F.lit("x"))
    for least, own in ((0, {1: 7, 2: 7, 3: 4}), (5, {1: 7, 2: 7})):
        streams = warc.write_archives(table, f"{scratch}/{least}/streams", least_bytes=least)
        records = warc.normalise_archives(streams, f"{scratch}/{least}/records")
        expected = []
        for i, _, html in pages:
            data = (html or "").encode()
            digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
            expected.append((i, len(data), digest, "revisit" if i in own else "response", own.get(i)))
        key = lambda r: (r[0] is None, r[0])
        assert sorted(map(tuple, warc.read_archives(records).collect()), key=key) == sorted(expected, key=key)
        for r in streams.collect():  # both forms hold the same records
            with gzip.open(r["path"].removeprefix("file:")) as a, gzip.open(r["path"].removeprefix("file:").replace("streams", "records")) as b:
                assert a.read() == b.read()
    empty = warc.write_archives(table.limit(0), f"{scratch}/none")
    assert warc.read_archives(warc.normalise_archives(empty, f"{scratch}/none2")).count() == 0


def test_url_rules_and_classifier(spark):
    words = "<p>" + "news shop casino photo garden " * 50 + "</p>"
    pages = [(i, f"http://{'casinoshop' if i % 2 else 'gardennews'}{i}.example.{'com/de/x' if i % 2 else 'com/fr/x'}", words) for i in range(40)]
    odd = [(100, None, None), (101, "no scheme", ""), (102, "HTTP://A.Example.ORG/es/1?x#y", ""), (103, "http://org", ""), (104, "x://org/?a://b", ""),
           (105, "http://xorg/en/1", ""), (106, "http://example.org/en/12", ""), (107, "http://casinophoto.net/x", ""), (108, "http://gardenphoto.net/x", ""), (100, None, None)]
    found = {r["page_id"]: tuple(r)[1:] for r in url_filter.filter_urls(spark.createDataFrame(pages + odd, PAGES).withColumn("rule", F.lit(1))).collect()}
    assert len(found) == len(pages) + len(odd) - 1
    assert found[100][:3] == found[101][:3] == ("", "", None) and found[100][3] in ("allow", "block")
    assert found[102] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert found[103][:3] == ("org", "", None) and found[104] == ("org", "/", "org/", "allow")
    assert found[105][2] is None and found[106][2:] == ("example.org/en/1", "block")
    assert found[107][3] == "block" and found[108][3] == "allow"
    assert url_filter.filter_urls(spark.createDataFrame([], PAGES)).count() == 0


def test_names_are_split_into_known_words():
    counts = np.zeros(url_filter.WORD_BUCKETS, np.int64)
    for word, n in (("open", 50), ("data", 60), ("opend", 1), ("ata", 1)):
        counts[url_filter.zlib.crc32(word.encode()) % url_filter.WORD_BUCKETS] = n
    assert url_filter.Segmenter(counts).split["opendata"] == ["open", "data"]


def test_splits_are_the_likeliest_of_all():
    rng, counts = random.Random(4), np.zeros(url_filter.WORD_BUCKETS, np.int64)
    known = {"".join(rng.choices("abñ语", k=rng.randint(1, 4))): rng.randint(1, 90) for _ in range(40)}
    for word, n in known.items():
        counts[url_filter.zlib.crc32(word.encode()) % url_filter.WORD_BUCKETS] = n

    def cost(words):
        seen = [(w, counts[url_filter.zlib.crc32(w.encode()) % url_filter.WORD_BUCKETS]) for w in words]
        return sum(math.log((counts.sum() + 1) / n) if n else math.log(counts.sum() + 1) + 2.5 * len(w) for w, n in seen)

    for _ in range(60):
        name = "".join(rng.choices("abñ语x", k=rng.randint(1, 9)))
        ways = [[]]
        for i, c in enumerate(name):
            ways = [w + [c] for w in ways] + ([w[:-1] + [w[-1] + c] for w in ways] if i else [])
        found = url_filter.Segmenter(counts).split[name]
        assert "".join(found) == name and math.isclose(cost(found), min(map(cost, ways)))


def test_words_of_all_scripts_count_and_open_brackets_do_not_stall(spark):
    pages = [(1, None, "<p class='x'>Niño niño 语言 a1b</p>"), (2, None, "<" * 1_000_000), (3, None, None), (4, None, "<b" * 300_000 + "w" * 90)]
    started = time.monotonic()
    counts = url_filter.page_word_counts(spark.createDataFrame(pages, PAGES))
    assert time.monotonic() - started < 30
    seen = {w: counts[url_filter.zlib.crc32(w.encode()) % url_filter.WORD_BUCKETS] for w in ("niño", "语言", "a", "class", "bwww")}
    assert seen == {"niño": 2, "语言": 1, "a": 1, "class": 0, "bwww": 0}
    assert counts.sum() == 5 + 300_000


def test_cells_are_walked_in_the_order_of_their_distance():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(3000, 6))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    index = near_vectors.MultiIndex.fit(x, 12, 0.93, 0.99)
    first, second = (((part[:, None] - book) ** 2).sum(axis=2) for part, book in zip((x[:, :3], x[:, 3:]), index.halves, strict=True))
    grid = (first[:, :, None] + second[:, None, :]).reshape(len(x), -1)
    cells = np.array(index.cells(x))
    assert 1 < index.visits < 144 and cells.shape == (len(x), index.visits)
    assert np.allclose(np.take_along_axis(grid, cells, axis=1), np.sort(grid, axis=1)[:, :index.visits])
    linked = np.argwhere(np.triu(x @ x.T >= 0.93, 1))
    met = [cells[b, 0] in cells[a] for a, b in linked]
    assert len(met) > 1000 and np.mean(met) >= 0.99


def test_no_vectors_and_repeated_rows(spark):
    none = spark.createDataFrame([], VECTORS)
    assert vector_search.top_k(none, F.lit(True)).count() == near_vectors.near_vector_groups(none).count() == 0
    twice = spark.createDataFrame([(50, [1.0, 0.0], 1)] * 2 + [(51, [1.0, 0.1], 1)] * 3, VECTORS)
    assert [tuple(r) for r in vector_search.top_k(twice, F.col("vec_id") == 50).collect()] == [(50, 1, 51, 65536)]
    groups = sorted(map(tuple, near_vectors.near_vector_groups(twice).collect()))
    assert groups == [(50, 4, 50, True)] * 2 + [(51, 4, 50, False)] * 3
