"""Web archives and nearest neighbours on small invented rows."""

import hashlib

import numpy as np

from subscriberlake.llm import neighbours, warc


def test_archive_round_trip(spark, scratch):
    long = "<p>" + "x\r\n\r\nWARC/1.1\r\n" * 20
    pages = {5: long, 3: long, 9: long, 1: "short", 2: "short", 4: None, 6: "é" * 200}
    rows = [(i, None if i == 1 else "http://e.org/a b\r\nX: y", h, "extra") for i, h in pages.items()]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, payload_digest string")
    captured = warc.captured_pages(df)
    warc.write_archives(captured, warc.mark_revisits(captured), f"{scratch}/w")
    got = {int(r["record_id"][9:]): r for r in warc.resolve_revisits(warc.read_archives(spark, f"{scratch}/w")).collect()}
    assert set(got) == set(pages)
    for i, html in pages.items():
        body = (html or "").encode()
        assert bytes(got[i]["payload"]) == body and got[i]["payload_bytes"] == len(body)
        assert got[i]["payload_digest"] == hashlib.sha256(body).hexdigest()
        assert got[i]["refers_to"] == ("urn:page:3" if i in (5, 9) else None)
    nothing = captured.limit(0)
    warc.write_archives(nothing, warc.mark_revisits(nothing), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0


def test_neighbours_against_brute_force(spark):
    random = np.random.default_rng(2)
    vectors = {i: random.normal(size=16).tolist() for i in range(1500)}
    for i in range(200, 240):
        vectors[i] = vectors[50]
    vectors |= {1500: None, 1550: [0.0] * 16, 1600: [float("nan")] * 16, 1650: [None] * 16, 1700: []}
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    rows = neighbours.nearest_neighbours(df, "vec_id % 50 = 0", shard_vectors=600, block_queries=10).collect()
    sound = {i: np.array(v) for i, v in vectors.items() if i < 1500}
    found, hits, total = {(r["query_id"], r["rank"]): r for r in rows}, 0, 0
    assert len(rows) == 5 * 30
    for q in range(0, 1500, 50):
        near = sorted((-(v @ sound[q]) / np.sqrt((v @ v) * (sound[q] @ sound[q])), i) for i, v in sound.items() if i != q)[:5]
        got = [found[q, k]["vec_id"] for k in range(1, 6)]
        hits, total = hits + len({i for _, i in near} & set(got)), total + 5
    assert hits / total >= 0.9
    assert [found[50, k]["vec_id"] for k in range(1, 6)] == [200, 201, 202, 203, 204]
    assert neighbours.nearest_neighbours(df.limit(0), "vec_id % 50 = 0").count() == 0
