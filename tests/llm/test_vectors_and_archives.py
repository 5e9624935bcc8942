"""Vector searches against brute force, and the archive round trip.  All rows are made up for the tests."""

from __future__ import annotations

import numpy as np

from ledgerline.llm import hilbert_search, kd_search, warc


def vectors(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(size=12)]) for i in range(600)]
    rows += [(600 + i, rows[50][1]) for i in range(40)]
    rows += [(700, None), (701, [0.0] * 12), (702, [float("nan")] * 12), (703, [None] * 12), (704, []), (705, [1.0])]
    return rows, spark.createDataFrame(rows, "vec_id long, vector array<double>")


def expected(rows, asked, score):
    ids = np.array([i for i, _ in rows])
    matrix = np.array([v for _, v in rows])
    found = {}
    for i in asked:
        own = score(matrix, matrix[ids == i][0])
        order = [k for k in np.lexsort((ids, -own)) if ids[k] != i][:5]
        found[i] = [int(ids[k]) for k in order]
    return found


def answers(frame):
    rows = sorted(frame.collect(), key=lambda r: (r["query_id"], r["rank"]))
    return {i: [r["vec_id"] for r in rows if r["query_id"] == i] for i in {r["query_id"] for r in rows}}


def test_largest_products_are_exact(spark, monkeypatch):
    monkeypatch.setattr(kd_search, "SHARD_VECTORS", 200)
    monkeypatch.setattr(kd_search, "LEAF_VECTORS", 16)
    rows, frame = vectors(spark)
    usable = [(i, np.floor(256 * np.array(v))) for i, v in rows if i < 700 or i == 701]
    asked = [i for i, _ in usable if i % 50 == 0]
    found = kd_search.largest_products(frame, frame.filter("vec_id % 50 = 0"))
    assert answers(found) == expected(usable, asked, lambda m, q: m @ q)


def test_nearest_with_full_reach_are_exact(spark):
    rows, frame = vectors(spark)
    usable = [(i, np.array(v) / np.linalg.norm(v)) for i, v in rows if i < 700]
    usable = [(i, v) for i, v in usable if i < 600 or i >= 600]
    asked = [i for i, _ in usable if i % 50 == 0]
    found = answers(hilbert_search.nearest_by_curves(frame, frame.filter("vec_id % 50 = 0"), curves=2, reach=24))
    wanted = expected(usable, asked, lambda m, q: np.round((m * q).sum(axis=1), 12))
    assert found == wanted


def test_ties_of_one_direction_go_to_the_smallest_ids(spark):
    base = np.random.default_rng(6).normal(size=16)
    rows = [(i, (base * 2.0 ** (i * 7 % 40)).tolist()) for i in range(40)]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = hilbert_search.nearest_by_curves(frame, frame.filter("vec_id = 39")).orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == [0, 1, 2, 3, 4]


def test_searches_of_empty_tables(spark):
    _, frame = vectors(spark)
    empty = frame.limit(0)
    assert hilbert_search.nearest_by_curves(empty, frame).count() == 0
    assert kd_search.largest_products(empty, frame).count() == 0
    assert kd_search.largest_products(frame, empty).count() == 0


def test_archives_keep_payloads_that_hold_records(spark, tmp_path):
    record = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\n"
    payloads = [record, record * 3 + "é", "", None, "WARC/1.1\r\n", "x\r\n\r\n" + record, record]
    pages = spark.createDataFrame([(i, "http://a.example/ b\r\nX: y", p, "z") for i, p in enumerate(payloads)],
                                  "page_id long, url string, html string, digest string").coalesce(1)
    warc.write_archives(pages, str(tmp_path / "archives"))
    found = {r["page_id"]: r for r in warc.read_pages(spark, str(tmp_path / "archives")).collect()}
    assert sorted(found) == list(range(7))
    for i, payload in enumerate(payloads):
        size = len((payload or "").encode())
        same = max(j for j, p in enumerate(payloads) if (p or "") == (payload or ""))
        assert found[i]["payload_bytes"] == size
        if same == i:
            assert found[i]["record_type"] == "response" and bytes(found[i]["payload"]).decode() == (payload or "")
        else:
            assert (found[i]["record_type"], found[i]["refers_to"]) == ("revisit", same)
            assert found[i]["payload_digest"] == found[same]["payload_digest"]


def test_chain_skips_unreachable_starts():
    starts = np.array([0, 10, 15, 30, 45])
    assert warc.reachable(starts, np.array([10, 30, 45, 60, 50])).tolist() == [True, True, False, True, False]
