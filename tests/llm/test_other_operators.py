"""Sharding, web archive, vector search, page text and the pipeline, on rows made up for the tests."""

import base64
import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from plangap.llm import html_text, sharding, vector_search, web_archive
from plangap.session import new_work_dir


def test_shards_follow_weights_and_growth_moves_rows_only_into_the_new_shard(spark):
    tree = sharding.even_tree(11)
    tree[3] = sharding.Shard(tree[3].region, tree[3].rack, 3, 3.0)
    tree[4] = sharding.Shard(tree[4].region, tree[4].rack, 4, 0.0)
    rows = spark.range(20_000).withColumn("shard", F.lit("clash"))
    out = sharding.assign_shards(rows, "id", tree).withColumn("next", sharding.shard_of(F.col("id"), sharding.grown(tree))).collect()
    by = {n: sorted(r.slot for r in out if r.shard == n) for n in range(11)}
    assert all(slots == list(range(len(slots))) for slots in by.values()) and sum(map(len, by.values())) == 20_000
    assert not by[4] and 2.6 < len(by[3]) / len(by[5]) < 3.4
    assert {r.next for r in out if r.next != r.shard} == {11}


def test_reweighting_moves_rows_only_between_changed_subtrees(spark):
    tree = sharding.even_tree(12)
    region = tree[0].region
    heavier = [sharding.Shard(s.region, s.rack, s.number, 2.0 if s.region == region else 1.0) for s in tree]
    out = spark.range(5_000).select(sharding.shard_of(F.col("id"), tree).alias("a"), sharding.shard_of(F.col("id"), heavier).alias("b")).collect()
    inside = {s.number for s in tree if s.region == region}
    assert all(r.b in inside for r in out if r.a != r.b)


def test_shards_of_null_and_repeated_keys(spark):
    rows = spark.createDataFrame([(None,), (None,), (1,), (1,)], "k bigint")
    out = sharding.assign_shards(rows, "k", sharding.even_tree(2, 1, 1)).collect()
    assert len(out) == 4 and len({r.shard for r in out if r.k is None}) == 1
    assert sharding.assign_shards(rows.limit(0), "k", sharding.even_tree(2)).count() == 0


def test_archive_round_trip(spark):
    pages = {1: ("http://a", "<p>é</p>"), 2: (None, "<p>é</p>"), 3: ("http://c\r\nX: y", None), 4: ("u", ""), 5: ("u", "z" * 100_000), 6: ("u", "<p>é</p>")}
    path = new_work_dir(spark, "archive-test")
    web_archive.write_archive(spark.createDataFrame([(i, u, h) for i, (u, h) in pages.items()], "page_id bigint, url string, html string"), "page_id", "url", "html", path)
    out = {r.record_id: r for r in web_archive.read_archive(spark, path).collect()}
    assert {i: bytes(r.payload).decode() for i, r in out.items()} == {i: h or "" for i, (_, h) in pages.items()}
    assert {i: (r.record_type, r.refers_to) for i, r in out.items() if r.record_type == "revisit"} == {1: ("revisit", "6"), 2: ("revisit", "6"), 3: ("revisit", "4")}
    assert all(r.payload_digest == base64.b32encode(hashlib.sha1(bytes(r.payload)).digest()).decode() for r in out.values())
    assert out[3].url == "http://c%0D%0AX: y" and out[2].url is None
    assert bytes(out[6].record).endswith("<p>é</p>\r\n\r\n".encode()) and b"Content-Length: 9\r\n" in out[6].header
    assert spark.read.parquet(f"{path}/payloads").count() == 3


def test_archive_keeps_pages_without_an_id(spark):
    pages = [(None, "a", "own"), (None, "b", "twice"), (None, "c", "twice"), (None, "d", "shared"), (1, "e", "shared"), (None, "f", None)]
    path = new_work_dir(spark, "archive-test")
    web_archive.write_archive(spark.createDataFrame(pages, "page_id bigint, url string, html string"), "page_id", "url", "html", path)
    out = web_archive.read_archive(spark, path).collect()
    assert sorted((r.url, r.record_id, bytes(r.payload).decode()) for r in out) == [(u, i, h or "") for i, u, h in pages]
    assert {r.url: r.refers_to for r in out if r.record_type == "revisit"} == {"d": "1"}
    assert spark.read.parquet(f"{path}/payloads").count() == 4


def exact(rows: dict, query: int, k: int) -> list:
    cosine = lambda a, b: sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a) * sum(y * y for y in b))
    return sorted((-round(cosine(v, rows[query]), 12), i) for i, v in rows.items() if i != query)[:k]


def test_vector_search_recall_and_ties(spark):
    rng = np.random.default_rng(3)
    good = {i: rng.normal(size=16).astype("f4").tolist() for i in range(1500)}
    good |= {2000 + i: good[7] for i in range(700)}
    bad = {9001: None, 9002: [0.0] * 16, 9003: [None] + [1.0] * 15, 9004: [math.nan] * 16, 9005: [math.inf] * 16, 9050: [], 9051: [1.0]}
    table = spark.createDataFrame(list((good | bad).items()), "vec_id bigint, v array<float>")
    out = vector_search.nearest(table, "vec_id", "v", table.where("vec_id % 50 = 0"), block_rows=600).collect()
    queries = {i for i in good if i % 50 == 0}
    assert {r.query_id for r in out} == queries
    hits = [len({r.vec_id for r in out if r.query_id == q} & {i for _, i in exact(good, q, 5)}) for q in queries]
    assert sum(hits) / 5 / len(hits) >= 0.9
    copies = sorted((r.rank, r.vec_id) for r in out if r.query_id == 2000)
    assert copies == [(1, 7), (2, 2001), (3, 2002), (4, 2003), (5, 2004)]


def test_vectors_are_searched_among_those_of_their_length(spark):
    rng = np.random.default_rng(5)
    good = {i: rng.normal(size=(16, 3, 1)[i % 3]).tolist() for i in range(150)} | {500 + i: rng.normal(size=16).tolist() for i in range(80)} | {999: [1.0] * 7}
    table = spark.createDataFrame(list(good.items()), "vec_id bigint, v array<double>")
    out = vector_search.nearest(table, "vec_id", "v", table.where("vec_id < 30 or vec_id = 999"), share=1.0, block_rows=40).collect()
    for query in [*range(30), 999]:
        alike = {i: v for i, v in good.items() if len(v) == len(good[query])}
        assert [r.vec_id for r in sorted(out, key=lambda r: r.rank) if r.query_id == query] == [i for _, i in exact(alike, query, 5)]


def test_vector_search_of_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [0.0, 1.0])], "vec_id bigint, v array<double>")
    out = vector_search.nearest(table, "vec_id", "v", table.where("vec_id = 0")).collect()
    assert [(r.rank, r.vec_id) for r in sorted(out, key=lambda r: r.rank)] == [(1, 1), (2, 2)]
    assert vector_search.nearest(table.limit(0), "vec_id", "v", table).count() == 0


LONG = "This paragraph of the made-up page is long enough to be read as prose and it has no links at all in it. "
PAGES = {
    "<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><header><h1>Site</h1></header><nav><a href=1>Home</a></nav>"
    f"<article><header><h1>Title &amp; more</h1></header><p>One.<p>{LONG}<b>bold</b>&nbsp;end<br>next</p><aside>Read on</aside>"
    f"<div class='newsletter-box'><form>Join {LONG}</form></div></article><section id=comments><article><p>{LONG}</p></article></section>"
    "<footer>&copy; x</footer></body></html>": f"Title & more\nOne.\n{LONG}bold end next",
    f"<div class='menu'><a>a</a></div><h2>Head</h2><div>{LONG * 2}</div><div>{LONG * 3}</div><ul><li><a>x</a></li><li><a>y</a></li><li><a>z</a></li></ul>": f"Head\n{(LONG * 2).strip()}\n{(LONG * 3).strip()}",
    "": "",
    "<article><p>cut off &am": "cut off &am",
    "<nav>only menu</nav>": "",
    # Elements around the main part that are named after something else they hold.
    f"<div class='content-sidebar-wrap'><article class='post social'><h1>Title</h1><p>{LONG}</p><div class=share>Share</div></article><div class=sidebar>{LONG}</div>"
    f"<section id=comments><article><p>{LONG * 2}</p></article></section></div>": f"Title\n{LONG.strip()}",
    f"<form id=page><div class='has-sidebar'><main class='with-banner'><p>{LONG}</p><div class=related>{LONG}</div></main></div></form>": LONG.strip(),
    f"<div id='search-results'><article><p>{LONG}</p></article><article><p>Second one.</p></article></div>": f"{LONG.strip()}\nSecond one.",
    f"<div><p>{LONG * 2}</p><p>{LONG * 2}</p></div><div class=sidebar><article><p>{LONG}</p></article></div>": f"{(LONG * 2).strip()}\n{(LONG * 2).strip()}",
    # Unseen elements that are never closed, a head without end and body tags, and closed ones that hold blocks.
    f"<html><head><title>T</title><meta charset=utf-8><style>p {{}}</style><article><p>{LONG}</p></article>": LONG.strip(),
    **{f"<div><{tag}>Unseen</div><article><p>{LONG}</p><{tag}>Unseen<p>After {tag}.</p></article>": f"{LONG.strip()}\nAfter {tag}." for tag in ("button", "select", "object", "svg", "template")},
    f"<article><p>{LONG}</p><button>Unseen<template><p>Unseen</p></template><p>Seen.</p><template><article><p>{LONG}</p></article></template></article>": f"{LONG.strip()}\nSeen.",
}


def test_page_text(spark):
    table = spark.createDataFrame([(h, t) for h, t in PAGES.items()] + [(None, "")], "html string, want string")
    for row in table.withColumn("got", html_text.main_text(spark, F.col("html"))).collect():
        assert row.got == row.want


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    pytest.importorskip("sentencepiece")
    import corpus_pipeline

    rng = random.Random(9)
    vocabulary = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(2, 9))) for _ in range(3000)]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    clean = {i: text(80) for i in range(20)}
    leak, copy = text(15), text(300)
    docs = clean | {20: None, 21: "?!", 22: f"{text(30)} {leak} {text(30)}", 30: copy, 31: copy, 32: copy + " end"}
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in docs.items()], "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in out) == [*clean, 30]
    assert all(r.round_trip and r.n_pieces == len(r.piece_ids) for r in out)
