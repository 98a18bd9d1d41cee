"""URL filter, token alignment and fill-in-the-middle texts, on rows made up for the tests."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from alignment_by_hand import alignment
from pyspark.sql import functions as F

from plangap.llm import fill_in_middle, token_alignment, url_reputation
from plangap.llm.url_reputation import ALLOW, BLOCK, Rule

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
RULES = [Rule(ALLOW, "com"), Rule(BLOCK, "example.com", "/en/"), Rule(ALLOW, "www.example.com", "/en/"), Rule(BLOCK, "net", "/es/")]
URLS = {
    "https://www.example.com/en/1?x": ("www.example.com", "/en/1", "www.example.com/en/", ALLOW),
    "http://a.WWW.Example.com/en/": ("a.www.example.com", "/en/", "www.example.com/en/", ALLOW),
    "http://example.com/en/a://b#c": ("example.com", "/en/a://b", "example.com/en/", BLOCK),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
    "http://example.com": ("example.com", "", None, ALLOW),
    "http://net/es/": ("net", "/es/", "net/es/", BLOCK),
    "http://x.net/ES/": ("x.net", "/ES/", None, ALLOW),
    "http://É.org/é\n/?q": ("É.org", "/é\n/", None, ALLOW),
    "example.com/en/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def outcomes(spark, rows):
    return spark.createDataFrame(rows, "host string, n int, bad int")


def test_rules_and_parts_of_urls(spark):
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate([*URLS, *URLS])], "page_id int, url string, host string")
    out = url_reputation.judge_urls(pages, "page_id", "url", outcomes(spark, []), RULES).collect()
    assert sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in out) == [(i, *want) for i, want in enumerate([*URLS.values(), *URLS.values()])]
    assert url_reputation.judge_urls(pages.limit(0), "page_id", "url", outcomes(spark, []), RULES).count() == 0


def test_hosts_are_judged_by_their_own_pages_and_those_of_their_domain(spark):
    rows = [(f"www.good{i}.org", 40, i % 3) for i in range(30)] + [("www.bad.org", 30, 30), ("blog.bad.org", 30, 29), ("m.bad.org", 0, 0), ("once.org", 1, 1), ("a.site.co.uk", 20, 20)]
    rows += [("www.bad.org", 10, 9)]
    found = {r.host: r for r in url_reputation.host_reputation(outcomes(spark, rows), ["co.uk"]).collect()}
    assert len(found) == 35 and found["www.bad.org"].n == 40
    assert found["www.bad.org"].risk > 0.8 and found["a.site.co.uk"].risk > 0.5
    # One bad page says little; a host without any takes after its domain.
    assert found["once.org"].risk < 0.5 < found["m.bad.org"].bad_share and found["www.good2.org"].bad_share < 0.1
    pages = spark.createDataFrame([(1, "http://www.bad.org/x"), (2, "http://once.org/"), (3, "http://new.org/"), (4, "http://www.good1.org/")], "id int, u string")
    verdicts = {r.id: r.verdict for r in url_reputation.judge_urls(pages, "id", "u", outcomes(spark, rows)).collect()}
    assert verdicts == {1: BLOCK, 2: ALLOW, 3: ALLOW, 4: ALLOW}


def test_the_bound_is_rarely_undercut(spark):
    draws = np.random.default_rng(1)
    for bad, good in ((3, 1), (5, 2), (10, 10), (30, 3), (900, 100)):
        bound = spark.range(1).select(url_reputation.low_bound(F.lit(bad / (bad + good)), F.lit(float(bad + good)))).first()[0]
        assert (draws.beta(bad, good, 100_000) < bound).mean() < 0.07


def vocabularies() -> tuple[str, str]:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def odd_texts() -> list:
    rng = random.Random(4)
    words = "the house; stands near 1234 RIVERS, où l'été était très doux: die Straße 東京の空 привет <|endoftext|> <s> 👩‍👩‍👧 {x}\r\n don't  \t".split(" ")
    mixed = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 60))) for _ in range(60)]
    signs = ["".join(chr(rng.choice([rng.randrange(1, 0x300), rng.randrange(0x2000, 0x3100), rng.randrange(0x1F300, 0x1F700)])) for _ in range(50)) for _ in range(60)]
    return [None, "", " ", "   ", "\n", "a", "a▁b", "x\0y", "a  b   c", " " * 5001, "ab" * 20_000, mixed[0], mixed[0], *mixed, *signs, " ".join(mixed * 20)]


def test_token_alignment(spark):
    byte_json, piece_model = vocabularies()
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id int, t string, n_a string").repartition(5)
    with open(byte_json, encoding="utf-8") as a, open(piece_model, "rb") as b:
        contents = a.read(), b.read()
    out = token_alignment.align_tokens(docs, "doc_id", "t", *contents).collect()
    assert [tuple(r)[1:] for r in sorted(out, key=lambda r: r.doc_id)] == alignment(texts, byte_json, piece_model)
    assert token_alignment.align_tokens(docs.limit(0), "doc_id", "t", *contents).count() == 0


def test_fill_in_middle(spark):
    rng = random.Random(2)
    blanks = [" ", "\n", "\t ", " \r\n", "\x0b"]
    texts = [None, "", " ", " \n ", "word", "a b ", "  a", "x" * 70_000, "has <P> in it", "é\u00a0ü 👩‍👧 ö", "near < P> <S"] + [
        "".join(rng.choice(blanks) + "wörd"[: rng.randint(0, 4)] for _ in range(rng.randint(1, 40))) for _ in range(300)
    ]
    texts.append(" ".join(texts[20:]) * 100)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id int, text string, form string").repartition(3)
    made = docs.select("doc_id", fill_in_middle.fill_in_middle(F.col("text"), F.col("doc_id")).alias("made")).select("doc_id", "made.*")
    forms = set()
    for r in made.withColumn("back", fill_in_middle.restore(F.col("output"), F.col("form"))).collect():
        text = texts[r.doc_id] or ""
        units = UNIT.findall(text)
        digest = hashlib.sha256(f"42:{r.doc_id}".encode()).hexdigest()
        draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
        first, second = sorted(d % (len(units) + 1) for d in draws[:2])
        p, m, s = ("".join(x) for x in (units[:first], units[first:second], units[second:]))
        form = "plain" if not text or "<P>" in text or draws[2] % 100 >= 50 else "spm" if draws[3] % 100 < 80 else "psm"
        output = {"plain": text, "psm": f"<P>{p}<S>{s}<M>{m}", "spm": f"<S>{s}<P>{p}<M>{m}"}[form]
        lengths = (None, None) if form == "plain" else (len(p), len(m))
        assert (r.units, r.form, r.prefix_chars, r.middle_chars, r.output, r.back) == (len(units), form, *lengths, output, text)
        forms.add(form)
    assert forms == {"plain", "psm", "spm"}
    without_key = docs.limit(1).select(fill_in_middle.fill_in_middle(F.lit("a b c"), F.lit(None)).alias("made")).first().made
    assert without_key.units == 3
    assert made.limit(0).count() == 0
