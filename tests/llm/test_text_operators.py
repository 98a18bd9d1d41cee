"""Operators on text against their plain statements in ``brute``, on rows made up for the tests."""

import os
import random

import brute
import pytest
from pyspark.sql import functions as F

from plangap.llm import decontamination, language_id, line_dedup, near_duplicates, pieces, substring_dedup

LANG_WORDS = {
    "en": "the house with green windows stands near this river where children were playing after school".split(),
    "de": "das große Haus steht zwischen zwei Straßen und wurde schon lange nicht mehr gestrichen".split(),
    "fr": "cette maison était vraiment très belle avant que les fenêtres soient remplacées par eux".split(),
}


def prose(seed: int, n: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(LANG_WORDS[lang]) + rng.choice(["", "", ",", "."]) for _ in range(n))


def odd_documents() -> dict:
    """Null, empty, blank, very long, repeated and nearly repeated texts."""
    shared = prose(1, 45)
    line = "A line that many of the documents repeat"
    docs = {
        0: None, 1: "", 2: " \t\n ", 3: "one", 4: "Two\nwords", 5: prose(2, 34), 6: prose(2, 34), 7: prose(3, 35), 8: prose(3, 35),
        9: f"{line}\n{prose(4, 20)}", 10: f"  {line.upper()}\t\n\n{prose(5, 20)}", 11: f"{prose(6, 20)}\n{line}\n{line}", 12: f"{shared}\n{prose(7, 50)}",
        13: f"{prose(8, 30)} {shared} {prose(9, 30)}", 14: prose(10, 30_000), 15: prose(11, 200), 16: prose(11, 200) + " extra", 17: "x" * 50_000,
        18: "É" * 19 + "\n" + "É" * 20, 19: "É" * 20, 20: "É" * 20 + " ", 21: "É" * 20, 22: "word " * 100,
    }
    return docs


@pytest.fixture(scope="module")
def docs():
    return odd_documents()


def frame(spark, docs, **extra):
    rows = [(i, t, *extra.values()) for i, t in docs.items()]
    return spark.createDataFrame(rows, "doc_id bigint, text string" + "".join(f", {c} string" for c in extra)).repartition(5)


def test_line_removal(spark, docs):
    # Columns named like added ones are replaced, others stay.
    out = line_dedup.drop_repeated_lines(frame(spark, docs, n_lines="clash", source="s"), "doc_id", "text", filter_bits=1 << 20).collect()
    want = brute.repeated_lines(docs)
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text or "") for r in out} == want
    assert {r.source for r in out} == {"s"} and [r.text for r in out if r.doc_id == 0] == [None]


def test_line_removal_with_a_full_filter(spark, docs):
    many = docs | {100 + i: "\n".join(f"{prose(i, 6)} {j}" for j in range(200)) for i in range(20)}
    out = line_dedup.drop_repeated_lines(frame(spark, many), "doc_id", "text", filter_bits=1 << 10).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text or "") for r in out} == brute.repeated_lines(many)


@pytest.mark.parametrize("broadcast", [0, 1_000_000])
def test_benchmark_passages(spark, docs, broadcast):
    items = [(1, prose(7, 12)), (2, prose(7, 12)), (3, "two WORDS"), (4, None), (5, " .,"), (10, prose(10, 400)), (11, prose(11, 9))]
    table = spark.createDataFrame(items, "item_id bigint, text string")
    out = decontamination.find_contamination(frame(spark, docs, items="clash"), "doc_id", "text", table, "item_id", "text", broadcast_windows=broadcast)
    rows = out.collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows} == brute.contamination(docs, items)
    left = brute.contamination({r.doc_id: r.clean_text for r in rows if r.n_hit}, items[:2])
    assert all(hit == 0 for _, hit, _ in left.values())


def test_benchmark_without_items(spark, docs):
    none = spark.createDataFrame([], "item_id bigint, text string")
    out = decontamination.find_contamination(frame(spark, docs), "doc_id", "text", none, "item_id", "text")
    assert out.where("n_hit > 0").count() == 0 and out.count() == len(docs)


@pytest.mark.parametrize("width", [2, 7, 35])
def test_repeated_passages(spark, docs, width):
    out = substring_dedup.remove_repeated_passages(frame(spark, docs), "doc_id", "text", width, bundle_bytes=50_000, part_hashes=5_000)
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in out.collect()} == brute.repeated_passages(docs, width)


def test_near_duplicates(spark, docs):
    many = docs | {200 + i: prose(50, 300) + f" tail{i}" for i in range(30)}
    out = near_duplicates.near_duplicate_groups(frame(spark, many), "doc_id", "text").collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in out} == brute.near_duplicates(many)


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(4)
    text = lambda: " ".join(str(rng.randrange(10**6)) for _ in range(40))
    a, b, c = text(), text(), text()
    rows = [(5, a), (3, a), (3, b), (None, b), (None, c), (None, c), (7, None), (8, ""), (9, text())] + [(3, a)] * 4
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, id string").repartition(5)
    kept = near_duplicates.drop_near_duplicates(table, "doc_id", "text")
    assert kept.columns == table.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([(3, a), (3, b), (None, c), (7, None), rows[8]], key=str)
    assert near_duplicates.drop_near_duplicates(table.limit(0), "doc_id", "text").count() == 0


def test_trie_links_find_all_pairs_within_budget(spark):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(40)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for c in centres for _ in range(12)}
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    links = near_duplicates.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "p bigint"), "p", 2, per_group=50)
    from plangap.llm.components import connected_components

    found = {r.node % 2**64: r.component for r in connected_components(links, "a", "b").collect()}
    for p in prints:
        for q in prints:
            if p != q and (p ^ q).bit_count() <= 2:
                assert found[p] == found[q]


def test_languages_of_held_out_texts(spark):
    known = [(i, prose(i, 40, lang), lang) for i, lang in enumerate(list(LANG_WORDS) * 20)]
    model = language_id.fit(spark.createDataFrame([*known, (98, None, "en"), (99, "text", None)], "id bigint, text string, lang string"), "id", "text", "lang")
    new = {1000 + i: (prose(1000 + i, 12, lang), lang) for i, lang in enumerate(list(LANG_WORDS) * 10)}
    new |= {1: (None, "und"), 2: ("", "und"), 3: ("12 + 3 = 15 !", "und"), 4: (prose(4, 90_000, "de"), "de")}
    table = spark.createDataFrame([(i, t) for i, (t, _) in new.items()], "id bigint, text string")
    out = table.select("id", language_id.predict(F.col("text"), model).alias("p")).collect()
    assert {r.id: r.p.lang for r in out} == {i: lang for i, (_, lang) in new.items()}
    assert all(0 <= r.p.score <= 1 for r in out)


def test_codewords_are_apart_for_many_languages():
    code = language_id.codewords(30).astype(int)
    agree = code @ code.T
    assert all(agree[i, j] < code.shape[1] for i in range(30) for j in range(30) if i != j)


def test_languages_without_training_rows(spark):
    model = language_id.fit(spark.createDataFrame([], "id bigint, text string, lang string"), "id", "text", "lang")
    assert spark.range(1).select(language_id.predict(F.lit("some text"), model).alias("p")).first().p.lang == "und"


def test_piece_ids_equal_those_of_the_tokenizer_library(spark, docs):
    sentencepiece = pytest.importorskip("sentencepiece")
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, vocabulary = sentencepiece.SentencePieceProcessor(model_file=path), pieces.load_vocabulary(path)
    texts = docs | {300: "日本語のテキスト。漢字", 301: "🎉 é ñ ①ﬁ", 302: "   a  b\r\n\tc", 303: "ha" * 999, 304: "f(x)[0]=y;//ok", 305: "\x00a\x00"}
    encoded = frame(spark, texts).select("doc_id", "text", pieces.encode(F.col("text"), vocabulary).alias("e"))
    for row in encoded.select("doc_id", "e", pieces.decode(F.col("e.ids"), vocabulary).alias("back")).collect():
        text = texts[row.doc_id]
        assert row.e.ids == (None if text is None else model.encode(text))
        assert row.back == text and row.e.round_trip
