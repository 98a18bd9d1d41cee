"""The operators of this package applied to the landed tables.

Each function takes ``(spark, input_dir)``, reads whole tables and returns one row
per document, page or found neighbour.  Long texts are represented by their
length and digest; the operators themselves return the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.llm import (
    decontamination,
    fill_in_middle,
    html_text,
    language_id,
    line_dedup,
    near_duplicates,
    pieces,
    sharding,
    substring_dedup,
    token_alignment,
    url_reputation,
    vector_search,
    web_archive,
)
from plangap.llm.url_reputation import ALLOW, BLOCK, Rule
from plangap.session import new_work_dir
from plangap.sources.readers import read_input

SHARDS = 24
PIECE_MODEL, BYTE_MODEL = "piece_bpe_32k.model", "byte_bpe_50k.json"
URL_RULES = [Rule(ALLOW, "com"), Rule(BLOCK, "example.com", "/en/"), Rule(ALLOW, "www.example.com", "/en/"), Rule(BLOCK, "net", "/es/"), Rule(BLOCK, "net", "/fr/")]
# Under these names each further label is a site of its own.
SHARED_NAMES = ["example.com", "example.net", "example.org"]


def _digest(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def is_held_out(id_col: str) -> Column:
    """A fixed quarter of the documents, kept out of training."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """The predicted language of every document, learned from those not held out."""
    docs = read_input(spark, input_dir, "documents", ["doc_id", "text", "lang"])
    model = language_id.fit(docs.where(~is_held_out("doc_id")), "doc_id", "text", "lang")
    found = docs.select("doc_id", is_held_out("doc_id").alias("held_out"), language_id.predict(F.col("text"), model).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.ambiguous")


def repeated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Lines of each document, how many of them others repeat, and the digest of the rest."""
    docs = read_input(spark, input_dir, "documents", ["doc_id", "text"])
    cleaned = line_dedup.drop_repeated_lines(docs, "doc_id", "text")
    return cleaned.select("doc_id", "n_lines", "n_dropped", _digest(F.col("text")).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Words of each document that stand in benchmark passages, and the items they come from."""
    docs = read_input(spark, input_dir, "documents", ["doc_id", "text"])
    items = read_input(spark, input_dir, "benchmark", ["item_id", "text"])
    found = decontamination.find_contamination(docs, "doc_id", "text", items, "item_id", "text")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        _digest(F.array_join("items", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """The shard and slot of every document, and its shard if there were one more.

    Only the id and the number of shards decide (law ``key``)."""
    docs = read_input(spark, input_dir, "documents", ["doc_id", "text"]).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("bigint").alias("size"), F.crc32("text").alias("text_crc32")
    )
    tree = sharding.even_tree(SHARDS)
    placed = sharding.assign_shards(docs, "doc_id", tree)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", sharding.shard_of(F.col("doc_id"), sharding.grown(tree)).alias("grown_shard")
    )


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Words of each document, how many stand in passages that recur, and the digest of the rest."""
    docs = read_input(spark, input_dir, "documents", ["doc_id", "text"])
    cleaned = substring_dedup.remove_repeated_passages(docs, "doc_id", "text")
    return cleaned.select("doc_id", "n_words", "n_removed", _digest(F.col("text")).alias("kept_sha256"))


def piece_vocabulary(model_file: str | None = None) -> pieces.Vocabulary:
    """The vocabulary in ``model_file``, by default the one in the folder that ``TOKENIZER_DIR`` names."""
    return pieces.load_vocabulary(model_file or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def document_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document as piece ids, and whether decoding them gives its text back."""
    docs = read_input(spark, input_dir, "documents", ["doc_id", "text"])
    return encoded(docs, piece_vocabulary()).select("doc_id", "piece_ids", "n_pieces", "round_trip")


def encoded(docs: DataFrame, vocabulary: pieces.Vocabulary) -> DataFrame:
    """``docs`` with ``piece_ids``, ``n_pieces`` and ``round_trip``; a null text has null ids."""
    result = docs.withColumn("_encoded", pieces.encode(F.col("text"), vocabulary))
    return result.select(
        *docs.columns,
        F.col("_encoded.ids").alias("piece_ids"),
        F.coalesce(F.size("_encoded.ids"), F.lit(0)).cast("bigint").alias("n_pieces"),
        "_encoded.round_trip",
    )


def archived_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write all pages into a web archive and describe the records read back from it."""
    path = new_work_dir(spark, "archive")
    web_archive.write_archive(read_input(spark, input_dir, "pages"), "page_id", "url", "html", path)
    records = web_archive.read_archive(spark, path)
    return records.select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").try_cast("bigint").alias("refers_to")
    )


def nearest_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """The five nearest vectors found for every fiftieth one."""
    vectors = read_input(spark, input_dir, "embeddings", ["vec_id", "embedding"])
    return vector_search.nearest(vectors, "vec_id", "embedding", vectors.where(F.col("vec_id") % 50 == 0))


def near_duplicate_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """The fingerprint of every document and its group of near duplicates."""
    docs = read_input(spark, input_dir, "documents", ["doc_id", "text"])
    groups = near_duplicates.near_duplicate_groups(docs, "doc_id", "text")
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_input(spark, input_dir, "pages", ["page_id", "url", "html"])
    texts = pages.select("page_id", "url", html_text.main_text(spark, F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def _letters(text: Column) -> Column:
    """A hash of the letters of a text; null if it has none."""
    letters = F.regexp_replace(text, r"\P{L}+", "")
    return F.when(letters != "", F.xxhash64(letters))


def _page_outcomes(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled pages by host, and how many are bad: toxic or of low quality.

    Labels are given for documents.  A page has the label of the document whose letters
    are those of its article, without heading, tags and character references."""
    article = F.regexp_extract("html", r"(?s)<article>(?:<h1>.*?</h1>)?(.*?)</article>", 1)
    counted = pages.select(url_reputation.host_of(F.col("url")).alias("host"), _letters(F.regexp_replace(article, r"<[^>]*>|&\w+;", "")).alias("key")).groupBy("host", "key").count()
    bad = F.greatest(F.coalesce("toxic", F.lit(0)), 1 - F.coalesce("quality", F.lit(1)))
    labelled = docs.select("doc_id", _letters(F.col("text")).alias("key")).where("key is not null").join(labels, "doc_id").groupBy("key").agg(F.max(bad).alias("bad"))
    return counted.join(labelled, "key").select("host", F.col("count").alias("n"), (F.col("count") * F.col("bad")).alias("bad"))


def page_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Whether each page may be used, by rules for its URL or the reputation of its host."""
    pages = read_input(spark, input_dir, "pages", ["page_id", "url", "html"])
    outcomes = _page_outcomes(pages, read_input(spark, input_dir, "documents", ["doc_id", "text"]), read_input(spark, input_dir, "labels", ["doc_id", "quality", "toxic"]))
    return url_reputation.judge_urls(pages, "page_id", "url", outcomes, URL_RULES, SHARED_NAMES)


def aligned_tokens(spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_MODEL), encoding="utf-8") as a, open(os.path.join(folder, PIECE_MODEL), "rb") as b:
        vocabularies = a.read(), b.read()
    docs = read_input(spark, input_dir, "documents", ["doc_id", "text"])
    return token_alignment.align_tokens(docs, "doc_id", "text", *vocabularies)


def middle_filled_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document prepared for fill-in-the-middle training, with the digest of the
    result and of the text restored from it."""
    docs = read_input(spark, input_dir, "documents", ["doc_id", "text"])
    made = docs.select("doc_id", fill_in_middle.fill_in_middle(F.col("text"), F.col("doc_id")).alias("made")).select("doc_id", "made.*")
    restored = fill_in_middle.restore(F.col("output"), F.col("form"))
    return made.select(
        "doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars", _digest(F.col("output")).alias("output_sha256"), _digest(restored).alias("restored_sha256")
    )
