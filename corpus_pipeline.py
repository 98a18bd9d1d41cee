"""From raw documents to encoded training text, in five stages.

Each stage takes ``(spark, docs, input_dir)`` and works on all documents that the
stage before it kept; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.llm import decontamination, language_id, line_dedup, near_duplicates
from plangap.llm.queries import encoded, is_held_out, piece_vocabulary
from plangap.session import new_work_dir
from plangap.sources.readers import read_input


def identify_language(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Reject documents without any letter, and fill in languages that are missing."""
    model = language_id.fit(docs.where(~is_held_out("doc_id")), "doc_id", "text", "lang")
    found = docs.withColumn("_p", language_id.predict(F.col("text"), model))
    known = found.where(F.col("_p.lang") != language_id.UNDETERMINED) if model.languages else found.where(F.col("text").rlike(r"\p{L}"))
    return known.select(*[F.coalesce("lang", F.when(F.lit(bool(model.languages)), F.col("_p.lang"))).alias(c) if c == "lang" else c for c in docs.columns])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Remove lines that several documents share from all but one of them."""
    cleaned = line_dedup.drop_repeated_lines(docs, "doc_id", "text")
    return cleaned.select(*[F.length("text").cast("bigint").alias(c) if c == "n_chars" else c for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest id."""
    return near_duplicates.drop_near_duplicates(docs, "doc_id", "text")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Remove documents that hold a passage of a benchmark item."""
    items = read_input(spark, input_dir, "benchmark", ["item_id", "text"])
    found = decontamination.find_contamination(docs, "doc_id", "text", items, "item_id", "text")
    return found.where(F.col("n_hit") == 0).select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Write each remaining document as piece ids."""
    return encoded(docs, piece_vocabulary()).select("doc_id", "lang", "source", "piece_ids", "n_pieces", "round_trip")


STAGES = [
    ("language", identify_language),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared folder and read again."""
    docs = read_input(spark, input_dir, "documents")
    for _, stage in STAGES:
        path = new_work_dir(spark, "stage")
        stage(spark, docs, input_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
