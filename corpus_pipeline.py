"""Preparing a corpus for training, in five stages.

Each stage takes the documents that its predecessor kept, as a table with the
columns doc_id, text, lang, source and n_chars, and returns them in the same
form. The last one returns token ids.

Documents are dropped by their ids: rows that share an id go together, and rows
without one always stay. A null text is empty, and empty texts stay. Without
documents, every stage returns an empty table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.llm.decontamination import find_benchmark_passages
from signalframe.llm.line_dedup import repeated_lines, without_lines
from signalframe.llm.near_duplicates import near_duplicates
from signalframe.llm.pieces import MODEL_FILE, encode_pieces
from signalframe.llm.quality_model import judge_quality
from signalframe.llm.storage import stored, table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose perplexity is beyond that of trusted ones."""
    judged = judge_quality(docs, table(spark, data_dir, "labels"))
    return docs.join(judged.where("NOT kept").select("doc_id"), "doc_id", "left_anti")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out lines that an earlier document or line has. Every document stays."""
    found = repeated_lines(docs).where("n_removed > 0").select("doc_id", F.col("removed").alias("_removed"))
    text = without_lines(F.col("text"), F.coalesce("_removed", F.array().cast("array<long>")))
    cut = docs.join(found, "doc_id", "left").withColumn("text", text)
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return docs.join(near_duplicates(docs).where("NOT kept").select("doc_id"), "doc_id", "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = find_benchmark_passages(docs, table(spark, data_dir, "benchmark"))
    return docs.join(found.where("n_hit > 0").select("doc_id"), "doc_id", "left_anti")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


STAGES = [
    ("quality", keep_good),
    ("lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each stage's result before the next."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline_{name}")
    return docs
