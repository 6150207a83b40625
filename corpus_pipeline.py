"""From raw documents to token files for training, in five stages.

Each stage reads what the one before it stored: documents whose language
cannot be told are dropped, then near duplicates, then documents that hold
benchmark passages; the rest is mixed to target weights and written as token
ids in training order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.llm import decontamination, jobs, language_id, simhash, source_mix, token_files
from claimspark.session import store


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return language_id.with_known_language(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return simhash.without_near_duplicates(docs, shingle_words=4, radius=4)


def benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return decontamination.without_benchmark(docs, jobs.table(spark, tables_dir, "benchmark"))


def source_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return source_mix.mixed_documents(docs, weights=(5, 2, 1), passes=3)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token files in the order in which the rows of ``docs`` are stored, which is that of training."""
    stored_order = (F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long"), F.col("_metadata.row_index"))
    files = token_files.write_token_files(docs, token_files.token_folder(spark), jobs.tokenizer_file(), jobs.END_ID, by=stored_order)
    return token_files.read_token_files(files, with_ids=False).drop("ids")


STAGES = [
    ("known_language", known_language),
    ("near_duplicates", near_duplicates),
    ("benchmark", benchmark),
    ("source_weights", source_weights),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables; returns the rows of the last."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), name)
    return docs
