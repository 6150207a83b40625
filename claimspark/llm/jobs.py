"""One function per corpus job, over a folder of Parquet tables.

Each applies its operator to a whole table and returns a row per document or
page, with digests in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.llm import block_naming, decontamination, language_id, line_dedup, neighbours, personal_data, simhash, source_mix, substring_dedup, token_files, vector_codes, warc
from claimspark.session import new_work_dir

END_ID = 2


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def tokenizer_file() -> str:
    """The tokenizer definition in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that ten documents or more share are dropped from all of them."""
    kept = line_dedup.drop_repeated_lines(table(spark, tables_dir, "documents"), min_docs=10, min_chars=1)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 20 words or more that stand earlier in the corpus are removed."""
    kept = substring_dedup.drop_repeated_passages(table(spark, tables_dir, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the item and how much of it they hold."""
    return decontamination.benchmark_matches(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")).drop("twin")


def equal_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts, and which document of each group stays."""
    return block_naming.exact_duplicates(table(spark, tables_dir, "documents"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages written as web archives and read back record by record."""
    archives = warc.write_archives(table(spark, tables_dir, "pages"), new_work_dir(spark, "web-archives"), min_revisit_bytes=0)
    return warc.read_archives(archives, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of all documents written to seekable files and read back."""
    files = token_files.write_token_files(table(spark, tables_dir, "documents"), token_files.token_folder(spark), tokenizer_file(), END_ID)
    return token_files.read_token_files(files, with_ids=False).drop("ids")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprints and the near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(table(spark, tables_dir, "documents"), shingle_words=4, radius=4)
    return groups.select("doc_id", "fingerprint", "component_id")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a network trained on three quarters of the labelled ones."""
    docs = table(spark, tables_dir, "documents")
    model = language_id.train_language_model(docs)
    return docs.select(
        "doc_id", language_id.held_out().alias("held_out"), language_id.language(model, F.col("text")).alias("found")
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = personal_data.personal_data(table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        *(personal_data.number_of("base", kind).alias(f"n_{kind}") for kind in personal_data.KINDS),
        F.sha2(personal_data.described("base"), 256).alias("base_sha256"), personal_data.described("spans").alias("spans"),
    )


def source_curriculum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes, when it is first due, and its first place in the order of training."""
    plan = source_mix.curriculum(table(spark, tables_dir, "documents"), weights=(5, 2, 1), passes=3)
    first = lambda name: F.get(name, F.lit(0))
    return plan.select("doc_id", "size", "source_size", "target", "taken", first("positions").alias("first_position"), first("places").alias("first_place"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest neighbours, among all vectors, of every hundredth one."""
    vectors = table(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 100 == 0), k=10)


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of eight parts for all vectors, and the error that they leave."""
    return vector_codes.vector_codes(table(spark, tables_dir, "embeddings"), parts=8, entries=16, rounds=6, scale=4096).drop("label")
