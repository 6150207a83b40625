"""Delivery-by-delivery merges into stored tables.

``claim_upsert_incremental`` merges each weekly delivery's R4 claims into the
deduplicated claim table; ``procedure_upsert_incremental`` inserts each
procedures file's new keys into the conformed procedure table.  Each run
merges one batch and records it, so rerunning a batch changes nothing; after
all batches the tables equal the full batch jobs' results.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.operators import first_per_key
from claimspark.plans import silver
from claimspark.sources import bundles, extracts
from claimspark.streaming.claim_store import ClaimStore


# Batches merged at the same time: one small batch alone leaves most of a cluster idle.
MERGES_AT_ONCE = 8


def merge_each(merge: Callable, batches: Iterable) -> None:
    """Merge every batch in a run of its own, several runs at a time.

    Batches are started in order.  None reads what another has written, so the
    stored table does not depend on which run ends first.
    """
    with ThreadPoolExecutor(MERGES_AT_ONCE) as pool:
        list(pool.map(merge, batches))


def extract_claims(bundle_files: DataFrame) -> DataFrame:
    """Claim rows of the R4 files in ``bundle_files`` (one row per Claim entry)."""
    bronze = bundles.bronze_bundles(bundle_files, "fhir_r4")
    return silver.claim_extract(bundles.resource_split(bronze))


def merge_claim_delivery(store: ClaimStore, bundle_files: DataFrame, delivery_id: int) -> bool:
    """Merge one delivery's claims into ``store``; False when it was merged before."""
    files = bundle_files.filter(F.col("delivery_id") == F.lit(delivery_id))
    return store.merge(int(delivery_id), extract_claims(files))


def claim_upsert_incremental(spark: SparkSession, bundle_files: DataFrame, root: str) -> DataFrame:
    """Merge every delivery in ``delivery_id`` order and return the final claim table."""
    store = ClaimStore(spark, root)
    r4 = bundle_files.filter(F.col("family") == F.lit("fhir_r4"))
    # Parsed and split by delivery once, so that each merge reads only its own claims.
    delivered = r4.groupBy(F.col("file_path").alias("_source_file")).agg(F.min("delivery_id").alias("delivery"))
    claims = extract_claims(r4).join(delivered, "_source_file")
    split = os.path.join(root, "split")
    claims.hint("rebalance", "delivery").write.mode("overwrite").partitionBy("delivery").parquet(split)
    columns = [c for c in claims.columns if c != "delivery"]
    by_delivery = spark.read.schema(claims.select(*columns, F.col("delivery").cast("bigint")).schema).parquet(split)
    # The delivery numbers: one small row per weekly delivery.
    deliveries = sorted(r.delivery_id for r in r4.select("delivery_id").distinct().collect())
    merge_each(lambda n: store.merge(int(n), by_delivery.filter(F.col("delivery") == n).select(*columns)), deliveries)
    return store.current()


class ProcedureStore:
    """Conformed procedures, one row per key; a key keeps the row of the earliest file that holds it.

    Each file's first rows per key are stored in a folder of the file's own.
    Merging a file reads nothing that is stored already, and merging it again
    writes the same rows to the same place.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = os.path.join(root, "procedures")

    def merge(self, source_file: str, rows: DataFrame) -> None:
        typed = silver.typed_procedures(extracts.bronze_csv_procedures(rows))
        first = first_per_key(typed, "procedure_id", silver.earliest_procedure_first())
        target = os.path.join(self.root, f"file={quote(source_file, safe='')}")
        first.select(*silver.procedure_conform_columns()).write.mode("overwrite").parquet(target)

    def table(self) -> DataFrame:
        stored = self.spark.read.parquet(os.path.join(self.root, "file=*"))
        return first_per_key(stored, "procedure_id", [F.col("_source_file")])


def procedure_upsert_incremental(spark: SparkSession, procedure_rows: DataFrame, root: str) -> DataFrame:
    """Merge every procedures file in file order and return the final table."""
    store = ProcedureStore(spark, root)
    # Split by file once, so that each merge reads only its own rows.
    split = os.path.join(root, "split")
    procedure_rows.withColumn("file", F.col("source_file")).write.partitionBy("file").parquet(split)
    by_file = spark.read.schema(procedure_rows.withColumn("file", F.col("source_file")).schema).parquet(split)
    names = [row.file for row in by_file.select("file").distinct().orderBy("file").collect()]
    merge_each(lambda name: store.merge(name, by_file.filter(F.col("file") == name).drop("file")), names)
    return store.table()
