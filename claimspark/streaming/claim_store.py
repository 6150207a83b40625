"""Tables that grow batch by batch.

A batch (a weekly delivery, or one micro-batch of a stream) writes only its own
rows, into a folder of its own, and reads nothing that is stored already.  The
current table is one aggregation over all batches.  A batch that is merged
again, or was stopped half-way, overwrites its folder with the same rows.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.plans import silver


def _fs_path(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return fs.exists(hpath)


def write_layer(df: DataFrame, path: str, layer: int) -> None:
    """Write (or rewrite) the rows of one batch: the folder ``layer=<n>`` under ``path``."""
    df.write.mode("overwrite").parquet(os.path.join(path, f"layer={int(layer)}"))


class MergeLog:
    """The batches whose rows are complete, as one empty marker file each."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def __contains__(self, layer: int) -> bool:
        return _exists(self.spark, os.path.join(self.path, str(int(layer))))

    def record(self, layer: int) -> None:
        fs, marker = _fs_path(self.spark, os.path.join(self.path, str(int(layer))))
        fs.create(marker, True).close()


class LatestTable:
    """A keyed table in which a key's row from the latest batch counts."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.spark = spark
        self.path = path
        self.key = key

    def layer(self, n: int) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.path, f"layer={int(n)}"))

    def write(self, df: DataFrame, layer: int) -> None:
        write_layer(df, self.path, layer)

    def current(self, before: int | None = None) -> DataFrame | None:
        """One row per key, from the batches numbered below ``before`` (by default all); None if nothing is stored."""
        if not _exists(self.spark, self.path):
            return None
        rows = self.spark.read.parquet(self.path)
        if before is not None:
            rows = rows.filter(F.col("layer") < F.lit(before))
        values = [c for c in rows.columns if c not in (self.key, "layer")]
        return rows.groupBy(self.key).agg(F.max_by(F.struct(*values), "layer").alias("s")).select(self.key, "s.*")


class ClaimStore:
    """The deduplicated claim table, merged one batch at a time.

    Each batch stores its own winner per claim id with the number of versions
    it saw.  Deduplicating those winners gives the same table as deduplicating
    all claims at once, however the input was split into batches.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.claims_path = os.path.join(root, "claims")
        self.quarantine_path = os.path.join(root, "quarantine")
        self.log = MergeLog(spark, os.path.join(root, "merged"))

    def merge(self, layer: int, extracted: DataFrame) -> bool:
        """Merge the extracted claim rows of one batch; False if already merged."""
        if layer in self.log:
            return False
        extracted = extracted.persist()
        winners = silver.claim_dedup(silver.claims_passing(extracted))
        with ThreadPoolExecutor(1) as beside:
            quarantined = beside.submit(write_layer, silver.claim_quarantine(extracted), self.quarantine_path, layer)
            write_layer(winners, self.claims_path, layer)
            quarantined.result()
        extracted.unpersist()
        self.log.record(layer)
        return True

    def current(self, before: int | None = None) -> DataFrame:
        """The deduplicated claims of the batches numbered below ``before`` (by default all)."""
        rows = self.spark.read.parquet(self.claims_path)
        if before is not None:
            rows = rows.filter(F.col("layer") < F.lit(before))
        return silver.claim_dedup(rows)

    def quarantined(self) -> DataFrame:
        return self.spark.read.parquet(self.quarantine_path)
