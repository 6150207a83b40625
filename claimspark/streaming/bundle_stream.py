"""Structured Streaming over landed bundle files.

Landed bundle-file rows arrive as Parquet files in a landing folder; the
stream reads them in arrival order (oldest file first, a bounded number per
micro-batch).  Each micro-batch, identified by its epoch id:

* appends the bronze rows of files not seen in earlier batches (a file
  listed twice counts once) as the epoch's bronze layer;
* merges their claims into the claim store (claims without id are
  quarantined, not stored);
* notes the paths of its files, for later batches to leave out.

The daily intake is read from the stored claims.  The latest version of a claim
counts, so late files update earlier days instead of being dropped.

A micro-batch works on its own rows, parses them once and writes all its tables
side by side; of earlier batches it reads only the noted paths.

The stream's checkpoint records consumed files and committed epochs; every
write of an epoch is an overwrite of that epoch's layer and the claim merge
is logged by epoch, so a batch replayed after a restart changes nothing.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.functions import exact_sum, parse_instant, to_amount, utc_date
from claimspark.plans import silver
from claimspark.sources import bundles
from claimspark.streaming.claim_store import ClaimStore, _exists, write_layer

BUNDLE_FILE_SCHEMA = (
    "file_path string, family string, delivery_id bigint, sender_id string, "
    "landed_ts timestamp, content string"
)

LATE_AFTER_DAYS = 30


def _intake_rows(claims: DataFrame) -> DataFrame:
    """What each stored claim adds to the daily intake (date, amount, lateness), with the order of its version."""
    c = claims.select(
        "claim_id",
        F.from_json("claim_payload", "created STRING, total STRUCT<value: STRING>").alias("c"),
        "_ingest_ts",
        F.struct(*silver.LATEST_KEYS).alias("version"),
    )
    created = parse_instant(F.col("c.created"))
    late = F.col("_ingest_ts") > created + F.expr(f"INTERVAL {LATE_AFTER_DAYS} DAYS")
    return c.select(
        "claim_id",
        "version",
        F.struct(
            utc_date(created).alias("created_date"),
            to_amount(F.col("c.total.value")).alias("amount"),
            F.coalesce(late, F.lit(False)).alias("is_late"),
        ).alias("intake"),
    )


class BundleStream:
    """State of the streaming ingest under one folder."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir
        self.bronze_path = os.path.join(state_dir, "bronze_fhir_r4")
        self.paths_path = os.path.join(state_dir, "file_paths")
        self.checkpoint = os.path.join(state_dir, "checkpoint")
        self.claims = ClaimStore(spark, os.path.join(state_dir, "claim_store"))

    def _unseen(self, files: DataFrame, epoch_id: int) -> DataFrame:
        """``files`` without those that an earlier batch has stored."""
        if not _exists(self.spark, self.paths_path):
            return files
        noted = self.spark.read.schema("file_path string, epoch bigint").parquet(self.paths_path)
        return files.join(noted.filter(F.col("epoch") < F.lit(epoch_id)), "file_path", "left_anti")

    def _note_paths(self, bronze: DataFrame, epoch_id: int) -> None:
        """All batches share one folder, which is quicker to list than a folder each; a replayed batch notes its paths again."""
        paths = bronze.select(F.col("_source_file").alias("file_path"), F.lit(epoch_id).cast("bigint").alias("epoch"))
        paths.hint("rebalance").write.mode("append").parquet(self.paths_path)

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        files = self._unseen(batch.filter(F.col("family") == F.lit("fhir_r4")), epoch_id)
        bronze = bundles.bronze_bundles(files, "fhir_r4", stored=False).persist()
        try:
            with ThreadPoolExecutor(2) as beside:
                writes = [
                    beside.submit(write_layer, bronze, self.bronze_path, epoch_id),
                    beside.submit(self._note_paths, bronze, epoch_id),
                ]
                self.claims.merge(epoch_id, silver.claim_extract(bundles.resource_split(bronze)))
                for write in writes:
                    write.result()
        finally:
            bronze.unpersist()

    def run(self, landing_dir: str, files_per_trigger: int = 1) -> None:
        """Consume every file in ``landing_dir`` not consumed before, then stop."""
        stream = (
            self.spark.readStream.schema(BUNDLE_FILE_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing_dir)
        )
        query = (
            stream.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def bronze(self) -> DataFrame:
        return self.spark.read.parquet(self.bronze_path).drop("layer")

    def daily(self) -> DataFrame:
        """Claims per UTC creation date, total amount and late arrivals."""
        rows = _intake_rows(self.spark.read.parquet(self.claims.claims_path))
        latest = rows.groupBy("claim_id").agg(F.max_by("intake", "version").alias("intake")).select("intake.*")
        return latest.groupBy("created_date").agg(
            F.count(F.lit(1)).cast("bigint").alias("claims"),
            exact_sum("amount").alias("total_amount"),
            F.count_if("is_late").cast("bigint").alias("late_claims"),
        )


def bundle_stream_ingest(spark: SparkSession, landing_dir: str, state_dir: str,
                         files_per_trigger: int = 1) -> DataFrame:
    """Run the stream to the end of the landed files; return the claim table."""
    stream = BundleStream(spark, state_dir)
    stream.run(landing_dir, files_per_trigger)
    return stream.claims.current()


def claim_intake_daily_stream(spark: SparkSession, landing_dir: str, state_dir: str,
                              files_per_trigger: int = 1) -> DataFrame:
    """Run the stream to the end of the landed files; return the daily intake."""
    stream = BundleStream(spark, state_dir)
    stream.run(landing_dir, files_per_trigger)
    return stream.daily()


def claim_intake_daily(facts: DataFrame) -> DataFrame:
    """The batch definition of the daily intake over deduplicated claims."""
    late = F.col("_ingest_ts") > F.col("claim_created_ts") + F.expr(f"INTERVAL {LATE_AFTER_DAYS} DAYS")
    return facts.groupBy(utc_date("claim_created_ts").alias("created_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("claims"),
        exact_sum("claim_total_amount").alias("total_amount"),
        F.count_if(F.coalesce(late, F.lit(False))).cast("bigint").alias("late_claims"),
    )
