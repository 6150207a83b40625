"""Publishing: layer namespaces, commented tables, the feature view, and the
full refresh from landed inputs to governance tables.

Each dataset is written as a table in its layer's namespace and read back by
name before anything downstream uses it, so every stage starts from stored
rows: bundles are parsed once per refresh, and a stopped refresh restarted
from the beginning overwrites every table with the same content.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimspark.plans import features, gold, governance, reports, silver
from claimspark.session import store
from claimspark.sources import bundles, extracts, landing
from claimspark.sources.tables import read_input

LAYERS = ["bronze", "silver", "gold", "reporting", "governance"]

# Tables written at the same time: most are too small to keep a cluster busy alone.
WRITES_AT_ONCE = 8

# Released tables are kept twice; a view of one row names the set that readers see.
SLOTS = ("a", "b")
LIVE_SLOT = "live_slot"

FEATURE_VIEW = "ai_claim_features"
FEATURE_MART = "mv_ai_claim_features"


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_layers(spark: SparkSession, root: str, prefix: str = "") -> None:
    """Create the layer namespaces if missing, each stored under ``root/<prefix><layer>``.

    A prefix such as ``test_`` keeps several environments apart in one metastore.
    """
    for layer in (prefix + name for name in LAYERS):
        location = os.path.join(root, layer)
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer} LOCATION {_quote(location)}")


def _table_location(spark: SparkSession, layer: str, name: str) -> str:
    db = spark.catalog.getDatabase(layer)
    return os.path.join(db.locationUri, name)


def publish_table(
    df: DataFrame,
    layer: str,
    name: str,
    comment: str,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Overwrite ``layer.name`` with ``df``, comment it, and return the stored table.

    The table is stored at a fixed path under its namespace, so a restarted
    run (even in a new session whose catalog has forgotten the table)
    overwrites the same files.
    """
    spark = df.sparkSession
    full = f"{layer}.{name}"
    writer = (
        df.write.mode("overwrite")
        .format("parquet")
        # Most of what is published is JSON text and hashed keys, which the default codec hardly shrinks.
        .option("compression", "zstd")
        .option("path", _table_location(spark, layer, name))
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(full)
    spark.sql(f"ALTER TABLE {full} SET TBLPROPERTIES ('comment' = {_quote(comment)})")
    return spark.table(full)


def publish_feature_view(spark: SparkSession, mart_table: str | None = None, prefix: str = "") -> DataFrame:
    """Create or replace the consumer view over the stored mart: all columns,
    no masking, no row filter.  The view reads the mart by name, so it shows
    each refresh without being recreated."""
    spark.sql(
        f"CREATE OR REPLACE VIEW {prefix}reporting.{FEATURE_VIEW} "
        f"COMMENT {_quote('Claim features for fraud and anomaly analysis; one row per claim.')} "
        f"AS SELECT * FROM {mart_table or f'{prefix}gold.{FEATURE_MART}'}"
    )
    return spark.table(f"{prefix}reporting.{FEATURE_VIEW}")


def refresh(spark: SparkSession, tables_dir: str, root: str, run_ts=None, prefix: str = "") -> DataFrame:
    """Rebuild every bronze, silver, gold, feature, report and governance table.

    Namespaces are named ``<prefix><layer>``.  Returns one row per published
    table: ``(layer, table_name, row_count)``.

    Tables that do not need each other are written side by side, and rows are
    counted while they are written.
    """
    ensure_layers(spark, root, prefix)
    with ThreadPoolExecutor(WRITES_AT_ONCE) as pool:
        try:
            counts = _publish_all(spark, tables_dir, run_ts, prefix, pool)
            published = [(*table, rows.result()) for table, rows in counts.items()]
        finally:
            pool.shutdown(cancel_futures=True)
    publish_feature_view(spark, prefix=prefix)
    published.append(("reporting", FEATURE_VIEW, counts["gold", FEATURE_MART].result()))
    return spark.createDataFrame(published, "layer string, table_name string, row_count long")


def _publish_all(spark: SparkSession, tables_dir: str, run_ts, prefix: str, pool: ThreadPoolExecutor) -> dict[tuple[str, str], Future]:
    """Start writing every table; returns the coming number of rows of each.

    Tables are started in order, each after all that it reads, so a table that
    waits for another never keeps that one from being written.
    """
    counts: dict[tuple[str, str], Future] = {}

    def put(layer: str, name: str, comment: str, build: Callable[[], DataFrame], **kw) -> Callable[[], DataFrame]:
        """Start writing a table; the result waits until it is stored, and reads it."""

        def write() -> int:
            seen = Observation()
            publish_table(build().observe(seen, F.count(F.lit(1)).alias("rows")), prefix + layer, name, comment, **kw)
            return seen.get["rows"]

        counts[layer, name] = rows = pool.submit(write)

        def stored() -> DataFrame:
            rows.result()
            return spark.table(f"{prefix}{layer}.{name}")

        return stored

    def read(name: str) -> DataFrame:
        return read_input(spark, tables_dir, name)

    bundle_files = read("bundle_files")

    # bronze
    r4 = put("bronze", "bronze_fhir_r4_raw", "FHIR R4 bundles, one row per landed file.",
             lambda: bundles.bronze_bundles(bundle_files, "fhir_r4"))
    put("bronze", "bronze_fhir_stu3_raw", "FHIR STU3 bundles, one row per landed file.",
        lambda: bundles.bronze_bundles(bundle_files, "fhir_stu3"))
    put("bronze", "bronze_fhir_dstu2_raw", "FHIR DSTU2 bundles, one row per landed file.",
        lambda: bundles.bronze_bundles(bundle_files, "fhir_dstu2"))
    put("bronze", "bronze_ccda_raw", "C-CDA documents, one row per physical line.",
        lambda: landing.bronze_ccda(read("ccda_documents")))
    expanded = store(landing.expand_archives(read("landing_archives")), "archive-members")
    for member in ("patients", "encounters", "providers", "organizations", "conditions"):
        put("bronze", f"bronze_csv_{member}_raw", f"Rows of {member}.csv from the landing archives.",
            lambda m=member: landing.bronze_csv_member(expanded, f"csv/{m}.csv"))
    payers = put("bronze", "bronze_csv_payers_raw", "Rows of the payers extract.",
                 lambda: extracts.bronze_csv_payers(read("payer_rows"), run_ts))
    procedures_raw = put("bronze", "bronze_csv_procedures_raw", "Rows of the procedures extract.",
                         lambda: extracts.bronze_csv_procedures(read("procedure_rows"), run_ts))

    # silver
    split = put("silver", "silver_fhir_r4_resources", "Every R4 bundle entry, one row per resource.",
                lambda: bundles.resource_split(r4()), partition_by=["resource_type"])
    extract = put("silver", "silver_claim_fhir_r4", "Claim entries with payload and lineage.",
                  lambda: silver.claim_extract(split()))
    put("silver", "silver_quarantine", "Extracted claims failing validation.",
        lambda: silver.claim_quarantine(extract(), run_ts))
    passing = lambda: silver.claims_passing(extract())
    dedup = put("silver", "silver_claim_dedup", "Latest version of each claim id.",
                lambda: silver.claim_dedup(passing(), run_ts))
    put("silver", "silver_claim_duplicates", "Rows of claim ids delivered more than once.",
        lambda: silver.claim_duplicates(passing(), run_ts))
    patients = put("silver", "silver_patient_fhir_r4", "Conformed patients, one row per id.",
                   lambda: silver.patient_conform(split()))
    providers = put("silver", "silver_provider_fhir_r4", "Conformed practitioners, one row per id.",
                    lambda: silver.provider_conform(split()))
    organizations = put("silver", "silver_organization_fhir_r4", "Conformed organizations, one row per id.",
                        lambda: silver.organization_conform(split()))
    encounters = put("silver", "silver_encounter_fhir_r4", "Conformed encounters, one row per id.",
                     lambda: silver.encounter_conform(split()))
    lines = put("silver", "silver_claim_line_fhir_r4", "Claim lines, one row per item.",
                lambda: silver.claim_lines(dedup()))
    adjudications = put("silver", "silver_claim_adjudication_fhir_r4",
                        "Claim adjudications, one row per item and adjudication.",
                        lambda: silver.claim_adjudications(dedup()))
    procedures = put("silver", "silver_procedure", "Conformed procedures, one row per procedure key.",
                     lambda: silver.procedure_conform(procedures_raw()))

    # gold
    facts = put("gold", "fact_claim", "Claim fact; one row per claim_id.", lambda: gold.fact_claim(dedup()))
    put("gold", "fact_claim_line", "Claim-line fact.", lambda: lines())
    put("gold", "fact_claim_adjudication", "Adjudication fact.", lambda: adjudications())
    put("gold", "fact_claim_transaction", "Financial transaction events.",
        lambda: gold.fact_claim_transaction(adjudications()))
    put("gold", "fact_encounter", "Encounter fact.", lambda: encounters())
    put("gold", "fact_procedure", "Procedure fact.", lambda: gold.fact_procedure(procedures()))
    put("gold", "dim_patient", "Patient dimension.",
        lambda: gold.keyed_dimension(patients(), "patient_id", "patient_key"))
    put("gold", "dim_provider", "Practitioner dimension.",
        lambda: gold.keyed_dimension(providers(), "provider_id", "provider_key"))
    put("gold", "dim_organization", "Organization dimension.",
        lambda: gold.keyed_dimension(organizations(), "organization_id", "organization_key"))
    put("gold", "dim_encounter", "Encounter dimension.",
        lambda: gold.keyed_dimension(encounters(), "encounter_id", "encounter_key"))
    put("gold", "dim_payer", "Payer dimension, rows as delivered.", lambda: payers())
    put("gold", "dim_date", "Calendar, one row per day.", lambda: gold.dim_date(facts()))
    put("gold", "dim_claim_type", "Distinct claim types.", lambda: gold.dim_claim_type(facts()))
    put("gold", "dim_source", "Source systems.", lambda: gold.dim_source(spark))
    mart = put("gold", FEATURE_MART, "Claim feature mart; one row per claim.",
               lambda: features.claim_features(facts(), lines()))

    # reporting
    put("reporting", "report_claim_summary", "Claim fact as a report.",
        lambda: reports.report_claim_summary(facts()))
    put("reporting", "report_provider_summary", "Claims and amounts per provider.",
        lambda: reports.report_provider_summary(facts()))
    put("reporting", "report_claim_trends", "Claims and amounts per service start date.",
        lambda: reports.report_claim_trends(facts()))
    put("reporting", "report_data_quality", "Claim fact row and null counts.",
        lambda: reports.report_data_quality(facts()))
    # governance
    dq = put("governance", "dq_governance", "Grain and missing-value record of the run.",
             lambda: governance.dq_governance(facts(), dedup(), run_ts))
    dictionary = put("governance", "data_dictionary", "Layer, domain and grain of core tables.",
                     lambda: governance.data_dictionary(spark))
    put("governance", "ai_feature_contract", "Contract of the feature mart.",
        lambda: features.feature_contract(spark))
    put("governance", "governance_checks", "Results of the declared governance checks.",
        lambda: governance.governance_suite(dedup(), facts(), mart(), dictionary(), dq()))

    return counts


def live_slot(spark: SparkSession, live: str) -> str | None:
    """Which of the two sets of tables the ``live`` views show; None before the first release."""
    name = f"{live}governance.{LIVE_SLOT}"
    return spark.table(name).first().slot if spark.catalog.tableExists(name) else None


def _columns(spark: SparkSession, table: str, wanted: StructType) -> str:
    """A select list that gives a stored table the ``wanted`` columns; those that it lacks are null."""
    own = set(spark.table(table).columns)
    quoted = lambda name: "`" + name.replace("`", "``") + "`"
    return ", ".join(
        f"CAST({quoted(f.name) if f.name in own else 'NULL'} AS {f.dataType.simpleString()}) AS {quoted(f.name)}" for f in wanted
    )


def _show_live_slot(spark: SparkSession, live: str, layer: str, name: str, slot: str, comment: str) -> None:
    """(Re)create the view that shows a table's rows in the slot that is live."""
    view = f"{live}{layer}.{name}"
    wanted = spark.table(f"{view}__{slot}").schema
    sides = [
        f"SELECT {_columns(spark, f'{view}__{s}', wanted)} FROM {view}__{s} WHERE (SELECT slot FROM {live}governance.{LIVE_SLOT}) = '{s}'"
        for s in SLOTS if spark.catalog.tableExists(f"{view}__{s}")
    ]
    kind = spark.catalog.getTable(view).tableType if spark.catalog.tableExists(view) else None
    if kind == "MANAGED":
        raise ValueError(f"{view} is a table of its own; release to other namespaces, or drop it first")
    if kind == "EXTERNAL":  # left by a refresh straight into these namespaces; dropping it keeps its files
        spark.sql(f"DROP TABLE {view}")
    spark.sql(f"CREATE OR REPLACE VIEW {view} COMMENT {_quote(comment)} AS {' UNION ALL '.join(sides)}")


def release(spark: SparkSession, root: str, candidate: str, live: str) -> None:
    """Let the ``live`` namespaces show the tables of the ``candidate`` ones, all from the same moment on.

    Live tables are views over two sets of stored tables, called slots.  The
    candidate's tables are copied to the slot that is not shown, and one
    statement then switches all views to it: a query reads either the old tables
    or the new ones.  A release that stops before the switch changes nothing
    for readers, and is completed by running it again.  The replaced tables stay
    until the next release, so queries that still read them can finish.
    """
    ensure_layers(spark, root, live)
    shown = live_slot(spark, live)
    slot = SLOTS[1] if shown == SLOTS[0] else SLOTS[0]
    pointer = lambda value: spark.sql(f"CREATE OR REPLACE VIEW {live}governance.{LIVE_SLOT} AS SELECT '{value}' AS slot")
    if shown is None:
        pointer("none")
    tables = [(layer, t) for layer in LAYERS for t in spark.catalog.listTables(candidate + layer) if t.tableType != "VIEW"]

    def copy(layer: str, table) -> None:
        name = f"{candidate}{layer}.{table.name}"
        partitions = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
        comment = table.description or ""
        publish_table(spark.table(name), live + layer, f"{table.name}__{slot}", comment, partitions)
        _show_live_slot(spark, live, layer, table.name, slot, comment)

    with ThreadPoolExecutor(WRITES_AT_ONCE) as pool:
        list(pool.map(copy, *zip(*tables, strict=True)))
    publish_feature_view(spark, prefix=live)
    pointer(slot)


def gated_release(spark: SparkSession, tables_dir: str, root: str, candidate: str, live: str, run_ts=None) -> DataFrame:
    """Refresh into the ``candidate`` namespaces and release them unless a critical check fails.

    One row per check: ``(check_id, severity, observed, passed, released,
    live_claims)``; the last is null while there is no live mart.
    """
    if candidate == live:
        raise ValueError("candidate and live need different prefixes")
    refresh(spark, tables_dir, root, run_ts, candidate)
    checks = spark.table(f"{candidate}governance.governance_checks")
    released = checks.filter((F.col("severity") == "critical") & ~F.col("passed")).isEmpty()
    if released:
        release(spark, root, candidate, live)
    mart = f"{live}gold.{FEATURE_MART}"
    claims = spark.table(mart).count() if live_slot(spark, live) in SLOTS else None
    return checks.select(
        "check_id", "severity", "observed", "passed",
        F.lit(released).alias("released"), F.lit(claims).cast("bigint").alias("live_claims"),
    )


__all__ = [
    "LAYERS",
    "ensure_layers",
    "publish_table",
    "publish_feature_view",
    "refresh",
    "release",
    "gated_release",
]
