"""Job entry points: each takes a session and the folder of landed input tables
(``<name>.parquet`` per table) and returns the job's result as a DataFrame.

Inputs that a job reads more than once are computed and stored while the job
is being put together; the rest runs when the result is written or collected.
Stored tables lie under the session's checkpoint folder.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from claimspark.plans import Lakehouse, publish
from claimspark.session import checkpoint_root, new_work_dir, tune
from claimspark.sources.tables import read_input
from claimspark.streaming import bundle_stream, incremental, mart_incremental


def _lakehouse(spark: SparkSession, tables_dir: str) -> Lakehouse:
    return Lakehouse(tune(spark), tables_dir)


# ---------------------------------------------------------------- bronze


def bronze_fhir_r4(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw FHIR R4 bundles, one row per landed file, unparseable files kept with their text."""
    return _lakehouse(spark, tables_dir).bronze_fhir_r4


def bronze_csv_procedures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw procedures extract with lineage; every row and every code kept as text."""
    return _lakehouse(spark, tables_dir).bronze_csv_procedures


def bronze_csv_payers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw payers extract with lineage."""
    return _lakehouse(spark, tables_dir).bronze_csv_payers


# ---------------------------------------------------------------- silver


def resource_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every R4 bundle entry once, as one row per resource of any type, stored
    partitioned by resource type for the conform jobs to share."""
    split = _lakehouse(spark, tables_dir).resource_split
    target = new_work_dir(spark, "resource-split")
    split.write.partitionBy("resource_type").parquet(target)
    return spark.read.parquet(target).select(*split.columns)


def claim_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every Claim entry with payload and lineage, duplicates and missing ids kept."""
    return _lakehouse(spark, tables_dir).claim_extract


def claim_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extracted claims failing validation, with the first failing reason."""
    return _lakehouse(spark, tables_dir).claim_quarantine


def claim_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of each claim id, with version count and dedup status."""
    return _lakehouse(spark, tables_dir).claim_dedup


def claim_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every extracted row of claim ids delivered more than once, winner included."""
    return _lakehouse(spark, tables_dir).claim_duplicates


def patient_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One conformed row per Patient id."""
    return _lakehouse(spark, tables_dir).patient_conform


def provider_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One conformed row per Practitioner id."""
    return _lakehouse(spark, tables_dir).provider_conform


def organization_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One conformed row per Organization id."""
    return _lakehouse(spark, tables_dir).organization_conform


def encounter_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One conformed row per Encounter id."""
    return _lakehouse(spark, tables_dir).encounter_conform


def claim_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per claim item, a placeholder row for claims without items."""
    return _lakehouse(spark, tables_dir).claim_lines


def claim_adjudications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per claim item and adjudication, outer at both levels."""
    return _lakehouse(spark, tables_dir).claim_adjudications


def procedure_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, keyed and flagged procedures, one row per procedure key."""
    return _lakehouse(spark, tables_dir).procedure_conform


# ------------------------------------------------------------------ gold


def fact_claim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim header fact: parsed ids, dates, amount and line count per claim."""
    return _lakehouse(spark, tables_dir).fact_claim


def fact_claim_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim lines published as the claim-line fact."""
    return _lakehouse(spark, tables_dir).claim_lines


def fact_claim_adjudication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim adjudications published as the adjudication fact."""
    return _lakehouse(spark, tables_dir).claim_adjudications


def fact_claim_transaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One financial transaction event per adjudication row."""
    return _lakehouse(spark, tables_dir).fact_claim_transaction


def fact_encounter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed encounters published as the encounter fact."""
    return _lakehouse(spark, tables_dir).encounter_conform


def fact_procedure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed procedures with the fact's column order."""
    return _lakehouse(spark, tables_dir).fact_procedure


def dim_patient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patient dimension with a hashed surrogate key."""
    return _lakehouse(spark, tables_dir).dim_patient


def dim_provider(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Practitioner dimension with a hashed surrogate key."""
    return _lakehouse(spark, tables_dir).dim_provider


def dim_organization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Organization dimension with a hashed surrogate key."""
    return _lakehouse(spark, tables_dir).dim_organization


def dim_encounter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encounter dimension with a hashed surrogate key."""
    return _lakehouse(spark, tables_dir).dim_encounter


def dim_payer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw payer rows published as the payer dimension."""
    return _lakehouse(spark, tables_dir).dim_payer


def dim_claim_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct claim types of the claim fact with a hashed key."""
    return _lakehouse(spark, tables_dir).dim_claim_type


# -------------------------------------------------------------- features


def line_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per claim: line rows and line net sum, mean, max and min."""
    return _lakehouse(spark, tables_dir).line_stats


def patient_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per patient: claim count, amount sum, mean and max, mean line count."""
    return _lakehouse(spark, tables_dir).patient_stats


def provider_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider: patient statistics plus the exact distinct patient count."""
    return _lakehouse(spark, tables_dir).provider_stats


def claim_derived_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per claim: reconciliation gap, amount per line, log amount, duration."""
    return _lakehouse(spark, tables_dir).claim_derived_measures


def claim_peer_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per claim: amount over the patient's and the provider's mean amount."""
    return _lakehouse(spark, tables_dir).claim_peer_ratios


def claim_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per claim: high-amount, multi-line, missing-patient, missing-provider flags."""
    return _lakehouse(spark, tables_dir).claim_flags


def claim_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 39-column, one-row-per-claim feature mart, from landed bundles to features."""
    return _lakehouse(spark, tables_dir).claim_features


def feature_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature mart's contract: one row per mart column."""
    return _lakehouse(spark, tables_dir).feature_contract


def bronze_fhir_stu3(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw FHIR STU3 bundles, one row per landed file."""
    return _lakehouse(spark, tables_dir).bronze_fhir_stu3


def bronze_fhir_dstu2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw FHIR DSTU2 bundles, one row per landed file."""
    return _lakehouse(spark, tables_dir).bronze_fhir_dstu2


def bronze_ccda(spark: SparkSession, tables_dir: str) -> DataFrame:
    """C-CDA documents as raw text, one row per physical line."""
    return _lakehouse(spark, tables_dir).bronze_ccda


def fact_claim_all_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims of all FHIR versions in one fact, extracted, quarantined and deduplicated together."""
    return _lakehouse(spark, tables_dir).fact_claim_all_versions


def ccda_procedures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The procedures that C-CDA documents report, with their patients."""
    return _lakehouse(spark, tables_dir).ccda_procedures


def ccda_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """C-CDA documents that are not well-formed XML, with the reason."""
    return _lakehouse(spark, tables_dir).ccda_failures


def provider_billing_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month in which each provider's billing moved most clearly to a new level."""
    return _lakehouse(spark, tables_dir).provider_billing_shifts


def landing_unzip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every member of every landing archive that opens, with its bytes.

    Members are stored by family, in one landing folder per folder of input
    tables: a rerun replaces the families it expands.  Damaged archives are
    listed under ``_failures`` beside them, and the stored members are returned.
    """
    from claimspark.sources import landing

    lh = _lakehouse(spark, tables_dir)
    root = os.path.join(checkpoint_root(spark), "landing", hashlib.sha256(tables_dir.encode()).hexdigest()[:16])
    landing.write_landing(lh.archive_expansion, root)
    return spark.read.parquet(root).select("family", "archive_path", "member", "size", "content")


def landing_unzip_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives that do not open, and members whose bytes cannot be recovered, with the reason."""
    from claimspark.sources import landing

    return landing.landing_failures(_lakehouse(spark, tables_dir).archive_expansion)


def landing_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed path with its byte size and landing time."""
    return _lakehouse(spark, tables_dir).landing_inventory


def corrupt_bundle_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed FHIR files that do not parse as one JSON object."""
    return _lakehouse(spark, tables_dir).corrupt_bundle_report


def report_claim_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The claim fact published unchanged as a report."""
    return _lakehouse(spark, tables_dir).report_claim_summary


def report_provider_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider (null included): distinct claims and patients, total and mean amount."""
    return _lakehouse(spark, tables_dir).report_provider_summary


def report_claim_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service start date: distinct claims, total and mean amount."""
    return _lakehouse(spark, tables_dir).report_claim_trends


def report_data_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of claim rows, distinct claims and null counts."""
    return _lakehouse(spark, tables_dir).report_data_quality


def feature_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 100 mart rows by creation time and claim id."""
    return _lakehouse(spark, tables_dir).feature_sample


def feature_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of mart rows and distinct claims, patients, providers."""
    return _lakehouse(spark, tables_dir).feature_cardinality


def top_providers_by_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten providers with the largest total claim amount."""
    return _lakehouse(spark, tables_dir).top_providers_by_amount


def claim_reconciliation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims whose header total differs from their line nets, with the gap."""
    return _lakehouse(spark, tables_dir).claim_reconciliation_report


def dq_governance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of gold and silver grain checks and missing-value counts."""
    return _lakehouse(spark, tables_dir).dq_governance


def contract_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract features missing from the mart and mart columns missing from the contract."""
    return _lakehouse(spark, tables_dir).contract_coverage


def contract_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the contract's types and checkable rules, per feature and rule."""
    return _lakehouse(spark, tables_dir).contract_violations


def governance_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight declared governance checks with observed values and verdicts."""
    return _lakehouse(spark, tables_dir).governance_suite


def feature_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row profiling the mart: rows, distinct ids, missing and negative values."""
    return _lakehouse(spark, tables_dir).feature_quality_profile


def approx_feature_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimates of the mart's distinct claims, patients and providers."""
    return _lakehouse(spark, tables_dir).approx_feature_cardinality


def provider_patient_reach_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider: claims and a sketch estimate of distinct patients."""
    return _lakehouse(spark, tables_dir).provider_patient_reach_approx


def claim_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per claim type: approximate median, 90th and 99th percentile amounts."""
    return _lakehouse(spark, tables_dir).claim_amount_quantiles


def provider_monthly_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider and service month: claims, amount, change from the previous active month."""
    return _lakehouse(spark, tables_dir).provider_monthly_trends


def patient_prior_claim_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per claim: patient statistics over strictly earlier claims."""
    return _lakehouse(spark, tables_dir).patient_prior_claim_features


def claim_reference_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per claim: whether its patient and provider ids resolve to conformed entities."""
    return _lakehouse(spark, tables_dir).claim_reference_integrity


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined claims per delivery file and reason."""
    return _lakehouse(spark, tables_dir).quarantine_summary


def source_file_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per R4 file: claims extracted, quarantined and surviving deduplication."""
    return _lakehouse(spark, tables_dir).source_file_yield


def claim_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered version of re-sent claims with changes from the previous version."""
    return _lakehouse(spark, tables_dir).claim_revision_history


def key_collision_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashed fact keys that occur more than once."""
    return _lakehouse(spark, tables_dir).key_collision_audit


def procedure_cost_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per procedure code: rows, distinct patients and cost statistics."""
    return _lakehouse(spark, tables_dir).procedure_cost_summary


def procedure_data_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per procedures file: rows, distinct keys, missing ids, bad dates and costs."""
    return _lakehouse(spark, tables_dir).procedure_data_quality


def review_label_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per review outcome: reviews, final claims, claims in the mart, re-reviews."""
    return _lakehouse(spark, tables_dir).review_label_coverage


def _csv_member(spark: SparkSession, tables_dir: str, member: str) -> DataFrame:
    return _lakehouse(spark, tables_dir).bronze_csv_member(member)


def bronze_csv_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The patients.csv member of the landing archives, all fields as text, with lineage."""
    return _csv_member(spark, tables_dir, "csv/patients.csv")


def bronze_csv_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The encounters.csv member of the landing archives, with lineage."""
    return _csv_member(spark, tables_dir, "csv/encounters.csv")


def bronze_csv_providers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The providers.csv member of the landing archives, with lineage."""
    return _csv_member(spark, tables_dir, "csv/providers.csv")


def bronze_csv_organizations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The organizations.csv member of the landing archives, with lineage."""
    return _csv_member(spark, tables_dir, "csv/organizations.csv")


def bronze_csv_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The conditions.csv member of the landing archives, with lineage."""
    return _csv_member(spark, tables_dir, "csv/conditions.csv")


def provider_shared_patient_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Providers grouped into connected components through shared patients."""
    return _lakehouse(spark, tables_dir).provider_shared_patient_components


def fraud_label_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud classifier trained on review outcomes; a score for every mart claim.

    The trained model and its cross-validated ROC AUC are saved under the
    session's checkpoint folder.
    """
    return _lakehouse(spark, tables_dir).fraud_label_model()


def claim_anomaly_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unsupervised anomaly score per claim for investigators to rank."""
    return _lakehouse(spark, tables_dir).claim_anomaly_score


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar over the span of the claims' service dates, one row per day."""
    return _lakehouse(spark, tables_dir).dim_date


def provider_peer_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Providers whose mean amount for a claim type lies far above that of their peers."""
    return _lakehouse(spark, tables_dir).provider_peer_outliers


def repeat_billing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Services billed to one patient for overlapping days in more than one active claim."""
    return _lakehouse(spark, tables_dir).repeat_billing


def patient_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each patient's claims, encounters and procedures as one numbered history."""
    return _lakehouse(spark, tables_dir).patient_timeline


def patient_source_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every patient with the sources that know them and whether their birth dates agree."""
    return _lakehouse(spark, tables_dir).patient_source_index


def reviewed_claim_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each review with the claim version it was about, and whether the claim has changed since."""
    return _lakehouse(spark, tables_dir).reviewed_claim_versions


def review_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review outcomes with the mart's features as they stood at the delivery under review."""
    return _lakehouse(spark, tables_dir).review_training_set


def claim_care_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The care on record for each claim's patient during the billed days."""
    return _lakehouse(spark, tables_dir).claim_care_evidence


def claim_investigation_packs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each claim with its lines, versions, reviews and findings, for an investigator."""
    return _lakehouse(spark, tables_dir).claim_investigation_packs


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each numeric mart feature moved from one year to the next."""
    return _lakehouse(spark, tables_dir).feature_drift


def claim_score_explanations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The features that drive each claim's anomaly score most."""
    return _lakehouse(spark, tables_dir).claim_score_explanations


def _publish_root(spark: SparkSession) -> str:
    return os.path.join(checkpoint_root(spark), "published")


def claims_mart_refresh(spark: SparkSession, tables_dir: str, prefix: str = "") -> DataFrame:
    """Full refresh from landed files to published tables, reports and governance.

    Tables go to the layer namespaces (bronze, silver, gold, reporting,
    governance), stored under the checkpoint folder when a namespace is new;
    ``prefix`` goes before their names, to keep environments apart.
    Returns one row per published table with its row count.
    """
    tune(spark)
    return publish.refresh(spark, tables_dir, _publish_root(spark), prefix=prefix)


def gated_mart_release(
    spark: SparkSession, tables_dir: str, candidate: str = "candidate_", live: str = "live_"
) -> DataFrame:
    """Full refresh into namespaces prefixed ``candidate``, released to those
    prefixed ``live`` only if no critical governance check fails.

    Returns the checks, whether this run released, and the claims in the live mart.
    """
    tune(spark)
    return publish.gated_release(spark, tables_dir, _publish_root(spark), candidate, live)


def feature_access_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the feature mart and its consumer view, and read the view."""
    lh = _lakehouse(spark, tables_dir)
    publish.ensure_layers(spark, _publish_root(spark))
    publish.publish_table(
        lh.claim_features, "gold", publish.FEATURE_MART, "Claim feature mart; one row per claim."
    )
    return publish.publish_feature_view(spark)


def claim_upsert_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge each weekly delivery's claims into a stored deduplicated claim
    table, in delivery order; returns the final table."""
    tune(spark)
    return incremental.claim_upsert_incremental(
        spark, read_input(spark, tables_dir, "bundle_files"), new_work_dir(spark, "claim-upsert")
    )


def procedure_upsert_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert each procedures file's new keys into a stored conformed procedure
    table, in file order; returns the final table."""
    tune(spark)
    return incremental.procedure_upsert_incremental(
        spark, read_input(spark, tables_dir, "procedure_rows"), new_work_dir(spark, "procedure-upsert")
    )


def feature_mart_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the feature mart current delivery by delivery, recomputing only
    affected claims, patients and providers; returns the final mart."""
    tune(spark)
    return mart_incremental.feature_mart_incremental(
        spark, read_input(spark, tables_dir, "bundle_files"), new_work_dir(spark, "mart-incremental")
    )


def claim_intake_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC creation date: deduplicated claims, their total amount and how
    many arrived more than 30 days after creation (the batch form of the
    streaming daily intake, for reconciling the two)."""
    lh = _lakehouse(spark, tables_dir)
    return bundle_stream.claim_intake_daily(lh.fact_claim)
