"""Wiring of every dataset from the landed input tables.

``Lakehouse`` builds each dataset from its inputs, exactly once per instance,
so a job that needs several datasets shares their common inputs.  Inputs that
several branches read (the deduplicated claims, the claim facts) are computed
and stored when first needed; everything else runs when a result is written or
collected.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.plans import analytics, ccda, evidence, gold, governance, history, investigation, models, reports, silver
from claimspark.plans import features as feat
from claimspark.sources import bundles, extracts, landing
from claimspark.session import new_work_dir, store
from claimspark.sources.tables import read_input


class Lakehouse:
    """All datasets of the claims model over one set of landed input tables."""

    def __init__(self, spark: SparkSession, tables_dir: str, run_ts=None, store_claims: bool = True):
        """``store_claims`` writes the deduplicated claims and the claim facts
        to the checkpoint folder when a dataset downstream of them is first
        needed, so that later branches (lines, statistics) read the few columns
        they use instead of parsing the bundles again."""
        self.spark = spark
        self.tables_dir = tables_dir
        self.run_ts = run_ts
        self.store_claims = store_claims

    def table(self, name: str) -> DataFrame:
        return read_input(self.spark, self.tables_dir, name)

    # ------------------------------------------------------------ bronze
    @cached_property
    def bundle_files(self) -> DataFrame:
        return self.table("bundle_files")

    @cached_property
    def bronze_fhir_r4(self) -> DataFrame:
        return bundles.bronze_bundles(self.bundle_files, "fhir_r4")

    @cached_property
    def bronze_fhir_stu3(self) -> DataFrame:
        return bundles.bronze_bundles(self.bundle_files, "fhir_stu3")

    @cached_property
    def bronze_fhir_dstu2(self) -> DataFrame:
        return bundles.bronze_bundles(self.bundle_files, "fhir_dstu2")

    @cached_property
    def corrupt_bundle_report(self) -> DataFrame:
        return bundles.corrupt_files(self.bundle_files)

    @cached_property
    def ccda_documents(self) -> DataFrame:
        return self.table("ccda_documents")

    @cached_property
    def bronze_ccda(self) -> DataFrame:
        return landing.bronze_ccda(self.ccda_documents)

    @cached_property
    def ccda_procedures(self) -> DataFrame:
        return ccda.ccda_procedures(self.ccda_documents)

    @cached_property
    def ccda_failures(self) -> DataFrame:
        return ccda.ccda_failures(self.ccda_documents)

    @cached_property
    def landing_archives(self) -> DataFrame:
        return self.table("landing_archives")

    @cached_property
    def archive_expansion(self) -> DataFrame:
        return landing.expand_archives(self.landing_archives)

    @cached_property
    def landing_unzip(self) -> DataFrame:
        return landing.landing_members(self.archive_expansion)

    @cached_property
    def landing_failures(self) -> DataFrame:
        return landing.landing_failures(self.archive_expansion)

    @cached_property
    def landing_inventory(self) -> DataFrame:
        return landing.landing_inventory(
            self.bundle_files, self.ccda_documents, self.landing_archives
        )

    def bronze_csv_member(self, member: str) -> DataFrame:
        """Rows of one CSV member; only that member is unpacked, and only once."""
        unpacked = store(landing.expand_archives(self.landing_archives, member), "archive-member")
        return landing.bronze_csv_member(unpacked, member)

    @cached_property
    def bronze_csv_procedures(self) -> DataFrame:
        return extracts.bronze_csv_procedures(self.table("procedure_rows"), self.run_ts)

    @cached_property
    def bronze_csv_payers(self) -> DataFrame:
        return extracts.bronze_csv_payers(self.table("payer_rows"), self.run_ts)

    # ------------------------------------------------------------ silver
    @cached_property
    def resource_split(self) -> DataFrame:
        return bundles.resource_split(self.bronze_fhir_r4)

    @cached_property
    def claim_extract(self) -> DataFrame:
        return silver.claim_extract(self.resource_split)

    @cached_property
    def claim_quarantine(self) -> DataFrame:
        return silver.claim_quarantine(self.claim_extract, self.run_ts)

    @cached_property
    def claims_passing(self) -> DataFrame:
        return silver.claims_passing(self.claim_extract)

    @cached_property
    def claim_dedup(self) -> DataFrame:
        return silver.claim_dedup(self.claims_passing, self.run_ts)

    @cached_property
    def claim_duplicates(self) -> DataFrame:
        narrow = store(self.claims_passing.drop("claim_payload"), "claim-versions")
        return silver.claim_duplicates(narrow, self.run_ts)

    @cached_property
    def patient_conform(self) -> DataFrame:
        return silver.patient_conform(self.resource_split)

    @cached_property
    def provider_conform(self) -> DataFrame:
        return silver.provider_conform(self.resource_split)

    @cached_property
    def organization_conform(self) -> DataFrame:
        return silver.organization_conform(self.resource_split)

    @cached_property
    def encounter_conform(self) -> DataFrame:
        return silver.encounter_conform(self.resource_split)

    @cached_property
    def deduplicated_claims(self) -> DataFrame:
        """The deduplicated claims that facts and lines are built from."""
        return store(self.claim_dedup, "claims") if self.store_claims else self.claim_dedup

    @cached_property
    def claim_lines(self) -> DataFrame:
        return silver.claim_lines(self.deduplicated_claims)

    @cached_property
    def claim_adjudications(self) -> DataFrame:
        return silver.claim_adjudications(self.deduplicated_claims)

    @cached_property
    def procedure_conform(self) -> DataFrame:
        return silver.procedure_conform(self.bronze_csv_procedures)

    @cached_property
    def procedure_rows_typed(self) -> DataFrame:
        return silver.typed_procedures(self.bronze_csv_procedures)

    # -------------------------------------------------------------- gold
    @cached_property
    def fact_claim(self) -> DataFrame:
        facts = gold.fact_claim(self.deduplicated_claims)
        return store(facts, "claim-facts") if self.store_claims else facts

    @cached_property
    def fact_claim_all_versions(self) -> DataFrame:
        claims = silver.claims_passing(silver.claim_extract(bundles.resource_split(bundles.bronze_all_families(self.bundle_files))))
        return gold.fact_claim_all_versions(silver.claim_dedup(claims, self.run_ts))

    @cached_property
    def fact_claim_transaction(self) -> DataFrame:
        return gold.fact_claim_transaction(self.claim_adjudications)

    @cached_property
    def fact_procedure(self) -> DataFrame:
        return gold.fact_procedure(self.procedure_conform)

    @cached_property
    def dim_patient(self) -> DataFrame:
        return gold.keyed_dimension(self.patient_conform, "patient_id", "patient_key")

    @cached_property
    def dim_provider(self) -> DataFrame:
        return gold.keyed_dimension(self.provider_conform, "provider_id", "provider_key")

    @cached_property
    def dim_organization(self) -> DataFrame:
        return gold.keyed_dimension(
            self.organization_conform, "organization_id", "organization_key"
        )

    @cached_property
    def dim_encounter(self) -> DataFrame:
        return gold.keyed_dimension(self.encounter_conform, "encounter_id", "encounter_key")

    @cached_property
    def dim_payer(self) -> DataFrame:
        return self.bronze_csv_payers

    @cached_property
    def dim_claim_type(self) -> DataFrame:
        return gold.dim_claim_type(self.fact_claim)

    @cached_property
    def dim_date(self) -> DataFrame:
        return gold.dim_date(self.fact_claim)

    @cached_property
    def dim_source(self) -> DataFrame:
        return gold.dim_source(self.spark)

    # ---------------------------------------------------------- features
    @cached_property
    def line_stats(self) -> DataFrame:
        return feat.line_stats(self.claim_lines)

    @cached_property
    def patient_stats(self) -> DataFrame:
        return feat.patient_stats(self.fact_claim)

    @cached_property
    def provider_stats(self) -> DataFrame:
        return feat.provider_stats(self.fact_claim)

    @cached_property
    def claim_derived_measures(self) -> DataFrame:
        return feat.claim_derived_measures(self.fact_claim, self.line_stats)

    @cached_property
    def claim_peer_ratios(self) -> DataFrame:
        return feat.claim_peer_ratios(self.fact_claim, self.patient_stats, self.provider_stats)

    @cached_property
    def claim_flags(self) -> DataFrame:
        return feat.claim_flags(self.fact_claim)

    @cached_property
    def claim_features(self) -> DataFrame:
        return feat.claim_features(self.fact_claim, self.claim_lines)

    @cached_property
    def feature_contract(self) -> DataFrame:
        return feat.feature_contract(self.spark)

    # ----------------------------------------------------------- reports
    @cached_property
    def report_claim_summary(self) -> DataFrame:
        return reports.report_claim_summary(self.fact_claim)

    @cached_property
    def report_provider_summary(self) -> DataFrame:
        return reports.report_provider_summary(self.fact_claim)

    @cached_property
    def report_claim_trends(self) -> DataFrame:
        return reports.report_claim_trends(self.fact_claim)

    @cached_property
    def report_data_quality(self) -> DataFrame:
        return reports.report_data_quality(self.fact_claim)

    @cached_property
    def feature_sample(self) -> DataFrame:
        return reports.feature_sample(self.claim_features)

    @cached_property
    def feature_cardinality(self) -> DataFrame:
        return reports.feature_cardinality(self.claim_features)

    @cached_property
    def top_providers_by_amount(self) -> DataFrame:
        return reports.top_providers_by_amount(self.provider_stats)

    @cached_property
    def claim_reconciliation_report(self) -> DataFrame:
        return reports.claim_reconciliation_report(self.claim_features)

    # -------------------------------------------------------- governance
    @cached_property
    def dq_governance(self) -> DataFrame:
        return governance.dq_governance(self.fact_claim, self.deduplicated_claims, self.run_ts)

    @cached_property
    def data_dictionary(self) -> DataFrame:
        return governance.data_dictionary(self.spark)

    @cached_property
    def contract_coverage(self) -> DataFrame:
        # Only the mart's column names are read, so no claim needs to be stored.
        unstored = Lakehouse(self.spark, self.tables_dir, self.run_ts, store_claims=False)
        return governance.contract_coverage(self.feature_contract, unstored.claim_features)

    @cached_property
    def contract_violations(self) -> DataFrame:
        return governance.contract_violations(self.feature_contract, self.claim_features)

    @cached_property
    def governance_suite(self) -> DataFrame:
        return governance.governance_suite(
            self.deduplicated_claims,
            self.fact_claim,
            self.claim_features,
            self.data_dictionary,
            self.dq_governance,
        )

    @cached_property
    def feature_quality_profile(self) -> DataFrame:
        return governance.feature_quality_profile(self.claim_features)

    # --------------------------------------------------------- analytics
    @cached_property
    def approx_feature_cardinality(self) -> DataFrame:
        return analytics.approx_feature_cardinality(self.claim_features)

    @cached_property
    def provider_patient_reach_approx(self) -> DataFrame:
        return analytics.provider_patient_reach_approx(self.fact_claim)

    @cached_property
    def claim_amount_quantiles(self) -> DataFrame:
        return analytics.claim_amount_quantiles(self.fact_claim)

    @cached_property
    def provider_monthly_trends(self) -> DataFrame:
        return analytics.provider_monthly_trends(self.fact_claim)

    @cached_property
    def patient_prior_claim_features(self) -> DataFrame:
        return analytics.patient_prior_claim_features(self.fact_claim)

    @cached_property
    def claim_reference_integrity(self) -> DataFrame:
        return analytics.claim_reference_integrity(self.fact_claim, self.resource_split)

    @cached_property
    def quarantine_summary(self) -> DataFrame:
        return analytics.quarantine_summary(self.claim_quarantine)

    @cached_property
    def source_file_yield(self) -> DataFrame:
        return analytics.source_file_yield(self.bronze_fhir_r4)

    @cached_property
    def claim_revision_history(self) -> DataFrame:
        return analytics.claim_revision_history(self.claims_passing)

    @cached_property
    def key_collision_audit(self) -> DataFrame:
        return analytics.key_collision_audit(
            self.claim_lines, self.claim_adjudications, self.fact_claim_transaction
        )

    @cached_property
    def procedure_cost_summary(self) -> DataFrame:
        return analytics.procedure_cost_summary(self.procedure_conform)

    @cached_property
    def procedure_data_quality(self) -> DataFrame:
        return analytics.procedure_data_quality(self.procedure_rows_typed)

    @cached_property
    def claim_reviews(self) -> DataFrame:
        return self.table("claim_reviews")

    @cached_property
    def review_label_coverage(self) -> DataFrame:
        return analytics.review_label_coverage(self.claim_reviews, self.claim_features)

    @cached_property
    def provider_shared_patient_components(self) -> DataFrame:
        return analytics.provider_shared_patient_components(self.fact_claim)

    # ----------------------------------------------------- investigation
    @cached_property
    def provider_peer_outliers(self) -> DataFrame:
        return investigation.provider_peer_outliers(self.fact_claim)

    @cached_property
    def provider_billing_shifts(self) -> DataFrame:
        return investigation.provider_billing_shifts(store(self.provider_monthly_trends, "provider-months"))

    @cached_property
    def repeat_billing(self) -> DataFrame:
        return investigation.repeat_billing(self.claim_lines, self.fact_claim)

    @cached_property
    def patient_timeline(self) -> DataFrame:
        return investigation.patient_timeline(self.fact_claim, self.encounter_conform, self.procedure_conform)

    @cached_property
    def patient_source_index(self) -> DataFrame:
        bronze = {"fhir_r4": self.bronze_fhir_r4, "fhir_stu3": self.bronze_fhir_stu3, "fhir_dstu2": self.bronze_fhir_dstu2}
        member = "csv/patients.csv"
        extract = landing.bronze_csv_member(
            landing.expand_archives(self.landing_archives, member), member, ["Id", "BIRTHDATE"]
        )
        return investigation.patient_source_index(
            {name: investigation.bundle_patients(bundles.resource_split(files)) for name, files in bronze.items()}
            | {"ccda": investigation.document_patients(self.ccda_documents), "csv": investigation.extract_patients(extract)}
        )

    @cached_property
    def reviewed_claim_versions(self) -> DataFrame:
        return investigation.reviewed_claim_versions(
            self.claim_reviews, self.table("review_versions"), self.claims_passing, self.bundle_files
        )

    @cached_property
    def review_training_set(self) -> DataFrame:
        return history.review_training_set(
            self.claim_reviews, self.table("review_versions"), self.claims_passing, self.bundle_files
        )

    @cached_property
    def claim_care_evidence(self) -> DataFrame:
        # Parsing the bundles takes most of the time, so it is done once for claims and encounters.
        split = store(self.resource_split.filter(F.col("resource_type").isin("Claim", "Encounter")), "claims-and-encounters")
        claims = store(silver.claim_dedup(silver.claims_passing(silver.claim_extract(split)), self.run_ts), "claims")
        facts = store(gold.fact_claim(claims), "claim-facts")
        return evidence.claim_care_evidence(
            facts, silver.claim_lines(claims), silver.encounter_days(split), self.procedure_conform
        )

    @cached_property
    def claim_findings(self) -> DataFrame:
        repeated = evidence.repeatedly_billed(self.claim_lines, self.fact_claim, self.repeat_billing)
        return evidence.claim_findings(
            self.fact_claim, self.claim_derived_measures, self.provider_peer_outliers, repeated, self.claim_reference_integrity
        )

    @cached_property
    def claim_investigation_packs(self) -> DataFrame:
        return evidence.claim_investigation_packs(
            self.fact_claim, self.claim_lines, self.claim_revision_history, self.claim_reviews, self.claim_findings
        )

    @cached_property
    def feature_drift(self) -> DataFrame:
        return investigation.feature_drift(self.claim_features)

    # ------------------------------------------------------------ models
    def fraud_label_model(self, model_dir: str | None = None) -> DataFrame:
        target = model_dir or new_work_dir(self.spark, "fraud-model")
        return models.fraud_label_model(self.claim_features, self.claim_reviews, target)

    @cached_property
    def claim_anomaly_score(self) -> DataFrame:
        return models.claim_anomaly_score(self.claim_features)

    @cached_property
    def claim_score_explanations(self) -> DataFrame:
        return models.claim_score_explanations(self.claim_features)
