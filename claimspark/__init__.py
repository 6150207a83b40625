"""Health-claims lakehouse on Apache Spark.

Landed FHIR bundles, C-CDA documents and CSV extracts are loaded into bronze
tables with file lineage, conformed and deduplicated in silver, modelled as
facts and dimensions in gold, and summarised into a one-row-per-claim feature
mart for fraud and anomaly analysis, with reports and governance checks.

Every dataset is a plain ``DataFrame -> DataFrame`` function; the modules are

* ``sources``    readers for landed files and extracts (bronze)
* ``functions``  column expressions shared by the jobs (keys, dates, amounts)
* ``operators``  domain-free DataFrame operators (latest-per-key, audits, graphs)
* ``plans``      the layered datasets: silver, gold, features, reports, governance
* ``streaming``  incremental and streaming ingestion of deliveries
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
