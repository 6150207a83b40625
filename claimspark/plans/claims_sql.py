"""The claim chain restated as DuckDB SQL over the landed input tables.

These statements compute, straight from ``bundle_files`` (and
``claim_reviews``) registered as views, what the Spark jobs of the same names
return.  They share no parsing code with the jobs, so comparing the two
checks the jobs' JSON handling, deduplication, keys and aggregates.  Money is
summed as DECIMAL(38,4), as the jobs do.
"""

UUID_RE = r"(?i)[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"

# Distinct R4 files, their entries, the extracted claims and the deduplicated claims.
CLAIM_CHAIN_CTES_SQL = f"""
r4_files AS (
  SELECT DISTINCT ON (file_path) file_path, landed_ts, content
  FROM bundle_files WHERE family = 'fhir_r4'
),
r4_docs AS (
  SELECT file_path, landed_ts, CAST(content AS JSON) AS doc
  FROM (SELECT file_path, landed_ts, CASE WHEN json_valid(content) THEN content END AS content
        FROM r4_files)
  WHERE content IS NOT NULL AND json_type(CAST(content AS JSON)) = 'OBJECT'
),
entry_positions AS (
  SELECT file_path, landed_ts, doc,
         unnest(range(CAST(coalesce(json_array_length(doc, '$.entry'), 0) AS BIGINT))) AS i
  FROM r4_docs
),
entries AS (
  SELECT file_path, landed_ts, CAST(i AS INTEGER) AS entry_index,
         json_extract(doc, '$.entry[' || i || '].resource') AS resource
  FROM entry_positions
),
claims AS (
  SELECT file_path AS _source_file, landed_ts AS _ingest_ts, entry_index AS _entry_index,
         resource ->> '$.id' AS claim_id, resource AS claim_payload
  FROM entries WHERE resource ->> '$.resourceType' = 'Claim'
),
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY claim_id
                            ORDER BY _ingest_ts DESC, _source_file DESC, _entry_index DESC) AS rn,
         count(*) OVER (PARTITION BY claim_id) AS dup_count
  FROM claims WHERE claim_id IS NOT NULL AND claim_payload IS NOT NULL
),
dedup AS (SELECT * FROM ranked WHERE rn = 1),
fact AS (
  SELECT claim_id,
    coalesce(nullif(regexp_extract(claim_payload ->> '$.patient.display', '{UUID_RE}'), ''),
             nullif(regexp_extract(claim_payload ->> '$.patient.reference', '{UUID_RE}'), '')) AS patient_id,
    coalesce(nullif(regexp_extract(claim_payload ->> '$.provider.display', '{UUID_RE}'), ''),
             nullif(regexp_extract(claim_payload ->> '$.provider.reference', '{UUID_RE}'), '')) AS provider_id,
    claim_payload ->> '$.type' AS claim_type,
    claim_payload ->> '$.status' AS claim_status,
    try_cast(substr(claim_payload ->> '$.billablePeriod.start', 1, 10) AS DATE) AS service_start_date,
    try_cast(substr(claim_payload ->> '$.billablePeriod.end', 1, 10) AS DATE) AS service_end_date,
    CAST(timezone('UTC', try_cast(claim_payload ->> '$.created' AS TIMESTAMPTZ)) AS TIMESTAMP) AS claim_created_ts,
    try_cast(trim(claim_payload ->> '$.total.value') AS DOUBLE) AS claim_total_amount,
    claim_payload ->> '$.total.currency' AS claim_total_currency,
    CAST(coalesce(json_array_length(claim_payload, '$.item'), 0) AS INTEGER) AS claim_line_count,
    CASE WHEN json_type(claim_payload, '$.patient') = 'OBJECT' THEN
      '{{' || coalesce(claim_payload ->> '$.patient.display', 'null') || ', '
          || coalesce(claim_payload ->> '$.patient.reference', 'null') || '}}' END AS patient_reference_raw,
    CASE WHEN json_type(claim_payload, '$.provider') = 'OBJECT' THEN
      '{{' || coalesce(claim_payload ->> '$.provider.display', 'null') || ', '
          || coalesce(claim_payload ->> '$.provider.reference', 'null') || '}}' END AS provider_reference_raw,
    _ingest_ts, 'SOURCE_FHIR_R4' AS _record_source
  FROM dedup
),
item_positions AS (
  SELECT claim_id, claim_payload, _ingest_ts, _source_file,
         unnest(range(CAST(greatest(coalesce(json_array_length(claim_payload, '$.item'), 0), 1) AS BIGINT))) AS i
  FROM dedup
),
items AS (
  SELECT claim_id, _ingest_ts, _source_file,
         json_extract(claim_payload, '$.item[' || i || ']') AS item
  FROM item_positions
),
lines AS (
  SELECT claim_id,
         try_cast(item ->> '$.sequence' AS BIGINT) AS line_number,
         item ->> '$.productOrService.coding[0].code' AS service_code,
         item ->> '$.productOrService.coding[0].display' AS service_description,
         try_cast(substr(item ->> '$.servicedPeriod.start', 1, 10) AS DATE) AS service_start,
         try_cast(substr(item ->> '$.servicedPeriod.end', 1, 10) AS DATE) AS service_end,
         try_cast(trim(item ->> '$.net.value') AS DOUBLE) AS line_net_amount,
         item ->> '$.net.currency' AS currency,
         _ingest_ts, 'SOURCE_FHIR_R4' AS _record_source, _source_file
  FROM items
),
line_stats AS (
  SELECT claim_id,
         count(*) AS line_count_from_detail,
         CAST(sum(CAST(line_net_amount AS DECIMAL(38,4))) AS DOUBLE) AS line_net_amount_total,
         CAST(sum(CAST(line_net_amount AS DECIMAL(38,4))) AS DOUBLE) / count(line_net_amount) AS avg_line_amount,
         max(line_net_amount) AS max_line_amount,
         min(line_net_amount) AS min_line_amount
  FROM lines GROUP BY claim_id
),
patient_stats AS (
  SELECT patient_id,
         count(*) AS patient_claim_count,
         CAST(sum(CAST(claim_total_amount AS DECIMAL(38,4))) AS DOUBLE) AS patient_total_claim_amount,
         CAST(sum(CAST(claim_total_amount AS DECIMAL(38,4))) AS DOUBLE) / count(claim_total_amount) AS patient_avg_claim_amount,
         max(claim_total_amount) AS patient_max_claim_amount,
         avg(claim_line_count) AS patient_avg_line_count
  FROM fact WHERE patient_id IS NOT NULL AND trim(patient_id) <> '' GROUP BY patient_id
),
provider_stats AS (
  SELECT provider_id,
         count(*) AS provider_claim_count,
         count(DISTINCT patient_id) AS provider_unique_patient_count,
         CAST(sum(CAST(claim_total_amount AS DECIMAL(38,4))) AS DOUBLE) AS provider_total_claim_amount,
         CAST(sum(CAST(claim_total_amount AS DECIMAL(38,4))) AS DOUBLE) / count(claim_total_amount) AS provider_avg_claim_amount,
         max(claim_total_amount) AS provider_max_claim_amount,
         avg(claim_line_count) AS provider_avg_line_count
  FROM fact WHERE provider_id IS NOT NULL AND trim(provider_id) <> '' GROUP BY provider_id
),
mart AS (
  SELECT f.claim_id, f.patient_id, f.provider_id, f.claim_type, f.claim_status,
         f.service_start_date, f.service_end_date, f.claim_created_ts,
         f.claim_total_amount, f.claim_total_currency,
         CAST(f.claim_line_count AS BIGINT) AS claim_line_count,
         l.line_count_from_detail, l.line_net_amount_total, l.avg_line_amount,
         l.max_line_amount, l.min_line_amount,
         f.claim_total_amount - l.line_net_amount_total AS claim_vs_line_amount_difference,
         CASE WHEN f.claim_line_count <> 0 THEN f.claim_total_amount / f.claim_line_count END AS claim_amount_per_line,
         CASE WHEN f.claim_total_amount >= 0 THEN ln(1 + f.claim_total_amount) END AS claim_amount_log,
         CAST(date_diff('day', f.service_start_date, f.service_end_date) AS BIGINT) AS service_duration_days,
         p.patient_claim_count, p.patient_total_claim_amount, p.patient_avg_claim_amount,
         p.patient_max_claim_amount, p.patient_avg_line_count,
         r.provider_claim_count, r.provider_unique_patient_count, r.provider_total_claim_amount,
         r.provider_avg_claim_amount, r.provider_max_claim_amount, r.provider_avg_line_count,
         CASE WHEN p.patient_avg_claim_amount <> 0 THEN f.claim_total_amount / p.patient_avg_claim_amount END AS claim_to_patient_avg_ratio,
         CASE WHEN r.provider_avg_claim_amount <> 0 THEN f.claim_total_amount / r.provider_avg_claim_amount END AS claim_to_provider_avg_ratio,
         CAST(coalesce(f.claim_total_amount >= 1000, false) AS INTEGER) AS high_amount_flag,
         CAST(coalesce(f.claim_line_count > 1, false) AS INTEGER) AS multi_line_flag,
         CAST(f.patient_id IS NULL OR trim(f.patient_id) = '' AS INTEGER) AS missing_patient_flag,
         CAST(f.provider_id IS NULL OR trim(f.provider_id) = '' AS INTEGER) AS missing_provider_flag,
         f._ingest_ts, f._record_source
  FROM fact f
  LEFT JOIN line_stats l ON f.claim_id = l.claim_id
  LEFT JOIN patient_stats p ON f.patient_id = p.patient_id
  LEFT JOIN provider_stats r ON f.provider_id = r.provider_id
)
"""


def _with(select: str) -> str:
    return f"WITH {CLAIM_CHAIN_CTES_SQL} {select}"


FACT_CLAIM_SQL = _with(
    "SELECT claim_id, patient_id, provider_id, claim_type, claim_status, service_start_date, "
    "service_end_date, claim_created_ts, claim_total_amount, claim_total_currency, "
    "claim_line_count, patient_reference_raw, provider_reference_raw, _ingest_ts, _record_source "
    "FROM fact"
)

CLAIM_LINES_SQL = _with(
    "SELECT sha256(concat_ws('||', claim_id, CAST(line_number AS VARCHAR))) AS claim_line_id, "
    "claim_id, line_number, service_code, service_description, service_start, service_end, "
    "line_net_amount, currency, _ingest_ts, _record_source, _source_file FROM lines"
)

LINE_STATS_SQL = _with("SELECT * FROM line_stats")

PATIENT_STATS_SQL = _with("SELECT * FROM patient_stats")

PROVIDER_STATS_SQL = _with("SELECT * FROM provider_stats")

CLAIM_FEATURES_SQL = _with("SELECT * FROM mart")

CLAIM_FLAGS_SQL = _with(
    "SELECT claim_id, high_amount_flag, multi_line_flag, missing_patient_flag, "
    "missing_provider_flag FROM mart"
)

CLAIM_PEER_RATIOS_SQL = _with(
    "SELECT claim_id, claim_to_patient_avg_ratio, claim_to_provider_avg_ratio FROM mart"
)

CLAIM_DERIVED_MEASURES_SQL = _with(
    "SELECT claim_id, claim_vs_line_amount_difference, claim_amount_per_line, "
    "claim_amount_log, service_duration_days FROM mart"
)

FEATURE_CARDINALITY_SQL = _with(
    "SELECT count(*) AS total_rows, count(DISTINCT claim_id) AS unique_claims, "
    "count(DISTINCT patient_id) AS unique_patients, count(DISTINCT provider_id) AS unique_providers "
    "FROM mart"
)

FEATURE_QUALITY_PROFILE_SQL = _with(
    "SELECT count(*) AS feature_rows, count(DISTINCT claim_id) AS distinct_claims, "
    "count(DISTINCT patient_id) AS distinct_patients, count(DISTINCT provider_id) AS distinct_providers, "
    "CAST(count_if(patient_id IS NULL OR trim(patient_id) = '') AS BIGINT) AS missing_patient_ids, "
    "CAST(count_if(provider_id IS NULL OR trim(provider_id) = '') AS BIGINT) AS missing_provider_ids, "
    "CAST(count_if(claim_total_amount IS NULL) AS BIGINT) AS missing_claim_amounts, "
    "CAST(count_if(claim_line_count IS NULL) AS BIGINT) AS missing_line_counts, "
    "CAST(count_if(claim_total_amount < 0) AS BIGINT) AS negative_claim_amounts FROM mart"
)

REPORT_PROVIDER_SUMMARY_SQL = _with(
    "SELECT provider_id, count(DISTINCT claim_id) AS claim_count, "
    "count(DISTINCT patient_id) AS patient_count, "
    "CAST(sum(CAST(claim_total_amount AS DECIMAL(38,4))) AS DOUBLE) AS total_claim_amount, "
    "CAST(sum(CAST(claim_total_amount AS DECIMAL(38,4))) AS DOUBLE) / count(claim_total_amount) "
    "AS avg_claim_amount FROM fact GROUP BY provider_id"
)

REPORT_CLAIM_TRENDS_SQL = _with(
    "SELECT service_start_date, count(DISTINCT claim_id) AS claim_count, "
    "CAST(sum(CAST(claim_total_amount AS DECIMAL(38,4))) AS DOUBLE) AS total_claim_amount, "
    "CAST(sum(CAST(claim_total_amount AS DECIMAL(38,4))) AS DOUBLE) / count(claim_total_amount) "
    "AS avg_claim_amount FROM fact GROUP BY service_start_date"
)

REPORT_DATA_QUALITY_SQL = _with(
    "SELECT count(*) AS claim_rows, count(DISTINCT claim_id) AS unique_claims, "
    "CAST(sum(CASE WHEN patient_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_patient, "
    "CAST(sum(CASE WHEN provider_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_provider, "
    "CAST(sum(CASE WHEN claim_total_amount IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_amount "
    "FROM fact"
)

TOP_PROVIDERS_BY_AMOUNT_SQL = _with(
    "SELECT CAST(row_number() OVER (ORDER BY provider_total_claim_amount DESC NULLS LAST, "
    "provider_id ASC) AS INTEGER) AS rank, provider_id, provider_claim_count, "
    "provider_total_claim_amount FROM provider_stats "
    "ORDER BY provider_total_claim_amount DESC NULLS LAST, provider_id ASC LIMIT 10"
)

CLAIM_RECONCILIATION_REPORT_SQL = _with(
    "SELECT claim_id, provider_id, claim_total_amount, line_net_amount_total, "
    "claim_vs_line_amount_difference, "
    "CASE WHEN claim_total_amount <> 0 THEN claim_vs_line_amount_difference / claim_total_amount END "
    "AS relative_gap FROM mart WHERE round(claim_vs_line_amount_difference, 2) <> 0"
)

PROVIDER_MONTHLY_TRENDS_SQL = _with(
    "SELECT provider_id, month, claims, total_amount, "
    "lag(month) OVER (PARTITION BY provider_id ORDER BY month) AS prev_month, "
    "total_amount - lag(total_amount) OVER (PARTITION BY provider_id ORDER BY month) AS amount_change "
    "FROM (SELECT provider_id, CAST(date_trunc('month', service_start_date) AS DATE) AS month, "
    "count(*) AS claims, CAST(sum(CAST(claim_total_amount AS DECIMAL(38,4))) AS DOUBLE) AS total_amount "
    "FROM fact WHERE provider_id IS NOT NULL AND service_start_date IS NOT NULL GROUP BY 1, 2)"
)

QUARANTINE_SUMMARY_SQL = _with(
    "SELECT _source_file, CASE WHEN claim_id IS NULL THEN 'MISSING_CLAIM_ID' "
    "ELSE 'MISSING_CLAIM_PAYLOAD' END AS _dq_reason, count(*) AS quarantined_rows, "
    "min(_ingest_ts) AS first_ingest_ts FROM claims "
    "WHERE claim_id IS NULL OR claim_payload IS NULL GROUP BY 1, 2"
)

SOURCE_FILE_YIELD_SQL = _with(
    "SELECT f.file_path, d.file_path IS NOT NULL AS parsed, "
    "coalesce(e.n, 0) AS extracted, coalesce(q.n, 0) AS quarantined, coalesce(s.n, 0) AS surviving "
    "FROM r4_files f LEFT JOIN r4_docs d ON f.file_path = d.file_path "
    "LEFT JOIN (SELECT _source_file, count(*) AS n FROM claims GROUP BY 1) e ON e._source_file = f.file_path "
    "LEFT JOIN (SELECT _source_file, count(*) AS n FROM claims WHERE claim_id IS NULL OR claim_payload IS NULL "
    "GROUP BY 1) q ON q._source_file = f.file_path "
    "LEFT JOIN (SELECT _source_file, count(*) AS n FROM dedup GROUP BY 1) s ON s._source_file = f.file_path"
)

CLAIM_AMOUNT_COUNTS_SQL = _with(
    "SELECT claim_type, count(*) AS n FROM fact WHERE claim_total_amount IS NOT NULL GROUP BY 1"
)

DIM_CLAIM_TYPE_SQL = _with(
    "SELECT DISTINCT claim_type, sha256(claim_type) AS claim_type_key FROM fact "
    "WHERE claim_type IS NOT NULL"
)

REVIEW_LABEL_COVERAGE_SQL = _with(
    """SELECT r.outcome, r.reviews,
         coalesce(f.final_claims, 0) AS final_claims,
         coalesce(f.in_mart, 0) AS in_mart,
         coalesce(f.rereviewed, 0) AS rereviewed
  FROM (SELECT outcome, count(*) AS reviews FROM claim_reviews GROUP BY outcome) r
  LEFT JOIN (
    SELECT fin.outcome, count(*) AS final_claims,
           count_if(m.claim_id IS NOT NULL) AS in_mart,
           count_if(fin.n > 1) AS rereviewed
    FROM (SELECT claim_id, arg_max(outcome, (reviewed_ts, review_id)) AS outcome, count(*) AS n
          FROM claim_reviews GROUP BY claim_id) fin
    LEFT JOIN (SELECT DISTINCT claim_id FROM mart) m ON m.claim_id = fin.claim_id
    GROUP BY fin.outcome
  ) f ON f.outcome = r.outcome"""
)

KEY_COLLISION_AUDIT_LINES_SQL = _with(
    "SELECT 'claim_lines' AS table_name, key_value, min(claim_id) AS claim_id, count(*) AS occurrences "
    "FROM (SELECT sha256(concat_ws('||', claim_id, CAST(line_number AS VARCHAR))) AS key_value, claim_id "
    "FROM lines) GROUP BY key_value HAVING count(*) > 1"
)

CORRUPT_BUNDLE_REPORT_SQL = """
SELECT file_path, family, sender_id, landed_ts, CAST(octet_length(encode(content)) AS BIGINT) AS size_bytes
FROM (SELECT DISTINCT ON (file_path) * FROM bundle_files)
WHERE NOT coalesce(json_valid(content) AND json_type(CAST(CASE WHEN json_valid(content) THEN content END AS JSON)) = 'OBJECT', false)
"""

# Adjudications, transactions and the hashed-key collision audit.
ADJUDICATION_CTES_SQL = """
adj_positions AS (
  SELECT claim_id, item, _ingest_ts, _source_file,
         unnest(range(CAST(greatest(coalesce(json_array_length(item, '$.adjudication'), 0), 1) AS BIGINT))) AS j
  FROM items
),
adjudications AS (
  SELECT claim_id,
         try_cast(item ->> '$.sequence' AS BIGINT) AS line_number,
         json_extract(item, '$.adjudication[' || j || ']') AS a,
         _ingest_ts, _source_file
  FROM adj_positions
),
adjudication_rows AS (
  SELECT sha256(concat_ws('||', claim_id, CAST(line_number AS VARCHAR),
                          coalesce(a ->> '$.category.coding[0].code', ''))) AS adjudication_id,
         claim_id, line_number,
         a ->> '$.category.coding[0].code' AS adjudication_category_code,
         a ->> '$.category.coding[0].display' AS adjudication_category,
         try_cast(trim(a ->> '$.amount.value') AS DOUBLE) AS adjudication_amount,
         a ->> '$.amount.currency' AS currency,
         _ingest_ts, 'SOURCE_FHIR_R4' AS _record_source, _source_file
  FROM adjudications
),
transactions AS (
  SELECT sha256(concat_ws('||', coalesce(adjudication_id, ''), coalesce(claim_id, ''),
                          coalesce(CAST(line_number AS VARCHAR), ''))) AS transaction_id,
         adjudication_id, claim_id, line_number, 'CLAIM_ADJUDICATION' AS transaction_type,
         adjudication_category_code, adjudication_category,
         adjudication_amount AS transaction_amount, currency AS transaction_currency,
         _ingest_ts, _record_source, _source_file
  FROM adjudication_rows
)
"""


def _with_adjudications(select: str) -> str:
    return f"WITH {CLAIM_CHAIN_CTES_SQL}, {ADJUDICATION_CTES_SQL} {select}"


CLAIM_ADJUDICATIONS_SQL = _with_adjudications("SELECT * FROM adjudication_rows")

FACT_CLAIM_TRANSACTION_SQL = _with_adjudications("SELECT * FROM transactions")

KEY_COLLISION_AUDIT_SQL = _with_adjudications(
    """SELECT table_name, key_value, min(claim_id) AS claim_id, count(*) AS occurrences
  FROM (
    SELECT 'claim_lines' AS table_name,
           sha256(concat_ws('||', claim_id, CAST(line_number AS VARCHAR))) AS key_value, claim_id
    FROM lines
    UNION ALL SELECT 'claim_adjudications', adjudication_id, claim_id FROM adjudication_rows
    UNION ALL SELECT 'fact_claim_transaction', transaction_id, claim_id FROM transactions
  )
  GROUP BY table_name, key_value HAVING count(*) > 1"""
)

FEATURE_SAMPLE_SQL = _with(
    "SELECT * FROM mart ORDER BY claim_created_ts ASC NULLS FIRST, claim_id ASC NULLS FIRST LIMIT 100"
)

PATIENT_PRIOR_CLAIM_FEATURES_SQL = _with(
    """priors AS (
  SELECT claim_id, claim_created_ts, claim_total_amount,
         count(*) OVER w AS n,
         CAST(sum(CAST(claim_total_amount AS DECIMAL(38,4))) OVER w AS DOUBLE) AS s,
         count(claim_total_amount) OVER w AS nn,
         max(claim_total_amount) OVER w AS mx,
         max(claim_created_ts) OVER w AS last_ts
  FROM fact
  WHERE patient_id IS NOT NULL AND trim(patient_id) <> '' AND claim_created_ts IS NOT NULL
  WINDOW w AS (PARTITION BY patient_id ORDER BY epoch_us(claim_created_ts)
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT claim_id, CAST(n AS BIGINT) AS prior_claim_count,
       CASE WHEN nn > 0 THEN s / nn END AS prior_avg_amount,
       mx AS prior_max_amount,
       CAST(date_diff('day', CAST(last_ts AS DATE), CAST(claim_created_ts AS DATE)) AS BIGINT) AS days_since_prior,
       CASE WHEN nn > 0 AND s / nn <> 0 THEN claim_total_amount / (s / nn) END AS amount_to_prior_avg
FROM priors
UNION ALL
SELECT claim_id, 0, NULL, NULL, NULL, NULL FROM fact
WHERE patient_id IS NULL OR trim(patient_id) = '' OR claim_created_ts IS NULL""".replace(
        "priors AS (", ", priors AS (", 1
    )
)

CLAIM_REVISION_HISTORY_SQL = _with(
    """SELECT claim_id, CAST(version AS INTEGER) AS version, _ingest_ts, _source_file, _entry_index,
       claim_status, claim_total_amount,
       lag(claim_status) OVER v AS previous_status,
       lag(claim_total_amount) OVER v AS previous_amount,
       version = dup_count AS is_winner
FROM (
  SELECT claim_id, _ingest_ts, _source_file, _entry_index, dup_count,
         claim_payload ->> '$.status' AS claim_status,
         try_cast(trim(claim_payload ->> '$.total.value') AS DOUBLE) AS claim_total_amount,
         row_number() OVER (PARTITION BY claim_id ORDER BY _ingest_ts, _source_file, _entry_index) AS version
  FROM ranked WHERE dup_count > 1
)
WINDOW v AS (PARTITION BY claim_id ORDER BY version)"""
)

CLAIM_REFERENCE_INTEGRITY_SQL = _with(
    """ids AS (
  SELECT resource ->> '$.resourceType' AS kind, resource ->> '$.id' AS id
  FROM entries WHERE resource ->> '$.id' IS NOT NULL
)
SELECT f.claim_id,
       CASE WHEN f.patient_id IS NULL THEN 'missing'
            WHEN EXISTS (SELECT 1 FROM ids WHERE kind = 'Patient' AND id = f.patient_id) THEN 'found'
            ELSE 'unknown' END AS patient_status,
       CASE WHEN f.provider_id IS NULL THEN 'missing'
            WHEN EXISTS (SELECT 1 FROM ids WHERE kind = 'Practitioner' AND id = f.provider_id) THEN 'practitioner'
            WHEN EXISTS (SELECT 1 FROM ids WHERE kind = 'Organization' AND id = f.provider_id) THEN 'organization'
            ELSE 'unknown' END AS provider_status
FROM fact f""".replace("ids AS (", ", ids AS (", 1)
)

# Procedures: typed rows with their key, and the earliest copy per key.
PROCEDURE_CTES_SQL = """
typed_procedures AS (
  SELECT source_file, PATIENT, ENCOUNTER, CODE, DESCRIPTION, REASONCODE, REASONDESCRIPTION,
         DATE, BASE_COST,
         CAST(timezone('UTC', try_cast(trim(DATE) AS TIMESTAMPTZ)) AS TIMESTAMP) AS procedure_date,
         CASE WHEN regexp_matches(trim(BASE_COST), '^-?[0-9]+(\\.[0-9]+)?$')
              THEN CAST(trim(BASE_COST) AS DOUBLE) END AS cost_value,
         PATIENT IS NULL OR trim(PATIENT) = '' AS missing_patient,
         ENCOUNTER IS NULL OR trim(ENCOUNTER) = '' AS missing_encounter
  FROM procedure_rows
),
keyed_procedures AS (
  SELECT *, sha256(concat_ws('||', coalesce(PATIENT, ''), coalesce(ENCOUNTER, ''),
                             coalesce(strftime(procedure_date, '%Y-%m-%d %H:%M:%S'), ''),
                             coalesce(CODE, ''), coalesce(DESCRIPTION, ''))) AS procedure_id
  FROM typed_procedures
),
conformed_procedures AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY procedure_id
                                 ORDER BY source_file, cost_value NULLS LAST,
                                          REASONCODE NULLS LAST, REASONDESCRIPTION NULLS LAST) AS rn
    FROM keyed_procedures
  ) WHERE rn = 1
)
"""

PROCEDURE_COST_SUMMARY_SQL = f"""WITH {PROCEDURE_CTES_SQL}
SELECT CODE AS procedure_code, count(*) AS procedures,
       count(DISTINCT CASE WHEN NOT missing_patient THEN PATIENT END) AS patients,
       CAST(sum(CAST(cost_value AS DECIMAL(38,4))) AS DOUBLE) AS total_cost,
       CAST(sum(CAST(cost_value AS DECIMAL(38,4))) AS DOUBLE) / count(cost_value) AS avg_cost,
       min(cost_value) AS min_cost, max(cost_value) AS max_cost
FROM conformed_procedures GROUP BY CODE"""

PROCEDURE_DATA_QUALITY_SQL = f"""WITH {PROCEDURE_CTES_SQL}
SELECT source_file, count(*) AS raw_rows, count(DISTINCT procedure_id) AS distinct_keys,
       CAST(count_if(missing_patient) AS BIGINT) AS missing_patient,
       CAST(count_if(missing_encounter) AS BIGINT) AS missing_encounter,
       CAST(count_if(procedure_date IS NULL) AS BIGINT) AS bad_date,
       CAST(count_if(NOT coalesce(regexp_matches(trim(BASE_COST), '^-?[0-9]+(\\.[0-9]+)?$'), false)) AS BIGINT) AS bad_cost,
       CAST(count_if(cost_value < 0) AS BIGINT) AS negative_cost
FROM keyed_procedures GROUP BY source_file"""

BRONZE_CCDA_SQL = """
WITH docs AS (
  SELECT file_path, landed_ts,
         string_split_regex(regexp_replace(content, '(\\r\\n|\\r|\\n)$', ''), '\\r\\n|\\r|\\n') AS parts
  FROM ccda_documents WHERE content <> ''
),
positions AS (
  SELECT file_path, landed_ts, parts, unnest(range(CAST(len(parts) AS BIGINT))) AS i FROM docs
)
SELECT parts[i + 1] AS value, CAST(i + 1 AS BIGINT) AS line_number, landed_ts AS _ingest_ts,
       'SOURCE_CCDA' AS _record_source, file_path AS _source_file
FROM positions
"""

LANDING_INVENTORY_SQL = """
SELECT path, CAST(max(size) AS BIGINT) AS size, max(modified) AS modified FROM (
  SELECT file_path AS path, strlen(content) AS size, landed_ts AS modified FROM bundle_files
  UNION ALL SELECT file_path, strlen(content), landed_ts FROM ccda_documents
  UNION ALL SELECT archive_path, octet_length(content), fetched_ts FROM landing_archives
) GROUP BY path
"""

CLAIM_EXTRACT_SQL = _with(
    "SELECT 'Claim' AS resource_type, claim_id, CAST(claim_payload AS VARCHAR) AS claim_payload, "
    "_entry_index, _ingest_ts, 'SOURCE_FHIR_R4' AS _record_source, _source_file FROM claims"
)

RESOURCE_SPLIT_SQL = _with(
    "SELECT file_path AS _source_file, entry_index AS _entry_index, landed_ts AS _ingest_ts, "
    "resource ->> '$.resourceType' AS resource_type, resource ->> '$.id' AS resource_id, "
    "CAST(resource AS VARCHAR) AS resource, 'SOURCE_FHIR_R4' AS _record_source FROM entries"
)

# Conformed entities: per resource type and id, the copy from the latest
# delivered entry (latest ingest time, then greatest file, then position).
ENTITY_CTES_SQL = """
typed_entries AS (
  SELECT file_path AS _source_file, landed_ts AS _ingest_ts, entry_index AS _entry_index,
         resource ->> '$.resourceType' AS kind, resource ->> '$.id' AS id, resource
  FROM entries WHERE resource ->> '$.id' IS NOT NULL
),
entity_copies AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY kind, id
                                 ORDER BY _ingest_ts DESC, _source_file DESC, _entry_index DESC) AS rn
    FROM typed_entries
  ) WHERE rn = 1
)
"""


def _with_entities(select: str) -> str:
    return f"WITH {CLAIM_CHAIN_CTES_SQL}, {ENTITY_CTES_SQL} {select}"


_LINEAGE_SQL = "_ingest_ts, 'SOURCE_FHIR_R4' AS _record_source, _source_file"

PATIENT_CONFORM_SQL = _with_entities(
    "SELECT id AS patient_id, resource ->> '$.gender' AS gender, "
    "CASE WHEN regexp_matches(resource ->> '$.birthDate', '^[0-9]{4}$') "
    "THEN make_date(CAST(resource ->> '$.birthDate' AS INTEGER), 1, 1) "
    "ELSE try_cast(substr(resource ->> '$.birthDate', 1, 10) AS DATE) END AS birth_date, "
    "resource ->> '$.name' AS patient_name, resource ->> '$.address' AS address_json, "
    f"{_LINEAGE_SQL} FROM entity_copies WHERE kind = 'Patient'"
)

PROVIDER_CONFORM_SQL = _with_entities(
    "SELECT id AS provider_id, resource ->> '$.name' AS provider_name, "
    f"resource ->> '$.gender' AS gender, {_LINEAGE_SQL} FROM entity_copies WHERE kind = 'Practitioner'"
)

ORGANIZATION_CONFORM_SQL = _with_entities(
    "SELECT id AS organization_id, resource ->> '$.name' AS organization_name, "
    f"resource ->> '$.address' AS address_json, {_LINEAGE_SQL} "
    "FROM entity_copies WHERE kind = 'Organization'"
)

ENCOUNTER_CONFORM_SQL = _with_entities(
    "SELECT id AS encounter_id, resource ->> '$.status' AS encounter_status, "
    "resource ->> '$.type' AS encounter_type, "
    "resource ->> '$.subject.reference' AS patient_reference, "
    "resource ->> '$.serviceProvider.reference' AS organization_reference, "
    "CAST(timezone('UTC', try_cast(trim(resource ->> '$.period.start') AS TIMESTAMPTZ)) AS TIMESTAMP) "
    "AS encounter_start_ts, "
    "CAST(timezone('UTC', try_cast(trim(resource ->> '$.period.end') AS TIMESTAMPTZ)) AS TIMESTAMP) "
    f"AS encounter_end_ts, {_LINEAGE_SQL} FROM entity_copies WHERE kind = 'Encounter'"
)


def _keyed(statement: str, id_col: str, key_col: str) -> str:
    return f"SELECT sha256({id_col}) AS {key_col}, * FROM ({statement})"


DIM_PATIENT_SQL = _keyed(PATIENT_CONFORM_SQL, "patient_id", "patient_key")
DIM_PROVIDER_SQL = _keyed(PROVIDER_CONFORM_SQL, "provider_id", "provider_key")
DIM_ORGANIZATION_SQL = _keyed(ORGANIZATION_CONFORM_SQL, "organization_id", "organization_key")
DIM_ENCOUNTER_SQL = _keyed(ENCOUNTER_CONFORM_SQL, "encounter_id", "encounter_key")

CLAIM_INTAKE_DAILY_SQL = _with(
    "SELECT CAST(f.claim_created_ts AS DATE) AS created_date, count(*) AS claims, "
    "CAST(sum(CAST(f.claim_total_amount AS DECIMAL(38,4))) AS DOUBLE) AS total_amount, "
    "CAST(count_if(CAST(timezone('UTC', d._ingest_ts) AS TIMESTAMP) > f.claim_created_ts + INTERVAL 30 DAY) "
    "AS BIGINT) AS late_claims "
    "FROM fact f JOIN dedup d ON f.claim_id = d.claim_id GROUP BY 1"
)
