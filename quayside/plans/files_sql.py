"""DuckDB SQL for the expected results of the file jobs, computed from the archived files."""

from __future__ import annotations

from quayside.plans.shared_sql import (
    as_bigint,
    json_documents_sql,
    json_integer_sql,
    json_string_sql,
    records,
    validation_status_sql,
)

_CONTACT_FILE_PATTERN = ".*contacts[1-5].csv.*"
_DETAIL_COLUMNS = (
    "company",
    "email",
    "workphone",
    "cellphone",
    "streetaddress",
    "city",
    "postalcode",
)
_DETAIL_FIELDS = ", ".join(
    f"f[{index}] AS {name}" for index, name in enumerate(_DETAIL_COLUMNS, start=4)
)

_CONTACTS_CTES = f"""
records AS (
    SELECT *, CASE WHEN len(f) > 10 THEN 'TOO_MANY_FIELDS'
                   WHEN len(f) < 10 THEN 'TOO_FEW_FIELDS'
                   WHEN f[1] IS NOT NULL AND {as_bigint("f[1]")} IS NULL THEN 'BAD_VALUE' END AS error_code
    FROM {records("contacts_csv", "|", _CONTACT_FILE_PATTERN)}),
good_records AS (
    SELECT file_path, modified_at, line_no,
           {as_bigint("f[1]")} AS id, f[2] AS last_name, f[3] AS first_name, {_DETAIL_FIELDS}
    FROM records WHERE error_code IS NULL),
broken_files AS (SELECT file_path FROM records WHERE error_code IS NOT NULL),
contacts AS (FROM good_records ANTI JOIN broken_files USING (file_path))"""

_JSON_CONTACTS = json_documents_sql(
    "staged_files",
    "file_text",
    "stage_name = 'contacts_json' AND ends_with(file_path, '/contacts.json')",
)


def _external_records_sql(stage: str) -> str:
    return records(stage, "|", r".*\.csv")


STAGE_LIST = """
SELECT file_path, stage_name, string_split(file_path, '/')[-1] AS file_name,
       ends_with(file_path, '.gz') AS is_compressed,
       CASE WHEN NOT is_compressed THEN strlen(file_text) END AS plain_bytes,
       date_trunc('second', modified_at) AS modified_at
FROM staged_files
WHERE file_text <> '' AND left(file_name, 1) NOT IN ('_', '.')
"""

CSV_NULL_TOKENS_SCAN = f"""
SELECT file_path, len(f)::INT AS field_count, f[1] AS first_name, f[2] AS last_name, f[3] AS email, f[4] AS signup_text
FROM {records("new_customers", ",")}
"""

LOADED_CONTACTS = (
    f"WITH {_CONTACTS_CTES} SELECT * EXCLUDE (modified_at, line_no) FROM contacts"
)

SALVAGED_CONTACTS = f"""
WITH {_CONTACTS_CTES}
SELECT * EXCLUDE (modified_at, line_no) FROM good_records SEMI JOIN broken_files USING (file_path)
"""

BAD_CONTACT_RECORDS = f"""
WITH {_CONTACTS_CTES}
SELECT file_path, error_code, CASE WHEN error_code = 'BAD_VALUE' THEN 'id' END AS column_name, line AS rejected_record
FROM records WHERE error_code IS NOT NULL
"""

CONTACTS_LOAD_REPORT = f"""
WITH {_CONTACTS_CTES}
SELECT file_path,
       CASE WHEN count(error_code) = 0 THEN 'LOADED' ELSE 'SKIPPED' END AS load_status,
       count(line) AS rows_parsed,
       CASE WHEN count(error_code) = 0 THEN count(line) ELSE 0 END AS rows_loaded,
       count(error_code) AS errors_seen
FROM staged_files LEFT JOIN records USING (file_path)
WHERE stage_name = 'contacts_csv' AND regexp_full_match(file_path, '{_CONTACT_FILE_PATTERN}') AND file_text <> ''
GROUP BY file_path
"""

CONTACTS_INCREMENTAL_LOAD = f"""
WITH {_CONTACTS_CTES},
files AS (
    SELECT count(*) AS records, count(error_code) > 0 AS bad,
           CASE WHEN modified_at < '2025-02-01' THEN 1 WHEN modified_at < '2025-03-01' THEN 2 ELSE 3 END AS first_run
    FROM records GROUP BY file_path, modified_at)
SELECT run_no::INT AS run_no,
       count(*) FILTER (NOT bad AND first_run = run_no) AS files_loaded,
       count(*) FILTER (bad) AS files_skipped,
       coalesce(sum(records) FILTER (NOT bad AND first_run = run_no), 0)::BIGINT AS rows_loaded,
       coalesce(sum(records) FILTER (NOT bad), 0)::BIGINT AS table_rows
FROM range(1, 5) runs(run_no) LEFT JOIN files ON first_run <= run_no
GROUP BY run_no
"""

CONTACTS_LOAD_VALIDATE = f"""
WITH {_CONTACTS_CTES}
SELECT file_path, id, email, postalcode,
       {validation_status_sql("contacts", "c", ("id", "last_name", "first_name", *_DETAIL_COLUMNS))} AS validation_status
FROM contacts c
"""

CONTACTS_LATEST_UPSERT = f"""
WITH {_CONTACTS_CTES}
SELECT * EXCLUDE (file_path, modified_at, line_no), file_path, count(*) OVER (PARTITION BY id) AS times_seen
FROM contacts WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC, file_path DESC, line_no DESC) = 1
"""

CONTACT_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE {_CONTACTS_CTES},
traits AS (
    SELECT id, 'email ' || lower(trim(email, ' ')) AS trait FROM contacts WHERE contains(email, '@')
    UNION SELECT id, 'cell ' || cellphone FROM contacts),
spokes AS (SELECT id, min(id) OVER (PARTITION BY trait) AS hub FROM traits WHERE trait IS NOT NULL AND id IS NOT NULL),
links AS (SELECT id AS a, hub AS b FROM spokes UNION SELECT hub, id FROM spokes),
reached(start, id) AS (
    SELECT id, id FROM contacts WHERE id IS NOT NULL
    UNION SELECT start, b FROM reached JOIN links ON a = id WHERE b > start)
SELECT id, min(start) AS cluster_id, count(*) OVER (PARTITION BY min(start)) AS cluster_size
FROM reached GROUP BY id
"""

CONTACTS_JSON_LOAD = f"""
SELECT file_path, element_no,
       CASE WHEN json_type(doc) = 'VARCHAR' THEN 'STRING'
            WHEN json_type(doc) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'NUMBER'
            ELSE json_type(doc) END AS json_type,
       json_normalize(doc)::VARCHAR AS json_data
FROM {_JSON_CONTACTS}
"""

CONTACTS_JSON_FLATTEN = f"""
SELECT {json_integer_sql("doc", "id")} AS id,
       {json_string_sql("doc", "name.last")} AS last_name,
       {json_string_sql("doc", "email")} AS email,
       {json_string_sql("doc", "address.city")} AS city,
       phone_no::INT AS phone_no,
       {json_string_sql("phone", "kind")} AS phone_kind,
       {json_string_sql("phone", "number")} AS phone_number
FROM {_JSON_CONTACTS}
LEFT JOIN unnest(json_extract(doc, '$.phones[*]')) WITH ORDINALITY phones(phone, phone_no) ON true
WHERE json_type(doc) = 'OBJECT'
"""

EXTERNAL_CONTACTS_LOAD = " UNION ALL ".join(
    f"""(SELECT '{stage}' AS stage_name, f[1] AS id, f[2] AS lastname, f[3] AS firstname, {_DETAIL_FIELDS}
         FROM {_external_records_sql(stage)} QUALIFY bool_and(len(f) = 10) OVER ())"""
    for stage in ("ext_blob", "ext_bucket", "ext_handover")
)

EXTERNAL_STAGE_RECONCILE = f"""
WITH copies AS (
    SELECT side, f[1] AS id, count(*) AS records, list_sort(list(DISTINCT line)) AS lines
    FROM (SELECT 'blob' AS side, * FROM {_external_records_sql("ext_blob")}
          UNION ALL SELECT 'bucket', * FROM {_external_records_sql("ext_bucket")})
    WHERE len(f) = 10 AND f[1] IS NOT NULL
    GROUP BY ALL)
SELECT id, coalesce(a.records, 0) AS blob_records, coalesce(b.records, 0) AS bucket_records,
       CASE WHEN b.records IS NULL THEN 'ONLY_BLOB' WHEN a.records IS NULL THEN 'ONLY_BUCKET'
            WHEN a.lines = b.lines THEN 'SAME' ELSE 'DIFFERENT' END AS verdict
FROM (FROM copies WHERE side = 'blob') a FULL JOIN (FROM copies WHERE side = 'bucket') b USING (id)
"""

CONTACTS_BY_LOAD = f"""
SELECT CASE WHEN file_path = (SELECT max(file_path) FROM staged_files
                              WHERE stage_name = 'contacts_csv' AND file_path ~ '.*contacts[1-5].csv.*') THEN 1
            WHEN starts_with(file_path, 'contacts_csv/2025-03') THEN 2 ELSE 3 END AS load_no, *
FROM ({LOADED_CONTACTS})
"""
