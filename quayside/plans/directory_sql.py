"""DuckDB SQL for the expected results of the user directory jobs."""

from __future__ import annotations

from quayside.plans.shared_sql import (
    json_documents_sql,
    json_integer_sql,
    json_string_sql,
)

_USERS = json_documents_sql("api_responses", "response_body", "http_status = 200")
_JSON_PATHS = {
    "name": "name",
    "email": "email",
    "city": "address.city",
    "company_name": "company.name",
}

_FIELDS_AS_TEXT = ", ".join(
    f"""coalesce({json_string_sql("doc", path)},
                 nullif(json_normalize(json_extract(doc, '$.{path}'))::VARCHAR, 'null')) AS {name}"""
    for name, path in _JSON_PATHS.items()
)
_STRING_FIELDS = ", ".join(
    f"{json_string_sql('doc', path)} AS {name}" for name, path in _JSON_PATHS.items()
)

API_USERS_INGEST = f"SELECT {_FIELDS_AS_TEXT} FROM {_USERS}"

API_USERS_UPSERT = f"""
SELECT user_id, {_STRING_FIELDS},
       min(fetched_at) OVER same_user AS first_fetched_at,
       max(fetched_at) OVER same_user AS last_fetched_at,
       count(*) OVER same_user AS times_seen
FROM (SELECT *, {json_integer_sql("doc", "id")} AS user_id FROM {_USERS})
WHERE user_id IS NOT NULL
WINDOW same_user AS (PARTITION BY user_id)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY fetched_at DESC, response_id DESC, element_no DESC) = 1
"""

API_USERS_CUSTOMER_MATCH = f"""
WITH listed AS (
    SELECT lower(trim({json_string_sql("doc", "email")}, ' ')) AS email_key, count(*) AS api_records
    FROM {_USERS} GROUP BY ALL)
SELECT email_key, api_records, count(customer_id) AS matching_customers, min(customer_id) AS customer_id
FROM listed LEFT JOIN customers ON lower(trim(email, ' ')) = email_key
WHERE contains(email_key, '@')
GROUP BY email_key, api_records
"""

API_FETCH_HEALTH = """
SELECT url, count(*) FILTER (sound) AS usable, count(*) FILTER (http_status IS NULL) AS timeouts,
       count(*) FILTER (http_status <> 200) AS http_errors,
       count(*) FILTER (http_status = 200 AND NOT sound) AS broken_bodies,
       max(fetched_at) FILTER (sound) AS last_usable_at,
       NOT first(sound ORDER BY fetched_at DESC, response_id DESC) AS needs_refetch
FROM (SELECT *, coalesce(http_status = 200 AND json_valid(response_body), false) AS sound FROM api_responses)
GROUP BY url
"""

JSON_PATH_PROFILE = f"""
WITH RECURSIVE visited(response_id, element_no, fetched_at, json_path, node) AS (
    SELECT response_id, element_no, fetched_at, '$', doc FROM {_USERS}
    UNION ALL
    SELECT response_id, element_no, fetched_at,
           json_path || coalesce('.' || unnest(json_keys(node)), '[]'),
           unnest(CASE json_type(node) WHEN 'OBJECT' THEN json_extract(node, '$.*') ELSE json_extract(node, '$[*]') END)
    FROM visited WHERE json_type(node) IN ('OBJECT', 'ARRAY'))
SELECT json_path,
       CASE WHEN json_type(node) = 'VARCHAR' THEN 'STRING'
            WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'NUMBER'
            ELSE json_type(node) END AS json_type,
       count(*) AS occurrences, count(DISTINCT (response_id, element_no)) AS records,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM visited GROUP BY ALL
"""
