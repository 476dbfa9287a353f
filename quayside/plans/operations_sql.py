"""DuckDB reference queries for the query, warehouse and credit reports."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from quayside.plans.shared_sql import file_lines_sql

READINGS = """(
    SELECT DISTINCT *, date_trunc('month', used_at)::DATE AS usage_month, used_at::DATE AS usage_date
    FROM credit_usage WHERE warehouse_name IS NOT NULL AND credits IS NOT NULL)"""

_COST_COLUMNS = (
    "total_elapsed_time / 1e3 AS elapsed_seconds, bytes_scanned / 1048576 AS mb_scanned"
)
_SUCCESSFUL_QUERIES = "(FROM query_history WHERE execution_status = 'SUCCESS')"
_QUERY_INTERVALS = """(
    SELECT *, start_time + to_milliseconds(total_elapsed_time) AS end_time, start_time::DATE AS usage_date
    FROM query_history WHERE warehouse_name IS NOT NULL)"""


def _normalize_text_sql(text_expr: str) -> str:
    lowercase_expr = f"translate({text_expr}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return rf"trim(regexp_replace({lowercase_expr}, '[ \t\r\n]+', ' ', 'g'), ' ')"


def _uptime_periods_sql(idle_seconds: int) -> str:
    """Build SQL for the uptime periods under an idle timeout, with ``length`` and ``busy`` in microseconds."""
    return f"""(
        WITH runs AS (
            SELECT *, max(end_time) OVER (PARTITION BY warehouse_name ORDER BY start_time, query_id
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_end
            FROM {_QUERY_INTERVALS} WHERE total_elapsed_time >= 0),
        numbered AS (
            SELECT *, count(*) FILTER (start_time > earlier_end + INTERVAL {idle_seconds} SECOND)
                          OVER (PARTITION BY warehouse_name ORDER BY start_time) AS spell
            FROM runs)
        SELECT warehouse_name, min(start_time) AS resumed_at,
               max(end_time) + INTERVAL {idle_seconds} SECOND AS suspended_at, count(*) AS num_queries,
               date_diff('microsecond', resumed_at, suspended_at) AS length,
               sum(greatest(date_diff('microsecond', greatest(start_time, earlier_end), end_time), 0))::BIGINT AS busy
        FROM numbered GROUP BY warehouse_name, spell)"""


QUERY_HISTORY_FROM_LOGS = f"""
WITH events AS MATERIALIZED (
    SELECT file_path, line_no, e, e ->> 'Event' AS kind
    FROM (SELECT *, TRY_CAST(line AS JSON) AS e FROM {file_lines_sql("engine_logs")})),
firsts AS (
    SELECT file_path, regexp_extract(kind, '(ApplicationStart|SQLExecutionStart|SQLExecutionEnd)$') AS kind,
           (e ->> 'executionId')::BIGINT AS execution_id, arg_min(e, line_no) AS e
    FROM events GROUP BY 1, 2, 3),
stages AS (
    SELECT DISTINCT file_path, TRY_CAST(e -> 'Properties' ->> '/spark.sql.execution.id' AS BIGINT) AS execution_id,
           unnest((e -> 'Stage IDs')::BIGINT[]) AS stage_id
    FROM events WHERE kind LIKE '%JobStart'),
tasks AS (
    SELECT file_path, (e ->> 'Stage ID')::BIGINT AS stage_id,
           (e ->> '/Task Metrics/Input Metrics/Bytes Read')::BIGINT AS bytes
    FROM events WHERE kind LIKE '%TaskEnd')
SELECT s.file_path, s.execution_id, s.e ->> 'description' AS query_text,
       CASE WHEN f.e IS NULL THEN 'RUNNING' WHEN (f.e ->> 'errorMessage') <> '' THEN 'FAILED' ELSE 'SUCCESS' END
           AS execution_status,
       (f.e ->> 'time')::BIGINT - (s.e ->> 'time')::BIGINT AS total_elapsed_time,
       (SELECT coalesce(sum(bytes), 0)::BIGINT FROM stages g JOIN tasks USING (file_path, stage_id)
        WHERE g.file_path = s.file_path AND g.execution_id = s.execution_id) AS bytes_scanned,
       a.e ->> 'App Name' AS warehouse_name, epoch_ms((s.e ->> 'time')::BIGINT) AS start_time
FROM firsts s
LEFT JOIN firsts f ON f.file_path = s.file_path AND f.execution_id = s.execution_id AND f.kind = 'SQLExecutionEnd'
LEFT JOIN firsts a ON a.file_path = s.file_path AND a.kind = 'ApplicationStart'
WHERE s.kind = 'SQLExecutionStart'
"""

RECENT_QUERIES = f"""
SELECT query_id, query_text, execution_status, {_COST_COLUMNS}, warehouse_name, start_time
FROM query_history ORDER BY start_time DESC, query_id DESC LIMIT 20
"""

SLOWEST_QUERIES = f"""
SELECT query_id, query_text, {_COST_COLUMNS}
FROM {_SUCCESSFUL_QUERIES} ORDER BY total_elapsed_time DESC NULLS LAST, query_id DESC LIMIT 5
"""

_MASKED_QUERY_TEXT = _normalize_text_sql(
    "regexp_replace(query_text, $$'([^']|'')*'$$, '?', 'g')"
)

QUERY_SHAPE_COSTS = rf"""
SELECT regexp_replace(
           array_to_string([if(regexp_full_match(w, '\d+'), '?', w)
                            FOR w IN regexp_extract_all({_MASKED_QUERY_TEXT}, '\w+|\W+')], ''),
           '\?((\.|, |,)\?)+', '?', 'g') AS query_shape,
       count(*) AS runs, min(query_id) AS example_query_id, sum(total_elapsed_time)::BIGINT AS total_ms,
       max(total_elapsed_time) AS max_ms, sum(bytes_scanned)::BIGINT AS total_bytes
FROM {_SUCCESSFUL_QUERIES} WHERE query_text IS NOT NULL GROUP BY 1
"""

SLOW_QUERY_OUTLIERS = f"""
WITH usable AS (FROM {_SUCCESSFUL_QUERIES} WHERE total_elapsed_time > 0 AND bytes_scanned > 0),
fits AS (
    SELECT warehouse_name, regr_slope(ln(total_elapsed_time), ln(bytes_scanned)) AS slope,
           regr_intercept(ln(total_elapsed_time), ln(bytes_scanned)) AS intercept
    FROM usable GROUP BY ALL HAVING count(*) >= 10 AND count(DISTINCT bytes_scanned) >= 2)
SELECT query_id, warehouse_name, slope, exp(intercept + slope * ln(bytes_scanned)) AS expected_ms,
       total_elapsed_time / expected_ms AS slowdown, slowdown > 10 AS is_outlier
FROM usable JOIN fits USING (warehouse_name)
"""

_REFERENCED_TABLES = f"""(
    SELECT query_id, start_time, [w[i + 1] FOR i IN range(1, len(w)) IF w[i] IN ('from', 'join', 'clone')] AS sources,
           CASE WHEN w[1:2] IN (['insert', 'into'], ['create', 'table']) THEN w[3]
                WHEN w[1:4] = ['create', 'or', 'replace', 'table'] THEN w[5] END AS target
    FROM (SELECT *, string_split({_normalize_text_sql("query_text")}, ' ') AS w FROM {_SUCCESSFUL_QUERIES}))"""

TABLE_LINEAGE_CLOSURE = f"""
WITH RECURSIVE feeds AS (SELECT DISTINCT unnest(sources) AS source, target FROM {_REFERENCED_TABLES} WHERE target NOT NULL),
waves(source_table, hops, newly_reached, seen) AS (
    SELECT DISTINCT source, 0, [source], [source] FROM feeds
    UNION ALL
    SELECT source_table, hops + 1, list(DISTINCT target), seen || list(DISTINCT target)
    FROM (SELECT *, unnest(newly_reached) AS source FROM waves) JOIN feeds USING (source)
    WHERE NOT list_contains(seen, target) GROUP BY source_table, hops, seen)
SELECT source_table, unnest(newly_reached) AS target_table, hops FROM waves WHERE hops > 0
"""

TABLE_USAGE = rf"""
WITH statements AS (
    SELECT query_id, start_time, regexp_extract_all({_normalize_text_sql("query_text")}, $$'[^']*'|[\pL\d_.@]+|\S$$) AS w
    FROM {_SUCCESSFUL_QUERIES}),
targets AS (
    SELECT *, CASE WHEN w[1:4] = ['create', 'or', 'replace', 'table'] THEN 5
                   WHEN w[1:5] = ['create', 'table', 'if', 'not', 'exists'] THEN 6
                   WHEN w[1] IN ('insert', 'copy', 'merge', 'delete') OR w[1:2] = ['create', 'table'] THEN 3
                   WHEN w[1] = 'update' THEN 2 ELSE 0 END AS target FROM statements),
words AS (
    SELECT * EXCLUDE (w), generate_subscripts(w, 1) AS i, unnest(w) AS word, unnest([''] || w) AS before FROM targets),
uses AS (
    SELECT DISTINCT query_id, start_time, i = target AS is_write, word AS table_name FROM words
    WHERE regexp_matches(word, '^[\pL_]') AND word NOT IN ('from', 'join')
      AND (i = target OR i > target AND before IN ('from', 'join', 'clone', 'using')))
SELECT table_name, count(*) FILTER (NOT is_write) AS reads, count(*) FILTER (is_write) AS writes,
       max(start_time) FILTER (NOT is_write) AS last_read_at, max(start_time) FILTER (is_write) AS last_written_at,
       first(is_write ORDER BY start_time DESC, is_write DESC) AS unread_since_write
FROM uses GROUP BY table_name
"""

WAREHOUSE_DAILY_LOAD = f"""
SELECT warehouse_name, usage_date, count(query_id) AS num_queries,
       count(*) FILTER (execution_status = 'FAILED') AS failed_queries,
       coalesce(sum(total_elapsed_time), 0) / 1000 AS elapsed_seconds,
       coalesce(sum(bytes_scanned), 0) / 1048576 AS mb_scanned, coalesce(sum(credits), 0)::DECIMAL(20,2) AS credits
FROM (FROM {_QUERY_INTERVALS} UNION ALL BY NAME SELECT DISTINCT *, used_at::DATE AS usage_date FROM credit_usage)
WHERE warehouse_name IS NOT NULL GROUP BY warehouse_name, usage_date
"""

WAREHOUSE_UPTIME_SPELLS = f"""
SELECT * EXCLUDE (length, busy), busy // 1000 AS busy_ms, length // 1000 - busy_ms AS idle_ms FROM {_uptime_periods_sql(60)}
"""

AUTO_SUSPEND_OPTIONS = " UNION ALL ".join(
    f"""SELECT warehouse_name, {idle_seconds} AS idle_seconds, count(*) AS resumes,
               (sum(length - busy) // 1000)::BIGINT AS idle_ms
        FROM {_uptime_periods_sql(idle_seconds)} GROUP BY warehouse_name"""
    for idle_seconds in (30, 60, 300, 600)
)

WAREHOUSE_PEAK_CONCURRENCY = f"""
WITH runs AS (FROM {_QUERY_INTERVALS} WHERE total_elapsed_time > 0)
SELECT a.warehouse_name, a.usage_date, count(*) AS peak_queries, a.start_time AS peak_at
FROM runs a JOIN runs b
  ON b.warehouse_name = a.warehouse_name AND b.start_time <= a.start_time AND a.start_time < b.end_time
GROUP BY a.query_id, a.warehouse_name, a.usage_date, a.start_time
QUALIFY row_number() OVER (PARTITION BY a.warehouse_name, a.usage_date ORDER BY peak_queries DESC, peak_at) = 1
"""

QUOTA_ALERTS = f"""
SELECT warehouse_name, usage_month, alert, usage_id, used_at AS reached_at, used::DECIMAL(20,2) AS credits_used
FROM (SELECT *, sum(credits) OVER (PARTITION BY warehouse_name, usage_month ORDER BY used_at, usage_id) AS used
      FROM {READINGS})
JOIN (VALUES ('NOTIFY', 3.75), ('SUSPEND', 5.00)) alerts(alert, threshold) ON used >= threshold
QUALIFY row_number() OVER (PARTITION BY warehouse_name, usage_month, alert ORDER BY used_at, usage_id) = 1
"""

QUERIES_PAST_QUOTA = f"""
SELECT a.warehouse_name, usage_month, reached_at, count(query_id) AS late_queries,
       coalesce(sum(total_elapsed_time), 0)::BIGINT AS late_elapsed_ms
FROM ({QUOTA_ALERTS}) a LEFT JOIN query_history q
  ON q.warehouse_name = a.warehouse_name AND start_time > reached_at AND date_trunc('month', start_time) = usage_month
WHERE alert = 'SUSPEND' GROUP BY ALL
"""

QUERY_CREDIT_SHARES = f"""
SELECT query_id, warehouse_name, usage_date, coalesce(credits, 0)::DECIMAL(20,2) AS day_credits,
       day_credits::DOUBLE * total_elapsed_time
           / sum(total_elapsed_time) OVER (PARTITION BY warehouse_name, usage_date) AS query_credits
FROM {_QUERY_INTERVALS}
LEFT JOIN (SELECT warehouse_name, usage_date, sum(credits) AS credits FROM {READINGS} GROUP BY ALL)
    USING (warehouse_name, usage_date)
WHERE total_elapsed_time > 0
"""

CREDIT_USAGE_FORECAST = f"""
WITH readings AS (SELECT *, usage_date - max(usage_date) OVER () AS day FROM {READINGS}),
daily AS (
    SELECT warehouse_name, day, coalesce(sum(credits), 0) AS credits
    FROM (SELECT warehouse_name, unnest(range((SELECT min(day) FROM readings), 1)) AS day
          FROM (SELECT DISTINCT warehouse_name FROM readings))
    LEFT JOIN readings USING (warehouse_name, day) GROUP BY ALL),
fits AS (
    SELECT warehouse_name, sum(credits)::DECIMAL(20,2) AS credits_used,
           if(count(*) = 1, 0, regr_slope(credits, day)) AS daily_trend,
           if(count(*) = 1, avg(credits), regr_intercept(credits, day)) AS last_value
    FROM daily GROUP BY warehouse_name)
SELECT warehouse_name, credits_used, daily_trend,
       list_sum([greatest(last_value + daily_trend * ahead, 0) FOR ahead IN range(1, 31)]) AS forecast_credits,
       forecast_credits / 5 AS quota_share
FROM fits
"""
