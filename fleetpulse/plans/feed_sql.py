"""DuckDB statements that state what the feed jobs return (session time zone UTC)."""

from __future__ import annotations

_INSTANT = r"""CASE WHEN regexp_full_match({t}, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d+)?(Z|[+-]\d{{2}}:\d{{2}})')
  THEN TRY_CAST({t} AS TIMESTAMPTZ) END"""

# Decoding in DuckDB: a record is decodable when its payload is a JSON object.
RECORD_HEALTH_SQL = f"""
WITH r AS (
  SELECT topic, "partition", "offset", "timestamp", value,
         CASE WHEN NOT starts_with(decode(value), chr(65279)) THEN decode(value) END AS txt
  FROM feed_records
),
v AS (
  SELECT * REPLACE (CASE WHEN coalesce(json_valid(txt), false) THEN txt END AS txt) FROM r
),
o AS (
  SELECT *, coalesce(json_type(txt) = 'OBJECT', false) AS is_object FROM v
),
m AS (
  SELECT *,
    is_object AND (
      coalesce(json_type(json_extract(otxt, '$.geometry')) = 'OBJECT', false)
      OR coalesce(json_type(json_extract(otxt, '$.properties')) = 'OBJECT', false)
      OR coalesce(json_type(json_extract(otxt, '$.type')) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN'), false)
    ) AS decodable,
    json_extract_string(otxt, '$.properties.last_position.origin_timestamp') AS origin
  FROM (SELECT *, CASE WHEN is_object THEN txt END AS otxt FROM o)
)
SELECT topic, "partition", "offset", "timestamp", value IS NULL AS null_payload, decodable,
       CASE WHEN decodable THEN {_INSTANT.format(t="origin")} END AS sent
FROM m
"""

LATE_MESSAGE_REPORT_SQL = f"""
SELECT topic, "partition", "offset", sent, "timestamp",
       (epoch_us("timestamp") - epoch_us(sent)) / 1e6 AS lag_s
FROM ({RECORD_HEALTH_SQL}) WHERE (epoch_us("timestamp") - epoch_us(sent)) / 1e6 > 600
"""

INGEST_LAG_REPORT_SQL = f"""
SELECT topic, date_trunc('hour', "timestamp") AS hour, COUNT(*) AS records,
       COUNT(*) FILTER (WHERE decodable AND sent IS NULL) AS unreadable,
       quantile_cont((epoch_us("timestamp") - epoch_us(sent)) / 1e6, 0.5) AS median_lag_s,
       MAX((epoch_us("timestamp") - epoch_us(sent)) / 1e6) AS max_lag_s
FROM ({RECORD_HEALTH_SQL}) GROUP BY ALL
"""

DEDUPE_FEED_RECORDS_SQL = """
SELECT topic, arg_min("partition", ("timestamp", "partition", "offset")) AS "partition",
       arg_min("offset", ("timestamp", "partition", "offset")) AS "offset",
       MIN("timestamp") AS "timestamp", COUNT(*) AS copies
FROM feed_records WHERE value IS NOT NULL GROUP BY topic, value
"""
