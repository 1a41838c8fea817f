"""DuckDB statements that state what the tram jobs return.

They read the landed tables registered as views under their own names and
serve as an independent check of the Spark jobs at small scale.
"""

from __future__ import annotations

# Observation of one landed message, for a fleet table named in {table}.
OBSERVATION_SELECT = r"""
SELECT
  CASE WHEN regexp_full_match(properties.last_position.origin_timestamp,
         '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
       THEN TRY_CAST(properties.last_position.origin_timestamp AS TIMESTAMPTZ) END AS "timestamp",
  properties.trip.gtfs.trip_id AS trip_id,
  TRY_CAST(geometry.coordinates[1] AS DOUBLE) AS x,
  TRY_CAST(geometry.coordinates[2] AS DOUBLE) AS y,
  properties.last_position.delay.actual AS delay{extra}
FROM {table}
"""

TRIP_WINDOW = (
    'PARTITION BY trip_id ORDER BY "timestamp" ASC NULLS FIRST, delay ASC NULLS FIRST, '
    "x ASC NULLS FIRST, y ASC NULLS FIRST"
)



def observation_sql(table: str, extra: str = "") -> str:
    """Observations of ``table``; ``extra`` adds select items (with a leading comma)."""
    return OBSERVATION_SELECT.replace("{table}", table).replace("{extra}", extra)


TRAM_OBSERVATIONS_SQL = observation_sql("trams")

DELAY_CHANGES_SQL = f"""
WITH obs AS ({TRAM_OBSERVATIONS_SQL}),
seq AS (
  SELECT *, CAST(ROW_NUMBER() OVER ({TRIP_WINDOW}) AS INTEGER) AS trip_msg_order,
         LAG(delay) OVER ({TRIP_WINDOW}) AS prev_delay
  FROM obs WHERE trip_id IS NOT NULL
)
SELECT trip_id, trip_msg_order, x, y, CAST(delay AS BIGINT) - CAST(prev_delay AS BIGINT) AS delay_delta
FROM seq WHERE trip_msg_order > 1
"""

SPIKE_LOCATIONS_SQL = f"""
SELECT COUNT(*) AS count, MIN(delay_delta) AS min_delta, x, y
FROM ({DELAY_CHANGES_SQL}) WHERE delay_delta < -62
GROUP BY x, y
"""

RECOVERY_HOTSPOTS_SQL = f"""
SELECT * FROM ({SPIKE_LOCATIONS_SQL})
ORDER BY count DESC, min_delta ASC NULLS FIRST, x ASC NULLS FIRST, y ASC NULLS FIRST
LIMIT 25
"""

NEGATIVE_DELAYS_SQL = f"SELECT * FROM ({TRAM_OBSERVATIONS_SQL}) WHERE delay < 0"

DELAY_THRESHOLD_SQL = f"""
WITH v AS (SELECT delay FROM ({NEGATIVE_DELAYS_SQL})),
c AS (SELECT quantile_cont(delay, 0.01) AS cut FROM v),
k AS (SELECT COUNT(*) AS kept, quantile_cont(delay, 0.05) AS threshold FROM v, c WHERE delay > cut)
SELECT CAST(cut AS DOUBLE) AS cut, kept, CAST(threshold AS DOUBLE) AS threshold FROM c, k
"""

DELTA_THRESHOLD_SQL = f"""
WITH v AS (SELECT delay_delta FROM ({DELAY_CHANGES_SQL}) WHERE delay_delta < 0),
c AS (SELECT quantile_cont(delay_delta, 0.01) AS cut FROM v),
k AS (SELECT COUNT(*) AS kept, quantile_cont(delay_delta, 0.05) AS threshold FROM v, c WHERE delay_delta > cut)
SELECT CAST(cut AS DOUBLE) AS cut, kept, CAST(threshold AS DOUBLE) AS threshold FROM c, k
"""

SPIKE_EVENTS_SQL = f"SELECT * FROM ({DELAY_CHANGES_SQL}) WHERE delay_delta < -62"

TRIMMED_NEGATIVE_DELAYS_SQL = f"""
WITH n AS ({NEGATIVE_DELAYS_SQL}), c AS (SELECT quantile_cont(delay, 0.01) AS cut FROM n)
SELECT "timestamp", trip_id, x, y, delay FROM n, c WHERE delay > cut
"""

DELAY_QUANTILES_SQL = f"""
WITH r AS (
  SELECT [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99] AS qs,
         quantile_cont(delay, [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]) AS vals
  FROM ({TRAM_OBSERVATIONS_SQL}) WHERE delay IS NOT NULL
)
SELECT CAST(unnest(qs) AS DOUBLE) AS q, CAST(unnest(vals) AS DOUBLE) AS value FROM r
"""

BUILD_TRIP_SERIES_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER ({TRIP_WINDOW}) AS INTEGER) AS trip_msg_order, *
FROM ({TRAM_OBSERVATIONS_SQL})
"""


def _calibrated_hotspots(threshold_sql: str) -> str:
    return f"""
SELECT COUNT(*) AS count, MIN(delay_delta) AS min_delta, x, y
FROM ({DELAY_CHANGES_SQL}) AS d, ({threshold_sql}) AS t
WHERE delay_delta < t.threshold
GROUP BY x, y
ORDER BY count DESC, min_delta ASC NULLS FIRST, x ASC NULLS FIRST, y ASC NULLS FIRST
LIMIT 25
"""


RECOVERY_HOTSPOTS_CALIBRATED_SQL = _calibrated_hotspots(DELAY_THRESHOLD_SQL)
RECOVERY_HOTSPOTS_BY_CHANGE_QUANTILE_SQL = _calibrated_hotspots(DELTA_THRESHOLD_SQL)


def _histogram(values_sql: str, column: str) -> str:
    return f"""
WITH v AS (SELECT CAST({column} AS BIGINT) AS v FROM ({values_sql}) WHERE {column} IS NOT NULL),
b AS (SELECT MIN(v) AS a, MAX(v) AS b, COUNT(*) AS n FROM v),
c AS (
  SELECT CASE WHEN b.b = b.a THEN 50 ELSE LEAST(((v.v - b.a) * 100) // (b.b - b.a), 99) END AS bin,
         COUNT(*) AS count
  FROM v, b GROUP BY 1
),
e AS (SELECT CASE WHEN b = a THEN a - 0.5 ELSE a END AS lo_edge,
             CASE WHEN b = a THEN b + 0.5 ELSE b END AS hi_edge FROM b WHERE n > 0)
SELECT CAST(g.bin AS INTEGER) AS bin,
       e.lo_edge + g.bin * (e.hi_edge - e.lo_edge) / 100 AS lo,
       e.lo_edge + (g.bin + 1) * (e.hi_edge - e.lo_edge) / 100 AS hi,
       COALESCE(c.count, 0) AS count
FROM range(100) AS g(bin) CROSS JOIN e LEFT JOIN c ON c.bin = g.bin
"""


DELAY_HISTOGRAM_SQL = _histogram(TRIMMED_NEGATIVE_DELAYS_SQL, "delay")
DELTA_HISTOGRAM_SQL = _histogram(DELAY_CHANGES_SQL, "delay_delta")

RANK_DELAY_CHANGES_SQL = f"""
SELECT ROW_NUMBER() OVER (ORDER BY delay_delta ASC NULLS FIRST, trip_id, trip_msg_order) AS position,
       trip_id, trip_msg_order, x, y, delay_delta
FROM ({DELAY_CHANGES_SQL})
"""

TRIP_RUN_HOTSPOTS_SQL = f"""
WITH obs AS ({observation_sql("trams", ", properties.trip.start_timestamp AS start_timestamp")}),
seq AS (
  SELECT *, LAG(delay) OVER (PARTITION BY trip_id, start_timestamp ORDER BY "timestamp" ASC NULLS FIRST,
         delay ASC NULLS FIRST, x ASC NULLS FIRST, y ASC NULLS FIRST) AS prev_delay
  FROM obs WHERE trip_id IS NOT NULL
),
sp AS (SELECT x, y, CAST(delay AS BIGINT) - CAST(prev_delay AS BIGINT) AS delay_delta FROM seq)
SELECT COUNT(*) AS count, MIN(delay_delta) AS min_delta, x, y FROM sp WHERE delay_delta < -62
GROUP BY x, y
ORDER BY count DESC, min_delta ASC NULLS FIRST, x ASC NULLS FIRST, y ASC NULLS FIRST
LIMIT 25
"""

THRESHOLD_SWEEP_SQL = f"""
WITH d AS ({DELAY_CHANGES_SQL}),
t AS (SELECT unnest([-30, -45, -62, -90, -120, -180, -240, -300]) AS threshold),
l AS (SELECT t.threshold, x, y, COUNT(*) AS n FROM t JOIN d ON d.delay_delta < t.threshold GROUP BY ALL)
SELECT CAST(t.threshold AS INTEGER) AS threshold,
       COALESCE(SUM(n), 0) AS spikes, COUNT(l.threshold) AS locations, COALESCE(MAX(n), 0) AS top_count
FROM t LEFT JOIN l ON l.threshold = t.threshold GROUP BY t.threshold
"""

# Spikes over messages with a readable time, as a stream sees them.
_TIMED_CHANGES_SQL = DELAY_CHANGES_SQL.replace("FROM obs WHERE trip_id IS NOT NULL", 'FROM obs WHERE trip_id IS NOT NULL AND "timestamp" IS NOT NULL')

TIMED_SPIKE_EVENTS_SQL = f"SELECT * FROM ({_TIMED_CHANGES_SQL}) WHERE delay_delta < -62"

TIMED_RECOVERY_HOTSPOTS_SQL = f"""
SELECT COUNT(*) AS count, MIN(delay_delta) AS min_delta, x, y FROM ({TIMED_SPIKE_EVENTS_SQL})
GROUP BY x, y ORDER BY count DESC, min_delta ASC NULLS FIRST, x ASC NULLS FIRST, y ASC NULLS FIRST LIMIT 25
"""
