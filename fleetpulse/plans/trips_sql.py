"""DuckDB statements that state what the trip-level tram reports return (session time zone UTC)."""

from __future__ import annotations

from fleetpulse.plans.trams_sql import TRIP_WINDOW, observation_sql

_T = "properties.trip"
_OBS_EXTRA = observation_sql(
    "trams",
    f""", {_T}.start_timestamp AS start_timestamp, {_T}.gtfs.route_id AS route""",
)

_SEQ = f"""
SELECT *, CAST(ROW_NUMBER() OVER ({TRIP_WINDOW}) AS INTEGER) AS trip_msg_order,
       LAG(delay) OVER ({TRIP_WINDOW}) AS prev_delay, LAG("timestamp") OVER ({TRIP_WINDOW}) AS prev_ts,
       LAG(x) OVER ({TRIP_WINDOW}) AS prev_x, LAG(y) OVER ({TRIP_WINDOW}) AS prev_y
FROM ({_OBS_EXTRA}) WHERE trip_id IS NOT NULL
"""

_PAIRS = f"""
SELECT *, CAST(delay AS BIGINT) - CAST(prev_delay AS BIGINT) AS delay_delta FROM ({_SEQ}) WHERE trip_msg_order > 1
"""

_SPIKES = f"SELECT * FROM ({_PAIRS}) WHERE delay_delta < -62"

_HAV = """2 * 6371000.0 * asin(sqrt(least(CAST(1 AS DOUBLE),
  pow(sin(radians(y - prev_y) / 2), 2) + cos(radians(prev_y)) * cos(radians(y)) * pow(sin(radians(x - prev_x) / 2), 2))))"""

ROUTE_DELAY_SUMMARY_SQL = """
SELECT properties.trip.gtfs.route_id AS route, COUNT(*) AS messages, COUNT(d) AS delays, AVG(d) AS mean_delay,
       CAST(quantile_cont(d, 0.5) AS DOUBLE) AS median_delay, CAST(quantile_cont(d, 0.95) AS DOUBLE) AS p95_delay,
       COUNT(*) FILTER (WHERE d < 0) / NULLIF(COUNT(d), 0) AS early_share,
       COUNT(DISTINCT properties.trip.gtfs.trip_id) AS trips
FROM (SELECT *, properties.last_position.delay.actual AS d FROM trams) GROUP BY 1
"""

ROUTE_SPIKE_RANKING_SQL = f"""
SELECT route, COUNT(*) AS pairs, COUNT(*) FILTER (WHERE delay_delta < -62) AS spikes,
       COUNT(*) FILTER (WHERE delay_delta < -62) / COUNT(*) AS spike_share,
       MIN(delay_delta) FILTER (WHERE delay_delta < -62) AS min_delta
FROM ({_PAIRS}) GROUP BY route
"""

STOP_DELAY_PROFILE_SQL = r"""
WITH r AS (
  SELECT properties.last_position.last_stop.id AS stop_id,
         CASE WHEN regexp_full_match(properties.last_position.delay.last_stop_departure, '\s*[+-]?\d+\s*')
              THEN TRY_CAST(trim(properties.last_position.delay.last_stop_departure) AS INTEGER) END AS dep
  FROM trams WHERE properties.last_position.last_stop.id IS NOT NULL
)
SELECT r.stop_id, s.stop_name, COUNT(*) AS messages, COUNT(dep) AS delays, AVG(dep) AS mean_dep,
       CAST(quantile_cont(dep, 0.5) AS DOUBLE) AS median_dep
FROM r LEFT JOIN stops s ON s.stop_id = r.stop_id GROUP BY r.stop_id, s.stop_name
"""

HOTSPOT_DISTINCT_TRIPS_SQL = f"""
SELECT x, y, COUNT(*) AS spikes, COUNT(DISTINCT trip_id) AS trips,
       COUNT(DISTINCT (trip_id, start_timestamp)) AS runs, MIN(delay_delta) AS min_delta
FROM ({_SPIKES}) GROUP BY x, y
"""

RECURRING_HOTSPOT_DAYS_SQL = f"""
SELECT x, y, COUNT(*) AS spikes, COUNT(DISTINCT CAST("timestamp" AS DATE)) AS days,
       MIN(CAST("timestamp" AS DATE)) AS first_day, MAX(CAST("timestamp" AS DATE)) AS last_day
FROM ({_SPIKES}) WHERE "timestamp" IS NOT NULL GROUP BY x, y
"""

HOTSPOTS_BY_HOUR_SQL = f"""
SELECT CAST(hour(timezone('Europe/Prague', "timestamp")) AS INTEGER) AS hour, x, y,
       COUNT(*) AS spikes, MIN(delay_delta) AS min_delta
FROM ({_SPIKES}) WHERE "timestamp" IS NOT NULL GROUP BY 1, 2, 3
"""

RECOVERY_RATE_HOTSPOTS_SQL = f"""
SELECT x, y, COUNT(*) AS count, MIN(delay_delta) AS min_delta,
       MIN(CASE WHEN epoch_us("timestamp") <> epoch_us(prev_ts)
                THEN delay_delta / ((epoch_us("timestamp") - epoch_us(prev_ts)) / 1e6) END) AS steepest_rate
FROM ({_SPIKES}) GROUP BY x, y
ORDER BY steepest_rate ASC NULLS LAST, count DESC, x ASC NULLS FIRST, y ASC NULLS FIRST LIMIT 25
"""

MESSAGE_GAP_REPORT_SQL = f"""
SELECT trip_id, trip_msg_order, (epoch_us("timestamp") - epoch_us(prev_ts)) / 1e6 AS gap_s
FROM ({_PAIRS}) WHERE (epoch_us("timestamp") - epoch_us(prev_ts)) / 1e6 > 300
"""

POSITION_JUMP_REPORT_SQL = f"""
WITH p AS (
  SELECT trip_id, trip_msg_order, {_HAV} AS distance_m, (epoch_us("timestamp") - epoch_us(prev_ts)) / 1e6 AS elapsed_s
  FROM ({_PAIRS})
  WHERE x IS NOT NULL AND y IS NOT NULL AND prev_x IS NOT NULL AND prev_y IS NOT NULL
    AND isfinite(x) AND isfinite(y) AND isfinite(prev_x) AND isfinite(prev_y)
    AND "timestamp" IS NOT NULL AND prev_ts IS NOT NULL AND "timestamp" > prev_ts
)
SELECT *, distance_m / elapsed_s * 3.6 AS speed_kmh FROM p WHERE distance_m / elapsed_s * 3.6 > 120
"""

TRIP_DELAY_SUMMARY_SQL = f"""
WITH o AS (
  SELECT *, CASE WHEN regexp_full_match(start_timestamp,
           '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?(Z|[+-]\\d{{2}}:\\d{{2}})')
         THEN TRY_CAST(start_timestamp AS TIMESTAMPTZ) END AS start
  FROM ({_OBS_EXTRA}) WHERE trip_id IS NOT NULL
),
s AS (
  SELECT *, ROW_NUMBER() OVER w AS n, COUNT(*) OVER (PARTITION BY trip_id, start) AS cnt,
         CAST(delay AS BIGINT) - CAST(LAG(delay) OVER w AS BIGINT) AS step
  FROM o
  WINDOW w AS (PARTITION BY trip_id, start ORDER BY "timestamp" ASC NULLS FIRST, delay ASC NULLS FIRST,
               x ASC NULLS FIRST, y ASC NULLS FIRST)
)
SELECT trip_id, start, COUNT(*) AS messages,
       MAX(CASE WHEN n = 1 THEN delay END) AS first_delay, MAX(CASE WHEN n = cnt THEN delay END) AS last_delay,
       MIN(delay) AS min_delay, MAX(delay) AS max_delay,
       CAST(MAX(CASE WHEN n = cnt THEN delay END) AS BIGINT) - CAST(MAX(CASE WHEN n = 1 THEN delay END) AS BIGINT) AS net_change,
       COUNT(*) FILTER (WHERE step < -62) AS spikes
FROM s GROUP BY trip_id, start
"""

STATIONARY_VEHICLE_PERIODS_SQL = f"""
WITH s AS ({_SEQ}),
p AS (
  SELECT *, trip_msg_order - ROW_NUMBER() OVER (PARTITION BY trip_id, x, y ORDER BY trip_msg_order) AS island
  FROM s WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)
)
SELECT trip_id, MIN(trip_msg_order) AS first_order, MAX(trip_msg_order) AS last_order, x, y, COUNT(*) AS messages,
       (epoch_us(arg_max("timestamp", trip_msg_order)) - epoch_us(arg_min("timestamp", trip_msg_order))) / 1e6 AS seconds
FROM p GROUP BY trip_id, x, y, island HAVING COUNT(*) >= 3
"""

HOTSPOT_DAILY_SNAPSHOTS_SQL = f"""
WITH l AS (
  SELECT CAST("timestamp" AS DATE) AS day, COUNT(*) AS count, MIN(delay_delta) AS min_delta, x, y
  FROM ({_SPIKES}) WHERE "timestamp" IS NOT NULL GROUP BY 1, x, y
)
SELECT day, rank, count, min_delta, x, y FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY day ORDER BY count DESC, min_delta ASC NULLS FIRST,
         x ASC NULLS FIRST, y ASC NULLS FIRST) AS INTEGER) AS rank FROM l
) WHERE rank <= 25
"""

SEGMENT_RECOVERY_HOTSPOTS_SQL = f"""
WITH obs AS ({observation_sql("trams", ", properties.last_position.last_stop.id AS from_stop, properties.last_position.next_stop.id AS to_stop")}),
seq AS (
  SELECT *, LAG(delay) OVER ({TRIP_WINDOW}) AS prev_delay, ROW_NUMBER() OVER ({TRIP_WINDOW}) AS n
  FROM obs WHERE trip_id IS NOT NULL
)
SELECT from_stop, to_stop, COUNT(*) AS spikes, COUNT(DISTINCT trip_id) AS trips,
       MIN(CAST(delay AS BIGINT) - CAST(prev_delay AS BIGINT)) AS min_delta
FROM seq WHERE n > 1 AND CAST(delay AS BIGINT) - CAST(prev_delay AS BIGINT) < -62
GROUP BY from_stop, to_stop
ORDER BY spikes DESC, min_delta ASC NULLS FIRST, from_stop ASC NULLS FIRST, to_stop ASC NULLS FIRST LIMIT 25
"""


def _flat_select() -> str:
    from fleetpulse.functions.schema import flat_name, leaf_paths

    return ", ".join(f"{path} AS {flat_name(path)}" for path in leaf_paths())


DISTINCT_FLEET_MESSAGES_SQL = f"SELECT DISTINCT {_flat_select()} FROM trams"

HOTSPOT_WEEK_OVER_WEEK_SQL = f"""
WITH w AS (
  SELECT x, y, CAST("timestamp" AS DATE) - CAST((dayofweek(CAST("timestamp" AS DATE)) + 6) % 7 AS INTEGER) AS week_start,
         COUNT(*) AS spikes
  FROM ({_SPIKES}) WHERE "timestamp" IS NOT NULL GROUP BY 1, 2, 3
)
SELECT a.x, a.y, a.week_start, a.spikes, COALESCE(b.spikes, 0) AS previous_spikes, a.spikes - COALESCE(b.spikes, 0) AS change
FROM w a LEFT JOIN w b ON a.x IS NOT DISTINCT FROM b.x AND a.y IS NOT DISTINCT FROM b.y AND b.week_start = a.week_start - 7
"""
