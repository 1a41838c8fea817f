"""DuckDB statements that state what the multi-fleet jobs return (session time zone UTC)."""

from __future__ import annotations

from fleetpulse import FLEETS
from fleetpulse.plans.trams_sql import observation_sql


def _union(extra: str = "") -> str:
    parts = [
        f"SELECT '{fleet}' AS fleet, * FROM ({observation_sql(fleet, extra)})" for fleet in FLEETS
    ]
    return "\nUNION ALL\n".join(parts)


def _raw_union(select: str) -> str:
    return "\nUNION ALL\n".join(f"SELECT '{fleet}' AS fleet, {select} FROM {fleet}" for fleet in FLEETS)


FLEET_NAMES = "(SELECT unnest(['trams', 'buses', 'trains', 'regbuses', 'boats']) AS fleet)"

MERGE_FLEETS_SQL = _union()

FLEET_WINDOW = (
    'PARTITION BY fleet, trip_id ORDER BY "timestamp" ASC NULLS FIRST, delay ASC NULLS FIRST, '
    "x ASC NULLS FIRST, y ASC NULLS FIRST"
)

FLEET_CHANGES_SQL = f"""
SELECT fleet, trip_id, x, y, CAST(delay AS BIGINT) - CAST(LAG(delay) OVER ({FLEET_WINDOW}) AS BIGINT) AS delay_delta,
       ROW_NUMBER() OVER ({FLEET_WINDOW}) AS n
FROM ({MERGE_FLEETS_SQL}) WHERE trip_id IS NOT NULL
"""

_HOT_ORDER = "count DESC, min_delta ASC NULLS FIRST, x ASC NULLS FIRST, y ASC NULLS FIRST"

HOTSPOTS_BY_FLEET_SQL = f"""
WITH l AS (
  SELECT fleet, COUNT(*) AS count, MIN(delay_delta) AS min_delta, x, y
  FROM ({FLEET_CHANGES_SQL}) WHERE delay_delta < -62 GROUP BY fleet, x, y
)
SELECT fleet, rank, count, min_delta, x, y FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY fleet ORDER BY {_HOT_ORDER}) AS INTEGER) AS rank FROM l
) WHERE rank <= 25
"""

ALL_FLEET_HOTSPOTS_SQL = f"""
SELECT COUNT(*) AS count, MIN(delay_delta) AS min_delta, x, y
FROM ({FLEET_CHANGES_SQL}) WHERE delay_delta < -62 GROUP BY x, y
ORDER BY {_HOT_ORDER} LIMIT 25
"""

DELAY_THRESHOLD_BY_FLEET_SQL = f"""
WITH v AS (SELECT fleet, delay FROM ({MERGE_FLEETS_SQL}) WHERE delay < 0),
c AS (SELECT fleet, quantile_cont(delay, 0.01) AS cut FROM v GROUP BY fleet),
k AS (SELECT v.fleet, COUNT(*) AS kept, quantile_cont(delay, 0.05) AS threshold
      FROM v JOIN c ON v.fleet = c.fleet WHERE delay > cut GROUP BY v.fleet)
SELECT f.fleet, CAST(cut AS DOUBLE) AS cut, COALESCE(kept, 0) AS kept, CAST(threshold AS DOUBLE) AS threshold
FROM {FLEET_NAMES} f LEFT JOIN c ON c.fleet = f.fleet LEFT JOIN k ON k.fleet = f.fleet
"""

FLEET_HOURLY_VOLUME_SQL = f"""
SELECT fleet, date_trunc('hour', "timestamp") AS hour, COUNT(*) AS messages,
       COUNT(DISTINCT trip_id) AS trips, COUNT(DISTINCT vehicle) AS vehicles
FROM ({_union(", properties.trip.vehicle_registration_number AS vehicle")})
GROUP BY ALL
"""

DUPLICATE_MESSAGE_REPORT_SQL = f"""
WITH c AS (SELECT fleet, COUNT(*) AS n FROM ({_raw_union("geometry, properties, type")})
           GROUP BY fleet, geometry, properties, type)
SELECT fleet, SUM(n) AS rows, COUNT(*) AS distinct_rows, SUM(n) - COUNT(*) AS extra_copies,
       COUNT(*) FILTER (WHERE n > 1) AS repeated_messages
FROM c GROUP BY fleet
"""

CANCELED_TRIP_REPORT_SQL = f"""
SELECT fleet, trip_id, start_timestamp, COUNT(*) AS messages, COUNT(*) FILTER (WHERE canceled) AS canceled_messages
FROM ({_raw_union("properties.trip.gtfs.trip_id AS trip_id, properties.trip.start_timestamp AS start_timestamp, properties.last_position.is_canceled AS canceled")})
WHERE trip_id IS NOT NULL
GROUP BY ALL HAVING COUNT(*) FILTER (WHERE canceled) > 0
"""

UNTRACKED_POSITION_SHARE_SQL = f"""
SELECT fleet, state, COUNT(*) AS messages, COUNT(*) FILTER (WHERE tracking = false) AS untracked,
       COUNT(*) FILTER (WHERE tracking = false) / COUNT(*) AS untracked_share
FROM ({_raw_union("properties.last_position.state_position AS state, properties.last_position.tracking AS tracking")})
GROUP BY ALL
"""

VEHICLE_TYPE_DELAY_SUMMARY_SQL = f"""
SELECT lower(regexp_replace(vt, '^\\s+|\\s+$', '', 'g')) AS vehicle_type, COUNT(*) AS messages, COUNT(delay) AS delays,
       AVG(delay) AS mean_delay, CAST(quantile_cont(delay, 0.5) AS DOUBLE) AS median_delay
FROM ({_raw_union("properties.trip.vehicle_type.description_en AS vt, properties.last_position.delay.actual AS delay")})
GROUP BY 1
"""

FLEET_DELAY_SUMMARY_SQL = f"""
WITH o AS ({MERGE_FLEETS_SQL}),
l AS (SELECT fleet, COUNT(*) AS messages, COUNT(delay) AS delays, AVG(delay) AS mean_delay,
             CAST(quantile_cont(delay, 0.5) AS DOUBLE) AS median_delay FROM o GROUP BY fleet),
s AS (SELECT fleet, COUNT(*) AS pairs, COUNT(*) FILTER (WHERE delay_delta < -62) AS spikes
      FROM ({FLEET_CHANGES_SQL}) WHERE n > 1 GROUP BY fleet)
SELECT f.fleet, COALESCE(messages, 0) AS messages, COALESCE(delays, 0) AS delays, mean_delay, median_delay,
       COALESCE(pairs, 0) AS pairs, COALESCE(spikes, 0) AS spikes
FROM {FLEET_NAMES} f LEFT JOIN l ON l.fleet = f.fleet LEFT JOIN s ON s.fleet = f.fleet
"""

VEHICLE_DAILY_MILEAGE_SQL = f"""
WITH o AS (
  SELECT *, CAST("timestamp" AS DATE) AS day
  FROM ({_union(", properties.trip.vehicle_registration_number AS vehicle")})
  WHERE vehicle IS NOT NULL AND "timestamp" IS NOT NULL AND isfinite(x) AND isfinite(y)
),
s AS (
  SELECT *, LAG(x) OVER w AS px, LAG(y) OVER w AS py FROM o
  WINDOW w AS (PARTITION BY fleet, vehicle, day ORDER BY "timestamp" NULLS FIRST, x NULLS FIRST, y NULLS FIRST,
               delay NULLS FIRST, trip_id NULLS FIRST)
)
SELECT fleet, vehicle, day, COUNT(*) AS messages,
       COALESCE(SUM(CASE WHEN px IS NOT NULL THEN 2 * 6371000.0 * asin(sqrt(least(CAST(1 AS DOUBLE),
         pow(sin(radians(y - py) / 2), 2) + cos(radians(py)) * cos(radians(y)) * pow(sin(radians(x - px) / 2), 2))))
         END), 0) / 1000.0 AS km
FROM s GROUP BY ALL
"""
