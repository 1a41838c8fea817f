"""DuckDB statements that state what the street reports return, comparing every place with every street."""

from __future__ import annotations

from fleetpulse.plans.trams_sql import SPIKE_EVENTS_SQL, observation_sql

#: ``pieces`` of streets and the nearest way of each distinct ``x, y`` of ``rows``.
_NEAREST = """
numbered AS (SELECT way_id, unnest(points) AS p, generate_subscripts(points, 1) AS i FROM ways),
vertices AS (SELECT way_id, i, p.x AS x, p.y AS y FROM numbered WHERE isfinite(p.x) AND isfinite(p.y)),
pieces AS (
  SELECT a.way_id, a.x AS ax, a.y AS ay, coalesce(b.x, a.x) AS bx, coalesce(b.y, a.y) AS by_
  FROM vertices a LEFT JOIN vertices b ON b.way_id = a.way_id AND b.i = a.i + 1
),
places AS (SELECT DISTINCT x, y FROM rows WHERE isfinite(x) AND isfinite(y)),
planes AS (
  SELECT x, y, way_id, (ax - x) * cos(radians(y)) AS ax, ay - y AS ay, (bx - ax) * cos(radians(y)) AS dx, by_ - ay AS dy
  FROM places, pieces WHERE least(ay, by_) < y + 0.01 AND greatest(ay, by_) > y - 0.01
),
shares AS (
  SELECT *, CASE WHEN dx * dx + dy * dy > 0
                 THEN greatest(0.0, least(1.0, -(ax * dx + ay * dy) / (dx * dx + dy * dy))) ELSE 0 END AS t
  FROM planes
),
distances AS (
  SELECT x, y, way_id, min(111194.93 * sqrt(pow(ax + t * dx, 2) + pow(ay + t * dy, 2))) AS m FROM shares GROUP BY x, y, way_id
),
nearest AS (
  SELECT x, y, min(way_id) AS way_id
  FROM (SELECT *, min(m) OVER (PARTITION BY x, y) AS least_m FROM distances WHERE m <= 50) WHERE m < least_m + 0.001 GROUP BY x, y
)
"""

STREET_RECOVERY_RANKING_SQL = f"""
WITH rows AS ({SPIKE_EVENTS_SQL}), {_NEAREST},
per_way AS (
  SELECT way_id, count(*) AS spikes, count(DISTINCT trip_id) AS trips, min(delay_delta) AS min_delta
  FROM rows LEFT JOIN nearest USING (x, y) GROUP BY way_id
)
SELECT p.way_id, w.name, w.highway, p.spikes, p.trips, p.min_delta FROM per_way p LEFT JOIN ways w ON w.way_id = p.way_id
"""

_SPEED = ", TRY_CAST(properties.last_position.speed AS DOUBLE) AS kmh"
_FLEETS = " UNION ALL ".join(f"({observation_sql(fleet, _SPEED)})" for fleet in ("trams", "buses", "regbuses"))

#: The feed covers the change to summer time of 2026.
STREET_SPEED_PROFILE_SQL = f"""
WITH rows AS (
  SELECT x, y, kmh, CAST(((epoch_us("timestamp") // 1000000 + CASE WHEN "timestamp" < TIMESTAMPTZ '2026-03-29 01:00:00+00' THEN 3600 ELSE 7200 END)
                          // 3600) % 24 AS INTEGER) AS hour
  FROM ({_FLEETS}) WHERE isfinite(x) AND isfinite(y) AND isfinite(kmh) AND kmh >= 0 AND "timestamp" IS NOT NULL
), {_NEAREST},
per_way AS (
  SELECT way_id, hour, count(*) AS messages, quantile_cont(kmh, 0.5) AS median_kmh
  FROM rows LEFT JOIN nearest USING (x, y) GROUP BY way_id, hour
)
SELECT p.way_id, p.hour, w.name, w.highway, p.messages, p.median_kmh FROM per_way p LEFT JOIN ways w ON w.way_id = p.way_id
"""
