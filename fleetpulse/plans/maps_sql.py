"""DuckDB statements that state what the map jobs return."""

from __future__ import annotations

from fleetpulse.plans.trams_sql import RECOVERY_HOTSPOTS_SQL, SPIKE_EVENTS_SQL

_MAJOR = "regexp_matches(highway, 'motorway|trunk|primary|secondary|road')"

MAJOR_ROADS_SQL = f"""
SELECT way_id, highway, points FROM ways
WHERE {_MAJOR}
  AND len(list_filter(points, lambda p: p.x BETWEEN 14.30 AND 14.57 AND p.y BETWEEN 50.00 AND 50.18)) > 0
"""

RANKED_HOTSPOTS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY count DESC, min_delta ASC NULLS FIRST, x ASC NULLS FIRST,
       y ASC NULLS FIRST) AS INTEGER) AS rank, * FROM ({RECOVERY_HOTSPOTS_SQL})
"""

HOTSPOT_MAP_LAYERS_SQL = f"""
SELECT 'road' AS layer, way_id AS feature_id, CAST(g.i - 1 AS INTEGER) AS seq, points[g.i].x AS x, points[g.i].y AS y
FROM ({MAJOR_ROADS_SQL}) r, LATERAL (SELECT unnest(range(1, len(r.points) + 1)) AS i) g
UNION ALL
SELECT 'hotspot', CAST(rank AS BIGINT), 0, x, y FROM ({RANKED_HOTSPOTS_SQL})
"""

_HAV = """2 * 6371000.0 * asin(sqrt(least(CAST(1 AS DOUBLE),
  pow(sin(radians({y2} - {y1}) / 2), 2) + cos(radians({y1})) * cos(radians({y2})) * pow(sin(radians({x2} - {x1}) / 2), 2))))"""


def _haversine(x1: str, y1: str, x2: str, y2: str) -> str:
    return _HAV.format(x1=x1, y1=y1, x2=x2, y2=y2)


HOTSPOT_NEAREST_STOP_SQL = f"""
WITH h AS ({RANKED_HOTSPOTS_SQL}),
d AS (
  SELECT h.rank, s.stop_id, s.stop_name, {_haversine("h.x", "h.y", "s.stop_lon", "s.stop_lat")} AS distance_m
  FROM h, stops s WHERE isfinite(h.x) AND isfinite(h.y)
),
n AS (SELECT * FROM d QUALIFY ROW_NUMBER() OVER (PARTITION BY rank ORDER BY distance_m, stop_id) = 1)
SELECT h.rank, h.x, h.y, h.count, n.stop_id, n.stop_name, n.distance_m FROM h LEFT JOIN n ON n.rank = h.rank
"""

HOTSPOT_NEAREST_MAJOR_ROAD_SQL = f"""
WITH h AS ({RANKED_HOTSPOTS_SQL}),
v AS (SELECT way_id, highway, unnest(points) AS p FROM ways WHERE {_MAJOR}),
d AS (
  SELECT h.rank, v.way_id, v.highway, {_haversine("h.x", "h.y", "v.p.x", "v.p.y")} AS distance_m
  FROM h, v WHERE isfinite(h.x) AND isfinite(h.y) AND v.p.x IS NOT NULL AND v.p.y IS NOT NULL
),
n AS (SELECT * FROM d QUALIFY ROW_NUMBER() OVER (PARTITION BY rank ORDER BY distance_m, way_id) = 1)
SELECT h.rank, h.x, h.y, n.way_id, n.highway, n.distance_m FROM h LEFT JOIN n ON n.rank = h.rank
"""

GRID_CELL_HOTSPOTS_SQL = f"""
SELECT CAST(floor(x / 0.001) AS BIGINT) AS cx, CAST(floor(y / 0.001) AS BIGINT) AS cy, COUNT(*) AS count,
       MIN(delay_delta) AS min_delta, COUNT(DISTINCT trip_id) AS trips
FROM ({SPIKE_EVENTS_SQL}) WHERE isfinite(x) AND isfinite(y)
GROUP BY 1, 2 ORDER BY count DESC, min_delta, cx, cy LIMIT 25
"""

HOTSPOT_HEAT_TILES_SQL = f"""
WITH s AS (SELECT * FROM ({SPIKE_EVENTS_SQL}) WHERE isfinite(x) AND isfinite(y) AND abs(y) <= 85.0511),
z AS (SELECT unnest([12, 13, 14, 15, 16]) AS zoom)
SELECT CAST(zoom AS INTEGER) AS zoom,
       CAST(floor((x + 180) / 360 * pow(2, zoom)) AS BIGINT) AS tile_x,
       CAST(floor((1 - ln(tan(radians(y)) + 1 / cos(radians(y))) / pi()) / 2 * pow(2, zoom)) AS BIGINT) AS tile_y,
       COUNT(*) AS spikes, MIN(delay_delta) AS min_delta
FROM s, z GROUP BY 1, 2, 3
"""
