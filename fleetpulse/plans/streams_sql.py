"""DuckDB statements that state the final output of the streaming jobs (session time zone UTC)."""

from __future__ import annotations

from fleetpulse.plans.feed_sql import RECORD_HEALTH_SQL
from fleetpulse.plans.fleets_sql import _union

STREAM_FLEET_VOLUME_SQL = f"""
SELECT fleet, to_timestamp(floor(epoch("timestamp") / 300) * 300) AS window_start,
       COUNT(*) AS messages, COUNT(DISTINCT vehicle) AS vehicles
FROM ({_union(", properties.trip.vehicle_registration_number AS vehicle")})
WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""

STREAM_INGEST_QUALITY_SQL = f"""
SELECT topic, date_trunc('hour', "timestamp") AS hour, COUNT(*) AS records,
       COUNT(*) FILTER (WHERE null_payload) AS null_payloads,
       COUNT(*) FILTER (WHERE NOT null_payload AND NOT decodable) AS undecodable
FROM ({RECORD_HEALTH_SQL}) GROUP BY 1, 2
"""

LATEST_VEHICLE_STATE_SQL = f"""
SELECT fleet, vehicle, "timestamp", trip_id, route_id, x, y, delay FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY fleet, vehicle ORDER BY "timestamp" DESC, delay DESC NULLS LAST,
         x DESC NULLS LAST, y DESC NULLS LAST, trip_id DESC NULLS LAST, route_id DESC NULLS LAST) AS r
  FROM ({_union(", properties.trip.vehicle_registration_number AS vehicle, properties.trip.gtfs.route_id AS route_id")})
  WHERE vehicle IS NOT NULL AND "timestamp" IS NOT NULL
) WHERE r = 1
"""
