"""DuckDB statements that state what the timetable reports return (session time zone UTC)."""

from __future__ import annotations

from fleetpulse import FLEETS

_P, _T = "properties.last_position", "properties.trip"


def _instant(text: str) -> str:
    pattern = r"'\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})'"
    return f"CASE WHEN regexp_full_match({text}, {pattern}) THEN TRY_CAST({text} AS TIMESTAMPTZ) END"


def _integer(text: str) -> str:
    return rf"CASE WHEN regexp_full_match({text}, '\s*[+-]?\d+\s*') THEN TRY_CAST(trim({text}) AS INTEGER) END"


_ROWS = " UNION ALL ".join(f"""
SELECT '{fleet}' AS fleet, {_T}.gtfs.trip_id AS trip_id, {_T}.start_timestamp AS start_text, {_instant(f'{_T}.start_timestamp')} AS start,
       {_T}.vehicle_registration_number AS vehicle, {_instant(f'{_P}.origin_timestamp')} AS sent, {_P}.delay.actual AS delay,
       TRY_CAST(geometry.coordinates[1] AS DOUBLE) AS x, TRY_CAST(geometry.coordinates[2] AS DOUBLE) AS y,
       {_P}.last_stop.id AS last_stop, {_P}.last_stop.sequence AS seq,
       {_instant(f'{_P}.last_stop.arrival_time')} AS arr, {_instant(f'{_P}.last_stop.departure_time')} AS dep,
       {_integer(f'{_P}.delay.last_stop_arrival')} AS arr_delay, {_integer(f'{_P}.delay.last_stop_departure')} AS dep_delay,
       {_P}.next_stop.id AS next_stop, {_instant(f'{_P}.next_stop.arrival_time')} AS next_arr
FROM {fleet}""" for fleet in FLEETS)

NEXT_STOP_ARRIVAL_ACCURACY_SQL = f"""
WITH r AS (SELECT *, row_number() OVER () AS row FROM ({_ROWS}) WHERE trip_id IS NOT NULL AND sent IS NOT NULL),
e AS (
  SELECT fleet, trip_id, start_text, row, sent, next_stop, epoch_us(next_arr) + delay * 1000000::BIGINT AS expected
  FROM r WHERE delay IS NOT NULL AND next_arr IS NOT NULL AND next_stop IS NOT NULL AND next_stop IS DISTINCT FROM last_stop
),
a AS (
  SELECT e.fleet, e.row, any_value(e.expected) AS expected, any_value(epoch_us(e.sent)) AS sent, min(epoch_us(r.sent)) AS arrival
  FROM e LEFT JOIN r ON r.fleet = e.fleet AND r.trip_id = e.trip_id AND r.start_text IS NOT DISTINCT FROM e.start_text
                    AND r.last_stop = e.next_stop AND r.sent > e.sent
  GROUP BY e.fleet, e.row
)
SELECT fleet, CAST(floor((expected - sent) / 60000000) AS BIGINT) AS minutes_ahead, count(*) AS estimates, count(arrival) AS arrived,
       quantile_cont((arrival - expected) / 1000000, 0.5) AS median_error_s, avg(abs(arrival - expected) / 1000000) AS mean_abs_error_s
FROM a GROUP BY 1, 2
"""

_ORDER = ", ".join(f"{c} {{0}} NULLS {{1}}" for c in ("sent", "delay", "x", "y", "last_stop"))

TURNAROUND_RECOVERY_SQL = f"""
WITH r AS (SELECT * FROM ({_ROWS}) WHERE vehicle IS NOT NULL AND trip_id IS NOT NULL AND sent IS NOT NULL AND start IS NOT NULL),
n AS (
  SELECT *, row_number() OVER (PARTITION BY fleet, vehicle, start, trip_id ORDER BY {_ORDER.format('ASC', 'FIRST')}) AS up,
         row_number() OVER (PARTITION BY fleet, vehicle, start, trip_id ORDER BY {_ORDER.format('DESC', 'LAST')}) AS down
  FROM r
),
runs AS (
  SELECT a.fleet, a.vehicle, a.start, a.trip_id, a.delay AS first_delay, b.delay AS last_delay, b.last_stop AS stop_id
  FROM (SELECT * FROM n WHERE up = 1) a JOIN (SELECT * FROM n WHERE down = 1) b USING (fleet, vehicle, start, trip_id)
),
t AS (SELECT *, lead(start) OVER w AS next_start, lead(first_delay) OVER w AS next_delay FROM runs
      WINDOW w AS (PARTITION BY fleet, vehicle ORDER BY start, trip_id))
SELECT fleet, stop_id, count(*) AS turnarounds, count(*) FILTER (WHERE next_delay - last_delay < -62) AS recoveries,
       avg(next_delay - last_delay) AS mean_delta, min(CAST(next_delay AS BIGINT) - last_delay) AS min_delta
FROM t WHERE CAST(next_start AS DATE) = CAST(start AS DATE) GROUP BY fleet, stop_id
"""

TIMETABLE_SLACK_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY fleet, trip_id, start_text, seq
                               ORDER BY sent DESC, arr DESC, dep DESC, arr_delay DESC, dep_delay DESC, last_stop DESC) AS newest
  FROM ({_ROWS}) WHERE COLUMNS(['trip_id', 'sent', 'last_stop', 'seq', 'arr', 'dep', 'arr_delay', 'dep_delay']) IS NOT NULL
),
v AS (SELECT * FROM r WHERE newest = 1),
legs AS (
  SELECT a.fleet, a.last_stop AS from_stop, b.last_stop AS to_stop, (epoch_us(b.arr) - epoch_us(a.dep)) / 1000000 AS scheduled,
         a.dep_delay - b.arr_delay AS slack
  FROM v a JOIN v b ON b.fleet = a.fleet AND b.trip_id = a.trip_id AND b.start_text IS NOT DISTINCT FROM a.start_text AND b.seq = a.seq + 1
)
SELECT fleet, from_stop, to_stop, count(*) AS legs, CAST(quantile_cont(scheduled, 0.5) AS DOUBLE), CAST(quantile_cont(scheduled - slack, 0.5) AS DOUBLE),
       CAST(quantile_cont(slack, 0.5) AS DOUBLE)
FROM legs GROUP BY ALL
"""
