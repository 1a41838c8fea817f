"""Unusual values: NaN coordinates, empty ids, line breaks, long numberings, landed tables."""

import math

import pytest
from pyspark.sql import functions as F
from fleetpulse.functions.parse import instant
from fleetpulse.operators.sequence import sequence
from fleetpulse.plans import approx, fleets, trams, trips
from fleetpulse.workspace import run_folder


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_no_jump_comes_from_an_unreadable_position(spark, data_root, folder):
    jumps = trips.position_jump_report(spark, f"{data_root}/{folder}")
    assert jumps.where("distance_m > 1000000 or isnan(distance_m)").count() == 0


def test_a_time_with_a_line_break_is_unreadable(spark):
    frame = spark.createDataFrame([("2026-03-02T10:00:00Z",), ("2026-03-02T10:00:00Z\n",)], "t string")
    assert [r[0] is None for r in frame.select(instant(F.col("t"))).collect()] == [False, True]


def test_positions_of_a_whole_table_are_bigint(spark):
    frame = spark.range(100).withColumn("x", -F.col("id"))
    ranked = sequence(frame, (), ("x",), (), "position", 10)
    assert dict(ranked.dtypes)["position"] == "bigint"
    assert all(r.position == 100 - r.id for r in ranked.collect())


def test_an_empty_trip_id_is_a_trip(spark, monkeypatch):
    spikes = spark.createDataFrame([("", 1.0, 2.0), ("a", 1.0, 2.0), ("a", 1.0, 2.0)], "trip_id string, x double, y double")
    monkeypatch.setattr(trams, "spike_events", lambda *_: spikes)
    assert [tuple(r) for r in approx.approx_distinct_trips_per_location(spark, "").collect()] == [(1.0, 2.0, 3, 2)]


def test_approximate_route_quantiles_are_near_the_exact_ones(spark, data_root):
    folder = f"{data_root}/sf0.01"
    delay, route = F.col("properties.last_position.delay.actual"), F.col("properties.trip.gtfs.route_id")
    rows = spark.read.parquet(f"{folder}/trams.parquet").select(route.alias("route"), delay.alias("delay")).where("delay is not null")
    values = {r.route: sorted(r.d) for r in rows.groupBy("route").agg(F.collect_list("delay").alias("d")).collect()}
    found = [r.asDict() for r in fleets.approx_route_delay_quantiles(spark, folder).where("fleet = 'trams'").collect()]
    assert len(found) >= len(values) > 1
    for row in found:
        own = values.get(row["route"])
        for column, share in (("median", 0.5), ("p95", 0.95)):
            if own:
                place = share * (len(own) - 1)
                slack = 0.01 * len(own) + 1
                assert own[max(0, int(place - slack))] <= row[column] <= own[min(len(own) - 1, math.ceil(place + slack))]


def test_a_day_without_spikes_loses_its_old_snapshot(spark, data_root):
    source = spark.read.parquet(f"{data_root}/sf0.001/trams.parquet")
    root = run_folder(spark, "test_snapshots")
    source.write.parquet(f"{root}/all/trams.parquet")
    source.limit(1).write.parquet(f"{root}/one/trams.parquet")
    before = trips.hotspot_daily_snapshots(spark, f"{root}/all", f"{root}/history").collect()
    after = trips.hotspot_daily_snapshots(spark, f"{root}/one", f"{root}/history").collect()
    day = trams.tram_observation_frame(spark, f"{root}/one").select(F.to_date("timestamp")).first()[0]
    assert [r for r in before if r.day != day] == sorted(after, key=before.index)
