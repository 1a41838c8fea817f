"""The merged trip series and the job from feed to ranking, over several deliveries."""

from pyspark.sql import functions as F

from fleetpulse.plans import trams, trips
from fleetpulse.sources.tables import read_table
from fleetpulse.streaming import monitor
from fleetpulse.streaming.trip_series import current_series, merge_batch, start_trip_series
from fleetpulse.workspace import run_folder
from tests.conftest import normalised_rows


def merge(spark, root, max_files=None):
    query = start_trip_series(monitor.message_stream(spark, f"{root}/inbox/*", max_files), f"{root}/table")
    query.awaitTermination()
    assert query.exception() is None


def test_merged_series_equals_a_rebuild(spark, data_root):
    messages = read_table(spark, f"{data_root}/odd", "trams")
    root = run_folder(spark, "test_trip_series")
    # Many small files in no order of time: every trip is touched by several batches.
    split = messages.withColumn("_part", F.abs(F.xxhash64("properties")) % 3)
    split.where("_part = 0").drop("_part").repartition(2).write.parquet(f"{root}/inbox/a")
    merge(spark, root, max_files=1)
    split.where("_part > 0").drop("_part").write.parquet(f"{root}/inbox/b")
    merge(spark, root)
    merge(spark, root)
    wanted = trams.number_observations(trams.tram_observation_frame(spark, f"{data_root}/odd"))
    assert normalised_rows(current_series(spark, f"{root}/table").collect()) == normalised_rows(wanted.collect())


def test_a_batch_writes_only_trips_that_it_touches(spark, data_root):
    messages = read_table(spark, f"{data_root}/sf0.001", "trams")
    root = run_folder(spark, "test_touched_trips")
    assert current_series(spark, root).count() == 0
    merge_batch(messages, root, 0)
    trip_id = F.col("properties.trip.gtfs.trip_id")
    touched = messages.where(trip_id.isNotNull()).select(trip_id).first()[0]
    again = messages.where(trip_id == touched)
    for _ in range(2):  # A batch that is run again replaces itself.
        merge_batch(again, root, 1)
    written = spark.read.parquet(f"{root}/series/batch=1")
    assert [r.trip_id for r in written.select("trip_id").distinct().collect()] == [touched]
    assert written.count() == 2 * again.count()
    assert current_series(spark, root).count() == messages.count() + again.count()


def test_ranking_from_the_feed_takes_later_records_in(spark, data_root):
    records = read_table(spark, f"{data_root}/sf0.01", "feed_records")
    root = run_folder(spark, "test_collect_and_rank")
    source = f"{root}/source"
    read_table(spark, f"{data_root}/sf0.01", "ways").write.parquet(f"{source}/ways.parquet")
    records.where("timestamp < '2026-03-16'").write.parquet(f"{source}/feed_records.parquet")
    trips.collect_and_rank_hotspots(spark, source, root)
    records.where("timestamp >= '2026-03-16'").write.mode("append").parquet(f"{source}/feed_records.parquet")
    for _ in range(2):
        ranked = trips.collect_and_rank_hotspots(spark, source, root)
        landed = read_table(spark, root, "trams")
        assert landed.count() == records.where("topic = 'trams'").count()
        assert ranked.count() > 0
        assert normalised_rows(ranked.collect()) == normalised_rows(trams.recovery_hotspots(spark, root).collect())


def test_ranking_of_an_empty_feed(spark, data_root):
    source = f"{run_folder(spark, 'test_empty_feed')}/source"
    for name in ("ways", "feed_records"):
        read_table(spark, f"{data_root}/sf0.001", name).limit(0).write.parquet(f"{source}/{name}.parquet")
    assert trips.collect_and_rank_hotspots(spark, source).count() == 0


def test_monitor_keeps_what_it_returns(spark, data_root):
    messages = read_table(spark, f"{data_root}/sf0.001", "trams")
    root = run_folder(spark, "test_monitor_tables")
    half = F.abs(F.xxhash64("properties")) % 2
    for number in range(2):
        messages.where(half == number).write.parquet(f"{root}/inbox/{number}")
        ranked = monitor.replay_ranking(spark, f"{root}/inbox/*", root)
        spikes = monitor.spike_table(spark, root)
        assert spikes.count() == ranked.agg(F.sum("count")).first()[0] > 0
        assert normalised_rows(monitor.current_ranking(spark, root, with_open=True).collect()) == normalised_rows(ranked.collect())
