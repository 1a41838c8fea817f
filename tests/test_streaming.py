"""Streaming landing and the streaming spike detector, across batches and restarts."""

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators import spikes as sp
from fleetpulse.operators.observations import observations
from fleetpulse.workspace import run_folder
from fleetpulse.streaming import latency, monitor, published
from fleetpulse.streaming import spikes as ss
from tests.conftest import  normalised_rows


def test_spike_stream_across_batches_and_restart_equals_batch(spark, data_root):
    trams = spark.read.parquet(f"{data_root}/odd/trams.parquet")
    root = run_folder(spark, "test_spike_stream")
    inbox = f"{root}/inbox"
    # Rows arrive in two deliveries that interleave in time, so each trip is
    # split across batches and the second delivery holds late rows.
    tagged = trams.withColumn("_half", F.abs(F.xxhash64("properties")) % 2)
    tagged.where("_half = 0").drop("_half").write.parquet(f"{inbox}/part-a")
    monitor.replay_spikes(spark, f"{inbox}/*", root, complete=False)
    tagged.where("_half = 1").drop("_half").write.parquet(f"{inbox}/part-b")
    streamed = monitor.replay_spikes(spark, f"{inbox}/*", root)

    obs = observations(trams).where(F.col("timestamp").isNotNull())
    batch = sp.spikes(sp.delay_changes(obs)).select("trip_id", "trip_msg_order", "x", "y", "delay_delta")
    assert normalised_rows(streamed.collect()) == normalised_rows(batch.collect())

    ranking = monitor.replay_ranking(spark, f"{inbox}/*", root)
    assert normalised_rows(ranking.collect()) == normalised_rows(sp.top_locations(sp.spike_locations(batch)).collect())


def test_rows_behind_the_watermark_are_dropped(spark, data_root):
    trams = spark.read.parquet(f"{data_root}/sf0.001/trams.parquet")
    obs_all = observations(trams)
    root = run_folder(spark, "test_late_rows")
    inbox = f"{root}/inbox"
    ts = obs_all.select("timestamp").where("timestamp is not null")
    cutoff = ts.agg(F.expr("percentile_approx(timestamp, 0.5)")).first()[0]
    sent = F.expr("try_cast(properties.last_position.origin_timestamp as timestamp)")
    recent = trams.where(sent >= F.lit(cutoff))
    early = trams.where(sent < F.lit(cutoff))
    recent.write.parquet(f"{inbox}/recent")
    monitor.replay_spikes(spark, f"{inbox}/*", root, lateness="1 hour", complete=False)
    # These messages were sent long before the watermark of the first run.
    early.write.parquet(f"{inbox}/early")
    streamed = monitor.replay_spikes(spark, f"{inbox}/*", root, lateness="1 hour")

    kept = observations(recent).where(F.col("timestamp").isNotNull())
    batch = sp.spikes(sp.delay_changes(kept)).select("trip_id", "trip_msg_order", "x", "y", "delay_delta")
    assert normalised_rows(streamed.collect()) == normalised_rows(batch.collect())


def test_state_retention_drops_idle_trips(spark, data_root):
    path = f"{data_root}/sf0.001/trams.parque[t]"
    kept, dropped = run_folder(spark, "test_no_retention"), run_folder(spark, "test_retention")
    for root, retention in ((kept, None), (dropped, 3_600_000)):
        monitor.start_spike_table(spark, monitor.message_stream(spark, path), root, "1 hour", retention_ms=retention).awaitTermination()
    states = [spark.read.format("statestore").load(f"{root}/checkpoints/spikes").count() for root in (kept, dropped)]
    assert states[0] > states[1]
    assert spark.read.parquet(f"{kept}/spikes").count() == spark.read.parquet(f"{dropped}/spikes").count() > 0


def test_ranking_survives_an_unfinished_batch(spark, data_root):
    root = run_folder(spark, "test_unfinished_ranking")
    ranking = [(30 - i, -100, float(i), 1.0) for i in range(25)]
    published.publish(spark.createDataFrame(ranking, monitor.RANKING_SCHEMA), f"{root}/ranking", 4)
    # A batch that was cut short leaves a folder without its success mark.
    spark.createDataFrame(ranking[:3], monitor.RANKING_SCHEMA).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(f"{root}/ranking/batch=5")
    assert sorted(map(tuple, monitor.current_ranking(spark, root).collect())) == sorted(ranking)
    assert published.latest(spark, f"{root}/ranking", monitor.RANKING_SCHEMA, before=4).count() == 0


def test_continuous_monitor_keeps_ranking_current(spark, data_root):
    root = run_folder(spark, "test_continuous")
    inbox = f"{root}/inbox"
    trams = spark.read.parquet(f"{data_root}/sf0.001/trams.parquet")
    trams.write.parquet(f"{inbox}/part-a")
    spikes, ranking = monitor.start_monitor(
        spark, monitor.message_stream(spark, f"{inbox}/*"), root, every="1 second", lateness="32 days", retention_ms=None
    )
    try:
        spikes.processAllAvailable()
        ranking.processAllAvailable()
        spiked = spark.read.schema(ss.SPIKE_SCHEMA).parquet(f"{root}/spikes")
        full = sp.top_locations(sp.spike_locations(spiked))
        assert normalised_rows(monitor.current_ranking(spark, root).collect()) == normalised_rows(full.collect())
        assert spikes.isActive and ranking.isActive
    finally:
        spikes.stop()
        ranking.stop()


def test_ranking_merged_over_batches_equals_full_ranking(spark, data_root):
    trams = spark.read.parquet(f"{data_root}/odd/trams.parquet")
    root = run_folder(spark, "test_ranking_batches")
    inbox = f"{root}/inbox"
    tagged = trams.withColumn("_half", F.abs(F.xxhash64("properties")) % 2)
    tagged.where("_half = 0").drop("_half").write.parquet(f"{inbox}/part-a")
    first = monitor.replay_ranking(spark, f"{inbox}/*", root, lateness="2 days", complete=False).count()
    tagged.where("_half = 1").drop("_half").write.parquet(f"{inbox}/part-b")
    final = monitor.replay_ranking(spark, f"{inbox}/*", root, lateness="2 days", complete=False)
    spiked = spark.read.parquet(f"{root}/spikes")
    full = sp.top_locations(sp.spike_locations(spiked))
    assert first > 0
    assert normalised_rows(final.collect()) == normalised_rows(full.collect())


def test_latency_of_every_ranking_batch(spark, data_root):
    root = run_folder(spark, "test_latency")
    trams = spark.read.parquet(f"{data_root}/sf0.01/trams.parquet")
    sent = F.expr("try_cast(properties.last_position.origin_timestamp as timestamp)")
    middle = trams.agg(F.percentile_approx(sent, 0.5)).first()[0]
    trams.where(sent < F.lit(middle)).write.parquet(f"{root}/inbox/1")
    spikes, ranking = monitor.start_monitor(spark, monitor.message_stream(spark, f"{root}/inbox/*"), root, every="0 seconds")
    try:
        for number in (1, 2):
            if number == 2:
                trams.where(sent >= F.lit(middle)).write.parquet(f"{root}/inbox/2")
            spikes.processAllAvailable()
            ranking.processAllAvailable()
        rows = latency.ranking_latency(latency.batches(spark, spikes), latency.batches(spark, ranking)).collect()
    finally:
        spikes.stop()
        ranking.stop()
    assert len(rows) == len({r.batch_id for r in rows}) >= 2
    assert sum(r.spikes for r in rows) == spark.read.parquet(f"{root}/spikes").count() > 0
    assert all(r.landed < r.spikes_written < r.published and r.latency_ms > 0 for r in rows)


def test_latency_counts_from_the_messages_behind_a_release(spark):
    # Batch 1 reads nothing: it releases spikes of the messages that batch 0 read.
    spikes = [(0, 50, 100, 150, 200, 300), (1, 0, None, None, 300, 400), (2, 9, 450, 460, 500, 600)]
    ranking = [(0, 3, 250, 250, 310, 350), (1, 2, 390, 390, 410, 480), (2, 0, None, None, 480, 490), (3, 4, 590, 590, 610, 700)]
    found = latency.ranking_latency(spark.createDataFrame(spikes, latency.BATCH_SCHEMA), spark.createDataFrame(ranking, latency.BATCH_SCHEMA))
    assert sorted((r.batch_id, r.spikes, r.latency_ms) for r in found.collect()) == [(0, 3, 250), (1, 2, 380), (3, 4, 250)]
