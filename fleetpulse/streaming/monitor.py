"""Keep the recovery-hotspot ranking current as position messages stream in.

Two checkpointed queries: the first appends spikes to a spike table as trips'
messages become final; the second reads that table as a stream, keeps the
per-location counts as a streaming aggregate and republishes the top
locations after each batch. Ranking needs an aggregate over the output of
the per-trip stateful step, hence the two queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.functions.schema import MESSAGE_SCHEMA
from fleetpulse.operators import spikes as sp
from fleetpulse.streaming import published
from fleetpulse.streaming import spikes as ss
from fleetpulse.streaming.latency import with_file_times
from fleetpulse.workspace import path_exists

DEFAULT_LATENESS = "32 days"


def message_stream(spark: SparkSession, path: str, max_files_per_batch: int | None = None) -> DataFrame:
    """Landed position messages (Parquet, nested layout) read as a stream."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return with_file_times(reader.parquet(path))


def start_spike_table(
    spark: SparkSession,
    messages: DataFrame,
    root: str,
    lateness: str = DEFAULT_LATENESS,
    threshold: int = sp.DEFAULT_THRESHOLD,
    once: bool = True,
    retention_ms: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append spikes of ``messages`` to ``<root>/spikes``; state in ``<root>/checkpoints/spikes``.

    ``retention_ms`` bounds how long an idle trip's state is kept (see
    :func:`fleetpulse.streaming.spikes.trip_spikes`); by default it is kept.
    """
    spikes = ss.spike_stream(
        ss.observation_stream(messages), lateness, threshold, retention_ms
    )
    writer = (
        spikes.writeStream.format("parquet")
        .queryName(f"spikes_{root.rsplit('/', 1)[-1]}")
        .outputMode("append")
        .option("checkpointLocation", f"{root}/checkpoints/spikes")
    )
    if once:
        writer = writer.trigger(availableNow=True)
    elif every:
        writer = writer.trigger(processingTime=every)
    return writer.start(f"{root}/spikes")


RANKING_SCHEMA = "count bigint, min_delta bigint, x double, y double"


def start_ranking(
    spark: SparkSession, root: str, k: int = sp.DEFAULT_TOP_K, once: bool = True, every: str | None = None
) -> StreamingQuery:
    """Rank the spike table continuously; :func:`current_ranking` reads the top ``k`` kept under ``<root>/ranking``.

    The per-location counts are a streaming aggregate in update mode, so a
    batch hands over only the locations whose count changed. Counts only grow
    and steepest drops only deepen, so the new top ``k`` lies within the
    previous top ``k`` plus the changed locations: each batch merges those
    (at most ``k`` + changed rows) instead of re-ranking every location.
    Each batch has its own folder, so a batch that is cut short or run again
    starts from the last complete ranking before it.
    """
    spikes = with_file_times(spark.readStream.schema(ss.SPIKE_SCHEMA).parquet(f"{root}/spikes"))
    locations = spikes.groupBy("x", "y").agg(
        F.count(F.lit(1)).alias("count"), F.min("delay_delta").alias("min_delta")
    )
    ranking_path = f"{root}/ranking"

    def publish(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # The previous ranking: at most k rows.
        before = published.latest(session, ranking_path, RANKING_SCHEMA, batch_id).collect()
        changed = batch.select("count", "min_delta", "x", "y")
        keys = changed.select(F.col("x").alias("_cx"), F.col("y").alias("_cy"))
        kept = session.createDataFrame(before, RANKING_SCHEMA).join(
            keys, F.col("x").eqNullSafe(F.col("_cx")) & F.col("y").eqNullSafe(F.col("_cy")), "left_anti"
        )
        top = sp.top_locations(kept.unionByName(changed), k).collect()
        published.publish(session.createDataFrame(top, RANKING_SCHEMA), ranking_path, batch_id)

    writer = (
        locations.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{root}/checkpoints/ranking")
    )
    if once:
        writer = writer.trigger(availableNow=True)
    elif every:
        writer = writer.trigger(processingTime=every)
    return writer.start()


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def spike_table(spark: SparkSession, root: str) -> DataFrame:
    """All spikes found so far: the final ones, and the open ones as the last drained run left them."""
    spikes = published.latest(spark, f"{root}/open_spikes", ss.SPIKE_SCHEMA)
    if path_exists(spark, f"{root}/spikes"):
        spikes = spikes.unionByName(spark.read.schema(ss.SPIKE_SCHEMA).parquet(f"{root}/spikes"))
    return spikes


def current_ranking(spark: SparkSession, root: str, with_open: bool = False) -> DataFrame:
    """The published ranking: over final spikes after the last complete batch, or ``with_open`` over all after the last drained run."""
    return published.latest(spark, f"{root}/{'open_ranking' if with_open else 'ranking'}", RANKING_SCHEMA)


def replay_spikes(
    spark: SparkSession, messages_path: str, root: str, lateness: str = DEFAULT_LATENESS, complete: bool = True
) -> DataFrame:
    """Run the spike stream over what is available and return the spike table.

    With ``complete``, spikes among messages that later ones could still
    precede are written to the table's open part, which every such run
    replaces. Otherwise only final spikes are returned. Either way a later run
    on the same root takes further messages in.
    """
    _finish(start_spike_table(spark, message_stream(spark, messages_path), root, lateness))
    if complete and path_exists(spark, f"{root}/checkpoints/spikes/state"):
        published.publish_next(ss.open_spikes(spark, f"{root}/checkpoints/spikes"), f"{root}/open_spikes")
    if not complete:
        final = f"{root}/spikes"
        return spark.read.schema(ss.SPIKE_SCHEMA).parquet(final) if path_exists(spark, final) else spark.createDataFrame([], ss.SPIKE_SCHEMA)
    return spike_table(spark, root)


def replay_ranking(
    spark: SparkSession, messages_path: str, root: str, lateness: str = DEFAULT_LATENESS, complete: bool = True
) -> DataFrame:
    """Run both streams over what is available and return the published ranking.

    With ``complete`` the whole spike table is ranked and published, its open
    part included; otherwise this is the ranking that the second stream keeps.
    """
    spikes = replay_spikes(spark, messages_path, root, lateness, complete)
    _finish(start_ranking(spark, root))
    if complete:
        published.publish_next(sp.top_locations(sp.spike_locations(spikes)), f"{root}/open_ranking")
    return current_ranking(spark, root, with_open=complete)


def kafka_messages(spark: SparkSession, topic: str, kafka_options: dict[str, str]) -> DataFrame:
    """Position messages decoded straight from a Kafka topic."""
    from fleetpulse.sources.feed import landed_messages
    from fleetpulse.sources.ingest import topic_stream

    return landed_messages(topic_stream(spark, topic, kafka_options))


def start_monitor(
    spark: SparkSession,
    messages: DataFrame,
    root: str,
    every: str = "1 minute",
    lateness: str = "10 minutes",
    threshold: int = sp.DEFAULT_THRESHOLD,
    k: int = sp.DEFAULT_TOP_K,
    retention_ms: int | None = 6 * 3_600_000,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Run the monitor continuously: spikes every ``every``, ranking refreshed as often.

    The ranking query starts once the spike table has its first batch. Both
    queries resume from their checkpoints under ``root`` after a restart.
    """
    spikes = start_spike_table(
        spark, messages, root, lateness, threshold, once=False, retention_ms=retention_ms, every=every
    )
    while not path_exists(spark, f"{root}/spikes/_spark_metadata"):
        if spikes.exception() is not None:
            raise spikes.exception()
        spikes.awaitTermination(1)
    return spikes, start_ranking(spark, root, k, once=False, every=every)


def main(argv: list[str] | None = None) -> int:
    """Command line: run the hotspot monitor on landed files or on a Kafka topic."""
    import argparse

    parser = argparse.ArgumentParser(prog="python -m fleetpulse.streaming.monitor", description=main.__doc__)
    parser.add_argument("root", help="folder for the spike table, ranking and checkpoints (shared storage)")
    parser.add_argument("--messages", help="folder of landed position messages (Parquet)")
    parser.add_argument("--kafka-bootstrap", help="Kafka bootstrap servers")
    parser.add_argument("--kafka-option", action="append", default=[], help="extra Kafka option key=value")
    parser.add_argument("--topic", default="trams")
    parser.add_argument("--every", default="1 minute")
    parser.add_argument("--lateness", default="10 minutes")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("fleetpulse-monitor").getOrCreate()
    if args.kafka_bootstrap:
        options = dict(kv.split("=", 1) for kv in args.kafka_option)
        options["kafka.bootstrap.servers"] = args.kafka_bootstrap
        messages = kafka_messages(spark, args.topic, options)
    elif args.messages:
        messages = message_stream(spark, args.messages)
    else:
        parser.error("give --messages or --kafka-bootstrap")
    spikes, ranking = start_monitor(spark, messages, args.root, args.every, args.lateness)
    spark.streams.awaitAnyTermination()
    for q in (spikes, ranking):
        if q.exception() is not None:
            raise q.exception()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
