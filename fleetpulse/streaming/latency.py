"""How long messages take from landing to the published ranking.

Both queries of the monitor note, batch by batch, when the files they read
were written: the first for message files, the second for files of the spike
table. A ranking batch is traced back to the spike batches whose files it read
and from there to the landed messages.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

#: All times in milliseconds since 1970.
BATCH_SCHEMA = "batch_id bigint, rows bigint, first_file bigint, last_file bigint, started bigint, ended bigint"


def with_file_times(stream: DataFrame) -> DataFrame:
    """``stream`` (a file stream), whose progress reports tell how many rows a batch read and when their files were written."""
    written = F.unix_millis("_written")
    noted = stream.select("*", F.col("_metadata.file_modification_time").alias("_written")).observe(
        "files", F.count("*").alias("rows"), F.min(written).alias("first"), F.max(written).alias("last")
    )
    return noted.drop("_written")


def batches(spark: SparkSession, query: StreamingQuery) -> DataFrame:
    """The recent batches of a query over :func:`with_file_times`: what they read, and when they ran."""
    found = {}
    for progress in query.recentProgress:
        files = progress.observedMetrics.get("files")
        if files is None or "addBatch" not in progress.durationMs:
            continue
        started = round(datetime.fromisoformat(progress.timestamp).timestamp() * 1000)
        ended = started + progress.durationMs["triggerExecution"]
        found[progress.batchId] = (progress.batchId, files["rows"], files["first"], files["last"], started, ended)
    return spark.createDataFrame(list(found.values()), BATCH_SCHEMA)


def ranking_latency(spike_batches: DataFrame, ranking_batches: DataFrame) -> DataFrame:
    """One row per ranking batch that took spikes in, with the wait of the messages behind them.

    Both tables come from :func:`batches`. Returns ``batch_id``, ``spikes``,
    ``landed`` (when the oldest message file behind the batch was written),
    ``spikes_written``, ``published`` and ``latency_ms`` from landing to
    publication. A spike batch that read no messages only releases spikes of
    earlier ones, so it counts with the last batch before it that read some.
    """
    sources = spike_batches.select(
        F.col("batch_id").alias("source"), F.col("started").alias("from"), F.col("ended").alias("to"), "first_file"
    )
    released = sources.alias("s").join(
        sources.where("first_file is not null").alias("m"), F.col("m.source") <= F.col("s.source")
    ).groupBy("s.source", "s.from", "s.to").agg(F.max_by("m.first_file", "m.source").alias("landed"))
    return (
        ranking_batches.where("rows > 0")
        .join(released, (F.col("first_file") <= F.col("to")) & (F.col("last_file") >= F.col("from")))
        .groupBy("batch_id", "rows", "last_file", "ended").agg(F.min("landed").alias("landed"))
        .select(
            "batch_id", F.col("rows").alias("spikes"), F.timestamp_millis("landed").alias("landed"),
            F.timestamp_millis("last_file").alias("spikes_written"), F.timestamp_millis("ended").alias("published"),
            (F.col("ended") - F.col("landed")).alias("latency_ms"),
        )
    )
