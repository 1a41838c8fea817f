"""Detect delay spikes while messages stream in, late and out of order.

Spark cannot run ``lag`` on a stream, and a late message changes two pairs of
its trip. So each trip keeps a small state: how many of its messages are
final, the last final message, and a buffer of messages newer than the
watermark. When the watermark passes buffered messages they are final: they
are numbered in (time, delay, x, y) order, paired with their predecessor, and
spikes among them are appended to the spike table. An event-time timeout
flushes quiet trips.

Messages newer than the watermark stay in the buffers when a run ends, and the
next run goes on from there. :func:`open_spikes` reads the checkpointed
buffers and returns the spikes among them as if no further message came, so a
replay has its whole result without closing the stream to later messages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

OBSERVATION_SCHEMA = "timestamp timestamp, trip_id string, x double, y double, delay int"
SPIKE_SCHEMA = "trip_id string, trip_msg_order int, x double, y double, delay_delta bigint"
TRIP_STATE_SCHEMA = (
    "final long, has_last boolean, last_delay int, last_t long, "
    "buf_t array<long>, buf_d array<int>, buf_dn array<boolean>, "
    "buf_x array<double>, buf_xn array<boolean>, buf_y array<double>, buf_yn array<boolean>"
)
_BUFFER = ("t", "delay", "delay_null", "x", "x_null", "y", "y_null")


def trip_spikes(threshold: int, retention_ms: int | None = None):
    """The per-trip state function for ``applyInPandasWithState``.

    Buffers are kept as columns (values plus NULL flags) and processed with
    numpy: one sort, one vectorised difference per call. With
    ``retention_ms``, a trip whose buffer is empty and whose last final
    message is older than the watermark by more than that drops its state; if
    the trip id reappears later, it starts a new numbering. Without it, state
    is kept for every trip seen. Helpers live inside the function so that it
    ships to executors whole.
    """
    columns = _BUFFER

    def spark_order(buf: pd.DataFrame) -> np.ndarray:
        # Ascending on (t, delay, x, y) with NULL first and NaN after every number.
        def rank(values, nulls, floating):
            v = values.to_numpy(dtype="float64")
            n = nulls.to_numpy(dtype=bool)
            nan = np.isnan(v) & ~n if floating else np.zeros(len(v), dtype=bool)
            cls = np.where(n, 0, np.where(nan, 2, 1))
            return cls, np.where(n | nan, 0.0, v)

        dc, dv = rank(buf["delay"], buf["delay_null"], False)
        xc, xv = rank(buf["x"], buf["x_null"], True)
        yc, yv = rank(buf["y"], buf["y_null"], True)
        return np.lexsort((yv, yc, xv, xc, dv, dc, buf["t"].to_numpy()))

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (trip_id,) = key
        parts = []
        if state.exists:
            final, has_last, last_delay, last_t, *saved = state.get
            if len(saved[0]):
                parts.append(pd.DataFrame(dict(zip(columns, saved))))
        else:
            final, has_last, last_delay, last_t = 0, False, None, None
        if not state.hasTimedOut:
            parts.extend(pdf[list(columns)] for pdf in batches)
        buf = pd.concat(parts, ignore_index=True) if parts else pd.DataFrame({c: [] for c in columns})
        buf = buf.iloc[spark_order(buf)] if len(buf) else buf
        watermark_ms = state.getCurrentWatermarkMs()
        is_ready = buf["t"].to_numpy(dtype="int64") < watermark_ms * 1000 if len(buf) else np.zeros(0, dtype=bool)
        ready, waiting = buf[is_ready], buf[~is_ready]

        out = None
        if len(ready):
            d = ready["delay"].to_numpy(dtype="int64")
            dn = ready["delay_null"].to_numpy(dtype=bool)
            prev = np.concatenate(([last_delay if last_delay is not None else 0], d[:-1]))
            prev_null = np.concatenate(([(not has_last) or last_delay is None], dn[:-1]))
            delta = d - prev
            spike = ~dn & ~prev_null & (delta < threshold)
            numbers = final + np.arange(1, len(ready) + 1)
            if spike.any():
                x = np.where(ready["x_null"].to_numpy(dtype=bool), np.nan, ready["x"].to_numpy(dtype="float64"))
                y = np.where(ready["y_null"].to_numpy(dtype=bool), np.nan, ready["y"].to_numpy(dtype="float64"))
                out = pd.DataFrame(
                    {
                        "trip_id": trip_id,
                        "trip_msg_order": numbers[spike].astype("int32"),
                        "x": pd.array(x[spike], dtype="Float64"),
                        "y": pd.array(y[spike], dtype="Float64"),
                        "delay_delta": delta[spike],
                    }
                )
                # NULL coordinates stay NULL, NaN stays NaN.
                out.loc[ready["x_null"].to_numpy(dtype=bool)[spike], "x"] = pd.NA
                out.loc[ready["y_null"].to_numpy(dtype=bool)[spike], "y"] = pd.NA
            final += len(ready)
            has_last = True
            last_delay = None if dn[-1] else int(d[-1])
            last_t = int(ready["t"].iloc[-1])

        if len(waiting):
            state.update((final, has_last, last_delay, last_t, *[waiting[c].tolist() for c in columns]))
            state.setTimeoutTimestamp(max(int(waiting["t"].iloc[0]) // 1000, watermark_ms + 1))
        elif retention_ms is not None and last_t is not None and last_t // 1000 + retention_ms < watermark_ms:
            state.remove()
        else:
            state.update((final, has_last, last_delay, last_t, *[[] for _ in columns]))
            if retention_ms is not None and last_t is not None:
                state.setTimeoutTimestamp(max(last_t // 1000 + retention_ms, watermark_ms + 1))
        if out is not None:
            yield out

    return step


def observation_stream(messages: DataFrame) -> DataFrame:
    """Streaming observations with a readable time."""
    from fleetpulse.operators.observations import observations

    return observations(messages).where(F.col("timestamp").isNotNull())


def spike_stream(
    observations_stream: DataFrame, lateness: str, threshold: int = -62, retention_ms: int | None = None
) -> DataFrame:
    """Spikes of trips, emitted once their messages are final (see module notes)."""
    prepared = (
        observations_stream.withWatermark("timestamp", lateness)
        .where(F.col("trip_id").isNotNull())
        .select(
            "trip_id",
            "timestamp",
            F.unix_micros("timestamp").alias("t"),
            F.coalesce(F.col("delay"), F.lit(0)).alias("delay"),
            F.col("delay").isNull().alias("delay_null"),
            F.coalesce(F.col("x"), F.lit(0.0)).alias("x"),
            F.col("x").isNull().alias("x_null"),
            F.coalesce(F.col("y"), F.lit(0.0)).alias("y"),
            F.col("y").isNull().alias("y_null"),
        )
    )
    return prepared.groupBy("trip_id").applyInPandasWithState(
        trip_spikes(threshold, retention_ms), SPIKE_SCHEMA, TRIP_STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )


def open_spikes(spark: SparkSession, checkpoint: str, threshold: int = -62) -> DataFrame:
    """Spikes among the messages that the query at ``checkpoint`` still buffers.

    Each trip's buffer is finished by the stream's own state function, with
    the watermark past all messages; the checkpoint is only read.
    """
    step = trip_spikes(threshold)

    class Finished:
        """The state of a trip to which no message will be added."""

        exists, hasTimedOut = True, True

        def __init__(self, saved: tuple) -> None:
            self.get = saved

        def getCurrentWatermarkMs(self) -> int:
            return 1 << 52

        def update(self, saved: tuple) -> None:
            """The stream keeps its own state."""

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for trip_id, final, has_last, last_delay, last_t, *buffer in batch.itertuples(index=False):
                # pandas turns numbers of a column with NULLs into floats.
                last_delay, last_t = (None if pd.isna(v) else int(v) for v in (last_delay, last_t))
                yield from step((trip_id,), iter(()), Finished((final, has_last, last_delay, last_t, *buffer)))

    state = spark.read.format("statestore").load(checkpoint).where("value.groupState is not null")
    return state.select("key.trip_id", "value.groupState.*").mapInPandas(finish, SPIKE_SCHEMA)
