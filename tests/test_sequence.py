"""Trip ordering, pairing and spikes on small hand-built trips."""

from datetime import datetime, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetpulse.operators import spikes as sp
from tests.conftest import normalised_rows
from fleetpulse.operators.sequence import TRIP_ORDER, sequence

OBS_SCHEMA = "timestamp timestamp, trip_id string, x double, y double, delay int"


def ts(day, hh, mm):
    return datetime(2024, 1, day, hh, mm, tzinfo=timezone.utc)


# Rows in arrival order: (trip, time, x, y, delay, expected number, expected delta or "none").
HAND_WORKED = [
    ("A", ts(1, 10, 0), 14.40, 50.08, 120, 1, "none"),
    ("A", ts(1, 10, 1), 14.41, 50.09, 50, 2, -70),
    ("A", ts(1, 10, 2), 14.42, 50.10, -12, 3, -62),
    ("A", ts(1, 10, 3), 14.42, 50.10, -75, 4, -63),
    ("B", ts(1, 10, 5), 14.41, 50.09, 100, 2, -100),
    ("B", ts(1, 10, 4), 14.40, 50.08, 200, 1, "none"),
    ("C", ts(1, 10, 0), 14.40, 50.08, 300, 1, "none"),
    ("C", ts(1, 10, 1), 14.41, 50.09, None, 2, None),
    ("C", ts(1, 10, 2), 14.42, 50.10, 0, 3, None),
    (None, ts(1, 10, 0), 14.40, 50.08, 500, 1, "none"),
    (None, ts(1, 10, 1), 14.41, 50.09, 0, 2, "none"),
    ("D", None, 14.40, 50.08, 90, 1, "none"),
    ("D", ts(1, 10, 0), None, None, 0, 2, -90),
    ("E", ts(1, 10, 0), 14.40, 50.08, 80, 2, 80),
    ("E", ts(1, 10, 0), 14.43, 50.11, 0, 1, "none"),
    ("F", ts(1, 23, 0), 14.44, 50.12, 400, 1, "none"),
    ("F", ts(2, 22, 0), 14.40, 50.08, 0, 2, -400),
    ("G", ts(1, 10, 0), 14.40, 50.08, -5, 1, "none"),
]


def hand_obs(spark):
    rows = [(t, trip, x, y, d) for trip, t, x, y, d, _, _ in HAND_WORKED]
    return spark.createDataFrame(rows, OBS_SCHEMA)


def test_numbering_matches_hand_worked_orders(spark):
    for limit in (2_000_000, 0):
        got = {
            (r.trip_id, r.timestamp, r.x, r.delay): r.trip_msg_order
            for r in sequence(hand_obs(spark), ("trip_id",), TRIP_ORDER, (), max_group_rows=limit).collect()
        }
        for trip, t, x, _, d, n, _ in HAND_WORKED:
            assert got[(trip, t.replace(tzinfo=None) if t else None, x, d)] == n or t is None


def test_pairs_and_deltas(spark):
    changes = sp.delay_changes(hand_obs(spark)).collect()
    want = sorted((trip, n, delta) for trip, _, _, _, _, n, delta in HAND_WORKED if delta != "none")
    got = sorted((r.trip_id, r.trip_msg_order, r.delay_delta) for r in changes)
    assert got == want
    assert len(got) == 9


def test_hotspots_of_hand_worked_trips(spark):
    got = [tuple(r) for r in sp.recovery_hotspots(hand_obs(spark)).collect()]
    assert got == [(2, -100, 14.41, 50.09), (1, -400, 14.40, 50.08), (1, -90, None, None), (1, -63, 14.42, 50.10)]


def test_split_path_equals_window_path(spark, data_root):
    from fleetpulse.operators.observations import observations

    obs = observations(spark.read.parquet(f"{data_root}/odd/trams.parquet"))
    plain = sp.delay_changes(obs).collect()
    split = sp.delay_changes(obs, max_group_rows=10).collect()
    assert normalised_rows(plain) == normalised_rows(split)


def test_global_numbering_is_a_permutation(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("v"), F.col("id"))
    ranked = sequence(df, (), ("v", "id"), (), "position").select("position", "v", "id")
    rows = ranked.orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, 5001))
    assert [(r.v, r.id) for r in rows] == sorted((r.v, r.id) for r in rows)


values = st.one_of(st.none(), st.integers(-3, 3))
coords = st.one_of(st.none(), st.sampled_from([0.0, 1.5, float("nan"), -2.0]))
rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(0, 4)), values, coords, coords),
    min_size=0,
    max_size=40,
)


def brute_force_pairs(rows):
    """Pairs by sorting in plain Python: NULL first, NaN after numbers."""

    def key(r):
        def k(v, is_float):
            if v is None:
                return (0, 0)
            if is_float and v != v:
                return (2, 0)
            return (1, v)

        return (k(r[1], False), k(r[2], False), k(r[3], True), k(r[4], True))

    out = []
    for trip in {r[0] for r in rows if r[0] is not None}:
        ordered = sorted((r for r in rows if r[0] == trip), key=key)
        for n in range(1, len(ordered)):
            a, b = ordered[n - 1], ordered[n]
            delta = None if a[2] is None or b[2] is None else b[2] - a[2]
            out.append((trip, n + 1, delta))
    return sorted(out, key=repr)


@settings(max_examples=15, deadline=None)
@given(rows_strategy)
def test_pairs_equal_brute_force(spark, rows):
    data = [
        (None if t is None else datetime(2024, 1, 1, 10, t, tzinfo=timezone.utc), trip, x, y, d)
        for trip, t, d, x, y in rows
    ]
    obs = spark.createDataFrame(data, OBS_SCHEMA)
    want = brute_force_pairs(rows)
    for limit in (2_000_000, 1):
        got = sorted(
            ((r.trip_id, r.trip_msg_order, r.delay_delta) for r in sp.delay_changes(obs, max_group_rows=limit).collect()),
            key=repr,
        )
        assert got == want


def test_session_setting_forces_the_split_path(spark, data_root):
    from fleetpulse.operators.observations import observations
    from fleetpulse.operators.sequence import MAX_GROUP_ROWS_SETTING

    obs = observations(spark.read.parquet(f"{data_root}/sf0.001/trams.parquet"))
    plain = sp.delay_changes(obs).collect()
    spark.conf.set(MAX_GROUP_ROWS_SETTING, "5")
    try:
        split_plan = sp.delay_changes(obs)
        assert "_slice" in split_plan._jdf.queryExecution().executedPlan().toString()
        split = split_plan.collect()
    finally:
        spark.conf.unset(MAX_GROUP_ROWS_SETTING)
    assert normalised_rows(plain) == normalised_rows(split)


def test_hot_trip_with_copies_is_split_and_exact(spark):
    from fleetpulse.operators.sequence import _slices

    n = 120_000
    ids = spark.range(n, numPartitions=8)
    hot = F.col("id") % 3 == 0
    copies = hot & (F.col("id") % 9 == 0)  # a long run of identical messages inside the hot trip
    obs = ids.select(
        F.when(copies, F.lit("2026-03-10 08:00:00").cast("timestamp"))
        .otherwise(F.timestamp_seconds(F.lit(1773100000) + (F.col("id") * 7919) % 86400))
        .alias("timestamp"),
        F.when(hot, F.lit("hot")).otherwise(F.concat(F.lit("t"), (F.col("id") % 997).cast("string"))).alias("trip_id"),
        F.when(copies, F.lit(14.4)).otherwise(F.round((F.col("id") * 13 % 1000) / 10000 + 14.4, 4)).alias("x"),
        F.when(copies, F.lit(50.1)).otherwise(F.round((F.col("id") * 17 % 1000) / 10000 + 50.0, 4)).alias("y"),
        F.when(copies, F.lit(30)).otherwise(((F.col("id") * 31) % 600 - 300).cast("int")).alias("delay"),
    ).cache()
    limit = 4_000
    assert _slices(n // 3, limit) == 10
    split = sequence(obs, ("trip_id",), TRIP_ORDER, ("delay",), max_group_rows=limit)
    plain = sequence(obs, ("trip_id",), TRIP_ORDER, ("delay",), max_group_rows=n)
    assert "_slice" in split._jdf.queryExecution().executedPlan().toString()
    cols = ["trip_id", "trip_msg_order", "timestamp", "delay", "prev_delay"]
    got = split.select(*cols).exceptAll(plain.select(*cols)).count()
    assert got == 0 and split.count() == n
    numbers = split.where("trip_id = 'hot'").agg(F.min("trip_msg_order"), F.max("trip_msg_order"), F.countDistinct("trip_msg_order")).first()
    assert tuple(numbers) == (1, n // 3, n // 3)
    obs.unpersist()


def test_join_form_equals_lag_form(spark, data_root):
    from fleetpulse.operators.observations import observations
    from fleetpulse.plans.trams import number_observations, pairs_from_series

    obs = observations(spark.read.parquet(f"{data_root}/odd/trams.parquet"))
    lag_form = sp.delay_changes(obs).select("trip_id", "trip_msg_order", "x", "y", "delay_delta")
    join_form = pairs_from_series(number_observations(obs))
    assert normalised_rows(lag_form.collect()) == normalised_rows(join_form.collect())


def test_input_order_is_irrelevant(spark, data_root):
    from fleetpulse.operators.observations import observations

    obs = observations(spark.read.parquet(f"{data_root}/odd/trams.parquet"))
    shuffled = obs.repartition(13, F.xxhash64("x", "delay")).sortWithinPartitions(F.col("delay").desc())
    a = sp.recovery_hotspots(obs).collect()
    b = sp.recovery_hotspots(shuffled).collect()
    assert normalised_rows(a) == normalised_rows(b)
    assert [tuple(r)[:2] for r in a] == [tuple(r)[:2] for r in b]


def test_trip_series_with_every_group_split_matches_duckdb(spark, data_root):
    from fleetpulse.operators.observations import observations
    from fleetpulse.plans.trams import number_observations
    from fleetpulse.plans.trams_sql import BUILD_TRIP_SERIES_SQL
    from tests.conftest import assert_same_rows, duck_for

    tables_dir = f"{data_root}/odd"
    obs = observations(spark.read.parquet(f"{tables_dir}/trams.parquet"))
    # Every trip, and the NULL trip group, exceeds this limit and takes the split path.
    series = number_observations(obs, max_group_rows=3)
    assert_same_rows(series, duck_for(tables_dir), BUILD_TRIP_SERIES_SQL)
