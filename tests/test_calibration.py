"""Exact quantiles, trimming, thresholds and histograms on hand-made samples."""

from hypothesis import given, settings
from hypothesis import strategies as st

from fleetpulse.operators.histogram import histogram
from fleetpulse.operators.quantiles import quantile_table, trimmed_threshold


def values(spark, xs):
    return spark.createDataFrame([(x,) for x in xs], "delay int")


def negative(df):
    return df.where("delay < 0")


def test_trimmed_threshold(spark):
    row = trimmed_threshold(negative(values(spark, [-1000, -100, -80, -60, -40, -20, 0, 30, None])), "delay").first()
    assert (round(row.cut, 6), row.kept, round(row.threshold, 6)) == (-955.0, 5, -96.0)


def test_constant_sample_trims_to_nothing(spark):
    row = trimmed_threshold(negative(values(spark, [-5, -5, -5])), "delay").first()
    assert (row.cut, row.kept, row.threshold) == (-5.0, 0, None)


def test_no_negative_values(spark):
    row = trimmed_threshold(negative(values(spark, [0, 30])), "delay").first()
    assert (row.cut, row.kept, row.threshold) == (None, 0, None)


def test_histogram_edges_and_counts(spark):
    rows = histogram(values(spark, [-100, -80, -60, -40, -20]), "delay", bins=4).orderBy("bin").collect()
    assert [(r.lo, r.hi, r["count"]) for r in rows] == [
        (-100.0, -80.0, 1), (-80.0, -60.0, 1), (-60.0, -40.0, 1), (-40.0, -20.0, 2)
    ]


def test_histogram_of_constant_and_empty(spark):
    rows = histogram(values(spark, [7, 7]), "delay").orderBy("bin").collect()
    assert len(rows) == 100 and sum(r["count"] for r in rows) == 2
    (mid,) = [r for r in rows if r["count"]]
    assert mid.bin == 50
    assert rows[0].lo == 6.5 and abs(rows[-1].hi - 7.5) < 1e-9
    assert histogram(values(spark, [None]), "delay").count() == 0


def test_quantiles_increase(spark):
    rows = quantile_table(values(spark, [3, 1, 2, 10, None]), "delay", (0.0, 0.5, 0.9, 1.0)).orderBy("q").collect()
    assert [r.value for r in rows[:2]] == [1.0, 2.5] and rows[3].value == 10.0
    assert abs(rows[2].value - 7.9) < 1e-9


def test_rank_quantile_equals_percentile(spark):
    from pyspark.sql import functions as F

    from fleetpulse.operators.quantiles import exact_quantile_by_rank

    df = spark.range(0, 3001).select(
        (F.col("id") % 3).alias("g"), (F.sin(F.col("id")) * 1000).alias("v")
    ).union(spark.createDataFrame([(7, None)], "g long, v double"))
    for q in (0.0, 0.37, 0.5, 1.0):
        want = {r.g: r.p for r in df.groupBy("g").agg(F.percentile("v", F.lit(q)).alias("p")).collect() if r.p is not None}
        got = {r.g: r.m for r in exact_quantile_by_rank(df, ["g"], "v", q, "m").collect()}
        assert got.keys() == want.keys()
        for g in want:
            assert abs(got[g] - want[g]) < 1e-9


def test_histogram_counts_sum_to_values(spark, data_root):
    from fleetpulse.plans import trams

    for folder in ("odd", "sf0.001"):
        tables_dir = f"{data_root}/{folder}"
        hist = trams.delta_histogram(spark, tables_dir).collect()
        values = trams.delay_changes(spark, tables_dir).where("delay_delta is not null").count()
        assert len(hist) == 100 and sum(r["count"] for r in hist) == values


def _quantile(sorted_values, q):
    if not sorted_values:
        return None
    p = q * (len(sorted_values) - 1)
    lo, hi = int(p // 1), -int(-p // 1)
    return sorted_values[lo] + (p - lo) * (sorted_values[hi] - sorted_values[lo])



delays = st.lists(st.one_of(st.none(), st.integers(-400, 50)), max_size=60)


@settings(max_examples=20, deadline=None)
@given(delays)
def test_trimmed_threshold_equals_brute_force(spark, xs):
    negative = sorted(x for x in xs if x is not None and x < 0)
    cut = _quantile(negative, 0.01)
    kept = sorted(x for x in negative if cut is not None and x > cut)
    want = (cut, len(kept), _quantile(kept, 0.05))
    negative_frame = values(spark, xs).where("delay < 0")
    row = trimmed_threshold(negative_frame, "delay").first()
    got = (row.cut, row.kept, row.threshold)
    assert got[1] == want[1]
    for a, b in ((got[0], want[0]), (got[2], want[2])):
        assert (a is None and b is None) or abs(a - b) < 1e-9
    assert negative_frame.count() == len(negative)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(-500, 500), max_size=80), st.integers(1, 12))
def test_histogram_equals_brute_force(spark, xs, bins):
    rows = histogram(values(spark, xs), "delay", bins=bins).orderBy("bin").collect()
    if not xs:
        assert rows == []
        return
    a, b = min(xs), max(xs)
    counts = [0] * bins
    for v in xs:
        counts[bins // 2 if a == b else min((v - a) * bins // (b - a), bins - 1)] += 1
    assert [r["count"] for r in rows] == counts
    lo = a - 0.5 if a == b else a
    hi = b + 0.5 if a == b else b
    assert abs(rows[0].lo - lo) < 1e-9 and abs(rows[-1].hi - hi) < 1e-9
