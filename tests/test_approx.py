"""Laws of the bounded-memory summaries on skewed input spread over many tasks."""

from pyspark.sql import functions as F

from fleetpulse.operators.heavy_hitters import heavy_hitters
from fleetpulse.operators.quantiles import approx_quantile_table


def test_heavy_hitters_laws(spark):
    # Key "hot" holds a third of the rows; a few warm keys; a long tail.
    n = 60_000
    df = spark.range(n, numPartitions=12).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .when(F.col("id") % 97 == 1, F.concat(F.lit("warm"), (F.col("id") % 5).cast("string")))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 7919).cast("string")))
        .alias("key")
    )
    error = 0.0025
    exact = {r.key: r["count"] for r in df.groupBy("key").count().collect()}
    found = {r.key: r.count_estimate for r in heavy_hitters(df, error).collect()}
    for key, c in exact.items():
        if c >= 2 * error * n:
            assert key in found
        if c < error * n:
            assert key not in found
    for key, est in found.items():
        assert exact[key] - error * n <= est <= exact[key]


def test_approx_quantiles_rank_law(spark):
    df = spark.range(0, 20_000, numPartitions=8).select(((F.col("id") * 7919) % 1000 - 500).cast("int").alias("v"))
    qs = (0.01, 0.25, 0.5, 0.99)
    values = sorted(r.v for r in df.collect())
    n = len(values)
    rows = approx_quantile_table(df, "v", qs).orderBy("q").collect()
    for r in rows:
        below = sum(1 for v in values if v < r.value)
        above = sum(1 for v in values if v > r.value)
        assert below <= (r.q + 0.01) * n and above <= (1 - r.q + 0.01) * n
    assert [r.value for r in rows] == sorted(r.value for r in rows)
