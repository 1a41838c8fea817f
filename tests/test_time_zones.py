"""Hours and days come out the same whatever the session time zone."""

from pyspark.sql import functions as F

from fleetpulse.functions.parse import central_european_hour, instant, utc_date, utc_hour, utc_window_start


def _rows(spark):
    df = spark.createDataFrame(
        [
            ("2026-03-29T00:59:59Z",),  # last second of winter time
            ("2026-03-29T01:00:00Z",),  # first second of summer time
            ("2026-03-02T23:30:00.5-01:00",),
            ("2026-10-25T00:30:00Z",),
        ],
        "t string",
    )
    ts = instant(F.col("t"))
    return [
        tuple(r)
        for r in df.select(
            F.unix_micros(utc_hour(ts)),
            F.unix_date(utc_date(ts)),
            central_european_hour(ts),
            F.unix_micros(utc_window_start(ts, 5)),
        ).collect()
    ]


def test_results_do_not_depend_on_session_zone(spark):
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        in_utc = _rows(spark)
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        elsewhere = _rows(spark)
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert in_utc == elsewhere
    hours = [r[2] for r in in_utc]
    assert hours == [1, 3, 1, 2]
    assert in_utc[2][1] == 20515  # 2026-03-03 in days since 1970-01-01
