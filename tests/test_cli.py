"""The command line runs a job and writes its result."""

from fleetpulse.__main__ import main


def test_run_writes_parquet(spark, data_root, tmp_path):
    out = str(tmp_path / "hotspots")
    assert main(["recovery_hotspots", f"{data_root}/sf0.001", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["count", "min_delta", "x", "y"]
    assert 0 < written.count() <= 25
