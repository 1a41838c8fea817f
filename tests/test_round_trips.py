"""Jobs without a SQL statement, checked by round trips and laws."""

from pyspark.sql import functions as F

from fleetpulse.functions.parse import utc_date
from fleetpulse.functions.schema import flat_leaves
from fleetpulse.plans import fleets, trips
from tests.conftest import normalised_rows


def test_partitioned_observations_read_back_whole(spark, data_root):
    tables_dir = f"{data_root}/odd"
    back = fleets.partition_fleet_observations(spark, tables_dir)
    merged = fleets.merge_fleets(spark, tables_dir).withColumn("day", utc_date(F.col("timestamp")))
    assert normalised_rows(back.collect()) == normalised_rows(merged.select(*back.columns).collect())


def test_sampled_runs_are_whole_and_reproducible(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    run = ["properties_trip_gtfs_trip_id", "properties_trip_start_timestamp"]
    a = trips.sample_trips_per_route(spark, tables_dir)
    b = trips.sample_trips_per_route(spark, tables_dir)
    assert normalised_rows(a.collect()) == normalised_rows(b.collect())
    trams = spark.read.parquet(f"{tables_dir}/trams.parquet").select(*flat_leaves())
    chosen = a.select(*run).distinct()
    whole = trams.join(chosen, run, "left_semi")
    assert whole.where(F.col(run[1]).isNotNull()).count() == a.where(F.col(run[1]).isNotNull()).count()
    runs = trams.where(F.col(run[0]).isNotNull()).select(*run).distinct().count()
    share = chosen.count() / runs
    assert 0.04 < share < 0.16
    other = trips.sample_trips_per_route(spark, tables_dir, seed=7).select(*run).distinct()
    assert normalised_rows(other.collect()) != normalised_rows(chosen.collect())
