"""Physical plans: pruning, pushdown, and no Python on the batch path."""

import contextlib
import io
import re

from fleetpulse.plans import fleets, trams


def formatted_plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_hotspot_plan_prunes_nested_columns_and_stays_in_the_jvm(spark, data_root):
    text = formatted_plan(trams.recovery_hotspots(spark, f"{data_root}/sf0.001"))
    schemas = re.findall(r"ReadSchema: (struct<\S*>)", text)
    assert schemas, "no parquet scan found"
    for schema in schemas:
        assert "bearing" not in schema and "vehicle_type" not in schema and "headsign" not in schema
    assert "IsNotNull(properties.trip.gtfs.trip_id)" in text
    for node in ("ArrowEvalPython", "BatchEvalPython", "CartesianProduct", "SortMergeJoin"):
        assert node not in text
    # Without hot trips the pairing is one window: no join of any kind.
    assert "Join" not in text
    assert text.count("hashpartitioning(trip_id") == 1


def test_fleet_union_reads_each_table_once_for_volume(spark, data_root):
    text = formatted_plan(fleets.fleet_hourly_volume(spark, f"{data_root}/sf0.001"))
    assert len(re.findall(r"Scan parquet", text)) == 5 * 2  # tree line and detail line per scan
    assert "ArrowEvalPython" not in text


# Jobs whose output is the whole message, or whose comparison is over the whole message.
WHOLE_MESSAGE_JOBS = {"distinct_fleet_messages", "duplicate_message_report", "sample_trips_per_route"}


def test_calibration_scans_its_rows_once(spark, data_root):
    frame = trams.delay_threshold(spark, f"{data_root}/sf0.001")
    frame.collect()
    final = frame._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("FileScan") == 1 and "ReusedExchange" in final
