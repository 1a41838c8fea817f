"""Every batch and replay job by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.plans import approx, feed, fleets, forecasts, graphs, maps, streams, streets, timetable, trams, trips

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (trams, fleets, trips, maps, feed, approx, graphs, streams, streets, timetable, forecasts)

_HELPERS = {
    "tram_observation_frame",
    "tram_changes",
    "number_observations",
    "replace_table",
    "pairs_from_series",
    "fleet_list",
    "tagged_union",
    "merged_observations",
    "fleet_changes",
    "feed_records",
    "landed_counts",
    "write_partitioned_observations",
    "cluster_locations",
    "next_arrivals",
    "stop_visits",
    "next_messages",
}


def jobs() -> dict[str, Job]:
    """Public job functions of the plan modules, by name."""
    found: dict[str, Job] = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or name in _HELPERS or not callable(fn):
                continue
            if getattr(fn, "__module__", None) != module.__name__:
                continue
            found[name] = fn
    return found
