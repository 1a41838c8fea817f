"""fleetpulse: Spark jobs over public-transport vehicle-position feeds.

The package lands JSON position messages from a Kafka feed (or a file stand-in)
as Parquet tables, orders each trip's messages in time, measures how the delay
changes between consecutive messages, calibrates a spike threshold from exact
quantiles, and ranks the places where vehicles repeatedly recover delay the
fastest. Everything is expressed with DataFrames and Structured Streaming so
that Catalyst plans the work and it scales out with the cluster.

Subpackages:

- ``functions``: column expressions (message schema, time and coordinate
  parsing, distances, map tiles).
- ``sources``: fleet tables, feed-record decoding and streaming ingestion.
- ``operators``: DataFrame -> DataFrame building blocks (sequencing, spikes,
  quantiles, histograms, roads, nearest neighbours, components).
- ``plans``: end-to-end jobs that read a folder of tables and return a result.
- ``streaming``: continuously running jobs with checkpointed state.
"""

FLEETS = ("trams", "buses", "trains", "regbuses", "boats")
