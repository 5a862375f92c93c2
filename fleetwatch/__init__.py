"""fleetwatch: device-telemetry analytics on Spark.

Keyed JSON sensor messages flow through three table layers:

* bronze: the raw payload and its log position, nothing dropped;
* silver: typed, validated readings, one per device and event time;
* gold: per-device one-minute statistics graded into alert severities.

Every transform is a ``DataFrame -> DataFrame`` function that works the same on
batch and streaming frames, so the streaming jobs, the backfills and the
reports share one implementation.  Sub-packages:

``functions``  column expressions (payload parsing, NaN-aware comparisons, ids)
``sources``    table and message readers and writers, work folders
``operators``  the transforms, grouped by layer and purpose
``streaming``  Structured Streaming jobs built from the operators
``plans``      complete jobs over a folder of tables, one per report or repair
"""

__version__ = "0.1.0"
