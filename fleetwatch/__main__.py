"""Run one job over a folder of tables and write its result, or start the live layers.

    python -m fleetwatch fleet_kpis /data/telemetry /data/out/fleet_kpis
    spark-submit --py-files fleetwatch.zip fleetwatch/__main__.py fleet_kpis /data/telemetry /data/out/kpis
    python -m fleetwatch --list
    python -m fleetwatch --explain fleet_kpis /data/telemetry
    python -m fleetwatch regrade_alerts /data/telemetry /data/out/regraded --set z=2.5
    python -m fleetwatch publish_readings_as_messages /data/telemetry broker:9092 --format kafka
    python -m fleetwatch stream all /lake --source broker:9092
    python -m fleetwatch stream detect /lake --z 2.5 --once

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings are those of the submitting environment.
"""

import argparse
import inspect
import sys

from fleetwatch.config import DEFAULT_Z
from fleetwatch.plans import incidents, layers, models, raw, readings, reports
from fleetwatch.sources.tables import write_messages
from fleetwatch.streaming.jobs import LAYERS, run_pipeline

_MODULES = (layers, raw, readings, reports, incidents, models)


def available_jobs() -> dict:
    """Every plan job taking ``(spark, root)``, by name."""
    jobs = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and \
                    list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]:
                jobs[name] = fn
    return jobs


def _parameters(pairs) -> dict:
    """``NAME=VALUE`` pairs as keyword arguments; integers and decimals become numbers."""
    out = {}
    for pair in pairs:
        name, _, value = pair.partition("=")
        for convert in (int, float):
            try:
                value = convert(value)
                break
            except ValueError:
                continue
        out[name] = value
    return out


def stream(argv) -> int:
    """Start one live layer, or all of them, and stay until a query stops."""
    parser = argparse.ArgumentParser(prog="fleetwatch stream", description=stream.__doc__)
    parser.add_argument("layer", choices=[*LAYERS, "all"])
    parser.add_argument("root", help="folder of the bronze, silver and gold tables and their checkpoints")
    parser.add_argument("--source", help="Kafka bootstrap servers, or a folder of message rows")
    parser.add_argument("--source-format", default="kafka", help="kafka (default) or the file format of the message rows")
    parser.add_argument("--format", default="parquet", help="format of the tables (default parquet)")
    parser.add_argument("--z", type=float, default=DEFAULT_Z, help="alert threshold in standard deviations")
    parser.add_argument("--once", action="store_true", help="process what is there, then stop")
    args = parser.parse_args(argv)
    chosen = LAYERS if args.layer == "all" else (args.layer,)
    if "ingest" in chosen and not args.source:
        parser.error("ingest needs --source")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"fleetwatch-stream-{args.layer}").getOrCreate()
    run_pipeline(spark, args.source, args.root.rstrip("/"), source_format=args.source_format, z=args.z,
                 available_now=args.once, format=args.format, layers=chosen)
    if not args.once:
        spark.streams.awaitAnyTermination()
    return 0


def main(argv=None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["stream"]:
        return stream(argv[1:])
    parser = argparse.ArgumentParser(prog="fleetwatch", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("root", nargs="?", help="folder holding the tables")
    parser.add_argument("output", nargs="?", help="where to write the result; Kafka bootstrap servers with --format kafka")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                        help="job parameter, e.g. --set z=2.5 (numbers are converted)")
    parser.add_argument("--explain", action="store_true",
                        help="print the job's formatted physical plan instead of writing its result")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(jobs.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in jobs or not args.root or not (args.output or args.explain):
        parser.error("give a known job, the tables folder and an output path (or --explain)")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"fleetwatch-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.root, **_parameters(args.set))
    if args.explain:
        result.explain(mode="formatted")
    elif args.format == "kafka":
        write_messages(result, args.output)
    else:
        result.write.format(args.format).mode("errorifexists").save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
