"""Run a deployment's jobs, or run a query against a data directory."""

from __future__ import annotations

import argparse
import datetime as dt
import logging
import signal
import threading
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from pyspark.sql import SparkSession

from echolake.layers import bronze, gold
from echolake.maintenance import bulk_load, compaction, migration, retention, storage
from echolake.plans import medallion, merges
from echolake.plans.settings import ENVIRONMENT_PREFIX, Settings
from echolake.profiling.report import PREVIEW_ROWS, profile_bronze
from echolake.registry import all_queries
from echolake.session import build_session
from echolake.sources.warehouse import TableSpec
from echolake.streaming import (
    diagnosis,
    filters,
    ingest,
    path_status,
    quality,
    sessions,
)
from echolake.streaming.runtime import RunMode, finish

Arguments = argparse.Namespace
Job = Callable[[SparkSession, Settings, Arguments], None]

# Live tables that stream from bronze. The hourly fact table reads the message log instead.
_LIVE_TABLES = {
    "loss-alerts": quality.start_loss_alerts,
    "probe-sessions": sessions.start_probe_sessions,
    "path-status": path_status.start_path_status,
    "failure-traces": diagnosis.start_failure_traces,
}
_TARGET_SETTINGS = ("home", "catalog", "database", "table_format")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the requested command."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("echolake").setLevel(logging.INFO)
    if arguments.command == "queries":
        for name, query in all_queries().items():
            print(f"{name:32}{query.__doc__}")
    elif arguments.command == "query":
        _run_query(build_session(arguments.name), arguments)
    else:
        try:
            settings = Settings.from_environment(**vars(arguments))
        except ValueError as error:
            parser.error(str(error))
        arguments.job(build_session(arguments.command), settings, arguments)


def _run_publish(spark: SparkSession, settings: Settings, arguments: Arguments) -> None:
    """Stream the feed into the message log and record each frame's outcome."""
    mode = RunMode(settings.commit_interval, arguments.drain)
    print(medallion.publish(spark, settings, mode))


def _run_bronze(spark: SparkSession, settings: Settings, arguments: Arguments) -> None:
    """Stream the message log into bronze."""
    mode = RunMode(settings.commit_interval, arguments.drain, fresh=arguments.fresh)
    log = settings.log(spark)
    warehouse = settings.warehouse(spark)
    log.create_if_absent()
    if arguments.only == "timely":
        finish(*filters.start_timely_bronze(log.stream(), warehouse, mode))
    elif arguments.only == "distinct":
        finish(filters.start_distinct_bronze(log.stream(), warehouse, mode))
    else:
        finish(ingest.start_bronze(log.stream(), warehouse, mode))


def _run_silver(spark: SparkSession, settings: Settings, arguments: Arguments) -> None:
    """Stream ping results from bronze into silver."""
    mode = RunMode(settings.commit_interval, arguments.drain, fresh=arguments.fresh)
    finish(ingest.follow_bronze(settings.warehouse(spark), mode))


def _run_services(
    spark: SparkSession, settings: Settings, arguments: Arguments
) -> None:
    """Stream dns, http, sslcert and ntp results from the log into their silver tables."""
    mode = RunMode(settings.commit_interval, arguments.drain, fresh=arguments.fresh)
    finish(
        *ingest.start_services(
            settings.log(spark).stream(), settings.warehouse(spark), mode
        )
    )


def _run_live(spark: SparkSession, settings: Settings, arguments: Arguments) -> None:
    """Run the streaming query that updates the selected live table."""
    mode = RunMode(settings.commit_interval, arguments.drain, fresh=arguments.fresh)
    warehouse = settings.warehouse(spark)
    if arguments.table in _LIVE_TABLES:
        finish(ingest.follow_bronze(warehouse, mode, _LIVE_TABLES[arguments.table]))
    else:
        finish(
            quality.start_hourly_quality(settings.log(spark).stream(), warehouse, mode)
        )


def _run_gold(spark: SparkSession, settings: Settings, _: Arguments) -> None:
    """Rebuild the star schema from silver."""
    warehouse = settings.warehouse(spark)
    gold.refresh(warehouse)
    gold.count_table_rows(warehouse).show(truncate=False)


def _merge(spark: SparkSession, settings: Settings, arguments: Arguments) -> None:
    """Merge new bronze rows into the star schema, deduplicated results and current probes."""
    merges.merge_new_rows(settings.warehouse(spark), arguments.fresh)


def _run_ingest(spark: SparkSession, settings: Settings, _: Arguments) -> None:
    """Ingest the available frames into bronze, then exit."""
    print(medallion.ingest(spark, settings))


def _run(spark: SparkSession, settings: Settings, _: Arguments) -> None:
    """Process the available frames through all layers, then exit."""
    print(medallion.run_layers(spark, settings))


def _run_follow(spark: SparkSession, settings: Settings, _: Arguments) -> None:
    """Run the publisher, bronze and silver streams until SIGINT or SIGTERM, then drain them."""
    stop_event = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    medallion.follow_feed(spark, settings, stop_event)


def _run_replay(spark: SparkSession, settings: Settings, _: Arguments) -> None:
    """Drop bronze and silver, and rebuild them from the beginning of the log."""
    medallion.catch_up(
        settings.log(spark).stream(), settings.warehouse(spark), fresh=True
    )


def _run_profile(spark: SparkSession, settings: Settings, _: Arguments) -> None:
    """Write and print a data profile of the bronze table."""
    warehouse = settings.warehouse(spark)
    for name, report in profile_bronze(
        warehouse.table(bronze.TABLE).read(), warehouse
    ).items():
        print(name)
        report.show(PREVIEW_ROWS)


def _run_load(spark: SparkSession, settings: Settings, arguments: Arguments) -> None:
    """Load a directory of JSON Lines results into a bronze table, skipping files already loaded."""
    target = TableSpec(arguments.table, bronze.TABLE.schema)
    bulk_load.load_json_lines(settings.warehouse(spark), arguments.folder, target)


def _run_compact(spark: SparkSession, settings: Settings, arguments: Arguments) -> None:
    """Compact new small files in bronze into larger ones, partitioned by date."""
    compaction.compact(settings.warehouse(spark), arguments.file_bytes)


def _run_expire(spark: SparkSession, settings: Settings, arguments: Arguments) -> None:
    """Compact bronze and archive results older than the cutoff date."""
    cutoff = dt.datetime.combine(arguments.before, dt.time(), dt.timezone.utc)
    _run_compact(spark, settings, arguments)
    retention.expire(settings.warehouse(spark), int(cutoff.timestamp()))


def _unused(spark: SparkSession, settings: Settings, _: Arguments) -> None:
    """List files and directories no longer needed by any table, running query or stream."""
    for path in storage.unused_paths(settings.warehouse(spark), settings.grace_seconds):
        print(path)


def _run_migrate(spark: SparkSession, settings: Settings, arguments: Arguments) -> None:
    """Copy bronze, silver and gold to another location or table format, and verify the copy."""
    overrides = {name: getattr(arguments, f"to_{name}") for name in _TARGET_SETTINGS}
    target = replace(
        settings, **{name: value for name, value in overrides.items() if value}
    )
    migration.migrate(settings.warehouse(spark), target.warehouse(spark))


def _run_query(spark: SparkSession, arguments: Arguments) -> None:
    result = all_queries()[arguments.name](spark, arguments.data_dir)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.rows, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="echolake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_job(name: str, job: Job) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        for setting in fields(Settings):
            env_var = ENVIRONMENT_PREFIX + setting.name.upper()
            command.add_argument(
                "--" + setting.name.replace("_", "-"), help=f"or set {env_var}"
            )
        return command

    def add_streaming_job(name: str, job: Job) -> argparse.ArgumentParser:
        command = add_job(name, job)
        command.add_argument(
            "--drain", action="store_true", help="stop when nothing is pending"
        )
        if job is not _run_publish:
            command.add_argument(
                "--fresh", action="store_true", help="drop the table first"
            )
        return command

    add_streaming_job("publish", _run_publish)
    add_streaming_job("bronze", _run_bronze).add_argument(
        "--only",
        choices=["distinct", "timely"],
        help="drop repeated or divert untimely results",
    )
    add_streaming_job("silver", _run_silver)
    add_streaming_job("services", _run_services)
    add_streaming_job("live", _run_live).add_argument(
        "table", choices=["hourly-quality", *_LIVE_TABLES]
    )
    add_job("gold", _run_gold)
    add_job("merge", _merge).add_argument(
        "--fresh", action="store_true", help="start over"
    )
    add_job("ingest", _run_ingest)
    add_job("run", _run)
    add_job("follow", _run_follow)
    add_job("replay", _run_replay)
    add_job("profile", _run_profile)

    load = add_job("load", _run_load)
    load.add_argument("folder")
    load.add_argument("--table", default=bronze.TABLE.name)
    compact = add_job("compact", _run_compact)
    expire = add_job("expire", _run_expire)
    for command in (compact, expire):
        command.add_argument(
            "--file-bytes", type=int, default=compaction.TARGET_FILE_BYTES
        )
    expire.add_argument(
        "before", type=dt.date.fromisoformat, help="the first UTC date to keep"
    )
    add_job("unused", _unused)
    migrate = add_job("migrate", _run_migrate)
    for name in _TARGET_SETTINGS:
        migrate.add_argument(
            "--to-" + name.replace("_", "-"), help="by default, the source's"
        )

    subparsers.add_parser("queries", help="List the queries.")
    query = subparsers.add_parser(
        "query", help="Run a query over a folder of input datasets."
    )
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument("--output", help="write the result to this new Parquet folder")
    query.add_argument(
        "--rows", type=int, default=20, help="otherwise print this many rows"
    )
    return parser
