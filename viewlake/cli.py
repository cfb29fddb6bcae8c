"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from viewlake.analytics import audience, media
from viewlake.functions.times import resolve_run_time
from viewlake.ingestion.gate import failed_requests
from viewlake.ingestion.job import bootstrap_state, failing_accounts, ingest
from viewlake.ingestion.resync import resync_visitors
from viewlake.layers import workflow
from viewlake.layers.archive import archive_files
from viewlake.layers.erasure import erase_visitors
from viewlake.layers.export import export_bronze
from viewlake.layers.gold import lake_tables, read_audience, silver_to_gold
from viewlake.layers.publish import publish_tables
from viewlake.layers.silver import bronze_to_silver
from viewlake.plans.catalog import QUERIES
from viewlake.quality.lake import inspect_lake
from viewlake.quality.tables import validate_tables
from viewlake.quality.versions import diff_versions
from viewlake.reporting import logger
from viewlake.schemas import FACT_MEDIA_PERFORMANCE
from viewlake.session import get_session
from viewlake.sources.bronze import Bronze
from viewlake.sources.http import TOKEN_ENV_VAR, ApiClient
from viewlake.sources.inputs import read_input, stream_input
from viewlake.sources.responses import LiveSource, RecordedSource, ResponseSource
from viewlake.sources.tables import Table
from viewlake.streaming import changes, current, hourly

_MAX_REPORTED_FAILURES = 20

MEDIA_REPORTS = {
    "media": lambda performance: performance,
    "comparison": media.media_summary,
    "classification": media.media_classification,
}
AUDIENCE_REPORTS = {
    "audience": lambda visitors: visitors,
    "platforms": partial(audience.distribution, column="platform"),
    "browsers": partial(audience.distribution, column="browser"),
    "segments": audience.rf_segment_distribution,
    "segment-preview": audience.rf_preview,
    "top-visitors": audience.top_visitors,
}
# Maps each streaming job to its entry point and input tables.
STREAMS = {
    "changes": (changes.land_changes, ["media_responses"]),
    "media": (current.maintain_fact_media, ["media_files"]),
    "performance": (
        current.maintain_media_performance,
        ["media_snapshots", "engagement_snapshots"],
    ),
    "audience": (current.maintain_audience_insights, ["visitor_records"]),
    "activity": (hourly.maintain_hourly_activity, ["visitor_records"]),
    "health": (hourly.maintain_poll_health, ["media_responses", "visitor_pages"]),
}

_ARGUMENTS = {
    "report": {"choices": [*MEDIA_REPORTS, *AUDIENCE_REPORTS]},
    "job": {"choices": list(STREAMS)},
    "query": {
        "choices": list(QUERIES),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
    "--data": {"required": True, "help": "folder of input tables"},
    "--bronze": {"required": True, "help": "bronze location"},
    "--silver": {"required": True, "help": "silver location"},
    "--gold": {"required": True, "help": "gold location"},
    "--to": {"required": True, "help": "location to write to"},
    "--checkpoint": {
        "required": True,
        "help": "shared folder for the stream's progress",
    },
    "--archive": {
        "action": "append",
        "default": [],
        "help": "an older bronze location to read",
    },
    "--api-url": {"help": f"poll this API, with tokens in ${TOKEN_ENV_VAR}_<account>"},
    "--connections": {
        "type": int,
        "help": "most requests in flight (default: 4 per core)",
    },
    "--gate": {
        "action": "store_true",
        "help": "hold back failed runs' files, and fail if any",
    },
    "--target": {"help": "location to publish to (default: the tables' own folders)"},
    "--before": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "archive older files",
    },
    "--keys": {"required": True, "help": "Parquet table with a column visitor_key"},
    "--new-silver": {"required": True, "help": "silver location of the new version"},
    "--new-gold": {"required": True, "help": "gold location of the new version"},
    "--details": {"help": "write the lists and previews here, instead of showing them"},
    "--start": {"type": date.fromisoformat, "help": "first day of a query's period"},
    "--cutoff": {"type": date.fromisoformat, "help": "day from which a model predicts"},
    "--strict": {
        "action": "store_true",
        "help": "fail if any account's latest run has failed",
    },
    "--every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
    "--now": {
        "type": datetime.fromisoformat,
        "help": "the run's clock (default: the present)",
    },
    "--output": {
        "help": "write the result to this new Parquet folder, instead of showing it"
    },
}


def _build_source(spark: SparkSession, args: Namespace) -> ResponseSource:
    if not args.api_url:
        return RecordedSource.from_folder(spark, args.data)
    try:
        client = ApiClient.from_environment(args.api_url, os.environ)
        tracked_media = read_input(spark, args.data, "tracked_media")
        responses = Bronze(spark, args.bronze).responses
        return LiveSource(client, tracked_media, responses, args.now, args.connections)
    except (LookupError, ValueError) as error:
        raise SystemExit(str(error)) from error


def _fail_if_strict(spark: SparkSession, args: Namespace) -> None:
    run_log = Bronze(spark, args.bronze).runs
    if args.strict and (failed_count := failing_accounts(run_log.read()).count()):
        raise SystemExit(f"the latest run of {failed_count} account(s) failed")


def _adopt(spark: SparkSession, args: Namespace) -> None:
    """Bootstrap a bronze location from the payloads and cursors saved in a data folder."""
    saved = (
        read_input(spark, args.data, name)
        for name in ("ingest_state", "visitor_cursors")
    )
    bootstrap_state(Bronze(spark, args.bronze), *saved)


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest new data from recorded or live responses into bronze."""
    run_log = ingest(_build_source(spark, args), Bronze(spark, args.bronze))
    _fail_if_strict(spark, args)
    return run_log.sort("run_at", ascending=False)


def _silver(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the three silver tables from all of bronze."""
    return bronze_to_silver(spark, [*args.archive, args.bronze], args.silver, args.now)


def _gold(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild both gold tables from silver."""
    return silver_to_gold(spark, args.silver, args.gold, args.now)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild silver, then gold."""
    workflow.refresh_tables(
        spark, [*args.archive, args.bronze], args.silver, args.gold, args.now
    )


def _update(spark: SparkSession, args: Namespace) -> None:
    """Merge data ingested since the last update into silver and gold."""
    bronze = Bronze(spark, args.bronze)
    workflow.update_tables(bronze, args.silver, args.gold, args.now, args.archive)


def _daily(spark: SparkSession, args: Namespace) -> None:
    """Ingest, then incrementally update silver and gold."""
    source = _build_source(spark, args)
    bronze = Bronze(spark, args.bronze)
    workflow.ingest_and_update(
        source, bronze, args.silver, args.gold, args.now, args.archive
    )
    _fail_if_strict(spark, args)


def _workflow(spark: SparkSession, args: Namespace) -> None:
    """Ingest, rebuild silver and rebuild gold."""
    source = _build_source(spark, args)
    bronze = Bronze(spark, args.bronze)
    run_workflow = workflow.gated_api_to_gold if args.gate else workflow.api_to_gold
    run_workflow(source, bronze, args.silver, args.gold, args.now, args.archive)
    if args.gate:
        failures = failed_requests(source, bronze).selectExpr("to_json(struct(*))")
        if lines := "".join(
            f"\n  {text}" for (text,) in failures.head(_MAX_REPORTED_FAILURES)
        ):
            raise SystemExit(
                f"runs failed, all listed at {args.gold}/run_log, at requests:{lines}"
            )
    _fail_if_strict(spark, args)


def _resync(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fetch full visitor feeds and ingest records that are missing or stale in bronze."""
    return resync_visitors(_build_source(spark, args), Bronze(spark, args.bronze))


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the silver and gold tables, including merged changes, as plain Parquet."""
    publish_tables(spark, args.silver, args.gold, args.target)


def _archive(spark: SparkSession, args: Namespace) -> DataFrame:
    """Archive old bronze files that silver no longer needs."""
    return archive_files(spark, args.bronze, args.to, args.before)


def _erase(spark: SparkSession, args: Namespace) -> DataFrame:
    """Erase listed visitors from bronze, its archives, silver and gold."""
    keys = spark.read.parquet(args.keys)
    return erase_visitors(
        spark, [*args.archive, args.bronze], args.silver, args.gold, keys
    )


def _diff(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the rows that differ between two versions of the silver and gold tables."""
    old_tables = lake_tables(spark, args.silver, args.gold)
    return diff_versions(old_tables, lake_tables(spark, args.new_silver, args.new_gold))


def _inspect(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate standalone and ingested bronze files, and profile and preview silver and gold."""
    report = inspect_lake(spark, [*args.archive, args.bronze], args.silver, args.gold)
    for name, df in report.details().items():
        if args.details:
            df.write.parquet(f"{args.details}/{name}")
        else:
            print(name)
            df.show(100, truncate=60)
    return report.summary


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export all of bronze as named JSON files."""
    export_bronze(spark, [*args.archive, args.bronze], args.to)


def _validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Profile the stored silver and gold tables and list their files."""
    return validate_tables(lake_tables(spark, args.silver, args.gold), args.to)


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a report on the stored gold tables."""
    if args.report in MEDIA_REPORTS:
        return MEDIA_REPORTS[args.report](
            Table(spark, args.gold, FACT_MEDIA_PERFORMANCE).read()
        )
    return AUDIENCE_REPORTS[args.report](read_audience(spark, args.gold, args.now))


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table as files are added to the input tables."""
    start_job, input_names = STREAMS[args.job]
    streams = [stream_input(spark, args.data, name) for name in input_names]
    start_job(*streams, args.to, args.checkpoint, every=args.every).wait()


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a data folder."""
    query = QUERIES[args.query]
    run_date = args.now and resolve_run_time(args.now).date()
    options = {**vars(args), "as_of": run_date, "end": run_date}
    params = inspect.signature(query).parameters
    return query(
        spark,
        args.data,
        **{name: options[name] for name in params if options.get(name)},
    )


_LAKE_OPTIONS = "--bronze --archive --silver --gold"
_SOURCE_OPTIONS = "--data --api-url --connections --now"
_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Namespace], DataFrame | None], str]
] = {
    "adopt": (_adopt, "--data --bronze"),
    "ingest": (_ingest, f"{_SOURCE_OPTIONS} --bronze --strict --output"),
    "resync": (_resync, f"{_SOURCE_OPTIONS} --bronze --output"),
    "silver": (_silver, "--bronze --archive --silver --now --output"),
    "gold": (_gold, "--silver --gold --now --output"),
    "refresh": (_refresh, f"{_LAKE_OPTIONS} --now"),
    "update": (_update, f"{_LAKE_OPTIONS} --now"),
    "daily": (_daily, f"{_SOURCE_OPTIONS} {_LAKE_OPTIONS} --strict"),
    "workflow": (_workflow, f"{_SOURCE_OPTIONS} {_LAKE_OPTIONS} --strict --gate"),
    "publish": (_publish, "--silver --gold --target"),
    "archive": (_archive, "--bronze --to --before --output"),
    "erase": (_erase, f"{_LAKE_OPTIONS} --keys --output"),
    "diff": (_diff, "--silver --gold --new-silver --new-gold --output"),
    "inspect": (_inspect, f"{_LAKE_OPTIONS} --details --output"),
    "export": (_export, "--bronze --archive --to"),
    "validate": (_validate, "--silver --gold --to --output"),
    "report": (_report, "report --gold --now --output"),
    "stream": (_stream, "job --data --to --checkpoint --every"),
    "query": (_query, "query --data --now --start --cutoff --output"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "viewlake", description="Video engagement analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and show or write its result, if any."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    result = args.run(get_session(f"viewlake {args.command}"), args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(100, truncate=60)
