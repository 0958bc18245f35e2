"""Command-line interface with one subcommand per job. ``python -m tenderlens --help`` lists them.

Jobs print their metrics as one line of JSON. Commands that return a DataFrame show its first rows, or
write the full result with ``--output``.
"""

import argparse
import inspect
import json
import logging
import pkgutil
import uuid
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.operators import reports
from tenderlens.operators.cleaning import clean_awards
from tenderlens.operators.feed import DEFAULT_SOURCE, FeedRequest
from tenderlens.operators.history import History
from tenderlens.operators.monitoring import Alarm
from tenderlens.plans import (
    archiving,
    contract_table,
    publishing,
    rescoring,
    scoring_job,
)
from tenderlens.plans.backfill import Backfill
from tenderlens.plans.crawler import Crawler, count_records_per_partition
from tenderlens.plans.lake import Lake
from tenderlens.plans.replay import replay_quarantine
from tenderlens.plans.warehouse import Warehouse
from tenderlens.queries.directory import get_all_queries
from tenderlens.rules import SEMANTICS, Rules
from tenderlens.session import build_session
from tenderlens.sources import landing, raw_folder
from tenderlens.sources.datasets import list_superseded_folders
from tenderlens.sources.deliveries import Subscription
from tenderlens.sources.feed_client import FeedClient
from tenderlens.sources.tables import read_input, stream_input
from tenderlens.streaming.agency_baseline import AgencyBaseline
from tenderlens.streaming.alarms import ErrorAlarm, RejectAlarm
from tenderlens.streaming.anomaly_alerts import AnomalyAlerts
from tenderlens.streaming.concentration import ConcentrationWatch
from tenderlens.streaming.contract_state import ContractState
from tenderlens.streaming.ingest import Ingest
from tenderlens.streaming.job import StreamJob
from tenderlens.streaming.positions import ShardPositions
from tenderlens.streaming.redeliveries import RedeliveryFilter
from tenderlens.streaming.replay_copy import ReplayCopy
from tenderlens.streaming.verdicts import ValidationLog

REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    report.__name__: report
    for report in (
        reports.top_flagged_agencies,
        reports.concentrated_vendors,
        reports.agency_daily_anomaly_rate,
        reports.agency_rolling_anomaly_rate,
        reports.top_award_spikes,
        reports.high_value_anomalies,
        reports.daily_risk_breakdown,
        reports.industry_anomaly_rate,
        reports.score_distribution,
        reports.spend_rollup,
        reports.top_anomalies_per_agency,
    )
}

# Argument definitions shared by all subcommands. Options without a default are required.
ARGUMENTS = {
    "report": {"choices": list(REPORTS)},
    "query": {
        "choices": list(get_all_queries()),
        "metavar": "query",
        "help": "one of the names below",
    },
    "statement": {"help": "the text of a Spark SQL query"},
    "dataset": {"help": "the folder of a job's output"},
    "--tables": {"help": "a folder that holds the input tables as NAME.parquet"},
    "--fetcher": {
        "help": "the function that asks the feed for one page, as module:name"
    },
    "--responses": {"help": "the folder of fetched responses"},
    "--pages": {"help": "saved feed responses, as Parquet"},
    "--messages": {"help": "the folder of published messages"},
    "--stream": {
        "help": "a Parquet folder; for deliveries also published:FOLDER or kafka://host:port/topic"
    },
    "--state": {"help": "the stream job's own folder, for its checkpoint and tables"},
    "--objects": {"help": "an export of one-record objects, as Parquet"},
    "--raw": {"help": "the raw layer"},
    "--catalog": {"help": "the folder in which the crawler keeps its findings"},
    "--processed": {"help": "the folder of the processed layer"},
    "--curated": {"help": "the folder of the curated layer"},
    "--changes": {"help": "the folder that logs changed flags"},
    "--contracts": {"help": "the folder of the table of current contracts"},
    "--warehouse": {"help": "the folder of the warehouse"},
    "--archive": {"help": "the folder of the archive tier"},
    "--hot": {"help": "the folder of the hot tier"},
    "--lake": {"help": "the root folder of all layers"},
    "--listings": {"help": "the source's bulk export, as Parquet"},
    "--quarantine": {"help": "the validator's rejects, which lie in STATE/rejects"},
    "--load-id": {
        "help": "names the load, which is merged once however often it is repeated"
    },
    "--as-of": {"type": date.fromisoformat, "help": "the day to count back from"},
    "--days": {
        "type": int,
        "default": FeedRequest.days,
        "help": "how far to look back",
    },
    "--age-days": {
        "type": int,
        "default": 90,
        "help": "the age at which a record is archived",
    },
    "--connections": {
        "type": int,
        "default": 8,
        "help": "the most requests to have open at a time",
    },
    "--source": {"default": DEFAULT_SOURCE, "help": "the feed's name in each message"},
    "--shards": {
        "type": int,
        "default": 4,
        "help": "the number of shards to spread keys over",
    },
    "--starting-position": {
        "default": "earliest",
        "help": "earliest, latest or an ISO time",
    },
    "--batch-size": {
        "type": int,
        "default": Subscription.batch_size,
        "help": "the most published messages in a batch",
    },
    "--bytes-per-step": {
        "type": int,
        "default": Subscription.bytes_per_step,
        "help": "the most that one step reads",
    },
    "--messages-per-step": {
        "type": int,
        "default": Subscription.messages_per_step,
        "help": "the same for Kafka",
    },
    "--arrivals": {
        "default": None,
        "help": "also add new records to this Parquet folder, for track-baselines",
    },
    "--refresh-catalog": {
        "default": None,
        "help": "afterwards refresh the layers' tables, with this crawler folder",
    },
    "--every": {
        "default": None,
        "help": "keep running, with a step this often, such as '10 seconds'",
    },
    "--max-errors": {
        "type": int,
        "default": Alarm.threshold,
        "help": "the most errors that are no breach",
    },
    "--allowed-lateness": {
        "default": None,
        "help": "close periods after this long, such as '2 days'",
    },
    "--raw-format": {
        "choices": ("json", "parquet"),
        "default": "json",
        "help": "JSON folders or a table",
    },
    "--landed-from": {
        "type": date.fromisoformat,
        "default": None,
        "help": "the first landing day to read",
    },
    "--landed-before": {
        "type": date.fromisoformat,
        "default": None,
        "help": "the first landing day to leave out",
    },
    "--database": {"default": "awards", "help": "the database for tables and views"},
    "--run-id": {
        "default": None,
        "help": "repeat an id to resume that run; a new one is made if left out",
    },
    "--append": {
        "action": "store_true",
        "default": False,
        "help": "add to the layers rather than replace them",
    },
    "--spike-factor": {
        "type": float,
        "default": Rules.spike_factor,
        "help": "times the agency's rolling mean",
    },
    "--window-days": {
        "type": int,
        "default": Rules.window_days,
        "help": "the reach of the rolling mean",
    },
    "--min-agencies": {
        "type": int,
        "default": Rules.min_agencies,
        "help": "agencies per vendor and week",
    },
    "--inflation-factor": {
        "type": float,
        "default": Rules.inflation_factor,
        "help": "times the vendor's mean",
    },
    "--flag-score": {
        "type": int,
        "default": Rules.flag_score,
        "help": "the score from which an award is flagged",
    },
    "--semantics": {
        "choices": SEMANTICS,
        "default": Rules.semantics,
        "help": "literal reproduces older figures",
    },
    "--output": {
        "default": None,
        "help": "write the whole result to this new Parquet folder",
    },
}
RULE_OPTIONS = tuple("--" + field.name.replace("_", "-") for field in fields(Rules))
RAW_OPTIONS = ("--raw", "--raw-format", "--landed-from", "--landed-before")
LAYER_OPTIONS = ("--processed", "--curated", "--refresh-catalog", "--database")
STREAM_OPTIONS = ("--stream", "--state", "--every", "--bytes-per-step", "--output")
DELIVERY_OPTIONS = (
    "--starting-position",
    "--batch-size",
    "--messages-per-step",
    *STREAM_OPTIONS,
)
ALARM_OPTIONS = ("--max-errors", "--allowed-lateness")

CommandResult = DataFrame | dict | list
Command = Callable[[SparkSession, Namespace], CommandResult]
COMMANDS: dict[Command, tuple[str, ...]] = {}


def command(*arguments: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand. Its docstring is used as the help text."""

    def register(handler: Command) -> Command:
        COMMANDS[handler] = arguments
        return handler

    return register


@command("--fetcher", "--responses", "--as-of", "--days", "--connections", "--output")
def fetch(spark: SparkSession, args: Namespace) -> CommandResult:
    """Fetch any missing pages from the remote feed."""
    request = FeedRequest(args.as_of, args.days)
    client = FeedClient(
        spark, args.responses, pkgutil.resolve_name(args.fetcher), args.connections
    )
    return client.pull_request(request)


@command("--pages", "--messages", "--source", "--shards", "--run-id")
def publish(spark: SparkSession, args: Namespace) -> CommandResult:
    """Publish saved feed pages as award messages keyed by agency."""
    pages = read_input(spark, args.pages, "feed_pages")
    return publishing.publish(
        pages, args.messages, args.source, args.shards, args.run_id
    )._asdict()


@command(*DELIVERY_OPTIONS[:-1], "--raw", "--arrivals")
def ingest(spark: SparkSession, args: Namespace) -> CommandResult:
    """Validate the award stream, land it in the raw layer and quarantine the rejects."""
    return (
        Ingest(spark, args.state, args.raw, args.arrivals)
        .follow(_build_subscription(args), args.every)
        .totals()
    )


@command("--quarantine", "--raw", "--output")
def replay(spark: SparkSession, args: Namespace) -> CommandResult:
    """Fill missing dates in quarantined messages with the delivery date, and land those that then pass validation."""
    return replay_quarantine(spark, args.quarantine, args.raw)


@command(
    "--listings",
    *RAW_OPTIONS[:2],
    "--lake",
    "--database",
    "--as-of",
    "--source",
    *RULE_OPTIONS,
    "--output",
)
def backfill(spark: SparkSession, args: Namespace) -> CommandResult:
    """Backfill contract awards the feed never delivered from a bulk export, then score the combined history."""
    job = Backfill(
        Lake(spark, args.lake, args.database, args.raw),
        args.raw if args.raw_format == "parquet" else None,
    )
    return job.run(
        read_input(spark, args.listings, "award_listings"),
        args.as_of,
        _build_rules(args),
        args.source,
    )


@command("--objects", "--raw")
def pack(spark: SparkSession, args: Namespace) -> CommandResult:
    """Compact an export of single-record objects into a few large files in a new raw folder."""
    landing.compact_objects(read_input(spark, args.objects, "raw_objects"), args.raw)
    return {
        "files_written": raw_folder.list_files(spark, args.raw, content=False).count()
    }


@command("--raw", "--catalog", "--database", "--output")
def crawl(spark: SparkSession, args: Namespace) -> CommandResult:
    """Register the raw folder's schema and partitions as a catalog table."""
    return count_records_per_partition(
        spark, Crawler(spark, args.catalog).crawl(args.raw, args.database)
    )


@command(*RAW_OPTIONS, *LAYER_OPTIONS, *RULE_OPTIONS, "--append", "--run-id")
def score(spark: SparkSession, args: Namespace) -> CommandResult:
    """Score the raw layer and write the processed and curated layers."""
    other_runs = {
        commit.label
        for commit in scoring_job.open_layer(spark, args.processed).live_commits()
    } - {args.run_id}
    if (args.landed_from or args.landed_before) and other_runs and not args.append:
        raise ValueError(
            "Some landing days cannot replace whole layers; merge them in with rescore"
        )
    raw_df = _raw_records(spark, args)
    counts = scoring_job.run_scoring(
        raw_df,
        args.processed,
        args.curated,
        _build_rules(args),
        args.append,
        args.run_id,
    )
    _refresh_tables(spark, args)
    return counts.metrics()


@command(
    *RAW_OPTIONS, *LAYER_OPTIONS, "--changes", *RULE_OPTIONS, "--run-id", "--output"
)
def rescore(spark: SparkSession, args: Namespace) -> CommandResult:
    """Merge newly landed records into the processed and curated layers, and list the awards whose flags change."""
    new_df = _raw_records(spark, args)
    changes = rescoring.rescore(
        new_df,
        args.processed,
        args.curated,
        args.changes,
        args.run_id,
        _build_rules(args),
    )
    _refresh_tables(spark, args)
    return changes


@command(*RAW_OPTIONS, "--contracts", "--load-id", "--output")
def upsert_contracts(spark: SparkSession, args: Namespace) -> CommandResult:
    """Upsert a batch of raw records into the contract table, keeping one current row per contract."""
    contract_table.upsert_contracts(
        _raw_records(spark, args), args.contracts, args.load_id
    )
    return contract_table.open_contract_table(spark, args.contracts).read()


@command(
    "--processed",
    "--warehouse",
    "--database",
    "--flag-score",
    "--min-agencies",
    "--run-id",
)
def load_warehouse(spark: SparkSession, args: Namespace) -> CommandResult:
    """Load the processed layer into the warehouse table and create its views."""
    warehouse = Warehouse(spark, args.warehouse, args.database)
    warehouse.load(scoring_job.read_scored(spark, args.processed), args.run_id)
    warehouse.create_views(_build_rules(args))
    return warehouse.totals()


@command(
    "--raw", "--raw-format", "--archive", "--hot", "--as-of", "--age-days", "--output"
)
def archive(spark: SparkSession, args: Namespace) -> CommandResult:
    """Copy old raw records to a compacted archive and the rest to the hot tier."""
    is_json = args.raw_format == "json"
    raw_df = (
        raw_folder.read_records(spark, args.raw)
        if is_json
        else read_input(spark, args.raw, "raw_awards")
    )
    return archiving.archive_raw(
        raw_df, args.archive, args.hot, args.as_of, args.age_days
    ).inventory()


@command("--raw", "--lake", "--database", *RULE_OPTIONS, "--run-id")
def scheduled_run(spark: SparkSession, args: Namespace) -> CommandResult:
    """Catalog the raw folder, score it, and record the run's metrics and status."""
    return _collect_metrics(
        Lake(spark, args.lake, args.database, args.raw).crawl_and_score(
            args.run_id, _build_rules(args)
        )
    )


@command(
    "--raw", "--lake", "--database", "--as-of", "--age-days", *RULE_OPTIONS, "--run-id"
)
def tiered_run(spark: SparkSession, args: Namespace) -> CommandResult:
    """Move old files from the raw folder to the lake's archive, then run the scheduled job over both tiers."""
    lake = Lake(spark, args.lake, args.database, args.raw)
    return _collect_metrics(
        lake.archive_and_score(
            args.run_id, args.as_of, args.age_days, _build_rules(args)
        )
    )


@command("--pages", "--lake", "--database", "--source", *RULE_OPTIONS, "--run-id")
def full_run(spark: SparkSession, args: Namespace) -> CommandResult:
    """Run the pipeline end to end, from saved feed pages to the warehouse."""
    lake = Lake(spark, args.lake, args.database)
    pages = read_input(spark, args.pages, "feed_pages")
    return _collect_metrics(
        lake.feed_to_warehouse(pages, args.run_id, _build_rules(args), args.source)
    )


@command(*STREAM_OPTIONS, *ALARM_OPTIONS)
def watch_errors(spark: SparkSession, args: Namespace) -> CommandResult:
    """Trigger an alarm when a validator function reports too many errors in a five-minute window."""
    job = ErrorAlarm(spark, args.state, _build_alarm(args))
    return _run_streaming_job(
        job,
        args,
        stream_input(spark, args.stream, "metric_points", args.bytes_per_step),
    )


@command(*DELIVERY_OPTIONS, *ALARM_OPTIONS)
def watch_rejects(spark: SparkSession, args: Namespace) -> CommandResult:
    """Trigger an alarm when too many messages are rejected in a five-minute window."""
    return _run_streaming_job(RejectAlarm(spark, args.state, _build_alarm(args)), args)


@command(*DELIVERY_OPTIONS, *RAW_OPTIONS, *RULE_OPTIONS)
def watch_anomalies(spark: SparkSession, args: Namespace) -> CommandResult:
    """Score incoming awards against the history in the raw layer and alert on those flagged."""
    history = History.of(clean_awards(_raw_records(spark, args)))
    return _run_streaming_job(
        AnomalyAlerts(spark, args.state, history, _build_rules(args)), args
    )


@command(*DELIVERY_OPTIONS, "--min-agencies")
def watch_concentration(spark: SparkSession, args: Namespace) -> CommandResult:
    """Alert when a vendor wins awards from several agencies within a calendar week."""
    return _run_streaming_job(
        ConcentrationWatch(spark, args.state, _build_rules(args)), args
    )


@command(*STREAM_OPTIONS, "--window-days")
def track_baselines(spark: SparkSession, args: Namespace) -> CommandResult:
    """Update each agency's rolling mean from a stream of landed records, such as the output of ingest --arrivals."""
    job = AgencyBaseline(spark, args.state, _build_rules(args))
    return _run_streaming_job(
        job, args, stream_input(spark, args.stream, "raw_awards", args.bytes_per_step)
    )


@command(*DELIVERY_OPTIONS)
def track_contracts(spark: SparkSession, args: Namespace) -> CommandResult:
    """Track each contract's current state from the award stream."""
    return _run_streaming_job(ContractState(spark, args.state), args)


@command(*DELIVERY_OPTIONS)
def track_positions(spark: SparkSession, args: Namespace) -> CommandResult:
    """Track the consumer's position in each shard."""
    return _run_streaming_job(ShardPositions(spark, args.state), args)


@command(*DELIVERY_OPTIONS)
def drop_redeliveries(spark: SparkSession, args: Namespace) -> CommandResult:
    """Deduplicate redelivered messages within each processing day."""
    return _run_streaming_job(RedeliveryFilter(spark, args.state), args)


@command(*DELIVERY_OPTIONS)
def log_verdicts(spark: SparkSession, args: Namespace) -> CommandResult:
    """Validate the award stream without landing it, and log each message's validation result."""
    return _run_streaming_job(ValidationLog(spark, args.state), args)


@command(*DELIVERY_OPTIONS)
def copy_stream(spark: SparkSession, args: Namespace) -> CommandResult:
    """Archive every delivered message to a table so it remains available beyond the stream's retention period."""
    return _run_streaming_job(ReplayCopy(spark, args.state), args)


@command("report", "--processed", "--flag-score", "--min-agencies", "--output")
def report(spark: SparkSession, args: Namespace) -> CommandResult:
    """Run a report on the processed layer."""
    report_fn = REPORTS[args.report]
    kwargs = (
        {"rules": _build_rules(args)}
        if "rules" in inspect.signature(report_fn).parameters
        else {}
    )
    return report_fn(scoring_job.read_scored(spark, args.processed), **kwargs)


@command(
    "statement", "--lake", "--database", "--flag-score", "--min-agencies", "--output"
)
def sql(spark: SparkSession, args: Namespace) -> CommandResult:
    """Run SQL on contracts, anomalies, contract_awards, anomaly_summary, vendor_concentration and run_metrics."""
    return Lake(spark, args.lake, args.database).sql(args.statement, _build_rules(args))


@command("query", "--tables", "--output")
def query(spark: SparkSession, args: Namespace) -> CommandResult:
    """Run a predefined query on a folder of input tables."""
    return get_all_queries()[args.query](spark, args.tables)


@command("dataset")
def superseded(spark: SparkSession, args: Namespace) -> CommandResult:
    """List the folders that contain a dataset's superseded data."""
    return list_superseded_folders(spark, args.dataset)


def _build_rules(args: Namespace) -> Rules:
    return Rules(
        **{
            field.name: getattr(args, field.name)
            for field in fields(Rules)
            if field.name in args
        }
    )


def _build_alarm(args: Namespace) -> Alarm:
    return Alarm(threshold=args.max_errors, allowed_lateness=args.allowed_lateness)


def _build_subscription(args: Namespace) -> Subscription:
    batch_limits = (args.batch_size, args.bytes_per_step, args.messages_per_step)
    return Subscription(args.stream, args.starting_position, *batch_limits)


def _refresh_tables(spark: SparkSession, args: Namespace) -> None:
    if args.refresh_catalog:
        layers = (
            scoring_job.open_layer(spark, folder)
            for folder in (args.processed, args.curated)
        )
        Crawler(spark, args.refresh_catalog).crawl_layers(
            scoring_job.layer_tables(*layers), args.database
        )


def _raw_records(spark: SparkSession, args: Namespace) -> DataFrame:
    start, end = args.landed_from, args.landed_before
    if args.raw_format == "json":
        return raw_folder.stage_records(
            spark, args.raw, raw_folder.days_between(start, end)
        ).filter("NOT is_corrupt")
    raw_df = read_input(spark, args.raw, "raw_awards")
    raw_df = raw_df.filter(F.col("landed_on") >= start) if start else raw_df
    return raw_df.filter(F.col("landed_on") < end) if end else raw_df


def _run_streaming_job(
    job: StreamJob, args: Namespace, stream: DataFrame | None = None
) -> DataFrame:
    if stream is None:
        stream = _build_subscription(args).open(job.spark, job.folder)
    job.start(stream, args.every).awaitTermination()
    return job.result()


def _collect_metrics(run_report: DataFrame) -> dict[str, int]:
    return {row.metric_name: row.metric_value for row in run_report.collect()}


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="tenderlens", description="Find unusual public contract awards."
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, as NAME=VALUE",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for handler, arguments in COMMANDS.items():
        name, help_text = handler.__name__.replace("_", "-"), handler.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=handler)
        if handler is query:
            subparser.formatter_class = argparse.RawDescriptionHelpFormatter
            subparser.epilog = "\n".join(
                f"{name}\n    {func.__doc__}"
                for name, func in get_all_queries().items()
            )
        for argument in arguments:
            kwargs = dict(ARGUMENTS[argument])
            if kwargs.get("default"):
                kwargs["help"] += " (default: %(default)s)"
            elif argument.startswith("--"):
                kwargs["required"] = "default" not in kwargs
            subparser.add_argument(argument, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log = logging.getLogger("tenderlens")
    log.setLevel(logging.INFO)
    if "run_id" in args and not args.run_id:
        args.run_id = uuid.uuid4().hex[:12]
        log.info("To resume this run after a stop, pass --run-id %s", args.run_id)

    result = args.run(
        build_session(f"tenderlens {args.command}", dict(args.conf)), args
    )
    if not isinstance(result, DataFrame):
        print(json.dumps(result))
    elif args.output:
        result.write.parquet(args.output)
    else:
        result.show(50, truncate=60)
