"""Queries that run each streaming job until it has processed all available input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.operators.feed import decode_sequence_number
from tenderlens.operators.history import History
from tenderlens.plans.publishing import publish
from tenderlens.plans.replay import replay_quarantine
from tenderlens.queries.inputs import (
    PUBLISHED_FIRST,
    load_cleaned_awards,
    select_landed_columns,
    cast_ntz_to_timestamp,
)
from tenderlens.sources.deliveries import PUBLISHED_SCHEME, Subscription
from tenderlens.sources.scratch import scratch_folder
from tenderlens.sources.tables import read_table, stream_table, table_path
from tenderlens.streaming.agency_baseline import AgencyBaseline
from tenderlens.streaming.alarms import ErrorAlarm, RejectAlarm
from tenderlens.streaming.anomaly_alerts import AnomalyAlerts
from tenderlens.streaming.concentration import ConcentrationWatch
from tenderlens.streaming.contract_state import ContractState
from tenderlens.streaming.ingest import run_ingest
from tenderlens.streaming.job import StreamJob
from tenderlens.streaming.positions import ShardPositions
from tenderlens.streaming.redeliveries import RedeliveryFilter
from tenderlens.streaming.replay_copy import ReplayCopy
from tenderlens.streaming.verdicts import ValidationLog


def _run_until_caught_up(
    job: StreamJob, tables_dir: str, table: str = "stream_batches"
) -> DataFrame:
    return cast_ntz_to_timestamp(
        job.catch_up(stream_table(job.spark, tables_dir, table)).result()
    )


def stream_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every delivered message to a table so it can be replayed after the stream's retention period."""
    return _run_until_caught_up(
        ReplayCopy(spark, scratch_folder(spark, "deliveries")), tables_dir
    )


def stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate and ingest the award stream, and return the raw layer."""
    root = scratch_folder(spark, "ingest")
    validator = run_ingest(
        spark,
        table_path(tables_dir, "stream_batches"),
        f"{root}/validator",
        f"{root}/raw",
    )
    return select_landed_columns(validator.result())


def stream_latest_trigger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribe to a running stream at its latest offset and return validation results for subsequent messages."""
    root = scratch_folder(spark, "trigger")
    pages_df = read_table(spark, tables_dir, "feed_pages")
    subscription = Subscription(
        f"{PUBLISHED_SCHEME}{root}/messages", "latest", batch_size=100
    )
    fetch_date, (start_date, end_date) = F.expr("date(fetched_at)"), PUBLISHED_FIRST
    for date_filter in (
        fetch_date.between(start_date, end_date),
        fetch_date < start_date,
        fetch_date > end_date,
    ):
        publish(pages_df.filter(date_filter), f"{root}/messages")
        consumer = ValidationLog(spark, f"{root}/consumer").follow(subscription)
    output_columns = (
        "partition_key",
        "contract_id",
        "ingestion_timestamp",
        "is_valid",
        "shard",
        "batch_id",
    )
    return consumer.result().select(*decode_sequence_number(), *output_columns)


def quarantine_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the award stream, replay quarantined messages with fallback dates, and return the outcome of each."""
    root = scratch_folder(spark, "replay")
    validator = run_ingest(
        spark,
        table_path(tables_dir, "stream_batches"),
        f"{root}/validator",
        f"{root}/raw",
    )
    return replay_quarantine(spark, validator.rejects.root, validator.raw)


def stream_error_alarm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count errors per validator function and five-minute window; counts above 5 breach the alarm threshold."""
    return _run_until_caught_up(
        ErrorAlarm(spark, scratch_folder(spark, "error-alarm")),
        tables_dir,
        "metric_points",
    )


def stream_reject_alarm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count rejected messages per five-minute window; counts above 5 breach the alarm threshold."""
    return _run_until_caught_up(
        RejectAlarm(spark, scratch_folder(spark, "reject-alarm")), tables_dir
    )


def stream_redelivery_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate redelivered messages within each processing day."""
    return _run_until_caught_up(
        RedeliveryFilter(spark, scratch_folder(spark, "redeliveries")), tables_dir
    )


def stream_shard_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the consumer's offset in each shard and how much can still be replayed."""
    return _run_until_caught_up(
        ShardPositions(spark, scratch_folder(spark, "positions")), tables_dir
    )


def stream_vendor_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report which vendors reached the threshold of three agencies in a calendar week, and when."""
    return _run_until_caught_up(
        ConcentrationWatch(spark, scratch_folder(spark, "concentration")), tables_dir
    )


def stream_agency_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain each agency's 90-day baseline from the stream of landed records."""
    return _run_until_caught_up(
        AgencyBaseline(spark, scratch_folder(spark, "baseline")),
        tables_dir,
        "raw_awards",
    )


def stream_anomaly_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return incoming awards that score 2 or more against the stored history."""
    history = History.of(load_cleaned_awards(spark, tables_dir))
    return _run_until_caught_up(
        AnomalyAlerts(spark, scratch_folder(spark, "alerts"), history), tables_dir
    )


def stream_contract_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert contracts from the stream and return the current state of each."""
    return _run_until_caught_up(
        ContractState(spark, scratch_folder(spark, "contracts")), tables_dir
    )
