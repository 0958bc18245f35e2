"""Read the award stream from files or a Kafka topic as batches of delivered messages."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.functions.times import to_utc_ntz
from tenderlens.schemas import MESSAGE_SCHEMA
from tenderlens.sources import files
from tenderlens.sources.tables import (
    MAX_BYTES_PER_TRIGGER,
    stream_input,
    stream_parquet,
)

KAFKA_SCHEME = "kafka://"
PUBLISHED_SCHEME = "published:"
MAX_MESSAGES_PER_TRIGGER = 10_000_000

# Identifies a file by a hash of its path, ignoring the URI scheme.
_FILE_ID_SQL = "xxhash64(regexp_replace(_metadata.file_path, '^[^/]*/+', ''))"


@dataclass(frozen=True)
class Subscription:
    """A consumer's streaming source configuration.

    ``address`` is a path to Parquet batches, ``published:FOLDER`` for the producer's messages, or
    ``kafka://host:port/topic``, which requires Spark's Kafka connector on the classpath.

    ``starting_position`` is ``earliest``, ``latest``, or an ISO delivery timestamp. ``latest`` skips only the
    messages present at first startup; anything published later is read regardless of its timestamp.

    Published messages are batched per shard, up to ``batch_size`` each; stored batches keep their original
    grouping. Each trigger reads up to ``bytes_per_step`` from files or ``messages_per_step`` from Kafka.
    """

    address: str
    starting_position: str = "earliest"
    batch_size: int = 100
    bytes_per_step: int = MAX_BYTES_PER_TRIGGER
    messages_per_step: int = MAX_MESSAGES_PER_TRIGGER

    def __post_init__(self) -> None:
        if min(self.batch_size, self.bytes_per_step, self.messages_per_step) < 1:
            raise ValueError("Batches and steps need a size of at least 1")

    def open(self, spark: SparkSession, state_folder: str) -> DataFrame:
        """Return a streaming DataFrame of deliveries. The first call saves the starting position in ``state_folder``."""
        from_latest = self.starting_position == "latest"
        start_time = (
            None
            if from_latest or self.starting_position == "earliest"
            else _parse_utc_timestamp(self.starting_position)
        )
        if self.address.startswith(KAFKA_SCHEME):
            options = build_kafka_options(
                self.address,
                start_time or self.starting_position,
                self.messages_per_step,
            )
            return from_kafka(
                spark.readStream.format("kafka").options(**options).load()
            )

        path = self.address.removeprefix(PUBLISHED_SCHEME)
        skipped_ids = (
            _load_or_init_state(
                spark,
                f"{state_folder}/skipped_files.json",
                lambda: _list_file_ids(spark, path),
            )
            if from_latest
            else []
        )
        # Filtering only on the path lets Spark prune the skipped files without opening them.
        file_filter = (
            f"{_FILE_ID_SQL} NOT IN ({', '.join(f'{file_id}L' for file_id in skipped_ids)})"
            if skipped_ids
            else "true"
        )
        if self.address.startswith(PUBLISHED_SCHEME):
            files.make_folder(spark, path)
            messages_df = stream_parquet(
                spark, path, MESSAGE_SCHEMA, self.bytes_per_step, recursive=True
            )
            batches_df = _batch_published_messages(
                messages_df.filter(file_filter), self.batch_size
            )
        else:
            batches_df = stream_input(
                spark, path, "stream_batches", self.bytes_per_step, file_filter
            )
        return (
            batches_df.filter(
                f"received_at >= TIMESTAMP_NTZ '{start_time.replace(tzinfo=None)}'"
            )
            if start_time
            else batches_df
        )


def build_kafka_options(
    address: str,
    start: datetime | str,
    max_offsets_per_trigger: int = MAX_MESSAGES_PER_TRIGGER,
) -> dict[str, str]:
    """Build reader options for a ``kafka://`` address. Spark checkpoints the offsets that ``start`` resolves to."""
    servers, _, topic = address.removeprefix(KAFKA_SCHEME).partition("/")
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "maxOffsetsPerTrigger": str(max_offsets_per_trigger),
    }
    if isinstance(start, str):
        return options | {"startingOffsets": start}
    start_millis = str(int(start.timestamp() * 1000))
    return options | {
        "startingTimestamp": start_millis,
        "startingOffsetsByTimestampStrategy": "latest",
    }


def from_kafka(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to deliveries, mapping partition to shard and offset to sequence number."""
    messages_df = records_df.withColumns(
        {
            "shard": F.expr("concat('partition-', partition)"),
            "sequence_number": F.expr("lpad(offset, 20, '0')"),
        }
    )
    return to_delivery_batches(
        messages_df,
        batch_id=F.xxhash64("partition", "offset"),
        received_at=to_utc_ntz(F.col("timestamp")),
    )


def to_delivery_batches(
    messages_df: DataFrame, batch_id: Column, received_at: Column
) -> DataFrame:
    """Wrap rows of ``shard``, ``sequence_number``, ``key`` and binary ``value`` as deliveries, one row per message."""
    payload_sql = (
        "struct(string(key) AS partition_key, sequence_number, base64(value) AS data)"
    )
    records_sql = f"array(struct(concat(shard, ':', sequence_number) AS event_id, {payload_sql} AS kinesis)) AS records"
    return messages_df.select(
        batch_id.alias("batch_id"),
        received_at.alias("received_at"),
        F.expr(records_sql),
    )


def _batch_published_messages(messages_df: DataFrame, batch_size: int) -> DataFrame:
    """Convert published messages to deliveries, using the fetch time as the delivery time.

    A batch is one shard's messages from one chunk of a page. This avoids a shuffle and is stable across restarts.
    """
    run_and_shard = F.regexp_extract(
        "_metadata.file_path", "([^/]*/shard=[^/]+)/[^/]+$", 1
    )
    batch_id = F.xxhash64(
        run_and_shard, "fetch_id", F.expr(f"result_index div {batch_size}")
    )
    batched_df = messages_df.withColumns(
        {"shard": F.substring_index(run_and_shard, "/shard=", -1), "batch": batch_id}
    )
    return to_delivery_batches(
        batched_df, batch_id=F.col("batch"), received_at=F.col("fetched_at")
    )


def _parse_utc_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def _list_file_ids(spark: SparkSession, path: str) -> list[int]:
    """Collect the ID of each file currently under ``path``. Spark's file source already keeps more state per file."""
    if not files.exists(spark, path):
        return []
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return [file_id for (file_id,) in files_df.selectExpr(_FILE_ID_SQL).collect()]


def _load_or_init_state(
    spark: SparkSession, state_path: str, initializer: Callable[[], list[int]]
) -> list[int]:
    if not files.exists(spark, state_path):
        files.create_text_atomically(spark, state_path, json.dumps(initializer()))
    return json.loads(files.read_text(spark, state_path))
