"""Track the consumer's position in each shard."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.operators.validation import (
    HAS_MESSAGE_KEY,
    MESSAGE_KEY,
    explode_batches,
)
from tenderlens.sources.datasets import Dataset
from tenderlens.sources.scratch import cached
from tenderlens.streaming.job import StreamJob
from tenderlens.streaming.ledger import Ledger

POSITION_SCHEMA = (
    "shard string, delivery_count bigint, message_count bigint, last_sequence_number string, "
    "last_received_at timestamp_ntz, replayable_count bigint"
)
# One entry per message and micro-batch. ``known_since`` is its earliest delivery time in prior micro-batches, if any.
_LEDGER_ENTRY_SCHEMA = "deliveries bigint, first_received timestamp_ntz, last_received timestamp_ntz, known_since timestamp_ntz"


class ShardPositions(StreamJob):
    """Tracks each shard's delivery count, distinct message count and highest sequence number.

    Also counts the messages first received within the stream's ``retention`` period, which can still be replayed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        retention: timedelta = timedelta(hours=24),
    ):
        super().__init__(spark, folder)
        self.retention = retention
        self.ledger = Ledger(spark, f"{folder}/ledger", _LEDGER_ENTRY_SCHEMA)
        self.positions = Dataset(spark, f"{folder}/positions", POSITION_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            explode_batches(stream_df)
            .filter(HAS_MESSAGE_KEY)
            .select(*MESSAGE_KEY, "received_at")
        )

    def process(self, batch_df: DataFrame, commit_label: str) -> None:
        with cached(batch_df):
            entries_df = self.ledger.read_commit(
                self.ledger.record(self._entries(batch_df), commit_label)
            )
        totals_df = self._advanced_by(entries_df)
        self.positions.replace(
            totals_df.join(self._replayable(totals_df), "shard", "left").fillna(0),
            commit_label,
        )

    def result(self) -> DataFrame:
        """Return the position of each shard as of the latest micro-batch."""
        return self.positions.read()

    def _entries(self, batch_df: DataFrame) -> DataFrame:
        seen_df = (
            self.ledger.entries_for(batch_df)
            .groupBy(*MESSAGE_KEY)
            .agg(F.min("first_received").alias("known_since"))
        )
        return (
            batch_df.groupBy(*MESSAGE_KEY)
            .agg(
                F.count("*").alias("deliveries"),
                F.min("received_at").alias("first_received"),
                F.max("received_at").alias("last_received"),
            )
            .join(seen_df, MESSAGE_KEY, "left")
            .withColumn("first_received", F.least("first_received", "known_since"))
        )

    def _advanced_by(self, entries_df: DataFrame) -> DataFrame:
        """Return the stored positions merged with one micro-batch's ledger entries."""
        increments_df = entries_df.selectExpr(
            "shard",
            "deliveries AS delivery_count",
            "bigint(known_since IS NULL) AS message_count",
            "sequence_number AS last_sequence_number",
            "last_received AS last_received_at",
        )
        max_sequence_sql = "max(struct(length(last_sequence_number), last_sequence_number)).last_sequence_number"
        return (
            self.positions.read()
            .drop("replayable_count")
            .unionByName(increments_df)
            .groupBy("shard")
            .agg(
                F.sum("delivery_count").alias("delivery_count"),
                F.sum("message_count").alias("message_count"),
                F.expr(max_sequence_sql).alias("last_sequence_number"),
                F.max("last_received_at").alias("last_received_at"),
            )
        )

    def _replayable(self, totals_df: DataFrame) -> DataFrame:
        """Count each shard's messages first received within the retention period, reading only recent entries.

        An entry adds 1 if its updated first delivery time is after the cutoff and subtracts 1 if the previous
        one was, so the sum is correct even when a message's earliest delivery is processed last.
        """
        retention_seconds = int(self.retention.total_seconds())
        cutoffs_df = totals_df.selectExpr(
            "shard",
            f"last_received_at - INTERVAL {retention_seconds} SECONDS AS cutoff",
        )
        # Collect the timestamp as a string, since a Python datetime would be interpreted in the local time zone.
        (min_cutoff_str,) = cutoffs_df.selectExpr("string(min(cutoff))").first()
        min_cutoff = F.lit(min_cutoff_str).cast("timestamp_ntz")
        return (
            self.ledger.read()
            .filter(
                (F.col("first_received") > min_cutoff)
                | (F.col("known_since") > min_cutoff)
            )
            .join(cutoffs_df, "shard")
            .groupBy("shard")
            .agg(
                F.expr(
                    "count_if(first_received > cutoff) - count_if(known_since > cutoff) AS replayable_count"
                )
            )
        )
