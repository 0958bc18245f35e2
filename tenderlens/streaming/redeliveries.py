"""Deduplicate stream messages within each processing day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.operators.relational import first_per_key, build_date_pruning_filter
from tenderlens.operators.validation import (
    HAS_MESSAGE_KEY,
    MESSAGE_KEY,
    explode_batches,
)
from tenderlens.sources.scratch import cached
from tenderlens.streaming.job import StreamJob
from tenderlens.streaming.ledger import Ledger

_DEDUP_KEY = ["processing_day", *MESSAGE_KEY]


class RedeliveryFilter(StreamJob):
    """Writes the first occurrence of each message per day. The output table also serves as the deduplication state."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.passed = Ledger(
            spark,
            f"{folder}/messages",
            "processing_day date, data string",
            "processing_day",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        messages_df = explode_batches(stream_df).filter(HAS_MESSAGE_KEY)
        return messages_df.selectExpr(
            "date(received_at) AS processing_day", *MESSAGE_KEY, "received_at", "data"
        )

    def process(self, batch_df: DataFrame, commit_label: str) -> None:
        with cached(batch_df):
            seen_df = self.passed.near(batch_df).filter(
                build_date_pruning_filter(batch_df, "processing_day")
            )
            self.passed.record(
                first_per_key(batch_df, _DEDUP_KEY, [F.asc("received_at")]).join(
                    seen_df, _DEDUP_KEY, "anti"
                ),
                commit_label,
            )

    def result(self) -> DataFrame:
        """Return all deduplicated messages written so far."""
        return self.passed.read().select(*_DEDUP_KEY, "data")
