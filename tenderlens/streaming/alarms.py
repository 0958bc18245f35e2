"""Alarms over five-minute windows. Spark keeps the running sums; each micro-batch upserts the changed windows."""

from pyspark.sql import DataFrame, SparkSession

from tenderlens.operators.monitoring import (
    DEFAULT_ALARM,
    Alarm,
    error_periods,
    reject_periods,
)
from tenderlens.sources.datasets import KeyedDataset, last_write_wins
from tenderlens.streaming.job import StreamJob


class _PeriodAlarm(StreamJob):
    output_mode = "update"
    key: tuple[str, ...]
    row: str

    def __init__(self, spark: SparkSession, folder: str, alarm: Alarm = DEFAULT_ALARM):
        super().__init__(spark, folder)
        self.alarm = alarm
        self.periods = KeyedDataset(
            spark, f"{folder}/periods", self.row, last_write_wins(*self.key)
        )

    def process(self, batch_df: DataFrame, label: str) -> None:
        # Don't skip replayed batches: the upsert is idempotent, and Spark commits state only if the batch is executed.
        self.periods.upsert(batch_df)

    def result(self) -> DataFrame:
        """Return the current state of every window with data, including the one still open."""
        return self.periods.read()


class ErrorAlarm(_PeriodAlarm):
    """Monitors each validator function's ``Errors`` metric."""

    key = ("function_name", "window_start")
    row = "function_name string, window_start timestamp, window_end timestamp, errors bigint, breached boolean"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return error_periods(stream_df, self.alarm)


class RejectAlarm(_PeriodAlarm):
    """Monitors rejected messages in the award stream.

    Invalid messages don't make a validator function fail, so they don't appear in its metrics.
    """

    key = ("window_start",)
    row = "window_start timestamp, window_end timestamp, message_count bigint, errors bigint, breached boolean"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return reject_periods(stream_df, self.alarm)
