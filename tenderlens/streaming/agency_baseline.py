"""Incrementally maintains the spike rule's baseline table as raw records land."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.functions.money import MONEY_TOTAL
from tenderlens.operators.baselines import totals_by, with_trailing_window
from tenderlens.operators.cleaning import clean_awards
from tenderlens.operators.relational import null_safe_join
from tenderlens.rules import DEFAULT_RULES, Rules
from tenderlens.sources.datasets import KeyedDataset, last_write_wins
from tenderlens.streaming.job import StreamJob

_DAILY_COUNT_SCHEMA = "agency_name string, award_date date, award_count bigint"


class AgencyBaseline(StreamJob):
    """Maintains running totals per agency and day, so state grows with the number of days rather than awards.

    A late-arriving award affects its own day and every later day whose trailing window includes it.
    Each micro-batch recomputes that date range.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES):
        super().__init__(spark, folder)
        self.window_days = rules.window_days
        merge_fn = last_write_wins("agency_name", "award_date")
        self.days = KeyedDataset(
            spark,
            f"{folder}/days",
            f"{_DAILY_COUNT_SCHEMA}, total {MONEY_TOTAL}",
            merge_fn,
        )
        self.baseline = KeyedDataset(
            spark,
            f"{folder}/baseline",
            f"{_DAILY_COUNT_SCHEMA}, day_spend {MONEY_TOTAL}, agency_90day_avg double",
            merge_fn,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return totals_by(
            clean_awards(stream_df).filter("award_date IS NOT NULL"),
            "agency_name",
            "award_date",
        )

    def process(self, batch_df: DataFrame, label: str) -> None:
        # Don't skip replayed batches: the upsert is idempotent, and Spark commits state only if the batch is executed.
        changed_df = self.days.read_commit(self.days.upsert(batch_df))
        affected_ranges_df = changed_df.groupBy("agency_name").agg(
            F.min("award_date").alias("first_affected"),
            F.date_add(F.max("award_date"), self.window_days).alias("last_affected"),
        )
        window_input_df = null_safe_join(
            self.days.read(), affected_ranges_df, ["agency_name"], "inner"
        ).filter(
            f"award_date BETWEEN date_sub(first_affected, {self.window_days}) AND last_affected"
        )
        recomputed_df = with_trailing_window(window_input_df, self.window_days).filter(
            "award_date >= first_affected"
        )
        self.baseline.upsert(recomputed_df.withColumnRenamed("total", "day_spend"))

    def result(self) -> DataFrame:
        """Return the award count, spend and rolling average for each agency and award date."""
        return self.baseline.read()
