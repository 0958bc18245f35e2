"""Streaming implementation of the vendor concentration rule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.functions.times import read_date, week_start
from tenderlens.operators.relational import build_date_pruning_filter, top_n_per_key
from tenderlens.operators.validation import get_valid_messages
from tenderlens.rules import DEFAULT_RULES, Rules
from tenderlens.sources.datasets import KeyedDataset, last_write_wins
from tenderlens.streaming.job import StreamJob

OBSERVATION_SCHEMA = (
    "vendor_name string, week_start date, agency_name string, received_at timestamp_ntz"
)
ALERT_SCHEMA = "vendor_name string, week_start date, vendor_agency_count bigint, reached_at timestamp_ntz"

_VENDOR_WEEK_KEY = ["week_start", "vendor_name"]


class ConcentrationWatch(StreamJob):
    """Maintains one alert per vendor and calendar week whose distinct agency count reaches the rule's threshold.

    Awards can arrive years late, so no week is ever finalized. The observed agencies are therefore
    stored in a table sorted by week, and each micro-batch recomputes only the weeks it affects.
    """

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES):
        super().__init__(spark, folder)
        self.rules = rules
        self.sightings = KeyedDataset(
            spark,
            f"{folder}/sightings",
            OBSERVATION_SCHEMA,
            _get_earliest_observations,
            sort_by=_VENDOR_WEEK_KEY,
        )
        self.alerts = KeyedDataset(
            spark, f"{folder}/alerts", ALERT_SCHEMA, last_write_wins(*_VENDOR_WEEK_KEY)
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        awards_df = get_valid_messages(stream_df).withColumn(
            "award_date", read_date(F.col("award_date"))
        )
        return awards_df.select(
            "vendor_name",
            week_start("award_date").alias("week_start"),
            "agency_name",
            "received_at",
        )

    def process(self, batch_df: DataFrame, label: str) -> None:
        changed_df = self.sightings.read_commit(
            self.sightings.upsert(_get_earliest_observations(batch_df), label)
        )
        week_filter = build_date_pruning_filter(changed_df, "week_start")
        agencies_df = self.sightings.read(
            lambda df: df.filter(week_filter).join(changed_df, _VENDOR_WEEK_KEY, "semi")
        )
        min_agencies = self.rules.min_agencies
        threshold_reached_df = top_n_per_key(
            agencies_df, _VENDOR_WEEK_KEY, [F.asc("received_at")], min_agencies, "place"
        ).filter(f"place = {min_agencies}")
        counts_df = agencies_df.groupBy(*_VENDOR_WEEK_KEY).agg(
            F.count("*").alias("vendor_agency_count")
        )
        self.alerts.upsert(
            threshold_reached_df.withColumnRenamed("received_at", "reached_at").join(
                counts_df, _VENDOR_WEEK_KEY
            ),
            label,
        )

    def result(self) -> DataFrame:
        """Return the alerts, each with the week's current agency count and the time the threshold was reached."""
        return self.alerts.read()


def _get_earliest_observations(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy(*_VENDOR_WEEK_KEY, "agency_name").agg(
        F.min("received_at").alias("received_at")
    )
