"""Real-time alerts: each incoming award is scored as if it were the only one added to the stored history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.operators.cleaning import IS_SCORABLE, cast_columns
from tenderlens.operators.history import History
from tenderlens.operators.relational import ascending_nulls_last, first_per_key
from tenderlens.operators.scoring import is_flagged
from tenderlens.operators.validation import (
    DELIVERY_ORDER,
    MESSAGE_KEY,
    get_valid_messages,
)
from tenderlens.rules import DEFAULT_RULES, Rules
from tenderlens.sources.datasets import KeyedDataset, last_write_wins
from tenderlens.sources.scratch import cached
from tenderlens.streaming.job import StreamJob
from tenderlens.streaming.ledger import Ledger

ALERT_SCHEMA = (
    "shard string, sequence_number string, received_at timestamp_ntz, contract_id string, agency_name string, "
    "vendor_name string, award_amount double, award_date date, "
    "flag_award_spike int, flag_vendor_concentration int, flag_modification_inflation int, anomaly_score int"
)
_AWARD_COLUMNS = (
    "contract_id",
    "agency_name",
    "vendor_name",
    "award_amount",
    "exact_amount",
    "award_date",
)


class AnomalyAlerts(StreamJob):
    """Maintains one alert per flagged message, based on its earliest valid delivery.

    Redeliveries are ignored. If an earlier delivery arrives out of order, it corrects
    the alert, or retracts it if its award is not flagged.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: History,
        rules: Rules = DEFAULT_RULES,
    ):
        super().__init__(spark, folder)
        self.history = history
        self.rules = rules
        self.judged = Ledger(
            spark,
            f"{folder}/judged",
            "received_at timestamp_ntz, batch_id bigint, record_index int",
        )
        self.alerts = KeyedDataset(
            spark, f"{folder}/alerts", ALERT_SCHEMA, last_write_wins(*MESSAGE_KEY)
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return cast_columns(get_valid_messages(stream_df)).select(
            *MESSAGE_KEY, *DELIVERY_ORDER, *_AWARD_COLUMNS
        )

    def process(self, batch_df: DataFrame, label: str) -> None:
        with cached(batch_df) as deliveries_df, cached(
            self._not_yet_judged(deliveries_df)
        ) as unprocessed_df:
            scored_df = self.history.score_each(unprocessed_df, self.rules).withColumn(
                "anomaly_score", F.expr(f"if({IS_SCORABLE}, anomaly_score, 0)")
            )
            # Upsert corrections whether or not an alert exists, to avoid reading the alerts table.
            self.alerts.upsert(
                scored_df.filter(is_flagged(self.rules) | F.col("is_correction")), label
            )
            # Update the ledger last, so that a replayed micro-batch sees its previous state.
            self.judged.record(unprocessed_df, label)

    def result(self) -> DataFrame:
        """Return the active alerts, excluding retracted ones."""
        return self.alerts.read().filter(is_flagged(self.rules))

    def _not_yet_judged(self, deliveries_df: DataFrame) -> DataFrame:
        """Return each message's earliest delivery in this batch, unless it or an earlier one was already scored."""
        delivery_order = F.struct(*DELIVERY_ORDER)
        processed_df = (
            self.judged.entries_for(deliveries_df)
            .groupBy(*MESSAGE_KEY)
            .agg(F.min(delivery_order).alias("judged"))
        )
        earliest_df = first_per_key(
            deliveries_df, MESSAGE_KEY, ascending_nulls_last(*DELIVERY_ORDER)
        ).join(processed_df, MESSAGE_KEY, "left")
        unprocessed_df = earliest_df.filter(
            F.isnull("judged") | (delivery_order < F.col("judged"))
        )
        return unprocessed_df.withColumn(
            "is_correction", F.col("judged").isNotNull()
        ).drop("judged")
