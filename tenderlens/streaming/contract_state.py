"""Maintain the current state of each contract from the award stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.functions.money import read_number
from tenderlens.functions.times import read_date
from tenderlens.operators.contracts import CONTRACT_KEY
from tenderlens.operators.relational import first_per_key
from tenderlens.operators.validation import DELIVERY_ORDER, get_valid_messages
from tenderlens.sources.datasets import KeyedDataset
from tenderlens.streaming.job import StreamJob

CONTRACT_STATE_SCHEMA = (
    "contract_id string, agency_name string, sequence_number string, vendor_name string, award_amount double, "
    "award_date date, contract_type string, naics_code string, "
    "received_at timestamp_ntz, batch_id bigint, record_index int"
)


class ContractState(StreamJob):
    """Keeps the valid message with the highest sequence number per contract.

    Messages are ordered by sequence number rather than arrival time, so a redelivered old message
    never overwrites a newer one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.contracts = KeyedDataset(
            spark,
            f"{folder}/contracts",
            CONTRACT_STATE_SCHEMA,
            _get_latest_per_contract,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        typed_columns = {
            "award_amount": read_number(F.col("award_amount")),
            "award_date": read_date(F.col("award_date")),
        }
        return (
            get_valid_messages(stream_df)
            .withColumns(typed_columns)
            .select(*self.contracts.schema.names)
        )

    def process(self, batch_df: DataFrame, commit_label: str) -> None:
        self.contracts.upsert(_get_latest_per_contract(batch_df), commit_label)

    def result(self) -> DataFrame:
        """Return the current state, one row per contract."""
        return self.contracts.read().drop(*DELIVERY_ORDER)


def _get_latest_per_contract(messages: DataFrame) -> DataFrame:
    order_by = [
        F.length("sequence_number").desc(),
        *map(F.desc, ("sequence_number", *DELIVERY_ORDER)),
    ]
    return first_per_key(messages, CONTRACT_KEY, order_by)
