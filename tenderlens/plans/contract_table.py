"""Maintain a table with one current row per contract, deduplicating records that the producer resends."""

from pyspark.sql import DataFrame, SparkSession

from tenderlens.operators.cleaning import clean_awards
from tenderlens.operators.contracts import current_contracts, merge_contracts
from tenderlens.sources.datasets import KeyedDataset

CONTRACT_SCHEMA = (
    "contract_id string, agency_name string, object_key string, vendor_name string, award_amount double, "
    "award_date date, contract_type string, naics_code string, ingestion_timestamp timestamp, times_seen bigint, "
    "exact_amount decimal(18,2)"
)


def open_contract_table(spark: SparkSession, path: str) -> KeyedDataset:
    """Open the contract table at ``path``. Its rows can be scored like cleaned awards."""
    return KeyedDataset(spark, path, CONTRACT_SCHEMA, merge_contracts)


def upsert_contracts(raw_df: DataFrame, path: str, load_id: str) -> None:
    """Upsert a load of raw records into the contract table.

    Loads must not overlap but may arrive in any order: an older record never overwrites a newer one.
    Each ``load_id`` is merged exactly once, even if the load is repeated or restarted.
    """
    open_contract_table(raw_df.sparkSession, path).upsert(
        current_contracts(clean_awards(raw_df)), load_id
    )
