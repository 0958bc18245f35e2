"""Queries over contracts and their resent versions."""

from pyspark.sql import DataFrame, SparkSession

from tenderlens.operators import contracts, red_flags
from tenderlens.operators.scoring import score
from tenderlens.plans.contract_table import open_contract_table, upsert_contracts
from tenderlens.queries.inputs import load_cleaned_awards, split_raw_loads
from tenderlens.schemas import SCORED_COLUMNS
from tenderlens.sources.scratch import materialize, scratch_folder
from tenderlens.sources.tables import read_table


def award_upsert_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the current contracts table from earlier records, upsert the latest load, and return the table."""
    folder = scratch_folder(spark, "contracts")
    for load_id, load in zip(("earlier", "latest"), split_raw_loads(spark, tables_dir)):
        upsert_contracts(load, folder, load_id)
    return open_contract_table(spark, folder).read().drop("exact_amount")


def score_latest_awards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score only the current version of each contract, so that resent records don't distort means or counts."""
    current = contracts.current_contracts(load_cleaned_awards(spark, tables_dir)).drop(
        "object_key", "times_seen"
    )
    return score(materialize(current)).select(*SCORED_COLUMNS)


def contract_amount_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each contract's amount history, flagging amounts above 1.5 times the initial amount."""
    return contracts.amount_history(load_cleaned_awards(spark, tables_dir))


def feed_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find contract awards in the bulk export that are missing from the feed or landed with a different amount."""
    return contracts.coverage_gaps(
        read_table(spark, tables_dir, "award_listings"),
        load_cleaned_awards(spark, tables_dir),
    )


def split_award_suspects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find weeks in which an agency's contracts with one vendor are each below 250,000 but total at least that."""
    return red_flags.find_split_awards(
        contracts.current_contracts(load_cleaned_awards(spark, tables_dir))
    )


def repeated_amount_suspects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find identical amounts that an agency awarded to the same vendor under multiple contract ids."""
    return red_flags.find_repeated_amounts(
        contracts.current_contracts(load_cleaned_awards(spark, tables_dir))
    )
