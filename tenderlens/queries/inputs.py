"""Input loaders, reporting dates and helpers shared by the built-in queries."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.functions.money import read_number
from tenderlens.functions.times import from_utc_ntz
from tenderlens.operators.cleaning import clean_awards
from tenderlens.operators.scoring import score
from tenderlens.schemas import RAW_FIELDS, RAW_PARTITION_COLUMNS
from tenderlens.sources.tables import read_table

AS_OF = date(2026, 6, 30)
LAST_FULL_QUARTER = (date(2026, 1, 1), date(2026, 3, 31))
TRAINING_CUTOFF_DATE = date(2026, 4, 1)
LATEST_LOAD_START_DATE = date(2026, 6, 1)
PUBLISHED_FIRST = (date(2026, 5, 1), date(2026, 5, 15))


def load_cleaned_awards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the raw layer, cast its columns and clean it."""
    return clean_awards(read_table(spark, tables_dir, "raw_awards"))


def load_scored_awards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the cleaned awards and score them with the default rules."""
    return score(load_cleaned_awards(spark, tables_dir))


def split_raw_loads(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split the raw layer into records from earlier loads and records from the latest load."""
    raw_df = read_table(spark, tables_dir, "raw_awards")
    is_earlier_load = F.col("landed_on") < LATEST_LOAD_START_DATE
    return raw_df.filter(is_earlier_load), raw_df.filter(~is_earlier_load)


def unique_database_name() -> str:
    """Generate a unique database name for a query run."""
    return f"awards_{uuid.uuid4().hex[:12]}"


def cast_ntz_to_timestamp(df: DataFrame) -> DataFrame:
    """Cast every ``timestamp_ntz`` column to ``timestamp``, interpreting its values as UTC."""
    return df.withColumns(
        {
            name: from_utc_ntz(F.col(name))
            for name, dtype in df.dtypes
            if dtype == "timestamp_ntz"
        }
    )


def select_landed_columns(records_df: DataFrame) -> DataFrame:
    """Select the partition columns, sequence number and raw fields, parsing the amount as a number."""
    landed_df = records_df.select(
        *RAW_PARTITION_COLUMNS, "sequence_number", *RAW_FIELDS
    )
    return landed_df.withColumn("award_amount", read_number(F.col("award_amount")))
