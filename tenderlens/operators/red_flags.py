"""Detect multi-contract patterns that the three anomaly rules miss because each award looks normal on its own.

Both checks expect one row per contract, so that a resent record is not counted as a second contract.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.times import week_start
from tenderlens.operators.baselines import totals_by

_PARTY_COLUMNS = ("agency_name", "vendor_name")
_IS_ATTRIBUTABLE = (
    "agency_name IS NOT NULL AND vendor_name IS NOT NULL AND award_date IS NOT NULL"
)


def find_split_awards(contracts: DataFrame, threshold: int = 250_000) -> DataFrame:
    """Find weeks in which an agency awarded one vendor contracts each below ``threshold`` that reach it in total.

    This suggests a purchase was split to avoid the stricter procedure above the threshold.
    """
    below_threshold = contracts.filter(_IS_ATTRIBUTABLE).filter(
        F.col("exact_amount") < threshold
    )
    return (
        totals_by(
            below_threshold,
            *_PARTY_COLUMNS,
            week_start("award_date").alias("week_start"),
        )
        .filter(F.col("total") >= threshold)
        .selectExpr(
            *_PARTY_COLUMNS,
            "week_start",
            "award_count AS contract_count",
            "double(total) AS total_amount",
        )
    )


def find_repeated_amounts(contracts: DataFrame) -> DataFrame:
    """Find amounts that an agency awarded one vendor under several contract IDs, which may be duplicate bookings."""
    return (
        contracts.filter(_IS_ATTRIBUTABLE)
        .groupBy(*_PARTY_COLUMNS, F.col("exact_amount").alias("award_amount"))
        .agg(
            F.count("*").alias("contract_count"),
            F.min("award_date").alias("first_award_date"),
            F.max("award_date").alias("last_award_date"),
        )
        .filter("contract_count > 1")
    )
