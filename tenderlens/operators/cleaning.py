"""Clean raw, all-string records into the typed awards used downstream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.money import read_money
from tenderlens.functions.times import read_date, read_timestamp
from tenderlens.operators.relational import evaluate_once

CLEAN_COLUMNS = (
    "object_key",
    "contract_id",
    "agency_name",
    "vendor_name",
    "award_amount",
    "award_date",
    "contract_type",
    "naics_code",
    "ingestion_timestamp",
    "source",
)
IS_SCORABLE = "contract_id IS NOT NULL AND exact_amount > 0"


def cast_columns(raw_df: DataFrame) -> DataFrame:
    """Cast the amount, date and ingestion timestamp; unparseable values become null.

    The amount is returned twice: ``exact_amount`` is a decimal for calculations and ``award_amount`` is a
    double for display. All other columns pass through unchanged.
    """
    typed_df = evaluate_once(
        raw_df,
        exact_amount=read_money(F.col("award_amount")),
        _date=read_date(F.col("award_date")),
    )
    return typed_df.withColumns(
        {
            "award_amount": F.expr("double(exact_amount)"),
            "award_date": F.col("_date"),
            "ingestion_timestamp": read_timestamp(F.col("ingestion_timestamp")),
        }
    ).drop("_date")


def clean_awards(raw_df: DataFrame) -> DataFrame:
    """Return typed records with a contract id and a positive amount. Duplicates and null names or dates are kept."""
    return cast_columns(raw_df).filter(IS_SCORABLE)


def cleaning_verdicts(raw_df: DataFrame) -> DataFrame:
    """Return whether each record passes cleaning, with the drop reason if it does not."""
    drop_reason = """
        CASE WHEN contract_id IS NULL THEN 'no_contract_id'
            WHEN exact_amount IS NULL THEN 'amount_unreadable'
            WHEN exact_amount <= 0 THEN 'amount_not_positive' END"""
    return cast_columns(raw_df).selectExpr(
        "object_key",
        f"({IS_SCORABLE}) IS TRUE AS is_kept",
        f"{drop_reason} AS drop_reason",
    )


def cleaning_counts(raw_df: DataFrame) -> DataFrame:
    """Return a single row with the record counts before and after cleaning."""
    return cast_columns(raw_df).selectExpr(
        "count(*) AS rows_read", f"count_if({IS_SCORABLE}) AS rows_cleaned"
    )
