"""Message validation queries: decoding, individual checks, routing and metadata enrichment."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.functions.money import read_number
from tenderlens.operators import validation
from tenderlens.plans.routing import route_messages
from tenderlens.queries.inputs import cast_ntz_to_timestamp
from tenderlens.schemas import AWARD_FIELDS, RAW_FIELDS
from tenderlens.sources.scratch import scratch_folder
from tenderlens.sources.tables import read_table

_POSITION_COLUMNS = ("batch_id", "record_index")
_RESULT_COLUMNS = ("is_valid", "error_code", "error_field")


def _read_messages(
    spark: SparkSession, tables_dir: str, keep_empty: bool = False
) -> DataFrame:
    return validation.explode_batches(
        read_table(spark, tables_dir, "stream_batches"), keep_empty
    )


def _run_single_check(spark: SparkSession, tables_dir: str, check: Column) -> DataFrame:
    decoded_df = validation.decode(_read_messages(spark, tables_dir)).filter(
        "is_decodable"
    )
    return validation.with_validation_result(decoded_df, check).select(
        *_POSITION_COLUMNS, *_RESULT_COLUMNS
    )


def decode_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every delivered message with its shard, sequence number and decoded fields."""
    return (
        validation.decode(_read_messages(spark, tables_dir))
        .select(
            *_POSITION_COLUMNS,
            "shard",
            "sequence_number",
            "is_decodable",
            *AWARD_FIELDS
        )
        .withColumn("award_amount", read_number(F.col("award_amount")))
    )


def check_required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check that each decodable message has all six required fields populated."""
    return _run_single_check(spark, tables_dir, validation.required_field_error())


def check_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check that each decodable message has a positive amount, regardless of other errors."""
    return _run_single_check(spark, tables_dir, validation.amount_error())


def check_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check that each decodable message has a valid date, regardless of other errors."""
    return _run_single_check(spark, tables_dir, validation.date_error())


def validate_and_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route every delivered message to the accepted or rejected output and return the validation results."""
    routed = route_messages(
        read_table(spark, tables_dir, "stream_batches"), scratch_folder(spark, "routed")
    )
    return routed.accepted.union(routed.rejected).select(
        *_POSITION_COLUMNS, *_RESULT_COLUMNS, "message"
    )


def tag_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every valid message as a raw record with processing metadata, including redeliveries."""
    valid_df = validation.get_valid_messages(
        read_table(spark, tables_dir, "stream_batches")
    )
    enriched_df = validation.add_processing_metadata(valid_df).select(
        *_POSITION_COLUMNS, *RAW_FIELDS
    )
    return enriched_df.withColumn("award_amount", read_number(F.col("award_amount")))


def batch_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count successes and errors per delivered batch."""
    return cast_ntz_to_timestamp(
        validation.count_batch_outcomes(
            validation.validate(_read_messages(spark, tables_dir, keep_empty=True))
        )
    )


def reject_reason_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count rejected messages by day and reason."""
    return validation.count_daily_reject_reasons(
        validation.validate(_read_messages(spark, tables_dir))
    )


def shard_key_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Break down each shard's load by agency partition key to reveal skew."""
    return validation.compute_shard_key_load(
        read_table(spark, tables_dir, "stream_batches")
    )
