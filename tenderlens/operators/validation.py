"""Decode, validate and tag delivered messages. All operators work on both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.json_text import base64_text
from tenderlens.functions.money import is_number
from tenderlens.functions.times import format_iso_timestamp, read_date
from tenderlens.operators.relational import (
    evaluate_once,
    null_safe_join,
    with_json_object,
)
from tenderlens.schemas import AWARD_FIELDS, build_string_schema

# Required fields in validation order, error messages (to which the field name is appended),
# and the metadata values for valid messages.
REQUIRED_FIELDS = (
    "contract_id",
    "vendor_name",
    "award_amount",
    "agency_name",
    "award_date",
    "ingestion_timestamp",
)
ERROR_MESSAGES = {
    "undecodable": "Message is not base64 of a UTF-8 JSON object, or lacks its id or sequence number",
    "missing_field": "Missing required field: ",
    "empty_field": "Empty value for required field: ",
    "amount_not_numeric": "Not a decimal number: ",
    "amount_not_positive": "Not above zero: ",
    "bad_date": "Not a real year-month-day: ",
}
VALID_MESSAGE = "Valid"
PIPELINE_VERSION = "1.0"
VALIDATION_STATUS = "passed"

MESSAGE_KEY = ["shard", "sequence_number"]
HAS_MESSAGE_KEY = "shard IS NOT NULL AND sequence_number IS NOT NULL"
# Sort columns that order the deliveries of a message from earliest to latest.
DELIVERY_ORDER = ("received_at", "batch_id", "record_index")


def explode_batches(batches: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode batches into one row per delivered message, with its position in the batch and shard.

    With ``keep_empty``, an empty batch produces one row with a null ``record_index``.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    return batches.select(
        "batch_id", "received_at", explode("records").alias("record_index", "record")
    ).selectExpr(
        "batch_id",
        "received_at",
        "record_index",
        "substring_index(record.event_id, ':', 1) AS shard",
        "record.kinesis.*",
    )


def decode(messages: DataFrame) -> DataFrame:
    """Add the decoded ``payload``, ``is_decodable`` and the award fields as strings (null if missing)."""
    decoded = evaluate_once(
        messages,
        _bytes=F.expr(f"if({HAS_MESSAGE_KEY}, try_to_binary(data, 'base64'), NULL)"),
    )
    payloads = decoded.withColumn(
        "payload", base64_text(F.col("data"), F.col("_bytes"))
    )
    parsed = with_json_object(
        payloads,
        "award",
        F.col("payload"),
        build_string_schema(AWARD_FIELDS),
        exact=AWARD_FIELDS,
    )
    fields = (f"award.{name}" for name in AWARD_FIELDS)
    return parsed.selectExpr("*", "award IS NOT NULL AS is_decodable", *fields).drop(
        "_bytes", "award"
    )


def _error_struct_sql(code: str, field: str = "") -> str:
    """Build the SQL for a validation error struct."""
    message = ERROR_MESSAGES[code] + field
    return f"struct('{code}' AS error_code, nullif('{field}', '') AS error_field, '{message}' AS message)"


def required_field_error() -> Column:
    """Return an error for the first missing, null or empty required field. Payload keys are scanned only on failure."""
    cases = " ".join(
        f"WHEN coalesce({name}, '') = '' THEN if(array_contains(json_object_keys(payload), '{name}'), "
        f"{_error_struct_sql('empty_field', name)}, {_error_struct_sql('missing_field', name)})"
        for name in REQUIRED_FIELDS
    )
    return F.expr(f"CASE {cases} END")


def amount_error() -> Column:
    """Return an error if the award amount is not a positive decimal number."""
    not_positive, not_numeric = (
        _error_struct_sql(code, "award_amount")
        for code in ("amount_not_positive", "amount_not_numeric")
    )
    # Check the string, because a tiny amount would underflow to 0 as a double.
    sign_error = F.expr(
        f"if(award_amount RLIKE '^ *[+]?[0.]*+[1-9]', NULL, {not_positive})"
    )
    return F.when(is_number(F.col("award_amount")), sign_error).otherwise(
        F.expr(not_numeric)
    )


def date_error() -> Column:
    """Return an error if the award date is not a valid year-month-day date."""
    return F.when(
        F.isnull(read_date(F.col("award_date"))),
        F.expr(_error_struct_sql("bad_date", "award_date")),
    )


def with_validation_result(decoded: DataFrame, *checks: Column) -> DataFrame:
    """Add ``is_valid``, ``error_code``, ``error_field`` and ``message`` based on the first failing check."""
    return (
        evaluate_once(decoded, fault=F.coalesce(*checks))
        .selectExpr(
            "*",
            "fault IS NULL AS is_valid",
            "fault.error_code",
            "fault.error_field",
            f"if(fault IS NULL, '{VALID_MESSAGE}', fault.message) AS message",
        )
        .drop("fault")
    )


def validate_decoded(decoded: DataFrame) -> DataFrame:
    """Run all checks on decoded messages. Invalid messages are flagged and never raise an exception."""
    decode_error = F.expr(f"if(is_decodable, NULL, {_error_struct_sql('undecodable')})")
    return with_validation_result(
        decoded, decode_error, required_field_error(), amount_error(), date_error()
    )


def validate(messages: DataFrame) -> DataFrame:
    """Decode exploded messages and validate them with :func:`validate_decoded`."""
    return validate_decoded(decode(messages))


def get_valid_messages(batches: DataFrame) -> DataFrame:
    """Return the decoded messages that pass validation, including redeliveries."""
    return validate(explode_batches(batches)).filter("is_valid")


def add_processing_metadata(messages: DataFrame) -> DataFrame:
    """Add processing metadata to valid messages. The timestamp is the delivery time, so replays are deterministic."""
    return messages.withColumns(
        {
            "pipeline_version": F.lit(PIPELINE_VERSION),
            "validation_status": F.lit(VALIDATION_STATUS),
            "processing_timestamp": format_iso_timestamp(F.col("received_at")),
        }
    )


def count_batch_outcomes(validated: DataFrame) -> DataFrame:
    """Count messages, successes and errors per delivered batch."""
    return validated.groupBy("batch_id", "received_at").agg(
        F.expr("count(record_index) AS record_count"),
        F.expr("count_if(is_valid) AS success_count"),
        F.expr("count(record_index) - count_if(is_valid) AS error_count"),
    )


def count_daily_reject_reasons(validated: DataFrame) -> DataFrame:
    """Count rejected messages and affected batches per day and reason, to distinguish spikes from ongoing errors."""
    return (
        validated.filter("NOT is_valid")
        .groupBy(
            F.expr("date(received_at) AS processing_day"), "error_code", "error_field"
        )
        .agg(
            F.count("*").alias("reject_count"),
            F.count_distinct("batch_id").alias("batch_count"),
        )
    )


def compute_shard_key_load(batches: DataFrame) -> DataFrame:
    """Compute message count and data volume per shard and partition key, with each key's share and rank in its shard.

    Ranks are computed over distinct message counts; a shard with n messages has fewer than sqrt(2n) of them.
    """
    key_stats = (
        explode_batches(batches)
        .filter("shard IS NOT NULL")
        .groupBy("shard", "partition_key")
        .agg(
            F.count("*").alias("message_count"),
            F.expr("sum(coalesce(length(data), 0)) AS data_chars"),
        )
    )
    ranks = (
        key_stats.groupBy("shard", "message_count")
        .agg(F.count("*").alias("tied"))
        .selectExpr(
            "shard",
            "message_count",
            "message_count / sum(message_count * tied) OVER (PARTITION BY shard) AS shard_share",
            "int(sum(tied) OVER (PARTITION BY shard ORDER BY message_count DESC) - tied + 1) AS key_rank",
        )
    )
    return null_safe_join(key_stats, ranks, ["shard", "message_count"])
