"""Recover quarantined messages with a missing award date by applying the producer's fallback date."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.functions.json_text import add_fields
from tenderlens.operators.relational import first_per_key, null_safe_join
from tenderlens.operators.validation import (
    DELIVERY_ORDER,
    MESSAGE_KEY,
    validate_decoded,
    decode,
    add_processing_metadata,
)
from tenderlens.sources import landing
from tenderlens.sources.datasets import Dataset
from tenderlens.sources.scratch import materialize
from tenderlens.streaming.ingest import quarantine

REPLAY_SCHEMA = (
    "batch_id bigint, record_index int, old_error_code string, fallback_date date, error_code string, "
    "error_field string, outcome string, "
    "received_at timestamp_ntz, shard string, sequence_number string, payload string"
)
_DELIVERY_KEY = [*DELIVERY_ORDER, *MESSAGE_KEY]
_EMPTY_DATE_PATTERN = r'"award_date"\s*:\s*(?:null|"")'


def replay_quarantine(
    spark: SparkSession, quarantine_folder: str, raw_folder: str
) -> DataFrame:
    """Repair and revalidate quarantined messages, and return the ``outcome`` of every message replayed so far.

    The outcome is ``rejected`` if the message is still invalid (it stays quarantined, unchanged), ``duplicate``
    if it already landed that day or a later delivery supersedes it, and ``landed`` otherwise. Outcomes are
    persisted first, next to the quarantine, so a repeated or restarted replay only does the remaining work.
    Stop the validator during a replay, since both write to the quarantine and the raw folder.
    """
    quarantined = quarantine(spark, quarantine_folder)
    replays = Dataset(spark, f"{quarantined.root}.replays", REPLAY_SCHEMA)
    replays.append(
        _with_replay_outcome(
            fill_missing_dates(
                null_safe_join(
                    quarantined.read(), replays.read(), _DELIVERY_KEY, "anti"
                )
            ),
            raw_folder,
        )
    )
    landing.land_messages(
        add_processing_metadata(replays.read().filter("outcome = 'landed'")),
        raw_folder,
        keep_landed=True,
    )
    quarantined.replace(
        null_safe_join(
            quarantined.read(),
            replays.read().filter("outcome != 'rejected'"),
            _DELIVERY_KEY,
            "anti",
        )
    )
    return replays.read().drop("received_at", *MESSAGE_KEY, "payload")


def fill_missing_dates(quarantined: DataFrame) -> DataFrame:
    """Fill missing, null or empty award dates in decodable messages with the delivery date, then revalidate."""
    decoded = decode(
        quarantined.selectExpr(*_DELIVERY_KEY, "data", "error_code AS old_error_code")
    ).withColumn(
        "fallback_date",
        F.expr(
            "if(is_decodable AND coalesce(award_date, '') = '', date(received_at), NULL)"
        ),
    )
    fallback_date = F.col("fallback_date").cast("string")
    payload = F.when(fallback_date.isNull(), F.col("payload")).otherwise(
        _set_payload_date(F.col("payload"), fallback_date)
    )
    return validate_decoded(
        decoded.withColumns(
            {"payload": payload, "award_date": F.coalesce(fallback_date, "award_date")}
        )
    )


def _set_payload_date(payload: Column, award_date: Column) -> Column:
    """Replace the empty date in place if the match is unambiguous. Otherwise append it so it takes precedence."""
    has_date_key = F.array_contains(F.json_object_keys(payload), "award_date")
    is_unambiguous = (
        has_date_key
        & (F.regexp_count(payload, F.lit('"award_date"')) == 1)
        & payload.rlike(_EMPTY_DATE_PATTERN)
    )
    updated_payload = F.regexp_replace(
        payload,
        F.lit(_EMPTY_DATE_PATTERN),
        F.format_string('"award_date": "%s"', award_date),
    )
    return F.when(is_unambiguous, updated_payload).otherwise(
        add_fields(payload, F.struct(award_date.alias("award_date")))
    )


def _with_replay_outcome(validated: DataFrame, raw_folder: str) -> DataFrame:
    validated = materialize(
        validated.withColumn("landed_on", F.expr("date(received_at)"))
    )
    valid = validated.filter("is_valid")
    latest = first_per_key(
        valid, landing.LANDING_KEY, [F.desc(name) for name in DELIVERY_ORDER]
    )
    new_messages = latest.join(
        landing.read_landed_keys(valid, raw_folder), landing.LANDING_KEY, "anti"
    )
    new_messages = new_messages.selectExpr(*_DELIVERY_KEY, "true AS wins")
    outcome_sql = "CASE WHEN NOT is_valid THEN 'rejected' WHEN wins THEN 'landed' ELSE 'duplicate' END AS outcome"
    return null_safe_join(validated, new_messages, _DELIVERY_KEY).selectExpr(
        "*", outcome_sql
    )
