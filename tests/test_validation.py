"""Tests for message decoding and validation. The malformed payloads are synthetic."""

from datetime import UTC, datetime

from tenderlens.operators.validation import (
    explode_batches,
    get_valid_messages,
    validate,
)
from tenderlens.plans.routing import route_messages
from tenderlens.sources.deliveries import from_kafka, build_kafka_options
from tests.comparing import assert_rows
from tests.samples import ABSENT, make_batch, encoded, make_df, make_message, payload

VALID = (None, None)
UNDECODABLE = ("undecodable", None)
CASES = [
    (make_message(1), VALID),
    (make_message(1, extra=[1], naics_code=ABSENT), VALID),
    (make_message(1, vendor_name=" "), VALID),
    (make_message(1, award_amount="1e3"), VALID),
    (make_message(1, award_amount=" 12 "), VALID),
    (make_message(1, award_date="2026-5-5"), VALID),
    (make_message(1, ingestion_timestamp="soon"), VALID),
    (make_message(1, "\r\n ".join(encoded(payload()))), VALID),
    (make_message(1, vendor_name=ABSENT), ("missing_field", "vendor_name")),
    (
        make_message(1, vendor_name=ABSENT, Vendor_Name="V"),
        ("missing_field", "vendor_name"),
    ),
    (make_message(1, vendor_name=None), ("empty_field", "vendor_name")),
    (
        make_message(1, contract_id="", vendor_name=ABSENT),
        ("empty_field", "contract_id"),
    ),
    (
        make_message(1, award_amount="abc", ingestion_timestamp=""),
        ("empty_field", "ingestion_timestamp"),
    ),
    (make_message(1, award_amount=0), ("amount_not_positive", "award_amount")),
    (
        make_message(1, award_amount=-5, award_date="never"),
        ("amount_not_positive", "award_amount"),
    ),
    *(
        (make_message(1, award_amount=value), ("amount_not_numeric", "award_amount"))
        for value in ("NaN", "12d", True, [1], " ")
    ),
    *(
        (make_message(1, award_date=value), ("bad_date", "award_date"))
        for value in ("2026-02-30", "2026-05-05 ", 20260505)
    ),
    *(
        (make_message(1, encoded(text)), UNDECODABLE)
        for text in (f"[{payload()}]", payload()[:-1], payload() + "x", "")
    ),
    (make_message(1, encoded(payload(vendor_name="é").encode("latin-1"))), UNDECODABLE),
    (make_message(1, encoded(payload().ljust(301)).rstrip("=")), UNDECODABLE),
    (make_message(1, "%%%"), UNDECODABLE),
    (make_message(1, None), UNDECODABLE),
    (make_message(1) | {"event_id": None}, UNDECODABLE),
    (make_message(1) | {"kinesis": None}, UNDECODABLE),
    (None, UNDECODABLE),
]


def test_messages_are_routed_by_first_validation_error(spark, tmp_path):
    batches_df = make_df(
        spark,
        [make_batch(1, "2026-05-05T10:00", *(message for message, _ in CASES))],
        "stream_batches",
    )
    routed = route_messages(batches_df, str(tmp_path))

    expected = [
        (index, *expected_error) for index, (_, expected_error) in enumerate(CASES)
    ]
    columns = ("record_index", "error_code", "error_field")
    assert_rows(
        routed.accepted.select(*columns), [row for row in expected if row[1:] == VALID]
    )
    assert_rows(
        routed.rejected.select(*columns), [row for row in expected if row[1:] != VALID]
    )


def test_rejected_record_includes_original_data_and_error_message(spark, tmp_path):
    data = encoded(payload(vendor_name=ABSENT))
    batches_df = make_df(
        spark,
        [make_batch(1, "2026-05-05T10:00", make_message(1, data))],
        "stream_batches",
    )
    rejected_df = route_messages(batches_df, str(tmp_path)).rejected
    assert_rows(
        rejected_df.select("message", "data"),
        [("Missing required field: vendor_name", data)],
    )


def test_kafka_records_are_converted_to_deliveries(spark):
    sent_at = datetime(2026, 3, 8, 2, 30)
    rows = [
        (b"A", value, 3, 42, sent_at.replace(tzinfo=UTC))
        for value in (payload(vendor_name="É").encode(), b"{", None)
    ]
    kafka_df = make_df(
        spark,
        rows,
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    valid_df = get_valid_messages(from_kafka(kafka_df)).select(
        "shard", "sequence_number", "received_at", "vendor_name"
    )
    assert_rows(valid_df, [("partition-3", "42".zfill(20), sent_at, "É")])


def test_kafka_reader_options_are_built_from_url():
    options = build_kafka_options(
        "kafka://one.example:9092,two.example:9092/awards",
        datetime(2026, 1, 1, tzinfo=UTC),
    )
    assert options["kafka.bootstrap.servers"] == "one.example:9092,two.example:9092"
    assert (options["subscribe"], options["startingTimestamp"]) == (
        "awards",
        "1767225600000",
    )
    assert (
        build_kafka_options("kafka://one.example:9092/awards", "latest")[
            "startingOffsets"
        ]
        == "latest"
    )


def test_json_numbers_outside_double_range_are_validated_from_raw_text(spark):
    expected = {
        "1e400": None,
        "1e-400": None,
        "0e400": "amount_not_positive",
        "-1e-400": "amount_not_positive",
    }
    messages = [
        make_message(1, encoded(payload(award_amount=7).replace(": 7,", f": {text},")))
        for text in expected
    ]
    validated_df = validate(
        explode_batches(
            make_df(spark, [make_batch(1, "2026-05-05", *messages)], "stream_batches")
        )
    )
    assert_rows(validated_df.select("award_amount", "error_code"), expected.items())
