"""Column lists and schema definitions. Input table timestamps are UTC, stored without a time zone."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Award message fields and the metadata fields added during validation.
AWARD_FIELDS = (
    "contract_id",
    "vendor_name",
    "award_amount",
    "agency_name",
    "award_date",
    "contract_type",
    "naics_code",
    "ingestion_timestamp",
    "source",
)
METADATA_FIELDS = ("pipeline_version", "validation_status", "processing_timestamp")
RAW_FIELDS = AWARD_FIELDS + METADATA_FIELDS

# Partition columns of the raw layer, outermost first.
RAW_PARTITION_COLUMNS = ("year", "month", "day", "shard")

# Maximum length, in characters, of each string column in the warehouse table.
WAREHOUSE_MAX_LENGTHS = {
    "contract_id": 50,
    "agency_name": 255,
    "vendor_name": 255,
    "contract_type": 100,
    "naics_code": 20,
}


def build_string_schema(names: Iterable[str]) -> str:
    """Return a DDL schema with a string column for each of ``names``."""
    return ", ".join(f"`{name}` string" for name in names)


SCORED_AWARD_SCHEMA = StructType(
    [
        StructField("contract_id", StringType()),
        StructField("agency_name", StringType()),
        StructField("vendor_name", StringType()),
        StructField("award_amount", DoubleType()),
        StructField("award_date", DateType()),
        StructField("contract_type", StringType()),
        StructField("naics_code", StringType()),
        StructField("anomaly_score", IntegerType()),
        StructField("flag_award_spike", IntegerType()),
        StructField("flag_vendor_concentration", IntegerType()),
        StructField("flag_modification_inflation", IntegerType()),
        StructField("agency_90day_avg", DoubleType()),
        StructField("vendor_agency_count", LongType()),
        StructField("ingestion_timestamp", TimestampType()),
    ]
)
SCORED_COLUMNS = tuple(SCORED_AWARD_SCHEMA.names)
FLAG_COLUMNS = (
    "flag_award_spike",
    "flag_vendor_concentration",
    "flag_modification_inflation",
)

# The lake also stores each award's raw object key for lineage, and the exact values behind the two
# double columns so that reports and the warehouse are accurate to the cent.
LAYER_SCHEMA = StructType(
    [
        *SCORED_AWARD_SCHEMA.fields,
        StructField("object_key", StringType()),
        StructField("exact_amount", DecimalType(18, 2)),
        StructField("window_total", DecimalType(38, 2)),
        StructField("window_count", LongType()),
    ]
)

# Schema of a published message. The shard is a partition column.
MESSAGE_SCHEMA = (
    "fetch_id bigint, result_index int, fetched_at timestamp_ntz, key string, value binary, "
    "sequence_number string, shard string"
)

INPUT_TABLE_SCHEMAS = {
    "raw_awards": f"object_key string, {build_string_schema(RAW_FIELDS)}, landed_on date, shard string",
    "raw_objects": "object_key string, modified_at timestamp_ntz, body string",
    "feed_pages": (
        "fetch_id bigint, producer_id bigint, fetched_at timestamp_ntz, page_no int, http_status int, body string"
    ),
    "award_listings": (
        "award_id string, recipient_name string, award_amount decimal(18,2), awarding_agency string, "
        "award_date date, contract_award_type string, naics_code string, award_type_code string, action_date date"
    ),
    "stream_batches": (
        "batch_id bigint, received_at timestamp_ntz, records array<struct<event_id string, "
        "kinesis struct<partition_key string, sequence_number string, data string>>>"
    ),
    "metric_points": "ts timestamp_ntz, function_name string, metric_name string, metric_value bigint, unit string",
    "run_events": "run_id bigint, ts timestamp_ntz, run_state string, error_text string",
    "catalog_columns": "column_name string, data_type string, deprecated boolean",
    "catalog_partitions": "partition_path string, registered_at timestamp_ntz, deprecated boolean",
}
