"""Backfill the raw layer from the source's bulk export with contract awards that the feed never delivered."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.operators.cleaning import clean_awards
from tenderlens.operators.feed import CONTRACT_TYPE_CODES, DEFAULT_SOURCE
from tenderlens.operators.relational import null_safe_join
from tenderlens.operators.validation import add_processing_metadata, validate
from tenderlens.plans.lake import Lake
from tenderlens.rules import DEFAULT_RULES, Rules
from tenderlens.schemas import AWARD_FIELDS, INPUT_TABLE_SCHEMAS
from tenderlens.sources import landing
from tenderlens.sources.datasets import Dataset

BACKFILL_SHARD = "backfill"
BACKFILL_LOG_SCHEMA = (
    f"{INPUT_TABLE_SCHEMAS['raw_awards']}, sequence_number string, received_at timestamp_ntz, payload string, "
    "error_code string, error_field string, message string, route string"
)


class Backfill:
    """Backfills a lake's raw layer: the Parquet output ``raw_table`` if given, otherwise the lake's JSON folder.

    Each missing award is first logged with its validation result under ``backfill`` in the lake. All later
    steps read from that log, so a repeated or restarted backfill only completes the remaining work.
    """

    def __init__(self, lake: Lake, raw_table: str | None = None):
        self.lake = lake
        self.raw_table = raw_table and Dataset(
            lake.spark, raw_table, INPUT_TABLE_SCHEMAS["raw_awards"]
        )
        self.entries = Dataset(
            lake.spark,
            f"{lake.root}/backfill",
            BACKFILL_LOG_SCHEMA,
            partition_by="route",
        )
        if self.raw_table and not self.raw_table.is_written():
            raise FileNotFoundError(
                f"Records can be added only to a job's output, such as the hot tier: {raw_table}"
            )

    def run(
        self,
        listings: DataFrame,
        as_of: date,
        rules: Rules = DEFAULT_RULES,
        source: str = DEFAULT_SOURCE,
    ) -> DataFrame:
        """Land missing awards under ``as_of``, rescore all awards, and return scored rows backfilled for that date."""
        missing = listings_to_messages(
            find_missing_listings(listings, clean_awards(self._raw_records())),
            as_of,
            source,
        )
        validated = add_processing_metadata(
            validate(missing.join(self.entries.read(), "sequence_number", "anti"))
        )
        route_sql = "if(is_valid, 'accepted', 'rejected') AS route"
        self.entries.append(
            validated.selectExpr(
                "*", f"{landing.OBJECT_KEY_SQL} AS object_key", route_sql
            )
        )

        accepted = self.entries.read().filter("route = 'accepted'")
        if self.raw_table:
            existing = self.raw_table.read().filter(F.col("shard") == BACKFILL_SHARD)
            self.raw_table.append(accepted.join(existing, "object_key", "anti"))
        else:
            deliveries = accepted.selectExpr("*", "0L AS batch_id", "0 AS record_index")
            landing.land_messages(deliveries, self.lake.raw, keep_landed=True)
        self.lake.score(self._raw_records(), rules=rules)
        return self.lake.processed.read().join(
            accepted.filter(F.col("landed_on") == as_of), "object_key", "semi"
        )

    def rejects(self) -> DataFrame:
        """Return the quarantined awards with their rejection reason and ``payload``."""
        columns = ("landed_on", "error_code", "error_field", "message", "payload")
        return self.entries.read().filter("route = 'rejected'").select(*columns)

    def _raw_records(self) -> DataFrame:
        return (
            self.raw_table.read()
            if self.raw_table
            else self.lake.raw_records().filter("NOT is_corrupt")
        )


def find_missing_listings(listings: DataFrame, awards: DataFrame) -> DataFrame:
    """Return the distinct contract awards in the export that have no matching contract in the cleaned awards."""
    is_contract = F.col("award_type_code").isin(*CONTRACT_TYPE_CODES)
    contracts = listings.filter(is_contract).filter(
        "award_id != '' AND award_amount > 0"
    )
    existing_keys = awards.selectExpr(
        "contract_id AS award_id", "agency_name AS awarding_agency"
    ).distinct()
    return null_safe_join(
        contracts, existing_keys, existing_keys.columns, "anti"
    ).distinct()


def listings_to_messages(
    listings: DataFrame, as_of: date, source: str = DEFAULT_SOURCE
) -> DataFrame:
    """Convert export rows to messages delivered at the start of ``as_of``, using a row hash as the sequence number."""
    midnight = datetime.combine(as_of, time()).isoformat(timespec="microseconds")
    digest = F.md5(F.to_json(F.struct(*listings.columns)))
    sequence_number = F.concat(
        *(
            F.lpad(F.conv(F.substring(digest, start, 16), 16, 10), 20, "0")
            for start in (1, 17)
        )
    )
    awards = listings.withColumns(
        {"sequence_number": sequence_number, "source": F.lit(source)}
    ).selectExpr(
        "sequence_number",
        "award_id AS contract_id",
        "recipient_name AS vendor_name",
        "award_amount",
        "awarding_agency AS agency_name",
        f"string(coalesce(award_date, action_date, DATE '{as_of}')) AS award_date",
        "contract_award_type AS contract_type",
        "coalesce(naics_code, 'None') AS naics_code",
        f"'{midnight}' AS ingestion_timestamp",
        "source",
    )
    payload = F.to_json(F.struct(*AWARD_FIELDS), {"ignoreNullFields": "false"})
    return awards.select(
        F.lit(as_of).alias("landed_on"),
        F.lit(midnight).cast("timestamp_ntz").alias("received_at"),
        F.lit(BACKFILL_SHARD).alias("shard"),
        "sequence_number",
        F.base64(payload.cast("binary")).alias("data"),
    )
