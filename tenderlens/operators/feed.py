"""Award feed requests, response parsing and message serialization."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.json_text import STRICT_JSON, STRING_MARKER, mark_strings
from tenderlens.functions.money import read_number
from tenderlens.functions.times import format_iso_timestamp
from tenderlens.operators.ordering import with_global_rank, with_running_sum
from tenderlens.operators.relational import (
    ascending_nulls_last,
    evaluate_once,
    with_json_object,
)
from tenderlens.schemas import AWARD_FIELDS
from tenderlens.sources.scratch import materialize

# The feed's name for each requested field, its fallback dates in order of preference, and the type
# codes of contracts (as opposed to grants and loans).
FEED_FIELDS = {
    "contract_id": "Award ID",
    "vendor_name": "Recipient Name",
    "award_amount": "Award Amount",
    "agency_name": "Awarding Agency",
    "award_date": "Award Date",
    "contract_type": "Contract Award Type",
    "naics_code": "NAICS Code",
}
DATE_SOURCES = {
    "award_date": "Award Date",
    "performance_start": "period_of_performance_start_date",
    "action_date": "action_date",
}
CONTRACT_TYPE_CODES = ("A", "B", "C", "D")
# Sort order for every request. It must be fixed so that pages fetched in parallel are consistent.
FEED_ORDER = {"sort_field": FEED_FIELDS["award_amount"], "sort_order": "desc"}

# Column names of the requested fields in the bulk export.
LISTING_COLUMNS = (
    "award_id",
    "recipient_name",
    "award_amount",
    "awarding_agency",
    "award_date",
    "contract_award_type",
    "naics_code",
)
DEFAULT_SOURCE = "awards.example"
IS_PUBLISHABLE = "contract_id != '' AND award_amount > 0"

_TEXT_FIELDS = [name for field, name in FEED_FIELDS.items() if field != "award_amount"]
_STATUS_OK = "http_status BETWEEN 200 AND 399"


@dataclass(frozen=True)
class FeedRequest:
    """A paginated request for contract awards with an action date in the ``days`` up to ``as_of``, largest first."""

    as_of: date
    days: int = 30
    type_codes: tuple[str, ...] = CONTRACT_TYPE_CODES
    page_size: int = 100

    @property
    def first_day(self) -> date:
        """The earliest action date in the requested range."""
        return self.as_of - timedelta(days=self.days)


def filter_requested_awards(listings: DataFrame, request: FeedRequest) -> DataFrame:
    """Filter a bulk export to match a feed request. Both predicates are pushed down to the Parquet scan."""
    in_period = F.col("action_date").between(request.first_day, request.as_of)
    return listings.filter(
        in_period & F.col("award_type_code").isin(*request.type_codes)
    ).select(*LISTING_COLUMNS)


def ranked_pages(listings: DataFrame, request: FeedRequest) -> DataFrame:
    """Rank the requested awards by descending amount and assign their feed page numbers."""
    tie_breakers = ascending_nulls_last(
        *(name for name in LISTING_COLUMNS if name != "award_amount")
    )
    order = [F.desc_nulls_last("award_amount"), *tie_breakers]
    return with_global_rank(
        filter_requested_awards(listings, request), order, "result_rank"
    ).selectExpr(
        "result_rank",
        f"(result_rank - 1) div {request.page_size} + 1 AS page_no",
        *LISTING_COLUMNS,
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse and classify saved responses, adding ``outcome``, ``results``, ``result_count`` and ``total_pages``.

    ``results`` holds each award as a string map, with null for any element that is not a JSON object.
    The column itself is null unless the fetch succeeded and returned an array.
    """
    schema = "results array<map<string, string>>, page_metadata struct<total variant>"
    parsed = with_json_object(
        pages, "page", F.expr(f"if({_STATUS_OK}, body, NULL)"), schema, _TEXT_FIELDS
    )
    results = F.coalesce(
        "page.results",
        F.when(F.expr("page IS NOT NULL"), _parse_mixed_results(F.col("body"))),
    )
    outcome = f"""CASE WHEN ({_STATUS_OK}) IS NOT TRUE THEN 'failed' WHEN page IS NULL THEN 'unreadable'
        WHEN results IS NULL THEN 'no_results' WHEN size(results) = 0 THEN 'empty' ELSE 'ok' END"""
    # Clamp the total to the 32-bit integer range used for page numbers.
    reported_total = f"""if(schema_of_variant(page.page_metadata.total) RLIKE '^(BIGINT|DECIMAL.(19|[23][0-9]),0.)$',
        int(least(greatest(try_cast(page.page_metadata.total AS decimal(38,0)), {-(2**31)}), {2**31 - 1})), NULL)"""
    return (
        evaluate_once(parsed, results=results)
        .selectExpr(
            "*",
            f"{outcome} AS outcome",
            "coalesce(array_size(results), 0) AS result_count",
            f"if(size(results) > 0, coalesce({reported_total}, 1), NULL) AS total_pages",
        )
        .drop("page")
    )


def _parse_mixed_results(body: Column) -> Column:
    """Parse ``results`` using a slower fallback for the rare arrays that contain non-object elements."""
    elements = F.from_json(body, "results array<string>", STRICT_JSON)["results"]
    marked_name = f"{STRING_MARKER}results"
    marked_elements = F.from_json(
        mark_strings(body), f"`{marked_name}` array<string>", STRICT_JSON
    )[marked_name]
    return F.zip_with(
        elements,
        marked_elements,
        lambda raw, marked: F.when(
            marked.startswith("{"), F.from_json(raw, "map<string, string>")
        ),
    )


def scan_pages(pages: DataFrame) -> DataFrame:
    """Return each response's outcome and the next page to fetch, resetting to 1 after an error or the last page."""
    return parse_pages(pages).selectExpr(
        "fetch_id",
        "page_no",
        "outcome",
        "result_count",
        "total_pages",
        "if(page_no < total_pages, page_no + 1, 1) AS next_page",
    )


def explode_results(pages: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode successful pages into one row per result. Use :func:`feed_value` to read a result's fields.

    With ``keep_empty``, each page without results produces one row with a null ``result_index``.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    exploded = (
        parse_pages(pages)
        .select("*", explode("results").alias("result_index", "award"))
        .drop("results", "body")
    )
    # Reverse the entries so that lookups return the last occurrence of a duplicate key.
    return evaluate_once(
        exploded,
        names=F.reverse(F.map_keys("award")),
        texts=F.reverse(F.map_values("award")),
    )


def feed_value(feed_name: str) -> str:
    """Build a SQL expression that reads an exploded award's field as a string, or null if it is null or missing."""
    return f"get(texts, int(array_position(names, '{feed_name}')) - 1)"


def normalize(exploded: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Normalize exploded feed awards into the nine message fields, plus ``date_source``.

    Missing text fields become empty strings and nulls are preserved, except that a null NAICS code
    becomes the string ``"None"``. A missing amount becomes 0 and an unparseable one becomes null.
    ``fetched_at`` supplies the ingestion timestamp and the final fallback for the award date.
    """

    def read_text_field(field: str, if_null: str = "NULL") -> Column:
        name = FEED_FIELDS[field]
        return F.expr(
            f"coalesce({feed_value(name)}, if(array_contains(names, '{name}'), {if_null}, ''))"
        )

    date_exprs = {
        label: f"nullif({feed_value(name)}, '')" for label, name in DATE_SOURCES.items()
    }
    date_source_cases = " ".join(
        f"WHEN {expr} IS NOT NULL THEN '{label}'" for label, expr in date_exprs.items()
    )
    amount = F.expr(
        f"coalesce(nullif({feed_value(FEED_FIELDS['award_amount'])}, ''), '0')"
    )
    return evaluate_once(exploded, award_amount=read_number(amount)).withColumns(
        {
            "contract_id": read_text_field("contract_id"),
            "vendor_name": read_text_field("vendor_name"),
            "agency_name": read_text_field("agency_name"),
            "award_date": F.expr(
                f"coalesce({', '.join(date_exprs.values())}, string(date(fetched_at)))"
            ),
            "contract_type": read_text_field("contract_type"),
            "naics_code": read_text_field("naics_code", if_null="'None'"),
            "ingestion_timestamp": format_iso_timestamp(F.col("fetched_at")),
            "source": F.lit(source),
            "date_source": F.expr(f"CASE {date_source_cases} ELSE 'fetch_day' END"),
        }
    )


def publishable_awards(pages: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Return normalized awards from successful pages, keeping those with an id and a positive amount."""
    return normalize(explode_results(pages), source).filter(IS_PUBLISHABLE)


def build_keyed_messages(awards: DataFrame, num_shards: int) -> DataFrame:
    """Serialize awards as UTF-8 JSON keyed by agency, each with a shard and a sequence number.

    The shard is a hash of the key, so an agency maps to one shard without being processed by a single
    task. The sequence number is derived from the award's position in the feed, so it is stable across retries.
    """
    payload = F.to_json(F.struct(*AWARD_FIELDS), {"ignoreNullFields": "false"})
    unsigned_fetch_id = f"cast(fetch_id AS decimal(20,0)) + {2**63}"
    return awards.withColumn(
        "key", F.expr("coalesce(nullif(agency_name, ''), 'default')")
    ).select(
        "fetch_id",
        "result_index",
        "fetched_at",
        "key",
        payload.cast("binary").alias("value"),
        F.expr(
            f"concat(lpad({unsigned_fetch_id}, 20, '0'), lpad(result_index, 10, '0')) AS sequence_number"
        ),
        F.expr(
            f"concat('shardId-', lpad(pmod(xxhash64(key), {num_shards}), 12, '0')) AS shard"
        ),
    )


def decode_sequence_number() -> list[Column]:
    """Decode a ``sequence_number`` from :func:`build_keyed_messages` into ``fetch_id`` and ``result_index``."""
    return [
        F.expr(
            f"bigint(cast(left(sequence_number, 20) AS decimal(20,0)) - {2**63}) AS fetch_id"
        ),
        F.expr("int(right(sequence_number, 10)) AS result_index"),
    ]


def date_fallbacks(pages: DataFrame) -> DataFrame:
    """Count published awards and sum their amounts by agency and date source."""
    return (
        publishable_awards(pages)
        .groupBy("agency_name", "date_source")
        .agg(
            F.count("*").alias("award_count"),
            F.sum("award_amount").alias("total_amount"),
        )
    )


def producer_progress(pages: DataFrame) -> DataFrame:
    """Count sent and dropped awards per fetch, with a running total of awards sent by each producer."""
    per_fetch = (
        normalize(explode_results(pages, keep_empty=True))
        .groupBy("fetch_id", "producer_id", "page_no", "fetched_at", "result_count")
        .agg(F.expr(f"count_if({IS_PUBLISHABLE}) AS sent"))
    )
    # Materialize first, or range-partition sampling for the running sum would parse every page again.
    order = ascending_nulls_last("fetched_at", "fetch_id")
    return with_running_sum(
        materialize(per_fetch), ["producer_id"], order, "sent", "total_sent"
    ).selectExpr(
        "fetch_id",
        "producer_id",
        "page_no",
        "sent",
        "result_count - sent AS dropped",
        "total_sent",
    )
