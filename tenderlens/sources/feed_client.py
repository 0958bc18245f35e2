"""Fetch the paginated remote feed in parallel across Spark tasks."""

import logging
import time
from collections.abc import Callable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.operators.feed import (
    CONTRACT_TYPE_CODES,
    FEED_FIELDS,
    FEED_ORDER,
    FeedRequest,
    parse_pages,
)
from tenderlens.operators.relational import first_per_key
from tenderlens.schemas import INPUT_TABLE_SCHEMAS
from tenderlens.sources.datasets import Dataset
from tenderlens.sources.scratch import materialize

log = logging.getLogger(__name__)

# Takes a request dict with the pull's columns plus type_codes, fields, sort_field, sort_order,
# page and page_size, and returns the HTTP status and response body. Runs on the executors and may raise.
Fetcher = Callable[[dict], tuple[int | None, str | None]]

_PAGE = ["producer_id", "page_no"]
_IS_SUCCESSFUL = "outcome IN ('ok', 'empty')"
_RESPONSE_SCHEMA = "producer_id bigint, page_no int, fetched_at timestamp_ntz, http_status int, body string"


class FeedClient:
    """Fetches pages with ``fetcher`` and persists every response under ``folder``.

    At most ``connections`` requests run concurrently. Timeouts, 429s and server errors are retried, up to
    ``attempts`` tries in total, with exponential backoff starting at ``backoff_seconds``. Responses are
    committed every ``pages_per_step`` pages of a pull, which limits the work lost to an interruption.

    ``prepare`` may add columns for the fetcher to the page requests, which have a pull's columns and ``page_no``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fetcher: Fetcher,
        connections: int = 8,
        attempts: int = 3,
        backoff_seconds: float = 2.0,
        pages_per_step: int = 1000,
        prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.responses = Dataset(
            spark,
            folder,
            f"{INPUT_TABLE_SCHEMAS['feed_pages']}, outcome string, total_pages int",
        )
        self.fetcher = fetcher
        self.connections = connections
        self.attempts = attempts
        self.backoff_seconds = backoff_seconds
        self.pages_per_step = pages_per_step
        self.prepare = prepare

    def pull(
        self,
        pulls_df: DataFrame,
        type_codes: tuple[str, ...] = CONTRACT_TYPE_CODES,
        page_size: int = 100,
    ) -> DataFrame:
        """Fetch the pages still missing for ``pulls_df`` and return :meth:`pages`.

        Each row defines a pull with a unique ``producer_id``, a ``first_day`` and a ``last_day``. It may override
        ``type_codes`` and ``page_size`` and include extra columns for the fetcher. Every page up to the
        highest ``total_pages`` reported for the pull is requested, regardless of failures. Failed pages
        are listed by :meth:`missing_pages` and retried on the next call.
        """
        defaults = {
            "type_codes": F.lit(list(type_codes)),
            "page_size": F.lit(page_size),
        }
        pulls_df = pulls_df.withColumns(
            {
                name: F.coalesce(name, value) if name in pulls_df.columns else value
                for name, value in defaults.items()
            }
        )
        page_ranges_df = pulls_df.withColumn("_last_page", F.lit(0))
        while True:
            page_ranges_df = materialize(
                self._next_stretches(page_ranges_df).filter("_first_page <= _last_page")
            )
            if page_ranges_df.isEmpty():
                break
            self._fetch(page_ranges_df)
        if (
            missing_count := self.missing_pages()
            .join(pulls_df, "producer_id", "semi")
            .count()
        ):
            log.warning(
                "%d pages are still missing; the next pull asks for them again",
                missing_count,
            )
        return self.pages()

    def pull_request(self, request: FeedRequest) -> DataFrame:
        """Fetch the pages for one request. Identical requests share a ``producer_id``, so a rerun resumes the pull."""
        producer_id = F.xxhash64(F.lit(repr(request)))
        pull_df = self.responses.spark.range(1).select(
            producer_id, F.lit(request.first_day), F.lit(request.as_of)
        )
        pages_df = self.pull(
            pull_df.toDF("producer_id", "first_day", "last_day"),
            request.type_codes,
            request.page_size,
        )
        return pages_df.filter(F.col("producer_id") == producer_id)

    def pages(self) -> DataFrame:
        """Return each requested page's successful response, or else its latest failure, ready for publishing."""
        sort_order = [F.expr(_IS_SUCCESSFUL).desc(), F.desc("fetched_at")]
        return first_per_key(self.responses.read(), _PAGE, sort_order)

    def missing_pages(self) -> DataFrame:
        """Return the latest failure for each requested page that has no successful response."""
        return self.pages().filter(f"NOT {_IS_SUCCESSFUL}")

    def _next_stretches(self, page_ranges_df: DataFrame) -> DataFrame:
        """Advance each pull to the page range after its ``_last_page``. The range is empty for a completed pull."""
        totals_df = (
            self.responses.read()
            .groupBy("producer_id")
            .agg(F.max("total_pages").alias("_total"))
        )
        last_page_sql = (
            f"int(least(greatest(_total, 1), _last_page + {self.pages_per_step}L))"
        )
        range_columns = {
            "_first_page": F.col("_last_page") + 1,
            "_last_page": F.expr(last_page_sql),
        }
        return (
            page_ranges_df.join(totals_df, "producer_id", "left")
            .withColumns(range_columns)
            .drop("_total")
        )

    def _fetch(self, page_ranges_df: DataFrame) -> None:
        pending_df = (
            page_ranges_df.withColumn(
                "page_no", F.expr("explode(sequence(_first_page, _last_page))")
            )
            .drop("_first_page", "_last_page")
            .join(self.responses.read().filter(_IS_SUCCESSFUL), _PAGE, "anti")
            .transform(self.prepare)
        )
        requests_df = pending_df.repartition(
            self.connections, F.xxhash64(*_PAGE)
        ).sortWithinPartitions(*_PAGE)
        responses_df = requests_df.mapInArrow(self._fetch_function(), _RESPONSE_SCHEMA)
        self.responses.append(
            parse_pages(responses_df.withColumn("fetch_id", F.xxhash64(*_PAGE)))
        )

    def _fetch_function(
        self,
    ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        fetcher = self.fetcher
        max_attempts = self.attempts
        backoff_seconds = self.backoff_seconds
        common_params = {"fields": list(FEED_FIELDS.values()), **FEED_ORDER}
        column_types = {
            "producer_id": pa.int64(),
            "page_no": pa.int32(),
            "fetched_at": pa.timestamp("us"),
        }
        schema = pa.schema(
            column_types | {"http_status": pa.int32(), "body": pa.string()}
        )

        def fetch_page(page_no: int, **pull_params) -> tuple:
            for attempt in range(max_attempts):
                if attempt:
                    time.sleep(backoff_seconds * 2 ** (attempt - 1))
                try:
                    status, body = fetcher(
                        {**pull_params, **common_params, "page": page_no}
                    )
                except Exception as error:
                    status, body = None, f"{type(error).__name__}: {error}"
                if status is not None and status != 429 and status < 500:
                    break
            return (
                pull_params["producer_id"],
                page_no,
                datetime.now(UTC).replace(tzinfo=None),
                status,
                body,
            )

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), 100):
                    responses = [
                        fetch_page(**request)
                        for request in batch.slice(start, 100).to_pylist()
                    ]
                    yield pa.record_batch(list(zip(*responses)), schema=schema)

        return fetch_partition
