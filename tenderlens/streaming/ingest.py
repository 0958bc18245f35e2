"""Ingestion job: decode and validate the award stream, add processing metadata, and write to the raw layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.operators.relational import with_json_object
from tenderlens.operators.validation import (
    count_batch_outcomes,
    add_processing_metadata,
    explode_batches,
    validate,
)
from tenderlens.schemas import INPUT_TABLE_SCHEMAS, RAW_FIELDS, build_string_schema
from tenderlens.sources import files, landing, raw_folder
from tenderlens.sources.datasets import Dataset, KeyedDataset
from tenderlens.sources.deliveries import Subscription
from tenderlens.sources.scratch import cached
from tenderlens.streaming.job import StreamJob

REJECT_SCHEMA = (
    "batch_id bigint, record_index int, received_at timestamp_ntz, shard string, sequence_number string, "
    "error_code string, error_field string, message string, data string"
)
OUTCOME_SCHEMA = "batch_id bigint, received_at timestamp_ntz, record_count bigint, success_count bigint, error_count bigint"


def quarantine(spark: SparkSession, folder: str) -> KeyedDataset:
    """Return the dataset of rejected messages at ``folder``, with their error details and original data."""
    return KeyedDataset(spark, folder, REJECT_SCHEMA)


class Ingest(StreamJob):
    """Writes valid messages to ``raw``, quarantines invalid ones with their errors, and counts both per batch.

    If ``arrivals`` is set, each record is also appended to that Parquet folder when first ingested. Downstream
    streaming jobs read from there, because a redelivery overwrites a file in the raw layer.
    """

    def __init__(
        self, spark: SparkSession, folder: str, raw: str, arrivals: str | None = None
    ):
        super().__init__(spark, folder)
        self.raw = raw
        self.arrivals = arrivals and Dataset(
            spark, arrivals, INPUT_TABLE_SCHEMAS["raw_awards"]
        )
        self.rejects = quarantine(spark, f"{folder}/rejects")
        self.outcomes = KeyedDataset(
            spark, f"{folder}/outcomes", OUTCOME_SCHEMA, _sum_batch_counts
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        files.make_folder(self.spark, self.raw)
        return validate(explode_batches(stream_df, keep_empty=True)).selectExpr(
            *(name for name in self.rejects.schema.names if name != "data"),
            "is_valid",
            "if(is_valid, payload, NULL) AS payload",
            "if(is_valid, NULL, data) AS data",
        )

    def process(self, batch_df: DataFrame, commit_label: str) -> None:
        def append_arrivals(lines_df: DataFrame) -> None:
            records_df = with_json_object(
                lines_df,
                "record",
                F.col("body"),
                build_string_schema(RAW_FIELDS),
                RAW_FIELDS,
            )
            columns = (
                f"{landing.OBJECT_KEY_SQL} AS object_key",
                "record.*",
                "landed_on",
                "shard",
            )
            self.arrivals.append(records_df.selectExpr(*columns), commit_label)

        # The counts are committed last, so a replayed micro-batch can be skipped if that commit exists.
        if self.outcomes.find(commit_label):
            return
        with cached(batch_df) as validated_df:
            self.rejects.upsert(
                validated_df.filter("NOT is_valid AND record_index IS NOT NULL").hint(
                    "rebalance"
                ),
                commit_label,
            )
            landing.land_messages(
                add_processing_metadata(validated_df.filter("is_valid")),
                self.raw,
                on_new=append_arrivals if self.arrivals else None,
            )
            self.outcomes.upsert(count_batch_outcomes(validated_df), commit_label)

    def result(self) -> DataFrame:
        """Return the records in the raw layer."""
        return raw_folder.objects_to_records(
            raw_folder.read_objects(self.spark, self.raw, empty_files=False)
        )

    def totals(self) -> dict[str, int]:
        """Return cumulative counts of accepted and rejected deliveries, keyed by metric name."""
        accepted, rejected = (
            self.outcomes.read()
            .selectExpr("sum(success_count)", "sum(error_count)")
            .first()
        )
        return {
            "messages_accepted": accepted or 0,
            "messages_quarantined": rejected or 0,
        }


def run_ingest(
    spark: SparkSession,
    stream_address: str,
    folder: str,
    raw: str,
    starting_position: str = "earliest",
    trigger_interval: str | None = None,
    arrivals: str | None = None,
    **batch_options: int,
) -> Ingest:
    """Run ingestion from ``earliest``, ``latest`` or an ISO timestamp until all available data is processed.

    With ``trigger_interval``, run indefinitely. Restarting with the same ``folder`` resumes from the checkpoint.
    ``batch_options`` sets the delivery batch and micro-batch sizes of the :class:`Subscription`.
    """
    return Ingest(spark, folder, raw, arrivals).follow(
        Subscription(stream_address, starting_position, **batch_options),
        trigger_interval,
    )


def _sum_batch_counts(parts: DataFrame) -> DataFrame:
    """Sum the partial counts of each delivery batch, which may span several micro-batches."""
    count_columns = ("record_count", "success_count", "error_count")
    return parts.groupBy("batch_id", "received_at").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
