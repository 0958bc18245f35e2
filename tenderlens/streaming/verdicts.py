"""Log validation results without writing to the raw layer, to monitor the data quality of a running stream."""

from pyspark.sql import DataFrame, SparkSession

from tenderlens.operators.validation import explode_batches, validate
from tenderlens.sources.datasets import KeyedDataset
from tenderlens.streaming.job import StreamJob

VALIDATION_RESULT_SCHEMA = (
    "batch_id bigint, received_at timestamp_ntz, shard string, sequence_number string, partition_key string, "
    "contract_id string, ingestion_timestamp string, is_valid boolean, error_code string, error_field string"
)


class ValidationLog(StreamJob):
    """Validates every delivered batch and stores one validation result per message."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.verdicts = KeyedDataset(
            spark, f"{folder}/verdicts", VALIDATION_RESULT_SCHEMA
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return validate(explode_batches(stream_df)).select(*self.verdicts.schema.names)

    def process(self, batch_df: DataFrame, commit_label: str) -> None:
        self.verdicts.upsert(batch_df, commit_label)

    def result(self) -> DataFrame:
        """Return one validation result per delivered message."""
        return self.verdicts.read()
