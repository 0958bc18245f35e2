"""Archive the award stream so messages can be replayed after the stream's retention period expires."""

from pyspark.sql import DataFrame, SparkSession

from tenderlens.operators.validation import explode_batches
from tenderlens.sources.datasets import KeyedDataset
from tenderlens.streaming.job import StreamJob

DELIVERY_SCHEMA = (
    "batch_id bigint, received_at timestamp_ntz, record_index int, shard string, partition_key string, "
    "sequence_number string, data string"
)


class ReplayCopy(StreamJob):
    """Stores every delivered message unmodified, including invalid ones."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.deliveries = KeyedDataset(spark, f"{folder}/deliveries", DELIVERY_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return explode_batches(stream_df)

    def process(self, batch_df: DataFrame, commit_label: str) -> None:
        self.deliveries.upsert(batch_df, commit_label)

    def result(self) -> DataFrame:
        """Return one row per archived delivery."""
        return self.deliveries.read()
