"""A persistent ledger of processed messages, with no expiry.

A watermark would drop very late messages, and a state store without one grows unbounded, so the ledger
is stored as a table. A micro-batch can only match a few narrow sequence number ranges, and Parquet
statistics let Spark skip all other files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.operators.sequences import SHARD_BUCKET_SQL, compute_sequence_ranges
from tenderlens.operators.validation import MESSAGE_KEY
from tenderlens.sources.datasets import Commit, KeyedDataset


class Ledger(KeyedDataset):
    """A table of message entries, each with a shard, a sequence number and the additional ``columns``."""

    def __init__(
        self, spark: SparkSession, root: str, columns: str, partition_by: str = "lane"
    ):
        schema = f"shard string, sequence_number string, {columns}, lane int"
        sort_columns = list(dict.fromkeys([partition_by, "lane", "sequence_number"]))
        super().__init__(
            spark, root, schema, partition_by=partition_by, sort_by=sort_columns
        )

    def record(self, entries_df: DataFrame, commit_label: str) -> Commit:
        """Upsert the entries of one micro-batch."""
        bucketed_df = entries_df.withColumn("lane", F.expr(SHARD_BUCKET_SQL)).hint(
            "rebalance", "lane"
        )
        return self.upsert(
            bucketed_df.sortWithinPartitions(*self.sort_by), commit_label
        )

    def near(self, messages_df: DataFrame) -> DataFrame:
        """Read the ledger, pruned to the shard buckets and sequence ranges that can match ``messages_df``."""
        ranges = compute_sequence_ranges(messages_df) if self.is_written() else []
        predicates = (
            f"lane = {bucket} AND sequence_number >= {_to_sql_literal(low)} AND sequence_number <= {_to_sql_literal(high)}"
            for bucket, low, high in ranges
        )
        return self.read().filter(" OR ".join(predicates) or "false").drop("lane")

    def entries_for(self, messages_df: DataFrame) -> DataFrame:
        """Return the entries whose message key appears in ``messages_df``."""
        return self.near(messages_df).join(messages_df, MESSAGE_KEY, "semi")


def _to_sql_literal(value: str) -> str:
    """Return ``value`` as a SQL string constant, hex-encoded to avoid escaping."""
    return f"string(X'{value.encode().hex()}')"
