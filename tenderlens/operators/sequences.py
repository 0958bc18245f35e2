"""Summarize stream messages as a few sequence number ranges for looking up stored messages.

Sequence numbers increase within a shard, so a batch's new messages are close together. Redelivered
messages may fall anywhere earlier in the stream and get separate ranges.
"""

from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Shards are hashed into 64 buckets, which bounds the number of ranges and partitions per lookup.
SHARD_BUCKET_SQL = "int(pmod(xxhash64(shard), 64))"
_SEQUENCE_PREFIX_LENGTH = 64
_MAX_RANGE_SPLITS = 32


class SequenceRange(NamedTuple):
    """An inclusive, lexicographic range of sequence numbers within one shard bucket (``lane``)."""

    lane: int
    low: str
    high: str


def compute_sequence_ranges(messages: DataFrame) -> list[SequenceRange]:
    """Compute ranges covering every message: one per shard bucket, split at the largest sequence number gaps."""
    keys = messages.selectExpr(f"{SHARD_BUCKET_SQL} AS lane", "sequence_number")
    max_per_bucket = keys.groupBy("lane").agg(F.max("sequence_number").alias("newest"))
    # Group sequence numbers by their common prefix length with the bucket's maximum and by the next two digits.
    common_prefix_length = f"size(filter(sequence(1, {_SEQUENCE_PREFIX_LENGTH}), n -> left(sequence_number, n) = left(newest, n)))"
    prefix_groups = (
        keys.join(F.broadcast(max_per_bucket), "lane")
        .withColumn("agreeing", F.expr(common_prefix_length))
        .groupBy(
            "lane",
            "agreeing",
            *(
                F.expr(f"ascii(substr(sequence_number, agreeing + {n})) % 16")
                for n in (1, 2)
            ),
        )
        .agg(
            F.min("sequence_number").alias("low"),
            F.max("sequence_number").alias("high"),
        )
    )
    subranges = sorted(
        SequenceRange(*subrange)
        for subrange in prefix_groups.select(*SequenceRange._fields).collect()
    )
    gaps = sorted(
        (_sequence_to_int(b.low) - _sequence_to_int(a.high), b)
        for a, b in pairwise(subranges)
        if a.lane == b.lane
    )
    split_points = {subrange for _, subrange in gaps[-_MAX_RANGE_SPLITS:]}
    ranges = []
    for subrange in subranges:
        if ranges and ranges[-1].lane == subrange.lane and subrange not in split_points:
            ranges[-1] = ranges[-1]._replace(high=max(ranges[-1].high, subrange.high))
        else:
            ranges.append(subrange)
    return ranges


def _sequence_to_int(sequence_number: str) -> int:
    return int.from_bytes(
        sequence_number.encode()[:_SEQUENCE_PREFIX_LENGTH].ljust(
            _SEQUENCE_PREFIX_LENGTH, b"\0"
        )
    )
