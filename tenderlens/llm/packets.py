"""Shuffle small integer records in compressed packets, which is much cheaper than one row per record."""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from tenderlens.llm.batches import find_run_starts

PACKET_SCHEMA = "bucket long, size long, hashes binary, rest binary"

# Records are the columns of an int64 matrix whose first row holds hashes. A key function returns a uniformly
# distributed partition key per record; records with equal keys go to the same bucket.
KeyFunction = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Exchange:
    """Partitions records into buckets of about ``bucket_size``. A task holds one bucket in memory at a time.

    Each batch is split into at most ``fan_out`` packets to keep packets large. If there are more buckets than
    that, records are shuffled in multiple rounds, as in a radix sort.
    """

    bucket_size: int = 500_000
    fan_out: int = 1024
    buckets: int = 1

    def sized_for(self, num_records: int, spark: SparkSession) -> "Exchange":
        """Return a copy with enough buckets to hold ``num_records`` and use every core."""
        return replace(
            self,
            buckets=max(
                num_records // self.bucket_size + 1,
                2 * spark.sparkContext.defaultParallelism,
            ),
        )

    def deal(
        self, records: np.ndarray, key_func: KeyFunction, round_index: int = 0
    ) -> pa.Table:
        """Partition the records by key and encode them as ``PACKET_SCHEMA`` rows."""
        stride = self._strides()[round_index]
        groups = key_func(records) % self.buckets // stride
        order = np.argsort(
            groups.astype(np.min_scalar_type(self.buckets)), kind="stable"
        )
        starts = find_run_starts(groups[order])
        packets = [
            records.take(indices, axis=1) for indices in np.split(order, starts)[1:]
        ]
        # Before the final round, a packet can go to any bucket in its group, so choose one by its first hash.
        buckets = (
            groups[order[starts]] * stride + (records[0][order[starts]] >> 32) % stride
        )
        compressor = zstandard.ZstdCompressor(level=1)
        columns = {
            "bucket": buckets,
            "size": np.diff(starts, append=len(order)),
            "hashes": pa.array(
                [packet[0].tobytes() for packet in packets], pa.binary()
            ),
            "rest": pa.array(
                [
                    compressor.compress(_encode_byte_planes(packet[1:]))
                    for packet in packets
                ],
                pa.binary(),
            ),
        }
        return pa.table(columns)

    def gather(
        self,
        packets: DataFrame,
        key_func: KeyFunction,
        func: Callable[[np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Finish the shuffle and apply ``func`` to each bucket. ``packets`` must be partitioned by ``key_func``."""
        for round_index in range(1, len(self._strides())):
            packets = _apply_per_bucket(
                packets,
                lambda records, i=round_index: self.deal(records, key_func, i),
                PACKET_SCHEMA,
            )
        return _apply_per_bucket(packets, func, schema)

    def _strides(self) -> list[int]:
        """Return the number of adjacent buckets grouped together in each shuffle round."""
        strides = [1]
        while strides[0] * self.fan_out < self.buckets:
            strides.insert(0, strides[0] * self.fan_out)
        return strides


def _apply_per_bucket(
    packets: DataFrame, func: Callable[[np.ndarray], pa.Table], schema: str
) -> DataFrame:
    def process_bucket(bucket: pa.Table) -> pa.Table:
        decompressor = zstandard.ZstdDecompressor()
        hashes = np.frombuffer(b"".join(bucket["hashes"].to_pylist()), np.int64)
        payloads = zip(bucket["rest"].to_pylist(), bucket["size"].to_pylist())
        return func(
            np.vstack(
                [
                    hashes,
                    np.hstack(
                        [
                            _decode_byte_planes(decompressor.decompress(data), n)
                            for data, n in payloads
                        ]
                    ),
                ]
            )
        )

    return packets.groupBy("bucket").applyInArrow(process_bucket, schema)


def _encode_byte_planes(fields: np.ndarray) -> bytes:
    """XOR-delta encode values and split them into byte planes. Adjacent values are similar, so most planes are zero."""
    deltas = fields.copy()
    deltas[:, 1:] ^= fields[:, :-1]
    return (
        deltas.view(np.uint8).reshape(len(fields), -1, 8).transpose(0, 2, 1).tobytes()
    )


def _decode_byte_planes(planes: bytes, num_records: int) -> np.ndarray:
    deltas = (
        np.frombuffer(planes, np.uint8)
        .reshape(-1, 8, num_records)
        .transpose(0, 2, 1)
        .copy()
        .view(np.int64)
    )
    return np.bitwise_xor.accumulate(deltas[:, :, 0], axis=1)
