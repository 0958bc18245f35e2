"""Distributed listing and reading of mounted folders that contain many small files.

A Spark file scan keeps an entry for each file on the driver and plans a task for every few dozen files.
With one record per file, the driver runs out of memory even at modest data volumes. Here the driver
tracks only the folders, and the executors build the file listing as a DataFrame.
"""

import os
import re
from collections.abc import Iterator, Sequence
from urllib.parse import quote, unquote_to_bytes

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StructField, StructType

from tenderlens.session import task_count
from tenderlens.sources.files import LOCAL_FILE_SCHEME
from tenderlens.sources.scratch import materialize

MOST_SCANNED_FILES = 500

_BATCH_FILES = 10_000
_BATCH_BYTES = 8 << 20
# File names that Spark's file scans ignore.
_HIDDEN_FILE_PATTERN = re.compile(r"^\.|^_[^=]*\Z|\._COPYING_\Z")


def has_too_many_files(folders: Sequence[str], ignored: str) -> bool:
    """Return whether the fully qualified ``folders`` are all mounted and contain too many files for a Spark scan.

    Hidden files and names matching the ``ignored`` regex are not counted.
    """
    if not all(folder.startswith(LOCAL_FILE_SCHEME) for folder in folders):
        return False
    file_count = 0
    for folder in filter(
        os.path.isdir, (folder.removeprefix(LOCAL_FILE_SCHEME) for folder in folders)
    ):
        with os.scandir(folder) as entries:
            for entry in entries:
                file_count += not (
                    _HIDDEN_FILE_PATTERN.search(entry.name)
                    or re.search(ignored, entry.name)
                )
                if file_count > MOST_SCANNED_FILES:
                    return True
    return False


def list_files(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Recursively list the non-hidden files under the fully qualified ``folders``.

    The result is a snapshot of each file's ``address``, ``size`` and ``modified_at``.
    """
    schema = pa.schema(
        {"address": pa.string(), "size": pa.int64(), "modified_at": pa.timestamp("us")}
    )

    def walk(folder: str) -> Iterator[dict]:
        prefix = LOCAL_FILE_SCHEME + quote(os.fsencode(folder), safe="/=")
        with os.scandir(folder) as entries:
            for entry in entries:
                if _HIDDEN_FILE_PATTERN.search(entry.name):
                    continue
                if entry.is_dir():
                    yield from walk(entry.path)
                elif entry.is_file():
                    file_stat, name = entry.stat(), quote(
                        os.fsencode(entry.name), safe="="
                    )
                    # Truncate to milliseconds to match Hadoop's modification times.
                    mtime_micros = file_stat.st_mtime_ns // 1_000_000 * 1000
                    yield {
                        "address": f"{prefix}/{name}",
                        "size": file_stat.st_size,
                        "modified_at": mtime_micros,
                    }

    def list_partition_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for folder in filter(
            os.path.isdir,
            (folder for batch in batches for folder in batch["folder"].to_pylist()),
        ):
            for file_info in walk(folder):
                buffer.append(file_info)
                if len(buffer) == _BATCH_FILES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer = []
        yield pa.RecordBatch.from_pylist(buffer, schema)

    folders_df = spark.createDataFrame(
        pa.table(
            {"folder": [folder.removeprefix(LOCAL_FILE_SCHEME) for folder in folders]}
        )
    )
    repartitioned_df = folders_df.repartition(spark.sparkContext.defaultParallelism)
    return materialize(
        repartitioned_df.mapInArrow(
            list_partition_files,
            "address string, size bigint, modified_at timestamp_ntz",
        )
    )


def with_content(listed: DataFrame) -> DataFrame:
    """Read the file at each ``address`` into a ``content`` column. A task buffers at most a few MB plus one file."""

    def read_partition_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, uri in enumerate(batch["address"].to_pylist(), 1):
                with open(
                    unquote_to_bytes(uri.removeprefix(LOCAL_FILE_SCHEME)),
                    "rb",
                    buffering=0,
                ) as file:
                    contents.append(file.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BATCH_BYTES or end == len(batch):
                    yield batch[end - len(contents) : end].append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    repartitioned_df = listed.repartition(
        task_count(listed, bytes_per_task=2 << 20), "address"
    )
    return repartitioned_df.mapInArrow(
        read_partition_files,
        StructType([*listed.schema.fields, StructField("content", BinaryType())]),
    )
