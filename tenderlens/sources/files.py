"""File system operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import os
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import lru_cache
from urllib.parse import unquote

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, Row, SparkSession

LOCAL_FILE_SCHEME = "file:"


@lru_cache(maxsize=16)
def _java_class(context: SparkContext, name: str):
    return getattr(context._jvm, name)


@lru_cache(maxsize=1)
def _get_hadoop_conf(context: SparkContext):
    return context._jsc.hadoopConfiguration()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _java_class(spark.sparkContext, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(_get_hadoop_conf(spark.sparkContext)), hadoop_path


def _to_scala_seq(spark: SparkSession, java_array):
    return (
        _java_class(spark.sparkContext, "scala.Predef")
        .genericWrapArray(java_array)
        .toSeq()
    )


def path_of(address: str) -> str:
    """Decode a URL-encoded file URI, such as Spark's ``_metadata.file_path``, into a path."""
    return unquote(address)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([][{}*?\\])", r"\\\1", path)


def list_input_files(scan: DataFrame) -> DataFrame:
    """Return the URI of each input file of a scan as ``address``, formatted like ``_metadata.file_path``.

    The file list stays in the JVM.
    """
    spark = scan.sparkSession
    uris = _to_scala_seq(spark, scan._jdf.inputFiles())
    string_encoder = _java_class(
        spark.sparkContext, "org.apache.spark.sql.Encoders"
    ).STRING()
    files_df = DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    )
    return files_df.selectExpr("replace(value, ':///', ':/') AS address")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def _is_mounted(spark: SparkSession, path: str) -> bool:
    """Check whether Python workers can access the path directly.

    Other file systems need the Hadoop client, which only the driver can call.
    """
    return qualify_path(spark, path).startswith(LOCAL_FILE_SCHEME)


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists at the path."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Check whether the path exists and is a folder."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def glob_paths_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the paths that match a glob, in descending order."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    if not (statuses := file_system.globStatus(hadoop_path)):
        return iter(())
    # Join the paths into one string to fetch them in a single Py4J call instead of three per path.
    paths = _java_class(spark.sparkContext, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        statuses
    )
    return iter(
        sorted(_to_scala_seq(spark, paths).mkString("\0").split("\0"), reverse=True)
    )


def glob_names_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the base name of each path from :func:`glob_paths_descending`."""
    return (path.rpartition("/")[2] for path in glob_paths_descending(spark, pattern))


def count_entries(spark: SparkSession, folder: str) -> int:
    """Count the direct children of a folder, excluding Hadoop checksum files."""
    if _is_mounted(spark, folder):
        with os.scandir(
            qualify_path(spark, folder).removeprefix(LOCAL_FILE_SCHEME)
        ) as entries:
            return sum(
                not (entry.name.startswith(".") and entry.name.endswith(".crc"))
                for entry in entries
            )
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    return len(file_system.listStatus(hadoop_path))


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a folder."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def modified_at(spark: SparkSession, path: str) -> datetime:
    """Return a file's modification time as a naive UTC datetime."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return datetime(1970, 1, 1) + timedelta(
        milliseconds=file_system.getFileStatus(hadoop_path).getModificationTime()
    )


def get_modification_times(listed: DataFrame, folder: str) -> DataFrame:
    """Return the ``address`` and :func:`modified_at` time of each listed file in ``folder``.

    The lookups run on the executors if the folder is mounted.
    """
    spark = listed.sparkSession
    uris_df = listed.select("address")
    if not _is_mounted(spark, folder):
        mtimes = [
            (uri, str(modified_at(spark, path_of(uri))))
            for (uri,) in uris_df.toLocalIterator()
        ]
        mtimes_df = spark.createDataFrame(mtimes, "address string, time string")
        return mtimes_df.selectExpr(
            "address", "cast(time AS timestamp_ntz) AS modified_at"
        )

    def add_modification_times(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = (
                unquote(uri).removeprefix(LOCAL_FILE_SCHEME)
                for uri in batch["address"].to_pylist()
            )
            # Truncate to milliseconds to match Hadoop's precision.
            micros = [os.stat(path).st_mtime_ns // 1_000_000 * 1000 for path in paths]
            yield batch.append_column(
                "modified_at", pa.array(micros, pa.timestamp("us"))
            )

    return uris_df.mapInArrow(
        add_modification_times, "address string, modified_at timestamp_ntz"
    )


def is_smaller_than(
    spark: SparkSession, path: str, limit_bytes: int, limit_files: int = 64
) -> bool:
    """Check whether a file or folder is under ``limit_bytes`` and has at most ``limit_files`` entries.

    The listing stops as soon as either check fails.
    """
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    total_bytes = 0
    entry_count = 0
    pending = [file_system.getFileStatus(hadoop_path)]
    while pending and total_bytes < limit_bytes:
        status = pending.pop()
        if status.isFile():
            total_bytes += status.getLen()
            continue
        children = file_system.listStatus(status.getPath())
        entry_count += len(children)
        if entry_count > limit_files:
            return False
        pending.extend(children)
    return total_bytes < limit_bytes


def create_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file. Fails if the path exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Like :func:`create_text`, but write to a temporary file and rename it, so no partial file is visible."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    create_text(spark, temp_path, text)
    move(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents, if absent."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits. The parent is not deleted."""
    file_system, hadoop_path = _get_filesystem_and_path(
        spark, f"{parent}/{prefix}-{uuid.uuid4().hex}"
    )
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return hadoop_path.toString()


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder, creating the target's parent if needed. Fails if the target exists."""
    (file_system, target), (_, source) = _get_filesystem_and_path(
        spark, new_path
    ), _get_filesystem_and_path(spark, path)
    if file_system.exists(target):
        raise FileExistsError(new_path)
    file_system.mkdirs(target.getParent())
    if not file_system.rename(source, target):
        raise OSError(f"Could not move {path} to {new_path}")


def move_files(listed: DataFrame, new_folder: str, levels: int) -> None:
    """Move the file at each ``address`` into ``new_folder``, preserving its last ``levels`` path components.

    The moves run on the executors if the folder is mounted. Files that were already moved are skipped,
    and nothing is overwritten.
    """
    spark = listed.sparkSession
    uris_df = listed.select("address")
    target_root = qualify_path(spark, new_folder).removeprefix(LOCAL_FILE_SCHEME)

    def get_target_path(path: str) -> str:
        return "/".join([target_root, *path.split("/")[-levels:]])

    def move_local_file(path: str) -> None:
        target_path = get_target_path(path)
        if os.path.lexists(target_path) and os.path.lexists(path):
            raise FileExistsError(target_path)
        os.makedirs(os.path.dirname(target_path), exist_ok=True)
        try:
            os.rename(path, target_path)
        except FileNotFoundError:
            if not os.path.lexists(target_path):
                raise

    def move_partition_files(rows: Iterator[Row]) -> None:
        for (uri,) in rows:
            move_local_file(path := unquote(uri).removeprefix(LOCAL_FILE_SCHEME))
            # Move the checksum too, or Hadoop would verify the next file with this name against it.
            if os.path.exists(
                checksum_path := "{}/.{}.crc".format(*os.path.split(path))
            ):
                move_local_file(checksum_path)

    if _is_mounted(spark, new_folder):
        uris_df.repartition(
            spark.sparkContext.defaultParallelism, "address"
        ).foreachPartition(move_partition_files)
        return
    for (uri,) in uris_df.toLocalIterator():
        if exists(spark, path := path_of(uri)) or not exists(
            spark, get_target_path(path)
        ):
            move(spark, path, get_target_path(path))


def move_contents(spark: SparkSession, folder: str, new_folder: str) -> None:
    """Move a folder's non-hidden contents into another folder, merging subfolders with the same name."""
    for name in glob_names_descending(spark, f"{escape_glob(folder)}/[!_.]*"):
        move_fn = move_contents if is_folder(spark, f"{new_folder}/{name}") else move
        move_fn(spark, f"{folder}/{name}", f"{new_folder}/{name}")


def remove(spark: SparkSession, path: str) -> None:
    """Delete a file or folder recursively. Use only on paths that the running job created."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.delete(hadoop_path, True)
