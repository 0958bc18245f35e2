"""Batch and streaming readers for the Parquet input tables, using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from tenderlens.schemas import INPUT_TABLE_SCHEMAS
from tenderlens.sources import files
from tenderlens.sources.datasets import Dataset

# Tables of compressed JSON take far longer to parse than to read. Each maps to a unique column to repartition by.
_JSON_TABLE_KEYS = {
    "feed_pages": "fetch_id",
    "stream_batches": "batch_id",
    "raw_objects": "object_key",
}
_ROW_GROUP_BYTES = 128 << 20

MAX_BYTES_PER_TRIGGER = 64 << 30


def table_path(tables_dir: str, table_name: str) -> str:
    """Return the path of a table in ``tables_dir``. It may be a single Parquet file or a folder of them."""
    return f"{tables_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``tables_dir``."""
    return read_input(spark, table_path(tables_dir, table_name), table_name)


def stream_table(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``tables_dir`` as a stream."""
    return stream_input(spark, table_path(tables_dir, table_name), table_name)


def read_input(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet data at ``path`` with the schema of the given input table. The path may be a job's output."""
    if _is_job_output(spark, path):
        return Dataset(spark, path, INPUT_TABLE_SCHEMAS[table_name]).read()
    return _repartition_if_needed(
        spark.read.schema(INPUT_TABLE_SCHEMAS[table_name]).parquet(path),
        path,
        table_name,
    )


def stream_input(
    spark: SparkSession,
    path: str,
    table_name: str,
    bytes_per_step: int = MAX_BYTES_PER_TRIGGER,
    file_filter: str = "true",
) -> DataFrame:
    """Like :func:`read_input`, but stream files as they arrive, in micro-batches of bounded size."""
    stream_df = stream_parquet(
        spark,
        path,
        INPUT_TABLE_SCHEMAS[table_name],
        bytes_per_step,
        _is_job_output(spark, path),
    ).filter(file_filter)
    # Don't repartition a folder source: its current size does not predict the size of future micro-batches.
    return (
        stream_df
        if files.is_folder(spark, path)
        else _repartition_if_needed(stream_df, path, table_name)
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    bytes_per_step: int = MAX_BYTES_PER_TRIGGER,
    recursive: bool = False,
) -> DataFrame:
    """Read a Parquet folder or file as a stream. Spark can stream a single file only if its path is a glob."""
    # With the default maxFileAge, Spark would skip late files modified more than a week before the newest one.
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=bytes_per_step,
        maxFileAge="36500d",
        recursiveFileLookup=recursive,
    )
    return reader.parquet(
        path if files.is_folder(spark, path) else f"{path[:-1]}[{path[-1]}]"
    )


def _is_job_output(spark: SparkSession, path: str) -> bool:
    return files.is_folder(spark, path) and files.exists(spark, f"{path}/_commits")


def _repartition_if_needed(df: DataFrame, path: str, table_name: str) -> DataFrame:
    """Repartition a JSON table that has too few row groups to use every core. Large tables are not shuffled."""
    if table_name not in _JSON_TABLE_KEYS:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if files.is_smaller_than(
        df.sparkSession, path, parallelism * _ROW_GROUP_BYTES // 2
    ):
        return df.repartition(parallelism, _JSON_TABLE_KEYS[table_name])
    return df
