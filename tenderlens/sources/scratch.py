"""Scratch space on shared storage, for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from tenderlens.sources import files

_application_folders: WeakKeyDictionary[SparkContext, dict[str, str]] = (
    WeakKeyDictionary()
)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tenderlens-"))
    return context.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's temporary folder on shared storage."""
    parent = shared_folder(spark)
    temp_folders = _application_folders.setdefault(spark.sparkContext, {})
    if parent not in temp_folders:
        temp_folders[parent] = files.make_temporary_folder(spark, parent, "tenderlens")
    return f"{temp_folders[parent]}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    This truncates the lineage and survives executor loss. Unlike ``checkpoint()``, it also gives
    downstream plans column pruning and accurate size statistics for choosing join strategies.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, "step")
    df.write.parquet(folder)
    materialized_df = spark.read.schema(df.schema).parquet(folder)
    _materialized_paths[materialized_df] = folder
    return materialized_df


def release(materialized_df: DataFrame) -> None:
    """Delete the files backing a :func:`materialize` result. The DataFrame must not be read afterwards."""
    files.remove(materialized_df.sparkSession, _materialized_paths.pop(materialized_df))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse across writes, and unpersist it on exit.

    Lost blocks are recomputed from the source.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
