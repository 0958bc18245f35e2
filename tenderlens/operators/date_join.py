"""A join that keeps awards clustered by date, so they can be written without another shuffle."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.operators.relational import null_safe_join
from tenderlens.session import get_setting_bytes

_BYTES_PER_AWARD = 256
_LEAST_TASK_AWARDS = 10_000
# Opening a date's output file takes about as long as writing this many awards.
_FILE_AWARDS = 2000


class _PartitionPlan(NamedTuple):
    """Partition assignments. ``dates`` holds each date's first partition (``_first_task``) and count (``_tasks``)."""

    dates: DataFrame
    task_count: int
    task_awards: int


def join_by_date(
    awards: DataFrame,
    totals: DataFrame,
    keys: Sequence[str],
    size: str,
    date_counts: DataFrame,
) -> DataFrame:
    """Left join ``awards`` to ``totals`` on award date and ``keys``, using null-safe equality.

    ``totals`` has one row per join key, and its ``size`` column is an upper bound on the matching awards.
    ``date_counts`` holds the award count per date. Small dates share a partition and large ones are split
    by key hash, so partition size does not grow with the input. Hot keys, which may fill over a quarter of
    a partition, use a broadcast join instead and are spread across all partitions for their date.
    """
    plan, keys = _plan_partitions(date_counts), ["award_date", *keys]

    def repartition(df: DataFrame, hash_col: Column) -> DataFrame:
        with_plan = null_safe_join(df, F.broadcast(plan.dates), ["award_date"])
        partition_id = (F.col("_first_task") + F.pmod(hash_col, F.col("_tasks"))).cast(
            "int"
        )
        return with_plan.select(
            *df.columns, partition_id.alias("_task")
        ).repartitionById(plan.task_count, "_task")

    is_hot = F.col(size) > plan.task_awards // 4
    key_hash = F.xxhash64(*keys)
    hot_names = {name: f"_hot_{name}" for name in totals.columns if name not in keys}
    with_hot_totals = null_safe_join(
        awards, F.broadcast(totals.filter(is_hot).withColumnsRenamed(hot_names)), keys
    )
    left = repartition(
        with_hot_totals,
        F.when(F.col(hot_names[size]) > 0, F.xxhash64("object_key")).otherwise(
            key_hash
        ),
    )
    right_names = {key: f"_right_{key}" for key in [*keys, "_task"]}
    right = (
        repartition(totals.filter(~is_hot), key_hash)
        .withColumnsRenamed(right_names)
        .hint("shuffle_hash")
    )
    # Spark only recognizes the two sides as co-partitioned if _task is compared with = rather than <=>.
    condition = " AND ".join(
        f"{key} {'<=>' if key in keys else '='} {alias}"
        for key, alias in right_names.items()
    )
    return (
        left.join(right, F.expr(condition), "left")
        .withColumns(
            {name: F.coalesce(hot_name, name) for name, hot_name in hot_names.items()}
        )
        .drop("_task", *right_names.values(), *hot_names.values())
    )


def _plan_partitions(date_counts: DataFrame) -> _PartitionPlan:
    """Pack dates into partitions in order, targeting one core's share of the work up to the session's advisory size."""
    spark = date_counts.sparkSession
    # Safe to collect: at most one row per calendar day.
    counts = (
        date_counts.toDF("day", "awards")
        .selectExpr("unix_date(day) AS day", "awards")
        .collect()
    )
    rows_per_core = math.ceil(
        sum(row.awards + _FILE_AWARDS for row in counts)
        / spark.sparkContext.defaultParallelism
    )
    advisory_rows = (
        get_setting_bytes(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes")
        // _BYTES_PER_AWARD
    )
    target_rows = max(min(rows_per_core, advisory_rows), _LEAST_TASK_AWARDS)

    dates, partition_id, partition_size = [], 0, 0
    for day, award_count in sorted(counts, key=lambda row: (row.day is None, row.day)):
        if partition_size and partition_size + award_count > target_rows:
            partition_id, partition_size = partition_id + 1, 0
        num_partitions = math.ceil(award_count / target_rows)
        dates.append(
            {"award_date": day, "_first_task": partition_id, "_tasks": num_partitions}
        )
        partition_id = partition_id + num_partitions - 1
        partition_size = partition_size + award_count + _FILE_AWARDS
    schema = pa.schema(
        {"award_date": pa.date32(), "_first_task": pa.int32(), "_tasks": pa.int32()}
    )
    return _PartitionPlan(
        spark.createDataFrame(pa.Table.from_pylist(dates, schema)),
        partition_id + 1,
        target_rows,
    )
