"""Running totals and ranks within groups of any size.

A standard window sorts an entire group in one task. These operators range-partition the rows into
slices of similar size, apply the window to each slice, and use per-slice subtotals to carry results
across slice boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.operators.relational import null_safe_join
from tenderlens.sources.scratch import materialize

SLICE_COLUMN = "_slice"


def split_off_large_groups(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups small enough for a standard window (up to ``max_rows``) and larger groups, if any."""
    hashed = df.withColumn("_group", F.xxhash64(*keys))
    hot_keys = materialize(
        hashed.groupBy("_group").count().filter(f"count > {max_rows}").select("_group")
    )
    if hot_keys.isEmpty():
        return df, None
    return hashed.join(hot_keys, "_group", "anti").drop("_group"), hashed.join(
        hot_keys, "_group", "semi"
    ).drop("_group")


def assign_range_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Range-partition by ``keys`` and ``order``, adding the non-decreasing partition id as ``SLICE_COLUMN``.

    Range boundaries are sampled, so the result is materialized to give all consumers the same slices.
    """
    return materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            SLICE_COLUMN, F.spark_partition_id()
        )
    )


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    value_col: str,
    name: str,
) -> DataFrame:
    """Add a running sum of ``value_col`` per group, including the current row. ``order`` must have no ties."""
    sliced = assign_range_slices(df, keys, order)
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sliced.groupBy(*keys, SLICE_COLUMN)
        .agg(F.sum(value_col).alias("_subtotal"))
        .select(
            *keys,
            SLICE_COLUMN,
            F.sum("_subtotal").over(preceding_slices).alias("_carried"),
        )
        .filter("_carried IS NOT NULL")
    )
    cumulative = (
        Window.partitionBy(*keys, SLICE_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # At most one group spans each slice boundary, so the broadcast has fewer rows than there are slices.
    return (
        null_safe_join(sliced, F.broadcast(offsets), [*keys, SLICE_COLUMN])
        .withColumn(
            name, F.sum(value_col).over(cumulative) + F.coalesce("_carried", F.lit(0))
        )
        .drop(SLICE_COLUMN, "_carried")
    )


def with_global_rank(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add a global row number starting at 1. ``order`` may have ties only between identical rows.

    Duplicates are aggregated into counts and then expanded in blocks, so they too can span partitions.
    """
    block_size = 1 << 16
    blocks = (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn(
            "_skipped", F.explode(F.expr(f"sequence(0L, _copies - 1, {block_size})"))
        )
        .withColumn("_copies", F.expr(f"least(_copies - _skipped, {block_size})"))
    )
    ranked_blocks = with_running_sum(
        blocks, [], [*order, F.asc("_skipped")], "_copies", "_last"
    )
    return ranked_blocks.select(
        F.explode(F.expr("sequence(_last - _copies + 1, _last)")).alias(name),
        *df.columns,
    )
