"""Join group totals back to their rows when the join keys may be skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.operators.relational import null_safe_join
from tenderlens.session import fits_in_broadcast

HOT_GROUP_ROWS = 10_000
MOST_HOT_GROUPS = 1000
MOST_BROADCAST_BYTES = 64 << 20


def measure_size_bytes(df: DataFrame) -> int:
    """Return the uncompressed size of a DataFrame of strings and numbers, used to decide whether to broadcast it."""
    size_exprs = (
        f"coalesce(octet_length({name}), 0)" if dtype == "string" else "8"
        for name, dtype in df.dtypes
    )
    return df.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0] or 0


def join_skewed_totals(
    rows: DataFrame,
    totals: DataFrame,
    join_keys: Sequence[str],
    size: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Perform a null-safe left join to ``totals``, which has one row per key with its row count in column ``size``.

    Totals for up to ``MOST_HOT_GROUPS`` of the largest groups are broadcast. Rows in those groups are
    then salted to spread them across all tasks of the shuffle join that handles the remaining groups.
    Each remaining group holds under 0.1% of the rows, and adaptive query execution splits it if needed.

    Spark has no useful size estimate for a join result. If ``rows`` is one, pass an equally large table as ``like``.
    """
    if fits_in_broadcast(rows if like is None else like) or fits_in_broadcast(totals):
        return null_safe_join(rows, totals, join_keys)
    hot_aliases = {
        name: f"_hot_{name}" for name in totals.columns if name not in join_keys
    }
    hot_totals = (
        totals.filter(f"{size} > {HOT_GROUP_ROWS}")
        .orderBy(F.desc(size))
        .limit(MOST_HOT_GROUPS)
    )
    joined = null_safe_join(
        rows, F.broadcast(hot_totals.withColumnsRenamed(hot_aliases)), join_keys
    )
    # Salt by input partition ID, which spreads even identical rows and is stable across task retries.
    salted = joined.withColumn(
        "_salt", F.expr(f"if({hot_aliases[size]} > 0, spark_partition_id(), NULL)")
    )
    # Reference ``size`` so it is not pruned from this branch only, letting both uses of the totals share shuffles.
    unsalted_totals = totals.withColumn("_salt", F.expr(f"if({size} > 0, NULL, -1)"))
    return (
        null_safe_join(salted, unsalted_totals, [*join_keys, "_salt"])
        .withColumns(
            {
                name: F.coalesce(hot_alias, name)
                for name, hot_alias in hot_aliases.items()
            }
        )
        .drop("_salt", *hot_aliases.values())
    )
