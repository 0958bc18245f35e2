"""Relational helpers shared by the other operators."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.functions.json_text import parse_with_end_marker, extract_single_object


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping only the left side's key columns.

    Adaptive query execution splits a skewed partition only if both sides are shuffled for the join itself.
    Null-safe keys force that shuffle, whereas a plain join with an aggregate would reuse its partitioning.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {right_key}" for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), F.expr(condition), how).drop(
        *right_keys.values()
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows for each key, numbered from 1 in ``rank_column``.

    Spark applies the limit in every task before the shuffle, which reduces the rows shuffled for a hot key.
    """
    ranked = df.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(f"{rank_column} <= {n}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``."""
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def ascending_nulls_last(*names: str) -> list[Column]:
    """Return an ascending, nulls-last sort expression for each column in ``names``."""
    return [F.asc_nulls_last(name) for name in names]


def date_filter(column: str, dates: Sequence[date | str | None]) -> str:
    """Build a SQL predicate that checks whether ``column`` is in ``dates``. A None entry matches null dates."""
    date_literals = ", ".join(f"DATE '{day}'" for day in dates if day is not None)
    in_predicate = (
        f"{column} IS NOT NULL AND {column} IN ({date_literals})"
        if date_literals
        else "false"
    )
    return (
        f"({column} IS NULL OR {in_predicate})"
        if None in dates
        else f"({in_predicate})"
    )


def build_date_pruning_filter(
    df: DataFrame, column: str, max_in_list_size: int = 1000
) -> str:
    """Build a SQL predicate covering the dates in ``df``: an IN list if there are few, otherwise a range.

    Unlike a join, the predicate is pushed down to the scan. Apply it before the semi-join that selects the exact rows.
    """
    dates = df.select(column).distinct().take(max_in_list_size + 1)
    if len(dates) <= max_in_list_size:
        return date_filter(column, [day for (day,) in dates])
    min_date, max_date = df.select(F.min(column), F.max(column)).first()
    return f"({column} IS NULL OR {column} BETWEEN DATE '{min_date}' AND DATE '{max_date}')"


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that they are evaluated only once per row.

    Catalyst inlines a plain projection into every filter pushed through it. It does not inline
    generator output, and a one-element generator stays within whole-stage codegen.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )


def with_json_object(
    df: DataFrame,
    name: str,
    text: Column,
    schema: str | None = None,
    exact: Sequence[str] = (),
) -> DataFrame:
    """Parse ``text`` into column ``name``, as a struct with ``schema`` or as a map if no schema is given.

    The value is null unless ``text`` is exactly one JSON object. Numbers in ``exact`` fields keep their original text.
    """
    parsed = evaluate_once(
        df.withColumn("_text", text),
        _parsed=F.expr(parse_with_end_marker("_text", schema, exact)),
    )
    return parsed.withColumn(name, F.expr(extract_single_object("_parsed"))).drop(
        "_text", "_parsed"
    )
