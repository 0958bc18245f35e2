"""Helpers for selecting an operator's input columns and applying its decisions back to the source table.

Operators work on narrow projections. Each projected row carries ``ROW_KEY``, a 128-bit hash of the full
input row, which serves as the join key even when ids are null or duplicated.
"""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

ROW_KEY = "row_key"
_REPEAT_CHUNK_SIZE = 1 << 16


def select_with_row_key(table: DataFrame, **columns: str) -> DataFrame:
    """Select the given columns, aliased to their keyword names, and add ``ROW_KEY``.

    Column names must match exactly. If a name is duplicated, the first matching column is used.
    """
    if missing := [name for name in columns.values() if name not in table.columns]:
        raise ValueError(
            f"The table has no column {missing[0]!r}, only {table.columns}"
        )
    positional_df = _rename_by_position(table)
    selected_columns = [
        positional_df[table.columns.index(name)].alias(alias)
        for alias, name in columns.items()
    ]
    return positional_df.select(*selected_columns, _row_key(positional_df))


def select_documents(
    table: DataFrame, id_column: str, text_column: str, **extra_columns: str
) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and any ``extra_columns`` using :func:`select_with_row_key`."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return select_with_row_key(
        table, doc_id=id_column, text=text_column, **extra_columns
    ).withColumn("text", text)


def apply_row_decisions(
    table: DataFrame, decisions_df: DataFrame, copies: Column
) -> DataFrame:
    """Return each row of ``table`` unchanged, repeated ``copies`` times as evaluated on its row in ``decisions_df``."""
    positional_df = _rename_by_position(table)
    # Join on the key's fields: joining on the struct would add a cast and cause a second shuffle.
    join_keys = ["high", "low"]
    counts_df = decisions_df.select(f"{ROW_KEY}.*", copies.cast("long").alias("copies"))
    counts_df = (
        counts_df.groupBy(*join_keys)
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 0")
    )
    keyed_df = positional_df.select("*", _row_key(positional_df)).select(
        *positional_df.columns, f"{ROW_KEY}.*"
    )
    matched_df = keyed_df.dropDuplicates(join_keys).join(counts_df, join_keys)
    return (
        repeat_rows(matched_df, "copies", "copy")
        .select(*positional_df.columns)
        .toDF(*table.columns)
    )


def repeat_rows(df: DataFrame, count_column: str, index_column: str) -> DataFrame:
    """Repeat each row ``count_column`` times, numbering the copies from 0 in ``index_column``.

    Counts must be at least 1. Rows are exploded in chunks to avoid building large arrays.
    """
    chunks_df = df.withColumn(
        index_column,
        F.explode(F.expr(f"sequence(0L, {count_column} - 1, {_REPEAT_CHUNK_SIZE})")),
    )
    indices = F.expr(
        f"sequence({index_column}, least({index_column} + {_REPEAT_CHUNK_SIZE}, {count_column}) - 1)"
    )
    return chunks_df.withColumn(index_column, F.explode(indices))


def literal_table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Embed a small table in the query plan. Unlike ``createDataFrame``, this starts no Python workers."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(struct_type.names, row)) for row in rows])
    return spark.range(0, 1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(struct_type)))
    )


def _rename_by_position(table: DataFrame) -> DataFrame:
    return table.toDF(*(f"c{position}" for position in range(len(table.columns))))


def _row_key(positional_df: DataFrame) -> Column:
    # Cast to string because not every type is hashable. xxhash64 skips nulls, so add a null flag per column.
    hash_args = ", ".join(
        f"{name} IS NULL, CAST({name} AS STRING)" for name in positional_df.columns
    )
    return F.expr(
        f"named_struct('high', xxhash64(0, {hash_args}), 'low', xxhash64(1, {hash_args}))"
    ).alias(ROW_KEY)
