"""Sort-based exact deduplication.

The normalized bytes are range-partitioned on sampled boundaries, Spark's external sort makes equal
texts adjacent, and each text is compared in full with the previous one. Checksums are used only for
partitioning, so hash collisions cannot cause false matches.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.llm.expressions import WHITE_SPACE, remove_chars
from tenderlens.llm.rows import ROW_KEY, select_documents, apply_row_decisions
from tenderlens.sources.scratch import materialize

# A range boundary consists of a prefix of this many bytes plus the checksum. This keeps the sample small
# regardless of text length, while still separating texts that share a prefix.
SPLITTER_BYTES = 32
# The salt bucket size scales with the table so that at most this many groups are salted, into at most
# twice as many buckets. This bounds the size of both broadcasts.
MAX_LARGE_GROUPS = 100_000


def find_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    ignored: str = WHITE_SPACE,
    prefer_longest: bool = False,
    piece_rows: int = 256,
) -> DataFrame:
    """Return ``keep_id``, ``group_size``, ``kept`` and ``digest`` (SHA-256 of the normalized text) per document.

    Texts are duplicates if they match after removing the ``ignored`` characters, so null, empty and blank
    texts form one group. The smallest id is kept; with ``prefer_longest``, the longest original text takes
    priority. Exactly one row per group is kept, even among identical rows.

    To mitigate skew, groups of more than ``piece_rows`` rows are salted into buckets that can be sorted by
    different tasks. The rows kept from those buckets are then sorted and compared in a second pass.
    """
    df = select_documents(docs, id_column, text_column).select(
        "doc_id",
        ROW_KEY,
        (F.length("text") if prefer_longest else F.lit(0)).alias("merit"),
        remove_chars(F.col("text"), ignored).cast("binary").alias("content"),
    )
    df = df.withColumns(
        {
            "lead": F.substring("content", 1, SPLITTER_BYTES),
            "checksum": F.xxhash64("content"),
        }
    )
    salted_df = _salt_large_groups(
        df, max(piece_rows, docs.count() // MAX_LARGE_GROUPS)
    )

    partition_keys = ["lead", "checksum", "piece"]
    is_kept_in_bucket = F.col("kept") & F.col("piece").isNotNull()
    compared_df = _compare_adjacent_rows(
        salted_df.repartitionByRange(*partition_keys), partition_keys
    ).withColumns(
        {
            "digest": F.unhex(F.sha2("content", 256)),
            "content": F.when(is_kept_in_bucket, F.col("content")),
            "group_size": F.lit(1),
        }
    )
    runs_df = materialize(
        _add_run_totals(compared_df, partition_keys)
    ).withColumnRenamed("run", "piece_run")

    merged_df = _add_run_totals(
        _compare_adjacent_rows(runs_df.filter(is_kept_in_bucket), ["checksum"]),
        ["checksum"],
    )
    join_keys = [*partition_keys, "piece_run"]
    group_results_df = merged_df.select(
        *join_keys, F.struct("keep_id", "group_size", "kept").alias("whole")
    )
    return runs_df.join(F.broadcast(group_results_df), join_keys, "left").selectExpr(
        "doc_id",
        ROW_KEY,
        "coalesce(whole.keep_id, keep_id) AS keep_id",
        "coalesce(whole.group_size, group_size) AS group_size",
        "kept AND coalesce(whole.kept, true) AS kept",
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the input rows that :func:`find_exact_duplicates` marks as kept, unchanged."""
    return apply_row_decisions(
        docs, find_exact_duplicates(docs, **options), F.col("kept")
    )


def _salt_large_groups(df: DataFrame, piece_rows: int) -> DataFrame:
    """Add the salt column ``piece``, which spreads rows with a frequent checksum over buckets and is otherwise null."""
    hot_keys = (
        df.groupBy("checksum")
        .agg(F.ceil(F.count("*") / piece_rows).alias("pieces"))
        .filter("pieces > 1")
    )
    # The input partition id spreads even identical rows across buckets, and is stable across task retries.
    salt = F.pmod(F.xxhash64(ROW_KEY, F.spark_partition_id()), "pieces")
    return (
        df.join(F.broadcast(hot_keys), "checksum", "left")
        .withColumn("piece", salt)
        .drop("pieces")
    )


def _compare_adjacent_rows(df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
    """Flag rows whose content differs from the previous row as ``kept``, and number each ``run`` of equal content."""
    window = Window.partitionBy(*partition_keys).orderBy(
        "content", F.desc("merit"), F.asc_nulls_last("doc_id"), ROW_KEY
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged_df = df.withColumn(
        "kept", ~F.lag("content").over(window).eqNullSafe(F.col("content"))
    )
    return flagged_df.withColumn("run", F.count_if("kept").over(cumulative_window))


def _add_run_totals(df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
    """Add each run's ``keep_id`` and total ``group_size`` to its rows, without another shuffle."""
    run_window = Window.partitionBy(*partition_keys, "run")
    keep_id = F.max(F.when(F.col("kept"), F.col("doc_id")))
    return df.withColumns(
        {
            "keep_id": keep_id.over(run_window),
            "group_size": F.sum("group_size").over(run_window),
        }
    )
