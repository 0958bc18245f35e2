"""Exact similarity self-join for strings within an edit distance of two.

If a string is split into five segments, two edits leave at least three of them unchanged. Each
string is therefore assigned to one block per pair of excluded segments, with the other three as the
blocking key, and only strings in the same block are compared. Oversized blocks are subdivided rather
than compared or truncated: their members differ only in the excluded segments, so those are split
into five again, until the block is small or the remainder is so short that all members match.
"""

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame

from tenderlens.session import sql_settings
from tenderlens.sources.scratch import materialize, release

MAX_EDIT_DISTANCE = 2
NUM_SEGMENTS = 5

_ROWS_PER_TASK = 400_000
# Average number of sub-blocks that an entry is assigned to.
_BLOCKS_PER_ENTRY = 16


def find_similar_pairs(texts: DataFrame, crowd: int = 32) -> DataFrame:
    """Return every similar pair ``text_a < text_b`` in the ``text`` column, with its ``edit_distance``.

    Each string is a member of the blocks for its own length and probes those for slightly shorter strings.
    """
    surplus_sql = (
        f"explode(sequence(0, least({MAX_EDIT_DISTANCE}, length(text)))) AS surplus"
    )
    entries = (
        texts.distinct()
        .selectExpr("*", surplus_sql)
        .selectExpr(
            "text",
            "text AS rest",
            "surplus",
            "surplus = 0 AS is_member",
            "bigint(length(text) - surplus) AS block",
        )
    )
    entries, pair_dfs = materialize(entries), []
    while entries is not None:
        pairs, remaining_entries = _search_blocks(entries, crowd)
        release(entries)
        entries = remaining_entries
        pair_dfs.append(pairs)
    pairs = reduce(DataFrame.union, pair_dfs)
    return pairs.repartition(
        _estimate_num_partitions(pairs), "text_a", "text_b"
    ).distinct()


def _estimate_num_partitions(df: DataFrame, fanout: int = 1) -> int:
    """Estimate the partition count for a fixed number of rows per task after each row expands to ``fanout`` rows."""
    return max(
        df.count() * fanout // _ROWS_PER_TASK + 1,
        df.sparkSession.sparkContext.defaultParallelism,
    )


def _search_blocks(
    entries: DataFrame, crowd: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split the blocks once and return the pairs from small blocks and the entries of oversized blocks, if any."""
    # Entries fan out and compress well, so Spark's size-based partitioning would put far too many in each task.
    num_tasks = _estimate_num_partitions(entries, _BLOCKS_PER_ENTRY)
    conf = {
        "spark.sql.shuffle.partitions": str(num_tasks),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with sql_settings(entries.sparkSession, conf):
        blocks = _split_blocks(entries.repartition(num_tasks, "text"))
        splittable = blocks.filter(f"is_member AND length(rest) > {MAX_EDIT_DISTANCE}")
        oversized = materialize(
            splittable.groupBy("block")
            .count()
            .filter(f"count > {crowd}")
            .select("block")
        )
        pairs = materialize(
            _compare(blocks.join(oversized, "block", "anti")).distinct()
        )
        return pairs, (
            None
            if oversized.isEmpty()
            else materialize(blocks.join(oversized, "block", "semi").distinct())
        )


def _build_alignments_sql(surplus: int) -> str:
    """Build SQL listing the ways to exclude two segments of a string ``surplus`` characters longer than block members.

    ``shift`` is the length change in the first excluded segment. It only matters if the two are not adjacent.
    """
    alignments = [
        f"struct({first} AS first, {second} AS second, {shift} AS shift)"
        for first, second in combinations(range(NUM_SEGMENTS), 2)
        for shift in ([0] if second == first + 1 else range(surplus - 1, 2))
    ]
    return f"array({', '.join(alignments)})"


def _split_blocks(entries: DataFrame) -> DataFrame:
    """Assign each entry to its sub-blocks, setting ``rest`` to the segments excluded from the blocking key."""
    alignments = ", ".join(map(_build_alignments_sql, range(MAX_EDIT_DISTANCE + 1)))

    def offset_sql(segment: str) -> str:
        return f"int(({segment}) * width div {NUM_SEGMENTS})"

    def substring_sql(start: str, end: str) -> str:
        return f"substr(rest, {start} + 1, {end} - {start})"

    key_segments_sql = f"left(rest, start_1), {substring_sql('end_1', 'start_2')}, substr(rest, end_2 + 1)"
    return (
        entries.selectExpr("*", "length(rest) - surplus AS width")
        .selectExpr("*", f"inline(array({alignments})[surplus])")
        .selectExpr(
            "*",
            f"{offset_sql('first')} AS start_1",
            f"{offset_sql('first + 1')} + shift AS end_1",
            f"{offset_sql('second')} + shift AS start_2",
            f"{offset_sql('second + 1')} + surplus AS end_2",
        )
        .filter("start_1 <= end_1 AND start_2 <= end_2")
        .selectExpr(
            "text",
            f"{substring_sql('start_1', 'end_1')} || {substring_sql('start_2', 'end_2')} AS rest",
            "surplus",
            "is_member AND shift = 0 AS is_member",
            f"xxhash64(block, first, second, {key_segments_sql}) AS block",
        )
    )


def _compare(blocks: DataFrame) -> DataFrame:
    """Compare each entry with the members of its block and return the pairs within the maximum edit distance."""
    members = blocks.filter("is_member").selectExpr("block", "text AS member")
    return (
        blocks.join(members.hint("merge"), "block")
        .filter("surplus > 0 OR text < member")
        .selectExpr(
            "least(text, member) AS text_a",
            "greatest(text, member) AS text_b",
            f"levenshtein(text, member, {MAX_EDIT_DISTANCE}) AS edit_distance",
        )
        .filter("edit_distance > 0")
    )
