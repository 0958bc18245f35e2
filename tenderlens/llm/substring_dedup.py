"""Cross-document substring deduplication by prefix doubling (Karp, Miller and Rosenberg, 1972).

The first level hashes the words of every window of a short initial length. A longer window can be a
duplicate only if both its halves are, so each subsequent level hashes only those candidates, combining the
hashes of their halves without reading the text. Iteration stops when no candidates remain or the target
length is reached. After the first level, two windows are equal if the 64-bit hashes of both halves match.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.llm.batches import (
    slice_batches,
    find_run_starts,
    mix64,
    encode_utf8,
    hash_windows,
)
from tenderlens.llm.expressions import let, find_matches, total
from tenderlens.llm.packets import PACKET_SCHEMA, Exchange
from tenderlens.llm.rows import select_documents
from tenderlens.session import sql_settings
from tenderlens.sources.scratch import materialize, release

# Row indices of the integer matrix that stores one window per column. NAME is the window hash and OWNER the
# document id. PLACE is the offset of the window's first word, with the document variant in the upper 32 bits.
NAME, SECOND_HALF, OWNER, PLACE, STATE = range(5)
# Window states: no duplicate found yet, duplicated only in later documents, or present in an earlier document.
ALONE, FIRST, LATER = range(3)

_BYTES_PER_WORD = 6
_MAX_ID = (1 << 63) - 1
# Each level is materialized before the next starts, so its shuffle files can be deleted immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Applies a function to the duplicate windows, in batches of whole documents, with the given output schema.
RepeatedWindowReader = Callable[[Callable[[np.ndarray], pa.Table], str], DataFrame]


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 50,
    first_length: int = 16,
    id_column: str = "doc_id",
    text_column: str = "text",
    exchange: Exchange = Exchange(),
) -> DataFrame:
    """Remove from ``text`` every word covered by a ``window`` that also occurs in a document with a smaller id.

    Also returns ``n_words``, ``n_removed`` and the ``removed`` spans as zero-based, end-exclusive word
    offsets. Windows are matched on the original input, and retained words keep their trailing whitespace.
    Texts shorter than a window are unchanged, and rows with the same id are not deduplicated against each
    other. Ids must be integers. Level lengths are derived by halving ``window``, rounding up, until it is
    at most ``first_length`` (13, 25, 50 by default).
    """
    if min(window, first_length) < 1:
        raise ValueError("A window needs at least one word")
    lengths = [window]
    while lengths[0] > first_length:
        lengths.insert(0, (lengths[0] + 1) // 2)

    keyed_df, estimated_words = _assign_document_keys(
        select_documents(docs, id_column, text_column)
    )
    schema = "owner long, variant long, removed array<struct<start: int, end: int>>"
    spans_df = docs.sparkSession.createDataFrame([], schema)
    for length, map_duplicates in _iter_levels(
        keyed_df, estimated_words, lengths, exchange
    ):
        if length == window:
            spans_df = _materialize_with_cleanup(
                map_duplicates(
                    lambda windows: _merge_duplicate_spans(windows, window), schema
                )
            )

    joined_df = keyed_df.join(
        spans_df.hint("shuffle_hash"), ["owner", "variant"], "left"
    )
    joined_df = joined_df.withColumn("removed", F.coalesce("removed", F.array()))
    return joined_df.select(
        "doc_id",
        F.inline(F.array(_remove_spans(F.col("text"), F.col("removed")))),
        "removed",
    )


def find_longest_repeats(
    docs: DataFrame,
    first_length: int = 16,
    id_column: str = "doc_id",
    text_column: str = "text",
    exchange: Exchange = Exchange(),
) -> DataFrame:
    """Return each document's ``shared_words``: the largest shared window length ``first_length * 2**k``, or 0.

    When non-zero, the longest passage shared with another document has at least that many words and fewer
    than twice as many, which helps to choose the window for :func:`remove_duplicate_substrings`.
    """

    def get_document_keys(windows: np.ndarray) -> pa.Table:
        return pa.table(
            list(np.unique([windows[OWNER], windows[PLACE] >> 32], axis=1)),
            ["owner", "variant"],
        )

    keyed_df, estimated_words = _assign_document_keys(
        select_documents(docs, id_column, text_column)
    )
    level_dfs = [keyed_df.select("owner", "variant", F.lit(0).alias("length"))]
    for length, map_duplicates in _iter_levels(
        keyed_df,
        estimated_words,
        (first_length << level for level in count()),
        exchange,
    ):
        level_dfs.append(
            _materialize_with_cleanup(
                map_duplicates(get_document_keys, "owner long, variant long")
            ).withColumn("length", F.lit(length))
        )
    longest_df = (
        reduce(DataFrame.union, level_dfs)
        .groupBy("owner", "variant")
        .agg(F.max("length").alias("shared_words"))
    )
    return keyed_df.join(longest_df, ["owner", "variant"]).select(
        "doc_id", "shared_words"
    )


def _assign_document_keys(df: DataFrame) -> tuple[DataFrame, int]:
    """Add ``owner`` (the id) and ``variant`` (distinguishes texts sharing an id), and estimate the total word count."""
    df = df.select(
        "doc_id",
        "text",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)).alias("owner"),
    )
    total_bytes, has_duplicate_ids = df.selectExpr(
        "sum(octet_length(text))", "count(*) > count(DISTINCT owner)"
    ).first()
    variant = (
        F.shiftright(F.xxhash64("text"), 32)
        if has_duplicate_ids
        else F.lit(0).cast("long")
    )
    return df.withColumn("variant", variant), (total_bytes or 0) // _BYTES_PER_WORD


def _iter_levels(
    df: DataFrame, n_windows: int, lengths: Iterable[int], exchange: Exchange
) -> Iterator[tuple[int, RepeatedWindowReader]]:
    """Yield each length with a reader for the windows shared by two or more documents, until none remain.

    Each reader is valid only until the next level is requested.
    """
    current_df = map_duplicates = None
    for previous_length, length in pairwise(chain([0], lengths)):
        level_exchange = exchange.sized_for(n_windows, df.sparkSession)
        if map_duplicates is None:
            candidates_df = df.select("owner", "variant", "text").mapInArrow(
                _make_initial_windows(length, level_exchange), PACKET_SCHEMA
            )
        else:
            candidates_df = map_duplicates(
                _extend_windows(length - previous_length, level_exchange), PACKET_SCHEMA
            )
        previous_df = current_df
        current_df = _materialize_with_cleanup(
            level_exchange.gather(
                candidates_df,
                _window_partition_key,
                _keep_repeated(level_exchange),
                PACKET_SCHEMA,
            )
        )
        if previous_df is not None:
            release(previous_df)
        n_windows = current_df.agg(F.sum("size")).first()[0]
        if not n_windows:
            break
        map_duplicates = partial(
            level_exchange.gather, current_df, _document_partition_key
        )
        yield length, map_duplicates
    release(current_df)


def _materialize_with_cleanup(df: DataFrame) -> DataFrame:
    with sql_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def _make_initial_windows(
    length: int, exchange: Exchange
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def build_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(
            batches, "text", exchange.bucket_size * _BYTES_PER_WORD
        ):
            hashes = [
                list(hash_windows(text.split(), length))
                for text in encode_utf8(batch["text"])
            ]
            counts = np.array([sum(map(len, chunks)) for chunks in hashes])
            if not counts.any():
                continue
            windows = np.zeros((STATE + 1, counts.sum()), np.int64)
            windows[NAME] = np.concatenate(
                [chunk for chunks in hashes for chunk in chunks]
            ).view(np.int64)
            windows[OWNER] = np.repeat(batch["owner"].to_numpy(), counts)
            base_offsets = (batch["variant"].to_numpy() << 32) - (
                np.cumsum(counts) - counts
            )
            windows[PLACE] = np.repeat(base_offsets, counts) + np.arange(counts.sum())
            yield from exchange.deal(
                _compare(windows), _window_partition_key
            ).to_batches()

    return build_windows


def _extend_windows(step: int, exchange: Exchange) -> Callable[[np.ndarray], pa.Table]:
    """Return a function that joins each duplicate window with the duplicate starting ``step`` words later, if any."""

    def extend(windows: np.ndarray) -> pa.Table:
        windows, positions = _sort_by_position(windows)
        right_indices = np.minimum(
            np.searchsorted(positions, positions + step), len(positions) - 1
        )
        left_indices = np.flatnonzero(positions[right_indices] == positions + step)
        extended = windows.take(left_indices, axis=1)
        extended[SECOND_HALF] = windows[NAME][right_indices[left_indices]]
        extended[NAME] = _hash(_hash(extended[NAME]) + extended[SECOND_HALF])
        extended[STATE] = ALONE
        return exchange.deal(_compare(extended), _window_partition_key)

    return extend


def _keep_repeated(exchange: Exchange) -> Callable[[np.ndarray], pa.Table]:
    def select_duplicates(windows: np.ndarray) -> pa.Table:
        duplicates = windows.compress(_compare(windows)[STATE] != ALONE, axis=1)
        duplicates[SECOND_HALF] = 0
        return exchange.deal(duplicates, _document_partition_key)

    return select_duplicates


def _compare(windows: np.ndarray) -> np.ndarray:
    """Promote the state of cross-document duplicate windows in place. Runs both before and after the shuffle."""
    order = np.argsort(windows[NAME])
    starts = find_run_starts(
        hashes := windows[NAME][order], windows[SECOND_HALF][order]
    )
    if len(starts) > len(find_run_starts(hashes)):
        # Hash collision: also sort by the second half's hash so that equal windows are adjacent.
        order = np.lexsort(windows[[SECOND_HALF, NAME]])
        starts = find_run_starts(windows[NAME][order], windows[SECOND_HALF][order])
    doc_ids = windows[OWNER][order]
    group_sizes = np.diff(starts, append=len(order))
    is_later = doc_ids > np.repeat(np.minimum.reduceat(doc_ids, starts), group_sizes)
    is_shared = np.repeat(np.logical_or.reduceat(is_later, starts), group_sizes)
    indices = order[is_shared]
    windows[STATE][indices] = np.maximum(
        windows[STATE][indices], np.where(is_later[is_shared], LATER, FIRST)
    )
    return windows


def _window_partition_key(windows: np.ndarray) -> np.ndarray:
    """Return partition keys that co-locate equal windows, except those already marked ``LATER``.

    This limits skew: each task sends only one document's occurrences of a frequent window to its hash partition.
    """
    return np.where(
        windows[STATE] == LATER, _hash(windows[OWNER]) + windows[PLACE], windows[NAME]
    )


def _document_partition_key(windows: np.ndarray) -> np.ndarray:
    return _hash(windows[OWNER]) + (windows[PLACE] >> 32)


def _hash(values: np.ndarray) -> np.ndarray:
    return mix64(values.view(np.uint64)).view(np.int64)


def _sort_by_position(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted windows and their ascending global positions, with documents spaced 2^32 words apart."""
    windows = windows.take(np.lexsort(windows[[PLACE, OWNER]]), axis=1)
    is_document_start = np.zeros(windows.shape[1], np.int64)
    is_document_start[find_run_starts(windows[OWNER], windows[PLACE] >> 32)] = 1
    return windows, (np.cumsum(is_document_start) << 32) + (windows[PLACE] & 0xFFFFFFFF)


def _merge_duplicate_spans(windows: np.ndarray, length: int) -> pa.Table:
    """Merge the windows that also occur in an earlier document into contiguous spans per document."""
    windows, positions = _sort_by_position(
        windows.compress(windows[STATE] == LATER, axis=1)
    )
    is_start = np.diff(positions, prepend=0) > length
    doc_ids = windows[OWNER][is_start]
    first = windows[PLACE][is_start]
    last = windows[PLACE][np.roll(is_start, -1)]
    spans = pa.StructArray.from_arrays(
        [first.astype(np.int32), (last + length).astype(np.int32)], ["start", "end"]
    )
    doc_starts = find_run_starts(doc_ids, first >> 32)
    removed = pa.ListArray.from_arrays(
        np.append(doc_starts, len(spans)).astype(np.int32), spans
    )
    return pa.table(
        [doc_ids[doc_starts], first[doc_starts] >> 32, removed],
        ["owner", "variant", "removed"],
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def remove_from_tokens(tokens: Column) -> Column:
        starts = F.array_prepend(spans.end, 0)
        ends = F.array_append(spans.start, F.size(tokens))
        segments = F.zip_with(
            starts,
            ends,
            lambda start, end: F.concat_ws("", F.slice(tokens, start + 1, end - start)),
        )
        return F.struct(
            F.when(F.size(spans) == 0, text)
            .otherwise(F.concat_ws("", segments))
            .alias("text"),
            F.size(tokens).cast("long").alias("n_words"),
            total(F.transform(spans, lambda span: span.end - span.start)).alias(
                "n_removed"
            ),
        )

    return let(find_matches(text, r"\S+\s*"), remove_from_tokens)
