"""Near-duplicate detection with SimHash (Charikar, 2002), using an exact, tiled fingerprint comparison.

Distinct fingerprints are grouped into tiles by popcount. The difference in popcount is a lower bound on
Hamming distance, so tile pairs whose popcounts differ by more than the radius are pruned. The remaining
pairs are distributed across tasks and compared exhaustively using XOR and popcount.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.llm.batches import map_columns, encode_utf8, hash_windows
from tenderlens.llm.rows import ROW_KEY, select_documents, apply_row_decisions
from tenderlens.operators.components import connected_components
from tenderlens.operators.skew import join_skewed_totals
from tenderlens.sources.scratch import materialize

FINGERPRINT_BITS = 64
# Tile rows compared per batch, sized so that the distance matrix fits in the CPU cache.
_ROWS_PER_BATCH = 32
_COMPARISONS_PER_TASK = 1 << 34


def find_near_copies(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    radius: int = 3,
    **tiling: int,
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Documents are linked if their fingerprints are within Hamming distance ``radius``. Texts without words
    have fingerprint 0 and are linked like any other. Fingerprints are deduplicated before comparison.
    A component whose ids are all null has a null id. ``tiling`` is passed to :func:`link_fingerprints`.
    """
    fingerprints_df = materialize(
        fingerprint_documents(docs, id_column, text_column, shingle_words)
    )
    members_df, components_df = _find_components(fingerprints_df, radius, tiling)
    labels_df = join_skewed_totals(members_df, components_df, ["component"], "members")
    labels_df = labels_df.selectExpr(
        "fingerprint", "copies", "keeper.doc_id AS component_id"
    )
    return join_skewed_totals(
        fingerprints_df, labels_df, ["fingerprint"], "copies"
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    radius: int = 3,
    **tiling: int,
) -> DataFrame:
    """Return the row with the smallest id, unchanged, from each component found by :func:`find_near_copies`."""
    fingerprints_df = materialize(
        fingerprint_documents(docs, id_column, text_column, shingle_words)
    )
    _, components_df = _find_components(fingerprints_df, radius, tiling)
    return apply_row_decisions(
        docs, components_df.select(f"keeper.{ROW_KEY}"), F.lit(1)
    )


def fingerprint_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
) -> DataFrame:
    """Compute each document's SimHash ``fingerprint``: the bits set in more than half of its shingle hashes.

    Only ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than
    ``shingle_words`` is treated as a single shingle.
    """

    def compute_simhash(text: bytes) -> bytes:
        words = text.lower().split()
        bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
        n_shingles = 0
        for hashes in hash_windows(words, min(shingle_words, len(words) or 1)):
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, FINGERPRINT_BITS)
                .sum(axis=0, dtype=np.int32)
            )
            n_shingles += len(hashes)
        return np.packbits(2 * bit_counts > n_shingles).tobytes()

    def fingerprint_batch(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                np.frombuffer(
                    b"".join(map(compute_simhash, encode_utf8(texts))), np.int64
                )
            )
        ]

    return map_columns(
        select_documents(docs, id_column, text_column),
        ["text"],
        "fingerprint long",
        fingerprint_batch,
    )


def link_fingerprints(
    distinct_df: DataFrame, radius: int, tile_size: int = 4096, lane_size: int = 1 << 16
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connectivity as all distinct ``fingerprint`` pairs within ``radius``.

    Each tile pair emits a spanning forest of its matches, so a dense cluster yields fewer edges than
    the two tiles have members. Tiles hold up to roughly ``tile_size`` fingerprints and are compared only
    within the same LSH bucket (``lane``); see :func:`_assign_lsh_buckets`.
    """
    if not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError(f"The radius must lie between 0 and {FINGERPRINT_BITS - 1}")
    block_keys = ["band", "lane", "ones"]
    bucketed_df = distinct_df.select(
        "fingerprint",
        F.bit_count("fingerprint").alias("ones"),
        F.posexplode(_assign_lsh_buckets(distinct_df.count(), radius, lane_size)).alias(
            "band", "lane"
        ),
    )
    block_sizes_df = (
        bucketed_df.groupBy(*block_keys)
        .count()
        .withColumn("tiles", F.ceil(F.col("count") / tile_size))
    )
    tiles_df = materialize(
        join_skewed_totals(bucketed_df, block_sizes_df, block_keys, "count")
        .groupBy(
            *block_keys,
            "tiles",
            F.pmod(F.xxhash64("fingerprint"), "tiles").alias("tile"),
        )
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    probe_df = tiles_df.selectExpr(
        "band",
        "lane",
        f"explode(sequence(ones, ones + {radius})) AS ones",
        "struct(ones, tile) AS home",
        "members AS visitors",
    )
    tile_pairs_df = (
        probe_df.join(tiles_df.select(*block_keys, "tiles").distinct(), block_keys)
        .withColumn(
            "tile",
            F.explode(
                F.expr("sequence(if(ones = home.ones, home.tile, 0), tiles - 1)")
            ),
        )
        .join(tiles_df.drop("tiles"), [*block_keys, "tile"])
        .repartition(
            _estimate_task_count(tiles_df, radius), *block_keys, "tile", "home"
        )
    )

    def compare_tile_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(*batch.columns):
                edges = _find_spanning_edges(
                    left.values.to_numpy(), right.values.to_numpy(), radius
                )
                if len(edges[0]):
                    yield pa.record_batch(edges, names=["a", "b"])

    return tile_pairs_df.select("visitors", "members").mapInArrow(
        compare_tile_pairs, "a long, b long"
    )


def _estimate_task_count(tiles_df: DataFrame, radius: int) -> int:
    """Estimate the task count from the number of comparisons.

    Spark sizes partitions by bytes, which would assign minutes of work to a single task.
    """
    comparisons = (radius + 1) * (
        tiles_df.selectExpr("sum(tiles * pow(size(members), 2))").first()[0] or 0
    )
    return max(
        int(comparisons // _COMPARISONS_PER_TASK),
        2 * tiles_df.sparkSession.sparkContext.defaultParallelism,
    )


def _assign_lsh_buckets(n_fingerprints: int, radius: int, lane_size: int) -> Column:
    """Return a fingerprint's LSH bucket in each band.

    The number of buckets grows with ``n_fingerprints`` to keep the work per fingerprint constant.
    Fingerprints within ``radius`` match in at least one of ``radius + 1`` bands, and therefore in the bits
    of that band used as the bucket id. A single bucket is used while that needs fewer comparisons.
    """
    n_bands = radius + 1
    bucket_bits = min(
        (n_fingerprints // lane_size).bit_length(), FINGERPRINT_BITS // n_bands
    )
    if 1 << bucket_bits <= n_bands:
        return F.array(F.lit(0))
    shifted = (
        F.shiftrightunsigned("fingerprint", band * (FINGERPRINT_BITS // n_bands))
        for band in range(n_bands)
    )
    return F.array(*(band.bitwiseAND((1 << bucket_bits) - 1) for band in shifted))


def _find_spanning_edges(
    left: np.ndarray, right: np.ndarray, radius: int
) -> list[np.ndarray]:
    """Compare two tiles and use union-find to link each matched fingerprint to the root of its cluster."""
    members = np.concatenate([left, right])
    root = np.arange(len(members))
    for start in range(0, len(left), _ROWS_PER_BATCH):
        distances = np.bitwise_count(
            (left[start : start + _ROWS_PER_BATCH, None] ^ right).view(np.uint64)
        )
        rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
        a, b = rows + start, columns + len(left)
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
    has_edge = members != members[root]
    return [members[has_edge], members[root][has_edge]]


def _find_components(
    fingerprints_df: DataFrame, radius: int, tiling: dict[str, int]
) -> tuple[DataFrame, DataFrame]:
    """Return distinct fingerprints with ``copies`` and ``component``, and components with their ``keeper`` row."""
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", ROW_KEY)
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.count("*").alias("copies"), F.min(sort_key).alias("first")
        )
    )
    components_df = connected_components(
        link_fingerprints(distinct_df, radius, **tiling)
    ).toDF("fingerprint", "component")
    members_df = materialize(
        distinct_df.join(components_df, "fingerprint", "left").withColumn(
            "component", F.coalesce("component", "fingerprint")
        )
    )
    return members_df, members_df.groupBy("component").agg(
        F.count("*").alias("members"), F.min("first").alias("keeper")
    )
