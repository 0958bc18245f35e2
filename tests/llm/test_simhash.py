import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tenderlens.llm import queries, simhash
from tests.comparing import assert_rows
from tests.llm.corpora import (
    id_order,
    edge_case_rows,
    generate_text,
    split_words,
    read_table_rows,
    table,
)


def reference_simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def assign_clusters(nodes, edges):
    cluster_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in cluster_by_node[a]:
            merged = cluster_by_node[a] | cluster_by_node[b]
            cluster_by_node |= dict.fromkeys(merged, merged)
    return cluster_by_node


def find_similar_pairs(fingerprints, radius=3):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def expected_components(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in rows]
    fingerprints = {fp for _, fp in doc_fingerprints}
    clusters = assign_clusters(fingerprints, find_similar_pairs(fingerprints))
    component_ids = {
        fp: min(
            (i for i, other in doc_fingerprints if other in clusters[fp]), key=id_order
        )
        for fp in fingerprints
    }
    return [(doc_id, fp, component_ids[fp]) for doc_id, fp in doc_fingerprints]


def test_components_match_brute_force(spark):
    rows = edge_case_rows() + [
        (1, "Two WORDS"),
        (2, "two\nwords"),
        (3, "É b c"),
        (4, "é b c"),
        (5, generate_text(9, 70_000)),
    ]
    rows += [
        (10 + i, f"{generate_text(4, 400)} {generate_text(i, i)}") for i in range(30)
    ]
    docs = table(spark, rows)
    actual = [
        (doc_id, fp % 2**64, component_id)
        for doc_id, fp, component_id in simhash.find_near_copies(docs).collect()
    ]
    assert sorted(actual, key=repr) == sorted(expected_components(rows), key=repr)
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    # ID 950 has two unrelated texts, so it labels two separate components.
    expected_ids = [950, *{row[2] for row in actual}]
    assert sorted(
        (row[0] for row in deduplicated_df.collect()), key=id_order
    ) == sorted(expected_ids, key=id_order)


def test_query_matches_brute_force(spark, tables):
    expected = [
        (doc_id, f"{fp:016x}", component_id)
        for doc_id, fp, component_id in expected_components(read_table_rows(tables))
    ]
    assert_rows(queries.near_copies(spark, tables), expected)


@pytest.mark.parametrize(("radius", "lane_size"), [(3, 1 << 16), (3, 8), (5, 1)])
def test_connectivity_is_preserved_across_tiles_and_lanes(spark, radius, lane_size):
    rng = Random(0)
    fingerprints = {0, -1, 7, -(2**63)}
    for _ in range(150):
        fp = rng.getrandbits(64)
        for _ in range(4):
            fp ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 1))
            )
            fingerprints.add(fp - 2**63)
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    )
    edges = simhash.link_fingerprints(
        fingerprints_df, radius, tile_size=20, lane_size=lane_size
    ).collect()
    assert assign_clusters(fingerprints, edges) == assign_clusters(
        fingerprints, find_similar_pairs(fingerprints, radius)
    )


def test_small_tiles_are_compared_across_many_partitions(spark):
    edges_df = simhash.link_fingerprints(
        spark.range(4096).toDF("fingerprint"), 3, tile_size=256
    )
    partition_counts = [
        count for _, count in edges_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_counts) > spark.sparkContext.defaultParallelism


def test_dense_cluster_is_connected_with_few_edges(spark):
    edges = simhash.link_fingerprints(
        spark.range(1024).toDF("fingerprint"), 3
    ).collect()
    assert len(edges) < 8 * 1024
    assert len(assign_clusters(range(1024), edges)[0]) == 1024


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(table(spark, [])).isEmpty()
