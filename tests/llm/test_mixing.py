from collections import Counter, defaultdict

import numpy as np
import pytest

from tenderlens.llm import mixing, queries
from tests.comparing import assert_rows
from tests.llm.corpora import (
    edge_case_rows,
    generate_text,
    split_words,
    read_table_rows,
    table,
)


def assert_near_targets(plan, max_copies=2):
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        assert rows[0].source_size == sum(row.size for row in rows)
        sampled_size = sum(row.copies * row.size for row in rows)
        assert (
            abs(sampled_size - rows[0].target)
            <= max(row.size for row in rows) / 2 + 0.01
        )
        assert all(
            abs(row.copies - row.target / row.source_size) < 1
            for row in rows
            if row.size
        )
        assert all(row.copies <= (max_copies if row.size else 0) for row in rows)


def test_pivotal_sampling_preserves_sum_and_expected_values():
    capacity = np.array([1, 2, 5, 10, 3, 40, 7]) * 1000
    mass = (capacity * np.array([0.1, 0.9, 0.5, 0.3, 0.7, 0.25, 1.0])).astype(np.int64)
    samples = np.array(
        [
            mixing.pivotal_sample(mass, capacity, np.random.default_rng(seed))
            for seed in range(4000)
        ]
    )
    assert (samples.sum(axis=1) == mass.sum()).all()
    assert (((samples > 0) & (samples < capacity)).sum(axis=1) <= 1).all()
    assert samples.mean(axis=0) / capacity == pytest.approx(mass / capacity, abs=0.03)


@pytest.mark.parametrize(
    ("share", "targets"),
    [
        (0.05, [20, 10, 20, 0]),
        (1.5, [20, 180, 1300, 0]),
        (5, [20, 180, 1600, 0]),
        (0, [0] * 4),
    ],
)
def test_redistributes_excess_from_capped_sources(spark, share, targets):
    rows = [("a", 10, 3.0), ("b", 90, 1.0), ("c", 800, 2.0), ("d", 100, 0.0)]
    sources_df = spark.createDataFrame(
        rows, "source string, source_size long, weight double"
    )
    assert_rows(
        mixing.compute_source_targets(sources_df, share, 2).select("source", "target"),
        zip("abcd", targets),
    )


def test_assigns_cycled_and_named_weights(spark):
    names = ["é", None, "a", "Z", "\U0001f600", "\uffee"]
    sources_df = spark.createDataFrame([(name,) for name in names], "source string")
    expected_cycled = [
        ("Z", 3.0),
        ("a", 1.0),
        ("é", 2.0),
        ("\uffee", 3.0),
        ("\U0001f600", 1.0),
        (None, 2.0),
    ]
    assert_rows(mixing.cycled_weights(3, 1, 2)(sources_df), expected_cycled)
    assert_rows(
        mixing.named_weights({"a": 2, None: 5})(sources_df).filter("weight > 0"),
        [("a", 2.0), (None, 5.0)],
    )


def test_deep_sampling_tree_meets_targets_regardless_of_partitioning(spark):
    rows = edge_case_rows() + [
        (i, generate_text(i, 1 + i % 23), "hot" if i % 3 else f"s{i % 4}")
        for i in range(400)
    ]
    rows += [
        (500, generate_text(0, 100_000), "long"),
        (501, "", "wordless"),
        *[(502, "same row", "twins")] * 101,
    ]
    docs_df = table(spark, rows)
    options = {
        "weights": mixing.named_weights({"long": 500, "hot": 20}, 1),
        "share": 0.6,
        "leaf_rows": 16,
        "fan_in": 5,
    }
    plan = mixing.plan_mix(docs_df, **options).collect()
    expected_sizes = Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    assert Counter((row.doc_id, row.size) for row in plan) == expected_sizes
    assert_near_targets(plan)
    mixed_df = mixing.mix_documents(docs_df.repartition(7), **options)
    assert mixed_df.columns == docs_df.columns
    assert Counter(row[0] for row in mixed_df.collect()) == Counter(
        row.doc_id for row in plan for _ in range(row.copies)
    )


def test_source_mix_query_targets_150_percent_of_corpus_size(spark, tables):
    plan = queries.source_mix(spark, tables).collect()
    expected_sizes = {
        doc_id: len(split_words(text)) for doc_id, text, _ in read_table_rows(tables)
    }
    assert {row.doc_id: row.size for row in plan} == expected_sizes
    assert sum({row.source: row.target for row in plan}.values()) == pytest.approx(
        1.5 * sum(expected_sizes.values())
    )
    assert all(row.taken == row.copies * row.size for row in plan)
    assert_near_targets(plan)


def test_empty_input_returns_empty_result(spark):
    assert mixing.mix_documents(table(spark, []), **queries.STANDARD_MIX).isEmpty()
