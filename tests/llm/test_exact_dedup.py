from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from tenderlens.llm import exact_dedup, queries
from tests.comparing import assert_rows
from tests.llm.corpora import (
    id_order,
    edge_case_rows,
    generate_text,
    uses_python_udf,
    split_words,
    read_table_rows,
    table,
)

ROWS = edge_case_rows() + [
    (1, "a b c"),
    (2, "a  b\nc"),
    (3, "a \tb c"),
    (4, "A b c"),
    (5, generate_text(1, 60)),
    (6, generate_text(7, 200_000) + "x"),
    (7, generate_text(7, 200_000) + "y"),
    (8, generate_text(7, 200_000) + " y"),
    *((100 + i, "hot text" + " " * (i % 7)) for i in range(60)),
    *[(200, "hot twins")] * 20,
]


def expected_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in sorted(
        rows, key=lambda row: (-len(row[1] or ""), id_order(row[0]))
    ):
        groups["".join(split_words(text))].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), i == 0, sha256(content.encode()).hexdigest())
        for content, ids in groups.items()
        for i, doc_id in enumerate(ids)
    ]


def test_split_duplicate_groups_match_brute_force(spark):
    result_df = exact_dedup.find_exact_duplicates(
        table(spark, ROWS), prefer_longest=True, piece_rows=4
    )
    assert_rows(
        result_df.select(
            "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest"))
        ),
        expected_duplicates(ROWS),
    )
    assert not uses_python_udf(result_df)


def test_exact_copies_query_matches_brute_force(spark, tables):
    assert_rows(
        queries.exact_copies(spark, tables),
        expected_duplicates(read_table_rows(tables)),
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    original_xxhash64 = F.xxhash64
    monkeypatch.setattr(
        F,
        "xxhash64",
        lambda *columns: F.lit(0) if len(columns) == 1 else original_xxhash64(*columns),
    )
    result_df = exact_dedup.find_exact_duplicates(
        table(spark, ROWS), prefer_longest=True, piece_rows=9
    )
    assert_rows(
        result_df.select("doc_id", "keep_id", "group_size", "kept"),
        [row[:4] for row in expected_duplicates(ROWS)],
    )


def test_dedup_keeps_one_unchanged_row_with_smallest_id(spark):
    docs_df = table(
        spark,
        [
            (2, "a  b", "x"),
            (1, "a b", "y"),
            (1, "a b", "y"),
            (None, "ab", "z"),
            (None, None, None),
        ],
    )
    deduped_df = exact_dedup.drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted((row[:3] for row in deduped_df.collect()), key=repr) == [
        (1, "a b", "y"),
        (None, None, None),
    ]


def test_empty_input_returns_empty_result(spark):
    assert exact_dedup.drop_exact_duplicates(table(spark, [])).isEmpty()
