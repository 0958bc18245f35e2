from hashlib import sha256
from random import Random

import pytest

from tenderlens.llm import queries, substring_dedup
from tenderlens.llm.packets import Exchange
from tests.comparing import assert_rows
from tests.llm.corpora import (
    id_order,
    edge_case_rows,
    generate_text,
    split_words,
    read_table_rows,
    table,
)


def brute_force_dedup(rows, window):
    """Return each row's document ID, original word count and words remaining after deduplication."""
    first_doc_by_ngram, results = {}, []
    for doc_id, text, *_ in sorted(rows, key=lambda row: id_order(row[0])):
        words, removed_indices = split_words(text), set()
        for i in range(len(words) - window + 1):
            if (
                first_doc_by_ngram.setdefault(" ".join(words[i : i + window]), doc_id)
                != doc_id
            ):
                removed_indices.update(range(i, i + window))
        results.append(
            (
                doc_id,
                len(words),
                [word for i, word in enumerate(words) if i not in removed_indices],
            )
        )
    return results


def assert_matches_brute_force(spark, rows, window, **options):
    result_rows = substring_dedup.remove_duplicate_substrings(
        table(spark, rows), window, **options
    ).collect()
    assert all(
        row.n_words - row.n_removed == len(split_words(row.text)) for row in result_rows
    )
    actual = [(row.doc_id, row.n_words, split_words(row.text)) for row in result_rows]
    assert sorted(actual, key=repr) == sorted(brute_force_dedup(rows, window), key=repr)


def test_window_boundaries_and_edge_cases_match_brute_force(spark):
    passage = generate_text(10, 120).split()
    rows = edge_case_rows() + [
        (1, " ".join(passage)),
        (
            2,
            f"{generate_text(11, 30)} {' '.join(passage[:49])} {generate_text(12, 30)}",
        ),
        (3, generate_text(13, 30) + " " + "\n".join(passage[70:])),
        (4, f"{generate_text(14, 60)} {generate_text(14, 60)}"),
        (5, " ".join(passage[:25] + ["x"] + passage[25:74])),
        (6, generate_text(1, 60)),
        (-7, generate_text(3, 55)),
        (8, "la " * 500),
        (9, "la " * 50 + "end"),
        (10, generate_text(15, 80_000)),
        (11, generate_text(15, 70_000) + " own words"),
        *(
            (100 + i, f"{generate_text(i + 100, 5)} {' '.join(passage[10:75])}")
            for i in range(40)
        ),
    ]
    assert_matches_brute_force(spark, rows, 50)


@pytest.mark.parametrize(("window", "first_length"), [(11, 2), (3, 16)])
def test_two_word_vocabulary_with_multi_hop_exchange(spark, window, first_length):
    rng = Random(window)
    rows = [
        (rng.getrandbits(64) - 2**63, " ".join(rng.choices("ab", k=rng.randrange(40))))
        for _ in range(60)
    ]
    assert_matches_brute_force(
        spark, rows, window, first_length=first_length, exchange=Exchange(50, fan_out=6)
    )


def test_preserves_whitespace_of_retained_words(spark):
    result_df = substring_dedup.remove_duplicate_substrings(
        table(spark, [(1, " b c "), (2, "a\n\nb  c\td\n")]), 2
    ).orderBy("doc_id")
    expected = [(" b c ", []), ("a\n\nd\n", [(1, 3)])]
    assert [
        (row.text, list(map(tuple, row.removed))) for row in result_df.collect()
    ] == expected


def test_match_length_doubles_until_no_repeats_remain(spark):
    rows = [
        (1, generate_text(1, 200)),
        (2, generate_text(1, 127)),
        (3, generate_text(1, 32)),
        (4, generate_text(1, 15)),
        (5, None),
    ]
    assert_rows(
        substring_dedup.find_longest_repeats(table(spark, rows)),
        [(1, 64), (2, 64), (3, 32), (4, 0), (5, 0)],
    )


def test_query_matches_brute_force(spark, tables):
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(retained_words),
            sha256(" ".join(retained_words).encode()).hexdigest(),
        )
        for doc_id, n_words, retained_words in brute_force_dedup(
            read_table_rows(tables), 50
        )
    ]
    assert_rows(queries.repeated_passages(spark, tables), expected)


def test_empty_input_returns_no_rows(spark):
    assert substring_dedup.remove_duplicate_substrings(table(spark, [])).isEmpty()
