import os
from random import Random

import numpy as np
import pytest
import sentencepiece

from tenderlens.llm import merges, pieces, queries
from tests.comparing import assert_rows
from tests.llm.corpora import edge_case_rows, generate_text, read_table_rows, table

PARTS = [*"aeinrst      \n\r\t.,;)é中\0\U0001f9ee0", "the", "tion", "<s>", "<0x41>"]
TEXTS = [
    "",
    " ",
    " " * 333,
    "a" * 1000,
    "ab" * 300,
    "-" * 97,
    generate_text(0, 30_000),
    generate_text(1, 200).replace(" ", ""),
]
TEXTS += ["".join(Random(seed).choices(PARTS, k=seed)) for seed in range(300)]
KEYS = np.random.default_rng(0).integers(-(2**63), 2**63, len(TEXTS))


@pytest.fixture(scope="module")
def model(spark):
    return pieces.load_model(spark)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL)
    )


def test_token_ids_match_sentencepiece_without_dropout(model, library):
    assert model.encode(TEXTS, KEYS, 0.0).to_pylist() == library.encode(TEXTS)


@pytest.mark.parametrize("dropout", [0.1, 0.6, 1.0])
def test_vectorised_encoding_matches_heap_encoding_and_round_trips(
    model, library, monkeypatch, dropout
):
    vectorised_ids = model.encode(TEXTS, KEYS, dropout)
    assert (
        model.decode(vectorised_ids)
        == [library.decode(ids) for ids in vectorised_ids.to_pylist()]
        == TEXTS
    )
    monkeypatch.setattr(merges, "_LONGEST_IN_STEP", 1)
    assert (
        model.encode(TEXTS[::-1], KEYS[::-1], dropout).to_pylist()[::-1]
        == vectorised_ids.to_pylist()
    )


def test_merges_are_skipped_at_configured_dropout_rate(model):
    # The word "a" has exactly one candidate merge, with the preceding space.
    lengths = [
        len(model.encode([" ".join("a" * 20_000)], KEYS[:1], rate)[0])
        for rate in (0, 0.1, 0.5, 1)
    ]
    assert np.array(lengths) / 20_000 - 1 == pytest.approx([0, 0.1, 0.5, 1], abs=0.01)


def test_edge_cases_round_trip_and_encoding_is_deterministic_per_seed(spark, model):
    rows = edge_case_rows() + [(1, generate_text(5, 100_000))]
    docs = table(spark, rows)
    encoded_df = pieces.encode(docs, model)
    assert_rows(
        pieces.decode(encoded_df, model), [(row[0], row[1] or "") for row in rows]
    )
    baseline = sorted(encoded_df.collect(), key=repr)
    assert all(row.lossless and row.n_pieces == len(row.ids) for row in baseline)
    assert baseline == sorted(
        pieces.encode(docs.coalesce(1), model).collect(), key=repr
    )
    assert baseline != sorted(pieces.encode(docs, model, seed=1).collect(), key=repr)


def test_decode_handles_null_special_and_invalid_ids(spark, model, library):
    rows = [
        (1, None),
        (2, [1, *library.encode("hi"), 2]),
        (3, [None, -5, 10**6, 0, library.piece_to_id("<0xFF>")]),
    ]
    decoded_df = pieces.decode(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), model
    )
    assert_rows(decoded_df, [(1, ""), (2, "hi"), (3, "\ufffd" * 5)])


def test_invalid_utf8_is_encoded_as_replacement_character(spark, model):
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text")
    assert_rows(
        pieces.decode(pieces.encode(docs, model), model), [(1, "a" + chr(0xFFFD))]
    )


def test_query_is_lossless_and_yields_more_tokens_than_standard_bpe(
    spark, tables, library
):
    texts = {doc_id: text for doc_id, text, _ in read_table_rows(tables)}
    actual = queries.document_pieces(spark, tables).collect()
    assert {row.doc_id: library.decode(row.ids) for row in actual} == texts
    assert (
        1.02
        < sum(row.n_pieces for row in actual)
        / sum(map(len, library.encode(list(texts.values()))))
        < 1.3
    )


def test_empty_input_returns_no_rows(spark, model):
    assert pieces.decode(pieces.encode(table(spark, []), model), model).isEmpty()
