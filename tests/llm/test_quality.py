from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenderlens.llm import quality, queries
from tests.comparing import assert_rows
from tests.llm.corpora import (
    edge_case_rows,
    generate_text,
    uses_python_udf,
    split_words,
    read_table_rows,
    table,
)

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_metrics(doc_id, text, *_):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_match_brute_force(spark):
    rows = edge_case_rows() + [
        (1, "a a a a a"),
        (2, "a a a a a a"),
        (3, f"{generate_text(1, 5)} {generate_text(2, 40)}\t{generate_text(1, 5)}"),
        (4, f"{generate_text(1, 5)} {generate_text(2, 39)}\n{generate_text(1, 5)}"),
        (5, "x\nx\n\n \n \nx \nx\r\nx\r\n<#*$%&|>é"),
        (6, generate_text(4, 9)),
        (7, generate_text(4, 10)),
        (8, f"{generate_text(5, 100_000)} {generate_text(5, 20_000)}"),
    ]
    scored_df = quality.judge_documents(table(spark, rows))
    assert_rows(
        scored_df.select(METRIC_COLUMNS), [expected_metrics(*row) for row in rows]
    )
    assert not uses_python_udf(scored_df)


def test_query_decisions_agree_with_quality_labels(spark, tables):
    result_df = queries.quality_verdicts(spark, tables)
    assert_rows(
        result_df.select(METRIC_COLUMNS),
        [expected_metrics(*row) for row in read_table_rows(tables)],
    )
    labels = dict(read_table_rows(tables, "labels", ["doc_id", "quality"]))
    eligible_rows = result_df.filter("NOT base_failed").collect()
    label_matches = [
        row.kept == labels[row.doc_id] for row in eligible_rows if row.doc_id in labels
    ]
    assert np.mean(label_matches) > 0.98
    assert result_df.filter("base_failed AND kept").isEmpty()


def test_host_rejection_requires_sufficient_sample_size(spark):
    host_counts = {"spam.example": (90, 10), "tiny.example": (2, 1), None: (30, 1)}
    host_counts |= {f"good{i}.example": (3, 47) for i in range(20)}
    texts = [
        (text, host)
        for host, (n_bad, n_good) in host_counts.items()
        for text in ["short"] * n_bad + [generate_text(0, 30)] * n_good
    ]
    docs = table(
        spark,
        [
            (i, text, host and f"https://www.{host}/{i}")
            for i, (text, host) in enumerate(texts)
        ],
    )
    filtered_df = quality.drop_rejected(docs)
    assert filtered_df.columns == docs.columns
    expected = [
        (host, n_good)
        for host, (_, n_good) in host_counts.items()
        if host != "spam.example"
    ]
    assert_rows(
        filtered_df.groupBy(quality.extract_domain(F.col("source"))).count(), expected
    )


def test_recovers_beta_prior_from_simulated_hosts(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 3000)
    failures = rng.binomial(sizes, rng.beta(3, 9, len(sizes)))
    hosts_df = spark.createDataFrame(
        zip(sizes.tolist(), failures.tolist()),
        "host_documents long, host_failures long",
    )
    assert quality.fit_beta_prior(hosts_df) == pytest.approx((0.25, 12), rel=0.1)


def test_extracts_domain_from_urls_and_source_names(spark):
    expected = {
        "HTTP://u@WWW.A.example:80/x": "a.example",
        "http://[::1]/": "[::1]",
        " Books ": "books",
        "": None,
    }
    df = spark.createDataFrame([(address,) for address in expected], "address string")
    assert_rows(
        df.select("address", quality.extract_domain(F.col("address"))), expected.items()
    )


def test_empty_input_returns_no_rows(spark):
    assert quality.drop_rejected(table(spark, [])).isEmpty()
