"""Test that operator results are unchanged by skew handling, disabled auto-broadcast joins and task retries."""

import pytest
from pyspark import TaskContext

from tenderlens.llm import (
    exact_dedup,
    mixing,
    personal_data,
    quality,
    simhash,
    substring_dedup,
    warc,
)
from tenderlens.operators import skew
from tenderlens.session import sql_settings
from tenderlens.sources.scratch import scratch_folder
from tests.llm.corpora import generate_text
from tests.samples import make_df


def archived(docs):
    archive_dir = scratch_folder(docs.sparkSession, "archives")
    warc.write_archives(
        docs, archive_dir, id_column="doc_id", url_column="source", html_column="text"
    )
    return warc.read_archives(docs.sparkSession, archive_dir).select(
        "record_id", "refers_to", "payload"
    )


OPERATORS = {
    "quality": quality.judge_documents,
    "exact copies": lambda docs: exact_dedup.find_exact_duplicates(docs, piece_rows=4),
    "near copies": simhash.find_near_copies,
    "mixing": lambda docs: mixing.plan_mix(
        docs, mixing.named_weights({}, 1), leaf_rows=8
    ),
    "passages": lambda docs: substring_dedup.remove_duplicate_substrings(
        docs, window=20
    ),
    "personal data": personal_data.sanitise,
    "archives": archived,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_skew_handling_and_task_retries_preserve_results(spark, monkeypatch, name):
    def fail_first_attempt(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 0
        ):
            raise OSError("lost for the test")

    # The email address is synthetic.
    pii_texts = [
        f"{generate_text(0, 30)} {generate_text(i, i % 3 * 9)} Vexley vexley@mail.example"
        for i in range(45)
    ]
    texts = pii_texts + [generate_text(i, 30) for i in range(100, 130)]
    rows = [(i, text, "hot" if i % 2 else f"s{i % 5}") for i, text in enumerate(texts)]
    docs = make_df(spark, rows, "doc_id long, text string, source string").coalesce(3)
    expected = sorted(OPERATORS[name](docs).collect(), key=repr)

    monkeypatch.setattr(skew, "HOT_GROUP_ROWS", 3)
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = OPERATORS[name](
            docs.mapInArrow(fail_first_attempt, docs.schema)
        ).collect()
    assert sorted(actual, key=repr) == expected
