"""Compare built-in queries with their reference SQL, where available, on the provided and edge-case datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tenderlens.queries import statements
from tenderlens.queries.directory import get_all_queries
from tenderlens.schemas import INPUT_TABLE_SCHEMAS
from tests.comparing import assert_same, run_sql
from tests.samples import write_parquet

QUERIES = get_all_queries()
ORDERED_QUERIES = {
    "top_flagged_agencies",
    "concentrated_vendors",
    "agency_daily_anomaly_rate",
    "top_award_spikes",
    "high_value_anomalies",
    "daily_risk_breakdown",
    "industry_anomaly_rate",
    "score_distribution",
    "view_anomaly_summary",
    "view_vendor_concentration",
}


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table in INPUT_TABLE_SCHEMAS:
        write_parquet(data_dir / f"{table}.parquet", [], table)
    return str(data_dir)


@pytest.fixture(scope="module")
def answers(request, spark, tables, odd, empty):
    """Run each selected case in Spark and as reference SQL, concurrently since small queries leave most cores idle."""

    def run_case(name, data):
        data_dir = {"given": tables, "odd": odd, "empty": empty}[data]
        return QUERIES[name](spark, data_dir).toArrow(), run_sql(
            statements.statement(name), data_dir
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if "answers" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["data"]): pool.submit(run_case, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["given", "odd"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if statements.has_statement(name)]
)
def test_query_matches_reference_sql(answers, name, data):
    actual, expected = answers.pop((name, data)).result()
    assert expected.num_rows > 0
    assert_same(actual, expected, ordered=name in ORDERED_QUERIES)


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize(
    "name",
    [
        "feed_to_warehouse",
        "crawl_and_score_run",
        "incremental_rescore",
        "threshold_sweep",
        "raw_quality_profile",
    ],
)
def test_query_handles_empty_input(answers, name, data):
    assert_same(*answers.pop((name, data)).result())


def test_all_queries_have_docstrings():
    assert all(query.__doc__ for query in QUERIES.values())
