"""Tests for fetching, parsing and publishing the award feed. The malformed pages are synthetic."""

import json
from datetime import date
from pathlib import Path
from uuid import uuid4

import pytest

from tenderlens.operators import feed
from tenderlens.plans.publishing import open_outbox, publish
from tenderlens.sources.feed_client import FeedClient
from tests.comparing import assert_rows
from tests.samples import ABSENT, feed_award, make_df, page


def test_classifies_pages_by_first_error(spark):
    cases = [
        ({"body": [feed_award()], "page_no": 2}, ("ok", 1, 3, 3)),
        ({"body": [feed_award()], "page_no": 3}, ("ok", 1, 3, 1)),
        ({"body": [None, 7, "x", feed_award()]}, ("ok", 4, 3, 2)),
        (
            {"body": '{"results": [{}], "page_metadata": {"total": "3"}}'},
            ("ok", 1, 1, 1),
        ),
        (
            {"body": '{"results": [{}], "page_metadata": {"total": 3.0}}'},
            ("ok", 1, 1, 1),
        ),
        ({"body": '{"page_metadata": [3], "results": [{}]}'}, ("ok", 1, 1, 1)),
        (
            {"body": '{"results": [{}], "page_metadata": {"total": 3000000000}}'},
            ("ok", 1, 2**31 - 1, 2),
        ),
        ({"body": []}, ("empty", 0, None, 1)),
        ({"body": '{"Results": [{}]}'}, ("no_results", 0, None, 1)),
        ({"body": '{"results": {"Award ID": "C1"}}'}, ("no_results", 0, None, 1)),
        ({"body": '{"results": [{}]'}, ("unreadable", 0, None, 1)),
        ({"body": '{"results": [7], "cut": '}, ("unreadable", 0, None, 1)),
        ({"body": None}, ("unreadable", 0, None, 1)),
        ({"body": [feed_award()], "http_status": 400}, ("failed", 0, None, 1)),
        ({"body": [feed_award()], "http_status": None}, ("failed", 0, None, 1)),
    ]
    pages_df = make_df(
        spark,
        [page(fetch_id, **kwargs) for fetch_id, (kwargs, _) in enumerate(cases)],
        "feed_pages",
    )
    expected = [(fetch_id, *outcome) for fetch_id, (_, outcome) in enumerate(cases)]
    assert_rows(feed.scan_pages(pages_df).drop("page_no"), expected)


def test_applies_date_fallbacks_and_distinguishes_missing_from_null(spark):
    start_field = {"period_of_performance_start_date": "2026-02-02"}
    action_field = {"action_date": "2026-03-03"}
    awards = [
        feed_award({"Award Date": " ", **start_field, "NAICS Code": 541330}),
        feed_award(
            {
                "Award Date": "",
                **start_field,
                **action_field,
                "NAICS Code": None,
                "Recipient Name": None,
            }
        ),
        feed_award(
            {
                "Award Date": None,
                **action_field,
                "NAICS Code": ABSENT,
                "Recipient Name": ABSENT,
            }
        ),
        feed_award({"Award Date": ABSENT}),
    ]
    awards_df = feed.publishable_awards(make_df(spark, [page(1, awards)], "feed_pages"))
    expected = [
        (0, " ", "award_date", "541330", "V"),
        (1, "2026-02-02", "performance_start", "None", None),
        (2, "2026-03-03", "action_date", "", ""),
        (3, "2026-05-05", "fetch_day", "123456", "V"),
    ]
    assert_rows(
        awards_df.select(
            "result_index", "award_date", "date_source", "naics_code", "vendor_name"
        ),
        expected,
    )


def test_publishes_keyed_json_messages_preserving_nulls(spark, tmp_path):
    invalid_fields = [
        {"Award ID": ""},
        {"Award ID": None},
        *({"Award Amount": amount} for amount in ("abc", -1, None)),
    ]
    awards = [
        feed_award({"Awarding Agency": None, "Recipient Name": "Émile"}),
        *map(feed_award, invalid_fields),
    ]
    pages_df = make_df(spark, [page(1, awards), page(2, "<html>")], "feed_pages")

    assert publish(pages_df, str(tmp_path), source="test feed").messages_sent == 1
    (message,) = open_outbox(spark, str(tmp_path)).read().collect()
    assert message.key == "default"
    assert json.loads(message.value) == {
        "contract_id": "C1",
        "vendor_name": "Émile",
        "award_amount": 100.5,
        "agency_name": None,
        "award_date": "2026-05-01",
        "contract_type": "ORDER",
        "naics_code": "123456",
        "ingestion_timestamp": "2026-05-05T10:00:00.000000",
        "source": "test feed",
    }


def test_publish_is_idempotent_and_assigns_unique_sequence_numbers(spark, tmp_path):
    pages_df = make_df(
        spark,
        [page(fetch_id, [feed_award()] * 12) for fetch_id in (-1, 1, 11)],
        "feed_pages",
    )
    assert [
        publish(pages_df, str(tmp_path), run_id="nightly").messages_sent
        for _ in range(2)
    ] == [36, 36]
    sequence_numbers = [
        row.sequence_number
        for row in open_outbox(spark, str(tmp_path)).read().collect()
    ]
    assert len(sequence_numbers) == len(set(sequence_numbers)) == 36


def make_fake_fetcher(log_dir, total_pages, failures):
    """Return a fetcher that logs requests in ``log_dir`` and fails the first ``failures[page]`` attempts per page."""

    def fetch(request):
        page_key = f"{request['producer_id']}_{request['page']}"
        Path(log_dir, f"{page_key}_{uuid4()}").touch()
        if len(list(Path(log_dir).glob(f"{page_key}_*"))) <= failures.get(
            request["page"], 0
        ):
            if request["page"] % 2:
                raise TimeoutError("no answer")
            return 503, "busy"
        body = {
            "results": [{"Award ID": page_key}],
            "page_metadata": {"total": total_pages},
            "request": request,
        }
        return 200, json.dumps(body, default=str)

    Path(log_dir).mkdir()
    return fetch


def count_requests_per_page(log_dir):
    requested_pages = [int(path.name.split("_")[1]) for path in Path(log_dir).iterdir()]
    return {page_no: requested_pages.count(page_no) for page_no in requested_pages}


def test_pull_passes_filters_retries_and_resumes(spark, tmp_path):
    log_dir = str(tmp_path / "journal")
    fetcher = make_fake_fetcher(log_dir, total_pages=4, failures={2: 1, 3: 2})
    request = feed.FeedRequest(date(2026, 6, 30), type_codes=("A", "B"))

    def pull_pages():
        client = FeedClient(
            spark,
            str(tmp_path / "responses"),
            fetcher,
            connections=2,
            attempts=2,
            backoff_seconds=0,
        )
        return {row.page_no: row for row in client.pull_request(request).collect()}

    first_pull = pull_pages()
    assert {page_no: row.outcome for page_no, row in first_pull.items()} == {
        1: "ok",
        2: "ok",
        3: "failed",
        4: "ok",
    }
    assert (first_pull[3].http_status, first_pull[3].body) == (
        None,
        "TimeoutError: no answer",
    )
    params = json.loads(first_pull[4].body)["request"]
    assert (params["first_day"], params["last_day"], params["type_codes"]) == (
        "2026-05-31",
        "2026-06-30",
        ["A", "B"],
    )
    assert (params["sort_field"], params["sort_order"]) == ("Award Amount", "desc")

    assert [row.outcome for row in pull_pages().values()] == ["ok"] * 4
    assert count_requests_per_page(log_dir) == {1: 1, 2: 2, 3: 3, 4: 1}


def test_large_pull_commits_in_batches(spark, tmp_path):
    log_dir = str(tmp_path / "journal")
    fetcher = make_fake_fetcher(log_dir, total_pages=7, failures={})
    client = FeedClient(
        spark, str(tmp_path / "responses"), fetcher, connections=2, pages_per_step=3
    )
    periods = [(month, date(2026, month, 1), date(2026, month, 28)) for month in (1, 2)]
    pages_df = client.pull(
        make_df(spark, periods, "producer_id bigint, first_day date, last_day date")
    )

    assert pages_df.select("fetch_id").distinct().count() == 14
    assert count_requests_per_page(log_dir) == dict.fromkeys(range(1, 8), 2)
    assert len(client.responses.live_commits()) == 3


@pytest.mark.parametrize("pages_per_step", [2, 1000])
def test_pull_continues_after_consecutive_failures_and_reports_missing_pages(
    spark, tmp_path, pages_per_step
):
    fetcher = make_fake_fetcher(
        str(tmp_path / "journal"), total_pages=6, failures={2: 9, 3: 9}
    )
    client = FeedClient(
        spark,
        str(tmp_path / "responses"),
        fetcher,
        2,
        attempts=1,
        pages_per_step=pages_per_step,
    )
    pages_df = client.pull_request(feed.FeedRequest(date(2026, 6, 30)))
    assert_rows(
        pages_df.filter("outcome = 'ok'").select("page_no"), [(1,), (4,), (5,), (6,)]
    )
    assert_rows(client.missing_pages().select("page_no"), [(2,), (3,)])
