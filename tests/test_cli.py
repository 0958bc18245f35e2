"""End-to-end tests for the CLI."""

import json
import shlex

import pyarrow.parquet as pq
import pytest

from tenderlens import cli
from tests.samples import (
    make_batch,
    feed_award,
    make_message,
    make_raw_award,
    write_parquet,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run a CLI command with ``~`` replaced by ``tmp_path`` and return its stdout."""

    def run_command(command):
        cli.main([arg.replace("~", str(tmp_path)) for arg in shlex.split(command)])
        return capsys.readouterr().out

    return run_command


def one_page_feed(request):
    return 200, json.dumps(
        {"results": [feed_award({"Award Date": str(request["last_day"])})]}
    )


def test_pipeline_from_stream_to_report_and_warehouse(spark, run, tmp_path, database):
    messages = [
        make_message(index, award_amount=amount)
        for index, amount in enumerate([100] * 4 + [10_000, -1])
    ]
    batches = [
        make_batch(1, "2026-05-05T10:00", *messages),
        make_batch(2, "2026-05-06T10:00", make_message(9, contract_id="C2")),
    ]
    write_parquet(tmp_path / "stream/0.parquet", batches, "stream_batches")
    layer_args = "--processed ~/processed --curated ~/curated"

    ingest_report = json.loads(
        run("ingest --stream ~/stream --state ~/validator --raw ~/raw")
    )
    assert ingest_report == {"messages_accepted": 6, "messages_quarantined": 1}
    scoring_report = json.loads(
        run(f"score --raw ~/raw --landed-before 2026-05-06 {layer_args}")
    )
    assert (scoring_report["rows_scored"], scoring_report["rows_anomalous"]) == (5, 1)

    with pytest.raises(ValueError, match="rescore"):
        run(f"score --raw ~/raw --landed-from 2026-05-06 {layer_args}")
    catalog_args = f"--refresh-catalog ~/catalog --database {database}"
    run(
        f"rescore --raw ~/raw --landed-from 2026-05-06 {layer_args} {catalog_args} --changes ~/changes --output ~/news"
    )
    assert spark.table(f"{database}.contracts").count() == 6
    assert pq.read_table(tmp_path / "news")["contract_id"].to_pylist() == ["C2"]
    assert "10000.0" in run("report top_flagged_agencies --processed ~/processed")
    load_output = run(
        f"load-warehouse --processed ~/processed --warehouse ~/warehouse --database {database}"
    )
    assert json.loads(load_output) == {"rows_loaded": 6, "rows_refused": 0}

    run(
        "archive --raw ~/raw --archive ~/archive --hot ~/hot --as-of 2026-05-06 --age-days 1 --output ~/tiers"
    )
    tiers = pq.read_table(tmp_path / "tiers").to_pylist()
    assert {row["tier"]: row["row_count"] for row in tiers} == {"archive": 5, "hot": 1}


def test_passes_thresholds_and_semantics_to_scoring_job(run, tmp_path, database):
    awards = [
        make_raw_award("first", day="2026-01-05"),
        make_raw_award("second", day="2026-01-12"),
    ]
    write_parquet(tmp_path / "raw.parquet", awards, "raw_awards")
    command = "score --raw ~/raw.parquet --raw-format parquet --processed ~/processed --curated ~/curated"
    report = json.loads(
        run(f"{command} --semantics literal --min-agencies 1 --flag-score 1")
    )
    assert (
        report["rows_cleaned"],
        report["rows_scored"],
        report["rows_anomalous"],
    ) == (2, 4, 4)
    assert json.loads(run("superseded ~/processed")) == []
    assert "|400.0|" in run(
        f"sql 'SELECT sum(award_amount) AS spend FROM anomalies' --lake ~ --database {database}"
    )


def test_fetched_pages_can_be_published_and_ingested(run, tmp_path):
    run(
        f"fetch --fetcher {__name__}:one_page_feed --responses ~/responses --as-of 2026-06-30 --output ~/pages"
    )
    assert (
        json.loads(run("publish --pages ~/pages --messages ~/messages"))[
            "messages_sent"
        ]
        == 1
    )
    run("ingest --stream published:~/messages --state ~/validator --raw ~/raw")
    (raw_file,) = tmp_path.glob("raw/*/*/*/shard=shardId-*/*.json")
    assert json.loads(raw_file.read_text())["award_date"] == "2026-06-30"


def test_passes_threshold_to_streaming_job(run, tmp_path):
    write_parquet(
        tmp_path / "stream/0.parquet",
        [make_batch(1, "2026-05-05T10:00", None)],
        "stream_batches",
    )
    run(
        "watch-rejects --stream ~/stream --state ~/alarm --max-errors 0 --output ~/periods"
    )
    assert pq.read_table(tmp_path / "periods")["breached"].to_pylist() == [True]


def test_runs_predefined_query_by_name(run, small_tables):
    assert "PipelineSuccess" in run(
        f"query run_outcome_metrics --tables {small_tables}"
    )


def test_load_warehouse_rejects_missing_layer_path(run):
    with pytest.raises(FileNotFoundError):
        run("load-warehouse --processed ~/mistyped --warehouse ~/warehouse")


@pytest.mark.parametrize(
    "name", [command.__name__.replace("_", "-") for command in cli.COMMANDS]
)
def test_every_command_has_help_and_required_arguments(name, capsys):
    for args, exit_code in (([name, "--help"], 0), ([name], 2)):
        with pytest.raises(SystemExit) as exc_info:
            cli.main(args)
        assert exc_info.value.code == exit_code
    assert "required" in capsys.readouterr().err
