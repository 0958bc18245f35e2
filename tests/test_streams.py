"""Verify that streaming job results are independent of arrival order, batching and restarts."""

import json
from datetime import date, datetime
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tenderlens.operators.history import History
from tenderlens.operators.monitoring import Alarm
from tenderlens.plans.crawler import Crawler
from tenderlens.plans.publishing import publish
from tenderlens.plans.replay import replay_quarantine
from tenderlens.queries.inputs import load_cleaned_awards, select_landed_columns
from tenderlens.queries.statements import statement
from tenderlens.queries.streams import stream_latest_trigger, stream_redelivery_dedup
from tenderlens.sources.deliveries import Subscription
from tenderlens.sources.tables import stream_input, table_path
from tenderlens.streaming.agency_baseline import AgencyBaseline
from tenderlens.streaming.alarms import ErrorAlarm, RejectAlarm
from tenderlens.streaming.anomaly_alerts import AnomalyAlerts
from tenderlens.streaming.concentration import ConcentrationWatch
from tenderlens.streaming.contract_state import ContractState
from tenderlens.streaming.ingest import Ingest, run_ingest
from tenderlens.streaming.ledger import Ledger
from tenderlens.streaming.positions import ShardPositions
from tenderlens.streaming.redeliveries import RedeliveryFilter
from tenderlens.streaming.replay_copy import ReplayCopy
from tenderlens.streaming.verdicts import ValidationLog
from tests.comparing import assert_rows, assert_same, collect_rows, run_sql
from tests.samples import (
    ABSENT,
    make_batch,
    make_cleaned_df,
    feed_award,
    make_df,
    make_message,
    page,
    make_raw_award,
    write_parquet,
)
from tests.stops import stop_before_commit, stop_before_move


def run_shuffled_with_restart(job, tables_dir, table, stop_at):
    """Stream a table to a job in three shuffled chunks, one query each. The second is interrupted once and replayed."""
    rows = pq.read_table(table_path(tables_dir, table)).to_pylist()
    Random(3).shuffle(rows)
    source_dir = f"{job.folder}-source"
    for chunk in range(3):
        write_parquet(f"{source_dir}/{chunk}.parquet", rows[chunk::3], table)
        if chunk == 1:
            with stop_before_commit(stop_at):
                job.catch_up(stream_input(job.spark, source_dir, table))
        else:
            job.catch_up(stream_input(job.spark, source_dir, table))
    return job.result()


def stream_rows(job, *rows, table="stream_batches"):
    source_dir = Path(f"{job.folder}-source")
    write_parquet(
        source_dir / f"{len(list(source_dir.glob('*')))}.parquet", rows, table
    )
    return job.catch_up(stream_input(job.spark, str(source_dir), table)).result()


@pytest.mark.parametrize(
    ("job_class", "table", "stop_at", "query"),
    [
        (ReplayCopy, "stream_batches", "deliveries", "stream_source"),
        (ErrorAlarm, "metric_points", "periods", "stream_error_alarm"),
        (RejectAlarm, "stream_batches", "periods", "stream_reject_alarm"),
        (AgencyBaseline, "raw_awards", "baseline", "stream_agency_baseline"),
        (ShardPositions, "stream_batches", "positions", "stream_shard_positions"),
        (ConcentrationWatch, "stream_batches", "alerts", "stream_vendor_concentration"),
        (ContractState, "stream_batches", "contracts", "stream_contract_upsert"),
    ],
)
def test_job_matches_reference_sql_with_out_of_order_input_and_restart(
    spark, odd, tmp_path, job_class, table, stop_at, query
):
    result_df = run_shuffled_with_restart(
        job_class(spark, str(tmp_path / "job")), odd, table, stop_at
    )
    assert_same(result_df, run_sql(statement(query), odd))


def test_alerts_match_reference_sql_with_out_of_order_input_and_restart(
    spark, odd, tmp_path
):
    job = AnomalyAlerts(
        spark, str(tmp_path / "job"), History.of(load_cleaned_awards(spark, odd))
    )
    assert_same(
        run_shuffled_with_restart(job, odd, "stream_batches", "judged"),
        run_sql(statement("stream_anomaly_alerts"), odd),
    )


def test_ingest_is_exactly_once_with_out_of_order_input_and_restart(
    spark, odd, tmp_path, database
):
    job = Ingest(spark, str(tmp_path / "job"), str(tmp_path / "raw"))
    landed_df = select_landed_columns(
        run_shuffled_with_restart(job, odd, "stream_batches", "outcomes")
    )

    assert_same(landed_df, run_sql(statement("stream_ingest"), odd))
    assert_same(job.outcomes.read(), run_sql(statement("batch_outcome_counts"), odd))
    expected_rejects = run_sql(
        f"SELECT * EXCLUDE (is_valid) FROM ({statement('validate_and_route')}) WHERE NOT is_valid",
        odd,
    )
    assert_same(
        job.rejects.read().select(*expected_rejects.column_names), expected_rejects
    )
    catalog_df = spark.table(
        Crawler(spark, str(tmp_path / "catalog")).crawl(job.raw, database)
    )
    columns = (
        "year",
        "month",
        "day",
        "contract_id",
        "vendor_name",
        "processing_timestamp",
    )
    assert_same(catalog_df.select(*columns), landed_df.select(*columns))


def assert_one_delivery_per_key(result_df, tables_dir):
    deliveries_sql = f"""SELECT received_at::DATE, shard, sequence_number, data FROM ({statement("stream_source")})
        WHERE shard IS NOT NULL AND sequence_number IS NOT NULL"""
    source_rows = set(collect_rows(run_sql(deliveries_sql, tables_dir)))
    result_rows = collect_rows(result_df)
    assert sorted(row[:3] for row in result_rows) == sorted(
        {row[:3] for row in source_rows}
    )
    assert source_rows.issuperset(result_rows)


def test_redeliveries_are_deduplicated_across_micro_batches_and_restarts(
    spark, odd, tmp_path
):
    job = RedeliveryFilter(spark, str(tmp_path / "job"))
    assert_one_delivery_per_key(
        run_shuffled_with_restart(job, odd, "stream_batches", "messages"), odd
    )


def test_redelivery_dedup_keeps_one_delivery_per_message_per_day(spark, tables):
    assert_one_delivery_per_key(stream_redelivery_dedup(spark, tables), tables)


def test_ingest_preserves_unknown_fields_and_partitions_by_processing_date(
    spark, tmp_path
):
    job = Ingest(spark, str(tmp_path / "job"), str(tmp_path / "raw"))
    stream_rows(
        job,
        make_batch(
            1,
            "2026-05-05T23:59:59",
            make_message(7, award_date="2020-01-01", extra={"kept": [1]}),
        ),
    )
    (path,) = (tmp_path / "raw/year=2026/month=05/day=05/shard=s1").glob("*.json")
    record = json.loads(path.read_text())
    assert (record["extra"], record["processing_timestamp"]) == (
        {"kept": [1]},
        "2026-05-05T23:59:59.000000",
    )


def test_ingest_respects_starting_timestamp(spark, tmp_path):
    batches = [
        make_batch(hour, f"2026-05-05T{hour}:00", make_message(hour))
        for hour in (10, 11, 12)
    ]
    write_parquet(tmp_path / "source/0.parquet", batches, "stream_batches")
    dirs = (str(tmp_path / name) for name in ("source", "job", "raw"))
    job = run_ingest(spark, *dirs, starting_position="2026-05-05T13:00+02:00")
    assert_rows(job.result().select("sequence_number"), [("11",), ("12",)])


def test_latest_position_skips_only_files_present_at_first_start(spark, tmp_path):
    dirs = [str(tmp_path / name) for name in ("the source", "job", "raw")]
    for index, day in enumerate(["2026-05-05", "2020-01-01", "2019-01-01"]):
        batches = [make_batch(index, day, make_message(index))]
        write_parquet(
            tmp_path / f"the source/{index}.parquet", batches, "stream_batches"
        )
        job = run_ingest(spark, *dirs, starting_position="latest", bytes_per_step=1)
    assert_rows(job.result().select("sequence_number"), [("1",), ("2",)])


def test_latest_trigger_delivers_all_messages_published_after_subscribing(
    spark, tables
):
    delivered_df = stream_latest_trigger(spark, tables)
    assert_same(
        delivered_df.drop("shard", "batch_id"),
        run_sql(statement("published_after_joining"), tables),
    )
    assert (
        delivered_df.groupBy("partition_key")
        .agg(F.count_distinct("shard").alias("n"))
        .filter("n != 1")
        .isEmpty()
    )


def test_published_messages_are_batched_per_shard_up_to_batch_size(spark, tmp_path):
    awards = [feed_award({"Awarding Agency": agency}) for agency in "AAAAAAABCDE"]
    pages_df = make_df(spark, [page(-1, awards)], "feed_pages")
    for _ in range(2):
        publish(pages_df, str(tmp_path / "messages"))
    job = ValidationLog(spark, str(tmp_path / "job")).follow(
        Subscription(f"published:{tmp_path}/messages", batch_size=3)
    )
    agg_exprs = F.count("*").alias("size"), F.count_distinct("shard").alias("shards")
    batch_stats_df = job.result().groupBy("batch_id").agg(*agg_exprs)
    assert_rows(
        batch_stats_df.selectExpr("sum(size)", "max(size)", "max(shards)"), [(22, 3, 1)]
    )


def test_shard_names_are_hashed_only_when_invalid_as_directory_names(
    spark, tmp_path, database
):
    shards = ["s 1", "a/b%[c]", "é" * 100, "x" * 300, ""]
    job = Ingest(spark, str(tmp_path / "job"), str(tmp_path / "raw"))
    for batch_id in range(2):
        landed_df = stream_rows(
            job,
            make_batch(
                batch_id,
                "2026-05-05",
                *(make_message(1, shard=shard) for shard in shards),
            ),
        )
    assert_rows(landed_df.select("shard"), [(shard,) for shard in shards])
    catalog_df = spark.table(
        Crawler(spark, str(tmp_path / "catalog")).crawl(job.raw, database)
    )
    assert_rows(
        catalog_df.filter("shard NOT LIKE 'hashed-%'").select("shard"),
        [(shard,) for shard in shards[:3]],
    )


def test_redelivery_upserts_record_without_rewriting_other_files_across_restart(
    spark, tmp_path
):
    job = Ingest(
        spark,
        str(tmp_path / "job"),
        str(tmp_path / "raw"),
        arrivals=str(tmp_path / "arrivals"),
    )
    stream_rows(
        job, make_batch(1, "2026-05-05T10:00", make_message(11), make_message(12))
    )
    stream_rows(
        job, make_batch(2, "2026-05-05T11:00", make_message(21), make_message(22))
    )
    (unaffected_file,) = tmp_path.glob("raw/**/landed_*_21_22_*.json")
    with stop_before_move("raw.superseded"):
        stream_rows(
            job,
            make_batch(
                3,
                "2026-05-05T12:00",
                make_message(11, award_amount=5),
                make_message(31),
            ),
        )
    landed_df = stream_rows(
        job, make_batch(0, "2026-05-05T09:00", make_message(12, award_amount=6))
    )

    expected = [
        ("11", "5"),
        *((sequence_number, "100.5") for sequence_number in ("12", "21", "22", "31")),
    ]
    assert_rows(landed_df.select("sequence_number", "award_amount"), expected)
    assert unaffected_file.exists()
    arrivals_df = stream_input(spark, job.arrivals.root, "raw_awards")
    baseline_job = AgencyBaseline(spark, str(tmp_path / "baseline")).catch_up(
        arrivals_df
    )
    assert_rows(baseline_job.result().select("award_count"), [(5,)])


def test_replay_ingests_repaired_messages_once_and_keeps_invalid_ones_quarantined(
    spark, tmp_path
):
    job = Ingest(spark, str(tmp_path / "job"), str(tmp_path / "raw"))
    undated = [
        make_message(1, award_date=""),
        make_message(2, award_date=ABSENT),
        make_message(2, award_date=None, award_amount=7),
    ]
    unrepairable = [
        make_message(3, award_date=" "),
        make_message(4, award_date=None, award_amount=-1),
    ]
    stream_rows(
        job, make_batch(1, "2026-05-09T10:00", make_message(1), *undated, *unrepairable)
    )
    with stop_before_commit("rejects"):
        replay_quarantine(spark, job.rejects.root, job.raw)
    outcomes = (
        replay_quarantine(spark, job.rejects.root, job.raw)
        .orderBy("record_index")
        .collect()
    )

    assert [row.outcome for row in outcomes] == [
        "duplicate",
        "duplicate",
        "landed",
        "rejected",
        "rejected",
    ]
    expected = [("1", "2026-05-05", "100.5"), ("2", "2026-05-09", "7")]
    assert_rows(
        job.result().select("sequence_number", "award_date", "award_amount"), expected
    )
    expected_rejects = [
        (code, message["kinesis"]["data"])
        for code, message in zip(["bad_date", "empty_field"], unrepairable)
    ]
    assert_rows(job.rejects.read().select("error_code", "data"), expected_rejects)


def test_backlog_is_processed_in_size_limited_micro_batches(spark, tmp_path):
    for index in range(3):
        write_parquet(
            tmp_path / f"source/{index}.parquet",
            [make_batch(index, "2026-05-05", make_message(1))],
            "stream_batches",
        )
    job = ContractState(spark, str(tmp_path / "job"))
    query = job.start(
        stream_input(
            spark, str(tmp_path / "source"), "stream_batches", bytes_per_step=1
        )
    )
    query.awaitTermination()
    assert [commit.label for commit in job.contracts.live_commits()] == [
        f"{query.id}-{batch_id}" for batch_id in range(3)
    ]


def test_redelivery_does_not_duplicate_alert_and_earlier_delivery_retracts_it(
    spark, tmp_path
):
    history = History.of(
        make_cleaned_df(
            spark, [make_raw_award(f"key{i}", day="2026-05-04") for i in range(4)]
        )
    )
    job = AnomalyAlerts(spark, str(tmp_path / "job"), history)
    outlier = make_message(1, award_amount=10_000)

    stream_rows(job, make_batch(2, "2026-05-05T11:00", outlier))
    assert_rows(
        stream_rows(job, make_batch(3, "2026-05-05T12:00", outlier)).select(
            "received_at"
        ),
        [(datetime(2026, 5, 5, 11),)],
    )
    assert job.alerts.read_commit(job.alerts.live_commits()[-1]).isEmpty()
    assert_rows(
        stream_rows(job, make_batch(1, "2026-05-05T10:00", make_message(1))), []
    )


def test_alarm_drops_data_beyond_allowed_lateness(spark, tmp_path):
    job = ErrorAlarm(spark, str(tmp_path / "job"), Alarm(allowed_lateness="1 day"))

    def make_error_metric(day, count):
        return datetime(2026, 5, day), "f", "Errors", count, "Count"

    stream_rows(
        job, make_error_metric(1, 5), make_error_metric(9, 5), table="metric_points"
    )
    periods_df = stream_rows(
        job, make_error_metric(1, 1), make_error_metric(9, 1), table="metric_points"
    )
    expected = [(datetime(2026, 5, 1), 5, False), (datetime(2026, 5, 9), 6, True)]
    assert_rows(periods_df.select("window_start", "errors", "breached"), expected)


def test_ledger_supports_range_lookups_after_compaction(spark, tmp_path):
    def make_entries(shard, sequence_numbers):
        rows = [
            (shard, f"{number:03}", date(2026, 5, 5)) for number in sequence_numbers
        ]
        return make_df(spark, rows, "shard string, sequence_number string, day date")

    ledger = Ledger(spark, str(tmp_path), "day date")
    for shard in ("s1", "s2"):
        ledger.record(make_entries(shard, range(100)), shard)
    ledger.compact()
    assert ledger.read().count() == 200
    assert_same(
        ledger.near(make_entries("s1", [4, 97, 120])), make_entries("s1", [4, 97])
    )
    assert_same(
        ledger.near(make_entries("s1", [4, *range(100, 999)])), make_entries("s1", [4])
    )
    assert_same(
        ledger.entries_for(make_entries("s2", range(0, 999, 2))),
        make_entries("s2", range(0, 100, 2)),
    )
