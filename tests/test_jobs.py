"""Tests for batch job outputs, idempotent reruns and failure recovery."""

from datetime import date
from decimal import Decimal
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tenderlens.operators.cleaning import clean_awards
from tenderlens.operators.reports import top_award_spikes
from tenderlens.operators.scoring import is_flagged, score
from tenderlens.plans import rescoring
from tenderlens.plans.backfill import Backfill
from tenderlens.plans.contract_table import open_contract_table, upsert_contracts
from tenderlens.plans.lake import Lake
from tenderlens.plans.rescoring import find_affected_awards, rescore
from tenderlens.plans.scoring_job import ScoringReport, read_scored, run_scoring
from tenderlens.schemas import LAYER_SCHEMA, SCORED_COLUMNS
from tenderlens.sources.tables import read_table
from tests.comparing import assert_rows, assert_same
from tests.samples import (
    make_cleaned_df,
    feed_award,
    make_df,
    page,
    payload,
    make_raw_award,
)
from tests.stops import stop_before_commit

BASELINE_AWARDS = [make_raw_award(f"usual{i}", day="2026-01-05") for i in range(4)]
SPIKE_AWARD = make_raw_award("spike", day="2026-01-06", amount=10_000)
OTHER_AGENCY_AWARD = make_raw_award("elsewhere", "B", "W", day=None)
# Late-arriving award that raises both means enough that SPIKE_AWARD is no longer flagged.
HIGH_VALUE_AWARD = make_raw_award("giant", day="2026-01-01", amount=1_000_000)
MULTI_WEEK_AWARDS = [
    *BASELINE_AWARDS,
    SPIKE_AWARD,
    OTHER_AGENCY_AWARD,
    make_raw_award("same week", "B", day="2026-01-02"),
    make_raw_award("later", "A", "W"),
]


@pytest.fixture
def lake(spark, tmp_path, database):
    return Lake(spark, str(tmp_path), database)


def run_scoring_job(lake, awards, **options):
    return run_scoring(
        make_df(lake.spark, awards, "raw_awards"),
        lake.processed.root,
        lake.curated.root,
        **options,
    )


def keys(layer):
    return sorted(key for (key,) in layer.read().select("object_key").collect())


def list_latest_commit_files(layer):
    return sorted(
        Path(layer.folder(layer.live_commits()[-1]).removeprefix("file:")).rglob(
            "*.parquet"
        )
    )


def test_scoring_reports_stage_counts_and_partitions_by_date(lake):
    report = run_scoring_job(
        lake,
        [
            *BASELINE_AWARDS,
            SPIKE_AWARD,
            OTHER_AGENCY_AWARD,
            make_raw_award("dropped", amount="NaN"),
        ],
    )
    assert report == ScoringReport(7, 6, 6, 1, (5, 0, 1, 0))
    assert [path.parent.name for path in list_latest_commit_files(lake.curated)] == [
        "award_date=2026-01-06"
    ]
    assert len(list_latest_commit_files(lake.processed)) == 3


def test_rerun_after_failure_leaves_no_duplicate_or_stale_rows(lake):
    run_scoring_job(lake, [*BASELINE_AWARDS, SPIKE_AWARD])
    with stop_before_commit("curated"):
        run_scoring_job(
            lake, [*BASELINE_AWARDS, SPIKE_AWARD, HIGH_VALUE_AWARD], run_id="second"
        )
    run_scoring_job(
        lake, [*BASELINE_AWARDS, SPIKE_AWARD, HIGH_VALUE_AWARD], run_id="second"
    )

    assert keys(lake.processed) == [
        "giant",
        "spike",
        "usual0",
        "usual1",
        "usual2",
        "usual3",
    ]
    assert keys(lake.curated) == []
    assert list_latest_commit_files(lake.curated) == []


def test_append_mode_is_idempotent_per_run_id(lake):
    for run_id in ("monday", "tuesday", "tuesday"):
        run_scoring_job(
            lake, [*BASELINE_AWARDS, SPIKE_AWARD], append=True, run_id=run_id
        )
    assert len(keys(lake.processed)) == 10
    assert keys(lake.curated) == ["spike", "spike"]


def test_reports_read_plain_parquet_with_only_scored_columns(spark, tmp_path):
    scored_df = score(
        make_cleaned_df(
            spark,
            [
                *(make_raw_award(f"cent{i}", amount="0.01") for i in range(6)),
                SPIKE_AWARD,
                OTHER_AGENCY_AWARD,
            ],
        )
    )
    scored_df.select(*SCORED_COLUMNS).write.partitionBy("award_date").parquet(
        str(tmp_path / "plain")
    )
    assert_same(
        top_award_spikes(read_scored(spark, str(tmp_path / "plain"))),
        top_award_spikes(scored_df),
    )


def test_rescoring_matches_full_run_and_rewrites_only_changed_partitions(spark, lake):
    existing_awards = [*BASELINE_AWARDS, SPIKE_AWARD, OTHER_AGENCY_AWARD]
    new_awards = [
        HIGH_VALUE_AWARD,
        make_raw_award("new spike", day="2026-01-07", amount=90_000_000),
    ]
    run_scoring_job(lake, existing_awards)

    def run_rescoring(run_id):
        output_paths = (lake.processed.root, lake.curated.root, f"{lake.root}/changes")
        changes_df = rescore(
            make_df(spark, new_awards, "raw_awards"), *output_paths, run_id
        )
        return changes_df.select(
            "object_key", "old_score", "new_score", "curated_change"
        )

    with stop_before_commit("processed"):
        run_rescoring("june")
    expected_changes = [
        ("spike", 2, 0, "left"),
        ("giant", None, 0, "none"),
        ("new spike", None, 2, "entered"),
    ]
    assert_rows(run_rescoring("june"), expected_changes)
    assert_rows(run_rescoring("june"), expected_changes)
    assert [
        path.parent.name[-5:] for path in list_latest_commit_files(lake.processed)
    ] == ["01-01", "01-05", "01-06", "01-07"]

    assert_rows(run_rescoring("same-arrivals-again"), [])
    expected_df = score(make_cleaned_df(spark, existing_awards + new_awards)).to(
        LAYER_SCHEMA
    )
    assert_same(lake.processed.read(), expected_df)
    assert_same(lake.curated.read(), expected_df.filter(is_flagged()))
    assert_same(spark.read.parquet(lake.processed.root).to(LAYER_SCHEMA), expected_df)


def test_incremental_rescoring_matches_full_run_on_edge_cases(spark, odd, lake):
    raw_df = read_table(spark, odd, "raw_awards")
    lake.score(raw_df.filter("pmod(hash(object_key), 150) > 1"))
    for bucket in (0, 1):
        lake.rescore(
            raw_df.filter(f"pmod(hash(object_key), 150) = {bucket}"), f"load-{bucket}"
        )
    assert_same(
        spark.table(f"{lake.database}.contracts"),
        score(clean_awards(raw_df)).to(LAYER_SCHEMA),
    )


def test_filters_out_unaffected_awards_without_shuffle(spark, lake):
    same_vendor_award = make_raw_award("same vendor", "B", day="2020-01-01")
    out_of_window_award = make_raw_award("far off", "A", "W", "2025-01-01")
    run_scoring_job(
        lake,
        [
            *BASELINE_AWARDS[:1],
            OTHER_AGENCY_AWARD,
            same_vendor_award,
            out_of_window_award,
            make_raw_award("soon after", "A", "W", "2026-04-01"),
        ],
    )
    affected_df = find_affected_awards(
        lake.processed.read(), make_cleaned_df(spark, [HIGH_VALUE_AWARD])
    )
    assert sorted(row.object_key for row in affected_df.collect()) == [
        "same vendor",
        "soon after",
        "usual0",
    ]
    assert (
        "hashpartitioning"
        not in affected_df._jdf.queryExecution().executedPlan().toString()
    )


def test_shuffles_only_awards_whose_vendor_flags_may_change(spark, lake):
    run_scoring_job(lake, MULTI_WEEK_AWARDS)
    unshuffled_df, shuffled_df = rescoring.rescore_awards(
        lake.processed.read(), make_cleaned_df(spark, [HIGH_VALUE_AWARD])
    )
    assert sorted(row.object_key for row in shuffled_df.collect()) == [
        "giant",
        "same week",
        "spike",
    ]
    assert (
        "hashpartitioning"
        not in unshuffled_df._jdf.queryExecution().executedPlan().toString()
    )
    expected_df = score(make_cleaned_df(spark, [*MULTI_WEEK_AWARDS, HIGH_VALUE_AWARD]))
    assert_same(
        unshuffled_df.unionByName(shuffled_df).to(LAYER_SCHEMA),
        expected_df.to(LAYER_SCHEMA),
    )


@pytest.mark.parametrize(
    ("vendor", "usual", "late", "flips"),
    [("V", 100, 199, [(0, 1)]), ("V", 100, 200, []), (None, 99, 201, [(1, 0)])],
)
def test_inflation_flag_in_other_week_changes_at_threshold(
    spark, lake, vendor, usual, late, flips
):
    run_scoring_job(
        lake,
        [
            make_raw_award(key, "A", vendor, amount=amount)
            for key, amount in (("usual", usual), ("high", 300))
        ],
    )
    new_awards_df = make_df(
        spark,
        [make_raw_award("late", "B", vendor, "2020-01-01", amount=late)],
        "raw_awards",
    )
    changes_df = rescore(
        new_awards_df,
        lake.processed.root,
        lake.curated.root,
        f"{lake.root}/changes",
        "late",
    )
    assert_rows(
        changes_df.filter("object_key != 'late'").select("old_score", "new_score"),
        flips,
    )


@pytest.mark.parametrize("most_bytes", [0, 64])
def test_rescoring_matches_full_run_with_low_broadcast_threshold(
    spark, lake, monkeypatch, most_bytes
):
    monkeypatch.setattr(rescoring, "_MOST_BROADCAST_BYTES", most_bytes)
    run_scoring_job(lake, MULTI_WEEK_AWARDS)
    rescore(
        make_df(spark, [HIGH_VALUE_AWARD], "raw_awards"),
        lake.processed.root,
        lake.curated.root,
        f"{lake.root}/changes",
        "late",
    )
    expected_df = score(
        make_cleaned_df(spark, [*MULTI_WEEK_AWARDS, HIGH_VALUE_AWARD])
    ).to(LAYER_SCHEMA)
    assert_same(lake.processed.read(), expected_df)
    assert_same(lake.curated.read(), expected_df.filter(is_flagged()))


def test_backfill_ingests_each_missing_award_exactly_once(spark, lake):
    def make_listing(award_id, **overrides):
        defaults = {
            "recipient_name": "V",
            "awarding_agency": "A",
            "award_amount": Decimal("99999999999999.99"),
        }
        return {"award_id": award_id, "award_type_code": "A", **defaults, **overrides}

    Path(lake.raw, "year=2026/month=05/day=05/shard=s1").mkdir(parents=True)
    Path(lake.raw, "year=2026/month=05/day=05/shard=s1/old.json").write_text(payload())
    rows = [make_listing("C1"), make_listing("C2"), make_listing("C2")]
    rows += [
        make_listing("C3", recipient_name=""),
        make_listing("G", award_type_code="02"),
    ]
    listings_df = make_df(spark, rows, "award_listings")
    job = Backfill(lake)
    with stop_before_commit("processed"):
        job.run(listings_df, date(2026, 7, 1))
    backfilled_df = job.run(listings_df, date(2026, 7, 1)).select(
        "contract_id", "award_date", "naics_code", "exact_amount"
    )
    assert_rows(
        backfilled_df, [("C2", date(2026, 7, 1), "None", Decimal("99999999999999.99"))]
    )
    assert_rows(lake.processed.read().select("contract_id"), [("C1",), ("C2",)])
    assert_rows(
        job.rejects().select("error_code", "error_field"),
        [("empty_field", "vendor_name")],
    )


def test_upsert_keeps_latest_record_and_is_idempotent_per_load(spark, tmp_path):
    def upsert_award(load_id, **overrides):
        raw_df = make_df(
            spark,
            [make_raw_award(load_id, None, contract_id="C1", **overrides)],
            "raw_awards",
        )
        upsert_contracts(raw_df, str(tmp_path / "contracts"), load_id)

    upsert_award(
        "newer", vendor=None, amount=200, ingestion_timestamp="2026-05-06T10:00:00"
    )
    with stop_before_commit("contracts"):
        upsert_award("older", amount=100)
    for _ in range(2):
        upsert_award("older", amount=100)
    contracts_df = open_contract_table(spark, str(tmp_path / "contracts")).read()
    assert_rows(
        contracts_df.select("object_key", "vendor_name", "award_amount", "times_seen"),
        [("newer", None, 200.0, 2)],
    )


def test_warehouse_load_rejects_oversized_values_and_is_idempotent(spark, lake):
    max_length_award = make_raw_award(
        "fits", vendor="𠮷" * 255, amount="0.01", contract_id="i" * 50
    )
    run_scoring_job(
        lake,
        [
            max_length_award,
            make_raw_award("trailing space", amount="0.02", contract_id="i" * 50 + " "),
        ],
    )
    warehouse = lake.warehouse

    with stop_before_commit("loads"):
        warehouse.load(lake.processed.read())
    assert_rows(warehouse.read(), [])
    for _ in range(2):
        warehouse.load(lake.processed.read())
    expected = [("i" * 50, date(2026, 1, 5), Decimal("0.02"))]
    assert_rows(
        warehouse.read().select("contract_id", "award_date", "agency_90day_avg"),
        expected,
    )
    assert_rows(
        warehouse.refused().select("contract_id", "too_long"),
        [("i" * 50 + " ", "contract_id")],
    )

    spark.sql(f"DROP TABLE {warehouse.table}")
    warehouse.create()
    assert warehouse.totals() == {"rows_loaded": 1, "rows_refused": 1}


def test_warehouse_sorts_rows_by_agency_and_date(spark, lake):
    awards = [
        make_raw_award(f"key{i}", "ABC"[i % 3], day=f"2026-01-{28 - i}")
        for i in range(27)
    ]
    lake.warehouse.load(score(make_cleaned_df(spark, awards)))
    rows_by_file = [
        pq.ParquetFile(path).read().to_pylist()
        for path in list_latest_commit_files(lake.warehouse.loads)
    ]
    sort_keys = [
        (row["agency_name"], row["award_date"]) for rows in rows_by_file for row in rows
    ]
    assert len(sort_keys) == 27
    assert all(previous <= current for previous, current in pairwise(sort_keys))


def test_scheduled_run_records_single_outcome(lake):
    partition_dir = Path(lake.raw, "year=2026/month=05/day=05/shard=s1")
    partition_dir.mkdir(parents=True)
    (partition_dir / "good.json").write_text(payload())
    # Simulate a truncated file.
    (partition_dir / "bad.json").write_text(payload()[:20])

    def read_outcomes():
        return (
            lake.run_log.metrics()
            .filter("metric_name LIKE 'Pipeline%'")
            .select("run_id", "metric_name")
        )

    with stop_before_commit("curated"):
        lake.crawl_and_score("nightly")
    assert_rows(read_outcomes(), [("nightly", "PipelineFailure")])

    metrics = {
        row.metric_name: row.metric_value
        for row in lake.crawl_and_score("nightly").collect()
    }
    assert (metrics["rows_read"], metrics["files_corrupt"], metrics["score_0"]) == (
        1,
        1,
        1,
    )
    assert_rows(read_outcomes(), [("nightly", "PipelineSuccess")])


def test_full_pipeline_recovers_from_failure_at_every_stage(spark, lake):
    awards = [feed_award()] * 4 + [
        feed_award({"Award ID": "C2", "Award Amount": 10_000})
    ]
    awards += [
        feed_award({"Recipient Name": None}),
        feed_award({"Award ID": "i" * 51, "Awarding Agency": "B"}),
    ]
    pages_df = make_df(spark, [page(1, awards)], "feed_pages")

    for output in ("messages", "outcomes", "processed", "loads"):
        with stop_before_commit(output):
            lake.feed_to_warehouse(pages_df, "full")
    metrics = {
        row.metric_name: row.metric_value
        for row in lake.feed_to_warehouse(pages_df, "full").collect()
    }

    expected_metrics = {
        "messages_published": 7,
        "messages_accepted": 6,
        "messages_quarantined": 1,
        "rows_scored": 6,
    }
    assert (
        metrics.items()
        >= (
            expected_metrics
            | {"rows_loaded": 5, "rows_refused": 1, "PipelineSuccess": 1}
        ).items()
    )
    expected_counts = {
        "raw_awards": 6,
        "contracts": 6,
        "anomalies": 1,
        "anomaly_summary": 1,
        "vendor_concentration": 0,
    }
    assert {
        name: spark.table(f"{lake.database}.{name}").count() for name in expected_counts
    } == expected_counts


def test_scoring_job_leaves_session_config_unchanged(spark, tmp_path):
    session = spark.newSession()
    original_config = session.conf.getAll
    run_scoring(
        make_df(session, BASELINE_AWARDS, "raw_awards"),
        str(tmp_path / "processed"),
        str(tmp_path / "curated"),
    )
    assert session.conf.getAll == original_config
