"""Scalability tests for large, skewed data: physical query plans and hot key splitting."""

import re
from collections import Counter
from datetime import date
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tenderlens.operators import date_join, reports, scoring, skew
from tenderlens.operators.contracts import amount_history
from tenderlens.operators.ordering import (
    SLICE_COLUMN,
    assign_range_slices,
    with_global_rank,
    with_running_sum,
)
from tenderlens.operators.scoring import flag_concentration, flag_spikes
from tenderlens.plans.rescoring import rescore
from tenderlens.plans.scoring_job import open_layer, run_scoring, write_processed
from tenderlens.queries.directory import get_all_queries
from tenderlens.queries.inputs import load_cleaned_awards
from tenderlens.queries.statements import statement
from tenderlens.rules import Rules
from tenderlens.schemas import LAYER_SCHEMA, SCORED_COLUMNS
from tenderlens.session import sql_settings
from tenderlens.sources import catalog
from tenderlens.sources.tables import read_table
from tests.comparing import assert_rows, assert_same, run_sql
from tests.samples import make_cleaned_df, make_df, make_raw_award

QUERIES = get_all_queries()


@pytest.fixture
def as_if_large(spark):
    """Lower Spark's size thresholds so that small test data is planned like terabyte-scale data."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    }
    with sql_settings(spark, settings):
        yield


@pytest.fixture
def easily_hot(monkeypatch):
    """Lower the skew thresholds so that the 12 largest groups of a small table are treated as hot keys."""
    monkeypatch.setattr(skew, "HOT_GROUP_ROWS", 3)
    monkeypatch.setattr(skew, "MOST_HOT_GROUPS", 12)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def writes(monkeypatch, plan_of):
    """Capture the physical plan of each Parquet write, keyed by output path."""
    original_write = DataFrameWriter.parquet
    plans = {}

    def capture_plan_and_write(writer, path):
        plans[path] = plan_of(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def count_award_shuffles(plans):
    return len(
        re.findall(r"\) Exchange\nInput .*object_key", "\n".join(plans.values()))
    )


def skewed_awards(spark):
    """Return a DataFrame in which nearly all awards share the same vendor, agency and date."""
    rng = Random(1)
    other_awards = [
        make_raw_award(f"other{i}", f"A{i}", f"V{i}", f"2026-02-{i + 1}")
        for i in range(20)
    ]
    return make_cleaned_df(
        spark,
        [
            *other_awards,
            *(
                make_raw_award(f"hot{i}", amount=rng.randrange(10**9))
                for i in range(20_000)
            ),
        ],
    )


def test_report_prunes_columns_and_avoids_python_udfs_and_cross_joins(
    spark, small_tables, plan_of
):
    plan = plan_of(QUERIES["top_flagged_agencies"](spark, small_tables))
    scanned_columns = set(
        re.findall(r"(\w+):string", " ".join(re.findall("ReadSchema: .*", plan)))
    )
    assert scanned_columns == {
        "contract_id",
        "agency_name",
        "vendor_name",
        "award_amount",
        "award_date",
    }
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_feed_request_filters_are_pushed_down(spark, small_tables, plan_of):
    (pushed_filters,) = re.findall(
        "PushedFilters: .*",
        plan_of(QUERIES["feed_request_filter"](spark, small_tables)),
    )
    assert (
        "GreaterThanOrEqual(action_date,2026-05-31)" in pushed_filters
        and "In(award_type_code" in pushed_filters
    )


def test_messages_are_decoded_and_parsed_once(spark, small_tables, plan_of):
    plan = plan_of(QUERIES["tag_records"](spark, small_tables))
    assert (plan.count("unbase64("), plan.count("from_json(")) == (1, 1)


def test_unskewed_contract_history_shuffles_once(spark, small_tables, plan_of):
    assert (
        len(
            re.findall(
                r"\) Exchange",
                plan_of(QUERIES["contract_amount_history"](spark, small_tables)),
            )
        )
        == 1
    )


def test_date_filter_prunes_partitions_of_registered_layer(spark, tmp_path, database):
    processed = open_layer(spark, str(tmp_path / "processed"))
    write_processed(
        make_cleaned_df(
            spark,
            [
                make_raw_award("in", day="2026-03-31"),
                make_raw_award("out", day="2026-04-01"),
            ],
        ),
        processed,
    )
    catalog.create_database(spark, database, str(tmp_path / "database"))
    contracts_df = spark.table(catalog.register_layer(processed, database, "contracts"))

    # Corrupt the out-of-range file so that the query fails unless its partition is pruned.
    (out_of_range_file,) = tmp_path.glob("processed/*/award_date=2026-04-01/*.parquet")
    out_of_range_file.write_bytes(b"not parquet")
    spending_df = reports.summarize_agency_spending(
        contracts_df, date(2026, 1, 1), date(2026, 3, 31)
    )
    assert_rows(spending_df.select("total_contracts"), [(1,)])


@pytest.mark.usefixtures("as_if_large")
def test_skewed_vendor_week_is_split_across_partitions_without_aqe(spark):
    with sql_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        rows = (
            flag_concentration(skewed_awards(spark))
            .select(F.spark_partition_id(), "vendor_agency_count")
            .collect()
        )
    assert [agency_count for _, agency_count in rows] == [1] * 20_020
    assert (
        max(Counter(partition_id for partition_id, _ in rows).values()) < len(rows) / 2
    )


@pytest.mark.usefixtures("as_if_large")
def test_skewed_agency_day_is_split_across_partitions_without_aqe(spark):
    with sql_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        rows = (
            flag_spikes(skewed_awards(spark))
            .select(F.spark_partition_id(), "flag_award_spike")
            .collect()
        )
    assert [flag for _, flag in rows] == [0] * 20_020
    assert (
        max(Counter(partition_id for partition_id, _ in rows).values()) < len(rows) / 2
    )


@pytest.mark.usefixtures("as_if_large", "easily_hot")
@pytest.mark.parametrize(
    "name",
    [
        "processed_projection",
        "vendor_week_join_literal",
        "vendor_avg_award",
        "vendor_history_inflation",
    ],
)
def test_aggregates_with_hot_keys_match_reference_sql(spark, odd, name):
    assert_same(QUERIES[name](spark, odd), run_sql(statement(name), odd))


@pytest.mark.usefixtures("as_if_large", "easily_hot")
def test_output_and_row_counts_are_correct_after_read_task_retries(
    spark, odd, tmp_path
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost for the test")

    raw_df = read_table(spark, odd, "raw_awards")
    processed = open_layer(spark, str(tmp_path / "processed"))
    report = run_scoring(
        raw_df.mapInArrow(fail_first_attempt, raw_df.schema),
        processed.root,
        str(tmp_path / "curated"),
    )
    expected = run_sql(statement("score_awards"), odd)
    assert (report.rows_read, report.rows_cleaned) == (
        raw_df.count(),
        expected.num_rows,
    )
    assert_same(processed.read().select(*SCORED_COLUMNS), expected)


@pytest.mark.usefixtures("as_if_large")
def test_skewed_date_partition_is_written_by_multiple_tasks(spark, tmp_path):
    write_processed(skewed_awards(spark), open_layer(spark, str(tmp_path)))
    assert len(list(tmp_path.glob("*/award_date=2026-01-05/*.parquet"))) > 1


@pytest.mark.usefixtures("as_if_large")
def test_scoring_shuffles_awards_once(spark, odd, tmp_path, writes):
    run_scoring(
        read_table(spark, odd, "raw_awards"),
        str(tmp_path / "processed"),
        str(tmp_path / "curated"),
    )
    assert count_award_shuffles(writes) == 1


@pytest.mark.usefixtures("as_if_large")
def test_rescoring_shuffles_once_and_does_not_stage_awards_with_unaffected_flags(
    spark, tmp_path, writes
):
    output_dirs = [str(tmp_path / name) for name in ("processed", "curated", "changes")]
    existing_awards = [
        make_raw_award("same week", day="2026-01-06"),
        make_raw_award("weeks later", day="2026-02-05"),
    ]
    run_scoring(make_df(spark, existing_awards, "raw_awards"), *output_dirs[:2])
    writes.clear()
    rescore(
        make_df(spark, [make_raw_award("late", day="2026-01-05")], "raw_awards"),
        *output_dirs,
        "late",
    )

    assert count_award_shuffles(writes) == 1
    staged_dfs = (
        spark.read.schema("object_key string").parquet(path)
        for path in writes
        if "/step-" in path
    )
    assert {key for df in staged_dfs for (key,) in df.dropna().collect()} == {
        "late",
        "same week",
    }
    window_counts_df = (
        open_layer(spark, output_dirs[0]).read().select("object_key", "window_count")
    )
    assert_rows(window_counts_df, [("late", 1), ("same week", 2), ("weeks later", 3)])


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("most_bytes", [0, skew.MOST_BROADCAST_BYTES])
def test_splitting_dates_across_tasks_preserves_scores(
    spark, tmp_path, monkeypatch, most_bytes
):
    monkeypatch.setattr(date_join, "_LEAST_TASK_AWARDS", 50)
    monkeypatch.setattr(scoring, "MOST_BROADCAST_BYTES", most_bytes)
    rng = Random(2)
    vendors = ["hot"] * 20 + [None, "", *(f"V{i}" for i in range(60))]
    field_values = (
        ["A", "B", "C", None],
        vendors,
        [None, "0001-01-01", "2026-01-04", "2026-01-05", "2026-01-11"],
    )
    rows = [
        make_raw_award(
            f"award{i}", *map(rng.choice, field_values), amount=rng.randrange(1, 999)
        )
        for i in range(900)
    ]
    awards_df = make_cleaned_df(spark, rows)
    processed = open_layer(spark, str(tmp_path))
    write_processed(awards_df, processed)

    assert_same(processed.read(), scoring.score(awards_df).to(LAYER_SCHEMA))
    assert (
        max(
            row_count
            for _, row_count in processed.read()
            .groupBy(F.input_file_name())
            .count()
            .collect()
        )
        < 100
    )


def test_fanned_out_awards_are_written_to_curated_layer_without_extra_shuffle(
    spark, tmp_path, monkeypatch, database
):
    original_write = DataFrameWriter.parquet
    plans = []
    catalog.create_database(spark, database, str(tmp_path / "database"))

    def capture_plan_and_write(writer, path):
        table = f"{database}.layer_{len(plans)}"
        schema_ddl = writer._df.schema.toDDL()
        spark.sql(
            f"CREATE TABLE {table} ({schema_ddl}) USING parquet PARTITIONED BY (award_date)"
        )
        plans.append(
            spark.sql(
                f"EXPLAIN INSERT INTO {table} BY NAME TABLE {{rows}}", rows=writer._df
            )
            .first()
            .plan
        )
        original_write(writer, path)

    awards = [make_raw_award(f"usual{i}", f"A{i}", day="2026-01-05") for i in range(3)]
    raw_df = make_df(
        spark,
        [*awards, make_raw_award("high", day="2026-02-05", amount=1_000_000)],
        "raw_awards",
    )
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    report = run_scoring(
        raw_df,
        str(tmp_path / "processed"),
        str(tmp_path / "curated"),
        Rules(semantics="literal"),
    )

    assert report.rows_scored == 8
    assert_rows(
        open_layer(spark, str(tmp_path / "curated")).read().select("object_key"),
        [("high",)],
    )
    assert ["WriteFiles" in plan for plan in plans] == [True, True]
    assert "Exchange" not in plans[1]


@pytest.mark.usefixtures("as_if_large")
def test_running_sum_accumulates_across_range_slices_of_hot_key(spark):
    rng = Random(4)
    rows = [
        (rng.choice(["hot"] * 6 + ["a", "z", None]), step, rng.randrange(5))
        for step in range(900)
    ]
    totals, expected = Counter(), []
    for key, step, value in rows:
        totals[key] += value
        expected.append((key, step, value, totals[key]))

    df = make_df(spark, rows, "key string, step int, value int")
    assert_rows(
        with_running_sum(df, ["key"], [F.asc("step")], "value", "total"), expected
    )
    slice_counts = (
        assign_range_slices(df, ["key"], [F.asc("step")])
        .groupBy(SLICE_COLUMN)
        .count()
        .collect()
    )
    assert max(row_count for _, row_count in slice_counts) < len(rows) / 5


@pytest.mark.usefixtures("as_if_large")
def test_heavily_duplicated_rows_get_consecutive_ranks(spark):
    df = spark.range(150_010).selectExpr("if(id < 10, id, 5) AS value")
    ranked_pdf = (
        with_global_rank(df, [F.asc("value")], "rank").toPandas().sort_values("rank")
    )
    assert ranked_pdf["rank"].tolist() == list(range(1, 150_011))
    assert ranked_pdf["value"].is_monotonic_increasing


@pytest.mark.usefixtures("as_if_large")
def test_skewed_contract_history_is_correct_across_range_slices(spark, odd):
    history_df = amount_history(load_cleaned_awards(spark, odd), crowd=8)
    assert_same(history_df, run_sql(statement("contract_amount_history"), odd))
