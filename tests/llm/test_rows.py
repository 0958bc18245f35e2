import pytest
from pyspark.sql import functions as F

from tenderlens.llm.expressions import find_match_spans, running
from tenderlens.llm.rows import select_documents, repeat_rows, apply_row_decisions
from tenderlens.session import sql_settings
from tenderlens.sources.scratch import materialize
from tests.comparing import assert_rows


def test_row_decisions_handle_duplicate_ids_nulls_and_map_columns(spark):
    rows = [
        (1, None, {"k": 1}),
        (1, "null", {"k": 1}),
        (None, "a", None),
        (None, "a", None),
        (2, "b", {"k": 2}),
    ]
    df = spark.createDataFrame(
        rows, "doc_id long, text string, row_key map<string, int>"
    )
    result_df = apply_row_decisions(
        df,
        select_documents(df, "doc_id", "text"),
        F.expr("CASE text WHEN 'a' THEN 2 WHEN '' THEN 1 END"),
    )
    assert result_df.schema == df.schema
    assert sorted(map(tuple, result_df.collect()), key=repr) == [
        rows[0],
        *[rows[2]] * 4,
    ]


def test_applying_decisions_shuffles_each_side_once(spark):
    df = materialize(spark.range(100).selectExpr("id", "string(id) AS text"))
    decisions_df = materialize(select_documents(df, "id", "text"))
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = (
            apply_row_decisions(df, decisions_df, F.lit(1))
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert plan.count("Exchange hashpartitioning") == 2


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(ValueError, match="'text'"):
        select_documents(spark.range(1), "id", "text")


def test_repeat_rows_handles_counts_above_block_size(spark):
    repeated_df = repeat_rows(spark.range(150_000, 150_001), "id", "number")
    assert_rows(
        repeated_df.selectExpr("count(DISTINCT number)", "count(*)", "max(number)"),
        [(150_000, 150_000, 149_999)],
    )


def test_running_sums_of_short_arrays(spark):
    sums_df = spark.range(20).select(
        running(F.array_repeat(F.lit(1), F.col("id").cast("int")))
    )
    assert [row[0] for row in sums_df.collect()] == [
        list(range(1, length + 1)) for length in range(20)
    ]


def test_match_spans_use_code_point_offsets(spark):
    spans = (
        spark.range(1)
        .select(find_match_spans(F.lit("12\U0001f600é345 6"), "[0-9]+"))
        .first()[0]
    )
    assert list(map(tuple, spans)) == [(0, 2, "12"), (4, 7, "345"), (8, 9, "6")]
