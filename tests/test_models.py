"""Tests for the ML models: holdout accuracy and valid output for edge-case or missing training data."""

import re
from collections import Counter
from datetime import date
from math import ceil, isfinite, log, sqrt
from statistics import mean

import numpy as np
import pytest

from tenderlens.models.expected_amount import fit_amount_model
from tenderlens.models.industry_codes import fit_industry_model
from tenderlens.models.segments import vendor_segments
from tenderlens.queries import models
from tenderlens.session import sql_settings
from tests.brute_force import group_by
from tests.comparing import assert_rows, collect_rows
from tests.samples import make_cleaned_df, make_raw_award

HOLDOUT_START_DATE = date(2026, 4, 1)


def index_by_object_key(df):
    rows = df.collect()
    assert len(rows) == len({row.object_key for row in rows})
    return {row.object_key: row for row in rows}


def is_older(award):
    return award.award_date is not None and award.award_date < HOLDOUT_START_DATE


def has_code(award):
    return re.fullmatch(r"[0-9]{6}", award.naics_code or "")


def most_common_code(awards):
    counts = Counter(award.naics_code for award in awards)
    return min(counts, key=lambda code: (-counts[code], code))


def test_amount_model_beats_geometric_mean_baseline(spark, tables, awards_of):
    predictions = models.expected_amount_model(spark, tables).collect()
    mean_log_amount = mean(
        log(award.award_amount) for award in awards_of(tables) if is_older(award)
    )
    log_rmse = sqrt(mean(log(row.excess_ratio) ** 2 for row in predictions))
    assert log_rmse <= 0.9 * sqrt(
        mean((log(row.award_amount) - mean_log_amount) ** 2 for row in predictions)
    )


def test_holdout_amount_predictions_are_valid_and_equal_for_equal_features(
    spark, odd, awards_of
):
    predictions = index_by_object_key(models.expected_amount_model(spark, odd))
    holdout = [
        award for award in awards_of(odd) if award.award_date and not is_older(award)
    ]
    assert set(predictions) == {award.object_key for award in holdout}
    for group in group_by(
        holdout, lambda a: (a.agency_name, a.vendor_name, a.naics_code, a.contract_type)
    ).values():
        (expected_amount,) = {
            predictions[award.object_key].expected_amount for award in group
        }
        assert expected_amount > 0 and isfinite(expected_amount)


def test_code_imputation_accuracy_is_comparable_to_vendor_mode_baseline(
    spark, tables, awards_of
):
    predictions = index_by_object_key(models.industry_code_imputation(spark, tables))
    splits = group_by(filter(has_code, awards_of(tables)), is_older)
    training, holdout = splits[True], splits[False]
    by_vendor = group_by(training, lambda award: award.vendor_name)
    vendor_modes = {
        vendor: most_common_code(awards)
        for vendor, awards in by_vendor.items()
        if vendor is not None
    }
    global_mode = most_common_code(training)

    baseline = mean(
        vendor_modes.get(award.vendor_name, global_mode) == award.naics_code
        for award in holdout
    )
    assert (
        mean(
            predictions[award.object_key].predicted_code == award.naics_code
            for award in holdout
        )
        >= baseline - 0.05
    )


def test_non_training_awards_get_codes_seen_in_training(spark, odd, awards_of):
    predictions = index_by_object_key(models.industry_code_imputation(spark, odd))
    splits = group_by(
        awards_of(odd), lambda award: bool(has_code(award) and is_older(award))
    )
    assert set(predictions) == {award.object_key for award in splits[False]}
    assert {row.predicted_code for row in predictions.values()} <= {
        award.naics_code for award in splits[True]
    }


def test_untrained_models_predict_null(spark):
    empty_df = make_cleaned_df(spark, [])
    award_df = make_cleaned_df(spark, [make_raw_award("key")])
    assert_rows(
        fit_amount_model(empty_df)
        .predict(award_df)
        .select("expected_amount", "excess_ratio"),
        [(None, None)],
    )
    assert_rows(
        fit_industry_model(empty_df).predict(award_df).select("predicted_code"),
        [(None,)],
    )


def test_model_scores_agree_with_rules_and_flag_top_one_percent(
    spark, any_tables, awards_of
):
    scored = index_by_object_key(models.learned_anomaly_score(spark, any_tables))
    awards = awards_of(any_tables)
    assert {key: row.anomaly_score for key, row in scored.items()} == {
        a.object_key: a.anomaly_score for a in awards
    }
    for group in group_by(
        awards, lambda a: (a.agency_name, a.vendor_name, a.amount, a.award_date)
    ).values():
        (model_score,) = {scored[award.object_key].model_score for award in group}
        assert isfinite(model_score)

    ranked = sorted(scored.values(), key=lambda row: (-row.model_score, row.object_key))
    assert [row.is_outlier for row in ranked] == [
        rank < ceil(len(ranked) / 100) for rank in range(len(ranked))
    ]
    flagged_scores = np.array(
        [row.model_score for row in ranked if row.anomaly_score >= 2]
    )
    normal_scores = np.array(
        [row.model_score for row in ranked if row.anomaly_score == 0]
    )
    assert (flagged_scores[:, None] > normal_scores).mean() >= 0.75


def test_five_segments_explain_at_least_half_the_variance(spark, any_tables, awards_of):
    rows = models.vendor_segments(spark, any_tables).collect()
    assert {row.vendor_name: row.award_count for row in rows} == Counter(
        award.vendor_name
        for award in awards_of(any_tables)
        if award.vendor_name is not None
    )
    features = np.log(
        [(row.award_count, row.avg_award, 1 + row.agency_count) for row in rows]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row.segment for row in rows])
    assert set(segments) == {1, 2, 3, 4, 5}

    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(1, 6)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[np.arange(len(rows)), segments - 1].sum()
        <= 0.5 * (features**2).sum()
    )
    assert (squared_distances.argmin(axis=1) == segments - 1).mean() >= 0.95


def test_segment_count_is_limited_by_distinct_feature_vectors(spark):
    awards = [
        make_raw_award(vendor, vendor=vendor, amount=amount)
        for vendor, amount in (("a", 5), ("b", 5), ("c", 900))
    ]
    segments_df = vendor_segments(make_cleaned_df(spark, awards)).select(
        "vendor_name", "segment"
    )
    assert_rows(segments_df, [("a", 1), ("b", 1), ("c", 2)])


@pytest.mark.parametrize(
    "name",
    [
        "expected_amount_model",
        "industry_code_imputation",
        "learned_anomaly_score",
        "vendor_segments",
    ],
)
def test_results_are_deterministic_across_partition_counts(spark, small_tables, name):
    query = getattr(models, name)
    expected = collect_rows(query(spark, small_tables))
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with sql_settings(spark, settings):
        assert set(collect_rows(query(spark, small_tables))) == set(expected)
