"""Test that approximate aggregates stay within error bounds and the audit sample is unbiased and deterministic."""

from bisect import bisect_left, bisect_right
from datetime import date
from math import sqrt
from statistics import mean

from tenderlens.operators import estimates
from tenderlens.queries import investigations
from tenderlens.queries.inputs import load_scored_awards
from tests.brute_force import group_by
from tests.comparing import assert_rows


def assert_quantiles(rows, amounts_by_agency):
    assert {row.agency_name for row in rows} == set(amounts_by_agency)
    for row in rows:
        amounts = sorted(amounts_by_agency[row.agency_name])
        assert (row.award_count, row.max_amount) == (len(amounts), amounts[-1])
        tolerance = 0.001 * len(amounts) + 1
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(amounts)
                <= max_rank + tolerance
            )


def is_within_tolerance(estimate, true_count):
    return abs(estimate - true_count) <= max(0.05 * true_count, 2)


def many_awards(spark):
    """Generate more awards than the sketches can represent exactly: two months, 60,000 vendors each, 90,000 overall."""
    return spark.range(120_000).selectExpr(
        "'A' AS agency_name",
        "string(id % 90000) AS vendor_name",
        "double(id * 7919 % 120000) AS award_amount",
        "add_months(DATE '2026-01-15', int(id div 60000)) AS award_date",
    )


def test_approx_quantiles(spark, any_tables, awards_of):
    awards_by_agency = group_by(awards_of(any_tables), lambda award: award.agency_name)
    amounts = {
        agency: [float(award.amount) for award in awards]
        for agency, awards in awards_by_agency.items()
    }
    assert_quantiles(
        investigations.approx_amount_quantiles(spark, any_tables).collect(), amounts
    )


def test_approx_quantiles_for_large_agency(spark):
    assert_quantiles(
        estimates.amount_quantiles(many_awards(spark)).collect(), {"A": range(120_000)}
    )


def test_approx_distinct_vendors(spark, any_tables, awards_of):
    valid_awards = [
        award
        for award in awards_of(any_tables)
        if award.vendor_name is not None and award.award_date
    ]
    awards_by_agency_month = group_by(
        valid_awards, lambda award: (award.agency_name, award.award_date.replace(day=1))
    )
    rows = investigations.approx_distinct_vendors(spark, any_tables).collect()
    assert len(rows) == len(awards_by_agency_month)
    cumulative_vendors = {agency: set() for agency, _ in awards_by_agency_month}
    for row in sorted(rows, key=lambda row: row.award_month):
        vendors = [
            award.vendor_name
            for award in awards_by_agency_month[row.agency_name, row.award_month]
        ]
        cumulative_vendors[row.agency_name].update(vendors)
        assert row.award_count == len(vendors)
        assert is_within_tolerance(row.month_vendors, len(set(vendors)))
        assert is_within_tolerance(
            row.vendors_to_date, len(cumulative_vendors[row.agency_name])
        )


def test_approx_distinct_vendors_for_large_agency(spark):
    rows_by_month = {
        row.award_month: row
        for row in estimates.distinct_vendors(many_awards(spark)).collect()
    }
    assert is_within_tolerance(rows_by_month[date(2026, 2, 1)].month_vendors, 60_000)
    assert is_within_tolerance(rows_by_month[date(2026, 2, 1)].vendors_to_date, 90_000)


def test_audit_sample_is_stratified_unbiased_and_order_independent(
    spark, any_tables, awards_of
):
    def get_stratum(award):
        return award.agency_name, award.anomaly_score

    awards_by_stratum = group_by(awards_of(any_tables), get_stratum)
    sample = investigations.audit_sample(spark, any_tables).collect()
    sample_by_stratum = group_by(sample, get_stratum)
    for stratum, awards in awards_by_stratum.items():
        rows = sample_by_stratum[stratum]
        assert (
            len(rows) == len({row.object_key for row in rows}) == min(10, len(awards))
        )
        assert {(row.stratum_size, row.sample_weight) for row in rows} == {
            (len(awards), len(awards) / len(rows))
        }

    for sort_key in (
        lambda award: award.object_key,
        lambda award: (award.amount, award.object_key),
    ):
        percentile_ranks = {
            award.object_key: (index + 0.5) / len(awards)
            for awards in awards_by_stratum.values()
            for index, award in enumerate(sorted(awards, key=sort_key))
        }
        assert abs(
            mean(percentile_ranks[row.object_key] for row in sample) - 0.5
        ) <= 1.5 / sqrt(len(sample))
    assert_rows(
        estimates.audit_sample(load_scored_awards(spark, any_tables).repartition(5)),
        map(tuple, sample),
    )
