"""Test reports and analyses on small synthetic datasets with hand-computed results, covering boundaries, ties and nulls."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tenderlens.operators import (
    contracts,
    monitoring,
    quality,
    red_flags,
    reports,
    rule_studies,
    vendors,
)
from tenderlens.schemas import FLAG_COLUMNS, LAYER_SCHEMA
from tests.comparing import assert_rows
from tests.samples import make_cleaned_df, make_df, make_raw_award

JAN_5 = date(2026, 1, 5)
JAN_6 = date(2026, 1, 6)
FEB_4 = date(2026, 2, 4)
FEB_5 = date(2026, 2, 5)
JANUARY = date(2026, 1, 1)
FEBRUARY = date(2026, 2, 1)


def score_example_awards(spark, *awards):
    """Build scored awards from (id, agency, vendor, date, amount, flags, NAICS code) tuples, with an agency mean of 300."""
    rows = [
        dict(
            zip(
                ("contract_id", "agency_name", "vendor_name", "award_date"), base_fields
            )
        )
        | dict(zip(FLAG_COLUMNS, map(int, flags)))
        | {
            "award_amount": float(amount),
            "exact_amount": Decimal(amount),
            "anomaly_score": flags.count("1"),
        }
        | {
            "naics_code": naics_code,
            "agency_90day_avg": 300.0,
            "window_total": Decimal(600),
            "window_count": 2,
        }
        for *base_fields, amount, flags, naics_code in awards
    ]
    return make_df(spark, rows, LAYER_SCHEMA.toDDL())


@pytest.fixture(scope="module")
def scored(spark):
    return score_example_awards(
        spark,
        ("c1", "A", "V", JAN_5, "1000000.00", "101", "11"),
        ("c2", "A", "V", JAN_5, "0.01", "011", "11"),
        ("c3", "A", "W", JAN_5, "5.99", "000", "11"),
        ("c4", None, "V", None, "1000000.01", "111", ""),
        ("c5", "B", "V", JAN_6, "901.50", "100", None),
        ("c6", "C", "V", JAN_6, "8.48", "001", "22"),
        ("c7", "A", "W", FEB_4, "10", "010", "22"),
        ("c8", "A", None, FEB_5, "20", "000", "22"),
    )


def test_top_flagged_agencies_breaks_spend_ties_by_name_nulls_last(scored):
    expected = [
        ("A", 2, 1000000.01, 500000.005, 1000000.0),
        (None, 1, 1000000.01, 1000000.01, 1000000.01),
    ]
    assert_rows(reports.top_flagged_agencies(scored), expected, ordered=True)


def test_null_agency_is_included_in_vendor_award_count_but_not_agency_count(scored):
    assert_rows(
        reports.concentrated_vendors(scored), [("V", 3, 5, 2000910.0, 400182.0)]
    )
    assert_rows(reports.concentrated_vendors(scored.filter("contract_id != 'c6'")), [])


def test_daily_and_rolling_anomaly_rates(scored):
    agency_a_df = scored.filter("agency_name = 'A'")
    expected_daily = [
        ("A", JAN_5, 3, 2, 66.67, 1000006 / 3),
        ("A", FEB_4, 1, 0, 0.0, 10.0),
        ("A", FEB_5, 1, 0, 0.0, 20.0),
    ]
    assert_rows(
        reports.agency_daily_anomaly_rate(agency_a_df), expected_daily, ordered=True
    )
    # 4 February is exactly 30 days after 5 January, so its rolling window still includes that date.
    expected_rolling = [
        ("A", JAN_5, 3, 2, 3, 2, 66.67),
        ("A", FEB_4, 1, 0, 4, 2, 50.0),
        ("A", FEB_5, 1, 0, 2, 0, 0.0),
    ]
    assert_rows(reports.agency_rolling_anomaly_rate(agency_a_df), expected_rolling)


def test_spike_ratios_round_half_up_and_break_ties_by_contract_id(scored):
    ratios_df = reports.top_award_spikes(scored).select("contract_id", "spike_ratio")
    assert_rows(
        ratios_df, [("c1", 3333.33), ("c4", 3333.33), ("c5", 3.01)], ordered=True
    )


def test_high_value_anomalies_exclude_exactly_one_million(scored):
    assert_rows(reports.high_value_anomalies(scored).select("contract_id"), [("c4",)])


def test_daily_risk_breakdown_sorts_null_dates_last(scored):
    expected = [
        (FEB_5, 1, 1, 0, 0, 0, 20.0),
        (FEB_4, 1, 0, 1, 0, 0, 10.0),
        (JAN_6, 2, 0, 2, 0, 0, 909.98),
        (JAN_5, 3, 1, 0, 2, 0, 1000006.0),
        (None, 1, 0, 0, 0, 1, 1000000.01),
    ]
    assert_rows(reports.daily_risk_breakdown(scored), expected, ordered=True)


def test_industry_anomaly_rate_keeps_empty_codes_and_drops_null_codes(scored):
    expected = [
        ("", 1, 1, 1000000.01, 100.0),
        ("11", 3, 2, 1000006.0, 66.67),
        ("22", 3, 0, 38.48, 0.0),
    ]
    assert_rows(reports.industry_anomaly_rate(scored), expected, ordered=True)


def test_spend_rollup_distinguishes_subtotals_from_null_groups(scored):
    rollup_df = reports.spend_rollup(
        scored.filter("agency_name IS NULL OR agency_name = 'A'")
    )
    expected = [
        (False, False, "A", JANUARY, 3, 2, 1000006.0, 1000000.01, 2),
        (False, False, "A", FEBRUARY, 2, 0, 30.0, 0.0, 1),
        (False, False, None, None, 1, 1, 1000000.01, 1000000.01, 1),
        (False, True, "A", None, 5, 2, 1000036.0, 1000000.01, 2),
        (False, True, None, None, 1, 1, 1000000.01, 1000000.01, 1),
        (True, False, None, JANUARY, 3, 2, 1000006.0, 1000000.01, 2),
        (True, False, None, FEBRUARY, 2, 0, 30.0, 0.0, 1),
        (True, False, None, None, 1, 1, 1000000.01, 1000000.01, 1),
        (True, True, None, None, 6, 3, 2000036.01, 2000000.02, 2),
    ]
    # contract_type is always null, so each row appears twice: for the null group and for the all-types subtotal.
    assert_rows(rollup_df.drop("all_types", "contract_type"), expected * 2)


def test_top_anomalies_per_agency_deduplicates_contracts(spark):
    awards = [
        ("f", "9", "111"),
        ("f", "8", "111"),
        ("b", "50", "011"),
        ("a", "50", "101"),
        ("c", "40", "110"),
    ]
    awards += [("d", "30", "011"), ("e", "20", "011"), ("g", "999", "100")]
    rows = [
        (contract_id, None, "V", JAN_5, amount, flags, None)
        for contract_id, amount, flags in awards
    ]
    ranked_df = reports.top_anomalies_per_agency(
        score_example_awards(
            spark, *rows, ("undated", None, "V", None, "70", "111", None)
        )
    )
    expected = [
        (1, "f", 9.0),
        (2, "a", 50.0),
        (3, "b", 50.0),
        (4, "c", 40.0),
        (5, "d", 30.0),
    ]
    assert_rows(
        ranked_df.select("review_rank", "contract_id", "award_amount"), expected
    )


def awards(spark, *rows):
    """Build a cleaned awards DataFrame from (agency, vendor, date, amount) tuples."""
    return make_cleaned_df(
        spark, [make_raw_award(f"key{index}", *row) for index, row in enumerate(rows)]
    )


def test_amount_at_threshold_is_flagged_only_by_lower_thresholds(spark):
    # 900 is exactly 3x the agency mean (300) and 1.5x the vendor mean (600).
    rows = [
        ("A", "V", "2026-01-05", 900),
        *[("A", None, "2026-01-05", 100)] * 3,
        ("B", "V", "2026-01-11", 300),
    ]
    sweep_rows = rule_studies.threshold_sweep(awards(spark, *rows)).collect()
    flagging_thresholds = {
        (2, 2, 1.25),
        (2, 2, 1.5),
        (2, 2, 2),
        (2, 3, 1.25),
        (2, 4, 1.25),
        (3, 2, 1.25),
        (5, 2, 1.25),
    }
    assert len(sweep_rows) == 27
    assert all(
        row[3:] == ((1, 900.0, 1) if row[:3] in flagging_thresholds else (0, 0.0, 0))
        for row in sweep_rows
    )


def test_literal_semantics_duplicate_awards_and_use_agency_counts_from_other_weeks(
    spark,
):
    rows = [(agency, "V", "2026-01-05", 100) for agency in "ABC"] + [
        ("A", "V", "2026-06-01", 900)
    ]
    expected = [
        ("A", 2, 0, 0.0, 4, 1, 900.0, 0, 1),
        ("B", 1, 0, 0.0, 2, 0, 0.0, 0, 0),
        ("C", 1, 0, 0.0, 2, 0, 0.0, 0, 0),
        (None, 1, 0, 0.0, 1, 0, 0.0, 0, 0),
    ]
    assert_rows(
        rule_studies.compare_semantics(awards(spark, *rows, (None, None, None, 5))),
        expected,
    )


def test_rolling_concentration_uses_seven_day_window_across_week_boundary(spark):
    agency_dates = [
        ("A", "2026-01-06"),
        ("B", "2026-01-11"),
        ("C", "2026-01-12"),
        (None, "2026-01-13"),
        ("D", None),
    ]
    result_df = rule_studies.compute_rolling_concentration(
        awards(spark, *((agency, "V", day, 1) for agency, day in agency_dates))
    )
    expected = [
        (6, 1, 2, False),
        (11, 2, 2, False),
        (12, 3, 1, True),
        (13, 2, 1, False),
    ]
    assert_rows(
        result_df, [("V", date(2026, 1, day), *counts) for day, *counts in expected]
    )


def test_concentration_streak_spans_year_boundary_and_does_not_count_null_agency(spark):
    agencies_by_date = {
        "2025-12-28": "ABC",
        "2026-01-01": "ABCD",
        "2026-01-05": ["A", "B", None],
        "2026-01-12": "ABCC",
    }
    rows = [
        (agency, "V", day, 10)
        for day, agencies in agencies_by_date.items()
        for agency in agencies
    ]
    expected = [
        ("V", date(2025, 12, 22), date(2025, 12, 29), 2, 4, 70.0),
        ("V", date(2026, 1, 12), date(2026, 1, 12), 1, 3, 40.0),
    ]
    assert_rows(rule_studies.find_concentration_streaks(awards(spark, *rows)), expected)


def test_vendor_share_half_spend_threshold_is_inclusive_and_ties_break_by_name(spark):
    rows = [
        ("A", "b", 50),
        ("A", "Z", 20),
        ("A", "Z", 30),
        ("A", None, 999),
        *((None, vendor, 10) for vendor in "wxyz"),
    ]
    shares_df = vendors.compute_agency_vendor_share(
        awards(spark, *((*group_keys, None, amount) for *group_keys, amount in rows))
    )
    assert_rows(
        shares_df,
        [("A", 2, 100.0, "Z", 0.5, 0.5, 1), (None, 4, 40.0, "w", 0.25, 0.25, 2)],
    )


def test_detects_split_awards_and_repeated_amounts(spark):
    rows = [
        ("V", "2026-01-05", 125_000),
        ("V", "2026-01-11", 125_000),
        ("V", "2026-01-12", "125000.00"),
    ]
    rows += [
        ("W", "2026-01-05", 250_000),
        ("W", "2026-01-05", "249999.99"),
        *[(None, "2026-01-05", 200_000)] * 2,
    ]
    awards_df = awards(spark, *(("A", *row) for row in rows))
    assert_rows(
        red_flags.find_split_awards(awards_df), [("A", "V", JAN_5, 2, 250_000.0)]
    )
    assert_rows(
        red_flags.find_repeated_amounts(awards_df),
        [("A", "V", Decimal(125_000), 3, JAN_5, date(2026, 1, 12))],
    )


def test_coverage_gaps_distinguish_missing_from_changed_with_null_safe_agency_match(
    spark,
):
    listings = [
        ("key0", None, 100, "A"),
        ("key0", "B", 100, "A"),
        *[("key1", "A", 7, "D")] * 2,
        ("x", "A", 1, "a"),
    ]
    listings += [("", "A", 1, "A"), ("y", "A", 0, "A")]
    rows = [
        (award_id, "V", Decimal(amount), agency, None, None, None, code)
        for award_id, agency, amount, code in listings
    ]
    landed_df = awards(spark, (None, "V", None, "100.004"), ("A", "V", None, "7.005"))
    expected = [
        ("key0", "B", Decimal(100), "missing", 0),
        ("key1", "A", Decimal(7), "amount_differs", 1),
    ]
    assert_rows(
        contracts.coverage_gaps(make_df(spark, rows, "award_listings"), landed_df),
        expected,
    )


def test_daily_latency_treats_two_seconds_as_late_and_keeps_days_without_measurements(
    spark,
):
    processing_times = ["09:59:59", "10:00:01.999999", "10:00:02", "12:00:05+02:00"]
    rows = [
        make_raw_award(time, processing_timestamp=f"2026-05-05T{time}")
        for time in processing_times
    ]
    rows += [
        make_raw_award("untagged"),
        make_raw_award("pending", processing_timestamp="pending", landed_on=JAN_5),
    ]
    expected = [
        (date(2026, 5, 5), 5, 4, 2, 1_999_999, 5_000_000, 5_000_000),
        (JAN_5, 1, 0, 0, None, None, None),
    ]
    assert_rows(
        quality.compute_daily_latency(make_df(spark, rows, "raw_awards")), expected
    )


def test_alarm_episode_ends_when_errors_drop_to_threshold_or_data_is_missing(spark):
    def make_ts(minute, second=0):
        return datetime(2026, 5, 5, 10, minute, second)

    errors = [
        (make_ts(0), 3),
        (make_ts(4, 59), 3),
        (make_ts(5), 9),
        (make_ts(10), 5),
        (make_ts(15), 6),
        (make_ts(20), None),
        (make_ts(25), 7),
    ]
    points = [(timestamp, "f", "Errors", count) for timestamp, count in errors]
    points += [(make_ts(20), "f", "errors", 9), (make_ts(0), None, "Errors", 9)]
    expected = [
        ("f", make_ts(0), make_ts(10), 2, 15, 9, "OK"),
        ("f", make_ts(15), make_ts(20), 1, 6, 6, "INSUFFICIENT_DATA"),
        ("f", make_ts(25), make_ts(30), 1, 7, 7, "INSUFFICIENT_DATA"),
    ]
    assert_rows(
        monitoring.alarm_episodes(
            monitoring.error_periods(make_df(spark, points, "metric_points"))
        ),
        expected,
    )
