"""Tests for the three anomaly rules against hand-calculated expected results."""

import pytest

from tenderlens.operators import reports
from tenderlens.operators.history import History
from tenderlens.operators.scoring import score
from tenderlens.rules import Rules
from tenderlens.schemas import FLAG_COLUMNS
from tests.comparing import assert_rows, collect_rows
from tests.samples import make_cleaned_df, make_raw_award

# Each case holds the input (key, agency, vendor, date, amount), the expected output (rolling mean, weekly
# agency count, three flags) and the scores of the rows the award fans out to under literal semantics.
CASES = [
    (
        ("monday starts the week", "A", "V1", "2026-01-05", 100),
        (100.0, 3, 0, 1, 0),
        [0, 1],
    ),
    (("plain", "A", "V2", "2026-01-06", 100), (100.0, 1, 0, 0, 0), [0, 0]),
    (
        ("only award of a vendor", "A", "V3", "2026-01-07", 100),
        (100.0, 1, 0, 0, 0),
        [0],
    ),
    (
        ("all three rules", "A", "V1", "2026-01-08", 2_000_000),
        (500_075.0, 3, 1, 1, 1),
        [1, 2],
    ),
    (("second agency", "B", "V1", "2026-01-09", 100), (100.0, 3, 0, 1, 0), [0, 1]),
    (
        ("sunday ends the week", "C", "V1", "2026-01-11", 100),
        (100.0, 3, 0, 1, 0),
        [0, 1],
    ),
    (("next week", "B", "V1", "2026-01-12", 100), (100.0, 1, 0, 0, 0), [0, 1]),
    (("day 0", "D", "V4", "2026-01-01", 100), (100.0, 1, 0, 0, 0), [0, 0]),
    (
        ("day 90 and exactly 1.5 times", "D", "V4", "2026-04-01", 300),
        (200.0, 1, 0, 0, 0),
        [0, 0],
    ),
    (("day 91", "D", "V5", "2026-04-02", 500), (400.0, 1, 0, 0, 0), [0]),
    (("week 10 of 2024", "E", "V6", "2024-03-06", 100), (100.0, 1, 0, 0, 0), [1]),
    (("week 10 of 2025", "F", "V6", "2025-03-05", 100), (100.0, 1, 0, 0, 0), [1]),
    (("week 10 of 2026", "G", "V6", "2026-03-04", 400), (400.0, 1, 0, 0, 1), [2]),
    (("no vendor", "H", None, "2026-02-02", 100), (100.0, 0, 0, 0, 0), [0]),
    (("no date", "H", "V7", None, 300), (300.0, 1, 0, 0, 0), [0]),
    (
        ("spike and inflation", "A", "V2", "2026-02-10", 9_000_000),
        (2_200_060.0, 1, 1, 0, 1),
        [2, 2],
    ),
    (("same day 1", "I", "V8", "2026-05-05", 100), (300.0, 1, 0, 0, 0), [0]),
    (("same day 2", "I", "V8", "2026-05-05", 100), (300.0, 1, 0, 0, 0), [0]),
    (("same day 3", "I", "V8", "2026-05-05", 100), (300.0, 1, 0, 0, 0), [0]),
    (("exactly 3 times", "I", "V8", "2026-05-05", 900), (300.0, 1, 0, 0, 1), [1]),
]
AWARDS = [make_raw_award(*award) for award, _, _ in CASES]


def get_flagged_keys(scored_df, flag_column):
    return {
        key
        for (key,) in scored_df.filter(f"{flag_column} = 1")
        .select("object_key")
        .collect()
    }


def test_documented_rules(spark):
    columns = (
        "agency_90day_avg",
        "vendor_agency_count",
        *FLAG_COLUMNS,
        "anomaly_score",
    )
    expected = [(award[0], *values, sum(values[2:])) for award, values, _ in CASES]
    assert_rows(
        score(make_cleaned_df(spark, AWARDS)).select("object_key", *columns), expected
    )


def test_literal_semantics_duplicate_each_award_per_week_number(spark):
    scored_df = score(make_cleaned_df(spark, AWARDS), Rules(semantics="literal"))
    expected = [
        (award[0], anomaly_score)
        for award, _, literal_scores in CASES
        for anomaly_score in literal_scores
    ]
    assert_rows(scored_df.select("object_key", "anomaly_score"), expected)


def test_thresholds_are_configurable(spark):
    scored_df = score(
        make_cleaned_df(spark, AWARDS),
        Rules(spike_factor=2.99, window_days=1, min_agencies=4, inflation_factor=3),
    )
    assert get_flagged_keys(scored_df, "flag_award_spike") == {"exactly 3 times"}
    assert get_flagged_keys(scored_df, "flag_vendor_concentration") == set()
    assert get_flagged_keys(scored_df, "flag_modification_inflation") == {
        "all three rules"
    }


def test_spike_threshold_is_exact_to_the_cent_beyond_double_precision(spark):
    amounts = {"at": "9000000000000000.09", "above": "9000000000000000.10"}
    awards = [
        make_raw_award(agency, agency, amount=amount)
        for agency, amount in amounts.items()
    ]
    awards += [
        make_raw_award(f"{agency}{i}", agency, amount="1000000000000000.01")
        for agency in amounts
        for i in range(3)
    ]
    assert get_flagged_keys(
        score(make_cleaned_df(spark, awards)), "flag_award_spike"
    ) == {"above"}


def test_anomaly_rate_rounds_half_up(spark):
    awards = [make_raw_award(f"small{i}") for i in range(31)] + [
        make_raw_award("large", amount=10_000)
    ]
    (row,) = reports.agency_daily_anomaly_rate(
        score(make_cleaned_df(spark, awards))
    ).collect()
    assert (row.flagged_contracts, row.total_contracts, row.anomaly_rate_pct) == (
        1,
        32,
        3.13,
    )


def test_scoring_against_history_matches_appending_each_award_individually(spark):
    new_awards = [
        make_raw_award("on a new day", "A", "V2", "2026-01-20", 3_000_000),
        make_raw_award("at a known agency of the week", "B", "V1", "2026-01-06", 5),
        make_raw_award("all unknown", "Z", "V9", "2030-01-01", 10**9),
        make_raw_award("all null", None, None, None, 1000),
    ]
    columns = ("object_key", "vendor_agency_count", *FLAG_COLUMNS)
    expected = [
        row
        for award in new_awards
        for row in collect_rows(
            score(make_cleaned_df(spark, [*AWARDS, award])).select(*columns)
        )
        if row[0] == award["object_key"]
    ]
    assert_rows(
        History.of(make_cleaned_df(spark, AWARDS))
        .score_each(make_cleaned_df(spark, new_awards))
        .select(*columns),
        expected,
    )


@pytest.mark.parametrize(
    "setting",
    [
        {"spike_factor": 0},
        {"window_days": -1},
        {"min_agencies": 0},
        {"flag_score": 4},
        {"semantics": "x"},
    ],
)
def test_invalid_rule_settings_raise_value_error(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        Rules(**setting)
