"""Baselines for scoring awards: rolling agency means, weekly agency counts and vendor means.

Awards are pre-aggregated by day or week before any window function runs. An agency or vendor window
partition therefore has at most one row per calendar day, regardless of its number of awards.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.functions.money import mean, multiple_of_mean, spend
from tenderlens.functions.times import week_start
from tenderlens.operators.skew import join_skewed_totals
from tenderlens.rules import DEFAULT_RULES, Rules

_TOTAL_AGGREGATES = ("count(*) AS award_count", "sum(exact_amount) AS total")


def totals_by(awards: DataFrame, *keys: str | Column) -> DataFrame:
    """Return ``award_count`` and the exact ``total`` amount for each group."""
    return awards.groupBy(*keys).agg(*map(F.expr, _TOTAL_AGGREGATES))


def trailing_sum(column: str, days: int) -> Column:
    """Sum ``column`` over the current day and the preceding ``days`` days, given one row per agency and day.

    A row with a null date keeps its own value. The sum is the difference of two running totals, because
    Spark computes those in one pass but re-aggregates a sliding frame for every row.
    """
    frame = "PARTITION BY agency_name ORDER BY unix_date(award_date) RANGE BETWEEN UNBOUNDED PRECEDING AND"
    running_total = f"sum({column}) OVER ({frame} CURRENT ROW)"
    total_before_window = f"sum({column}) OVER ({frame} {days + 1} PRECEDING)"
    return F.expr(
        f"if(award_date IS NULL, {column}, {running_total} - coalesce({total_before_window}, 0))"
    )


def with_trailing_window(daily_totals: DataFrame, days: int) -> DataFrame:
    """Add ``window_count``, ``window_total`` and the rolling mean to daily agency totals."""
    return daily_totals.withColumns(
        {
            "window_count": trailing_sum("award_count", days),
            "window_total": trailing_sum("total", days),
        }
    ).withColumn("agency_90day_avg", mean("window_total", "window_count"))


def agency_windows(awards: DataFrame, days: int) -> DataFrame:
    """Compute the spike rule's baseline for each agency and award date."""
    return with_trailing_window(totals_by(awards, "agency_name", "award_date"), days)


def vendor_periods(awards: DataFrame, period_name: str, period: Column) -> DataFrame:
    """Compute totals and the distinct agency count per vendor and period. A null vendor has an agency count of 0.

    ``weekdays`` is a bitmask of the days of the week with an award. Bit 0 covers both Monday and null dates.
    """
    weekday_mask = "bit_or(shiftleft(1, coalesce(weekday(award_date), 0))) AS weekdays"
    return (
        awards.groupBy("vendor_name", period.alias(period_name), "agency_name")
        .agg(*map(F.expr, (*_TOTAL_AGGREGATES, weekday_mask)))
        .groupBy("vendor_name", period_name)
        .agg(
            F.expr("sum(award_count) AS award_count"),
            F.expr("sum(total) AS total"),
            F.expr("count(vendor_name, agency_name) AS vendor_agency_count"),
            F.expr("bit_or(weekdays) AS weekdays"),
        )
    )


def vendor_weeks(awards: DataFrame) -> DataFrame:
    """Aggregate by vendor and Monday-to-Sunday week for the concentration rule. Null dates form their own group."""
    return vendor_periods(awards, "week_start", week_start("award_date"))


def explode_award_days(weekly_totals: DataFrame) -> DataFrame:
    """Explode each vendor-week into one row per ``award_date`` on which the vendor has an award."""
    exploded = weekly_totals.withColumn(
        "_day", F.explode(F.lit(list(range(7))))
    ).filter("bit_get(weekdays, _day) = 1")
    return exploded.withColumn("award_date", F.date_add("week_start", "_day")).drop(
        "week_start", "weekdays", "_day"
    )


def vendor_baselines(awards: DataFrame) -> DataFrame:
    """Return award and agency counts per vendor and week, with the vendor's all-time count and total.

    A single join on vendor and week then serves both vendor rules and reduces skew from high-volume vendors.
    """
    return vendor_weeks(awards).selectExpr(
        "vendor_name",
        "week_start",
        "weekdays",
        "vendor_agency_count",
        "award_count AS week_count",
        "sum(award_count) OVER (PARTITION BY vendor_name) AS vendor_count",
        "sum(total) OVER (PARTITION BY vendor_name) AS vendor_total",
    )


def agency_rolling_avg(awards: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each agency's rolling mean per award date, along with its all-time mean."""
    agency_window = Window.partitionBy("agency_name")
    all_time_avg = F.sum("total").over(agency_window).cast("double") / F.sum(
        "award_count"
    ).over(agency_window)
    return agency_windows(awards, rules.window_days).select(
        "agency_name",
        "award_date",
        "award_count",
        "window_count",
        "agency_90day_avg",
        all_time_avg.alias("agency_alltime_avg"),
    )


def vendor_week_agency_count(
    awards: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count awarding agencies per non-null vendor and week, and flag weeks that trigger the concentration rule."""
    return vendor_weeks(awards.filter("vendor_name IS NOT NULL")).selectExpr(
        "vendor_name",
        "week_start",
        "award_count",
        "double(total) AS total_amount",
        "vendor_agency_count",
        f"int(vendor_agency_count >= {rules.min_agencies}) AS flag_vendor_concentration",
    )


def with_vendor_mean(awards: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``vendor_avg_award`` and the derived ``inflation_limit`` to each award."""
    vendor_stats = totals_by(awards, "vendor_name").select(
        "vendor_name",
        "award_count",
        mean("total", "award_count").alias("vendor_avg_award"),
        multiple_of_mean("total", "award_count", rules.inflation_factor).alias(
            "inflation_limit"
        ),
    )
    return join_skewed_totals(awards, vendor_stats, ["vendor_name"], size="award_count")


def vendor_avg_award(awards: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each vendor's mean award, with the count and total of its awards above the inflation limit."""
    is_inflated = F.expr("exact_amount > inflation_limit")
    return (
        with_vendor_mean(awards, rules)
        .groupBy("vendor_name")
        .agg(
            F.count("*").alias("award_count"),
            F.max("vendor_avg_award").alias("vendor_avg_award"),
            F.count_if(is_inflated).alias("inflated_count"),
            spend(is_inflated).alias("inflated_spend"),
        )
    )
