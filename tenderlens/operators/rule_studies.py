"""Sensitivity analyses of the anomaly rules under alternative thresholds, semantics and time windows."""

from collections.abc import Iterable, Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.functions.money import mean, multiple_of_mean, spend
from tenderlens.functions.times import week_start
from tenderlens.operators import scoring
from tenderlens.operators.baselines import totals_by, vendor_weeks
from tenderlens.operators.relational import null_safe_join
from tenderlens.operators.skew import join_skewed_totals
from tenderlens.rules import DEFAULT_RULES, Rules

_HAS_VENDOR_AND_DATE = "vendor_name IS NOT NULL AND award_date IS NOT NULL"


def threshold_sweep(
    awards: DataFrame,
    spike_factors: Sequence[float] = (2, 3, 5),
    agency_counts: Sequence[int] = (2, 3, 4),
    inflation_factors: Sequence[float] = (1.25, 1.5, 2),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the flagged award count, spend and vendor count for every combination of thresholds.

    Awards are scored once by counting the thresholds they pass for each rule. They are then aggregated
    by vendor and those counts, and only the aggregates are evaluated against each combination.
    """
    grid = [
        sorted(set(thresholds))
        for thresholds in (spike_factors, agency_counts, inflation_factors)
    ]
    # Thresholds are sorted ascending, so an award passes threshold i if and only if it passes more than i of them.
    combinations = ", ".join(
        f"struct(cast({spike} AS decimal(4,2)) AS spike_factor, {count} AS min_agencies, "
        f"cast({inflation} AS decimal(4,2)) AS inflation_factor, "
        f"int(spikes_passed > {i}) + int(counts_passed > {j}) + int(inflations_passed > {k}) AS anomaly_score)"
        for (i, spike), (j, count), (k, inflation) in product(*map(enumerate, grid))
    )
    # A zero-count placeholder row keeps every combination in the result even if nothing is flagged.
    placeholder = awards.sparkSession.sql("SELECT 0L AS award_count")
    return (
        _aggregate_by_thresholds_exceeded(awards, *grid, rules)
        .unionByName(placeholder, allowMissingColumns=True)
        .selectExpr(
            "vendor_name", "award_count", "total", f"inline(array({combinations}))"
        )
        .filter(scoring.is_flagged(rules) | F.expr("award_count = 0"))
        .groupBy("spike_factor", "min_agencies", "inflation_factor")
        .agg(
            F.sum("award_count").alias("flagged_count"),
            spend(amount="total").alias("flagged_spend"),
            F.count_distinct("vendor_name").alias("flagged_vendors"),
        )
    )


def _aggregate_by_thresholds_exceeded(
    awards: DataFrame,
    spike_factors: Sequence[float],
    agency_counts: Sequence[int],
    inflation_factors: Sequence[float],
    rules: Rules,
) -> DataFrame:
    """Aggregate awards by vendor and the number of thresholds passed for each of the three rules."""

    def count_true(conditions: Iterable[str]) -> Column:
        return F.expr(" + ".join(f"int({condition})" for condition in conditions))

    spike_limits = {
        f"spike_limit_{i}": scoring.spike_limit(factor)
        for i, factor in enumerate(spike_factors)
    }
    inflation_limits = {
        f"inflation_limit_{i}": scoring.inflation_limit(factor)
        for i, factor in enumerate(inflation_factors)
    }
    enriched = scoring.join_baselines(
        awards,
        scoring.compute_vendor_baselines(awards, rules).withColumns(inflation_limits),
        scoring.compute_agency_baselines(awards, rules).withColumns(spike_limits),
    )
    return totals_by(
        enriched,
        "vendor_name",
        count_true(f"exact_amount > {limit}" for limit in spike_limits).alias(
            "spikes_passed"
        ),
        count_true(f"vendor_agency_count >= {count}" for count in agency_counts).alias(
            "counts_passed"
        ),
        count_true(f"exact_amount > {limit}" for limit in inflation_limits).alias(
            "inflations_passed"
        ),
    )


def compare_semantics(awards: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compare each agency's counts and flagged spend under literal and documented semantics.

    The duplicate rows produced by literal semantics differ only in their concentration flag, so they
    are counted rather than materialized.
    """
    documented_rules = replace(rules, semantics="documented")
    copy_counts = scoring.compute_literal_vendor_baselines(awards, rules).selectExpr(
        "vendor_name",
        "size(weekly_counts) AS copies",
        f"size(filter(weekly_counts, agencies -> agencies >= {rules.min_agencies})) AS concentrated_copies",
    )
    all_time_limits = scoring.compute_literal_agency_baselines(
        awards, rules
    ).selectExpr("agency_name", "spike_limit AS all_time_limit")
    enriched = scoring.join_baselines(
        awards,
        null_safe_join(
            scoring.compute_vendor_baselines(awards, rules),
            copy_counts,
            ["vendor_name"],
        ),
        null_safe_join(
            scoring.compute_agency_baselines(awards, rules),
            all_time_limits,
            ["agency_name"],
        ),
    )
    points_needed = f"{rules.flag_score} - int(exact_amount > all_time_limit) - flag_modification_inflation"
    flagged_copies = f"CASE greatest({points_needed}, 0) WHEN 0 THEN copies WHEN 1 THEN concentrated_copies ELSE 0 END"
    documented_flagged = scoring.is_flagged(rules)
    literal_flagged = F.expr("flagged_copies > 0")
    return (
        scoring.with_flags(enriched, documented_rules)
        .withColumn("flagged_copies", F.expr(flagged_copies))
        .withColumn("copied_spend", F.expr("exact_amount * flagged_copies"))
        .groupBy("agency_name")
        .agg(
            F.count("*").alias("documented_rows"),
            F.count_if(documented_flagged).alias("documented_flagged"),
            spend(documented_flagged).alias("documented_flagged_spend"),
            F.sum("copies").alias("literal_rows"),
            F.sum("flagged_copies").alias("literal_flagged"),
            spend(literal_flagged, "copied_spend").alias("literal_flagged_spend"),
            F.count_if(documented_flagged & ~literal_flagged).alias("only_documented"),
            F.count_if(literal_flagged & ~documented_flagged).alias("only_literal"),
        )
    )


def flag_point_in_time_inflation(
    awards: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Apply the inflation rule without look-ahead bias, using only the vendor's awards from earlier dates."""
    prior_days_window = (
        Window.partitionBy("vendor_name")
        .orderBy("award_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def sum_prior_days(column: str) -> Column:
        # Null dates sort first, so undated awards have no history. They are also excluded from other dates' history.
        return F.sum(F.expr(f"if({_HAS_VENDOR_AND_DATE}, {column}, NULL)")).over(
            prior_days_window
        )

    history = (
        totals_by(awards, "vendor_name", "award_date")
        .withColumns(
            {
                "prior_count": sum_prior_days("award_count"),
                "prior_total": sum_prior_days("total"),
            }
        )
        .select(
            "vendor_name",
            "award_date",
            "award_count",
            "prior_count",
            mean("prior_total", "prior_count").alias("prior_avg_award"),
            multiple_of_mean(
                "prior_total", "prior_count", rules.inflation_factor
            ).alias("prior_limit"),
        )
    )
    return join_skewed_totals(
        awards, history, ["vendor_name", "award_date"], size="award_count"
    ).selectExpr(
        "object_key",
        "contract_id",
        "vendor_name",
        "award_date",
        "award_amount",
        "coalesce(prior_count, 0) AS prior_count",
        "prior_avg_award",
        "if(exact_amount > prior_limit, 1, 0) AS flag_history_inflation",
    )


def compute_rolling_concentration(
    awards: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count distinct agencies per vendor over the seven days ending on each award date and over its calendar week.

    An award covers the rest of its own week and the earlier weekdays of the next. Both sets of days are
    encoded as seven-bit masks, so two rows per award give exact counts without collecting sets of agencies.
    """
    week_masks_sql = """inline(array(
        named_struct('week', monday, 'award_days', day_bit, 'covered_days', 128 - day_bit),
        named_struct('week', date_add(monday, 7), 'award_days', 0, 'covered_days', day_bit - 1)))"""
    weekday_counts_sql = ", ".join(
        f"sum(bit_get(covered_days, {weekday}))" for weekday in range(7)
    )
    return (
        awards.filter(_HAS_VENDOR_AND_DATE)
        .withColumns(
            {
                "monday": week_start("award_date"),
                "day_bit": F.expr("shiftleft(1, weekday(award_date))"),
            }
        )
        .selectExpr("vendor_name", "agency_name", week_masks_sql)
        .groupBy("vendor_name", "week", "agency_name")
        .agg(
            F.bit_or("award_days").alias("award_days"),
            F.expr("if(agency_name IS NULL, 0, bit_or(covered_days)) AS covered_days"),
        )
        .groupBy("vendor_name", "week")
        .agg(
            F.bit_or("award_days").alias("active_days"),
            F.expr(
                "count_if(agency_name IS NOT NULL AND award_days > 0) AS week_agency_count"
            ),
            F.expr(f"array({weekday_counts_sql}) AS per_weekday"),
        )
        .select(
            "*", F.posexplode("per_weekday").alias("weekday", "rolling_agency_count")
        )
        .filter("bit_get(active_days, weekday) = 1")
        .selectExpr(
            "vendor_name",
            "date_add(week, weekday) AS award_date",
            "rolling_agency_count",
            "week_agency_count",
            f"rolling_agency_count >= {rules.min_agencies} AND week_agency_count < {rules.min_agencies}"
            " AS missed_by_week",
        )
    )


def find_concentration_streaks(
    awards: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find runs of consecutive weeks in which a vendor triggers the concentration rule."""
    week_rank = F.row_number().over(
        Window.partitionBy("vendor_name").orderBy("week_start")
    )
    return (
        vendor_weeks(awards.filter(_HAS_VENDOR_AND_DATE))
        .filter(f"vendor_agency_count >= {rules.min_agencies}")
        .withColumn("streak", F.unix_date("week_start") - 7 * week_rank)
        .groupBy("vendor_name", "streak")
        .agg(
            F.min("week_start").alias("first_week"),
            F.max("week_start").alias("last_week"),
            F.count("*").cast("int").alias("week_count"),
            F.max("vendor_agency_count").alias("peak_agency_count"),
            spend(amount="total").alias("total_amount"),
        )
        .drop("streak")
    )
