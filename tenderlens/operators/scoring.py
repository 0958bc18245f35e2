"""Apply the three anomaly rules to cleaned awards.

To avoid skew, baselines are aggregated first and then joined back instead of being computed with
windows over the awards. No single task has to process all the awards of one vendor or agency.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.money import mean, multiple_of_mean
from tenderlens.functions.times import week_start
from tenderlens.operators import baselines
from tenderlens.operators.date_join import join_by_date
from tenderlens.operators.relational import null_safe_join
from tenderlens.operators.skew import (
    MOST_BROADCAST_BYTES,
    join_skewed_totals,
    measure_size_bytes,
)
from tenderlens.rules import DEFAULT_RULES, Rules
from tenderlens.schemas import FLAG_COLUMNS


def score(awards: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Score cleaned awards against their own baselines. Adds the baselines, the three flags and ``anomaly_score``."""
    return with_flags(with_baselines(awards, rules), rules)


def is_flagged(rules: Rules = DEFAULT_RULES) -> Column:
    """Return a predicate for awards whose score qualifies them for the curated layer."""
    return F.expr(f"anomaly_score >= {rules.flag_score}")


def flag_spikes(awards: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Apply only the spike rule. Adds ``agency_90day_avg`` and the flag."""
    enriched = join_skewed_totals(
        awards,
        compute_agency_baselines(awards, rules),
        ["agency_name", "award_date"],
        size="day_count",
    )
    return _with_flag(enriched, "flag_award_spike", rules)


def flag_concentration(awards: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Apply only the concentration rule. Adds ``week_start``, ``vendor_agency_count`` and the flag."""
    with_week = awards.withColumn("week_start", week_start("award_date"))
    by_vendor_week = baselines.vendor_weeks(awards).drop("weekdays")
    enriched = join_skewed_totals(
        with_week, by_vendor_week, ["vendor_name", "week_start"], size="award_count"
    )
    return _with_flag(enriched, "flag_vendor_concentration", rules)


def flag_inflation(awards: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Apply only the inflation rule. Adds ``vendor_avg_award`` and the flag."""
    return _with_flag(
        baselines.with_vendor_mean(awards, rules), "flag_modification_inflation", rules
    )


def _with_flag(enriched: DataFrame, flag: str, rules: Rules) -> DataFrame:
    return enriched.withColumn(flag, build_flag_columns(rules)[flag])


def with_baselines(awards: DataFrame, rules: Rules) -> DataFrame:
    """Add the vendor and agency baselines to each award, preserving the row count."""
    if rules.semantics == "literal":
        with_vendor = join_skewed_totals(
            awards,
            compute_literal_vendor_baselines(awards, rules),
            ["vendor_name"],
            size="vendor_count",
        )
        by_agency = compute_literal_agency_baselines(awards, rules)
        return join_skewed_totals(
            with_vendor, by_agency, ["agency_name"], size="window_count", like=awards
        )
    return join_baselines(
        awards,
        compute_vendor_baselines(awards, rules),
        compute_agency_baselines(awards, rules),
    )


def with_flags(enriched: DataFrame, rules: Rules) -> DataFrame:
    """Add the flags and score to awards joined with their baselines. Literal semantics explode the rows here."""
    if rules.semantics == "literal":
        enriched = enriched.withColumn(
            "vendor_agency_count", F.explode_outer("weekly_counts")
        ).drop("weekly_counts")
    return with_score(enriched.withColumns(build_flag_columns(rules)))


def build_flag_columns(rules: Rules) -> dict[str, Column]:
    """Return the 0/1 flag expressions, keyed by column name. An amount equal to its limit is not flagged."""
    return {
        "flag_award_spike": F.expr("int(exact_amount > spike_limit)"),
        "flag_vendor_concentration": F.expr(
            f"int(vendor_agency_count >= {rules.min_agencies})"
        ),
        "flag_modification_inflation": F.expr("int(exact_amount > inflation_limit)"),
    }


def with_score(flagged: DataFrame) -> DataFrame:
    """Add ``anomaly_score`` as the sum of the three flags."""
    return flagged.withColumn("anomaly_score", F.expr(" + ".join(FLAG_COLUMNS)))


def spike_limit(factor: float) -> Column:
    """Return the threshold above which an amount is flagged as a spike."""
    return multiple_of_mean("window_total", "window_count", factor)


def inflation_limit(factor: float) -> Column:
    """Return the threshold above which an amount is flagged as inflated."""
    return multiple_of_mean("vendor_total", "vendor_count", factor)


def compute_agency_baselines(awards: DataFrame, rules: Rules) -> DataFrame:
    """Compute the spike rule's baselines per agency and day."""
    return with_spike_thresholds(
        baselines.agency_windows(awards, rules.window_days), rules
    )


def with_spike_thresholds(agency_windows: DataFrame, rules: Rules) -> DataFrame:
    """Add ``spike_limit`` for each agency and day, and rename the daily ``award_count`` to ``day_count``."""
    by_agency_day = agency_windows.withColumnRenamed("award_count", "day_count").drop(
        "total"
    )
    return by_agency_day.withColumn("spike_limit", spike_limit(rules.spike_factor))


def compute_vendor_baselines(awards: DataFrame, rules: Rules) -> DataFrame:
    """Compute the concentration and inflation baselines per vendor and week."""
    return baselines.vendor_baselines(awards).withColumn(
        "inflation_limit", inflation_limit(rules.inflation_factor)
    )


def join_baselines(
    awards: DataFrame, by_vendor_week: DataFrame, by_agency_day: DataFrame
) -> DataFrame:
    """Join both baseline tables to the awards, typically shuffling the awards at most once.

    The vendor table grows with the awards, so it is joined first. By the time that join runs, Spark knows
    the agency table's size and broadcasts it if it is small enough; otherwise it shuffles again.
    """
    with_week = awards.withColumn("week_start", week_start("award_date"))
    with_vendor = join_skewed_totals(
        with_week,
        by_vendor_week.drop("weekdays"),
        ["vendor_name", "week_start"],
        size="week_count",
    )
    return join_skewed_totals(
        with_vendor,
        by_agency_day,
        ["agency_name", "award_date"],
        size="day_count",
        like=awards,
    )


def join_baselines_by_date(
    awards: DataFrame,
    by_vendor_week: DataFrame,
    by_agency_day: DataFrame,
    date_counts: DataFrame,
) -> DataFrame:
    """Like :func:`join_baselines`, but the single shuffle also partitions the awards by date for writing.

    The vendor baselines are exploded to one row per award date. The agency table, which should be
    materialized, is measured and broadcast; it needs an extra shuffle only if it is too large to broadcast.
    """
    join_keys = ["agency_name", "award_date"]
    by_vendor_day = baselines.explode_award_days(by_vendor_week)

    def join_vendor_baselines(df: DataFrame) -> DataFrame:
        return join_by_date(
            df, by_vendor_day, ["vendor_name"], "week_count", date_counts
        )

    if measure_size_bytes(by_agency_day) <= MOST_BROADCAST_BYTES:
        return null_safe_join(
            join_vendor_baselines(awards), F.broadcast(by_agency_day), join_keys
        )
    return join_vendor_baselines(
        join_skewed_totals(awards, by_agency_day, join_keys, size="day_count")
    )


def compute_literal_agency_baselines(awards: DataFrame, rules: Rules) -> DataFrame:
    """Compute the spike rule's baselines per agency, using its full history as the window."""
    return (
        baselines.totals_by(awards, "agency_name")
        .withColumnsRenamed({"award_count": "window_count", "total": "window_total"})
        .withColumns(
            {
                "agency_90day_avg": mean("window_total", "window_count"),
                "spike_limit": spike_limit(rules.spike_factor),
            }
        )
    )


def compute_literal_vendor_baselines(awards: DataFrame, rules: Rules) -> DataFrame:
    """Compute each vendor's inflation limit and ``weekly_counts``, its agency count per ISO week number.

    The array has at most 54 entries: 53 week numbers and one for undated awards. A null vendor gets
    a single count of 0.
    """
    return (
        baselines.vendor_periods(awards, "week_number", F.weekofyear("award_date"))
        .groupBy("vendor_name")
        .agg(
            F.sum("award_count").alias("vendor_count"),
            F.sum("total").alias("vendor_total"),
            F.expr(
                "if(vendor_name IS NULL, array(0L), collect_list(vendor_agency_count)) AS weekly_counts"
            ),
        )
        .withColumn("inflation_limit", inflation_limit(rules.inflation_factor))
    )
