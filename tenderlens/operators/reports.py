"""Reports over scored awards, taken directly from scoring or read from the processed layer."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.functions.money import (
    exact_spend,
    mean_amount,
    percent,
    rounded_quotient,
    spend,
)
from tenderlens.functions.times import month_start
from tenderlens.operators.baselines import trailing_sum
from tenderlens.operators.relational import (
    ascending_nulls_last,
    first_per_key,
    top_n_per_key,
)
from tenderlens.operators.scoring import is_flagged
from tenderlens.rules import DEFAULT_RULES, Rules
from tenderlens.schemas import FLAG_COLUMNS

# Column names for anomaly scores 0 to 3 in the daily risk breakdown.
RISK_LEVELS = ("clean_records", "low_risk", "medium_risk", "high_risk")


def top_flagged_agencies(
    scored: DataFrame, n: int = 10, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the ``n`` agencies with the highest flagged spend."""
    return (
        scored.filter(is_flagged(rules))
        .groupBy("agency_name")
        .agg(
            F.count("*").alias("anomaly_count"),
            exact_spend().alias("total_flagged_spend"),
            mean_amount().alias("avg_flagged_amount"),
            F.max("exact_amount").cast("double").alias("max_flagged_amount"),
        )
        .orderBy(F.desc("total_flagged_spend"), *ascending_nulls_last("agency_name"))
        .limit(n)
        .withColumn("total_flagged_spend", F.expr("double(total_flagged_spend)"))
    )


def concentrated_vendors(scored: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return vendors with awards scoring above zero from at least ``rules.min_agencies`` agencies, over all time."""
    return (
        scored.filter("anomaly_score > 0")
        .groupBy("vendor_name")
        .agg(
            F.count_distinct("agency_name").alias("agency_count"),
            F.count("*").alias("total_contracts"),
            exact_spend().alias("total_awards"),
            mean_amount().alias("avg_award"),
        )
        .filter(f"agency_count >= {rules.min_agencies}")
        .orderBy(F.desc("total_awards"), *ascending_nulls_last("vendor_name"))
        .withColumn("total_awards", F.expr("double(total_awards)"))
    )


def _aggregate_by_agency_day(scored: DataFrame, rules: Rules) -> DataFrame:
    return scored.groupBy("agency_name", "award_date").agg(
        F.count("*").alias("total_contracts"),
        F.count_if(is_flagged(rules)).alias("flagged_contracts"),
        mean_amount().alias("avg_award_amount"),
    )


def agency_daily_anomaly_rate(
    scored: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the percentage of flagged awards per agency and day."""
    rate = percent("flagged_contracts", "total_contracts").alias("anomaly_rate_pct")
    return (
        _aggregate_by_agency_day(scored, rules)
        .select(
            "agency_name",
            "award_date",
            "total_contracts",
            "flagged_contracts",
            rate,
            "avg_award_amount",
        )
        .orderBy(*ascending_nulls_last("agency_name", "award_date"))
    )


def agency_rolling_anomaly_rate(
    scored: DataFrame, days: int = 30, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each agency's percentage of flagged awards over each award date and the preceding ``days`` days."""
    return (
        _aggregate_by_agency_day(scored.filter("award_date IS NOT NULL"), rules)
        .drop("avg_award_amount")
        .withColumns(
            {
                "rolling_contracts": trailing_sum("total_contracts", days),
                "rolling_flagged": trailing_sum("flagged_contracts", days),
            }
        )
        .withColumn("rolling_rate_pct", percent("rolling_flagged", "rolling_contracts"))
    )


def top_award_spikes(scored: DataFrame, n: int = 20) -> DataFrame:
    """Return the ``n`` award spikes with the highest ratio to their agency's rolling mean."""
    award_columns = (
        "contract_id",
        "agency_name",
        "vendor_name",
        "award_amount",
        "agency_90day_avg",
    )
    ratio = rounded_quotient("exact_amount * window_count", "window_total").cast(
        "double"
    )
    return (
        scored.filter("flag_award_spike = 1")
        .select(
            *award_columns, ratio.alias("spike_ratio"), "award_date", "anomaly_score"
        )
        .orderBy(
            F.desc("spike_ratio"),
            *ascending_nulls_last(*award_columns, "award_date", "anomaly_score"),
        )
        .limit(n)
    )


def high_value_anomalies(
    scored: DataFrame, n: int = 25, above: int = 1_000_000, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the ``n`` largest flagged awards whose amount exceeds ``above``."""
    id_columns = ("contract_id", "agency_name", "vendor_name")
    return (
        scored.filter(is_flagged(rules) & (F.col("exact_amount") > above))
        .orderBy(
            F.desc("exact_amount"),
            *ascending_nulls_last(*id_columns, "award_date", "contract_type"),
        )
        .limit(n)
        .select(
            *id_columns,
            "award_amount",
            "award_date",
            "contract_type",
            "anomaly_score",
            *FLAG_COLUMNS,
        )
    )


def daily_risk_breakdown(scored: DataFrame) -> DataFrame:
    """Return award counts per risk level and total spend for each award date, newest first."""
    level_counts = [
        F.expr(f"count_if(anomaly_score = {score}) AS {name}")
        for score, name in enumerate(RISK_LEVELS)
    ]
    return (
        scored.groupBy("award_date")
        .agg(
            F.count("*").alias("total_records"),
            *level_counts,
            spend().alias("total_spend"),
        )
        .orderBy(F.desc_nulls_last("award_date"))
    )


def industry_anomaly_rate(
    scored: DataFrame, n: int = 15, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the ``n`` NAICS codes with the highest percentage of flagged awards, with no minimum award count."""
    return (
        scored.filter("naics_code IS NOT NULL")
        .groupBy("naics_code")
        .agg(
            F.count("*").alias("total_contracts"),
            F.count_if(is_flagged(rules)).alias("anomalous_contracts"),
            spend().alias("total_spend"),
        )
        .withColumn(
            "anomaly_rate_pct", percent("anomalous_contracts", "total_contracts")
        )
        .orderBy(F.desc("anomaly_rate_pct"), "naics_code")
        .limit(n)
    )


def score_distribution(scored: DataFrame) -> DataFrame:
    """Return award counts and spend per flag combination, showing which rules fire together."""
    global_window = (
        Window.partitionBy()
    )  # Safe without partitioning: the aggregate has at most eight rows.
    return (
        scored.groupBy("anomaly_score", *FLAG_COLUMNS)
        .agg(F.count("*").alias("award_count"), spend().alias("total_spend"))
        .withColumn(
            "award_share",
            F.col("award_count") / F.sum("award_count").over(global_window),
        )
        .orderBy("anomaly_score", *FLAG_COLUMNS)
    )


def summarize_agency_spending(
    scored: DataFrame, start_date: date, end_date: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize each agency's awards and spend in a date range. On the processed layer, only those dates are read."""
    return (
        scored.filter(F.col("award_date").between(start_date, end_date))
        .groupBy("agency_name")
        .agg(
            F.count("*").alias("total_contracts"),
            F.count_if(is_flagged(rules)).alias("flagged_contracts"),
            spend().alias("total_spend"),
            F.min("award_date").alias("first_award_date"),
            F.max("award_date").alias("last_award_date"),
        )
    )


def spend_rollup(scored: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate total and flagged spend by agency, month and contract type, including all subtotals.

    The cube expands each input row into eight, so awards are pre-aggregated by vendor and the cube dimensions.
    """
    grouping_flags = {
        "agency_name": "all_agencies",
        "award_month": "all_months",
        "contract_type": "all_types",
    }
    pre_aggregated = (
        scored.withColumn("award_month", month_start("award_date"))
        .groupBy(*grouping_flags, "vendor_name")
        .agg(
            F.count("*").alias("awards"),
            F.count_if(is_flagged(rules)).alias("flagged"),
            exact_spend().alias("total"),
            exact_spend(is_flagged(rules)).alias("flagged_total"),
        )
    )
    measures = {
        "total_contracts": F.sum("awards"),
        "flagged_contracts": F.sum("flagged"),
        "total_spend": spend(amount="total"),
        "flagged_spend": spend(amount="flagged_total"),
        "vendor_count": F.count_distinct("vendor_name"),
    }
    return (
        pre_aggregated.cube(*grouping_flags)
        .agg(
            *(
                (F.grouping(column) == 1).alias(flag)
                for column, flag in grouping_flags.items()
            ),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select(*grouping_flags.values(), *grouping_flags, *measures)
    )


def top_anomalies_per_agency(
    scored: DataFrame, n: int = 5, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the ``n`` most severe flagged contracts per agency and month, deduplicating resent contracts."""
    group_keys = ["agency_name", "award_month"]
    severity_order = [
        F.desc("anomaly_score"),
        F.desc("exact_amount"),
        *ascending_nulls_last("contract_id", "vendor_name", "award_date"),
    ]
    flagged = scored.filter(is_flagged(rules)).filter("award_date IS NOT NULL")
    with_month = flagged.withColumn("award_month", month_start("award_date"))
    contracts = first_per_key(with_month, [*group_keys, "contract_id"], severity_order)
    return top_n_per_key(
        contracts, group_keys, severity_order, n, "review_rank"
    ).select(
        *group_keys,
        "review_rank",
        "contract_id",
        "vendor_name",
        "award_date",
        "award_amount",
        "anomaly_score",
    )
