"""Queries for each scoring stage: casting, cleaning, baselines, individual rules and rule analysis."""

from pyspark.sql import DataFrame, SparkSession

from tenderlens.operators import baselines, cleaning, rule_studies, scoring
from tenderlens.queries.inputs import load_cleaned_awards, load_scored_awards
from tenderlens.rules import Rules
from tenderlens.schemas import FLAG_COLUMNS, SCORED_COLUMNS
from tenderlens.sources.tables import read_table

LITERAL_RULES = Rules(semantics="literal")


def cast_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cast the raw columns without dropping any records; unparseable values become null."""
    return cleaning.cast_columns(read_table(spark, tables_dir, "raw_awards")).select(
        *cleaning.CLEAN_COLUMNS
    )


def clean_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report whether each raw record passes cleaning, with the drop reason if it does not."""
    return cleaning.cleaning_verdicts(read_table(spark, tables_dir, "raw_awards"))


def clean_awards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the input to all scoring: typed records with an ID and a positive amount."""
    return load_cleaned_awards(spark, tables_dir).select(*cleaning.CLEAN_COLUMNS)


def agency_rolling_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each agency's rolling 90-day mean per award date, along with its all-time mean."""
    return baselines.agency_rolling_avg(load_cleaned_awards(spark, tables_dir))


def agency_avg_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each agency's all-time mean and spike threshold (largest non-spike amount) under literal semantics."""
    return scoring.compute_literal_agency_baselines(
        load_cleaned_awards(spark, tables_dir), LITERAL_RULES
    ).selectExpr(
        "agency_name",
        "window_count AS award_count",
        "agency_90day_avg AS agency_alltime_avg",
        "spike_limit",
    )


def vendor_week_agency_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count distinct awarding agencies per vendor and calendar week."""
    return baselines.vendor_week_agency_count(load_cleaned_awards(spark, tables_dir))


def vendor_avg_award(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each vendor's mean award amount and count its awards that are well above it."""
    return baselines.vendor_avg_award(load_cleaned_awards(spark, tables_dir))


def flag_award_spike(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply only the spike rule, returning each award with its agency's 90-day mean."""
    return scoring.flag_spikes(load_cleaned_awards(spark, tables_dir)).select(
        "object_key",
        "agency_name",
        "award_date",
        "award_amount",
        "agency_90day_avg",
        "flag_award_spike",
    )


def flag_vendor_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply only the concentration rule, returning each award with its vendor's agency count for that week."""
    return scoring.flag_concentration(load_cleaned_awards(spark, tables_dir)).select(
        "object_key",
        "vendor_name",
        "week_start",
        "vendor_agency_count",
        "flag_vendor_concentration",
    )


def flag_modification_inflation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply only the inflation rule, returning each award with its vendor's mean."""
    return scoring.flag_inflation(load_cleaned_awards(spark, tables_dir)).select(
        "object_key",
        "vendor_name",
        "award_amount",
        "vendor_avg_award",
        "flag_modification_inflation",
    )


def vendor_week_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one row per award with its vendor's agency count for the week of the award."""
    return flag_vendor_concentration(spark, tables_dir).select(
        "object_key", "vendor_name", "vendor_agency_count"
    )


def vendor_week_join_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the join fan-out under literal semantics: one row per award and week number of its vendor."""
    return scoring.score(load_cleaned_awards(spark, tables_dir), LITERAL_RULES).select(
        "object_key", "vendor_name", "vendor_agency_count"
    )


def anomaly_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the three flags and their sum for each scored record."""
    return load_scored_awards(spark, tables_dir).select(
        "object_key", *FLAG_COLUMNS, "anomaly_score"
    )


def processed_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview the processed layer without writing it."""
    return load_scored_awards(spark, tables_dir).select(*SCORED_COLUMNS)


def curated_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview the curated layer without writing it."""
    return processed_projection(spark, tables_dir).filter(scoring.is_flagged())


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how much would be flagged under each of 27 threshold combinations."""
    return rule_studies.threshold_sweep(load_cleaned_awards(spark, tables_dir))


def scoring_semantics_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how much literal semantics distort counts and flagged spend per agency."""
    return rule_studies.compare_semantics(load_cleaned_awards(spark, tables_dir))


def vendor_history_inflation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the inflation rule with a point-in-time baseline of each vendor's earlier awards."""
    return rule_studies.flag_point_in_time_inflation(
        load_cleaned_awards(spark, tables_dir)
    )


def vendor_rolling_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the concentration rule over a sliding seven-day window, which can span calendar weeks."""
    return rule_studies.compute_rolling_concentration(
        load_cleaned_awards(spark, tables_dir)
    )


def vendor_concentration_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find streaks of consecutive weeks in which a vendor triggers the concentration rule."""
    return rule_studies.find_concentration_streaks(
        load_cleaned_awards(spark, tables_dir)
    )
