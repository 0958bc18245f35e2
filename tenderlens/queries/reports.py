"""Reports on the scored awards."""

from pyspark.sql import DataFrame, SparkSession

from tenderlens.operators import reports
from tenderlens.queries.inputs import load_scored_awards


def top_flagged_agencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 10 agencies by flagged spend."""
    return reports.top_flagged_agencies(load_scored_awards(spark, tables_dir))


def concentrated_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return vendors with nonzero-score awards from three or more agencies."""
    return reports.concentrated_vendors(load_scored_awards(spark, tables_dir))


def agency_daily_anomaly_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each agency's daily share of flagged awards."""
    return reports.agency_daily_anomaly_rate(load_scored_awards(spark, tables_dir))


def agency_rolling_anomaly_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each agency's share of flagged awards over a rolling 30-day window."""
    return reports.agency_rolling_anomaly_rate(load_scored_awards(spark, tables_dir))


def top_award_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 20 awards furthest above their agency's 90-day mean."""
    return reports.top_award_spikes(load_scored_awards(spark, tables_dir))


def high_value_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 25 largest flagged awards above one million."""
    return reports.high_value_anomalies(load_scored_awards(spark, tables_dir))


def daily_risk_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return award counts per risk level and total spend for each award date."""
    return reports.daily_risk_breakdown(load_scored_awards(spark, tables_dir))


def industry_anomaly_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 15 industry codes by share of flagged awards."""
    return reports.industry_anomaly_rate(load_scored_awards(spark, tables_dir))


def score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate award counts and spend by score and flag combination."""
    return reports.score_distribution(load_scored_awards(spark, tables_dir))


def spend_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate total and flagged spend by agency, month and contract type, with all subtotals."""
    return reports.spend_rollup(load_scored_awards(spark, tables_dir))


def top_anomalies_per_agency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the five most severe flagged contracts per agency and month."""
    return reports.top_anomalies_per_agency(load_scored_awards(spark, tables_dir))
