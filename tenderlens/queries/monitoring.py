"""Monitoring queries for alarm incidents and run outcomes."""

from pyspark.sql import DataFrame, SparkSession

from tenderlens.operators import monitoring
from tenderlens.sources.tables import read_table


def alarm_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the error alarm's breached periods into incidents, each with its duration and end reason."""
    return monitoring.alarm_episodes(
        monitoring.error_periods(read_table(spark, tables_dir, "metric_points"))
    )


def run_outcome_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count successful and failed scoring runs per day."""
    return monitoring.run_outcomes(read_table(spark, tables_dir, "run_events"))
