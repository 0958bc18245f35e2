"""Pipeline monitoring: error alarms and scheduled run outcomes."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.functions.times import from_utc_ntz
from tenderlens.operators.validation import explode_batches, validate

# Metrics emitted by a finished run, their unit, and the terminal run states.
SUCCESS_METRIC = "PipelineSuccess"
FAILURE_METRIC = "PipelineFailure"
METRIC_UNIT = "Count"
TERMINAL_STATES = ("SUCCEEDED", "FAILED", "TIMEOUT", "STOPPED")


@dataclass(frozen=True)
class Alarm:
    """Alarm settings. A period is breached when its error count exceeds ``threshold``.

    By default there is no watermark, so a stream accepts all late rows and its state grows without bound.
    Setting ``allowed_lateness``, e.g. to ``"2 days"``, adds a watermark that bounds state and drops later rows.
    """

    threshold: int = 5
    period_seconds: int = 300
    allowed_lateness: str | None = None


DEFAULT_ALARM = Alarm()


def _aggregate_periods(
    events: DataFrame, time_col: str, keys: list[str], aggs: list[Column], alarm: Alarm
) -> DataFrame:
    timestamped = events.withColumn("event_time", from_utc_ntz(F.col(time_col)))
    if alarm.allowed_lateness:
        timestamped = timestamped.withWatermark("event_time", alarm.allowed_lateness)
    totals = timestamped.groupBy(
        *keys, F.window("event_time", f"{alarm.period_seconds} seconds")
    ).agg(*aggs)
    return totals.selectExpr(
        *keys,
        "window.start AS window_start",
        "window.end AS window_end",
        *totals.columns[-len(aggs) :],
        f"errors > {alarm.threshold} AS breached",
    )


def error_periods(metrics: DataFrame, alarm: Alarm = DEFAULT_ALARM) -> DataFrame:
    """Sum errors per function and period for batch or streaming input. Periods without data are omitted."""
    errors = metrics.filter(
        "metric_name = 'Errors' AND function_name IS NOT NULL AND metric_value IS NOT NULL"
    )
    return _aggregate_periods(
        errors, "ts", ["function_name"], [F.sum("metric_value").alias("errors")], alarm
    )


def reject_periods(batches: DataFrame, alarm: Alarm = DEFAULT_ALARM) -> DataFrame:
    """Count delivered and rejected messages per period for batch or streaming input."""
    aggs = [
        F.count("*").alias("message_count"),
        F.expr("count_if(NOT is_valid) AS errors"),
    ]
    return _aggregate_periods(
        validate(explode_batches(batches)), "received_at", [], aggs, alarm
    )


def alarm_episodes(periods: DataFrame) -> DataFrame:
    """Group each function's consecutive breached periods into episodes, with the alarm state that followed.

    Each window partition has one row per period, so its size depends on the time span, not on event volume.
    """
    window = Window.partitionBy("function_name").orderBy("window_start")
    continues_episode = F.lag("breached").over(window) & (
        F.lag("window_end").over(window) == F.col("window_start")
    )
    return (
        periods.withColumns(
            {
                "continues": continues_episode,
                "data_follows": F.lead("window_start").over(window)
                == F.col("window_end"),
            }
        )
        .filter("breached")
        .withColumn(
            "alarm_start",
            F.max(F.expr("if(continues, NULL, window_start)")).over(window),
        )
        .groupBy("function_name", "alarm_start")
        .agg(
            F.max("window_end").alias("alarm_end"),
            F.count("*").cast("int").alias("period_count"),
            F.sum("errors").alias("total_errors"),
            F.max("errors").alias("peak_errors"),
            F.expr(
                "if(max_by(data_follows, window_start), 'OK', 'INSUFFICIENT_DATA') AS next_state"
            ),
        )
    )


def run_outcomes(events: DataFrame) -> DataFrame:
    """Count successful and failed runs per day by each run's latest terminal state. Ties resolve to failure."""
    return (
        events.filter(F.col("run_state").isin(*TERMINAL_STATES))
        .groupBy("run_id")
        .agg(
            F.max("ts").alias("ended"),
            F.expr("max(ts) FILTER (WHERE run_state != 'SUCCEEDED') AS failed"),
        )
        .groupBy(
            F.expr("date(ended) AS metric_day"),
            F.expr(
                f"if(failed = ended, '{FAILURE_METRIC}', '{SUCCESS_METRIC}') AS metric_name"
            ),
        )
        .agg(F.count("*").alias("metric_value"))
        .withColumn("unit", F.lit(METRIC_UNIT))
    )
