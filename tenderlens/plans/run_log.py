"""A persistent log of each run's counts and outcome."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.operators.monitoring import FAILURE_METRIC, METRIC_UNIT, SUCCESS_METRIC
from tenderlens.sources.datasets import KeyedDataset, last_write_wins


class RunLog:
    """Store one outcome per run. A restart overwrites it, so a run that fails and then succeeds counts as one success."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.runs = KeyedDataset(
            spark,
            folder,
            "run_id string, ended_at timestamp, metrics map<string, bigint>",
            last_write_wins("run_id"),
        )

    @contextmanager
    def track(self, run_id: str) -> Iterator[dict[str, int]]:
        """Record the counts that the ``with`` block adds to the yielded dictionary, and whether the block raised."""
        counts: dict[str, int] = {}
        try:
            yield counts
        except Exception:
            self._record(run_id, counts, FAILURE_METRIC)
            raise
        self._record(run_id, counts, SUCCESS_METRIC)

    def metrics(self) -> DataFrame:
        """Return one row per run and metric."""
        return self.runs.read().selectExpr(
            "run_id",
            "ended_at",
            "explode(metrics) AS (metric_name, metric_value)",
            f"'{METRIC_UNIT}' AS unit",
        )

    def report(self, run_id: str) -> DataFrame:
        """Return the metrics for a single run."""
        return (
            self.metrics()
            .filter(F.col("run_id") == run_id)
            .select("metric_name", "metric_value", "unit")
        )

    def _record(self, run_id: str, counts: Mapping[str, int], outcome: str) -> None:
        metrics = F.create_map(
            *(F.lit(part) for entry in {**counts, outcome: 1}.items() for part in entry)
        )
        row = self.spark.range(1, numPartitions=1).select(
            F.lit(run_id), F.current_timestamp(), metrics
        )
        self.runs.upsert(row.toDF(*self.runs.schema.names))
