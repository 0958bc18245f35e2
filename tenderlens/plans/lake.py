"""Orchestrate the data lake under one root folder: scheduled scoring and the feed-to-warehouse pipeline."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenderlens.operators.feed import DEFAULT_SOURCE
from tenderlens.plans.crawler import Crawler
from tenderlens.plans.publishing import publish
from tenderlens.plans.raw_history import RawHistory
from tenderlens.plans.rescoring import rescore
from tenderlens.plans.run_log import RunLog
from tenderlens.plans.scoring_job import (
    ScoringReport,
    open_layer,
    layer_tables,
    run_scoring,
)
from tenderlens.plans.warehouse import Warehouse
from tenderlens.rules import DEFAULT_RULES, Rules
from tenderlens.session import meanwhile
from tenderlens.sources import catalog, raw_folder
from tenderlens.sources.deliveries import PUBLISHED_SCHEME, Subscription
from tenderlens.streaming.ingest import Ingest


class Lake:
    """The standard layout of all layers under ``root``, with their tables in ``database``.

    Every stage commits under the run ID. To restart a run, call it again with the same ID:
    completed stages are skipped, and no data is lost or duplicated.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str = "awards",
        raw: str | None = None,
    ):
        self.spark = spark
        self.root = root
        self.database = database
        self.raw = raw or f"{root}/raw"
        self.history = RawHistory(spark, self.raw, root)
        self.processed = open_layer(spark, f"{root}/processed")
        self.curated = open_layer(spark, f"{root}/curated")
        self.crawler = Crawler(spark, f"{root}/catalog")
        self.warehouse = Warehouse(spark, f"{root}/warehouse", database)
        self.run_log = RunLog(spark, f"{root}/runs")

    def crawl_and_score(self, run_id: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
        """Run the scheduled job: crawl the raw folder, score it into both layers and return the run's metrics."""
        with self.run_log.track(run_id) as metrics:
            metrics |= self._crawl_and_score(run_id, rules)
        return self.run_log.report(run_id)

    def archive_and_score(
        self, run_id: str, as_of: date, age_days: int = 90, rules: Rules = DEFAULT_RULES
    ) -> DataFrame:
        """Archive old raw files, then run the scheduled job. Archiving does not affect scores."""
        with self.run_log.track(run_id) as metrics:
            self.history.archive_files(as_of, age_days)
            metrics |= self._crawl_and_score(run_id, rules)
        return self.run_log.report(run_id)

    def score(
        self, raw: DataFrame, run_id: str | None = None, rules: Rules = DEFAULT_RULES
    ) -> ScoringReport:
        """Score ``raw``, overwrite both layers with the results and refresh their tables."""
        report = run_scoring(
            raw, self.processed.root, self.curated.root, rules, run_id=run_id
        )
        self.register_layers()
        return report

    def rescore(
        self, new_records: DataFrame, run_id: str, rules: Rules = DEFAULT_RULES
    ) -> DataFrame:
        """Merge new raw records into both layers, refresh their tables and return the awards whose flags changed."""
        changes = rescore(
            new_records,
            self.processed.root,
            self.curated.root,
            f"{self.root}/changes",
            run_id,
            rules,
        )
        self.register_layers()
        return changes

    def raw_records(self) -> DataFrame:
        """Crawl the raw folder and return all raw and archived records, including corrupt ones."""
        self.history.finish_moves()
        self.crawler.sync_partitions(
            raw_folder.list_files(self.spark, self.raw, content=False)
        )
        with meanwhile(
            self.spark, lambda: self.crawler.register(self.raw, self.database)
        ):
            return self.history.records(self.crawler.present_partitions())

    def feed_to_warehouse(
        self,
        pages: DataFrame,
        run_id: str,
        rules: Rules = DEFAULT_RULES,
        source: str = DEFAULT_SOURCE,
    ) -> DataFrame:
        """Publish and ingest ``pages``, score the raw layer, load the warehouse and return the run's metrics."""
        with self.run_log.track(run_id) as metrics:
            publish_result = publish(
                pages, f"{self.root}/messages", source, run_id=run_id
            )
            metrics["messages_published"] = publish_result.messages_sent
            metrics |= (
                self.validator(run_id)
                .follow(Subscription(PUBLISHED_SCHEME + publish_result.folder))
                .totals()
            )

            metrics |= self._crawl_and_score(run_id, rules)

            self.warehouse.load(self.processed.read(), run_id)
            self.warehouse.create_views(rules)
            metrics |= self.warehouse.totals()
        return self.run_log.report(run_id)

    def validator(self, run_id: str) -> Ingest:
        """Return the streaming job that ingests a run's messages and stores the rejected ones."""
        return Ingest(self.spark, f"{self.root}/validator/{run_id}", self.raw)

    def register_layers(self) -> DataFrame:
        """Register the layers as ``contracts`` and ``anomalies`` and return their current and deprecated partitions."""
        return self.crawler.crawl_layers(
            layer_tables(self.processed, self.curated), self.database
        )

    def sql(self, statement: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
        """Run ad-hoc SQL on both layers, the warehouse table and its views, and ``run_metrics``. Needs no metastore."""
        if not self.processed.is_written():
            raise FileNotFoundError(f"No processed layer under {self.root}")
        self.warehouse.create()
        for name, layer in layer_tables(self.processed, self.curated).items():
            catalog.register_layer(layer, self.database, name)
        self.warehouse.create_views(rules)
        self.run_log.metrics().createOrReplaceTempView("run_metrics")
        previous_database = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.database)
        try:
            return self.spark.sql(statement)
        finally:
            self.spark.catalog.setCurrentDatabase(previous_database)

    def _crawl_and_score(self, run_id: str, rules: Rules) -> dict[str, int]:
        records = self.raw_records()
        report = self.score(records.filter("NOT is_corrupt"), run_id, rules)
        return report.metrics() | {"files_corrupt": records.count() - report.rows_read}
