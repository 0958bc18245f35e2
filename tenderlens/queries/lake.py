"""Jobs that write the processed layer, the curated layer and the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.functions.money import spend
from tenderlens.operators import reports
from tenderlens.operators.cleaning import cleaning_counts
from tenderlens.operators.relational import null_safe_join
from tenderlens.operators.scoring import is_flagged
from tenderlens.plans.lake import Lake
from tenderlens.plans.rescoring import rescore
from tenderlens.plans.scoring_job import (
    run_scoring,
    write_curated,
    write_layers,
    write_processed,
)
from tenderlens.plans.warehouse import Warehouse
from tenderlens.queries.inputs import (
    LAST_FULL_QUARTER,
    load_cleaned_awards,
    split_raw_loads,
    load_scored_awards,
    unique_database_name,
)
from tenderlens.rules import Rules
from tenderlens.schemas import LAYER_SCHEMA, SCORED_COLUMNS
from tenderlens.sources import catalog, landing
from tenderlens.sources.scratch import materialize, scratch_folder
from tenderlens.sources.tables import read_table


def _create_scratch_lake(spark: SparkSession) -> Lake:
    return Lake(spark, scratch_folder(spark, "lake"), unique_database_name())


def _run_scoring_job(spark: SparkSession, tables_dir: str, rules: Rules) -> DataFrame:
    lake = _create_scratch_lake(spark)
    run_scoring(
        read_table(spark, tables_dir, "raw_awards"),
        lake.processed.root,
        lake.curated.root,
        rules,
    )
    return lake.processed.read().select(*SCORED_COLUMNS)


def _load_warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    warehouse = _create_scratch_lake(spark).warehouse
    warehouse.load(
        materialize(load_scored_awards(spark, tables_dir).select(*LAYER_SCHEMA.names))
    )
    warehouse.create_views()
    return warehouse


def _summarize_partitions(layer_df: DataFrame) -> DataFrame:
    return layer_df.groupBy("award_date").agg(
        F.count("*").alias("row_count"), spend().alias("total_spend")
    )


def score_awards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the scoring job and return the processed layer."""
    return _run_scoring_job(spark, tables_dir, Rules())


def score_awards_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the scoring job with literal semantics and return the processed layer."""
    return _run_scoring_job(spark, tables_dir, Rules(semantics="literal"))


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry-run the scoring job and count the rows it would read, clean, score and flag."""
    cleaning_counts_df = cleaning_counts(read_table(spark, tables_dir, "raw_awards"))
    scoring_counts_df = load_scored_awards(spark, tables_dir).select(
        F.count("*").alias("rows_scored"),
        F.count_if(is_flagged()).alias("rows_anomalous"),
    )
    return cleaning_counts_df.unpivot([], None, "stage", "row_count").union(
        scoring_counts_df.unpivot([], None, "stage", "row_count")
    )


def curated_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the curated layer, which contains every award that scores 2 or more."""
    curated_layer = _create_scratch_lake(spark).curated
    write_curated(load_scored_awards(spark, tables_dir), curated_layer)
    return curated_layer.read().select(*SCORED_COLUMNS)


def processed_parquet_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the processed layer and return the row count and total spend per date partition."""
    processed_layer = _create_scratch_lake(spark).processed
    write_processed(load_cleaned_awards(spark, tables_dir), processed_layer)
    return _summarize_partitions(processed_layer.read())


def curated_parquet_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the curated layer and return the row count and total spend per date partition."""
    curated_layer = _create_scratch_lake(spark).curated
    write_curated(load_scored_awards(spark, tables_dir), curated_layer)
    return _summarize_partitions(curated_layer.read())


def lake_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the processed layer as ``contracts`` and break down one quarter's spending by agency."""
    lake = _create_scratch_lake(spark)
    write_processed(load_cleaned_awards(spark, tables_dir), lake.processed)
    catalog.create_database(spark, lake.database, f"{lake.root}/database")
    contracts_df = spark.table(
        catalog.register_layer(lake.processed, lake.database, "contracts")
    )
    return reports.summarize_agency_spending(contracts_df, *LAST_FULL_QUARTER)


def rerun_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the processed layer after two append-mode runs, one before and one after the latest load."""
    lake = _create_scratch_lake(spark)
    earlier_df, _ = split_raw_loads(spark, tables_dir)
    for run_id, raw_df in (
        ("first", earlier_df),
        ("second", read_table(spark, tables_dir, "raw_awards")),
    ):
        write_layers(raw_df, lake.processed, lake.curated, append=True, run_id=run_id)
    return lake.processed.read().select(*SCORED_COLUMNS)


def incremental_rescore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the latest load into previously scored layers and return awards that are new or whose flags changed."""
    lake = _create_scratch_lake(spark)
    earlier_df, latest_df = split_raw_loads(spark, tables_dir)
    write_layers(earlier_df, lake.processed, lake.curated)
    return rescore(
        latest_df,
        lake.processed.root,
        lake.curated.root,
        f"{lake.root}/changes",
        run_id="latest",
    )


def layer_catalog_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score before and after the latest load, and compare partition row counts between catalog tables and storage."""
    lake = _create_scratch_lake(spark)

    def aggregate_by_partition(
        processed_df: DataFrame, curated_df: DataFrame, *agg_exprs: str
    ) -> DataFrame:
        layers_df = processed_df.withColumn("layer", F.lit("processed")).union(
            curated_df.withColumn("layer", F.lit("curated"))
        )
        return layers_df.groupBy("layer", "award_date").agg(*map(F.expr, agg_exprs))

    def aggregate_catalog_tables(*agg_exprs: str) -> DataFrame:
        table_dfs = (
            spark.table(catalog.quoted(lake.database, name))
            for name in ("contracts", "anomalies")
        )
        return aggregate_by_partition(*table_dfs, *agg_exprs)

    lake.score(split_raw_loads(spark, tables_dir)[0])
    before_df = materialize(aggregate_catalog_tables("count(*) AS rows_before"))
    lake.score(read_table(spark, tables_dir, "raw_awards"))
    after_df = aggregate_catalog_tables(
        "count(*) AS rows_after", "sum(anomaly_score) AS score_total"
    )
    layer_roots = (lake.processed.root, lake.curated.root)
    parquet_dfs = (
        spark.read.schema(LAYER_SCHEMA).parquet(root).select("award_date")
        for root in layer_roots
    )

    partitions_df = lake.crawler.layer_partitions.read().selectExpr(
        "if(table_name = 'contracts', 'processed', 'curated') AS layer",
        "award_date",
        "replace(change, 'unchanged', 'kept') AS change",
    )
    for counts_df in (
        before_df,
        after_df,
        aggregate_by_partition(*parquet_dfs, "count(*) AS folder_rows"),
    ):
        partitions_df = null_safe_join(
            partitions_df, counts_df, ["layer", "award_date"]
        )
    metric_columns = ("rows_before", "rows_after", "folder_rows", "score_total")
    return partitions_df.select(
        "layer", "award_date", *metric_columns, "change"
    ).fillna(0)


def warehouse_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the warehouse table from the partitioned processed layer and return it."""
    lake = _create_scratch_lake(spark)
    write_processed(load_cleaned_awards(spark, tables_dir), lake.processed)
    lake.warehouse.load(lake.processed.read())
    return lake.warehouse.read()


def warehouse_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create and load the warehouse table, and report how close each string column is to its length limit."""
    return _load_warehouse(spark, tables_dir).column_usage()


def warehouse_refusals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the awards quarantined by the warehouse load, each with the column that exceeds its length limit."""
    return _load_warehouse(spark, tables_dir).refused()


def view_anomaly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the warehouse view of total and flagged awards and spend per agency."""
    return _load_warehouse(spark, tables_dir).read("anomaly_summary")


def view_vendor_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the warehouse view of vendors with nonzero-score awards from three or more agencies."""
    return _load_warehouse(spark, tables_dir).read("vendor_concentration")


def crawl_and_score_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the raw objects into the raw layer, run the scheduled crawl and scoring job, and return its metrics."""
    lake = _create_scratch_lake(spark)
    landing.compact_objects(read_table(spark, tables_dir, "raw_objects"), lake.raw)
    return lake.crawl_and_score(run_id="scheduled")


def feed_to_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the saved feed pages and return the warehouse table."""
    lake = _create_scratch_lake(spark)
    lake.feed_to_warehouse(read_table(spark, tables_dir, "feed_pages"), run_id="full")
    return lake.warehouse.read()
