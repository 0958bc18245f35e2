"""Raw layer queries: landing, scanning, cataloging, archiving and data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.functions.money import read_number
from tenderlens.operators import quality, raw_objects, validation
from tenderlens.plans.archiving import archive_raw
from tenderlens.plans.crawler import Crawler, count_records_per_partition
from tenderlens.plans.routing import route_raw_objects
from tenderlens.queries.inputs import (
    AS_OF,
    load_cleaned_awards,
    select_landed_columns,
    unique_database_name,
    cast_ntz_to_timestamp,
)
from tenderlens.sources import landing, raw_folder
from tenderlens.sources.scratch import cached, scratch_folder
from tenderlens.sources.tables import read_table


def raw_json_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill the raw layer from saved deliveries in one batch job and return its records."""
    raw_dir = scratch_folder(spark, "raw")
    with cached(
        validation.add_processing_metadata(
            validation.get_valid_messages(
                read_table(spark, tables_dir, "stream_batches")
            )
        )
    ) as enriched_df:
        landing.land_messages(enriched_df, raw_dir)
    return select_landed_columns(raw_folder.read_records(spark, raw_dir))


def raw_json_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every raw object with its partition values and declared fields, quarantining and marking corrupt ones."""
    routed = route_raw_objects(
        read_table(spark, tables_dir, "raw_objects"), scratch_folder(spark, "scan")
    )
    records_df = routed.accepted.union(routed.rejected).drop("body")
    return records_df.withColumn("award_amount", read_number(F.col("award_amount")))


def raw_schema_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer the raw layer's columns and types, with the frequency and first-seen time of each."""
    return cast_ntz_to_timestamp(
        raw_objects.infer_columns(read_table(spark, tables_dir, "raw_objects"))
    )


def catalog_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the inferred columns into the catalog schema and store the result."""
    objects_df, catalog_columns_df = (
        read_table(spark, tables_dir, name)
        for name in ("raw_objects", "catalog_columns")
    )
    return Crawler(spark, scratch_folder(spark, "catalog")).sync_columns(
        raw_objects.infer_columns(objects_df), catalog_columns_df
    )


def catalog_partition_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the raw layer's partitions into the catalog and store the result."""
    objects_df, catalog_partitions_df = (
        read_table(spark, tables_dir, name)
        for name in ("raw_objects", "catalog_partitions")
    )
    return cast_ntz_to_timestamp(
        Crawler(spark, scratch_folder(spark, "catalog")).sync_partitions(
            objects_df, catalog_partitions_df
        )
    )


def catalog_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the raw objects, register them as a catalog table, and count records per partition with SQL."""
    root = scratch_folder(spark, "lake")
    landing.compact_objects(read_table(spark, tables_dir, "raw_objects"), f"{root}/raw")
    table = Crawler(spark, f"{root}/catalog").crawl(
        f"{root}/raw", unique_database_name()
    )
    return count_records_per_partition(spark, table)


def raw_archive_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive records that landed at least 90 days ago and return an inventory of each storage tier."""
    root = scratch_folder(spark, "tiers")
    return archive_raw(
        read_table(spark, tables_dir, "raw_awards"),
        f"{root}/archive",
        f"{root}/hot",
        AS_OF,
    ).inventory()


def ingest_latency_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report daily ingestion latency against the raw layer's two-second target."""
    return quality.compute_daily_latency(read_table(spark, tables_dir, "raw_awards"))


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile late-arriving awards per landing day: their delay and the number of award dates they affect."""
    return quality.profile_late_arrivals(load_cleaned_awards(spark, tables_dir))


def raw_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile missing, unparseable and overlong values in each award field."""
    return quality.profile_fields(read_table(spark, tables_dir, "raw_awards"))
