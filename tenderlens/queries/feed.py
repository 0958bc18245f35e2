"""Queries that parse the award feed and publish its awards as messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.functions.money import read_number
from tenderlens.operators import feed
from tenderlens.plans.publishing import open_outbox, publish
from tenderlens.queries.inputs import AS_OF
from tenderlens.schemas import AWARD_FIELDS, build_string_schema
from tenderlens.sources.scratch import scratch_folder
from tenderlens.sources.tables import read_table


def feed_request_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filter the bulk export to the last 30 days of contract awards and select the seven requested fields."""
    return feed.filter_requested_awards(
        read_table(spark, tables_dir, "award_listings"), feed.FeedRequest(AS_OF)
    )


def feed_ranked_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the requested awards by descending amount and paginate them, 100 per page."""
    return feed.ranked_pages(
        read_table(spark, tables_dir, "award_listings"), feed.FeedRequest(AS_OF)
    )


def feed_page_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the outcome of each saved response and the page the producer resumes from."""
    return feed.scan_pages(read_table(spark, tables_dir, "feed_pages"))


def feed_results_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explode each successful page into one row per result, with the requested fields before normalization."""
    field_exprs = (
        f"{feed.feed_value(feed_name)} AS {name}"
        for name, feed_name in feed.FEED_FIELDS.items()
    )
    results_df = feed.explode_results(
        read_table(spark, tables_dir, "feed_pages")
    ).selectExpr(
        "fetch_id", "result_index", "award IS NOT NULL AS is_object", *field_exprs
    )
    return results_df.withColumn("award_amount", read_number(F.col("award_amount")))


def normalize_awards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalize every feed award to the nine message fields, including unpublishable awards."""
    awards_df = feed.explode_results(
        read_table(spark, tables_dir, "feed_pages")
    ).filter("award IS NOT NULL")
    return feed.normalize(awards_df).select("fetch_id", "result_index", *AWARD_FIELDS)


def publish_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview the awards the producer would publish, without writing anything."""
    return normalize_awards(spark, tables_dir).filter(feed.IS_PUBLISHABLE)


def publish_feed_awards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the producer and return the deserialized messages."""
    outbox_dir = scratch_folder(spark, "messages")
    publish(read_table(spark, tables_dir, "feed_pages"), outbox_dir)
    award = F.from_json(
        F.col("value").cast("string"), build_string_schema(AWARD_FIELDS)
    )
    return (
        open_outbox(spark, outbox_dir)
        .read()
        .select(
            "fetch_id",
            "result_index",
            F.col("key").alias("partition_key"),
            F.inline(F.array(award)),
        )
        .withColumn("award_amount", F.col("award_amount").cast("double"))
    )


def stream_publish_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the producer and count messages and distinct shards per partition key."""
    outbox_dir = scratch_folder(spark, "messages")
    publish(read_table(spark, tables_dir, "feed_pages"), outbox_dir)
    return (
        open_outbox(spark, outbox_dir)
        .read()
        .groupBy(F.col("key").alias("partition_key"))
        .agg(
            F.count("*").alias("message_count"),
            F.count_distinct("shard").alias("shard_count"),
        )
    )


def award_date_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize published awards and amounts per agency, split by original versus fallback date."""
    return feed.date_fallbacks(read_table(spark, tables_dir, "feed_pages"))


def published_running_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count sent and dropped awards per page, with a running total for each producer."""
    return feed.producer_progress(read_table(spark, tables_dir, "feed_pages"))
