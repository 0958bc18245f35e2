"""Lifecycle policy that moves old raw records to a compacted archive and keeps the rest in the hot tier."""

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.sources.datasets import Dataset


class StorageTiers(NamedTuple):
    """The records in the archive and hot tiers."""

    archive: DataFrame
    hot: DataFrame

    def inventory(self) -> DataFrame:
        """Return the row count and object key range per landing date, shard and tier."""
        return (
            self.archive.withColumn("tier", F.lit("archive"))
            .unionByName(self.hot.withColumn("tier", F.lit("hot")))
            .groupBy("landed_on", "shard", "tier")
            .agg(
                F.count("*").alias("row_count"),
                F.min("object_key").alias("first_key"),
                F.max("object_key").alias("last_key"),
            )
        )


def archive_raw(
    raw: DataFrame, archive_path: str, hot_path: str, as_of: date, age_days: int = 90
) -> StorageTiers:
    """Archive records that landed at least ``age_days`` before ``as_of`` and overwrite the hot tier with the rest.

    ``raw`` may be the whole layer, or the previous hot tier plus newly landed records. Already
    archived records are skipped and the archive is committed first, so rerunning after an
    interruption causes no data loss or duplicates.
    """
    archive, hot = (
        Dataset(raw.sparkSession, path, raw.schema) for path in (archive_path, hot_path)
    )
    if archive.is_written():
        (earliest_date,) = raw.select(F.min("landed_on")).first()
        raw = raw.join(
            archive.read().filter(F.col("landed_on") >= earliest_date),
            "object_key",
            "anti",
        )
    should_archive = (
        F.col("landed_on") <= as_of - timedelta(days=age_days)
    ).eqNullSafe(True)
    compacted = raw.filter(should_archive).hint("rebalance", "landed_on", "shard")
    archive.append(compacted.sortWithinPartitions("landed_on", "object_key"))
    hot.replace(raw.filter(~should_archive))
    return StorageTiers(archive.read(), hot.read())
