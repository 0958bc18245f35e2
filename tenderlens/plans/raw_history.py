"""Read a lake's raw records from the raw folder and its archive, parsing each file only once for scoring."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.operators.raw_objects import parse_partition_paths
from tenderlens.plans.crawler import PARTITION_STATE_SCHEMA, get_partition_dates
from tenderlens.sources import files, raw_folder
from tenderlens.sources.datasets import Dataset, superseded_root
from tenderlens.sources.raw_folder import PARSED_RECORD_SCHEMA
from tenderlens.sources.scratch import materialize

ARCHIVED_FILE_SCHEMA = (
    "object_key string, modified_at timestamp_ntz, archived_on date, content binary"
)
_FILE_KEY = ["object_key", "modified_at"]


class RawHistory:
    """Manage the ``raw`` folder, with its archive and a columnar cache of both tiers stored under ``root``."""

    def __init__(self, spark: SparkSession, raw: str, root: str):
        self.spark = spark
        self.raw = raw
        self.archive = Dataset(spark, f"{root}/archive", ARCHIVED_FILE_SCHEMA)
        self._archived_records = Dataset(
            spark, f"{root}/parsed/archived", PARSED_RECORD_SCHEMA
        )
        self._hot_records = Dataset(
            spark, f"{root}/parsed/hot", PARSED_RECORD_SCHEMA, partition_by="landed_on"
        )
        self._parsed_partitions = Dataset(
            spark, f"{root}/parsed/partitions", PARTITION_STATE_SCHEMA
        )

    def archive_files(self, as_of: date, age_days: int = 90) -> None:
        """Archive files last modified at least ``age_days`` before ``as_of``, including corrupt files.

        The archive stores each file's key, modification time and bytes as compacted Parquet. Files move to
        ``raw.superseded`` only after that write commits. Nothing is deleted, and unrecognized files stay in place.
        """
        self.finish_moves()
        eligible_files = parse_partition_paths(
            raw_folder.timed_files(
                self.spark, self.raw, before=as_of - timedelta(days=age_days - 1)
            )
        )
        self.archive.append(
            eligible_files.withColumn("archived_on", F.lit(as_of)).hint(
                "rebalance", "partition_path"
            )
        )
        self.finish_moves()

    def finish_moves(self) -> None:
        """Move archived files out of the raw folder. Fully archived folders are moved in a single operation."""
        if not (commits := self.archive.live_commits()):
            return
        if files.exists(
            self.spark, marker_path := f"{self.archive.folder(commits[-1])}/_moved"
        ):
            return
        # Force a sort-merge join: keys compress so well that Spark would try to broadcast millions of them.
        archive_entries = self.archive.read().hint("merge")
        archived = raw_folder.timed_files(self.spark, self.raw, content=False).join(
            archive_entries, _FILE_KEY, "semi"
        )
        archived = materialize(
            archived.selectExpr(
                "address", "regexp_replace(address, '/[^/]+$', '') AS folder"
            )
        )
        destination = f"{superseded_root(files.qualify_path(self.spark, self.raw))}/archived-{commits[-1].name}"

        partially_archived_folders = []
        for folder, count in archived.groupBy("folder").count().toLocalIterator():
            if files.count_entries(self.spark, path := files.path_of(folder)) == count:
                files.move(
                    self.spark, path, "/".join([destination, *path.split("/")[-4:]])
                )
            else:
                partially_archived_folders.append(folder)
        if partially_archived_folders:
            files.move_files(
                archived.filter(F.col("folder").isin(partially_archived_folders)),
                destination,
                levels=5,
            )
        files.create_text(self.spark, marker_path)

    def inventory(self) -> DataFrame:
        """Return every file with its storage ``tier``, ``archived_on`` date and ``content`` as read from that tier."""
        hot = parse_partition_paths(raw_folder.list_files(self.spark, self.raw))
        archived = self.archive.read().selectExpr(
            "object_key", "'archive' AS tier", "archived_on", "content"
        )
        return archived.union(
            hot.selectExpr("object_key", "'hot'", "date(NULL)", "content")
        )

    def records(self, partition_state: DataFrame) -> DataFrame:
        """Return records and corrupt bodies from both tiers, given the raw folder's ``PARTITION_STATE_SCHEMA`` rows.

        Only new archive commits and landing dates whose state changed since the last call are parsed.
        """
        for commit in self.archive.live_commits():
            if not self._archived_records.find(commit.name):
                file_contents = self.archive.read_commit(commit).withColumn(
                    "value", F.col("content").cast("string")
                )
                self._archived_records.append(
                    raw_folder.objects_to_records(
                        raw_folder.explode_file_bodies(file_contents)
                    ),
                    commit.name,
                )
        self._parse_changed_days(partition_state)
        return self._hot_records.read().union(self._archived_records.read())

    def _parse_changed_days(self, partition_state: DataFrame) -> None:
        def read_hot_records(day_filter: raw_folder.DayFilter) -> DataFrame:
            # Shuffle each day once to compact its small files for all later runs.
            records = raw_folder.read_records(self.spark, self.raw, day_filter)
            return records.select(*self._hot_records.schema.names).hint(
                "rebalance", "landed_on"
            )

        if self._parsed_partitions.is_written():
            previous_state = self._parsed_partitions.read()
            changed_dates = {
                _try_parse_date(day)
                for day in get_partition_dates(
                    partition_state.exceptAll(previous_state).union(
                        previous_state.exceptAll(partition_state)
                    )
                )
            }
            if not changed_dates:
                return
            # Folders with invalid dates share the null-date partition, so they are parsed together.
            self._hot_records.replace_dates(
                read_hot_records(lambda day: _try_parse_date(day) in changed_dates),
                list(changed_dates),
            )
        else:
            self._hot_records.replace(read_hot_records(None))
        self._parsed_partitions.replace(partition_state)


def _try_parse_date(date_str: str) -> date | None:
    try:
        return date.fromisoformat(date_str)
    except ValueError:
        return None
