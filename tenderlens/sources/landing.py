"""Writers for the raw folder, which holds one line per day, shard and sequence number.

Each landed file's name encodes its sequence number range, so a micro-batch reads only the files that
may contain its messages. A file with a superseded line is rewritten, and the original is then moved to the
sibling folder ``raw.superseded``. If the job fails in between, landing the same messages again repairs it.
Files from other writers are never modified, and concurrent writes to one folder are not supported.
"""

import re
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderlens.functions.json_text import add_fields, replace_line_breaks
from tenderlens.operators.raw_objects import ORIGIN_COLUMN, ORIGIN_TYPE, parse_records
from tenderlens.operators.relational import first_per_key
from tenderlens.operators.sequences import SHARD_BUCKET_SQL, compute_sequence_ranges
from tenderlens.operators.validation import MESSAGE_KEY
from tenderlens.schemas import RAW_PARTITION_COLUMNS, METADATA_FIELDS
from tenderlens.session import many_folders_settings
from tenderlens.sources import files
from tenderlens.sources.datasets import HIVE_DEFAULT_PARTITION, superseded_root
from tenderlens.sources.raw_folder import CORRUPT_RECORD_PREFIX
from tenderlens.sources.scratch import cached

LANDING_KEY = ["landed_on", *MESSAGE_KEY]
# A message's logical path relative to the raw folder, built from its ``LANDING_KEY``.
OBJECT_KEY_SQL = (
    "format_string('year=%04d/month=%02d/day=%02d/shard=%s/seq=%s.json', "
    "year(landed_on), month(landed_on), day(landed_on), shard, sequence_number)"
)

_DELIVERY_ORDER_COLUMNS = ("processing_timestamp", "batch_id", "record_index")
# Captures the shard bucket and the min and max sequence numbers. Bounds unsuitable for a file name are omitted.
_LANDED_FILE_PATTERN = re.compile(r"landed_(\d+)_(\d*)_(\d*)_[0-9a-f]{32}\.json")
# Spark escapes partition values as needed, so a shard name is hashed only if it cannot be a folder name.
# The records keep the original shard name.
_SHARD_FOLDER_SQL = rf"""if(
    shard IN ('', '{HIVE_DEFAULT_PARTITION}') OR contains(shard, chr(0))
        OR octet_length(shard) + 2 * regexp_count(shard, r'[\x01-\x1F\x22#%\x27*/:=?\\\x7F{{\[\]^]') > 249,
    'hashed-' || md5(shard), shard)"""


def land_messages(
    messages_df: DataFrame,
    folder: str,
    keep_landed: bool = False,
    on_new: Callable[[DataFrame], None] | None = None,
) -> None:
    """Upsert accepted messages, partitioned by processing date. Each line is the full payload plus metadata fields.

    Deliveries of a message on the same day are deduplicated to the latest one. With ``keep_landed``,
    an already stored delivery takes precedence.
    ``on_new`` is called before the write with the ``LANDING_KEY`` and ``body`` of the messages not yet stored.
    """
    spark = messages_df.sparkSession
    folder = files.qualify_path(messages_df.sparkSession, folder)
    metadata = F.struct(
        *METADATA_FIELDS,
        F.struct(*MESSAGE_KEY, "batch_id", "record_index").alias(ORIGIN_COLUMN),
    )
    body = replace_line_breaks(add_fields(F.col("payload"), metadata)).alias("body")
    lines_df = messages_df.select(
        F.expr("date(received_at) AS landed_on"),
        *MESSAGE_KEY,
        *_DELIVERY_ORDER_COLUMNS,
        body,
    )
    latest_first = [F.desc(name) for name in _DELIVERY_ORDER_COLUMNS]
    latest_df = first_per_key(lines_df, LANDING_KEY, latest_first)
    if not (paths := _find_candidate_files(lines_df, folder)):
        if on_new:
            on_new(latest_df)
        _write_and_commit_files(
            _with_partition_columns(latest_df, _range_file_prefix(lines_df)), folder
        )
        return

    # Each side of the union has about one row per key, so window partitions stay small despite redeliveries.
    key_window = Window.partitionBy(*LANDING_KEY)
    priority_order = [
        *([] if keep_landed else latest_first),
        F.asc_nulls_last("address"),
    ]
    ranked_df = latest_df.unionByName(
        _read_landed(spark, paths), allowMissingColumns=True
    ).withColumns(
        {
            "wins": F.row_number().over(key_window.orderBy(*priority_order)) == 1,
            "home": F.coalesce("address", F.min("address").over(key_window)),
        }
    )
    with cached(ranked_df):
        superseded_files_df = (
            ranked_df.filter("NOT wins AND address IS NOT NULL")
            .select("address")
            .distinct()
        )
        superseded_uris = [uri for (uri,) in superseded_files_df.collect()]
        new_df = ranked_df.filter("home IS NULL")
        if on_new:
            on_new(new_df)
        # A redelivery reuses the file prefix of the line it replaces, so no file's sequence range grows.
        file_prefix = F.coalesce(
            F.regexp_extract("home", r"/(landed_\d+_\d*_\d*)_[^/]+$", 1),
            _range_file_prefix(new_df),
        )
        output_df = ranked_df.filter("wins").filter(
            F.isnull("home") | F.col("home").isin(superseded_uris)
        )
        _write_and_commit_files(_with_partition_columns(output_df, file_prefix), folder)
    for path in map(files.path_of, superseded_uris):
        files.move(
            spark, path, "/".join([superseded_root(folder), *path.split("/")[-5:]])
        )


def read_landed_keys(messages_df: DataFrame, folder: str) -> DataFrame:
    """Return the distinct ``LANDING_KEY`` values in the files that may contain any of the given messages.

    ``messages_df`` must have the ``LANDING_KEY`` columns.
    """
    paths = _find_candidate_files(
        messages_df, files.qualify_path(messages_df.sparkSession, folder)
    )
    return _read_landed(messages_df.sparkSession, paths).select(*LANDING_KEY).distinct()


def compact_objects(objects_df: DataFrame, folder: str) -> None:
    """Compact an export of single-record objects into a new raw folder with a few large files.

    Objects whose keys do not match the raw partition layout are skipped.
    """
    if files.exists(objects_df.sparkSession, folder):
        raise FileExistsError(f"{folder} exists already")
    file_name = F.substring_index("object_key", "/", -1)
    record = add_fields(
        F.col("body"), F.struct(F.struct(file_name.alias("name")).alias(ORIGIN_COLUMN))
    )
    line = F.when(
        F.col("is_corrupt"),
        F.concat_ws(
            "", F.lit(CORRUPT_RECORD_PREFIX), F.hex(file_name), F.lit(" "), "body"
        ),
    )
    columns = (
        replace_line_breaks(line.otherwise(record)),
        *RAW_PARTITION_COLUMNS,
        F.lit("packed").alias("name"),
    )
    lines_df = parse_records(objects_df).select(*columns)
    _write_and_commit_files(
        lines_df, files.qualify_path(objects_df.sparkSession, folder)
    )


def _find_candidate_files(messages_df: DataFrame, folder: str) -> list[str]:
    """Return the landed files that may contain the messages, pruning by date, shard bucket and sequence range."""
    spark = messages_df.sparkSession
    if not any(files.glob_paths_descending(spark, f"{folder}/year=*")):
        return []
    dates = messages_df.select("landed_on").distinct().collect()
    partitions = [f"year={day.year:04}/month={day:%m}/day={day:%d}" for (day,) in dates]
    paths = [
        path
        for partition in partitions
        for path in files.glob_paths_descending(
            spark, f"{folder}/{partition}/shard=*/landed_*"
        )
    ]
    ranges = compute_sequence_ranges(messages_df) if paths else []

    def overlaps_any_range(bucket: str, low: str, high: str) -> bool:
        return any(
            r.lane == int(bucket) and (not high or r.low <= high and low <= r.high)
            for r in ranges
        )

    matches = {
        path: _LANDED_FILE_PATTERN.fullmatch(path.rpartition("/")[2]) for path in paths
    }
    return [
        path
        for path, match in matches.items()
        if match and overlaps_any_range(*match.groups())
    ]


def _read_landed(spark: SparkSession, paths: list[str]) -> DataFrame:
    with many_folders_settings(spark):
        lines_df = spark.read.text(
            [files.escape_glob(path) for path in paths], recursiveFileLookup=True
        )
    metadata = F.from_json(
        "value", f"processing_timestamp string, {ORIGIN_COLUMN} {ORIGIN_TYPE}"
    ).alias("tags")
    return lines_df.select(
        "value", F.col("_metadata.file_path").alias("address"), metadata
    ).selectExpr(
        "date(left(tags.processing_timestamp, 10)) AS landed_on",
        *(
            f"tags.{ORIGIN_COLUMN}.{name}"
            for name in (*MESSAGE_KEY, "batch_id", "record_index")
        ),
        "tags.processing_timestamp",
        "value AS body",
        "address",
    )


def _range_file_prefix(lines_df: DataFrame) -> Column:
    """Build a file name prefix column that encodes each row's shard bucket and that bucket's sequence range."""
    prefixes = {}
    for bucket, *bounds in (
        lines_df.groupBy(F.expr(SHARD_BUCKET_SQL))
        .agg(F.min("sequence_number"), F.max("sequence_number"))
        .collect()
    ):
        is_filename_safe = all(re.fullmatch("[0-9]{1,90}", bound) for bound in bounds)
        prefixes[bucket] = (
            f"landed_{bucket}_{'_'.join(bounds) if is_filename_safe else '_'}"
        )
    return F.expr(
        f"decode({SHARD_BUCKET_SQL}, -1, '', {''.join(f'{bucket}, {prefix!r}, ' for bucket, prefix in prefixes.items())} NULL)"
    )


def _with_partition_columns(lines_df: DataFrame, file_prefix: Column) -> DataFrame:
    return lines_df.withColumn("name", file_prefix).selectExpr(
        "body",
        "lpad(year(landed_on), 4, '0') AS year",
        "lpad(month(landed_on), 2, '0') AS month",
        "lpad(day(landed_on), 2, '0') AS day",
        f"{_SHARD_FOLDER_SQL} AS shard",
        "name",
    )


def _write_and_commit_files(lines_df: DataFrame, folder: str) -> None:
    """Write lines to a hidden staging folder, then move each completed file into its partition.

    The ``name`` column supplies the file name prefix.
    """
    spark = lines_df.sparkSession
    partition_columns = [*RAW_PARTITION_COLUMNS, "name"]
    staging_folder = f"{folder}/_draft-{uuid.uuid4().hex}"
    with many_folders_settings(spark):
        lines_df.hint("rebalance", *partition_columns).write.partitionBy(
            *partition_columns
        ).text(staging_folder)
    staged_paths = list(
        files.glob_paths_descending(spark, f"{staging_folder}/*/*/*/*/name=*/part-*")
    )
    for path in staged_paths:
        shard_folder, name_partition, _ = path.rsplit("/", 2)
        files.move(
            spark,
            path,
            f"{shard_folder}/{name_partition.removeprefix('name=')}_{uuid.uuid4().hex}.json",
        )
    for empty_folder in {path.rpartition("/")[0] for path in staged_paths}:
        files.remove(spark, empty_folder)
    files.move_contents(spark, staging_folder, folder)
    files.remove(spark, staging_folder)
