"""Readers for the raw layer: JSON records partitioned by ``year=/month=/day=/shard=``.

Files written by this library are JSON Lines. A file from another writer is read as a single record if it is one
JSON object (possibly multiline), as JSON Lines if two or more of its lines are objects, and as corrupt otherwise.
"""

from collections.abc import Callable
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.functions.json_text import parse_object_sql
from tenderlens.functions.times import to_utc_ntz
from tenderlens.operators.raw_objects import ORIGIN_COLUMN, parse_records
from tenderlens.schemas import (
    AWARD_FIELDS,
    RAW_FIELDS,
    RAW_PARTITION_COLUMNS,
    build_string_schema,
)
from tenderlens.session import many_folders_settings
from tenderlens.sources import crowded_folders, files
from tenderlens.sources.scratch import materialize

PARSED_RECORD_SCHEMA = f"object_key string, landed_on date, is_corrupt boolean, {build_string_schema(AWARD_FIELDS)}"
# Marks a compacted line that was not a JSON object, so that permissive parsers cannot mistake it for a record.
CORRUPT_RECORD_PREFIX = "#corrupt "

_PIPELINE_FILE_PATTERN = "^(landed|packed)_.*[0-9a-f]{32}"
# A larger file cannot be a single record, so it is read line by line and can be split across tasks.
_MAX_RECORD_BYTES = 16 << 20
IS_LINE_DELIMITED = f"(_metadata.file_name RLIKE '{_PIPELINE_FILE_PATTERN}' OR _metadata.file_size > {_MAX_RECORD_BYTES})"
# Matches listed files that need Spark's text reader for line splitting or decompression.
_NEEDS_SCAN = f"""(substring_index(address, '/', -1) RLIKE '{_PIPELINE_FILE_PATTERN}' OR size > {_MAX_RECORD_BYTES}
    OR lower(substring_index(address, '.', -1)) IN ('bz2', 'deflate', 'gz', 'gzip', 'lz4', 'snappy', 'zst', 'zstd'))"""
# Explodes a whole file's ``value`` into record bodies. ``line`` is null when the body is the entire file.
FILE_BODIES_SQL = rf"""inline(if(
    regexp_count(value, r'(?md)^\{{.*\}}[ \t\r]*$') > 1 AND {parse_object_sql("value", "any string")} IS NULL,
    filter(transform(split(value, '\n'), (body, at) -> named_struct('body', body, 'line', at + 1)),
        entry -> entry.body RLIKE r'\S'),
    array(named_struct('body', value, 'line', int(NULL)))))"""

# Identify lines by hash, because line numbers are not available within a file split.
_LINE_ID_SQL = "hex(xxhash64(value)) AS place"
_DAY_PARTITION_GLOB = "year=[0-9][0-9][0-9][0-9]/month=[0-9][0-9]/day=[0-9][0-9]"

# Predicate on ISO landing dates that prunes day partitions before they are listed. None selects all days.
DayFilter = Callable[[str], bool] | None


def days_between(start: date | None, end: date | None) -> DayFilter:
    """Build a filter for landing dates in ``[start, end)``. None leaves that side unbounded."""
    if not start and not end:
        return None
    return lambda day: (not start or day >= str(start)) and (not end or day < str(end))


def list_files(spark: SparkSession, folder: str, content: bool = True) -> DataFrame:
    """List each file's ``object_key`` (its path relative to the folder), ``address``, ``modified_at`` and ``content``.

    If ``content`` is False, no file is opened. ``modified_at`` is null for empty files, which Spark's scans skip.
    """
    globs = _existing_shard_globs(spark, folder, None)
    if (files_df := _list_oversized_folders(spark, globs)) is not None:
        files_df = files_df.selectExpr(
            "object_key", "address", "if(size > 0, modified_at, NULL) AS modified_at"
        )
        return crowded_folders.with_content(files_df) if content else files_df
    files_df = DataFrame.unionByName(*_list_files(spark, globs))
    return files_df if content else files_df.drop("content")


def timed_files(
    spark: SparkSession, folder: str, before: date = date.max, content: bool = True
) -> DataFrame:
    """Like :func:`list_files`, but only for files last modified before a UTC date.

    Modification times of empty files are looked up individually.
    """
    globs = _existing_shard_globs(spark, folder, None)
    is_before_cutoff = f"modified_at < TIMESTAMP_NTZ '{before} 00:00:00'"
    if (files_df := _list_oversized_folders(spark, globs)) is not None:
        files_df = files_df.filter(is_before_cutoff).drop("size")
        return crowded_folders.with_content(files_df) if content else files_df
    non_empty_files_df, empty_files_df = _list_files(
        spark,
        globs,
        f"_metadata.file_modification_time < TIMESTAMP '{before} 00:00:00Z'",
    )
    mtimes_df = files.get_modification_times(empty_files_df, folder).filter(
        is_before_cutoff
    )
    files_df = non_empty_files_df.unionByName(
        mtimes_df.withColumns({"object_key": _object_key(), "content": F.lit(b"")})
    )
    return files_df if content else files_df.drop("content")


def read_objects(
    spark: SparkSession, folder: str, days: DayFilter = None, empty_files: bool = True
) -> DataFrame:
    """Read each record, corrupt line or corrupt file as ``body``.

    Each row also has its file's key and modification time, and a ``place`` that identifies it within the file.
    """
    globs = _existing_shard_globs(spark, folder, days)
    files_df = _list_oversized_folders(spark, globs)
    body_dfs = (
        _scan_bodies(spark, globs)
        if files_df is None
        else _read_listed_bodies(files_df.filter("size > 0"))
    )
    if empty_files:
        empty_files_df = (
            _list_files(spark, globs)[1]
            if files_df is None
            else files_df.filter("size = 0")
        )
        default_columns = (
            "cast(NULL AS timestamp_ntz) AS modified_at",
            "'' AS body",
            "string(NULL) AS place",
        )
        body_dfs.append(empty_files_df.selectExpr("object_key", *default_columns))
    return reduce(
        DataFrame.union,
        (df.select("object_key", "modified_at", "body", "place") for df in body_dfs),
    )


def explode_file_bodies(whole_files_df: DataFrame) -> DataFrame:
    """Explode each file's ``value`` into one row per ``body``. ``place`` is the line number in multi-record files."""
    return whole_files_df.selectExpr("*", FILE_BODIES_SQL).withColumn(
        "place", F.col("line").cast("string")
    )


def objects_to_records(objects_df: DataFrame) -> DataFrame:
    """Parse each row of :func:`read_objects` into a record with string fields and its own ``object_key``.

    Keys are unique, except for identical lines in a very large file from another writer.
    """
    corrupt_name_sql = f"if(startswith(body, '{CORRUPT_RECORD_PREFIX}'), string(unhex(split_part(body, ' ', 2))), NULL)"
    key_sql = f"""coalesce(
        partition_path || '/seq=' || {ORIGIN_COLUMN}.sequence_number || '.json',
        partition_path || '/' || coalesce({ORIGIN_COLUMN}.name, {corrupt_name_sql}),
        concat_ws('#', object_key, place))"""
    return parse_records(objects_df).selectExpr(
        f"{key_sql} AS object_key",
        "try_cast(concat_ws('-', year, month, day) AS date) AS landed_on",
        *RAW_PARTITION_COLUMNS[:-1],
        f"coalesce({ORIGIN_COLUMN}.shard, shard) AS shard",
        f"{ORIGIN_COLUMN}.sequence_number",
        "is_corrupt",
        *RAW_FIELDS,
        "body",
    )


def read_records(spark: SparkSession, folder: str, days: DayFilter = None) -> DataFrame:
    """Read a raw folder and parse it with :func:`objects_to_records`, without shuffling any records."""
    return objects_to_records(read_objects(spark, folder, days))


def stage_records(
    spark: SparkSession, folder: str, days: DayFilter = None
) -> DataFrame:
    """Materialize the award fields of :func:`read_records`, so that a job reading them repeatedly parses only once."""
    records_df = read_records(spark, folder, days)
    return materialize(
        records_df.selectExpr("object_key", "landed_on", "is_corrupt", *AWARD_FIELDS)
    )


def _scan_bodies(spark: SparkSession, globs: list[str]) -> list[DataFrame]:
    lines_df = _scan(spark, globs, "text").filter(IS_LINE_DELIMITED)
    whole_files_df = _scan(spark, globs, "text", wholetext=True).filter(
        f"NOT {IS_LINE_DELIMITED}"
    )
    return [
        _with_file_metadata(lines_df)
        .filter(r"value RLIKE r'\S'")
        .selectExpr("*", "value AS body", _LINE_ID_SQL),
        explode_file_bodies(_with_file_metadata(whole_files_df)),
    ]


def _read_listed_bodies(files_df: DataFrame) -> list[DataFrame]:
    whole_files_df = crowded_folders.with_content(files_df.filter(f"NOT {_NEEDS_SCAN}"))
    body_dfs = [
        explode_file_bodies(
            whole_files_df.withColumn("value", F.col("content").cast("string"))
        )
    ]
    if files_to_scan := files_df.filter(_NEEDS_SCAN).select("address").collect():
        body_dfs += _scan_bodies(
            files_df.sparkSession,
            [files.escape_glob(files.path_of(row.address)) for row in files_to_scan],
        )
    return body_dfs


def _list_oversized_folders(spark: SparkSession, globs: list[str]) -> DataFrame | None:
    """List files with their ``size`` if the shard folders hold too many for a Spark scan. Otherwise return None."""
    folders = [
        path for glob in globs for path in files.glob_paths_descending(spark, glob)
    ]
    if not crowded_folders.has_too_many_files(folders, ignored=_PIPELINE_FILE_PATTERN):
        return None
    files_df = crowded_folders.list_files(spark, folders)
    return files_df.select(
        _object_key().alias("object_key"), "address", "modified_at", "size"
    )


def _scan(
    spark: SparkSession, globs: list[str], file_format: str, **options: bool
) -> DataFrame:
    with many_folders_settings(spark):
        return spark.read.load(globs, file_format, recursiveFileLookup=True, **options)


def _list_files(
    spark: SparkSession, globs: list[str], file_filter: str = "true"
) -> tuple[DataFrame, DataFrame]:
    """Return the non-empty files that match ``file_filter``, and all empty files.

    Spark lists empty files but produces no rows for them, so they are found with an anti join.
    """
    scan_df = _scan(spark, globs, "binaryFile")
    non_empty_files_df = _with_file_metadata(scan_df.filter(file_filter)).select(
        "object_key", "address", "modified_at", "content"
    )
    all_files_df = files.list_input_files(scan_df).withColumn(
        "object_key", _object_key()
    )
    default_columns = {
        "modified_at": F.lit(None).cast("timestamp_ntz"),
        "content": F.lit(b""),
    }
    return non_empty_files_df, all_files_df.join(
        _with_file_metadata(scan_df), "object_key", "anti"
    ).withColumns(default_columns)


def _existing_shard_globs(
    spark: SparkSession, folder: str, days: DayFilter
) -> list[str]:
    """Return globs for the shard folders of ``days``. Globs with no matches are dropped, as Spark fails on them."""
    if not files.is_folder(spark, folder):
        raise FileNotFoundError(f"No raw folder at {folder}")
    day_folders = [f"{folder}/{_DAY_PARTITION_GLOB}"]
    if days:
        day_folders = [
            path
            for path in files.glob_paths_descending(spark, day_folders[0])
            if days(_parse_partition_date(path))
        ]
    globs = (f"{day_folder}/shard=?*" for day_folder in day_folders)
    return [glob for glob in globs if any(files.glob_paths_descending(spark, glob))]


def _parse_partition_date(day_folder: str) -> str:
    return "-".join(segment.partition("=")[2] for segment in day_folder.split("/")[-3:])


def _with_file_metadata(scan_df: DataFrame) -> DataFrame:
    modified_at = to_utc_ntz(F.col("_metadata.file_modification_time"))
    metadata_columns = {
        "address": F.col("_metadata.file_path"),
        "modified_at": modified_at,
    }
    return scan_df.withColumns(metadata_columns).withColumn("object_key", _object_key())


def _object_key() -> Column:
    """Derive a file's object key from ``address``.

    Special characters are URL-encoded twice: once in the partition folder name and again in the URI.
    """

    def url_decode_sql(path_sql: str) -> str:
        return f"coalesce(try_url_decode(replace({path_sql}, '+', '%2B')), {path_sql})"

    key_sql = "substring_index(address, '/', -5)"
    # Keep slashes within a name encoded, so that they are not treated as path separators.
    decoded_key_sql = url_decode_sql(
        url_decode_sql(f"replace({key_sql}, '%252F', '%25252F')")
    )
    return F.expr(f"if(contains(address, '%'), {decoded_key_sql}, {key_sql})")
