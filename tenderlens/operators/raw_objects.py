"""Crawler operations over the raw layer: rows of ``object_key``, ``modified_at`` and a JSON ``body``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.json_text import STRING_MARKER, mark_strings
from tenderlens.operators.relational import with_json_object
from tenderlens.schemas import RAW_FIELDS, build_string_schema

PARTITION_PATH_PATTERN = r"year=(\d{4})/month=(\d\d)/day=(\d\d)/shard=([^/]+)"

# A file holds many records, so this field identifies each record's source object or delivery.
ORIGIN_COLUMN = "_origin"
ORIGIN_TYPE = "struct<name string, shard string, sequence_number string, batch_id bigint, record_index int>"

# Entries of the ``fields`` map, deduplicated by key and keeping the last occurrence.
_DEDUPLICATED_ENTRIES_SQL = """
    if(size(array_distinct(map_keys(fields))) = size(fields),
        map_entries(fields),
        filter(reverse(map_entries(fields)),
            (entry, i) -> array_position(reverse(map_keys(fields)), entry.key) = i + 1))"""
# SQL conditions that infer a type from the JSON text in ``value``. Strings must already be marked.
_VALUE_TYPE_CONDITIONS = {
    "string": f"ascii(value) = {ord(STRING_MARKER)}",
    "struct": "value LIKE '{%'",
    "array": "value LIKE '[%'",
    "boolean": "value IN ('true', 'false')",
    "bigint": "value NOT LIKE '%.%' AND try_cast(value AS bigint) IS NOT NULL",
    "double": "value IS NOT NULL",
}


def parse_partition_paths(objects: DataFrame) -> DataFrame:
    """Drop objects outside the partition layout, then add ``partition_path`` and string partition columns."""
    return objects.filter(
        F.col("object_key").rlike(rf"^{PARTITION_PATH_PATTERN}/[^/]+\z")
    ).selectExpr(
        "*",
        "substring_index(object_key, '/', 4) AS partition_path",
        "substr(object_key, 6, 4) AS year",
        "substr(object_key, 17, 2) AS month",
        "substr(object_key, 24, 2) AS day",
        "substr(substring_index(object_key, '/', 4), 33) AS shard",
    )


def parse_records(objects: DataFrame) -> DataFrame:
    """Parse each body with the declared schema. Adds the twelve fields as strings, the origin and ``is_corrupt``."""
    schema = f"{build_string_schema(RAW_FIELDS)}, {ORIGIN_COLUMN} {ORIGIN_TYPE}"
    parsed = with_json_object(
        parse_partition_paths(objects),
        "record",
        F.col("body"),
        schema,
        exact=RAW_FIELDS,
    )
    record_fields = (f"record.{name}" for name in (*RAW_FIELDS, ORIGIN_COLUMN))
    return parsed.selectExpr("*", "record IS NULL AS is_corrupt", *record_fields).drop(
        "record"
    )


def infer_columns(objects: DataFrame, *group_keys: str) -> DataFrame:
    """Infer the type, counts and first and last seen times of each top-level field in the parseable bodies.

    ``group_keys`` names additional columns to group by, such as ``partition_path``.
    """
    parsed = with_json_object(
        parse_partition_paths(objects), "fields", mark_strings(F.col("body"))
    )
    type_cases = " ".join(
        f"WHEN {condition} THEN '{name}'"
        for name, condition in _VALUE_TYPE_CONDITIONS.items()
    )
    return (
        parsed.selectExpr(
            *group_keys, "modified_at", f"inline({_DEDUPLICATED_ENTRIES_SQL})"
        )
        .selectExpr("*", f"CASE {type_cases} END AS kind")
        .groupBy(*group_keys, "key")
        .agg(
            F.expr("substr(key, 2) AS column_name"),
            _common_type().alias("data_type"),
            F.count("*").alias("present_count"),
            F.expr("count_if(kind IS NULL) AS null_count"),
            F.min("modified_at").alias("first_seen"),
            F.max("modified_at").alias("last_seen"),
        )
        .drop("key")
    )


def combine_column_stats(partial_stats: DataFrame) -> DataFrame:
    """Combine partial results from :func:`infer_columns` into an overall type and count for each column."""
    typed_stats = partial_stats.selectExpr(
        "*", "if(null_count < present_count, data_type, NULL) AS kind"
    )
    return typed_stats.groupBy("column_name").agg(
        _common_type().alias("data_type"), F.sum("present_count").alias("present_count")
    )


def _common_type() -> Column:
    """Return an aggregate expression for the common type of the group's ``kind`` values."""
    single_type_cases = " ".join(
        f"WHEN bool_and(kind = '{name}') THEN '{name}'"
        for name in _VALUE_TYPE_CONDITIONS
    )
    return F.expr(
        f"CASE {single_type_cases} WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double' ELSE 'string' END"
    )


def merge_columns(inferred: DataFrame, registered: DataFrame) -> DataFrame:
    """Merge inferred columns into registered ones, updating types and marking missing columns as deprecated."""
    merged = merge_catalog_entries(
        inferred.selectExpr("column_name", "data_type AS found_type"),
        registered.selectExpr("column_name", "data_type AS old_type", "deprecated"),
        "column_name",
    )
    type_changed = (
        "change = 'unchanged' AND NOT deprecated AND NOT old_type <=> found_type"
    )
    return merged.selectExpr(
        "column_name",
        "old_type",
        "coalesce(found_type, old_type) AS new_type",
        "deprecated",
        f"if({type_changed}, 'type_changed', change) AS change",
    )


def merge_partitions(objects: DataFrame, registered: DataFrame) -> DataFrame:
    """Merge discovered partitions into registered ones, marking missing partitions as deprecated."""
    discovered = (
        parse_partition_paths(objects)
        .groupBy("partition_path")
        .agg(
            F.count("*").alias("file_count"),
            F.max("modified_at").alias("last_modified"),
        )
    )
    return merge_catalog_entries(
        discovered, registered.select("partition_path", "deprecated"), "partition_path"
    ).selectExpr(
        "partition_path",
        "coalesce(file_count, 0) AS file_count",
        "last_modified",
        "deprecated",
        "change",
    )


def merge_catalog_entries(
    discovered: DataFrame, registered: DataFrame, join_key: str
) -> DataFrame:
    """Full outer join discovered and registered entries, setting each one's ``deprecated`` flag and ``change``."""
    previous = registered.withColumn(
        "was_deprecated", F.expr("deprecated IS TRUE")
    ).drop("deprecated")
    change_sql = """CASE WHEN was_deprecated IS NULL THEN 'added' WHEN deprecated = was_deprecated THEN 'unchanged'
        WHEN deprecated THEN 'deprecated' ELSE 'restored' END"""
    return (
        discovered.withColumn("is_found", F.lit(True))
        .join(previous, join_key, "full")
        .withColumn("deprecated", F.isnull("is_found"))
        .withColumn("change", F.expr(change_sql))
    )
