"""Sync the catalog with the columns and partitions of the raw folder and the scored layers."""

import logging
from collections.abc import Mapping
from functools import partial, reduce
from operator import contains

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from tenderlens.functions.json_text import parse_object_sql
from tenderlens.operators.raw_objects import (
    PARTITION_PATH_PATTERN,
    combine_column_stats,
    infer_columns,
    merge_columns,
    merge_catalog_entries,
    merge_partitions,
)
from tenderlens.schemas import RAW_FIELDS, RAW_PARTITION_COLUMNS
from tenderlens.sources import catalog, raw_folder
from tenderlens.sources.datasets import Dataset

log = logging.getLogger(__name__)

COLUMN_ENTRY_SCHEMA = "column_name string, old_type string, new_type string, deprecated boolean, change string"
# A partition is considered unchanged if these values match the previous crawl.
PARTITION_STATE_SCHEMA = (
    "partition_path string, file_count bigint, last_modified timestamp_ntz"
)
PARTITION_ENTRY_SCHEMA = f"{PARTITION_STATE_SCHEMA}, deprecated boolean, change string"
COLUMN_STATS_SCHEMA = f"{PARTITION_STATE_SCHEMA}, column_name string, data_type string, present_count bigint, null_count bigint"
LAYER_PARTITION_SCHEMA = (
    "table_name string, award_date date, deprecated boolean, change string"
)

_PARTITION_STATE_COLUMNS = ["partition_path", "file_count", "last_modified"]
# The raw table column that holds the full record.
_RECORD_COLUMN = "_record"
_IS_VALID_PARTITION = r"concat_ws('/', year, month, day) RLIKE r'^\d{4}/\d\d/\d\d\z'"
# Objects and arrays are declared as string columns containing JSON.
_SCALAR_TYPES = ("bigint", "double", "boolean")


class Crawler:
    """Tracks every column and partition ever seen in the layers, storing its state under ``folder``.

    In addition to the award fields, the raw table has a column for each of the ``extra_columns`` most
    frequent fields. All fields remain available in ``_record``, and :meth:`fields_without_column`
    lists those without a dedicated column.
    """

    def __init__(self, spark: SparkSession, folder: str, extra_columns: int = 500):
        self.spark = spark
        self.folder = folder
        self.extra_columns = extra_columns
        self.columns = Dataset(spark, f"{folder}/columns", COLUMN_ENTRY_SCHEMA)
        self.partitions = Dataset(spark, f"{folder}/partitions", PARTITION_ENTRY_SCHEMA)
        self.findings = Dataset(spark, f"{folder}/findings", COLUMN_STATS_SCHEMA)
        self.layer_partitions = Dataset(
            spark, f"{folder}/layer_partitions", LAYER_PARTITION_SCHEMA
        )

    def sync_columns(
        self, inferred: DataFrame, initial: DataFrame | None = None
    ) -> DataFrame:
        """Merge the ``inferred`` columns into the stored columns, or into ``initial`` on the first crawl."""
        existing = self.columns.read().withColumnRenamed("new_type", "data_type")
        if initial is not None and not self.columns.is_written():
            existing = initial
        return self.columns.read_commit(
            self.columns.replace(merge_columns(inferred, existing))
        )

    def sync_partitions(
        self, objects: DataFrame, initial: DataFrame | None = None
    ) -> DataFrame:
        """Merge the partitions of ``objects`` into the stored partitions, or into ``initial`` on the first crawl."""
        existing = self.partitions.read()
        if initial is not None and not self.partitions.is_written():
            existing = initial
        return self.partitions.read_commit(
            self.partitions.replace(merge_partitions(objects, existing))
        )

    def crawl(self, folder: str, database: str, name: str = "raw_awards") -> str:
        """Register the raw ``folder`` as a view that excludes corrupt records, and return its qualified name."""
        self.sync_partitions(raw_folder.list_files(self.spark, folder, content=False))
        return self.register(folder, database, name)

    def register(self, folder: str, database: str, name: str = "raw_awards") -> str:
        """Infer the schema and register the table. This is the step of :meth:`crawl` after :meth:`sync_partitions`."""
        self._update_findings(folder)
        self.sync_columns(self._found_columns())
        fields = self._ranked_fields().limit(self.extra_columns + 10).collect()
        columns = [field for field in fields if field.fits][: self.extra_columns]
        if omitted := [field.column_name for field in fields if field not in columns]:
            log.warning(
                "Fields such as %s have no column of their own, and are only in %s",
                omitted,
                _RECORD_COLUMN,
            )

        catalog.create_database(self.spark, database, f"{self.folder}/database")
        _register_raw_tables(self.spark, folder, database, name, columns)
        return catalog.quoted(database, name)

    def crawl_layers(self, layers: Mapping[str, Dataset], database: str) -> DataFrame:
        """Sync the catalog with the scored ``layers``, keyed by table name, and return their partitions.

        A date partition removed from a layer returns no rows but stays listed as deprecated.
        """
        catalog.create_database(self.spark, database, f"{self.folder}/database")
        partition_dfs = []
        for name, layer in layers.items():
            catalog.register_layer(layer, database, name)
            dates = catalog.list_registered_partitions(
                self.spark, catalog.quoted(database, f"{name}_files"), ["award_date"]
            )
            partition_dfs.append(
                dates.select(
                    F.lit(name).alias("table_name"),
                    F.col("award_date").try_cast("date"),
                )
            )
        key = F.struct("table_name", "award_date").alias("key")
        current = reduce(DataFrame.union, partition_dfs).select(key).distinct()
        existing = self.layer_partitions.read()
        merged = merge_catalog_entries(
            current, existing.select(key, "deprecated"), "key"
        ).select("key.*", "deprecated", "change")
        return self.layer_partitions.read_commit(self.layer_partitions.replace(merged))

    def present_partitions(self) -> DataFrame:
        """Return the raw partitions present at the last crawl, with schema ``PARTITION_STATE_SCHEMA``."""
        return (
            self.partitions.read()
            .filter("NOT deprecated")
            .select(*_PARTITION_STATE_COLUMNS)
        )

    def fields_without_column(self) -> DataFrame:
        """Return the fields that the raw table exposes only through ``_record``, each with the ``reason``."""
        fields = self._ranked_fields()
        omitted = fields.join(
            fields.filter("fits").limit(self.extra_columns), "column_name", "anti"
        )
        return omitted.selectExpr(
            "column_name", "if(fits, 'too_many_fields', 'name_taken') AS reason"
        )

    def _found_columns(self) -> DataFrame:
        return combine_column_stats(
            self.findings.read().filter("column_name IS NOT NULL")
        )

    def _ranked_fields(self) -> DataFrame:
        """Rank non-award fields by descending frequency. SQL is case-insensitive, so only one case variant ``fits``."""
        order = [F.desc_nulls_last("present_count"), F.asc("column_name")]
        is_first = (
            F.row_number().over(
                Window.partitionBy(F.lower("column_name")).orderBy(*order)
            )
            == 1
        )
        is_reserved = F.lower("column_name").isin(
            "", _RECORD_COLUMN, "_corrupt_record", *RAW_PARTITION_COLUMNS, *RAW_FIELDS
        )
        return (
            self.columns.read()
            .filter(~F.col("column_name").isin(*RAW_FIELDS))
            .join(self._found_columns(), "column_name", "left")
            .withColumn(
                "fits",
                is_first & ~is_reserved & ~F.col("column_name").rlike(r"^__|\$\{"),
            )
            .orderBy(F.desc("fits"), *order)
        )

    def _update_findings(self, folder: str) -> None:
        """Update the per-partition column statistics. Only dates with new or changed files are parsed."""
        existing = self.findings.read()
        partitions = self.present_partitions()
        changed = partitions.join(existing, _PARTITION_STATE_COLUMNS, "anti")
        date_filter = (
            partial(contains, get_partition_dates(changed))
            if self.findings.is_written()
            else None
        )
        inferred = infer_columns(
            raw_folder.read_objects(self.spark, folder, date_filter, empty_files=False),
            "partition_path",
        )
        new_stats = changed.join(inferred, "partition_path", "left").select(
            *existing.columns
        )
        self.findings.replace(
            existing.join(partitions, _PARTITION_STATE_COLUMNS, "semi").unionByName(
                new_stats
            )
        )


def get_partition_dates(partitions: DataFrame) -> set[str]:
    """Return the landing dates of raw partitions as strings extracted from their paths."""
    days = partitions.select(
        F.regexp_replace("partition_path", PARTITION_PATH_PATTERN, "$1-$2-$3")
    ).distinct()
    return {day for (day,) in days.collect()}


def count_records_per_partition(spark: SparkSession, table: str) -> DataFrame:
    """Count the queryable records in every registered partition of a raw table."""
    counts = spark.table(table).groupBy(*RAW_PARTITION_COLUMNS).count()
    return (
        catalog.list_registered_partitions(
            spark, f"{table[:-1]}_files`", RAW_PARTITION_COLUMNS
        )
        .filter(_IS_VALID_PARTITION)
        .join(counts, list(RAW_PARTITION_COLUMNS), "left")
        .selectExpr(*RAW_PARTITION_COLUMNS, "coalesce(count, 0) AS record_count")
    )


def _register_raw_tables(
    spark: SparkSession, folder: str, database: str, name: str, extra_fields: list
) -> None:
    """Register whole-file and line-delimited text tables, plus a view that parses them the same way as the jobs.

    Spark's JSON tables would accept an array, or an object with trailing garbage, as valid records.
    """
    view, files_table, lines_table = (
        catalog.quoted(database, name + suffix) for suffix in ("", "_files", "_lines")
    )
    value, *partitions = (
        StructField(column, StringType())
        for column in ("value", *RAW_PARTITION_COLUMNS)
    )
    catalog.register_external_table(
        spark, files_table, folder, "text", [value], partitions, {"wholetext": "true"}
    )
    catalog.register_external_table(
        spark, lines_table, folder, "text", [value], partitions
    )
    # Earlier versions registered an external JSON table under this name. Dropping it does not delete any files.
    if (
        spark.catalog.tableExists(view)
        and spark.catalog.getTable(view).tableType == "EXTERNAL"
    ):
        spark.sql(f"DROP TABLE {view}")

    types = dict.fromkeys(map(catalog.quoted, RAW_FIELDS), "string")
    types |= {
        catalog.quoted(f.column_name): (
            f.new_type if f.new_type in _SCALAR_TYPES else "string"
        )
        for f in extra_fields
    }
    comments = {
        catalog.quoted(f.column_name): " COMMENT 'deprecated'"
        for f in extra_fields
        if f.deprecated
    }
    parse_sql = parse_object_sql(
        "body", ", ".join(f"{column} string" for column in types), exact=RAW_FIELDS
    )
    column_defs = ", ".join(column + comments.get(column, "") for column in types)
    casts_sql = ", ".join(
        f"try_cast(record.{column} AS {dtype}) AS {column}"
        for column, dtype in types.items()
    )
    partition_cols = ", ".join(RAW_PARTITION_COLUMNS)
    spark.sql(
        f"""CREATE OR REPLACE VIEW {view} ({column_defs}, {_RECORD_COLUMN}, {partition_cols}) AS
        SELECT {casts_sql}, body AS {_RECORD_COLUMN}, {partition_cols}
        FROM (
            SELECT {partition_cols}, {raw_folder.FILE_BODIES_SQL} FROM {files_table} WHERE NOT {raw_folder.IS_LINE_DELIMITED}
            UNION ALL
            SELECT {partition_cols}, value, NULL FROM {lines_table} WHERE {raw_folder.IS_LINE_DELIMITED}
        ) LATERAL VIEW explode(array({parse_sql})) AS record
        WHERE record IS NOT NULL AND {_IS_VALID_PARTITION}"""
    )
