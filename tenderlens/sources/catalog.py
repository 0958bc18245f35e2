"""Register folders as catalog tables. All tables are external, so catalog changes never modify data files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tenderlens.functions.json_text import sql_string_literal
from tenderlens.session import sql_settings
from tenderlens.sources import files
from tenderlens.sources.datasets import COMMIT_COLUMN, Dataset


def quoted(*parts: str) -> str:
    """Build a backtick-quoted, dot-separated SQL identifier from ``parts``."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the database at ``location`` if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {sql_string_literal(files.qualify_path(spark, location))}"
    )


def get_external_location(spark: SparkSession, table: str) -> str | None:
    """Return the table's location, or None if it does not exist. Raise ValueError if it is not an external table."""
    if not spark.catalog.tableExists(table):
        return None
    details = {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    }
    if details["Type"] != "EXTERNAL":
        raise ValueError(
            f"{table} exists and is not an external table, so it is left alone"
        )
    return files.qualify_path(spark, details["Location"])


def register_external_table(
    spark: SparkSession,
    table: str,
    location: str,
    file_format: str,
    data_fields: Sequence[StructField],
    partition_fields: Sequence[StructField],
    options: Mapping[str, str] | None = None,
) -> None:
    """Create or update a partitioned external table at ``location`` and sync its partitions with storage."""
    location = files.qualify_path(spark, location)
    fields = [*data_fields, *partition_fields]
    current_location = get_external_location(spark, table)
    if current_location and (
        current_location != location
        or _fields_to_ddl(spark.table(table).schema.fields) != _fields_to_ddl(fields)
    ):
        spark.sql(f"DROP TABLE {table}")
    options_sql = ", ".join(
        f"{name} {sql_string_literal(value)}"
        for name, value in {**(options or {}), "path": location}.items()
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({_fields_to_ddl(fields)}) USING {file_format} OPTIONS ({options_sql}) "
        f"PARTITIONED BY ({', '.join(quoted(field.name) for field in partition_fields)})"
    )
    # Skip statistics collection: it takes one task per partition, and no query uses the results.
    with sql_settings(spark, {"spark.sql.hive.gatherFastStats": "false"}):
        spark.sql(f"REPAIR TABLE {table} SYNC PARTITIONS")


def _fields_to_ddl(fields: Sequence[StructField]) -> str:
    def field_to_ddl(field: StructField) -> str:
        comment = (
            f" COMMENT {sql_string_literal(field.metadata['comment'])}"
            if "comment" in field.metadata
            else ""
        )
        return f"{quoted(field.name)} {field.dataType.simpleString()}{comment}"

    return ", ".join(map(field_to_ddl, fields))


def register_layer(layer: Dataset, database: str, name: str) -> str:
    """Register a partitioned dataset as the view ``database.name`` and return its quoted identifier.

    The view selects from an external table and hides the commit column. Call this again after each write.
    """
    spark = layer.spark
    schema = StructType(layer.schema.fields)
    table = quoted(database, f"{name}_files")
    view = quoted(database, name)
    data_fields = [field for field in schema if field.name != layer.partition_by]
    partition_fields = [
        StructField(COMMIT_COLUMN, StringType()),
        schema[layer.partition_by],
    ]
    register_external_table(
        spark, table, layer.root, "parquet", data_fields, partition_fields
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS SELECT {', '.join(schema.names)} FROM {table}"
    )
    return view


def list_registered_partitions(
    spark: SparkSession, table: str, partition_columns: Sequence[str]
) -> DataFrame:
    """Return the table's registered partitions, with one string column per partition column."""
    encoded_values = F.str_to_map(
        F.replace("partition", F.lit("+"), F.lit("%2B")), F.lit("/"), F.lit("=")
    )
    return spark.sql(f"SHOW PARTITIONS {table}").select(
        *(F.url_decode(encoded_values[name]).alias(name) for name in partition_columns)
    )
