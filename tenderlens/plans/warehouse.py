"""The warehouse: a typed table of scored awards with exact decimal amounts, and two views over it."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.functions.money import MONEY, MONEY_TOTAL, rounded_quotient
from tenderlens.rules import DEFAULT_RULES, Rules
from tenderlens.schemas import SCORED_AWARD_SCHEMA, WAREHOUSE_MAX_LENGTHS
from tenderlens.sources import catalog, files
from tenderlens.sources.datasets import Dataset

log = logging.getLogger(__name__)

COLUMN_TYPES = {
    field.name: field.dataType.simpleString() for field in SCORED_AWARD_SCHEMA
} | {
    "award_amount": MONEY,
    "agency_90day_avg": MONEY,
    "vendor_agency_count": "int",
}

VIEWS = {
    "anomaly_summary": """
        SELECT agency_name, total_contracts, flagged_contracts, total_spend, flagged_spend,
            ((20000 * flagged_contracts + total_contracts) div (2 * total_contracts)) / 100 AS anomaly_rate_pct,
            double(total_spend) / total_contracts AS avg_award_amount,
            max_award_amount
        FROM (
            SELECT agency_name,
                count(*) AS total_contracts,
                count_if(is_flagged) AS flagged_contracts,
                cast(sum(award_amount) AS {total}) AS total_spend,
                cast(coalesce(sum(award_amount) FILTER (WHERE is_flagged), 0) AS {total}) AS flagged_spend,
                max(award_amount) AS max_award_amount
            FROM (SELECT *, anomaly_score >= {rules.flag_score} AS is_flagged FROM {table})
            GROUP BY ALL
        )
        ORDER BY flagged_spend DESC, agency_name NULLS LAST
    """,
    "vendor_concentration": """
        SELECT vendor_name,
            count(agency_name) AS agency_count,
            sum(awards) AS total_contracts,
            cast(sum(spend) AS {total}) AS total_awards,
            double(sum(spend)) / sum(awards) AS avg_award,
            max(worst_score) AS max_anomaly_score
        FROM (
            SELECT vendor_name, agency_name,
                count(*) AS awards, sum(award_amount) AS spend, max(anomaly_score) AS worst_score
            FROM {table}
            WHERE anomaly_score > 0
            GROUP BY ALL
        )
        GROUP BY vendor_name
        HAVING agency_count >= {rules.min_agencies}
        ORDER BY total_awards DESC, vendor_name NULLS LAST
    """,
}


def to_warehouse_rows(scored: DataFrame) -> DataFrame:
    """Cast scored awards to the warehouse schema. ``too_long`` names the first column over its length limit, if any."""
    length_checks = " ".join(
        f"WHEN length({name}) > {limit} THEN '{name}'"
        for name, limit in WAREHOUSE_MAX_LENGTHS.items()
    )
    with_exact_amounts = scored.withColumns(
        {
            "award_amount": F.col("exact_amount"),
            "agency_90day_avg": rounded_quotient("window_total", "window_count"),
        }
    )
    cast_exprs = (
        f"cast({name} AS {data_type}) AS {name}"
        for name, data_type in COLUMN_TYPES.items()
    )
    return with_exact_amounts.selectExpr(
        "object_key", *cast_exprs, f"CASE {length_checks} END AS too_long"
    )


class Warehouse:
    """Manage the ``contract_awards`` table and its views in ``database``, with data files under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, database: str):
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)
        self.database = database
        self.table = catalog.quoted(database, "contract_awards")
        columns_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in COLUMN_TYPES.items()
        )
        self.loads = Dataset(
            spark,
            f"{folder}/loads",
            f"{columns_ddl}, too_long string, route string",
            partition_by="route",
        )

    def create(self) -> None:
        """Create the database and table if they don't exist. The table points to the latest load, or is empty."""
        catalog.create_database(self.spark, self.database, f"{self.folder}/database")
        if catalog.get_external_location(self.spark, self.table):
            return
        column_types = COLUMN_TYPES | {
            name: f"varchar({limit})" for name, limit in WAREHOUSE_MAX_LENGTHS.items()
        }
        columns_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in column_types.items()
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} ({columns_ddl}) USING parquet LOCATION {self._location()}"
        )

    def load(self, processed: DataFrame, run_id: str | None = None) -> None:
        """Overwrite the table with the processed awards and quarantine rows over the length limits, in one write.

        Files are sorted by agency and date, so a filter on either skips most of them. Rows are range
        partitioned rather than bucketed by agency, which would put the largest agency into a single task.
        The table switches to the new files only when they are complete.
        """
        self.create()
        rows = to_warehouse_rows(processed).selectExpr(
            "*", "if(too_long IS NULL, 'loaded', 'refused') AS route"
        )
        range_columns = ("route", "agency_name", "award_date", "object_key")
        sorted_rows = rows.repartitionByRange(*range_columns).sortWithinPartitions(
            *range_columns[:-1]
        )
        self.loads.replace(sorted_rows, run_id, switch=self._show_last_load)
        log.info("Loaded %s", self.table)

    def refused(self) -> DataFrame:
        """Return the rows quarantined by the latest load. ``too_long`` names the column over its length limit."""
        return self.loads.read().filter("route = 'refused'").drop("route")

    def create_views(self, rules: Rules = DEFAULT_RULES) -> None:
        """Create or replace both views."""
        for name, query in VIEWS.items():
            definition = query.format(table=self.table, rules=rules, total=MONEY_TOTAL)
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {catalog.quoted(self.database, name)} AS {definition}"
            )

    def totals(self) -> dict[str, int]:
        """Return the latest load's accepted and rejected row counts, keyed by metric name."""
        return {
            "rows_loaded": self.read().count(),
            "rows_refused": self.refused().count(),
        }

    def column_usage(self) -> DataFrame:
        """Return the length limit, non-null count and maximum length of each string column."""
        limits = F.create_map(
            *(F.lit(part) for entry in WAREHOUSE_MAX_LENGTHS.items() for part in entry)
        )
        return (
            self.read()
            .select(*(F.length(name).alias(name) for name in WAREHOUSE_MAX_LENGTHS))
            .unpivot([], None, "column_name", "length")
            .groupBy("column_name")
            .agg(
                F.count("length").alias("filled_count"),
                F.max("length").alias("max_length"),
            )
            .withColumn("length_limit", limits[F.col("column_name")])
        )

    def read(self, name: str = "contract_awards") -> DataFrame:
        """Read the table or one of its views."""
        return self.spark.table(catalog.quoted(self.database, name))

    def _show_last_load(self) -> None:
        self.spark.sql(f"ALTER TABLE {self.table} SET LOCATION {self._location()}")
        self.spark.catalog.refreshTable(self.table)

    def _location(self) -> str:
        """Return the latest load's folder as a SQL literal, creating it if the load was empty or none exists."""
        commits = self.loads.live_commits()
        folder = (
            f"{self.loads.folder(commits[0])}/route=loaded"
            if commits
            else f"{self.folder}/empty"
        )
        files.make_folder(self.spark, folder)
        return catalog.sql_string_literal(folder)
