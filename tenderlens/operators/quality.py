"""Data quality metrics for the raw layer: ingestion latency, late arrivals and field completeness."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.money import is_number, spend
from tenderlens.functions.times import read_date, read_timestamp
from tenderlens.operators.baselines import totals_by
from tenderlens.operators.ordering import with_running_sum
from tenderlens.operators.relational import ascending_nulls_last, null_safe_join
from tenderlens.schemas import AWARD_FIELDS, WAREHOUSE_MAX_LENGTHS


def compute_daily_latency(raw: DataFrame, on_time_micros: int = 2_000_000) -> DataFrame:
    """Compute ingestion-to-processing latency per landing day, with exact percentiles.

    Spark's exact percentile holds a whole day in memory, so a range-partitioned running count is used instead.
    """
    ingested_at = F.unix_micros(read_timestamp(F.col("ingestion_timestamp")))
    processed_at = F.unix_micros(read_timestamp(F.col("processing_timestamp")))
    latencies = raw.groupBy(
        "landed_on", (processed_at - ingested_at).alias("latency")
    ).agg(F.count("*").alias("records"))
    running_counts = with_running_sum(
        latencies, ["landed_on"], ascending_nulls_last("latency"), "records", "place"
    )
    measured_counts = running_counts.groupBy("landed_on").agg(
        F.expr("sum(if(latency IS NULL, 0, records)) AS measured")
    )
    return (
        null_safe_join(running_counts, measured_counts, ["landed_on"])
        .groupBy("landed_on")
        .agg(
            F.sum("records").alias("record_count"),
            F.max("measured").alias("measured_count"),
            F.expr(f"sum(if(latency < {on_time_micros}, records, 0)) AS on_time_count"),
            *(
                F.expr(
                    f"min(latency) FILTER (WHERE 100 * place >= {p} * measured) AS p{p}_micros"
                )
                for p in (50, 99)
            ),
            F.max("latency").alias("max_micros"),
        )
    )


def profile_late_arrivals(awards: DataFrame, look_back_days: int = 30) -> DataFrame:
    """Count awards by arrival lag for each landing day, along with the distinct award dates affected."""
    buckets = {
        "undated_count": "lag IS NULL",
        "future_count": "lag < 0",
        "recent_count": f"lag BETWEEN 0 AND {look_back_days}",
        "late_count": f"lag > {look_back_days}",
    }
    return (
        totals_by(
            awards, "landed_on", F.datediff("landed_on", "award_date").alias("lag")
        )
        .groupBy("landed_on")
        .agg(
            F.sum("award_count").alias("award_count"),
            *(
                F.expr(f"sum(if({condition}, award_count, 0)) AS {name}")
                for name, condition in buckets.items()
            ),
            spend(F.expr(buckets["late_count"]), "total").alias("late_spend"),
            F.max("lag").alias("max_lag_days"),
            F.count("lag").alias("dates_touched"),
        )
    )


def profile_fields(raw: DataFrame) -> DataFrame:
    """Count null, empty, distinct, unparseable and overlong values per field. Each distinct value is checked once."""
    field, value = F.col("field_name"), F.col("value")
    is_unparseable = (
        F.when(value == "", False)
        .when(field == "award_amount", ~is_number(value))
        .when(field == "award_date", F.isnull(read_date(value)))
        .when(field == "ingestion_timestamp", F.isnull(read_timestamp(value)))
    )
    max_length_cases = " ".join(
        f"WHEN '{name}' THEN {length}" for name, length in WAREHOUSE_MAX_LENGTHS.items()
    )
    value_counts = (
        raw.unpivot([], list(AWARD_FIELDS), "field_name", "value")
        .groupBy("field_name", "value")
        .count()
    )
    all_fields = raw.sparkSession.range(1).select(
        F.explode(F.lit(list(AWARD_FIELDS))).alias("field_name")
    )

    def count_records(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    return (
        value_counts.unionByName(all_fields, allowMissingColumns=True)
        .groupBy("field_name")
        .agg(
            count_records(value.isNull()).alias("null_count"),
            count_records(value == "").alias("empty_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
            count_records(value.isNotNull() & is_unparseable).alias("unreadable_count"),
            count_records(
                F.expr(f"length(value) > CASE field_name {max_length_cases} END")
            ).alias("too_long_count"),
        )
    )
