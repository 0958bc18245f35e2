"""Summaries for dashboards and audits over a long history, using fixed memory per group."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.functions.times import month_start
from tenderlens.operators.relational import null_safe_join, top_n_per_key
from tenderlens.sources.scratch import materialize


def amount_quantiles(awards: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate each agency's p50, p90 and p99 amounts, with a relative rank error of at most about 1 / ``accuracy``."""
    return (
        awards.groupBy("agency_name")
        .agg(
            F.count("*").alias("award_count"),
            F.percentile_approx("award_amount", [0.5, 0.9, 0.99], accuracy).alias(
                "quantiles"
            ),
            F.max("award_amount").alias("max_amount"),
        )
        .selectExpr(
            "agency_name",
            "award_count",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
            "max_amount",
        )
    )


def distinct_vendors(awards: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Estimate distinct vendors per agency and month, merging the monthly HLL sketches for a cumulative count."""
    cumulative = Window.partitionBy("agency_name").orderBy("award_month")
    # Hash the names first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("vendor_name"), log_buckets)
    return (
        awards.filter("vendor_name IS NOT NULL AND award_date IS NOT NULL")
        .groupBy("agency_name", month_start("award_date").alias("award_month"))
        .agg(F.count("*").alias("award_count"), sketch.alias("sketch"))
        .withColumns(
            {
                "month_vendors": F.hll_sketch_estimate("sketch"),
                "vendors_to_date": F.hll_sketch_estimate(
                    F.hll_union_agg("sketch").over(cumulative)
                ),
            }
        )
        .drop("sketch")
    )


def heavy_vendors(awards: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return vendors that account for at least ``min_share`` of the awards with a non-null vendor.

    Map-side aggregation makes exact counts as cheap as a sketch plus the second pass that a sketch
    would need to recover the vendor names.
    """
    vendor_awards = awards.filter("vendor_name IS NOT NULL")
    return (
        vendor_awards.groupBy("vendor_name")
        .agg(F.count("*").alias("estimated_awards"))
        .withColumn("total_awards", vendor_awards.select(F.count("*")).scalar())
        .filter(f"estimated_awards >= {min_share}BD * total_awards")
    )


def audit_sample(scored: DataFrame, per_stratum: int = 10, seed: int = 0) -> DataFrame:
    """Return a random sample stratified by agency and score, with sampling weights.

    Rows are selected by key hash, so the sample is deterministic regardless of row order or retries.
    """
    stratum_keys = ["agency_name", "anomaly_score"]
    population = materialize(
        scored.select("object_key", *stratum_keys, "contract_id", "award_amount")
    )
    hash_order = [F.xxhash64(F.lit(seed), "object_key"), F.col("object_key")]
    sample = top_n_per_key(
        population, stratum_keys, hash_order, per_stratum, "draw"
    ).drop("draw")
    stratum_sizes = population.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_size")
    )
    weight = F.expr(f"stratum_size / least(stratum_size, {per_stratum})")
    return null_safe_join(sample, stratum_sizes, stratum_keys).withColumn(
        "sample_weight", weight
    )
