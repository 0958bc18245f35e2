"""Contract deduplication, version history and coverage checks.

A contract is keyed by id and agency. The feed often resends contracts, so each can have many records.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.functions.money import multiple_of_mean
from tenderlens.operators.feed import CONTRACT_TYPE_CODES
from tenderlens.operators.ordering import (
    SLICE_COLUMN,
    assign_range_slices,
    split_off_large_groups,
)
from tenderlens.operators.relational import ascending_nulls_last, null_safe_join
from tenderlens.rules import DEFAULT_RULES, Rules
from tenderlens.sources.scratch import materialize

CONTRACT_KEY = ("contract_id", "agency_name")

# A struct of these columns sorts records from oldest to newest, with null timestamps first.
_INGESTION_ORDER = ("ingestion_timestamp", "object_key")
_RECORD_COLUMNS = (
    *_INGESTION_ORDER,
    "vendor_name",
    "exact_amount",
    "award_date",
    "contract_type",
    "naics_code",
)


def current_contracts(awards: DataFrame) -> DataFrame:
    """Return the latest record and ``times_seen`` for each contract, excluding awards with an empty id."""
    return merge_contracts(
        awards.filter("contract_id != ''").withColumn("times_seen", F.lit(1))
    )


def merge_contracts(states: DataFrame) -> DataFrame:
    """Merge :func:`current_contracts` results from disjoint loads. The result is independent of load order."""
    return (
        states.groupBy(*CONTRACT_KEY)
        .agg(
            F.max(F.struct(*_RECORD_COLUMNS)).alias("newest"),
            F.sum("times_seen").alias("times_seen"),
        )
        .selectExpr(
            *CONTRACT_KEY,
            "newest.*",
            "double(newest.exact_amount) AS award_amount",
            "times_seen",
        )
    )


def amount_history(
    awards: DataFrame, rules: Rules = DEFAULT_RULES, crowd: int = 50_000
) -> DataFrame:
    """Return one row per contract version, defined as a run of consecutive records with the same amount.

    Contracts with at most ``crowd`` records need a single shuffle. Larger ones are range-partitioned
    into slices to avoid skew; their runs are found per slice and then merged across slice boundaries.
    """
    timestamped = awards.filter("contract_id != '' AND ingestion_timestamp IS NOT NULL")
    records = timestamped.select(*CONTRACT_KEY, *_INGESTION_ORDER, "exact_amount")
    small_groups, large_groups = split_off_large_groups(records, CONTRACT_KEY, crowd)
    versions = _build_versions(_find_amount_runs(small_groups, CONTRACT_KEY))
    if large_groups is not None:
        sliced = assign_range_slices(
            large_groups, CONTRACT_KEY, ascending_nulls_last(*_INGESTION_ORDER)
        )
        sliced_runs = materialize(
            _find_amount_runs(sliced, [*CONTRACT_KEY, SLICE_COLUMN])
        )
        versions = versions.union(
            _build_versions(_carry_totals_across_slices(sliced_runs))
        )
    inflation_limit = multiple_of_mean("first_amount", "1", rules.inflation_factor)
    return versions.withColumn("inflation_limit", inflation_limit).selectExpr(
        *CONTRACT_KEY,
        "version_no",
        "double(amount) AS award_amount",
        "sightings",
        "valid_from",
        "valid_to",
        "double(amount) / double(first_amount) AS growth_ratio",
        "amount > inflation_limit AS is_inflated",
    )


def _find_amount_runs(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find runs of equal amounts per group, with the cumulative ``changes`` count and the group's ``first_amount``."""
    window = Window.partitionBy(*keys).orderBy(*_INGESTION_ORDER)
    cumulative = window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        records.withColumn(
            "changed", F.col("exact_amount") != F.lag("exact_amount").over(window)
        )
        .withColumns(
            {
                "changes": F.count_if("changed").over(cumulative),
                "first_amount": F.first("exact_amount").over(cumulative),
            }
        )
        .groupBy(*keys, "changes", "first_amount", "exact_amount")
        .agg(
            F.count("*").alias("sightings"),
            F.min("ingestion_timestamp").alias("started"),
        )
    )


def _carry_totals_across_slices(runs: DataFrame) -> DataFrame:
    """Convert ``changes`` and ``first_amount`` from per-slice to per-contract values."""
    slice_window = Window.partitionBy(*CONTRACT_KEY).orderBy(SLICE_COLUMN)
    changed_at_boundary = (
        F.col("first_amount") != F.lag("last_amount").over(slice_window)
    ).cast("int")
    offsets = (
        runs.groupBy(*CONTRACT_KEY, SLICE_COLUMN, "first_amount")
        .agg(
            F.max("changes").alias("changes"),
            F.max_by("exact_amount", "changes").alias("last_amount"),
        )
        .withColumn("step", F.lag("changes").over(slice_window) + changed_at_boundary)
        .select(
            *CONTRACT_KEY,
            SLICE_COLUMN,
            F.sum("step").over(slice_window).alias("earlier_changes"),
            F.first("first_amount").over(slice_window).alias("carried_amount"),
        )
        .filter("earlier_changes IS NOT NULL")
    )
    # At most one contract spans each slice boundary, so the broadcast has fewer rows than there are slices.
    return null_safe_join(
        runs, F.broadcast(offsets), [*CONTRACT_KEY, SLICE_COLUMN]
    ).withColumns(
        {
            "changes": F.expr("coalesce(earlier_changes, 0) + changes"),
            "first_amount": F.coalesce("carried_amount", "first_amount"),
        }
    )


def _build_versions(runs: DataFrame) -> DataFrame:
    """Aggregate runs into versions, using each version's start time as the previous version's ``valid_to``."""
    return (
        runs.selectExpr(
            "*", "explode(if(changes = 0, array(true), array(true, false))) AS own"
        )
        .groupBy(
            *CONTRACT_KEY,
            F.expr("int(if(own, changes + 1, changes)) AS version_no"),
            "first_amount",
        )
        .agg(
            F.expr("max(exact_amount) FILTER (WHERE own) AS amount"),
            F.expr("sum(sightings) FILTER (WHERE own) AS sightings"),
            F.expr("min(started) FILTER (WHERE own) AS valid_from"),
            F.expr("min(started) FILTER (WHERE NOT own) AS valid_to"),
        )
    )


def coverage_gaps(listings: DataFrame, awards: DataFrame) -> DataFrame:
    """Find contract awards in the source's bulk export that never landed, or landed only with different amounts."""
    join_keys = ["award_id", "awarding_agency"]
    expected = (
        listings.filter(F.col("award_type_code").isin(*CONTRACT_TYPE_CODES))
        .filter("award_id != '' AND award_amount > 0")
        .selectExpr(*join_keys, "award_amount", "0 AS landed")
    )
    landed = awards.selectExpr(
        "contract_id AS award_id",
        "agency_name AS awarding_agency",
        "exact_amount AS award_amount",
        "1 AS landed",
    )
    coverage = (
        expected.unionByName(landed)
        .groupBy(*join_keys, "award_amount")
        .agg(F.max("landed").alias("landed"))
    )
    landed_counts = landed.groupBy(*join_keys).agg(F.count("*").alias("landed_rows"))
    return null_safe_join(
        coverage.filter("landed = 0"), landed_counts, join_keys
    ).selectExpr(
        *join_keys,
        "award_amount",
        "if(landed_rows IS NULL, 'missing', 'amount_differs') AS gap",
        "coalesce(landed_rows, 0) AS landed_rows",
    )
