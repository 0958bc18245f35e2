"""Incrementally update the processed and curated layers with new records, without rereading the raw layer."""

import logging
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.times import week_start
from tenderlens.operators import baselines, scoring
from tenderlens.operators.cleaning import clean_awards
from tenderlens.operators.relational import date_filter, null_safe_join
from tenderlens.operators.skew import (
    MOST_BROADCAST_BYTES,
    join_skewed_totals,
    measure_size_bytes,
)
from tenderlens.plans.scoring_job import rebalance_by_award_date, open_layer
from tenderlens.rules import DEFAULT_RULES, Rules
from tenderlens.schemas import FLAG_COLUMNS, LAYER_SCHEMA
from tenderlens.session import get_setting_bytes, sql_settings
from tenderlens.sources.datasets import Dataset
from tenderlens.sources.scratch import materialize

log = logging.getLogger(__name__)

FLAG_CHANGE_SCHEMA = "object_key string, contract_id string, award_date date, old_score int, new_score int, curated_change string"

_MOST_BROADCAST_BYTES = MOST_BROADCAST_BYTES
# Each task sorts the rows it rewrites, which take several times their Parquet size in memory. Larger splits would spill.
_MAX_FILE_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 16 << 20,
    "spark.sql.files.openCostInBytes": 256 << 10,
}
_FLAG_COLUMNS_SQL = ", ".join(FLAG_COLUMNS)
_BASELINE_COLUMNS = (
    "window_count",
    "window_total",
    "agency_90day_avg",
    "vendor_agency_count",
)
_RULE_INPUT_COLUMNS = ("agency_name", "vendor_name", "award_date", "exact_amount")
_FOLDER_HASH_SQL = "xxhash64(0, substring_index(object_key, '/', 4))"


class RescoredAwards(NamedTuple):
    """All awards with their new and previous scores, flags and baselines. Both parts are clustered by date."""

    in_place: DataFrame
    shuffled: DataFrame


def rescore(
    arrivals: DataFrame,
    processed_folder: str,
    curated_folder: str,
    changes_folder: str,
    run_id: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Merge raw ``arrivals`` into layers written with the same rules, matching the result of a full rescore.

    Only date partitions with changed rows are rewritten. Records already in the layers are ignored.
    Returns the awards that are new or whose flags changed, and logs them under ``changes_folder``.
    A restart with the same ``run_id`` completes the remaining work and returns the same result.
    """
    if rules.semantics != "documented":
        raise ValueError(
            "Literal semantics repeat awards, so their layers can only be rebuilt in full"
        )
    spark = arrivals.sparkSession
    processed = open_layer(spark, processed_folder)
    curated = open_layer(spark, curated_folder)
    change_log = Dataset(spark, changes_folder, FLAG_CHANGE_SCHEMA)
    if not (change_log.find(run_id) and processed.find(run_id)):
        rescored = rescore_awards(processed.read(), clean_awards(arrivals), rules)
        changed = materialize(find_changed_awards(rescored))
        change_log.append(find_flag_changes(changed, rules), run_id)
        was_or_is_flagged = F.expr(
            f"bool_or(greatest(old_score, anomaly_score) >= {rules.flag_score})"
        )
        # Safe to collect: at most one row per calendar day.
        changed_dates = dict(
            changed.groupBy("award_date").agg(was_or_is_flagged).collect()
        )
        curated_dates = [
            day for day, affects_curated in changed_dates.items() if affects_curated
        ]
        flagged = _merge_awards_for_dates(rescored, curated_dates).filter(
            scoring.is_flagged(rules)
        )
        split_settings = {
            name: str(min(max_bytes, get_setting_bytes(spark, name)))
            for name, max_bytes in _MAX_FILE_SPLIT_SETTINGS.items()
        }
        with sql_settings(spark, split_settings):
            curated.replace_dates(flagged, curated_dates, run_id)
            # Write this layer last, since a restart recomputes the changes from it.
            processed.replace_dates(
                _merge_awards_for_dates(rescored, list(changed_dates)),
                list(changed_dates),
                run_id,
            )
        log.info(
            "Rewrote %d processed and %d curated dates",
            len(changed_dates),
            len(curated_dates),
        )
    processed.tidy()
    return change_log.read_commit(change_log.find(run_id))


def find_affected_awards(
    stored: DataFrame, arrivals: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return stored awards that match an incoming award on vendor, or on agency in the same or an adjacent date bucket.

    The join keys are hashed and broadcast, so other awards are scanned but not shuffled. A load with too many keys
    to broadcast (millions of vendors) touches most of the layer anyway, so all awards are treated as affected.
    """
    date_bucket = f"floor(unix_date(award_date) / {rules.window_days + 1})"

    def build_hash_exprs(*bucket_offsets: int) -> list[str]:
        agency_hashes = (
            f"xxhash64(2, agency_name, {date_bucket} + {offset})"
            for offset in bucket_offsets
        )
        return ["xxhash64(1, vendor_name)", *agency_hashes]

    lookup_hashes = arrivals.selectExpr(
        f"explode(array({', '.join(build_hash_exprs(-1, 0, 1))}))"
    )
    return _split_by_key_hashes(
        stored, [F.expr(hash_expr) for hash_expr in build_hash_exprs(0)], lookup_hashes
    )[0]


def _split_by_key_hashes(
    rows: DataFrame,
    key_hashes: Sequence[Column],
    lookup_hashes: DataFrame,
    or_if: Column | bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those with a key hash in ``lookup_hashes`` or that satisfy ``or_if``, and the rest.

    If there are too many hashes to broadcast, all rows are treated as matches.
    """
    lookup_hashes = materialize(lookup_hashes.toDF("tie").distinct())
    if 8 * lookup_hashes.count() > _MOST_BROADCAST_BYTES:
        return rows, rows.limit(0)
    joined = rows
    match_columns = [f"tie_{index}" for index in range(len(key_hashes))]
    for name, key_hash in zip(match_columns, key_hashes):
        joined = joined.join(
            F.broadcast(lookup_hashes.toDF(name)), key_hash == F.col(name), "left"
        )
    is_match = F.coalesce(*match_columns).isNotNull() | or_if
    return joined.filter(is_match).drop(*match_columns), joined.filter(~is_match).drop(
        *match_columns
    )


def rescore_awards(
    stored: DataFrame, arrivals: DataFrame, rules: Rules = DEFAULT_RULES
) -> RescoredAwards:
    """Incrementally score the stored and new awards, matching the result of a full rescore.

    Baselines are recomputed from just the required columns, and only for vendors and weeks with new awards
    and dates whose window contains one. Everything else keeps its stored values. A full award row is shuffled
    only if its vendor has a new award in the same week, or if the inflation limit crosses its amount.
    """
    new_awards = _find_new_awards(stored, arrivals)
    affected = find_affected_awards(stored, new_awards, rules).selectExpr(
        *_RULE_INPUT_COLUMNS, "flag_modification_inflation AS old_flag"
    )
    totals = materialize(
        _aggregate_totals(
            affected.unionByName(
                new_awards.select(*_RULE_INPUT_COLUMNS), allowMissingColumns=True
            )
        )
    )
    daily_baselines = materialize(
        _recompute_daily_baselines(totals.filter("NOT is_vendor"), rules)
    )
    vendor_thresholds = _recompute_vendor_thresholds(totals.filter("is_vendor"), rules)

    matched, unmatched = _split_by_vendor_rules(
        stored, new_awards, vendor_thresholds, rules
    )
    matched = materialize(matched).unionByName(new_awards, allowMissingColumns=True)
    weekly_baselines = _recompute_weekly_baselines(
        matched, new_awards, vendor_thresholds
    )
    date_counts = matched.groupBy("award_date").count()
    joined = scoring.join_baselines_by_date(
        _with_previous_values(matched), weekly_baselines, daily_baselines, date_counts
    )
    return RescoredAwards(
        _apply_revised_baselines(
            _join_daily_baselines(_with_previous_values(unmatched), daily_baselines),
            rules,
        ),
        materialize(_apply_revised_baselines(joined, rules)),
    )


def _find_new_awards(stored: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return incoming awards that are not stored yet. Only keys from the same raw folders are compared."""
    arrivals = materialize(
        arrivals.select(
            *(name for name in LAYER_SCHEMA.names if name in arrivals.columns)
        )
    )
    existing_keys, _ = _split_by_key_hashes(
        stored.select("object_key"),
        [F.expr(_FOLDER_HASH_SQL)],
        arrivals.selectExpr(_FOLDER_HASH_SQL),
    )
    existing_keys = materialize(existing_keys)
    return (
        arrivals
        if existing_keys.isEmpty()
        else materialize(arrivals.join(existing_keys, "object_key", "anti"))
    )


def _split_by_vendor_rules(
    stored: DataFrame, new_awards: DataFrame, vendor_thresholds: DataFrame, rules: Rules
) -> tuple[DataFrame, DataFrame]:
    """Split stored awards by whether they share a vendor and week with a new award or their inflation flag changes."""
    limits = vendor_thresholds.filter("flips_a_flag").select(
        "vendor_name", "inflation_limit"
    )
    if measure_size_bytes(limits) > _MOST_BROADCAST_BYTES:
        return stored, stored.limit(0)
    flag_name = "flag_modification_inflation"
    vendor_week_hash = F.xxhash64("vendor_name", week_start("award_date"))
    flag_changed = F.coalesce(
        scoring.build_flag_columns(rules)[flag_name] != F.col(flag_name), F.lit(False)
    )
    joined = null_safe_join(stored, F.broadcast(limits), ["vendor_name"])
    matched, unmatched = _split_by_key_hashes(
        joined,
        [vendor_week_hash],
        new_awards.select(vendor_week_hash),
        or_if=flag_changed,
    )
    return matched.drop("inflation_limit"), unmatched.drop("inflation_limit")


def find_changed_awards(rescored: RescoredAwards) -> DataFrame:
    """Return new awards and stored awards whose baselines or flags changed, with their previous score and flags.

    Rows with unchanged flags only identify the dates to rewrite, so their key and id are set to null.
    """
    flags_unchanged = f"struct({_FLAG_COLUMNS_SQL}) <=> old_flags"
    id_exprs = (
        f"if({flags_unchanged}, NULL, {name}) AS {name}"
        for name in ("object_key", "contract_id")
    )
    return (
        rescored.in_place.unionByName(rescored.shuffled)
        .filter(
            f"NOT ({flags_unchanged} AND struct({', '.join(_BASELINE_COLUMNS)}) <=> old_baselines)"
        )
        .selectExpr(
            *id_exprs,
            "award_date",
            "anomaly_score",
            *FLAG_COLUMNS,
            "old_score",
            "old_flags",
        )
    )


def _with_previous_values(awards: DataFrame) -> DataFrame:
    """Move the current score, flags and baselines into ``old_*`` columns."""
    previous_values = {
        "old_flags": F.struct(*FLAG_COLUMNS),
        "old_baselines": F.struct(*_BASELINE_COLUMNS),
    }
    return (
        awards.withColumns(previous_values)
        .withColumnRenamed("anomaly_score", "old_score")
        .drop(*FLAG_COLUMNS, *_BASELINE_COLUMNS)
    )


def _apply_revised_baselines(awards: DataFrame, rules: Rules) -> DataFrame:
    """Score awards against their revised baselines, falling back to the previous values where there are none."""
    awards = awards.withColumns(
        {name: F.coalesce(name, f"old_baselines.{name}") for name in _BASELINE_COLUMNS}
    )
    flags = {
        name: F.coalesce(flag, f"old_flags.{name}")
        for name, flag in scoring.build_flag_columns(rules).items()
    }
    scored = scoring.with_score(awards.withColumns(flags))
    return scored.select(*LAYER_SCHEMA.names, "old_score", "old_flags", "old_baselines")


def _join_daily_baselines(awards: DataFrame, days: DataFrame) -> DataFrame:
    """Join revised daily baselines to awards with unchanged vendor rule results, keeping rows clustered by date."""
    join_keys = ["agency_name", "award_date"]
    awards = awards.withColumns(
        {"vendor_agency_count": F.lit(None), "inflation_limit": F.lit(None)}
    )
    if measure_size_bytes(days) <= _MOST_BROADCAST_BYTES:
        return null_safe_join(awards, F.broadcast(days), join_keys)
    return rebalance_by_award_date(
        materialize(join_skewed_totals(awards, days, join_keys, size="day_count"))
    )


def _aggregate_totals(awards: DataFrame) -> DataFrame:
    """Aggregate per vendor, and per agency and date, in a single pass. Awards with a null ``old_flag`` are new."""
    vendor_keys = ["vendor_name"]
    daily_keys = ["agency_name", "award_date"]
    return awards.groupingSets(
        [vendor_keys, daily_keys], *vendor_keys, *daily_keys
    ).agg(
        F.expr("grouping(vendor_name) = 0 AS is_vendor"),
        F.expr("count(*) AS award_count"),
        F.expr("sum(exact_amount) AS total"),
        F.expr("count_if(old_flag IS NULL) AS new"),
        F.expr("max(if(old_flag = 0, exact_amount, NULL)) AS greatest_usual"),
        F.expr("min(if(old_flag = 1, exact_amount, NULL)) AS least_inflated"),
    )


def _recompute_vendor_thresholds(totals: DataFrame, rules: Rules) -> DataFrame:
    """Return the inflation limit of each vendor with a new award, and whether it changes a stored award's flag."""
    vendor_totals = totals.filter("new > 0").withColumnsRenamed(
        {"award_count": "vendor_count", "total": "vendor_total"}
    )
    flag_changed_sql = "greatest_usual > inflation_limit OR least_inflated <= inflation_limit AS flips_a_flag"
    limits = vendor_totals.withColumn(
        "inflation_limit", scoring.inflation_limit(rules.inflation_factor)
    )
    return limits.selectExpr("vendor_name", "inflation_limit", flag_changed_sql)


def _recompute_weekly_baselines(
    awards: DataFrame, new_awards: DataFrame, vendor_thresholds: DataFrame
) -> DataFrame:
    """Return weekly vendor baselines for ``awards``. Only weeks with a new award have all their rows and are recounted."""
    join_keys = ["vendor_name", "week_start"]
    updated_weeks = new_awards.select(
        "vendor_name", week_start("award_date").alias("week_start")
    ).distinct()
    weekly_baselines = null_safe_join(
        baselines.vendor_weeks(awards),
        updated_weeks.withColumn("is_whole", F.lit(True)),
        join_keys,
    ).selectExpr(
        *join_keys,
        "weekdays",
        "award_count AS week_count",
        "if(is_whole, vendor_agency_count, NULL) AS vendor_agency_count",
    )
    return null_safe_join(
        weekly_baselines, vendor_thresholds.drop("flips_a_flag"), ["vendor_name"]
    )


def _recompute_daily_baselines(totals: DataFrame, rules: Rules) -> DataFrame:
    """Return spike rule baselines for each agency and date whose trailing window contains a new award."""
    daily_totals = totals.select(
        "agency_name", "award_date", "award_count", "total", "new"
    )
    windows = baselines.with_trailing_window(daily_totals, rules.window_days)
    affected_windows = windows.withColumn(
        "new", baselines.trailing_sum("new", rules.window_days)
    ).filter("new > 0")
    return scoring.with_spike_thresholds(affected_windows.drop("new"), rules)


def find_flag_changes(changed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return awards that are new or whose flags changed, and whether they enter or leave the curated layer."""
    is_flagged, was_flagged = (
        f"({score} >= {rules.flag_score}) IS TRUE"
        for score in ("anomaly_score", "old_score")
    )
    return changed.filter(f"NOT struct({_FLAG_COLUMNS_SQL}) <=> old_flags").selectExpr(
        "object_key",
        "contract_id",
        "award_date",
        "old_score",
        "anomaly_score AS new_score",
        f"CASE WHEN ({is_flagged}) = ({was_flagged}) THEN 'none' WHEN {is_flagged} THEN 'entered' ELSE 'left' END"
        " AS curated_change",
    )


def _merge_awards_for_dates(
    rescored: RescoredAwards, days: Sequence[date | None]
) -> DataFrame:
    """Return all awards for the given dates, ready to write. Most rows are rewritten without a shuffle."""
    return rescored.in_place.unionByName(rescored.shuffled).filter(
        date_filter("award_date", days)
    )
