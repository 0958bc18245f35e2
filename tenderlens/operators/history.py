"""Score new awards against stored aggregates without reprocessing historical awards."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.times import week_start
from tenderlens.operators import scoring
from tenderlens.operators.baselines import totals_by, with_trailing_window
from tenderlens.operators.relational import null_safe_join, build_date_pruning_filter
from tenderlens.rules import DEFAULT_RULES, Rules
from tenderlens.sources.scratch import materialize

_AGENCY_DAY_KEYS = ["agency_name", "award_date"]
_VENDOR_WEEK_KEYS = ["vendor_name", "week_start"]


@dataclass(frozen=True)
class History:
    """Historical award aggregates required by the scoring rules."""

    agency_days: DataFrame
    vendors: DataFrame
    weekly_agencies: DataFrame

    @classmethod
    def of(cls, awards: DataFrame) -> Self:
        """Aggregate cleaned awards once for reuse across calls to :meth:`score_each`."""
        with_weeks = awards.withColumn("week_start", week_start("award_date"))
        weekly = materialize(
            totals_by(
                with_weeks, *_VENDOR_WEEK_KEYS, "agency_name"
            ).sortWithinPartitions("week_start")
        )
        vendors = weekly.groupBy("vendor_name").agg(
            F.sum("award_count").alias("vendor_count"),
            F.sum("total").alias("vendor_total"),
        )
        agencies = weekly.filter(
            "vendor_name IS NOT NULL AND agency_name IS NOT NULL"
        ).select(*_VENDOR_WEEK_KEYS, "agency_name")
        return cls(
            materialize(totals_by(awards, *_AGENCY_DAY_KEYS)),
            materialize(vendors),
            agencies,
        )

    def score_each(self, awards: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
        """Flag and score each award independently, as if it were the only award added to the history."""
        if rules.semantics != "documented":
            raise ValueError(
                "Literal semantics give an award several scores, so they need a full scoring run"
            )
        with_weeks = awards.withColumn("week_start", week_start("award_date"))
        # Prune the history to these awards' weeks and vendors on read to avoid shuffling all of it.
        pruned_history = self.weekly_agencies.filter(
            build_date_pruning_filter(with_weeks, "week_start")
        )
        known_agencies = null_safe_join(
            pruned_history,
            with_weeks.select(*_VENDOR_WEEK_KEYS),
            _VENDOR_WEEK_KEYS,
            "semi",
        )
        vendors = null_safe_join(
            self.vendors, awards.select("vendor_name"), ["vendor_name"], "semi"
        )
        lookups = (
            (
                known_agencies.groupBy(*_VENDOR_WEEK_KEYS).agg(
                    F.count("*").alias("agencies_seen")
                ),
                _VENDOR_WEEK_KEYS,
            ),
            (
                known_agencies.withColumn("own_agency_seen", F.lit(True)),
                [*_VENDOR_WEEK_KEYS, "agency_name"],
            ),
            (vendors, ["vendor_name"]),
            (self._windows_for(awards, rules.window_days), _AGENCY_DAY_KEYS),
        )
        enriched = with_weeks
        for lookup, join_keys in lookups:
            enriched = null_safe_join(enriched, lookup, join_keys)
        is_new_agency = "own_agency_seen IS NULL AND vendor_name IS NOT NULL AND agency_name IS NOT NULL"
        with_updated_totals = enriched.withColumns(
            {
                "window_count": F.expr("coalesce(window_count, 0) + 1"),
                "window_total": F.expr("coalesce(window_total, 0) + exact_amount"),
                "vendor_count": F.expr("coalesce(vendor_count, 0) + 1"),
                "vendor_total": F.expr("coalesce(vendor_total, 0) + exact_amount"),
                "vendor_agency_count": F.expr(
                    f"coalesce(agencies_seen, 0) + int({is_new_agency})"
                ),
            }
        )
        limits = {
            "spike_limit": scoring.spike_limit(rules.spike_factor),
            "inflation_limit": scoring.inflation_limit(rules.inflation_factor),
        }
        return scoring.with_flags(with_updated_totals.withColumns(limits), rules)

    def _windows_for(self, awards: DataFrame, days: int) -> DataFrame:
        """Compute historical trailing-window totals for the awards' agencies and dates, even dates not in the history."""
        requested_days = awards.select(*_AGENCY_DAY_KEYS, F.lit(True).alias("asked"))
        daily = (
            self.agency_days.unionByName(requested_days, allowMissingColumns=True)
            .groupBy(*_AGENCY_DAY_KEYS)
            .agg(
                *(F.sum(name).alias(name) for name in ("award_count", "total")),
                F.max("asked").alias("asked"),
            )
        )
        return (
            with_trailing_window(daily, days)
            .filter("asked")
            .select(*_AGENCY_DAY_KEYS, "window_count", "window_total")
        )
