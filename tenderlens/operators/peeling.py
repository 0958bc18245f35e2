"""Detect spikes masked by larger ones by iteratively removing awards above a multiple of the mean.

Removal is sequential, but only needs the count and sum of the amounts below each cutoff. It therefore
runs on a bounded histogram of narrow amount buckets per agency. Only buckets that may contain a
cutoff are refined, so a few passes over the data give the exact result, regardless of the number of
removal rounds or the size of the agency.
"""

from bisect import bisect_right
from collections.abc import Callable
from fractions import Fraction
from functools import reduce
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.operators.relational import null_safe_join
from tenderlens.operators.skew import join_skewed_totals
from tenderlens.rules import DEFAULT_RULES, Rules
from tenderlens.sources.scratch import materialize

# Log-scale bands are 0.4% wide, so about ten thousand cover the full range of amounts.
_AMOUNT_BUCKET = "floor(256 * ln(cents))"
_BUCKETS_PER_SPLIT = 512
_SPLITS_PER_PASS = 128
_RESULT_SCHEMA = (
    "agency_name string, award_count bigint, rounds int, plain_spikes bigint, hidden_spikes bigint, "
    "stable_avg double, stable_max double, unsettled array<bigint>"
)


def iteratively_remove_spikes(
    awards: DataFrame, rules: Rules = DEFAULT_RULES, exact_up_to: int = 50_000
) -> DataFrame:
    """Count each agency's first-round and masked spikes, and summarize the remaining awards.

    An agency with at most ``exact_up_to`` awards gets one bucket per distinct amount and needs only one pass.
    """
    if rules.spike_factor < 1:
        raise ValueError("Peeling needs a spike_factor of at least 1")
    amounts = materialize(
        awards.selectExpr("agency_name", "bigint(exact_amount * 100) AS cents")
    ).withColumn("band", F.expr(_AMOUNT_BUCKET))
    with_counts = join_skewed_totals(
        amounts, amounts.groupBy("agency_name").count(), ["agency_name"], size="count"
    )
    buckets = _aggregate_buckets(with_counts, f"if(count <= {exact_up_to}, cents, 0)")
    remove_spikes = _make_spike_removal_udf(Fraction(str(rules.spike_factor)))
    converged = []
    while True:
        results = materialize(
            buckets.groupBy("agency_name").applyInPandas(remove_spikes, _RESULT_SCHEMA)
        )
        converged.append(results.where("size(unsettled) = 0").drop("unsettled"))
        pending = results.where("size(unsettled) > 0").select(
            "agency_name", "unsettled"
        )
        if pending.isEmpty():
            return reduce(DataFrame.union, converged)
        buckets = materialize(
            _refine_buckets(
                null_safe_join(buckets, pending, ["agency_name"], "inner"), amounts
            )
        )


def _aggregate_buckets(amounts: DataFrame, bucket_expr: str) -> DataFrame:
    """Compute the min, max, count and sum of amounts by agency, band and the SQL expression ``bucket_expr``."""
    return (
        amounts.groupBy("agency_name", "band", F.expr(bucket_expr).alias("cell"))
        .agg(
            F.min("cents").alias("low"),
            F.max("cents").alias("high"),
            F.count("*").alias("awards"),
            F.expr("sum(cast(cents AS decimal(28,0))) AS total"),
        )
        .drop("cell")
    )


def _refine_buckets(buckets: DataFrame, amounts: DataFrame) -> DataFrame:
    """Split each bucket whose ``low`` is listed in ``unsettled`` into narrower buckets."""
    flagged = materialize(
        buckets.withColumn("split", F.expr("array_contains(unsettled, low)")).drop(
            "unsettled"
        )
    )
    ranges = flagged.where("split").select("agency_name", "band", "low", "high")
    in_range = null_safe_join(amounts, ranges, ["agency_name", "band"], "inner").where(
        "cents BETWEEN low AND high"
    )
    refined = _aggregate_buckets(
        in_range, f"cents - (cents - low) % ((high - low) div {_BUCKETS_PER_SPLIT} + 1)"
    )
    return flagged.where("NOT split").drop("split").unionByName(refined)


def _make_spike_removal_udf(factor: Fraction) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build an ``applyInPandas`` function that iteratively removes spikes from one agency's buckets.

    Removal runs twice: once dropping and once keeping any bucket that contains a cutoff. This gives lower
    and upper bounds on the result. If they agree it is exact; otherwise they enclose the buckets to refine.
    """

    def remove_spikes(buckets: pd.DataFrame) -> pd.DataFrame:
        buckets = buckets.sort_values("low")
        lows = buckets["low"].tolist()
        highs = buckets["high"].tolist()
        cum_counts = [0, *accumulate(buckets["awards"].tolist())]
        cum_totals = [0, *accumulate(map(int, buckets["total"]))]

        def count_retained(n: int, edges: list[int]) -> int:
            """Compute the cutoff from the lowest ``n`` buckets and count those with an edge at or below it."""
            return (
                bisect_right(edges, factor * cum_totals[n] // cum_counts[n], hi=n)
                if n
                else 0
            )

        # Lower and upper bounds on the number of buckets remaining after each round.
        bounds = [(len(buckets), len(buckets))]
        while (
            next_bounds := (
                count_retained(bounds[-1][0], highs),
                count_retained(bounds[-1][1], lows),
            )
        ) != bounds[-1]:
            bounds.append(next_bounds)
        unresolved_lows = {
            lows[i]
            for lower, upper in bounds
            for i in range(lower, upper)
            if lows[i] < highs[i]
        }
        n_after_first_round = bounds[min(1, len(bounds) - 1)][1]
        n_retained = bounds[-1][1]
        result = {
            "agency_name": buckets["agency_name"].iloc[0],
            "award_count": cum_counts[-1],
            "rounds": len(bounds) - 1,
            "plain_spikes": cum_counts[-1] - cum_counts[n_after_first_round],
            "hidden_spikes": cum_counts[n_after_first_round] - cum_counts[n_retained],
            "stable_avg": cum_totals[n_retained] / (100 * cum_counts[n_retained]),
            "stable_max": highs[n_retained - 1] / 100,
            "unsettled": sorted(unresolved_lows)[-_SPLITS_PER_PASS:],
        }
        return pd.DataFrame([result])

    return remove_spikes
