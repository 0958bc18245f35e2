"""Unsupervised anomaly scoring based on empirical tail probabilities (Li et al., ECOD, 2022).

An award's features are how far its amount exceeds its agency's and its vendor's typical amount, and
how many agencies its vendor serves that week. The model learns the distribution of each feature.
The score is the sum of the negative log upper-tail probabilities of the award's feature values.
"""

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.models.features import LOG_AMOUNT
from tenderlens.operators.ordering import with_running_sum
from tenderlens.operators.skew import join_skewed_totals

OUTLIER_FEATURES = ("above_agency", "above_vendor", "weekly_reach")

# Features are logarithms between -42 and 42, so a histogram has at most about 4,000 bins.
_BINS_PER_UNIT = 50


def with_outlier_features(awards: DataFrame) -> DataFrame:
    """Add the three outlier features. The input must include ``vendor_agency_count``.

    Typical amounts are geometric means, which are robust to a single very large award.
    """
    log_awards = awards.withColumn("log_amount", F.expr(LOG_AMOUNT))
    log_mean = F.expr("double(sum(log_amount)) / count(*)")
    agency_stats = log_awards.groupBy("agency_name").agg(
        log_mean.alias("agency_usual"), F.count("*").alias("agency_awards")
    )
    vendor_stats = log_awards.groupBy("vendor_name").agg(
        log_mean.alias("vendor_usual"), F.count("*").alias("awards")
    )
    with_vendor = join_skewed_totals(
        log_awards, vendor_stats, ["vendor_name"], size="awards"
    )
    return join_skewed_totals(
        with_vendor,
        agency_stats,
        ["agency_name"],
        size="agency_awards",
        like=log_awards,
    ).selectExpr(
        *awards.columns,
        "log_amount - agency_usual AS above_agency",
        "log_amount - vendor_usual AS above_vendor",
        "log1p(vendor_agency_count) AS weekly_reach",
    )


@dataclass(frozen=True)
class OutlierModel:
    """One histogram per feature, mapping each bin index to its award count."""

    histograms: dict[str, dict[int, int]]

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add ``model_score`` to awards that have the outlier features. Higher scores are more anomalous."""
        return features_df.withColumn(
            "model_score", sum(map(self._surprise, OUTLIER_FEATURES))
        )

    def _surprise(self, feature: str) -> Column:
        """Return the negative log of the fraction of awards at or above the value, interpolated between bin edges."""
        histogram = self.histograms[feature] or {0: 0}
        min_bin = min(histogram)
        max_bin = max(histogram)
        total_count = sum(histogram.values())
        edge_scores, tail_count = [], total_count
        for edge in range(min_bin, max_bin + 3):
            edge_scores.append(math.log((total_count + 1) / (tail_count + 1)))
            tail_count -= histogram.get(edge, 0)
        # Encode the lookup table as JSON so Spark constant-folds one literal instead of handling thousands.
        lookup = f"from_json('{json.dumps(edge_scores)}', 'array<double>')"
        position = f"least(greatest({feature} * {_BINS_PER_UNIT} - ({min_bin}), 0), {max_bin + 1 - min_bin})"
        lower = f"{lookup}[int({position})]"
        upper = f"{lookup}[int({position}) + 1]"
        return F.expr(f"{lower} * (1 - {position} % 1) + {upper} * ({position} % 1)")


def fit_outlier_model(features_df: DataFrame) -> OutlierModel:
    """Build histograms of all outlier features in one aggregation. Only bin counts are collected to the driver."""
    feature_values = features_df.unpivot([], list(OUTLIER_FEATURES), "trait", "value")
    bins = feature_values.groupBy("trait", F.floor(F.col("value") * _BINS_PER_UNIT))
    histograms: dict[str, dict[int, int]] = {
        feature: {} for feature in OUTLIER_FEATURES
    }
    for feature, bin_index, award_count in bins.count().collect():
        histograms[feature][bin_index] = award_count
    return OutlierModel(histograms)


def mark_outliers(scored_df: DataFrame, one_in_n: int = 100) -> DataFrame:
    """Add ``is_outlier`` for exactly the top ``1 / one_in_n`` of scores, rounded up, breaking ties by lowest key.

    An approximate percentile filters out most rows, so only the rest are ranked to find the exact cutoff.
    """
    outlier_fraction = 1 / one_in_n
    lower_bound_expr = F.percentile_approx(
        "model_score", max(0.0, 1 - 2 * outlier_fraction), 100 * one_in_n
    )
    row_count, lower_bound = scored_df.select(F.count("*"), lower_bound_expr).first()
    if not row_count:
        return scored_df.withColumn("is_outlier", F.lit(False))
    score = F.col("model_score")
    key = F.col("object_key")
    candidates = scored_df.filter(score >= lower_bound).select(
        score, key, F.lit(1).alias("one")
    )
    ranked = with_running_sum(candidates, [], [score.desc(), key.asc()], "one", "place")
    cutoff = ranked.filter(F.col("place") == math.ceil(row_count / one_in_n)).first()
    is_outlier = (score > cutoff.model_score) | (
        (score == cutoff.model_score) & (key <= cutoff.object_key)
    )
    return scored_df.withColumn("is_outlier", is_outlier)
