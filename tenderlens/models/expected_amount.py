"""Estimate award amounts as a baseline times one factor each for contract type, agency, vendor and industry."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.models.features import LOG_AMOUNT, LOG_TYPE
from tenderlens.operators.skew import join_skewed_totals
from tenderlens.sources.scratch import materialize

FEATURES = ("contract_type", "agency_name", "vendor_name", "naics_code")


@dataclass(frozen=True)
class AmountModel:
    """An additive model of the log amount. ``effects`` holds one DataFrame per feature, which stays distributed."""

    log_mean: Decimal | None
    effects: dict[str, DataFrame]

    def predict(self, awards: DataFrame) -> DataFrame:
        """Add ``expected_amount`` and ``excess_ratio``.

        Unseen feature values have no effect. Both columns are null if the training set was empty.
        """
        return (
            self.with_log_estimate(awards)
            .withColumn("expected_amount", F.exp("log_estimate"))
            .withColumn("excess_ratio", F.expr("award_amount / expected_amount"))
            .drop("log_estimate")
        )

    def with_log_estimate(self, df: DataFrame) -> DataFrame:
        """Add ``log_estimate``, the mean log amount plus all feature effects."""
        estimates = df.withColumn("log_estimate", F.lit(self.log_mean).cast(LOG_TYPE))
        for feature, effects in self.effects.items():
            updated_estimate = F.expr("log_estimate + coalesce(effect, 0)")
            with_effect = join_skewed_totals(
                estimates, effects, [feature], size="support"
            )
            estimates = with_effect.withColumn("log_estimate", updated_estimate).drop(
                "effect", "support"
            )
        return estimates


def fit_amount_model(
    awards: DataFrame, shrinkage: int = 5, num_iterations: int = 1
) -> AmountModel:
    """Fit a ridge regression by backfitting: fit each feature in turn to the mean residual of the others.

    ``shrinkage`` is a pseudo-count of awards with zero effect, which shrinks rare vendors toward
    the mean. Increasing ``num_iterations`` helps the effects of correlated features converge.
    """
    aggregates = (F.count("*").alias("awards"), F.expr(f"sum({LOG_AMOUNT}) AS logs"))
    group_totals = materialize(awards.groupBy(*FEATURES).agg(*aggregates))
    (log_mean,) = group_totals.selectExpr(
        f"cast(sum(logs) / sum(awards) AS {LOG_TYPE})"
    ).first()
    effect = F.expr(
        f"cast(double(sum(logs - awards * log_estimate)) / (sum(awards) + {shrinkage}) AS {LOG_TYPE})"
    )
    effects: dict[str, DataFrame] = {}
    for feature in FEATURES * num_iterations:
        partial_model = AmountModel(
            log_mean,
            {name: table for name, table in effects.items() if name != feature},
        )
        grouped = partial_model.with_log_estimate(group_totals).groupBy(feature)
        effects[feature] = materialize(
            grouped.agg(effect.alias("effect"), F.sum("awards").alias("support"))
        )
    return AmountModel(log_mean, effects)
