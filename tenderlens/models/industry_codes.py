"""Predict missing industry codes from the codes of comparable awards."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.operators.skew import join_skewed_totals
from tenderlens.sources.scratch import materialize

_AMOUNT_BAND = "floor(log10(award_amount))"

# Maps each context's grouping columns to a smoothing pseudo-count of awards with a different code.
# A single award is strong evidence of a vendor's industry, while a few awards from an agency are weak evidence.
CONTEXTS = {
    ("vendor_name",): 1,
    ("agency_name", "contract_type", _AMOUNT_BAND): 50,
    ("agency_name",): 20,
}


def valid_naics_code() -> Column:
    """Return the NAICS code if it is exactly six digits, otherwise null."""
    return F.when(F.col("naics_code").rlike(r"^\d{6}\z"), F.col("naics_code"))


def _context_keys() -> list[str]:
    """Return a SQL expression for each context's join key, which is null if the context's first column is null."""
    return [
        f"if({columns[0]} IS NULL, NULL, xxhash64({level}, {', '.join(columns)}))"
        for level, columns in enumerate(CONTEXTS)
    ]


@dataclass(frozen=True)
class IndustryModel:
    """The most frequent code and its confidence per context, with the most frequent code overall as a fallback."""

    favourites: DataFrame
    fallback: str | None

    def predict(self, awards: DataFrame) -> DataFrame:
        """Add ``predicted_code``, the most frequent code in the award's highest-confidence context."""
        candidate_columns = [f"opinion_{level}" for level in range(len(CONTEXTS))]
        for level, key in enumerate(_context_keys()):
            top_codes = self.favourites.filter(f"level = {level}").drop("level")
            joined = join_skewed_totals(
                awards.withColumn("context", F.expr(key)),
                top_codes,
                ["context"],
                size="support",
            )
            awards = joined.withColumnRenamed("opinion", candidate_columns[level]).drop(
                "context", "support"
            )
        predicted_code = F.coalesce(
            F.greatest(*candidate_columns)["code"], F.lit(self.fallback)
        )
        return awards.withColumn("predicted_code", predicted_code).drop(
            *candidate_columns
        )


def fit_industry_model(awards: DataFrame) -> IndustryModel:
    """Count valid codes for all contexts in a single pass, and keep the most frequent code per context."""
    global_level = len(CONTEXTS)
    pseudo_counts = ", ".join(map(str, [*CONTEXTS.values(), 0]))
    top_codes = materialize(
        awards.withColumn("code", valid_naics_code())
        .filter("code IS NOT NULL")
        .selectExpr(
            "code",
            f"posexplode(array({', '.join(_context_keys())}, 0L)) AS (level, context)",
        )
        .filter("context IS NOT NULL")
        .groupBy("level", "context", "code")
        .count()
        .groupBy("level", "context")
        .agg(
            F.sum("count").alias("support"),
            F.expr(
                f"struct(max(count) / (sum(count) + array({pseudo_counts})[level]) AS confidence, "
                "min(struct(-count, code)).code AS code) AS opinion"
            ),
        )
    )
    global_mode = (
        top_codes.filter(f"level = {global_level}").select("opinion.code").first()
    )
    return IndustryModel(top_codes, global_mode and global_mode.code)
