"""Queries that train and apply prediction and clustering models on the awards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.models import outliers, segments
from tenderlens.models.expected_amount import fit_amount_model
from tenderlens.models.industry_codes import fit_industry_model, valid_naics_code
from tenderlens.operators.scoring import score
from tenderlens.queries.inputs import TRAINING_CUTOFF_DATE, load_cleaned_awards
from tenderlens.sources.scratch import materialize


def learned_anomaly_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each award's unsupervised anomaly score and rule-based score, marking the top 1% as outliers."""
    columns = (
        "object_key",
        "agency_name",
        "vendor_name",
        "award_amount",
        "vendor_agency_count",
    )
    awards_df = materialize(
        score(load_cleaned_awards(spark, tables_dir)).select(*columns, "anomaly_score")
    )
    features_df = materialize(
        outliers.with_outlier_features(awards_df).select(
            "object_key", "anomaly_score", *outliers.OUTLIER_FEATURES
        )
    )
    scored_df = outliers.fit_outlier_model(features_df).score(features_df)
    return outliers.mark_outliers(scored_df).drop(*outliers.OUTLIER_FEATURES)


def expected_amount_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on awards before the cutoff date and return the expected amount and excess ratio of later awards."""
    awards_df = load_cleaned_awards(spark, tables_dir)
    is_training = F.col("award_date") < TRAINING_CUTOFF_DATE
    predictions_df = fit_amount_model(awards_df.filter(is_training)).predict(
        awards_df.filter(~is_training)
    )
    return predictions_df.select(
        "object_key", "award_amount", "expected_amount", "excess_ratio"
    )


def industry_code_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict an industry code for awards without a valid one, and for newer awards as a holdout set."""
    awards_df = load_cleaned_awards(spark, tables_dir).withColumn(
        "known_code", valid_naics_code()
    )
    is_training = F.expr(
        f"(known_code IS NOT NULL AND award_date < DATE '{TRAINING_CUTOFF_DATE}') IS TRUE"
    )
    predictions_df = fit_industry_model(awards_df.filter(is_training)).predict(
        awards_df.filter(~is_training)
    )
    return predictions_df.select("object_key", "known_code", "predicted_code")


def vendor_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster vendors into five segments by volume, award size and reach."""
    return segments.vendor_segments(load_cleaned_awards(spark, tables_dir))
