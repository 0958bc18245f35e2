"""Vendor and agency analyses that go beyond the three anomaly rules."""

from pyspark.sql import DataFrame, SparkSession

from tenderlens.operators import estimates, vendors
from tenderlens.operators.peeling import iteratively_remove_spikes
from tenderlens.operators.risk_rank import compute_risk_rank
from tenderlens.queries.inputs import load_cleaned_awards, load_scored_awards


def agency_vendor_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how concentrated each agency's spend is among its vendors."""
    return vendors.compute_agency_vendor_share(load_cleaned_awards(spark, tables_dir))


def vendor_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map name variants, which split a vendor's mean and weekly count, to the canonical spelling."""
    return vendors.find_name_variants(load_cleaned_awards(spark, tables_dir))


def similar_vendor_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fuzzy-match vendor names that differ by a typo and are therefore missed by the vendor rules."""
    return vendors.find_similar_names(load_cleaned_awards(spark, tables_dir))


def vendor_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster vendor names linked by spelling variants or shared contracts."""
    return vendors.cluster_vendor_names(load_cleaned_awards(spark, tables_dir))


def vendor_agency_risk_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Propagate risk from flagged awards through the vendor-agency spend graph to prioritize audits."""
    return compute_risk_rank(load_scored_awards(spark, tables_dir))


def spike_baseline_peeling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Iteratively remove each agency's spikes to detect those masked by larger ones."""
    return iteratively_remove_spikes(load_cleaned_awards(spark, tables_dir))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each agency's median and tail amount quantiles, which are robust to a single extreme award."""
    return estimates.amount_quantiles(load_cleaned_awards(spark, tables_dir))


def approx_distinct_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each agency's monthly and cumulative distinct vendor counts."""
    return estimates.distinct_vendors(load_cleaned_awards(spark, tables_dir))


def approx_heavy_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find heavy hitters: vendors with at least 0.5% of all awards."""
    return estimates.heavy_vendors(load_cleaned_awards(spark, tables_dir))


def audit_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a deterministic, weighted sample of ten awards per agency and score."""
    return estimates.audit_sample(load_scored_awards(spark, tables_dir))
