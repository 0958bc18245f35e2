"""Vendor entity resolution and agency spend concentration metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.names import normalize_name
from tenderlens.operators.baselines import totals_by
from tenderlens.operators.components import connected_components
from tenderlens.operators.contracts import CONTRACT_KEY
from tenderlens.operators.ordering import with_running_sum
from tenderlens.operators.relational import null_safe_join
from tenderlens.operators.similarity import find_similar_pairs
from tenderlens.operators.skew import join_skewed_totals
from tenderlens.sources.scratch import materialize


def spellings(awards: DataFrame) -> DataFrame:
    """Return each distinct vendor name containing a letter or digit, with its ``award_count`` and ``name_key``."""
    names = awards.groupBy("vendor_name").agg(F.count("*").alias("award_count"))
    return materialize(
        names.withColumn("name_key", normalize_name("vendor_name"))
    ).filter("name_key != ''")


def find_name_variants(awards: DataFrame) -> DataFrame:
    """Find names that share a normalized key and map each to that key's most frequent spelling."""
    names = spellings(awards)
    key_stats = names.groupBy("name_key").agg(
        F.count("*").alias("variant_count"),
        F.expr("min(struct(-award_count, vendor_name)).vendor_name AS preferred_name"),
    )
    return null_safe_join(
        names, key_stats.filter("variant_count > 1"), ["name_key"], "inner"
    ).select(
        "vendor_name", "name_key", "award_count", "variant_count", "preferred_name"
    )


def find_similar_names(awards: DataFrame, min_length: int = 10) -> DataFrame:
    """Find pairs of name keys with an edit distance of one or two."""
    name_keys = (
        spellings(awards)
        .filter(f"length(name_key) >= {min_length}")
        .selectExpr("name_key AS text")
    )
    return find_similar_pairs(name_keys).toDF(
        "name_key_a", "name_key_b", "edit_distance"
    )


def cluster_vendor_names(awards: DataFrame) -> DataFrame:
    """Cluster vendor names that are transitively connected by a shared name key or contract.

    Name keys on a contract are linked to the smallest one rather than pairwise, so the edge count grows linearly.
    """
    names = spellings(awards)
    contract_vendors = materialize(
        join_skewed_totals(awards, names, ["vendor_name"], size="award_count")
        .filter(
            "contract_id != '' AND agency_name IS NOT NULL AND name_key IS NOT NULL"
        )
        .selectExpr(*CONTRACT_KEY, "name_key AS a")
        .distinct()
    )
    contract_stats = contract_vendors.groupBy(*CONTRACT_KEY).agg(
        F.min("a").alias("b"), F.count("*").alias("holders")
    )
    edges = null_safe_join(
        contract_vendors, contract_stats.filter("holders > 1"), CONTRACT_KEY, "inner"
    )
    components = connected_components(edges).withColumnRenamed("node", "name_key")
    members = materialize(
        names.join(components, "name_key", "left").withColumn(
            "component", F.coalesce("component", "name_key")
        )
    )
    clusters = members.groupBy("component").agg(
        F.min("vendor_name").alias("cluster_name"),
        F.count("*").alias("cluster_size"),
        F.sum("award_count").alias("cluster_awards"),
    )
    return null_safe_join(
        members.select("vendor_name", "component"), clusters, ["component"]
    ).drop("component")


def compute_agency_vendor_share(awards: DataFrame) -> DataFrame:
    """Compute each agency's top vendor, Herfindahl-Hirschman index and number of vendors covering half its spend."""
    spend = totals_by(
        awards.filter("vendor_name IS NOT NULL"), "agency_name", "vendor_name"
    ).drop("award_count")
    ranked = with_running_sum(
        spend,
        ["agency_name"],
        [F.desc("total"), F.asc("vendor_name")],
        "total",
        "so_far",
    )
    agency_totals = ranked.groupBy("agency_name").agg(
        F.sum("total").alias("budget"), F.count("*").alias("vendors")
    )
    return (
        join_skewed_totals(ranked, agency_totals, ["agency_name"], size="vendors")
        .withColumn("share", F.expr("double(total) / double(budget)"))
        .groupBy("agency_name")
        .agg(
            F.count("*").alias("vendor_count"),
            F.expr("double(max(budget)) AS total_spend"),
            F.expr("min(vendor_name) FILTER (WHERE so_far = total) AS top_vendor"),
            F.max("share").alias("top_share"),
            F.expr("least(sum(share * share), 1D) AS concentration_index"),
            F.expr("count_if(2 * (so_far - total) < budget) AS vendors_for_half"),
        )
    )
