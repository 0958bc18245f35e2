"""Propagate risk over the vendor-agency spend graph, in the style of personalized PageRank."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.functions.money import exact_spend
from tenderlens.operators.relational import null_safe_join
from tenderlens.operators.scoring import is_flagged
from tenderlens.operators.skew import join_skewed_totals
from tenderlens.rules import DEFAULT_RULES, Rules
from tenderlens.session import task_count
from tenderlens.sources.scratch import materialize

# The graph is bipartite, so two consecutive steps propagate independently. Their values are
# stored in these two columns, and each pass over the edges advances both.
_STEP_COLUMNS = ("earlier", "later")
# One iteration propagates to the vendors and back. Checkpoint at this interval to keep query plans small.
_ITERATIONS_PER_CHECKPOINT = 5


def compute_risk_rank(
    scored: DataFrame,
    steps: int = 20,
    damping: float = 0.85,
    rules: Rules = DEFAULT_RULES,
    broadcast_bytes: int = 16 << 20,
) -> DataFrame:
    """Compute each vendor's and agency's ``risk`` after ``steps`` synchronous propagation steps.

    A vendor's ``seed_share`` is its share of all flagged spend. In each step, a node distributes its
    risk to its neighbors in proportion to the spend between them. Its new risk is ``damping`` times
    its incoming risk plus ``1 - damping`` times its seed.

    If the agency table fits within ``broadcast_bytes``, it is broadcast and the edges, sorted by
    vendor, are not reshuffled between iterations. Otherwise a shuffle join is used.
    """
    if steps < 2 or steps % 2:
        raise ValueError("steps must be a positive even number")
    edges, agency_bytes = _build_edges(scored, rules)
    use_broadcast = agency_bytes <= broadcast_bytes
    by_vendor = edges.repartition(
        task_count(edges, bytes_per_task=32 << 20), "vendor_name"
    )
    cached_edges = (
        by_vendor.sortWithinPartitions("vendor_name") if use_broadcast else edges
    )
    cached_edges.persist()
    try:
        seeded_edges = cached_edges.withColumns(
            {
                "earlier": F.col("seed_share"),
                "later": (1 - damping) * F.col("seed_share"),
            }
        )
        agencies = _propagate_to_agencies(seeded_edges, damping)
        for iteration in range(1, steps // 2):
            # The shuffle join reads the agencies twice, so its plan would double with every iteration.
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or not use_broadcast:
                agencies = materialize(agencies)
            agencies = _propagate_to_agencies(
                _propagate_to_vendor_edges(
                    cached_edges, agencies, damping, use_broadcast
                ),
                damping,
            )
        agencies = materialize(agencies)
    finally:
        cached_edges.unpersist()
    vendors = _propagate_to_vendors(edges, agencies, damping).selectExpr(
        "'vendor'", "vendor_name", "seed_share", "earlier"
    )
    nodes = vendors.union(agencies.selectExpr("'agency'", "agency_name", "0D", "later"))
    return nodes.toDF("node_type", "node_name", "seed_share", "risk")


def _build_edges(scored: DataFrame, rules: Rules) -> tuple[DataFrame, int]:
    """Return the vendor-agency edges and the estimated size of the agency table in bytes.

    Each edge is weighted by its share of the vendor's and the agency's total spend.
    """
    edge_totals = materialize(
        scored.filter("vendor_name IS NOT NULL AND agency_name IS NOT NULL")
        .groupBy("vendor_name", "agency_name")
        .agg(
            exact_spend().alias("total"),
            exact_spend(is_flagged(rules)).alias("flagged"),
        )
    )
    sums = (F.sum("total").cast("double"), F.sum("flagged").cast("double"))
    vendors = (
        edge_totals.groupBy("vendor_name")
        .agg(*sums)
        .toDF("vendor_name", "vendor_total", "vendor_flagged")
    )
    agencies = edge_totals.groupBy("agency_name").agg(*sums, F.count("*"))
    agencies = agencies.toDF("agency_name", "agency_total", "agency_flagged", "links")
    flagged_spend, agency_bytes = agencies.selectExpr(
        "sum(agency_flagged)", "sum(octet_length(agency_name) + 64)"
    ).first()
    edges = null_safe_join(
        join_skewed_totals(edge_totals, agencies, ["agency_name"], size="links"),
        vendors,
        ["vendor_name"],
    ).select(
        "vendor_name",
        "agency_name",
        F.expr("total / vendor_total AS to_agency"),
        F.expr("total / agency_total AS to_vendor"),
        (F.col("vendor_flagged") / (flagged_spend or 1.0)).alias("seed_share"),
    )
    return materialize(edges), agency_bytes or 0


def _propagate_to_agencies(edges: DataFrame, damping: float) -> DataFrame:
    """Compute each agency's next risk values from edges that carry their vendor's values."""
    return edges.groupBy("agency_name").agg(
        F.count("*").alias("links"),
        *(
            F.expr(f"{damping}D * sum(to_agency * {step}) AS {step}")
            for step in _STEP_COLUMNS
        ),
    )


def _incoming_risk(step: str) -> Column:
    return F.expr(f"sum(to_vendor * {step})")


def _apply_damping(incoming_risk: Column, damping: float) -> Column:
    return damping * incoming_risk + (1 - damping) * F.col("seed_share")


def _propagate_to_vendors(
    edges: DataFrame, agencies: DataFrame, damping: float
) -> DataFrame:
    """Compute each vendor's next risk values from the agencies' values."""
    return (
        join_skewed_totals(edges, agencies, ["agency_name"], size="links")
        .groupBy("vendor_name", "seed_share")
        .agg(
            *(
                _apply_damping(_incoming_risk(step), damping).alias(step)
                for step in _STEP_COLUMNS
            )
        )
    )


def _propagate_to_vendor_edges(
    edges: DataFrame, agencies: DataFrame, damping: float, use_broadcast: bool
) -> DataFrame:
    if not use_broadcast:
        return null_safe_join(
            edges.drop("seed_share"),
            _propagate_to_vendors(edges, agencies, damping),
            ["vendor_name"],
        )
    # A vendor has at most one edge per agency, so the broadcast size check also bounds each window partition.
    vendor_window = Window.partitionBy("vendor_name")
    return edges.join(F.broadcast(agencies), "agency_name").withColumns(
        {
            step: _apply_damping(_incoming_risk(step).over(vendor_window), damping)
            for step in _STEP_COLUMNS
        }
    )
