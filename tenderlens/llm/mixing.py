"""Mix sources to target weights using pivotal sampling (Deville and Tillé, 1998).

A source's target gives each of its documents the same expected number of copies. The integer part is
guaranteed. To round the fractional part, documents are paired and their mass (expected word count) is
randomly transferred until one of the two is fully included or excluded. This runs as a tree reduction:
each node passes at most one undecided document to its parent. Every step preserves a source's total mass.
"""

from collections.abc import Callable, Mapping
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.llm.expressions import words
from tenderlens.llm.rows import (
    ROW_KEY,
    select_documents,
    repeat_rows,
    apply_row_decisions,
)
from tenderlens.operators.ordering import with_running_sum
from tenderlens.operators.relational import null_safe_join
from tenderlens.operators.skew import join_skewed_totals
from tenderlens.sources.scratch import materialize

# Fixed-point scale for expected word counts, so mass transfers have no rounding error.
PARTS_PER_WORD = 1 << 30

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weights = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weights:
    """Assign weights by source name, using ``default_weight`` for unlisted sources."""

    def add_weights(sources: DataFrame) -> DataFrame:
        rows = [(name, float(weight)) for name, weight in weights.items()]
        weights_df = sources.sparkSession.createDataFrame(
            rows, "source string, weight double"
        )
        return null_safe_join(sources, weights_df, ["source"]).fillna(
            {"weight": default_weight}
        )

    return add_weights


def cycled_weights(*cycle: float) -> Weights:
    """Assign weights round-robin to sources in code point order, with the null source last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_running_sum(
            sources.withColumn("one", F.lit(1)),
            [],
            [F.asc_nulls_last("source")],
            "one",
            "rank",
        )
        index = ((F.col("rank") - 1) % len(cycle)).cast("int")
        return ranked.select(
            *sources.columns,
            F.lit([float(weight) for weight in cycle])[index].alias("weight"),
        )

    return add_weights


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    leaf_rows: int = 2048,
    fan_in: int = 256,
) -> DataFrame:
    """Return each document's ``size`` in words, its source's ``source_size`` and ``target``, and its ``copies``.

    The mix targets ``share`` times the corpus word count; see :func:`compute_source_targets`. Each source
    ends within half a document of its target, because the document left undecided at the root is rounded to
    the nearest count. Null is a valid source, texts without words get no copies, and duplicate rows each
    count. The result depends on ``seed`` and the tree's shape, but not on the partitioning.
    """
    if fan_in < 2:
        raise ValueError("The tree needs a fan-in of 2 or more")
    rows = select_documents(docs, id_column, text_column, source=source_column).select(
        "doc_id",
        ROW_KEY,
        F.col("source").cast("string"),
        F.size(words(F.col("text"))).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("lot"),
    )
    sampling_units = materialize(
        rows.groupBy(*rows.columns).agg(F.count("*").alias("repeats"))
    )
    source_aggs = F.sum(F.col("size") * F.col("repeats")).alias("source_size"), F.count(
        "*"
    ).alias("units")
    sources = compute_source_targets(
        weights(sampling_units.groupBy("source").agg(*source_aggs)), share, max_copies
    )
    sources = sources.withColumn("leaves", F.ceil(F.col("units") / leaf_rows))

    expected_copies = F.expr("if(size > 0, repeats * (target / source_size), 0)")
    leaves = join_skewed_totals(sampling_units, sources, ["source"], "units").select(
        *sampling_units.columns,
        "source_size",
        "target",
        F.floor(expected_copies).alias("certain"),
        (
            F.round(expected_copies % 1 * PARTS_PER_WORD).cast("long") * F.col("size")
        ).alias("mass"),
        (F.col("size") * PARTS_PER_WORD).alias("full"),
        F.pmod("lot", "leaves").alias("node"),
    )
    sampled = _reduce_tree(leaves, sources.agg(F.max("leaves")).first()[0] or 1, fan_in)
    sampled = sampled.withColumn(
        "copies", F.col("certain") + (2 * F.col("mass") > F.col("full")).cast("long")
    )
    # Duplicate rows were sampled as one unit, so distribute its copies evenly among them.
    return repeat_rows(sampled, "repeats", "repeat").selectExpr(
        "doc_id",
        ROW_KEY,
        "source",
        "size",
        "source_size",
        "target",
        "(copies + repeat) DIV repeats AS copies",
    )


def mix_documents(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated as many times as :func:`plan_mix` specifies."""
    return apply_row_decisions(
        docs, plan_mix(docs, weights, **options), F.col("copies")
    )


def compute_source_targets(
    sources: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Add a ``target`` word count to a DataFrame with ``source_size`` and ``weight`` columns.

    A budget of ``share`` times the total size is allocated by weight. Each source is capped at ``max_copies``
    times its own size, and the excess is redistributed by weight while any source has capacity left.
    """
    sources = materialize(sources)
    corpus_size, min_weight = sources.agg(F.sum("source_size"), F.min("weight")).first()
    if share < 0 or (min_weight or 0) < 0:
        raise ValueError("The share and the weights must not be negative")
    cap = max_copies * F.col("source_size")
    weight = F.col("weight")
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = words_per_weight * weight >= cap
        num_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(words_per_weight * weight, cap.cast("double"))
            )
        words_per_weight = (share * corpus_size - capped_words) / uncapped_weight
        prev_num_capped = num_capped


def pivotal_sample(
    mass: np.ndarray, capacity: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round all but at most one mass to 0 or ``capacity``, preserving the sum and each expected value."""
    mass = mass.copy()
    while len(undecided := np.flatnonzero((mass > 0) & (mass < capacity))) > 1:
        first, second = undecided[:-1:2], undecided[1::2]
        pair_mass = mass[first] + mass[second]
        upper = np.minimum(pair_mass, capacity[first])
        lower = np.maximum(pair_mass - capacity[second], 0)
        round_up = rng.random(len(first)) * (upper - lower) < mass[first] - lower
        mass[first] = np.where(round_up, upper, lower)
        mass[second] = pair_mass - mass[first]
    return mass


def _reduce_tree(df: DataFrame, num_leaves: int, fan_in: int) -> DataFrame:
    """Run pivotal sampling per source and tree node, passing undecided rows to the parent node."""
    is_undecided = (F.col("mass") > 0) & (F.col("mass") < F.col("full"))
    decided = df.limit(0)
    for level in count():
        sampled = df.groupBy("source", "node").applyInArrow(
            _make_node_sampler(level), df.schema
        )
        if num_leaves <= fan_in**level:
            return decided.unionByName(sampled)
        sampled = materialize(sampled)
        decided = decided.unionByName(sampled.filter(~is_undecided))
        df = sampled.filter(is_undecided).withColumn(
            "node", F.expr(f"node DIV {fan_in}")
        )


def _make_node_sampler(level: int) -> Callable[[pa.Table], pa.Table]:
    def sample_node(node: pa.Table) -> pa.Table:
        node = node.take(
            np.lexsort([node[ROW_KEY].flatten()[0].to_numpy(), node["lot"].to_numpy()])
        )
        rng = np.random.default_rng([level, abs(node["lot"][0].as_py())])
        mass = pivotal_sample(node["mass"].to_numpy(), node["full"].to_numpy(), rng)
        return node.set_column(node.column_names.index("mass"), "mass", pa.array(mass))

    return sample_node
