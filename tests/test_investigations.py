"""Test name matching, clustering, iterative spike removal and risk rank against brute-force implementations."""

from collections import Counter
from decimal import Decimal
from random import Random

import pytest

from tenderlens.operators import similarity
from tenderlens.operators.components import connected_components
from tenderlens.operators.peeling import iteratively_remove_spikes
from tenderlens.operators.risk_rank import compute_risk_rank
from tenderlens.operators.scoring import score
from tenderlens.operators.similarity import find_similar_pairs
from tenderlens.queries import investigations
from tenderlens.queries.inputs import load_scored_awards
from tests import brute_force
from tests.brute_force import group_by, name_key
from tests.comparing import assert_rows
from tests.samples import make_cleaned_df, make_df, make_raw_award


def spellings(awards):
    return Counter(award.vendor_name for award in awards if name_key(award.vendor_name))


def test_name_variants(spark, any_tables, awards_of):
    name_counts = spellings(awards_of(any_tables))
    expected = [
        (
            name,
            key,
            name_counts[name],
            len(names),
            min(names, key=lambda variant: (-name_counts[variant], variant)),
        )
        for key, names in group_by(name_counts, name_key).items()
        for name in names
        if len(names) > 1
    ]
    assert_rows(investigations.vendor_name_variants(spark, any_tables), expected)


def test_similar_names(spark, any_tables, awards_of):
    normalized_names = {
        key for key in map(name_key, spellings(awards_of(any_tables))) if len(key) >= 10
    }
    assert_rows(
        investigations.similar_vendor_names(spark, any_tables),
        brute_force.close_pairs(normalized_names),
    )


def test_splitting_oversized_blocks_preserves_all_pairs(spark):
    rng = Random(5)

    def make_token(*lengths):
        return "".join(rng.choices("AB𠮷", k=rng.choice(lengths)))

    texts = {make_token(0, 1, 2, 3, 4, 5, 6) for _ in range(150)}
    texts |= {
        f"{make_token(0, 1)}SUPPLIER{make_token(2, 3, 4, 5)}INC{make_token(0, 1)}"
        for _ in range(300)
    }
    pairs_df = find_similar_pairs(
        make_df(spark, [(text,) for text in texts], "text string"), crowd=4
    )
    assert_rows(pairs_df, brute_force.close_pairs(texts))


def test_comparison_partitions_scale_beyond_session_default(spark, monkeypatch):
    original_compare = similarity._compare
    partition_counts = []

    def spy_on_compare(blocks_df):
        partition_counts.append(original_compare(blocks_df).rdd.getNumPartitions())
        return original_compare(blocks_df)

    monkeypatch.setattr(similarity, "_compare", spy_on_compare)
    monkeypatch.setattr(similarity, "_ROWS_PER_TASK", 100)
    default_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    texts = {
        f"{i:03}" * 4 + suffix
        for i in range(2 * default_partitions)
        for suffix in ("", "S")
    }
    assert_rows(
        find_similar_pairs(make_df(spark, [(text,) for text in texts], "text string")),
        brute_force.close_pairs(texts),
    )
    assert partition_counts[0] > 1.5 * default_partitions


def test_identity_clusters(spark, any_tables, awards_of):
    name_counts = spellings(awards_of(any_tables))
    valid_awards = [
        a
        for a in awards_of(any_tables)
        if a.vendor_name in name_counts and a.contract_id and a.agency_name is not None
    ]
    awards_by_contract = group_by(
        valid_awards, lambda award: (award.contract_id, award.agency_name)
    )
    vendor_groups = {
        frozenset(award.vendor_name for award in awards)
        for awards in awards_by_contract.values()
    }
    expected = [
        (
            name,
            min(cluster),
            len(cluster),
            sum(name_counts[member] for member in cluster),
        )
        for cluster in brute_force.merge_overlapping_groups(
            [*group_by(name_counts, name_key).values(), *vendor_groups]
        )
        for name in cluster
    ]
    assert_rows(investigations.vendor_identity_clusters(spark, any_tables), expected)


def test_connected_components_on_long_path_and_star_graphs(spark):
    edges = [(f"chain{i}", f"chain{i + 1}") for i in range(1000)] + [
        ("hub", f"spoke{i}") for i in range(500)
    ]
    component_rows = connected_components(
        make_df(spark, [*edges, ("alone", "alone")], "a string, b string")
    ).collect()
    components = [
        {row.node for row in rows}
        for rows in group_by(component_rows, lambda row: row.component).values()
    ]
    assert sorted(components, key=len) == sorted(
        brute_force.merge_overlapping_groups(edges), key=len
    )


def test_iterative_spike_removal(spark, any_tables, awards_of):
    awards_by_agency = group_by(awards_of(any_tables), lambda award: award.agency_name)
    expected = [
        (
            agency,
            *brute_force.remove_spikes_iteratively([award.amount for award in awards]),
        )
        for agency, awards in awards_by_agency.items()
    ]
    assert_rows(investigations.spike_baseline_peeling(spark, any_tables), expected)


def test_spike_removal_is_exact_for_summarized_agencies(spark):
    rng = Random(2)
    cents_by_agency = {
        "long tail": [1 + int(rng.lognormvariate(14, 3)) for _ in range(6000)],
        None: [100_000] * 1000 + [rng.randrange(598_000, 602_000) for _ in range(250)],
        "all equal": [700] * 50,
    }
    amounts = {
        agency: [Decimal(value) / 100 for value in values]
        for agency, values in cents_by_agency.items()
    }
    awards = [
        make_raw_award("key", agency, amount=amount)
        for agency, values in amounts.items()
        for amount in values
    ]
    expected = [
        (agency, *brute_force.remove_spikes_iteratively(values))
        for agency, values in amounts.items()
    ]
    assert_rows(
        iteratively_remove_spikes(make_cleaned_df(spark, awards), exact_up_to=10),
        expected,
    )


def test_risk_rank(spark, any_tables, awards_of):
    assert_rows(
        investigations.vendor_agency_risk_rank(spark, any_tables),
        brute_force.risk_rank(awards_of(any_tables)),
    )


def test_risk_rank_with_too_many_agencies_to_broadcast(spark, odd, awards_of):
    assert_rows(
        compute_risk_rank(load_scored_awards(spark, odd), broadcast_bytes=0),
        brute_force.risk_rank(awards_of(odd)),
    )


def test_risk_rank_is_zero_without_flagged_awards(spark):
    scored_df = score(make_cleaned_df(spark, [make_raw_award("key")]))
    assert_rows(
        compute_risk_rank(scored_df, steps=2),
        [("vendor", "V", 0.0, 0.0), ("agency", "A", 0.0, 0.0)],
    )
    with pytest.raises(ValueError, match="even"):
        compute_risk_rank(scored_df, steps=3)
