"""Brute-force reference implementations of the algorithms that cannot be expressed in SQL."""

import unicodedata
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def name_key(name):
    decomposed = unicodedata.normalize("NFKD", name or "")
    return "".join(
        c for c in decomposed if unicodedata.category(c).startswith(("L", "Nd"))
    ).upper()


def is_within_edit_distance(a, b, max_edits):
    """Return whether the Levenshtein distance between ``a`` and ``b`` is at most ``max_edits``."""
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    if not (a and b and max_edits):
        return len(a) + len(b) <= max_edits
    return any(
        is_within_edit_distance(*suffixes, max_edits - 1)
        for suffixes in ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    )


def close_pairs(texts):
    return [
        (a, b, 1 if is_within_edit_distance(a, b, 1) else 2)
        for a, b in combinations(sorted(texts), 2)
        if is_within_edit_distance(a, b, 2)
    ]


def merge_overlapping_groups(groups):
    """Merge groups that share a member and return the resulting disjoint sets."""
    merged = []
    for group in map(set, groups):
        overlapping = [other for other in merged if other & group]
        merged = [other for other in merged if not other & group] + [
            group.union(*overlapping)
        ]
    return merged


def remove_spikes_iteratively(amounts):
    """Return (award count, iterations, first-iteration spikes, later spikes, remaining mean, remaining maximum)."""
    remaining, removed_counts = list(map(Fraction, amounts)), []
    while max(remaining) > (threshold := 3 * sum(remaining) / len(remaining)):
        removed_counts.append(sum(amount > threshold for amount in remaining))
        remaining = [amount for amount in remaining if amount <= threshold]
    return (
        len(amounts),
        len(removed_counts),
        sum(removed_counts[:1]),
        sum(removed_counts[1:]),
        float(threshold / 3),
        float(max(remaining)),
    )


def risk_rank(awards):
    weights = defaultdict(Counter)
    flagged_amounts = Counter()
    for award in awards:
        if award.vendor_name is not None and award.agency_name is not None:
            vendor = ("vendor", award.vendor_name)
            agency = ("agency", award.agency_name)
            weights[vendor][agency] += award.award_amount
            weights[agency][vendor] += award.award_amount
            flagged_amounts[vendor] += award.award_amount * (award.anomaly_score >= 2)
    total_flagged = flagged_amounts.total() or 1
    ranks = seeds = {node: flagged_amounts[node] / total_flagged for node in weights}
    for _ in range(20):
        contributions = Counter()
        for node, neighbours in weights.items():
            total_weight = neighbours.total()
            for neighbour, weight in neighbours.items():
                contributions[neighbour] += ranks[node] * weight / total_weight
        ranks = {
            node: 0.85 * contributions[node] + 0.15 * seeds[node] for node in weights
        }
    return [(*node, seeds[node], ranks[node]) for node in weights]
