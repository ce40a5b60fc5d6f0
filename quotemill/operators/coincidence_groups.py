"""Group members that repeatedly make identical claims.

A *claim* is any value reported for a *topic*. Two members have an edge if they share a claim on enough
distinct topics, and each group is a connected component. A self-join on claims would be quadratic
in exactly the case of interest, a large group of duplicates, so edges are found in two steps:

1. Compare each member only with the smallest member of each claim. This is linear, and it
   already connects members that copy the same source.
2. Compare the remaining candidates: members that share two of their rarer claims but are not yet in the same group.

The result is identical to that of an all-pairs comparison.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.components import connected_components
from quotemill.operators.joins import Lookup, salted_join, split_join
from quotemill.operators.key_filter import KeyFilter
from quotemill.operators.ranking import top_n_per_group
from quotemill.session import small_tasks
from quotemill.workspace import materialize, release

_CLAIM_KEY = ["topic", "claim"]


def find_coincidence_groups(claims: DataFrame, min_topics: int) -> DataFrame:
    """Return each connected ``member`` with its ``group`` (the group's smallest member) and ``group_size``.

    ``claims`` must have the non-null columns ``member``, ``topic`` and ``claim``. Duplicate rows are allowed.
    """
    shared_claims = _find_shared_claims(claims)
    claim_stats = shared_claims.groupBy(*_CLAIM_KEY).agg(
        F.min("member").alias("partner"), F.count("*").alias("crowd")
    )
    representatives = Lookup.of(claim_stats, _CLAIM_KEY)
    matches = representatives.join(shared_claims).filter(
        F.col("member") != F.col("partner")
    )
    groups = _assign_groups(_build_edges(matches, min_topics))
    # If no claim has more than two members, the first step has already compared every pair.
    if representatives.table.filter(F.col("crowd") > 2).isEmpty():
        return groups

    groups = materialize(groups)
    new_edges = materialize(
        _build_edges(
            _find_cross_group_matches(shared_claims, groups, min_topics), min_topics
        )
    )
    if new_edges.isEmpty():
        return groups
    return _assign_groups(
        groups.filter(F.col("member") != F.col("group"))
        .select("member", "group")
        .union(new_edges)
    )


def _find_shared_claims(claims: DataFrame) -> DataFrame:
    """Return the distinct rows whose claim is made by multiple members, usually a small fraction of the input."""
    _, candidates = KeyFilter.of_frequent(claims, _CLAIM_KEY).split(claims)
    with small_tasks(claims.sparkSession):
        distinct_claims = materialize(candidates.distinct())
        shared_keys = (
            distinct_claims.groupBy(*_CLAIM_KEY)
            .count()
            .filter(F.col("count") > 1)
            .select(*_CLAIM_KEY)
        )
        shared_claims = materialize(
            Lookup.of(shared_keys, _CLAIM_KEY).join(distinct_claims)
        )
    release(distinct_claims)
    return shared_claims


def _build_edges(matches: DataFrame, min_topics: int) -> DataFrame:
    topic_counts = matches.groupBy("member", "partner").agg(
        F.count_distinct("topic").alias("topics")
    )
    return topic_counts.filter(F.col("topics") >= min_topics).select(
        "member", "partner"
    )


def _assign_groups(edges: DataFrame) -> DataFrame:
    components = connected_components(edges).toDF("member", "group")
    group_sizes = components.groupBy("group").agg(F.count("*").alias("group_size"))
    return split_join(components, group_sizes, ["group"]).select(
        "member", "group", "group_size"
    )


def _find_cross_group_matches(
    shared_claims: DataFrame, groups: DataFrame, min_topics: int
) -> DataFrame:
    """Return all shared claims for each candidate pair of members from different groups."""
    # Members are only matched against groups ranked higher by (size, id), so a large group is never self-joined.
    group_rank = F.struct(
        F.coalesce("group_size", F.lit(1)), F.coalesce("group", "member")
    )
    ranked = materialize(
        split_join(shared_claims, groups, ["member"], "left").select(
            *_CLAIM_KEY, "member", group_rank.alias("standing")
        )
    )
    claim_stats = ranked.groupBy(*_CLAIM_KEY).agg(
        F.max("standing").alias("top_standing"), F.count("*").alias("crowd")
    )
    cross_group_claims = materialize(
        split_join(ranked, claim_stats, _CLAIM_KEY).filter(
            F.col("standing") < F.col("top_standing")
        )
    )

    # Prefix filtering: an edge needs min_topics shared topics, so two still match after dropping
    # each member's min_topics - 2 most expensive topics.
    min_overlap = min(2, min_topics)
    costs = cross_group_claims.groupBy("member", "topic").agg(
        F.sum("crowd").alias("cost")
    )
    costliest_topics = top_n_per_group(
        costs, ["member"], [F.desc("cost"), "topic"], min_topics - min_overlap
    )
    probes = split_join(
        cross_group_claims,
        costliest_topics.select("member", "topic"),
        ["member", "topic"],
        "left_anti",
    )

    partners = ranked.select(
        *_CLAIM_KEY,
        F.col("member").alias("partner"),
        F.col("standing").alias("partner_standing")
    )
    matches = salted_join(partners, probes, _CLAIM_KEY).filter(
        F.col("standing") < F.col("partner_standing")
    )
    candidate_pairs = Lookup.of(_build_edges(matches, min_overlap), ["member"])
    candidate_claims = candidate_pairs.multiply(
        cross_group_claims.select(*_CLAIM_KEY, "member"), *_CLAIM_KEY, "member"
    )
    return candidate_claims.join(partners, [*_CLAIM_KEY, "partner"], "left_semi")
