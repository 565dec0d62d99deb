"""Exact set similarity, with sets given as distinct rows of ``scope``, ``set_id`` and ``member``.

Set ids and members are local to their scope, and different scopes are never compared.
"""

import math

from pyspark.sql import DataFrame

from feedloom.functions.sql import exprs
from feedloom.operators.joins import join_lookup
from feedloom.tuning import get_max_task_rows
from feedloom.workspace import stage

# A member this many times more frequent than its set's rarest member would generate too many candidate pairs.
FREQUENT_MEMBER_THRESHOLD = 16

_SET_KEY = ["scope", "set_id"]
_MEMBER_KEY = ["scope", "member"]


def _fingerprint(column: str) -> str:
    """Build a SQL aggregate that computes an order-independent 128-bit hash of a set of distinct values."""
    return f"struct(bit_xor(xxhash64(1, {column})) AS first_half, bit_xor(xxhash64(2, {column})) AS second_half)"


def find_similar_sets(memberships: DataFrame, min_percent: int) -> DataFrame:
    """Return all pairs of sets with a Jaccard similarity of at least ``min_percent`` percent.

    The result has ``scope``, ``set_a`` < ``set_b``, ``size_a``, ``size_b`` and ``shared``. Identical sets are
    compared through one representative, so duplicates cost no more than the output rows they produce.
    """
    sets = memberships.groupBy(*_SET_KEY).agg(
        *exprs("count(*) AS size", f"{_fingerprint('member')} AS content")
    )
    dedup_key = ["scope", "size", "content"]
    representatives = sets.groupBy(*dedup_key).agg(*exprs("min(set_id) AS class_id"))
    classes = stage(
        join_lookup(sets, representatives, dedup_key, "inner").drop("content"),
        "set_classes",
    )

    distinct_sets = classes.where("set_id = class_id").select(*_SET_KEY, "size")
    self_pairs = distinct_sets.selectExpr(
        "scope", "set_id AS small", "set_id AS large", "size AS shared"
    )
    cross_pairs = _find_similar_distinct_sets(
        join_lookup(memberships, distinct_sets, _SET_KEY, "inner"), min_percent
    )

    def get_class_sets(side: str) -> DataFrame:
        return classes.selectExpr(
            "scope", f"class_id AS {side}", f"struct(set_id, size) AS {side}_copy"
        )

    # The second join fans out the rows of the first, so repartition by individual set before it.
    pairs = (
        cross_pairs.unionByName(self_pairs)
        .join(get_class_sets("small"), ["scope", "small"])
        .repartition("small_copy")
    )
    pairs = pairs.join(get_class_sets("large"), ["scope", "large"]).where(
        "small != large OR small_copy < large_copy"
    )
    first = "least(small_copy, large_copy)"
    second = "greatest(small_copy, large_copy)"
    return pairs.selectExpr(
        "scope",
        f"{first}.set_id AS set_a",
        f"{second}.set_id AS set_b",
        f"{first}.size AS size_a",
        f"{second}.size AS size_b",
        "shared",
    )


def _find_similar_distinct_sets(members: DataFrame, min_percent: int) -> DataFrame:
    """Find similar (``small``, ``large``) set pairs using prefix filtering.

    A similar pair has a known minimum overlap relative to the smaller set. A suffix (``held_back``) shorter than that
    can be excluded from the join, and the pair still matches on a prefix member. Suffix members are only checked for
    pairs that could reach the threshold if all of them matched.
    """
    ranked = stage(_mark_frequent_members(members, min_percent), "ranked_members")

    def alias_side(df: DataFrame, side: str) -> DataFrame:
        return df.selectExpr(*_MEMBER_KEY, f"set_id AS {side}", f"size AS {side}_size")

    def is_similar(overlap: str) -> str:
        return f"({overlap}) * {100 + min_percent} >= {min_percent} * (small_size + large_size)"

    pair_key = ["scope", "small", "large"]
    suffixes = alias_side(ranked.where("held_back"), "small").drop("small_size")
    prefix_overlaps = (
        _salted_join(
            alias_side(ranked.where("NOT held_back"), "small"),
            alias_side(ranked, "large"),
        )
        .where(
            f"array(small_size, small) < array(large_size, large) AND {is_similar('small_size')}"
        )
        .groupBy(*pair_key, "small_size", "large_size")
        .agg(*exprs("count(*) AS met"))
    )
    with_suffix_sizes = join_lookup(
        prefix_overlaps, suffixes.groupBy("scope", "small").count(), ["scope", "small"]
    )
    candidates = stage(
        with_suffix_sizes.where(is_similar("met + coalesce(count, 0)")).drop("count"),
        "candidate_pairs",
    )
    suffix_overlaps = (
        candidates.select(*pair_key)
        .join(suffixes, ["scope", "small"])
        .join(alias_side(ranked, "large"), [*_MEMBER_KEY, "large"], "left_semi")
        .groupBy(*pair_key)
        .count()
    )
    scored = candidates.join(suffix_overlaps, pair_key, "left").selectExpr(
        "*", "met + coalesce(count, 0) AS shared"
    )
    return scored.where(is_similar("shared")).select(*pair_key, "shared")


def _salted_join(small_sets: DataFrame, large_sets: DataFrame) -> DataFrame:
    """Join on member, salting a frequent member's small sets into buckets and replicating its large sets to each.

    Adaptive query execution would not detect this skew: the join input is modest, and only its output is large.
    """
    sets_per_bucket = math.isqrt(get_max_task_rows(small_sets.sparkSession))
    bucket_counts = small_sets.groupBy(*_MEMBER_KEY).agg(
        *exprs(f"ceil(count(*) / {sets_per_bucket}) AS lanes")
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return join_lookup(df, bucket_counts, _MEMBER_KEY, "inner").selectExpr(
            *df.columns, f"{salt_expr} AS lane"
        )

    salted = add_salt(small_sets, "pmod(xxhash64(small), lanes)")
    replicated = add_salt(large_sets, "explode(sequence(0, lanes - 1))")
    return salted.join(replicated, [*_MEMBER_KEY, "lane"]).drop("lane")


def _mark_frequent_members(members: DataFrame, min_percent: int) -> DataFrame:
    """Return the members that occur in multiple sets, flagging each set's most frequent ones as ``held_back``.

    This stops a member present in every set from generating all pairs. Such members are flagged up to the safe limit
    for prefix filtering. Ordinary members have a lower limit, so that one chance match does not create a candidate.
    """
    frequencies = members.groupBy(*_MEMBER_KEY).agg(*exprs("count(*) AS spread"))
    # Correctness does not depend on which members are flagged, so very large sets are ranked in separate hash buckets.
    partition_clause = f"PARTITION BY scope, set_id, pmod(xxhash64(member), size DIV {get_max_task_rows(members.sparkSession)} + 1)"
    ranked = join_lookup(members, frequencies, _MEMBER_KEY, "inner").selectExpr(
        "*",
        f"row_number() OVER ({partition_clause} ORDER BY spread DESC, member) AS rank",
        f"count(*) OVER ({partition_clause}) AS peers",
        f"min(spread) OVER ({partition_clause}) AS least_spread",
    )
    within_default_limit = f"rank * 100L < {min_percent} * peers"
    within_safe_limit = f"rank * {100 + min_percent}L < {2 * min_percent} * peers"
    in_suffix = f"{within_default_limit} OR {within_safe_limit} AND spread > {FREQUENT_MEMBER_THRESHOLD} * least_spread"
    return ranked.where("spread > 1").selectExpr(
        *_SET_KEY, "member", "size", f"{in_suffix} AS held_back"
    )


def top_cooccurring_members(
    memberships: DataFrame, top_k: int, max_set_size: int
) -> DataFrame:
    """Return each member's ``top_k`` most frequently co-occurring members, with ties broken by lowest member.

    Sets larger than ``max_set_size`` are ignored, which bounds the size of every array built here. The result has
    ``scope``, ``member``, ``place``, ``neighbour`` and ``shared``.

    Members of exactly the same sets form an equivalence class (``twins``) and share their neighbours, which are computed
    for one representative. Only a class's ``top_k + 1`` lowest members can be selected, so only those are candidates.
    """
    eligible_sets = (
        memberships.groupBy(*_SET_KEY)
        .count()
        .where(f"count BETWEEN 2 AND {max_set_size}")
    )
    eligible_memberships = join_lookup(
        memberships, eligible_sets, _SET_KEY, "left_semi"
    )
    fingerprints = eligible_memberships.groupBy(*_MEMBER_KEY).agg(
        *exprs(f"{_fingerprint('set_id')} AS sets")
    )
    classes = fingerprints.groupBy("scope", "sets").agg(
        *exprs("min(member) AS member", "sort_array(collect_list(member)) AS twins")
    )
    classes = stage(classes.drop("sets"), "twins")

    representatives = join_lookup(eligible_memberships, classes, _MEMBER_KEY, "inner")
    candidates = representatives.groupBy(*_SET_KEY).agg(
        *exprs(f"flatten(collect_list(slice(twins, 1, {top_k + 1}))) AS offered")
    )
    top_candidates = (
        representatives.drop("twins")
        .join(candidates, _SET_KEY)
        .selectExpr(*_MEMBER_KEY, "explode(offered) AS neighbour")
        .groupBy(*_MEMBER_KEY, "neighbour")
        .agg(*exprs("count(*) AS shared"))
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY scope, member ORDER BY shared DESC, neighbour) AS rank",
        )
        .where(f"rank <= {top_k + 1}")
        .groupBy(*_MEMBER_KEY)
        .agg(
            *exprs(
                "sort_array(collect_list(struct(rank, neighbour, shared))) AS shortlist"
            )
        )
    )
    neighbours_expr = (
        f"slice(filter(shortlist, entry -> entry.neighbour != member), 1, {top_k})"
    )
    return (
        classes.join(top_candidates, _MEMBER_KEY)
        .selectExpr("scope", "explode(twins) AS member", "shortlist")
        .selectExpr(*_MEMBER_KEY, f"posexplode({neighbours_expr}) AS (place, entry)")
        .selectExpr(
            *_MEMBER_KEY, "place + 1 AS place", "entry.neighbour", "entry.shared"
        )
    )
