"""Find IP addresses that attack similar sets of accounts."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginrisk.functions.columns import all_not_null
from loginrisk.functions.logins import is_failed_login, has_ip_address
from loginrisk.operators.joins import skew_join
from loginrisk.operators.slices import with_window_measures, position, whole
from loginrisk.sources.scratch import materialize

# MinHash LSH parameters. The number of bands is chosen so that a pair exactly at the similarity threshold is missed
# with probability at most _FALSE_NEGATIVE_RATE; more similar pairs are missed far less often.
_HASHES_PER_BAND = 4
_FALSE_NEGATIVE_RATE = 0.005


def find_similar_sources(
    logins: DataFrame, min_targets: int = 10, min_similarity: float = 0.5
) -> DataFrame:
    """Find IP pairs whose failed-login target sets reach ``min_similarity``, with their exact Jaccard similarity.

    Identical sets are deduplicated before the search, using the lowest IP address as the representative.
    """
    targets = rank_targets(logins, min_targets)
    digest = F.struct(
        *[
            F.bit_xor(F.xxhash64(F.lit(seed), "user_id")).alias(f"half_{seed}")
            for seed in (0, 1)
        ]
    )
    set_digests = materialize(
        targets.groupBy("ip_address", "size").agg(digest.alias("digest"))
    )
    ip_groups = materialize(
        with_window_measures(
            set_digests,
            ["digest"],
            ["ip_address"],
            lowest=whole(F.min, F.col("ip_address")),
        )
    )
    representatives = ip_groups.filter("ip_address = lowest")
    distinct_sets = materialize(
        skew_join(
            targets, representatives, ["ip_address"], "left_semi", spread_by="user_id"
        )
    )

    candidates = materialize(find_candidate_pairs(distinct_sets, min_similarity))
    similarity = _jaccard(
        F.col("shared_users"), F.col("small_size"), F.col("large_size")
    )
    similar_pairs = materialize(
        skew_join(
            _alias_join_side(distinct_sets, "small"),
            candidates,
            ["small"],
            spread_by="user_id",
        )
        .join(_alias_join_side(distinct_sets, "large"), ["large", "user_id"])
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("shared_users"))
        .select("small", "large", "shared_users", similarity.alias("similarity"))
        .filter(F.col("similarity") >= min_similarity)
        .union(representatives.select("ip_address", "lowest", "size", F.lit(1.0)))
    )
    group_members = ip_groups.select("lowest", "ip_address")
    partially_expanded_pairs = materialize(
        skew_join(
            group_members.toDF("small", "one"),
            similar_pairs,
            ["small"],
            spread_by="one",
        )
    )
    ip_columns = [
        F.least("one", "other").alias("ip_a"),
        F.greatest("one", "other").alias("ip_b"),
    ]
    return (
        skew_join(
            group_members.toDF("large", "other"),
            partially_expanded_pairs,
            ["large"],
            spread_by="other",
        )
        .filter("small <> large OR one < other")
        .select(*ip_columns, "shared_users", "similarity")
    )


def rank_targets(logins: DataFrame, min_targets: int) -> DataFrame:
    """Rank each IP's targets, rarest first, adding the set ``size`` and ``left``, the inclusive suffix length."""
    partition_size = whole(F.sum, F.lit(1))
    failures = logins.filter(
        is_failed_login() & has_ip_address() & all_not_null("user_id")
    )
    ip_user_pairs = materialize(failures.select("ip_address", "user_id").distinct())
    with_set_size = with_window_measures(
        ip_user_pairs, ["ip_address"], ["user_id"], size=partition_size
    )
    targets = materialize(with_set_size.filter(F.col("size") >= min_targets))
    with_attacker_count = materialize(
        with_window_measures(
            targets, ["user_id"], ["ip_address"], attackers=partition_size
        )
    )
    ranked = with_window_measures(
        with_attacker_count, ["ip_address"], ["attackers", "user_id"], place=position()
    )
    return materialize(ranked.withColumn("left", F.col("size") - F.col("place") + 1))


def find_candidate_pairs(targets: DataFrame, min_similarity: float) -> DataFrame:
    """Find (smaller, larger) pairs of sets whose MinHash signatures match in at least one LSH band.

    Sets that are merely drawn from the same pool of accounts rarely match. A prefix filter first drops any IP whose
    prefix (its rarest targets) overlaps no other IP's prefix. The filter adds no false negatives, and it prevents
    widely attacked accounts from causing a quadratic number of candidates.
    """
    prefix_targets = targets.filter(F.col("left") / F.col("size") >= min_similarity)
    in_smaller_set_prefix = (
        _jaccard(F.col("left"), F.col("size"), F.col("size")) >= min_similarity
    )
    can_pair = (F.count("*") > 1) & F.bool_or(in_smaller_set_prefix)
    shared_targets = materialize(
        prefix_targets.groupBy("user_id")
        .agg(can_pair.alias("can_pair"))
        .filter("can_pair")
    )
    candidate_ips = skew_join(
        prefix_targets, shared_targets, ["user_id"], "left_semi", spread_by="ip_address"
    ).select("ip_address")

    band_miss_probability = max(
        1 - min_similarity**_HASHES_PER_BAND, _FALSE_NEGATIVE_RATE
    )
    bands = F.sequence(
        F.lit(1),
        F.lit(math.ceil(math.log(_FALSE_NEGATIVE_RATE, band_miss_probability))),
    )
    min_hashes = [
        F.min(F.xxhash64(F.lit(seed), "band", "user_id"))
        for seed in range(_HASHES_PER_BAND)
    ]
    signatures = materialize(
        skew_join(
            targets,
            materialize(candidate_ips.distinct()),
            ["ip_address"],
            "left_semi",
            spread_by="user_id",
        )
        .withColumn("band", F.explode(bands))
        .groupBy("ip_address", "size", "band")
        .agg(F.xxhash64(*min_hashes).alias("signature"))
        .drop("band")
    )
    small, large = (
        signatures.toDF(side, f"{side}_size", "signature")
        for side in ("small", "large")
    )
    return (
        skew_join(small, large, ["signature"], spread_by="small")
        .filter(F.expr("(small_size, small) < (large_size, large)"))
        .filter(F.col("small_size") / F.col("large_size") >= min_similarity)
        .select("small", "large", "small_size", "large_size")
        .distinct()
    )


def _jaccard(intersection_size: Column, size_a: Column, size_b: Column) -> Column:
    return intersection_size / (size_a + size_b - intersection_size)


def _alias_join_side(targets: DataFrame, side: str, *columns: str) -> DataFrame:
    return targets.select(
        "user_id",
        F.col("ip_address").alias(side),
        *[F.col(c).alias(f"{side}_{c}") for c in columns],
    )
