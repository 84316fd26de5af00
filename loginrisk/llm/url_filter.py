"""Allow or block pages using URL rules, falling back to the host's link graph scores when no rule matches.

Trust propagates along outbound links from allowed hosts (TrustRank; Gyöngyi et al., 2004). Distrust propagates
backwards from blocked hosts to the hosts that link to them (Anti-TrustRank; Krishnan and Raj, 2006). Both are
personalised PageRank. This module uses only DataFrame functions, so no Python runs on the executors.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loginrisk.functions.columns import evaluate_once
from loginrisk.operators.joins import skew_join
from loginrisk.sources.scratch import materialize, release

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Whitespace quantifiers are possessive to avoid quadratic backtracking.
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#\s"'<>]+)"""
)


@dataclass(frozen=True)
class UrlRule:
    """Assigns ``verdict`` to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a rule's verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host_matches = (F.col("host") == self.host) | F.col("host").endswith(
            f".{self.host}"
        )
        return host_matches & F.col("path").startswith(self.path)


@dataclass(frozen=True)
class PropagationSettings:
    """Settings for trust and distrust propagation.

    Scores are relative to the weight of one seed, so the ``block_from`` threshold is independent of crawl size.
    A host is blocked if its distrust is at least ``block_from`` and exceeds its trust. Scores are multiplied by
    ``damping`` at each hop. Propagation converges when an iteration adds at most ``tolerance`` times the total seed
    score and no host gains more than ``tolerance``. ``link_subdomains`` adds an edge from a host to its parent domain.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    block_from: float = 0.4
    link_subdomains: bool = True

    def __post_init__(self) -> None:
        if not (0 <= self.damping < 1 and self.tolerance > 0):
            raise ValueError(
                "damping must be from 0 to below 1, and the tolerance positive"
            )


def classify_pages(
    pages_df: DataFrame,
    rules: Sequence[UrlRule],
    settings: PropagationSettings = PropagationSettings(),
    listed: DataFrame | None = None,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` for each input row.

    The longest matching rule takes precedence, with block rules winning ties. A host's trust and distrust seeds are
    the fractions of its pages that the rules allow and block. Hosts that appear only as link targets are seeded by
    matching the rules against their root path. ``listed`` (``host``, ``verdict``) supplies additional seeds and can
    be any size. Pages that match no rule are classified by their host's scores.

    A null URL, or one without ``://``, gets an empty host and path, is excluded from the graph and is allowed. Null
    HTML yields no links, and HTML is never truncated. Duplicate rows and rows with a null id are all classified.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    host, path = (
        F.coalesce(F.regexp_extract("url", _HOST_AND_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    linked_hosts = F.array_distinct(
        F.transform(
            F.regexp_extract_all("html", F.lit(_LINKED_HOST_PATTERN)), _ascii_lower
        )
    )
    parsed_cols = [
        evaluate_once(_ascii_lower(host)).alias("host"),
        path.alias("path"),
        linked_hosts.alias("linked"),
    ]
    parsed_df = materialize(
        pages_df.select("page_id", *parsed_cols).withColumn(
            "ruling", _longest_matching_rule(rules)
        )
    )
    seeds_df = _build_seeds_from_rules(parsed_df, rules)
    if listed is not None:
        listed_seeds_df = listed.select(
            _ascii_lower(F.col("host")).alias("host"),
            "verdict",
            F.lit(1.0).alias("score"),
        ).dropna()
        seeds_df = (
            seeds_df.unionByName(listed_seeds_df)
            .groupBy("host", "verdict")
            .agg(F.max("score").alias("score"))
        )
    host_scores_df = propagate_trust(
        _build_host_edges(parsed_df, settings),
        seeds_df.filter(F.col("host") != ""),
        settings,
    )

    trust, distrust = (F.coalesce(name, F.lit(0.0)) for name in ("trust", "distrust"))
    graph_verdict = F.when(
        (distrust >= settings.block_from) & (distrust > trust), BLOCK
    ).otherwise(ALLOW)
    return skew_join(
        parsed_df, host_scores_df, ["host"], "left", spread_by="page_id"
    ).select(
        "page_id",
        "host",
        "path",
        F.col("ruling.rule").alias("rule"),
        F.coalesce("ruling.verdict", graph_verdict).alias("verdict"),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )


def propagate_trust(
    edges_df: DataFrame,
    seeds_df: DataFrame,
    settings: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` reachable from the seeds.

    ``seeds_df`` has columns (``host``, ``verdict``, ``score``), and ``edges_df`` holds distinct (``source``,
    ``target``) pairs. The scores solve ``x = seeds + damping * P'x``, which is personalised PageRank up to a constant
    factor. Each iteration propagates only the previous iteration's score deltas and is materialized in the shared
    scratch folder, so losing an executor requires recomputing at most one iteration.
    """
    node_keys = ["host", "verdict"]
    forward_edge, reverse_edge = (
        F.struct(
            F.col(src_col).alias("host"),
            F.lit(verdict).alias("verdict"),
            F.col(dst_col).alias("receiver"),
        )
        for verdict, src_col, dst_col in (
            (ALLOW, "source", "target"),
            (BLOCK, "target", "source"),
        )
    )
    propagation_edges_df = materialize(
        edges_df.select(F.inline(F.array(forward_edge, reverse_edge)))
    )
    out_degrees_df = materialize(
        propagation_edges_df.groupBy(*node_keys).agg(F.count("*").alias("degree"))
    )

    def get_total_and_max_score(delta_df: DataFrame) -> tuple[float, float]:
        total_score, max_score = delta_df.agg(F.sum("score"), F.max("score")).first()
        return total_score or 0.0, max_score or 0.0

    delta_dfs = [
        materialize(seeds_df.select(*node_keys, F.col("score").cast("double")))
    ]
    seed_total, max_delta = get_total_and_max_score(delta_dfs[0])
    total_delta = seed_total
    while (
        total_delta > settings.tolerance * seed_total or max_delta > settings.tolerance
    ):
        contribution = settings.damping * F.col("score") / F.col("degree")
        contributions_df = (
            delta_dfs[-1]
            .join(out_degrees_df, node_keys)
            .select(*node_keys, contribution.alias("share"))
        )
        by_receiver = skew_join(
            propagation_edges_df, contributions_df, node_keys, spread_by="receiver"
        ).groupBy(F.col("receiver").alias("host"), "verdict")
        delta_dfs.append(materialize(by_receiver.agg(F.sum("share").alias("score"))))
        total_delta, max_delta = get_total_and_max_score(delta_dfs[-1])

    def sum_scores(verdict: str) -> Column:
        # Round so that floating-point summation order cannot change a verdict.
        return F.round(
            F.sum(F.when(F.col("verdict") == verdict, F.col("score")).otherwise(0.0)), 9
        )

    by_host = reduce(DataFrame.unionByName, delta_dfs).groupBy("host")
    host_scores_df = materialize(
        by_host.agg(
            sum_scores(ALLOW).alias("trust"), sum_scores(BLOCK).alias("distrust")
        )
    )
    release(propagation_edges_df, out_degrees_df, *delta_dfs)
    return host_scores_df


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    match_exprs = [
        F.when(
            rule.fits(),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted_rules
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _build_seeds_from_rules(
    parsed_df: DataFrame, rules: Sequence[UrlRule]
) -> DataFrame:
    page_counts_df = parsed_df.groupBy(
        "host", F.col("ruling.verdict").alias("verdict")
    ).count()
    page_fraction = F.col("count") / F.sum("count").over(Window.partitionBy("host"))
    uncrawled_seeds_df = (
        parsed_df.select(F.explode("linked").alias("host"), F.lit("/").alias("path"))
        .distinct()
        .join(page_counts_df, "host", "left_anti")
        .select("host", _longest_matching_rule(rules)["verdict"], F.lit(1.0))
    )
    return (
        page_counts_df.select("host", "verdict", page_fraction.alias("score"))
        .union(uncrawled_seeds_df)
        .dropna(subset="verdict")
    )


def _build_host_edges(parsed_df: DataFrame, settings: PropagationSettings) -> DataFrame:
    """Return distinct host-to-host edges, excluding self-loops.

    Top-level domains and IPv4 addresses are never treated as parent domains.
    """
    targets = F.coalesce("linked", F.array())
    if settings.link_subdomains:
        targets = F.array_append(
            targets, F.regexp_extract("host", r"^[^.]+\.(.+\.[^.\d][^.]*)$", 1)
        )
    source, target = F.col("source"), F.col("target")
    return (
        parsed_df.select(
            F.col("host").alias("source"), F.explode(targets).alias("target")
        )
        .filter((source != "") & (target != "") & (source != target))
        .distinct()
    )
