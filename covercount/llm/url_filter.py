"""Filter URLs by explicit rules, falling back to the host's link graph scores when no rule matches.

Trust propagates forward from trusted hosts, as in TrustRank (Gyöngyi et al., 2004). Distrust
propagates backward from blocked hosts, as in Anti-TrustRank (Krishnan and Raj, 2006): outbound links
to a bad host are penalized, inbound links from one are not. Uses only built-in Spark expressions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    translate,
    when,
    xxhash64,
)

from covercount.functions.basics import sums
from covercount.llm.columns import join_lookup, unused_column_name
from covercount.operators.joins import broadcast_if_small, skew_safe_join
from covercount.storage.scratch import materialize, open_workspace

ALLOW, BLOCK = "allow", "block"
DAMPING = 0.85
TOLERANCE = 0.01

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+)"""
)
_CHECKPOINT_INTERVAL = 10


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """Such as ``example.org/es/``."""
        return self.host + self.path


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    links: DataFrame | None = None,
    seeds: DataFrame | None = None,
    max_distrust_share: float = 2 / 3,
    min_distrust: float = 0.01,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` for each ``url``.

    The longest matching rule sets the verdict. If none matches, the host is blocked when its
    distrust is at least ``min_distrust`` and exceeds ``max_distrust_share`` of trust plus distrust.
    Each host's seed trust is the fraction of its pages allowed by rules, and its seed distrust is
    the fraction blocked. ``seeds`` can supply extra ``host``, ``trust`` and ``distrust`` rows, such
    as a blocklist. ``links`` defaults to the result of ``extract_hyperlinks`` on the pages' ``html``.

    Distrust is split across a host's inbound links, so a large link farm would dilute it. To prevent
    this, a host also meets ``min_distrust`` if it would do so as the only host linking to a
    distrusted one.

    A URL that is null or lacks ``://`` gets an empty host and path, no rule and no score, and is
    allowed. Block wins ties between rules of equal length. Null html has no links, and long html is
    not truncated. Duplicate rows are counted separately, and no id column is used. Empty input
    returns an empty result.
    """
    labeled_pages = apply_rules(pages, rules)
    seed_scores = (
        labeled_pages.where("host != ''")
        .groupBy("host")
        .agg(
            avg(col("verdict").eqNullSafe(ALLOW).cast("double")).alias("trust"),
            avg(col("verdict").eqNullSafe(BLOCK).cast("double")).alias("distrust"),
        )
    )
    if seeds is not None:
        seed_scores = seed_scores.unionByName(seeds.select(*seed_scores.columns))
    with open_workspace(pages.sparkSession) as workspace:
        edges = workspace.store(
            _build_edges(extract_hyperlinks(pages) if links is None else links)
        )
        restart_scores = workspace.store(_build_restart_scores(seed_scores, DAMPING))
        scores = _run_pagerank(edges, restart_scores, DAMPING, TOLERANCE)
        distrusted_nodes = _find_distrusted_nodes(
            edges, restart_scores, scores, max_distrust_share, min_distrust
        )

    trust, distrust = (coalesce(name, lit(0.0)) for name in ("trust", "distrust"))
    flag_column = unused_column_name(labeled_pages)
    verdict = coalesce(
        "verdict", when(col(flag_column).isNotNull(), BLOCK).otherwise(ALLOW)
    )
    flagged_scores = materialize(
        scores.join(distrusted_nodes.toDF("node", flag_column), "node", "left")
    )
    scored_pages = join_lookup(
        labeled_pages, xxhash64("host"), broadcast_if_small(flagged_scores)
    )
    return scored_pages.withColumns(
        {"verdict": verdict, "trust": trust, "distrust": distrust}
    ).drop(flag_column)


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``host``, ``path``, and the matching ``rule`` and ``verdict`` (null if no rule matches).

    The rules compile to a single expression, which scales to hundreds of rules. Pass longer host
    lists as seeds instead.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    host, path = col("host"), col("path")
    best_match = when(
        lit(False), lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        name = lit(rule.name)
        verdict = lit(rule.verdict)
        best_match = best_match.when(
            is_match, struct(name.alias("rule"), verdict.alias("verdict"))
        )
    parsed_pages = pages.withColumns(
        {"host": _extract_host(), "path": _extract_url_part(2)}
    )
    return parsed_pages.withColumns(
        {"rule": best_match.rule, "verdict": best_match.verdict}
    )


def extract_hyperlinks(pages: DataFrame) -> DataFrame:
    """Return a (``source``, ``target``) host pair for each page and external host it links to."""
    targets = array_distinct(regexp_extract_all("html", lit(_LINKED_HOST_PATTERN)))
    links = pages.select(
        _extract_host().alias("source"), explode_outer(targets).alias("target")
    )
    return links.withColumn("target", _ascii_lower(col("target"))).where(
        "source != target"
    )


def build_domain_links(pages: DataFrame) -> DataFrame:
    """Build bidirectional links between each host and its parent domain, excluding top-level domains.

    This lets scores propagate between hosts of the same site even when no page links them.
    """
    hosts = pages.select(_extract_host().alias("host")).distinct()
    parents = hosts.withColumn(
        "parent", regexp_extract("host", r"^[^.]+\.([^.]+\..+)", 1)
    )
    is_ip_address = col("host").rlike(r"^[\d.:]+$")
    return parents.where((col("parent") != "") & ~is_ip_address).selectExpr(
        "stack(2, host, parent, parent, host) AS (source, target)"
    )


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Run personalised PageRank, propagating ``trust`` forward and ``distrust`` backward.

    Returns both scores per ``node``, the ``xxhash64`` of a host. Links are deduplicated. Scores stay
    on the scale of the seeds, so thresholds are independent of graph size. Each iteration multiplies
    the residual by ``damping``, and iteration stops once it is below ``tolerance`` relative to the
    seeds.
    """
    if not (0 < damping < 1 and 0 < tolerance < 1):
        raise ValueError("damping and tolerance must lie between 0 and 1")
    with open_workspace(links.sparkSession) as workspace:
        edges = workspace.store(_build_edges(links))
        restart_scores = workspace.store(_build_restart_scores(seeds, damping))
        return _run_pagerank(edges, restart_scores, damping, tolerance)


def _build_edges(links: DataFrame) -> DataFrame:
    """Return distinct edges from node ``a`` to node ``b``, excluding self-loops and empty hosts."""
    edges = links.where("source != target AND source != '' AND target != ''")
    return edges.select(
        xxhash64("source").alias("a"), xxhash64("target").alias("b")
    ).distinct()


def _build_restart_scores(seeds: DataFrame, damping: float) -> DataFrame:
    """Return the ``trust`` and ``distrust`` added to each seed ``node`` on every iteration."""
    return seeds.where("host != '' AND (trust > 0 OR distrust > 0)").select(
        xxhash64("host").alias("node"),
        *((col(name) * (1 - damping)).alias(name) for name in ("trust", "distrust")),
    )


def _run_pagerank(
    edges: DataFrame, restart_scores: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    num_iterations = math.ceil(math.log(tolerance) / math.log(damping))
    with open_workspace(edges.sparkSession) as workspace:
        arcs = broadcast_if_small(workspace.store(_build_weighted_arcs(edges, damping)))
        scores, checkpoints = restart_scores, []
        for iteration in range(1, num_iterations + 1):
            contributions = skew_safe_join(arcs, scores, ["node"], "inner").selectExpr(
                "onward", "trust * trust_share", "distrust * distrust_share"
            )
            scores = (
                restart_scores.union(contributions)
                .groupBy("node")
                .agg(*sums("trust", "distrust"))
            )
            if iteration % _CHECKPOINT_INTERVAL == 0:
                scores = workspace.store(scores)
                workspace.free(*checkpoints)
                checkpoints = [scores]
        # Round away floating-point differences caused by summation order.
        rounded = {name: F.round(name, 12) for name in ("trust", "distrust")}
        return materialize(scores.withColumns(rounded))


def _find_distrusted_nodes(
    edges: DataFrame,
    restart_scores: DataFrame,
    scores: DataFrame,
    max_share: float,
    min_distrust: float,
) -> DataFrame:
    """Find mostly distrusted nodes that reach ``min_distrust`` without degree normalization.

    Only hosts whose scores or seeds are mostly distrust propagate it this way, so one bad link on a
    trusted host does not block every host linking to it. Damping at each hop guarantees termination.
    """
    distrust = col("distrust")
    is_distrusted = distrust > (col("trust") + distrust) * max_share
    distrusted_seeds = (
        restart_scores.groupBy("node")
        .agg(*sums("trust", "distrust"))
        .where(is_distrusted)
    )
    candidates = scores.where(is_distrusted).select("node", "distrust")
    frontier = candidates.union(
        scores.join(distrusted_seeds, "node", "left_semi").select("node", "distrust")
    )
    has_increased = col("passed") > distrust
    with open_workspace(edges.sparkSession) as workspace:
        num_updated, checkpoints = None, []
        while num_updated != 0:
            messages = frontier.select(
                col("node").alias("b"), (distrust * DAMPING).alias("passed")
            )
            max_received = (
                skew_safe_join(
                    edges, messages.where(col("passed") >= min_distrust), ["b"], "inner"
                )
                .groupBy(col("a").alias("node"))
                .agg(F.max("passed").alias("passed"))
            )
            state, (num_updated,) = workspace.store_measured(
                candidates.join(max_received, "node", "left"), count_if(has_increased)
            )
            workspace.free(*checkpoints)
            checkpoints = [state]
            candidates = state.select(
                "node", greatest("distrust", "passed").alias("distrust")
            )
            frontier = state.where(has_increased).select(
                "node", col("passed").alias("distrust")
            )
        return materialize(candidates.where(distrust >= min_distrust))


def _build_weighted_arcs(edges: DataFrame, damping: float) -> DataFrame:
    """Emit each edge in both directions, weighted by the score share ``node`` sends to ``onward``."""
    arcs = edges.selectExpr(
        "stack(2, a, b, true, b, a, false) AS (node, onward, is_forward)"
    )
    degrees = arcs.groupBy("node", "is_forward").agg(count("*").alias("degree"))
    weight = damping / col("degree")
    return skew_safe_join(arcs, degrees, ["node", "is_forward"], "inner").select(
        "node",
        "onward",
        when(col("is_forward"), weight).otherwise(0.0).alias("trust_share"),
        when(col("is_forward"), 0.0).otherwise(weight).alias("distrust_share"),
    )


def _extract_host() -> Column:
    return _ascii_lower(_extract_url_part(1))


def _extract_url_part(group: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), _URL_PATTERN, group)


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
