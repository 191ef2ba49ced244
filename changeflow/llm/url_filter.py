"""URL filtering using rules and trust/distrust propagation over the host graph, implemented in Spark SQL.

Trust is personalized PageRank from trusted seed hosts, since good sites rarely link to bad ones.
Distrust is the same algorithm run from blocked seeds on the reversed graph, since linking to bad sites
is suspicious. A host is blocked when distrust makes up most of its total score.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    concat,
    count,
    every,
    explode,
    expr,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from changeflow.llm.support.frames import (
    ROWS_PER_SALT,
    join_skewed_groups,
    get_setting,
    materialize_and_clean_up,
    unpack_rows,
)
from changeflow.storage import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Also match comments and scripts so that anchors inside them are skipped.
_ANCHOR_ATTRIBUTES_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|a(\s[^<>]*)>)"
)
_HREF_HOST_PATTERN = r"""(?i)\shref\s*=\s*["']?(?:https?:)?//([^/?#"'\s]+)"""
_NOFOLLOW_PATTERN = (
    r"""(?i)\srel\s*=\s*["']?[a-z ]{0,100}\b(?:nofollow|sponsored|ugc)\b"""
)
_PARENT_DOMAIN_PATTERN = r"^[^.]+\.([^.]+\..*[a-z])$"
_STEPS_PER_CHECKPOINT = 5


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule name shown in results. When multiple rules match, the longest name takes precedence."""
        return self.host + self.path


@dataclass(frozen=True)
class PropagationConfig:
    """PageRank settings and thresholds for blocking a host.

    Every seed starts with a score of 1, so thresholds are independent of graph size. A non-seed
    host is blocked if its distrust is at least `min_distrust` and distrust / (trust + distrust)
    exceeds `max_distrust_share`.
    """

    damping: float = 0.85
    steps: int = 20
    min_distrust: float = 0.001
    max_distrust_share: float = 0.5


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if absent."""
    return _ascii_lower(
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`. Empty if absent."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def count_pages_by_host(pages: DataFrame, *, url_col: str = "url") -> DataFrame:
    """Return the page count (`size`) for each `host`."""
    return pages.groupBy(url_host(col(url_col)).alias("host")).agg(
        count("*").alias("size")
    )


def extract_hyperlinks(
    pages: DataFrame, *, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Return an edge (`source`, `target`) for each host that a page links to. Null HTML produces no edges.

    Anchors inside comments or scripts, and those marked nofollow, sponsored or ugc, are ignored.
    """
    anchors = regexp_extract_all(html_col, lit(_ANCHOR_ATTRIBUTES_PATTERN), 1)
    followable_anchors = F.filter(
        anchors,
        lambda anchor: anchor.rlike(_HREF_HOST_PATTERN)
        & ~anchor.rlike(_NOFOLLOW_PATTERN),
    )
    targets = transform(
        followable_anchors,
        lambda anchor: _ascii_lower(regexp_extract(anchor, _HREF_HOST_PATTERN, 1)),
    )
    return pages.select(
        url_host(col(url_col)).alias("source"),
        explode(array_distinct(targets)).alias("target"),
    )


def build_domain_links(hosts: DataFrame) -> DataFrame:
    """Build bidirectional edges between each `host` and its parent domain.

    This connects a site's hosts even without hyperlinks. Top-level domains are never parents, and
    IP addresses have no parent.
    """
    host_parents = hosts.select(
        "host", regexp_extract("host", _PARENT_DOMAIN_PATTERN, 1).alias("parent")
    )
    return host_parents.where("parent != ''").selectExpr(
        "stack(2, host, parent, parent, host) AS (source, target)"
    )


def rank_hosts(
    edges: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Return one materialized row (`host`, `trust`, `distrust`, `verdict`) per host reachable from a seed.

    Each `host` in `seeds` keeps its given `verdict`; a host with conflicting verdicts is blocked. Edges
    are deduplicated. Self-loops, and edges or seeds with a null or empty host, are ignored.
    """
    return materialize_and_clean_up(
        edges.sparkSession, lambda: _compute_host_ranks(edges, seeds, config)
    )


def filter_urls(
    pages: DataFrame,
    host_ranks: DataFrame,
    rules: Sequence[UrlRule] = (),
    *,
    url_col: str = "url",
) -> DataFrame:
    """Add or replace the `host`, `path`, `rule`, `verdict`, `trust` and `distrust` columns on every row.

    The longest matching rule takes precedence, with ties going to block rules. If no rule matches, the
    host's verdict in `host_ranks` applies. Hosts unreachable from any seed are allowed, as are URLs that
    are null or have no `://`. Duplicate rows are preserved. Empty input returns no rows.
    """
    url = col(url_col)
    hosts = materialize(
        count_pages_by_host(pages, url_col=url_col).join(host_ranks, "host", "left")
    )
    parsed_df = pages.select(
        struct("*").alias("row"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
    )

    null_rule = lit(None).cast("struct<name: string, verdict: string>")
    rule_matches = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
    ]
    joined_df = join_skewed_groups(
        parsed_df, hosts, ["host"], "path", "left"
    ).withColumn("rule", coalesce(*rule_matches, null_rule))
    return unpack_rows(
        joined_df,
        host=col("host"),
        path=col("path"),
        rule=col("rule.name"),
        verdict=coalesce("rule.verdict", "verdict", lit(ALLOW)),
        trust=coalesce("trust", lit(0.0)),
        distrust=coalesce("distrust", lit(0.0)),
    )


def _compute_host_ranks(
    edges: DataFrame, seeds: DataFrame, config: PropagationConfig
) -> DataFrame:
    valid_seeds = seeds.where((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
    seeds = materialize(
        valid_seeds.groupBy("host").agg(
            every(col("verdict") == ALLOW).alias("trusting")
        )
    )
    # Compute trust and distrust in a single run, using a forward and a reversed copy of every edge.
    valid_edges = (
        edges.where("source != target AND source != '' AND target != ''")
        .select("source", "target")
        .distinct()
    )
    bidirectional_edges = valid_edges.selectExpr(
        "stack(2, true, source, target, false, target, source) AS (trusting, host, next)"
    )
    scores = _personalised_page_rank(materialize(bidirectional_edges), seeds, config)

    hosts = (
        scores.where("score > 0")
        .groupBy("host")
        .agg(
            expr("sum(if(trusting, score, 0)) AS trust"),
            expr("sum(if(trusting, 0, score)) AS distrust"),
        )
    )
    # Round so that floating-point summation order cannot change the verdict of a host exactly at a threshold.
    distrust_share = F.round(col("distrust") / (col("trust") + col("distrust")), 9)
    is_distrusted = (F.round("distrust", 12) >= config.min_distrust) & (
        distrust_share > config.max_distrust_share
    )
    verdict = when(coalesce(~col("trusting"), is_distrusted), BLOCK).otherwise(ALLOW)
    rounded_scores = [F.round(name, 12).alias(name) for name in ("trust", "distrust")]
    return hosts.join(seeds, "host", "left").select(
        "host", *rounded_scores, verdict.alias("verdict")
    )


def _personalised_page_rank(
    edges: DataFrame, seeds: DataFrame, config: PropagationConfig
) -> DataFrame:
    """Compute personalized PageRank by power iteration.

    To limit skew, a high-degree node's edges are salted and its score is replicated once per salt.
    """
    node_keys = ["trusting", "host"]
    num_salts = ceil(count("*") / get_setting(edges.sparkSession, ROWS_PER_SALT))
    degrees = materialize(
        edges.groupBy(*node_keys).agg(
            count("*").alias("size"), num_salts.alias("salts")
        )
    )
    salt = pmod(xxhash64("next"), "salts")
    edge_weight = config.damping / col("size")
    salted_edges = join_skewed_groups(edges, degrees, node_keys, "next").select(
        *node_keys, "next", salt.alias("salt"), edge_weight.alias("share")
    )
    salted_edges = materialize(salted_edges)
    restart_scores = seeds.withColumn("score", lit(1 - config.damping))
    base_df = restart_scores.unionByName(degrees.drop("size"), allowMissingColumns=True)

    def aggregate_scores(df: DataFrame) -> DataFrame:
        return df.groupBy(*node_keys).agg(
            F.sum("score").alias("score"), F.max("salts").alias("salts")
        )

    scores = aggregate_scores(base_df)
    for step in range(1, config.steps + 1):
        salted_scores = scores.where("score > 0").withColumn(
            "salt", explode(sequence(lit(0), col("salts") - 1))
        )
        contributions = salted_scores.join(
            salted_edges, [*node_keys, "salt"]
        ).selectExpr("trusting", "next AS host", "score * share AS score")
        scores = aggregate_scores(
            base_df.unionByName(contributions, allowMissingColumns=True)
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return scores


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
