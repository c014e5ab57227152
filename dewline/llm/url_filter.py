"""Allowing or blocking pages by rules on their URLs and by the link graph, in built-in functions.

Explicit rules come first. All other pages are judged by their host. Trust flows from trusted seed
hosts along links, by personalised PageRank. Distrust flows from blocked seeds against the links, to
the hosts that point at them. See Gyöngyi et al., "Combating Web Spam with TrustRank" (VLDB 2004),
and Krishnan and Raj, "Web Spam Detection with Anti-Trust Rank" (AIRWeb 2006).

A URL's host is what follows the first `://` up to a `/`, `?` or `#`, with A to Z in lower case. Its
path follows up to a `?` or `#`. Both are empty if the URL is null or has no `://`; such a page has
no part in the graph and is allowed. Null html has no links. Every row is judged, so ids may be null
or repeated. Other columns are ignored, and no rows give no rows.
"""

import re
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.llm.columns import indices
from dewline.llm.scratch import materialize_compact
from dewline.operators.lookup import Lookup

ALLOW, BLOCK = "allow", "block"
# The usual categories of blocklists. A host with one of these words in its name is a blocked seed.
BLOCKED_WORDS = tuple(
    "adult porn xxx casino poker bets betting pills warez malware phishing spam ads".split()
)
# The edges of a host with more are joined in several tasks.
EDGES_PER_TASK = 100_000
STEPS_PER_TABLE = 5

_URL = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST = (
    r"""(?i)<a(?=\s)[^<>]*?\shref\s*+=\s*+["']?(?:https?:)?//([^/?#"'<>\s]+)"""
)


class Rule(NamedTuple):
    """A verdict for the paths that start with `path`, on `host` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    seeds: DataFrame | None = None,
    threshold: float = 0.1,
    site_weight: float = 0.5,
    steps: int = 20,
) -> DataFrame:
    """Judge each page (`page_id`, `url`, `html`).

    Returns `page_id`, `host`, `path`, the `rule` that fits, the `verdict`, and the host's `trust`
    and `distrust`. The longest rule wins, and of equally long ones the first. Without a rule, a
    page is blocked if its host is a blocked seed or if distrust exceeds trust by `threshold`, where
    each seed starts with 1. `seeds` has a `host` and a `verdict`; by default they are
    `derived_seeds`.
    """
    ruled = pages.select(
        "page_id", url_host().alias("host"), url_path().alias("path")
    ).withColumn("fit", _best_matching_rule(rules))
    seeds = (
        derive_seed_hosts(ruled) if seeds is None else seeds.select("host", "verdict")
    )
    seeds = materialize_compact(seeds.filter(F.col("host") != "").distinct())
    ranks = personalized_pagerank(build_host_edges(pages, site_weight), seeds, steps)

    def total(verdict: str) -> Column:
        return F.sum(F.when(F.col("verdict") == verdict, F.col("rank")))

    hosts = ranks.groupBy("host").agg(
        total(ALLOW).alias("trust"),
        total(BLOCK).alias("distrust"),
        F.bool_or(F.col("is_seed") & (F.col("verdict") == BLOCK)).alias("is_blocked"),
    )
    # Rounding keeps the order of a sum from deciding a host that is just at the threshold.
    trust, distrust = (F.round(F.zeroifnull(name), 9) for name in ("trust", "distrust"))
    suspect = F.col("is_blocked") | (distrust - trust >= threshold)
    return (
        Lookup(materialize_compact(hosts), ["host"])
        .join(ruled, "left")
        .select(
            "page_id",
            "host",
            "path",
            "fit.rule",
            F.coalesce("fit.verdict", F.when(suspect, BLOCK), F.lit(ALLOW)).alias(
                "verdict"
            ),
            trust.alias("trust"),
            distrust.alias("distrust"),
        )
    )


def derive_seed_hosts(
    ruled: DataFrame, blocked_words: Sequence[str] = BLOCKED_WORDS
) -> DataFrame:
    """Hosts named with a blocked word, and hosts most of whose pages the rules allow or block."""
    words = "|".join(map(re.escape, blocked_words))

    def most(verdict: str) -> Column:
        return 2 * F.count_if(F.col("fit.verdict") == verdict) > F.count("*")

    named = (
        F.col("host").rlike(f"(?<![a-z])(?:{words})(?![a-z])")
        if words
        else F.lit(False)
    )
    verdict = F.when(named | most(BLOCK), BLOCK).when(most(ALLOW), ALLOW)
    return ruled.groupBy("host").agg(verdict.alias("verdict")).dropna()


def build_host_edges(pages: DataFrame, site_weight: float = 0.5) -> DataFrame:
    """One edge (`source`, `target`, `weight`) for each pair of hosts that is linked, however often.

    A hyperlink weighs 1. A host is also tied both ways to its site, the last two labels of its
    name, with `site_weight`. So a site whose subdomains are mostly blocked taints the others.
    """
    host = F.col("host")
    site = F.substring_index("host", ".", -2)

    def edge(source: Column, target: Column, weight: float) -> Column:
        return F.struct(
            source.alias("source"),
            target.alias("target"),
            F.lit(float(weight)).alias("weight"),
        )

    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    linked = F.array_distinct(F.regexp_extract_all(html, F.lit(_LINKED_HOST)))
    links = F.transform(linked, lambda target: edge(host, _ascii_lower(target), 1))
    ties = F.array(edge(host, site, site_weight), edge(site, host, site_weight))
    has_site = host.rlike(r"\.[a-z]+$")
    return (
        pages.select(url_host().alias("host"), "html")
        .select(F.inline(F.concat(links, F.when(has_site, ties).otherwise(F.array()))))
        .filter("source != target AND source != '' AND weight > 0")
        .groupBy("source", "target")
        .agg(F.max("weight").alias("weight"))
    )


def personalized_pagerank(
    edges: DataFrame, seeds: DataFrame, steps: int, damping: float = 0.85
) -> DataFrame:
    """Personalised PageRank for both verdicts: `verdict`, `host`, `rank` and `is_seed`.

    In each step a seed gets 1, and every host divides `damping` times its rank among its edges,
    each of which passes on its `weight` of that. Distrust uses the reversed edges.
    """
    node = ["verdict", "host"]

    def arc(verdict: str, start: str, end: str) -> Column:
        ends = F.col(start).alias("host"), F.col(end).alias("to")
        return F.struct(F.lit(verdict).alias("verdict"), *ends, "weight")

    both_ways = F.array(arc(ALLOW, "source", "target"), arc(BLOCK, "target", "source"))
    arcs = materialize_compact(edges.select(F.inline(both_ways)))
    nodes = materialize_compact(
        arcs.select(*node, F.lit(False).alias("is_seed"))
        .unionByName(seeds.withColumn("is_seed", F.lit(True)))
        .groupBy(node)
        .agg(
            F.count_if(~F.col("is_seed")).alias("degree"),
            F.bool_or("is_seed").alias("is_seed"),
        )
    )
    slices = F.ceil(F.col("degree") / EDGES_PER_TASK)
    shares = materialize_compact(
        Lookup(nodes.drop("is_seed"), node)
        .join(arcs)
        .select(
            *node,
            F.pmod(F.xxhash64("to"), slices).alias("slice"),
            "to",
            (damping * F.col("weight") / F.col("degree")).alias("share"),
        )
    )

    ranks = start = nodes.withColumn("rank", F.col("is_seed").cast("double"))
    for step in range(1, steps + 1):
        received = (
            ranks.filter(F.col("rank") > 0)
            .withColumn("slice", F.explode(indices(slices)))
            .join(shares, [*node, "slice"])
            .select(
                "verdict",
                F.col("to").alias("host"),
                F.expr("rank * share").alias("rank"),
            )
        )
        ranks = (
            start.unionByName(received, allowMissingColumns=True)
            .groupBy(node)
            .agg(
                F.max("degree").alias("degree"),
                F.bool_or("is_seed").alias("is_seed"),
                F.sum("rank").alias("rank"),
            )
        )
        if step % STEPS_PER_TABLE == 0:
            ranks = materialize_compact(ranks)
    return ranks.filter(F.col("rank") > 0).drop("degree")


def url_host() -> Column:
    """The host of the column `url`."""
    return _ascii_lower(_extract_url_part(1))


def url_path() -> Column:
    """The path of the column `url`."""
    return _extract_url_part(2)


def _extract_url_part(group: int) -> Column:
    return F.regexp_extract(
        F.coalesce(F.col("url").cast("string"), F.lit("")), _URL, group
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _best_matching_rule(rules: Sequence[Rule]) -> Column:
    """The `rule` and `verdict` that fit the columns `host` and `path`, or null."""
    host, fits = F.col("host"), []
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}: {rule}")
        on_host = (host == rule.host) | host.endswith(f".{rule.host}")
        found = F.struct(F.lit(rule.host + rule.path), F.lit(rule.verdict))
        fits.append(F.when(on_host & F.col("path").startswith(rule.path), found))
    return F.coalesce(*fits, F.lit(None)).cast("struct<rule: string, verdict: string>")
