"""Allow or block pages by URL, including aliases, using only built-in Spark functions.

URLs are first matched against the rules. Redirects and canonical links then group URLs into
connected components of aliases, and a block propagates to every member that matched no rule. An
explicit allow takes precedence over an inherited block, but applies only to the URLs it matches:
otherwise any page could bypass the filter by declaring an allowed URL as canonical.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.llm.graph import connected_components
from txnlens.llm.rows import alias_columns, join_results
from txnlens.llm.urls import (
    normalize_url,
    extract_alias_urls,
    extract_host,
    extract_path,
    resolve_url,
)
from txnlens.llm.words import ascii_lower
from txnlens.operators.joins import lookup_join
from txnlens.schemas import require_columns
from txnlens.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small collection of ``(verdict, host, path)`` rules."""
    rows = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(0, 1, 1, 1).select(F.inline(typed_rows))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` to ``pages (url, html)``.

    A rule ``(verdict, host, path)`` matches URLs on its host or any subdomain by path prefix. A
    null path matches every path; rules without a host or a known verdict are ignored. The longest
    match wins, with ties going to allow. If no rule matches, ``rule`` is null and the page is
    allowed unless it has a ``blocked_alias``: the lexicographically smallest blocked URL in its
    connected component.

    Aliases come from the pages' canonical links and meta refresh tags, and from the crawler's
    ``redirects (source, target)``. They need not appear in ``pages``. A null or malformed URL has
    an empty host and path, no rule and no alias, and is allowed.
    """
    require_columns(pages, ["url", "html"], "The URL filter")
    require_columns(rules, ["verdict", "host", "path"], "The URL filter")
    url = F.col("url").cast("string")
    links = materialize(_build_alias_edges(pages, redirects), "links")
    alias_urls = links.select(F.explode(F.array("source", "target")).alias("url"))
    host_paths = (
        pages.select(url)
        .union(alias_urls)
        .select(*alias_columns(_host_and_path_columns(url)))
    )
    matches = materialize(_match_longest_rules(host_paths, rules), "ruled")
    inherited_blocks = materialize(
        _propagate_blocks(
            links, join_results(alias_urls, matches, _host_and_path_columns(url))
        ),
        "aliases",
    )

    result = join_results(
        pages.withColumns(_host_and_path_columns(url)),
        matches,
        _host_and_path_columns(url),
    )
    result = join_results(result, inherited_blocks, {"node": normalize_url(url)})
    alias_verdict = F.when(F.col("blocked_alias").isNull(), ALLOW).otherwise(BLOCK)
    return result.withColumn("verdict", F.coalesce("verdict", alias_verdict))


def _host_and_path_columns(url: Column) -> dict[str, Column]:
    return {"host": extract_host(url), "path": extract_path(url)}


def _build_alias_edges(pages: DataFrame, redirects: DataFrame | None) -> DataFrame:
    edges = pages.select(
        F.col("url").cast("string").alias("source"),
        F.explode(extract_alias_urls(F.col("html").cast("string"))).alias("target"),
    )
    if redirects is not None:
        require_columns(redirects, ["source", "target"], "The URL filter")
        edges = edges.union(redirects.select("source", "target"))
    return edges.dropna().withColumn(
        "target", resolve_url(F.col("source"), F.col("target"))
    )


def _match_longest_rules(host_paths: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest ``rule`` and its ``verdict`` for each distinct matched ``(host, path)``.

    Each URL is exploded by parent domain and then by the path prefix lengths in that domain's
    rules. Both lookups are equi-joins, so the cost per URL does not grow with the number of rules.
    """
    valid_rules = rules.where(
        F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != "")
    ).select(
        ascii_lower(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        "verdict",
    )
    valid_rules = materialize(valid_rules.distinct(), "rules")
    prefix_lengths = valid_rules.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    max_depth = valid_rules.agg(F.max(_count_host_labels("domain"))).first()[0] or 1

    depths = F.sequence(F.lit(1), F.least(_count_host_labels("host"), F.lit(max_depth)))
    domain = F.call_function(
        "substring_index", F.col("host"), F.lit("."), -F.col("depth")
    )
    domains = host_paths.withColumn("depth", F.explode(depths)).withColumn(
        "domain", domain
    )
    prefixes = (
        lookup_join(
            domains, materialize(prefix_lengths, "rule-lengths"), ["domain"], "inner"
        )
        .withColumn("length", F.explode("lengths"))
        .withColumn("prefix", F.left("path", "length"))
    )
    rule = F.concat("domain", "prefix").alias("rule")
    precedence = F.struct(F.length(rule), F.col("verdict") == ALLOW, rule, "verdict")
    return (
        lookup_join(prefixes, valid_rules, ["domain", "prefix"], "inner")
        .groupBy("host", "path")
        .agg(F.max(precedence).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )


def _count_host_labels(host_col: str) -> Column:
    return F.regexp_count(host_col, F.lit(r"\.")) + 1


def _propagate_blocks(links: DataFrame, url_verdicts: DataFrame) -> DataFrame:
    """Return the ``blocked_alias`` of each normalized URL (``node``) whose component has one."""
    edges = links.select(
        normalize_url(F.col("source")), normalize_url(F.col("target"))
    ).toDF("a", "b")
    components = connected_components(edges)
    blocked_urls = url_verdicts.where(F.col("verdict") == BLOCK)
    blocked_urls = blocked_urls.select(
        normalize_url(F.col("url")).alias("node")
    ).distinct()
    blocked_components = (
        components.join(blocked_urls, "node").groupBy("component").agg(F.min("node"))
    )
    blocked_components = materialize(
        blocked_components.toDF("component", "blocked_alias"), "blocked-classes"
    )
    return lookup_join(components, blocked_components, ["component"], "inner").drop(
        "component"
    )
