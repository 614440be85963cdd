"""Apply allow and block rules to URLs, and propagate blocks to their aliases.

Redirects and canonical links form an undirected alias graph. Blocking a URL blocks its whole
connected component. Explicitly allowed URLs are excluded from the graph: they neither inherit nor
propagate a block, so a block can't spread through a link to a trusted page.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.llm.components import connected_components
from tillmart.llm.words import ascii_lower
from tillmart.operators.joins import join_lookup
from tillmart.workspace import materialize

ALLOW, BLOCK = "allow", "block"

# Captures the scheme, host, path and query of a URL.
_URL_PATTERN = r"(?s)^(.*?)://([^/?#]*)([^?#]*)([^#]*)"
_CANONICAL_LINK_PATTERN = r"""(?i)<link\b(?=[^<>]*\srel\s*=\s*["']?canonical\b)[^<>]*\shref\s*=\s*["']?([^"'\s>]+)"""
_META_REFRESH_PATTERN = (
    r"""(?i)<meta\b(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)[^<>]*?[;,]\s*url\s*=\s*["']?"""
    r"""([^"'\s>]+)"""
)


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Parse rules like ``(BLOCK, "example.org/private/")`` into ``host``, ``path``, ``verdict``."""
    rows = (
        F.struct(
            F.lit(host).alias("host"), F.lit(slash + path).alias("path"), F.lit(verdict)
        )
        for verdict, (host, slash, path) in (
            (v, rule.partition("/")) for v, rule in rules
        )
    )
    rule_array = F.array(*rows).cast(
        "array<struct<host: string, path: string, verdict: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(rule_array))


def extract_aliases(pages: DataFrame) -> DataFrame:
    """Extract ``url`` and ``target`` pairs from canonical links and meta refreshes in ``html``."""
    links = F.array(
        *(
            F.regexp_extract("html", pattern, 1)
            for pattern in (_CANONICAL_LINK_PATTERN, _META_REFRESH_PATTERN)
        )
    )
    page_links = pages.select("url", F.explode(links).alias("link")).filter(
        "link != ''"
    )
    link = F.replace("link", F.lit("&amp;"), F.lit("&"))
    return page_links.select("url", _resolve_link(link, F.col("url")).alias("target"))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_by`` per row.

    A rule matches its host and all subdomains by path prefix. The longest matching rule applies,
    with ties going to allow rules. An unmatched URL is allowed unless the ``url`` and ``target``
    pairs in ``aliases`` connect it to a blocked URL, crawled or not; ``blocked_by`` is the first
    such URL in sort order. Scheme and host are case-insensitive, and fragments are ignored.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Rules and aliases
    containing nulls are ignored, duplicate rows are kept, and other columns are ignored.
    """
    pages = pages.select("page_id", _normalise_url("url").alias("address"))
    edges = aliases.select(
        _normalise_url("url").alias("a"), _normalise_url("target").alias("b")
    )
    edges = materialize(edges.filter("a != b").distinct())
    all_urls = (
        pages.select("address")
        .union(edges.select(F.explode(F.array("a", "b"))))
        .dropna()
    )
    rule_matches = materialize(_match_best_rules(all_urls, rules))

    allowed_urls = rule_matches.filter(F.col("verdict") == ALLOW).select("address")
    for endpoint in ("a", "b"):
        edges = join_lookup(edges, allowed_urls.toDF(endpoint), endpoint, "left_anti")
    components = connected_components(edges).toDF("address", "group")
    blocked_components = (
        components.join(rule_matches.filter(F.col("verdict") == BLOCK), "address")
        .groupBy("group")
        .agg(F.min("address").alias("blocked_by"))
    )
    blocked_aliases = join_lookup(components, blocked_components, "group").join(
        rule_matches, "address", "left_anti"
    )
    verdicts = rule_matches.unionByName(
        blocked_aliases.select("address", F.lit(BLOCK).alias("verdict"), "blocked_by"),
        allowMissingColumns=True,
    )
    return join_lookup(pages, verdicts, "address", "left").select(
        "page_id",
        _extract_url_part("address", 2).alias("host"),
        _extract_url_part("address", 3).alias("path"),
        "rule",
        F.coalesce("verdict", F.lit(ALLOW)).alias("verdict"),
        "blocked_by",
    )


def _match_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-priority ``rule`` and its ``verdict`` for each matched ``address``."""
    rules = rules.select(
        ascii_lower("host").alias("domain"), "path", "verdict"
    ).dropna()
    rules = rules.filter(F.col("verdict").isin(ALLOW, BLOCK))
    # Host suffixes with more labels than any rule can't match, so don't generate them.
    max_labels = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    host = F.col("host")
    suffixes = F.array(
        *(F.substring_index(host, ".", -n) for n in range(1, max_labels + 1))
    )
    domains = urls.select(
        "address", _extract_url_part("address", 2).alias("host")
    ).select("address", F.explode(F.array_distinct(suffixes)).alias("domain"))
    rule = F.concat("domain", "path").alias("rule")
    priority = F.struct(F.length(rule), F.col("verdict") == ALLOW, rule, "verdict")
    return (
        join_lookup(domains, rules, "domain")
        .filter(_extract_url_part("address", 3).startswith(F.col("path")))
        .groupBy("address")
        .agg(F.max(priority).alias("best"))
        .select("address", "best.rule", "best.verdict")
    )


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, group), F.lit(""))


def _normalise_url(url: str) -> Column:
    """Lowercase the scheme and host and drop the fragment. Return null if ``://`` is missing."""
    origin = ascii_lower(
        F.concat(_extract_url_part(url, 1), F.lit("://"), _extract_url_part(url, 2))
    )
    return F.when(
        F.col(url).contains("://"),
        F.concat(origin, _extract_url_part(url, 3), _extract_url_part(url, 4)),
    )


def _resolve_link(link: Column, base_url: Column) -> Column:
    """Resolve a link to an absolute URL. Only leading dot segments are resolved."""
    scheme, host, path, query = (
        _extract_url_part(base_url, group) for group in range(1, 5)
    )
    origin = F.concat(scheme, F.lit("://"), host)
    dot_segments_pattern = r"^(\.\.?/)*"
    parent_levels = F.regexp_count(
        F.regexp_extract(link, dot_segments_pattern, 0), F.lit(r"\.\.")
    )
    depth = F.greatest(F.regexp_count(path, F.lit("/")) - parent_levels, F.lit(0))
    directory = F.call_function("substring_index", path, F.lit("/"), depth)
    return (
        F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), F.concat(scheme, F.lit(":"), link))
        .when(link.startswith("/"), F.concat(origin, link))
        .when(link.startswith("?"), F.concat(origin, path, link))
        .when(link.startswith("#"), F.concat(origin, path, query))
        .otherwise(
            F.concat(
                origin,
                directory,
                F.lit("/"),
                F.regexp_replace(link, dot_segments_pattern, ""),
            )
        )
    )
