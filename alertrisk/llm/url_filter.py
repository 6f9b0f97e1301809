"""Allow or block pages by URL, and propagate blocks to the aliases of blocked pages.

Redirects and canonical links identify two URLs as the same page. Their connected components form the
alias groups. This module uses only native DataFrame operations; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertrisk.functions.expressions import aggregate, with_sql_columns
from alertrisk.llm.components import connected_components
from alertrisk.llm.shuffles import skew_aware_join, checkpoint_and_cleanup
from alertrisk.operators.joins import NARROW_ROW_BYTES, attach

ALLOW, BLOCK = "allow", "block"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
# Captures the host, path and query after the first "://".
_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters used only for tracking.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"
# Canonical link and meta refresh tags. Each pattern captures the target URL.
_ALIAS_TAG_PATTERNS = (
    r"""(?i)<link(?=[^<>]*\srel\s*=\s*["']?canonical\b)[^<>]*\shref\s*=\s*["']?\s*([^"'\s<>]+)""",
    r"""(?i)<meta(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)[^<>]*?[;,]\s*url\s*=\s*["']?([^"'\s<>]+)""",
)
# HTML comments and scripts. Tags inside them are plain text and must be ignored.
_COMMENT_OR_SCRIPT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for ``apply_url_rules`` from a short list of (verdict, host, path) tuples."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_array = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(typed_array))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` for each page.

    A rule in ``rules(verdict, host, path)`` matches URLs on its host or any subdomain whose path starts with
    the rule's path. The longest matching rule wins, and ties resolve to allow. A URL with no matching rule is
    blocked if a rule blocks one of its aliases and no rule allows any of them; ``blocked_alias`` is then the
    lexicographically smallest blocked alias. An explicit allow therefore overrides any inherited block.

    Aliases are URLs that differ only in scheme, fragment or tracking parameters, or that are connected by
    canonical links and meta refreshes in the optional ``pages.html`` column, or by
    ``redirects(url, target)``. They do not have to appear in ``pages``.

    A URL that is null or lacks ``://`` has an empty host and path, has no aliases, and is allowed. Duplicate
    rows and null ids are processed normally; rules containing a null are ignored. URLs and pages are never
    truncated, extra columns are ignored, and empty input produces empty output.
    """
    links = _extract_alias_links(pages, redirects)
    page_urls = pages.select("page_id", F.col("url").cast("string"))
    urls = page_urls.select("url").union(
        links.select(F.explode(F.array("url", "target")))
    )
    urls = checkpoint_and_cleanup(
        _match_rules(urls.where("contains(url, '://')").distinct(), rules)
    )

    components = connected_components(
        links.select(
            normalise_url(F.col("url")).alias("a"),
            normalise_url(F.col("target")).alias("b"),
        )
    )
    urls = skew_aware_join(
        urls.withColumn("node", normalise_url(F.col("url"))),
        components,
        ["node"],
        "left",
    )
    urls = with_sql_columns(urls, root="coalesce(root, node)")
    alias_groups = aggregate(
        urls.where("rule IS NOT NULL"),
        ["root"],
        allowed=f"any(verdict = '{ALLOW}')",
        blocked_alias="min(url)",
    )
    urls = skew_aware_join(urls, alias_groups.where("NOT allowed"), ["root"], "left")
    url_verdicts = with_sql_columns(
        urls.where("rule IS NOT NULL OR blocked_alias IS NOT NULL"),
        verdict=f"coalesce(verdict, '{BLOCK}')",
        blocked_alias="if(rule IS NULL, blocked_alias, NULL)",
    )
    page_verdicts = with_sql_columns(
        skew_aware_join(page_urls, url_verdicts, ["url"], "left"),
        verdict=f"coalesce(verdict, '{ALLOW}')",
    )
    url_parts = [host(F.col("url")).alias("host"), path(F.col("url")).alias("path")]
    return page_verdicts.select(
        "page_id", "url", *url_parts, "rule", "verdict", "blocked_alias"
    )


def host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII letters only."""
    return F.translate(_extract_url_part(url, 1), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def normalise_url(url: Column) -> Column:
    """Strip the URL parts that do not identify the page: scheme, fragment and tracking parameters."""
    query_params = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    absolute_path = F.coalesce(F.nullif(path(url), F.lit("")), F.lit("/"))
    return F.concat(
        host(url), absolute_path, F.lit("?"), F.array_join(query_params, "&")
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, group), F.lit(""))


def _extract_alias_links(pages: DataFrame, redirects: DataFrame | None) -> DataFrame:
    """Return distinct pairs of a ``url`` and its absolute redirect or canonical ``target``."""
    html = F.regexp_replace(
        F.col("html").cast("string") if "html" in pages.columns else F.lit(""),
        _COMMENT_OR_SCRIPT_PATTERN,
        "",
    )
    targets = F.concat(
        *(
            F.regexp_extract_all("html", F.lit(pattern))
            for pattern in _ALIAS_TAG_PATTERNS
        )
    )
    links = pages.select(F.col("url").cast("string"), html.alias("html"))
    links = links.select("url", F.explode_outer(targets).alias("target"))
    links = with_sql_columns(links, target="replace(target, '&amp;', '&')")
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    links = links.where("target IS NOT NULL").withColumn(
        "target", _to_absolute_url(F.col("target"), F.col("url"))
    )
    return checkpoint_and_cleanup(
        links.where("contains(url, '://') AND contains(target, '://')").distinct()
    )


def _to_absolute_url(target: Column, base_url: Column) -> Column:
    """Resolve a link against the URL of the page that contains it."""
    origin = F.regexp_extract(base_url, r"(?s)^.*?://[^/?#]*", 0)
    base_dir = F.regexp_extract(path(base_url), r"(?s)^(.*)/", 1)
    root_relative_url = F.when(target.startswith("/"), target).otherwise(
        F.concat(base_dir, F.lit("/"), target)
    )
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(
            target.startswith("//"),
            F.concat(F.substring_index(base_url, "//", 1), target),
        )
        .when(target.startswith("?"), F.concat(origin, path(base_url), target))
        .when(target.startswith("#") | (target == ""), base_url)
        .otherwise(F.concat(origin, _remove_dot_segments(root_relative_url)))
    )


def _remove_dot_segments(root_relative_url: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.array_append(acc, segment))
        )

    url_path = F.regexp_replace(
        F.regexp_extract(root_relative_url, r"^[^?#]*", 0), r"/\.\.?\z", "$0/"
    )
    segments = F.aggregate(
        F.split(url_path, "/"), F.array().cast("array<string>"), apply_segment
    )
    return F.concat(
        F.array_join(segments, "/"),
        F.regexp_extract(root_relative_url, r"(?s)[?#].*", 0),
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best matching ``rule`` and its ``verdict`` to distinct URLs.

    The join keys are each host suffix and the path truncated to each prefix length among that suffix's rules.
    Work per URL therefore does not grow with the rule count, and a host's rules are never collected into one row.
    """
    rules = rules.select(
        "verdict",
        F.translate("host", _UPPER, _LOWER).alias("suffix"),
        F.col("path").alias("prefix"),
    )
    priority_expr = f"struct(length(suffix || prefix), verdict = '{ALLOW}', suffix || prefix AS rule, verdict)"
    rules = checkpoint_and_cleanup(
        aggregate(rules.dropna(), ["suffix", "prefix"], choice=f"max({priority_expr})")
    )
    row_bytes_expr = f"avg({NARROW_ROW_BYTES} + 3 * octet_length(choice.rule))"
    rule_count, max_labels, avg_row_bytes = rules.selectExpr(
        "count(*)", r"max(size(split(suffix, '\\.')))", row_bytes_expr
    ).first()
    size_hints = {"row_bytes": round(avg_row_bytes or 1), "at_most": rule_count}

    urls = urls.select(
        "url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path")
    )
    suffixes_expr = f"array_distinct(transform(sequence(1, {max_labels or 1}), n -> substring_index(host, '.', -n)))"
    url_suffixes = urls.selectExpr("url", "path", f"explode({suffixes_expr}) AS suffix")
    prefix_lengths = rules.selectExpr("suffix", "length(prefix) AS length").distinct()
    candidates = with_sql_columns(
        attach(url_suffixes, prefix_lengths, ["suffix"], "left", **size_hints),
        prefix="left(path, coalesce(length, 0))",
    )
    best_matches = aggregate(
        attach(candidates, rules, ["suffix", "prefix"], "left", **size_hints),
        ["url"],
        best="max(choice)",
    )
    return best_matches.select("url", "best.rule", "best.verdict")
