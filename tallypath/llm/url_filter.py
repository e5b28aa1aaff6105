"""URL filtering that propagates blocks to every alias of a blocked URL.

URLs linked by redirects or canonical links form a connected component. A URL that matches a rule keeps that
rule's verdict. An explicit allow takes precedence: an allowed URL neither inherits nor propagates a block.
Any other URL is blocked if its component contains a blocked URL.
"""

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallypath.llm.batches import arrow_schema
from tallypath.llm.columns import (
    ascii_lower,
    bind_once,
    text_or_empty,
    unnest_columns,
    nest_columns,
)
from tallypath.llm.components import connected_components
from tallypath.operators.joins import Lookup
from tallypath.runtime.lineage import materialize, release

# Comments and scripts are matched only to skip the tags inside them.
LINK_TAG_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta|base)\b[^<>]*+>))"
REFRESH_TARGET_PATTERN = r"""\s*[\d.]*\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']+)["']?\s*"""
LINK_SCHEMA = "src string, dst string"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if there is no `://`."""
    return ascii_lower(F.regexp_extract(url, "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def extract_declared_links(pages: DataFrame) -> DataFrame:
    """Extract canonical links and meta refresh redirects from `pages (url, html)` as `(src, dst)`.

    Targets are resolved to absolute URLs. The full HTML is searched, without truncation. A page with a null
    `url` or `html` yields no links.
    """
    output_schema = arrow_schema(LINK_SCHEMA)

    def resolve_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["url"].to_pylist(), batch["tags"].to_pylist())
            links = [
                {"src": url, "dst": target}
                for url, tags in rows
                for target in _extract_link_targets(url, tags)
            ]
            yield pa.RecordBatch.from_pylist(links, output_schema)

    tags = F.array_remove(
        F.regexp_extract_all(text_or_empty("html"), F.lit(LINK_TAG_PATTERN), 1), ""
    )
    candidate_pages = pages.filter(
        F.col("url").isNotNull() & text_or_empty("html").rlike("(?i)canonical|refresh")
    )
    return candidate_pages.select(
        text_or_empty("url").alias("url"), tags.alias("tags")
    ).mapInArrow(resolve_links, LINK_SCHEMA)


def filter_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Evaluate each row's `url` against the rules and add `host`, `path`, `rule`, `verdict` and `blocked_by`.

    `rules` has the columns `(host, path, verdict)`, where the verdict is `allow` or `block`. A rule matches its
    host and all subdomains by path prefix. The longest match wins, and `allow` wins ties. `links (src, dst)`
    contains URLs from `extract_declared_links` or crawler redirects, which need not appear in `pages`. Scheme and
    fragment are ignored when comparing URLs. `blocked_by` is the rule that caused a block inherited from an alias.

    A URL that is null or has no `://` has an empty host and path and no aliases, and is allowed. Duplicate rows
    get the same result, and empty input returns no rows.
    """
    nested_pages = nest_columns(pages, address=_normalize_url("url"))
    links = links.select(
        _normalize_url("src").alias("src"), _normalize_url("dst").alias("dst")
    )
    links = materialize(
        links.filter("src != '' AND dst != '' AND src != dst").distinct()
    )
    addresses = nested_pages.select("address").union(
        links.select(F.explode(F.array("src", "dst")))
    )
    rule_matches = materialize(_match_longest_rules(addresses.distinct(), rules))

    propagating_links = links
    for endpoint in ("src", "dst"):
        propagating_links = propagating_links.join(
            rule_matches.filter("verdict = 'allow'").selectExpr(
                f"address AS {endpoint}"
            ),
            endpoint,
            "left_anti",
        )
    aliases = connected_components(propagating_links).withColumnRenamed(
        "node", "address"
    )
    blocking_rules = materialize(
        aliases.join(rule_matches, "address")
        .groupBy("component")
        .agg(F.min("rule").alias("cause"))
    )
    decisions = materialize(
        rule_matches.join(
            aliases.join(blocking_rules, "component").drop("component"),
            "address",
            "full",
        )
    )
    release(links, rule_matches, blocking_rules)
    return unnest_columns(
        nested_pages.join(decisions, "address", "left"),
        host=url_host(F.col("address")),
        path=url_path(F.col("address")),
        rule=F.col("rule"),
        verdict=F.coalesce(
            "verdict", F.when(F.col("cause").isNull(), "allow").otherwise("block")
        ),
        blocked_by=F.when(F.col("rule").isNull(), F.col("cause")),
    )


def _normalize_url(col_name: str) -> Column:
    """Strip the scheme name and fragment from a URL, keeping `://`, and lowercase the host."""
    url = text_or_empty(col_name)
    path_and_query = F.regexp_extract(url, "://[^/?#]*([^#]*)", 1)
    return F.when(
        url.contains("://"), F.concat(F.lit("://"), url_host(url), path_and_query)
    ).otherwise("")


def _match_longest_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return `(address, rule, verdict)` for each address's longest matching rule, joining on host suffixes."""
    rules_by_domain = Lookup(
        rules.filter(F.col("verdict").isin("allow", "block") & (F.col("host") != ""))
        .select(
            ascii_lower(F.col("host")).alias("domain"),
            text_or_empty("path").alias("prefix"),
            "verdict",
        )
        .distinct(),
        "domain",
    )
    max_labels = (
        rules_by_domain.rows.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0]
        or 1
    )
    address = F.col("address")

    def domain_suffixes(host: Column) -> Column:
        return F.array_distinct(
            F.array(
                *(
                    F.substring_index(host, ".", -n_labels)
                    for n_labels in range(1, max_labels + 1)
                )
            )
        )

    candidates = addresses.select(
        "address",
        F.explode(bind_once(url_host(address), domain_suffixes)).alias("domain"),
    )
    rule = F.concat("domain", "prefix").alias("rule")
    return (
        rules_by_domain.join(candidates)
        .filter(url_path(address).startswith(F.col("prefix")))
        .groupBy("address")
        .agg(F.min(F.struct(-F.length(rule), "verdict", rule)).alias("best"))
        .select("address", "best.rule", "best.verdict")
    )


def _extract_link_targets(url: str, tags: list[str]) -> Iterator[str]:
    """Yield the absolute canonical and refresh targets in a page's tags, skipping invalid URLs."""
    parsed_tags, parser = [], HTMLParser()
    parser.handle_starttag = lambda tag, attr_pairs: parsed_tags.append(
        (tag, {name: value or "" for name, value in attr_pairs})
    )
    parser.feed("".join(f"<{tag}" for tag in tags))
    base_href = next(
        (
            attrs["href"]
            for tag, attrs in parsed_tags
            if tag == "base" and "href" in attrs
        ),
        "",
    )
    for tag, attrs in parsed_tags:
        target = None
        if tag == "link" and "canonical" in attrs.get("rel", "").lower().split():
            target = attrs.get("href")
        elif tag == "meta" and attrs.get("http-equiv", "").lower() == "refresh":
            match = re.fullmatch(
                REFRESH_TARGET_PATTERN, attrs.get("content", ""), re.IGNORECASE
            )
            target = match and match[1]
        if target:
            try:
                yield urljoin(urljoin(url, base_href), target.strip())
            except ValueError:
                continue
