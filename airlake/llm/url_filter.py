"""URL allowlist and blocklist filtering that also catches blocked pages served under another URL.

URLs linked by redirects, canonical links or a shared normalised form are *aliases*, grouped by computing connected
components. A URL that matches a rule gets that rule's verdict. Any other URL inherits from its alias group:
it is blocked if at least one alias is blocked and none is explicitly allowed.
"""

import re
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.llm.frames import workspace
from airlake.llm.markup import parse_attributes, tokens
from airlake.llm.ragged import rebatch_by_text_size
from airlake.operators.components import connected_components
from airlake.sources.folders import materialize

ALLOW, BLOCK = "allow", "block"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_TRACKING_PARAM_PATTERN = r"^(?:utm_\w+|fbclid|gclid)=|^$"
_META_REFRESH_PATTERN = re.compile(
    r"""\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]+)""", re.I
)


def extract_host(url: Column) -> Column:
    """Extract the host between the first `://` and the next `/`, `?` or `#`, lowercasing A-Z. Empty if missing."""
    return F.translate(
        F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, 1),
        _UPPER,
        _LOWER,
    )


def extract_path(url: Column) -> Column:
    """Extract the path between the host and the next `?` or `#`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, 2)


def normalise_url(url: Column) -> Column:
    """Normalise a URL so that equivalent URLs compare equal. Returns null unless it is HTTP(S) with a host.

    Forces HTTPS, lowercases the host, and strips user info, default ports, the host's trailing dot, tracking
    parameters and the fragment.
    """
    host = F.regexp_replace(extract_host(url), r"^.*@|\.?(?::(?:80|443)?)?$", "")
    parameters = F.filter(
        F.split(F.regexp_extract(url, _URL_PARTS_PATTERN, 3), "&"),
        lambda param: ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.when(
        F.size(parameters) > 0, F.concat(F.lit("?"), F.array_join(parameters, "&"))
    ).otherwise("")
    path = F.coalesce(F.nullif(extract_path(url), F.lit("")), F.lit("/"))
    return F.when(
        url.rlike(r"(?i)^https?://") & (host != ""),
        F.concat(F.lit("https://"), host, path, query),
    )


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best `rule` and its `verdict` for each distinct `url` matching a rule (`host`, `path`, `verdict`).

    A rule matches its host and all subdomains, by path prefix. The longest rule wins, and ties go to allow rules.
    A null path matches all paths, and rules with a null host or an unknown verdict are skipped.
    Host and path matching are both equi-joins, so this scales to any number of rules, even for a single host.
    """
    host = F.translate(F.col("host"), _UPPER, _LOWER)
    path = F.coalesce("path", F.lit(""))
    valid_rules = rules.filter(
        F.col("host").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK)
    )
    rules = valid_rules.groupBy(host.alias("suffix"), path.alias("prefix")).agg(
        F.min("verdict").alias("verdict")
    )
    prefix_lengths = rules.select(
        "suffix", F.char_length("prefix").alias("length")
    ).distinct()
    max_labels = rules.agg(F.max(F.size(F.split("suffix", r"\.")))).first()[0] or 1

    url = F.col("url")
    url_parts = urls.select(
        url,
        F.split(extract_host(url), r"\.").alias("labels"),
        extract_path(url).alias("path"),
    )
    depths = F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(max_labels)))
    suffix = F.explode(
        F.transform(
            depths, lambda depth: F.array_join(F.slice("labels", -depth, depth), ".")
        )
    )
    candidates = (
        url_parts.withColumn("suffix", suffix)
        .join(prefix_lengths, "suffix")
        .withColumn("prefix", F.left("path", "length"))
    )
    rule = F.concat("suffix", "prefix")
    best_match = F.min(
        F.struct(-F.char_length(rule), "verdict", rule.alias("rule"))
    ).alias("best")
    return (
        candidates.join(rules, ["suffix", "prefix"])
        .groupBy("url")
        .agg(best_match)
        .select("url", "best.rule", "best.verdict")
    )


def extract_alias_edges(pages: DataFrame) -> DataFrame:
    """Return (`url`, `target`) edges for the first canonical link and the first meta refresh of each page."""

    def extract_targets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, "html"):
            targets = map(
                _parse_alias_targets,
                batch["url"].to_pylist(),
                batch["html"].to_pylist(),
            )
            yield pa.record_batch(
                {
                    "url": batch["url"],
                    "targets": pa.array(targets, pa.list_(pa.string())),
                }
            )

    projected = pages.select(
        *(F.col(name).cast("string").alias(name) for name in ("url", "html"))
    )
    candidates = projected.filter(
        F.col("url").isNotNull() & F.col("html").rlike("(?i)canonical|refresh")
    )
    page_targets = candidates.mapInArrow(
        extract_targets, "url STRING, targets ARRAY<STRING>"
    )
    return page_targets.select("url", F.explode("targets").alias("target"))


def _parse_alias_targets(url: str, html: str) -> list[str]:
    refs_by_tag = {}
    for is_end_tag, tag, attribute_text, _ in tokens(html):
        if is_end_tag or tag not in ("base", "link", "meta"):
            continue
        attributes = parse_attributes(attribute_text)
        if tag == "meta":
            is_refresh = attributes.get("http-equiv", "").lower() == "refresh"
            if is_refresh and (
                target := _META_REFRESH_PATTERN.match(attributes.get("content", ""))
            ):
                refs_by_tag.setdefault(tag, target[1].strip())
        elif attributes.get("href") and (
            tag == "base" or "canonical" in attributes.get("rel", "").lower().split()
        ):
            refs_by_tag.setdefault(tag, attributes["href"].strip())
    base_url = _resolve_url(url, refs_by_tag.pop("base", "")) or url
    return [
        target
        for reference in refs_by_tag.values()
        if (target := _resolve_url(base_url, reference))
    ]


def _resolve_url(base_url: str, reference: str) -> str | None:
    try:
        return urljoin(base_url, reference)
    except ValueError:
        return None


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict` and `alias_rule` for each (`page_id`, `url`, `html`) row.

    `rule` is the best match from `match_rules` for the page's own URL. If there is none, `alias_rule` is the rule
    inherited from an alias. Pages with neither are allowed. `redirects` (`url`, `target`) adds crawler redirects to
    the edges extracted from the HTML. Aliases need not appear in `pages`, and chains and cycles can be any length.

    A URL that is null or lacks `://` has an empty host and path and no aliases. Duplicate rows get the same
    verdict, empty input produces empty output, and other columns are ignored.
    """
    url = F.col("url")
    page_urls = pages.select("page_id", url.cast("string").alias("url"))
    with workspace(pages.sparkSession) as staging:
        links = (
            extract_alias_edges(pages)
            if redirects is None
            else extract_alias_edges(pages).union(redirects.select("url", "target"))
        )
        links = staging.keep(
            links.filter(
                normalise_url(url).isNotNull()
                & normalise_url(F.col("target")).isNotNull()
            )
        )
        url_variants = (
            page_urls.select("url")
            .union(links.select(F.explode(F.array("url", "target"))))
            .dropna()
            .distinct()
        )
        url_variants = staging.keep(
            url_variants.withColumn("plain", normalise_url(url))
        )
        # Use generated ids rather than hashes, since a hash collision could merge unrelated alias groups.
        nodes = (
            url_variants.select("plain")
            .dropna()
            .distinct()
            .withColumn("node", F.monotonically_increasing_id())
        )
        nodes = staging.keep(nodes)

        edges = links.select(
            normalise_url(url).alias("plain"),
            normalise_url(F.col("target")).alias("target"),
        )
        edges = edges.join(nodes.toDF("plain", "a"), "plain").join(
            nodes.toDF("target", "b"), "target"
        )
        alias_groups = nodes.join(
            connected_components(staging.keep(edges.select("a", "b"))), "node", "left"
        )
        alias_groups = alias_groups.select(
            "plain", F.coalesce("component", "node").alias("alias_class")
        )

        all_urls = url_variants.union(nodes.select("plain", "plain")).distinct()
        rule_matches = all_urls.join(match_rules(all_urls, rules), "url", "left")
        rule_matches = staging.keep(rule_matches.join(alias_groups, "plain", "left"))
        # Allow sorts before block, so it takes precedence.
        group_verdicts = (
            rule_matches.dropna()
            .groupBy("alias_class")
            .agg(F.min(F.struct("verdict", "rule")).alias("inherited"))
        )
        verdicts = rule_matches.join(group_verdicts, "alias_class", "left").select(
            "url",
            "rule",
            F.coalesce("verdict", "inherited.verdict").alias("verdict"),
            F.when(F.col("rule").isNull(), F.col("inherited.rule")).alias("alias_rule"),
        )
        verdicts = materialize(verdicts.filter("verdict IS NOT NULL"))
    return page_urls.join(verdicts, "url", "left").select(
        "page_id",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        "rule",
        F.coalesce("verdict", F.lit(ALLOW)).alias("verdict"),
        "alias_rule",
    )
