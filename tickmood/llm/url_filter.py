"""URL allow and block rules, propagated to aliases through redirects and canonical links."""

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    explode,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    when,
)

from tickmood.functions.columns import ColumnOrName
from tickmood.llm.bloom import without
from tickmood.llm.components import union_find
from tickmood.llm.steps import stored
from tickmood.llm.texts import ascii_lower, configure_python_workers, sanitize_text

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"

_URL = r"://([^/?#]*)([^?#]*)([^#]*)"
# Also match comments, scripts and styles so that tags inside them are skipped.
_LINKING_TAGS = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|style\b.*?(?:</style|\z)"
    r"|((?:link|meta|base)\s[^<>]*+>))"
)
_REFRESH = re.compile(
    r"""\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)""", re.IGNORECASE
)

# URL parts that servers commonly redirect or ignore: userinfo, www or mobile prefixes, trailing
# dots and default ports in the host; index pages or trailing slashes; and tracking parameters.
_HOST_STRIP_PATTERN = r"^(?:[^@]*+@)?(?:(?:www|m)\.(?=[^.]++\.))?|\.?(?::80|:443)?\z"
_PATH_STRIP_PATTERN = r"/(?:index\.(?:html?|php))?\z"
_TRACKING_PARAMS_PATTERN = r"[?&](?:utm_\w+|gclid|fbclid)=[^&]*"


def infer_normalization_aliases(pages: DataFrame) -> DataFrame:
    """Map each page's ``url`` to its normalized form, ``target``, where the two differ.

    Servers treat both as the same page, so without these aliases ``host:80`` or ``user@host``
    would bypass the rules for ``host``. URLs without a host are skipped.
    """
    host, path = _host_and_path("url")
    query = regexp_replace(regexp_extract("url", _URL, 3), _TRACKING_PARAMS_PATTERN, "")
    target = concat(
        lit("https://"),
        regexp_replace(host, _HOST_STRIP_PATTERN, ""),
        regexp_replace(path, _PATH_STRIP_PATTERN, ""),
        regexp_replace(query, "^&", "?"),
    )
    return pages.select("url", target.alias("target")).where(
        _url_key("url") != _url_key("target")
    )


def extract_html_aliases(pages: DataFrame) -> DataFrame:
    """Extract (``url``, ``target``) pairs from each page's canonical link and meta refresh tags.

    Relative targets are resolved. Malformed targets and null ``url`` or ``html`` are skipped.
    """
    tags = array_remove(regexp_extract_all("html", lit(_LINKING_TAGS), 1), "")
    candidates = pages.where(
        col("url").isNotNull() & col("html").rlike("(?i)canonical|refresh")
    )

    def resolve_targets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            targets = [_AliasTagParser(**page).targets for page in batch.to_pylist()]
            yield pa.record_batch(
                {
                    "url": batch["url"],
                    "targets": pa.array(targets, pa.list_(batch["url"].type)),
                }
            )

    page_tags = candidates.select(sanitize_text("url").alias("url"), tags.alias("tags"))
    resolved = configure_python_workers(page_tags).mapInArrow(
        resolve_targets, "url string, targets array<string>"
    )
    return resolved.select("url", explode("targets").alias("target"))


def classify_urls(
    pages: DataFrame, rules: DataFrame, aliases: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``inherited_rule`` and
    ``alias_class``.

    A rule (:data:`RULE_SCHEMA`) matches its host and all subdomains by path prefix. The longest
    match takes precedence, and ties resolve to allow. A rule without a path matches every path;
    rules without a host or a valid verdict are ignored.

    ``aliases`` holds ``url`` to ``target`` edges from any mix of crawler redirects,
    :func:`extract_html_aliases` and :func:`infer_normalization_aliases`. Linked URLs, crawled or
    not, form a connected component, ignoring scheme and fragment. A page with no matching rule
    inherits an allow from any member of its component, otherwise a block, and otherwise falls
    back to ``default``. ``alias_class`` is the component's minimum address.

    A URL that is null or lacks ``://`` has an empty host and path, and no aliases. Duplicate pages
    and pages with a null id are all classified.
    """
    rules = stored(
        rules.where((col("host") != "") & col("verdict").isin(ALLOW, BLOCK)).select(
            ascii_lower("host").alias("domain"),
            sanitize_text("path").alias("prefix"),
            "verdict",
        )
    )
    max_domain_depth = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    urls = stored(
        pages.select(
            "page_id", *_host_and_path("url"), _url_key("url").alias("address")
        )
    )
    edges = aliases.select(_url_key("url"), _url_key("target"))
    alias_rules = _resolve_alias_rules(union_find(edges), rules, max_domain_depth)
    classified = _with_matching_rule(urls, rules, max_domain_depth).join(
        alias_rules, "address", "left"
    )
    return classified.select(
        "page_id",
        "host",
        "path",
        "ruling.rule",
        coalesce("ruling.verdict", "inherited.verdict", lit(default)).alias("verdict"),
        when(col("ruling").isNull(), col("inherited.rule")).alias("inherited_rule"),
        "alias_class",
    )


def drop_blocked_pages(
    pages: DataFrame, rules: DataFrame, aliases: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Drop pages whose ``page_id`` is blocked by :func:`classify_urls`, preserving all columns."""
    classified = classify_urls(pages, rules, aliases, default)
    return without(pages, classified.where(col("verdict") == BLOCK), "page_id")


def _host_and_path(url: ColumnOrName) -> tuple[Column, Column]:
    host, path = (regexp_extract(sanitize_text(url), _URL, group) for group in (1, 2))
    return ascii_lower(host).alias("host"), path.alias("path")


def _url_key(url: str) -> Column:
    """Build the alias join key from a URL's host, path and query, or null if it has no host."""
    host, path = _host_and_path(url)
    path_or_root = when(path == "", "/").otherwise(path)
    return when(host != "", concat(host, path_or_root, regexp_extract(url, _URL, 3)))


def _with_matching_rule(
    urls: DataFrame, rules: DataFrame, max_domain_depth: int
) -> DataFrame:
    """Add the longest rule matching ``host`` and ``path`` as ``ruling``, or null if none matches.

    Each URL is looked up once per distinct prefix length in its domains' rules, which avoids a
    Cartesian product for sites with many pages and many rules.
    """
    domains = [
        substring_index("host", ".", -depth) for depth in range(1, max_domain_depth + 1)
    ]
    domain = explode(array_distinct(array(domains))).alias("domain")
    prefix_lengths = rules.select(
        "domain", length("prefix").alias("prefix_length")
    ).distinct()
    matches = (
        urls.select("host", "path", domain)
        .join(prefix_lengths, "domain")
        .withColumn("prefix", left("path", "prefix_length"))
        .join(rules, ["domain", "prefix"])
    )
    rule = concat("domain", "prefix")
    ranked_rule = struct(
        length(rule).alias("length"),
        (col("verdict") == ALLOW).alias("allows"),
        rule.alias("rule"),
        "verdict",
    )
    best_matches = matches.groupBy("host", "path").agg(
        F.max(ranked_rule).alias("ruling")
    )
    return urls.join(_prevent_broadcast(best_matches), ["host", "path"], "left")


def _resolve_alias_rules(
    components: DataFrame, rules: DataFrame, max_domain_depth: int
) -> DataFrame:
    """Return each linked ``address`` with its ``alias_class`` and ``inherited`` rule."""
    address = explode(array("node", "root")).alias("address")
    members = stored(
        components.select(address, col("root").alias("alias_class")).distinct()
    )
    parsed = members.select("*", *_host_and_path(concat(lit("://"), "address")))
    matched = _with_matching_rule(parsed, rules, max_domain_depth).where(
        col("ruling").isNotNull()
    )
    best_rule = F.max(
        struct("ruling.allows", "ruling.length", "ruling.rule", "ruling.verdict")
    )
    component_rules = _prevent_broadcast(
        matched.groupBy("alias_class").agg(best_rule.alias("inherited"))
    )
    return members.join(component_rules, "alias_class", "left")


def _prevent_broadcast(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and hint a sort-merge join.

    URLs compress so well that Spark would underestimate the table's size and broadcast it.
    """
    return stored(df).hint("merge")


class _AliasTagParser(HTMLParser):
    """Parser that collects absolute ``targets`` from a page's link, meta and base tags."""

    def __init__(self, url: str, tags: list[str]):
        super().__init__()
        self._base = url
        self.targets: list[str] = []
        for tag in tags:
            self.reset()
            self.feed(f"<{tag}")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: (value or "").strip() for name, value in reversed(attrs)}
        target = None
        if tag == "base":
            self._base = self._absolute(attributes.get("href")) or self._base
        elif tag == "link" and "canonical" in attributes.get("rel", "").lower().split():
            target = self._absolute(attributes.get("href"))
        elif tag == "meta" and attributes.get("http-equiv", "").lower() == "refresh":
            refresh_match = _REFRESH.match(attributes.get("content", ""))
            target = refresh_match and self._absolute(refresh_match[1].strip())
        if target:
            self.targets.append(target)

    def _absolute(self, link: str | None) -> str | None:
        try:
            return urljoin(self._base, link) if link else None
        except ValueError:
            return None
