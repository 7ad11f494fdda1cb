"""Test URL filter rules and alias resolution. All pages are synthetic."""

import re

import pyarrow.parquet as pq

from tests.llm.corpus import count_row_values, with_conflicting_columns
from tickmood.llm.queries import URL_RULES, url_verdicts
from tickmood.llm.tables import CORPUS_SCHEMAS
from tickmood.llm.url_filter import (
    RULE_SCHEMA,
    infer_normalization_aliases,
    extract_html_aliases,
    drop_blocked_pages,
    classify_urls,
)
from tickmood.sources.tables import literal_table

VERDICT_COLUMNS = "page_id", "host", "path", "rule", "verdict"


def pages(spark, rows):
    return with_conflicting_columns(literal_table(spark, rows, CORPUS_SCHEMAS["pages"]))


def run_url_filter(spark, rows, rules=URL_RULES, redirects=()):
    pages_df = pages(spark, rows)
    aliases_df = extract_html_aliases(pages_df).union(
        literal_table(spark, redirects, "url string, to string")
    )
    return classify_urls(pages_df, literal_table(spark, rules, RULE_SCHEMA), aliases_df)


def canonical(target):
    return f'<html><head><link href="{target}" rel="canonical"></head></html>'


def reference_rule_match(page_id, url):
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        (domain + prefix, verdict)
        for domain, prefix, verdict in URL_RULES
        if f".{host.lower()}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    longest_match = max(
        matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")
    )
    return page_id, host.lower(), path, *longest_match


def test_sample_verdicts_match_reference_implementation(spark, sample_dir):
    rows = pq.read_table(
        f"{sample_dir}/pages.parquet", columns=["page_id", "url"]
    ).to_pylist()
    expected = {reference_rule_match(**row): 1 for row in rows}
    assert (
        count_row_values(url_verdicts(spark, sample_dir), *VERDICT_COLUMNS) == expected
    )


def test_parses_and_classifies_edge_case_urls(spark):
    long_host = "a." * 100_000 + "net"
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.net/de": ("", "", None, "allow"),
        "HTTP://WWW.Example.NET/en/A?x#y": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "http://É.org?u=http://b.net/": ("É.org", "", None, "allow"),
        f"http://{long_host}/\n": (long_host, "/\n", "net/", "block"),
    }
    rows = [(index or None, url, None) for index, url in enumerate(cases)]
    expected = {(page_id, *cases[url]): 2 for page_id, url, _ in rows}
    assert (
        count_row_values(run_url_filter(spark, rows * 2), *VERDICT_COLUMNS) == expected
    )


def test_allow_rule_wins_ties_and_invalid_rules_are_ignored(spark):
    rules = [("A.test", None, "block"), ("a.test", "", "allow"), (None, "/", "block")]
    rules += [("a.test", "/x", None), ("b.test", None, "block")]
    rows = [(1, "http://a.test/x", ""), (2, "http://b.test", "")]
    expected = {(1, "a.test", "allow"): 1, (2, "b.test", "block"): 1}
    assert (
        count_row_values(
            run_url_filter(spark, rows, rules), "page_id", "rule", "verdict"
        )
        == expected
    )


def test_blocks_propagate_to_aliases_unless_alias_class_has_allow_rule(strained):
    rows = [
        (
            1,
            "http://short.test/a#top",
            "<META content=\"0; URL='/b'\" HTTP-EQUIV=Refresh>",
        ),
        (2, "https://short.test/b", canonical("//uncrawled.net/x")),
        (3, "http://mirror.test", None),
        (4, "http://mixed.test/", canonical("http://spam.net/1")),
        (5, "http://spam.net/1", canonical("http://example.net/en/1")),
        (6, "http://free.test/1", canonical("2")),
        (7, "http://short.test/a?other", None),
    ]
    redirects = [
        ("http://MIRROR.test/", "http://short.test/a"),
        (None, "http://spam.net/1"),
    ]
    classified_df = run_url_filter(strained, rows, redirects=redirects)
    assert set(
        count_row_values(
            classified_df, "page_id", "verdict", "inherited_rule", "alias_class"
        )
    ) == {
        (1, "block", "net/", "mirror.test/"),
        (2, "block", "net/", "mirror.test/"),
        (3, "block", "net/", "mirror.test/"),
        (4, "allow", "example.net/en/", "example.net/en/1"),
        (5, "block", None, "example.net/en/1"),
        (6, "allow", None, "free.test/1"),
        (7, "allow", None, None),
    }


def test_common_url_variants_share_alias_class_and_are_blocked(spark):
    url_variants = [
        "me@www.a.net.:443/x/",
        "a.net:80/x/index.html?utm_source=feed",
        "m.a.net./x#top",
    ]
    other_urls = ["a.net:8080/x", "www.test/x", "www.b.test/?gclid=1&page=2"]
    pages_df = pages(
        spark,
        [(n, f"http://{url}", "") for n, url in enumerate(url_variants + other_urls)],
    )
    rules_df = literal_table(spark, URL_RULES, RULE_SCHEMA)
    classified_df = classify_urls(
        pages_df, rules_df, infer_normalization_aliases(pages_df)
    )
    assert set(
        count_row_values(classified_df, "page_id", "rule", "verdict", "alias_class")
    ) == {
        *((n, None, "block", "a.net/x") for n in range(3)),
        (3, None, "allow", None),
        (4, None, "allow", None),
        (5, None, "allow", "b.test/?page=2"),
    }


def test_filters_host_with_many_rules_and_url_with_many_aliases(strained):
    rules = [("big.test", f"/{n}/", "block") for n in range(0, 2000, 2)]
    rules.append(("big.test", "/4/page", "allow"))
    rows = [(n, f"http://big.test/{n}/page", None) for n in range(2000)]
    rows += [
        (n, f"http://{n}.test/", canonical("http://big.test/0/"))
        for n in range(2000, 3000)
    ]
    pages_df = pages(strained, rows)
    rules_df = literal_table(strained, rules, RULE_SCHEMA)
    allowed_df = drop_blocked_pages(pages_df, rules_df, extract_html_aliases(pages_df))
    assert allowed_df.columns == pages_df.columns
    assert count_row_values(allowed_df, "page_id") == {
        (n,): 1 for n in (4, *range(1, 2000, 2))
    }


def test_extracts_aliases_only_from_valid_tags(spark):
    inert_html = (
        f"<!-- {canonical('/comment')} --><script>'{canonical('/script')}'</script>"
    )
    non_alias_html = (
        '<link rel="icon" href="/canonical"><meta http-equiv="refresh" content="30">'
    )
    base_href_html = (
        '<base href="http://cdn.test/d/">'
        + "x" * 1_000_000
        + canonical("p?a=1&amp;b=2")
    )
    html_docs = [
        inert_html,
        non_alias_html,
        canonical("http://[broken"),
        canonical(""),
        base_href_html,
    ]
    rows = [(1, "http://a.test/", html) for html in html_docs]
    rows.append((2, None, canonical("http://b.test/")))
    aliases = count_row_values(
        extract_html_aliases(pages(spark, rows)), "url", "target"
    )
    assert aliases == {("http://a.test/", "http://cdn.test/d/p?a=1&b=2"): 1}


def test_empty_pages_and_rules_return_no_rows(spark):
    assert not count_row_values(run_url_filter(spark, [], []), *VERDICT_COLUMNS)
