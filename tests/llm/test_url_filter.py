from collections import Counter

from churnsift.llm import jobs
from churnsift.llm.url_filter import (
    extract_alias_links,
    classify_urls,
    build_rules_table,
)
from tests.llm.corpus import assert_matches_sql, collect_multiset, table

PAGES = "page_id long, url string, html string"


def make_canonical_html(target):
    return f'<html><head><link rel="canonical" href="{target}"></head></html>'


def refresh(target):
    return f"<META HTTP-EQUIV=Refresh CONTENT=\"0; URL='{target}'\">"


def test_longest_rule_takes_precedence_and_malformed_urls_match_no_rule(spark):
    cases = [
        (
            "https://A.Example.ORG/es/1?x#y",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://com/de/", "com", "/de/", "com/de/", "block"),
        ("http://x.com:80/de/", "x.com:80", "/de/", None, "allow"),
        ("x://É.com/fr/a://b\nc", "É.com", "/fr/a://b\nc", "com/fr/", "allow"),
        (
            "http://" + "a." * 20_000 + "com/de/",
            "a." * 20_000 + "com",
            "/de/",
            "com/de/",
            "block",
        ),
        ("http://tie.net/", "tie.net", "/", "tie.net/", "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    pages_df = table(spark, [(n, url, None) for n, (url, *_) in cases_with_ids], PAGES)
    rules_df = build_rules_table(
        spark, [*jobs.ALLOWED_URLS, "tie.net/"], [*jobs.BLOCKED_URLS, "tie.net/"]
    )
    assert collect_multiset(classify_urls(pages_df, rules_df)) == Counter(
        (n, *expected, None) for n, (_, *expected) in cases_with_ids
    )
    assert classify_urls(table(spark, [], PAGES), rules_df).isEmpty()


def test_resolves_links_and_ignores_comments_scripts_and_malformed_tags(spark):
    cases = {
        make_canonical_html("../up?a=1&amp;b=2"): ["http://h.test/up?a=1&b=2"],
        '<base href="//cdn.test/x/">' + refresh("y"): ["http://cdn.test/x/y"],
        "<link href=/top rel='x CANONICAL'/>"
        + make_canonical_html("/second"): ["http://h.test/top"],
        f"<!-- {make_canonical_html('/no')} --><script>{refresh('/no')}</script>": [],
        '<meta http-equiv="refresh" content="30"><link rel=style href=canonical.css>': [],
        make_canonical_html("http://[broken"): [],
        "<link " * 50_000: [],
        "": [],
    }
    pages = [(n, f"http://h.test/dir/{n}", html) for n, html in enumerate(cases)]
    expected = Counter(
        (url, target) for _, url, html in pages for target in cases[html]
    )
    assert collect_multiset(extract_alias_links(table(spark, pages, PAGES))) == expected


def test_block_propagates_to_all_aliases_except_allowlisted(spark, like_a_cluster):
    redirect_chain = [
        (n, f"http://hop.test/{n}", refresh(n + 1)) for n in range(10, 20)
    ]
    pages = [
        (1, "http://bad.test/a", make_canonical_html("http://mirror.test/a")),
        (2, "https://MIRROR.test/a#top", ""),
        (3, "http://good.test/a", make_canonical_html("http://mirror.test/a")),
        (4, "http://behind-good.test/", make_canonical_html("http://good.test/a")),
        (5, "http://mirror.test/a?other", ""),
        (6, "http://ring.test/1", make_canonical_html("2")),
        (7, "http://ring.test/2", make_canonical_html("1")),
        *redirect_chain,
    ]
    redirects = [
        ("http://hop.test/20", "http://bad.test/uncrawled"),
        (None, "http://bad.test/"),
    ]
    classified_df = classify_urls(
        table(spark, pages, PAGES),
        build_rules_table(spark, ["good.test/"], ["bad.test/"]),
        table(spark, redirects, "source string, target string"),
    )
    assert {
        row.page_id: (row.verdict, row.blocked_alias) for row in classified_df.collect()
    } == {
        1: ("block", None),
        2: ("block", "bad.test/a"),
        3: ("allow", None),
        4: ("block", "bad.test/a"),
        **dict.fromkeys((5, 6, 7), ("allow", None)),
        **dict.fromkeys(range(10, 20), ("block", "bad.test/uncrawled")),
    }


def test_sample_pages_match_reference_sql(spark, sample_dir):
    assert_matches_sql(jobs.url_verdicts(spark, sample_dir), sample_dir, "url_verdicts")
