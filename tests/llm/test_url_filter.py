"""Tests for URL rule matching and block propagation across aliases. All URLs are synthetic."""

from tests.builders import rows
from tests.llm.corpus import table
from tillmart.llm.url_filter import (
    ALLOW,
    BLOCK,
    extract_aliases,
    apply_url_rules,
    build_rule_table,
)

PAGES = "page_id long, url string"
ALIASES = "url string, target string"
RULES = [
    (ALLOW, "org/"),
    (BLOCK, "Example.org/en/1"),
    (BLOCK, "bad.test"),
    (ALLOW, "bad.test/fine"),
    (BLOCK, "tie.test/"),
    (ALLOW, "tie.test/"),
]


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "HTTP://A.b.EXAMPLE.org/en/12?x=/#y": (
            "a.b.example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "https://example.org/EN/1": ("example.org", "/EN/1", "org/", ALLOW),
        "https://notexample.org/en/1": ("notexample.org", "/en/1", "org/", ALLOW),
        "https://example.org?to=x://b/en/1": ("example.org", "", None, ALLOW),
        "https://Ä.bad.test": ("Ä.bad.test", "", "bad.test", BLOCK),
        "https://bad.test/finer\n": ("bad.test", "/finer\n", "bad.test/fine", ALLOW),
        "https://tie.test/": ("tie.test", "/", "tie.test/", ALLOW),
        f"x://{'a.' * 50_000}bad.test/": (
            f"{'a.' * 50_000}bad.test",
            "/",
            "bad.test",
            BLOCK,
        ),
        "bad.test/page": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages = [(None, "https://tie.test/")] * 2 + list(enumerate(cases))
    pages_df = table(spark, PAGES, pages, "address", "host", "verdict")
    result_df = apply_url_rules(
        pages_df, build_rule_table(spark, RULES), table(spark, ALIASES, [])
    )
    assert rows(result_df) == [(page_id, *cases[url], None) for page_id, url in pages]


def test_block_propagates_across_aliases_but_stops_at_allowlisted_urls(
    spark, no_broadcast
):
    cycle_urls = [f"http://hop.test/{n}" for n in range(30)]
    short_urls = [f"http://short.test/{n}" for n in range(100)]
    aliases = [
        *zip(cycle_urls, cycle_urls[1:] + cycle_urls[:1], strict=True),
        (cycle_urls[7], "HTTP://BAD.test/uncrawled#top"),
        *((url, cycle_urls[0]) for url in short_urls),
        ("http://bad.test/spam", "http://trusted.org/"),
        ("http://innocent.test/", "http://trusted.org/"),
        ("http://left.test/", "http://right.test/"),
        ("http://left.test/", "http://left.test/"),
        ("http://left.test/", None),
        (None, "http://bad.test/spam"),
    ]
    allowed_urls = [
        "http://trusted.org/",
        "http://innocent.test/",
        "http://left.test/",
        None,
    ]
    pages_df = table(spark, PAGES, enumerate(cycle_urls + short_urls + allowed_urls))
    result_df = apply_url_rules(
        pages_df,
        build_rule_table(spark, RULES),
        table(spark, ALIASES, aliases, "a", "b"),
    )
    assert [row[1:] for row in rows(result_df, "page_id", "verdict", "blocked_by")] == (
        [(BLOCK, "http://bad.test/uncrawled")] * 130 + [(ALLOW, None)] * 4
    )


def test_extracts_and_resolves_canonical_links_and_meta_refreshes(spark):
    base_url = "https://site.test/a/b/page?x=1"
    cases = {
        '<LINK href="http://other.test/?a=1&amp;b" rel=canonical>': "http://other.test/?a=1&b",
        "<link rel='icon' href='i.png'><link rel='canonical' href='/top'>": "https://site.test/top",
        '<link rel="canonical" href="//cdn.test/p">': "https://cdn.test/p",
        '<link rel="canonical" href="?x=2">': "https://site.test/a/b/page?x=2",
        '<meta http-equiv="Refresh" content="0; URL=next">': "https://site.test/a/b/next",
        '<meta content="5;url=./../up" http-equiv=refresh>': "https://site.test/a/up",
        '<meta content="5;url=../../../up" http-equiv=refresh>': "https://site.test/up",
    }
    pages = [
        (base_url, html)
        for html in [*cases, '<a rel="canonical" href="/no">', "", None]
    ]
    aliases_df = extract_aliases(table(spark, "url string, html string", pages, "link"))
    assert rows(aliases_df) == sorted((base_url, target) for target in cases.values())


def test_handles_empty_input_tables(spark):
    aliases_df = table(spark, ALIASES, [("http://a.test/", "http://bad.test/")])
    assert apply_url_rules(
        table(spark, PAGES, []), build_rule_table(spark, RULES), aliases_df
    ).isEmpty()
    result_df = apply_url_rules(
        table(spark, PAGES, [(1, "http://a.test/")]),
        build_rule_table(spark, []),
        aliases_df,
    )
    assert rows(result_df, "verdict") == [(ALLOW,)]
