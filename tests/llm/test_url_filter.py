import random
from urllib.parse import urldefrag, urljoin

import pytest
from pyspark.sql.functions import col

from cohortspark.llm import url_filter
from cohortspark.llm.queries import URL_RULES
from cohortspark.llm.url_filter import apply_url_rules, create_rules_df
from cohortspark.llm.urls import (
    normalize_url,
    extract_alias_references,
    resolve_reference,
)
from cohortspark.operators.skew import HOT_KEY_THRESHOLD_CONFIG_KEY
from tests.llm.support import with_clashing_columns
from tests.support import get_physical_plan, collect_sorted, settings, table

# All URLs and pages in this module are synthetic test data.


def pages(*rows):
    return with_clashing_columns(table("page_id long, url string, html string", *rows))


def make_canonical_link_html(target: str) -> str:
    return f'<head><link rel="canonical" href="{target}"></head>'


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (None, "", "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("http://example.com", "example.com", "", None, "allow"),
        (
            "http://Blog.EXAMPLE.com/en/A?x=/y#z",
            "blog.example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://anexample.com/en/", "anexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("x://Éx.net/fr/?u=http://example.com/", "Éx.net", "/fr/", "net/fr/", "block"),
        ("http://example.net?/es/", "example.net", "", None, "allow"),
        ("file:///es/a", "", "/es/a", None, "allow"),
        ("http://example.org/tie", "example.org", "/tie", "org/tie", "allow"),
    ]
    rules_df = create_rules_df(
        spark,
        [
            *URL_RULES,
            ("block", "org", "/tie"),
            ("allow", "ORG", "/tie"),
            ("block", None, "/"),
        ],
    )
    result_df = apply_url_rules(
        pages(*((page_id, case[0], None) for page_id, case in enumerate(cases))),
        rules_df,
    )
    assert [row[1:5] for row in collect_sorted(result_df)] == [
        case[1:] for case in cases
    ]
    assert not any(
        node_name in get_physical_plan(result_df)
        for node_name in ("Python", "Arrow", "Pandas", "NestedLoop")
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0], ids=["broadcast", "salted"])
def test_many_rules_on_skewed_host_match_brute_force_search(
    broadcast_bytes, monkeypatch
):
    monkeypatch.setattr(url_filter, "_MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)
    hosts = ["example.org"] * 4 + ["a.example.org", "example.net"]

    def random_path(min_length: int) -> str:
        return "/" + "".join(rng.choices("ab/é𝄞", k=rng.randint(min_length, 6)))

    rules = [
        (rng.choice(["allow", "block"]), rng.choice(hosts), random_path(3))
        for _ in range(600)
    ]
    rules += [*rules[:50], ("block", "net", "")]
    urls = [(rng.choice(hosts), random_path(0)) for _ in range(600)]

    def match_brute_force(host: str, path: str) -> tuple:
        matches = [
            (len(domain + prefix), action == "allow", domain + prefix, action)
            for action, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return max(matches)[2:] if matches else (None, "allow")

    rules_df = table(
        "action string, host string, path string",
        *rules,
        ("block", "example.org", None),
    )
    rows = [
        (page_id, f"http://{host}{path}", None)
        for page_id, (host, path) in enumerate(urls)
    ]
    with settings({HOT_KEY_THRESHOLD_CONFIG_KEY: 100}):
        actual = collect_sorted(apply_url_rules(pages(*rows), rules_df))
    assert [row[3:5] for row in actual] == [match_brute_force(*url) for url in urls]


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    rows = [
        (
            1,
            "https://example.net/es/a",
            make_canonical_link_html("https://example.org/hub"),
        ),
        (
            2,
            "http://example.org/hub#top",
            "x" * 1_000_000 + make_canonical_link_html("../far/./b"),
        ),
        (3, "http://example.org/far/b", ""),
        (3, "http://example.org/far/b", ""),
        (4, "http://example.com/de/", make_canonical_link_html("//EXAMPLE.org/hub")),
        (
            5,
            "http://example.org/moved",
            "<META HTTP-EQUIV=Refresh CONTENT='0; URL=http://example.net/fr/gone'>",
        ),
        (6, "http://example.org/short", None),
        (7, "http://example.org/hub?other", make_canonical_link_html("")),
        (
            8,
            "http://example.org/quiet",
            f"<!-- {make_canonical_link_html('/hub')} --><script>{make_canonical_link_html('/hub')}</script>",
        ),
        (None, None, make_canonical_link_html("https://example.org/hub")),
    ]
    redirects = (
        ("http://example.org/short", "/shorter"),
        ("http://example.org/shorter", "/hub"),
        (None, "/hub"),
    )
    result_df = apply_url_rules(
        pages(*rows),
        create_rules_df(spark, URL_RULES),
        table("url string, location string", *redirects),
    )
    assert collect_sorted(result_df.select("page_id", "verdict", "blocked_alias")) == [
        (None, "allow", None),
        (1, "block", None),
        *((page_id, "block", "example.net/es/a") for page_id in (2, 3, 3)),
        (4, "allow", None),
        (5, "block", "example.net/fr/gone"),
        (6, "block", "example.net/es/a"),
        (7, "allow", None),
        (8, "allow", None),
    ]


def test_resolve_reference_matches_urljoin():
    base_urls = ["http://example.org/a/b/c?q=1", "http://example.org"]
    references = "d ./d/ ../../../d .. /d/../e?x=../y ?z #top //example.net/d https://example.com".split()
    pairs = [
        (base_url, reference) for base_url in base_urls for reference in references
    ]
    resolved_df = table("url string, href string", *pairs).select(
        resolve_reference(normalize_url(col("url")), col("href"))
    )
    expected = ["://" + urldefrag(urljoin(*pair)).url.split("://")[1] for pair in pairs]
    assert [row[0] for row in resolved_df.collect()] == expected


def test_extracts_aliases_only_from_canonical_links_and_meta_refresh_targets():
    html = """<link href='/a?x=1&amp;y=2' rel="alternate Canonical"/><link rel=stylesheet href=/b>
        <meta http-equiv="refresh" content="30"><meta content="5;url='/c'" http-equiv="refresh">
        <a rel=canonical href=/d>"""
    assert table("html string", (html,)).select(
        extract_alias_references(col("html"))
    ).first()[0] == ["/a?x=1&y=2", "/c"]


def test_handles_empty_pages_and_rules(spark):
    assert apply_url_rules(pages(), create_rules_df(spark, [])).collect() == []


def test_rejects_unknown_action(spark):
    with pytest.raises(ValueError, match="deny"):
        create_rules_df(spark, [("deny", "org", "/")])
