"""Tests for URL rules and block propagation to aliases. All pages and URLs are synthetic."""

import random
import re

import pytest

from genestrata.llm import queries, sql, web_links
from genestrata.llm.url_filter import drop_blocked, classify_urls, create_rules_table
from tests.llm import brute_force
from tests.llm.corpora import (
    create_corpus_df,
    sort_rows,
    random_text,
    run_corpus_sql,
    read_table_rows,
)
from tests.support import assert_same_table, create_df, get_physical_plan, collect_rows

SCHEMA = "page_id long, url string, html string"
RULE_SCHEMA = "verdict string, host string, path string"
COLUMNS = "page_id", "host", "path", "rule", "verdict"
BLOCKED_URL = "http://a.net/es/1"


def canonical(url: str) -> str:
    return f'<link rel="canonical" href="{url}">'


def refresh(url: str) -> str:
    return f"<meta http-equiv=refresh content='0; url={url}'>"


@pytest.fixture
def rules(spark):
    return create_rules_table(spark, queries.URL_RULES)


def test_edge_case_urls_use_longest_matching_rule(spark, rules):
    urls = [
        *(
            None,
            "",
            "example.com/en/",
            "://",
            "x://com/",
            "http://a.com",
            "http://a.com?x=/",
        ),
        *(
            "HTTP://Blog.Example.COM/en/1",
            "http://example.com/EN/",
            "http://example.com/en",
        ),
        *(
            "http://notexample.com/en/",
            "http://a.www.example.com/en/#x",
            "http://É.net/fr/é\n",
        ),
        *(
            "http://a.org/?to=http://a.net/es/",
            "http://a.net#/es/",
            "http://a.net:8080/es/",
        ),
        f"http://{'a.' * 50_000}net/es/{'x' * 200_000}",
    ]
    pages = [
        *((n, url, None) for n, url in enumerate(urls)),
        (7, BLOCKED_URL, ""),
        (None, BLOCKED_URL, ""),
    ]
    pages.append(pages[-1])
    expected = brute_force.url_verdicts(
        [page[:2] for page in pages], queries.URL_RULES, []
    )
    assert collect_rows(
        classify_urls(create_corpus_df(spark, pages, SCHEMA), rules), *COLUMNS
    ) == sort_rows(expected)


def test_alias_extraction_matches_browser_parsing(spark):
    cases = {
        "<LINK HREF='/a?x=1&amp;y=2#top' title='>' REL='alternate Canonical'/>": [
            "/a?x=1&y=2"
        ],
        "<link rel=canonical href=../b>" + canonical("/second"): ["/b"],
        '<meta content="5;URL=\'c\'" http-equiv="Refresh">'
        + canonical("?q"): ["/d/p?q", "/d/c"],
        '<base href="/other/">' + canonical(" d "): ["/other/d"],
        f"{random_text(1, 300_000)}{canonical('//Site.org/late')}": ["/late"],
        f"<!-- {canonical('/x')} --><script>'{refresh('/y')}'</script>": [],
        '<link data-rel="canonical" title="rel=canonical" href="/x"><link rel=canonical>': [],
        '<meta http-equiv="refresh" content="30">' + canonical("javascript://x"): [],
        "<meta '" * 50_000 + "<!--" * 50_000: [],
    }
    pages = [(f"HTTPS://Site.org/d/p?page={n}#x", html) for n, html in enumerate(cases)]
    assert collect_rows(
        web_links.extract_html_aliases(
            create_df(spark, pages, "url string, html string")
        )
    ) == [
        (
            f"https://site.org/d/p?page={n}",
            [f"https://site.org{alias}" for alias in aliases],
        )
        for n, aliases in enumerate(cases.values())
    ]


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark, rules):
    pages = [
        (1, "http://mirror.org/1", canonical(BLOCKED_URL)),
        (2, "http://allowed.com/2", refresh("http://mirror.org/1")),
        (3, "http://beyond.org/3#part", canonical("http://allowed.com/2")),
        (4, "http://short.org/4", None),
        (5, "http://user@A.net.:80/es/1", None),
        (6, "http://clean.org/6", canonical("http://clean.com/6")),
        (7, "http://alone.org/7", canonical("/7")),
        (8, None, canonical(BLOCKED_URL)),
        (9, "http://b.net/fr/9", refresh("http://moved.org/10")),
        (10, "http://moved.org/10", ""),
    ]
    redirects = [
        ("http://short.org/4", "/hop"),
        ("http://short.org/hop", BLOCKED_URL),
        (None, BLOCKED_URL),
    ]
    redirects_df = create_corpus_df(
        spark, [*redirects, ("http://alone.org/7", None)], "url string, location string"
    )
    pages_df = create_corpus_df(spark, pages, SCHEMA)
    verdicts_df = classify_urls(pages_df, rules, redirects_df)
    assert collect_rows(
        verdicts_df, "page_id", "verdict", "alias_group", "blocked_by"
    ) == [
        (1, "block", BLOCKED_URL, BLOCKED_URL),
        (2, "allow", BLOCKED_URL, None),
        *((n, "block", BLOCKED_URL, BLOCKED_URL) for n in (3, 4, 5)),
        (6, "allow", "http://clean.com/6", None),
        (7, "allow", None, None),
        (8, "allow", None, None),
        (9, "block", "http://b.net/fr/9", None),
        (10, "block", "http://b.net/fr/9", "http://b.net/fr/9"),
    ]
    allowed_df = drop_blocked(pages_df, rules, redirects_df)
    assert allowed_df.columns == pages_df.columns
    assert sort_rows(row[:3] for row in allowed_df.collect()) == [
        pages[n - 1] for n in (2, 6, 7, 8)
    ]


def test_alias_chains_cycles_and_hub_match_brute_force(spark, rules, many_partitions):
    rng = random.Random(0)
    hosts = rng.choices(["a.org", "b.com", "c.net"], [30, 5, 1], k=900)
    urls = [f"http://{host}/es/{n}" for n, host in enumerate(hosts)]
    urls[:200] = [BLOCKED_URL, *(f"http://chain.org/{n}" for n in range(199))]
    targets = [
        *urls[1:200],
        urls[100],
        *[urls[200]] * 300,
        *rng.choices(urls[500:], k=200),
    ]
    pages = [
        (n, urls[n], rng.choice([canonical, refresh])(target))
        for n, target in enumerate(targets)
    ]
    pages += [(n, urls[n], "") for n in range(len(targets), len(urls))]
    links = list(zip(urls, targets))
    expected = brute_force.url_verdicts(list(enumerate(urls)), queries.URL_RULES, links)
    assert {row[3:] for row in expected[500:]} >= {(None, "allow"), (None, "block")}
    assert (
        collect_rows(
            classify_urls(create_corpus_df(spark, pages, SCHEMA), rules), *COLUMNS
        )
        == expected
    )


def test_conflicting_incomplete_and_invalid_rules(spark):
    rule_rows = [
        *(
            ("block", "Tie.org", "/"),
            ("allow", "tie.org", "/"),
            ("block", "tie.org", "/"),
        ),
        *(("allow", "org", "/abc"), ("block", "ab.org", "/")),
        *(
            ("block", "all.org", None),
            (None, "org", "/"),
            ("block", None, "/"),
            ("block", "", ""),
        ),
    ]
    urls = ["x://tie.org/", "x://ab.org/abc", "x://all.org", "x://other.org/", "x://"]
    pages_df = create_corpus_df(
        spark, [(n, url, "") for n, url in enumerate(urls)], SCHEMA
    )
    verdicts_df = classify_urls(
        pages_df, create_corpus_df(spark, rule_rows, RULE_SCHEMA)
    )
    assert [row[3:] for row in collect_rows(verdicts_df, *COLUMNS)] == [
        ("tie.org/", "allow"),
        ("ab.org/", "block"),
        ("all.org", "block"),
        *[(None, "allow")] * 2,
    ]
    with pytest.raises(Exception, match="must allow or block; got deny"):
        classify_urls(pages_df, create_rules_table(spark, [("deny", "org", "/")]))


def test_empty_tables(spark, rules):
    assert classify_urls(create_corpus_df(spark, [], SCHEMA), rules).count() == 0
    verdicts_df = classify_urls(
        create_corpus_df(spark, [(1, BLOCKED_URL, "")], SCHEMA),
        create_rules_table(spark, []),
    )
    assert collect_rows(verdicts_df, "rule", "verdict") == [(None, "allow")]


def test_query_matches_brute_force_and_sql_without_python_udfs(
    spark, data_dir, written
):
    verdicts_df = queries.url_verdicts(spark, data_dir)
    pages = sorted(read_table_rows(data_dir, "pages", "page_id", "url"))
    assert collect_rows(verdicts_df, *COLUMNS) == brute_force.url_verdicts(
        pages, queries.URL_RULES, []
    )
    assert_same_table(
        verdicts_df.toArrow(), run_corpus_sql(sql.URL_VERDICTS_BY_OWN_RULE, data_dir)
    )
    for df in (*written, verdicts_df):
        assert not re.search(
            "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop",
            get_physical_plan(df),
        )
