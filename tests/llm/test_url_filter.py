import random
import re

from tallypath.llm import queries
from tallypath.llm.url_filter import LINK_SCHEMA, extract_declared_links, filter_urls
from tests.llm.models import components
from tests.support import sort_rows, collect_sorted

# All URLs and pages here are synthetic test data.
RULES_SCHEMA = "host string, path string, verdict string"


def brute_force_match_url(url):
    host, path = re.search("://([^/?#]*)([^?#]*)|$", url or "").groups("")
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (domain + prefix, verdict)
        for domain, prefix, verdict in queries.URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def test_longest_matching_rule_takes_precedence(table, no_broadcast):
    urls = [
        None,
        None,
        "",
        "example.com/en/",
        "http://example.com",
        "http://a.WWW.Example.com/en/x?y#z",
        "x://net/es/",
    ]
    urls += [
        "http://notexample.com/en/",
        "http://example.com/EN/",
        "http://example.com/en/",
        "http://a.net:80/fr/",
    ]
    urls += [
        "http://a.org?u=http://b.net/fr/",
        "http://É.net/fr/\n",
        "://",
        "http://" + "a." * 20_000 + "net/fr/",
    ]
    pages = table([(url, 1, 2) for url in urls], "url string, address int, rule int")
    verdicts_df = filter_urls(
        pages, table(queries.URL_RULES, RULES_SCHEMA), table([], LINK_SCHEMA)
    )
    expected = sort_rows((url, 1, *brute_force_match_url(url)) for url in urls)
    assert (
        collect_sorted(
            verdicts_df.select("url", "address", "host", "path", "rule", "verdict")
        )
        == expected
    )


def test_blocks_propagate_to_aliases_but_not_through_allowed_urls(table, no_broadcast):
    chain = [f"http://hop{n}.org/" for n in range(6)]
    fan_in_urls = [f"http://fan{n}.org/" for n in range(30)]
    links = [
        *zip(chain, chain[1:]),
        (chain[-1], "https://BAD.net/fr/x#top"),
        *((url, chain[2]) for url in fan_in_urls),
    ]
    links += [("http://ok.com/", chain[0]), ("http://behind.org/", "http://ok.com/")]
    links += [(None, chain[0]), ("no", chain[0])]
    links += [("http://a.org/", "http://b.org/"), ("http://b.org/", "http://a.org/")]
    allowed = [
        "http://ok.com/",
        "http://behind.org/",
        "http://a.org/",
        "http://hop1.org/?page=2",
        None,
        "no",
    ]
    blocked = [*chain, *fan_in_urls, "https://HOP1.org/#part"]
    pages = table([(url,) for url in allowed + blocked], "url string")
    verdicts_df = filter_urls(
        pages, table(queries.URL_RULES, RULES_SCHEMA), table(links, LINK_SCHEMA)
    )
    expected = [(url, "allow", None) for url in allowed] + [
        (url, "block", "net/fr/") for url in blocked
    ]
    assert collect_sorted(
        verdicts_df.select("url", "verdict", "blocked_by")
    ) == sort_rows(expected)


def test_extracts_canonical_and_meta_refresh_links(table):
    pages = [
        (
            "http://a.org/x/y",
            "<LINK href='../z?a=1&amp;b=2' REL=Canonical><link rel=icon href=i.png>",
        ),
        (
            "http://b.org/",
            '<base href="//c.org/d/"><meta content="0; URL=\'e\'" http-equiv="Refresh">',
        ),
        (
            "http://d.org/",
            '<!-- <link rel=canonical href=/no> --><script>"<link rel=canonical href=/no>"</script>',
        ),
        (
            "http://e.org/",
            '<meta http-equiv=refresh content=30><link rel=canonical href="http://[bad"><link rel>',
        ),
        (None, "<link rel=canonical href=http://f.org/>"),
        ("http://g.org/", None),
    ]
    links_df = extract_declared_links(table(pages, "url string, html string"))
    assert collect_sorted(links_df) == [
        ("http://a.org/x/y", "http://a.org/z?a=1&b=2"),
        ("http://b.org/", "http://c.org/d/e"),
    ]


def test_propagation_matches_brute_force_on_random_links(table):
    rng = random.Random(3)
    urls = [
        f"http://h{n}.{rng.choice(['com/', 'com/', 'net/fr/', 'net/es/', *['org/'] * 12])}"
        for n in range(300)
    ]
    links = [rng.sample(urls, 2) for _ in range(170)]
    matches = {url: brute_force_match_url(url)[2:] for url in urls}
    labels = components(
        urls, [link for link in links if all(matches[url][0] != "com/" for url in link)]
    )

    def expected_row(url):
        block_rules = [
            rule
            for other, (rule, verdict) in matches.items()
            if verdict == "block" and labels[other] == labels[url]
        ]
        return (
            (url, "block", min(block_rules))
            if block_rules and not matches[url][0]
            else (url, matches[url][1], None)
        )

    verdicts_df = filter_urls(
        table(zip(urls), "url string"),
        table(queries.URL_RULES, RULES_SCHEMA),
        table(links, LINK_SCHEMA),
    )
    assert collect_sorted(
        verdicts_df.select("url", "verdict", "blocked_by")
    ) == sort_rows(map(expected_row, urls))


def test_allow_wins_ties_and_link_is_extracted_from_end_of_large_page(table):
    html = (
        "<p>text</p><!-- x -->" * 200_000 + "<link rel=canonical href=http://bad.org/>"
    )
    pages = table(
        [("http://a.org/", html), ("http://tie.org/", None)], "url string, html string"
    )
    rules = table(
        [
            ("tie.org", "/", "block"),
            ("tie.org", "/", "allow"),
            ("bad.org", "/", "block"),
        ],
        RULES_SCHEMA,
    )
    verdicts_df = filter_urls(pages, rules, extract_declared_links(pages))
    assert collect_sorted(verdicts_df.select("url", "verdict")) == [
        ("http://a.org/", "block"),
        ("http://tie.org/", "allow"),
    ]


def test_empty_tables(table):
    assert (
        filter_urls(
            table([], "url string"), table([], RULES_SCHEMA), table([], LINK_SCHEMA)
        ).collect()
        == []
    )


def test_query_matches_brute_force_on_sample_data(spark, data_root):
    pages = queries.read(spark, f"{data_root}/sf0.01", "pages").collect()
    verdicts_df = queries.url_verdicts(spark, f"{data_root}/sf0.01").drop("blocked_by")
    assert collect_sorted(verdicts_df) == sort_rows(
        (page.page_id, *brute_force_match_url(page.url)) for page in pages
    )
