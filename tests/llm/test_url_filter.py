import re

from eventlake.llm import queries
from eventlake.llm.url_filter import TERM_WEIGHTS, SiteRule, classify_urls
from tests.llm.corpus import ascii_lower, sort_rows, create_df, read_rows, result


def run_url_filter(spark, urls, *columns, **options):
    pages = create_df(spark, "pages", list(enumerate(urls)))
    return [
        row[1:]
        for row in sorted(result(classify_urls(pages, **options), "page_id", *columns))
    ]


def reference_verdict(url):
    address = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, rest = address.partition("/")
    host, path = ascii_lower(host), slash + rest
    matching_rules = [
        rule
        for rule in queries.SITE_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    if matching_rules:
        rule = max(matching_rules, key=lambda rule: len(rule.name))
        return host, path, rule.name, rule.verdict
    weight = sum(
        TERM_WEIGHTS.get(word, 0)
        for word in set(re.findall("[a-z]+", ascii_lower(url)))
    )
    return host, path, None, "block" if weight >= 10 else "allow"


def test_verdicts_match_reference_implementation(spark, corpus_dir):
    verdicts = queries.url_verdicts(spark, corpus_dir)
    expected = sort_rows(
        (n, *reference_verdict(url)) for n, url in read_rows(corpus_dir, "pages")
    )
    assert result(verdicts, "page_id", "host", "path", "rule", "verdict") == expected


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.com/en/a?b#c": ("/en/a", "www.example.com/en/", "allow"),
        "https://m.example.com/en/": ("/en/", "example.com/en/", "block"),
        "https://notexample.com/en/": ("/en/", "com/", "allow"),
        "https://example.com/EN/": ("/EN/", "com/", "allow"),
        "https://casino.com/": ("/", "com/", "allow"),
        "https://casino.com?/en/": ("", None, "block"),
        "x://net/fr/\n://a.com/": ("/fr/\n://a.com/", "net/fr/", "block"),
        "https://a.net:80/es/": ("/es/", None, "allow"),
    }
    actual = run_url_filter(
        spark, cases, "path", "rule", "verdict", rules=queries.SITE_RULES
    )
    assert actual == list(cases.values())


def test_first_rule_takes_precedence_on_tie(spark):
    rules = [SiteRule("block", "a.org"), SiteRule("allow", "a.org")]
    assert run_url_filter(
        spark, ["http://a.org/"], "verdict", "x", rules=rules, vocabulary={}
    ) == [("block", "extra")]


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    cases = {
        "http://a.org/CASINO24": (["casino"], 1, 0, "block"),
        "http://a.org/%63asino": (["casino"], 1, 0, "block"),
        "http://essex.org/alphabets/specialist": ([], 0, 0, "allow"),
        "http://a.org/poker/poker?poker": (["poker"], 0, 1, "allow"),
        "http://free-bets.org/": (["bets", "free"], 0, 2, "block"),
        "http://farm.org/free": (["farm", "free"], 0, 2, "allow"),
        "win_free_cash": (["cash", "free", "win"], 0, 3, "block"),
    }
    assert run_url_filter(
        spark, cases, "terms", "n_strict", "n_soft", "verdict"
    ) == list(cases.values())
