import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from kerbside.llm import queries, url_filter
from kerbside.llm.settings import SITE_RULES
from tests.llm import samples
from tests.llm.samples import make_df

PAGES_SCHEMA = "page_id long, url string"
LABELLED_SCHEMA = "url string, verdict string"


def reference_url_tokens(url: str) -> set[str]:
    parts = zip(
        ("host", "path", "query"),
        re.search("://([^/?#]*)([^?#]*)([^#]*)", url).groups(),
    )
    return {
        f"{name}:{word}"
        for name, part in parts
        for word in re.findall(r"[^\W_]+", part)
    }


def reference_rules(
    labelled: list[tuple], min_support: float, min_confidence: float
) -> dict:
    """Mine association rules by brute force, counting every subset of each URL's tokens."""
    rule_counts, itemset_counts = Counter(), Counter()
    for url, verdict in labelled:
        tokens = sorted(reference_url_tokens(url))
        for subset in (
            s for n in range(len(tokens)) for s in combinations(tokens, n + 1)
        ):
            rule_counts[subset, verdict] += 1
            itemset_counts[subset] += 1
    rules = {
        key: (n / itemset_counts[key[0]], n / len(labelled))
        for key, n in rule_counts.items()
    }
    rules = {
        k: v for k, v in rules.items() if v[0] >= min_confidence and v[1] >= min_support
    }
    return {
        (tokens, verdict): metrics
        for (tokens, verdict), metrics in rules.items()
        if all(
            rules.get((subset, verdict), (0,))[0] < metrics[0]
            for subset in combinations(tokens, len(tokens) - 1)
        )
    }


def test_site_rules_match_subdomains_and_prefer_longest_match(spark):
    expected = {
        "ftp://M.Example.NET/en/a?x=/#y": (
            "m.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://example.net?q=/en/": ("example.net", "", None, None),
        "http://internet/": ("internet", "/", None, None),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, None),
        "x://É.org/fr/a\nb://c.net/": (
            "É.org",
            "/fr/a\nb://c.net/",
            "org/fr/",
            "allow",
        ),
        "example.net/": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages_df = make_df(spark, [(1, url) for url in expected], PAGES_SCHEMA)
    result = url_filter.apply_site_rules(pages_df, SITE_RULES).collect()
    assert {row.url: row[2:] for row in result} == expected


def test_rule_mining_and_classification_match_brute_force(spark):
    rng = random.Random(7)
    hosts = ["free-bets", "free-maps", "safe-bets", "news"]
    paths = ["win", "en", "win/en", ""]
    urls = [
        f"http://{rng.choice(hosts)}.test/{rng.choice(paths)}?{n}" for n in range(400)
    ]
    should_block = [("free-bets" in url or "news.test/win" in url) for url in urls]
    labelled = [
        (url, "block" if blocked != (rng.random() < 0.03) else "allow")
        for url, blocked in zip(urls[:300], should_block)
    ]
    rules_df = url_filter.mine_rules(
        make_df(spark, labelled, LABELLED_SCHEMA), 0.031, 0.9
    )
    expected = reference_rules(labelled, 0.031, 0.9)
    mined = {
        (tuple(r.tokens), r.verdict): (r.confidence, r.support)
        for r in rules_df.collect()
    }
    assert mined == expected and (("host:bets", "host:free"), "block") in mined

    holdout_df = make_df(spark, list(enumerate(urls))[300:], PAGES_SCHEMA)
    classified = url_filter.classify_urls(holdout_df, [], rules_df).collect()
    for row in classified:
        matching_rules = [
            (-confidence, -support, len(tokens), verdict, tokens)
            for (tokens, verdict), (confidence, support) in expected.items()
            if set(tokens) <= reference_url_tokens(row.url)
        ]
        assert (row.mined_rule and tuple(row.mined_rule.tokens)) == min(
            matching_rules, default=[None]
        )[-1]
    assert (
        sum((row.verdict == "block") == should_block[row.page_id] for row in classified)
        >= 95
    )


def collect_mined_rules(spark, labelled: list[tuple], *mining_args) -> dict:
    rules = url_filter.mine_rules(
        make_df(spark, labelled, LABELLED_SCHEMA), *mining_args
    ).collect()
    assert len({(tuple(rule.tokens), rule.verdict) for rule in rules}) == len(rules)
    return {(tuple(r.tokens), r.verdict): (r.confidence, r.support) for r in rules}


@pytest.mark.parametrize("tree_depth", [0, 4])
def test_mined_rules_are_independent_of_tree_depth(spark, tree_depth):
    rng = random.Random(3)
    paths = [set(rng.sample("abcdefg", rng.randrange(7))) for _ in range(300)]
    labelled = [
        (
            f"http://h/{'/'.join(sorted(path))}",
            "block" if {"a", "b", "c"} <= path else "allow",
        )
        for path in paths
    ]
    expected = reference_rules(labelled, 0.021, 0.6)
    assert (("path:a", "path:b", "path:c"), "block") in expected
    assert collect_mined_rules(spark, labelled, 0.021, 0.6, tree_depth) == expected


def test_finds_jointly_predictive_tokens_among_noise(spark):
    tracking_params = "&".join(f"p{n}" for n in range(40))
    verdicts = {"ax": "block", "ay": "allow", "bx": "allow", "by": "block"}
    labelled = [
        (f"http://{host}/{path}?{tracking_params}", v)
        for (host, path), v in verdicts.items()
    ]
    assert collect_mined_rules(spark, labelled * 5) == {
        ((f"host:{host}", f"path:{path}"), verdict): (1.0, 0.25)
        for (host, path), verdict in verdicts.items()
    }


def test_classifies_all_edge_case_pages(spark):
    long_url = "http://a.net/" + "/".join(f"w{n}" for n in range(3000))
    pages = [
        (1, None),
        (2, ""),
        (None, "://"),
        (3, long_url),
        (3, long_url),
        (4, "x://b.org/fr/"),
    ]
    df = samples.add_colliding_columns(make_df(spark, pages, PAGES_SCHEMA)).withColumn(
        "verdict", F.lit(0)
    )
    classified = url_filter.classify_urls(df, SITE_RULES).collect()
    expected = [(page_id, "block" if page_id == 3 else "allow") for page_id, _ in pages]
    assert Counter((row.page_id, row.verdict) for row in classified) == Counter(
        expected
    )
    samples.assert_colliding_columns_preserved(classified)


def test_defaults_to_allow_without_labels(spark):
    pages_df = make_df(spark, [(1, "http://example.org/")], PAGES_SCHEMA)
    assert url_filter.classify_urls(pages_df, SITE_RULES).first().verdict == "allow"
    assert url_filter.classify_urls(pages_df.limit(0), SITE_RULES).isEmpty()


def test_sample_pages_use_site_rules_then_fall_back_to_mined_rules(spark):
    classified = queries.url_verdicts(
        spark, samples.get_sample_folder("sf0.01")
    ).collect()
    urls = dict(samples.read_sample_rows("pages", "page_id, url", "sf0.01"))
    site_verdicts = {site.name: site.verdict for site in SITE_RULES}
    assert sorted(row.page_id for row in classified) == sorted(urls)
    assert all(row.verdict == site_verdicts[row.rule] for row in classified if row.rule)
    mined = [row for row in classified if row.mined_tokens]
    assert {row.verdict for row in mined} == {"allow", "block"}
    assert all(
        set(row.mined_tokens.split()) <= reference_url_tokens(urls[row.page_id])
        for row in mined
    )
