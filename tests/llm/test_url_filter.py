"""Rules against a plain Python version, and the model on addresses whose rules it has not seen."""

import re

import pytest

from ledgerflow.llm.url_filter import WEB_RULES, Rule, judge_urls, with_features

# Invented addresses.
URLS = [
    None, "", "no address", "https://", "http://example.org", "http://example.org/", "HTTP://WWW.Example.ORG/es/1", "http://example.org/en/1",
    "http://example.org/en/2?x=/en/1", "http://a.b.example.org/en/199#top", "http://badexample.org/es/", "http://com/fr/x", "http://xcom/fr/",
    "http://x.com/FR/", "http://x.com/de/", "http://x.com?/de/", "http://x.net/de/\nsecond", "a://b.com/de/c://d.org/", "//x.org/",
    "http://ÄÖ.org/ü", "http://x.com/fr/" + "long/" * 5000,
]


def plain_verdict(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda found: found[0].lower(), host)
    fitting = [rule for rule in rules if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)]
    best = max(fitting, key=lambda rule: (len(rule.name), len(rule.host)), default=None)
    return host, path, best and best.name, best and best.verdict


def test_rules_equal_a_plain_version_on_odd_addresses(spark):
    rows = [(i, url, "kept") for i, url in enumerate(URLS * 2)]
    found = judge_urls(spark.createDataFrame(rows, "id int, url string, features string")).collect()
    assert len(found) == len(rows)
    for row in found:
        host, path, rule, verdict = plain_verdict(row.url, WEB_RULES)
        assert (row.host, row.path, row.rule, row.features) == (host, path, rule, "kept")
        assert row.verdict == verdict if rule else row.verdict in ("allow", "block")


@pytest.mark.parametrize("urls, verdict", [([], None), (["http://a.net/"], "allow"), (["http://a.net/", "http://a.com/de/"], "block")])
def test_verdict_without_two_kinds_to_learn_from(spark, urls, verdict):
    found = judge_urls(spark.createDataFrame([(url,) for url in urls], "url string")).collect()
    assert {row.verdict for row in found} == ({verdict} if urls else set())


def test_features_do_not_depend_on_where_an_n_gram_stands(spark):
    urls = spark.createDataFrame([("xab", "/q"), ("yyyab", "/q"), ("q", "/ab")], "host string, path string")
    one, two, other = ({*row.features.indices.tolist()} for row in with_features(urls).collect())
    # "ab" and "/q" are in the first two, and "ab" of a path is another feature than that of a host.
    assert len(one & two) == 2 and len(two & other) == 0


def test_model_carries_verdicts_to_unseen_hosts(spark):
    words = ["wetter", "garten", "schule", "museum", "verein", "technik", "rezepte", "reisen"]
    rules = [Rule("block", f"casino-{word}.com", "/") for word in words] + [Rule("allow", f"{word}-info.com", "/") for word in words]
    seen = [f"https://{rule.host}/bonus/{i}" if rule.verdict == "block" else f"https://{rule.host}/artikel/{i}" for rule in rules for i in range(5)]
    unseen = {f"https://casino-{word}.net/bonus/1": "block" for word in ("haus", "sport", "musik")}
    unseen |= {f"https://{word}-info.net/artikel/1": "allow" for word in ("haus", "sport", "musik")}
    found = judge_urls(spark.createDataFrame([(url,) for url in [*seen, *unseen]], "url string"), tuple(rules)).where("rule is null").collect()
    assert {row.url: row.verdict for row in found} == unseen
