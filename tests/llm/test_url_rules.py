"""URL rules against a scan of all rules for each URL; all URLs are made up for the tests."""

import random
import re

import pytest

from tideline.llm import queries, url_rules

SCHEMA = "page_id long, url string, id int, key string, verdict string"


def split(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), path


def judge(url, rules, otherwise="allow"):
    host, path = split(url)
    fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, otherwise)))


def judged(spark, urls, rules):
    pages = spark.createDataFrame([(i, u, 1, "k", "v") for i, u in enumerate(urls)], SCHEMA).repartition(3)
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    rows = url_rules.judge_urls(pages, table).collect()
    assert len(rows) == len(urls) and all(r["key"] == "k" and r["id"] == 1 for r in rows)
    return {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows}


def test_longest_rule_wins(spark):
    rng = random.Random(8)
    labels, parts = ["a", "b", "c", "ab", "é", ""], ["x", "y", "xy", "\U0010FFFF", "é", "x/y"]

    def path():
        return rng.choice(["", "/", "/" + "/".join(rng.choices(parts, k=rng.randint(1, 4)))])

    rules = list({(".".join(rng.choices(labels[:5], k=rng.randint(1, 3))), path()): None for _ in range(150)})
    rules = [(h, p, rng.choice(["allow", "block"])) for h, p in rules]
    urls = [rng.choice(["http://", "HTTPS://", "", "x://y://"]) + ".".join(rng.choices(labels, k=rng.randint(1, 5))).upper() + path()
            + rng.choice(["", "?q=/a", "#x/y"]) for _ in range(600)]
    urls += [None, "", "://", "http://", "http://a", "no url", "http://a/x\ny"] + ["http://a.b/x/y"] * 300 + ["http://a/" + "x/" * 20_000]
    assert judged(spark, urls, rules) == {i: judge(u, rules) for i, u in enumerate(urls)}


@pytest.mark.parametrize("rules", [[], [(None, "/", "block"), ("a", None, "block")]])
def test_without_rules_all_urls_pass(spark, rules):
    assert judged(spark, ["http://a/", None], rules) == {0: ("a", "/", None, "allow"), 1: ("", "", None, "allow")}
    assert judged(spark, [], [("a", "/", "block")]) == {}


def test_equal_rules_block(spark):
    assert judged(spark, ["http://a/x"], [("A", "/", "block"), ("a", "/", "allow"), ("a", "/", "block")])[0][3] == "block"


def test_query_equals_a_scan_of_its_rules(spark, odd_dir):
    df = queries.judged_pages(spark, odd_dir)
    assert df.columns == ["page_id", "host", "path", "rule", "verdict"]
    urls = sorted((r["page_id"], r["url"]) for r in spark.read.parquet(f"{odd_dir}/pages.parquet").select("page_id", "url").collect() if r["url"] is not None)
    got = {r["page_id"]: tuple(r)[1:] for r in df.collect()}
    assert len({v[2] for v in got.values()}) == 6
    assert {i: got[i] for i, _ in urls} == {i: judge(u, queries.URL_RULES) for i, u in urls}
