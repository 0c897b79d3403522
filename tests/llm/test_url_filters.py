"""URL rules against trying every rule on every URL, on invented URLs, and against SQL."""

import os
import random
import re

import pytest

from gatewatch.llm.url_filters import PAGE_VERDICTS_SQL, Rule, judge, page_verdicts
from tests.compare import assert_same, duck

SCHEMA = "page_id long, url string, host string, rule int, _best string"


def brute_force(url, rules):
    parts = re.search("(?s)^.*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].lower(), parts[2]) if parts else ("", "")
    fits = []
    for r in rules:
        there = not r.host or host == r.host.lower() or host.endswith("." + r.host.lower())
        if there and re.match("(?s)" + ".*".join(map(re.escape, r.path.split("*"))), path):
            fits.append((len(r.name), r.host.lower() + r.path, r.verdict))
    best = max(fits, default=(0, None, "allow"))
    return host, path, best[1], best[2]


def test_rules_match_brute_force(spark):
    rng = random.Random(5)
    hosts, words = ["net", "a.net", "b-c.org", "Ex.com", "x.ex.com"], ["ads", "ad", "en", "é", "a.b", "q+1", ""]
    rules = [Rule(rng.choice([*hosts, ""]), "/" + rng.choice(["", "/", "*"]).join(rng.choices(words, k=rng.randint(0, 3))) + rng.choice(["", "/"]),
                  rng.choice(["allow", "block"])) for _ in range(60)]
    urls = [f"http{rng.choice(['', 's'])}://{rng.choice(['', 'www.', 'NET.', 'x'])}{rng.choice(hosts)}"
            + "".join("/" + w for w in rng.choices(words, k=rng.randint(0, 4))) + rng.choice(["", "?u=http://a.net/en/", "#/ads/"]) for _ in range(400)]
    urls += [None, "", "net/en/", "://", "http://", "a\nb://net/ads/", "http://net:80/", urls[0], "http://net/" + "ads/" * 100_000]
    made = spark.createDataFrame([(i, u, "old", 1, "kept") for i, u in enumerate(urls)], SCHEMA)
    got = judge(made, rules)
    assert got.columns == ["page_id", "url", "_best", "host", "path", "rule", "verdict"]
    for r in got.collect():
        assert (r.host, r.path, r.rule, r.verdict) == brute_force(r.url, rules), r.url[:80]
    assert judge(made, []).where("verdict = 'allow' AND rule IS NULL").count() == len(urls)
    assert judge(made.limit(0), rules).count() == 0


def test_no_python_and_no_shuffle(spark):
    plan = judge(spark.createDataFrame([(1, "http://a.net/", "", 1, "")], SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pages_match_sql(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    assert_same(page_verdicts(spark, path), duck(path), PAGE_VERDICTS_SQL)
