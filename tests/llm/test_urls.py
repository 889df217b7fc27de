import math
import os
import re
from collections import defaultdict

import pytest

from crmflow.llm.urls import RULES, UPPER, LOWER, grams_of, judge_urls, log_ratios, page_url_verdicts
from pyspark.sql import functions as F


def split_url(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    return host.translate(str.maketrans(UPPER, LOWER)), re.match(r"[^?#]*", rest[len(host):])[0]


def rule_of(host, path):
    fits = [(a, h + p) for a, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits, key=lambda r: len(r[1]), default=("", None))


def check(rows, found):
    expected = sorted((i, *split_url(u)) for i, u in rows)
    assert sorted((r.page_id, r.host, r.path) for r in found) == expected
    for r in found:
        action, rule = rule_of(r.host, r.path)
        assert r.rule == rule and r.verdict in ("allow", "block")
        assert rule is None or r.verdict == action


URLS = [(1, None), (2, ""), (3, "no scheme/x"), (4, "http://A.Example.ORG/es/1?x=/fr/"), (5, "http://example.org"), (6, "x://com/de/://org/"),
        (7, "https://shop.com/fr/Ä€#a"), (8, "http://notorg/"), (9, "http://a.org?b/"), (10, "http://x.net/" + "long/" * 20000),
        (11, "http://example.org/en/12"), (11, "http://example.org/en/12"), (12, "http://É.net/\nq"), (13, "://")]


def test_rules_and_parts_of_odd_urls(spark):
    pages = spark.createDataFrame(URLS, "page_id long, url string").selectExpr("*", "1 as host", "2 as score", "3 as grams")
    check(URLS, judge_urls(pages).collect())
    assert judge_urls(pages.limit(0)).collect() == []


def test_ratios_match_a_direct_count(spark):
    rows = [(True, "abcab/1"), (True, "abba"), (False, "bcd.e"), (False, "Ab-9?")]
    known = spark.createDataFrame(rows, "accepted boolean, text string").select("accepted", grams_of(F.col("text")).alias("grams"))
    spelt = {True: [], False: []}
    for accepted, text in rows:
        codes = [0, 0] + [ord(c.lower()) - 96 if c.isalpha() else 27 if c.isdigit() else {"/": 28, ".": 29, "-": 30}.get(c, 31) for c in text]
        spelt[accepted] += [tuple(codes[i:i + 3]) for i in range(len(text))]
    assert sorted(g for r in known.collect() for g in r.grams) == sorted(a * 1024 + b * 32 + c for s in spelt.values() for a, b, c in s)

    def chance(grams, gram):
        p = 1 / 32
        for size in (0, 1, 2):
            after = defaultdict(int)
            for g in grams:
                if g[2 - size:2] == gram[2 - size:2]:
                    after[g[2]] += 1
            if after:
                p = (after.get(gram[2], 0) + len(after) * p) / (sum(after.values()) + len(after))
        return p

    ratios = log_ratios(known)
    assert len(ratios) == 32**3
    for gram in [*spelt[True], *spelt[False], (9, 9, 9), (1, 2, 30), (0, 1, 1)]:
        expected = math.log(chance(spelt[True], gram)) - math.log(chance(spelt[False], gram))
        assert ratios[gram[0] * 1024 + gram[1] * 32 + gram[2]] == pytest.approx(expected)


def test_unruled_urls_follow_the_models(spark):
    rows = [(i, f"http://news{i}.good-site.org/story") for i in range(30)] + [(100 + i, f"http://casino{i}.com/de/xxx-bet") for i in range(30)]
    rows += [(200, "http://good-news.net/story"), (201, "http://casino-bet.net/xxx")]
    found = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert (found[200], found[201]) == ("allow", "block")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url").collect()]
    result = page_url_verdicts(spark, tables)
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()[:20000]
    check(rows, result.collect())
