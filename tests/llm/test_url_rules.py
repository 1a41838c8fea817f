import random
import re

import pytest
from pyspark.sql import functions as F

from fleetpulse.llm import common, url_rules
from fleetpulse.llm.url_rules import judge_urls


def judged_plainly(url, rules, otherwise="allow"):
    """Host, path, rule and verdict of one url, by trying every rule."""
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fitting = [
        (len(h) + len(p or ""), len(h), h + (p or ""), v) for h, p, v in rules
        if h and (host == h or host.endswith("." + h)) and path.startswith(p or "")
    ]
    return (host, path, *(max(fitting)[2:] if fitting else (None, otherwise)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pages_equal_trying_every_rule(spark, data_root, folder):
    urls = {r.page_id: r.url for r in common.table(spark, f"{data_root}/{folder}", "pages").select("page_id", "url").collect()}
    rows = url_rules.judged_pages(spark, f"{data_root}/{folder}").collect()
    assert {r.page_id: tuple(r)[1:] for r in rows} == {i: judged_plainly(u, url_rules.RULES) for i, u in urls.items()}


def test_many_nested_rules_over_a_hot_host(spark):
    # Hosts, paths and rules made up for the test.
    draw = random.Random(3)
    labels, folders = ["a", "b", "a-b", "é", ""], ["/", "/x", "/x/y", "/x/yz/", ""]
    hosts = [".".join(draw.choices(labels, k=draw.randint(1, 4))) for _ in range(300)]
    rules = [(h, draw.choice([*folders, None]), draw.choice(["allow", "block"])) for h in draw.choices(hosts, k=120)]
    rules += [("b", "/x", "allow"), ("b", "/x", "block"), (None, "/", "block"), ("", "/", "block")]
    urls = [f"http://{h}{draw.choice(folders)}{draw.choice(['', '?q', '#f'])}" for h in [*hosts, *["hot.A.b"] * 300]]
    urls += [None, "", "no scheme", "://", "x://a://b/x", "http://a\n/x\ny"]
    pages = spark.createDataFrame([(i, u, 1) for i, u in enumerate(urls)], "page_id int, url string, host int")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    rows = judge_urls(pages.unionByName(pages.where("page_id = 0")), table, "unknown").collect()
    assert sorted(map(tuple, rows), key=lambda r: r[0]) == [
        (i, *judged_plainly(u, rules, "unknown")) for i, u in sorted([*enumerate(urls), (0, urls[0])], key=lambda r: r[0])
    ]


def test_empty_tables(spark):
    pages = spark.createDataFrame([(None, "http://a/")], "page_id bigint, url string")
    rules = spark.createDataFrame([("a", "/", "block")], "host string, path string, verdict string")
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert [r.verdict for r in judge_urls(pages, rules.where(F.lit(False))).collect()] == ["allow"]
    assert [r.verdict for r in judge_urls(pages, rules).collect()] == ["block"]
