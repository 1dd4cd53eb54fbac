"""URL rules case by case, and trust and distrust over made-up links."""

from __future__ import annotations

import pytest

from tarmac.llm import url_filter

#: url, host, path, rule, verdict
CASES = [
    ("http://Www.Example.COM/en/1?x=/y", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
    ("https://a.example.com/en/", "a.example.com", "/en/", "example.com/en/", "block"),
    ("https://a.example.com/EN/", "a.example.com", "/EN/", "com/", "allow"),
    ("https://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
    ("https://x.net/es/5#top", "x.net", "/es/5", "net/es/", "block"),
    ("https://x.net/de/5", "x.net", "/de/5", None, "allow"),
    ("https://x.com", "x.com", "", None, "allow"),
    ("https://x.com?a/b", "x.com", "", None, "allow"),
    ("no scheme.com/en/", "", "", None, "allow"),
    ("a://b.org/p://q/r", "b.org", "/p://q/r", None, "allow"),
    ("://", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_rules(spark):
    pages = spark.createDataFrame([(i, case[0], None, "x") for i, case in enumerate(CASES)], "page_id int, url string, html string, host string")
    rows = url_filter.judge(pages).orderBy("page_id").collect()
    assert [tuple(row[1:5]) for row in rows] == [case[1:] for case in CASES]
    assert url_filter.judge(pages.limit(0)).count() == 0


def test_distrust_follows_links_backwards(spark):
    """Made-up hosts: two that link to a blocked host, one of them also linked from a trusted one."""
    link = '<A class=x HREF = "https://{}/p">x</A>'
    pages = [
        (1, "https://good.com/", link.format("FRIEND.org") + link.format("mixed.org")),
        (2, "https://friend.org/a", "<a href='/local'>"),
        (3, "https://farm.org/a", link.format("pills.net") + link.format("pills.net")),
        (4, "https://behind.org/", "<a href=//farm.org>"),
        (5, "https://mixed.org/a", "".join(link.format(h) for h in ("pills.net", "a.de", "b.de", "c.de"))),
        (6, "https://pills.net/es/1", None),
        (7, "https://pills.net/de/1", ""),
    ]
    rows = url_filter.judge(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()
    verdicts = {row["page_id"]: row["verdict"] for row in rows}
    assert verdicts == {1: "allow", 2: "allow", 3: "block", 4: "block", 5: "allow", 6: "block", 7: "allow"}


def test_unrelated_blocked_hosts_change_no_verdict(spark):
    """Made-up hosts: one that only links to a blocked host, and one that a trusted host links to as well."""
    link = '<a href="https://{}/p">x</a>'
    pages = [
        (-1, "https://farm.org/", link.format("pills.net")),
        (-2, "https://pills.net/es/1", None),
        (-3, "https://good.com/", "".join(link.format(h) for h in ("half.org", "a.de", "b.de", "c.de"))),
        (-4, "https://half.org/", link.format("pills.net")),
    ]
    few = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    others = spark.range(200_000).selectExpr("id", "concat('https://h', id, '.net/es/1')", "cast(null as string)")
    for table in (few, few.union(others)):
        rows = url_filter.judge(table).filter("page_id < 0").collect()
        assert {row["page_id"]: row["verdict"] for row in rows} == {-1: "block", -2: "block", -3: "allow", -4: "block"}


def test_ranks_keep_their_total(spark):
    links = spark.createDataFrame([("a", "b"), ("b", "a"), ("a", "c"), ("c", "a")], "src string, dst string")
    seeds = spark.createDataFrame([("a", "trust"), ("b", "distrust")], "host string, kind string")
    rows = url_filter.spread(links, seeds, rounds=30).collect()
    assert sum(row["trust"] for row in rows) == pytest.approx(0.85, abs=0.01)
    assert sum(row["distrust"] for row in rows) == pytest.approx(0.85, abs=0.01)
