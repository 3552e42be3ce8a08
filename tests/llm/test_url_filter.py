from pyspark.sql import functions as F

from railpulse.llm.url_filter import judge_pages, page_links

RULES = [("com", "/", "allow"), ("bad.com", "/", "block"), ("bad.com", "/ok/", "allow"), ("org", "/x", "block")]


def judged(spark, pages, redirects=(), rules=RULES):
    found = judge_pages(
        spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("host", F.lit("clash")),
        spark.createDataFrame(list(rules), "host string, path string, verdict string"),
        spark.createDataFrame(list(redirects), "source string, target string"),
    )
    return sorted(map(tuple, found.collect()), key=str)


def test_longest_rule_of_host_and_subdomains(spark):
    urls = {
        1: ("http://A.com/", "a.com", "/", "com/", "allow"),
        2: ("https://www.BAD.com/Page?q=/ok/", "www.bad.com", "/Page", "bad.com/", "block"),
        3: ("https://bad.com/ok/1#top", "bad.com", "/ok/1", "bad.com/ok/", "allow"),
        4: ("https://notbad.com/", "notbad.com", "/", "com/", "allow"),
        5: ("https://bad.com", "bad.com", "", None, "allow"),
        6: ("https://a.b.c.d.org/xy://z", "a.b.c.d.org", "/xy://z", "org/x", "block"),
        7: ("no address", "", "", None, "allow"),
        8: (None, "", "", None, "allow"),
        9: ("", "", "", None, "allow"),
        10: ("x://" + "a." * 5000 + "org/x" + "y" * 100_000, "a." * 5000 + "org", "/x" + "y" * 100_000, "org/x", "block"),
    }
    found = judged(spark, [(i, row[0], None) for i, row in urls.items()])
    assert found == sorted(((i, *row[1:]) for i, row in urls.items()), key=str)


def test_blocks_reach_aliases_unless_one_is_allowed(spark):
    pages = [
        (1, "http://bad.com/a", '<LINK href="http://mirror.net/a" rel="canonical">'),
        (2, "http://mirror.net/a#part", ""),
        (3, "http://third.net/a", '<meta http-equiv="refresh" content="0; url=//mirror.net/a">'),
        (4, "http://bad.com/b", ""),
        (5, "http://other.net/b", ""),
        (6, "http://lone.net/", '<link rel="stylesheet" href="http://bad.com/a">'),
    ]
    redirects = [("http://other.net/b", "http://bad.com/b"), ("http://other.net/b", "http://good.com/"), (None, "http://bad.com/a")]
    verdicts = {row[0]: row[-1] for row in judged(spark, pages, redirects)}
    assert verdicts == {1: "block", 2: "block", 3: "block", 4: "block", 5: "allow", 6: "allow"}


def test_links_in_html(spark):
    pages = [
        ("http://s.net/dir/page", "<link rel=canonical href=/top?a=1&amp;b=2>"),
        ("http://s.net/dir/page", "<link rel='canonical' href='next'>"),
        ("http://s.net", "<link rel='canonical' href='next'>"),
        (None, "<link rel='canonical' href='next'>"),
    ]
    found = page_links(spark.createDataFrame(pages, "url string, html string"))
    assert [r.target for r in found.orderBy("source", "target").collect()] == [
        "http://s.net/next", "http://s.net/dir/next", "http://s.net/top?a=1&b=2",
    ]


def test_empty_tables_and_repeated_rows(spark):
    assert judged(spark, []) == []
    assert judged(spark, [(1, "http://a.org/x", None)] * 2 + [(None, "http://a.org/x", None)], rules=[]) == sorted(
        [(1, "a.org", "/x", None, "allow")] * 2 + [(None, "a.org", "/x", None, "allow")], key=str
    )
