"""Hosts without outcomes, and what counts as their domain."""

from pyspark.sql import functions as F

from estatelake.llm import jobs, url_filter
from estatelake.llm.suffixes import site_of


def test_registered_domains():
    assert site_of("www.shop.com.vn") == ("com.vn", "shop.com.vn")
    assert site_of("a.b.example.co.uk:8080") == ("co.uk", "example.co.uk")
    assert site_of("m.example.com.") == ("com", "example.com")
    assert site_of("a.www.ck") == ("ck", "www.ck") and site_of("x.a.b.ck") == ("b.ck", "a.b.ck")
    assert site_of("10.0.0.1") == ("10.0.0.1", "10.0.0.1")
    assert site_of("co.uk") == ("co.uk", "co.uk") and site_of("") == ("", "")


def test_a_host_without_outcomes_is_judged_by_its_domain(spark):
    # Made-up hosts.
    pages = [(f"http://{h}.bad.com.vn/{k}", True) for h in "abc" for k in range(30)]
    pages += [(f"http://{h}.good.com.vn/{k}", False) for h in "abc" for k in range(30)]
    pages += [("http://new.bad.com.vn/", None), ("http://new.good.com.vn/", None), ("http://other.com.vn/", None), ("http://other.net/", None)]
    judged = url_filter.judge_urls(spark.createDataFrame(pages, "url string, was boolean"), F.col("was"), {})
    got = {r.host: r for r in judged.filter("was is null").collect()}
    assert {h: r.verdict for h, r in got.items()} == {
        "new.bad.com.vn": "block", "new.good.com.vn": "allow", "other.com.vn": "allow", "other.net": "allow"}
    assert all(r.n_labelled == 0 and r.bad_rate is not None for r in got.values())


def test_outcomes_know_the_spam_trades(spark):
    # Made-up hosts.
    bad = ["poker-night.example", "besteroulette24.example", "xxx.example", "ads.example", "buy-viagra.example", "warez.example/x",
           "replica-watches.example", "payday.example", "free-bets.example"]
    good = ["alphabet.example", "essex.example", "downloads.example", "caterpillar.example", "news.example/?ref=casino", "specials.example"]
    rows = spark.createDataFrame([(f"http://{h}", h in bad) for h in bad + good], "url string, bad boolean")
    judged = rows.withColumn("got", jobs.page_is_bad(F.col("url"), F.lit("<p>text</p>")))
    assert [r.url for r in judged.collect() if r.got != r.bad] == []
    assert not rows.filter(jobs.page_is_bad(F.col("url"), F.lit("<p>text</p>"), {"boats": "yacht"})).count()
