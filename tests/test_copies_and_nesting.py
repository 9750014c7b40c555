"""Copies linked without all their pairs, and elements inside elements of the same name."""

from decimal import Decimal

from pyspark.sql import functions as F

from estatelake.functions import markup


def test_text_after_a_nested_element_is_kept(spark):
    pages = ['<div class="d">one <div>two <div>three</div></div> four</div><div>no</div>', '<div class="d">one <p>two</div> no</div>',
             '<div class="d">one <div>open</div>', '<p>none</p>', '<div class="d">' + "x < y <b>z</b> " * 3000 + "</div>"]
    got = [r.t for r in spark.createDataFrame([(k, p) for k, p in enumerate(pages)], "k int, p string").orderBy("k").select(
        markup.text_of(markup.element_inner(F.col("p"), "d")).alias("t")).collect()]
    assert got[:4] == ["one two three four", "one two", "one open", ""]
    assert got[4].endswith("z")


def test_elements_are_followed_at_any_depth(spark):
    deep = "one " + "<div>in " * 40 + "</div>" * 40 + "last"
    pages = [f'<p>a</p><div class="d">{deep}</div><div>no</div>', '<img class="d"><div class="d">x<divider>y</divider></div>', None]
    got = [r.t for r in spark.createDataFrame([(k, p) for k, p in enumerate(pages)], "k int, p string").orderBy("k").select(
        markup.element_inner(F.col("p"), "d").alias("t")).collect()]
    assert got == [deep, "x<divider>y</divider>", ""]
