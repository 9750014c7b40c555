"""Removal of contact data, and the inventory of JSON fields."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from estatelake.functions import contacts

# Made-up contact data. Text, poster's name, and what stays.
TEXTS = [
    ("Gọi 0912 345 678 hoặc +84.912.345.678!", None, "Gọi [phone] hoặc [phone]!"),
    ("số 10912345678 và 09123456789012", None, "số 10912345678 và 09123456789012"),
    ("0912345678 9, 0912\u00a0345-678", None, "[phone], [phone]"),
    ("0912--345678", None, "0912--345678"),
    ("mail: đỗ.a+b@nhà-đất.com.vn, x@y", None, "mail: [email], x@y"),
    ("a@b.c+d@e.fg a@@b.vn a@b.c.", None, "[email][email] a@@b.vn [email]."),
    ("0912345678@mail.vn", None, "[email]"),
    ("Liên hệ NGUYỄN đức, nguyễn Đức2 hay (Nguyễn Đức)", " Nguyễn Đức\u00a0", "Liên hệ [name], nguyễn Đức2 hay ([name])"),
    ("a.b\\E$ axb", "A.B\\E$", "[name] axb"),
    ("Không đổi", " ", "Không đổi"), ("", "x", ""), (None, "x", None),
]


def test_contacts_are_removed_and_nothing_else(spark):
    rows = spark.createDataFrame([(i, t, n) for i, (t, n, _) in enumerate(TEXTS)], "id int, text string, name string")
    got = rows.select("id", contacts.without_contacts(F.col("text"), F.col("name")).alias("t")).orderBy("id").collect()
    assert [r.t for r in got] == [want for *_, want in TEXTS]


def test_a_long_word_is_read_in_one_pass(spark):
    long = "x" * 300_000
    assert spark.createDataFrame([(long,)], "t string").select(contacts.without_contacts(F.col("t"), F.lit("y"))).first()[0] == long
