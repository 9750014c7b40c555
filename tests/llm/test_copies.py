"""One document of each group of copies stays, whatever its key."""

from estatelake.llm import near_dedup

# Made-up texts of words without meaning.
ONE, TWO, THREE = (" ".join(f"{name}{k}" for k in range(60)) for name in ("ka", "lo", "mi"))


def left(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    return sorted(((r.doc_id, r.text) for r in near_dedup.drop_copies(docs).collect()), key=str)


def test_repeated_rows_and_rows_without_a_key_count_once(spark):
    rows = [("a", ONE), ("b", ONE + " end"), ("c", TWO), (None, THREE), (None, TWO), ("d", None), ("e", "")]
    once = left(spark, rows)
    assert once == sorted([("a", ONE), ("c", TWO), (None, THREE), ("d", None), ("e", "")], key=str)
    assert left(spark, rows + rows) == once


def test_a_unique_text_stays_though_its_key_also_names_a_copy(spark):
    assert left(spark, [("a", ONE), ("b", ONE), ("b", TWO)]) == [("a", ONE), ("b", TWO)]
