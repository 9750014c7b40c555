import json


def test_a_listing_with_a_mended_url_leaves_the_quarantine(spark):
    import os
    import tempfile

    from estatelake.plans import silver

    table = os.path.join(tempfile.mkdtemp(prefix="silver-"), "t")
    rows = lambda *r: spark.createDataFrame(r, "source string, source_id string, title_clean string")
    bad = lambda *r: spark.createDataFrame(r, "source string, source_id string, url string, reason string")
    silver.write_silver(rows(("a", "1", "x"), ("b", "1", "b")), bad(("a", "2", "?", "invalid_url")), table)
    again = silver.write_silver(rows(("a", "2", "y")), bad(("a", "1", None, "missing_url")), table)
    assert sorted((r.source, r.source_id, r.title_clean, r.reason) for r in again.collect()) == [
        ("a", "1", None, "missing_url"), ("a", "2", "y", None), ("b", "1", "b", None)]
