"""The corpus operators on small made-up rows, against plain Python versions of what they compute."""

import functools
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from estatelake.llm import (arrays, context_tree, decontamination, hamming_search, language_id, mixing, near_dedup, quality,
                            sharding, toxicity, url_filter)

DOCS = "doc_id long, text string, lang string, source string, shard string"


def prose(rng, n, letters="abcdefghij"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up texts with nulls, empty ones, repeats, equal keys, a very long text and a clashing column name."""
    rng = random.Random(1)
    long = prose(rng, 30_000)
    rows = [(k, prose(rng, rng.randint(1, 60)), "en", rng.choice("ab"), "x") for k in range(60)]
    rows += [(60, None, None, None, None), (61, "", "en", "a", "x"), (62, " \n", "en", None, "x"), (63, long, "en", "a", "x"),
             (64, "same words here", "en", "b", "x"), (65, "same words here", "en", "b", "x"), (65, "same words here", "en", "b", "x"),
             (None, "no key", "en", "b", "x"), (66, "%%% 123 !!!", "en", "b", "x")]
    return spark.createDataFrame(rows, DOCS).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_hashed_words_are_the_words():
    texts = ["Ab cd", "", "cd", None, "é1-x", "x" * 10]
    data, starts = arrays.buffers(pa.array(texts))
    hashes, first = arrays.hashed_words(data, starts)
    found = [arrays.words((t or "").encode()) for t in texts]
    assert np.diff(first).tolist() == [len(w) for w in found]
    flat = [w for own in found for w in own]
    assert len(set(zip(flat, hashes.tolist()))) == len(set(flat)) == len(set(hashes.tolist()))


def test_shards_hold_every_row_once_and_grow_only_into_the_new_one(spark, odd, empty, tmp_path):
    rows = sharding.write_shards(odd, str(tmp_path / "a"), 3, bucket_bytes=20_000).collect()
    again = sharding.write_shards(odd.repartition(5), str(tmp_path / "b"), 3, bucket_bytes=20_000).collect()
    pick = lambda rs: sorted((r["shard"], r["slot"], str(r["doc_id"]), str(r["text"])) for r in rs)
    assert pick(rows) == pick(again)
    assert Counter((r["doc_id"], r["text"]) for r in rows) == Counter((r["doc_id"], r["text"]) for r in odd.collect())
    for shard in range(3):
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))
    moved = spark.range(2000).select(sharding.shard_of(F.col("id"), 3).alias("a"), sharding.shard_of(F.col("id"), 4).alias("b")).collect()
    assert all(r["b"] in (r["a"], 3) for r in moved)
    assert 0.2 < sum(r["b"] == 3 for r in moved) / 2000 < 0.3
    assert sharding.write_shards(empty, str(tmp_path / "c"), 3).count() == 0


def test_passages_equal_a_search_of_all_windows(spark, odd, empty):
    rng = random.Random(2)
    items = [("i1", prose(rng, 14, "abc")), ("i2", prose(rng, 3, "ab")), ("i3", None), ("i4", "..."), ("i5", prose(rng, 14, "abc"))]
    items += [("i6", items[0][1])]
    docs = [(k, " ".join([prose(rng, 20, "ab"), rng.choice(items)[1] or "", prose(rng, 5, "ab")]).upper()) for k in range(40)]
    found = decontamination.find_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                                          spark.createDataFrame(items, "item_id string, text string"), window=4).collect()
    windows = {}
    for name, text in items:
        words = re.findall(r"[a-z0-9]+", text or "")
        for k in range(max(0, len(words) - 3) if len(words) >= 4 else bool(words)):
            windows.setdefault(tuple(words[k:k + 4]), set()).add(name)
    for r in found:
        words, hit, names = re.findall(r"[a-z0-9]+", r["text"].lower()), set(), set()
        for size in (3, 4):
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    names |= windows[tuple(words[k:k + size])]
        assert (r["n_words"], r["n_hit"], r["items"]) == (len(words), len(hit), sorted(names))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    assert decontamination.find_passages(odd, benchmark).count() == odd.count()
    assert decontamination.find_passages(odd, benchmark.limit(0)).agg(F.sum("n_hit")).first()[0] == 0
    assert decontamination.decontaminate(empty, benchmark).columns == empty.columns


def test_cutting_leaves_the_other_words(spark):
    docs = spark.createDataFrame([(1, "Keep this, one two THREE four! and that."), (2, "one two three four"), (3, "clean  text")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "one two three four")], "item_id string, text string")
    left = {r["doc_id"]: r["text"] for r in decontamination.decontaminate(docs, items, window=4, most_covered=0.6).collect()}
    assert left == {1: "Keep this! and that.", 3: "clean  text"}


def test_copies_are_grouped_and_others_left_alone(spark, odd, empty):
    rng = random.Random(3)
    base = [prose(rng, 200) for _ in range(20)]
    rows = [(k, t) for k, t in enumerate(base)] + [(100 + k, t) for k, t in enumerate(base[:5])]
    for k, text in enumerate(base[5:10]):  # one changed word leaves a similarity of about 0.95
        words = text.split()
        words[50] = "changed"
        rows.append((200 + k, " ".join(words)))
    groups = {r["doc_id"]: r["group"] for r in near_dedup.copy_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert groups == {k: k - 100 if 100 <= k < 200 else k - 195 if k >= 200 else k for k, _ in rows}
    found = {r["doc_id"]: r["group"] for r in near_dedup.copy_groups(odd).collect()}
    assert found[60] == 60 and found[61] == 61 and found[62] == 62 and found[65] == 64
    assert near_dedup.copy_groups(empty).count() == 0


def test_copies_unlike_the_first_text_are_linked_over_others(spark):
    rng = random.Random(10)
    first = prose(rng, 120).split()
    texts = [first]
    for _ in range(79):  # each from an earlier text with a few words changed, so that many have drifted far apart
        words = list(rng.choice(texts))
        for at in rng.sample(range(120), rng.randint(1, 4)):
            words[at] = prose(rng, 1, "uvwxyz")
        texts.append(words)
    rows = [(k, " ".join(t)) for k, t in enumerate(texts)] + [(k, prose(rng, 40)) for k in range(100, 600)]
    grams = [{tuple(t[k:k + 5]) for k in range(116)} for t in texts]
    group = list(range(80))
    for a in range(80):
        for b in range(a):
            if len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = {r["doc_id"]: r["group"] for r in near_dedup.copy_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[k] for k in range(80)] == group
    assert all(found[k] == k for k in range(100, 600))


def test_every_similar_text_is_found(spark):
    rng = random.Random(12)
    first = prose(rng, 200).split()
    rows = [(k, prose(rng, 40)) for k in range(100, 700)]
    for k in range(60):  # each with a changed word of its own, so that any two are about 0.9 alike
        rows.append((k, " ".join(first[:3 * k] + [f"changed{k}"] + first[3 * k + 1:])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: (r["group"], r["n_links"]) for r in near_dedup.copy_groups(docs).collect()}
    assert found == {k: (0, 59) if k < 60 else (k, 0) for k, _ in rows}


def test_texts_of_different_parts_are_compared_too(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "PART", 7)
    test_every_similar_text_is_found(spark)


def test_samples_agree_as_often_as_the_texts_are_alike():
    rng = np.random.default_rng(4)
    hashes = rng.integers(0, 1 << 48, 3000, dtype=np.uint64)
    one, two = np.sort(hashes[:2400]), np.sort(hashes[600:])
    weight = lambda h: np.where(h % 3 == 0, 0.4, 1.0)
    both = np.intersect1d(one, two)
    drawn = near_dedup.samples(np.repeat([0, 1], [len(one), len(two)]), np.concatenate([one, two]), weight(np.concatenate([one, two])))
    alike = weight(both).sum() / weight(hashes).sum()
    assert abs((drawn[0] == drawn[1]).mean() - alike) < 0.25


def test_targets_are_filled_by_weight_up_to_their_stop(spark):
    rows = [("a", 100, 5.0), ("b", 1000, 2.0), (None, 900, 1.0)]
    found = {r["source"]: r["target"] for r in mixing.source_targets(
        spark.createDataFrame(rows, "source string, source_size long, weight double"), 1.0, 2.0).collect()}
    assert found == pytest.approx({"a": 200.0, "b": 1200.0, None: 600.0})


def test_mix_comes_near_its_targets(spark, odd, empty):
    rng = random.Random(5)
    docs = spark.createDataFrame([(k, rng.choice("aab"), rng.randint(0, 50)) for k in range(5000)], "doc_id long, source string, words long")
    mixed = mixing.mix(docs, F.col("words"), [5, 1], 1.2)
    for r in mixed.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r["taken"] / r["target"] - 1) < 0.01
    assert mixed.agg(F.max("copies")).first()[0] <= 2
    assert mixing.emit_copies(mixed).count() == mixed.agg(F.sum("copies")).first()[0]
    assert mixing.mix(odd, F.length("text"), [2, 1]).count() == odd.count()
    assert mixing.mix(empty, F.length("text"), [2, 1]).count() == 0


def test_context_tree_is_a_distribution_and_learns(spark, odd, empty):
    runs = [(int.from_bytes(b"dcba" + bytes([x]), "big"), 7 if x == 101 else 0) for x in range(256)]
    scored = context_tree.run_scores(spark.createDataFrame(runs, "key long, n long")).collect()
    assert math.isclose(sum(10 ** r["value"] for r in scored), 1, rel_tol=1e-9)
    assert max(scored, key=lambda r: r["value"])["key"] & 255 == 101
    rows = context_tree.score_texts(odd, F.lit(True)).collect()
    tokens = Counter(w for r in odd.collect() for w in [*(r["text"] or "").lower().split(), None])
    total = sum(tokens.values())
    assert len(rows) == odd.count() and {r["train_tokens"] for r in rows} == {total}
    blank = next(r for r in rows if r["doc_id"] == 60)
    assert blank["n_tokens"] == 1
    assert blank["base_score"] == pytest.approx(math.log10((tokens[None] + 0.5) / (total + 0.5 * (len(tokens) + 1))))
    assert context_tree.score_texts(empty, F.lit(True)).count() == 0


def test_context_tree_equals_its_definition(spark, monkeypatch):
    monkeypatch.setattr(context_tree, "TASK_RUNS", 100)
    rng = random.Random(19)
    texts = [prose(rng, 25, "abc") for _ in range(8)] + ["", "xyz new letters"]
    depth = 6
    # Of each predicted byte: the bytes before it, nearest first, and the decisions that name it.
    parts = lambda text: [((b"\0" * depth + data)[k:k + depth][::-1], format(byte, "08b"))
                          for data in [text.encode() + b"\0"] for k, byte in enumerate(data)]
    counts = Counter((context[:d], bits[:k], bits[k]) for text in texts[:6] for context, bits in parts(text) for d in range(depth + 1) for k in range(8))
    below = {}
    for context, done, _ in counts:
        if context:
            below.setdefault((context[:-1], done), set()).add(context)

    def own(context, done):
        a, b = counts[context, done, "0"], counts[context, done, "1"]
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi), a, b

    @functools.cache
    def evidence(context, done):
        alone = own(context, done)[0]
        if len(context) == depth:
            return alone
        deeper = sum(evidence(c, done) for c in below.get((context, done), ()))
        return float(np.logaddexp(alone, deeper)) - math.log(2)

    def chance(context, done, bit):
        one, left, last = 0.0, 1.0, 0.5
        for d in range(depth + 1):
            alone, a, b = own(context[:d], done)
            if a + b == 0:
                break
            last = (b + 0.5) / (a + b + 1)
            share = 1 if d == depth else math.exp(alone - math.log(2) - evidence(context[:d], done))
            one, left = one + left * share * last, left * (1 - share)
        one += left * last
        return one if bit == "1" else 1 - one

    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in context_tree.score_texts(rows, F.col("doc_id") < 6).collect():
        want = sum(math.log10(chance(context, bits[:k], bits[k])) for context, bits in parts(texts[r["doc_id"]]) for k in range(8))
        assert r["score"] == pytest.approx(want, rel=1e-6)


def test_languages_are_told_apart(spark, odd, empty):
    rng = random.Random(6)
    rows = [(k, prose(rng, 30, "abcde" if k % 2 else "vwxyz"), "one" if k % 2 else "two") for k in range(100)]
    model = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = [(k, prose(rng, 10, "abcde" if k % 2 else "vwxyz"), k % 2) for k in range(50)]
    for r in language_id.predict(spark.createDataFrame(new, "k long, text string, own int"), model).collect():
        assert r["lang_pred"] == ("one" if r["own"] else "two") and 0 <= r["score"] <= 1
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.predict(odd, model).collect()}
    assert found[60] == found[61] == found[62] == found[66] == "und"
    assert {r["lang_pred"] for r in language_id.predict(odd, language_id.fit(empty)).collect()} == {"und"}


def test_url_rules_and_reputation(spark):
    rows = [(f"http://bad{k % 3}.spam.org/{k}", True) for k in range(60)] + [(f"http://good{k}.fine.org/", False) for k in range(60)]
    rows += [("HTTP://A.Example.NET/en/x?q#f", None), ("http://example.net", None), ("ftp", None), (None, None), ("http://notnet/", None)]
    found = {r["url"]: r for r in url_filter.judge_urls(spark.createDataFrame(rows, "url string, was boolean"), F.col("was"),
                                                        {"net/": "block", "example.net/en/": "allow"}).collect()}
    first = found["HTTP://A.Example.NET/en/x?q#f"]
    assert (first["host"], first["path"], first["rule"], first["verdict"]) == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert found["http://example.net"]["rule"] is None and found["http://notnet/"]["rule"] is None
    assert (found[None]["host"], found["ftp"]["path"], found[None]["verdict"]) == ("", "", "allow")
    assert found["http://bad0.spam.org/0"]["verdict"] == "block" and found["http://good1.fine.org/"]["verdict"] == "allow"


def test_nearest_codes_equal_brute_force(spark):
    rng = random.Random(7)
    codes = [(k, rng.getrandbits(63) if k % 4 else 12345) for k in range(300)]
    rows = spark.createDataFrame([*codes, (None, 1), (999, None)], "vec_id long, code long")
    found = hamming_search.nearest_codes(rows, rows.filter("vec_id % 60 = 0"), k=5).collect()
    for query in range(0, 300, 60):
        want = sorted(((codes[query][1] ^ c).bit_count(), k) for k, c in codes)[:5]
        assert [(r["distance"], r["neighbour"]) for r in sorted(found, key=lambda r: r["rank"]) if r["query"] == query] == want


def test_long_codes_are_searched_exactly_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(hamming_search, "BLOCK_ROWS", 100)
    rng = random.Random(17)
    centres = [rng.getrandbits(256) for _ in range(5)]
    near = lambda code, bits: code ^ sum(1 << b for b in rng.sample(range(256), bits))
    # Made-up codes: a third are copies, some lie near one another and the rest far apart.
    codes = [(k, centres[0] if k % 3 == 0 else near(rng.choice(centres), rng.randint(0, 30)) if k % 3 == 1 else rng.getrandbits(256)) for k in range(450)]
    rows = spark.createDataFrame([(k, c.to_bytes(32, "big")) for k, c in codes], "vec_id long, code binary")
    found = hamming_search.nearest_codes(rows, rows.filter("vec_id % 7 = 0"), k=6).collect()
    for query in range(0, 450, 7):
        want = sorted(((codes[query][1] ^ c).bit_count(), k) for k, c in codes)[:6]
        assert [(r["distance"], r["neighbour"]) for r in sorted(found, key=lambda r: r["rank"]) if r["query"] == query] == want


def test_nearest_vectors_reach_the_recall_of_brute_force(spark):
    rng = np.random.default_rng(18)
    vectors = rng.normal(size=(3000, 48))
    odd = [(5000, None), (5001, []), (5002, [0.0] * 48), (5003, [None, float("nan")] + [1.0] * 46), (5004, [1.0, 2.0]), (None, [1.0] * 48), (0, vectors[0].tolist())]
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    found = hamming_search.nearest_vectors(rows, rows.filter("vec_id % 100 = 0 or vec_id > 5000")).collect()
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = sum(r["query"] % 100 == 0 and r["neighbour"] in np.argsort(-(units @ units[r["query"]]))[:10] for r in found if r["query"] < 3000)
    assert hits >= 0.9 * 300 and len({(r["query"], r["neighbour"]) for r in found}) == len(found)
    assert all(r["neighbour"] == r["query"] for r in found if r["rank"] == 1 and r["query"] < 3000)
    assert {r["query"] for r in found if r["query"] >= 3000} == {5002, 5003, 5004}
    none = rows.filter("false")
    assert hamming_search.nearest_vectors(none, none).count() == 0


def test_quality_finds_the_bad_without_labels(spark, odd, empty):
    rng = random.Random(8)
    spoil = [lambda t: t.replace(" ", "%%% "), str.upper, lambda t: t.replace(" ", " | "), lambda t: (t.split()[0] + " ") * 60]
    rows = [(k, rng.choice(spoil)(prose(rng, 60)) if k % 5 == 0 else prose(rng, 60)) for k in range(1000)]
    found = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sum(r["keep"] == (r["doc_id"] % 5 > 0) for r in found) > 950
    assert {r["score"] for r in quality.judge_quality(odd).filter("doc_id in (60, 61)").collect()} == {0.0}
    assert quality.judge_quality(empty).count() == 0


def test_toxic_words_are_learned(spark, odd, empty):
    rng = random.Random(9)
    # "zonk" stands for an insult in these made-up texts.
    text = lambda bad: " ".join(rng.sample(prose(rng, 30).split() + ["zonk"] * bad, 30 + bad))
    rows = [(k, text(k % 4 == 0), "en") for k in range(1200)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(800)] + [(5, None)], "doc_id long, toxic int")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    net = toxicity.fit(docs, labels)
    held = toxicity.score(docs.filter("doc_id >= 800"), net).collect()
    assert sum(r["predicted"] == (r["doc_id"] % 4 == 0) for r in held) > 380
    assert all(0 <= r["score"] <= 1 for r in toxicity.score(odd, net).collect())
    assert toxicity.score(empty, net).count() == 0


def test_toxicity_learns_from_every_labelled_document(spark, monkeypatch):
    rng = random.Random(10)
    # "zonk" and "blarg" stand for insults in these made-up texts; the second is in a few documents alone.
    rows = [(k, " ".join(prose(rng, 12).split() + (["blarg"] if k % 100 == 0 else ["zonk"] if k % 4 == 0 else ["fine"])), "en") for k in range(9600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    read = []
    start = toxicity._start
    monkeypatch.setattr(toxicity, "_start", lambda rows, *rest: read.append((rows.count(), rows.rdd.getNumPartitions())) or start(rows, *rest))
    net = toxicity.fit(docs, labels, passes=3)
    assert read == [(9600, 2)]
    found = toxicity.score(docs, net).collect()
    assert sum(r["predicted"] == (r["doc_id"] % 4 == 0) for r in found) > 9500
