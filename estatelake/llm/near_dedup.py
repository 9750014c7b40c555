"""Groups of exact and near copies among documents.

Texts are compared by their shingles of five words, weighted by TF-IDF, and
belong together at a weighted Jaccard similarity of 0.8 or more. Improved
consistent weighted sampling draws the same shingle from two texts with a
chance equal to that similarity; samples are joined into bands, texts that
share a band are compared in full, and what passes is linked.

Exact copies are compared once. All other texts that share a band are compared
with each other, each pair once, in the task that holds their band. Only the
links' outcome leaves the task: to which text of its band each text is connected,
and the number of texts like it. The members of a large band are dealt over
parts, and each two parts are compared by a task of their own, so that no task
holds more than two parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.llm.arrays import buffers, hashed_words, mixed, slices
from estatelake.operators.graph import connected_components
from estatelake.operators.joins import lookup_side
from estatelake.session import run_dir, shared_dir

WORDS, SIMILARITY = 5, 0.8
BANDS, ROWS = 12, 4
# Document frequencies are counted in so many hashed cells. A shingle shares its cell with about
# (shingles of a document / cells) of all documents, far below the share at which weights begin to fall.
CELLS = 1 << 16
# Shingles in a smaller share of the documents weigh 1; more common ones less, down to the least weight.
COMMON, LEAST_WEIGHT = 0.2, 0.05
# Texts of a part, where a text counts once more for every 2,000 bytes.
PART, TEXT_BYTES = 1_000, 2_000

_rng = np.random.default_rng(20)
# Gamma(2, 1) and uniform draws of the sampling scheme; a shingle picks its draws by two parts of its hash.
_SCALE = _rng.gamma(2, 1, 1 << 16).astype(np.float32)
_SHIFT = _rng.random(1 << 16).astype(np.float32)
_LOG_C = np.log(_rng.gamma(2, 1, 1 << 16)).astype(np.float32)
_UNIT = _SCALE * (1 - _SHIFT)
_MULTIPLIERS = _rng.integers(1 << 62, 1 << 63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)


def shingles(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, 48-bit hash and count of every distinct shingle, in order of text.

    A text with fewer than five words has one shingle of all of them.
    """
    words, first = hashed_words(data, starts)
    n = np.diff(first)
    text = np.repeat(np.arange(len(n)), n)
    place = np.arange(len(words)) - first[text]
    at = np.flatnonzero(place < np.maximum(n - WORDS + 1, 1)[text])
    hashes = words[at].copy()
    left = n[text[at]] - place[at]
    for k in range(1, WORDS):
        hashes = mixed(hashes) + np.where(left > k, words[np.minimum(at + k, len(words) - 1)], np.uint64(k))
    keys, counts = np.unique(text[at].astype(np.uint64) << np.uint64(48) | mixed(hashes) >> np.uint64(16), return_counts=True)
    return (keys >> np.uint64(48)).astype(np.int64), keys & np.uint64((1 << 48) - 1), counts


def _count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = np.zeros(CELLS, np.int64)
    for batch in batches:
        data, starts = buffers(batch.column(0))
        for a, b in slices(starts):
            held += np.bincount((shingles(data[starts[a]:starts[b]], starts[a:b + 1] - starts[a])[1] % CELLS).astype(np.int64),
                                minlength=CELLS)
    at = np.flatnonzero(held)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(held[at])], ["cell", "n"])


def shingle_weights(texts: DataFrame, text: str = "text") -> np.ndarray:
    """Weight of the shingles of each cell, from the document frequencies over all texts."""
    counts = texts.select(text).mapInArrow(_count_cells, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    share = np.zeros(CELLS)
    share[counts["cell"].to_numpy()] = counts["n"].to_numpy() / max(1, texts.count())
    with np.errstate(divide="ignore"):
        return np.clip(np.log(share) / np.log(COMMON), LEAST_WEIGHT, 1).astype(np.float32)


def samples(text: np.ndarray, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Consistent weighted samples: a row for each text that has shingles, a column for each draw.

    A sample is the lowest value of the draw, which tells shingle and weight
    level. Most shingles weigh 1, for which the value needs two look-ups.
    """
    first = np.flatnonzero(np.diff(text, prepend=-1))
    odd = np.flatnonzero(weights != 1)
    logs = np.log(weights[odd])
    out = np.empty((len(first), len(_MULTIPLIERS)), np.float32)
    for k, factor in enumerate(_MULTIPLIERS):
        drawn = hashes * factor
        c, r = (drawn >> np.uint64(48)).astype(np.int64), (drawn >> np.uint64(32) & np.uint64(0xFFFF)).astype(np.int64)
        values = _LOG_C[c] - _UNIT[r]
        if len(odd):
            scale, shift = _SCALE[r[odd]], _SHIFT[r[odd]]
            values[odd] = _LOG_C[c[odd]] - scale * (np.floor(logs / scale + shift) - shift + 1)
        out[:, k] = np.minimum.reduceat(values, first)
    return out


def _banding(spark, weights: np.ndarray):
    shared = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("array<long>")
    def bands(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            data, starts = buffers(batch)
            keys: list[np.ndarray | None] = [None] * len(batch)
            for a, b in slices(starts):
                text, hashes, counts = shingles(data[starts[a]:starts[b]], starts[a:b + 1] - starts[a])
                if not len(text):
                    continue
                drawn = samples(text, hashes, counts * shared.value[(hashes % CELLS).astype(np.int64)])
                drawn = drawn.view(np.uint32).astype(np.uint64).reshape(len(drawn), BANDS, ROWS)
                joined = drawn[:, :, 0]
                for k in range(1, ROWS):
                    joined = mixed(joined) + drawn[:, :, k]
                for k, own in zip(np.unique(text), mixed(joined).view(np.int64)):
                    keys[a + k] = own
            yield pa.array(keys, pa.list_(pa.int64()))

    return bands


def _in_common(text: np.ndarray, items: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    """Weight of the items that each two of ``n`` texts have in common; ``text`` tells whose item it is."""
    shared = np.zeros((n, n))
    order = np.argsort(items)
    first = np.flatnonzero(np.append(True, items[order][1:] != items[order][:-1])[:len(items)])
    held = np.diff(first, append=len(order))
    # Rare items add to a few pairs; common ones are columns of a matrix product.
    rare = min(max(n // 16, 1), 16)
    for times in range(2, rare + 1):
        at = order[first[held == times][:, None] + np.arange(times)]
        np.add.at(shared, (text[at][:, :, None], text[at][:, None, :]), weights[at[:, :1, None]])
    common = np.flatnonzero(held > rare)
    for a in range(0, len(common), 1024):
        own = common[a:a + 1024]
        at = order[np.repeat(first[own] - np.cumsum(held[own]) + held[own], held[own]) + np.arange(held[own].sum())]
        has = np.zeros((n, len(own)), np.float32)
        has[text[at], np.repeat(np.arange(len(own)), held[own])] = 1
        shared += (has * weights[order[first[own]]].astype(np.float32)) @ has.T
    return shared


def alike(texts: pa.Array | pa.ChunkedArray, weights: np.ndarray) -> np.ndarray:
    """Which two of the texts are similar enough, as a square of truth values."""
    data, starts = buffers(texts)
    parts = [(a, *shingles(data[starts[a]:starts[b]], starts[a:b + 1] - starts[a])) for a, b in slices(starts)]
    text = np.concatenate([a + own for a, own, _, _ in parts])
    hashes, counts = (np.concatenate([part[k] for part in parts]) for k in (2, 3))
    weight = weights[(hashes % CELLS).astype(np.int64)].astype(np.float64)
    total = np.bincount(text, counts * weight, minlength=len(texts))
    # A shingle's second occurrence is an item of its own, and so on.
    turn = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    items = mixed(np.repeat(hashes, counts)) + turn.astype(np.uint64)
    both = _in_common(np.repeat(text, counts), items, np.repeat(weight, counts), len(texts))
    return both / np.maximum(total[:, None] + total - both, 1e-9) >= SIMILARITY


def _connected(links: np.ndarray) -> np.ndarray:
    """For each text the first one that links connect it with."""
    top = np.full(len(links), -1)
    for k in range(len(links)):
        reached = np.array([k] if top[k] < 0 else [], np.int64)
        while len(reached):
            top[reached] = k
            reached = np.flatnonzero(links[reached].any(axis=0) & (top < 0))
    return top


def _linking(spark, weights: np.ndarray):
    shared = spark.sparkContext.broadcast(weights)

    def link(team: pa.Table) -> pa.Table:
        n, meet = len(team), team["meet"][0].as_py()
        links = alike(team["text"], shared.value)
        # Texts that share several bands are linked in the first of them, those of one part where it meets itself.
        meets = team["meets"].combine_chunks()
        before, whose = meets.flatten().to_numpy(), np.repeat(np.arange(n), meets.value_lengths().to_numpy())
        earlier = before < meet
        links &= _in_common(whose[earlier], before[earlier], np.ones(earlier.sum()), n) == 0
        part = team["part"].to_numpy()
        links &= (part[:, None] != part) if team["one"][0] != team["two"][0] else ~np.eye(n, dtype=bool)
        found = np.flatnonzero(links.any(axis=0))
        return pa.table({"src": team["digest"].take(pa.array(found)), "dst": team["digest"].take(pa.array(_connected(links)[found])),
                         "links": pa.array(links.sum(axis=0)[found], pa.int64())})

    return link


def _links(same: DataFrame, docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Rows (src, dst, links): two connected texts, and how many similar ones were found for the first."""
    size = F.lit(1) + F.floor(F.col("bytes") / TEXT_BYTES)
    bands = same.select("digest", size.alias("size"), F.posexplode("bands").alias("band", "value")).select(
        "digest", "size", F.xxhash64("band", "value").alias("meet"))
    members = [F.bit_xor(F.xxhash64(F.lit(k), "digest")).alias(f"members{k}") for k in (0, 1)]
    held = bands.groupBy("meet").agg(F.count("*").alias("n"), F.sum("size").alias("size"), *members).filter(F.col("n") > 1)
    # Of bands with the same members, one is enough.
    held = held.groupBy("n", "members0", "members1").agg(F.min(F.struct("meet", F.ceil(F.col("size") / PART).alias("parts"))).alias("held"))
    met = bands.select("digest", "meet").join(held.select("held.*"), "meet").groupBy("digest").agg(F.collect_list(F.struct("meet", "parts")).alias("met"))
    met = _stored(met)
    # Only texts that are compared are shuffled, as long as their digests fit in a broadcast.
    texts = docs.join(lookup_side(met), "digest").select("digest", "text", "met").dropDuplicates(["digest"])
    teams = texts.select("digest", "text", F.col("met.meet").alias("meets"), F.inline("met")).withColumn(
        "part", F.pmod(F.xxhash64(F.lit(2), "digest"), "parts")).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    return teams.select("meet", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"), "part", "digest", "text", "meets").groupBy(
        "meet", "one", "two").applyInArrow(_linking(docs.sparkSession, weights), "src string, dst string, links long")


def _stored(rows: DataFrame) -> DataFrame:
    """The rows written to the shared folder: read again, their size is known."""
    folder = run_dir(rows.sparkSession, "near_copies")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``group`` (the smallest key of its group) and ``n_links`` (similar texts found) of every document.

    Equal texts and texts linked by similarity, directly or over others, form
    a group. A null text and one without words are copies of nothing and stand
    alone. Keys tell documents apart: rows with equal keys count as one
    document, and rows with a null key are left out.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    docs = docs.filter(F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.col(text).alias("text"), F.md5(F.col(text).cast("binary")).alias("digest"))
    weights = shingle_weights(docs)
    drawn = docs.select("key", "digest", F.octet_length("text").alias("bytes"), _banding(spark, weights)(F.col("text")).alias("bands")).checkpoint()
    same = drawn.filter(F.col("bands").isNotNull()).groupBy("digest").agg(F.min(F.struct("key", "bytes", "bands")).alias("first"))
    same = same.select("digest", "first.*").checkpoint()
    links = _links(same, docs, weights).checkpoint()
    linked = links.groupBy(F.col("src").alias("digest")).agg(F.sum("links").alias("links"))
    groups = connected_components(links).withColumnRenamed("node", "digest")
    members = same.select("digest", "key").join(groups, "digest").join(linked, "digest")
    firsts = members.groupBy("component").agg(F.min("key").alias("of"))
    near = members.join(firsts, "component").select("digest", "of", "links")
    named = same.select("digest", "key").join(near, "digest", "left").select("digest", F.coalesce("of", "key").alias("of"), "links")
    return (drawn.select("key", F.when(F.col("bands").isNotNull(), F.col("digest")).alias("digest")).join(named, "digest", "left")
            .groupBy("key").agg(F.min(F.coalesce("of", "key")).alias("group"), F.coalesce(F.max("links"), F.lit(0)).alias("n_links"))
            .withColumnRenamed("key", key))


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without copies: of each group one row stays, that with the smallest key.

    Key and text together tell documents apart. So rows repeated with both count
    once, different texts under one key are judged each for itself, and rows
    with a null key are compared too; they stay only where no copy has a key.
    """
    part = lambda column: F.coalesce(F.md5(F.col(column).cast("string").cast("binary")), F.lit("-"))
    rows = docs.withColumn("_node", F.unhex(F.md5(F.concat(part(key), part(text)).cast("binary"))))
    copies = copy_groups(rows, "_node", text).filter(F.col("group") != F.col("_node")).select("_node", "group").checkpoint()
    members = copies.unionByName(copies.select(F.col("group").alias("_node"), "group").distinct())
    order = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), F.col("_node").alias("node"))
    kept = rows.select("_node", order.alias("order")).join(members, "_node").groupBy("group").agg(F.min("order").alias("first"))
    extra = members.join(kept.select(F.col("first.node").alias("_node")), "_node", "left_anti").select("_node")
    return rows.dropDuplicates(["_node"]).join(extra, "_node", "left_anti").drop("_node")
