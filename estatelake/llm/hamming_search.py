"""Nearest vectors through long binary codes, searched exactly by incremental multi-index hashing.

A code is cut into segments of 16 bits. Two codes at most
``segments * (r + 1) - 1`` bits apart agree within r bits on at least one
segment. So the search looks up a query's segments in an index of segment
values, with one more changed bit each time, verifies what it finds, and ends
as soon as the k-th verified distance lies within what is covered. Where more
segment values would have to be looked up than there are rows left, it verifies
these rows instead. Both ways are exact.

Rows and queries are cut into blocks. Every task searches one block of rows for
one block of queries, so none grows with the table or with a group of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelake.session import shared_dir

BITS = 1024
# Codes looked at for each wanted neighbour: their order by angle is settled on the vectors.
CANDIDATES_EACH = 20
BLOCK_ROWS = 20_000
SEGMENT_BITS = 16
_VALUES = np.arange(1 << SEGMENT_BITS)
_CHANGES = [_VALUES[np.bitwise_count(_VALUES) == bits] for bits in range(SEGMENT_BITS + 1)]


def _planes(size: int, bits: int, seed: int) -> np.ndarray:
    """Random planes, at right angles to one another as far as the dimensions allow: they tell angles better."""
    rng = np.random.default_rng([seed, size])
    turns = [np.linalg.qr(rng.normal(size=(size, size)))[0] for _ in range(-(-bits // max(size, 1)))]
    return np.concatenate(turns, axis=1)[:, :bits]


def binary_codes(rows: DataFrame, vector: str = "embedding", bits: int = BITS, seed: int = 11) -> DataFrame:
    """Add ``code``: on which side of random planes through the origin the vector lies, as bytes.

    ``bits`` is a multiple of 64. A null or empty vector has a null code. Null
    or NaN components count as 0.
    """

    @F.arrow_udf("binary")
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            out: list[bytes | None] = [None] * len(batch)
            vectors = batch.to_pylist()
            for size in {len(v) for v in vectors if v}:
                if size not in planes:
                    planes[size] = _planes(size, bits, seed)
                at = [k for k, v in enumerate(vectors) if v and len(v) == size]
                values = np.nan_to_num(np.array([[x or 0.0 for x in vectors[k]] for k in at], np.float64))
                for k, side in zip(at, np.packbits(values @ planes[size] > 0, axis=1)):
                    out[k] = side.tobytes()
            yield pa.array(out, pa.binary())

    return rows.withColumn("code", code(F.col(vector)))


class CodeIndex:
    """The segment values of a block of codes, given as one row of bytes each."""

    def __init__(self, codes: np.ndarray):
        self.words = codes.view(np.uint64)
        values = codes.view(np.uint16).T
        self.segments = np.arange(len(values))[:, None]
        # Rows by segment value, and where the rows of each value start.
        self.rows = np.argsort(values, axis=1, kind="stable").astype(np.int32)
        counts = np.stack([np.bincount(v, minlength=len(_VALUES)) for v in values])
        self.ends = np.cumsum(counts, axis=1, dtype=np.int32)
        self.counts = counts.astype(np.int32)

    def nearest(self, code: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and distances of the k nearest codes; of equally near ones the first rows."""
        asked, words = code.view(np.uint16).astype(np.int64)[:, None], code.view(np.uint64)
        distance = np.full(len(self.words), np.iinfo(np.int32).max, np.int32)
        left = np.ones(len(self.words), bool)
        for radius, changes in enumerate(_CHANGES):
            remaining = np.count_nonzero(left)
            last = len(changes) * len(asked) > remaining
            if last:
                new = np.flatnonzero(left)
            else:
                value = asked ^ changes
                n = self.counts[self.segments, value]
                segment, at = np.nonzero(n)
                value, n = value[segment, at], n[segment, at]
                begin = self.ends[segment, value] - n
                place = np.repeat(begin - np.cumsum(n) + n, n) + np.arange(n.sum())
                new = np.unique(self.rows[np.repeat(segment, n), place])
                new = new[left[new]]
            left[new] = False
            distance[new] = np.bitwise_count(self.words[new] ^ words).sum(axis=1, dtype=np.int32)
            if last or np.count_nonzero(distance < len(asked) * (radius + 1)) >= k:
                break
        best = np.argsort(distance, kind="stable")[:k]
        return best, distance[best]


def _as_bytes(rows: DataFrame) -> Column:
    whole = rows.schema["code"].dataType.simpleString() == "bigint"
    return F.unhex(F.lpad(F.hex("code"), 16, "0")) if whole else F.col("code")


def nearest_codes(rows: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id") -> DataFrame:
    """The k rows with the nearest codes for each query: query, neighbour, distance and rank (from 1).

    Both tables have ``key`` and ``code``, a 64-bit number or bytes of one
    length, a multiple of eight. A query finds itself when it is among the
    rows. Ties go to the smaller key. Rows and queries with a null key or code
    are left out, equal ones count once; with fewer than k rows, all are returned.
    """
    present = F.col(key).isNotNull() & F.col("code").isNotNull()
    shared_dir(rows.sparkSession)
    rows = rows.filter(present).select(F.col(key).alias("id"), _as_bytes(rows).alias("code")).distinct().checkpoint()
    queries = queries.filter(present).select(F.col(key).alias("id"), _as_bytes(queries).alias("code")).distinct().checkpoint()
    row_blocks, query_blocks = (table.count() // BLOCK_ROWS + 1 for table in (rows, queries))
    block = lambda blocks: F.pmod(F.xxhash64("id"), F.lit(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    held = rows.withColumn("rows", block(row_blocks)).withColumn("queries", every(query_blocks))
    asked = queries.withColumn("queries", block(query_blocks)).withColumn("rows", every(row_blocks))
    kind = rows.schema["id"].dataType.simpleString()

    def search(held: pa.Table, asked: pa.Table) -> pa.Table:
        matrix = lambda codes: np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(len(codes), -1)
        held = held.sort_by("id")
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int32))] * len(asked)
        if len(held) and len(asked):
            index = CodeIndex(matrix(held["code"]))
            found = [index.nearest(code, k) for code in matrix(asked["code"])]
        none = [np.zeros(0, np.int64)]
        near = np.concatenate([f[0] for f in found] + none).astype(np.int64)
        of = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
        return pa.table({"query": asked["id"].take(pa.array(of, pa.int64())), "neighbour": held["id"].take(pa.array(near)),
                         "distance": np.concatenate([f[1] for f in found] + none).astype(np.int32)})

    found = held.groupBy("rows", "queries").cogroup(asked.groupBy("rows", "queries")).applyInArrow(
        search, f"query {kind}, neighbour {kind}, distance int")
    ranked = Window.partitionBy("query").orderBy("distance", "neighbour")
    return found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)


def nearest_vectors(rows: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding",
                    candidates: int | None = None) -> DataFrame:
    """The k rows at the smallest angle to each query: query, neighbour, similarity (cosine), distance (of codes) and rank.

    The ``candidates`` nearest codes (20 for each neighbour by default) are
    found exactly and then ranked by the vectors themselves, ties by the
    smaller key. Rows with a null key or vector are left out, and of rows with
    one key the smallest vector counts. A vector of zeros is 0 alike to all, and
    so is one of another length.
    """
    rows, queries = (table.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min(vector).alias(vector)) for table in (rows, queries))
    coded = lambda table: binary_codes(table.select(key, vector), vector).select(key, "code")
    near = nearest_codes(coded(rows), coded(queries), candidates or CANDIDATES_EACH * k, key).drop("rank")
    clean = lambda name: F.transform(F.col(vector).cast("array<double>"), lambda x: F.coalesce(F.nanvl(x, F.lit(0.0)), F.lit(0.0))).alias(name)
    of = queries.select(F.col(key).alias("query"), clean("a"))
    to = rows.select(F.col(key).alias("neighbour"), clean("b"))
    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    length = F.sqrt(dot("a", "a") * dot("b", "b"))
    cosine = F.when((F.size("a") == F.size("b")) & (length > 0), dot("a", "b") / length).otherwise(0.0)
    ranked = Window.partitionBy("query").orderBy(F.desc("similarity"), "neighbour")
    return (near.join(to, "neighbour").join(of, "query").select("query", "neighbour", cosine.alias("similarity"), "distance")
            .withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k))
