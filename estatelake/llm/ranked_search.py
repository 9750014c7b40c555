"""Ranking all documents for each of many queries by their common words.

A query's terms are taken one at a time, rarest first. Each adds its part to the
partial scores of the documents that hold it. Once all terms that are left could
not lift a new document to the k-th best score, no new documents are taken up;
those at hand go on to their exact scores.

The documents are searched where they lie: every task ranks its own documents for
all queries and keeps the k best of each, and only these are compared across tasks.
Scores are whole numbers, so the result does not depend on how the rows lie.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from estatelake.llm.arrays import buffers, hashed_words, slices

# Bytes of query texts that are searched for at once.
BLOCK_BYTES = 2_000_000
# Shares in which the best documents of all tasks are compared first.
SHARES = 64
# Stands for a missing key, which comes last among equal scores.
NO_KEY = np.iinfo(np.int64).max


def _blocks(queries: DataFrame, query: str, text: str) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Query ids with the hashes of their terms, in blocks that fit in a worker. Rows with equal ids are one query."""
    queries = queries.select(F.col(query).alias("query"), F.col(text).alias("text"))
    blocks = max(1, -(-(queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES))
    for block in range(blocks):
        rows = queries.filter(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).toArrow()
        words, first = hashed_words(*buffers(rows["text"]))
        ids = rows["query"].combine_chunks().dictionary_encode(null_encoding="encode")
        ids = ids.combine_chunks() if isinstance(ids, pa.ChunkedArray) else ids
        own: list[list[np.ndarray]] = [[] for _ in ids.dictionary]
        for at, number in enumerate(ids.indices.to_pylist()):
            own[number].append(words[first[at]:first[at + 1]])
        yield ids.dictionary, [np.unique(np.concatenate(w)) for w in own]


def _postings(data: np.ndarray, starts: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Term, text and count of every term in every text, in order of terms, and the number of words of each text."""
    words, first = hashed_words(data, starts)
    lengths = np.diff(first)
    at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
    held = np.flatnonzero(terms[at] == words)
    text = np.repeat(np.arange(len(lengths)), lengths)[held]
    keys, counts = np.unique(at[held] * len(lengths) + text, return_counts=True)
    return keys // len(lengths), keys % len(lengths), counts, lengths


def _count(docs: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with words, all their words, and the documents that hold each term."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(shared.value) + 2, np.int64)
        for batch in batches:
            data, starts = buffers(batch.column(0))
            for a, b in slices(starts):
                term, _, _, lengths = _postings(data[starts[a]:starts[b]], starts[a:b + 1] - starts[a], shared.value)
                held[:-2] += np.bincount(term, minlength=len(held) - 2)
                held[-2:] += np.count_nonzero(lengths), lengths.sum()
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(held[at])], ["at", "n"])

    counts = docs.select("text").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    held = np.zeros(len(terms) + 2, np.int64)
    held[counts["at"].to_numpy()] = counts["n"].to_numpy()
    return int(held[-2]), int(held[-1]), held[:-2]


def best_partial(acc: np.ndarray, k: int) -> int:
    """The k-th highest score so far, 0 with fewer."""
    return int(np.partition(acc, -k)[-k]) if len(acc) >= k else 0


def score_term_at_a_time(terms: list[tuple[np.ndarray, np.ndarray]], texts: int, k: int, least: int) -> np.ndarray:
    """Scores of the texts for one query. ``terms``: for each term, rarest first, its texts and what it adds to them.

    Exact for every text that can reach both the k-th best of these and ``least``;
    others may have lower scores than they should, or 0.
    """
    left = np.cumsum([0] + [int(parts.max()) for _, parts in reversed(terms)])[::-1]
    acc = np.zeros(texts, np.int64)
    growing = True
    for (held, parts), bound in zip(terms, left):
        if growing and bound < max(least, best_partial(acc, k)):
            growing = False
        if not growing:
            known = acc[held] > 0
            held, parts = held[known], parts[known]
        acc[held] += parts
    return acc


def _search(docs: DataFrame, ids: pa.Array, queries: list[np.ndarray], schema, k: int) -> DataFrame:
    """The k best documents of every task for the queries of a block."""
    terms = np.unique(np.concatenate([*queries, np.zeros(0, np.uint64)]))
    if not len(terms):
        return docs.sparkSession.createDataFrame([], schema)
    n_docs, n_words, holders = _count(docs, terms)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in holders], np.int64)
    ordered = [(own := np.searchsorted(terms, q))[np.argsort(-weights[own], kind="stable")] for q in queries]
    shared = docs.sparkSession.sparkContext.broadcast((terms, weights, ordered, ids))
    names = [f.name for f in schema.fields]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weights, ordered, ids = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in ordered]
        for batch in batches:
            keys = batch.column(0).cast(pa.int64()).fill_null(NO_KEY).to_numpy(zero_copy_only=False)
            data, starts = buffers(batch.column(1))
            for a, b in slices(starts):
                term, text, count, lengths = _postings(data[starts[a]:starts[b]], starts[a:b + 1] - starts[a], terms)
                norm = 50 + 50 * lengths * n_docs // max(n_words, 1)
                adds = weights[term] * (1_000_000_000 * count // (1000 * count + 20 * norm[text]))
                first = np.searchsorted(term, np.arange(len(terms) + 1))
                for q, own in enumerate(ordered):
                    held = [(text[first[t]:first[t + 1]], adds[first[t]:first[t + 1]]) for t in own if first[t] < first[t + 1]]
                    scores, found = best[q]
                    least = int(scores[-1]) if len(scores) == k else 1
                    acc = score_term_at_a_time(held, b - a, k, least)
                    new = np.flatnonzero(acc >= least)
                    if len(new):
                        scores, found = np.concatenate([scores, acc[new]]), np.concatenate([found, keys[a:b][new]])
                        top = np.lexsort((found, -scores))[:k]
                        best[q] = scores[top], found[top]
        query = np.repeat(np.arange(len(best)), [len(s) for s, _ in best])
        scores, found = (np.concatenate([b[i] for b in best]) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(query)), pa.array(found, mask=found == NO_KEY), pa.array(scores)], names)

    return docs.mapInArrow(search, schema)


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 50, key: str = "doc_id", text: str = "text",
                   query: str = "item_id", query_text: str = "text") -> DataFrame:
    """For each query its ``k`` best documents with a score above 0: the query's id, ``rank`` (from 1), ``key`` and ``score``.

    Words are runs of letters, digits and non-ASCII characters; A-Z count as a-z.
    Each different word of a query adds its weight, which falls with the number
    of documents that hold it, times a part that grows with its count in the
    document and shrinks with the document's length. Equal scores stand in order
    of keys, which are whole numbers; a null key comes last.

    Rows with equal query ids (null too) are one query with all their words. A
    null text has no words. Repeated documents are ranked one by one. Without
    documents, queries or common words the result is empty. Other columns are
    not read.
    """
    from pyspark.sql import types as T

    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = queries.schema[query].dataType
    schema = T.StructType([T.StructField("_query", kind), T.StructField("_key", T.LongType()), T.StructField("_score", T.LongType())])
    found = reduce(DataFrame.unionAll, [_search(docs, ids.cast(to_arrow_type(kind)), own, schema, k)
                                        for ids, own in _blocks(queries, query, query_text)])
    order = [F.desc("_score"), F.asc_nulls_last("_key")]
    share = F.pmod(F.xxhash64("_key"), F.lit(SHARES))
    for by in ([F.col("_query"), share], [F.col("_query")]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).filter(F.col("rank") <= k)
    return found.select(F.col("_query").alias(query), "rank", F.col("_key").alias(key), F.col("_score").alias("score"))
