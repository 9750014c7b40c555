"""Toxicity scores by a small convolutional network over hashed word embeddings.

Words are hashed to rows of an embedding table; filters of one, two and three
words slide over the text, each filter keeps its highest value, and a linear
layer turns these into a score. The network learns from every labelled document:
these are dealt over parts, each part goes through its own documents starting
from the same network, and the networks of all parts are averaged after each pass.

Languages differ in how high clean texts score, so the decision threshold is
calibrated for each: a naive Bayes table over the same hashed words tells the
language from the text, and scores are shifted so that every language's
threshold becomes ``THRESHOLD``. Thresholds rest on the fifth of the labelled
documents that the network doesn't learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.llm.arrays import buffers, hashed_words, slices
from estatelake.operators.joins import lookup_side
from estatelake.session import shared_dir

BUCKETS, WIDTH, FILTERS, SPANS = 1 << 20, 8, 4, (1, 2, 3)
# Labelled documents of a part, about.
PART_DOCS = 8_000
PASSES, BATCH = 12, 64
# Cuts between scores are told apart to this fraction of a logit.
STEPS = 1_000
# Words that are scored at once in training.
SLICE_WORDS = 300_000
THRESHOLD = 0.7


@dataclass
class Network:
    embedding: np.ndarray          # BUCKETS x WIDTH; row 0 stands for "no word"
    filters: dict[int, np.ndarray]  # by span: span * WIDTH x FILTERS
    bias: np.ndarray
    out: np.ndarray
    languages: np.ndarray          # BUCKETS x languages, log frequencies
    shift: np.ndarray              # by language


def word_rows(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of the words, with two empty ones after each text, and where each text starts."""
    hashes, first = hashed_words(data, starts)
    counts = np.diff(first)
    begin = np.concatenate([[0], np.cumsum(counts + 2)])
    rows = np.zeros(begin[-1], np.int32)
    place = np.arange(len(hashes)) + 2 * np.repeat(np.arange(len(counts)), counts)
    rows[place] = (hashes % np.uint64(BUCKETS - 1)).astype(np.int32) + 1
    return rows, begin


def _pooled(net: Network, rows: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Highest value of each filter in each text, and every filter's value at every word."""
    padded = np.concatenate([net.embedding[rows], np.zeros((max(SPANS), WIDTH), np.float32)])
    values = []
    for span in SPANS:
        value = padded[:len(rows)] @ net.filters[span][:WIDTH]
        for k in range(1, span):
            value += padded[k:len(rows) + k] @ net.filters[span][k * WIDTH:(k + 1) * WIDTH]
        values.append(value)
    values = np.concatenate(values, axis=1)
    return np.maximum.reduceat(values, begin[:-1]), values


def _logits(net: Network, rows: np.ndarray, begin: np.ndarray) -> np.ndarray:
    return np.tanh(_pooled(net, rows, begin)[0] + net.bias) @ net.out[:-1] + net.out[-1]


def _scored(net: Network, rows: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Score before calibration and number of the language of each text."""
    return _logits(net, rows, begin), _language(net, rows, begin)


def _language(net: Network, rows: np.ndarray, begin: np.ndarray) -> np.ndarray:
    return np.add.reduceat(net.languages[rows], begin[:-1]).argmax(axis=1)


def _weights(net: Network) -> list[np.ndarray]:
    """All that is learned but the embedding."""
    return [*net.filters.values(), net.bias, net.out]


def _labelled(docs: DataFrame, labels: DataFrame, names: list[str], key: str, text: str, label: str, lang: str) -> DataFrame:
    """The words of every labelled document, dealt over parts.

    A document labelled twice takes the higher label.
    """
    shared_dir(docs.sparkSession)
    marked = labels.filter(F.col(label).isNotNull()).groupBy(key).agg(F.max(label).cast("int").alias("_toxic")).checkpoint()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")).join(
        lookup_side(marked.withColumnRenamed(key, "key")), "key")
    parts = max(1, -(-marked.count() // PART_DOCS))
    # Rows in a fixed order make the network the same each time.
    dealt = rows.select("key", "text", "lang", "_toxic", (F.pmod(F.xxhash64(F.lit(3), "key"), F.lit(5)) == 0).alias("calibrates")).repartition(
        parts, "key").sortWithinPartitions("key", "text")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {name: k for k, name in enumerate(names)}
        for batch in batches:
            data, starts = buffers(batch.column("text"))
            spoken = pa.array([number.get(name, 0) for name in batch.column("lang").to_pylist()], pa.int32())
            for a, b in slices(starts):
                own, begin = word_rows(data[starts[a]:starts[b]], starts[a:b + 1] - starts[a])
                words = pa.Array.from_buffers(pa.binary(), b - a, [None, pa.py_buffer((begin * 4).astype(np.int32)), pa.py_buffer(own)])
                yield pa.RecordBatch.from_arrays([words, batch.column("_toxic")[a:b], spoken[a:b], batch.column("calibrates")[a:b]],
                                                 ["words", "toxic", "lang", "calibrates"])

    return dealt.mapInArrow(hashed, "words binary, toxic int, lang int, calibrates boolean").checkpoint()


def _read(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Embedding rows, where each text starts, toxic, number of the language, and whether it calibrates."""
    words = batch.column("words").cast(pa.large_binary())
    begin = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
    rows = np.frombuffer(words.buffers()[2], np.uint8)[begin[0]:begin[-1]].view(np.int32)
    return rows, (begin - begin[0]) // 4, *(batch.column(c).to_numpy(zero_copy_only=False) for c in ("toxic", "lang", "calibrates"))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word the clean (kind 0) and toxic (1) documents to learn from that hold it, and its uses in each language (2 and up)."""
    for batch in batches:
        if not len(batch):
            continue
        rows, begin, toxic, lang, calibrates = _read(batch)
        text = np.repeat(np.arange(len(toxic)), np.diff(begin))
        seen = np.unique(text * BUCKETS + rows)
        seen = seen[~calibrates[seen // BUCKETS]]
        kinds = np.concatenate([toxic[seen // BUCKETS] * BUCKETS + seen % BUCKETS, (lang[text].astype(np.int64) + 2) * BUCKETS + rows])
        found, n = np.unique(kinds, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found // BUCKETS), pa.array(found % BUCKETS), pa.array(n)], ["kind", "word", "n"])


def _start(docs: DataFrame, names: list[str], seed: int) -> Network:
    """The network before its first pass. A word's first coordinate starts as its association with toxic texts."""
    counts = docs.mapInArrow(_word_counts, "kind long, word long, n long").groupBy("kind", "word").agg(F.sum("n").alias("n")).toArrow()
    kind, word, n = (counts[c].to_numpy() for c in ("kind", "word", "n"))
    spoken = np.full((BUCKETS, len(names)), 0.1, np.float32)
    spoken[word[kind > 1], kind[kind > 1] - 2] += n[kind > 1]
    spoken = np.log(spoken / spoken.sum(axis=0))
    spoken[0] = 0
    by_class = np.zeros((2, BUCKETS))
    by_class[kind[kind < 2], word[kind < 2]] = n[kind < 2]
    # Every text holds the empty word.
    n_class = by_class[:, 0]
    odds = np.log((by_class[1] + 0.5) / (n_class[1] + 1)) - np.log((by_class[0] + 2.0) / (n_class[0] + 4))
    rng = np.random.default_rng(seed)
    embedding = rng.normal(0, 0.05, (BUCKETS, WIDTH)).astype(np.float32)
    embedding[:, 0] = np.where(by_class.sum(axis=0) > 2, odds, 0)
    embedding[0] = 0
    filters = {span: rng.normal(0, 0.1, (span * WIDTH, FILTERS)).astype(np.float32) for span in SPANS}
    for span in SPANS:
        filters[span][0, :] += 0.5
    return Network(embedding, filters, np.full(FILTERS * len(SPANS), -1, np.float32),
                   np.full(FILTERS * len(SPANS) + 1, 0.3, np.float32), spoken, np.zeros(len(names)))


def _learn(net: Network, moments: list[np.ndarray], step: int, rows: np.ndarray, begin: np.ndarray, toxic: np.ndarray,
           order: np.ndarray) -> None:
    """One pass over the texts in this order, by Adam; changes the network and the moments."""
    parts = _weights(net)
    for batch in np.array_split(order, -(-len(order) // BATCH)):
        step += 1
        picked = np.concatenate([np.arange(begin[i], begin[i + 1]) for i in batch])
        own, first = rows[picked], np.concatenate([[0], np.cumsum(begin[batch + 1] - begin[batch])])
        top, values = _pooled(net, own, first)
        hidden = np.tanh(top + net.bias)
        error = 1 / (1 + np.exp(-(hidden @ net.out[:-1] + net.out[-1]))) - toxic[batch]
        back = (error[:, None] * net.out[:-1] * (1 - hidden ** 2) / len(batch)).astype(np.float32)
        # Only the word at which a filter is highest learns.
        best = np.stack([first[k] + values[first[k]:first[k + 1]].argmax(axis=0) for k in range(len(batch))])
        padded = np.concatenate([own, np.zeros(max(SPANS), np.int64)])
        grads = []
        for s, span in enumerate(SPANS):
            col = slice(s * FILTERS, (s + 1) * FILTERS)
            grad = np.zeros_like(net.filters[span])
            for k in range(span):
                word = padded[best[:, col] + k]
                at = slice(k * WIDTH, (k + 1) * WIDTH)
                grad[at] = np.einsum("bfw,bf->wf", net.embedding[word], back[:, col])
                change = back[:, col, None] * net.filters[span][at].T[None]
                np.add.at(net.embedding, word, -0.5 * change)
            grads.append(grad)
        net.embedding[0] = 0
        grads += [back.sum(axis=0), np.append(hidden.T @ error, error.sum()) / len(batch)]
        for part, grad, m, v in zip(parts, grads, moments[:len(parts)], moments[len(parts):]):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad ** 2 - v)
            part -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)


def _pass(docs: DataFrame, net: Network, moments: list[np.ndarray], step: int, seed: int) -> int:
    """Every part goes through its documents; the network and the moments become the average of what they learned.

    A word's embedding is averaged over the parts that changed it. Returns the steps that a part made, on average.
    """
    shared = docs.sparkSession.sparkContext.broadcast((net.embedding, net.filters, net.bias, net.out, moments))
    columns = [f"w{k}" for k in range(WIDTH)]

    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [_read(batch) for batch in batches if len(batch)]
        if not held:
            return
        rows, toxic, calibrates = (np.concatenate([h[k] for h in held]) for k in (0, 2, 4))
        begin = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(h[1]) for h in held]))])
        order = np.random.default_rng(seed).permutation(np.flatnonzero(~calibrates))
        if not len(order):
            return
        before, filters, bias, out, moments = shared.value
        own = Network(before.copy(), {k: f.copy() for k, f in filters.items()}, bias.copy(), out.copy(), np.zeros(0), np.zeros(0))
        moments = [m.copy() for m in moments]
        _learn(own, moments, step, rows, begin, toxic, order)
        changed = np.flatnonzero((own.embedding != before).any(axis=1))
        rest = np.concatenate([x.ravel() for x in [*_weights(own), *moments]] + [[-(-len(order) // BATCH)]])
        rest = np.append(rest, np.zeros(-len(rest) % WIDTH)).reshape(-1, WIDTH)
        values = np.concatenate([own.embedding[changed], rest])
        # What isn't a word is numbered behind the words.
        place = np.concatenate([changed, BUCKETS + np.arange(len(rest))])
        yield pa.RecordBatch.from_arrays([pa.array(place), *(pa.array(values[:, k].astype(np.float64)) for k in range(WIDTH))], ["place", *columns])

    found = docs.mapInArrow(learned, "place long, " + ", ".join(c + " double" for c in columns)).groupBy("place").agg(
        *[F.avg(c).alias(c) for c in columns]).orderBy("place").toArrow()
    shared.destroy()
    if not len(found):
        return 0
    place, values = found["place"].to_numpy(), np.stack([found[c].to_numpy() for c in columns], axis=1)
    words = place < BUCKETS
    net.embedding[place[words]] = values[words]
    rest, at = values[~words].ravel(), 0
    for x in [*_weights(net), *moments]:
        x[...] = rest[at:at + x.size].reshape(x.shape)
        at += x.size
    return round(rest[at])


def _calibrate(docs: DataFrame, net: Network) -> None:
    """Set the shift of every language by the scores of all documents that calibrate."""
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def told(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("calibrates"))
            if not len(batch):
                continue
            rows, begin, toxic, _, _ = _read(batch)
            for a, b in slices(begin, SLICE_WORDS):
                logits, lang = _scored(shared.value, rows[begin[a]:begin[b]], begin[a:b + 1] - begin[a])
                yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(np.floor(logits * STEPS).astype(np.int64)), pa.array(toxic[a:b].astype(np.int64))],
                                                 ["lang", "level", "toxic"])

    levels = docs.mapInArrow(told, "lang long, level long, toxic long").groupBy("lang", "level").agg(
        F.count("*").alias("n"), F.sum("toxic").alias("toxic")).toArrow()
    shared.destroy()
    lang, level, n, toxic = (levels[c].to_numpy() for c in ("lang", "level", "n", "toxic"))
    everywhere = _best_cut(level, n, toxic, 0.0)
    for k in range(len(net.shift)):
        own = lang == k
        net.shift[k] = np.log(THRESHOLD / (1 - THRESHOLD)) - _best_cut(level[own], n[own], toxic[own], everywhere)


def _best_cut(level: np.ndarray, n: np.ndarray, toxic: np.ndarray, default: float, least: int = 10) -> float:
    """The cut with the best F1, midway to the next lower score; ``default`` with under ``least`` toxic texts."""
    if toxic.sum() < least:
        return default
    levels, at = np.unique(-level, return_inverse=True)
    hits = np.cumsum(np.bincount(at, toxic))
    f1 = 2 * hits / (np.cumsum(np.bincount(at, n)) + toxic.sum())
    best = int(f1.argmax())
    return float(-(levels[best] + levels[min(best + 1, len(levels) - 1)]) / 2 / STEPS)


def fit(docs: DataFrame, labels: DataFrame, passes: int = PASSES, key: str = "doc_id", text: str = "text",
        label: str = "toxic", lang: str = "lang", seed: int = 3) -> Network:
    """Train on all labelled documents."""
    names = sorted(r[0] for r in docs.select(lang).distinct().collect() if r[0]) or [""]
    rows = _labelled(docs, labels, names, key, text, label, lang)
    net, step = _start(rows, names, seed), 0
    moments = [np.zeros_like(w) for w in _weights(net) * 2]
    for k in range(passes):
        step += _pass(rows, net, moments, step, seed + k)
    _calibrate(rows, net)
    return net


def score(docs: DataFrame, net: Network, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher: likelier toxic) and ``predicted`` (1 from ``THRESHOLD`` on).

    A null, empty or wordless text gets the score of a text in which no
    filter finds anything. Input columns named as an added one are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)

    @F.arrow_udf("double")
    def toxic(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        net = shared.value
        for batch in texts:
            data, starts = buffers(batch)
            found = [np.zeros(0)]
            for first, end in slices(starts):
                rows, begin = word_rows(data[starts[first]:starts[end]], starts[first:end + 1] - starts[first])
                logits, spoken_in = _scored(net, rows, begin)
                found.append(logits + net.shift[spoken_in])
            yield pa.array(1 / (1 + np.exp(-np.concatenate(found))), pa.float64())

    return docs.withColumn("score", toxic(F.col(text))).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
