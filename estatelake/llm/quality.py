"""Text quality from overlapping heuristics, without hand-made labels.

Several rules of thumb vote on each document (good, bad or no opinion). How
often each is right is estimated by expectation-maximisation over the votes of
all documents, which gives every document a probability of being good. These
probabilities train a linear scorer over hashed letter triples and the
share of repeated words, which also judges what no rule covers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelake.llm.arrays import buffers, hashed_words, slices
from estatelake.llm.sampling import sample_rows

BAD, NONE, GOOD = 0, 1, 2
RULES = ("symbols", "capitals", "table", "word_length", "length", "repeats")
FEATURES = 1 << 12
# The rules are made so that hardly any good document fails one: at most this share.
FAILS_WHEN_GOOD = 0.001
# Documents whose probabilities train the scorer.
TRAINING_DOCS = 2_000


def _bytes_in(chars: str) -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[list(chars.encode())] = 1
    return table


_MARKS, _BAR = _bytes_in("*%$&#@^~=+_<>{}[]!|"), _bytes_in("|")
_CAPITAL, _LETTER = _bytes_in("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _bytes_in("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")


def word_counts(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text, and the share of them that repeat the word before."""
    words, first = hashed_words(data, starts)
    same = np.zeros(len(words) + 1, np.int64)
    np.cumsum(np.append(False, words[1:] == words[:-1])[:len(words)], out=same[1:])
    n = np.diff(first)
    inner = np.minimum(first[:-1] + 1, first[1:])  # the first word of a text repeats nothing
    return n, (same[first[1:]] - same[inner]) / np.maximum(n, 1)


def votes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One vote of each rule for each text."""
    counts = np.bincount(np.repeat(np.arange(len(starts) - 1), np.diff(starts)) * 256 + data,
                         minlength=256 * (len(starts) - 1)).reshape(-1, 256)
    size, (n_words, repeats) = np.maximum(np.diff(starts), 1), word_counts(data, starts)
    words = np.maximum(n_words, 1)
    judge = lambda value, good, bad: np.where(value <= good, GOOD, np.where(value >= bad, BAD, NONE))
    out = np.stack([
        judge(counts @ _MARKS / size, 0.01, 0.05),
        judge(counts @ _CAPITAL / np.maximum(counts @ _LETTER, 1), 0.1, 0.4),
        judge(counts @ _BAR / words, 0.02, 0.2),
        judge(np.abs(np.log(size / words / 6)), 0.4, 0.8),
        np.where(n_words >= 20, GOOD, NONE),
        judge(repeats, 0.05, 0.3),
    ], axis=1)
    out[np.diff(starts) == 0, :-1] = NONE
    return out


def triples(data: np.ndarray) -> np.ndarray:
    """Hashed feature of each run of three bytes."""
    if len(data) < 3:
        return np.zeros(0, np.int64)
    wide = data.astype(np.uint32)
    joined = (wide[:-2] << np.uint32(16)) | (wide[1:-1] << np.uint32(8)) | wide[2:]
    return ((joined * np.uint32(2654435761)) >> np.uint32(20)).astype(np.int64)


@F.arrow_udf(T.IntegerType())
def vote_pattern(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The votes of all rules as one number in base 3."""
    for batch in texts:
        data, starts = buffers(batch)
        found = [votes(data[starts[a]:starts[b]], starts[a:b + 1] - starts[a]) @ (3 ** np.arange(len(RULES))) for a, b in slices(starts)]
        yield pa.array(np.concatenate([np.zeros(0, np.int64), *found]).astype(np.int32))


@F.arrow_udf(T.BinaryType())
def _shares(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in texts:
        out = []
        for value in batch:
            data = np.frombuffer((value.as_py() or "").encode(), np.uint8)
            found = triples(data)
            shares = np.bincount(found, minlength=FEATURES) / max(1, len(found))
            out.append(np.append(shares, word_counts(data, np.array([0, len(data)]))[1]).astype(np.float32).tobytes())
        yield pa.array(out, pa.binary())


def label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of being good for each pattern of votes, by expectation-maximisation.

    Given the class, the rules vote independently. The start takes a document
    for good unless a rule speaks against it. Bad texts mostly fail one rule and
    pass the others, so the bound on what good texts fail keeps that one rule
    from being taken for noise.
    """
    cast = patterns[:, None] // 3 ** np.arange(len(RULES)) % 3
    chance = np.where((cast == BAD).any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        logs = []
        for weight, most in ((counts * (1 - chance), 1.0), (counts * chance, FAILS_WHEN_GOOD)):
            total = np.full(len(patterns), np.log(weight.sum() + 1))
            for rule in range(len(RULES)):
                share = np.bincount(cast[:, rule], weight, minlength=3) + 1.0
                share /= share.sum()
                share[BAD] = min(share[BAD], most)
                total += np.log(share)[cast[:, rule]]
            logs.append(total)
        chance = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
    return chance


def _fit(shares: np.ndarray, chance: np.ndarray, steps: int = 300) -> np.ndarray:
    """Weights of the features and an intercept, by logistic regression on probabilities."""
    scale = 1 / np.sqrt((shares ** 2).mean(axis=0) + np.float32(1e-8))
    # The share of repeated words stands alone against thousands of triples.
    scale[-1] *= 20
    rows = shares * scale
    weights, bias = np.zeros(FEATURES + 1, np.float32), 0.0
    balance = np.where(chance > 0.5, 0.5 / max(chance.mean(), 1e-3), 0.5 / max(1 - chance.mean(), 1e-3))
    speed = 4 / (np.mean((rows ** 2).sum(axis=1)) + 1)
    for _ in range(steps):
        error = (balance * (1 / (1 + np.exp(-np.clip(rows @ weights + bias, -50, 50))) - chance)).astype(np.float32)
        weights -= speed * (rows.T @ error / len(rows) + 1e-4 * weights)
        bias -= speed * error.mean()
    return np.append(weights * scale, bias)


def judge_quality(docs: DataFrame, training_docs: int = TRAINING_DOCS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``label_chance`` (from the rules), ``score`` (from the scorer; 0 to 1, higher: better) and ``keep``.

    A document is kept from a score of 0.5 on. A null or empty text has a
    score of 0. Input columns named as an added one are replaced.
    """
    spark = docs.sparkSession
    found = docs.groupBy(vote_pattern(F.col(text)).alias("pattern")).count().toArrow()
    patterns, counts = found["pattern"].to_numpy(), found["count"].to_numpy()
    chance = np.zeros(3 ** len(RULES))
    chance[patterns] = label_model(patterns, counts)
    sample = sample_rows(docs.filter(F.length(text) > 0).select(key, text), training_docs, key)
    sample = sample.select(F.col(key).alias("key"), _shares(F.col(text)).alias("shares"), vote_pattern(F.col(text)).alias("pattern"))
    rows = sample.orderBy("key", "pattern").toArrow()
    shares = np.frombuffer(b"".join(rows["shares"].to_pylist()), np.float32).reshape(-1, FEATURES + 1)
    weights = _fit(shares, chance[rows["pattern"].to_numpy()]) if len(rows) else np.zeros(FEATURES + 2)
    shared = spark.sparkContext.broadcast((weights, chance))

    @F.arrow_udf("struct<chance:double,score:double>")
    def judged(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights, chance = shared.value
        for batch in texts:
            data, starts = buffers(batch)
            labels, scores = [np.zeros(0)], [np.zeros(0)]
            for a, b in slices(starts):
                own, at = data[starts[a]:starts[b]], starts[a:b + 1] - starts[a]
                labels.append(chance[votes(own, at) @ (3 ** np.arange(len(RULES)))])
                sums = np.concatenate([[0.0], np.cumsum(weights[triples(own)]), [0.0, 0.0]])
                n = np.maximum(np.diff(at) - 2, 0)  # triples inside one text
                total = sums[np.minimum(at[:-1] + n, len(sums) - 1)] - sums[np.minimum(at[:-1], len(sums) - 1)]
                score = 1 / (1 + np.exp(-np.clip(np.where(n > 0, total, 0) / np.maximum(n, 1)
                                            + weights[-2] * word_counts(own, at)[1] + weights[-1], -50, 50)))
                scores.append(np.where(np.diff(at) > 0, score, 0))
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(labels)), pa.array(np.concatenate(scores))], ["chance", "score"])

    return (docs.withColumn("_judged", judged(F.col(text)))
            .withColumns({"label_chance": F.col("_judged.chance"), "score": F.col("_judged.score"),
                          "keep": F.col("_judged.score") >= 0.5}).drop("_judged"))
