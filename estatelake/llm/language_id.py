"""Language identification by known words first, character n-grams for the rest.

A word that the training texts hold is scored by its frequency in each
language. An unseen word is scored by its longest character n-grams that are
known, falling back from five characters to one. The scores of all words of a
text add up.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelake.llm.arrays import words
from estatelake.llm.sampling import sample_rows

UNKNOWN = "und"
LONGEST_GRAM = 5
# Documents that the model learns from, for each language.
DOCS_PER_LANGUAGE = 200
# Words that a task remembers with their scores.
REMEMBERED = 100_000
DOCS_AT_ONCE = 200

PREDICTION = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType()),
                           T.StructField("known", T.DoubleType())])
_COUNTS = "lang string, word binary, n long"


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[tuple[str, bytes], int] = defaultdict(int)
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            for word in words(text.encode()):
                counts[lang, word] += 1
    yield pa.RecordBatch.from_arrays([
        pa.array([k[0] for k in counts], pa.string()), pa.array([k[1] for k in counts], pa.binary()),
        pa.array(list(counts.values()), pa.int64())], ["lang", "word", "n"])


class WordModel:
    """Log frequencies of words and of character n-grams by language."""

    def __init__(self, rows: list[tuple[str, bytes, int]]):
        self.langs = sorted({lang for lang, _, _ in rows})
        number = {lang: k for k, lang in enumerate(self.langs)}
        # places[0]: rows of the table for words; places[n]: for n-grams.
        self.places: list[dict] = [{} for _ in range(LONGEST_GRAM + 1)]
        tables, seen = [], []
        for size, places in enumerate(self.places):
            at, lang, n = [], [], []
            for name, word, count in rows:
                for part in self.grams(word, size) if size else (word,):
                    at.append(places.setdefault(part, len(places)))
                    lang.append(number[name])
                    n.append(count)
            table = np.full((len(places), len(self.langs)), 0.5)
            np.add.at(table, (np.array(at, np.int64), np.array(lang, np.int64)), np.array(n, np.float64))
            start = sum(map(len, tables))
            self.places[size] = {part: start + k for part, k in places.items()}
            seen.append(table > 0.5)
            tables.append(np.log(table / table.sum(axis=0)).astype(np.float32))
        self.logs = np.concatenate([*tables, np.zeros((1, len(self.langs)), np.float32)])
        # Which languages have the word or n-gram of a row; none has that of the last row.
        self.seen = np.concatenate([*seen, np.zeros((1, len(self.langs)), bool)])

    @staticmethod
    def grams(word: bytes, size: int) -> list[str]:
        text = f" {word.decode(errors='replace')} "
        return [text[i:i + size] for i in range(len(text) - size + 1)] if size > 1 else list(text[1:-1])

    def rows_of(self, word: bytes) -> list[int]:
        """Rows of the table that score a word: its own, or those of its longest known n-grams."""
        if word.isdigit():
            return [len(self.logs) - 1]
        known = self.places[0].get(word)
        if known is not None:
            return [known]
        for size in range(LONGEST_GRAM, 0, -1):
            places = self.places[size]
            found = [places[g] for g in self.grams(word, size) if g in places]
            if found:
                return found
        return [len(self.logs) - 1]


class _Scores(dict):
    """Places of words in a table of their scores. New words get their scores together, in ``settle``."""

    def __init__(self, model: WordModel, known: bool = False):
        super().__init__()
        self.model, self.known = model, known
        self.table = np.zeros((0, (3 if known else 2) * len(model.langs) + known), np.float32)
        self.fresh: list[list[int]] = []
        self.words: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self.fresh.append(self.model.rows_of(word))
        if self.known:
            self.words.append(word)
        self[word] = at = len(self)
        return at

    def _known(self) -> np.ndarray:
        """How far each language knows the new words, and 1 for each word that is not a number.

        A language knows a word that it has, and of another one the share of its trigrams that it has.
        """
        whole, grams = self.model.places[0], self.model.places[3]
        parts = [[grams.get(g, -1) for g in self.model.grams(word, 3)] for word in self.words]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        seen = self.model.seen[np.fromiter(chain.from_iterable(parts), np.int64, sizes.sum())].astype(np.float32)
        share = np.add.reduceat(seen, np.cumsum(sizes) - sizes) / sizes[:, None]
        counts = np.array([[not word.isdigit()] for word in self.words], np.float32)
        own = self.model.seen[[whole.get(word, -1) for word in self.words]]
        self.words = []
        return np.concatenate([np.maximum(share, own) * counts, counts], axis=1)

    def settle(self) -> np.ndarray:
        """For each word, its log frequency in each language and how it divides one vote among them.

        With ``known``, also how far each language knows it, and whether it counts for that.
        """
        if self.fresh:
            sizes = np.fromiter(map(len, self.fresh), np.int64, len(self.fresh))
            rows = self.model.logs[np.fromiter(chain.from_iterable(self.fresh), np.int64, sizes.sum())]
            logs = np.add.reduceat(rows, np.cumsum(sizes) - sizes) / sizes[:, None]
            votes = np.exp(logs - logs.max(axis=1, keepdims=True))
            votes /= votes.sum(axis=1, keepdims=True)
            new = [logs, votes, self._known()] if self.known else [logs, votes]
            self.table = np.concatenate([self.table, np.concatenate(new, axis=1).astype(np.float32)])
            self.fresh = []
        return self.table


def fit(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE, key: str = "doc_id",
        text: str = "text", lang: str = "lang") -> WordModel:
    """Learn from about so many texts of each language; null texts and languages teach nothing."""
    rows = labelled.filter(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    sample = sample_rows(rows, docs_per_language, "key", "lang").select("lang", "text")
    counts = sample.mapInArrow(_count_words, _COUNTS).groupBy("lang", "word").agg(F.sum("n").alias("n"))
    return WordModel([(r["lang"], bytes(r["word"]), r["n"]) for r in counts.collect()])


def predict(docs: DataFrame, model: WordModel, text: str = "text", known: bool = False) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the share of the text that speaks for that language (0 to 1).

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text when the model knows no language. Ties go to the first
    language by name. Input columns named as an added one are replaced.

    With ``known``, also add ``known``: the share of the words, numbers aside,
    that the language knows. Unlike ``score`` it does not fall as the model
    learns more languages.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(PREDICTION)
    def language(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        langs = shared.value.langs
        scores = _Scores(shared.value, known)
        for batch in texts:
            names, shares, knows = [UNKNOWN] * len(batch), [0.0] * len(batch), [0.0] * len(batch)
            for at in range(0, len(batch) if langs else 0, DOCS_AT_ONCE):
                if len(scores) > REMEMBERED:
                    scores = _Scores(shared.value, known)
                told, places = [], []
                for k, value in enumerate(batch[at:at + DOCS_AT_ONCE].to_pylist(), at):
                    if value and any(map(str.isalpha, value)):
                        found = words(value.encode())
                        told.append(k)
                        places.append(np.fromiter(map(scores.__getitem__, found), np.int64, len(found)))
                table = scores.settle()
                for k, own in zip(told, places):
                    total = table[own].sum(axis=0, dtype=np.float64)
                    best = int(total[:len(langs)].argmax())
                    names[k], shares[k] = langs[best], float(total[len(langs) + best] / len(own))
                    if known:
                        knows[k] = float(total[2 * len(langs) + best] / max(total[-1], 1))
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(shares, pa.float64()), pa.array(knows, pa.float64())],
                                            ["lang", "score", "known"])

    added = {"lang_pred": "lang", "score": "score"} | ({"known": "known"} if known else {})
    return (docs.withColumn("_language", language(F.col(text)))
            .withColumns({name: F.col(f"_language.{field}") for name, field in added.items()}).drop("_language"))
