"""Finding and cutting passages of benchmark items in training documents.

The items become one generalised suffix automaton over words. A document's
words are streamed through it, which gives at every word the longest passage
ending there that some item contains. Where that length reaches the window,
all words of the passage are hit, and the automaton's state tells which items
hold the last window. An item shorter than the window counts as a whole.

Items are packed into blocks of bounded size, and each block's automaton is
broadcast and run over the documents in turn. Long items are cut into parts
that overlap by a window less one word, so no window is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelake.llm.arrays import words

# Words of benchmark items in one broadcast automaton, and in one part of an item.
BLOCK_WORDS, PART_WORDS = 100_000, 10_000

# All ASCII characters but letters and digits, as a regular expression class.
BETWEEN = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("spans", T.ArrayType(T.StructType([
        T.StructField("first", T.IntegerType()), T.StructField("end", T.IntegerType())]))),
    T.StructField("items", T.ArrayType(T.StringType())),
])


class PassageAutomaton:
    """Suffix automaton of all items, with the items that each window-long passage occurs in."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, item in items:
            last = 0
            for word in item:
                last = self._extend(last, word)
        # held[state]: lengths of the searched passages that end in this state, each with its items.
        self.held: list[dict[int, set[str]]] = [{} for _ in self.next]
        for name, item in items:
            need = min(window, len(item))
            state = matched = 0
            for word in item:
                state, matched = self.next[state][word], matched + 1
                while self.length[self.link[state]] >= need:
                    state = self.link[state]
                    matched = self.length[state]
                if matched >= need:
                    self.held[state].setdefault(need, set()).add(name)
                    matched = min(matched, self.length[state])
        # above[state]: the nearest state up the suffix links, itself included, that holds a passage.
        self.above = [-1] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.above[state] = state if self.held[state] else self.above[self.link[state]]

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:  # an earlier item holds this passage
            known = self.next[last][word]
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state({}, 0, self.length[last] + 1)
        while last != -1 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last != -1:
            known = self.next[last][word]
            self.link[new] = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        return new

    def _split(self, last: int, word: bytes, known: int) -> int:
        twin = self._state(dict(self.next[known]), self.link[known], self.length[last] + 1)
        self.link[known] = twin
        while last != -1 and self.next[last].get(word) == known:
            self.next[last][word] = twin
            last = self.link[last]
        return twin

    def _state(self, following: dict[bytes, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def search(self, text: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Hit stretches of the text, as (first word, word after the last), and the items found."""
        following, link, length, above = self.next, self.link, self.length, self.above
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        state = matched = 0
        for at, word in enumerate(text):
            to = following[state].get(word)
            if to is None:
                while state and to is None:
                    state = link[state]
                    to = following[state].get(word)
                matched = length[state]
                if to is None:
                    continue
            state = to
            matched += 1
            holder = above[state]
            if holder >= 0:
                longest = 0
                while holder >= 0:
                    for need, items in self.held[holder].items():
                        if need <= matched:
                            longest = max(longest, need)
                            found |= items
                    holder = above[link[holder]]
                if longest:
                    first = at + 1 - longest
                    if spans and first <= spans[-1][1]:
                        while len(spans) > 1 and first <= spans[-2][1]:
                            spans.pop()
                        spans[-1] = (min(first, spans[-1][0]), at + 1)
                    else:
                        spans.append((first, at + 1))
        return spans, found


def _item_blocks(items: DataFrame, item: str, text: str, window: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """Items in blocks of about ``BLOCK_WORDS`` words, each small enough for the driver and a broadcast."""
    translated = F.translate(F.col(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    parts = (items.filter(F.col(text).isNotNull())
             .select(F.col(item).cast("string").alias("item"), F.filter(
                 F.split(translated, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "").alias("words"))
             .filter(F.size("words") > 0)
             .select("item", "words", F.explode(F.sequence(
                 F.lit(1), F.greatest(F.lit(1), F.size("words") - window + 1), F.lit(PART_WORDS))).alias("first"))
             .select("item", F.slice("words", F.col("first"), PART_WORDS + window - 1).alias("words")))
    blocks = max(1, -(-(parts.agg(F.sum(F.size("words"))).first()[0] or 0) // BLOCK_WORDS))
    parts = parts.withColumn("block", F.pmod(F.xxhash64("item", "words"), F.lit(blocks)))
    for block in range(blocks):
        rows = parts.filter(F.col("block") == block).collect() if blocks > 1 else parts.collect()
        yield [(r["item"], [w.encode() for w in r["words"]]) for r in rows]


def _search(spark, items: list[tuple[str, list[bytes]]], window: int):
    shared = spark.sparkContext.broadcast((items, window))
    built: list[PassageAutomaton] = []

    @F.arrow_udf(FOUND)
    def passages(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if not built:
            built.append(PassageAutomaton(*shared.value))
        for batch in texts:
            out = []
            for value in batch:
                text = words((value.as_py() or "").encode())
                spans, found = built[0].search(text)
                out.append({"n_words": len(text), "spans": [{"first": a, "end": b} for a, b in spans],
                            "items": sorted(found)})
            yield pa.array(out, pa.struct([
                ("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))),
                ("items", pa.list_(pa.string()))]))

    # Else a filter on the result would search every text a second time.
    return passages.asNondeterministic()


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text",
                  item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``spans`` and ``items`` to every document.

    ``spans`` are the hit stretches (first word, word after the last),
    ``n_hit`` their words and ``items`` the ids, as sorted strings, of the
    items with a window in the document. A null or empty text has no words.
    Null and wordless items match nothing; equal items are all named. Input
    columns named as an added one are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_words", "n_hit", "spans", "items")
    found = [_search(spark, block, window)(F.col(text)) for block in _item_blocks(items, item, item_text, window)]
    docs = docs.withColumn("_found", F.array(*found))
    spans = _joined(F.flatten(F.col("_found.spans"))) if len(found) > 1 else F.col("_found")[0]["spans"]
    return (docs.withColumns({
        "n_words": F.col("_found")[0]["n_words"], "spans": spans,
        "items": F.array_sort(F.array_distinct(F.flatten(F.col("_found.items"))))})
        .withColumn("n_hit", F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"]))
        .drop("_found"))


def _joined(spans: Column) -> Column:
    """Stretches of several searches as disjoint ones."""
    kind = "array<struct<first:int,end:int>>"
    return F.aggregate(F.array_sort(spans), F.array().cast(kind), lambda out, s: F.when(
        (F.size(out) > 0) & (F.element_at(out, -1)["end"] >= s["first"]),
        F.concat(F.slice(out, 1, F.size(out) - 1), F.array(F.struct(
            F.element_at(out, -1)["first"].alias("first"), F.greatest(F.element_at(out, -1)["end"], s["end"]).alias("end")))))
        .otherwise(F.concat(out, F.array(s))))


def cut_spans(text: Column, spans: Column) -> Column:
    """The text without the words of the spans, each cut with what stands between it and the word before."""
    words_apart = F.regexp_extract_all(text, F.lit(f"[{BETWEEN}]*[^{BETWEEN}]+"), F.lit(0))
    kept = F.filter(words_apart, lambda _, at: ~F.exists(spans, lambda s: (at >= s["first"]) & (at < s["end"])))
    return F.concat(F.array_join(kept, ""), F.regexp_extract(text, f"[{BETWEEN}]*$", 0))


def decontaminate(docs: DataFrame, items: DataFrame, window: int = 10, most_covered: float = 0.5,
                  text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """The documents without benchmark passages, with the columns of ``docs``.

    Hit stretches are cut from the text; a document with more than
    ``most_covered`` of its words hit is dropped. All others stay as they are.
    """
    found = find_passages(docs, items, window, text, item, item_text)
    cut = F.when(F.col("n_hit") > 0, cut_spans(F.col(text), F.col("spans"))).otherwise(F.col(text))
    return (found.filter((F.col("n_hit") == 0) | (F.col("n_hit") <= F.col("n_words") * most_covered))
            .withColumn(text, cut).select(*[c for c in docs.columns]))
