"""Aligning the tokens of two tokenizers over the same texts.

Places where a token of each tokenizer ends cut a text into groups; the tokens
that share a group are linked. How many documents link two token ids tells, over
the whole corpus, which entries of the two vocabularies stand for each other.

A very long text is cut into ranges that go to different tasks. A range may begin
or end inside a group, so each gives a fragment: its tokens, with a mark on those
that end at a common end. What stands before the first mark is open to the left,
what stands between marks are closed groups, and what follows the last mark is
open to the right. Putting two neighbours together closes the group between them.
This is associative, so the fragments are joined in a tree, a few at a time.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.llm.arrays import slices
from estatelake.session import run_dir

BYTE_LEVEL_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
# How the byte-level tokenizer cuts a text before it merges bytes.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Neither tokenizer joins a space after a visible character with what stands before it.
WORD_START = re.compile(r" (?<=\S )(?=\S)")
# Characters in a range of a long text, and fragments that are joined at once.
RANGE_CHARS, FAN_IN = 100_000, 16
# Tokens and links that a worker expands at once, and link counts that it holds.
SLICE_TOKENS, SLICE_LINKS, HELD_COUNTS = 500_000, 2_000_000, 4_000_000

# Tokens of each tokenizer as two-byte ids, and one byte for each that tells whether it ends at a common end.
FRAGMENT = ["a", "b", "last_a", "last_b"]
_FRAGMENT = pa.struct([(c, pa.binary()) for c in FRAGMENT])
FRAGMENT_TYPE = "struct<a:binary,b:binary,last_a:binary,last_b:binary>"
# Decimal digits of every token id, and their number.
_DIGITS = np.array([f"{i:<5}".encode() for i in range(1 << 16)]).view(np.uint8).reshape(-1, 5)
_WIDTH = (_DIGITS != 32).sum(axis=1)


class Tokenizers:
    """Both tokenizers, and the bytes of their tokens."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        import sentencepiece
        import tiktoken

        vocabulary = json.loads(byte_level)["model"]["vocab"]
        # Byte-level vocabularies write printable Latin-1 bytes as themselves, the others from U+0100 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        written = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
        ranks = {bytes(written[c] for c in entry): i for entry, i in vocabulary.items() if not entry.startswith("<|")}
        self.a = tiktoken.Encoding("byte_level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        name = self.b.id_to_piece
        self.bytes_a = _joinable({i: entry for entry, i in ranks.items()})
        self.bytes_b = _joinable({i: bytes([int(name(i)[1:-1], 16)]) if self.b.is_byte(i) else name(i).replace("▁", " ").encode()
                                  for i in range(self.b.get_piece_size())})

    def fragment(self, text: str, before: int = 0, after: int = 0) -> tuple[np.ndarray, ...] | None:
        """Tokens and marks of a space and ``text``, without those of its first ``before`` and last ``after`` bytes.

        None when a tokenizer does not give back the text.
        """
        found = self._marked(text, self.a.encode_to_numpy(" " + text), self.b.encode(text))
        if found is None:
            return None
        a, b, marks_a, marks_b, ends_a, ends_b = found
        if before or after:
            in_a, in_b = ((ends > before) & (ends <= ends[-1] - after) for ends in (ends_a, ends_b))
            a, b, marks_a, marks_b = a[in_a], b[in_b], marks_a[in_a], marks_b[in_b]
        return a, b, marks_a, marks_b

    def _marked(self, text: str, a: np.ndarray, b: list[int]) -> tuple[np.ndarray, ...] | None:
        """Tokens, marks and ends of a space and the text; None when the tokens don't give it back."""
        held = np.frombuffer(b" " + text.encode(), np.uint8)
        a, b = a.astype(np.uint16), np.array(b, np.uint16)
        if not (np.array_equal(_joined(a, *self.bytes_a), held) and np.array_equal(_joined(b, *self.bytes_b), held)):
            return None
        ends_a, ends_b = np.cumsum(self.bytes_a[1][a]), np.cumsum(self.bytes_b[1][b])
        common = np.zeros((2, len(held) + 1), np.uint8)
        common[0, ends_b] = common[1, ends_a] = 1
        return a, b, common[0, ends_a], common[1, ends_b], ends_a, ends_b

    def fragments(self, texts: list[str]) -> list[tuple[np.ndarray, ...] | None]:
        """``fragment`` of every text. A word that occurs several times is read once."""
        texts_as_words = [WORD_START.split(t) for t in texts]
        number: dict[str, int] = {}
        words = np.array([number.setdefault(w, len(number)) for own in texts_as_words for w in own])
        # White space at the edge of a text would join with the next word.
        apart = np.array([w != w.strip() or not w for w in number])
        order = np.argsort(apart, kind="stable")
        words = np.argsort(order)[words]
        listed = list(number)
        listed = [listed[i] for i in order]
        together = len(listed) - int(apart.sum())
        read = [self.a.encode_to_numpy(" " + w) for w in ([" ".join(listed[:together])] if together else []) + listed[together:]]
        once = self._marked(" ".join(listed), np.concatenate(read), [i for ids in self.b.encode(listed) for i in ids])
        if once is None:  # some word can't be given back
            return [self.fragment(t) for t in texts]
        word_ends = np.cumsum([len(w.encode()) + 1 for w in listed])
        ends = np.cumsum([len(own) for own in texts_as_words])
        found = []
        for ids, marks, token_ends in (once[0::2], once[1::2]):
            behind = np.searchsorted(token_ends, word_ends, "right")  # tokens up to the end of each word
            n = np.diff(behind, prepend=0)[words]
            to = np.cumsum(n)
            at = np.repeat(behind[words] - to, n) + np.arange(to[-1])
            found += [np.split(column[at], to[ends[:-1] - 1]) for column in (ids, marks)]
        return list(zip(found[0], found[2], found[1], found[3]))


def _joinable(entries: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All entries in one buffer; length and start of each by id."""
    listed = [entries.get(i, b"") for i in range(max(entries) + 1)]
    lengths = np.array([len(e) for e in listed])
    return np.frombuffer(b"".join(listed), np.uint8), lengths, np.cumsum(lengths) - lengths


def _joined(ids: np.ndarray, data: np.ndarray, lengths: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The bytes of the tokens in a row."""
    n = lengths[ids]
    return data[np.repeat(starts[ids] - (np.cumsum(n) - n), n) + np.arange(n.sum())]


def text_ranges(text: str, size: int = RANGE_CHARS) -> Iterator[tuple[str, int, int]]:
    """The text as ranges of ``size`` characters, as ``Tokenizers.fragment`` takes them: the words at both edges are whole,
    and the bytes that belong to the neighbours are counted. A word longer than ``size`` is not cut."""
    starts = [0, *(m.start() + 1 for m in WORD_START.finditer(text)), len(text) + 1]
    end_of = lambda word: starts[word + 1] - 1
    first, at = -1, 0  # the space in front of the text belongs to it
    while first < len(text):
        end = min(first + size, len(text))
        while end_of(at) <= first:
            at += 1
        to = at
        while end_of(to) < end:
            to += 1
        if end_of(to) - starts[to] > size:
            end = end_of(to)
        before = len(text[starts[at]:first].encode()) + 1 if first >= starts[at] else 0
        yield text[starts[at]:end_of(to)], before, len(text[end:end_of(to)].encode())
        first, at = end, to


def join_fragments(fragments: Iterable[dict]) -> dict:
    """One fragment of several neighbours in a row; a part that could not be read spoils the whole."""
    def join(one: dict, after: dict) -> dict:
        return {c: None if one[c] is None or after[c] is None else one[c] + after[c] for c in FRAGMENT}
    return reduce(join, fragments)


class Groups:
    """The closed groups of several whole texts."""

    def __init__(self, found: pa.StructArray):
        def column(name: str, kind: type) -> tuple[np.ndarray, np.ndarray]:
            values = found.field(name).fill_null(b"")
            _, offsets, data = values.buffers()
            starts = np.frombuffer(offsets, np.int32)[values.offset:values.offset + len(values) + 1].astype(np.int64)
            held = np.frombuffer(data, np.uint8)[starts[0]:starts[-1]] if data is not None else np.zeros(0, np.uint8)
            return held.view(kind), (starts - starts[0]) // np.dtype(kind).itemsize
        (self.a, self.starts_a), (self.b, self.starts_b) = column("a", np.uint16), column("b", np.uint16)
        # Where each group ends among the tokens, and where the groups of each text start.
        self.ends_a, self.ends_b = (np.flatnonzero(column(c, np.uint8)[0]) + 1 for c in ("last_a", "last_b"))
        self.starts = np.searchsorted(self.ends_a, self.starts_a, "right")

    def parts(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Stretches of groups with a bounded number of links: text of each group, its tokens of A and of B, and their number."""
        size_a, size_b = np.diff(self.ends_a, prepend=0), np.diff(self.ends_b, prepend=0)
        text = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        links = np.concatenate([[0], np.cumsum(size_a * size_b)])
        for first, end in slices(links, SLICE_LINKS):
            a = self.a[self.ends_a[first] - size_a[first]:self.ends_a[end - 1]]
            b = self.b[self.ends_b[first] - size_b[first]:self.ends_b[end - 1]]
            yield text[first:end], a, b, size_a[first:end], size_b[first:end]

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Every (text, pair of ids) that is linked, as text << 32 | a << 16 | b in ascending order, and how often."""
        keys, times = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for text, a, b, size_a, size_b in self.parts():
            with_each = np.repeat(size_b, size_a)  # links of each token of A
            of_a = np.repeat(np.repeat(text, size_a) << 32 | a.astype(np.int64) << 16, with_each)
            first_b = np.repeat(np.cumsum(size_b) - size_b, size_a) - (np.cumsum(with_each) - with_each)
            found, n = np.unique(of_a | b[np.repeat(first_b, with_each) + np.arange(len(of_a))], return_counts=True)
            keys.append(found)
            times.append(n)
        if len(keys) == 2:
            return keys[1], times[1]
        found, at = np.unique(np.concatenate(keys), return_inverse=True)
        return found, np.bincount(at, np.concatenate(times), minlength=len(found)).astype(np.int64)

    def hashes(self) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2``; '' without groups."""
        made, begun = [sha256() for _ in self.starts[1:]], [False] * len(self.starts)
        for text, a, b, size_a, size_b in self.parts():
            # Tokens in the order of writing: in each group those of A, then those of B.
            before_a, before_b = np.cumsum(size_a) - size_a, np.cumsum(size_b) - size_b
            ids, mark = np.empty(len(a) + len(b), np.uint16), np.full(len(a) + len(b), ord(","), np.uint8)
            ids[np.arange(len(a)) + np.repeat(before_b, size_a)] = a
            ids[np.arange(len(b)) + np.repeat(before_a + size_a, size_b)] = b
            ends = before_a + before_b + size_a + size_b
            mark[ends - size_b - 1], mark[ends - 1] = ord("|"), ord(";")
            width = _WIDTH[ids]
            to = np.cumsum(width + 1)  # behind the mark that follows each token
            written = np.empty(to[-1] if len(to) else 0, np.uint8)
            written[to - 1] = mark
            for k in range(5):
                longer = np.flatnonzero(width > k)
                written[to[longer] - 1 - width[longer] + k] = _DIGITS[ids[longer], k]
            start = 0
            for group in np.flatnonzero(np.diff(text, append=-1)):  # the last group of each text in this part
                if begun[text[group]]:
                    made[text[group]].update(b";")
                begun[text[group]], end = True, to[ends[group] - 1]
                made[text[group]].update(written[start:end - 1])
                start = end
        return [h.hexdigest() if n else "" for h, n in zip(made, np.diff(self.starts))]


def _by_slice(found: pa.StructArray) -> Iterator[Groups]:
    """The texts of a batch, a bounded number of tokens at a time."""
    lengths = found.field("a").fill_null(b"")
    starts = np.frombuffer(lengths.buffers()[1], np.int32)[lengths.offset:lengths.offset + len(lengths) + 1].astype(np.int64) // 2
    for first, end in slices(starts, SLICE_TOKENS):
        yield Groups(found[first:end])


def _tokenizing(spark: SparkSession, folder: str):
    """Columns that read texts and ranges. The tokenizers' files travel with the job, so executors need no copy of the folder."""
    files = []
    for name in (BYTE_LEVEL_FILE, PIECE_FILE):
        with open(os.path.join(folder, name), "rb") as held:
            files.append(held.read())
    shared = spark.sparkContext.broadcast(files)
    made: list[Tokenizers] = []

    def tokenizers() -> Tokenizers:
        if not made:
            made.append(Tokenizers(*shared.value))
        return made[0]

    def as_column(found: list[tuple[np.ndarray, ...] | None]) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array([f and f[i].tobytes() for f in found], pa.binary()) for i in range(4)], FRAGMENT)

    @F.arrow_udf(FRAGMENT_TYPE)
    def whole_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, found = batch.to_pylist(), [None] * len(batch)
            # The second tokenizer writes spaces as this character, so it never gives it back.
            held = [i for i, t in enumerate(texts) if t and "▁" not in t]
            for first, end in slices(np.cumsum([0, *(len(texts[i]) for i in held)])):
                for i, tokens in zip(held[first:end], tokenizers().fragments([texts[i] for i in held[first:end]])):
                    found[i] = tokens
            yield as_column(found)

    @F.arrow_udf(FRAGMENT_TYPE)
    def ranges(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for columns in batches:
            yield as_column([tokenizers().fragment(*row) for row in zip(*(c.to_pylist() for c in columns))])

    return whole_texts, ranges


def _cut_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, text in zip(*batch.columns):
            for at, (part, before, after) in enumerate(text_ranges(text.as_py())):
                yield pa.RecordBatch.from_pylist([{"row": row.as_py(), "at": at, "part": part, "before": before, "after": after}])


def _join_neighbours(table: pa.Table) -> pa.Table:
    rows = sorted(table.to_pylist(), key=lambda r: r["at"])
    joined = {"row": rows[0]["row"], "at": rows[0]["at"] // FAN_IN, "found": join_fragments(r["found"] for r in rows)}
    return pa.Table.from_pylist([joined], pa.schema([("row", pa.int64()), ("at", pa.int64()), ("found", _FRAGMENT)]))


def _read_long(texts: DataFrame, ranges) -> DataFrame:
    """Tokens of long texts: their ranges are dealt over all tasks, and the fragments joined in a tree."""
    spark = texts.sparkSession

    def stored(fragments: DataFrame) -> DataFrame:
        folder = run_dir(spark, "token_fragments")
        fragments.write.parquet(folder)
        return spark.read.schema(fragments.schema).parquet(folder)

    parts = texts.mapInArrow(_cut_ranges, "row long, at long, part string, before long, after long").repartition("row", "at")
    found = stored(parts.select("row", "at", ranges("part", "before", "after").alias("found")))
    last = found.agg(F.max("at")).first()[0] or 0
    while last > 0:
        found = stored(found.groupBy("row", F.floor(F.col("at") / FAN_IN)).applyInArrow(_join_neighbours, found.schema))
        last //= FAN_IN
    return found.select("row", "found")


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for groups in _by_slice(batch.column(0)):
            pairs, n = np.unique(groups.links()[0] & 0xFFFFFFFF, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])


def _measuring(spark: SparkSession, counts: pa.Table):
    """Column with what is told of a text, by the link counts of some pairs."""
    order = np.argsort(counts["pair"].to_numpy())
    shared = spark.sparkContext.broadcast([counts[c].to_numpy(zero_copy_only=False)[order] for c in ("pair", "n", "best")])

    @F.arrow_udf("struct<n_a:long,n_b:long,n_groups:long,n_links:long,n_best:long,count_sum:long,groups_sha256:string>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs, n, best = shared.value
        for batch in batches:
            told: list[list] = [[np.zeros(0, np.int64)] for _ in range(6)]
            hashes: list[str] = []
            for groups in _by_slice(batch):
                keys, times = groups.links()
                text, pair = keys >> 32, keys & 0xFFFFFFFF
                at = np.minimum(np.searchsorted(pairs, pair), max(len(pairs) - 1, 0))
                held = pairs[at] == pair if len(pairs) else np.zeros(len(pair), bool)
                of_text = lambda values: np.concatenate([[0], np.cumsum(values)])[np.searchsorted(text, np.arange(len(groups.starts)))]
                sums = [groups.starts_a, groups.starts_b, groups.starts, of_text(times)]
                sums += [of_text(times * (held & best[at])), of_text(times * held * n[at])] if len(pairs) else [of_text(times * 0)] * 2
                for column, values in zip(told, sums):
                    column.append(np.diff(values))
                hashes += groups.hashes()
            yield pa.StructArray.from_arrays([*(pa.array(np.concatenate(c).astype(np.int64)) for c in told), pa.array(hashes, pa.string())],
                                             ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return measure


def align_tokens(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text", long_text: int = 4 * RANGE_CHARS,
                 held_counts: int = HELD_COUNTS) -> DataFrame:
    """One row for each document: ``key``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``, ``count_sum``, ``groups_sha256``.

    ``folder`` holds the two tokenizers' files. Two ids count once for each
    document that links them. ``n_best`` are the links whose count is the
    highest that their first id has in the corpus, ``count_sum`` sums the counts
    over all links. ``groups_sha256`` is the hash of the groups written as
    ``a1,a2|b1;a3|b2``.

    Texts are read once and kept as tokens; texts of more than ``long_text``
    characters are read in ranges. Workers hold ``held_counts`` link counts at a
    time: with more, the tokens are measured again for each further share of them.

    A null or empty text, and one that a tokenizer cannot give back byte by
    byte, has no tokens: zeros and an empty hash. Every row counts as a document
    of its own, also with a null or repeated key. An empty table gives an empty
    result. Other columns are not read.
    """
    spark = docs.sparkSession
    (whole_texts, ranges), out = _tokenizing(spark, folder), run_dir(spark, "token_alignment")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    is_long = F.coalesce(F.length("text") > long_text, F.lit(False))
    rows.filter(~is_long).select("row", "key", whole_texts("text").alias("found")).write.option("compression", "zstd").parquet(f"{out}/short")
    rows.filter(is_long).write.parquet(f"{out}/long_texts")
    long_rows = spark.read.schema(rows.schema).parquet(f"{out}/long_texts")
    _read_long(long_rows.select("row", "text"), ranges).join(long_rows.select("row", "key"), "row").select(
        "row", "key", "found").write.option("compression", "zstd").parquet(f"{out}/long")
    schema = f"row long, key {docs.schema[key].dataType.simpleString()}, found {FRAGMENT_TYPE}"
    found = spark.read.schema(schema).parquet(f"{out}/short", f"{out}/long")

    counts = found.select("found").mapInArrow(_count_links, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts.write.parquet(f"{out}/counts")
    counts = spark.read.schema("pair long, n long").parquet(f"{out}/counts").withColumn("a", F.shiftright("pair", 16))
    ranked = counts.join(counts.groupBy("a").agg(F.max("n").alias("top")), "a").select("pair", "n", (F.col("n") == F.col("top")).alias("best"))
    shares = max(1, -(-counts.count() // held_counts))
    measured = [found.select("row", "key", _measuring(spark, ranked.filter(F.pmod(F.xxhash64("pair"), F.lit(shares)) == k).toArrow())("found").alias("m"))
                for k in range(shares)]
    result = reduce(DataFrame.unionAll, measured).select("row", "key", "m.*")
    if shares > 1:
        same = ["key", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
        result = result.groupBy("row").agg(*[F.first(c).alias(c) for c in same], *[F.sum(c).alias(c) for c in ("n_best", "count_sum")])
    return result.select(F.col("key").alias(key), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
