"""Language-model scores by context-tree weighting over bytes.

Each byte is predicted as eight binary decisions. For every decision, each
context of zero to ``DEPTH`` preceding bytes holds a Krichevsky-Trofimov
estimate from the training texts, and the tree of contexts mixes the estimates
of all depths by how well they explain these texts. A context that the
training texts don't hold passes its share to the longest one that they do.

The model has no size bound, so it is never held whole. Documents are grouped
into blocks; a block lists the byte runs and tokens it holds, joins the counts
and probabilities of just these, and scores its documents with them. The tree
is worked out in three storeys: contexts of four to six bytes apart for each
four nearest bytes, those of two to four for each two, and at the top at most
65,536 contexts, which the driver holds. So a context brings at most 2^24 byte
runs to a task, however large the corpus; rare ones share tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelake.llm.arrays import TOKEN_BYTES, buffers, hashed_words, mixed, slices
from estatelake.session import run_dir

# Context bytes of the longest contexts, and of those where one storey of the tree passes on to the next.
DEPTH, MIDDLE, NEAR = 6, 4, 2
# Byte runs and tree nodes that a task works on, where one context doesn't bring more.
TASK_RUNS = 250_000
BLOCK_BYTES = 20_000_000
RUNS, TOKENS = 0, 1
_LOG2 = np.log(2)


def byte_runs(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts with its context, and where each text starts.

    The predicted byte is the lowest, the byte before it the highest. A text
    begins after zeros and ends with one, which is predicted too.
    """
    n = np.diff(starts)
    first = np.concatenate([[0], np.cumsum(n + 1)])
    spread = np.zeros(len(data) + DEPTH * (len(n) + 1), np.uint64)
    text = np.repeat(np.arange(len(n)), n)
    spread[np.arange(len(data)) + DEPTH * (text + 1)] = TOKEN_BYTES[data]
    at = np.arange(first[-1]) + np.repeat(np.arange(len(n)) * (DEPTH - 1) + DEPTH, n + 1)
    whole = spread.copy()
    for back in range(1, DEPTH + 1):
        whole[back:] |= spread[:-back] << np.uint64(8 * (DEPTH + 1 - back))
    return whole[at].astype(np.int64), first


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after moving the argument up by eight."""
    moved = x + 8
    steps = np.prod([x + k for k in range(8)], axis=0) if len(x) else x
    return (moved - 0.5) * np.log(moved) - moved + 0.5 * np.log(2 * np.pi) + 1 / (12 * moved) - 1 / (360 * moved ** 3) - np.log(steps)


class Level:
    """Tree nodes of one depth: ids (context, then the decision), counts of both outcomes, and log evidence."""

    def __init__(self, ids: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None):
        self.ids, self.zeros, self.ones = ids, zeros, ones
        total = zeros + ones
        own = np.where(total > 0, _log_gamma(np.minimum(zeros, 1e15) + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(total + 1.0) - np.log(np.pi), 0)
        self.evidence = own if below is None else np.logaddexp(own, below) - _LOG2
        # Share of this depth in the mix, against all deeper ones.
        self.share = np.ones(len(ids)) if below is None else np.exp(own - _LOG2 - self.evidence)
        self.to: np.ndarray | None = None  # places of the parents, in the level above

    def parents(self) -> Level:
        ids, self.to = np.unique((self.ids >> 16 << 8) | (self.ids & 255), return_inverse=True)
        gather = lambda values: np.bincount(self.to, values, minlength=len(ids))
        return Level(ids, gather(self.zeros), gather(self.ones), gather(self.evidence))


def _pass_down(level: Level, carried: np.ndarray) -> np.ndarray:
    """carried: probability of a one so far, share left, and last estimate, for each node of the level."""
    known = level.zeros + level.ones > 0
    estimate = np.where(known, (level.ones + 0.5) / (level.zeros + level.ones + 1), carried[2])
    share = np.where(known, level.share, 0)
    return np.stack([carried[0] + carried[1] * share * estimate, carried[1] * (1 - share), estimate])


def _decisions(runs: np.ndarray, counts: np.ndarray, bit: int) -> tuple[list[Level], np.ndarray, np.ndarray]:
    """Levels from the deepest to ``MIDDLE`` for one bit of the byte, the node of each run, and its outcome."""
    byte = runs & 255
    outcome = byte >> (7 - bit) & 1
    ids, node = np.unique((runs >> 8 << 8) | (1 << bit) | (byte >> (8 - bit)), return_inverse=True)
    levels = [Level(ids, np.bincount(node, counts * (1 - outcome)), np.bincount(node, counts * outcome), None)]
    for _ in range(DEPTH - MIDDLE):
        levels.append(levels[-1].parents())
    return levels, node, outcome


NODES = "id long, zeros double, ones double, evidence double, share double"


def _as_table(levels: list[Level]) -> pa.Table:
    return pa.table({"id": np.concatenate([x.ids for x in levels]), **{
        c: np.concatenate([getattr(x, c) for x in levels]).astype(np.float64) for c in ("zeros", "ones", "evidence", "share")}})


def _as_levels(nodes: pa.Table, above: int) -> list[Level]:
    """The level of these nodes and the ``above`` next ones over it."""
    ids, zeros, ones, evidence, share = (nodes[c].to_numpy() for c in ("id", "zeros", "ones", "evidence", "share"))
    level = Level(ids, zeros, ones, None)
    level.evidence, level.share = evidence, share
    levels = [level]
    for _ in range(above):
        levels.append(levels[-1].parents())
    return levels


def _down_to_deepest(levels: list[Level], carried: np.ndarray) -> np.ndarray:
    """What reaches the nodes of the first level, from what reaches those of the last."""
    for level, below in zip(levels[:0:-1], levels[-2::-1]):
        carried = _pass_down(level, carried)[:, below.to]
    return carried


def _by_context(rows: DataFrame, column: str, depth: int, kept: int, tasks: int) -> DataFrame:
    """Add ``task``, equal for all nodes or runs of ``depth`` context bytes whose ``kept`` nearest ones are equal."""
    return rows.withColumn("task", F.pmod(F.xxhash64(F.shiftright(column, 8 * (depth + 1 - kept))), F.lit(tasks)))


def run_scores(runs: DataFrame) -> DataFrame:
    """Add ``value`` to rows of byte runs (key) and their counts (n): the log10 probability of the last byte after the others.

    A run may have several rows, whose counts add up; further columns stay.
    """
    spark = runs.sparkSession
    folder = run_dir(spark, "context-tree-nodes")
    tasks = runs.count() // TASK_RUNS + 1
    grouped = _by_context(runs, "key", DEPTH, MIDDLE, tasks)
    grouped.select("task", "key", "n").groupBy("task").applyInArrow(
        lambda table: _as_table([_decisions(table["key"].to_numpy(), table["n"].to_numpy(), bit)[0][-1] for bit in range(8)]),
        NODES).write.parquet(folder + "/nodes")
    nodes = spark.read.schema(NODES).parquet(folder + "/nodes")
    middle = _by_context(nodes, "id", MIDDLE, NEAR, nodes.count() // TASK_RUNS + 1)
    near = middle.groupBy("task").applyInArrow(lambda table: _as_table(_as_levels(table, MIDDLE - NEAR)[-1:]), NODES).toArrow().sort_by("id")
    levels = _as_levels(near, NEAR)
    root = len(levels[-1].ids)
    shared = spark.sparkContext.broadcast((levels[0].ids, _down_to_deepest(levels, np.stack([np.zeros(root), np.ones(root), np.full(root, 0.5)]))))

    def pass_on(table: pa.Table) -> pa.Table:
        levels = _as_levels(table, MIDDLE - NEAR)
        known, above = shared.value
        one, left, last = _down_to_deepest(levels, above[:, np.searchsorted(known, levels[-1].ids)])
        return pa.table({"id": levels[0].ids, "one": one, "left": left, "last": last})

    carried = middle.groupBy("task").applyInArrow(pass_on, "id long, one double, left double, last double")
    # The nodes lie as deep as MIDDLE, so all of their context bytes are kept.
    carried = _by_context(carried, "id", MIDDLE, MIDDLE, tasks)

    def score(table: pa.Table, carried: pa.Table) -> pa.Table:
        runs, counts = table["key"].to_numpy(), table["n"].to_numpy()
        carried = carried.sort_by("id")
        known, above = carried["id"].to_numpy(), np.stack([carried[c].to_numpy() for c in ("one", "left", "last")])
        total = np.zeros(len(runs))
        for bit in range(8):
            levels, node, outcome = _decisions(runs, counts, bit)
            reached = _pass_down(levels[0], _down_to_deepest(levels, above[:, np.searchsorted(known, levels[-1].ids)]))
            one = (reached[0] + reached[1] * reached[2])[node]
            total += np.log10(np.where(outcome == 1, one, 1 - one))
        return table.drop_columns("task").append_column("value", pa.array(total))

    return grouped.groupBy("task").cogroup(carried.groupBy("task")).applyInArrow(
        score, T.StructType([*runs.schema, T.StructField("value", T.DoubleType())]))


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, at = np.unique(keys, return_inverse=True)
    return found, np.bincount(at, counts, minlength=len(found)).astype(np.int64)


def _contents(table: pa.Table) -> pa.Table:
    """Byte runs and tokens of a block's documents, and how often its training documents hold them."""
    data, starts = buffers(table["text"])
    learns = table["learns"].to_numpy()
    kinds, keys, counts = [], [], []
    for kind in (RUNS, TOKENS):
        parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for a, b in slices(starts):
            own, at = data[starts[a]:starts[b]], starts[a:b + 1] - starts[a]
            found, first = byte_runs(own, at) if kind == RUNS else hashed_words(own, at, TOKEN_BYTES)
            taught = np.repeat(learns[a:b], np.diff(first))
            # One sort for both: the lowest bit marks runs of training documents.
            marked, n = np.unique((found.view(np.uint64) << np.uint64(1)) | taught.astype(np.uint64), return_counts=True)
            parts.append(((marked >> np.uint64(1)).view(np.int64), n * (marked & np.uint64(1)).astype(np.int64)))
        own, n = _summed(*(np.concatenate(x) for x in zip(*parts)))
        kinds.append(np.full(len(own), kind, np.int32))
        keys.append(own)
        counts.append(n)
    block = np.full(sum(map(len, keys)), table["block"][0].as_py(), np.int64)
    return pa.table({"block": block, "kind": np.concatenate(kinds), "key": np.concatenate(keys), "n": np.concatenate(counts)})


class _Lookup:
    """Values by 63-bit key, in an open hash table. Every key asked for must be held."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.keys, self.values = keys, values
        self.mask = np.uint64((1 << max(4, int(np.ceil(np.log2(len(keys) * 3 + 1))))) - 1)
        self.slots = np.full(int(self.mask) + 1, -1, np.int32)
        left, at = np.arange(len(keys), dtype=np.int32), self._start(keys)
        while len(left):
            free = self.slots[at] < 0
            self.slots[at[free]] = left[free]
            lost = self.slots[at] != left
            left, at = left[lost], (at[lost] + 1) & int(self.mask)

    def _start(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20)) & self.mask).astype(np.int64)

    def __call__(self, asked: np.ndarray) -> np.ndarray:
        at = self._start(asked)
        found = self.slots[at]
        wrong = np.flatnonzero(self.keys[found] != asked)
        at = at[wrong]
        while len(wrong):
            at = (at + 1) & int(self.mask)
            found[wrong] = self.slots[at]
            still = self.keys[found[wrong]] != asked[wrong]
            wrong, at = wrong[still], at[still]
        return self.values[found]


def score_texts(docs: DataFrame, learns: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text by a model of the texts for which ``learns`` holds.

    Returns the key, ``learns``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (tokens by their own frequency) and ``score`` (context
    tree), both log10 probabilities of the whole text with its end, and
    ``bits_per_byte``. A-Z count as a-z and white space as blanks. A null text
    is scored as an empty one. Rows with equal keys are scored one by one.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), F.coalesce(learns, F.lit(False)).alias("learns"),
                       F.pmod(F.xxhash64(F.lit(9), key, text), F.lit(blocks)).alias("block"))
    folder = run_dir(spark, "context-tree")
    rows.groupBy("block").applyInArrow(_contents, "block long, kind int, key long, n long").write.partitionBy("kind").parquet(folder + "/held")
    held = spark.read.schema("block long, key long, n long, kind int").parquet(folder + "/held")
    everywhere = Window.partitionBy("key")
    tokens = (held.filter(F.col("kind") == TOKENS)
              .select("block", "key", F.sum("n").over(everywhere).alias("n"), F.row_number().over(everywhere.orderBy("block")).alias("seen")))
    tokens.write.parquet(folder + "/tokens")
    tokens = spark.read.parquet(folder + "/tokens")
    ends = rows.filter("learns").count()
    known = tokens.filter((F.col("seen") == 1) & (F.col("n") > 0)).agg(F.count("*"), F.sum("n")).first()
    n_train, distinct = (known[1] or 0) + ends, known[0] + (ends > 0)
    runs = held.filter(F.col("kind") == RUNS)
    # Most of what is shuffled here are values of byte runs, for which seven digits are enough; counts stay whole.
    answers = run_scores(runs.select("block", "key", "n")).select(
        "block", F.lit(RUNS).alias("kind"), "key", F.col("value").cast("float").alias("value"), F.lit(0).cast("long").alias("n")).unionByName(
        tokens.select("block", F.lit(TOKENS).alias("kind"), "key", F.lit(0).cast("float").alias("value"), "n"))

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        data, starts = buffers(texts["text"])
        kind, keys = answers["kind"].to_numpy(), answers["key"].to_numpy()
        value_of = {k: _Lookup(keys[kind == k], answers[c].to_numpy()[kind == k].astype(np.float64)) for k, c in ((RUNS, "value"), (TOKENS, "n"))}
        base_of = lambda n: np.log10((n + 0.5) / (n_train + 0.5 * (distinct + 1)))
        out: dict[str, list[np.ndarray]] = {c: [] for c in ("n_tokens", "n_known", "base_score", "score")}
        for a, b in slices(starts):
            own, at = data[starts[a]:starts[b]], starts[a:b + 1] - starts[a]
            found, first = byte_runs(own, at)
            out["score"].append(np.add.reduceat(value_of[RUNS](found), first[:-1]))
            found, first = hashed_words(own, at, TOKEN_BYTES)
            n = value_of[TOKENS]((found << np.uint64(1) >> np.uint64(1)).view(np.int64))
            sums = lambda x: np.diff(np.concatenate([[0.0], np.cumsum(x)])[first])
            out["n_tokens"].append(np.diff(first) + 1)
            out["n_known"].append(sums(n > 0).astype(np.int64) + (ends > 0))
            out["base_score"].append(sums(base_of(n)) + base_of(ends))
        columns = {c: np.concatenate(x) for c, x in out.items()}
        return pa.table({"id": texts["id"], "learns": texts["learns"], **columns,
                         "bits_per_byte": -columns["score"] / np.log10(2) / (np.diff(starts) + 1)})

    kind = rows.schema["id"].dataType.simpleString()
    return (rows.groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(score, f"id {kind}, learns boolean, n_tokens long, n_known long, base_score double, score double, bits_per_byte double")
            .withColumn("train_tokens", F.lit(n_train).cast("long")).withColumnRenamed("id", key))
